"""Text corpus preparation for language model training: filtering, deduplication and packing.

Unless documented otherwise, document operators take a DataFrame with an integer `doc_id` column
and a `text` column, and handle edge cases consistently:

- Null text is treated as an empty string, and long texts are never truncated.
- Each input row produces one output row, so duplicate rows are preserved.
- Other columns pass through. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the full schema.

Operators scan their input more than once, so materialise expensive plans before passing them in.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
