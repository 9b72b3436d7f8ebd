"""Document quality scoring with an interpretable additive model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tillbook.llm.batches import make_text_udf
from tillbook.llm.tables import sample_labelled_docs, store
from tillbook.llm.text_features import FEATURES, extract_features

MAX_EXAMPLES = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on (doc_id, quality) labels, where 1 is good. Model terms index into `FEATURES`.

    Spark extracts features from at most `max_examples` labelled rows (see `sample_labelled_docs`),
    and the trees are fitted in memory on the driver.
    """
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", "quality"), max_examples
    )
    features_udf = make_text_udf(
        _extract_feature_struct, ", ".join(f"{name} double" for name in FEATURES)
    )
    examples = sample.select("draw", "quality", features_udf("text").alias("features"))
    examples = (
        store(examples, "quality-examples")
        .orderBy("draw", "features")
        .limit(max_examples)
    )
    table = examples.select("quality", "features.*").toArrow()
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive_model(
        feature_matrix, table["quality"].to_numpy(), boosting_config
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability that a text is good, computed per row without a shuffle.

    Null and empty texts have all-zero features and are scored normally.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(extract_features(texts))), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def _extract_feature_struct(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(extract_features(texts).T), FEATURES)
