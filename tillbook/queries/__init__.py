"""Job entry points: functions of (spark, data_dir) that run on a directory of shop tables.

Jobs that write tables use a new directory under `spark.checkpoint.dir`. To set the output path or
the run time, call the underlying functions in `plans`, `streaming` and `operators` directly.
"""
