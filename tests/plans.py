"""Capture a job's physical plans, including those of materialised intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame written, checkpointed, counted or collected."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_recording(action):
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_recording(dataframe_cls.write.fget)),
        )
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_recording(getattr(dataframe_cls, name))
            )
        yield plans
