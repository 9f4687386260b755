"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainring.session import scratch_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: For tables whose rows hold a MB or more: sizes are checked at every row, not every hundred.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1,
              "parquet.page.size.row.check.min": 1}


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of some 8 MB from now on, unless the session sets a size itself.

    Spark's own limit is 64 MB, which an executor holds several times over for each of its cores.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, 8 << 20)


def stored(frame: DataFrame, name: str, **options: int) -> DataFrame:
    """Write `frame` as a new table under the shared checkpoint folder and read it again.

    Later steps then start from files that outlive executors. `options` are the writer's.
    """
    path = scratch_path(frame.sparkSession, f"{name}-{uuid.uuid4().hex}")
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
