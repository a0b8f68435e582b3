"""Sinks for streaming results.

Running totals are kept as a log of micro-batches: each batch writes the
rows it updated into its own folder, replacing that folder if the batch is
replayed after a failure, so a batch's output is written exactly once.  The
current totals are, per key, the row of the highest batch.

Batches are grouped into volumes.  The first batch of a volume also carries the
totals of the volume before it, so a reader opens the files of one volume
only, however long the stream has run.  Earlier volumes are never needed again
and can be expired by the storage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Micro-batches of one volume.
BATCHES_PER_VOLUME = 100


def keyed_totals_writer(path: str, keys: Sequence[str],
                        batches: int = BATCHES_PER_VOLUME) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing one batch's updated rows under ``path``."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        volume = batch_id // batches
        if volume and batch_id % batches == 0:
            earlier = batch.sparkSession.read.parquet(f"{base}/volume={volume - 1}")
            batch = _latest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys,
                            [c for c in batch.columns if c not in keys])
        batch.write.mode("overwrite").parquet(f"{base}/volume={volume}/batch_id={batch_id}")

    return write


def _latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_keyed_totals(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current totals: per key, the values written by the latest batch."""
    log = spark.read.parquet(path)
    volume = max(int(re.search(r"/volume=(\d+)/", file)[1]) for file in log.inputFiles())
    return _latest(log.where(F.col("volume") == volume), keys, values)


def read_totals_before(spark: SparkSession, path: str, batch_id: int, keys: Sequence[str], values: Sequence[str],
                       batches: int = BATCHES_PER_VOLUME) -> DataFrame:
    """The totals as they were before a batch after the first, also when that batch is replayed."""
    log = spark.read.parquet(f"{path.rstrip('/')}/volume={(batch_id - 1) // batches}")
    return _latest(log.where(F.col("batch_id") < batch_id), keys, values)
