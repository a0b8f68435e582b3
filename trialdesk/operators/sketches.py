"""Fixed-memory estimates: distinct counts and quantiles.

* Distinct counts use the HyperLogLog sketches built into Spark
  (``hll_sketch_agg``), merged across partitions by the aggregation itself.
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16  # 2^16 registers: about 0.4% relative standard error


def approx_distinct(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "estimate",
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values, per group."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return (df.groupBy(*by).agg(sketch.alias("_sketch"))
            .select(*by, F.hll_sketch_estimate("_sketch").cast("double").alias(name)))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """(by..., q, value) with each value a data value whose rank is within
    ``m / accuracy`` of ``q * m``."""
    est = F.percentile_approx(F.col(col), list(qs), accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), est.alias("value"))
    return (df.where(F.col(col).isNotNull()).groupBy(*by).agg(pairs.alias("_qv"))
            .select(*by, F.explode("_qv").alias("_p")).select(*by, "_p.q", "_p.value"))
