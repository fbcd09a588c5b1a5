"""Approximate summaries with stated error bounds.

Each one is a single aggregation with a map-side partial step, so a hot
city or run never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx guarantees a rank error of at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 0.005 keeps a 2% bound at four sigma.
DISTINCT_RSD = 0.005


def precipitation_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per city: the exact count of non-null precipitation values and approximate p50 and p90.

    Each returned quantile is one of the values, with rank error at most n/accuracy.
    """
    p = F.col("precipitation_sum")
    q = F.percentile_approx(p, [0.5, 0.9], accuracy)
    return rows.groupBy("city").agg(F.count(p).alias("n"), q.alias("_q")).select(
        "city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_cities_per_run(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (source, run_date): exact line count and approximate distinct cities."""
    return raw.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("city", rsd).alias("cities")
    )


def heavy_cities(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of all landed lines, with counts and the total.

    Counts per city come from one partial-then-final aggregation and are
    exact, so they meet any error bound; the total is a one-row aggregate.
    """
    per_city = raw.groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
    total = raw.count()
    return per_city.where(F.col("lines") >= F.lit(share * total)).select(
        "city", "lines", F.lit(total).cast("long").alias("total")
    )


# Reference SQL (DuckDB): the exact form of the heavy-city report.
APPROX_HEAVY_CITIES_SQL = """
WITH t AS (SELECT count(*) AS n FROM raw_payloads)
SELECT city, count(*) AS lines, (SELECT n FROM t) AS total
FROM raw_payloads GROUP BY city HAVING count(*) >= 0.01 * (SELECT n FROM t)
"""
