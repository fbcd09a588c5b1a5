"""Per-city daily series analytics over lake rows.

Each city's series is one window partition whose size is bounded by the
days the lake covers, so the work spreads over cities.  Runs of consecutive
days use the gaps-and-islands trick: the day number minus the row number is
constant along a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.reports import MEASURE_SCALE


def _day(c: str = "date") -> F.Column:
    return F.unix_date(F.col(c))


def data_gaps(rows: DataFrame) -> DataFrame:
    """Maximal runs of missing days between each city's first and last lake date."""
    days = rows.select("city", "date").distinct()
    w = Window.partitionBy("city").orderBy("date")
    prev = days.withColumn("_prev", F.lag("date").over(w))
    gaps = prev.where(F.col("_prev").isNotNull() & (F.datediff("date", "_prev") > 1))
    return gaps.select(
        "city",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("days"),
    )


def _islands(days: DataFrame) -> DataFrame:
    """Group consecutive days of each city: adds ``_island``."""
    w = Window.partitionBy("city").orderBy("date")
    return days.withColumn("_island", _day() - F.row_number().over(w))


def dry_spells(rows: DataFrame) -> DataFrame:
    """Each city's longest run of dry days (every row's precipitation exactly 0)."""
    per_day = rows.groupBy("city", "date").agg(
        F.bool_and(F.coalesce(F.col("precipitation_sum") == 0, F.lit(False))).alias("_dry")
    )
    spells = (
        _islands(per_day.where("_dry"))
        .groupBy("city", "_island")
        .agg(F.min("date").alias("spell_start"), F.max("date").alias("spell_end"), F.count(F.lit(1)).alias("n"))
    )
    best = spells.groupBy("city").agg(
        F.min(F.struct((-F.col("n")).alias("k"), "spell_start", "spell_end", "n")).alias("b")
    )
    return best.select(
        "city",
        F.col("b.n").cast("int").alias("spell_days"),
        F.col("b.spell_start").alias("spell_start"),
        F.col("b.spell_end").alias("spell_end"),
    )


def frost_spells(rows: DataFrame) -> DataFrame:
    """Every run of two or more frost days (every row's minimum below 0) per city."""
    per_day = rows.groupBy("city", "date").agg(
        F.bool_and(F.coalesce(F.col("temperature_2m_min") < 0, F.lit(False))).alias("_frost"),
        F.min("temperature_2m_min").alias("_tmin"),
    )
    spells = (
        _islands(per_day.where("_frost"))
        .groupBy("city", "_island")
        .agg(
            F.min("date").alias("spell_start"),
            F.max("date").alias("spell_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("_tmin").alias("coldest"),
        )
    )
    return spells.where(F.col("days") >= 2).select("city", "spell_start", "spell_end", "days", "coldest")


def gap_fill_linear(rows: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """A complete daily maximum series per city, missing days filled linearly.

    The known value of a day is the mean of its non-null maxima.  A day
    without one takes ``v1 + (v2 - v1) * (d - d1) / (d2 - d1)`` from the
    nearest known days on both sides, or NULL at the ends.
    """
    t = F.col("temperature_2m_max")
    s = t.cast(f"decimal(28,{scale})") if scale is not None else t
    known = rows.groupBy("city", "date").agg(
        (F.sum(s).cast("double") / F.nullif(F.count(t), F.lit(0))).alias("_v")
    )
    spans = rows.groupBy("city").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = spans.select("city", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    series = calendar.join(known, ["city", "date"], "left").withColumn("_d", _day())
    before = Window.partitionBy("city").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("city").orderBy("_d").rowsBetween(0, Window.unboundedFollowing)
    kd = F.when(F.col("_v").isNotNull(), F.col("_d"))
    series = series.select(
        "city",
        "date",
        "_v",
        "_d",
        F.last(kd, ignorenulls=True).over(before).alias("_d1"),
        F.last("_v", ignorenulls=True).over(before).alias("_v1"),
        F.first(kd, ignorenulls=True).over(after).alias("_d2"),
        F.first("_v", ignorenulls=True).over(after).alias("_v2"),
    )
    interp = F.col("_v1") + (F.col("_v2") - F.col("_v1")) * (F.col("_d") - F.col("_d1")) / (
        F.col("_d2") - F.col("_d1")
    )
    can = F.col("_v").isNull() & F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    return series.select(
        "city",
        "date",
        F.when(F.col("_v").isNotNull(), F.col("_v")).when(can, interp).alias("temperature_2m_max"),
        can.alias("filled"),
    )


def temperature_anomalies(
    rows: DataFrame, threshold: float = 5.0, min_values: int = 10
) -> DataFrame:
    """Lake rows whose maximum lies more than ``threshold`` MADs from the city's median.

    Median and median absolute deviation are exact per city; cities with
    fewer than ``min_values`` values or a zero MAD are skipped.
    """
    vals = rows.where(F.col("temperature_2m_max").isNotNull())
    med = vals.groupBy("city").agg(
        F.median("temperature_2m_max").alias("median"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= min_values)
    dev = vals.join(med, "city").withColumn("_ad", F.abs(F.col("temperature_2m_max") - F.col("median")))
    mad = dev.groupBy("city").agg(F.median("_ad").alias("mad")).where(F.col("mad") > 0)
    flagged = dev.join(mad, "city").where(F.col("_ad") > F.lit(threshold) * F.col("mad"))
    return flagged.select(
        "date",
        "city",
        "source",
        "temperature_2m_max",
        "median",
        "mad",
        ((F.col("temperature_2m_max") - F.col("median")) / F.col("mad")).alias("score"),
    )


# Reference SQL (DuckDB) for the series analytics.

DATA_GAPS_SQL = """
WITH d AS (SELECT DISTINCT city, date FROM weather_lake),
p AS (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS prev FROM d)
SELECT city, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM p WHERE prev IS NOT NULL AND date - prev > 1
"""

DRY_SPELLS_SQL = """
WITH d AS (
  SELECT city, date FROM weather_lake GROUP BY city, date
  HAVING bool_and(coalesce(precipitation_sum = 0, false))
),
i AS (SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g FROM d),
s AS (SELECT city, min(date) AS spell_start, max(date) AS spell_end, count(*) AS n FROM i GROUP BY city, g)
SELECT city, CAST(n AS INTEGER) AS spell_days, spell_start, spell_end FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, spell_start) AS rn FROM s
) WHERE rn = 1
"""

FROST_SPELLS_SQL = """
WITH d AS (
  SELECT city, date, min(temperature_2m_min) AS tmin FROM weather_lake GROUP BY city, date
  HAVING bool_and(coalesce(temperature_2m_min < 0, false))
),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g FROM d)
SELECT city, min(date) AS spell_start, max(date) AS spell_end, CAST(count(*) AS INTEGER) AS days,
       min(tmin) AS coldest
FROM i GROUP BY city, g HAVING count(*) >= 2
"""

GAP_FILL_LINEAR_SQL = """
WITH known AS (
  SELECT city, date, CAST(sum(CAST(temperature_2m_max AS DECIMAL(28,12))) AS DOUBLE)
                     / nullif(count(temperature_2m_max), 0) AS v
  FROM weather_lake GROUP BY city, date
),
span AS (SELECT city, min(date) AS lo, max(date) AS hi FROM weather_lake GROUP BY city),
cal AS (SELECT city, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
s AS (
  SELECT cal.city, cal.date, k.v FROM cal LEFT JOIN known k USING (city, date)
),
n AS (
  SELECT *,
    (SELECT max(date) FROM s s1 WHERE s1.city = s.city AND s1.date <= s.date AND s1.v IS NOT NULL) AS d1,
    (SELECT min(date) FROM s s2 WHERE s2.city = s.city AND s2.date >= s.date AND s2.v IS NOT NULL) AS d2
  FROM s
),
f AS (
  SELECT n.*, a.v AS v1, b.v AS v2 FROM n
  LEFT JOIN s a ON a.city = n.city AND a.date = n.d1
  LEFT JOIN s b ON b.city = n.city AND b.date = n.d2
)
SELECT city, date,
  CASE WHEN v IS NOT NULL THEN v
       WHEN v1 IS NOT NULL AND v2 IS NOT NULL
       THEN v1 + (v2 - v1) * CAST(date - d1 AS DOUBLE) / CAST(d2 - d1 AS DOUBLE) END AS temperature_2m_max,
  (v IS NULL AND v1 IS NOT NULL AND v2 IS NOT NULL) AS filled
FROM f
"""

TEMPERATURE_ANOMALIES_SQL = """
WITH v AS (SELECT * FROM weather_lake WHERE temperature_2m_max IS NOT NULL),
m AS (SELECT city, median(temperature_2m_max) AS median FROM v GROUP BY city HAVING count(*) >= 10),
d AS (SELECT v.*, m.median, abs(v.temperature_2m_max - m.median) AS ad FROM v JOIN m USING (city)),
mad AS (SELECT city, median(ad) AS mad FROM d GROUP BY city HAVING median(ad) > 0)
SELECT date, city, source, temperature_2m_max, median, mad, (temperature_2m_max - median) / mad AS score
FROM d JOIN mad USING (city) WHERE ad > 5 * mad
"""
