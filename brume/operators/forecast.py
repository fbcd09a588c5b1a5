"""Forecast skill: forecast values against the observations that later arrived.

Forecast values are taken per (run_date, city, date) from each current
forecast snapshot at the date's first position.  The observation of a
(city, date) is the value at the first position of the current archive
snapshot with the greatest run date that lists the date.  Differences are
computed on decimals at the measures' precision, so sums and means are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.reports import MEASURE_SCALE
from brume.operators.snapshots import UNNESTED_DAYS_SQL as _DAYS
from brume.schemas import MEASURES

M = list(MEASURES)


def first_position_values(days: DataFrame) -> DataFrame:
    """Per (source, run_date, city, date): the measures at the date's first position."""
    best = days.groupBy("source", "run_date", "city", "date").agg(
        F.min(F.struct("position", *M)).alias("_b")
    )
    return best.select("source", "run_date", "city", "date", *[F.col("_b." + m).alias(m) for m in M])


def forecast_values(days: DataFrame) -> DataFrame:
    """Forecast measures per (run_date, city, date), with ``lead`` in days."""
    fv = first_position_values(days.where(F.col("source") == "forecast"))
    return fv.withColumn("lead", F.datediff("date", "run_date").cast("int"))


def observed_values(days: DataFrame) -> DataFrame:
    """Observed measures per (city, date) from the latest archive run listing the date."""
    a = days.where(F.col("source") == "archive")
    best = a.groupBy("city", "date").agg(
        F.min(F.struct((-F.unix_date("run_date")).alias("_r"), "position", *M)).alias("_b")
    )
    return best.select("city", "date", *[F.col("_b." + m).alias(m) for m in M])


def pairs(days: DataFrame, measure: str = "temperature_2m_max") -> DataFrame:
    """(city, date, run_date, lead, forecast, observed), both values non-null."""
    f = forecast_values(days).select("city", "date", "run_date", "lead", F.col(measure).alias("forecast"))
    o = observed_values(days).select("city", "date", F.col(measure).alias("observed"))
    return f.join(o, ["city", "date"]).where(F.col("forecast").isNotNull() & F.col("observed").isNotNull())


def _dec(c: str, scale: int | None) -> F.Column:
    return F.col(c).cast(f"decimal(28,{scale})") if scale is not None else F.col(c)


def _error_aggs(scale: int | None) -> list[F.Column]:
    diff = _dec("forecast", scale) - _dec("observed", scale)
    n = F.count(F.lit(1))
    return [
        n.alias("n"),
        (F.sum(F.abs(diff)).cast("double") / n).alias("mae"),
        (F.sum(diff).cast("double") / n).alias("bias"),
    ]


def error_by_lead_day(days: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Per lead day: pairs, mean absolute error and bias of the forecast maximum."""
    return pairs(days).groupBy("lead").agg(*_error_aggs(scale))


def error_by_city(days: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Per city: pairs, mean absolute error, bias and worst absolute error."""
    diff = _dec("forecast", scale) - _dec("observed", scale)
    return pairs(days).groupBy("city").agg(
        *_error_aggs(scale), F.max(F.abs(diff)).cast("double").alias("worst_error")
    )


def forecast_revisions(days: DataFrame, measure: str = "temperature_2m_max", scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Per (city, date) forecast by two or more runs: first, last and largest step change."""
    fv = forecast_values(days).where(F.col(measure).isNotNull()).select("city", "date", "run_date", F.col(measure).alias("v"))
    w = Window.partitionBy("city", "date").orderBy("run_date")
    step = F.abs(_dec("v", scale) - F.lag(_dec("v", scale)).over(w))
    stepped = fv.withColumn("_step", step)
    return (
        stepped.groupBy("city", "date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min_by("v", "run_date").alias("first_value"),
            F.max_by("v", "run_date").alias("last_value"),
            F.max("_step").cast("double").alias("max_change"),
        )
        .where(F.col("runs") >= 2)
    )


def archive_revisions(days: DataFrame) -> DataFrame:
    """Per (city, date, measure), observed values that differ across the runs that fetched them."""
    av = first_position_values(days.where(F.col("source") == "archive"))
    stacked = av.select(
        "city",
        "date",
        "run_date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in M])).alias("_m"),
    ).select("city", "date", "run_date", "_m.measure", "_m.value")
    g = stacked.groupBy("city", "date", "measure").agg(
        F.count("value").alias("runs"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by(F.struct("value"), "run_date").alias("_last"),
    )
    return g.where((F.col("runs") >= 2) & (F.col("min_value") != F.col("max_value"))).select(
        "city", "date", "measure", "runs", "min_value", "max_value", F.col("_last.value").alias("last_value")
    )


def bias_correction(days: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per city, the least-squares line observed ≈ intercept + slope × forecast, with its RMSE.

    Cities need ``min_pairs`` pairs and two distinct forecast values.  The
    pairs are checkpointed once, since the fit and the residuals both read
    them and deriving them parses every document.
    """
    from brume.workspace import checkpoint_root

    checkpoint_root(days.sparkSession)
    p = pairs(days).checkpoint(eager=True)
    fit = (
        p.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("forecast").alias("_k"),
            F.covar_pop("forecast", "observed").alias("_cov"),
            F.var_pop("forecast").alias("_var"),
            F.avg("forecast").alias("_mf"),
            F.avg("observed").alias("_mo"),
        )
        .where((F.col("n") >= min_pairs) & (F.col("_k") >= 2) & (F.col("_var") > 0))
        .withColumn("slope", F.col("_cov") / F.col("_var"))
        .withColumn("intercept", F.col("_mo") - F.col("slope") * F.col("_mf"))
    )
    resid = p.join(fit.select("city", "slope", "intercept"), "city").withColumn(
        "_e", F.col("observed") - (F.col("intercept") + F.col("slope") * F.col("forecast"))
    )
    rmse = resid.groupBy("city").agg(F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"))
    return fit.join(rmse, "city").select("city", "n", "slope", "intercept", "rmse")




# Reference SQL (DuckDB) for forecast skill.  Differences are taken on decimals.
_VALUES_SQL = f"""
days AS ({_DAYS}),
fv AS (
  SELECT run_date, city, date, arg_min_null(temperature_2m_max, position) AS f
  FROM days WHERE source = 'forecast' GROUP BY run_date, city, date
),
ov AS (
  SELECT city, date, arg_min_null(temperature_2m_max, struct_pack(r := -(run_date - DATE '1970-01-01'), p := position)) AS o
  FROM days WHERE source = 'archive' GROUP BY city, date
),
pairs AS (
  SELECT fv.city, fv.date, fv.run_date, CAST(fv.date - fv.run_date AS INTEGER) AS lead, f, o,
         CAST(f AS DECIMAL(28,12)) - CAST(o AS DECIMAL(28,12)) AS diff
  FROM fv JOIN ov USING (city, date) WHERE f IS NOT NULL AND o IS NOT NULL
)"""

FORECAST_ERROR_BY_LEAD_DAY_SQL = f"""
WITH {_VALUES_SQL}
SELECT lead, count(*) AS n, CAST(sum(abs(diff)) AS DOUBLE) / count(*) AS mae,
       CAST(sum(diff) AS DOUBLE) / count(*) AS bias
FROM pairs GROUP BY lead
"""

FORECAST_ERROR_BY_CITY_SQL = f"""
WITH {_VALUES_SQL}
SELECT city, count(*) AS n, CAST(sum(abs(diff)) AS DOUBLE) / count(*) AS mae,
       CAST(sum(diff) AS DOUBLE) / count(*) AS bias, CAST(max(abs(diff)) AS DOUBLE) AS worst_error
FROM pairs GROUP BY city
"""

FORECAST_BIAS_CORRECTION_SQL = f"""
WITH {_VALUES_SQL},
fit AS (
  SELECT city, count(*) AS n, regr_slope(o, f) AS slope, regr_intercept(o, f) AS intercept
  FROM pairs GROUP BY city HAVING count(*) >= 3 AND count(DISTINCT f) >= 2
)
SELECT fit.city, fit.n, slope, intercept,
       sqrt(avg(power(o - (intercept + slope * f), 2))) AS rmse
FROM fit JOIN pairs USING (city) GROUP BY fit.city, fit.n, slope, intercept
"""

FORECAST_REVISIONS_SQL = f"""
WITH days AS ({_DAYS}),
fv AS (
  SELECT run_date, city, date, arg_min_null(temperature_2m_max, position) AS v
  FROM days WHERE source = 'forecast' GROUP BY run_date, city, date
),
nn AS (
  SELECT *, abs(CAST(v AS DECIMAL(28,12)) - lag(CAST(v AS DECIMAL(28,12))) OVER (PARTITION BY city, date ORDER BY run_date)) AS step
  FROM fv WHERE v IS NOT NULL
)
SELECT city, date, count(*) AS runs, arg_min(v, run_date) AS first_value, arg_max(v, run_date) AS last_value,
       CAST(max(step) AS DOUBLE) AS max_change
FROM nn GROUP BY city, date HAVING count(*) >= 2
"""

ARCHIVE_REVISIONS_SQL = f"""
WITH days AS ({_DAYS}),
av AS (
  SELECT run_date, city, date,
    arg_min_null(temperature_2m_max, position) AS temperature_2m_max,
    arg_min_null(temperature_2m_min, position) AS temperature_2m_min,
    arg_min_null(precipitation_sum, position) AS precipitation_sum
  FROM days WHERE source = 'archive' GROUP BY run_date, city, date
),
s AS (
  SELECT city, date, run_date, 'temperature_2m_max' AS measure, temperature_2m_max AS value FROM av
  UNION ALL SELECT city, date, run_date, 'temperature_2m_min', temperature_2m_min FROM av
  UNION ALL SELECT city, date, run_date, 'precipitation_sum', precipitation_sum FROM av
)
SELECT city, date, measure, count(value) AS runs, min(value) AS min_value, max(value) AS max_value,
       arg_max_null(value, run_date) AS last_value
FROM s GROUP BY city, date, measure HAVING count(value) >= 2 AND min(value) <> max(value)
"""
