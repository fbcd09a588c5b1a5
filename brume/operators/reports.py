"""Reports over lake-shaped rows (``date, city, source`` and the measures).

Forecast and observation rows count alike, and a key with two rows counts
twice, as in the serving table.  Means of measures are exact: the non-null
values are summed as decimals that keep their digits and then
divided, so the result does not depend on how Spark splits the sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.ranking import global_row_number, top_k

# Decimals kept in sums of measures: more than any source records, so no value is rounded.
MEASURE_SCALE = 12


def exact_sum(c: Column | str, scale: int | None = MEASURE_SCALE) -> Column:
    """Sum of the non-null values; exact at ``scale`` decimals, plain doubles when None."""
    col = F.col(c) if isinstance(c, str) else c
    if scale is None:
        return F.sum(col)
    return F.sum(col.cast(f"decimal(28,{scale})")).cast("double")


def exact_mean(c: Column | str, scale: int | None = MEASURE_SCALE) -> Column:
    """Mean of the non-null values; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return exact_sum(col, scale) / F.nullif(F.count(col), F.lit(0))


def hottest_days(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest daily maximum, NULLs last, ties by date then city."""
    order = [F.col("temperature_2m_max").desc_nulls_last(), F.col("date").asc(), F.col("city").asc()]
    return top_k(rows.select("date", "city", "temperature_2m_max"), order, k).select(
        "rank", "date", "city", "temperature_2m_max"
    )


def coldest_nights(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the lowest daily minimum, NULLs last, ties by date then city."""
    order = [F.col("temperature_2m_min").asc_nulls_last(), F.col("date").asc(), F.col("city").asc()]
    return top_k(rows.select("date", "city", "temperature_2m_min"), order, k).select(
        "rank", "date", "city", "temperature_2m_min"
    )


def _ranked_means(rows: DataFrame, measure: str, out: str, scale: int | None) -> DataFrame:
    means = rows.groupBy("city").agg(exact_mean(measure, scale).alias(out))
    order = [F.col(out).desc_nulls_last(), F.col("city").asc()]
    return global_row_number(means, order).select("rank", "city", out)


def avg_precipitation_by_city(rows: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Mean daily precipitation per city, ranked from the highest mean, NULLs last."""
    return _ranked_means(rows, "precipitation_sum", "mean_precipitation", scale)


def avg_max_temperature_by_city(rows: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Mean daily maximum per city over every day, ranked from the highest mean."""
    return _ranked_means(rows, "temperature_2m_max", "mean_max", scale)


def hottest_day_per_city(rows: DataFrame) -> DataFrame:
    """Per city, its highest daily maximum with the earliest date holding it.

    Among rows sharing that date and value, archive comes before forecast.
    Planned as a partial min over a struct, so no per-city sort is needed.
    """
    r = rows.where(F.col("temperature_2m_max").isNotNull())
    best = r.groupBy("city").agg(
        F.min(
            F.struct(
                (-F.col("temperature_2m_max")).alias("neg_max"),
                F.col("date"),
                F.col("source"),
                F.col("temperature_2m_max"),
            )
        ).alias("b")
    )
    return best.select("city", "b.date", "b.source", "b.temperature_2m_max")


def monthly_city_summary(rows: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Per city and calendar month: days, mean extremes, total and wet days."""
    return rows.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        exact_mean("temperature_2m_max", scale).alias("mean_max"),
        exact_mean("temperature_2m_min", scale).alias("mean_min"),
        exact_sum("precipitation_sum", scale).alias("total_precipitation"),
        F.count_if(F.col("precipitation_sum") > 0).alias("wet_days"),
    )


def daily_extremes_across_cities(rows: DataFrame) -> DataFrame:
    """Per day, the hottest and coldest city and their values (smallest city on ties)."""
    hot = F.when(
        F.col("temperature_2m_max").isNotNull(),
        F.struct((-F.col("temperature_2m_max")).alias("k"), F.col("city"), F.col("temperature_2m_max").alias("v")),
    )
    cold = F.when(
        F.col("temperature_2m_min").isNotNull(),
        F.struct(F.col("temperature_2m_min").alias("k"), F.col("city"), F.col("temperature_2m_min").alias("v")),
    )
    agg = rows.groupBy("date").agg(
        F.min(hot).alias("h"), F.min(cold).alias("c"), F.count_distinct("city").alias("cities")
    )
    return agg.select(
        "date",
        F.col("h.v").alias("max_temperature"),
        F.col("h.city").alias("hottest_city"),
        F.col("c.v").alias("min_temperature"),
        F.col("c.city").alias("coldest_city"),
        "cities",
    )


def seven_day_mean_max(rows: DataFrame, scale: int | None = MEASURE_SCALE) -> DataFrame:
    """Trailing seven-calendar-day mean of the daily maximum per (date, city).

    Rows of a key are first reduced to a sum and a count per (city, date);
    a range frame over the day number then spans date-6 .. date, so missing
    days shorten the window instead of stretching it.
    """
    t = F.col("temperature_2m_max")
    s = t.cast(f"decimal(28,{scale})") if scale is not None else t
    daily = rows.groupBy("city", "date").agg(F.sum(s).alias("_s"), F.count(t).alias("_n"))
    w = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    out = daily.select(
        "date",
        "city",
        F.sum("_s").over(w).alias("_ws"),
        F.sum("_n").over(w).alias("n_values"),
    )
    return out.select(
        "date",
        "city",
        (F.col("_ws").cast("double") / F.nullif(F.col("n_values"), F.lit(0))).alias("mean_max_7d"),
        F.col("n_values").cast("long"),
    )


def latest_observed_day(rows: DataFrame) -> DataFrame:
    """Per city: last archive day, last observed maximum, last day, forecast days after."""
    per_city = rows.groupBy("city").agg(
        F.max(F.when(F.col("source") == "archive", F.col("date"))).alias("last_archive_date"),
        F.max(
            F.when((F.col("source") == "archive") & F.col("temperature_2m_max").isNotNull(), F.col("date"))
        ).alias("last_observed_date"),
        F.max("date").alias("last_date"),
    )
    fc = rows.where(F.col("source") == "forecast").select("city", F.col("date").alias("_fd"))
    counted = (
        fc.join(per_city.select("city", "last_archive_date"), "city")
        .where(F.col("last_archive_date").isNull() | (F.col("_fd") > F.col("last_archive_date")))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("forecast_days"))
    )
    return per_city.join(counted, "city", "left").select(
        "city",
        "last_archive_date",
        "last_observed_date",
        "last_date",
        F.coalesce("forecast_days", F.lit(0)).cast("long").alias("forecast_days"),
    )


def source_mix_by_date(rows: DataFrame) -> DataFrame:
    """Per day: archive and forecast row counts, distinct cities, NULL maxima."""
    return rows.groupBy("date").agg(
        F.count_if(F.col("source") == "archive").alias("archive_rows"),
        F.count_if(F.col("source") == "forecast").alias("forecast_rows"),
        F.count_distinct("city").alias("cities"),
        F.count_if(F.col("temperature_2m_max").isNull()).alias("null_max"),
    )


def lake_key_conflicts(rows: DataFrame) -> DataFrame:
    """(date, city) keys holding two or more rows, with their sources sorted."""
    return (
        rows.groupBy("date", "city")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("source")).alias("sources"))
        .where(F.col("n_rows") >= 2)
    )


def same_grid_cells(rows: DataFrame) -> DataFrame:
    """Model grid points shared by two or more cities, with those cities sorted."""
    pts = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude", "city"
    ).distinct()
    return (
        pts.groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n_cities"), F.array_sort(F.collect_list("city")).alias("cities"))
        .where(F.col("n_cities") >= 2)
    )


def serving_projection(rows: DataFrame) -> DataFrame:
    """The serving table's columns: date, city and the three measures."""
    return rows.select("date", "city", "temperature_2m_max", "temperature_2m_min", "precipitation_sum")


# Reference SQL (DuckDB) for the lake reports.  Means are exact decimal sums
# divided by the count, as the Spark jobs compute them.

HOTTEST_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY temperature_2m_max DESC NULLS LAST, date, city) AS INTEGER) AS rank,
       date, city, temperature_2m_max
FROM weather_lake
ORDER BY temperature_2m_max DESC NULLS LAST, date, city
LIMIT 5
"""

COLDEST_NIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY temperature_2m_min ASC NULLS LAST, date, city) AS INTEGER) AS rank,
       date, city, temperature_2m_min
FROM weather_lake
ORDER BY temperature_2m_min ASC NULLS LAST, date, city
LIMIT 10
"""

AVG_PRECIPITATION_BY_CITY_SQL = """
WITH m AS (
  SELECT city, CAST(sum(CAST(precipitation_sum AS DECIMAL(28,12))) AS DOUBLE)
               / nullif(count(precipitation_sum), 0) AS mean_precipitation
  FROM weather_lake GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY mean_precipitation DESC NULLS LAST, city) AS INTEGER) AS rank,
       city, mean_precipitation
FROM m
"""

AVG_MAX_TEMPERATURE_BY_CITY_SQL = """
WITH m AS (
  SELECT city, CAST(sum(CAST(temperature_2m_max AS DECIMAL(28,12))) AS DOUBLE)
               / nullif(count(temperature_2m_max), 0) AS mean_max
  FROM weather_lake GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY mean_max DESC NULLS LAST, city) AS INTEGER) AS rank,
       city, mean_max
FROM m
"""

HOTTEST_DAY_PER_CITY_SQL = """
SELECT city, date, source, temperature_2m_max FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY temperature_2m_max DESC, date, source) AS rn
  FROM weather_lake WHERE temperature_2m_max IS NOT NULL
) WHERE rn = 1
"""

MONTHLY_CITY_SUMMARY_SQL = """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS days,
       CAST(sum(CAST(temperature_2m_max AS DECIMAL(28,12))) AS DOUBLE) / nullif(count(temperature_2m_max), 0) AS mean_max,
       CAST(sum(CAST(temperature_2m_min AS DECIMAL(28,12))) AS DOUBLE) / nullif(count(temperature_2m_min), 0) AS mean_min,
       CAST(sum(CAST(precipitation_sum AS DECIMAL(28,12))) AS DOUBLE) AS total_precipitation,
       count(*) FILTER (WHERE precipitation_sum > 0) AS wet_days
FROM weather_lake GROUP BY ALL
"""

DAILY_EXTREMES_ACROSS_CITIES_SQL = """
SELECT date,
  max(temperature_2m_max) AS max_temperature,
  arg_min(city, struct_pack(k := -temperature_2m_max, c := city)) FILTER (WHERE temperature_2m_max IS NOT NULL) AS hottest_city,
  min(temperature_2m_min) AS min_temperature,
  arg_min(city, struct_pack(k := temperature_2m_min, c := city)) FILTER (WHERE temperature_2m_min IS NOT NULL) AS coldest_city,
  count(DISTINCT city) AS cities
FROM weather_lake GROUP BY date
"""

SEVEN_DAY_MEAN_MAX_SQL = """
WITH k AS (SELECT DISTINCT date, city FROM weather_lake),
w AS (
  SELECT k.date, k.city,
         sum(CAST(l.temperature_2m_max AS DECIMAL(28,12))) AS s,
         count(l.temperature_2m_max) AS n
  FROM k JOIN weather_lake l
    ON l.city = k.city AND l.date BETWEEN k.date - INTERVAL 6 DAY AND k.date
  GROUP BY k.date, k.city
)
SELECT date, city, CAST(s AS DOUBLE) / nullif(n, 0) AS mean_max_7d, n AS n_values FROM w
"""

LATEST_OBSERVED_DAY_SQL = """
WITH c AS (
  SELECT city,
    max(date) FILTER (WHERE source = 'archive') AS last_archive_date,
    max(date) FILTER (WHERE source = 'archive' AND temperature_2m_max IS NOT NULL) AS last_observed_date,
    max(date) AS last_date
  FROM weather_lake GROUP BY city
)
SELECT c.city, last_archive_date, last_observed_date, last_date,
  (SELECT count(*) FROM weather_lake f WHERE f.city = c.city AND f.source = 'forecast'
     AND (c.last_archive_date IS NULL OR f.date > c.last_archive_date)) AS forecast_days
FROM c
"""

SOURCE_MIX_BY_DATE_SQL = """
SELECT date,
  count(*) FILTER (WHERE source = 'archive') AS archive_rows,
  count(*) FILTER (WHERE source = 'forecast') AS forecast_rows,
  count(DISTINCT city) AS cities,
  count(*) FILTER (WHERE temperature_2m_max IS NULL) AS null_max
FROM weather_lake GROUP BY date
"""

LAKE_KEY_CONFLICTS_SQL = """
SELECT date, city, count(*) AS n_rows, list_sort(list(source)) AS sources
FROM weather_lake GROUP BY date, city HAVING count(*) >= 2
"""

SAME_GRID_CELLS_SQL = """
SELECT latitude, longitude, count(*) AS n_cities, list_sort(list(city)) AS cities
FROM (SELECT DISTINCT latitude, longitude, city FROM weather_lake
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY latitude, longitude HAVING count(*) >= 2
"""

PUBLISH_AND_REPORT_SQL = """
SELECT date, city, temperature_2m_max, temperature_2m_min, precipitation_sum FROM weather_lake
"""
