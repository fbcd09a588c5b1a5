"""The whole daily flow for one city: fan-out, fetch, land, load, and the next day's run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.text import partition_path, partition_value
from brume.plans import ingest
from brume.sources.lake import read_lake
from brume.workspace import new_folder
from tests.helpers import d, locations_df


def complete_fetcher(requests: DataFrame) -> DataFrame:
    """Answers every request with a complete made-up document covering its window."""
    days = F.sequence("start_date", "end_date")
    n = F.size(days)
    doc = F.to_json(
        F.struct(
            F.col("latitude"),
            F.col("longitude"),
            F.lit(10.0).alias("elevation"),
            F.struct(
                F.transform(days, lambda x: F.date_format(x, "yyyy-MM-dd")).alias("time"),
                F.array_repeat(F.when(F.col("source") == "archive", 5.0).otherwise(9.0), n).alias("temperature_2m_max"),
                F.array_repeat(F.lit(1.0), n).alias("temperature_2m_min"),
                F.array_repeat(F.lit(0.0), n).alias("precipitation_sum"),
            ).alias("daily"),
        )
    )
    return requests.select(
        "source", "run_date", "city", F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("status"), doc.alias("payload"), F.lit(None).cast("string").alias("error"),
    )


def test_two_days_of_runs(spark):
    loc = locations_df(spark, [("Port Neuf", 47.25, -1.5)])
    landing_root, lake_root = new_folder(spark, "test-landing"), new_folder(spark, "test-lake")

    def run(day: str) -> dict:
        ingest.daily_run(spark, loc, d(day), landing_root, lake_root, fetcher=complete_fetcher)
        return {r["date"]: r["source"] for r in read_lake(spark, lake_root).collect()}

    first = run("2024-03-01")
    assert len(first) == 38 and first[d("2024-03-01")] == "forecast"
    assert len(run("2024-03-01")) == 38
    second = run("2024-03-02")
    assert len(second) == 39
    assert sum(s == "archive" for s in second.values()) == 31
    assert sum(s == "forecast" for s in second.values()) == 8
    assert second[d("2024-03-01")] == "archive"


def test_partition_path_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), "nîmes"), (dt.date(2024, 3, 2), "007")], "date date, city string")
    out = df.select(partition_path("date", "city").alias("p")).select(
        "p", partition_value(F.concat(F.lit("/lake/"), F.col("p"), F.lit("/part-0.parquet")), "city").alias("c")
    ).collect()
    assert [(r["p"], r["c"]) for r in out] == [("date=2024-03-01/city=nîmes", "nîmes"), ("date=2024-03-02/city=007", "007")]
