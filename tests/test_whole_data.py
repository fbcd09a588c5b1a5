"""No value is rounded and no row is dropped silently."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from brume.functions.text import slug
from brume.operators import merge, reports
from brume.sources import lake
from brume.schemas import SERVING
from brume.workspace import new_folder
from tests.helpers import d, lake_df


def test_means_keep_all_digits(spark):
    rows = lake_df(spark, [(d("2024-02-10"), "a", "archive", 1.0, 0.0, x, 0.0, 0.0, 0.0) for x in (0.04, 0.03)])
    assert reports.avg_precipitation_by_city(rows).first()["mean_precipitation"] == pytest.approx(0.035)


def test_row_without_date_fails(spark):
    days = spark.createDataFrame(
        [(None, "a", "archive", 0, None)], "date date, city string, source string, position int, temperature_2m_max double"
    )
    with pytest.raises(Exception, match="no date"):
        merge._dated(days).collect()


def test_slug_maps_letter_by_letter(spark):
    names = spark.createDataFrame([("İZMİR ΣΑΣ",)], "city string")
    assert names.select(slug("city")).first()[0] == "izmir_σασ"


def test_replacing_two_distant_days_leaves_the_days_between(spark):
    root = new_folder(spark, "serving")
    days = [(d("2023-01-01") + dt.timedelta(days=i), "a", 1.0, 0.0, 0.0) for i in (0, 100, 365)]
    lake.write_table(spark.createDataFrame(days, SERVING), root, dynamic=False)
    files = lambda: {r[0] for r in spark.read.parquet(root).where("date = '2023-04-11'").select(F.col("_metadata.file_path")).collect()}
    before = files()
    lake.replace_keys(spark, root, spark.createDataFrame([days[0][:2] + (9.0, 0.0, 0.0), days[2][:2] + (9.0, 0.0, 0.0)], SERVING), schema=SERVING)
    assert files() == before
    assert spark.read.parquet(root).where("temperature_2m_max = 9").count() == 2
