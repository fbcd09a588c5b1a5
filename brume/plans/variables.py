"""A lake that keeps every daily variable the service sends.

Variables have a column each.  A table beside the lake lists them with the run that
brought each one, and with it the lake's columns are known without opening its
files.  Files written before a variable first came lack its column and read as NULL,
so a new variable rewrites nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.functions.payload import sent_variables
from brume.operators.merge import merge_runs
from brume.operators.snapshots import current_snapshots, documents_by_city
from brume.operators.unnest import unnest
from brume.schemas import GEO_COLUMNS, LAKE, MEASURES
from brume.sources import hadoop
from brume.sources.lake import read_table_at, replace_keys
from brume.workspace import new_folder

VARIABLES = T.StructType([T.StructField("variable", T.StringType()), T.StructField("run_date", T.DateType())])
_FIXED = ("date", "city", "source")


def known_variables(spark: SparkSession, variables_root: str) -> DataFrame:
    """Each variable of the lake beyond the required ones, with the run that brought it."""
    return spark.read.schema(VARIABLES).parquet(variables_root) if hadoop.exists(spark, variables_root) else spark.createDataFrame([], VARIABLES)


def _names(spark: SparkSession, variables_root: str) -> list[str]:
    """The required variables and those that runs have brought: a few names."""
    return [*MEASURES, *sorted({r["variable"] for r in known_variables(spark, variables_root).collect()} - set(MEASURES))]


def _schema(names: list[str]) -> T.StructType:
    return T.StructType([*(LAKE[c] for c in _FIXED), *(T.StructField(n, T.DoubleType()) for n in names), *(LAKE[c] for c in GEO_COLUMNS)])


def read_all_variables(spark: SparkSession, lake_root: str, variables_root: str) -> DataFrame:
    """The lake with a column for every variable."""
    return read_table_at(spark, lake_root, _schema(_names(spark, variables_root)))


def brought_variables(raw: DataFrame) -> DataFrame:
    """Each variable that the current snapshots of ``raw`` carry, with the first run that does.

    Names are read before the lines are compared, so no document is shuffled for them.  A
    malformed document has none here; loading it is what fails.
    """
    named = current_snapshots(raw.withColumn("payload", sent_variables("payload")))
    return named.select("run_date", F.explode("payload").alias("variable")).groupBy("variable").agg(F.min("run_date").alias("run_date"))


def load_runs(spark: SparkSession, raw: DataFrame, lake_root: str, variables_root: str) -> list[tuple[str, dt.date]]:
    """Load every run of ``raw`` onto the lake at ``lake_root``, in ascending order, with all variables.

    Per (date, city) the latest run's row wins, archive before forecast, then the earlier
    position.  A variable that a document lacks is NULL on its rows.  Returns the variables that
    are new to the lake, each with the run that brought it, and adds them to the table at
    ``variables_root``.  A variable named like one of the lake's other columns is an error.
    """
    sent = {r["variable"]: r["run_date"] for r in brought_variables(raw).collect()}  # one row for each variable
    taken = {c.lower() for c in (*_FIXED, *GEO_COLUMNS, "run_date", "position", "fetched_at")} & {v.lower() for v in sent}
    if taken:
        raise ValueError("daily variables named like other columns of the lake: " + ", ".join(sorted(taken)))
    known = _names(spark, variables_root)
    new = sorted((v, run) for v, run in sent.items() if v not in known)
    names = [*known, *(v for v, _ in new)]
    schema = _schema(names)
    stage = new_folder(spark, "all-variables")
    merge_runs(unnest(documents_by_city(raw), measures=names), schema.names).drop("run_date").write.parquet(stage)
    if new:  # before the lake: a column without values does no harm, values without a column would be lost
        spark.createDataFrame(new, VARIABLES).coalesce(1).write.mode("append").parquet(variables_root)
    replace_keys(spark, lake_root, spark.read.schema(schema).parquet(stage), schema=schema)
    hadoop.delete(spark, stage)
    return new


def long_form(lake: DataFrame) -> DataFrame:
    """One row for each lake row and variable that holds a number there: date, city, source, variable, value."""
    names = [c for c in lake.columns if c not in (*_FIXED, *GEO_COLUMNS)]
    cells = F.array(*[F.struct(F.lit(n).alias("variable"), F.col(f"`{n}`").alias("value")) for n in names])
    return lake.select(*_FIXED, F.inline(F.filter(cells, lambda c: c["value"].isNotNull())))
