"""Reading the input tables and storing results as catalog tables.

Inputs are Parquet tables read with their declared schemas, so a changed or
mistyped upstream column fails loudly instead of being inferred.  Outputs go
to the session catalog: ``replace_table`` replaces a table as a whole (a
rerun after a failure writes the same content again), ``create_table`` /
``append_rows`` / ``drop_table`` give the DDL steps of table loads.  Stored
tables live in version folders under the warehouse, so no write deletes files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advertflow import schemas

DECLARED = {
    "listing_items": schemas.LISTING_ITEMS,
    "region_rules": schemas.REGION_RULES,
    "wage_stats": schemas.WAGE_STATS,
    "inflation_rates": schemas.INFLATION_RATES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row and column of table ``name`` under ``data_dir``, with its declared schema."""
    schema = schema or DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw adverts."""
    return scan(spark, data_dir, "listing_items")


def region_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered region rules."""
    return scan(spark, data_dir, "region_rules")


def wage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional wages as downloaded."""
    return scan(spark, data_dir, "wage_stats")


def inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly inflation rates and price index."""
    return scan(spark, data_dir, "inflation_rates")


def table_location(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one version of table ``name`` under the session's warehouse.

    Every write of a stored table goes to a fresh version folder and the
    catalog entry is pointed at it, so writing never has to delete files: a
    folder left by an earlier application (whose catalog entry is gone) is not
    in the way, and an interrupted write leaves the previous version intact.
    """
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name.lower()}/version-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Stores ``df`` as table ``name``, replacing any earlier version; returns the stored table.

    The rows are written to a fresh location first; only then is the catalog
    entry pointed at it, in one step where the columns are the same as before.
    """
    spark = df.sparkSession
    location = table_location(spark, name)
    df.write.format("parquet").mode("errorifexists").save(location)
    columns = spark.read.parquet(location).schema.simpleString()
    if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() == columns:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    else:
        drop_table(spark, name)
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops table ``name``; no error when it does not exist."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Creates an empty Parquet table with ``schema`` (in a fresh location) unless one exists."""
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    location = table_location(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet LOCATION '{location}'")


def append_rows(df: DataFrame, name: str) -> None:
    """Appends ``df`` to table ``name`` matching columns by name, casting to the table's types."""
    spark = df.sparkSession
    target = spark.table(name).schema
    by_name: Mapping[str, str] = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(by_name[f.name.lower()]) if f.name.lower() in by_name else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))
