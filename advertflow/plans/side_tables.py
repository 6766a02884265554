"""The two side tables: regional wages and monthly inflation.

Both inputs are small, fixed-size downloads; the jobs are narrow filters and
projections, plus the catalog steps that store the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertflow.config import WAGE_REGIONS
from advertflow.schemas import INFLATION_TABLE
from advertflow.sources.tables import append_rows, create_table, drop_table


def readable_wage_labels(wages: DataFrame) -> DataFrame:
    """Region with spaces for underscores, the wage as given, the year cut from the period text."""
    return wages.select(
        F.replace(F.col("Kraj"), F.lit("_"), F.lit(" ")).alias("Region"),
        F.col("sledovane_obdobi_mesicni_mzda").alias("AvrSalary"),
        F.substring("rok", 5, 4).alias("Year"),
    )


def regional_wage_rows(wages: DataFrame, regions: tuple[str, ...] = WAGE_REGIONS) -> DataFrame:
    """Wage rows of the listed regions (exact names)."""
    return wages.where(F.col("Kraj").isin(list(regions)))


def salary_table(wages: DataFrame, regions: tuple[str, ...] = WAGE_REGIONS) -> DataFrame:
    """The regional wage table: Region, AvrSalary and Year, all text."""
    return readable_wage_labels(regional_wage_rows(wages, regions))


def inflation_rows(rates: DataFrame) -> DataFrame:
    """Inflation rows typed: the date text may leave month and day unpadded ('2019-1-01')."""
    return rates.select(
        F.try_to_date(F.col("Date"), "yyyy-M-d").alias("Date"),
        "Year",
        "Month",
        "Inflation",
        "InflationIndex",
    )


def load_inflation_table(spark: SparkSession, rates: DataFrame, name: str) -> DataFrame:
    """Recreates table ``name`` from the rate rows and lists it by date.

    Drops the table, creates it empty with its five typed columns, appends the
    rows by column name and reads it back ordered by date, so running the job
    twice leaves one copy of each row.
    """
    drop_table(spark, name)
    create_table(spark, name, INFLATION_TABLE)
    append_rows(inflation_rows(rates), name)
    return spark.table(name).orderBy(F.col("Date").asc_nulls_last())
