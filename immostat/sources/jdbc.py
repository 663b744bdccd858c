"""Publishing a stored table to a relational database with Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create or replace ``table`` so that it holds exactly the rows of ``df``.

    The table is truncated and refilled when it exists (keeping its definition
    and grants), created otherwise; writing twice leaves the same rows.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=dict(properties or {}))
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back as a DataFrame."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
