"""Stored cleaned-sales table, partitioned by sale year."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from immostat.functions.timestamps import timestamp_literal
from immostat.sources.lake import cluster_for_write
from immostat.schemas import CLEANED_TABLE_COLUMNS, MONEY, PRICE

CLEANED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("date_mutation", T.DateType(), True),
        T.StructField("nature_mutation", T.StringType(), True),
        T.StructField("valeur_fonciere", PRICE, True),
        T.StructField("code_postal", T.StringType(), True),
        T.StructField("nom_commune", T.StringType(), True),
        T.StructField("type_local", T.StringType(), True),
        T.StructField("surface_reelle_bati", MONEY, True),
        T.StructField("nombre_pieces_principales", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("annee", T.IntegerType(), True),
    ]
)


def write_cleaned_sales(rows: DataFrame, root: str, run_ts: datetime, mode: str = "replace_years") -> None:
    """Store cleaned rows partitioned by ``annee``, stamped with ``created_at`` = run time.

    ``replace_years`` replaces only the years present in the batch (dynamic
    partition overwrite), so a rerun of a batch is idempotent; ``append``
    adds the rows to the stored years.
    """
    out = cluster_for_write(rows.withColumn("created_at", timestamp_literal(run_ts)), ["annee"])
    w = out.write.partitionBy("annee")
    if mode == "append":
        w.mode("append").parquet(root)
    else:
        w.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def read_cleaned_sales(spark: SparkSession, root: str, with_created_at: bool = False) -> DataFrame:
    """The stored cleaned-sales table with its declared types."""
    df = spark.read.schema(CLEANED_TABLE_SCHEMA).parquet(root)
    cols = CLEANED_TABLE_COLUMNS + (["created_at"] if with_created_at else [])
    return df.select(*cols)
