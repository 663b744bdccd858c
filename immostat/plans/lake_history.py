"""Every delivered sale row with the periods in which the lake held it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.functions.timestamps import timestamp_literal
from immostat.plans.landing import stage_deliveries
from immostat.schemas import SALE_FIELDS
from immostat.sources import versioned
from immostat.sources.lake import PARTITION_COLUMNS


def _partition_periods(staged: DataFrame) -> DataFrame:
    """Which file's rows each lake partition held from one delivery on, and until when.

    Of files delivered at the same time the last one by name counts; states between them never show.
    """
    files = staged.groupBy(*PARTITION_COLUMNS, "delivered_at").agg(F.max("file_name").alias("file_name"))
    order = Window.partitionBy(*PARTITION_COLUMNS).orderBy("delivered_at")
    return files.withColumns({"valid_to": F.lead("delivered_at").over(order), "_state": F.row_number().over(order)})


def sales_history(staged: DataFrame) -> DataFrame:
    """One row per distinct lake row and longest period with the same number of copies of it.

    The eight text fields, copies, valid_from, valid_to (null while it lasts). ``staged`` are parsed rows of all
    files (see :func:`stage_deliveries`). A row always lies in the same partition, which holds one file's rows at
    a time. So its copies in each file are counted, and neighbouring periods with equal counts become one.
    """
    periods = _partition_periods(staged).select(
        *[F.col(c).alias(f"_{c}") for c in (*PARTITION_COLUMNS, "file_name", "delivered_at")], "valid_to", "_state"
    )
    counted = staged.groupBy(*PARTITION_COLUMNS, "file_name", "delivered_at", *SALE_FIELDS).agg(F.count("*").alias("copies"))
    same = [counted[c].eqNullSafe(periods[f"_{c}"]) for c in (*PARTITION_COLUMNS, "file_name", "delivered_at")]
    held = counted.join(periods, same[0] & same[1] & same[2] & same[3])
    # Equal counts in states without a gap have the same difference between state and place among them.
    alike = Window.partitionBy(*SALE_FIELDS, "copies").orderBy("_state")
    runs = held.withColumn("_run", F.col("_state") - F.row_number().over(alike))
    last = F.max_by("valid_to", "_state")
    return runs.groupBy(*SALE_FIELDS, "copies", "_run").agg(F.min("delivered_at").alias("valid_from"), last.alias("valid_to")).drop("_run")


def store_sales_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Publish the history of all delivered files as a table and read it back."""
    versioned.publish(sales_history(stage_deliveries(lines)), root)
    return versioned.read_current(spark, root)


def lake_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """The rows that the lake held at a time, each as often as then."""
    moment = timestamp_literal(at)
    held = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return held.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select(*SALE_FIELDS)
