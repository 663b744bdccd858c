"""Stream raw sale lines into the cleaned-sales table, partitioned by year.

The file sink records each committed micro-batch in the table's metadata log
and the stream's checkpoint, so across a stop and restart every line is
stored exactly once; readers of the table see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immostat.operators.cleaning import cleaned_table_rows
from immostat.rules import DEFAULT_RULES, MarketRules


def start_cleaned_sales_stream(
    raw_stream: DataFrame,
    table_root: str,
    checkpoint: str,
    rules: MarketRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the kept lines of every micro-batch to the table, stamped with the batch's processing time."""
    rows = cleaned_table_rows(raw_stream, rules).withColumn(
        "created_at", F.current_timestamp().cast("timestamp_ntz")
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("annee")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_root)
