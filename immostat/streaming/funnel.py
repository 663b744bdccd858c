"""Running counts of parsed and kept lines over a stream of raw sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immostat.operators.cleaning import keep_condition
from immostat.operators.quality import validity_rate
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.sources import versioned


def start_funnel_stream(
    raw_stream: DataFrame,
    result_root: str,
    checkpoint: str,
    rules: MarketRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the running (parsed, kept, rate) row current in ``result_root``.

    The two counters live in the stream's state store; each micro-batch
    publishes the row as a new version, so readers have the last one at any
    time, and replaying a batch after a restart publishes the same row again.
    """
    counts = raw_stream.agg(
        F.count(F.lit(1)).alias("rows_parsed"), F.count_if(keep_condition(rules)).alias("rows_kept")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "rows_parsed", "rows_kept", validity_rate(F.col("rows_kept"), F.col("rows_parsed")).alias("taux_validite")
        )
        versioned.publish(out.coalesce(1), result_root)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_funnel(spark: SparkSession, result_root: str) -> DataFrame:
    """The latest published funnel row; zero counts when the stream has seen no input yet."""
    if versioned.current_version(spark, result_root) is None:
        return spark.createDataFrame([(0, 0, 0.0)], "rows_parsed bigint, rows_kept bigint, taux_validite double")
    return versioned.read_current(spark, result_root)
