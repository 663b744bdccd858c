"""Monthly district statistics kept current while raw sale lines stream in.

Exact medians need every value of a group, so the stream's state is the kept
rows themselves, stored under the result folder partitioned by (annee, mois)
and run. Each micro-batch:

1. writes its kept, dated rows as a run of level 0 (replacing that run's
   folders, so a replayed batch writes the same files again);
2. when a level has ``FAN_IN`` new runs, writes them together as one run of the
   next level. A month's rows so stay in few files however long the stream
   runs, and a row is rewritten once per level only;
3. lists the (district, year, month) groups it touched;
4. recomputes exactly those groups from the stored rows of their months (no
   other month's folder is even listed) and publishes the statistics table as
   a new version in which the touched groups are replaced.

Which runs hold all batches so far follows from the batch's number alone, so
there is no list of runs to keep, and a stop between two steps is mended when
the batch is replayed. Runs that were merged stay where they are, unread.

Late sales of any past month simply touch that month again; nothing is
dropped and no group is ever held in memory.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from immostat.operators.cleaning import clean_sales
from immostat.operators.district_stats import DISTRICT_STATS_COLUMNS, district_stats_monthly
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.sources import versioned
from immostat.sources.lake import cluster_for_write

ROW_SCHEMA = T.StructType(
    [
        T.StructField("id_mutation", T.StringType()),
        T.StructField("code_postal", T.StringType()),
        T.StructField("arrondissement", T.IntegerType()),
        T.StructField("date_mutation", T.DateType()),
        T.StructField("nom_commune", T.StringType()),
        T.StructField("valeur_fonciere", T.DoubleType()),
        T.StructField("surface_reelle_bati", T.DoubleType()),
        T.StructField("prix_m2", T.DoubleType()),
        T.StructField("annee", T.IntegerType()),
        T.StructField("mois", T.IntegerType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("run", T.LongType()),
    ]
)
GROUP_KEYS = ["arrondissement", "annee", "mois"]
RUN_KEYS = ["annee", "mois", "level", "run"]
#: Runs of one level that are merged into a run of the next.
FAN_IN = 16


def _rows_root(root: str) -> str:
    return f"{root}/rows"


def _stats_root(root: str) -> str:
    return f"{root}/stats"


def read_stream_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current statistics table of the stream (empty before the first batch with kept rows)."""
    if versioned.current_version(spark, _stats_root(root)) is None:
        return spark.createDataFrame([], district_stats_monthly_schema())
    return versioned.read_current(spark, _stats_root(root)).select(*DISTRICT_STATS_COLUMNS)


def district_stats_monthly_schema() -> T.StructType:
    money = T.DecimalType(10, 2)
    types = {
        "code_postal": T.StringType(),
        "arrondissement": T.IntegerType(),
        "annee": T.IntegerType(),
        "mois": T.IntegerType(),
        "nb_transactions": T.LongType(),
    }
    return T.StructType([T.StructField(c, types.get(c, money)) for c in DISTRICT_STATS_COLUMNS])


def runs_of(batches: int, fan_in: int = FAN_IN) -> list[tuple[int, int, int]]:
    """The runs that together hold the first ``batches`` batches once: level, first run, last run."""
    found, held, level = [], 0, 0
    while fan_in ** (level + 1) <= batches:
        level += 1
    for level in range(level, -1, -1):
        size = fan_in**level
        if batches // size > held // size:
            found.append((level, held // size, batches // size - 1))
            held = batches // size * size
    return found


def _write_run(rows: DataFrame, root: str) -> None:
    (
        cluster_for_write(rows.select(*ROW_SCHEMA.names), ["annee", "mois"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*RUN_KEYS)
        .parquet(_rows_root(root))
    )


def merge_runs(spark: SparkSession, root: str, batches: int, fan_in: int = FAN_IN) -> None:
    """Write the merged runs that are due once ``batches`` batches are stored."""
    level = 1
    while batches % fan_in**level == 0:
        run = batches // fan_in**level - 1
        try:
            stored = spark.read.schema(ROW_SCHEMA).parquet(_rows_root(root))
        except AnalysisException:  # no batch has had a row to keep yet
            return
        parts = stored.where((F.col("level") == level - 1) & F.col("run").between(run * fan_in, (run + 1) * fan_in - 1))
        _write_run(parts.withColumns({"level": F.lit(level), "run": F.lit(run).cast("bigint")}), root)
        level += 1


def read_months(
    spark: SparkSession, root: str, months: list[tuple[int, int]], batches: int, fan_in: int = FAN_IN
) -> DataFrame:
    """The first ``batches`` batches' rows of some months (year, month), each of which has stored rows."""
    folders = [f"{_rows_root(root)}/annee={year}/mois={month}" for year, month in months]
    stored = spark.read.schema(ROW_SCHEMA).option("basePath", _rows_root(root)).parquet(*folders)
    held = [(F.col("level") == level) & F.col("run").between(a, b) for level, a, b in runs_of(batches, fan_in)]
    return stored.where(reduce(or_, held))


def update_batch(
    batch: DataFrame, batch_id: int, root: str, rules: MarketRules = DEFAULT_RULES, fan_in: int = FAN_IN
) -> None:
    """Fold one micro-batch of raw lines into the stored rows and statistics."""
    spark, batches = batch.sparkSession, batch_id + 1
    kept = (
        clean_sales(batch, rules)
        .where(F.col("date_mutation").isNotNull())
        .withColumns(
            {
                "annee": F.year("date_mutation"),
                "mois": F.month("date_mutation"),
                "level": F.lit(0),
                "run": F.lit(batch_id).cast("bigint"),
            }
        )
        .select(*ROW_SCHEMA.names)
    ).persist()
    touched = kept.select(*GROUP_KEYS).distinct().persist()
    try:
        none_kept = touched.isEmpty()
        if not none_kept:
            _write_run(kept, root)
        merge_runs(spark, root, batches, fan_in)
        if none_kept:
            return
        months = [(r.annee, r.mois) for r in touched.select("annee", "mois").distinct().collect()]
        rows = read_months(spark, root, months, batches, fan_in).join(touched, GROUP_KEYS, "left_semi")
        fresh = district_stats_monthly(rows.drop(*RUN_KEYS), rules)
        previous = read_stream_stats(spark, root)
        untouched = previous.join(touched, GROUP_KEYS, "left_anti")
        versioned.publish(untouched.unionByName(fresh).select(*DISTRICT_STATS_COLUMNS), _stats_root(root))
    finally:
        touched.unpersist()
        kept.unpersist()


def start_district_stats_stream(
    raw_stream: DataFrame,
    root: str,
    checkpoint: str,
    rules: MarketRules = DEFAULT_RULES,
    available_now: bool = True,
    fan_in: int = FAN_IN,
) -> StreamingQuery:
    """Start the stream; a restart needs the same ``fan_in``. Its statistics are read with :func:`read_stream_stats`."""
    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: update_batch(df, batch_id, root, rules, fan_in)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
