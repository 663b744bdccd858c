"""Load jobs: merge district aggregates into the stored district price table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from immostat.operators.cleaning import clean_sales
from immostat.operators.district_stats import DISTRICT_STATS_FIXED_SQL
from immostat.operators.merge import check_batch_keys, keyed_merge
from immostat.operators.ordered_stats import group_stats
from immostat.functions.rounding import half_up
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import DISTRICT_KEYS, DISTRICT_MEASURES, DISTRICT_PRICES_SCHEMA
from immostat.sources import versioned
from immostat.plans.landing import record_applied_files
from immostat.sources.delivered import parse_lines


def conform_district_batch(batch: DataFrame) -> DataFrame:
    """Round and type a batch of district aggregates to the stored table's schema."""
    cols = []
    for f in DISTRICT_PRICES_SCHEMA.fields:
        if f.name == "updated_at":
            continue
        c = F.col(f.name)
        if f.dataType.typeName() == "decimal":
            c = F.round(c, f.dataType.scale)
        cols.append(c.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def conform_district_table(stored: DataFrame) -> DataFrame:
    """A stored district table with the declared column types and order."""
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DISTRICT_PRICES_SCHEMA.fields])


def merge_district_batch(target: DataFrame, batch: DataFrame, run_ts: datetime, check: bool = True) -> DataFrame:
    """Target after merging a district batch on (code_postal, annee, mois).

    Matched keys keep their district number and take the batch's six
    measures (nulls included) with ``updated_at`` = run time; new keys are
    inserted; other stored keys are unchanged.
    """
    batch = conform_district_batch(batch)
    if check:
        check_batch_keys(batch, DISTRICT_KEYS)
    return keyed_merge(
        conform_district_table(target), batch, DISTRICT_KEYS, DISTRICT_MEASURES, run_ts, keep_columns=["arrondissement"]
    )


def upsert_district_prices(spark: SparkSession, table_root: str, batch: DataFrame, run_ts: datetime) -> int:
    """Merge a batch into the versioned district table and publish the result as one new version.

    Returns the rows processed (inserts plus updates = the batch's rows). The
    previous version stays readable until the new one is committed. Merges that run at the same time all survive.
    """
    # Stored first: the key check, the count and the merge all read it.
    batch_root = f"{table_root}_batches"
    batch = versioned.read_version(spark, batch_root, versioned.publish(conform_district_batch(batch), batch_root))
    check_batch_keys(batch, DISTRICT_KEYS)
    versioned.update(spark, table_root, lambda target: merge_district_batch(target, batch, run_ts, check=False))
    return batch.count()


def initialise_table(df: DataFrame, table_root: str) -> None:
    """Publish ``df`` as the first version of a district table (types conformed)."""
    versioned.publish(conform_district_table(df), table_root)


def _money(c):
    return half_up(c, 2, 10)


def file_district_batches(lines: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Monthly district aggregates of every delivered file separately.

    One exact-statistics pass groups by (file, district, year, month), so all
    files are aggregated together rather than one job per file. Rows carry
    ``file_name`` and the file's ``delivered_at`` as ``updated_at``.
    """
    parsed = parse_lines(lines)
    clean = clean_sales(parsed, rules, carry=["file_name", "delivered_at"]).where(
        F.col("date_mutation").isNotNull()
    )
    dated = clean.withColumns({"annee": F.year("date_mutation"), "mois": F.month("date_mutation")})
    keys = ["file_name", "delivered_at", "arrondissement", "annee", "mois"]
    stats = group_stats(dated, keys, "prix_m2", ["surface_reelle_bati"])
    return stats.select(
        "file_name",
        F.format_string("%05d", F.lit(rules.district_base) + F.col("arrondissement")).alias("code_postal"),
        F.col("arrondissement").cast("int").alias("arrondissement"),
        F.col("annee").cast("int").alias("annee"),
        F.col("mois").cast("int").alias("mois"),
        _money(F.col("value_sum") / F.col("n")).alias("prix_m2_moyen"),
        _money(F.col("median_exact")).alias("prix_m2_median"),
        _money(F.col("value_min")).alias("prix_m2_min"),
        _money(F.col("value_max")).alias("prix_m2_max"),
        F.col("n").cast("bigint").alias("nb_transactions"),
        _money(F.col("sum_surface_reelle_bati") / F.col("n")).alias("surface_moyenne"),
        F.col("delivered_at").cast("timestamp_ntz").alias("updated_at"),
    )


def last_file_per_key(batches: DataFrame) -> DataFrame:
    """For each district key, the aggregates of the last delivered file whose batch holds it."""
    cols = [c for c in batches.columns if c != "file_name"]
    order = F.struct(F.col("updated_at"), F.col("file_name"), F.struct(*[F.col(c) for c in cols]).alias("_row"))
    best = batches.groupBy(*DISTRICT_KEYS).agg(F.max(order).alias("_best"))
    return best.select("_best._row.*")


def replay_deliveries(target: DataFrame, lines: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Stored table after merging every file's monthly aggregates in delivery order.

    Each key ends with the measures of the last file containing it, stamped
    with that file's delivery time; keys no file touches keep their row. This
    is computed as one merge of the per-key winners.
    """
    winners = last_file_per_key(file_district_batches(lines, rules))
    return keyed_merge(
        conform_district_table(target),
        winners,
        DISTRICT_KEYS,
        DISTRICT_MEASURES,
        None,
        keep_columns=["arrondissement"],
    )


def publish_each_delivery(
    spark: SparkSession, table_root: str, lines: DataFrame, rules: MarketRules = DEFAULT_RULES
) -> list[str]:
    """Merge each file's monthly aggregates in delivery order, one published version per file; their names.

    The aggregates of all files are computed and stored together; a file without any publishes an equal version.
    """
    files = lines.groupBy("file_name").agg(F.max("delivered_at").alias("at")).orderBy("at", "file_name").collect()
    batch_root = f"{table_root}_batches"
    batches = versioned.read_version(spark, batch_root, versioned.publish(file_district_batches(lines, rules), batch_root))

    def merged(target: DataFrame, batch: DataFrame) -> DataFrame:
        target = conform_district_table(target)
        return keyed_merge(target, batch, DISTRICT_KEYS, DISTRICT_MEASURES, None, keep_columns=["arrondissement"])

    for file in files:
        batch = batches.where(F.col("file_name") == file.file_name)
        versioned.update(spark, table_root, lambda target, batch=batch: merged(target, batch))
    return [file.file_name for file in files]


def replay_deliveries_job(
    spark: SparkSession, table_root: str, lines: DataFrame, progress_log: str, rules: MarketRules = DEFAULT_RULES
) -> int:
    """Merge the files not yet recorded in ``progress_log`` and publish one new table version.

    Completed files are appended to the progress log after the version is
    committed, so a restart skips them; a stop between the two only replays
    files whose merge gives the same rows again. Returns the files merged.
    """
    try:
        done = spark.read.parquet(progress_log).select("file_name").distinct()
        pending = lines.join(done, "file_name", "left_anti")
    except AnalysisException:
        pending = lines
    n_files = pending.select("file_name").distinct().count()
    if n_files == 0:
        return 0
    versioned.update(spark, table_root, lambda target: replay_deliveries(target, pending, rules))
    record_applied_files(pending, progress_log)
    return n_files


# DuckDB statements of the district upsert over ``mutations`` and ``prix_m2_arrondissement``.
UPSERT_ROWS_PROCESSED_SQL = f"""WITH batch AS ({DISTRICT_STATS_FIXED_SQL})
SELECT COUNT(*) FILTER (WHERE t.code_postal IS NULL) AS inserted,
       COUNT(*) FILTER (WHERE t.code_postal IS NOT NULL) AS updated,
       COUNT(*) AS rows_processed
FROM batch b
LEFT JOIN (SELECT DISTINCT code_postal, annee, mois FROM prix_m2_arrondissement) t
  ON t.code_postal = b.code_postal AND t.annee = b.annee AND t.mois = b.mois"""

MERGED_DISTRICT_PRICES_SQL = f"""WITH batch AS ({DISTRICT_STATS_FIXED_SQL})
SELECT COALESCE(t.code_postal, b.code_postal) AS code_postal,
       COALESCE(t.arrondissement, b.arrondissement) AS arrondissement,
       COALESCE(t.annee, b.annee) AS annee, COALESCE(t.mois, b.mois) AS mois,
       CASE WHEN b.code_postal IS NULL THEN t.prix_m2_moyen ELSE b.prix_m2_moyen END AS prix_m2_moyen,
       CASE WHEN b.code_postal IS NULL THEN t.prix_m2_median ELSE b.prix_m2_median END AS prix_m2_median,
       CASE WHEN b.code_postal IS NULL THEN t.prix_m2_min ELSE b.prix_m2_min END AS prix_m2_min,
       CASE WHEN b.code_postal IS NULL THEN t.prix_m2_max ELSE b.prix_m2_max END AS prix_m2_max,
       CASE WHEN b.code_postal IS NULL THEN t.nb_transactions ELSE b.nb_transactions END AS nb_transactions,
       CASE WHEN b.code_postal IS NULL THEN t.surface_moyenne ELSE b.surface_moyenne END AS surface_moyenne
FROM prix_m2_arrondissement t
FULL OUTER JOIN batch b ON t.code_postal = b.code_postal AND t.annee = b.annee AND t.mois = b.mois"""
