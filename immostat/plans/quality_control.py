"""Quality-control job: profile, log the attempt, then pass or fail the run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from immostat.functions.timestamps import timestamp_literal
from immostat.operators.quality import enforce_gate, gate, quality_profile
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import MUTATION_COLUMNS, QUALITY_LOG_SCHEMA
from immostat.sources.versioned import append

log = logging.getLogger(__name__)

PROFILE_COLUMNS = ["nb_total", "nb_valides", "taux_validite", "nb_prix_aberrant", "nb_surface_aberrante", "nb_doublons"]


def log_row(profile: DataFrame, run_ts: datetime) -> DataFrame:
    """The quality-log row of a profile, stamped with the run time."""
    return profile.select(timestamp_literal(run_ts).alias("date_run"), *PROFILE_COLUMNS)


def append_quality_log(profile: DataFrame, log_root: str, run_ts: datetime) -> None:
    """Append the run's quality figures as one row; stored rows are never rewritten."""
    append(log_row(profile, run_ts).coalesce(1), log_root)


def read_quality_log(spark, log_root: str) -> DataFrame:
    return spark.read.schema(QUALITY_LOG_SCHEMA).parquet(log_root)


def quality_control(
    raw: DataFrame,
    log_root: str,
    run_ts: datetime,
    rules: MarketRules = DEFAULT_RULES,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Profile the batch, append the log row, then decide.

    The profile is computed once and kept as a one-row local frame, so the
    logged row and the decision are the same figures. Returns the profile with
    ``passed``; raises :class:`QualityGateError` after logging when the rate
    is below the threshold and ``raise_on_failure`` is set.
    """
    spark = raw.sparkSession
    columns = [c for c in MUTATION_COLUMNS if c in raw.columns] or raw.columns
    row = quality_profile(raw, rules, columns).first()
    profile = spark.createDataFrame([tuple(row[c] for c in PROFILE_COLUMNS)], _profile_schema())
    append_quality_log(profile, log_root, run_ts)
    decided = gate(profile, rules)
    decision = decided.first()
    log.info("quality profile: %s", decision.asDict())
    if raise_on_failure:
        enforce_gate(decision, rules)
    return decided


def _profile_schema() -> T.StructType:
    return T.StructType([f for f in QUALITY_LOG_SCHEMA.fields if f.name != "date_run"])
