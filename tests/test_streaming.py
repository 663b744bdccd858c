"""Streams give the batch results, across stops, restarts and repeated arrivals."""

from __future__ import annotations

import os
import shutil

from immostat.operators.cleaning import cleaned_table_rows
from immostat.operators.district_stats import district_stats_monthly
from immostat.operators.cleaning import clean_sales
from immostat.operators.quality import row_funnel
from immostat.streaming.district_stats import (
    read_months,
    read_stream_stats,
    runs_of,
    update_batch,
)


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` parquet files, one sub-write per part, and return their paths."""
    staging = folder + "_staging"
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _arrive(staging, files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staging, f), os.path.join(folder, f))


def test_runs_hold_every_batch_once():
    for fan_in in (2, 3, 16):
        for batches in range(1, 300):
            runs = runs_of(batches, fan_in)
            held = [b for level, a, z in runs for b in range(a * fan_in**level, (z + 1) * fan_in**level)]
            assert held == list(range(batches))
            assert all(z - a + 1 < fan_in for _, a, z in runs)


def test_district_stats_stream_merges_its_stored_rows(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/mutations.parquet")
    parts = raw.randomSplit([1.0] * 4, seed=5)
    nothing = raw.limit(0)
    # The third batch keeps no row, yet counts as one; the fourth is replayed after a stop.
    for batch_id, part in enumerate([parts[0], parts[1], nothing, parts[2], parts[2], parts[3]]):
        update_batch(part, batch_id - (batch_id > 3), scratch, fan_in=2)
    assert _multiset(read_stream_stats(spark, scratch)) == _multiset(district_stats_monthly(clean_sales(raw)))
    months = [(r.annee, r.mois) for r in read_stream_stats(spark, scratch).select("annee", "mois").distinct().collect()]
    rows = read_months(spark, scratch, months, 5, fan_in=2)
    assert {(r.level, r.run) for r in rows.select("level", "run").distinct().collect()} == {(2, 0), (0, 4)}
    dated = clean_sales(raw).where("date_mutation is not null")
    assert rows.count() == dated.count()
