"""Physical plans: pushed filters, pruned partitions, no Python in the hot paths, and guards."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F
from immostat.operators.quality import duplicate_count, duplicate_groups
from immostat.operators.whole_sales import single_flats
from immostat.plans import runs
from immostat.plans.market import append_trends, read_trend_history
from immostat.plans.transform import process_sales
from immostat.sources import versioned
from immostat.streaming.district_stats import read_months, update_batch


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_pushes_filters_and_prunes_columns(spark, data_root):
    plan = _plan(runs.run_clean_sales(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(type_local), IsNotNull(nature_mutation), EqualTo(type_local,Appartement)" in plan
    scan = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "adresse_nom_voie" not in scan and "latitude" not in scan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_statistics_run_without_python(spark, data_root):
    for job in (runs.run_district_stats_monthly, runs.run_national_monthly_evolution, runs.run_csv_tolerant_scan):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_batch_without_postal_column_gives_empty_aggregates(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/mutations.parquet").drop("code_postal")
    result = process_sales(raw)
    assert result.districts.count() == 0
    g = result.global_stats.first()
    assert (g.prix_median_global, g.total_transactions) == (None, 0)
    assert result.funnel.first().rows_parsed == raw.count()


def test_transform_stores_what_the_next_steps_read(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/mutations.parquet")
    for lines, some in ((raw, True), (raw.withColumn("type_local", F.lit("Maison")), False)):
        process_sales(lines, store=scratch)
        stored = {n: versioned.read_current(spark, f"{scratch}/{n}") for n in ("clean", "districts", "global_stats", "funnel")}
        counts = stored["funnel"].first()
        assert (counts.rows_parsed, counts.rows_kept) == (raw.count(), stored["clean"].count())
        assert stored["global_stats"].first().total_transactions == counts.rows_kept
        assert (counts.rows_kept > 0) == (stored["districts"].count() > 0) == some


def test_trend_history_replace_year_keeps_one_copy(spark, data_root, scratch):
    stored = spark.read.parquet(f"{data_root}/sf0.001/prix_m2_arrondissement.parquet")
    for hour in (6, 7):
        append_trends(stored, f"{scratch}/h", 2023, dt.datetime(2024, 1, 1, hour), mode="replace_year")
    hist = read_trend_history(spark, f"{scratch}/h")
    assert hist.count() == stored.where("annee = 2023").count()
    assert {r.created_at.hour for r in hist.collect()} == {7}


def test_statistics_stream_reads_touched_months_only(spark, data_root, scratch):
    batch = spark.read.parquet(f"{data_root}/sf0.001/mutations.parquet")
    update_batch(batch, 0, scratch)
    files = read_months(spark, scratch, [(2023, 5), (2023, 6)], 1).inputFiles()
    assert {f.split("/annee=")[1].rsplit("/", 1)[0] for f in files} == {
        "2023/mois=5/level=0/run=0", "2023/mois=6/level=0/run=0"
    }


def test_quality_profile_reads_the_batch_once(spark, data_root):
    plan = _plan(runs.run_quality_profile(spark, f"{data_root}/sf0.001"))
    assert plan.count("ReadSchema:") == 1


def test_records_of_several_lines_are_found_in_linear_time(spark, data_root):
    plan = _plan(runs.run_csv_quoted_breaks_scan(spark, f"{data_root}/sf0.001"))
    # A frame from the next row to the last is summed anew for every row.
    assert "Window" in plan and "1, unboundedfollowing" not in plan


def _paris_flats(spark, folder):
    return single_flats(spark.read.parquet(f"{folder}/mutations.parquet"))


def _flats_anywhere(spark, folder):
    return single_flats(spark.read.parquet(f"{folder}/mutations.parquet"), anywhere=True)


@pytest.mark.parametrize(
    "job",
    [
        _paris_flats,
        runs.run_sale_unit_prices,
        _flats_anywhere,
        runs.run_quality_profile,
        runs.run_duplicate_count,
    ],
)
def test_lines_are_compared_without_moving_their_text(spark, data_root, job):
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(job(spark, f"{data_root}/sf0.001")))
    assert moved and not any("adresse_nom_voie" in columns for columns in moved)


def test_only_lines_with_a_repeated_hash_are_grouped_whole(spark, data_root):
    plan = _plan(runs.run_duplicate_groups(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin LeftSemi" in plan


def test_copies_are_lines_equal_in_every_column(spark):
    # Made-up lines that differ only in where a null or a separator stands.
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("1:a", "-"), ("1", ":a-"), ("-", None), (None, "-")]
    df = spark.createDataFrame(rows + [("a", None)] * 2, "x string, y string")
    assert duplicate_count(df).first().nb_doublons == 2
    assert [tuple(r) for r in duplicate_groups(df).collect()] == [("a", None, 3)]
