"""Whole jobs: landing, versioned tables, replays and the daily run with resume and a failing gate."""

from __future__ import annotations

import datetime as dt
import statistics
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from immostat.operators.quality import QualityGateError
from immostat.plans import daily
from immostat.plans.daily import daily_run
from immostat.plans.load import initialise_table, replay_deliveries
from immostat.plans.warehouse import Warehouse
from immostat.sources import versioned
from tests import brute_force as B

T0 = dt.datetime(2024, 7, 1, 6, 0)


def _multiset(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_replay_carries_the_last_file_measures(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/landed_lines.parquet")
    target = spark.read.parquet(f"{data_root}/sf0.01/prix_m2_arrondissement.parquet")
    rows = [(r.file_name, r.line_no, r.delivered_at, r.line) for r in lines.collect()]
    parsed, _, _, _ = B.parse_files(rows)
    at = {f: d for f, _, d, _ in rows}
    groups = {}
    for (f, n), rec in parsed.items():
        d = B.iso_date(rec["date_mutation"])
        if not B.kept(rec) or d is None:
            continue
        cp = B.postal(rec["code_postal"])
        groups.setdefault((f, cp, d.year, d.month), []).append(
            (B.number(rec["valeur_fonciere"]) / B.number(rec["surface_reelle_bati"]), B.number(rec["surface_reelle_bati"])))
    last = {}
    for (f, cp, y, m), vals in groups.items():
        if (cp, y, m) not in last or (at[f], f) > (at[last[(cp, y, m)][0]], last[(cp, y, m)][0]):
            last[(cp, y, m)] = (f, vals)
    merged = {(r.code_postal, r.annee, r.mois): r for r in replay_deliveries(target, lines).collect()}
    assert len(merged) == len({(r.code_postal, r.annee, r.mois) for r in target.collect()} | set(last))
    cents = lambda x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    for key, (f, vals) in last.items():
        r = merged[key]
        prices = [p for p, _ in vals]
        assert r.updated_at == at[f]
        assert r.nb_transactions == len(vals)
        assert r.prix_m2_median == cents(statistics.median(prices))
        assert r.prix_m2_min == cents(min(prices)) and r.prix_m2_max == cents(max(prices))


def test_versioned_table_keeps_previous_version_until_commit(spark, scratch):
    root = f"{scratch}/t"
    df = spark.createDataFrame([(1,)], "x int")
    assert versioned.publish(df, root) == 1
    # Rows written to a version folder without a commit record stay invisible.
    spark.createDataFrame([(2,)], "x int").write.parquet(versioned.version_path(root, 2))
    assert versioned.version_path(root, 2) != versioned.version_path(root, 2)
    assert [r.x for r in versioned.read_current(spark, root).collect()] == [1]
    assert versioned.publish(spark.createDataFrame([(3,)], "x int"), root) == 2
    assert [r.x for r in versioned.read_current(spark, root).collect()] == [3]


def test_merges_at_the_same_time_both_survive(spark, scratch):
    root, others = f"{scratch}/t", [2, 3]
    versioned.publish(spark.createDataFrame([(1,)], "x int"), root)

    def add(x):
        def change(df):
            # Another writer commits while this one is still at work.
            if others:
                other = others.pop()
                versioned.update(spark, root, lambda df: df.union(spark.createDataFrame([(other,)], "x int")))
            return df.union(spark.createDataFrame([(x,)], "x int"))

        return change

    assert versioned.update(spark, root, add(4)) == 4
    assert sorted(r.x for r in versioned.read_current(spark, root).collect()) == [1, 2, 3, 4]
    counts = {r.version: r["count"] for r in versioned.read_versions(spark, root).groupBy("version").count().collect()}
    assert counts == {1: 1, 2: 2, 3: 3, 4: 4}


def test_many_writers_lose_no_merge(spark, scratch):
    root = f"{scratch}/t"
    versioned.publish(spark.createDataFrame([(0,)], "x int"), root)
    with ThreadPoolExecutor(4) as pool:
        added = [pool.submit(versioned.update, spark, root, lambda df, x=x: df.union(df.sparkSession.createDataFrame([(x,)], "x int"))) for x in range(1, 9)]
        assert sorted(a.result() for a in added) == list(range(2, 10))
    assert sorted(r.x for r in versioned.read_current(spark, root).collect()) == list(range(9))


def _seed(spark, data_root, wh):
    initialise_table(spark.read.parquet(f"{data_root}/sf0.01/prix_m2_arrondissement.parquet"), wh.district_prices)
    spark.read.parquet(f"{data_root}/sf0.01/qualite_runs.parquet").write.parquet(wh.quality_log)
    spark.read.parquet(f"{data_root}/sf0.01/stats_marche.parquet").write.parquet(wh.trend_history)


def test_daily_run_resumes_without_repeating_steps(spark, data_root, scratch):
    wh = Warehouse(scratch)
    _seed(spark, data_root, wh)
    batch = spark.read.parquet(f"{data_root}/sf0.01/mutations.parquet")
    report = _multiset(daily_run(spark, batch, wh, "run1", T0, 2023))
    version = versioned.current_version(spark, wh.district_prices)
    counts = versioned.read_current(spark, f"{wh.transform}/funnel").first()
    assert counts.rows_parsed == batch.count()
    assert versioned.read_current(spark, f"{wh.transform}/global_stats").first().total_transactions == counts.rows_kept > 0
    logged = spark.read.parquet(wh.quality_log).count()
    trends = spark.read.parquet(wh.trend_history).count()
    assert _multiset(daily_run(spark, batch, wh, "run1", T0, 2023)) == report
    assert versioned.current_version(spark, wh.district_prices) == version
    assert spark.read.parquet(wh.quality_log).count() == logged
    assert spark.read.parquet(wh.trend_history).count() == trends
    assert spark.sql("SELECT COUNT(*) AS n FROM evolution_mensuelle").first().n > 0


def test_daily_run_restarted_later_stores_its_trends_once(spark, data_root, scratch, monkeypatch):
    wh = Warehouse(scratch)
    _seed(spark, data_root, wh)
    batch = spark.read.parquet(f"{data_root}/sf0.01/mutations.parquet")

    def stop(spark, state, step, status="done", mark=daily._mark):
        if step == "trends":
            raise KeyboardInterrupt  # the rows are written, the step is not yet marked
        mark(spark, state, step, status)

    with monkeypatch.context() as stopping, pytest.raises(KeyboardInterrupt):
        stopping.setattr(daily, "_mark", stop)
        daily_run(spark, batch, wh, "run1", T0, 2023)
    stored = _multiset(spark.read.parquet(wh.trend_history))
    daily_run(spark, batch, wh, "run1", T0 + dt.timedelta(minutes=5), 2023)
    assert _multiset(spark.read.parquet(wh.trend_history)) == stored


def test_daily_run_with_failing_gate_logs_and_skips_the_upsert(spark, data_root, scratch):
    wh = Warehouse(scratch)
    _seed(spark, data_root, wh)
    batch = spark.read.parquet(f"{data_root}/sf0.01/mutations.parquet").withColumn("type_local", F.lit("Maison"))
    logged = spark.read.parquet(wh.quality_log).count()
    with pytest.raises(QualityGateError):
        daily_run(spark, batch, wh, "run1", T0, 2023)
    assert spark.read.parquet(wh.quality_log).count() == logged + 1
    assert versioned.current_version(spark, wh.district_prices) == 1
    report = spark.read.parquet(f"{wh.run_state('run1')}/report")
    assert report.count() == 20
