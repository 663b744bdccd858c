"""Semantics of the statistics, merge, gate, trend and report operators on small built frames."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from immostat.functions.rounding import half_up
from immostat.operators.district_stats import district_stats_monthly, district_stats_monthly_approx
from immostat.operators.merge import BatchKeyError, check_batch_keys, keyed_merge, merge_counts
from immostat.operators.ordered_stats import group_stats
from immostat.operators.quality import QualityGateError, enforce_gate, quality_gate, quality_run_history
from immostat.operators.ranking import market_ranking, report_lines
from immostat.operators.trends import compact_history, price_variations, variation_alerts, variation_alerts_latest
from immostat.schemas import DISTRICT_PRICES_SCHEMA

T0 = dt.datetime(2024, 7, 1, 6, 0, 0, 123456)


def test_group_stats_exact_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with a third of the rows, many repeated values, a null key and small groups.
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([1.5, 2.5, 2.5, 7.0]))))
    for g in ["a", "b", None]:
        for _ in range(rng.randint(1, 40)):
            rows.append((g, rng.uniform(-5, 5)))
    rows.append(("one", 3.25))
    rows.append(("skip", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in group_stats(df, ["g"], "v").collect()}
    for g in ["hot", "a", "b", None, "one"]:
        vals = [v for k, v in rows if k == g and v is not None]
        r = got[g]
        assert r.n == len(vals)
        assert r.value_median == pytest.approx(float(np.median(vals)), abs=1e-12)
        assert (r.value_min, r.value_max) == (min(vals), max(vals))
        assert r.value_sum == pytest.approx(sum(vals))
    assert "skip" not in got


def test_group_stats_without_keys_and_empty_input(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (10.0,)], "v double")
    r = group_stats(df, [], "v").first()
    assert (r.n, r.value_median, r.value_min, r.value_max) == (4, 3.0, 1.0, 10.0)
    e = group_stats(df.where("v > 100"), [], "v").first()
    assert (e.n, e.value_median, e.value_sum) == (0, None, None)


def test_approx_median_lies_near_the_middle(spark):
    rng = random.Random(3)
    rows = [("75011", "2023-05-%02d" % rng.randint(1, 28), rng.uniform(3000, 20000)) for _ in range(2000)]
    rows += [("75012", "2023-05-01", 5000.0), ("75012", "2023-05-02", 9000.0)]
    clean = spark.createDataFrame(rows, "code_postal string, d string, prix_m2 double").select(
        "code_postal",
        F.expr("cast(code_postal as int) - 75000").alias("arrondissement"),
        F.to_date("d").alias("date_mutation"),
        "prix_m2",
        F.lit(50.0).alias("surface_reelle_bati"),
    )
    exact = {r.code_postal: r for r in district_stats_monthly(clean).collect()}
    approx = {r.code_postal: r for r in district_stats_monthly_approx(clean).collect()}
    for code, r in approx.items():
        vals = sorted(round(p, 2) for c, _, p in rows if c == code)
        n = len(vals)
        allowed = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(vals) if Decimal(str(v)).quantize(Decimal("0.01")) == r.prix_m2_median]
        assert any(abs(p - (n + 1) / 2) <= allowed for p in positions)
        e = exact[code]
        assert (r.prix_m2_moyen, r.prix_m2_min, r.prix_m2_max, r.nb_transactions) == (
            e.prix_m2_moyen, e.prix_m2_min, e.prix_m2_max, e.nb_transactions)


def _district_rows(spark, rows):
    return spark.createDataFrame(rows, DISTRICT_PRICES_SCHEMA)


def test_keyed_merge_updates_inserts_and_keeps(spark):
    old = dt.datetime(2020, 1, 1)
    target = _district_rows(spark, [
        ("75001", 1, 2023, 1, Decimal("1.00"), Decimal("1.00"), None, None, 1, None, old),
        ("75002", 2, 2023, 1, Decimal("2.00"), Decimal("2.00"), None, None, 2, None, old),
    ])
    batch = _district_rows(spark, [
        ("75002", 99, 2023, 1, None, Decimal("20.00"), None, None, 20, None, None),
        ("75003", 3, 2023, 1, Decimal("3.00"), Decimal("3.00"), None, None, 3, None, None),
    ]).drop("updated_at")
    measures = ["prix_m2_moyen", "prix_m2_median", "prix_m2_min", "prix_m2_max", "nb_transactions", "surface_moyenne"]
    keys = ["code_postal", "annee", "mois"]
    merged = {r.code_postal: r for r in keyed_merge(target, batch, keys, measures, T0, ["arrondissement"]).collect()}
    assert merged["75001"].updated_at == old and merged["75001"].prix_m2_moyen == Decimal("1.00")
    # A matched key keeps its district and takes the batch's measures, null included.
    assert merged["75002"].arrondissement == 2 and merged["75002"].prix_m2_moyen is None
    assert merged["75002"].nb_transactions == 20 and merged["75002"].updated_at == T0
    assert merged["75003"].arrondissement == 3 and merged["75003"].updated_at == T0
    c = merge_counts(target, batch, keys).first()
    assert (c.inserted, c.updated, c.rows_processed) == (1, 1, 2)
    again = keyed_merge(keyed_merge(target, batch, keys, measures, T0, ["arrondissement"]), batch, keys, measures, T0,
                        ["arrondissement"])
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.values()))


def test_batches_with_bad_keys_are_rejected(spark):
    rows = [("75001", 2023, 1), ("75001", 2023, 1)]
    with pytest.raises(BatchKeyError):
        check_batch_keys(spark.createDataFrame(rows, "code_postal string, annee int, mois int"), ["code_postal", "annee", "mois"])
    with pytest.raises(BatchKeyError):
        check_batch_keys(spark.createDataFrame([(None, 2023, 1)], "code_postal string, annee int, mois int"),
                         ["code_postal", "annee", "mois"])


@pytest.mark.parametrize("kept,total,passes", [(1, 1000, True), (1, 1001, False), (0, 0, False)])
def test_gate_threshold_is_in_percent(spark, kept, total, passes):
    good = ("Vente", "Appartement", "75001", "50", "500000")
    bad = ("Vente", "Maison", "75001", "50", "500000")
    rows = [good] * kept + [bad] * (total - kept)
    df = spark.createDataFrame(rows, "nature_mutation string, type_local string, code_postal string, "
                                     "surface_reelle_bati string, valeur_fonciere string")
    decision = quality_gate(df).first()
    assert decision.passed is passes
    if not passes:
        with pytest.raises(QualityGateError):
            enforce_gate(decision)


def test_run_history(spark):
    rows = [(dt.datetime(2024, 1, 1, 6), 0.05), (dt.datetime(2024, 1, 1, 6, 5), 0.05), (dt.datetime(2024, 1, 2, 6), 12.0)]
    h = {r.run_date: r for r in quality_run_history(spark.createDataFrame(rows, "date_run timestamp_ntz, taux_validite double")).collect()}
    assert (h[dt.date(2024, 1, 1)].attempts, h[dt.date(2024, 1, 1)].failed_attempts, h[dt.date(2024, 1, 1)].passed) == (2, 2, False)
    assert h[dt.date(2024, 1, 2)].passed


def test_variations_skip_gaps_and_null_on_zero(spark):
    rows = [
        ("75001", 1, 2022, 12, None, Decimal("100.00"), None, None, 1, None, None),
        ("75001", 1, 2023, 1, None, Decimal("0.00"), None, None, 1, None, None),
        ("75001", 1, 2023, 3, None, Decimal("10.00"), None, None, 1, None, None),
        ("75001", 1, 2023, 4, None, Decimal("10.20"), None, None, 1, None, None),
    ]
    stored = _district_rows(spark, rows)
    v = {r.mois: r for r in price_variations(stored, 2023).collect()}
    assert v[1].prix_precedent is None
    assert v[3].prix_precedent == Decimal("0.00") and v[3].variation_pct is None
    assert v[4].variation_pct == Decimal("2.00")
    allv = {(r.annee, r.mois): r for r in price_variations(stored).collect()}
    assert allv[(2023, 1)].variation_pct == Decimal("-100.00")


def test_alerts_are_strict_and_latest_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        (1, None, None, Decimal("2.00"), 2023, 1, t1),
        (1, None, None, Decimal("-2.01"), 2023, 2, t1),
        (1, None, None, None, 2023, 3, t1),
        (2, None, None, Decimal("5.00"), 2023, 1, t1),
        (2, None, None, Decimal("1.00"), 2023, 1, t2),
        (3, None, None, Decimal("-7.00"), 2023, 1, t2),
        (3, None, None, Decimal("7.00"), 2023, 1, t2),
    ]
    hist = spark.createDataFrame(rows, "arrondissement int, prix_courant decimal(10,2), prix_precedent decimal(10,2), "
                                       "variation_pct decimal(18,2), annee int, mois int, created_at timestamp_ntz")
    assert sorted((r.arrondissement, r.variation_pct) for r in variation_alerts(hist).collect()) == [
        (1, Decimal("-2.01")), (2, Decimal("5.00")), (3, Decimal("-7.00")), (3, Decimal("7.00"))]
    latest = {(r.arrondissement, r.mois): r.variation_pct for r in variation_alerts_latest(hist).collect()}
    assert latest == {(1, 2): Decimal("-2.01"), (3, 1): Decimal("7.00")}
    compacted = compact_history(hist)
    assert compacted.count() == 5
    assert sorted(map(str, compact_history(compacted).collect())) == sorted(map(str, compacted.collect()))


def test_report_lines_round_half_to_even(spark):
    rows = [
        ("75001", 1, 2023, 1, Decimal("10001.50"), Decimal("10000.50"), None, None, 12, Decimal("36.65"), None),
        ("75002", 2, 2023, 2, None, None, None, None, None, None, None),
    ]
    lines = {r.rank: r.line for r in report_lines(market_ranking(_district_rows(spark, rows), 2023)).collect()}
    # Null medians rank first.
    assert lines[1] == "75002      | " + " " * 15 + " | " + " " * 15 + " | " + " " * 7 + " | " + " " * 8 + " m²"
    assert lines[2] == "75001      | " + "10000".rjust(15) + " | " + "10002".rjust(15) + " | " + "12".rjust(7) + " | " + "36.6".rjust(8) + " m²"


def test_medians_on_half_a_cent_round_away_from_zero(spark):
    # Made-up prices in cents: every group's two middle values are one cent apart.
    rng = random.Random(11)
    cents = [rng.randrange(100_000, 2_000_000) for _ in range(5000)]
    rows = [(i, (c + k) / 100) for i, c in enumerate(cents) for k in (0, 1)]
    stats = group_stats(spark.createDataFrame(rows, "g long, v double"), ["g"], "v")
    found = {r.g: r.m for r in stats.select("g", half_up(F.col("median_exact"), 2, 10).alias("m")).collect()}
    assert found == {i: Decimal(c + 1) / 100 for i, c in enumerate(cents)}
