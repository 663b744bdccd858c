"""Steps that replace or hand on stored tables, and reports on them."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from immostat.operators.district_stats import stored_price_audit
from immostat.plans import market, runs
from immostat.schemas import TREND_SCHEMA


def test_later_runs_read_and_extend_the_compacted_history(spark, scratch):
    root = f"{scratch}/history"

    def row(price, day):
        values = {"arrondissement": 1, "annee": 2023, "mois": 1, "prix_courant": Decimal(price), "created_at": datetime(2024, 1, day)}
        return tuple(values.get(f.name) for f in TREND_SCHEMA.fields)

    spark.createDataFrame([row(100, 1), row(110, 2)], TREND_SCHEMA).write.parquet(root)
    assert [r.prix_courant for r in market.compact_trend_history(spark, root).collect()] == [110]
    stored = spark.createDataFrame(
        [("75001", 1, 2023, 1, Decimal(120))],
        "code_postal string, arrondissement int, annee int, mois int, prix_m2_median decimal(10,2)",
    )
    market.append_trends(stored, root, 2023, datetime(2024, 1, 3))
    assert sorted(r.prix_courant for r in market.read_trend_history(spark, root).collect()) == [110, 120]
    assert [r.prix_courant for r in market.compact_trend_history(spark, root).collect()] == [120]


def test_audit_names_each_kind_of_difference(spark):
    schema = (
        "code_postal string, annee int, mois int, prix_m2_median decimal(10,2), prix_m2_min decimal(10,2), "
        "prix_m2_max decimal(10,2), nb_transactions bigint"
    )
    one = Decimal(1)
    stored = [("75001", 2023, 1, one, one, one, 1), ("75002", 2023, 1, None, one, one, 1), ("75003", 2023, 1, None, None, None, None)]
    computed = [("75001", 2023, 1, one, one, one, 1), ("75002", 2023, 1, one, one, one, 1), ("75004", 2023, 1, one, one, one, 1)]
    found = stored_price_audit(spark.createDataFrame(stored, schema), spark.createDataFrame(computed, schema))
    assert {r.code_postal: r.status for r in found.collect()} == {
        "75001": "equal", "75002": "outdated", "75003": "unsupported", "75004": "missing"
    }


def test_jobs_over_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    audit = {r.status: r["count"] for r in runs.run_stored_price_audit(spark, folder).groupBy("status").count().collect()}
    computed = runs.run_district_stats_monthly(spark, folder).count()
    assert sum(n for status, n in audit.items() if status != "unsupported") == computed
    assert runs.run_quality_control(spark, folder).first().passed
    manifest = runs.run_delivery_lake_manifest(spark, folder)
    assert manifest.count() == manifest.select("annee", "dept").distinct().count() > 0
