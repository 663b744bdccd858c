"""A price too large for the stored type leaves its own figure out, not the whole run."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from immostat.operators.district_stats import DISTRICT_STATS_FIXED_SQL
from immostat.plans import runs
from immostat.schemas import MUTATION_COLUMNS
from tests.compare import assert_same_rows

JOBS = [
    runs.run_approx_district_medians,
    runs.run_backfill_district_history,
    runs.run_district_stats_fixed,
    runs.run_district_stats_monthly,
    runs.run_process_paris_apartments,
    runs.run_stream_district_stats_monthly,
    runs.run_upsert_district_prices,
]


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Tables with three made-up sales, one of them at 120 million euros per m²."""
    root = tmp_path_factory.mktemp("large_prices")
    sale = {"date_mutation": "2023-01-10", "nature_mutation": "Vente", "type_local": "Appartement", "code_postal": "75003", "surface_reelle_bati": "10"}
    sales = [{**sale, "id_mutation": f"2023-{i}", "valeur_fonciere": price} for i, price in enumerate(["100000", "110000", "1200000000"])]
    pq.write_table(pa.Table.from_pylist(sales, pa.schema([(c, pa.string()) for c in MUTATION_COLUMNS])), root / "mutations.parquet")
    for name in ("prix_m2_arrondissement", "qualite_runs", "stats_marche"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", root / f"{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_statistics_leave_out_the_figure_only(spark, folder, job):
    found = job(spark, folder).where("code_postal = '75003' and annee = 2023 and mois = 1").first()
    assert (found.prix_m2_median, found.prix_m2_min, found.prix_m2_max) == (Decimal(11000), Decimal(10000), None)
    assert (found.nb_transactions, found.surface_moyenne, found.prix_m2_moyen) == (3, Decimal(10), Decimal(40007000))


def test_statement_leaves_out_the_same(spark, folder):
    assert_same_rows(runs.run_district_stats_fixed(spark, folder), folder, DISTRICT_STATS_FIXED_SQL)


def test_daily_run_reports_the_year(spark, folder):
    assert runs.run_daily_market(spark, folder).count() == 20


def test_quality_control_passes(spark, folder):
    assert runs.run_quality_control(spark, folder).first().passed


def test_audit_after_a_backfill_finds_no_difference(spark, folder, scratch):
    runs.run_backfill_district_history(spark, folder).write.parquet(f"{scratch}/prix_m2_arrondissement.parquet")
    shutil.copyfile(f"{folder}/mutations.parquet", f"{scratch}/mutations.parquet")
    audit = runs.run_stored_price_audit(spark, scratch)
    assert {r.status for r in audit.select("status").distinct().collect()} == {"equal", "unsupported"}
