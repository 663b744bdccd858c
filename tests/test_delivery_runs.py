"""Runs over files that deliver years again, records of several lines, and sales as a whole."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from immostat.operators.whole_sales import sale_unit_prices
from immostat.plans import load, runs


def _rows(df):
    return Counter(map(str, df.collect()))


def test_every_version_stays_readable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{folder}/redelivered_lines.parquet")
    stored = spark.read.parquet(f"{folder}/prix_m2_arrondissement.parquet")
    found = runs.run_district_price_history_versions(spark, folder)
    last = lines.select("file_name").distinct().count()
    assert {r.version for r in found.select("version").distinct().collect()} == set(range(last + 1))
    table = found.drop("version", "file_name")
    assert _rows(table.where("version = 0")) == _rows(load.conform_district_table(stored))
    assert _rows(table.where(f"version = {last}")) == _rows(load.replay_deliveries(stored, lines))


def test_sale_of_several_flats_has_one_price(spark):
    columns = ["id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_postal", "type_local", "surface_reelle_bati", "nom_commune"]
    flat = ("s1", "2023-01-02", "Vente", "600000", "75001", "Appartement", "20", "Paris")
    other, cellar = (*flat[:6], "40", "Paris"), (*flat[:5], "Dépendance", None, "Paris")
    house = ("s2", *flat[1:5], "Maison", "90", "Paris")
    raw = spark.createDataFrame([flat, flat, other, cellar, cellar, house], ", ".join(f"{c} string" for c in columns))
    (sale,) = sale_unit_prices(raw).collect()
    assert (sale.id_mutation, sale.flats, sale.sale_lines, sale.surface_totale, sale.prix_m2) == ("s1", 2, 3, 60, 10000)
