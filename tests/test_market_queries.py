"""Postal-code repair, map tiles, price index and lake history, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from immostat.operators.comparable_sales import comparable_sales_estimate
from immostat.operators.price_index import quality_adjusted_index
from immostat.operators.price_map import price_map_tiles
from immostat.plans import runs
from tests import brute_force as B


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sales(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, [r.asDict() for r in spark.read.parquet(f"{folder}/mutations.parquet").collect()]


def _single_flats(rows, kept):
    """(code, date, price per m², area, longitude, latitude) of sales with one kept line; copies count once."""
    held = defaultdict(list)
    for r in {tuple(r.items()) for r in rows}:
        r = dict(r)
        if kept(r):
            held[r["id_mutation"]].append(r)
    for lines in held.values():
        if len(lines) == 1:
            r = lines[0]
            price, area, east, north = (B.number(r[c]) for c in ("valeur_fonciere", "surface_reelle_bati", "longitude", "latitude"))
            yield B.postal(r["code_postal"]), B.iso_date(r["date_mutation"]), price / area, area, east, north


def _anywhere(r):
    return B.kept({**r, "code_postal": "75001"})


def test_postal_codes_of_street_and_commune(spark, sales):
    folder, rows = sales
    valid = lambda r: (c := B.postal(r["code_postal"])) is not None and len(c) == 5 and c.isascii() and c.isdigit() and c != "00000"
    streets, communes = defaultdict(Counter), defaultdict(Counter)
    for r in filter(valid, rows):
        if r["code_commune"] is not None:
            communes[r["code_commune"]][B.postal(r["code_postal"])] += 1
            if r["adresse_code_voie"] is not None:
                streets[r["code_commune"], r["adresse_code_voie"]][B.postal(r["code_postal"])] += 1
    best = lambda counts: min(counts, key=lambda c: (-counts[c], c)) if counts else None
    expected = []
    for r in rows:
        if not valid(r):
            street, commune = best(streets.get((r["code_commune"], r["adresse_code_voie"]))), best(communes.get(r["code_commune"]))
            code = street or commune
            expected.append((r["id_mutation"], r["code_postal"], r["code_commune"], r["adresse_code_voie"], code,
                             "street" if street else "commune" if commune else None, B.kept({**r, "code_postal": code})))
    found = [tuple(r) for r in runs.run_postal_code_repair(spark, folder).collect()]
    assert Counter(found) == Counter(expected) and expected


def test_tiles_hold_their_sales(spark, sales):
    folder, rows = sales
    tiles = defaultdict(list)
    for _, _, price, _, east, north in _single_flats(rows, _anywhere):
        if east is not None and north is not None and -180 <= east < 180 and abs(north) <= 85:
            f = math.radians(north)
            for zoom in range(5, 15):
                n = 2**zoom
                y = n * (1 - math.log(math.tan(f) + 1 / math.cos(f)) / math.pi) / 2
                tiles[zoom, math.floor(n * (east + 180) / 360), math.floor(y)].append(price)
    found = {(r.zoom, r.x, r.y): (r.ventes, r.prix_m2_median) for r in runs.run_price_map_tiles(spark, folder).collect()}
    assert found == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in tiles.items()} and tiles


def _estimates(flats):
    """Compare every flat with every other one."""
    for i, code, day, price, x, y in flats:
        near = sorted(
            ((2 * (u - x)) ** 2 + (3 * (v - y)) ** 2, -d.toordinal(), j, p)
            for j, _, d, p, u, v in flats if 1 <= (day - d).days <= 365
        )[:10]
        yield i, (code, day, len(near), statistics.median(n[3] for n in near) if near else None)


@pytest.mark.parametrize("tile_rows", [40, 16_384])
def test_estimates_equal_all_comparisons(spark, tile_rows):
    # Made-up sales on a coarse grid, so that many distances are equal; a third of them in one building.
    rng = random.Random(6)
    flats = []
    for i in range(600):
        x, y = (2_350_000, 48_850_000) if i % 3 == 0 else (2_300_000 + 1000 * rng.randrange(60), 48_830_000 + 1000 * rng.randrange(40))
        flats.append((f"{rng.randrange(10**6)}-{i}", "75001", dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(1200)), float(rng.randrange(5, 15)), x, y))
    rows = [(i, c, d, p, x / 1e6, y / 1e6) for i, c, d, p, x, y in flats]
    rows += [("no date", "75001", None, 1.0, 2.3, 48.8), ("no place", "75001", dt.date(2021, 1, 1), 1.0, None, 48.8)]
    schema = "id_mutation string, code_postal string, date_mutation date, prix_m2 double, longitude double, latitude double"
    df = spark.createDataFrame(rows, schema)
    found = comparable_sales_estimate(df, tile_rows).collect()
    assert {r.id_mutation: (r.code_postal, r.date_mutation, r.comparables, r.prix_m2_estime) for r in found} == dict(_estimates(flats))
    assert len(found) == len(flats)
    assert comparable_sales_estimate(df.where("false"), tile_rows).count() == 0


def test_places_off_the_map(spark):
    rows = [(180.0, 0.0, 1.0), (-180.0, 85.0, 2.0), (0.0, 85.1, 3.0), (None, 1.0, 4.0), (-0.001, 0.001, 5.0)]
    found = price_map_tiles(spark.createDataFrame(rows, "longitude double, latitude double, prix_m2 double")).where("zoom = 5").collect()
    assert {(r.x, r.y, r.prix_m2_median) for r in found} == {(0, 0, 2.0), (15, 15, 5.0)}


def test_index_equals_a_full_regression(spark, sales):
    folder, rows = sales
    flats = [f for f in _single_flats(rows, B.kept) if f[1]]
    months, codes = sorted({(f[1].year, f[1].month) for f in flats}), sorted({f[0] for f in flats})
    design, price = np.zeros((len(flats), len(months) + len(codes) + 1)), np.zeros(len(flats))
    for i, (code, day, unit, area, *_) in enumerate(flats):
        design[i, months.index((day.year, day.month))] = design[i, len(months) + codes.index(code)] = 1
        design[i, -1], price[i] = math.log(area), math.log(unit)
    fit = np.linalg.lstsq(design, price, rcond=None)[0]
    # A month compares with the first one if their difference lies in the space that the rows span.
    _, sizes, span = np.linalg.svd(design, full_matrices=False)
    span = span[sizes > 1e-9 * sizes[0]]
    found = {(r.annee, r.mois): (r.ventes, r.indice) for r in runs.run_quality_adjusted_price_index(spark, folder).collect()}
    assert sorted(found) == months
    for i, month in enumerate(months):
        contrast = np.zeros(design.shape[1])
        contrast[i] += 1
        contrast[0] -= 1
        open_ = np.linalg.norm(contrast - span.T @ (span @ contrast)) > 1e-6
        expected = None if open_ else pytest.approx(100 * math.exp(fit[i] - fit[0]), rel=1e-6)
        assert found[month] == (sum((f[1].year, f[1].month) == month for f in flats), expected)


def test_months_that_cannot_be_compared(spark):
    # Made-up sales: the third month's district sells in no other month.
    rows = [("75001", dt.date(2023, m, d), 50.0 + d, p) for m, p in ((1, 100.0), (2, 110.0)) for d in (1, 2, 3)]
    rows += [("75002", dt.date(2023, 3, 1), 40.0, 90.0), ("75001", None, 40.0, 90.0)]
    flats = spark.createDataFrame(rows, "code_postal string, date_mutation date, surface_totale double, prix_m2 double")
    assert [(r.mois, r.ventes, r.indice) for r in quality_adjusted_index(flats).orderBy("mois").collect()] == [
        (1, 3, 100.0), (2, 3, pytest.approx(110.0)), (3, 1, None)
    ]
    assert quality_adjusted_index(flats.where("false")).count() == 0
