"""Price estimates of flats from the nearest flats sold in the year before.

Flats are dealt to tiles, ranges of a curve that keeps neighbours together. A flat is first compared with its own
tile. The tenth best distance found there bounds the search: only tiles that reach within it, and hold sales of the
year before, are visited too. So the ten nearest are exact, and no task holds more than a tile and its visitors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.sources.storage import new_run_dir

COMPARABLES = 10
DAYS_BEFORE = 365
#: Weights of the differences in longitude and latitude; at 48° north 2 and 3 are about true to scale.
EAST_WEIGHT, NORTH_WEIGHT = 2, 3
#: Places are whole numbers of millionths of a degree, so distances are exact.
PER_DEGREE = 1_000_000
TILE_ROWS = 16_384
#: Binary digits of a place that order the tiles; the rest is less than 30 metres.
CURVE_DIGITS = range(8, 29)

_FOUND = "id string, distance long, day long, other string, price double"


def _curve(x: Column, y: Column) -> Column:
    """Position on a curve that goes through a square's quarters one after the other, at every scale."""
    position = F.lit(0).cast("long")
    for i, digit in enumerate(CURVE_DIGITS):
        for k, c in enumerate((x, y)):
            position = position + F.shiftleft(F.shiftright(c, digit).bitwiseAND(1), 2 * i + k)
    return position


def nearest_before(tile: pa.Table, flats: pa.Table) -> pa.Table:
    """The tile's nearest sales of the year before each flat; later sales first among equals, then smaller ids."""
    tile = tile.sort_by("day")
    x, y, day, price = (tile[c].to_numpy() for c in ("x", "y", "day", "price"))
    ids = tile["id"].to_pylist()
    by_id = np.empty(len(ids), np.int64)
    by_id[sorted(range(len(ids)), key=ids.__getitem__)] = np.arange(len(ids))
    own_day = flats["day"].to_numpy()
    first, last = np.searchsorted(day, own_day - DAYS_BEFORE), np.searchsorted(day, own_day)
    rows, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for own_x, own_y, a, b in zip(flats["x"].to_numpy(), flats["y"].to_numpy(), first, last):
        distance = (EAST_WEIGHT * (x[a:b] - own_x)) ** 2 + (NORTH_WEIGHT * (y[a:b] - own_y)) ** 2
        near = np.arange(b - a)
        if b - a > COMPARABLES:
            near = np.flatnonzero(distance <= np.partition(distance, COMPARABLES - 1)[COMPARABLES - 1])
        near = near[np.lexsort((by_id[a + near], -day[a + near], distance[near]))][:COMPARABLES]
        rows.append(a + near)
        distances.append(distance[near])
    at = np.concatenate(rows)
    owners = np.repeat(np.arange(len(flats)), [len(r) for r in rows[1:]]).astype(np.int64)
    found = [flats["id"].take(owners), pa.array(np.concatenate(distances)), pa.array(day[at]), tile["id"].take(at), pa.array(price[at])]
    return pa.table(found, names=["id", "distance", "day", "other", "price"])


def _search(tiles: DataFrame, flats: DataFrame) -> DataFrame:
    """``nearest_before`` for every flat in the tile that its row names."""
    return tiles.groupBy("tile").cogroup(flats.groupBy("tile")).applyInArrow(nearest_before, _FOUND)


def _other_tiles(flats: DataFrame, boxes: pd.DataFrame) -> DataFrame:
    """A row of each flat for every other tile that may hold one of its nearest sales."""
    box = {c: boxes[c].to_numpy() for c in boxes.columns}

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at : at + 256]
                x, y, day, tile = (some[c].to_numpy()[:, None] for c in ("x", "y", "day", "tile"))
                east = np.maximum(0, np.maximum(box["west"] - x, x - box["east"]))
                north = np.maximum(0, np.maximum(box["south"] - y, y - box["north"]))
                reach = some["reach"].to_numpy()[:, None]
                wanted = (reach < 0) | ((EAST_WEIGHT * east) ** 2 + (NORTH_WEIGHT * north) ** 2 <= reach)
                wanted &= (box["first_day"] < day) & (box["last_day"] >= day - DAYS_BEFORE) & (box["tile"] != tile)
                row, other = np.nonzero(wanted)
                if len(row):
                    own = {c: some[c].to_numpy()[row] for c in ("id", "x", "y", "day")}
                    yield pd.DataFrame({"id": own["id"], "tile": box["tile"][other], "x": own["x"], "y": own["y"], "day": own["day"]})

    return flats.mapInPandas(visits, "id string, tile int, x long, y long, day long")


def comparable_sales_estimate(flats: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Estimate each flat's price per m² as the median of its ten nearest sales of the 365 days before.

    ``flats`` has one row per sale: id_mutation, code_postal, date_mutation, prix_m2, longitude and latitude. Flats
    without a date or a place on earth are left out. With fewer than ten earlier sales all count; without any the
    estimate is null. Sales of the same day never count.
    """
    spark = flats.sparkSession
    here = flats.where("date_mutation is not null and abs(longitude) <= 180 and abs(latitude) <= 90").select(
        F.col("id_mutation").alias("id"), "code_postal", "date_mutation", F.col("prix_m2").alias("price"),
        F.round((F.col("longitude") * PER_DEGREE)).cast("long").alias("x"),
        F.round((F.col("latitude") * PER_DEGREE)).cast("long").alias("y"),
        F.unix_date("date_mutation").cast("long").alias("day"),
    )
    path = new_run_dir(spark, "comparable_sales")
    here.write.parquet(f"{path}/flats")
    here = spark.read.schema(here.schema).parquet(f"{path}/flats")
    parts = here.count() // tile_rows + 1
    curve = _curve(F.col("x") + 180 * PER_DEGREE, F.col("y") + 180 * PER_DEGREE)
    # The day splits places where very many flats were sold.
    dealt = here.repartitionByRange(parts, curve, "day", "id").withColumn("tile", F.spark_partition_id())
    dealt.write.parquet(f"{path}/tiles")
    tiles = spark.read.schema(dealt.schema).parquet(f"{path}/tiles")
    # One row per tile of thousands of flats.
    boxes = tiles.groupBy("tile").agg(
        F.min("x").alias("west"), F.max("x").alias("east"), F.min("y").alias("south"), F.max("y").alias("north"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    ).toPandas()
    _search(tiles, tiles).write.parquet(f"{path}/own_tile")
    own = spark.read.schema(_FOUND).parquet(f"{path}/own_tile")
    reach = own.groupBy("id").agg(F.when(F.count("*") == COMPARABLES, F.max("distance")).alias("reach"))
    bounded = tiles.join(reach, "id", "left").select("id", "tile", "x", "y", "day", F.coalesce("reach", F.lit(-1)).alias("reach"))
    found = own.unionByName(_search(tiles, _other_tiles(bounded, boxes)))
    # At most ten rows of each tile visited.
    order = Window.partitionBy("id").orderBy("distance", F.desc("day"), "other")
    nearest = found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= COMPARABLES)
    estimates = nearest.groupBy("id").agg(F.count("*").cast("int").alias("comparables"), F.median("price").alias("prix_m2_estime"))
    return here.join(estimates, "id", "left").select(
        F.col("id").alias("id_mutation"), "code_postal", "date_mutation", F.col("price").alias("prix_m2"),
        F.coalesce("comparables", F.lit(0)).alias("comparables"), "prix_m2_estime",
    )
