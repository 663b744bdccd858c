"""Median prices on a zoomable web map."""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.operators.ordered_stats import group_stats

#: Zoom levels of the map, and the latitude up to which its square projection reaches.
FIRST_ZOOM, LAST_ZOOM = 5, 14
MOST_LATITUDE = 85


def price_map_tiles(flats: DataFrame) -> DataFrame:
    """Sales and median price per m² of every map tile that holds a sale, at every zoom level.

    ``flats`` has longitude, latitude and prix_m2; rows without a place on the map are left out. A tile of the
    deepest zoom belongs to one tile of each other zoom, whose number is its own without the last binary digits.
    """
    east, north = F.col("longitude"), F.radians("latitude")
    on_map = flats.where((east >= -180) & (east < 180) & (F.abs("latitude") <= MOST_LATITUDE))
    tiles = 1 << LAST_ZOOM
    deepest = on_map.select(
        F.floor(tiles * (east + 180) / 360).cast("int").alias("x"),
        F.floor(tiles * (1 - F.log(F.tan(north) + 1 / F.cos(north)) / pi) / 2).cast("int").alias("y"),
        "prix_m2",
    )
    zooms = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(FIRST_ZOOM), F.lit(LAST_ZOOM))))
    cut = {c: F.call_function("shiftright", F.col(c), LAST_ZOOM - F.col("zoom")) for c in ("x", "y")}
    stats = group_stats(zooms.withColumns(cut), ["zoom", "x", "y"], "prix_m2")
    return stats.select("zoom", "x", "y", F.col("n").cast("bigint").alias("ventes"), F.col("value_median").alias("prix_m2_median"))
