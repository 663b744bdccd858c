"""A monthly price index that district and size of the flats sold do not move."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes are taken against one of about 55 m², which keeps the sums well scaled.
USUAL_LOG_AREA = 4.0
#: A month's level counts as determined if the sales tell all but this share of it.
UNDETERMINED = 1e-6


def _levels(cells: list, districts: list[str], months: list[tuple[int, int]]) -> list[float | None]:
    """Each month's level less that of the first month, by least squares; None where the sales leave it open."""
    n = len(districts) + len(months) + 1
    normal, right = np.zeros((n, n)), np.zeros(n)
    place = {key: i for i, key in enumerate([*districts, *months])}
    for cell in cells:
        d, m = place[cell.code_postal], place[cell.annee, cell.mois]
        normal[[d, m, d, m], [d, m, m, d]] += cell.ventes
        normal[[d, m, -1, -1], [-1, -1, d, m]] += cell.size
        normal[-1, -1] += cell.size_size
        right[[d, m, -1]] += cell.price, cell.price, cell.size_price
    # Equal scales on the diagonal let one tolerance serve for all unknowns.
    scale = 1 / np.sqrt(np.where(np.diag(normal) > 0, np.diag(normal), 1))
    inverse = np.linalg.pinv(normal * np.outer(scale, scale), rcond=1e-11, hermitian=True)
    known = inverse @ (normal * np.outer(scale, scale))
    solved = scale * (inverse @ (scale * right))
    levels = []
    for month in months:
        contrast = np.zeros(n)
        contrast[place[month]] += 1
        contrast[place[months[0]]] -= 1
        scaled = contrast * scale
        told = np.linalg.norm(scaled - known @ scaled) <= UNDETERMINED * max(np.linalg.norm(scaled), 1e-300)
        levels.append(float(contrast @ solved) if told else None)
    return levels


def quality_adjusted_index(flats: DataFrame) -> DataFrame:
    """Per month: number of sales and price index, 100 in the first month.

    The logarithm of a flat's price per m² is taken as the sum of a level of its district, one of its month and a
    multiple of the logarithm of its area, fitted by least squares. ``flats`` is summed to one row per district
    and month; only these sums reach the driver. The index is null for months that cannot be compared with the
    first one, such as months whose districts have no sale in any other.
    """
    size, price = F.log("surface_totale") - USUAL_LOG_AREA, F.log("prix_m2")
    dated = flats.where("date_mutation is not null").select(
        "code_postal", F.year("date_mutation").alias("annee"), F.month("date_mutation").alias("mois"), size.alias("_s"), price.alias("_p")
    )
    cells = dated.groupBy("code_postal", "annee", "mois").agg(
        F.count("*").alias("ventes"), F.sum("_s").alias("size"), F.sum(F.col("_s") * F.col("_s")).alias("size_size"),
        F.sum("_p").alias("price"), F.sum(F.col("_s") * F.col("_p")).alias("size_price"),
    ).orderBy("annee", "mois", "code_postal").collect()
    months = sorted({(c.annee, c.mois) for c in cells})
    sold = {month: 0 for month in months}
    for c in cells:
        sold[c.annee, c.mois] += c.ventes
    levels = _levels(cells, sorted({c.code_postal for c in cells}), months) if cells else []
    rows = [(*month, sold[month], None if level is None else 100 * float(np.exp(level))) for month, level in zip(months, levels, strict=True)]
    return flats.sparkSession.createDataFrame(rows, "annee int, mois int, ventes bigint, indice double")
