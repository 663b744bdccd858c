"""Property-sale analytics on Spark.

The package turns raw property-sale lines (text columns as delivered) into
price-per-square-metre statistics per Paris district, data-quality figures,
market rankings, month-over-month trends and a monthly evolution view.

Layout:

* ``functions``  column expressions: number, date and postal-code parsing,
  tolerant CSV field splitting, rounding.
* ``operators``  DataFrame -> DataFrame transforms: cleaning, statistics,
  exact distributed medians, quality profile, trends, ranking, keyed merge.
* ``sources``    reading delivered files and stored tables, landing the lake,
  versioned tables, JDBC publishing.
* ``plans``      whole jobs wired from the operators (landing, transform,
  quality control, load, report, trends, daily run).
* ``streaming``  Structured Streaming versions of landing, cleaning and
  statistics.
"""

from immostat.rules import MarketRules

__all__ = ["MarketRules"]
