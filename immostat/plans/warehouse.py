"""Locations of the stored tables of one warehouse root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from immostat.plans.load import initialise_table
from immostat.sources import versioned
from immostat.sources.storage import new_run_dir, read_table


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the stored tables.

    ``district_prices`` is versioned (merges publish whole versions); the
    quality log and trend history are append-only; the lake and the cleaned
    sales table are partitioned and replaced partition by partition; the
    evolution view is versioned and replaced whole on each refresh.
    """

    root: str

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def district_prices(self) -> str:
        return f"{self.root}/prix_m2_arrondissement"

    @property
    def district_batch(self) -> str:
        """District aggregates of a batch that passed quality control, for the load that follows."""
        return f"{self.root}/district_batch"

    @property
    def transform(self) -> str:
        """Kept sales, district aggregates, global statistics and line counts of the last transform."""
        return f"{self.root}/transform"

    @property
    def quality_log(self) -> str:
        return f"{self.root}/qualite_runs"

    @property
    def trend_history(self) -> str:
        return f"{self.root}/stats_marche"

    @property
    def cleaned_sales(self) -> str:
        return f"{self.root}/cleaned_sales"

    @property
    def evolution(self) -> str:
        return f"{self.root}/evolution_mensuelle"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def rejected_sales(self) -> str:
        """Sales set aside for an implausible area or price."""
        return f"{self.root}/quarantine/sales"

    @property
    def bad_lines(self) -> str:
        """Delivered lines with more fields than their header."""
        return f"{self.root}/quarantine/lines"

    def run_state(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}"

    def read_district_prices(self, spark: SparkSession) -> DataFrame:
        return versioned.read_current(spark, self.district_prices)


def seeded_warehouse(spark: SparkSession, data_dir: str, job: str, tables: list[str]) -> Warehouse:
    """A fresh warehouse whose stored tables start as copies of the given tables of ``data_dir``.

    ``tables`` may name prix_m2_arrondissement (published as version 1),
    qualite_runs and stats_marche (copied as the first rows of their logs).
    """
    wh = Warehouse(new_run_dir(spark, job))
    for name in tables:
        df = read_table(spark, data_dir, name)
        if name == "prix_m2_arrondissement":
            initialise_table(df, wh.district_prices)
        elif name == "qualite_runs":
            df.write.mode("append").parquet(wh.quality_log)
        elif name == "stats_marche":
            df.write.mode("append").parquet(wh.trend_history)
        else:
            raise ValueError(f"no stored table named {name}")
    return wh
