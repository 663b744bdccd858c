"""Second batches, repeated writes, tables stored as folders, and text at the edge of the parsing rules."""

from __future__ import annotations

import datetime as dt

import pytest
from immostat.plans import runs
from immostat.plans.market import append_trends, read_trend_history

RUN = dt.datetime(2024, 7, 1, 6, 0)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch, parts):
    spark.read.parquet(f"{data_root}/odd/mutations.parquet").repartition(parts).write.parquet(f"{scratch}/mutations.parquet")
    assert runs.run_stream_quality_funnel(spark, scratch).drop("taux_validite").collect() == runs.run_row_funnel(spark, scratch).collect()


def test_a_stream_reads_a_table_stored_as_one_file(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert runs.run_stream_quality_funnel(spark, data_dir).drop("taux_validite").collect() == runs.run_row_funnel(spark, data_dir).collect()


def test_repeating_a_run_stores_its_trends_once(spark, data_root, scratch):
    stored = spark.read.parquet(f"{data_root}/sf0.001/prix_m2_arrondissement.parquet")
    append_trends(stored, f"{scratch}/trends", 2023, RUN)
    once = read_trend_history(spark, f"{scratch}/trends").count()
    append_trends(stored, f"{scratch}/trends", 2023, RUN)
    assert read_trend_history(spark, f"{scratch}/trends").count() == once > 0
    append_trends(stored, f"{scratch}/trends", 2023, RUN + dt.timedelta(days=1))
    assert read_trend_history(spark, f"{scratch}/trends").count() == 2 * once
