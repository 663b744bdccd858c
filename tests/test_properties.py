"""Properties that hold for any input: partitioning does not change results, and statistics are consistent."""

from __future__ import annotations

from pyspark.sql import functions as F

from immostat.operators.cleaning import clean_sales, rejected_rows_by_reason
from immostat.operators.district_stats import district_stats_fixed, district_stats_monthly
from immostat.operators.quality import duplicate_count, duplicate_groups, row_funnel


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/mutations.parquet")
    reshuffled = raw.repartition(13, F.xxhash64("id_mutation", "latitude")).sortWithinPartitions("longitude")
    assert _rows(district_stats_monthly(clean_sales(raw))) == _rows(district_stats_monthly(clean_sales(reshuffled)))
    assert _rows(duplicate_count(raw)) == _rows(duplicate_count(reshuffled))


def test_statistics_are_consistent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/mutations.parquet")
    clean = clean_sales(raw)
    kept = row_funnel(raw).first().rows_kept
    fixed = district_stats_fixed(clean).collect()
    assert sum(r.nb_transactions for r in fixed) == kept == clean.count()
    monthly = district_stats_monthly(clean).collect()
    assert sum(r.nb_transactions for r in monthly) == clean.where(F.col("date_mutation").isNotNull()).count()
    for r in fixed + monthly:
        assert r.prix_m2_min <= r.prix_m2_median <= r.prix_m2_max
        assert r.prix_m2_min <= r.prix_m2_moyen <= r.prix_m2_max


def test_reasons_cover_every_line_and_copies_add_up(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/mutations.parquet")
    reasons = {r.reason: r.lines for r in rejected_rows_by_reason(raw).collect()}
    assert len(reasons) == 7 and sum(reasons.values()) == raw.count()
    assert reasons["kept"] == clean_sales(raw).count()
    surplus = duplicate_groups(raw).agg(F.sum(F.col("copies") - 1).alias("s")).first().s or 0
    assert surplus == duplicate_count(raw).first().nb_doublons == raw.count() - raw.distinct().count()
