"""Runs of every job over a folder of stored tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` (mutations, landed_lines, prix_m2_arrondissement,
stats_marche, qualite_runs) and returns the job's result as a DataFrame.
Jobs that store tables write into a fresh warehouse under the session's
shared folder (``immostat.warehouse.dir`` or ``spark.checkpoint.dir``), seeded
with copies of the stored tables they update, and return what they stored,
read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators import (
    cleaning,
    comparable_sales,
    deliveries,
    district_stats,
    evolution,
    postal_repair,
    price_index,
    price_map,
    quality,
    ranking,
    trends,
    whole_sales,
)
from immostat.operators.merge import merge_counts
from immostat.plans import landing, load, market
from immostat.plans.daily import daily_run, refresh_evolution
from immostat.plans.delivered_report import report_deliveries
from immostat.plans.lake_history import store_sales_history
from immostat.plans.quality_control import append_quality_log, quality_control, read_quality_log
from immostat.plans.transform import process_lake
from immostat.plans.warehouse import Warehouse, seeded_warehouse
from immostat.rules import DEFAULT_RULES
from immostat.schemas import DISTRICT_PRICES_SCHEMA, LANDED_LINES_SCHEMA, MUTATION_COLUMNS, MUTATION_SCHEMA
from immostat.sources import lake, versioned
from immostat.sources.delivered import bad_lines, header_listing, join_quoted_breaks, parse_lines
from immostat.sources.sales_table import read_cleaned_sales, write_cleaned_sales
from immostat.sources.storage import new_run_dir, read_table, table_path
from immostat.streaming.cleaned_sales import start_cleaned_sales_stream
from immostat.streaming.district_stats import read_stream_stats, start_district_stats_stream
from immostat.streaming.funnel import read_funnel, start_funnel_stream
from immostat.streaming.landing import start_landing_stream
from immostat.streaming.sources import run_to_end, stream_stored_table

# Parameters of the daily workload: the report year, the lake partition read back, the looked-up code.
REPORT_YEAR = 2023
LAKE_READ_YEAR = 2023
LAKE_READ_DEPT = "75"
LOOKUP_POSTAL_CODE = "75015"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mutations")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


# Cleaning -------------------------------------------------------------------------------------


def run_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept Paris apartment sales, typed, with district and price per m²."""
    return cleaning.clean_sales(_mutations(spark, data_dir))


def run_postal_code_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw postal-code text with its normalised code, district and line count."""
    return cleaning.postal_code_table(_mutations(spark, data_dir))


def run_lenient_measure_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw price and area text with the number it denotes."""
    return cleaning.measure_cast_table(_mutations(spark, data_dir))


def run_segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment-sale lines per normalised code starting with 75, before range and bounds."""
    return cleaning.segment_counts(_mutations(spark, data_dir))


def run_rejected_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per first failed cleaning rule."""
    return cleaning.rejected_rows_by_reason(_mutations(spark, data_dir))


def run_outlier_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, then read back, the segment lines failing only the area or price bounds."""
    wh = Warehouse(new_run_dir(spark, "outlier_quarantine"))
    cleaning.outlier_quarantine(_mutations(spark, data_dir)).write.mode("overwrite").parquet(wh.rejected_sales)
    return spark.read.parquet(wh.rejected_sales)


def run_cleaned_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the kept sales partitioned by year, then read the table back."""
    wh = Warehouse(new_run_dir(spark, "cleaned_sales_table"))
    write_cleaned_sales(cleaning.cleaned_table_rows(_mutations(spark, data_dir)), wh.cleaned_sales, _now())
    return read_cleaned_sales(spark, wh.cleaned_sales)


def run_sale_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² of each Paris sale as a whole."""
    return whole_sales.sale_unit_prices(_mutations(spark, data_dir))


def run_postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a valid postal code, with the code their street or commune mostly has."""
    return postal_repair.postal_code_repair(_mutations(spark, data_dir))


def run_comparable_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Paris flat's price per m² as its nearest sales of the year before suggest it."""
    return comparable_sales.comparable_sales_estimate(whole_sales.single_flats(_mutations(spark, data_dir)))


def run_price_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per m² of flats on a zoomable map of the country."""
    return price_map.price_map_tiles(whole_sales.single_flats(_mutations(spark, data_dir), anywhere=True))


def run_quality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of Paris flats, free of which districts and sizes happened to sell."""
    return price_index.quality_adjusted_index(whole_sales.single_flats(_mutations(spark, data_dir)))


# Quality --------------------------------------------------------------------------------------


def run_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once, with their copies."""
    return quality.duplicate_groups(_mutations(spark, data_dir), MUTATION_COLUMNS)


def run_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of identical raw lines."""
    return quality.duplicate_count(_mutations(spark, data_dir), MUTATION_COLUMNS)


def run_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines parsed and lines kept."""
    return quality.row_funnel(_mutations(spark, data_dir))


def run_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of the raw batch."""
    return quality.quality_profile(_mutations(spark, data_dir), DEFAULT_RULES, MUTATION_COLUMNS)


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity rate and gate decision of the raw batch (raises when the gate fails)."""
    decided = quality.quality_gate(_mutations(spark, data_dir))
    row = decided.first()
    quality.enforce_gate(row)
    return spark.createDataFrame([row], decided.schema)


def run_quality_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quality log after appending this run's profile."""
    wh = seeded_warehouse(spark, data_dir, "quality_log_append", ["qualite_runs"])
    profile = quality.quality_profile(_mutations(spark, data_dir), DEFAULT_RULES, MUTATION_COLUMNS)
    append_quality_log(profile, wh.quality_log, _now())
    return read_quality_log(spark, wh.quality_log)


def run_quality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, log, then gate the raw batch (raises when the gate fails); store its district aggregates."""
    wh = seeded_warehouse(spark, data_dir, "quality_control_run", ["qualite_runs"])
    decided = quality_control(_mutations(spark, data_dir), wh.quality_log, _now())
    versioned.publish(run_district_stats_fixed(spark, data_dir), wh.district_batch)
    return decided


def run_quality_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day summary of the stored quality log."""
    return quality.quality_run_history(read_table(spark, data_dir, "qualite_runs"))


# Statistics -----------------------------------------------------------------------------------


def run_district_stats_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """District statistics over all kept sales, stamped with the fixed period."""
    return district_stats.district_stats_fixed(run_clean_sales(spark, data_dir))


def run_district_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """District statistics per real sale month."""
    return district_stats.district_stats_monthly(run_clean_sales(spark, data_dir))


def run_approx_district_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly district statistics with a sketch-based median."""
    return district_stats.district_stats_monthly_approx(run_clean_sales(spark, data_dir))


def run_district_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price-per-m² quartiles per district and sale year."""
    return district_stats.district_quartiles_yearly(run_clean_sales(spark, data_dir))


def run_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global median, mean and count of the price per m²."""
    return district_stats.global_stats(run_clean_sales(spark, data_dir))


def run_top_districts_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked by median price per m², straight from the raw lines."""
    stats = district_stats.district_stats_fixed(run_clean_sales(spark, data_dir))
    return ranking.top_by_median(stats, DEFAULT_RULES.ranking_size)


def run_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned sales, refresh the monthly evolution view from them and read it back."""
    wh = Warehouse(new_run_dir(spark, "monthly_evolution"))
    write_cleaned_sales(cleaning.cleaned_table_rows(_mutations(spark, data_dir)), wh.cleaned_sales, _now())
    return refresh_evolution(spark, wh)


def run_national_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly evolution over every raw line of the country."""
    return evolution.monthly_evolution(evolution.national_sales(_mutations(spark, data_dir)))


def run_approx_national_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly evolution with sketch-based medians."""
    return evolution.monthly_evolution_approx(evolution.national_sales(_mutations(spark, data_dir)))


def run_postal_code_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One postal code's series in the refreshed monthly evolution view."""
    return evolution.postal_code_series(run_monthly_evolution(spark, data_dir), LOOKUP_POSTAL_CODE)


def run_process_paris_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw batch, then store the whole lake's district aggregates, global statistics and line counts."""
    wh = Warehouse(new_run_dir(spark, "process_paris_apartments"))
    landing.land_raw_lines(_mutations(spark, data_dir), wh.lake)
    return process_lake(spark, wh.lake, store=wh.transform).districts


# Ingestion ------------------------------------------------------------------------------------


def run_csv_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file parsed leniently into the eight named text fields."""
    return parse_lines(_lines(spark, data_dir)).drop("delivered_at")


def run_csv_quoted_breaks_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files with line breaks inside quoted fields, parsed by record."""
    return parse_lines(join_quoted_breaks(read_table(spark, data_dir, "quoted_break_lines"))).drop("delivered_at")


def run_header_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's header names before and after normalisation."""
    return header_listing(_lines(spark, data_dir))


def run_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, then read back, the body lines with more fields than their header."""
    wh = Warehouse(new_run_dir(spark, "bad_line_quarantine"))
    bad_lines(_lines(spark, data_dir)).write.mode("overwrite").parquet(wh.bad_lines)
    return spark.read.parquet(wh.bad_lines)


def run_delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: line, blank, skipped, parsed and kept counts."""
    return deliveries.delivery_file_report(_lines(spark, data_dir))


def run_delivery_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows per delivered file and (annee, dept) partition."""
    return deliveries.delivery_partition_counts(_lines(spark, data_dir))


def run_land_raw_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw lines by (annee, dept) and count the rows stored per partition."""
    wh = Warehouse(new_run_dir(spark, "land_raw_partitioned"))
    landing.land_raw_lines(_mutations(spark, data_dir), wh.lake)
    return lake.partition_counts(spark, wh.lake, MUTATION_COLUMNS)


def run_lake_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw lines, then read back the 2023 / '75' partition."""
    wh = Warehouse(new_run_dir(spark, "lake_partition_read"))
    landing.land_raw_lines(_mutations(spark, data_dir), wh.lake)
    return lake.read_partition(spark, wh.lake, MUTATION_COLUMNS, LAKE_READ_YEAR, LAKE_READ_DEPT)


def run_delivery_lake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files that deliver years again; per lake partition, the file whose rows it then holds."""
    wh = Warehouse(new_run_dir(spark, "delivery_lake_manifest"))
    landing.land_deliveries(read_table(spark, data_dir, "redelivered_lines"), wh.lake, f"{wh.root}/applied_files")
    return landing.landed_manifest(spark, wh.lake, f"{wh.root}/applied_files")


def run_delivery_replacement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each replacement of a lake partition added, removed and left unchanged."""
    return deliveries.replacement_changes(read_table(spark, data_dir, "redelivered_lines"))


def run_lake_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every delivered sale row with the periods in which the lake held it; the table read back."""
    lines = read_table(spark, data_dir, "redelivered_lines")
    return store_sales_history(spark, lines, f"{new_run_dir(spark, 'lake_sales_history')}/history")


def run_land_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivered file so later deliveries replace earlier ones; the lake read back."""
    wh = Warehouse(new_run_dir(spark, "land_raw_deliveries"))
    landing.land_deliveries(_lines(spark, data_dir), wh.lake, f"{wh.root}/applied_files")
    return landing.read_delivery_lake(spark, wh.lake)


# Stored tables: ranking, trends, merges ------------------------------------------------------


def run_market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 stored district-month rows of the report year."""
    return ranking.market_ranking(read_table(spark, data_dir, "prix_m2_arrondissement"), REPORT_YEAR)


def run_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width report lines of the report year's ranking."""
    return market.market_report(read_table(spark, data_dir, "prix_m2_arrondissement"), REPORT_YEAR)


def run_price_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of stored medians within the report year."""
    return trends.price_variations(read_table(spark, data_dir, "prix_m2_arrondissement"), REPORT_YEAR)


def run_price_variations_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of stored medians across the whole history."""
    return trends.price_variations(read_table(spark, data_dir, "prix_m2_arrondissement"))


def run_variation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored changes beyond two percent either way."""
    return trends.variation_alerts(read_table(spark, data_dir, "stats_marche"))


def run_variation_alerts_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per district-month, on the latest stored change."""
    return trends.variation_alerts_latest(read_table(spark, data_dir, "stats_marche"))


def run_trend_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trend history by its latest row per district-month, read back."""
    wh = seeded_warehouse(spark, data_dir, "trend_history_compact", ["stats_marche"])
    return market.compact_trend_history(spark, wh.trend_history)


def run_trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report year's variations to the history and return all alerts."""
    wh = seeded_warehouse(spark, data_dir, "trend_analysis_run", ["stats_marche"])
    stored = read_table(spark, data_dir, "prix_m2_arrondissement")
    return market.trend_analysis(spark, stored, wh.trend_history, REPORT_YEAR, _now())


def run_stored_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored district prices compared with prices recomputed from the raw lines."""
    return district_stats.stored_price_audit(
        read_table(spark, data_dir, "prix_m2_arrondissement"), run_district_stats_monthly(spark, data_dir)
    )


def run_upsert_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's fixed-period district aggregates into the stored table; the table read back."""
    wh = seeded_warehouse(spark, data_dir, "upsert_district_prices", ["prix_m2_arrondissement"])
    batch = district_stats.district_stats_fixed(run_clean_sales(spark, data_dir))
    load.upsert_district_prices(spark, wh.district_prices, batch, _now())
    return wh.read_district_prices(spark)


def run_upsert_rows_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted and updated keys of the district upsert."""
    batch = load.conform_district_batch(district_stats.district_stats_fixed(run_clean_sales(spark, data_dir)))
    target = read_table(spark, data_dir, "prix_m2_arrondissement")
    return merge_counts(target, batch, ["code_postal", "annee", "mois"])


def run_backfill_district_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly district aggregates of every month into the stored table; read back."""
    wh = seeded_warehouse(spark, data_dir, "backfill_district_history", ["prix_m2_arrondissement"])
    batch = district_stats.district_stats_monthly(run_clean_sales(spark, data_dir))
    load.upsert_district_prices(spark, wh.district_prices, batch, _now())
    return wh.read_district_prices(spark)


def run_upsert_replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every delivered file's monthly aggregates into the stored table; read back."""
    wh = seeded_warehouse(spark, data_dir, "upsert_replay_deliveries", ["prix_m2_arrondissement"])
    load.replay_deliveries_job(spark, wh.district_prices, _lines(spark, data_dir), f"{wh.root}/replayed_files")
    return wh.read_district_prices(spark)


def run_district_price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district price table as of each version, one published per delivered file."""
    wh = seeded_warehouse(spark, data_dir, "district_price_history_versions", ["prix_m2_arrondissement"])
    names = load.publish_each_delivery(spark, wh.district_prices, read_table(spark, data_dir, "redelivered_lines"))
    files = spark.createDataFrame(list(enumerate([None, *names])), "version int, file_name string")
    # The stored table is published first, as version 1, and counts as version 0 here.
    stored = versioned.read_versions(spark, wh.district_prices).withColumn("version", F.col("version") - 1)
    return stored.join(F.broadcast(files), "version").select("version", "file_name", *DISTRICT_PRICES_SCHEMA.names)


def run_delivered_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from delivered files to the report lines of the report year."""
    wh = seeded_warehouse(spark, data_dir, "delivered_files_to_report", ["prix_m2_arrondissement", "qualite_runs"])
    return report_deliveries(spark, read_table(spark, data_dir, "redelivered_lines"), wh, _now(), REPORT_YEAR)


def run_daily_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run over the raw batch; returns the report lines after the upsert."""
    wh = seeded_warehouse(
        spark, data_dir, "daily_market_run", ["prix_m2_arrondissement", "qualite_runs", "stats_marche"]
    )
    return daily_run(spark, _mutations(spark, data_dir), wh, "daily", _now(), REPORT_YEAR)



# Streams ---------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    return f"{root}/out", f"{root}/_checkpoint"


def run_stream_cleaned_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into the cleaned-sales table; the stored table read back."""
    out, ck = _stream_dirs(spark, "stream_cleaned_sales_append")
    raw = stream_stored_table(spark, table_path(data_dir, "mutations"), MUTATION_SCHEMA)
    run_to_end(start_cleaned_sales_stream(raw, out, ck))
    return read_cleaned_sales(spark, out)


def run_stream_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running parsed and kept counts over a stream of the raw lines, after the whole table."""
    out, ck = _stream_dirs(spark, "stream_quality_funnel")
    raw = stream_stored_table(spark, table_path(data_dir, "mutations"), MUTATION_SCHEMA)
    run_to_end(start_funnel_stream(raw, out, ck))
    return read_funnel(spark, out)


def run_stream_district_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly district statistics kept current over a stream of the raw lines."""
    out, ck = _stream_dirs(spark, "stream_district_stats_monthly")
    raw = stream_stored_table(spark, table_path(data_dir, "mutations"), MUTATION_SCHEMA)
    run_to_end(start_district_stats_stream(raw, out, ck))
    return read_stream_stats(spark, out)


def run_stream_land_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered files as a stream; the final lake read back."""
    out, ck = _stream_dirs(spark, "stream_land_deliveries")
    lines = stream_stored_table(spark, table_path(data_dir, "landed_lines"), LANDED_LINES_SCHEMA)
    run_to_end(start_landing_stream(lines, out, ck))
    return landing.read_delivery_lake(spark, out)
