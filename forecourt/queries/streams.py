"""Queries that replay stored tables through the streaming jobs in micro-batches and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from forecourt.ml.model import fit_model, load_model
from forecourt.plans.training import PRICE_FEATURE_SPEC, SCORING_FOREST, store_model
from forecourt.queries.inputs import SETTINGS, extract_csv_exports, load_train_listings
from forecourt.session import apply_session_defaults
from forecourt.sources.tables import table_path
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import listings, monitors
from forecourt.streaming.feeds import replay_exports, replay_table
from forecourt.streaming.sinks import run_available_now
from forecourt.vehicles import (
    ATTRIBUTE_COLUMNS,
    BRONZE_TABLE,
    LINEAGE_COLUMNS,
    MODEL_YEAR_KEY,
    MONITORED_COLUMNS,
    VEHICLE_KEY,
)


def _replay_input_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return replay_table(
        apply_session_defaults(spark), table_path(data_dir, table), columns
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports into the bronze table and return summary statistics per source file."""
    warehouse = Warehouse.scratch(spark)
    exports_stream = replay_exports(spark, extract_csv_exports(spark, data_dir))
    run_available_now(listings.ingest_exports(exports_stream, warehouse))
    grouped_by_file = warehouse.read(BRONZE_TABLE).groupBy("source_file")
    return grouped_by_file.agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("distinct_ids"),
        count("price").alias("priced_rows"),
        coalesce(F.sum("price"), lit(0)).alias("price_total"),
    )


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and range-check a stream of bronze listings, and return both accepted and quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    bronze_stream = _replay_input_table(
        spark, data_dir, "raw_listings", *LINEAGE_COLUMNS, *ATTRIBUTE_COLUMNS
    )
    run_available_now(listings.clean_listings(bronze_stream, warehouse, SETTINGS))
    combined_df = warehouse.read(listings.ACCEPTED_TABLE).unionByName(
        warehouse.read(listings.QUARANTINE_TABLE)
    )
    cleaned_columns = (
        "kilometres",
        "engine",
        "transmission",
        "fuel_type",
        "city",
        "highway",
        "price",
    )
    return combined_df.select(
        "record_id", *MODEL_YEAR_KEY, *cleaned_columns, "accepted"
    )


def stream_dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of cleaned listings and return one row per vehicle."""
    warehouse = Warehouse.scratch(spark)
    silver_stream = _replay_input_table(
        spark, data_dir, "clean_listings", "record_id", "source_file", *VEHICLE_KEY
    )
    run_available_now(listings.dedupe_listings(silver_stream, warehouse))
    return warehouse.read(listings.NEW_VEHICLES_TABLE)


def stream_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then return one prediction per streamed pricing request."""
    warehouse = Warehouse.scratch(spark)
    saved_model = store_model(
        warehouse,
        fit_model(
            SCORING_FOREST, load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC
        ),
    )
    requests_stream = _replay_input_table(
        spark,
        data_dir,
        "pricing_requests",
        "record_id",
        "ingestion_timestamp",
        "price",
        *PRICE_FEATURE_SPEC.inputs,
    )
    run_available_now(
        listings.price_requests(
            requests_stream, warehouse, load_model(spark, saved_model)
        )
    )
    return warehouse.read(listings.LIVE_PREDICTIONS_TABLE)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts and missing-value counts for a stream of bronze listings."""
    warehouse = Warehouse.scratch(spark)
    bronze_stream = _replay_input_table(
        spark, data_dir, "raw_listings", "ingestion_timestamp", *MONITORED_COLUMNS
    )
    run_available_now(monitors.daily_quality(bronze_stream, warehouse))
    return warehouse.read(monitors.DAILY_QUALITY_TABLE)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prediction error and bias metrics for each model version."""
    warehouse = Warehouse.scratch(spark)
    predictions_stream = _replay_input_table(
        spark,
        data_dir,
        "price_estimates",
        "model_version",
        "prediction_timestamp",
        "price",
        "prediction",
    )
    run_available_now(monitors.daily_errors(predictions_stream, warehouse))
    return warehouse.read(monitors.DAILY_ERRORS_TABLE)


def stream_make_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and asking price statistics per make over a seven-day sliding window."""
    warehouse = Warehouse.scratch(spark)
    silver_stream = _replay_input_table(
        spark, data_dir, "clean_listings", "ingestion_timestamp", "make", "price"
    )
    run_available_now(monitors.moving_make_prices(silver_stream, warehouse))
    return warehouse.read(monitors.MAKE_PRICES_TABLE)
