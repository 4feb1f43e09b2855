"""Loaders for the tables that the built-in queries read from a data directory. For ``spread``, see `load_table`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.sampling import partition_by_split
from forecourt.session import apply_session_defaults
from forecourt.sources.exports import restore_exports
from forecourt.sources.scratch import create_temp_dir
from forecourt.sources.tables import load_table
from forecourt.vehicles import Settings

# Pin the year so that vehicle ages and year bounds do not depend on the current date.
SETTINGS = Settings(current_year=2025)


def load_export_lines(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the archived CSV exports, with one row per line of each file."""
    return load_table(apply_session_defaults(spark), data_dir, "listing_lines", spread)


def extract_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a new temporary directory and return its path."""
    return restore_exports(
        load_export_lines(spark, data_dir), f"{create_temp_dir(spark, 'exports')}/files"
    )


def load_bronze_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the raw listings as entered by sellers."""
    return load_table(apply_session_defaults(spark), data_dir, "raw_listings", spread)


def load_silver_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the cleaned listings accumulated over multiple cleaning runs."""
    return load_table(apply_session_defaults(spark), data_dir, "clean_listings", spread)


def load_gold_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the labelled, model-ready listings, including both the train and test splits."""
    return load_table(
        apply_session_defaults(spark), data_dir, "listing_features", spread
    )


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the gold listings as a (train, test) pair."""
    return partition_by_split(load_gold_listings(spark, data_dir))


def load_train_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the gold listings."""
    return load_train_test(spark, data_dir)[0]


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load model-ready listings spanning many months, with their region and, where available, the sale price."""
    return load_table(apply_session_defaults(spark), data_dir, "listing_history")


def load_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``record_id`` and ``columns`` for each pricing request, dropping redeliveries (exact duplicates)."""
    return (
        load_table(apply_session_defaults(spark), data_dir, "pricing_requests")
        .select("record_id", *columns)
        .distinct()
    )


def load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions from all previous scoring runs."""
    return load_table(apply_session_defaults(spark), data_dir, "price_estimates")
