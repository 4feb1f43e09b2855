"""Data profiling and quality queries for the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.operators import quality, sampling
from forecourt.operators.sketches import frequent_values
from forecourt.plans.silver import completeness_aggregates
from forecourt.queries.inputs import (
    load_bronze_listings,
    load_gold_listings,
    load_silver_listings,
)
from forecourt.vehicles import LINEAGE_COLUMNS, MODEL_KEY

MIN_FREQUENT_SHARE = 0.01


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and null percentage of every bronze data column."""
    return quality.null_profile(
        load_bronze_listings(spark, data_dir), exclude=LINEAGE_COLUMNS
    )


def null_profile_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source file's null rate per column with the overall rate, to detect files missing a column."""
    return quality.null_profile_by(
        load_bronze_listings(spark, data_dir), "source_file", exclude=LINEAGE_COLUMNS
    )


def layer_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing odometer, engine, transmission and fuel consumption values in the bronze and silver layers."""
    layers = {
        "bronze": load_bronze_listings(spark, data_dir),
        "silver": load_silver_listings(spark, data_dir),
    }
    return quality.quality_metrics(layers, completeness_aggregates())


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, percentage of rows, and mean and median price of the train and test splits."""
    return sampling.split_summary(load_gold_listings(spark, data_dir), "price")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze data column to help choose its encoding."""
    return quality.cardinality_profile(
        load_bronze_listings(spark, data_dir), exclude=LINEAGE_COLUMNS
    )


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the make and model pairs that each account for at least 1% of the bronze listings."""
    valid_df = load_bronze_listings(spark, data_dir).filter(
        (col("make") != "") & (col("model") != "")
    )
    return frequent_values(valid_df, MODEL_KEY, MIN_FREQUENT_SHARE)
