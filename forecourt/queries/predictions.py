"""Queries for analysing and serving the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.measures import error_columns
from forecourt.ml.evaluation import error_histograms, residual_bands
from forecourt.operators.binning import hexbin_density
from forecourt.plans import errors, incremental
from forecourt.queries.inputs import load_prediction_log, load_silver_listings
from forecourt.sources.warehouse import Warehouse

PRICE_BAND_WIDTH = 10_000


def prediction_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for each model version and its chart tables, and return the summary."""
    return errors.build_prediction_report(
        Warehouse.scratch(spark), load_prediction_log(spark, data_dir)
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prediction with its residual, absolute error and percentage error."""
    columns = (
        "record_id",
        "model_version",
        "prediction_timestamp",
        "price",
        "prediction",
    )
    return (
        load_prediction_log(spark, data_dir)
        .select(*columns)
        .withColumns(error_columns("price", "prediction"))
    )


def prediction_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for the actual vs. predicted and residual plots, excluding predictions without a valid price."""
    points = prediction_errors(spark, data_dir).filter(col("residual").isNotNull())
    return points.select(
        "record_id", "model_version", "price", "prediction", "residual"
    )


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of residuals and absolute errors per model version."""
    return error_histograms(
        load_prediction_log(spark, data_dir), "price", by=errors.BY_VERSION
    )


def residuals_by_predicted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual bias and spread per model version and predicted price band."""
    return residual_bands(
        load_prediction_log(spark, data_dir),
        PRICE_BAND_WIDTH,
        "price",
        by=errors.BY_VERSION,
    )


def actual_vs_predicted_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hexbin counts of actual vs. predicted prices per model version."""
    return hexbin_density(
        load_prediction_log(spark, data_dir), "price", "prediction", errors.BY_VERSION
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's error metrics by make, body type, fuel type and price band."""
    return errors.segment_errors(
        load_prediction_log(spark, data_dir), load_silver_listings(spark, data_dir)
    )


def model_version_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the listings scored by both."""
    return errors.head_to_head(
        load_prediction_log(spark, data_dir), load_silver_listings(spark, data_dir)
    )


def predictions_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log, one model version at a time, and return the table of each listing's latest prediction."""
    warehouse = Warehouse.scratch(spark)
    incremental.upsert_predictions(warehouse, load_prediction_log(spark, data_dir))
    return warehouse.read(incremental.LATEST_PREDICTIONS_TABLE)
