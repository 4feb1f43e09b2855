"""Streaming aggregations that monitor data quality, model error and market prices.

Rows can arrive weeks late and must still count toward their own day, so there is no watermark. State still stays
small: a few values per day and model version or make. Dates are in UTC regardless of the session time zone. Tables
are partitioned by month, and a micro-batch rewrites only the partitions that it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    date_sub,
    explode,
    month,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.aggregates import alias_columns, residual_metrics
from forecourt.functions.measures import residual, utc_date
from forecourt.functions.missing import category
from forecourt.plans.silver import completeness_aggregates
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import upsert_writer

DAILY_QUALITY_TABLE = "daily_quality"
DAILY_ERRORS_TABLE = "daily_errors"
MAKE_PRICES_TABLE = "moving_make_prices"


def _month_partition_key(date_col: str) -> Column:
    return zeroifnull(year(date_col) * 100 + month(date_col))


def daily_quality(bronze_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count listings and missing values per ingestion date."""
    grouped = bronze_df.groupBy(utc_date("ingestion_timestamp").alias("ingestion_date"))
    completeness_df = grouped.agg(*alias_columns(completeness_aggregates()))
    return upsert_writer(
        completeness_df,
        warehouse,
        DAILY_QUALITY_TABLE,
        ["ingestion_date"],
        _month_partition_key("ingestion_date"),
    )


def daily_errors(predictions_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each model version's daily bias and accuracy on the predictions that have an actual price."""
    error = residual("price", "prediction")
    grouped = predictions_df.groupBy(
        "model_version", utc_date("prediction_timestamp").alias("scoring_date")
    )
    metrics = {
        "predictions": count("*"),
        "labelled": count(error),
        **residual_metrics(error),
    }
    keys = ["model_version", "scoring_date"]
    return upsert_writer(
        grouped.agg(*alias_columns(metrics)),
        warehouse,
        DAILY_ERRORS_TABLE,
        keys,
        _month_partition_key("scoring_date"),
    )


def moving_make_prices(
    listings_df: DataFrame, warehouse: Warehouse, days: int = 7
) -> DataStreamWriter:
    """Aggregate asking prices per make over sliding windows of ``days`` days, with a one-day slide."""
    ingestion_date = utc_date("ingestion_timestamp")
    windowed_df = listings_df.withColumn(
        "period_start",
        explode(array(*[date_sub(ingestion_date, offset) for offset in range(days)])),
    )
    price_stats_df = windowed_df.groupBy(
        "period_start", category("make").alias("make")
    ).agg(
        count("*").alias("n"),
        avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return upsert_writer(
        price_stats_df,
        warehouse,
        MAKE_PRICES_TABLE,
        ["period_start", "make"],
        _month_partition_key("period_start"),
    )
