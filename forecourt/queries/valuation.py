"""Valuation queries over the silver listings and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import valuation
from forecourt.queries.inputs import (
    load_distinct_requests,
    load_prediction_log,
    load_silver_listings,
)
from forecourt.vehicles import MODEL_YEAR_KEY


def mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing as underpriced, fair or overpriced relative to its latest estimate."""
    return valuation.classify_asking_prices(
        load_silver_listings(spark, data_dir), load_prediction_log(spark, data_dir)
    )


def best_deals_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three listings per make and model that are priced furthest below their estimate."""
    return valuation.find_best_deals(
        load_silver_listings(spark, data_dir), load_prediction_log(spark, data_dir)
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total asking price with the total estimated value for each source file."""
    return valuation.compute_inventory_values(
        load_silver_listings(spark, data_dir), load_prediction_log(spark, data_dir)
    )


def price_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price per kilometre driven and the median for its make, model and year."""
    price_per_km_df = valuation.with_price_per_km(load_silver_listings(spark, data_dir))
    return price_per_km_df.select("record_id", "price_per_km", "peer_median")


def seller_price_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price range for each request, using the most specific market segment with enough listings."""
    requests_df = load_distinct_requests(spark, data_dir, *MODEL_YEAR_KEY)
    return valuation.compute_price_guidance(
        requests_df, load_silver_listings(spark, data_dir)
    )


def replacement_value_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an insurance replacement value for each request from the five most comparable listings."""
    requests_df = load_distinct_requests(spark, data_dir, *MODEL_YEAR_KEY, "kilometres")
    return valuation.estimate_replacement_values(
        requests_df, load_silver_listings(spark, data_dir)
    )
