"""Market analysis queries over the gold listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from forecourt.operators import correlation, sampling
from forecourt.operators.binning import histograms
from forecourt.operators.columns import fill_category
from forecourt.operators.segments import (
    depreciation_curve,
    keep_top_groups,
    segment_means,
)
from forecourt.operators.sketches import approximate_percentiles
from forecourt.plans import history, market
from forecourt.queries.inputs import SETTINGS, load_gold_listings, listing_history
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import MODEL_KEY

PRICE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
ODOMETER_BAND_WIDTH = 25_000


def market_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market report and its chart tables, and return the summary."""
    return market.build_market_report(
        Warehouse.scratch(spark), load_gold_listings(spark, data_dir)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price, kilometres, year and vehicle age."""
    return histograms(load_gold_listings(spark, data_dir), market.HISTOGRAM_BINS)


def sample_if_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings for plotting: a 10% sample if the table is large, otherwise all rows."""
    sampled_df = sampling.sample_if_large(
        load_gold_listings(spark, data_dir), SETTINGS.seed
    )
    return sampled_df.select(
        "record_id",
        "make",
        "body_type",
        "year",
        "vehicle_age",
        "kilometres",
        "price",
        "split",
    )


def sampled_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feature histograms from the plotting sample, using bin ranges from the full table."""
    gold = load_gold_listings(spark, data_dir)
    rate = sampling.sampling_rate(gold)
    counts = histograms(
        sampling.sample(gold, rate, SETTINGS.seed), market.HISTOGRAM_BINS, range_of=gold
    )
    return counts.select(
        "feature",
        "bin",
        "lower_edge",
        F.round(col("n") / rate).cast("bigint").alias("n_estimate"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features, as the lower triangle of a heat map."""
    return correlation.correlation_matrix(
        load_gold_listings(spark, data_dir, spread=True), market.HEAT_MAP_FEATURES
    )


def body_type_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for the top eight body types by median price."""
    return market.body_type_boxes(load_gold_listings(spark, data_dir))


def top_body_type_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings for the top eight body types by median price, flagging price outliers within each type."""
    gold = fill_category(load_gold_listings(spark, data_dir), ["body_type"])
    top_listings = keep_top_groups(gold, "body_type", "price", market.TOP_BODY_TYPES)
    return top_listings.select("record_id", "body_type", "place", "price", "is_outlier")


def depreciation_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price by make and vehicle age, and the percentage retained relative to the make's newest vehicles."""
    gold = fill_category(load_gold_listings(spark, data_dir), ["make"])
    return depreciation_curve(gold, "vehicle_age", "price", by=["make"])


def depreciation_fit_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential depreciation per non-empty make and model, returning the new price and yearly retention rate."""
    valid_df = load_gold_listings(spark, data_dir).filter(
        (col("make") != "") & (col("model") != "")
    )
    curves = correlation.fit_exponential(valid_df, MODEL_KEY, "vehicle_age", "price")
    return curves.withColumnsRenamed(
        {"start": "new_price", "factor": "yearly_retention"}
    )


def price_by_odometer_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and mean price per 25,000 km odometer band, ordered by mean price descending."""
    band_start = floor(col("kilometres") / ODOMETER_BAND_WIDTH) * ODOMETER_BAND_WIDTH
    return segment_means(
        load_gold_listings(spark, data_dir).withColumn("band_start", band_start),
        "band_start",
        "price",
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index over comparable vehicles."""
    return history.price_index(listing_history(spark, data_dir))


def region_season_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate like-for-like price factors for each region and calendar month, plus the yearly trend."""
    return history.fit_price_factors(listing_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles overall, by make and by body type."""
    gold = fill_category(
        load_gold_listings(spark, data_dir), ["make", "body_type"]
    ).withColumn("market", lit("all"))
    prices = gold.unpivot(
        "price", ["make", "body_type", "market"], "dimension", "segment"
    )
    return approximate_percentiles(
        prices, ["dimension", "segment"], "price", PRICE_PERCENTILES
    )
