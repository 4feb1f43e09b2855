"""Vehicle valuations for buyers, sellers, dealers and insurers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from forecourt.functions.measures import safe_ratio
from forecourt.operators.filters import complete
from forecourt.operators.joins import join_on_group
from forecourt.operators.neighbours import find_nearest_neighbours
from forecourt.operators.ranking import quantiles, top_rows_per_group
from forecourt.operators.reshaping import explode_rows, grouping_set_keys
from forecourt.sources.scratch import materialize
from forecourt.vehicles import MODEL_KEY, MODEL_YEAR_KEY

# Market segments and their grouping keys, ordered from most to least specific.
SEGMENTS = {
    "make_model_year": MODEL_YEAR_KEY,
    "make_model": MODEL_KEY,
    "make": ("make",),
    "market": (),
}
_GUIDANCE_QUANTILES = {"low_price": 0.25, "typical_price": 0.5, "high_price": 0.75}


def estimate_recency_key() -> Column:
    """Return the sort key for a listing's estimates: timestamp, then model version, then predicted value."""
    return struct("prediction_timestamp", "model_version", "prediction")


def with_latest_estimate(listings: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each listing's latest ``estimate``, or null if never scored. Estimates are aggregated before the join."""
    latest_estimates = estimates.groupBy("record_id").agg(
        F.max(estimate_recency_key())["prediction"].alias("estimate")
    )
    return listings.join(latest_estimates, "record_id", "left")


def classify_asking_prices(
    listings: DataFrame,
    estimates: DataFrame,
    fair_range: tuple[float, float] = (0.8, 1.2),
) -> DataFrame:
    """Classify each asking price by its ratio to the latest estimate."""
    ratio = col("price_ratio")
    verdict = (
        when(ratio.isNull(), "unscored")
        .when(ratio < fair_range[0], "underpriced")
        .when(ratio > fair_range[1], "overpriced")
        .otherwise("fair")
    )
    return (
        with_latest_estimate(listings, estimates)
        .select(
            "record_id",
            "price",
            "estimate",
            safe_ratio("price", "estimate").alias("price_ratio"),
        )
        .withColumn("verdict", verdict)
    )


def find_best_deals(listings: DataFrame, estimates: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` listings priced furthest below their estimate for each non-empty make and model."""
    deals = (
        with_latest_estimate(
            listings.filter((col("make") != "") & (col("model") != "")), estimates
        )
        .select(
            "record_id",
            *MODEL_YEAR_KEY,
            "price",
            "estimate",
            (col("estimate") - col("price")).alias("saving"),
        )
        .filter(col("saving") > 0)
    )
    ranked = top_rows_per_group(deals, MODEL_KEY, [desc("saving"), "record_id"], k)
    return ranked.select(
        "record_id", *MODEL_YEAR_KEY, "place", "price", "estimate", "saving"
    )


def compute_inventory_values(
    listings: DataFrame, estimates: DataFrame, inventory_column: str = "source_file"
) -> DataFrame:
    """Compare each inventory's total asking price with the total estimate of its scored listings."""
    scored_price = when(col("estimate").isNotNull(), col("price")).otherwise(0.0)
    return (
        with_latest_estimate(listings, estimates)
        .groupBy(inventory_column)
        .agg(
            count("*").alias("listings"),
            count("estimate").alias("scored"),
            F.sum("price").alias("asking_total"),
            F.sum(scored_price).alias("scored_asking_total"),
            coalesce(F.sum("estimate"), lit(0.0)).alias("estimated_total"),
        )
        .withColumn(
            "asking_ratio", safe_ratio("scored_asking_total", "estimated_total")
        )
    )


def with_price_per_km(listings: DataFrame) -> DataFrame:
    """Add ``price_per_km`` and ``peer_median``, its median over listings of the same make, model and year.

    The ratio is derived from the price, so using it as a model feature would leak the target.
    """
    with_ratio = listings.withColumn("price_per_km", safe_ratio("price", "kilometres"))
    peer_medians = quantiles(
        with_ratio, MODEL_YEAR_KEY, "price_per_km", {"peer_median": 0.5}
    ).drop("n")
    return join_on_group(with_ratio, materialize(peer_medians), MODEL_YEAR_KEY)


def compute_price_guidance(
    requests: DataFrame, listings: DataFrame, min_listings: int = 10
) -> DataFrame:
    """Return price quartiles per request, from the most specific segment with at least ``min_listings`` listings."""
    segment_rows = explode_rows(
        {
            "basis": basis,
            **grouping_set_keys(keys, MODEL_YEAR_KEY),
            "price": when(complete(keys), col("price")),
        }
        for basis, keys in SEGMENTS.items()
    )
    segment_quartiles = materialize(
        quantiles(
            listings.select(segment_rows),
            ["basis", *MODEL_YEAR_KEY],
            "price",
            _GUIDANCE_QUANTILES,
            listings.count(),
        )
        .filter((col("n") >= min_listings) | (col("basis") == "market"))
        .withColumn(
            "guide", struct("basis", col("n").alias("listings"), *_GUIDANCE_QUANTILES)
        )
    )
    enriched_requests = requests.select("record_id", *MODEL_YEAR_KEY)
    for basis, keys in SEGMENTS.items():
        segment_lookup = segment_quartiles.filter(col("basis") == basis).select(
            *keys, col("guide").alias(f"by_{basis}")
        )
        enriched_requests = join_on_group(enriched_requests, segment_lookup, keys)
    most_specific = enriched_requests.select(
        "record_id", coalesce(*[f"by_{basis}" for basis in SEGMENTS]).alias("guide")
    )
    return most_specific.select("record_id", "guide.*").fillna(
        {"basis": "market", "listings": 0}
    )


def estimate_replacement_values(
    requests: DataFrame, listings: DataFrame, k: int = 5
) -> DataFrame:
    """Value each request at the median price of its ``k`` nearest listings by odometer in its make, model and year."""
    request_vehicles = requests.select("record_id", *MODEL_YEAR_KEY, "kilometres")
    with_neighbours = find_nearest_neighbours(
        request_vehicles,
        listings,
        MODEL_YEAR_KEY,
        "kilometres",
        k,
        "record_id",
        carry=["price"],
    )
    sorted_prices = sort_array("neighbours.price")
    neighbour_count = size("neighbours")
    median = (
        get(sorted_prices, shiftright(neighbour_count - 1, 1))
        + get(sorted_prices, shiftright(neighbour_count, 1))
    ) / 2
    return with_neighbours.select(
        "record_id",
        col("neighbours.record_id").alias("comparable_ids"),
        median.alias("replacement_value"),
        array_max("neighbours.gap").alias("max_km_gap"),
    )
