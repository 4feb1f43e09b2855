"""Queries that build model features and check new vehicles against the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.functions.missing import finite_or_null
from forecourt.functions.parsing import (
    cylinder_rule,
    extract_cylinders,
    extract_displacement,
)
from forecourt.ml.preprocessing import fit_preprocessor, fit_scaler
from forecourt.operators.correlation import prune_correlated
from forecourt.operators.drift import numeric_drift, unseen_values
from forecourt.operators.duplicates import copies_in
from forecourt.operators.frequency import fit_frequency, frequency_encode
from forecourt.operators.imputation import fit_medians, impute_group_median
from forecourt.operators.indicators import encode_indicators, fit_indicators
from forecourt.operators.sampling import (
    partition_by_split,
    train_test_split,
    union_splits,
)
from forecourt.plans.gold import build_gold, write_splits
from forecourt.plans.training import PRICE_FEATURE_SPEC
from forecourt.queries.inputs import (
    SETTINGS,
    load_bronze_listings,
    load_distinct_requests,
    load_gold_listings,
    load_silver_listings,
    load_train_test,
    load_train_listings,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_table
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import (
    ENGINE_IMPUTATION_KEYS,
    GOLD_TABLE,
    MEASURE_IMPUTATION_KEYS,
    MODEL_YEAR_KEY,
    SILVER_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
)

CORRELATION_THRESHOLD = 0.9


def gold_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold, train and test tables from the cleaned listings, and return the stored gold table."""
    warehouse = Warehouse.scratch(spark)
    build_gold(warehouse, SETTINGS, load_silver_listings(spark, data_dir))
    return warehouse.read(GOLD_TABLE)


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned listings to train and test tables, and return each listing's split assignment."""
    warehouse = Warehouse.scratch(spark)
    listings = load_silver_listings(spark, data_dir)
    write_splits(
        warehouse,
        SILVER_TABLE,
        *train_test_split(listings, SETTINGS.train_share, SETTINGS.seed),
        listings.count(),
    )
    stored_splits = union_splits(
        warehouse.read(f"{SILVER_TABLE}_train"), warehouse.read(f"{SILVER_TABLE}_test")
    )
    return stored_splits.select("record_id", "price", "split")


def publish_gold_tables(
    spark: SparkSession, data_dir: str, *, database: str = "forecourt_gold"
) -> DataFrame:
    """Publish the gold train and test tables to a catalog database, and return the union of the published tables."""
    warehouse = Warehouse.scratch(spark)
    gold = load_gold_listings(spark, data_dir)
    write_splits(warehouse, GOLD_TABLE, *partition_by_split(gold), gold.count())
    warehouse.publish(database, [TRAIN_TABLE, TEST_TABLE])
    return union_splits(
        *[read_table(spark, f"{database}.{name}") for name in (TRAIN_TABLE, TEST_TABLE)]
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test listings whose features and price also occur in the training set, which inflates test scores."""
    train, test = load_train_test(spark, data_dir)
    leaked = copies_in(
        test,
        train,
        [*PRICE_FEATURE_SPEC.inputs, PRICE_FEATURE_SPEC.target],
        "record_id",
    )
    return leaked.select("record_id", *MODEL_YEAR_KEY, "price", "copies", "first_copy")


def engine_specs_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract displacement and cylinder count from bronze engine text, ignoring case to match forms like ``4CYL``."""
    return load_bronze_listings(spark, data_dir).select(
        "record_id",
        extract_displacement("engine", ignore_case=True).alias("engine_displacement"),
        extract_cylinders("engine", ignore_case=True).alias("cylinder_count"),
        cylinder_rule("engine", ignore_case=True).alias("cylinder_rule"),
    )


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in new vehicles with training set medians, and count the imputed values per vehicle."""
    imputation_keys = MEASURE_IMPUTATION_KEYS | ENGINE_IMPUTATION_KEYS
    medians = materialize(
        fit_medians(load_train_listings(spark, data_dir), imputation_keys)
    )
    missing_count = sum(
        finite_or_null(name).isNull().cast("int") for name in imputation_keys
    )
    requests = load_distinct_requests(
        spark, data_dir, *MODEL_YEAR_KEY, *imputation_keys
    ).withColumn("gaps_before", missing_count)
    imputed = impute_group_median(requests, imputation_keys, medians)
    return imputed.select(
        "record_id",
        *imputation_keys,
        (col("gaps_before") - missing_count).alias("filled_count"),
    )


def frequency_encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the ``model`` column of the cleaned listings, using counts from the training set."""
    counts = materialize(fit_frequency(load_train_listings(spark, data_dir), "model"))
    return frequency_encode(
        load_silver_listings(spark, data_dir).select("record_id", "model"),
        counts,
        "model",
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each new vehicle's categorical features as a sparse vector: ``width`` and ``active`` indices."""
    indicators = fit_indicators(
        load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC.categorical
    )
    encoded = encode_indicators(
        load_distinct_requests(spark, data_dir, *PRICE_FEATURE_SPEC.categorical),
        indicators,
        PRICE_FEATURE_SPEC.categorical,
    )
    return encoded.select("record_id", lit(indicators.count()).alias("width"), "active")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features of all gold listings with a scaler fitted on the training set."""
    scaler = fit_scaler(
        load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC.numeric
    )
    scaled_columns = [
        scaler.scaled(name).alias(name) for name in PRICE_FEATURE_SPEC.numeric
    ]
    return load_gold_listings(spark, data_dir).select(
        "record_id", "split", *scaled_columns
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each gold listing as a dense vector of one-hot categorical and standardised numeric features."""
    features = fit_preprocessor(
        load_train_listings(spark, data_dir), PRICE_FEATURE_SPEC
    ).indicator_vector
    return load_gold_listings(spark, data_dir).select(
        "record_id", "split", features.alias("features"), "price"
    )


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric features to keep and, for each dropped one, the more predictive correlated feature."""
    return prune_correlated(
        load_train_listings(spark, data_dir),
        PRICE_FEATURE_SPEC.target,
        PRICE_FEATURE_SPEC.numeric,
        CORRELATION_THRESHOLD,
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values of new vehicles that do not occur in the training set."""
    requests = load_distinct_requests(
        spark, data_dir, "ingestion_timestamp", *PRICE_FEATURE_SPEC.categorical
    )
    unseen = unseen_values(
        load_train_listings(spark, data_dir),
        requests,
        PRICE_FEATURE_SPEC.categorical,
        "ingestion_timestamp",
    )
    return unseen.withColumnsRenamed({"rows": "requests", "share": "request_share"})


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric feature between the training set and new vehicles, to decide when to retrain."""
    requests = load_distinct_requests(spark, data_dir, *PRICE_FEATURE_SPEC.numeric)
    drift = numeric_drift(
        load_train_listings(spark, data_dir), requests, PRICE_FEATURE_SPEC.numeric
    )
    return drift.withColumnsRenamed({"new_n": "request_n", "new_mean": "request_mean"})
