"""Queries that clean bronze listings and audit the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    when,
)

from forecourt.functions.missing import null_if_empty
from forecourt.functions.parsing import parse_odometer
from forecourt.functions.text import first_keyword, map_keywords, normalize_text
from forecourt.operators.columns import fill_category
from forecourt.operators.duplicates import deduplicate, map_duplicates
from forecourt.operators.imputation import (
    attach_medians,
    fit_categories,
    fit_medians,
    impute_group_category,
)
from forecourt.operators.ranking import top_rows
from forecourt.operators.reshaping import explode_rows
from forecourt.operators.sampling import preview
from forecourt.operators.segments import group_means, value_counts
from forecourt.plans import incremental, silver
from forecourt.queries.inputs import (
    SETTINGS,
    load_bronze_listings,
    load_silver_listings,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import (
    ATTRIBUTE_COLUMNS,
    IMPUTED_TEXT_COLUMNS,
    FUEL_NAMES,
    MEASURE_IMPUTATION_KEYS,
    MODEL_KEY,
    MODEL_YEAR_KEY,
    SILVER_TABLE,
    VEHICLE_KEY,
)

PREVIEW_ROWS = 5
MEDIAN_RANK_ERROR = 0.001


def silver_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from the bronze listings and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    silver.build_silver(
        warehouse, SETTINGS, load_bronze_listings(spark, data_dir, spread=True)
    )
    return warehouse.read(SILVER_TABLE)


def cleaning_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts before and after each cleaning step that filters bronze rows."""
    return silver.compute_attrition(
        load_bronze_listings(spark, data_dir, spread=True), SETTINGS
    )


def outlier_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the listings that fail the range check, with their failed rules."""
    warehouse = Warehouse.scratch(spark)
    silver.quarantine_outliers(
        warehouse, SETTINGS, load_bronze_listings(spark, data_dir)
    )
    return warehouse.read(silver.OUTLIERS_TABLE)


def top_makes_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makes by mean price after cleaning, with their count and mean price before cleaning."""
    cleaned = silver.clean(load_bronze_listings(spark, data_dir, spread=True), SETTINGS)
    raw_stats, cleaned_stats = (
        group_means(fill_category(listings, ["make"]), ["make"], "price")
        for listings in (load_bronze_listings(spark, data_dir), cleaned)
    )
    top_makes = top_rows(cleaned_stats, [desc("mean_price"), "make"], 10).select(
        "make", "place", "n", "mean_price"
    )
    return broadcast(top_makes).join(
        raw_stats.toDF("make", "raw_n", "raw_mean_price"), "make"
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odometer and fuel consumption strings that fail to parse, with their row and file counts."""
    parse_failures = explode_rows(
        {"column_name": name, "raw_text": when(parse(name).isNull(), col(name))}
        for name, parse in silver.MEASURE_PARSERS.items()
    )
    return (
        load_bronze_listings(spark, data_dir)
        .select("record_id", "source_file", parse_failures)
        .filter(col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("n"),
            count_distinct("source_file").alias("files"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def fuel_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw fuel type spelling with its count and standardised name, for reviewing the mapping rules."""
    spellings = value_counts(load_bronze_listings(spark, data_dir), "fuel_type")
    return spellings.select(
        col("fuel_type").alias("spelling"),
        map_keywords("fuel_type", FUEL_NAMES).alias("standard_name"),
        first_keyword("fuel_type", FUEL_NAMES).isNotNull().alias("recognised"),
        "n",
    )


def median_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every imputed odometer and fuel consumption value, with the source and sample size of its median."""
    imputations = explode_rows(
        {"column_name": name, "fill": when(col(name).isNull(), col(f"{name}_fill"))}
        for name in MEASURE_IMPUTATION_KEYS
    )
    return (
        attach_medians(
            silver.standardise(load_bronze_listings(spark, data_dir, spread=True)),
            MEASURE_IMPUTATION_KEYS,
        )
        .select("record_id", imputations)
        .filter(col("fill").isNotNull())
        .select(
            "record_id",
            "column_name",
            col("fill.median").alias("filled_value"),
            col("fill.source").alias("fill_source"),
            "fill.donors",
        )
    )


def _load_odometer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_kilometres = parse_odometer("kilometres").alias("kilometres")
    raw_kilometres = col("kilometres").alias("raw_kilometres")
    return load_bronze_listings(spark, data_dir).select(
        "record_id", *MODEL_YEAR_KEY, raw_kilometres, parsed_kilometres
    )


def preview_imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random listings with an imputed odometer reading, as a spot check."""
    with_medians = attach_medians(
        _load_odometer_readings(spark, data_dir), silver.ODOMETER_IMPUTATION_KEYS
    )
    return preview(
        with_medians, PREVIEW_ROWS, where=col("kilometres").isNull(), seed=SETTINGS.seed
    ).select(
        "record_id",
        *MODEL_YEAR_KEY,
        "raw_kilometres",
        col("kilometres_fill.median").alias("filled_kilometres"),
    )


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute odometer readings with approximate medians, which need fewer shuffles than exact medians."""
    readings = _load_odometer_readings(spark, data_dir)
    medians = materialize(
        fit_medians(readings, silver.ODOMETER_IMPUTATION_KEYS, MEDIAN_RANK_ERROR)
    )
    imputation = col("kilometres_fill")
    return attach_medians(readings, silver.ODOMETER_IMPUTATION_KEYS, medians).select(
        "record_id",
        coalesce("kilometres", imputation["median"]).alias("kilometres"),
        when(col("kilometres").isNull(), imputation["source"])
        .otherwise("original")
        .alias("fill_source"),
    )


def impute_category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing engine and transmission values with the mode for the same make and model."""
    normalised = load_bronze_listings(spark, data_dir).withColumns(
        {name: normalize_text(name) for name in IMPUTED_TEXT_COLUMNS}
    )
    modes = materialize(
        fit_categories(normalised, IMPUTED_TEXT_COLUMNS, MODEL_KEY, strategy="mode")
    )
    with_missing_flags = normalised.withColumns(
        {
            f"{name}_missing": null_if_empty(name).isNull()
            for name in IMPUTED_TEXT_COLUMNS
        }
    )
    return impute_group_category(
        with_missing_flags, IMPUTED_TEXT_COLUMNS, MODEL_KEY, modes
    ).select(
        "record_id",
        *IMPUTED_TEXT_COLUMNS,
        *[
            (col(f"{name}_missing") & col(name).isNotNull()).alias(f"{name}_filled")
            for name in IMPUTED_TEXT_COLUMNS
        ],
    )


def dedupe_all_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze listings by exact match on all vehicle attributes, with each group's size as ``copies``."""
    listings = load_bronze_listings(spark, data_dir, spread=True).select(
        "record_id", "source_file", *ATTRIBUTE_COLUMNS
    )
    return deduplicate(
        listings, ATTRIBUTE_COLUMNS, summaries={"copies": count("*")}
    ).select(
        "record_id", "source_file", *MODEL_YEAR_KEY, "kilometres", "price", "copies"
    )


def duplicate_listing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate cleaned listing to the listing retained for the same vehicle."""
    return map_duplicates(
        load_silver_listings(spark, data_dir),
        VEHICLE_KEY,
        "record_id",
        carry=["source_file"],
    )


def silver_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned listings into the current vehicles table in monthly batches, and return the table."""
    warehouse = Warehouse.scratch(spark)
    incremental.merge_monthly_listings(warehouse, load_silver_listings(spark, data_dir))
    return warehouse.read(incremental.CURRENT_VEHICLES_TABLE)
