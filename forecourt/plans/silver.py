"""The silver layer: parse, standardise, impute, range-check and deduplicate listings.

The order matters. Imputation is fitted on all listings, including outliers and duplicates, and deduplication
compares the imputed values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, size

from forecourt import vehicles
from forecourt.concurrency import map_concurrently
from forecourt.functions.aggregates import alias_columns
from forecourt.functions.parsing import parse_consumption, parse_count, parse_odometer
from forecourt.functions.text import map_keywords, normalize_text
from forecourt.operators.columns import coerce_types, conform, impute_by_rule
from forecourt.operators.duplicates import deduplicate
from forecourt.operators.filters import (
    complete,
    drop_missing,
    failed_bounds,
    filter_ranges,
)
from forecourt.operators.imputation import (
    fit_categories,
    fit_medians,
    impute_group_category,
    impute_group_median,
)
from forecourt.operators.quality import gap_counts, step_attrition
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import check_row_count
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import (
    IMPUTED_TEXT_COLUMNS,
    BRONZE_TABLE,
    MEASURE_IMPUTATION_KEYS,
    MODEL_KEY,
    SILVER_TABLE,
    VEHICLE_KEY,
    Settings,
)

MEDIANS_TABLE = "silver_medians"
IMPUTED_TEXTS_TABLE = "silver_borrowed_texts"
OUTLIERS_TABLE = "outlier_vehicles"

MEASURE_PARSERS = {
    "kilometres": parse_odometer,
    "city": parse_consumption,
    "highway": parse_consumption,
}
ODOMETER_IMPUTATION_KEYS = {"kilometres": MEASURE_IMPUTATION_KEYS["kilometres"]}
SILVER_COLUMNS = (
    *vehicles.LINEAGE_COLUMNS,
    *MODEL_KEY,
    *[name for name in vehicles.ATTRIBUTE_COLUMNS if name not in MODEL_KEY],
)

_FUEL_CONSUMPTION_COLUMNS = ("city", "highway")


def completeness_aggregates() -> dict[str, Column]:
    """Return the missing-value counts used to monitor the completeness of bronze and silver listings."""
    return gap_counts(vehicles.MONITORED_COLUMNS, empty_too=IMPUTED_TEXT_COLUMNS)


def _standardise_key_columns(bronze: DataFrame) -> DataFrame:
    text_columns = {name: normalize_text(name) for name in IMPUTED_TEXT_COLUMNS}
    parsed = bronze.withColumns(
        {"kilometres": parse_odometer("kilometres"), **text_columns}
    )
    return coerce_types(parsed, {"year": "int", "price": "double"})


def _standardise_detail_columns(bronze: DataFrame) -> DataFrame:
    parsed_columns = {
        **{name: parse_consumption(name) for name in _FUEL_CONSUMPTION_COLUMNS},
        "fuel_type": map_keywords("fuel_type", vehicles.FUEL_NAMES),
        "doors": parse_count("doors", vehicles.DEFAULT_DOORS),
    }
    return (
        bronze.withColumns(parsed_columns)
        .transform(
            impute_by_rule,
            "passengers",
            "body_type",
            vehicles.SEATS_BY_BODY,
            vehicles.DEFAULT_SEATS,
        )
        .transform(
            impute_by_rule,
            "doors",
            "body_type",
            vehicles.DOORS_BY_BODY,
            vehicles.DEFAULT_DOORS,
        )
    )


def standardise(bronze: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps. They are stateless, so this also works on a streaming DataFrame."""
    return _standardise_detail_columns(_standardise_key_columns(bronze))


@dataclass(frozen=True)
class ImputationLookups:
    """Lookup tables fitted on a set of listings, used to impute missing values in any listing."""

    medians: DataFrame
    texts: DataFrame

    @classmethod
    def fit(
        cls, listings: DataFrame, warehouse: Warehouse | None = None
    ) -> ImputationLookups:
        """Fit the lookups on standardised listings. If a warehouse is given, store them for later batches."""
        tables = {
            MEDIANS_TABLE: fit_medians(listings, MEASURE_IMPUTATION_KEYS),
            IMPUTED_TEXTS_TABLE: fit_categories(
                listings, IMPUTED_TEXT_COLUMNS, MODEL_KEY
            ),
        }
        if warehouse is None:
            return cls(
                *map_concurrently(listings.sparkSession, materialize, tables.values())
            )
        warehouse.replace_all(tables)
        return cls.load(warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse) -> ImputationLookups:
        """Load the lookups stored by the warehouse's latest silver build."""
        return cls(warehouse.read(MEDIANS_TABLE), warehouse.read(IMPUTED_TEXTS_TABLE))

    def fill_key(self, listings: DataFrame) -> DataFrame:
        """Impute missing values in the vehicle key columns."""
        text_imputed = impute_group_category(
            listings, IMPUTED_TEXT_COLUMNS, MODEL_KEY, self.texts
        )
        return impute_group_median(text_imputed, ODOMETER_IMPUTATION_KEYS, self.medians)

    def fill_details(self, listings: DataFrame) -> DataFrame:
        """Impute missing fuel consumption values."""
        return impute_group_median(
            listings,
            {name: MEASURE_IMPUTATION_KEYS[name] for name in _FUEL_CONSUMPTION_COLUMNS},
            self.medians,
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Impute the key and fuel consumption columns of standardised listings. No rows are added or removed."""
        return self.fill_details(self.fill_key(listings))


def _deduplicate_valid_vehicles(
    bronze: DataFrame, settings: Settings, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the first listing of each vehicle that passes the range check, with its listing count as ``copies``.

    Only the vehicle key columns are cleaned in every row. The other columns are cleaned after deduplication.
    """
    lookups = ImputationLookups.fit(standardise(bronze), warehouse)
    valid_listings = filter_ranges(
        lookups.fill_key(_standardise_key_columns(bronze.select(*SILVER_COLUMNS))),
        settings.bounds,
    )
    deduplicated = deduplicate(
        valid_listings,
        VEHICLE_KEY,
        summaries={"copies": count("*")},
        whole_rows=warehouse is not None,
    )
    return lookups.fill_details(_standardise_detail_columns(deduplicated))


def _finalise_silver(deduplicated: DataFrame) -> DataFrame:
    return conform(
        drop_missing(deduplicated, _FUEL_CONSUMPTION_COLUMNS, "all"),
        SILVER_COLUMNS,
        stamp="silver_processing_timestamp",
    )


def _remaining_row_aggregates() -> dict[str, Column]:
    """Return aggregates over the deduplicated vehicles that count the rows remaining after each filtering step."""
    return {
        "outliers": coalesce(F.sum("copies"), lit(0)),
        "duplicates": count("*"),
        "no_fuel_use": count_if(complete(_FUEL_CONSUMPTION_COLUMNS, "all")),
    }


def clean(bronze: DataFrame, settings: Settings) -> DataFrame:
    """Transform bronze listings into silver rows without writing them to the warehouse."""
    return _finalise_silver(_deduplicate_valid_vehicles(bronze, settings))


def compute_attrition(bronze: DataFrame, settings: Settings) -> DataFrame:
    """Return the row counts before and after each filtering step of `clean`."""
    step_aggregates = _remaining_row_aggregates()
    counts = _deduplicate_valid_vehicles(bronze, settings).agg(
        *alias_columns(step_aggregates)
    )
    return step_attrition(
        counts.withColumn("bronze", bronze.agg(count("*")).scalar()),
        "bronze",
        list(step_aggregates),
    )


def build_silver(
    warehouse: Warehouse, settings: Settings, bronze: DataFrame | None = None
) -> dict:
    """Overwrite the silver table and its imputation lookups. ``bronze`` defaults to the stored bronze table."""
    bronze = warehouse.read(BRONZE_TABLE) if bronze is None else bronze
    attrition_observation = Observation()
    completeness_observation = Observation()
    deduplicated = _deduplicate_valid_vehicles(bronze, settings, warehouse).observe(
        attrition_observation, *alias_columns(_remaining_row_aggregates())
    )
    rows_out = warehouse.replace(
        SILVER_TABLE,
        _finalise_silver(deduplicated).observe(
            completeness_observation, *alias_columns(completeness_aggregates())
        ),
    )
    rows_in = bronze.count()
    rows_after = attrition_observation.get
    removed_counts = {
        "outliers": rows_in - rows_after["outliers"],
        "duplicates": rows_after["outliers"] - rows_after["duplicates"],
        "no_fuel_use": rows_after["duplicates"] - rows_out,
    }
    return warehouse.report(
        "silver",
        {
            "rows_in": rows_in,
            "rows": rows_out,
            "removed": removed_counts,
            "gaps": completeness_observation.get,
        },
    )


def quarantine_outliers(
    warehouse: Warehouse, settings: Settings, bronze: DataFrame | None = None
) -> dict:
    """Write the listings that fail the range check to the outliers table, each with its failed rules."""
    bronze = warehouse.read(BRONZE_TABLE) if bronze is None else bronze
    parsed = bronze.select(
        "record_id",
        "source_file",
        *MODEL_KEY,
        "year",
        "price",
        parse_odometer("kilometres").alias("kilometres"),
    )
    imputed = impute_group_median(parsed, ODOMETER_IMPUTATION_KEYS)
    outliers = imputed.withColumn(
        "failed_rules", failed_bounds(settings.bounds)
    ).filter(size("failed_rules") > 0)
    rejected_count = warehouse.replace(OUTLIERS_TABLE, outliers)
    passed_count = filter_ranges(imputed, settings.bounds).count()
    check_row_count(
        "Passed and rejected listings", passed_count + rejected_count, bronze.count()
    )
    return warehouse.report(
        "outliers", {"passed": passed_count, "rejected": rejected_count}
    )
