"""Domain configuration for vehicle listings: columns, keys, cleaning rules and table names."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

SEED = 42

LINEAGE_COLUMNS = ("record_id", "ingestion_timestamp", "source_file")

# The columns of a CSV export, in order, with their data types in the bronze table.
EXPORT_COLUMNS = {
    "year": "int",
    "make": "string",
    "model": "string",
    "kilometres": "string",
    "body_type": "string",
    "engine": "string",
    "transmission": "string",
    "drivetrain": "string",
    "exterior_colour": "string",
    "interior_colour": "string",
    "passengers": "double",
    "doors": "string",
    "fuel_type": "string",
    "city": "string",
    "highway": "string",
    "price": "int",
    "condition_notes": "string",
}
REQUIRED_COLUMNS = ("year", "make", "model", "price")
ATTRIBUTE_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name != "condition_notes")

MODEL_KEY = ("make", "model")
MODEL_YEAR_KEY = ("make", "model", "year")
# Deduplication key: listings that match on these columns describe the same vehicle.
VEHICLE_KEY = (
    "make",
    "model",
    "year",
    "kilometres",
    "price",
    "body_type",
    "engine",
    "transmission",
)

# Grouping keys for median imputation of each numeric column.
MEASURE_IMPUTATION_KEYS = {
    "kilometres": MODEL_YEAR_KEY,
    "city": MODEL_KEY,
    "highway": MODEL_KEY,
}
ENGINE_IMPUTATION_KEYS = {"engine_displacement": MODEL_KEY, "cylinder_count": MODEL_KEY}
# Text columns whose missing values are imputed from other listings of the same make and model.
IMPUTED_TEXT_COLUMNS = ("engine", "transmission")
# Columns monitored for missing values in every layer.
MONITORED_COLUMNS = ("kilometres", "engine", "transmission", "city", "highway")

# Standard fuel names by keyword. The first matching keyword is used, so "Gas/Electric Hybrid" maps to Gasoline.
FUEL_NAMES = {
    "GAS": "Gasoline",
    "PREMIUM": "Premium Unleaded",
    "DIESEL": "Diesel",
    "ELECTRIC": "Electric",
    "HYBRID": "Hybrid",
}

# Default seat and door counts by body type, used when the values are missing.
SEATS_BY_BODY = {"SUV": 5.0, "TRUCK": 2.0, "COUPE": 4.0}
DEFAULT_SEATS = 5.0
DOORS_BY_BODY = {"COUPE": 2.0, "TRUCK": 2.0}
DEFAULT_DOORS = 4.0

# Input features of the price models.
CATEGORICAL_INPUTS = ("make", "body_type", "fuel_type", "transmission", "drivetrain")
NUMERIC_INPUTS = (
    "kilometres",
    "city",
    "highway",
    "vehicle_age",
    "avg_fuel_efficiency",
    "engine_displacement",
    "cylinder_count",
    "model_frequency_log",
)

BRONZE_TABLE = "bronze_vehicles"
SILVER_TABLE = "silver_vehicles"
GOLD_TABLE = "gold_vehicles"
TRAIN_TABLE = f"{GOLD_TABLE}_train"
TEST_TABLE = f"{GOLD_TABLE}_test"
PREDICTIONS_TABLE = "vehicle_price_predictions"


@dataclass(frozen=True)
class Settings:
    """Configuration for cleaning and feature engineering. All bounds are inclusive."""

    current_year: int = field(default_factory=lambda: date.today().year)
    min_year: int = 1990
    min_price: float = 1_000
    max_price: float = 1_000_000
    min_kilometres: float = 0
    max_kilometres: float = 500_000
    train_share: float = 0.8
    seed: int = SEED

    @property
    def bounds(self) -> dict[str, tuple[float, float]]:
        """The valid range of each validated column. Next year is allowed because its models are already on sale."""
        return {
            "year": (self.min_year, self.current_year + 1),
            "price": (self.min_price, self.max_price),
            "kilometres": (self.min_kilometres, self.max_kilometres),
        }
