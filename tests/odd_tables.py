"""A small data folder in which awkward values, ties and repeats are the rule. All of it is made up for the tests."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
INSTANT = pa.timestamp("us", "UTC")

MONTH_END = datetime(2025, 1, 31, 23, 59, 59, 999999, UTC)
TIMESTAMPS = [
    MONTH_END + timedelta(days=days, microseconds=micros)
    for days in (0, 3, 28, 59)
    for micros in (0, 1)
]
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "_hidden.csv",
    "a b+c%20d.csv",
    "é[1]:{x}*.csv",
    "packed.csv.gz",
    "007",
]
# The last make sorts after the previous one in code point order, but before it in UTF-16 order.
MAKES = (
    ["Arden"] * 8
    + ["Borva"] * 3
    + ["arden", " Arden", "", None, "Unknown", "O'Neil\\", "Ａ", "\U0001f697"]
)
MODELS = ["Kite"] * 6 + ["Lark", "Lark", "kite ", "", None]
BODY_TYPES = [
    "SUV",
    "SUV Coupe",
    "Pickup Truck",
    "coupe",
    "Truck Coupe",
    "Sedan",
    "Van",
    "Wagon",
    "Cab",
    " ",
    "",
    None,
]
ENGINES = [
    "3.5L V6",
    " 2.0l i-4 ",
    "4cyl",
    "4 Cylinder",
    "V6 LT",
    "V99999999999 I-4",
    "5. L",
    "é",
    "",
    " ",
    None,
    None,
]
TRANSMISSIONS = ["Automatic", "automatic ", "CVT\t", "6  Speed", "", " ", None]
FUEL_TYPES = [
    "Gas/Electric Hybrid",
    "premium",
    "Électrique",
    "Electric Hybrid",
    "Hybrid",
    "diesel",
    " flex ",
    "",
    None,
]
ODOMETER_READINGS = [
    "1,000 km",
    "1000 km",
    "500000",
    "500001 km",
    "0 km",
    "-75 km",
    "2147483648",
    "٨١٤ km",
    "n/a",
    "",
    None,
]
FUEL_CONSUMPTIONS = [
    "8.8L/100km",
    "9.0L - 9.5L/100km",
    "9.0L-9.5L/100km",
    "7,5L/100km",
    "6.1 l/100km",
    ".",
    "5.",
    "",
    None,
]
MEASUREMENTS = [6.0, 7.5, 7.5, 9.25, 11.0, 0.1, 14.0, 8.0, NAN, INF, None]
KILOMETRES = [0.0, 1000.0, 1000.0, 2000.0, 3000.0, 3000.5, 48210.0, 120000.0, 500000.0]
PRICES = [
    1000.0,
    9000.0,
    9000.0,
    12000.0,
    12500.5,
    15000.0,
    21000.0,
    100000.0,
    1000000.0,
]

LINEAGE_COLUMNS = {
    "ingestion_timestamp": (INSTANT, TIMESTAMPS),
    "source_file": (TEXT, FILE_NAMES),
}
MAKE_MODEL_COLUMNS = {"make": (TEXT, MAKES), "model": (TEXT, MODELS)}
TYPED_COLUMNS = {
    "year": (INT, [2020] * 6 + [1989, 1990, 2026, 2027, 0, None]),
    **MAKE_MODEL_COLUMNS,
    "kilometres": (TEXT, ODOMETER_READINGS),
    "body_type": (TEXT, BODY_TYPES),
    "engine": (TEXT, ENGINES),
    "transmission": (TEXT, TRANSMISSIONS),
    "drivetrain": (TEXT, ["AWD", "FWD", None]),
    "exterior_colour": (TEXT, ["Red", "#000", 'Blue, "deep"', "back\\slash\\"]),
    "interior_colour": (TEXT, [None]),
    "passengers": (DOUBLE, [5.0, 0.0, 7.5, NAN, None]),
    "doors": (TEXT, ["4", "2 doors", "2/4", "four", " ", "", None]),
    "fuel_type": (TEXT, FUEL_TYPES),
    "city": (TEXT, FUEL_CONSUMPTIONS),
    "highway": (TEXT, FUEL_CONSUMPTIONS),
    "price": (
        INT,
        [9000] * 4 + [15000, 999, 1000, 1000000, 1000001, -5, 2147483647, None],
    ),
    "condition_notes": (TEXT, [None, '18" wheels, "like new"', "word " * 4000, "null"]),
}
CLEANED_COLUMNS = {
    **LINEAGE_COLUMNS,
    **MAKE_MODEL_COLUMNS,
    "year": (INT, [2020, 2020, 2020, 1990, 2026]),
    "kilometres": (DOUBLE, KILOMETRES),
    "body_type": (TEXT, BODY_TYPES),
    "engine": (TEXT, ENGINES),
    **{
        name: TYPED_COLUMNS[name]
        for name in ("transmission", "drivetrain", "exterior_colour", "interior_colour")
    },
    "passengers": (DOUBLE, [5.0]),
    "doors": (DOUBLE, [4.0]),
    "fuel_type": (TEXT, FUEL_TYPES),
    "city": (DOUBLE, MEASUREMENTS),
    "highway": (DOUBLE, MEASUREMENTS),
    "price": (DOUBLE, PRICES),
    "silver_processing_timestamp": (INSTANT, TIMESTAMPS),
}
FEATURE_COLUMNS = {
    **LINEAGE_COLUMNS,
    **MAKE_MODEL_COLUMNS,
    "year": (INT, [2020]),
    "vehicle_age": (INT, [-1, 0, 1, 5, 35]),
    "kilometres": (DOUBLE, KILOMETRES),
    "body_type": (TEXT, BODY_TYPES),
    "engine_displacement": (DOUBLE, [0.1, 0.1, None]),
    "cylinder_count": (DOUBLE, [NAN, None]),
    **{
        name: TYPED_COLUMNS[name]
        for name in ("transmission", "drivetrain", "fuel_type")
    },
    **dict.fromkeys(("city", "highway", "avg_fuel_efficiency"), (DOUBLE, MEASUREMENTS)),
    "model_frequency_log": (DOUBLE, [0.7, 2.3, 4.6, NAN]),
    "price": (DOUBLE, PRICES),
    "gold_processing_timestamp": (INSTANT, TIMESTAMPS),
    "split": (TEXT, ["train", "train", "train", "test"]),
}
GOLD_ONLY_COLUMNS = ("source_file", "gold_processing_timestamp", "split")
REQUEST_COLUMNS = {
    **{
        name: spec
        for name, spec in FEATURE_COLUMNS.items()
        if name not in GOLD_ONLY_COLUMNS
    },
    "make": (TEXT, [*MAKES, "Newcomer"]),
    "year": (INT, [2020, 2020, 2020, 1990, 1900, None]),
    "vehicle_age": (INT, [5, 125, None]),
    "kilometres": (
        DOUBLE,
        [*KILOMETRES, 1500.0, 2500.0, -0.0, -40.0, 1e12, NAN, -INF, None],
    ),
    "cylinder_count": (DOUBLE, [4.0, None]),
    "fuel_type": (TEXT, [*FUEL_TYPES, "Hydrogen"]),
    "price": (DOUBLE, [9000.0, 0.0, NAN, None]),
}
HISTORY_COLUMNS = {
    "listed_at": (
        INSTANT,
        [
            *TIMESTAMPS,
            *(MONTH_END + timedelta(days=days) for days in (-400, -31, 150, 151)),
        ],
    ),
    "region": (TEXT, ["North", "North", "north", "South", "Unknown", "", None]),
    **{
        name: spec
        for name, spec in FEATURE_COLUMNS.items()
        if name not in (*GOLD_ONLY_COLUMNS, *LINEAGE_COLUMNS)
    },
    "year": (INT, [2019, 2020]),
    "sold_at": (INSTANT, [MONTH_END, None]),
    "sale_price": (DOUBLE, [8000.0, 14000.0, 0.0, -1.0, NAN, INF, None]),
}
ESTIMATE_COLUMNS = {
    **MAKE_MODEL_COLUMNS,
    "year": (INT, [2020]),
    "kilometres": (DOUBLE, KILOMETRES),
    "price": (DOUBLE, [*PRICES, 0.0, NAN, INF, None]),
    "prediction": (
        DOUBLE,
        [-12000.0, 0.0, 7500.0, 10500.0, 10000.0, 11250.0, 15000.0, 250000.25],
    ),
    "prediction_timestamp": (INSTANT, TIMESTAMPS[:3]),
    "model_version": (TEXT, ["v0.9", "v0.10", "V1"]),
}


def _sample_row(rng, columns):
    return {name: rng.choice(values) for name, (_, values) in columns.items()}


def _generate_listings(rng, columns, count):
    """Generate rows with unique, unordered IDs. A third of the rows are relistings of a few vehicles."""
    rows = [_sample_row(rng, columns) for _ in range(count)]
    rows += [
        rng.choice(rows[:12]) | _sample_row(rng, LINEAGE_COLUMNS)
        for _ in range(count // 2)
    ]
    ids = rng.sample(range(-50, 10_000), len(rows) - 2) + [2**53 + 1, 2**53 + 2]
    return [row | {"record_id": record_id} for row, record_id in zip(rows, ids)]


def _add_cross_split_duplicates(rows):
    return rows + [
        row | {"record_id": 20_000 + i, "split": "test"}
        for i, row in enumerate(rows[:24])
    ]


def _generate_csv_lines(rng):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def generate_listing_line():
        fields = _sample_row(rng, TYPED_COLUMNS)
        fields["price"] = rng.choice(
            [fields["price"]] * 8 + [" 9000", "+9000", "9000.0", "1e4", "call", 2**31]
        )
        fields = list(fields.values())
        return to_csv_line(
            rng.choice(
                [fields] * 8
                + [fields[:5], fields[:16], [*fields, "surplus"], [None] * 17]
            )
        )

    for file_index, file_name in enumerate(FILE_NAMES):
        header = to_csv_line(
            " " * (file_index % 2)
            + column.replace("_", " ").title()
            + " " * (file_index % 3)
            for column in TYPED_COLUMNS
        )
        body = [generate_listing_line() for _ in range(20 * file_index)]
        body += (
            ["", "   ", header, body[0], '"2020","Arden","",,,,,,,,,,,,,"9000",""']
            if body
            else []
        )
        rng.shuffle(body)
        for line_no, text in enumerate([header, *body], start=1):
            yield {"source_file": file_name, "line_no": line_no, "line_text": text}


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)

    def write_parquet(name, columns, rows, id_column="record_id"):
        schema = pa.schema(
            [
                (id_column, LONG),
                *[(column, dtype) for column, (dtype, _) in columns.items()],
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )

    raw = _generate_listings(rng, LINEAGE_COLUMNS | TYPED_COLUMNS, 400)
    raw.append(
        {
            "record_id": 20_000,
            "ingestion_timestamp": MONTH_END,
            "source_file": "bare.csv",
            "model": "Loner",
        }
    )
    cleaned = _generate_listings(rng, CLEANED_COLUMNS, 300)
    requests = _generate_listings(rng, REQUEST_COLUMNS, 150)
    scored_ids = [row["record_id"] for row in cleaned[:150]] + [30_000]
    estimates = [
        _sample_row(rng, ESTIMATE_COLUMNS) | {"record_id": rng.choice(scored_ids)}
        for _ in range(600)
    ]
    estimates += [
        estimates[0] | {"model_version": "once", "price": 9000.0},
        estimates[1] | {"model_version": "unlabelled", "price": None},
    ]
    line_columns = {
        "source_file": (TEXT, None),
        "line_no": (INT, None),
        "line_text": (TEXT, None),
    }

    write_parquet("raw_listings", LINEAGE_COLUMNS | TYPED_COLUMNS, raw)
    write_parquet("clean_listings", CLEANED_COLUMNS, cleaned)
    write_parquet(
        "listing_features",
        FEATURE_COLUMNS,
        _add_cross_split_duplicates(_generate_listings(rng, FEATURE_COLUMNS, 400)),
    )
    write_parquet("pricing_requests", REQUEST_COLUMNS, requests + requests[:20] * 2)
    write_parquet("price_estimates", ESTIMATE_COLUMNS, estimates + estimates[:30])
    write_parquet(
        "listing_lines",
        line_columns,
        [line | {"line_id": i} for i, line in enumerate(_generate_csv_lines(rng))],
        "line_id",
    )
    write_parquet(
        "listing_history",
        HISTORY_COLUMNS,
        _generate_listings(rng, HISTORY_COLUMNS, 300),
    )
    return str(output_dir)
