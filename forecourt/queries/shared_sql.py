"""SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable


def category(column: str) -> str:
    """Return SQL that replaces null and empty strings with ``Unknown``."""
    return f"coalesce(nullif({column}, ''), 'Unknown')"


def finite_or_null(column: str) -> str:
    """Return SQL that casts a column to double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def parse_odometer_sql(column: str) -> str:
    """Return SQL that parses an odometer string into an integer, treating zero as null."""
    return (
        f"nullif(try_cast(regexp_replace({column}, '[^0-9]', '', 'g') AS INTEGER), 0)"
    )


def parse_consumption_sql(column: str) -> str:
    """Return SQL that parses L/100km from a fuel consumption string, using the first value of a range."""
    first_value = f"split_part(replace({column}, 'L/100km', ''), ' - ', 1)"
    return f"try_cast(regexp_replace({first_value}, '[^0-9.]', '', 'g') AS DOUBLE)"


def rounded_percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimal places using integer arithmetic."""
    return f"((20000 * ({numerator}) + {denominator}) // (2 * nullif({denominator}, 0)))::DOUBLE / 100"


def pearson_query(x: str, y: str, table: str) -> str:
    """Build a query for the row count ``n`` and Pearson correlation ``r`` over rows where both columns are finite."""
    return f"""
    SELECT count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y FROM {table})
    WHERE isfinite(x) AND isfinite(y)"""


def histogram_query(keys: str, points_query: str) -> str:
    """Build an equal-width histogram query. ``points_query`` must select the group keys, ``bins`` and ``v``."""
    return f"""
WITH points AS ({points_query}),
ranges AS (
    SELECT {keys}, bins, min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM points GROUP BY ALL
),
counts AS (
    SELECT {keys}, least(floor((v - low) * bins / (high - low)), bins - 1)::INTEGER AS bin, count(*) AS n
    FROM points JOIN ranges USING ({keys}, bins) GROUP BY ALL
)
SELECT {keys}, bin, low + bin * (high - low) / bins AS lower_edge,
       low + (bin + 1) * (high - low) / bins AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING ({keys}, bin)"""


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


TRAIN_ROWS = "(SELECT * FROM listing_features WHERE split = 'train')"
REQUESTS = "(SELECT DISTINCT ON (record_id) * FROM pricing_requests)"
LABELLED_ESTIMATES = """(
    SELECT *, price - prediction AS residual FROM price_estimates WHERE isfinite(price) AND isfinite(prediction)
)"""
VEHICLE_KEY_COLUMNS = (
    "make, model, year, kilometres, price, body_type, engine, transmission"
)

STANDARD_FUEL_EXPR = """CASE
        WHEN upper(fuel_type) LIKE '%GAS%' THEN 'Gasoline'
        WHEN upper(fuel_type) LIKE '%PREMIUM%' THEN 'Premium Unleaded'
        WHEN upper(fuel_type) LIKE '%DIESEL%' THEN 'Diesel'
        WHEN upper(fuel_type) LIKE '%ELECTRIC%' THEN 'Electric'
        WHEN upper(fuel_type) LIKE '%HYBRID%' THEN 'Hybrid'
        ELSE trim(upper(fuel_type), ' ')
    END"""

MISSING_VALUE_COUNTS = """count(*) AS total_rows,
    count(*) - count(kilometres) AS null_kilometres,
    count(*) - count(nullif(engine, '')) AS null_engine,
    count(*) - count(nullif(transmission, '')) AS null_transmission,
    count(*) - count(city) AS null_city,
    count(*) - count(highway) AS null_highway"""

# Split each CSV export line into a list of fields. Empty fields become null.
SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
    FROM listing_lines
)"""

EXPORTED_LISTINGS = rf"""(
    SELECT row_number() OVER (ORDER BY source_file, line_no) AS record_id, now() AS ingestion_timestamp, source_file,
        try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS INTEGER) AS year,
        fields[2] AS make, fields[3] AS model, fields[4] AS kilometres, fields[5] AS body_type,
        fields[6] AS engine, fields[7] AS transmission, fields[8] AS drivetrain,
        fields[9] AS exterior_colour, fields[10] AS interior_colour,
        try_cast(regexp_extract(fields[11], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS passengers,
        fields[12] AS doors, fields[13] AS fuel_type, fields[14] AS city, fields[15] AS highway,
        try_cast(regexp_extract(fields[16], '^-?[0-9]+$') AS INTEGER) AS price, fields[17] AS condition_notes
    FROM {SPLIT_LINES}
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)"""


def build_cleaning_ctes(bronze_table: str) -> str:
    """Build the cleaning CTEs: ``parsed``, ``filled``, ``plausible``, ``distinct_vehicles`` and ``silver``."""
    return f"""
parsed AS (
    SELECT * REPLACE (
        {parse_odometer_sql("kilometres")}::DOUBLE AS kilometres,
        {parse_consumption_sql("city")} AS city,
        {parse_consumption_sql("highway")} AS highway,
        nullif(trim(upper(engine), ' '), '') AS engine,
        nullif(trim(upper(transmission), ' '), '') AS transmission
    )
    FROM {bronze_table}
),
filled AS (
    SELECT record_id, ingestion_timestamp, source_file, make, model, year,
        coalesce(kilometres, median(kilometres) OVER model_years, median(kilometres) OVER ()) AS kilometres,
        body_type,
        coalesce(engine, arg_min(engine, record_id) OVER models) AS engine,
        coalesce(transmission, arg_min(transmission, record_id) OVER models) AS transmission,
        drivetrain, exterior_colour, interior_colour,
        CASE
            WHEN NOT isnan(passengers) THEN passengers
            WHEN upper(body_type) LIKE '%SUV%' THEN 5
            WHEN upper(body_type) LIKE '%TRUCK%' THEN 2
            WHEN upper(body_type) LIKE '%COUPE%' THEN 4
            ELSE 5
        END AS passengers,
        CASE
            WHEN doors <> '' THEN coalesce(try_cast(regexp_replace(doors, '[^0-9]', '', 'g') AS DOUBLE), 4)
            WHEN regexp_matches(upper(body_type), 'COUPE|TRUCK') THEN 2
            ELSE 4
        END AS doors,
        {STANDARD_FUEL_EXPR} AS fuel_type,
        coalesce(city, median(city) OVER models, median(city) OVER ()) AS city,
        coalesce(highway, median(highway) OVER models, median(highway) OVER ()) AS highway,
        price::DOUBLE AS price
    FROM parsed
    WINDOW models AS (PARTITION BY make, model), model_years AS (PARTITION BY make, model, year)
),
plausible AS (
    SELECT * FROM filled
    WHERE year BETWEEN 1990 AND 2026 AND price BETWEEN 1000 AND 1000000 AND kilometres BETWEEN 0 AND 500000
),
distinct_vehicles AS (SELECT * FROM plausible QUALIFY record_id = min(record_id) OVER (PARTITION BY {VEHICLE_KEY_COLUMNS})),
silver AS (SELECT * FROM distinct_vehicles WHERE city IS NOT NULL OR highway IS NOT NULL)"""
