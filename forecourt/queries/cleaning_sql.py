"""Reference SQL for the queries in `forecourt.queries.cleaning`."""

from forecourt.queries.shared_sql import (
    STANDARD_FUEL_EXPR,
    VEHICLE_KEY_COLUMNS,
    category,
    build_cleaning_ctes,
    parse_consumption_sql,
    parse_odometer_sql,
    rounded_percentage,
)

_CLEANING_CTES = build_cleaning_ctes("raw_listings")

_READINGS = f"""(
    SELECT record_id, source_file, make, model, year, 'kilometres' AS column_name, kilometres AS raw_text,
        {parse_odometer_sql("kilometres")}::DOUBLE AS reading
    FROM raw_listings
    UNION ALL
    SELECT record_id, source_file, make, model, NULL, 'city', city, {parse_consumption_sql("city")} FROM raw_listings
    UNION ALL
    SELECT record_id, source_file, make, model, NULL, 'highway', highway, {parse_consumption_sql("highway")} FROM raw_listings
)"""

# Excludes the processing timestamp.
SILVER_ROWS = f"WITH {_CLEANING_CTES} SELECT * FROM silver"

ATTRITION = f"""
WITH {_CLEANING_CTES},
steps(step_no, step, rows_before, rows_after) AS (
    SELECT 1, 'outliers', (SELECT count(*) FROM filled), count(*) FROM plausible
    UNION ALL SELECT 2, 'duplicates', (SELECT count(*) FROM plausible), count(*) FROM distinct_vehicles
    UNION ALL SELECT 3, 'no_fuel_use', (SELECT count(*) FROM distinct_vehicles), count(*) FROM silver
)
SELECT *, rows_before - rows_after AS rows_removed, {rounded_percentage("rows_removed", "rows_before")} AS removed_pct
FROM steps
"""

OUTLIERS = f"""
WITH {_CLEANING_CTES}
SELECT record_id, source_file, make, model, year, price::INTEGER AS price, kilometres,
    if(year BETWEEN 1990 AND 2026, [], ['year'])
        || if(price BETWEEN 1000 AND 1000000, [], ['price'])
        || if(kilometres BETWEEN 0 AND 500000, [], ['kilometres']) AS failed_rules
FROM filled ANTI JOIN plausible USING (record_id)
"""

TOP_MAKES_BY_PRICE = f"""
WITH {_CLEANING_CTES},
cleaned AS (SELECT {category("make")} AS make, count(*) AS n, avg(price) AS mean_price FROM silver GROUP BY 1),
raw AS (SELECT {category("make")} AS make, count(*) AS raw_n, avg(price) AS raw_mean_price FROM raw_listings GROUP BY 1)
SELECT make, row_number() OVER (ORDER BY mean_price DESC, make)::INTEGER AS place, n, mean_price, raw_n, raw_mean_price
FROM cleaned JOIN raw USING (make)
QUALIFY place <= 10
"""

UNPARSED_VALUES = f"""
SELECT column_name, raw_text, count(*) AS n, count(DISTINCT source_file) AS files, min(record_id) AS first_record_id
FROM {_READINGS} WHERE reading IS NULL AND raw_text IS NOT NULL GROUP BY ALL
"""

MEDIAN_IMPUTATIONS = f"""
SELECT record_id, column_name, coalesce(median(reading) OVER peers, median(reading) OVER everyone) AS filled_value,
    CASE
        WHEN count(reading) OVER peers > 0 THEN 'group'
        WHEN count(reading) OVER everyone > 0 THEN 'overall'
        ELSE 'none'
    END AS fill_source,
    coalesce(nullif(count(reading) OVER peers, 0), count(reading) OVER everyone) AS donors
FROM {_READINGS}
WINDOW peers AS (PARTITION BY column_name, make, model, year), everyone AS (PARTITION BY column_name)
QUALIFY reading IS NULL
"""

MODE_IMPUTATIONS = """
WITH texts AS (
    SELECT record_id, make, model, nullif(trim(upper(engine), ' '), '') AS e,
        nullif(trim(upper(transmission), ' '), '') AS t
    FROM raw_listings
),
counted AS (
    SELECT *, count(e) OVER (PARTITION BY make, model, e) AS e_uses,
        count(t) OVER (PARTITION BY make, model, t) AS t_uses
    FROM texts
)
SELECT record_id,
    coalesce(e, first_value(e) OVER (PARTITION BY make, model ORDER BY e_uses DESC, e)) AS engine,
    coalesce(t, first_value(t) OVER (PARTITION BY make, model ORDER BY t_uses DESC, t)) AS transmission,
    e IS NULL AND engine IS NOT NULL AS engine_filled,
    t IS NULL AND transmission IS NOT NULL AS transmission_filled
FROM counted
"""

EXACT_DUPLICATE_COUNTS = """
SELECT min(record_id) AS record_id, arg_min(source_file, record_id) AS source_file,
    make, model, year, kilometres, price, count(*) AS copies
FROM raw_listings
GROUP BY year, make, model, kilometres, body_type, engine, transmission, drivetrain, exterior_colour,
    interior_colour, passengers, doors, fuel_type, city, highway, price
"""

DUPLICATE_MAP = f"""
SELECT record_id, source_file, min(record_id) OVER vehicle AS kept_record_id,
    arg_min(source_file, record_id) OVER vehicle AS kept_source_file, count(*) OVER vehicle AS group_size
FROM clean_listings
WINDOW vehicle AS (PARTITION BY {VEHICLE_KEY_COLUMNS})
QUALIFY record_id <> kept_record_id
"""

CURRENT_VEHICLES = f"""
SELECT * EXCLUDE (silver_processing_timestamp), min(ingestion_timestamp) OVER (PARTITION BY {VEHICLE_KEY_COLUMNS}) AS first_seen
FROM clean_listings
QUALIFY row_number() OVER (PARTITION BY {VEHICLE_KEY_COLUMNS} ORDER BY ingestion_timestamp DESC, record_id) = 1
"""

FUEL_SPELLINGS = f"""
SELECT fuel_type AS spelling, {STANDARD_FUEL_EXPR} AS standard_name,
    coalesce(regexp_matches(upper(fuel_type), 'GAS|PREMIUM|DIESEL|ELECTRIC|HYBRID'), false) AS recognised,
    count(*) AS n
FROM raw_listings GROUP BY fuel_type
"""
