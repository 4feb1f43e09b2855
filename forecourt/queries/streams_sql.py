"""SQL equivalents of the final results of `forecourt.queries.streams`."""

from forecourt.queries.shared_sql import (
    EXPORTED_LISTINGS,
    MISSING_VALUE_COUNTS,
    STANDARD_FUEL_EXPR,
    VEHICLE_KEY_COLUMNS,
    category,
    parse_consumption_sql,
    finite_or_null,
    parse_odometer_sql,
)

INGESTED_FILES = f"""
SELECT source_file, count(*) AS row_count, count(DISTINCT record_id) AS distinct_ids, count(price) AS priced_rows,
    coalesce(sum(price), 0)::BIGINT AS price_total
FROM {EXPORTED_LISTINGS} GROUP BY source_file
"""

VALIDATED_LISTINGS = f"""
SELECT *, coalesce(
        year BETWEEN 1990 AND 2026 AND price BETWEEN 1000 AND 1000000 AND coalesce(kilometres, 0) <= 500000, false
    ) AS accepted
FROM (
    SELECT record_id, make, model, year, {parse_odometer_sql("kilometres")} AS kilometres, trim(upper(engine), ' ') AS engine,
        trim(upper(transmission), ' ') AS transmission, {STANDARD_FUEL_EXPR} AS fuel_type,
        {parse_consumption_sql("city")} AS city, {parse_consumption_sql("highway")} AS highway, price::DOUBLE AS price
    FROM raw_listings
)
"""

# Select only the key columns, because which duplicate listing is retained depends on arrival order.
DISTINCT_VEHICLES = f"SELECT DISTINCT {VEHICLE_KEY_COLUMNS} FROM clean_listings"

DAILY_QUALITY = f"""
SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE AS ingestion_date, {MISSING_VALUE_COUNTS}
FROM raw_listings GROUP BY 1
"""

DAILY_ERRORS = f"""
SELECT model_version, make_timestamp(epoch_us(prediction_timestamp))::DATE AS scoring_date, count(*) AS predictions,
    count(residual) AS labelled, avg(residual) AS mean_residual, avg(abs(residual)) AS mae,
    sqrt(avg(residual * residual)) AS rmse
FROM (SELECT *, {finite_or_null("price")} - {finite_or_null("prediction")} AS residual FROM price_estimates)
GROUP BY 1, 2
"""

MOVING_MAKE_PRICES = f"""
SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE - days_in AS period_start, {category("make")} AS make,
    count(*) AS n, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, unnest(range(7))::INTEGER AS days_in FROM clean_listings)
GROUP BY 1, 2
"""
