"""SQL equivalents of the queries in `forecourt.queries.profiling`."""

from forecourt.queries.shared_sql import (
    MISSING_VALUE_COUNTS,
    rounded_percentage,
    union_all,
)
from forecourt.vehicles import EXPORT_COLUMNS

_MISSING_PREDICATES = {
    name: (
        f"{name} IS NULL OR isnan({name})"
        if data_type == "double"
        else f"{name} IS NULL"
    )
    for name, data_type in EXPORT_COLUMNS.items()
}

NULL_PROFILE = union_all(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) FILTER ({_MISSING_PREDICATES[name]}) AS null_count,
        count(*) AS total_rows, {rounded_percentage("null_count", "total_rows")} AS null_percentage
    FROM raw_listings""" for name, data_type in EXPORT_COLUMNS.items())

_NULLS_PER_FILE = union_all(
    f"""
    SELECT source_file, '{name}' AS column_name, count(*) AS total_rows, count(*) FILTER ({predicate}) AS null_count
    FROM raw_listings GROUP BY source_file"""
    for name, predicate in _MISSING_PREDICATES.items()
)

NULL_PROFILE_BY_DELIVERY = f"""
SELECT *, null_count / total_rows AS null_share,
    sum(null_count) OVER (PARTITION BY column_name) / sum(total_rows) OVER (PARTITION BY column_name) AS overall_share,
    null_share = 1 AND overall_share < 1 AS column_lost
FROM ({_NULLS_PER_FILE})
"""

LAYER_QUALITY_METRICS = f"""
SELECT 'bronze' AS layer, {MISSING_VALUE_COUNTS} FROM raw_listings
UNION ALL
SELECT 'silver' AS layer, {MISSING_VALUE_COUNTS} FROM clean_listings
"""

SPLIT_SUMMARY = f"""
SELECT split, count(*) AS row_count,
    {rounded_percentage("count(*)", "(SELECT count(*) FROM listing_features)")} AS percentage,
    avg(price) AS mean_price, median(price) AS median_price
FROM listing_features GROUP BY split
"""
