"""SQL equivalents of the queries in `forecourt.queries.ingestion`."""

from forecourt.queries.shared_sql import (
    EXPORTED_LISTINGS,
    SPLIT_LINES,
    build_cleaning_ctes,
)

# Excludes the record IDs and the ingestion timestamp.
BRONZE_ROWS = (
    f"SELECT * EXCLUDE (record_id, ingestion_timestamp) FROM {EXPORTED_LISTINGS}"
)

INFERRED_SCHEMAS = rf"""
WITH cells AS (
    SELECT source_file, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS field
    FROM {SPLIT_LINES}
),
per_file AS (
    SELECT source_file, column_no, count(*) AS filled, max(CASE
        WHEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL THEN 1
        WHEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN 3
        ELSE 4
    END) AS width
    FROM cells WHERE line_no > 1 AND field IS NOT NULL GROUP BY ALL
)
SELECT source_file, column_no, field AS header_text,
    replace(regexp_replace(field, '^\s+|\s+$', '', 'g'), ' ', '_') AS column_name,
    coalesce(filled, 0) AS filled,
    ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS inferred_type,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width) OVER (PARTITION BY column_no), 4)] AS folder_type
FROM cells LEFT JOIN per_file USING (source_file, column_no)
WHERE line_no = 1
"""

REJECTED_LINES = f"""
SELECT source_file, line_no, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN len(fields) < 17 THEN 'too_few_fields'
        WHEN len(fields) > 17 THEN 'too_many_fields'
        WHEN fields[1] || fields[2] || fields[3] || fields[16] IS NULL THEN 'missing_required'
        WHEN try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS INTEGER) IS NULL THEN 'bad_number'
        WHEN try_cast(regexp_extract(fields[16], '^-?[0-9]+$') AS INTEGER) IS NULL THEN 'bad_number'
    END AS reason, line_text
FROM {SPLIT_LINES}
WHERE line_no > 1 AND reason IS NOT NULL
"""

LAYER_COUNTS = f"""
WITH bronze AS {EXPORTED_LISTINGS}, {build_cleaning_ctes("bronze")},
layers AS (
    SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'gold', count(price) FROM silver
)
SELECT *, 100 * (max(row_count) OVER () - row_count) / nullif(max(row_count) OVER (), 0) AS reduction_pct FROM layers
"""
