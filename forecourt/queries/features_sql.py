"""SQL equivalents of the queries in `forecourt.queries.features`."""

from forecourt.queries.shared_sql import (
    REQUESTS,
    TRAIN_ROWS,
    category,
    finite_or_null,
    union_all,
)
from forecourt.vehicles import CATEGORICAL_INPUTS, NUMERIC_INPUTS


def _unpivot_categories(table: str) -> str:
    return union_all(
        f"""SELECT record_id, ingestion_timestamp, {feature_index} AS block, '{name}' AS feature, {category(name)} AS category
        FROM {table}"""
        for feature_index, name in enumerate(CATEGORICAL_INPUTS)
    )


def _standard_scale_expr(name: str) -> str:
    train_values = f"(SELECT {finite_or_null(name)} AS x FROM {TRAIN_ROWS})"
    stddev_query = f"(SELECT if(min(x) < max(x), stddev_pop(x), 1) FROM {train_values})"
    return f"({finite_or_null(name)} - (SELECT avg(x) FROM {train_values})) / {stddev_query}"


def _impute_from_training_expr(name: str, *group_keys: str) -> str:
    median_query = f"SELECT median({finite_or_null(f't.{name}')}) FROM {TRAIN_ROWS} t"
    group_condition = " AND ".join(
        f"t.{key} IS NOT DISTINCT FROM r.{key}" for key in group_keys
    )
    return f"coalesce({finite_or_null(f'r.{name}')}, ({median_query} WHERE {group_condition}), ({median_query})) AS {name}"


# Excludes the run timestamp, the train/test split and the model frequencies, which depend on the split.
GOLD_ROWS = rf"""
WITH engines AS (
    SELECT *, try_cast(regexp_extract(engine, '(\d+\.?\d*)\s*L', 1) AS DOUBLE) AS litres,
        try_cast(coalesce(
            nullif(regexp_extract(engine, '(\d+)\s*cyl', 1), ''),
            nullif(regexp_extract(engine, 'V(\d+)', 1), ''),
            nullif(regexp_extract(engine, 'I-(\d+)', 1), ''),
            regexp_extract(engine, '(\d+)\s*Cylinder', 1)
        ) AS INTEGER)::DOUBLE AS cylinders
    FROM clean_listings
),
filled AS (
    SELECT *, coalesce(litres, median(litres) OVER models, median(litres) OVER ()) AS engine_displacement,
        coalesce(cylinders, median(cylinders) OVER models, median(cylinders) OVER ()) AS cylinder_count
    FROM engines WINDOW models AS (PARTITION BY make, model)
)
SELECT record_id, ingestion_timestamp, source_file, {category("make")} AS make, model, year,
    (2025 - year)::DOUBLE AS vehicle_age, kilometres, {category("body_type")} AS body_type,
    engine_displacement, cylinder_count, {category("transmission")} AS transmission,
    {category("drivetrain")} AS drivetrain, {category("fuel_type")} AS fuel_type,
    city, highway, (city + highway) / 2 AS avg_fuel_efficiency, price
FROM filled
"""

ENGINE_SPECS = r"""
WITH found AS (
    SELECT record_id, regexp_extract(engine, '(\d+\.?\d*)\s*[Ll]', 1) AS litres,
        nullif(regexp_extract(engine, '(\d+)\s*[Cc][Yy][Ll]', 1), '') AS counted,
        nullif(regexp_extract(engine, '[Vv](\d+)', 1), '') AS vee,
        nullif(regexp_extract(engine, '[Ii]-(\d+)', 1), '') AS straight
    FROM raw_listings
)
SELECT record_id, try_cast(litres AS DOUBLE) AS engine_displacement,
    try_cast(coalesce(counted, vee, straight) AS INTEGER) AS cylinder_count,
    CASE WHEN counted NOTNULL THEN 'cyl' WHEN vee NOTNULL THEN 'v' WHEN straight NOTNULL THEN 'inline' END
        AS cylinder_rule
FROM found
"""

_IMPUTABLE_COLUMNS = "[kilometres, city, highway, engine_displacement, cylinder_count]"

IMPUTED_REQUESTS = f"""
SELECT * EXCLUDE (stated), (list_count({_IMPUTABLE_COLUMNS}) - stated)::INTEGER AS filled_count
FROM (
    SELECT record_id, len(list_filter({_IMPUTABLE_COLUMNS}, lambda x: isfinite(x))) AS stated,
        {_impute_from_training_expr("kilometres", "make", "model", "year")},
        {_impute_from_training_expr("city", "make", "model")},
        {_impute_from_training_expr("highway", "make", "model")},
        {_impute_from_training_expr("engine_displacement", "make", "model")},
        {_impute_from_training_expr("cylinder_count", "make", "model")}
    FROM {REQUESTS} r
)
"""

MODEL_FREQUENCIES = f"""
SELECT record_id, model, coalesce(seen, 1) AS model_frequency, ln(model_frequency + 1) AS model_frequency_log,
    seen IS NULL AS unseen
FROM clean_listings LEFT JOIN (SELECT model, count(*) AS seen FROM {TRAIN_ROWS} GROUP BY model) USING (model)
"""

ONE_HOT_INDICES = f"""
WITH kept AS (
    SELECT * FROM (SELECT DISTINCT block, category FROM ({_unpivot_categories(TRAIN_ROWS)}))
    QUALIFY category > min(category) OVER (PARTITION BY block)
),
numbered AS (SELECT *, (row_number() OVER (ORDER BY block, category) - 1)::INTEGER AS slot FROM kept)
SELECT record_id, (SELECT count(*) FROM kept)::INTEGER AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active
FROM ({_unpivot_categories(REQUESTS)}) LEFT JOIN numbered USING (block, category)
GROUP BY record_id
"""

SCALED_FEATURES = f"""
SELECT record_id, split, {", ".join(f"{_standard_scale_expr(name)} AS {name}" for name in NUMERIC_INPUTS)} FROM listing_features
"""

FEATURE_MATRIX = f"""
WITH known AS (SELECT DISTINCT block, category FROM ({_unpivot_categories(TRAIN_ROWS)})),
indicators AS (
    SELECT record_id, list((own.category = known.category)::DOUBLE ORDER BY block, known.category) AS flags
    FROM ({_unpivot_categories("listing_features")}) own JOIN known USING (block)
    GROUP BY record_id
)
SELECT record_id, split,
    list_concat(flags, [{", ".join(f"coalesce({_standard_scale_expr(name)}, 0)" for name in NUMERIC_INPUTS)}]) AS features, price
FROM listing_features LEFT JOIN indicators USING (record_id)
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS requests, count(*) / (SELECT count(*) FROM {REQUESTS}) AS request_share,
    min(ingestion_timestamp) AS first_seen
FROM ({_unpivot_categories(REQUESTS)}) ANTI JOIN ({_unpivot_categories(TRAIN_ROWS)}) USING (feature, category)
GROUP BY feature, category
"""

FEATURE_DRIFT = union_all(f"""
    WITH sides AS (
        SELECT {finite_or_null(name)} AS t, NULL::DOUBLE AS r FROM {TRAIN_ROWS}
        UNION ALL SELECT NULL, {finite_or_null(name)} FROM {REQUESTS}
    ),
    shares AS (
        SELECT *, count(t) OVER so_far / nullif(count(t) OVER (), 0) AS t_share,
            count(r) OVER so_far / nullif(count(r) OVER (), 0) AS r_share
        FROM sides WINDOW so_far AS (ORDER BY coalesce(t, r))
    )
    SELECT '{name}' AS feature, count(t) AS train_n, count(r) AS request_n,
        avg(t) AS train_mean, avg(r) AS request_mean,
        CASE WHEN min(t) < max(t) THEN (avg(r) - avg(t)) / stddev_pop(t) END AS mean_shift,
        max(abs(t_share - r_share)) AS max_gap
    FROM shares""" for name in NUMERIC_INPUTS)

_LEAKAGE_JOIN_CONDITION = " AND ".join(
    f"test.{name} IS NOT DISTINCT FROM train.{name}"
    for name in (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS, "price")
)

LEAKED_LISTINGS = f"""
SELECT test.record_id, test.make, test.model, test.year, test.price,
    count(*) AS copies, min(train.record_id) AS first_copy
FROM listing_features test JOIN {TRAIN_ROWS} train ON {_LEAKAGE_JOIN_CONDITION}
WHERE test.split = 'test' GROUP BY ALL
"""

PUBLISHED_LISTINGS = "SELECT * FROM listing_features"
