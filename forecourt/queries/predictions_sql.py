"""SQL equivalents of the queries in `forecourt.queries.predictions`."""

from forecourt.queries.shared_sql import (
    LABELLED_ESTIMATES,
    category,
    finite_or_null,
    histogram_query,
    union_all,
)

VERSION_SUMMARY = f"""
SELECT *, row_number() OVER (ORDER BY rmse, model_version) = 1 AS is_best
FROM (
    SELECT model_version, count(*) AS n, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
        CASE WHEN min(price) < max(price) THEN 1 - sum(residual * residual) / regr_sxx(price, price) END AS r2,
        stddev_samp(abs(residual)) AS stddev_abs_error,
        min(abs(residual)) AS min_abs_error, max(abs(residual)) AS max_abs_error,
        avg(100 * abs(residual / nullif(price, 0))) AS mean_pct_error,
        min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
        min(prediction) AS min_prediction, max(prediction) AS max_prediction, avg(prediction) AS mean_prediction
    FROM {LABELLED_ESTIMATES} GROUP BY model_version
)
"""

PREDICTION_ERRORS = f"""
SELECT record_id, model_version, prediction_timestamp, price, prediction,
    {finite_or_null("price")} - {finite_or_null("prediction")} AS residual, abs(residual) AS absolute_error,
    100 * abs(residual / nullif(price, 0)) AS percentage_error
FROM price_estimates
"""

SCATTER_POINTS = f"""
SELECT record_id, model_version, price, prediction, residual FROM ({PREDICTION_ERRORS}) WHERE residual IS NOT NULL
"""

ERROR_HISTOGRAMS = histogram_query(
    "model_version, measure",
    f"""
    SELECT model_version, 'residual' AS measure, 50 AS bins, residual AS v FROM {LABELLED_ESTIMATES}
    UNION ALL SELECT model_version, 'absolute_error', 50, abs(residual) FROM {LABELLED_ESTIMATES}""",
)

RESIDUAL_BANDS = f"""
SELECT model_version, 10000 * floor(prediction / 10000)::BIGINT AS band_start, count(*) AS n,
    avg(residual) AS mean_residual, stddev_samp(residual) AS stddev_residual,
    min(residual) AS min_residual, max(residual) AS max_residual
FROM {LABELLED_ESTIMATES} GROUP BY ALL
"""

HEXBIN_COUNTS = f"""
WITH ranged AS (
    SELECT *, min(price) OVER version AS x0, max(price) OVER version - x0 AS dx,
        min(prediction) OVER version AS y0, max(prediction) OVER version - y0 AS dy
    FROM {LABELLED_ESTIMATES} WINDOW version AS (PARTITION BY model_version)
),
scaled AS (
    SELECT *, if(dx = 0, 0, 40 * (price - x0) / dx) AS u, if(dy = 0, 0, 23 * (prediction - y0) / dy) AS v FROM ranged
),
centres AS (
    SELECT *, round_even(u, 0) AS u1, round_even(v, 0) AS v1, floor(u) + 0.5 AS u2, floor(v) + 0.5 AS v2 FROM scaled
),
cells AS (
    SELECT *, (u - u1) ** 2 + 3 * (v - v1) ** 2 < (u - u2) ** 2 + 3 * (v - v2) ** 2 AS on_corner,
        (2 * if(on_corner, u1, u2))::INTEGER AS cell_x, (2 * if(on_corner, v1, v2))::INTEGER AS cell_y
    FROM centres
)
SELECT model_version, cell_x, cell_y, x0 + cell_x * dx / 80 AS centre_price, y0 + cell_y * dy / 46 AS centre_prediction,
    count(*) AS n
FROM cells GROUP BY ALL
"""

_SEGMENTS = {name: category(f"l.{name}") for name in ("make", "body_type", "fuel_type")}
_SEGMENTS["price_band"] = "if(l.price >= 100000, 'from_100k', 'under_100k')"

SEGMENT_ERRORS = union_all(
    f"""
    SELECT model_version, '{dimension}' AS dimension, {segment_expr} AS segment, count(*) AS n,
        avg(l.price - prediction) AS mean_residual, avg(abs(l.price - prediction)) AS mae,
        sqrt(avg((l.price - prediction) ** 2)) AS rmse, avg(100 * abs(l.price - prediction) / l.price) AS mean_pct_error
    FROM price_estimates JOIN clean_listings l USING (record_id) GROUP BY ALL"""
    for dimension, segment_expr in _SEGMENTS.items()
)

PAIRWISE_VERSION_COMPARISON = """
WITH errors AS (
    SELECT record_id, model_version, abs(prediction - l.price) AS error
    FROM price_estimates JOIN clean_listings l USING (record_id)
    QUALIFY row_number() OVER (
        PARTITION BY record_id, model_version ORDER BY prediction_timestamp DESC, prediction DESC
    ) = 1
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS listings,
    avg(a.error) AS mae_a, avg(b.error) AS mae_b, count(*) FILTER (a.error < b.error) AS wins_a,
    count(*) FILTER (a.error > b.error) AS wins_b, count(*) FILTER (a.error = b.error) AS ties
FROM errors a JOIN errors b ON a.record_id = b.record_id AND a.model_version < b.model_version
GROUP BY ALL
"""

LATEST_PREDICTIONS = """
SELECT record_id, prediction, prediction_timestamp, model_version,
    min(prediction_timestamp) OVER (PARTITION BY record_id) AS first_scored
FROM price_estimates
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY prediction_timestamp DESC, model_version DESC, prediction DESC
) = 1
"""
