"""SQL equivalents of the queries in `forecourt.queries.market`."""

from forecourt.plans.market import HEAT_MAP_FEATURES, HISTOGRAM_BINS, PRICE_CORRELATES
from forecourt.queries.shared_sql import (
    category,
    histogram_query,
    pearson_query,
    union_all,
)


def _ranking_query(
    section: str, label_expr: str, order_by: str, rank_filter: str = "place > 0"
) -> str:
    return f"""
    SELECT '{section}' AS section, label::VARCHAR AS label,
        row_number() OVER (ORDER BY {order_by}, label)::INTEGER AS place, n, figure
    FROM (SELECT {label_expr} AS label, count(*) AS n, avg(price) AS figure FROM listing_features GROUP BY 1) segment
    QUALIFY {rank_filter}"""


MARKET_SUMMARY = union_all(
    [
        _ranking_query("make_count", category("make"), "n DESC", "place <= 10"),
        _ranking_query("body_type_count", category("body_type"), "n DESC"),
        _ranking_query("make_price", category("make"), "figure DESC", "place <= 10"),
        _ranking_query("body_type_price", category("body_type"), "figure DESC"),
        _ranking_query("fuel_type_price", category("fuel_type"), "figure DESC"),
        _ranking_query("age_price", "vehicle_age", "segment.label"),
        *[
            f"SELECT 'price', '{agg_func}', NULL, count(*), {agg_func}(price) FROM listing_features"
            for agg_func in ("min", "max", "mean", "median")
        ],
        *[
            f"SELECT 'correlation', '{name}', NULL, n, r FROM ({pearson_query(name, 'price', 'listing_features')})"
            for name in PRICE_CORRELATES
        ],
    ]
)

FEATURE_HISTOGRAMS = histogram_query(
    "feature",
    union_all(
        f"SELECT '{name}' AS feature, {bins} AS bins, {name}::DOUBLE AS v FROM listing_features"
        for name, bins in HISTOGRAM_BINS.items()
    ),
)

CORRELATION_MATRIX = union_all(
    f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, n, r FROM ({pearson_query(x, y, 'listing_features')})"
    for i, x in enumerate(HEAT_MAP_FEATURES)
    for y in HEAT_MAP_FEATURES[: i + 1]
)

_TOP_BODY_TYPES_CTES = f"""
WITH prices AS (SELECT record_id, {category("body_type")} AS body_type, price FROM listing_features),
quartiles AS (
    SELECT body_type, count(*) AS n, quantile_cont(price, 0.25) AS q1, median(price) AS median_price,
        quantile_cont(price, 0.75) AS q3
    FROM prices GROUP BY body_type
),
dearest AS (
    SELECT *, row_number() OVER (ORDER BY median_price DESC, body_type)::INTEGER AS place
    FROM quartiles QUALIFY place <= 8
),
marked AS (
    SELECT *, price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM prices JOIN dearest USING (body_type)
)"""

BODY_TYPE_BOX_STATS = f"""{_TOP_BODY_TYPES_CTES}
SELECT body_type, place, n, q1, median_price, q3,
    least(min(price) FILTER (NOT is_outlier), q1) AS lower_whisker,
    greatest(max(price) FILTER (NOT is_outlier), q3) AS upper_whisker,
    count(*) FILTER (is_outlier) AS outliers
FROM marked GROUP BY body_type, place, n, q1, median_price, q3
"""

TOP_BODY_TYPE_LISTINGS = f"{_TOP_BODY_TYPES_CTES} SELECT record_id, body_type, place, price, is_outlier FROM marked"

DEPRECIATION_BY_MAKE = f"""
WITH ages AS (
    SELECT {category("make")} AS make, vehicle_age,
        count(*) AS n, avg(price) AS mean_price, median(price) AS median_price
    FROM listing_features GROUP BY 1, 2
),
youngest AS (SELECT make, arg_min(mean_price, vehicle_age) AS base FROM ages WHERE vehicle_age >= 0 GROUP BY make)
SELECT ages.*, 100 * mean_price / base AS retained_pct FROM ages LEFT JOIN youngest USING (make)
"""

DEPRECIATION_FITS = """
SELECT make, model, count(*) AS n,
    CASE WHEN count(DISTINCT vehicle_age) > 1 THEN exp(regr_intercept(ln(price), vehicle_age)) END AS new_price,
    CASE WHEN count(DISTINCT vehicle_age) > 1 THEN exp(regr_slope(ln(price), vehicle_age)) END AS yearly_retention,
    CASE WHEN count(DISTINCT vehicle_age) > 1 AND count(DISTINCT price) > 1
        THEN regr_r2(ln(price), vehicle_age) END AS r2
FROM listing_features WHERE make <> '' AND model <> '' GROUP BY make, model
"""

ODOMETER_BANDS = """
SELECT 25000 * floor(kilometres / 25000)::BIGINT AS band_start, count(*) AS n, avg(price) AS mean_price
FROM listing_features GROUP BY band_start
"""

PRICE_INDEX = """
WITH prices AS (
    SELECT make, model, year, date_trunc('month', make_timestamp(epoch_us(listed_at)))::DATE AS month,
        count(*) AS n, avg(ln(price)) AS level
    FROM listing_history WHERE make <> '' AND model <> '' GROUP BY ALL
),
links AS (
    SELECT now.month, sum(now.n)::BIGINT AS listings, sum(if(earlier.n > 0, now.n, 0))::BIGINT AS matched,
        sum((now.level - earlier.level) * now.n * earlier.n / (now.n + earlier.n))
            / sum(now.n * earlier.n / (now.n + earlier.n)) AS link
    FROM prices now LEFT JOIN prices earlier
        ON now.make = earlier.make AND now.model = earlier.model AND now.year IS NOT DISTINCT FROM earlier.year
        AND now.month = earlier.month + INTERVAL 1 MONTH
    GROUP BY now.month
)
SELECT month, listings, matched, 100 * exp(sum(coalesce(link, 0)) OVER (ORDER BY month)) AS price_index FROM links
"""
