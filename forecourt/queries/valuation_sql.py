"""SQL equivalents of the queries in `forecourt.queries.valuation`."""

from forecourt.queries.predictions_sql import LATEST_PREDICTIONS
from forecourt.queries.shared_sql import REQUESTS

_LISTINGS_WITH_ESTIMATES = f"""(
    SELECT clean_listings.*, prediction AS estimate
    FROM clean_listings LEFT JOIN ({LATEST_PREDICTIONS}) USING (record_id)
)"""

PRICE_CLASSIFICATIONS = f"""
SELECT record_id, price, estimate, CASE WHEN estimate > 0 THEN price / estimate END AS price_ratio,
    CASE
        WHEN price_ratio IS NULL THEN 'unscored'
        WHEN price_ratio < 0.8 THEN 'underpriced'
        WHEN price_ratio > 1.2 THEN 'overpriced'
        ELSE 'fair'
    END AS verdict
FROM {_LISTINGS_WITH_ESTIMATES}
"""

BEST_DEALS = f"""
SELECT record_id, make, model, year,
    row_number() OVER (PARTITION BY make, model ORDER BY estimate - price DESC, record_id)::INTEGER AS place,
    price, estimate, estimate - price AS saving
FROM {_LISTINGS_WITH_ESTIMATES} WHERE estimate > price AND make <> '' AND model <> ''
QUALIFY place <= 3
"""

INVENTORY_VALUES = f"""
SELECT source_file, count(*) AS listings, count(estimate) AS scored, sum(price) AS asking_total,
    coalesce(sum(price) FILTER (estimate IS NOT NULL), 0) AS scored_asking_total,
    coalesce(sum(estimate), 0) AS estimated_total,
    CASE WHEN estimated_total > 0 THEN scored_asking_total / estimated_total END AS asking_ratio
FROM {_LISTINGS_WITH_ESTIMATES} GROUP BY source_file
"""

PRICE_PER_KM = """
SELECT record_id, price_per_km, median(price_per_km) OVER (PARTITION BY make, model, year) AS peer_median
FROM (SELECT *, CASE WHEN kilometres > 0 THEN price / kilometres END AS price_per_km FROM clean_listings)
"""


def _guidance_struct(basis: str) -> str:
    return f"""{{
        basis: '{basis}', listings: count(*), low_price: quantile_cont(price, 0.25),
        typical_price: median(price), high_price: quantile_cont(price, 0.75)
    }}"""


def _join_segment(*keys: str) -> str:
    basis, columns = "_".join(keys), ", ".join(keys)
    return f"""LEFT JOIN (
        SELECT {columns}, {_guidance_struct(basis)} AS by_{basis} FROM clean_listings GROUP BY {columns} HAVING count(*) >= 10
    ) USING ({columns})"""


PRICE_GUIDANCE = f"""
SELECT record_id, unnest(guide)
FROM (
    SELECT record_id,
        coalesce(by_make_model_year, by_make_model, by_make, (SELECT {_guidance_struct("market")} FROM clean_listings)) AS guide
    FROM {REQUESTS}
    {_join_segment("make", "model", "year")}
    {_join_segment("make", "model")}
    {_join_segment("make")}
)
"""

REPLACEMENT_VALUES = f"""
WITH closest AS (
    SELECT r.record_id, l.record_id AS listing_id, l.price, abs(l.kilometres - r.kilometres) AS gap
    FROM {REQUESTS} r JOIN clean_listings l USING (make, model, year)
    WHERE isfinite(r.kilometres)
    QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY gap, listing_id) <= 5
)
SELECT record_id, coalesce(list(listing_id ORDER BY gap, listing_id) FILTER (gap IS NOT NULL), []) AS comparable_ids,
    median(closest.price) AS replacement_value, max(gap) AS max_km_gap
FROM {REQUESTS} LEFT JOIN closest USING (record_id)
GROUP BY record_id
"""
