"""Incremental upserts into tables that hold the latest row per key.

A merge keeps the latest row and the earliest first-seen timestamp for each key. Merges are idempotent and
order-independent, so late-arriving and replayed batches are safe.

Tables are hash-partitioned by key, and a batch rewrites only the partitions that contain its keys. Only existing rows
with matching keys are aggregated. If the batch is small enough to broadcast, the remaining rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, pmod, struct, trunc, xxhash64

from forecourt.functions.measures import utc_date
from forecourt.operators.duplicates import deduplicate
from forecourt.operators.joins import join_on_group
from forecourt.plans import silver
from forecourt.plans.valuation import estimate_recency_key
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse
from forecourt.vehicles import VEHICLE_KEY

CURRENT_VEHICLES_TABLE = "current_vehicles"
LATEST_PREDICTIONS_TABLE = "latest_predictions"

NUM_KEY_PARTITIONS = 16


def _iter_batch_digests(df: DataFrame, batch_label: Column) -> Iterator[tuple]:
    """Iterate over each batch's label and content digest in label order, fetching one partition at a time."""
    digest = F.sum(xxhash64(*df.columns).cast("decimal(20,0)")).cast("string")
    return (
        df.groupBy(batch_label.alias("label"))
        .agg(digest)
        .orderBy("label")
        .toLocalIterator()
    )


def merge_batches(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batches: Iterable[tuple[str, Column, str]],
    keys: Sequence[str],
    recency: Column,
    first_seen_col: str,
    num_partitions: int = NUM_KEY_PARTITIONS,
) -> dict:
    """Upsert batches of ``rows`` into a table. Each batch is a tuple of name, filter condition and content digest.

    Every merge publishes a complete table version that records the digests merged so far. A rerun skips those and
    resumes at the first unmerged batch, but reprocesses any batch that has gained late-arriving rows.
    ``num_partitions`` is fixed by the table's first merge. Use a higher value for tables with many small batches.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        return deduplicate(
            df,
            keys,
            recency,
            keep_last=True,
            summaries={first_seen_col: F.min(first_seen_col)},
        )

    def upsert(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = (
            join_on_group(existing_df, batch_df.select(*keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
        # Rebalance so that upserted rows produce a few files per partition instead of one per task.
        upserted_df = (
            keep_latest(matched_df.unionByName(batch_df))
            .withColumn("_part", partition_id)
            .hint("rebalance", "_part")
        )
        return unmatched_df.unionByName(upserted_df.drop("_part"))

    progress = {"parts": num_partitions, "batches": {}} | warehouse.progress(table)
    merged_batches = []
    partition_id = pmod(xxhash64(*keys), lit(progress["parts"]))
    for name, batch_filter, digest in batches:
        if progress["batches"].get(name) != digest:
            batch_df = materialize(keep_latest(rows.filter(batch_filter)))
            progress["batches"][name] = digest
            warehouse.update_parts(
                table, partition_id, batch_df, partial(upsert, batch_df), progress
            )
            merged_batches.append(name)
    if warehouse.version(table) is None:
        warehouse.replace(table, rows)
    return warehouse.report(
        table, {"merged": merged_batches, "rows": warehouse.version(table).rows}
    )


def merge_monthly_listings(
    warehouse: Warehouse,
    listings_df: DataFrame,
    num_partitions: int = NUM_KEY_PARTITIONS,
) -> dict:
    """Upsert cleaned listings into the current vehicles table, with one batch per UTC ingestion month."""
    ingested_at = col("ingestion_timestamp")
    source_df = listings_df.select(
        *silver.SILVER_COLUMNS, ingested_at.alias("first_seen")
    )

    def build_batch(month: date, digest: str) -> tuple[str, Column, str]:
        start = datetime(month.year, month.month, 1, tzinfo=UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        return f"{month:%Y-%m}", (ingested_at >= start) & (ingested_at < end), digest

    batches = starmap(
        build_batch,
        _iter_batch_digests(
            source_df.select("record_id", ingested_at),
            trunc(utc_date(ingested_at), "month"),
        ),
    )
    # Bitwise NOT reverses the ID order, so timestamp ties are broken by the lowest ID.
    recency = struct(ingested_at, bitwise_not("record_id"))
    return merge_batches(
        warehouse,
        CURRENT_VEHICLES_TABLE,
        source_df,
        batches,
        VEHICLE_KEY,
        recency,
        "first_seen",
        num_partitions,
    )


def upsert_predictions(
    warehouse: Warehouse,
    predictions_df: DataFrame,
    num_partitions: int = NUM_KEY_PARTITIONS,
) -> dict:
    """Upsert scoring runs into the serving table of latest predictions, one model version at a time."""
    serving_df = predictions_df.select(
        "record_id", "prediction", "prediction_timestamp", "model_version"
    )
    version = col("model_version")
    batches = (
        (name, version == name, digest)
        for name, digest in _iter_batch_digests(serving_df, version)
    )
    source_df = serving_df.withColumn("first_scored", col("prediction_timestamp"))
    recency = estimate_recency_key()
    return merge_batches(
        warehouse,
        LATEST_PREDICTIONS_TABLE,
        source_df,
        batches,
        ["record_id"],
        recency,
        "first_scored",
        num_partitions,
    )
