"""Streaming jobs that ingest, clean, deduplicate and price listings.

Each job returns a ``DataStreamWriter``. Call ``start()`` on it to run indefinitely, or pass it to
`sinks.run_available_now` to process the available data and stop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from forecourt.concurrency import run_concurrently
from forecourt.ml.model import Model
from forecourt.operators.filters import within_bounds
from forecourt.plans.bronze import append_new_exports
from forecourt.plans.scoring import MODEL_VERSION, score
from forecourt.plans.silver import SILVER_COLUMNS, standardise
from forecourt.session import ROCKSDB_STATE_CONFIG, apply_session_defaults
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import (
    MicroBatchId,
    append_idempotently,
    append_writer,
    foreach_batch_writer,
)
from forecourt.vehicles import BRONZE_TABLE, VEHICLE_KEY, Settings

ACCEPTED_TABLE = "live_listings"
QUARANTINE_TABLE = "live_quarantine"
NEW_VEHICLES_TABLE = "live_vehicles"
LIVE_PREDICTIONS_TABLE = "live_predictions"


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, taken from the first micro-batch that contains it.

    Rows can arrive arbitrarily late, so there is no watermark and state never expires.

    Streaming deduplication has no partial aggregation and would shuffle every duplicate of a key to one task. To
    limit that skew, each Arrow batch is first deduplicated statelessly on the map side. Each key is then stored once,
    in RocksDB unless the session is configured with another state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.Table.from_struct_array(batch["key"])
            groups = key_table.append_column("place", [np.arange(len(batch))]).group_by(
                key_table.column_names, use_threads=False
            )
            first_indices = groups.aggregate([("place", "min")])["place_min"].to_numpy()
            yield pa.RecordBatch.from_struct_array(batch["row"].take(first_indices))

    apply_session_defaults(stream.sparkSession, ROCKSDB_STATE_CONFIG)
    key_columns = (col(name).alias(f"key_{index}") for index, name in enumerate(keys))
    keyed_stream = stream.select(
        struct(*key_columns).alias("key"), struct("*").alias("row")
    )
    return keyed_stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def ingest_exports(exports_stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append files from `stream_lines` to the bronze table. Record IDs increase monotonically across batches.

    Files must match the declared columns. Files already in bronze are skipped, whether they were loaded by a batch
    job, a replayed micro-batch or a stream with a different checkpoint.
    """
    return foreach_batch_writer(
        exports_stream,
        warehouse,
        BRONZE_TABLE,
        lambda batch_df, _: append_new_exports(warehouse, batch_df),
    )


def clean_listings(
    bronze_stream: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataStreamWriter:
    """Standardise and range-check incoming listings, routing each to the accepted or quarantine table.

    Group medians are not available on a stream, so null odometer readings are not imputed and pass the range check.
    """
    is_valid = within_bounds(settings.bounds, optional=["kilometres"])
    validated_stream = standardise(bronze_stream).select(
        *SILVER_COLUMNS, is_valid.alias("accepted")
    )

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                warehouse.spark,
                lambda: append_idempotently(
                    warehouse, ACCEPTED_TABLE, batch_df.filter("accepted"), batch_id
                ),
                lambda: append_idempotently(
                    warehouse,
                    QUARANTINE_TABLE,
                    batch_df.filter("NOT accepted"),
                    batch_id,
                ),
            )
        finally:
            batch_df.unpersist()

    return foreach_batch_writer(
        validated_stream, warehouse, ACCEPTED_TABLE, write_batch
    )


def dedupe_listings(
    listings_stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate listings by vehicle key and append the first occurrence of each vehicle."""
    vehicles_stream = listings_stream.select(*VEHICLE_KEY, "record_id", "source_file")
    return append_writer(
        deduplicate_stream(vehicles_stream, VEHICLE_KEY), warehouse, NEW_VEHICLES_TABLE
    )


def price_requests(
    requests_stream: DataFrame,
    warehouse: Warehouse,
    model: Model,
    model_version: str = MODEL_VERSION,
) -> DataStreamWriter:
    """Score each pricing request once, deduplicating redelivered requests by ``record_id``."""
    deduplicated_stream = deduplicate_stream(requests_stream, ["record_id"])
    predictions_stream = score(
        deduplicated_stream,
        model,
        model_version,
        keep=("record_id", "ingestion_timestamp", "price"),
    )
    return append_writer(predictions_stream, warehouse, LIVE_PREDICTIONS_TABLE)
