"""Test stream recovery from a failure after a micro-batch is written but before Spark commits it to the checkpoint."""

from contextlib import contextmanager
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from forecourt.queries.inputs import SETTINGS
from forecourt.session import ROCKSDB_STATE_CONFIG
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import listings, monitors
from forecourt.streaming.feeds import replay_table
from forecourt.streaming.sinks import (
    append_idempotently,
    append_writer,
    foreach_batch_writer,
    run_available_now,
)
from tests.helpers import make_df, collect_sorted_tuples


@contextmanager
def crash_after_write(method):
    original_write = getattr(Warehouse, method)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, method, write_then_fail)
        yield


class LandingFolder:
    """A Parquet directory that tests append batches to and read as a streaming source."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, *rows):
        make_df(self.spark, self.schema, rows).write.mode("append").parquet(self.folder)

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def test_new_checkpoint_does_not_skip_batches(spark, warehouse, tmp_path):
    for job in ("old", "new"):
        source = LandingFolder(spark, tmp_path / job, "job string")
        source.deliver((job,))
        run_available_now(
            foreach_batch_writer(
                source.stream(),
                warehouse,
                job,
                lambda rows, batch_marker: append_idempotently(
                    warehouse, "all", rows, batch_marker
                ),
            )
        )
    assert collect_sorted_tuples(warehouse.read("all")) == [("new",), ("old",)]


def test_recovers_from_failure_between_accepted_and_quarantine_writes(
    spark, warehouse, odd_dir, monkeypatch
):
    path = f"{odd_dir}/raw_listings.parquet"
    original_append = Warehouse.append
    stream_df = replay_table(spark, path, batches=1)

    def fail_on_quarantine_write(self, name, *args):
        if name == listings.QUARANTINE_TABLE:
            raise RuntimeError("stopped")
        return original_append(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "append", fail_on_quarantine_write)
        run_available_now(listings.clean_listings(stream_df, warehouse, SETTINGS))
    assert warehouse.version(listings.ACCEPTED_TABLE).rows and not warehouse.version(
        listings.QUARANTINE_TABLE
    )
    run_available_now(listings.clean_listings(stream_df, warehouse, SETTINGS))
    combined_df = warehouse.read(listings.ACCEPTED_TABLE).union(
        warehouse.read(listings.QUARANTINE_TABLE)
    )
    assert collect_sorted_tuples(
        combined_df.select("record_id")
    ) == collect_sorted_tuples(spark.read.parquet(path).select("record_id"))


def test_deduplication_uses_rocksdb_state_store_in_default_session(spark, tmp_path):
    default_session = spark.newSession()
    for config_key in ROCKSDB_STATE_CONFIG:
        default_session.conf.unset(config_key)
    source = LandingFolder(default_session, tmp_path / "feed", "key string")
    warehouse = Warehouse(default_session, str(tmp_path))
    source.deliver(("a",))
    writer = append_writer(
        listings.deduplicate_stream(source.stream(), ["key"]), warehouse, "keys"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert state_operators and all(
        "rocksdbGetCount" in operator.customMetrics for operator in state_operators
    )


def test_deduplication_stores_each_key_once_and_reduces_hot_keys_before_shuffle(
    spark, warehouse, tmp_path
):
    source = LandingFolder(
        spark, tmp_path / "feed", "place string, Price double, row int"
    )
    other_keys = [
        ("a", None),
        (None, None),
        (None, 1.0),
        ("b", float("nan")),
        ("b", 0.0),
    ]
    source.deliver(
        *[(*key, n) for n, key in enumerate([("a", 1.0)] * 3000 + other_keys * 2)]
    )
    writer = append_writer(
        listings.deduplicate_stream(source.stream(), ["place", "price"]),
        warehouse,
        "keys",
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsTotal == warehouse.read("keys").count() == 6
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 300


def test_deduplication_state_survives_restarts(spark, warehouse, tmp_path):
    source = LandingFolder(spark, tmp_path / "feed", "key string, batch int")

    def run_deduplication():
        run_available_now(
            append_writer(
                listings.deduplicate_stream(source.stream(), ["key"]),
                warehouse,
                "firsts",
            )
        )

    source.deliver(("a", 1), ("a", 1), (None, 1))
    with crash_after_write("append"):
        run_deduplication()
    source.deliver(("a", 2), (None, 2), ("", 2))
    run_deduplication()
    assert collect_sorted_tuples(warehouse.read("firsts")) == [
        (None, 1),
        ("", 2),
        ("a", 1),
    ]


def test_monitor_includes_late_rows_without_double_counting(spark, warehouse, tmp_path):
    source = LandingFolder(
        spark,
        tmp_path / "feed",
        "ingestion_timestamp timestamp, make string, price double",
    )
    january = datetime(2025, 1, 2, tzinfo=UTC)
    june = datetime(2025, 6, 2, 23, 59, tzinfo=UTC)
    source.deliver((january, "Arden", 10.0), (june, None, 7.0))
    with crash_after_write("update_parts"):
        run_available_now(
            monitors.moving_make_prices(source.stream(), warehouse, days=2)
        )
    source.deliver((january, "Arden", 30.0))
    run_available_now(monitors.moving_make_prices(source.stream(), warehouse, days=2))
    assert collect_sorted_tuples(warehouse.read(monitors.MAKE_PRICES_TABLE)) == [
        *[(date(2025, 1, day), "Arden", 2, 20.0, 10.0, 30.0) for day in (1, 2)],
        *[(date(2025, 6, day), "Unknown", 1, 7.0, 7.0, 7.0) for day in (1, 2)],
    ]
