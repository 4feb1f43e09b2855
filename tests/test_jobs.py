"""Tests for the batch jobs and CLI: persisted output, reporting and crash recovery."""

import json
import math
import re
from collections import Counter

import pytest

from forecourt import cli
from forecourt.plans import incremental
from forecourt.queries import inputs, models, predictions_sql
from forecourt.queries.shared_sql import EXPORTED_LISTINGS, parse_odometer_sql
from forecourt.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    executed_plan,
    run_sql,
    sql_rows,
    median_relative_error,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def exports(small_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    files_sql = "SELECT source_file, string_agg(line_text, chr(10) ORDER BY line_no) AS text FROM listing_lines GROUP BY 1"
    for row in sql_rows(small_dir, files_sql):
        (export_dir / row["source_file"]).write_text(
            row["text"] + "\n", encoding="utf-8"
        )
    return str(export_dir)


def run_command(capsys, warehouse, *args):
    cli.main(["--warehouse", warehouse.root, *args])
    return capsys.readouterr().out


def test_scores_all_new_raw_listings_and_preserves_input_values(spark, medium_dir):
    scored = models.price_new_raw_listings(spark, medium_dir)
    columns = f"source_file, make, model, year, price::DOUBLE AS price, {parse_odometer_sql('kilometres')} AS km"
    expected = run_sql(medium_dir, f"SELECT {columns} FROM {EXPORTED_LISTINGS}")
    assert_tables_equal(
        scored.drop("kilometres", "prediction").toArrow(), expected.drop_columns("km")
    )
    rows = scored.collect()
    assert Counter(expected["km"].drop_null().to_pylist()) <= Counter(
        row.kilometres for row in rows
    )
    assert (
        all(row.kilometres is not None for row in rows)
        and median_relative_error(rows) < 0.25
    )


def test_upsert_resumes_from_failed_batch_and_merges_late_arriving_rows(
    spark, odd_dir, warehouse, monkeypatch
):
    prediction_log = inputs.load_prediction_log(spark, odd_dir)
    original_update = Warehouse.update_parts
    on_time_df = prediction_log.filter("model_version <> 'V1' OR prediction < 11000")

    def crash_on_third_batch(*args):
        return stop() if len(args[-1]["batches"]) == 3 else original_update(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "update_parts", crash_on_third_batch)
        incremental.upsert_predictions(warehouse, on_time_df)
    latest_df = warehouse.read(incremental.LATEST_PREDICTIONS_TABLE)
    assert {row.model_version for row in latest_df.collect()} <= {
        "V1",
        "once",
    } and not latest_df.isEmpty()

    assert incremental.upsert_predictions(warehouse, on_time_df)["merged"] == [
        "unlabelled",
        "v0.10",
        "v0.9",
    ]
    assert incremental.upsert_predictions(warehouse, prediction_log)["merged"] == ["V1"]
    assert incremental.upsert_predictions(warehouse, prediction_log)["merged"] == []
    latest_df = warehouse.read(incremental.LATEST_PREDICTIONS_TABLE)
    assert_tables_equal(
        latest_df.toArrow(), run_sql(odd_dir, predictions_sql.LATEST_PREDICTIONS)
    )


def test_small_upsert_rewrites_one_partition_and_uses_only_broadcast_joins(
    spark, odd_dir, warehouse, monkeypatch
):
    prediction_log = inputs.load_prediction_log(spark, odd_dir)
    original_update = Warehouse.update_parts
    plans = []
    incremental.upsert_predictions(
        warehouse, prediction_log.filter("model_version = 'V1'")
    )
    folders_before = set(
        warehouse.version(incremental.LATEST_PREDICTIONS_TABLE).folders
    )

    def update_and_capture_plan(self, name, partition, updates, merge, progress):
        plans.append(executed_plan(merge(self.read(name))))
        return original_update(self, name, partition, updates, merge, progress)

    monkeypatch.setattr(Warehouse, "update_parts", update_and_capture_plan)
    incremental.upsert_predictions(
        warehouse, prediction_log.filter("model_version = 'once'")
    )
    assert (
        len(
            folders_before
            - set(warehouse.version(incremental.LATEST_PREDICTIONS_TABLE).folders)
        )
        == 1
        < len(folders_before)
    )
    assert set(re.findall(r"\w+Join", plans[0])) == {"BroadcastHashJoin"}
