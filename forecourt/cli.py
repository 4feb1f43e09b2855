"""Command-line interface. Each command runs against one warehouse directory and prints a report or sample rows."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from forecourt.ml.model import Model, load_model
from forecourt.plans import (
    bronze,
    catalog,
    errors,
    history,
    market,
    rules,
    scoring,
    training,
)
from forecourt.plans.refresh import STAGES, refresh
from forecourt.queries import catalogue
from forecourt.session import build_session
from forecourt.sources.exports import read_lines, stream_lines
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.listings import ingest_exports
from forecourt.streaming.sinks import run_available_now
from forecourt.vehicles import (
    BRONZE_TABLE,
    GOLD_TABLE,
    PREDICTIONS_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
    Settings,
)

Arguments = argparse.Namespace


def _settings_from_args(args: Arguments) -> Settings:
    return Settings(**{name: getattr(args, name) for name in asdict(Settings())})


def _resolve_model(warehouse: Warehouse, args: Arguments) -> Model:
    return (
        load_model(warehouse.spark, args.model)
        if args.model
        else training.load_promoted_model(warehouse)
    )


def _refresh(warehouse: Warehouse, args: Arguments) -> dict:
    """Build the bronze, silver, gold and predictions tables from CSV exports, resuming any interrupted run."""
    return refresh(
        warehouse, args.exports, _settings_from_args(args), args.first, args.last
    )


def _rebuild(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run every stage from CSV exports to the leaderboard and reports, saving the tables in a catalog database."""
    return catalog.rebuild_catalog(
        warehouse, args.exports, args.database, _settings_from_args(args)
    )


def _validate(warehouse: Warehouse, args: Arguments) -> dict:
    """Validate CSV exports line by line and quarantine invalid lines."""
    return bronze.validate_exports(warehouse, read_lines(warehouse.spark, args.exports))


def _ingest(warehouse: Warehouse, args: Arguments) -> dict:
    """Incrementally append new CSV exports to the bronze table."""
    lines_df = stream_lines(warehouse.spark, args.exports, args.files_per_batch)
    writer = ingest_exports(lines_df, warehouse)
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)
    bronze_version = warehouse.version(BRONZE_TABLE)
    return {"rows": bronze_version.rows if bronze_version else 0}


def _compare(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Tune the three model types on the train table and rank them on the test table."""
    return training.compare_models(
        warehouse, warehouse.read(TRAIN_TABLE), warehouse.read(TEST_TABLE)
    )


def _retrain(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Retrain the three models with their best known hyperparameters and promote the most accurate."""
    return training.retrain(
        warehouse, warehouse.read(TRAIN_TABLE), warehouse.read(TEST_TABLE)
    )


def _score(warehouse: Warehouse, args: Arguments) -> dict:
    """Predict prices for a warehouse or catalog table that already contains the model's features."""
    return scoring.batch_predict(
        warehouse,
        args.input,
        args.output,
        _resolve_model(warehouse, args),
        args.model_version,
    )


def _price(warehouse: Warehouse, args: Arguments) -> dict:
    """Predict prices for raw CSV exports using the saved imputation values, encodings and model."""
    return scoring.price_delivery(
        warehouse,
        args.exports,
        _resolve_model(warehouse, args),
        _settings_from_args(args),
    )


def _export_forest(warehouse: Warehouse, _: Arguments) -> dict:
    """Train the random forest on one-hot encoded categories and save it as both a model and a rules table."""
    return rules.export_forest(
        warehouse, warehouse.read(TRAIN_TABLE), warehouse.read(TEST_TABLE)
    )


def _backtest(warehouse: Warehouse, args: Arguments) -> dict:
    """Backtest half-yearly retraining on historical listings and evaluate each period's predictions."""
    return history.backtest(warehouse, warehouse.read(args.table))


def _market_report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write the market summary and its chart data tables."""
    return market.build_market_report(warehouse, warehouse.read(args.table)).orderBy(
        "section", "place", "label"
    )


def _error_report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write accuracy metrics and error chart data tables for each model version."""
    return errors.build_prediction_report(warehouse, warehouse.read(args.table))


def _publish(warehouse: Warehouse, args: Arguments) -> dict:
    """Register warehouse tables in a catalog database so SQL tools can query them. No data is copied."""
    return warehouse.publish(args.database, args.tables)


def _compact(warehouse: Warehouse, args: Arguments) -> dict:
    """Compact a table after many streaming appends."""
    return {"rows": warehouse.compact(args.table)}


def _show(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Print the first rows of a table."""
    return warehouse.read(args.table)


def _query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of listing tables and save the result under the query's name."""
    warehouse.replace(args.name, catalogue()[args.name](warehouse.spark, args.data_dir))
    return warehouse.read(args.name)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="a folder that every executor can reach"
    )
    parser.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="keep every stored table in this catalog database too",
    )
    parser.add_argument(
        "--master", help="where to run, unless spark-submit has decided"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    exports_parser, settings_parser, model_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    exports_parser.add_argument("exports", help="a folder of CSV files")
    model_parser.add_argument(
        "--model", help="the folder of a stored model (default: the promoted one)"
    )
    for name, value in asdict(Settings()).items():
        settings_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(value),
            default=value,
            help=f"default: {value}",
        )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("refresh", _refresh, exports_parser, settings_parser)
    subparser.add_argument(
        "--first", choices=STAGES, default=STAGES[0], help="the stage to start at"
    )
    subparser.add_argument(
        "--last", choices=STAGES, default=STAGES[-1], help="the stage to end with"
    )
    add_command("rebuild", _rebuild, exports_parser, settings_parser).add_argument(
        "database"
    )
    add_command("validate", _validate, exports_parser)
    subparser = add_command("ingest", _ingest, exports_parser)
    subparser.add_argument(
        "--follow", action="store_true", help="keep waiting for further files"
    )
    subparser.add_argument("--files-per-batch", type=int, default=1000)
    add_command("compare", _compare)
    add_command("retrain", _retrain)
    subparser = add_command("score", _score, model_parser)
    subparser.add_argument("input")
    subparser.add_argument("output")
    subparser.add_argument(
        "--model-version",
        default=scoring.MODEL_VERSION,
        help="the label that predictions carry",
    )
    add_command("price", _price, exports_parser, model_parser, settings_parser)
    add_command("export-forest", _export_forest)
    add_command("backtest", _backtest).add_argument("table")
    add_command("market-report", _market_report).add_argument(
        "table", nargs="?", default=GOLD_TABLE
    )
    add_command("error-report", _error_report).add_argument(
        "table", nargs="?", default=PREDICTIONS_TABLE
    )
    subparser = add_command("publish", _publish)
    subparser.add_argument("database")
    subparser.add_argument("tables", nargs="+")
    add_command("compact", _compact).add_argument("table")
    add_command("show", _show).add_argument("table")
    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=catalogue(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = args.run(Warehouse(spark, args.warehouse, database=args.catalog), args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=40)
    else:
        print(json.dumps(result, indent=1, default=str))
