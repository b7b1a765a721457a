"""Command-line interface: ``python -m ledgerhound <command>``, run locally or through spark-submit."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import queries
from ledgerhound.models.forest import Forest
from ledgerhound.models.forest_model import StoredForest
from ledgerhound.models.tree import DecisionTree
from ledgerhound.plans.alert_register import AlertRegister
from ledgerhound.plans.feature_store import FeatureStore, store_features
from ledgerhound.plans.prediction import predict_from_csv
from ledgerhound.plans.presets import PRESETS, Preset
from ledgerhound.plans.training import train_and_save
from ledgerhound.rules import LedgerRules
from ledgerhound.session import build_session
from ledgerhound.sources.csv_files import InputError
from ledgerhound.sources.csv_inputs import describe_inputs, load_csv_inputs
from ledgerhound.sources.exports import ExportLedger
from ledgerhound.sources.tables import (
    ALERTS,
    EXPORTS,
    WATCHLIST,
    read_inputs,
    read_table,
)
from ledgerhound.streaming import jobs
from ledgerhound.streaming.io import Sink, read_ledger_stream


def predict(
    spark: SparkSession,
    csv_folder: str,
    result_folder: str,
    preset: str = "balanced",
    single_file: bool = False,
    times_with_colons: bool = False,
) -> None:
    """Predict watchlist labels from three CSV inputs and write result.csv as ordered part files or a single file."""
    predict_from_csv(
        spark,
        csv_folder,
        result_folder,
        resolve_preset(preset, times_with_colons),
        single_file,
    )


def load(spark: SparkSession, csv_folder: str, tables: str) -> None:
    """Load the three CSV inputs into Parquet tables and show summary counts."""
    describe_inputs(load_csv_inputs(spark, csv_folder, tables)).orderBy(
        "table_name", "column_name"
    ).show()


def query(spark: SparkSession, name: str, tables: str, output: str = "") -> None:
    """Run a built-in query and write the result to a new Parquet table or show its first rows."""
    result_df = _resolve_choice("query", name, discover_queries())(spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def features(
    spark: SparkSession,
    tables: str,
    store: str,
    preset: str = "balanced",
    times_with_colons: bool = False,
) -> None:
    """Build a preset's feature table and overwrite the stored version."""
    store_features(
        resolve_preset(preset, times_with_colons).features(read_inputs(spark, tables)),
        store,
    )


def train(
    spark: SparkSession,
    tables: str,
    model: str,
    preset: str = "balanced",
    times_with_colons: bool = False,
) -> None:
    """Train and save a preset's forest model."""
    resolved_preset = resolve_preset(preset, times_with_colons)
    if not isinstance(resolved_preset.classifier, Forest | DecisionTree):
        raise InputError(
            f"Only a plain forest or tree can be stored, and the classifier of {preset} is not one"
        )
    train_and_save(read_inputs(spark, tables), resolved_preset, model)


def score(
    spark: SparkSession,
    tables: str,
    model: str,
    output: str,
    preset: str = "balanced",
    times_with_colons: bool = False,
) -> None:
    """Score all accounts in a preset's feature table with a saved forest and write a new Parquet table."""
    features_df = resolve_preset(preset, times_with_colons).features(
        read_inputs(spark, tables)
    )
    StoredForest.load(spark, model).score_table(features_df).write.parquet(output)


def ingest_exports(spark: SparkSession, tables: str, store: str) -> None:
    """Ingest new ledger exports into the stored ledger and its quarantine table."""
    ExportLedger(spark, store).ingest(read_table(spark, tables, EXPORTS))


def merge_exports(
    spark: SparkSession, tables: str, store: str, times_with_colons: bool = False
) -> None:
    """Update a stored feature table from new ledger exports."""
    rules = LedgerRules(times_with_colons=times_with_colons)
    FeatureStore(spark, store, read_inputs(spark, tables), rules).merge(
        read_table(spark, tables, EXPORTS)
    )


def register_alerts(spark: SparkSession, tables: str, store: str) -> None:
    """Merge a batch of alerts into the stored alert register."""
    AlertRegister(spark, store).merge(read_table(spark, tables, ALERTS))


def stream(
    spark: SparkSession,
    job: str,
    arrivals: str,
    store: str,
    tables: str = ".",
    model: str = "",
    interval: str = "",
    times_with_colons: bool = False,
) -> None:
    """Run or resume a streaming job: ingest, features, contacts, watchlist or scores."""
    ledger = read_ledger_stream(spark, arrivals)
    sink = Sink(store, interval)
    rules = LedgerRules(times_with_colons=times_with_colons)
    job_launchers = {
        "ingest": lambda: jobs.ingest_ledger(ledger, sink, rules),
        "features": lambda: jobs.track_account_features(ledger, sink),
        "contacts": lambda: jobs.notify_alert_contacts(
            ledger, read_table(spark, tables, ALERTS), sink
        ),
        "watchlist": lambda: jobs.monitor_watchlist(
            ledger, read_table(spark, tables, WATCHLIST), sink, rules
        ),
        "scores": lambda: jobs.rescore_watchlist(
            ledger, read_table(spark, tables, WATCHLIST), model, sink
        ),
    }
    _resolve_choice("job", job, job_launchers)().finish()


COMMANDS = (
    predict,
    load,
    query,
    features,
    train,
    score,
    ingest_exports,
    merge_exports,
    register_alerts,
    stream,
)


def resolve_preset(name: str, times_with_colons: bool = False) -> Preset:
    """Resolve a built-in preset name or a ``module:function`` reference to a custom preset factory."""
    preset = (
        pkgutil.resolve_name(name)()
        if ":" in name
        else _resolve_choice("preset", name, PRESETS)
    )
    if not times_with_colons:
        return preset
    return replace(
        preset,
        features=partial(preset.features, rules=LedgerRules(times_with_colons=True)),
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``queries`` with signature ``(spark, folder)``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def _resolve_choice(kind: str, name: str, choices: dict):
    if name not in choices:
        raise InputError(
            f"There is no {kind} {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="ledgerhound", description="Find risky accounts in a ledger of transfers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for param in list(inspect.signature(command).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name)
            else:
                action = "store_true" if param.default is False else "store"
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    action=action,
                    default=param.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.pop("conf"))
    try:
        args.pop("command")(build_session(settings=settings), **args)
    except InputError as error:
        raise SystemExit(f"error: {error}") from error
