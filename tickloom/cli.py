"""CLI entry point: exposes the functions in `commands` as subcommands and prints their results."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tickloom.commands import COMMANDS
from tickloom.functions.labels import BASE_MODELS
from tickloom.functions.times import ensure_tz_aware, seoul_today
from tickloom.models.training import DEFAULT_TRAINING, Training
from tickloom.operators.bars import BAR_WIDTHS
from tickloom.queries import all_queries
from tickloom.session import build_session
from tickloom.sources.layouts import PERIODS
from tickloom.sources.topics import Topic
from tickloom.sources.warehouse import CORE_TABLES, Warehouse

_REQUIRED = inspect.Parameter.empty
_WAREHOUSE_DEFAULTS = {
    field.name: field.default
    for field in fields(Warehouse)
    if field.name not in ("spark", "root")
}


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def moment(text: str) -> datetime:
    return ensure_tz_aware(datetime.fromisoformat(text))


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "warehouse": {"help": "root folder of the tables, archives and checkpoints"},
    "tick_period": {
        "choices": PERIODS,
        "help": "partition period of new tick-level tables",
    },
    "tick_ranges": {
        "type": positive,
        "help": "stretches of time per period of new tick-level tables",
    },
    "tick_shards": {
        "type": positive,
        "help": "folders by key per stretch of new tick-level tables",
    },
    "settled_before": {
        "type": date.fromisoformat,
        "help": "first day with a folder of its own in new daily tables",
    },
    "archive_shards": {
        "type": positive,
        "help": "folders by pair per day of a new archive",
    },
    "rows": {"type": positive, "help": "rows to print per result"},
    "data": {"help": "folder with one <table>.parquet per table"},
    "tables": {"nargs": "+", "choices": CORE_TABLES, "help": "tables to load"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "output": {
        "help": "new folder to write the result to as Parquet, instead of printing it"
    },
    "source": {"help": "folder of Parquet messages, or kafka://<servers>/<topic>"},
    "batch_size": {
        "type": positive,
        "help": "most files, or Kafka records, per delivery; all are still consumed",
    },
    "source_options": {
        "nargs": "+",
        "type": setting,
        "metavar": "KEY=VALUE",
        "help": "options for Spark's reader",
    },
    "cleaned": {
        "action": "store_true",
        "help": "the source is the output of the clean command",
    },
    "checkpoint": {"help": "where to record progress, if not in the warehouse"},
    "every": {
        "help": "poll forever at this interval, such as '1 minute', instead of stopping once caught up"
    },
    "by_instant": {
        "action": "store_true",
        "help": "keep one tick per instant, whatever its pair",
    },
    "free_form": {
        "action": "store_true",
        "help": "also accept times such as '14 Oct 2025 9:18 PM'",
    },
    "json": {"action": "store_true", "help": "the ticks are JSON messages, not lines"},
    "publish": {
        "action": "store_true",
        "help": "have closes and bars follow the rate table from now on",
    },
    "repair": {
        "action": "store_true",
        "help": "also publish afresh what is missing or stale",
    },
    "width": {"choices": BAR_WIDTHS, "help": "width of a bar"},
    "widths": {"nargs": "+", "choices": BAR_WIDTHS, "help": "widths to aggregate by"},
    "lateness": {"help": "how long to wait for late ticks"},
    "downloads": {
        "help": "folder of run_id=/provider=/symbol=/<file_id>.csv downloads"
    },
    "run_id": {"type": int, "help": "the collector run to process"},
    "zone": {"help": "time zone of the archive's folders, if not Seoul's"},
    "run_ts": {
        "type": moment,
        "help": "run time in ISO form, UTC unless it has an offset",
    },
    "as_of": {"type": date.fromisoformat, "help": "the Seoul day to report on"},
    "since": {
        "type": date.fromisoformat,
        "help": "read only the rates from this Seoul day on",
    },
    "pair": {"help": "only this pair"},
    "pairs": {"nargs": "+", "help": "only these pairs"},
    "model": {"help": "model label"},
    "models": {"nargs": "+", "choices": BASE_MODELS, "help": "models to run"},
    "horizon": {"type": positive, "help": "days to forecast"},
    "horizons": {"nargs": "+", "type": positive, "help": "horizons in days"},
    "ctx": {"type": positive, "help": "prices per input window"},
    "epochs": {"type": positive, "help": "training steps"},
    "lr": {"type": float, "help": "learning rate"},
    "seed": {"type": int, "help": "seed of the random start"},
    "archive": {
        "action": argparse.BooleanOptionalAction,
        "help": "also write the CSV archive",
    },
    "objects": {
        "help": "folder of an existing file archive to read together with the warehouse's own"
    },
    "buckets": {"nargs": "+", "help": "forecast buckets to show"},
    "limit": {"type": positive, "help": "rows per bucket and pair"},
    "days": {"type": positive, "help": "days to look back"},
    "database": {"help": "database to publish in"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description="Ingest, forecast and report on exchange rates."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, default in _option_defaults(command).items():
            arg_spec = {
                **OPTIONS[name],
                "required": default is _REQUIRED,
                "default": default,
            }
            if default not in (_REQUIRED, None):
                arg_spec["help"] += " (default: %(default)s)"
            subparser.add_argument(f"--{name.replace('_', '-')}", **arg_spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)

    if "training" in inspect.signature(command).parameters:
        options["training"] = Training(
            **{name: options.pop(name) for name in asdict(DEFAULT_TRAINING)}
        )
    if "source" in options:
        reader_options = dict(options.pop("source_options") or ())
        options["topic"] = Topic(
            options.pop("source"), options.pop("batch_size"), reader_options
        )
    target = SparkSession.getActiveSession() or build_session()
    if "warehouse" in options:
        target = Warehouse(
            target,
            options.pop("warehouse"),
            **{name: options.pop(name) for name in _WAREHOUSE_DEFAULTS},
        )

    for title, result in (command(target, **options) or {}).items():
        print(title)
        result.show(num_rows, truncate=False)


def _option_defaults(command: Callable) -> dict[str, object]:
    """Return a command's options and their defaults. The current time is read only here, never inside a job."""
    options_by_param = {
        "spark": {},
        "warehouse": {"warehouse": _REQUIRED, **_WAREHOUSE_DEFAULTS},
        "topic": {"source": _REQUIRED, "batch_size": None, "source_options": None},
        "training": asdict(DEFAULT_TRAINING),
        "run_ts": {"run_ts": datetime.now(timezone.utc)},
        "as_of": {"as_of": seoul_today()},
    }
    defaults = {}
    for name, parameter in inspect.signature(command).parameters.items():
        param_default = {name: parameter.default}
        defaults.update(
            options_by_param.get(name, param_default)
            if parameter.default is _REQUIRED
            else param_default
        )
    return {**defaults, "rows": 100}
