"""A layered Parquet lake and analytics for monthly taxi-trip files, with one command per job."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from farelake.analyses import ANALYSIS_NAMES
from farelake.catalog import table_queries
from farelake.commands import Commands
from farelake.config import CONFIGURABLE_PATHS, Config
from farelake.maintenance.compaction import TARGET_FILE_SIZE
from farelake.models.versions import MODELS
from farelake.periods import parse_month
from farelake.plans.full_run import StageError
from farelake.reports.statements import STATEMENTS
from farelake.schemas import YELLOW
from farelake.session import start_session
from farelake.sources.stored import OVERWRITE, WRITE_MODES
from farelake.streaming.jobs import STREAM_NAMES

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "--service": {
        "default": YELLOW.name,
        "help": "the taxi service (default: %(default)s)",
    },
    "--year": {"type": int, "help": "instead of the configured year"},
    "--months": {
        "type": parse_month,
        "nargs": "+",
        "metavar": "MONTH",
        "help": "several months, 1 to 12",
    },
    "--month": {"type": parse_month, "help": "one month, 1 to 12"},
    "--source": {"help": "a Parquet path to load instead of the month's landing file"},
    "--mode": {
        "choices": WRITE_MODES,
        "default": OVERWRITE,
        "help": "overwrite replaces only the months written",
    },
    "--run-id": {"help": "the id to stamp on the report, instead of a random one"},
    "--skip-write": {"action": "store_true", "help": "only show the reports"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_SIZE,
        "help": "the file size to aim at",
    },
    "--every": {
        "help": "keep running, and look for files this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--output": {
        "help": "store the result in this new Parquet folder instead of showing it"
    },
    "downloads": {"help": "the folder of the downloaded files"},
    "month": {"type": parse_month, "help": "the month, 1 to 12"},
    "file": {"help": "the republished Parquet file"},
    "run_id": {"help": "the ingestion_run_id of the mistaken run"},
    "layer": {"choices": ("bronze", "silver")},
    "stream": {"choices": STREAM_NAMES, "nargs": "?", "default": STREAM_NAMES[0]},
    "statement": {"help": f"SQL text, or one of {', '.join(STATEMENTS)}"},
    "analysis": {
        "choices": ANALYSIS_NAMES,
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "model": {"choices": tuple(MODELS)},
    "history_start": {
        "type": date.fromisoformat,
        "help": "the first day to learn from, as yyyy-mm-dd",
    },
    "week_start": {
        "type": date.fromisoformat,
        "help": "the first day to forecast, as yyyy-mm-dd",
    },
    "name": {
        "choices": sorted(table_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "the folder of the tables"},
}
_PERIOD_ARGUMENTS = ("--year", "--months", "--month")
_COMMANDS = {
    Commands.land: ("downloads",),
    Commands.inspect: ("--year", "--months"),
    Commands.bronze: ("--service", *_PERIOD_ARGUMENTS, "--source", "--mode"),
    Commands.silver: (*_PERIOD_ARGUMENTS, "--mode"),
    Commands.quality: (*_PERIOD_ARGUMENTS, "--mode", "--run-id"),
    Commands.gold: (*_PERIOD_ARGUMENTS, "--mode"),
    Commands.answers: ("--year", "--skip-write"),
    Commands.insights: ("--skip-write",),
    Commands.run: ("--service", "--year", "--months"),
    Commands.catch_up: (),
    Commands.load_services: (),
    Commands.roll_back: ("run_id",),
    Commands.status: (),
    Commands.reconcile: (),
    Commands.verify: _PERIOD_ARGUMENTS,
    Commands.sql: ("statement",),
    Commands.compare: ("month", "file", "--year"),
    Commands.quarantine: (),
    Commands.deduplicate: (),
    Commands.refile: (),
    Commands.compact: ("layer", "--target-bytes"),
    Commands.follow: ("stream", "--every", "--files-per-batch"),
    Commands.analyse: ("analysis", *_PERIOD_ARGUMENTS, "--output"),
    Commands.train: ("model", "month", "--year"),
    Commands.score: ("model", "month", "--year"),
    Commands.forecast: ("history_start", "week_start", "--output"),
    Commands.query: ("name", "data_dir", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job was rejected or failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        config = _load_config(options)
        options.job(
            Commands(
                start_session(f"farelake {options.command}", config.spark),
                config,
                options,
            )
        )
    except (StageError, OSError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("%s", error)
        return 1
    return 0


def _load_config(options: argparse.Namespace) -> Config:
    """Load the configuration file, if any, and apply command-line overrides."""
    config = Config.read(options.config) if options.config else Config()
    cli_values = {
        name: value for name, value in vars(options).items() if value is not None
    }
    path_overrides = {
        key: cli_values[f"{key}_path"]
        for key in CONFIGURABLE_PATHS
        if f"{key}_path" in cli_values
    }
    overrides = {
        name: cli_values[name]
        for name in ("root", "year", "months")
        if name in cli_values
    }
    return replace(config, paths={**config.paths, **path_overrides}, **overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=__package__, description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, arg_names in _COMMANDS.items():
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        month_group = (
            command.add_mutually_exclusive_group()
            if "--month" in arg_names
            else command
        )
        for name in arg_names:
            (month_group if name.startswith("--month") else command).add_argument(
                name, **_ARGUMENTS[name]
            )
        command.add_argument(
            "--show",
            type=int,
            default=200,
            metavar="ROWS",
            help="the most rows to print per result",
        )
        path_group = command.add_argument_group("places")
        path_group.add_argument(
            "--config",
            metavar="FILE",
            help="a TOML file of defaults, rules and Spark settings",
        )
        path_group.add_argument("--root", help="the lake's data root")
        for key in CONFIGURABLE_PATHS:
            path_group.add_argument(f"--{key}-path", metavar="PATH")
    return parser
