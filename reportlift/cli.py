"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reportlift.config import (
    DEFAULT_EXPERIMENT,
    DEFAULT_INGEST,
    LENIENT_DATE_FORMATS,
    RETENTION_DAYS,
    ExperimentSettings,
)
from reportlift.functions.dates import utc_now
from reportlift.jobs import landing, load, mailbox, maintenance, summaries
from reportlift.operators.experiments import active_ab_tests
from reportlift.plans import (
    audits,
    comparisons,
    experiments,
    loading,
    models,
    parsing,
    upkeep,
)
from reportlift.plans import mailbox as mailbox_plans
from reportlift.plans.common import read_mailbox, read_parsed
from reportlift.session import build_session
from reportlift.sources.tables import (
    read_reports,
    read_table,
    stream_reports,
    stream_table,
)
from reportlift.storage.dataset import Dataset
from reportlift.storage.specs import SPECS_BY_NAME
from reportlift.streaming import findings, ingest

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

QUERIES = {
    name: function
    for module in (
        experiments,
        comparisons,
        mailbox_plans,
        parsing,
        loading,
        upkeep,
        audits,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "location": {"help": "the dataset's folder"},
    "inputs": {"help": "a folder of input tables, each named <table>.parquet"},
    "folder": {"help": "the landing folder"},
    "checkpoint": {"help": "the folder in which this stream keeps its progress"},
    "table": {"choices": sorted(SPECS_BY_NAME)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--database": {
        "help": "the dataset's name in the catalog (default: derived from its folder)"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has a zone (default: now)",
    },
    "--as-of": {"type": date.fromisoformat, "help": "ISO date (default: today in UTC)"},
    "--retention-days": {"type": int, "default": RETENTION_DAYS},
    "--sender": {"default": DEFAULT_INGEST.sender},
    "--lookback-days": {"type": int, "default": DEFAULT_INGEST.lookback_days},
    "--backfill": {
        "dest": "lookback_days",
        "action": "store_const",
        "const": None,
        "help": "take mail of any age",
    },
    "--per-message": {
        "action": "store_true",
        "help": "load a report from every message instead of every thread",
    },
    "--max-threads": {"type": int, "help": "load only this many threads, newest first"},
    "--reload": {
        "dest": "skip_loaded",
        "action": "store_false",
        "help": "also load what was loaded before",
    },
    "--date-format": {
        "dest": "date_formats",
        "action": "append",
        "help": "an accepted pattern; may be repeated",
    },
    "--min-imps": {
        "type": int,
        "help": "a variant needs one row with more impressions than this",
    },
    "--delta-threshold": {
        "type": float,
        "help": "the change that flags a test (default: as deployed)",
    },
    "--control": {"help": "the label of the control arm (default: as deployed)"},
    "--treatment": {"help": "the label of the arm under test (default: as deployed)"},
    "--interval": {
        "help": "keep running, with a batch every e.g. '10 minutes' (default: stop when caught up)"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}
_DATASET = ("location", "--database")
_CLEANING = ("--min-imps", "--date-format")
_SEARCH = ("--sender", "--lookback-days", "--backfill")
_DETECTION = ("--min-imps", "--delta-threshold", "--control", "--treatment")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it. Any DataFrame it returns is shown or saved."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


def _dataset(spark: SparkSession, options: Options) -> Dataset:
    return Dataset(spark, options.location, options.database)


def _override_settings(defaults, options: Options):
    """Return a copy of ``defaults`` with fields overridden by any supplied CLI options of the same name."""
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(options).items()
        if name in defaults.__dataclass_fields__
        and (value is not None or name == "lookback_days")
    }
    return replace(defaults, **overrides)


def _experiment_settings(dataset: Dataset, options: Options) -> ExperimentSettings:
    return _override_settings(
        dataset.deployed_settings() or DEFAULT_EXPERIMENT, options
    )


@_command(*_DATASET, *_DETECTION)
def deploy(spark: SparkSession, options: Options) -> None:
    """Create any missing dataset tables, and create or replace the A/B test view."""
    dataset = _dataset(spark, options)
    dataset.deploy(_experiment_settings(dataset, options))


@_command(*_DATASET, "inputs")
def import_history(spark: SparkSession, options: Options) -> None:
    """Copy existing report tables into the dataset, or resume an interrupted import."""
    maintenance.import_history(_dataset(spark, options), options.inputs)


@_command(
    *_DATASET,
    "inputs",
    "--run-time",
    *_SEARCH,
    "--per-message",
    "--max-threads",
    "--reload",
    *_CLEANING,
)
def ingest_mailbox(spark: SparkSession, options: Options) -> DataFrame:
    """Load recent report emails from an exported mailbox."""
    dataset = _dataset(spark, options)
    run_time = options.run_time or utc_now()
    messages, payloads = read_mailbox(spark, options.inputs)
    settings = _override_settings(DEFAULT_INGEST, options)
    mailbox.ingest_mailbox(
        dataset, messages, payloads, run_time, settings, options.per_message
    )
    return load.run_summary(dataset, run_time)


@_command(
    *_DATASET,
    "inputs",
    "--run-time",
    *_SEARCH,
    "--max-threads",
    *_CLEANING,
    "--retention-days",
    "--output",
)
def refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Load recent report emails, drop expired date partitions and show the deployed A/B test view."""
    dataset = _dataset(spark, options)
    run_time = options.run_time or utc_now()
    messages, payloads = read_mailbox(spark, options.inputs)
    settings = _override_settings(DEFAULT_INGEST, options)
    return mailbox.refresh_from_mailbox(
        dataset, messages, payloads, run_time, settings, options.retention_days
    )


@_command(*_DATASET, "inputs", *_SEARCH, *_CLEANING)
def follow_triggers(spark: SparkSession, options: Options) -> None:
    """Run mailbox ingestion for all unprocessed triggers."""
    messages, payloads = read_mailbox(spark, options.inputs)
    triggers = read_table(spark, options.inputs, "scan_triggers")
    settings = _override_settings(DEFAULT_INGEST, options)
    mailbox.follow_triggers(
        _dataset(spark, options), messages, payloads, triggers, settings
    )


@_command(*_DATASET, "folder", "--run-time", "--reload", *_CLEANING)
def ingest_folder(spark: SparkSession, options: Options) -> DataFrame:
    """Load new report files from a landing folder."""
    dataset = _dataset(spark, options)
    run_time = options.run_time or utc_now()
    landing.ingest_folder(
        dataset, options.folder, run_time, _override_settings(DEFAULT_INGEST, options)
    )
    return load.run_summary(dataset, run_time)


@_command(*_DATASET, "inputs", "--run-time", "--reload", *_CLEANING)
def load_records(spark: SparkSession, options: Options) -> DataFrame:
    """Load reports that are already parsed."""
    dataset = _dataset(spark, options)
    run_time = options.run_time or utc_now()
    load.load_records(
        dataset,
        *read_parsed(spark, options.inputs),
        run_time,
        _override_settings(DEFAULT_INGEST, options),
    )
    return load.run_summary(dataset, run_time)


@_command(*_DATASET)
def recover(spark: SparkSession, options: Options) -> None:
    """Complete an interrupted commit now, instead of at the start of the next job."""
    print(f"Completed changes: {_dataset(spark, options).recover()}")


@_command(*_DATASET, "--as-of", "--retention-days")
def expire(spark: SparkSession, options: Options) -> None:
    """Drop report date partitions older than the retention period."""
    as_of = options.as_of or utc_now().date()
    expired = maintenance.drop_expired_dates(
        _dataset(spark, options), as_of, options.retention_days
    )
    for report_type, dates in expired.items():
        print(f"Expired {report_type} dates: {len(dates)}")


@_command(*_DATASET)
def compact(spark: SparkSession, options: Options) -> None:
    """Compact fragmented date partitions into fewer, sorted files."""
    maintenance.compact_tables(_dataset(spark, options))


@_command(*_DATASET)
def remove_repeats(spark: SparkSession, options: Options) -> None:
    """Deduplicate stored loads, keeping the earliest."""
    maintenance.remove_duplicate_loads(_dataset(spark, options))


@_command(*_DATASET, "inputs")
def merge_restatements(spark: SparkSession, options: Options) -> None:
    """Upsert report tables, so that later loads replace the days that they restate."""
    maintenance.merge_restatements(
        _dataset(spark, options), read_reports(spark, options.inputs)
    )


@_command(*_DATASET, "--date-format")
def replay_quarantine(spark: SparkSession, options: Options) -> None:
    """Revalidate quarantined records with additional date formats and load those that pass."""
    maintenance.replay_quarantine(
        _dataset(spark, options), options.date_formats or LENIENT_DATE_FORMATS
    )


@_command(*_DATASET, *_DETECTION)
def refresh_summaries(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally refresh the summary tables, and show tests that are new or whose flag changed."""
    dataset = _dataset(spark, options)
    summaries.refresh_variant_days(dataset)
    return summaries.refresh_test_results(
        dataset, settings=_experiment_settings(dataset, options)
    )


@_command(*_DATASET)
def refresh_reach(spark: SparkSession, options: Options) -> None:
    """Rebuild the monthly distinct-count sketches of sites, tags and placements."""
    dataset = _dataset(spark, options)
    summaries.refresh_monthly_reach(dataset, dataset.reports())


@_command(*_DATASET, "folder", "checkpoint", "--interval", *_CLEANING)
def stream_folder(spark: SparkSession, options: Options) -> None:
    """Load report files as they arrive in a landing folder."""
    dataset = _dataset(spark, options)
    settings = _override_settings(DEFAULT_INGEST, options)
    stream = ingest.stream_folder(
        dataset, options.folder, options.checkpoint, settings, interval=options.interval
    )
    stream.awaitTermination()


@_command(*_DATASET, "inputs", "checkpoint", "--interval", "--sender", *_CLEANING)
def stream_mailbox(spark: SparkSession, options: Options) -> None:
    """Load the report from each message as it arrives in an exported mailbox."""
    ingest.stream_mailbox(
        _dataset(spark, options),
        stream_table(spark, options.inputs, "mail_messages"),
        lambda: read_table(spark, options.inputs, "mail_payloads"),
        options.checkpoint,
        _override_settings(DEFAULT_INGEST, options),
        interval=options.interval,
    ).awaitTermination()


@_command(*_DATASET, "inputs", "checkpoint", "--interval", *_DETECTION)
def stream_tests(spark: SparkSession, options: Options) -> None:
    """Update A/B test results as report rows are appended to the input tables."""
    dataset = _dataset(spark, options)
    rows = stream_reports(spark, options.inputs)
    settings = _experiment_settings(dataset, options)
    stream = findings.stream_test_results(
        dataset, rows, options.checkpoint, settings, interval=options.interval
    )
    stream.awaitTermination()


@_command(*_DATASET, "inputs", "checkpoint", "--interval")
def stream_site_days(spark: SparkSession, options: Options) -> None:
    """Update daily totals per site as report rows are appended to the input tables."""
    dataset = _dataset(spark, options)
    rows = stream_reports(spark, options.inputs)
    findings.stream_site_days(
        dataset, rows, options.checkpoint, interval=options.interval
    ).awaitTermination()


@_command(*_DATASET, "checkpoint", *_DETECTION)
def analyse_events(spark: SparkSession, options: Options) -> None:
    """Update verdicts for the tests referenced by new ready events in the outbox."""
    dataset = _dataset(spark, options)
    events = dataset.follow_outbox()
    settings = _experiment_settings(dataset, options)
    findings.stream_verdicts(
        dataset, events, options.checkpoint, settings
    ).awaitTermination()


@_command(*_DATASET, *_DETECTION, "--output")
def show_tests(spark: SparkSession, options: Options) -> DataFrame:
    """Show the A/B tests in the dataset, flagged ones first."""
    dataset = _dataset(spark, options)
    return active_ab_tests(dataset.reports(), _experiment_settings(dataset, options))


@_command(*_DATASET, "table", "--output")
def show_table(spark: SparkSession, options: Options) -> DataFrame:
    """Show one of the dataset's tables."""
    return _dataset(spark, options).read(SPECS_BY_NAME[options.table])


@_command("name", "inputs", "--output")
def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return QUERIES[options.name](spark, options.inputs)


def build_parser() -> argparse.ArgumentParser:
    """Return the parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "reportlift", description="Load ad reports and find the A/B tests in them."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subcommand.set_defaults(run=function, output=None)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    options = build_parser().parse_args(argv)
    result = options.run(build_session(), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=60)
