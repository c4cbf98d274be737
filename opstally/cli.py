"""Command-line interface with subcommands for batch jobs, streams and named reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.operators.assignment.in_order import POOL_LEDGER_KEYS, SHARED_LEDGER_KEYS
from opstally.operators.assignment.rules import Policy
from opstally.operators.experiments.sizing import Design
from opstally.operators.experiments.statistics import ALPHA
from opstally.operators.reconcile.views import STANDARD_VIEWS
from opstally.plans.assignment import (
    read_facts,
    run_assignment,
    run_decision_records,
    run_payload_decoding,
)
from opstally.plans.experiments import run_significance_report, run_sizing_plan
from opstally.plans.forecast import run_prediction, run_training, run_tuning
from opstally.plans.pacing import (
    run_forecast_replay,
    run_pacing_from_payments,
    run_pacing_report,
)
from opstally.plans.reconcile import LOOKBACK_DAYS, run_reconciliation
from opstally.queries import (
    assignment,
    experiments,
    forecast,
    pacing,
    reconcile,
    tables,
)
from opstally.session import build_session
from opstally.sources.catalog import ViewCatalog
from opstally.sources.locations import LOCATION_FORMATS, read_location
from opstally.sources.tables import Inputs, read_table, stream_table
from opstally.streaming.assignment import assign_by_pool, assign_live
from opstally.streaming.experiments import maintain_conversion_rates
from opstally.streaming.managers import maintain_daily_loads, maintain_first_seen
from opstally.streaming.revenue import start_daily_revenue_stream
from opstally.streaming.runner import RunningStream
from opstally.streaming.views import (
    start_view_ingestion_stream,
    start_hourly_counts_stream,
    start_open_mismatches_stream,
)

Arguments = argparse.Namespace

REPORTS = {
    name: report
    for module in (pacing, forecast, assignment, reconcile, experiments, tables)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = (
    "assign-by-pool",
    "assign-live",
    "daily-loads",
    "first-seen",
    "daily-revenue",
    "views",
    "hourly-counts",
    "mismatches",
    "conversion",
)


def _build_policy(args: Arguments) -> Policy:
    return Policy(**{field.name: getattr(args, field.name) for field in fields(Policy)})


def _build_inputs(spark: SparkSession, args: Arguments) -> Inputs:
    """Resolve input tables from the data directory, applying any ``--input`` overrides."""
    return Inputs(
        {name: read_location(spark, location) for name, location in args.input},
        args.data,
    )


def _pacing(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the revenue pacing report and its headlines."""
    return run_pacing_report(
        spark, args.source, args.output, args.models, args.run_date
    )


def _pacing_from_payments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the revenue feed from payments, and publish the pacing report from it."""
    return run_pacing_from_payments(
        spark, args.source, args.output, args.run_date, args.changeover
    )


def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the month-end forecast of every run date so far."""
    return run_forecast_replay(spark, args.source, args.output, args.run_date)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save the revenue models."""
    return run_training(spark, args.source, args.models)


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Choose the revenue models' settings on past months, and save the best models."""
    return run_tuning(spark, args.source, args.models, args.run_date, args.months)


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the days of the reporting month."""
    return run_prediction(spark, args.source, args.output, args.models, args.run_date)


def _assign(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give every requested deal a manager, and update the assignment log."""
    ledger_keys = POOL_LEDGER_KEYS if args.by_pool else SHARED_LEDGER_KEYS
    return run_assignment(
        spark, args.source, args.output, _build_policy(args), ledger_keys
    )


def _assign_with_records(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assign the deals, and store the terms, loads and warnings behind each decision."""
    return run_decision_records(spark, args.source, args.output, _build_policy(args))


def _decode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Decode the billing payloads and quarantine the unreadable ones."""
    return run_payload_decoding(spark, args.source, args.output)


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit a database's declared views, repair their bad days and post notices."""
    events = read_table(spark, args.source, "source_events")
    catalog = ViewCatalog(spark, args.database)
    return run_reconciliation(
        events, catalog, args.output, args.run_date, args.lookback_days, args.two_way
    )


def _size(spark: SparkSession, args: Arguments) -> DataFrame:
    """Size conversion tests for every page."""
    design = Design(args.effect, args.ratio, alpha=args.alpha, power=args.power)
    return run_sizing_plan(spark, args.source, args.output, args.run_date, design)


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the significance tests of every experiment."""
    return run_significance_report(
        spark,
        args.source,
        args.output,
        args.run_date,
        args.target,
        args.change_date,
        args.alpha,
    )


def _start_stream(spark: SparkSession, args: Arguments) -> RunningStream:
    def read_stream(table: str) -> DataFrame:
        return stream_table(
            spark, f"{args.landing}/{table}", table, args.files_per_batch
        )

    output, interval = args.output, args.interval
    match args.name:
        case "assign-by-pool":
            facts = read_facts(spark, args.data)
            return assign_by_pool(
                read_stream("deal_requests"),
                facts,
                output,
                _build_policy(args),
                interval,
            )
        case "assign-live":
            requests = read_stream("deal_requests")
            return assign_live(
                requests, args.data, output, _build_policy(args), interval
            )
        case "daily-loads":
            return maintain_daily_loads(read_stream("assignment_log"), output, interval)
        case "first-seen":
            return maintain_first_seen(read_stream("activity_log"), output, interval)
        case "daily-revenue":
            calendar = read_table(spark, args.data, "work_calendar")
            return start_daily_revenue_stream(
                read_stream("billing_transactions"), calendar, output, interval
            )
        case "views":
            catalog = ViewCatalog(spark, args.database)
            return start_view_ingestion_stream(
                read_stream("source_events"), catalog, output, interval
            )
        case "hourly-counts":
            return start_hourly_counts_stream(
                read_stream("source_events"), STANDARD_VIEWS, output, interval
            )
        case "mismatches":
            events = read_stream("source_events")
            view_rows = read_stream("view_rows")
            return start_open_mismatches_stream(
                events, view_rows, STANDARD_VIEWS, output, interval
            )
        case "conversion":
            return maintain_conversion_rates(
                read_stream("source_events"), output, interval
            )
    raise ValueError(f"there is no stream named {args.name}")


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a stored table current from the files that arrive in <landing>/<table>."""
    return _start_stream(spark, args).wait()


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a named report with its default parameters."""
    return REPORTS[args.name](spark, args.data)


def _build_option_parser(flag: str, **kwargs: object) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def build_parser() -> argparse.ArgumentParser:
    data = _build_option_parser(
        "--data", required=True, help="folder of the input tables"
    )
    input_overrides = _build_option_parser(
        "--input",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "LOCATION"),
        help=LOCATION_FORMATS,
    )
    output = _build_option_parser(
        "--output", required=True, help="folder for the job's tables"
    )
    models = _build_option_parser(
        "--models", required=True, help="folder of the saved models"
    )
    run_date = _build_option_parser(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    alpha = _build_option_parser("--alpha", type=float, default=ALPHA)
    policy_options = [
        _build_option_parser(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
        for field in fields(Policy)
    ]
    options_by_handler = {
        _pacing: [output, models, run_date],
        _pacing_from_payments: [
            output,
            run_date,
            _build_option_parser(
                "--changeover", type=date.fromisoformat, required=True
            ),
        ],
        _replay: [output, run_date],
        _train: [models],
        _tune: [
            models,
            run_date,
            _build_option_parser("--months", type=int, default=3),
        ],
        _predict: [output, models, run_date],
        _assign: [
            output,
            *policy_options,
            _build_option_parser("--by-pool", action="store_true"),
        ],
        _assign_with_records: [output, *policy_options],
        _decode: [output],
        _reconcile: [
            output,
            run_date,
            _build_option_parser("--database", required=True),
            _build_option_parser("--lookback-days", type=int, default=LOOKBACK_DAYS),
            _build_option_parser(
                "--two-way", action="store_true", help="also repair hours the log lacks"
            ),
        ],
        _size: [
            output,
            run_date,
            alpha,
            _build_option_parser("--effect", type=float, nargs="+", required=True),
            _build_option_parser("--ratio", type=float, nargs="+", default=[1]),
            _build_option_parser("--power", type=float, default=Design.power),
        ],
        _evaluate: [
            output,
            run_date,
            alpha,
            _build_option_parser(
                "--target", type=float, required=True, help="expected seconds on page"
            ),
            _build_option_parser(
                "--change-date", type=date.fromisoformat, required=True
            ),
        ],
        _stream: [
            _build_option_parser("name", choices=STREAMS),
            output,
            _build_option_parser("--landing", required=True),
            _build_option_parser(
                "--interval", help="such as '1 minute'; without it, stop when caught up"
            ),
            _build_option_parser("--files-per-batch", type=int),
            _build_option_parser(
                "--database",
                default="default",
                help="where the views to feed are declared",
            ),
            *policy_options,
        ],
        _report: [
            _build_option_parser("name", choices=sorted(REPORTS), metavar="NAME")
        ],
    }
    parser = argparse.ArgumentParser(prog="opstally")
    subparsers = parser.add_subparsers(required=True)
    for handler, command_options in options_by_handler.items():
        name = handler.__name__.removeprefix("_").replace("_", "-")
        source_options = (
            [data] if handler in (_stream, _report) else [data, input_overrides]
        )
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*source_options, *command_options]
        )
        subparser.set_defaults(run=handler, input=[])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("opstally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.source = _build_inputs(spark, args)
    args.run(spark, args).show(truncate=False)
