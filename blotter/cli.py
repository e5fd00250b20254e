"""Command-line interface. Every command is safe to rerun, so any scheduler can run it."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter import plans
from blotter.errors import BlotterError, ConfigurationError
from blotter.etl import export
from blotter.etl.loader import Loader
from blotter.ml import forecast, from_database
from blotter.ml.model import CONCURRENT_FITS, load_model
from blotter.ml.settings import NUM_TRIALS, SEARCH_SPACE
from blotter.ml.training import (
    MODEL_NAME,
    publish_training,
    split_features,
    train,
    trial_journal,
)
from blotter.operators.features import DEFAULT_HORIZON
from blotter.retries import Retries
from blotter.schedule import Mode
from blotter.schemas import AREA_COLUMN, FEED_PAGES
from blotter.session import build_session
from blotter.sources.database import Database
from blotter.sources.id_index import rebuild_id_index
from blotter.sources.lake import Lake
from blotter.sources.page_files import read_page_files
from blotter.streaming import alerts, area_totals, ingest, serving
from blotter.streaming.arrivals import Arrivals

logger = logging.getLogger(__name__)

DATABASE_URL_VARIABLE = "BLOTTER_JDBC_URL"
SCHEDULED_RETRY_DELAY_SEC = 300
RETAINED_VERSIONS = 10
MAX_DISPLAY_ROWS = 50


def _track_forecasts(lake: Lake, arrivals: Arrivals) -> DataFrame:
    return serving.stream_forecasts(
        lake, arrivals, lake.path(MODEL_NAME), lake.incidents().read()
    )


STREAMS = {
    "land-pages": ingest.land_pages,
    "load-batches": ingest.load_batches,
    "corrected-rates": area_totals.track_corrected_rates,
    "trailing-weeks": area_totals.track_trailing_weeks,
    "serving-state": serving.track_serving_state,
    "forecasts": _track_forecasts,
    "failure-bursts": alerts.track_failure_bursts,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``blotter.plans`` that take ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                jobs[name] = function
    return jobs


def _create_loader(lake: Lake, args: argparse.Namespace) -> Loader:
    return Loader(
        lake, args.mode, args.recount, Retries(args.retries, args.retry_delay)
    )


def _read_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.json_files:
        return read_page_files(spark, args.json_files)
    return spark.read.schema(FEED_PAGES).parquet(args.pages)


def _adopt(lake: Lake, args: argparse.Namespace) -> None:
    """Bootstrap the lake's incidents and counts from existing Parquet tables."""
    lake.with_stored_tables(args.data)


def _ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Extract, transform and load one run: the last 150 days (initial) or 24 hours."""
    _create_loader(lake, args).run(
        _read_pages(lake.spark, args), args.as_of, args.limit
    )


def _extract(lake: Lake, args: argparse.Namespace) -> None:
    """Land one run's records as a bronze batch."""
    _create_loader(lake, args).extract(
        _read_pages(lake.spark, args), args.as_of, args.limit
    )


def _transform(lake: Lake, args: argparse.Namespace) -> None:
    """Validate and clean bronze batches into silver."""
    _create_loader(lake, args).transform(args.batch)


def _load(lake: Lake, args: argparse.Namespace) -> None:
    """Load silver batches into the incidents table, then the daily counts table."""
    loader = _create_loader(lake, args)
    loader.load_incidents(args.batch)
    loader.load_counts(args.batch)


def _catch_up(lake: Lake, args: argparse.Namespace) -> None:
    """Run any pending stages for the landed batches."""
    _create_loader(lake, args).catch_up()


def _create_database(lake: Lake) -> Database:
    if not (url := os.environ.get(DATABASE_URL_VARIABLE)):
        raise ConfigurationError(f"{DATABASE_URL_VARIABLE} is not set")
    return Database(lake.spark, url)


def _train(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Tune, evaluate and save the count model, resuming any interrupted search."""
    if args.from_database:
        split = from_database.split_database(_create_database(lake))
    else:
        split = split_features(lake.daily_counts().read(), lake.incidents().read())
    space = {**SEARCH_SPACE, **args.space}
    journal = trial_journal(lake.spark, lake.root)
    tuned = train(
        split, space, args.draws, concurrent_fits=args.concurrent_fits, journal=journal
    )
    return publish_training(lake, tuned)


def _forecast(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Forecast upcoming days with the saved model and write the "forecast" table."""
    model = load_model(lake.spark, lake.path(MODEL_NAME))
    if args.from_database:
        states = from_database.database_states(_create_database(lake), args.area)
    else:
        tables = lake.daily_counts().read(), lake.incidents().read()
        states = forecast.current_states(*tables, args.area)
    method = forecast.forecast_with_feedback if args.feedback else forecast.forecast
    predictions = method(model, states, args.days).select(
        "date", AREA_COLUMN, forecast.FORECAST
    )
    published = lake.publish("forecast", predictions)
    if args.days > 0 and published.isEmpty():
        logger.warning("There is no history to forecast from")
    return published.orderBy(AREA_COLUMN, "date")


def _export(lake: Lake, args: argparse.Namespace) -> None:
    """Insert new incidents and counts into the database at BLOTTER_JDBC_URL."""
    database = _create_database(lake)
    if args.batch:
        export.load_batches(database, Loader(lake, args.mode), args.batch)
    else:
        export.export_incidents(database, lake.incidents().read())
        export.export_counts(database, lake.daily_counts().read())


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming Parquet files."""
    STREAMS[args.job](lake, Arrivals(args.path, args.files_per_batch, args.interval))


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact a table fragmented by many small appends."""
    table = lake.table(args.table)
    table.replace(table.read())


def _index_ids(lake: Lake, args: argparse.Namespace) -> None:
    """Bucket the stored ids to avoid shuffling them when loading a large batch."""
    rebuild_id_index(lake.incidents(), args.buckets)


def _superseded(lake: Lake, args: argparse.Namespace) -> None:
    """Print the folders not referenced by a table's latest versions. Nothing is deleted."""
    for folder in lake.table(args.table).superseded_folders(args.keep_versions):
        print(folder)


def _run(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job and write its result to the "results/<job>" table."""
    job = discover_jobs()[args.job]
    available = {"output_dir": lake.root, "model_path": args.model}
    options = {
        name: available[name]
        for name in available.keys() & inspect.signature(job).parameters
    }
    return lake.publish(
        f"results/{args.job}", job(lake.spark, args.data or lake.root, **options)
    )


def _add_stage_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.INCREMENTAL
    )
    command.add_argument(
        "--recount", action="store_true", help="recount the days that gain rows"
    )
    command.add_argument("--retries", type=int, default=Retries().times)
    command.add_argument("--retry-delay", type=float, default=SCHEDULED_RETRY_DELAY_SEC)


def _add_feed_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages", help="Parquet table of the source's answers")
    source.add_argument("--json-files", help="folder with one JSON array per file")
    command.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now())
    command.add_argument(
        "--limit", type=int, help="land only the newest so many records"
    )


def _add_source_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--from-database",
        action="store_true",
        help=f"read the tables at {DATABASE_URL_VARIABLE}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        command.add_argument(
            "--lake", required=True, help="root folder of the stored tables"
        )
        for add_options in option_groups:
            add_options(command)
        return command

    add_command("adopt", _adopt).add_argument(
        "--data", required=True, help="folder of input tables"
    )
    add_command("ingest", _ingest, _add_stage_options, _add_feed_options)
    add_command("extract", _extract, _add_stage_options, _add_feed_options)
    for name, action in (("transform", _transform), ("load", _load)):
        add_command(name, action, _add_stage_options).add_argument(
            "--batch",
            type=date.fromisoformat,
            nargs="+",
            help="run dates; by default, all",
        )
    add_command("catch-up", _catch_up, _add_stage_options)

    command = add_command("train", _train, _add_source_option)
    command.add_argument(
        "--draws", type=int, default=NUM_TRIALS, help="settings to try"
    )
    command.add_argument(
        "--space",
        type=json.loads,
        default={},
        help='other values to try, as in {"trees": [50]}',
    )
    command.add_argument("--concurrent-fits", type=int, default=CONCURRENT_FITS)

    command = add_command("forecast", _forecast, _add_source_option)
    command.add_argument("--area", type=int, help="by default, all areas")
    command.add_argument("--days", type=int, default=DEFAULT_HORIZON)
    command.add_argument(
        "--feedback", action="store_true", help="feed predictions back as lags"
    )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("--path", required=True, help="where the files arrive")
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--interval", help='keep running and look this often, as in "5 minutes"'
    )

    command = add_command("run", _run)
    jobs = sorted(discover_jobs())
    command.add_argument("job", choices=jobs, metavar="job", help=", ".join(jobs))
    command.add_argument("--data", help="folder of input tables; by default, the lake")
    command.add_argument(
        "--model", help="location of the model; by default, the lake's"
    )

    command = add_command("superseded", _superseded)
    command.add_argument("table")
    command.add_argument("--keep-versions", type=int, default=RETAINED_VERSIONS)

    command = add_command("export", _export)
    command.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.INCREMENTAL
    )
    command.add_argument(
        "--batch",
        type=date.fromisoformat,
        nargs="+",
        help="load and log these silver batches only",
    )

    add_command("compact", _compact).add_argument("table")
    add_command("index-ids", _index_ids).add_argument("--buckets", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        result = args.action(Lake.at(build_session(), args.lake), args)
    except (BlotterError, AnalysisException) as error:
        raise SystemExit(f"blotter: {error}") from error
    if result is not None:
        result.show(MAX_DISPLAY_ROWS)
