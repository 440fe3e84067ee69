"""Ingest a seismic event service into a Parquet lake. Options may also be read from a file given as @FILE."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tremorlake.functions.times import DAY_MS, instant, now
from tremorlake.maintenance.compaction import compact
from tremorlake.maintenance.duplicates import remove_duplicates
from tremorlake.maintenance.repair import move_misfiled_rows
from tremorlake.maintenance.retention import RETENTION_HOURS, trim_run_log
from tremorlake.monitoring.runs import DATASETS
from tremorlake.plans.backfill import Backfill
from tremorlake.plans.incremental import IncrementalLoad
from tremorlake.plans.landed import ingest_landed_runs, rebuild_events
from tremorlake.plans.live import ServiceSource, landing_table, run_ingestion
from tremorlake.plans.report import RunReport
from tremorlake.plans.windows import ResumePolicy
from tremorlake.query_index import discover_queries
from tremorlake.session import build_session
from tremorlake.sources.service import Service
from tremorlake.sources.transport import HttpTransport
from tremorlake.streaming.polling import poll_service
from tremorlake.streaming.runner import start
from tremorlake.tables.lake import Lake
from tremorlake.tables.summary import summarize_lake

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 only if everything that it did succeeded."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    return (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Refresh both lookup tables and load the new events from the live service."""
    lake = _lake(spark, options)
    load = _load(lake, options, _build_resume_policy(options))
    report = run_ingestion(
        lake, _build_service(options), options.run_at or now(), load=load
    )
    try:
        describe(spark, options)
    except Exception:
        log.exception("The run is done, but its summary failed")
    return _exit_code(report)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load past UTC days from the live service, skipping those that an earlier backfill finished."""
    lake = _lake(spark, options)
    run_at = options.run_at or now()
    days = range(options.since - options.since % DAY_MS, run_at, DAY_MS)
    load = _load(lake, options, ResumePolicy())
    log.info(
        "%d days are still to do",
        len(Backfill(load).run(days, run_at, options.max_days)),
    )


def poll(spark: SparkSession, options: argparse.Namespace) -> None:
    """Poll the live service for events until stopped."""
    lake = _lake(spark, options)
    job = poll_service(spark, _load(lake, options, _build_resume_policy(options)))
    start(spark, job, lake.path("state", "checkpoints"), processingTime=options.every)
    spark.streams.awaitAnyTermination()


def apply(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply runs whose raw responses other collectors have landed."""
    return _exit_code(
        ingest_landed_runs(_lake(spark, options), spark.read.parquet(options.responses))
    )


def rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the events table from landed responses, without asking the service again."""
    lake = _lake(spark, options)
    responses = (
        spark.read.parquet(options.responses)
        if options.responses
        else landing_table(lake).read()
    )
    if responses is None:
        log.error("No responses have landed in %s", lake.root)
        return 1
    log.info(
        "Skipped %d incomplete runs",
        rebuild_events(lake, responses, sliced=not options.responses).count(),
    )
    return 0


def maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the events and the cursors, and trim the run log."""
    lake = _lake(spark, options)
    events = lake.hourly_table()
    if events.read_for_update() is not None:
        if options.repair:
            move_misfiled_rows(events)
            remove_duplicates(events)
        compact(events)
    lake.cursors.compact()
    trim_run_log(lake.run_log, now(), options.retention_hours)


def describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the rows, partitions, version, last operation and cursor of each bronze table."""
    summarize_lake(_lake(spark, options), DATASETS).orderBy("entity").show(
        truncate=False
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        options.lake,
        options.api_name,
        options.collector_id,
        dict(options.folder),
    )


def _build_service(options: argparse.Namespace) -> Service:
    settings = (
        "min_magnitude",
        "order_by",
        "row_limit",
        "slice_hours",
        "max_parallel",
        "collector_id",
    )
    chosen = {name: getattr(options, name) for name in settings}
    return Service(
        HttpTransport(options.base_url), paths=dict(options.endpoint), **chosen
    )


def _load(
    lake: Lake, options: argparse.Namespace, policy: ResumePolicy
) -> IncrementalLoad:
    source = ServiceSource(lake, _build_service(options))
    return IncrementalLoad(
        lake, source, policy=policy, drop_empty=options.drop_empty_rows
    )


def _renaming(text: str) -> tuple[str, str]:
    name, replacement = text.split("=", 1)
    return name, replacement


def _build_resume_policy(options: argparse.Namespace) -> ResumePolicy:
    return ResumePolicy(options.lookback_hours, options.overlap_hours)


def _exit_code(report: RunReport) -> int:
    if not report.all_ok:
        log.error("Empty or failed: %s", ", ".join(report.not_ok))
    return int(not report.all_ok)


def _build_parser() -> argparse.ArgumentParser:
    renamings = {
        "type": _renaming,
        "action": "append",
        "default": [],
        "metavar": "NAME=OTHER",
    }
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--api-name", default=Lake.api, help="folder between the layer and the entity"
    )
    lake.add_argument(
        "--folder",
        help="another folder for a layer or table, such as bronze=raw",
        **renamings
    )
    lake.add_argument(
        "--collector-id",
        type=int,
        default=Lake.collector_id,
        help="who writes the run log",
    )

    service = argparse.ArgumentParser(add_help=False)
    service.add_argument(
        "--base-url", required=True, help="URL below which the three endpoints lie"
    )
    service.add_argument(
        "--endpoint",
        help="another path for query, catalogs or contributors",
        **renamings
    )
    service.add_argument(
        "--drop-empty-rows",
        action="store_true",
        help="do not store features without any value",
    )
    service.add_argument("--min-magnitude", type=float, default=Service.min_magnitude)
    service.add_argument("--order-by", default=Service.order_by)
    service.add_argument(
        "--row-limit",
        type=int,
        default=Service.row_limit,
        help="most events per request",
    )
    service.add_argument(
        "--slice-hours", type=int, default=Service.slice_hours, help="hours per request"
    )
    service.add_argument(
        "--max-parallel", type=int, default=8, help="most requests in flight"
    )

    policy = argparse.ArgumentParser(add_help=False)
    policy.add_argument(
        "--lookback-hours",
        type=int,
        default=ResumePolicy.lookback_hours,
        help="of a first run",
    )
    policy.add_argument(
        "--overlap-hours",
        type=int,
        default=ResumePolicy.overlap_hours,
        help="before the cursor",
    )

    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--run-at", type=instant, help="the run's clock as ISO time; by default now"
    )

    parser = argparse.ArgumentParser(
        prog="tremorlake", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add(ingest, lake, service, policy, clock)
    history = add(backfill, lake, service, clock)
    history.add_argument(
        "--since", type=instant, required=True, help="the first day, as YYYY-MM-DD"
    )
    history.add_argument("--max-days", type=int, help="stop after this many days")
    add(poll, lake, service, policy).add_argument(
        "--every", default="1 minute", help="time between polls"
    )
    add(apply, lake).add_argument(
        "--responses", required=True, help="Parquet table of raw responses"
    )
    add(rebuild, lake).add_argument(
        "--responses", help="Parquet table of raw responses; by default the lake's"
    )
    upkeep = add(maintain, lake)
    upkeep.add_argument(
        "--repair",
        action="store_true",
        help="also refile misplaced rows and remove duplicates",
    )
    upkeep.add_argument(
        "--retention-hours", type=int, default=RETENTION_HOURS, help="of the run log"
    )
    add(describe, lake)
    named = add(query)
    named.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    named.add_argument("data_dir", help="folder with the input tables")
    named.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser
