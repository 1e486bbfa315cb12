"""Command-line interface: ``python -m floorsift <command>``."""

import argparse
import logging
from collections.abc import Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from floorsift.catalog.folders import register_folders
from floorsift.catalog.releases import NoSuchRelease, ReleaseStore
from floorsift.jobs.bookmarks import BookmarkedBucket, TableNameConflictError
from floorsift.jobs.bucket import (
    DEFAULT_JOB_NAME,
    BucketValidationError,
    validate_headers,
    curate_and_register,
    curate_and_release,
    curate_bucket,
)
from floorsift.jobs.compaction import compact_folder
from floorsift.plans.curation import DEFAULT_RULES, CurationRules
from floorsift.session import build_session
from floorsift.sinks.outputs import DatasetOutputs, DatasetWriteError
from floorsift.sinks.parquet import replace_folder
from floorsift.sources.bucket import CsvBucket
from floorsift.sources.inventory import read_inventory
from floorsift.sources.listing import read_objects
from floorsift.sources.parts import CsvReadOptions
from floorsift.sources.retry import RetryPolicy
from floorsift.storage import join
from floorsift.workspace import clear_scratch

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "release", None) and (args.database or args.mode == "append"):
        parser.error("--release goes with neither --database nor --append")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("floorsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.job_name)
    try:
        args.command(spark, args)
    except (
        BucketValidationError,
        DatasetWriteError,
        FileNotFoundError,
        NoSuchRelease,
        TableNameConflictError,
    ) as exc:
        log.error("%s failed: %s", args.job_name, exc)
        return 1
    finally:
        clear_scratch(spark)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    root = args.output or join(args.bucket, "output")
    partition_by = args.partition_by
    job_kwargs = {
        "reading": _read_options_from_args(args),
        "curation": CurationRules(minimum_area=args.minimum_area),
        "order_by": args.order_by,
        "max_skipped_share": args.max_skipped_share,
    }
    if args.release:
        release_store = ReleaseStore(spark, root, args.release)
        curate_and_release(
            release_store,
            args.bucket,
            args.job_name,
            partition_by=partition_by,
            **job_kwargs,
        )
        return
    job_kwargs["outputs"] = DatasetOutputs(root, args.mode, tuple(partition_by))
    if args.database:
        curate_and_register(
            spark, args.bucket, args.database, args.job_name, **job_kwargs
        )
    else:
        curate_bucket(spark, args.bucket, args.job_name, **job_kwargs)


def _run_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    root = args.output or join(args.bucket, "output")
    job = BookmarkedBucket(
        spark,
        args.bucket,
        root,
        _read_options_from_args(args),
        args.minimum_area,
        args.order_by,
    )
    job.catch_up()
    if args.consolidate:
        job.consolidate()
    if args.database:
        job.register(args.database)
    if args.expired:
        print(*job.expired_folders(args.expired), sep="\n")


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    bucket = CsvBucket(spark, args.bucket, _read_options_from_args(args))
    files = bucket.check()
    bucket.log_skipped(files.table)
    if args.save:
        replace_folder(files.table, args.save)
    validate_headers(files, bucket.location)
    log.info("%d files would load and %d be skipped", files.loaded, files.skipped)


def _read_options_from_args(args: argparse.Namespace) -> CsvReadOptions:
    return CsvReadOptions(multiline=args.multiline, retry=RetryPolicy(args.attempts))


def _releases(spark: SparkSession, args: argparse.Namespace) -> None:
    release_store = ReleaseStore(spark, args.output, args.database)
    if args.roll_back:
        release_store.roll_back()
    elif args.activate:
        release_store.activate(args.activate)
    elif args.register:
        release_store.register_current()
    entries = (
        release_store.expired_folders(args.expired)
        if args.expired
        else release_store.history()
    )
    print(*entries, sep="\n")


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    register_folders(spark, args.output, args.database, args.redefine)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in args.folders:
        compact_folder(spark, folder)


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    reader = read_objects if args.table == "bucket_objects" else read_inventory
    replace_folder(reader(spark, args.name, args.location), args.target)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, function_name = args.query.rpartition(".")
    result = getattr(import_module(f"floorsift.{module_name}"), function_name)(
        spark, args.data_dir
    )
    if args.save:
        replace_folder(result, args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "floorsift", description="Curate property records on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--job-name", default=DEFAULT_JOB_NAME)
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run, "Curate a bucket's CSV files into flats and houses.")
    check = add_command(
        "check", _run_check, "Tell whether a bucket would load, without curating it."
    )
    catch_up = add_command(
        "catch-up",
        _run_incremental,
        "Curate only the files that no run has settled yet.",
    )
    for command in (run, check, catch_up):
        command.add_argument("bucket", help="the location of the bucket")
        command.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
        command.add_argument(
            "--attempts", type=int, default=RetryPolicy.attempts, help="tries per read"
        )
    check.add_argument(
        "--save", metavar="FOLDER", help="write each file's status as Parquet"
    )
    for command in (run, catch_up):
        command.add_argument(
            "--output", help="where the datasets go (default: <bucket>/output)"
        )
        command.add_argument(
            "--database", help="register the datasets here if the run succeeds"
        )
        command.add_argument(
            "--minimum-area", type=float, default=DEFAULT_RULES.minimum_area
        )
        command.add_argument(
            "--order-by", metavar="COLUMN", help="of duplicates, keep its lowest number"
        )
    catch_up.add_argument(
        "--consolidate",
        action="store_true",
        help="then merge small and mostly replaced runs",
    )
    catch_up.add_argument(
        "--expired",
        type=int,
        metavar="KEEP",
        help="list the folders that the latest do not need",
    )
    run.add_argument(
        "--release", metavar="DATABASE", help="publish them there as a new release"
    )
    run.add_argument(
        "--append",
        action="store_const",
        dest="mode",
        const="append",
        default="replace",
        help="add to the datasets, not replace them",
    )
    run.add_argument("--partition-by", action="append", default=[], metavar="COLUMN")
    run.add_argument(
        "--max-skipped-share",
        type=float,
        default=1.0,
        help="fail if more of the files are skipped",
    )

    releases = add_command(
        "releases", _releases, "List the releases, newest first, or switch among them."
    )
    releases.add_argument("output")
    releases.add_argument("database")
    action_group = releases.add_mutually_exclusive_group()
    action_group.add_argument(
        "--roll-back", action="store_true", help="return to the release before"
    )
    action_group.add_argument(
        "--activate", metavar="RELEASE", help="switch to this release"
    )
    action_group.add_argument(
        "--register", action="store_true", help="fill a new catalog"
    )
    action_group.add_argument(
        "--expired",
        type=int,
        metavar="KEEP",
        help="list the folders that the latest do not need",
    )

    register = add_command(
        "register", _register, "Register each folder of an output location as a table."
    )
    register.add_argument("output")
    register.add_argument("database")
    register.add_argument(
        "--redefine",
        action="store_true",
        help="define tables anew whose partitioning has changed",
    )

    compact = add_command(
        "compact", _run_compact, "Merge the small files of tables, partitioned or not."
    )
    compact.add_argument("folders", nargs="+")

    snapshot = add_command(
        "snapshot", _run_snapshot, "Build an input table for the reports from storage."
    )
    snapshot.add_argument("table", choices=["bucket_objects", "output_files"])
    snapshot.add_argument("name", help="the name of the bucket or database")
    snapshot.add_argument("location")
    snapshot.add_argument("target", help="the Parquet folder to write")

    report = add_command(
        "report", _run_report, "Run a query over a folder of input tables."
    )
    report.add_argument("query", help="for example quality.losses.cleaning_funnel")
    report.add_argument("data_dir")
    report.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    report.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    return parser
