"""The command line. A command exits with 1 if any of its deliveries or checks failed."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from changeflow.errors import ChangeflowError, ConfigError
from changeflow.jobs.export import DEFAULT_WRITE_MODE, WRITE_MODES, ExportSpec
from changeflow.jobs.groups import ENTRY_COLUMNS, SUCCESS_OUTCOMES
from changeflow.jobs.naming import DEFAULT_NAME_FORM, NAME_FORMS
from changeflow.jobs.replicate import Replicator, WorkItem
from changeflow.operators.commits import compute_backlog
from changeflow.operators.health import summarize_feed_issues
from changeflow.plans.progress import EXPORT_STATUS, SYNC_STATUS, get_delivery_progress
from changeflow.queries.catalog import all_queries
from changeflow.session import build_session, temporary_work
from changeflow.settings import Settings
from changeflow.sinks.files import DEFAULT_FORMAT, FORMATS
from changeflow.sinks.parquet_destination import ParquetDestination
from changeflow.sinks.tables import Partitioning, TableStore
from changeflow.sources.table import LAYERS
from changeflow.streaming.deliver import ApplyChanges, ExportChanges
from changeflow.streaming.history import KeepHistory
from changeflow.streaming.landing import LandChanges
from changeflow.streaming.monitor import CountChanges, PublishMovements

log = logging.getLogger(__name__)

# Each streaming job and the options that it needs.
STREAM_JOBS = {
    "apply": (ApplyChanges, ["keys"]),
    "export": (ExportChanges, []),
    "history": (KeepHistory, ["keys"]),
    "land": (LandChanges, ["keys"]),
    "movements": (PublishMovements, ["keys", "watched"]),
    "rates": (CountChanges, []),
}


def status(args: argparse.Namespace) -> None:
    """Show how many rows and commits of each source have yet to reach each kind of destination."""
    backlogs = []
    for settings in _load_settings(args).by_layer():
        names = [source.name for source in settings.sources]
        delivered = get_delivery_progress(
            names,
            settings.status(EXPORT_STATUS).read(),
            settings.status(SYNC_STATUS).read(),
        )
        for source in settings.sources:
            behind = compute_backlog(source.feed(), **delivered[source.name].pending())
            backlogs.append(
                behind.select(
                    lit(source.name).alias("table_name"),
                    "*",
                    lit(source.layer).alias("layer"),
                )
            )
    _print_report(
        reduce(DataFrame.union, backlogs), "table_name", "layer", "destination_type"
    )


def check(args: argparse.Namespace) -> None:
    """Count the faulty rows, doubtful commits and broken sequences of one table's feed, and fail if there are any."""
    _, source = _load_settings(args).for_table(args.table)
    if _print_report(
        summarize_feed_issues(source.ordered_feed(), args.keys, source.history()),
        "subject",
        "problem",
    ):
        raise ChangeflowError(f"the feed of {source.name} is not sound")


def run(args: argparse.Namespace) -> None:
    """Run the configured groups: load, sync or export every table that is due."""
    parts = [
        (part.group_runner(), part.deliveries(), part.history())
        for part in _load_settings(args).by_layer()
    ]
    if args.plan_only:
        plans = [
            runner.plan(deliveries, history, args.group)
            for runner, deliveries, history in parts
        ]
        _print_report(
            reduce(DataFrame.union, plans).select(*ENTRY_COLUMNS, "action", "problem"),
            "entry_id",
        )
        return
    groups_of_parts = [
        {name for (name,) in deliveries.select("group_name").collect()}
        for _, deliveries, _ in parts
    ]
    if unknown := set(args.group).difference(*groups_of_parts):
        raise ConfigError(f"there is no group {', '.join(sorted(unknown))}")
    reports = [
        runner.run(
            deliveries,
            history,
            datetime.now(UTC),
            sorted(groups.intersection(args.group)),
        )
        for (runner, deliveries, history), groups in zip(
            parts, groups_of_parts, strict=True
        )
        if not args.group or groups.intersection(args.group)
    ]
    entries = _print_report(reduce(DataFrame.union, reports), "entry_id")
    if undelivered := sum(entry.outcome not in SUCCESS_OUTCOMES for entry in entries):
        raise ChangeflowError(f"{undelivered} entries were not delivered")


def load(args: argparse.Namespace) -> None:
    """Load one table in full."""
    settings, source = _load_settings(args).for_table(args.table)
    item = WorkItem(source, args.keys, args.target)
    settings.replicator().load([item], recreate=not args.keep_definition)


def sync(args: argparse.Namespace) -> None:
    """Merge one table's changes since its last sync into its target."""
    settings, source = _load_settings(args).for_table(args.table)
    replicator = settings.replicator()
    item = WorkItem(
        source, args.keys, args.target, delete_old_keys=args.delete_old_keys
    )
    snapshots = _get_target_store(replicator) if args.expire else None
    for done in (
        replicator.catch_up(item, args.commits)
        if args.commits
        else replicator.sync([item])
    ):
        print(f"{done.table} is synced to {done.synced_to}: {done.counts}")
        if snapshots:
            snapshots.expire()
        if done.conflicts:
            print(
                f"{done.conflicts} keys have conflicting changes, which are in quarantine"
            )


def export(args: argparse.Namespace) -> None:
    """Export one table's new commits, or a chosen range of versions."""
    settings, source = _load_settings(args).for_table(args.table)
    spec = ExportSpec(
        args.layer or source.layer,
        source.name,
        args.location,
        args.format,
        args.name_form,
        args.environment,
        single_file=not (args.folder or args.split_by),
        write_mode=args.mode,
        split_by=args.split_by,
        gather=args.gather,
        keep_change_columns=args.keep_change_columns,
        options=dict(args.option),
    )
    exporter = settings.exporter()
    now = datetime.now(UTC)
    done = (
        exporter.export_versions(spec, *args.versions, now)
        if args.versions
        else exporter.export_new(spec, now)
    )
    print(
        f"{done.rows} rows in {done.path}"
        if done.path
        else "the name is taken" if done.window else "nothing new"
    )
    if args.verify and (reason := exporter.verify(spec, done).first().reason):
        raise ChangeflowError(
            f"{done.path} does not read back as the rows of its window: {reason}"
        )


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on one table's feed, resuming where it last stopped."""
    job_class, needed = STREAM_JOBS[args.job]
    options = {name: getattr(args, name) for name in needed}
    if not all(options.values()):
        raise ConfigError(
            f"the job {args.job} needs {' and '.join(f'--{name}' for name in needed)}"
        )
    if args.partition_by:
        if job_class not in (ApplyChanges, KeepHistory):
            raise ConfigError(f"the job {args.job} takes no --partition-by")
        options["partitioning"] = Partitioning("key_range", args.partition_by)
    _, source = _load_settings(args).for_table(args.table)
    job = job_class(_get_spark_session(), args.folder, **options)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(
        source.stream(maxBytesPerTrigger=args.batch_bytes), **trigger
    ).awaitTermination()


def leftovers(args: argparse.Namespace) -> None:
    """List the folders of Parquet targets that earlier runs superseded, for a retention policy to remove."""
    stores = [
        _get_target_store(part.replicator()) for part in _load_settings(args).by_layer()
    ]
    print(
        *sorted({folder for store in stores for folder in store.unused_folders()}),
        sep="\n",
    )


def query(args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a folder of the insurer's tables."""
    result = all_queries()[args.name](_get_spark_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries and what each does."""
    for name, function in all_queries().items():
        print(f"{name:<28} {function.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="changeflow", description="Change-data-capture delivery on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *positionals: str):
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for name in positionals:
            sub.add_argument(name)
        return sub.add_argument

    keys = {"nargs": "+", "default": [], "metavar": "COLUMN", "help": "the merge keys"}
    target = {"help": "the target table, if its name is not the source's"}

    command(status, "settings")
    command(leftovers, "settings")

    option = command(check, "settings", "table")
    option("--keys", required=True, **keys)

    option = command(run, "settings")
    option(
        "--group",
        action="append",
        default=[],
        help="run only this group; may be repeated",
    )
    option(
        "--plan-only", action="store_true", help="show what is due and deliver nothing"
    )

    option = command(load, "settings", "table")
    option("--keys", **keys)
    option("--target", **target)
    option(
        "--keep-definition",
        action="store_true",
        help="empty the target instead of creating it anew",
    )

    option = command(sync, "settings", "table")
    option("--keys", required=True, **keys)
    option("--target", **target)
    option("--commits", type=int, help="catch up in windows of this many commits")
    option(
        "--expire",
        action="store_true",
        help="remove each Parquet snapshot of this run once the next is published",
    )
    option(
        "--delete-old-keys",
        action="store_true",
        help="when an update changes a key, delete the old one",
    )

    option = command(export, "settings", "table", "location")
    option("--layer", choices=LAYERS)
    option("--format", choices=FORMATS, default=DEFAULT_FORMAT)
    option(
        "--name-form",
        default=DEFAULT_NAME_FORM,
        help=f"{', '.join(NAME_FORMS)} or a template",
    )
    option("--environment", help="for name forms that hold one")
    option("--versions", nargs=2, type=int, metavar=("FIRST", "LAST"))
    option(
        "--mode",
        choices=WRITE_MODES,
        default=DEFAULT_WRITE_MODE,
        help="what to do if the name is taken",
    )
    option("--folder", action="store_true", help="write many files instead of one")
    option(
        "--split-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="write one folder per value",
    )
    option(
        "--gather",
        action="store_true",
        help="shuffle first, so that each of those folders gets few files",
    )
    option(
        "--keep-change-columns",
        action="store_true",
        help="keep each row's change type and commit",
    )
    option(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for Spark's writer",
    )
    option(
        "--verify",
        action="store_true",
        help="read the export back and compare it with the feed",
    )

    option = command(stream, "settings", "table")
    option("job", choices=STREAM_JOBS)
    option("folder", help="for the job's output and checkpoint")
    option("--keys", **keys)
    option(
        "--partition-by",
        metavar="SQL",
        help='an expression of the keys, such as "id div 10000000"',
    )
    option(
        "--watched", metavar="COLUMN", help="the column whose movements are published"
    )
    option(
        "--batch-bytes",
        type=int,
        default=64 * 2**30,
        help="the most input to take into one batch",
    )
    option(
        "--every",
        metavar="INTERVAL",
        help='keep running, for example every "5 minutes"',
    )

    command(queries)

    option = command(query)
    option("name", choices=all_queries(), metavar="name")
    option("data_dir")
    option(
        "--output", help="write the result as Parquet instead of showing its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changeflow").setLevel(logging.INFO)
    try:
        with (
            nullcontext()
            if args.action is queries
            else temporary_work(_get_spark_session())
        ):
            args.action(args)
    except ChangeflowError as error:
        log.error("%s", error)
        return 1
    return 0


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_settings(args: argparse.Namespace) -> Settings:
    return Settings.read(_get_spark_session(), args.settings)


def _get_target_store(replicator: Replicator) -> TableStore:
    if not isinstance(replicator.destination, ParquetDestination):
        raise ConfigError("only Parquet targets have snapshots")
    return replicator.destination.store


def _print_report(report: DataFrame, *order: str) -> list[Row]:
    """Print a report of a few rows per table, separated by tabs, and return those rows."""
    rows = sorted(report.collect(), key=lambda row: [row[name] for name in order])
    for values in [report.columns, *rows]:
        print(*("" if value is None else value for value in values), sep="\t")
    return rows
