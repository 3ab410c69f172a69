"""Locate radio beacons from sniffer messages, and analyse their location history."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.catalog import all_queries
from earshot.operators.locate import SCORING_METHODS
from earshot.rules import DEFAULT_RULES, Rules
from earshot.session import get_session
from earshot.sources.compaction import compact_history
from earshot.sources.store import PositionStore
from earshot.sources.tables import (
    read_history,
    stream_history,
    stream_messages,
    stream_readings,
)
from earshot.sources.versioned import read_versioned
from earshot.streaming.backfill import BackfillJob
from earshot.streaming.events import PresenceEventJob
from earshot.streaming.ingest import IngestJob
from earshot.streaming.job import IDLE_S, StreamJob
from earshot.streaming.monitoring import IngestMetricsJob, SnifferSilenceJob
from earshot.streaming.service import PresenceService
from earshot.streaming.signals import (
    DeduplicatedLocateJob,
    SlidingLocateJob,
    SmoothedRssiJob,
)
from earshot.streaming.store_sync import StoreSyncJob
from earshot.streaming.visits import VisitJob
from earshot.streaming.zones import (
    EncounterJob,
    RestrictedZoneAlertJob,
    ZoneHeadcountJob,
)

Args = argparse.Namespace

_PATH_HELP = {
    "source": "folder of input files",
    "history": "folder of the fix history",
    "store": "folder of the latest-position store",
    "decoded": "folder for the tables of readings and rejected payloads",
    "quarantine": "folder for the rows that are set aside",
    "table": "folder of the resulting table",
    "checkpoint": "the job's own folder on shared storage; keep it to resume",
    "sniffers": "the register of sniffers, in Parquet",
    "beacon_loans": "the loans of beacons, in Parquet",
    "data": "folder of the input tables, each named <table>.parquet",
}

# Streaming commands that each maintain one table: (job class, source table, lookup tables).
_LIVE_TABLES = {
    "ingest-metrics": (IngestMetricsJob, "sniffer_messages", ()),
    "deduplicated-fixes": (DeduplicatedLocateJob, "readings", ()),
    "sliding-fixes": (SlidingLocateJob, "readings", ()),
    "smoothed-rssi": (SmoothedRssiJob, "readings", ()),
    "silences": (SnifferSilenceJob, "readings", ()),
    "events": (PresenceEventJob, "fix_history", ()),
    "visits": (VisitJob, "fix_history", ()),
    "headcounts": (ZoneHeadcountJob, "fix_history", ("sniffers",)),
    "alerts": (RestrictedZoneAlertJob, "fix_history", ("sniffers", "beacon_loans")),
    "encounters": (EncounterJob, "fix_history", ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. All options are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{_get_doc_summary(query)}")
    else:
        args.run(get_session(dict(args.conf)), args)


def _serve(spark: SparkSession, args: Args) -> None:
    """Compute fixes from raw messages, append them to the history and update the store."""
    service = PresenceService(
        _read_message_stream(spark, args),
        **_select_args(args, "history", "store", "decoded", "checkpoint", "update_log"),
        **_select_args(args, "method", "expire", "strict", "reorder_s"),
        rules=_rules(args),
    )
    _seed_store(spark, service.store, args)
    _run_job(service, args)


def _ingest(spark: SparkSession, args: Args) -> None:
    """Decode raw messages into a table of readings, and quarantine invalid messages."""
    options = _select_args(args, "decoded", "checkpoint", "strict")
    _run_job(IngestJob(_read_message_stream(spark, args), **options), args)


def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill the history from archived message files, processing each file once."""
    BackfillJob(
        spark,
        args.source,
        **_select_args(args, "history", "quarantine", "checkpoint", "method", "strict"),
        archive_format=args.format,
        options=dict(args.option),
        rules=_rules(args),
    ).catch_up()


def _sync_store(spark: SparkSession, args: Args) -> None:
    """Stream fixes from the history to keep the store up to date."""
    paths = _select_args(args, "store", "checkpoint", "update_log")
    job = StoreSyncJob(stream_history(spark, args.history), **paths)
    _seed_store(spark, job.store, args)
    _run_job(job, args)


def _compact(spark: SparkSession, args: Args) -> None:
    """Deduplicate the history and rewrite it partitioned by day."""
    compact_history(read_history(spark, args.history), args.table, args.quarantine)


def _dump(spark: SparkSession, args: Args) -> None:
    """Show or export the store or a versioned live table."""
    if args.as_of:
        _write_or_show(
            PositionStore(spark, args.table).entries_at(args.as_of, args.expiry_s), args
        )
    else:
        _write_or_show(read_versioned(spark, args.table), args)


def _query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query on a directory of tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _run_live_table_job(spark: SparkSession, args: Args) -> None:
    job_type, source_table, lookups = _LIVE_TABLES[args.command]
    if source_table == "sniffer_messages":
        stream = _read_message_stream(spark, args)
    elif source_table == "readings":
        stream = stream_readings(spark, args.source)
    else:
        stream = stream_history(spark, args.source)
    tables = [
        spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(vars(args)[name])
        for name in lookups
    ]
    options = {"rules": _rules(args)} if _accepts_parameter(job_type, "rules") else {}
    options |= (
        _select_args(args, "reorder_s")
        if _accepts_parameter(job_type, "reorder_s")
        else {}
    )
    _run_job(
        job_type(
            stream, *tables, **_select_args(args, "table", "checkpoint"), **options
        ),
        args,
    )


def _select_args(args: Args, *names: str) -> dict:
    return {name: vars(args)[name] for name in names}


def _rules(args: Args) -> Rules:
    return Rules(
        **_select_args(args, *(field.name for field in dataclasses.fields(Rules)))
    )


def _accepts_parameter(job_type: type, parameter: str) -> bool:
    return parameter in inspect.signature(job_type).parameters


def _read_message_stream(spark: SparkSession, args: Args) -> DataFrame:
    return stream_messages(spark, args.source, args.format, dict(args.option))


def _seed_store(spark: SparkSession, store: PositionStore, args: Args) -> None:
    if args.seed_store:
        store.seed(
            spark.read.schema(schemas.STORE_ENTRY_SCHEMA).parquet(args.seed_store)
        )


def _run_job(job: StreamJob, args: Args) -> None:
    if not (args.once or args.as_of or args.drain):
        job.start(args.interval_s, args.idle_s)
        job.spark.streams.awaitAnyTermination()
        return
    job.catch_up()
    if args.as_of:
        job.advance_clock(args.as_of)
    if args.drain:
        job.close_windows()
    if args.as_of or args.drain:
        job.catch_up()


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    timestamp_kwargs = {"type": _parse_timestamp, "metavar": "ISO_TIME|now"}
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    (
        source_opts,
        decode_opts,
        score_opts,
        rule_opts,
        store_opts,
        reorder_opts,
        run_opts,
        output_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(8))

    source_opts.add_argument(
        "--source", help="file or folder of messages; not needed for a connector"
    )
    source_opts.add_argument(
        "--format", default="parquet", help="parquet, text, kafka or another source"
    )
    source_opts.add_argument(
        "--option", help="an option of that source", **key_value_kwargs
    )
    decode_opts.add_argument(
        "--strict", action="store_true", help="reject odd values, not coerce"
    )
    score_opts.add_argument(
        "--method", choices=SCORING_METHODS, default="mean", help="how sniffers score"
    )
    for field in dataclasses.fields(Rules):
        flag = f"--{field.name.replace('_', '-')}"
        rule_opts.add_argument(
            flag, type=field.type, default=field.default, help="default %(default)s"
        )
    store_opts.add_argument(
        "--seed-store", help="a Parquet dump from which a new store starts"
    )
    store_opts.add_argument(
        "--update-log", help="folder for a log of the store's replacements"
    )
    reorder_opts.add_argument(
        "--reorder-s", type=int, default=0, help="disorder to allow the source"
    )
    run_opts.add_argument(
        "--idle-s", type=int, default=IDLE_S, help="silence that closes windows"
    )
    run_opts.add_argument(
        "--as-of", help="like --once, and let the clock run to then", **timestamp_kwargs
    )
    run_opts.add_argument(
        "--interval-s", type=int, default=10, help="time between micro-batches"
    )
    run_opts.add_argument(
        "--once", action="store_true", help="process what has arrived and stop"
    )
    run_opts.add_argument(
        "--drain", action="store_true", help="also close all windows, for good"
    )
    output_opts.add_argument(
        "--output", help="a new Parquet folder; else the first rows are shown"
    )

    def add_command(
        name: str, handler: Callable, paths: Sequence[str], *parents, doc_source=None
    ):
        summary = _get_doc_summary(doc_source or handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        for path in paths:
            subparser.add_argument(
                f"--{path.replace('_', '-')}", required=True, help=_PATH_HELP[path]
            )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_paths = ["decoded", "checkpoint"]
    locate_parents = [source_opts, decode_opts, score_opts, rule_opts]
    serve_parents = [*locate_parents, store_opts, reorder_opts, run_opts]
    serve = add_command(
        "serve", _serve, ["history", "store", *ingest_paths], *serve_parents
    )
    serve.add_argument(
        "--no-expiry", dest="expire", action="store_false", help="keep old entries"
    )
    add_command("ingest", _ingest, ingest_paths, source_opts, decode_opts, run_opts)
    add_command(
        "backfill", _backfill, ["history", "quarantine", "checkpoint"], *locate_parents
    )
    add_command(
        "sync-store",
        _sync_store,
        ["history", "store", "checkpoint"],
        store_opts,
        run_opts,
    )
    dump = add_command("dump", _dump, ["table"], output_opts)
    dump.add_argument(
        "--as-of", help="of a store, only who is still present then", **timestamp_kwargs
    )
    dump.add_argument(
        "--expiry-s", type=int, default=DEFAULT_RULES.expiry_s, help="for --as-of"
    )
    add_command("compact", _compact, ["history", "table", "quarantine"])
    for name, (job_type, source_table, lookups) in _LIVE_TABLES.items():
        paths = [*lookups, "table", "checkpoint"]
        parents = (
            [run_opts, rule_opts]
            if _accepts_parameter(job_type, "rules")
            else [run_opts]
        )
        parents += [reorder_opts] if _accepts_parameter(job_type, "reorder_s") else []
        if source_table == "sniffer_messages":
            add_command(
                name,
                _run_live_table_job,
                paths,
                source_opts,
                *parents,
                doc_source=job_type,
            )
        else:
            add_command(
                name,
                _run_live_table_job,
                ["source", *paths],
                *parents,
                doc_source=job_type,
            )
    query = add_command("query", _query, ["data"], output_opts)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="as shown by 'list'"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
