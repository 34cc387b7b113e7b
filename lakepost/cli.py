"""The command line: ``export``, ``import``, ``follow`` and ``run``.

Every command keeps its output and its progress in ``--store``, so running it again goes on where
it stopped. Neither records nor secrets are ever printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakepost.brokers.clients import ClientBroker
from lakepost.brokers.credentials import Connection
from lakepost.brokers.endpoints import Endpoint, KafkaEndpoint
from lakepost.errors import OptionError, SchemaError
from lakepost.files import Location
from lakepost.formats import DATA_SOURCES
from lakepost.functions.xml import NULL_FORMS
from lakepost.jobs import exchange, exporting, importing
from lakepost.jobs.exporting import ExportSpec
from lakepost.jobs.intake import REJECT_POLICIES, ImportSpec
from lakepost.schemas import BUNDLED, RecordSchema
from lakepost.session import create_local_session
from lakepost.sinks.store import Store
from lakepost.sources import queues
from lakepost.sources.datasets import SAMPLING_COLUMN, Dataset
from lakepost.streaming.imports import LedgerImport, WindowImport
from lakepost.streaming.job import StreamJob
from lakepost.streaming.panes import (
    PANE_DELAY,
    ProcessingTimePaneImport,
    EventTimePaneImport,
)

WINDOW_DURATION = timedelta(seconds=30)
POLL_INTERVAL = timedelta(seconds=10)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid options exit with status 2 before anything is written."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.local:
        spark = create_local_session(options.local)
    else:
        spark = SparkSession.builder.appName("lakepost").getOrCreate()
    try:
        options.run(options, Store(spark, options.store))
    except (OptionError, SchemaError) as error:
        parser.error(str(error))


def _run_export(options: argparse.Namespace, store: Store) -> None:
    if options.mode == "final":
        exporting.export_final(options.queue, store)
    elif options.dataset is None:
        raise OptionError(f"--mode {options.mode} needs --dataset")
    else:
        schema = _load_schema(store.spark, options.schema)
        dataset = Dataset(options.dataset, schema.struct, options.format)
        if options.mode == "count":
            exporting.export_count(
                dataset.read_checked(store.spark), options.queue, store
            )
        else:
            spec = _build_export_spec(options, schema)
            export_fn = (
                exporting.export_run if options.mode == "run" else exporting.export_data
            )
            export_fn(spec.read(store.spark, dataset), spec, store)
    if options.broker:
        exchange.relay_outbox(store, _build_endpoint(options))
    elif options.client:
        exchange.relay_outbox(
            store, ClientBroker(options.client, _build_connection(options))
        )


def _build_export_spec(options: argparse.Namespace, schema: RecordSchema) -> ExportSpec:
    return ExportSpec(
        source_field=schema.field(options.source_field).column,
        target_field=options.target_field,
        root_tag=options.root_tag,
        shards=options.shards,
        batch_size=options.batch_size,
        order_by=[
            *(schema.field(name).column for name in options.order_by),
            SAMPLING_COLUMN,
        ],
        queue=options.queue,
        null_mode=options.nulls,
        sanitize=not options.keep_commas,
        line_breaks=options.line_breaks,
    )


def _run_import(options: argparse.Namespace, store: Store) -> None:
    spec = _build_import_spec(options, store.spark)
    if options.messages:
        messages = Dataset(options.messages, queues.ENVELOPE_SCHEMA).read(store.spark)
        importing.import_next(
            _filter_by_queue(messages, options.queue), spec, store, options.limit
        )
    elif options.queue is None:
        raise OptionError("--client needs --queue")
    else:
        broker = ClientBroker(
            options.client, _build_connection(options), options.consumers
        )
        exchange.import_from_queue(broker, options.queue, spec, store, options.limit)


def _run_stream(options: argparse.Namespace, store: Store) -> None:
    job = _build_stream_job(options, store)
    if options.broker:
        stream = _build_endpoint(options).receive(store.spark)
    else:
        stream = queues.read_rate_limited_stream(
            store.spark, Dataset(options.messages, queues.ENVELOPE_SCHEMA)
        )
    stream = _filter_by_queue(stream, options.queue)
    if options.minutes is not None:
        job.run_for(stream, timedelta(minutes=options.minutes), POLL_INTERVAL)
    elif options.every:
        job.follow(stream, processingTime=options.every)
    else:
        job.drain(stream)
    if options.flush:
        job.flush()


def _run(options: argparse.Namespace, store: Store) -> None:
    if not store.is_done("result"):
        with store.transaction("result") as transaction:
            transaction.write(result=options.job(store.spark, options.tables))


def _resolve_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"lakepost.plans.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no ready-made job {name!r}"
        ) from error


def _build_stream_job(options: argparse.Namespace, store: Store) -> StreamJob:
    spec = _build_import_spec(options, store.spark)
    if options.layout == "plain":
        return LedgerImport(store, spec)
    job_factory, default_duration = {
        "panes": (
            partial(EventTimePaneImport, files_per_pane=options.files_per_pane),
            PANE_DELAY,
        ),
        "clock-panes": (ProcessingTimePaneImport, PANE_DELAY),
        "windows": (WindowImport, WINDOW_DURATION),
    }[options.layout]
    return job_factory(
        store,
        spec,
        timedelta(seconds=options.seconds) if options.seconds else default_duration,
    )


def _build_import_spec(options: argparse.Namespace, spark: SparkSession) -> ImportSpec:
    schema = _load_schema(spark, options.schema)
    return ImportSpec(
        schema, options.key_field, options.format, on_reject=options.on_reject
    )


def _filter_by_queue(messages: DataFrame, queue: str | None) -> DataFrame:
    return messages if queue is None else messages.filter(col("queue_name") == queue)


def _load_schema(spark: SparkSession, name: str) -> RecordSchema:
    if name in BUNDLED:
        return BUNDLED[name]
    schema_file = Location(spark, name)
    if not schema_file.is_file():
        raise OptionError(f"{name!r} is neither a file nor one of {sorted(BUNDLED)}")
    return RecordSchema.parse(schema_file.read_text())


def _build_endpoint(options: argparse.Namespace) -> Endpoint:
    endpoint_class = KafkaEndpoint if options.broker == "kafka" else Endpoint
    return endpoint_class(options.broker, _build_connection(options))


def _build_connection(options: argparse.Namespace) -> Connection:
    return Connection(dict(options.option), dict(options.secret), options.credentials)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakepost", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, help_text: str, schema: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--store", required=True, help="the folder for output and progress"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        if schema:
            subparser.add_argument(
                "--queue", help="the queue to send to, or to take messages from"
            )
            subparser.add_argument(
                "--schema", default=schema, help=f"a file, or {sorted(BUNDLED)}"
            )
            subparser.add_argument("--format", choices=DATA_SOURCES, default="parquet")
        return subparser

    export_cmd = add_command(
        "export", "send a field of a dataset as XML batches", "score"
    )
    export_cmd.set_defaults(run=_run_export)
    _add_export_options(export_cmd)
    _add_route_options(export_cmd, ["--broker", "--client"], required=False)

    import_cmd = add_command(
        "import", "import the next messages that wait", "card_nullable"
    )
    import_cmd.set_defaults(run=_run_import)
    _add_import_options(import_cmd)
    _add_route_options(import_cmd, ["--messages", "--client"], required=True)
    import_cmd.add_argument("--limit", type=int, default=importing.DEFAULT_LIMIT)
    import_cmd.add_argument(
        "--consumers", type=int, default=1, help="the client's connections"
    )

    follow_cmd = add_command(
        "follow", "import a stream until nothing waits", "card_nullable"
    )
    follow_cmd.set_defaults(run=_run_stream)
    _add_import_options(follow_cmd)
    _add_route_options(follow_cmd, ["--messages", "--broker"], required=True)
    layouts = ("panes", "clock-panes", "windows", "plain")
    follow_cmd.add_argument("--layout", choices=layouts, default="panes")
    follow_cmd.add_argument(
        "--seconds", type=float, help="the length of a pane (600) or window (30)"
    )
    follow_cmd.add_argument(
        "--files-per-pane", type=int, help="by default one, or more if it is large"
    )
    follow_cmd.add_argument(
        "--flush", action="store_true", help="at the end, write the open panes"
    )
    duration_group = follow_cmd.add_mutually_exclusive_group()
    duration_group.add_argument("--minutes", type=float, help="go on for this long")
    duration_group.add_argument(
        "--every", metavar="INTERVAL", help="go on for ever, as in '1 minute'"
    )

    run_cmd = add_command(
        "run", "run a ready-made job, and store what it returns as the table 'result'"
    )
    run_cmd.set_defaults(run=_run)
    run_cmd.add_argument("job", type=_resolve_plan, help="such as audits.queue_backlog")
    run_cmd.add_argument(
        "--tables", required=True, help="the folder of card and score tables"
    )
    return parser


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    modes = ("data", "count", "final", "run")
    parser.add_argument(
        "--mode", choices=modes, default="data", help="run sends all three"
    )
    parser.add_argument("--dataset", help="a file, a folder or a pattern")
    parser.add_argument(
        "--source-field", help="the field to send, as the schema spells it"
    )
    parser.add_argument(
        "--target-field", help="a record's tag; by default the field's name"
    )
    parser.add_argument("--root-tag")
    parser.add_argument("--shards", type=int)
    parser.add_argument("--batch-size", type=int)
    parser.add_argument(
        "--order-by", nargs="+", default=[], help="by default, place by chance"
    )
    parser.add_argument("--nulls", choices=NULL_FORMS, default="literal")
    parser.add_argument(
        "--line-breaks", choices=exporting.LINE_BREAK_MODES, default="keep"
    )
    parser.add_argument("--keep-commas", action="store_true")


def _add_import_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--key-field", help="drop the records in which this field is empty"
    )
    parser.add_argument("--on-reject", choices=REJECT_POLICIES, default="quarantine")


def _add_route_options(
    parser: argparse.ArgumentParser, flags: Sequence[str], required: bool
) -> None:
    """Add the options that configure the message source or destination."""
    flag_specs = {
        "--messages": {"metavar": "PATH", "help": "Parquet files of deliveries"},
        "--broker": {"metavar": "SOURCE", "help": "a Spark data source, such as kafka"},
        "--client": {
            "metavar": "MODULE:CLASS",
            "type": resolve_name,
            "help": "a QueueClient",
        },
    }
    group = parser.add_argument_group("queue")
    exclusive_group = group.add_mutually_exclusive_group(required=required)
    for flag in flags:
        exclusive_group.add_argument(flag, **flag_specs[flag])
    group.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    group.add_argument(
        "--secret",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=ALIAS",
    )
    group.add_argument(
        "--credentials", metavar="URI", help="a Hadoop credential provider"
    )
