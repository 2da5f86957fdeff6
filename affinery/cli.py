"""The command line: `python -m affinery <command>`, or the same arguments under spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from affinery.plans import deliveries, publishing
from affinery.plans.affinity_job import run_affinity_job
from affinery.plans.preparation import materialize_pairs, get_valid_events
from affinery.plans.reporting import render_report, save_run
from affinery.queries.catalog import all_queries
from affinery.session import build_session
from affinery.settings import JobSettings
from affinery.sources.checkpoints import scratch_scope
from affinery.sources.tables import MAX_BYTES_PER_BATCH, batch_size_options
from affinery.sources.versioned import VersionedTable
from affinery.sources.watch_csv import read_watch_csv, stream_watch_csv
from affinery.streaming.baskets import track_baskets, track_pairs
from affinery.streaming.monitoring import audience_table, track_daily_audience
from affinery.streaming.rules import (
    REQUEST_SCHEMA,
    serve_recommendations,
    track_quality_rules,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# What can be kept current from arriving CSV files: the job, its table and its largest micro-batch.
STREAMS = {
    "pairs": (track_pairs, VersionedTable, MAX_BYTES_PER_BATCH),
    "baskets": (track_baskets, deliveries.basket_table, MAX_BYTES_PER_BATCH),
    "audience": (track_daily_audience, audience_table, MAX_BYTES_PER_BATCH),
    "rules": (track_quality_rules, publishing.rule_table, None),
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mine and evaluate the rules of an event log and print the report."""
    result = run_affinity_job(_read_events(spark, args), args.settings)
    print(render_report(result))
    if args.output:
        save_run(result, args.output)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mine all baskets of an event log and store the model."""
    events = _read_events(spark, args)
    publishing.publish_rule_model(events, args.model, args.run_id, args.settings)


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each entity's best new items according to a published model."""
    rules = publishing.load_rule_model(spark, args.model).rules
    pairs = materialize_pairs(
        get_valid_events(_read_events(spark, args), args.settings)
    )
    table = VersionedTable(spark, args.table)
    publishing.publish_recommendations(
        pairs, rules, table, args.k, args.settings.quality
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new deliveries into a basket table, starting it from the event log the first time."""
    table = deliveries.basket_table(spark, args.table)
    deliveries.init_basket_table(
        table, get_valid_events(_read_events(spark, args), args.settings)
    )
    delivered = get_valid_events(spark.read.parquet(args.deliveries), args.settings)
    deliveries.merge_deliveries(table, delivered)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the CSV files that arrive in a folder."""
    track, open_table, max_bytes = STREAMS[args.result]
    keys = [args.settings.entity_col, args.settings.item_col]
    schema = read_watch_csv(spark, args.folder, keys).schema
    events = stream_watch_csv(spark, args.folder, schema, max_bytes)
    track(
        events, open_table(spark, args.table), args.settings, args.interval
    ).awaitTermination()


def answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the requests that arrive in a folder from a published rule table, each once."""
    reader = spark.readStream.options(**batch_size_options(MAX_BYTES_PER_BATCH))
    requests = reader.schema(REQUEST_SCHEMA).parquet(args.folder)
    table = VersionedTable(spark, args.table)
    serve_recommendations(requests, args.rules, table, args.interval).awaitTermination()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a stored table's writes into one and print the folders that it no longer needs."""
    table = VersionedTable(spark, args.table, args.keys)
    if not table.exists():
        raise FileNotFoundError(f"Nothing has been published at {args.table}")
    table.compact()
    for folder in table.superseded_folders():
        print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser. Its result has the function to call in `command`."""
    parser = argparse.ArgumentParser(
        prog="affinery", description="Find what is watched together."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_split_setting,
        metavar="KEY=VALUE",
        help="Spark setting, which also overrides a recommended one",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    configurable = argparse.ArgumentParser(add_help=False)
    configurable.add_argument(
        "--settings",
        type=_read_settings,
        default=JobSettings(),
        help="TOML file with job settings",
    )
    on_events = argparse.ArgumentParser(add_help=False, parents=[configurable])
    on_events.add_argument("events", help="file or folder with the event log")
    on_events.add_argument("--format", choices=["csv", "parquet"], default="csv")
    on_events.add_argument(
        "--infer-types", action="store_true", help="infer CSV column types"
    )
    continuous = argparse.ArgumentParser(add_help=False)
    continuous.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    options = add(run, on_events)
    options.add_argument(
        "--output", help="new folder for the rules, predictions and figures"
    )

    options = add(publish, on_events)
    options.add_argument("model", help="folder of the model")
    options.add_argument(
        "--run-id", required=True, help="name of this input; reuse it to resume"
    )

    options = add(recommend, on_events)
    options.add_argument("model", help="folder of the model")
    options.add_argument("table", help="folder of the recommendation table")
    options.add_argument("-k", type=int, default=3, help="suggestions per entity")

    options = add(merge, on_events)
    options.add_argument("deliveries", help="Parquet events with a batch_no column")
    options.add_argument("table", help="folder of the basket table")

    options = add(stream, configurable, continuous)
    options.add_argument("result", choices=STREAMS)
    options.add_argument("folder", help="folder where CSV files arrive")
    options.add_argument(
        "table", help="folder of the table and the stream's checkpoint"
    )

    options = add(answer, continuous)
    options.add_argument("folder", help="folder where Parquet files of requests arrive")
    options.add_argument(
        "rules", help="folder of a rule table, such as 'stream rules' keeps"
    )
    options.add_argument(
        "table", help="folder of the answers and the stream's checkpoint"
    )

    options = add(compact)
    options.add_argument("table", help="folder of the table")
    options.add_argument(
        "--keys", nargs="+", default=[], help="key columns, if it takes upserts"
    )

    options = add(query)
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument("data_dir", help="folder with the Parquet tables")
    options.add_argument(
        "--output", help="new Parquet folder; without it, show the first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, with the jobs' progress and reports on standard error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("affinery").setLevel(logging.INFO)
    spark = build_session(config=dict(args.conf))
    with scratch_scope(spark):
        args.command(spark, args)


def _split_setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not (key and equals):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _read_settings(path: str) -> JobSettings:
    try:
        return JobSettings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "parquet":
        return spark.read.parquet(args.events)
    keys = [args.settings.entity_col, args.settings.item_col]
    return read_watch_csv(spark, args.events, keys, args.infer_types)
