"""Command-line interface. See `python -m newsflow --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from newsflow import catalog
from newsflow.inputs import WarehouseSource
from newsflow.operators.sentiment import LexiconScorer, Scorer
from newsflow.plans.bronze import BronzeLoader
from newsflow.plans.compaction import TARGET_FILE_BYTES, compact
from newsflow.plans.full_load import Warehouse, bronze_to_silver, run_full_load
from newsflow.plans.gold import TOP_ARTICLES, refresh_gold
from newsflow.session import build_session
from newsflow.sources.landing import land_responses
from newsflow.sources.polling import DEFAULT_TOPICS, FeedApi, poll
from newsflow.sources.schemas import LEXICON
from newsflow.streaming.layers import start_bronze, start_silver
from newsflow.streaming.runtime import StreamConfig, bronze_stream, response_stream

_MEGABYTE = 1024**2


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newsflow").setLevel(logging.INFO)
    options.run(options)


def _poll_api(options: argparse.Namespace) -> None:
    """Poll a news API for each topic's latest articles and store the raw responses."""
    topics = _get_or_create_session().createDataFrame(
        [(topic,) for topic in options.topics], "topic string"
    )
    api = FeedApi(
        options.source, options.url, options.key_variable, pause_seconds=options.pause
    )
    land_responses(poll(topics, api), options.landing)


def _load_warehouse(options: argparse.Namespace) -> None:
    """Update bronze, silver and gold from the landing directory."""
    run_full_load(
        options.landing,
        _warehouse(options),
        _scorer(options),
        top_n=options.top,
        since=options.since,
        extra_texts=options.keep_text,
        extra_flags=options.keep_flag,
    )


def _load_silver(options: argparse.Namespace) -> None:
    """Enrich bronze rows not yet in silver and compact the affected partitions."""
    bronze_to_silver(_warehouse(options), _scorer(options), since=options.since)


def _refresh_gold(options: argparse.Namespace) -> None:
    """Rebuild the three gold tables from silver."""
    warehouse = _warehouse(options)
    refresh_gold(warehouse.silver, warehouse.gold, options.top)


def _compact_silver(options: argparse.Namespace) -> None:
    """Compact small files in the silver table."""
    compact(_warehouse(options).silver, options.target_mb * _MEGABYTE)


def _stream_bronze(options: argparse.Namespace) -> None:
    """Stream API responses from the landing directory into bronze."""
    warehouse = _warehouse(options)
    responses = response_stream(warehouse.spark, options.landing)
    stream_config = StreamConfig(options.checkpoint, options.interval)
    loader = BronzeLoader(warehouse.bronze, options.keep_text, options.keep_flag)
    start_bronze(responses, loader, stream_config).awaitTermination()


def _stream_silver(options: argparse.Namespace) -> None:
    """Stream and enrich bronze articles into silver, then compact silver when the stream ends."""
    warehouse = _warehouse(options)
    bronze = bronze_stream(warehouse.spark, warehouse.bronze.path)
    stream_config = StreamConfig(options.checkpoint, options.interval)
    scorer = _scorer(options)
    query = start_silver(
        bronze, warehouse.silver, scorer, stream_config, origin=warehouse.bronze
    )
    query.awaitTermination()
    compact(warehouse.silver)


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries with their descriptions."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a query on a directory of input tables, and preview the result or write it as Parquet.

    If a warehouse is given, the query reads its bronze and silver tables instead of scoring articles.
    """
    has_warehouse = options.warehouse or options.schema
    source = (
        WarehouseSource(options.data, _warehouse(options))
        if has_warehouse
        else options.data
    )
    result = catalog.get_all_queries()[options.name](_get_or_create_session(), source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(options: argparse.Namespace) -> Warehouse:
    if options.warehouse:
        return Warehouse(_get_or_create_session(), options.warehouse, options.schema)
    if options.schema:
        return Warehouse.from_catalog(_get_or_create_session(), options.schema)
    raise SystemExit("name the tables by --warehouse, by --schema or by both")


def _scorer(options: argparse.Namespace) -> Scorer:
    return LexiconScorer(
        _get_or_create_session().read.schema(LEXICON).parquet(options.lexicon)
    )


_OPTIONS = {
    "--landing": {"required": True, "help": "folder of landed API responses"},
    "--warehouse": {"help": "folder that holds bronze, silver and gold"},
    "--schema": {
        "help": "schema of the session's catalog in which the tables have names"
    },
    "--lexicon": {"required": True, "help": "Parquet table of scored words"},
    "--keep-text": {
        "action": "append",
        "default": [],
        "help": "further text member to store",
    },
    "--keep-flag": {
        "action": "append",
        "default": [],
        "help": "further boolean member to store",
    },
    "--top": {
        "type": int,
        "default": TOP_ARTICLES,
        "help": "length of the high-impact list",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first UTC day to look for new responses in",
    },
    "--target-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES // _MEGABYTE,
        "help": "file size",
    },
    "--checkpoint": {"required": True, "help": "shared folder for this job's progress"},
    "--interval": {
        "help": 'such as "1 minute"; default: work off what has arrived and stop'
    },
    "--source": {"required": True, "help": "name of the API, stored with its articles"},
    "--url": {"required": True, "help": "the API's search endpoint"},
    "--key-variable": {
        "required": True,
        "help": "environment variable with the API key",
    },
    "--pause": {
        "type": float,
        "default": 0,
        "help": "seconds to wait after each request",
    },
    "topics": {"nargs": "*", "default": DEFAULT_TOPICS, "help": "search terms"},
    "name": {
        "choices": catalog.get_all_queries(),
        "metavar": "name",
        "help": "see the command list",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {"help": "new folder for the result as Parquet"},
}
_TABLE_OPTIONS = ["--warehouse", "--schema"]
_EXTRA_FIELD_OPTIONS = ["--keep-text", "--keep-flag"]
_STREAMING_OPTIONS = ["--checkpoint", "--interval"]
_COMMANDS: dict[str, tuple[Callable[[argparse.Namespace], None], list[str]]] = {
    "poll": (
        _poll_api,
        ["--landing", "--source", "--url", "--key-variable", "--pause", "topics"],
    ),
    "load": (
        _load_warehouse,
        [
            "--landing",
            *_TABLE_OPTIONS,
            "--lexicon",
            "--top",
            "--since",
            *_EXTRA_FIELD_OPTIONS,
        ],
    ),
    "silver": (_load_silver, [*_TABLE_OPTIONS, "--lexicon", "--since"]),
    "refresh-gold": (_refresh_gold, [*_TABLE_OPTIONS, "--top"]),
    "compact": (_compact_silver, [*_TABLE_OPTIONS, "--target-mb"]),
    "stream-bronze": (
        _stream_bronze,
        ["--landing", *_TABLE_OPTIONS, *_STREAMING_OPTIONS, *_EXTRA_FIELD_OPTIONS],
    ),
    "stream-silver": (
        _stream_silver,
        [*_TABLE_OPTIONS, "--lexicon", *_STREAMING_OPTIONS],
    ),
    "list": (_list_queries, []),
    "query": (_run_query, ["name", "--data", *_TABLE_OPTIONS, "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newsflow", description="Turn news into market signals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
