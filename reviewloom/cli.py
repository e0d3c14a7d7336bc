"""Command-line interface with one subcommand per job, plus `run` for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import deliveries, export, load, refresh, reports, staging, updates
from reviewloom.jobs.checks import LoadError, StaleIndexError
from reviewloom.jobs.indexing import StoredIndex
from reviewloom.jobs.warehouse import Warehouse, describe_tables, rebuild_cleaned_tables
from reviewloom.plans.analysis import SEARCH_FIELDS
from reviewloom.plans.documents import delivered_products
from reviewloom.plans.quality import delivery_drift
from reviewloom.plans.search import DEFAULT_SIZE, SavedSearches, ranked_search
from reviewloom.plans.staging import stage_reviews
from reviewloom.queries import get_query_registry
from reviewloom.schemas import DOCUMENT_UPDATES, SEARCH_REQUESTS, TEXT, schema_of
from reviewloom.session import build_session, literal_table
from reviewloom.sources.deliveries import CATALOGUE_FILES, REVIEW_SHARDS
from reviewloom.sources.lines import read_all_lines, read_lines
from reviewloom.streaming.reviews import start_staging_stream


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


_HEADER_RENAME_OPTIONS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "DELIVERED=EXPECTED",
}
_ARGUMENTS = {
    "folder": {"help": "folder of input files"},
    "warehouse": {"help": "root folder of the tables and results"},
    "name": {
        "choices": list(get_query_registry()),
        "metavar": "name",
        "help": "a name shown by 'list'",
    },
    "data": {"help": "folder of Parquet input tables"},
    "table": {"help": "a Parquet file or folder"},
    "query": {"help": "the words to search for"},
    "statement": {"help": "a Spark SQL query"},
    "database": {"help": "the name of a database in Spark's catalogue"},
    "--review-header": {
        **_HEADER_RENAME_OPTIONS,
        "help": "another name that review shards have for a column; may be repeated",
    },
    "--product-header": {
        **_HEADER_RENAME_OPTIONS,
        "help": "another name that catalogue files have for a column; may be repeated",
    },
    "--warehouse": {
        "help": "where a query that stores something keeps it (default: a scratch folder)"
    },
    "--expected-count": {
        "type": int,
        "help": "documents that the collection should hold (default: those offered)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a broken chunk, a rejected document or a count mismatch",
    },
    "--every": {
        "help": "keep watching at this interval, such as '1 minute' (default: stop once caught up)"
    },
    "--field": {
        "choices": SEARCH_FIELDS,
        "default": SEARCH_FIELDS[0],
        "help": "the field to search",
    },
    "--size": {"type": int, "default": DEFAULT_SIZE, "help": "number of hits"},
}


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every stage, from a folder of CSV files to reports and a loaded collection."""
    renames = dict(args.review_header), dict(args.product_header)
    return refresh.full_refresh(
        spark, args.folder, args.warehouse, args.expected_count, args.strict, *renames
    )


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each review shard's drift from the stored reviews, highest first. Read-only."""
    stored_df = Warehouse.existing(spark, args.warehouse).reviews.read()
    staged_df = stage_reviews(
        read_lines(spark, args.folder, REVIEW_SHARDS), dict(args.review_header)
    )
    return delivery_drift(staged_df, stored_df).orderBy("distance", ascending=False)


def _deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a folder of CSV files into the cleaned tables and export the changed documents."""
    renames = dict(args.review_header), dict(args.product_header)
    changed_df = deliveries.apply_delivery(
        args.folder, Warehouse.existing(spark, args.warehouse), *renames
    )
    return changed_df.groupBy("outcome").count()


def _append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a folder of review shards to the staging table."""
    warehouse = Warehouse(spark, args.warehouse)
    staging.stage_review_files(
        read_lines(spark, args.folder, REVIEW_SHARDS),
        warehouse,
        dict(args.review_header),
    )
    return staging.append_staged_reviews(warehouse)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream review shards into the staging table as they land in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    start_staging_stream(
        args.folder, warehouse, args.every, renames=dict(args.review_header)
    ).awaitTermination()


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the cleaned and ingredient tables from the staging tables."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    rebuild_cleaned_tables(warehouse)
    return describe_tables(warehouse)


def _catalogue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a folder of catalogue files into the product table and the stored documents."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    lines = read_lines(spark, args.folder, CATALOGUE_FILES)
    products_df = delivered_products(
        lines,
        dict(args.product_header),
        staging.make_table_quarantine(warehouse.broken_product_files),
    )
    updates.refresh_document_products(products_df, warehouse)
    return updates.upsert_catalogue(products_df, warehouse).groupBy("outcome").count()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the statistics, heatmap and search results for the current warehouse state."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    reports.report_on_tables(warehouse)
    reports.write_search_report(warehouse.collection.read(), warehouse.search_results)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Join the cleaned reviews to their products and export the documents."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    export.export_documents(
        warehouse.reviews.read(), warehouse.products.read(), warehouse
    )


def _bulk(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of exported documents to bulk JSON files."""
    export.export_to_bulk(
        read_all_lines(spark, args.folder), Warehouse(spark, args.warehouse)
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the collection from a folder of bulk chunks."""
    chunks = read_lines(spark, args.folder)
    return load.load_collection(
        chunks, Warehouse(spark, args.warehouse), args.expected_count, args.strict
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the collection and show the top documents by relevance."""
    docs = Warehouse.existing(spark, args.warehouse).collection.read()
    return ranked_search(docs, args.query, args.field, args.size).orderBy("rank")


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build the text index of the collection."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    StoredIndex(warehouse).build(
        warehouse.collection.read(), stamp=warehouse.collection.stamp()
    )


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a Parquet table of document updates into the collection, and update its text index if one exists."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    updates_df = spark.read.schema(DOCUMENT_UPDATES).parquet(args.table)
    collection = warehouse.collection
    index = StoredIndex(warehouse)
    index_was_current = index.describes(collection)
    merged_df = updates.upsert_documents(updates_df, warehouse)
    if index_was_current:
        index.refresh(updates_df, collection.stamp())
    elif index.exists():
        index.build(collection.read(), index.fields(), collection.stamp())
    return merged_df.groupBy("outcome").count()


def _answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the saved searches in a Parquet table against the text index."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    index = StoredIndex(warehouse)
    if not index.exists():
        raise FileNotFoundError(
            f"{args.warehouse} has no text index; build one with 'index'"
        )
    if not index.describes(warehouse.collection):
        raise StaleIndexError(
            "The collection has changed since it was indexed; rebuild the index with 'index'"
        )
    return SavedSearches(
        spark.read.schema(SEARCH_REQUESTS).parquet(args.table)
    ).search_index(index.read())


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the tables in a named database, and keep each in sync with one plain Parquet folder."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    warehouse.publish_as(args.database)
    table_locations = [
        (name, table.plain_folder())
        for table, name in warehouse.published_names.items()
    ]
    return literal_table(
        spark, table_locations, schema_of(table_name=TEXT, location=TEXT)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the warehouse tables."""
    Warehouse.existing(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet input tables."""
    query = get_query_registry()[args.name]
    accepts_root = "root" in inspect.signature(query).parameters
    return (
        query(spark, args.data, args.warehouse)
        if accepts_root
        else query(spark, args.data)
    )


_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], list[str]] = {
    _refresh: [
        "folder",
        "warehouse",
        "--expected-count",
        "--strict",
        "--review-header",
        "--product-header",
    ],
    _drift: ["folder", "warehouse", "--review-header"],
    _deliver: ["folder", "warehouse", "--review-header", "--product-header"],
    _append: ["folder", "warehouse", "--review-header"],
    _watch: ["folder", "warehouse", "--every", "--review-header"],
    _clean: ["warehouse"],
    _catalogue: ["folder", "warehouse", "--product-header"],
    _export: ["warehouse"],
    _bulk: ["folder", "warehouse"],
    _load: ["folder", "warehouse", "--expected-count", "--strict"],
    _report: ["warehouse"],
    _search: ["warehouse", "query", "--field", "--size"],
    _index: ["warehouse"],
    _update: ["table", "warehouse"],
    _answer: ["table", "warehouse"],
    _publish: ["warehouse", "database"],
    _sql: ["warehouse", "statement"],
    _run: ["name", "data", "--warehouse"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewloom", description="Product review analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, else all local cores)",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if an input is missing, a load check fails or the index is stale."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, query in get_query_registry().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewloom").setLevel(logging.INFO)
    try:
        result_df = args.job(build_session(args.master, dict(args.conf)), args)
    except (FileNotFoundError, LoadError, StaleIndexError) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.show, truncate=0 if args.job is _publish else 80)
    return 0
