"""Register Parquet folders as tables of a database in the Spark catalog."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewloom.session import literal_table

log = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown to file footers.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist. An existing database keeps its tables and location."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"Not a database name: {database!r}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{location}}",
        location=location,
    )


def register_table(
    spark: SparkSession, database: str, name: str, schema: StructType, folder: str
) -> None:
    """Register a Parquet folder as an external table, replacing any table or view of that name. Deletes no files."""
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(table):
        table_type = spark.catalog.getTable(table).tableType
        if table_type == "MANAGED":
            # Dropping a managed table would delete data files we do not own, so rename it instead.
            backup_table = f"`{database}`.`{name}_replaced_{uuid.uuid4().hex[:8]}`"
            spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
            log.warning("The managed table %s is now called %s", table, backup_table)
        else:
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")
    spark.catalog.createTable(table, folder, "parquet", schema)


def describe_columns(
    spark: SparkSession, database: str, names: Iterable[str], from_footers: bool = False
) -> DataFrame:
    """Return the position, type, row count and null count of each column in the named tables, using one scan per table.

    With `from_footers`, Spark sums the exact counts in the Parquet footers instead. It resolves columns by position,
    so every file must start with the table's columns in the same order. Parquet omits the statistics of a column
    whose min or max value is several kilobytes long; such tables fall back to a full scan.
    """
    tables = [(name, f"`{database}`.`{name}`") for name in names]
    scan_stats = _describe((name, spark.table(table)) for name, table in tables)
    if not from_footers:
        return scan_stats
    footer_stats = _describe_from_footers(_footer_session(spark), tables)
    # An empty table's footers contain no counts, so default them to 0.
    return literal_table(
        spark,
        [
            (*column_info, row_count or 0, null_count or 0)
            for *column_info, row_count, null_count in footer_stats
        ],
        scan_stats.schema,
    )


def _describe(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    def describe_table(name: str, df: DataFrame) -> DataFrame:
        stats_exprs = [
            f"struct('{column}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,"
            f" count(1) AS row_count, count(1) - count(`{column}`) AS null_count)"
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        stats_df = df.selectExpr(f"array({', '.join(stats_exprs)}) AS described")
        return stats_df.select(F.lit(name).alias("table_name"), F.inline("described"))

    return reduce(DataFrame.union, (describe_table(name, df) for name, df in tables))


def _describe_from_footers(
    session: SparkSession, tables: Sequence[tuple[str, str]]
) -> list[Row]:
    try:
        return _describe(
            (name, _read_location(session, table)) for name, table in tables
        ).collect()
    except (Py4JJavaError, PySparkException):
        if len(tables) > 1:
            return [
                row
                for entry in tables
                for row in _describe_from_footers(session, [entry])
            ]
        ((name, table),) = tables
        log.warning(
            "The footers of %s do not give all counts, so its rows are read", table
        )
        return _describe([(name, session.table(table))]).collect()


def _footer_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of `spark` plus Parquet aggregate pushdown. `spark` is not modified."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _FOOTER_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _read_location(session: SparkSession, table: str) -> DataFrame:
    """Read a table from its registered location, since Spark does not push down counts for tables read by name."""
    location = json.loads(
        session.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
    )["location"]
    return session.read.schema(session.table(table).schema).parquet(location)
