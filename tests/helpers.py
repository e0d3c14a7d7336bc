"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import itertools
import math
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom import files
from reviewloom.schemas import FEEDBACK_COUNTERS, LINES
from reviewloom.session import literal_table
from reviewloom.sources.inputs import INPUT_SCHEMAS, table_path


def table(spark, schema, records):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are set to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in records
    ]
    return literal_table(spark, rows, schema)


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented each time a task reads a row."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda: read_counter.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()
    return df.where(count_read_udf()), read_counter


def line_records(lines_by_file):
    """Convert a mapping of file names to lists of lines into one record per line."""
    return [
        {"file_name": file_name, "line_number": line_number, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def line_table(spark, lines_by_file):
    return table(spark, LINES, line_records(lines_by_file))


def document(review_id, **fields):
    return {"review_id": review_id, **dict.fromkeys(FEEDBACK_COUNTERS, 0), **fields}


def write_parquet(path, schema, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def read_output_files(output_dir):
    """Return the lines of each part file under a directory, with files sorted by path."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(Path(output_dir).rglob("part-*"))
    ]


def read_output_lines(output_dir):
    return [line for lines in read_output_files(output_dir) for line in lines]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table present in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    utc_columns = [
        [
            v.replace(tzinfo=None) - v.utcoffset() if isinstance(v, datetime) else v
            for v in c
        ]
        for c in columns
    ]
    return sort_rows(zip(*utc_columns))


def sort_rows(records):
    def sort_key(row):
        return [
            (v is not None, f"{v + 0.0:+.6e}" if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, ignoring order and comparing floats to nine digits."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual, expected = rows(df), sort_rows(expected)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(values_match, a, e))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, query):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected = connection.sql(query)
    duckdb_to_spark = {"varchar": "string", "integer": "int"}
    expected_types = [
        duckdb_to_spark.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(df, expected.fetchall())


def stops(monkeypatch):
    """Return an iterator of context managers that inject a failure before, then after, each file rename in turn.

    Iteration ends once a block completes without interruption. Every marker is published by a rename, so this
    interrupts a job on both sides of each commit point.
    """
    original_move, completed = files.move, []

    @contextmanager
    def inject_failure(failure_point):
        point_counter = itertools.count()

        def failing_move(*args):
            if next(point_counter) == failure_point:
                raise InterruptedError
            original_move(*args)
            if next(point_counter) == failure_point:
                raise InterruptedError

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(files, "move", failing_move)
            yield
            completed.append(failure_point)

    return map(
        inject_failure, itertools.takewhile(lambda _: not completed, itertools.count())
    )
