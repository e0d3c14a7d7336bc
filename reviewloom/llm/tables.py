"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.scratch import materialize_to_parquet
from reviewloom.session import get_size_setting_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_BATCH = 4 << 20

# A row can be several megabytes. Small row groups limit how much a writer buffers and a reader decodes at once.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. A null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and let Spark clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_to_parquet(df, _PARQUET_WRITE_OPTIONS)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at 4 MB.

    The JVM and Python hold several off-heap copies of each input and output batch. The setting is never restored
    because results are evaluated lazily, after the operator returns.
    """
    if get_size_setting_bytes(spark, _ARROW_BATCH_BYTES_CONF) > _BYTES_PER_BATCH:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_BYTES_PER_BATCH))


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return `candidate`, prefixed with underscores as needed to avoid colliding with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use the result as a top-level column.

    Spark inlines a regular column's expression into every downstream filter or Python UDF that reads it and evaluates
    each copy. A generator blocks this inlining.
    """
    return F.explode(F.array(expr))


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from an expensive `expr`, evaluating it once per row regardless of how they are used."""
    temp_col = unused_column_name(df, "value")
    return (
        df.withColumn(temp_col, evaluate_once(expr))
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
    once: bool = False,
) -> DataFrame:
    """Add columns derived from the single matching row of `lookup_df`, using a null-safe left join on `join_keys`.

    `derive_columns` receives that row as a struct, or null if there is no match. `lookup_df` should be materialized so
    that Spark knows its size and adaptive execution can split skewed keys across tasks. If `once` is set, `df` is also
    deduplicated on the join key in the same shuffle.
    """
    key_col = unused_column_name(df, "key")
    match_col = unused_column_name(df, "found")
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    # Make all key fields nullable so the join needs no cast, which would trigger an extra shuffle.
    keyed_df = keyed_df.withColumn(
        key_col, F.col(key_col).cast(keyed_df.schema[key_col].dataType.toNullable())
    )
    keyed_lookup_df = lookup_df.select(
        F.struct(*join_keys).alias(key_col), F.struct("*").alias(match_col)
    )
    joined_df = (keyed_df.dropDuplicates([key_col]) if once else keyed_df).join(
        keyed_lookup_df, key_col, "left"
    )
    return joined_df.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def transform_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform`, which may drop or duplicate rows and modify `input_cols`, and return the columns of `df`.

    All other columns are temporarily renamed so that columns added by the transform cannot overwrite them.
    """
    temp_names = [
        name if name in input_cols else f"_carried_{position}"
        for position, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*temp_names)).select(*temp_names).toDF(*df.columns)
