"""Streaming jobs that stage and clean reviews and maintain downstream aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewloom import files
from reviewloom.jobs.staging import make_table_quarantine
from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.plans.cleaning import PROVENANCE_COLUMNS, has_product_id, typed_reviews
from reviewloom.plans.products import (
    LEADERBOARD_SIZE,
    MIN_PRODUCT_REVIEWS,
    PRODUCT_COLUMNS,
    leaderboard,
)
from reviewloom.plans.segments import (
    FEEDBACK_SUMS,
    MIN_SEGMENT_REVIEWS,
    SEGMENT_KEYS,
    segment_metrics,
    segment_sums,
)
from reviewloom.plans.staging import Renames, stage_reviews
from reviewloom.plans.sums import (
    OUTCOME_SUMS,
    roll_up_sums,
    review_sums,
    roll_up_product_sums,
)
from reviewloom.schemas import DOUBLE, INT, LONG, REVIEW_DETAILS, TEXT, schema_of
from reviewloom.sources.deliveries import REVIEW_SHARDS
from reviewloom.sources.inputs import ANY_FILE_AGE
from reviewloom.sources.lines import read_lines
from reviewloom.sources.store import KeyedTable, Store, Table
from reviewloom.streaming.batches import start_stream, unseen_rows

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_METRIC_TYPES = {
    "review_count": LONG,
    "mean_rating": DOUBLE,
    "recommendation_rate": DOUBLE,
}


def cleaned_records_table(store: Store) -> Table:
    """Return the table of reviews written by `start_cleaning_stream`, with one row per source record."""
    schema = schema_of(
        **dict.fromkeys(PROVENANCE_COLUMNS, TEXT), **REVIEW_DETAILS, product_id=TEXT
    )
    return store.table("live/cleaned_records", schema)


def cleaning_counts_table(store: Store) -> Table:
    """Return the per-batch counts table of `start_cleaning_stream`: rows received, and dropped for a blank product ID."""
    return store.table(
        "live/cleaning_counts",
        schema_of(batch=TEXT, received_rows=LONG, dropped_rows=LONG),
    )


def segment_profile(store: Store) -> Table:
    """Return the profile table maintained by `start_segment_profile_stream`."""
    schema = schema_of(
        skin_type=TEXT,
        secondary_category=TEXT,
        **_METRIC_TYPES,
        positive_feedback_ratio=DOUBLE,
    )
    return store.table("live/segment_profile", schema)


def product_sums_table(store: Store) -> KeyedTable:
    """Return the table of per-product totals maintained by `start_top_products_stream`, versioned by review count."""
    schema = schema_of(
        **dict.fromkeys(PRODUCT_COLUMNS, TEXT), **dict.fromkeys(OUTCOME_SUMS, LONG)
    )
    return store.keyed_table(
        "live/product_sums", schema, PRODUCT_COLUMNS, ["review_count"]
    )


def top_products(store: Store) -> Table:
    """Return the leaderboard table maintained by `start_top_products_stream`."""
    product_fields = dict.fromkeys(PRODUCT_COLUMNS, TEXT)
    return store.table(
        "live/top_products",
        schema_of(
            rank=INT, **product_fields, **_METRIC_TYPES, reliability_score=DOUBLE
        ),
    )


def start_staging_stream(
    folder: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int = 1000,
    renames: Renames = None,
) -> StreamingQuery:
    """Watch a folder and append the records of each review shard to the staging table exactly once.

    Shards must appear atomically, for example by being moved into place. The stream carries only file paths; each
    micro-batch then reads its files in splits, regardless of their size.
    """
    spark = warehouse.spark
    files.require_folder(spark, folder)
    file_stream = spark.readStream.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=REVIEW_SHARDS,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=ANY_FILE_AGE,
    )

    def stage_batch(batch_df: DataFrame, tag: str) -> None:
        paths = [row.path for row in batch_df.collect()]
        if paths:
            _stage_shards(
                read_lines(spark, folder, paths=paths), tag, warehouse, renames
            )

    return start_stream(
        file_stream.select("path"), warehouse, "staging", stage_batch, trigger_interval
    )


def start_line_staging_stream(
    lines: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    renames: Renames = None,
) -> StreamingQuery:
    """Like `start_staging_stream`, but for a line table. All lines of a shard must arrive in the same micro-batch."""
    stage_batch = partial(_stage_shards, warehouse=warehouse, renames=renames)
    return start_stream(
        lines, warehouse, "staging_lines", stage_batch, trigger_interval
    )


def _stage_shards(
    lines: DataFrame, tag: str, warehouse: Warehouse, renames: Renames
) -> None:
    warehouse.raw_reviews.append(
        stage_reviews(
            lines, renames, make_table_quarantine(warehouse.broken_review_files)
        ),
        tag,
    )


def start_cleaning_stream(
    raw_reviews: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean and store a stream of staged reviews, deduplicating by source record however late duplicates arrive."""
    records_table = cleaned_records_table(store)
    counts_table = cleaning_counts_table(store)

    def clean_batch(batch_df: DataFrame, tag: str) -> None:
        new_records = unseen_rows(
            typed_reviews(batch_df, PROVENANCE_COLUMNS),
            records_table,
            PROVENANCE_COLUMNS,
            scope="source_file",
        )
        records_table.append(new_records, tag)
        batch_counts = batch_df.agg(
            F.lit(tag), F.count("*"), F.count_if(~has_product_id())
        )
        counts_table.append(batch_counts.toDF(*counts_table.schema.names), tag)

    return start_stream(raw_reviews, store, "cleaning", clean_batch, trigger_interval)


def start_segment_profile_stream(
    raw_reviews: DataFrame,
    products: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    min_reviews: int = MIN_SEGMENT_REVIEWS,
) -> StreamingQuery:
    """Update the stored segment profile after each micro-batch. The only state is one row of totals per segment."""
    sum_fields = dict.fromkeys([*OUTCOME_SUMS, *FEEDBACK_SUMS], LONG)
    sums_table = store.table(
        "live/segment_sums",
        schema_of(**dict.fromkeys(SEGMENT_KEYS, TEXT), **sum_fields),
    )
    profile_table = segment_profile(store)

    def update_profile(batch_df: DataFrame, tag: str) -> None:
        sums_table.publish(
            roll_up_sums(
                segment_sums(batch_df, products).unionByName(sums_table.read()),
                SEGMENT_KEYS,
            ),
            tag,
        )
        profile_table.publish(segment_metrics(sums_table.read(), min_reviews), tag)

    return start_stream(
        typed_reviews(raw_reviews),
        store,
        "segment_profile",
        update_profile,
        trigger_interval,
    )


def start_top_products_stream(
    raw_reviews: DataFrame,
    products: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    min_reviews: int = MIN_PRODUCT_REVIEWS,
    k: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Replace the stored leaderboard after each micro-batch, upserting totals only for the products in that batch."""
    sums_table = product_sums_table(store)
    leaderboard_table = top_products(store)

    def update_leaderboard(batch_df: DataFrame, tag: str) -> None:
        batch_sums = checkpoint_and_measure(review_sums(batch_df, "product_id"))
        matched_products, previous_sums = (
            lookup_join(df, batch_sums.select("product_id"), ["product_id"], "semi")
            for df in (products, sums_table.read())
        )
        sums_table.merge(
            roll_up_sums(
                roll_up_product_sums(
                    batch_sums.frame, matched_products, PRODUCT_COLUMNS
                ).unionByName(previous_sums),
                PRODUCT_COLUMNS,
            ),
            tag,
        )
        leaderboard_table.publish(leaderboard(sums_table.read(), min_reviews, k), tag)

    reviews = typed_reviews(raw_reviews).select(
        "product_id", "rating", "is_recommended"
    )
    return start_stream(
        reviews, store, "top_products", update_leaderboard, trigger_interval
    )
