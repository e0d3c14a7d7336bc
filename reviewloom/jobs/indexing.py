"""Store the text index and update it incrementally as documents change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.operators.upsert import latest_per_key
from reviewloom.plans.analysis import SEARCH_FIELDS
from reviewloom.plans.text_index import (
    FIELD_TERM_KEYS,
    FREQUENCIES_SCHEMA,
    LENGTHS_SCHEMA,
    POSTINGS_SCHEMA,
    TextIndex,
    index_documents,
    term_frequencies,
)
from reviewloom.schemas import LONG, schema_of
from reviewloom.scratch import checkpoint
from reviewloom.session import literal_table
from reviewloom.sources.journal import CommitLog
from reviewloom.sources.store import Store, Table, run_concurrently

VERSIONS_SCHEMA = schema_of(review_id=LONG, version=LONG)
UNKNOWN_VERSION = "unknown"


def _sort_partitions_by_term(postings_df: DataFrame) -> DataFrame:
    """Sort within partitions so searches can skip Parquet pages, avoiding a shuffle that would skew on common terms."""
    return postings_df.sortWithinPartitions("term", "search_field", "review_id")


class StoredIndex:
    """A persistent text index whose four tables are committed atomically.

    Refreshes are incremental: they append rows for new document versions and write tombstones to `retired`, which
    filter out superseded rows on read. The tables are compacted once the tombstones are too large to broadcast.
    """

    def __init__(self, store: Store) -> None:
        self.spark = store.spark
        self.journal = CommitLog(store.spark, store.path("text_index/_journal"))
        self.postings = store.table(
            "text_index/postings", POSTINGS_SCHEMA, self.journal
        )
        self.lengths = store.table("text_index/lengths", LENGTHS_SCHEMA, self.journal)
        self.frequencies = store.table(
            "text_index/frequencies", FREQUENCIES_SCHEMA, self.journal
        )
        self.retired = store.table("text_index/retired", VERSIONS_SCHEMA, self.journal)

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self.postings.exists()

    def fields(self) -> list[str]:
        """Return the names of the indexed fields."""
        if not self.exists():
            raise FileNotFoundError(f"No text index at {self.journal.folder}")
        return self.journal.current().notes["fields"].split()

    def describes(self, collection: Table) -> bool:
        """Return whether the version stamp of the last build or refresh matches the collection's current stamp."""
        return self.journal.current().notes.get("stamp") == collection.stamp()

    def build(
        self,
        docs: DataFrame,
        fields: Sequence[str] = SEARCH_FIELDS,
        stamp: str = UNKNOWN_VERSION,
    ) -> None:
        """Index the documents, overwriting any existing index. `stamp` is the source table's version stamp."""
        index = index_documents(docs, fields)
        with self.journal.change(afresh=True) as commit:
            commit.notes.update(fields=" ".join(fields), stamp=stamp)
            run_concurrently(
                self.spark,
                {
                    "postings": lambda: self.postings.overwrite(
                        _sort_partitions_by_term(index.postings)
                    ),
                    "lengths": lambda: self.lengths.overwrite(index.lengths),
                    "frequencies": lambda: self.frequencies.overwrite(
                        index.frequencies
                    ),
                    "retired": lambda: self.retired.overwrite(
                        literal_table(self.spark, [], VERSIONS_SCHEMA)
                    ),
                },
            )

    def read(self) -> TextIndex:
        """Read the index, keeping only the current version of each document."""
        postings_df, lengths_df, tombstones = (
            self.postings.read(),
            self.lengths.read(),
            checkpoint_and_measure(self.retired.read()),
        )
        if tombstones.row_count:
            postings_df, lengths_df = (
                lookup_join(df, tombstones, VERSIONS_SCHEMA.names, "anti").select(
                    *df.columns
                )
                for df in (postings_df, lengths_df)
            )
        return TextIndex(postings_df, lengths_df, self.frequencies.read())

    def refresh(self, updates_df: DataFrame, stamp: str = UNKNOWN_VERSION) -> None:
        """Index each document's latest update by `update_seq`, unless that or a later version is already indexed.

        An interrupted refresh leaves the index unchanged. `stamp` is the collection's version stamp after these updates.
        """
        fields = self.fields()
        projected_df = updates_df.select("review_id", "update_seq", "rating", *fields)
        latest_df = checkpoint(
            latest_per_key(projected_df, ["review_id"], ["update_seq"])
        )
        incoming_versions = checkpoint_and_measure(
            latest_df.select("review_id", "update_seq")
        )

        current_index = self.read()
        indexed_versions_df = checkpoint(
            lookup_join(
                current_index.lengths.select(*VERSIONS_SCHEMA.names),
                incoming_versions,
                ["review_id"],
            ).distinct()
        )
        is_outdated = F.col("version") < F.col("update_seq")
        new_tombstones = checkpoint_and_measure(
            indexed_versions_df.where(is_outdated).select(*VERSIONS_SCHEMA.names)
        )
        incremental_index = index_documents(
            latest_df.join(
                indexed_versions_df.where(~is_outdated), "review_id", "anti"
            ),
            fields,
        )
        removed_freqs_df = term_frequencies(
            lookup_join(
                current_index.postings, new_tombstones, VERSIONS_SCHEMA.names, "semi"
            )
        )

        freq_deltas_df = incremental_index.frequencies.union(
            removed_freqs_df.selectExpr(*FIELD_TERM_KEYS, "-doc_freq", "-total_freq")
        )
        updated_freqs_df = (
            current_index.frequencies.union(freq_deltas_df)
            .groupBy(*FIELD_TERM_KEYS)
            .sum()
            .toDF(*FREQUENCIES_SCHEMA.names)
        )
        with self.journal.change() as commit:
            commit.notes["stamp"] = stamp
            self.frequencies.publish(updated_freqs_df.where(F.col("doc_freq") > 0))
            self.postings.append(_sort_partitions_by_term(incremental_index.postings))
            self.lengths.append(incremental_index.lengths)
            if (
                self.retired.append(new_tombstones.frame)
                and not checkpoint_and_measure(self.retired.read()).fits_broadcast
            ):
                self.compact()

    def compact(self) -> None:
        """Rewrite the postings and lengths without superseded versions, and clear the tombstones."""
        index = self.read()
        with self.journal.change():
            self.postings.publish(_sort_partitions_by_term(index.postings))
            self.lengths.publish(index.lengths)
            self.retired.publish(literal_table(self.spark, [], VERSIONS_SCHEMA))


def compare_term_frequencies(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the document frequency before and after, and the total frequency after, for each term in either table."""
    before_df = before_df.selectExpr(*FIELD_TERM_KEYS, "doc_freq AS doc_freq_before")
    after_df = after_df.selectExpr(
        *FIELD_TERM_KEYS, "doc_freq AS doc_freq_after", "total_freq AS total_freq_after"
    )
    return before_df.join(after_df, FIELD_TERM_KEYS, "full").fillna(0)
