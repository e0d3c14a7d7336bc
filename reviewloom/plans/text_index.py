"""The text index as three tables: postings, document lengths and document frequencies."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.plans.analysis import SEARCH_FIELDS, explode_field_terms
from reviewloom.schemas import INT, LONG, TEXT, schema_of
from reviewloom.scratch import materialize_to_parquet

# Document length and rating are denormalized into each posting to avoid a document join at search time.
POSTINGS_SCHEMA = schema_of(
    search_field=TEXT,
    term=TEXT,
    review_id=LONG,
    term_freq=LONG,
    doc_length=LONG,
    rating=INT,
    version=LONG,
)
LENGTHS_SCHEMA = schema_of(
    search_field=TEXT, review_id=LONG, doc_length=LONG, version=LONG
)
FREQUENCIES_SCHEMA = schema_of(
    search_field=TEXT, term=TEXT, doc_freq=LONG, total_freq=LONG
)

FIELD_TERM_KEYS = ["search_field", "term"]

# The version of a document that has never been updated.
INITIAL_VERSION = -(2**63)


@dataclass(frozen=True)
class TextIndex:
    """Inverted index tables. `lengths` has a row for every document and field, including those with no terms."""

    postings: DataFrame
    lengths: DataFrame
    frequencies: DataFrame

    def restricted_to(self, vocabulary: Collection[str]) -> TextIndex:
        """Filter the index to `vocabulary`. On a stored index, predicate pushdown skips the pages of other terms."""
        in_vocabulary = F.col("term").isin(*vocabulary)
        return TextIndex(
            self.postings.where(in_vocabulary),
            self.lengths,
            self.frequencies.where(in_vocabulary),
        )

    def entries(self, max_frequent_terms: int = 50_000) -> DataFrame:
        """Join each posting to its term's document frequency.

        Postings are heavily skewed toward frequent terms, so those use a lookup join and only the rest are shuffled.
        """
        postings = self.postings.select(
            *FIELD_TERM_KEYS, "review_id", "term_freq", "doc_length"
        )
        frequencies = self.frequencies.select(*FIELD_TERM_KEYS, "doc_freq")
        frequent_terms = checkpoint_and_measure(
            frequencies.orderBy(F.desc("doc_freq")).limit(max_frequent_terms)
        )
        matched = lookup_join(postings, frequent_terms, FIELD_TERM_KEYS)
        if frequent_terms.row_count < max_frequent_terms:
            return matched
        return matched.union(
            lookup_join(postings, frequent_terms, FIELD_TERM_KEYS, "anti").join(
                frequencies, FIELD_TERM_KEYS
            )
        )


def get_version_column(docs: DataFrame) -> Column:
    """Return `update_seq`, defaulting to `INITIAL_VERSION` if it is null or the column is missing."""
    return (
        F.coalesce("update_seq", F.lit(INITIAL_VERSION))
        if "update_seq" in docs.columns
        else F.lit(INITIAL_VERSION)
    )


def count_terms(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode the sorted `terms` array into one row per distinct `term`, with its `term_freq`.

    Equal terms are adjacent, so run-length encoding gives the counts without a shuffle.
    """
    run_end_indices = F.transform(
        "terms", lambda term, i: F.when(~term.eqNullSafe(F.get("terms", i + 1)), i)
    )
    runs = df.withColumn("_ends", F.array_compact(run_end_indices))
    runs = runs.select("*", F.posexplode_outer("_ends").alias("_run", "_end")).where(
        F.col("_end").isNotNull()
    )
    return runs.selectExpr(
        *keep_columns,
        "terms[_end] AS term",
        "_end - coalesce(get(_ends, _run - 1), -1L) AS term_freq",
    )


def term_frequencies(postings: DataFrame) -> DataFrame:
    """Compute the document frequency and total term frequency per field and term."""
    return postings.groupBy(*FIELD_TERM_KEYS).agg(
        F.count("*").alias("doc_freq"), F.sum("term_freq").alias("total_freq")
    )


def index_documents(
    docs: DataFrame,
    fields: Iterable[str] = SEARCH_FIELDS,
    vocabulary: Collection[str] | None = None,
) -> TextIndex:
    """Tokenize the documents once and build their index. If `vocabulary` is given, only those terms get postings."""
    metadata_columns = ["review_id", "rating", "version"]
    terms = (
        F.col("terms")
        if vocabulary is None
        else F.filter("terms", lambda term: term.isin(*vocabulary))
    )
    tokenized = materialize_to_parquet(
        explode_field_terms(
            docs.withColumn("version", get_version_column(docs)),
            fields,
            metadata_columns,
        ).withColumns(
            {"doc_length": F.size("terms").cast("long"), "terms": F.sort_array(terms)}
        )
    )
    postings = count_terms(
        tokenized, [*metadata_columns, "search_field", "doc_length"]
    ).selectExpr(*POSTINGS_SCHEMA.names)
    return TextIndex(
        postings,
        tokenized.selectExpr(*LENGTHS_SCHEMA.names),
        term_frequencies(postings),
    )
