"""Text analysis for searchable fields: term extraction, vocabulary and collection statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.text import ENGLISH, PLAIN, stem_tokens, tokenize
from reviewloom.operators.facets import stack_metrics
from reviewloom.operators.significance import document_frequencies
from reviewloom.scratch import materialize_to_parquet

ANALYZERS = {"review_text": ENGLISH, "review_title": ENGLISH, "product_name": PLAIN}
SEARCH_FIELDS = tuple(ANALYZERS)
PROSE_FIELDS = ("review_text", "review_title")


def get_terms_column(docs: DataFrame, field: str) -> Column:
    """Return the terms column precomputed by `with_terms` if present, otherwise analyse the field."""
    column_name = f"{field}_terms"
    return (
        F.col(column_name)
        if column_name in docs.columns
        else ANALYZERS[field].terms(F.col(field))
    )


def with_terms(docs: DataFrame, fields: Iterable[str] = SEARCH_FIELDS) -> DataFrame:
    """Add `<field>_terms` for each field. Materialize the result so that later text analyses reuse the terms."""
    return docs.withColumns(
        {f"{field}_terms": get_terms_column(docs, field) for field in fields}
    )


def materialize_terms(
    docs: DataFrame, field: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select `passthrough_cols` and a field's `terms`, materializing them for reuse unless already precomputed."""
    analysed = docs.select(
        *passthrough_cols, get_terms_column(docs, field).alias("terms")
    )
    return (
        analysed
        if f"{field}_terms" in docs.columns
        else materialize_to_parquet(analysed)
    )


def _explode_by_field(terms_by_field: dict[str, Column]) -> Column:
    structs = [
        F.struct(F.lit(field).alias("search_field"), terms.alias("terms"))
        for field, terms in terms_by_field.items()
    ]
    return F.inline(F.array(*structs))


def explode_field_terms(
    docs: DataFrame, fields: Iterable[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document and field, with `passthrough_cols`, `search_field` and the `terms` array."""
    return docs.select(
        *passthrough_cols,
        _explode_by_field({field: get_terms_column(docs, field) for field in fields}),
    )


def analyze_text(docs: DataFrame, fields: Iterable[str] = PROSE_FIELDS) -> DataFrame:
    """Return one row per term occurrence. `token_pos` is zero-based and leaves a gap for each stop word."""
    positioned_terms = _explode_by_field(
        {field: ANALYZERS[field].positioned_terms(F.col(field)) for field in fields}
    )
    occurrences = docs.select("review_id", positioned_terms).select(
        "review_id", "search_field", F.posexplode("terms").alias("token_pos", "term")
    )
    return occurrences.where(F.col("term").isNotNull())


def stem_vocabulary(docs: DataFrame, fields: Iterable[str] = PROSE_FIELDS) -> DataFrame:
    """Return each distinct token with its stem and occurrence count. Tokens are counted first and stemmed once."""
    tokens = docs.select(
        F.explode(F.concat(*(tokenize(F.col(field)) for field in fields))).alias(
            "token"
        )
    )
    counts = (
        tokens.where(~F.col("token").isin(*ENGLISH.stop_words)).groupBy("token").count()
    )
    return counts.select(
        "token",
        stem_tokens(F.array("token"))[0].alias("term"),
        F.col("count").alias("occurrences"),
    )


def collection_stats(
    docs: DataFrame, fields: Sequence[str] = SEARCH_FIELDS
) -> DataFrame:
    """Count documents, documents with terms, total terms and distinct terms for each searchable field."""
    # Count each document at its first term, or at its null row if it has no terms, so one pass is enough.
    occurrences = explode_field_terms(docs, fields).select(
        "search_field", F.posexplode_outer("terms").alias("place", "term")
    )
    per_term = occurrences.groupBy("search_field", "term").agg(
        F.count("term").alias("occurrences"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("first_in"),
    )

    def build_field_metrics(field: str) -> list[Column]:
        def sum_for_field(expression: str) -> Column:
            return F.coalesce(
                F.sum(F.when(F.col("search_field") == field, F.expr(expression))),
                F.lit(0),
            )

        return [
            sum_for_field("first_in").alias("doc_count"),
            sum_for_field("IF(term IS NULL, 0, first_in)").alias("docs_with_terms"),
            sum_for_field("occurrences").alias("total_terms"),
            sum_for_field("IF(term IS NULL, 0, 1)").alias("distinct_terms"),
        ]

    stats = stack_metrics(
        per_term,
        "search_field",
        {field: build_field_metrics(field) for field in fields},
    )
    return stats.withColumn(
        "mean_length", F.try_divide("total_terms", "docs_with_terms")
    )


def frequent_terms(
    docs: DataFrame, field: str = "review_text", one_in: int = 100
) -> DataFrame:
    """Find terms that occur in at least one in `one_in` documents: common themes and stop word candidates.

    Counts are exact: each task shuffles one partial count per term, which costs little more than a sketch.
    """
    counts = document_frequencies(
        docs.select(get_terms_column(docs, field).alias("terms")), "doc_count"
    )
    counts = counts.withColumn("total_docs", docs.agg(F.count("*")).scalar())
    return counts.where(F.col("doc_count") * one_in >= F.col("total_docs"))
