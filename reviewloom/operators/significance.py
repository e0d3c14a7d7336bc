"""Find significant terms in a group of documents relative to a background set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.scores import score_desc, jlh_score
from reviewloom.operators.joins import lookup_join
from reviewloom.operators.ranking import top_k
from reviewloom.operators.tallies import count_rows


def document_frequencies(
    docs: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the documents whose `terms` array contains each `term`, overall or per group."""
    doc_terms = docs.select(*by, F.explode(F.array_distinct("terms")).alias("term"))
    return doc_terms.groupBy(*by, "term").agg(F.count("*").alias(output_col))


def distinctive_terms(
    foreground: DataFrame,
    background: DataFrame,
    by: str,
    size: int,
    min_doc_count: int = 3,
    evidence: DataFrame | None = None,
    tallies: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return the `size` most over-represented terms in each `foreground` group relative to `background`.

    Both have one row per document with its `terms`, and the background includes the foreground. `evidence`, if
    given, is the foreground restricted to the terms that should count for each group. Optional pre-aggregated
    `tallies` of the foreground and background avoid rescanning them for document counts.

    The result contains `by`, `term`, `doc_count`, `bg_count`, `score` and `rank`.
    """
    fg_tally, bg_tally = tallies or (foreground, background)
    counts = document_frequencies(
        foreground if evidence is None else evidence, "doc_count", [by]
    )
    counts = counts.where(F.col("doc_count") >= min_doc_count)
    counts = counts.join(document_frequencies(background, "bg_count"), "term")
    counts = lookup_join(
        counts, fg_tally.groupBy(by).agg(count_rows(fg_tally).alias("group_size")), [by]
    )
    fg_rate = F.col("doc_count") / F.col("group_size")
    bg_rate = F.col("bg_count") / bg_tally.agg(count_rows(bg_tally)).scalar()
    scored = counts.select(
        by, "term", "doc_count", "bg_count", jlh_score(fg_rate, bg_rate).alias("score")
    )
    return top_k(
        scored.where(F.col("score") > 0), [score_desc("score"), "term"], size, [by]
    )
