"""Ranking scores and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 6


def score_desc(score: Column | str) -> Column:
    """Return a descending, nulls-last sort expression. Scores are rounded so floating-point error cannot break ties."""
    return F.round(score, RANKING_DECIMALS).desc_nulls_last()


def reliability_score(mean_rating: Column, review_count: Column) -> Column:
    """Weight the mean rating by the log-scaled review count."""
    return mean_rating * F.log10(review_count + 1)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson (1927) score interval for a proportion, or null for zero trials."""
    n = F.nullif(trials.cast("double"), F.lit(0.0))
    p = successes / n
    return (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (
        1 + z * z / n
    )


def inverse_document_frequency(doc_freq: Column, doc_count: Column) -> Column:
    """Return the BM25 IDF of a term that appears in `doc_freq` of `doc_count` documents. Always positive."""
    return F.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_term_frequency(
    term_freq: Column,
    doc_length: Column,
    avg_doc_length: Column,
    k1: float = 1.2,
    b: float = 0.75,
) -> Column:
    """Return the BM25 term frequency component for one document (Robertson and Zaragoza, 2009)."""
    return (
        (k1 + 1)
        * term_freq
        / (term_freq + k1 * (1 - b + b * doc_length / avg_doc_length))
    )


def jlh_score(foreground_rate: Column, background_rate: Column) -> Column:
    """Return a term's JLH significance score: the absolute change in its document rate times the relative change."""
    return (foreground_rate - background_rate) * foreground_rate / background_rate


def percent_label(rate: Column, missing: str = "N/A") -> Column:
    """Format a rate as a percentage with one decimal place, rounding the exact binary value half to even."""
    return F.coalesce(
        F.concat(
            F.call_function("format_number", rate * 100, F.lit("0.0")), F.lit("%")
        ),
        F.lit(missing),
    )
