"""Convert text to search terms: tokenize, lowercase, remove stop words and stem.

Each text is processed as an array within its row, so analysis needs no shuffle. Only stemming runs outside
the JVM. Joining tokens to a stem lookup table would shuffle the whole corpus on its most skewed key, and
higher-order array functions, which Spark interprets, are several times slower than Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reviewloom.functions import porter

# Pickle the stemmer by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(porter)

# Runs of letters, marks, numbers and underscores, joined by single apostrophes or periods.
TOKEN = r"[\p{L}\p{M}\p{N}_]++(?:['’.][\p{L}\p{M}\p{N}_]++)*+"

# The standard English stop word list used by search engines.
ENGLISH_STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "but",
    "by",
    "for",
    "if",
    "in",
    "into",
    "is",
    "it",
    "no",
    "not",
    "of",
    "on",
    "or",
    "such",
    "that",
    "the",
    "their",
    "then",
    "there",
    "these",
    "they",
    "this",
    "to",
    "was",
    "will",
    "with",
)

MAX_KEYWORD_LENGTH = 256


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order. Null input returns an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)


def remove_stop_words(
    tokens: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words from a token array, preserving order."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def stem_tokens(tokens: Column) -> Column:
    """Stem each token in an array. Null tokens stay null."""
    return F.arrow_udf(porter.stem_lists, ArrayType(StringType()))(tokens)


def keyword_value(text: Column, max_length: int = MAX_KEYWORD_LENGTH) -> Column:
    """Return the text unchanged as an exact-match keyword, or null if it exceeds `max_length`."""
    return F.when(F.length(text) <= max_length, text)


@dataclass(frozen=True)
class Analyzer:
    """Text analysis chain that converts a field, and queries on that field, into terms."""

    stop_words: tuple[str, ...] = ()
    stemmed: bool = False

    def words(self, text: Column) -> Column:
        """Tokenize the text and remove stop words, without stemming."""
        return remove_stop_words(tokenize(text), self.stop_words)

    def terms(self, text: Column) -> Column:
        """Return the text's terms, preserving order and duplicates."""
        return self._stem(self.words(text))

    def positioned_terms(self, text: Column) -> Column:
        """Return the text's terms, replacing stop words with null to preserve token positions."""
        return self._stem(
            F.transform(
                tokenize(text),
                lambda token: F.when(~token.isin(*self.stop_words), token),
            )
        )

    def query_terms(
        self, spark: SparkSession, queries: Sequence[str]
    ) -> list[list[str]]:
        """Return the terms of each query in a small batch, for use as literals in a plan."""
        tokenized_queries = (
            spark.sql("VALUES (1)")
            .select(F.transform(F.lit(list(queries)), self.words))
            .first()[0]
        )
        return [
            [porter.stem(word) if self.stemmed else word for word in query]
            for query in tokenized_queries
        ]

    def _stem(self, tokens: Column) -> Column:
        return stem_tokens(tokens) if self.stemmed else tokens


ENGLISH = Analyzer(ENGLISH_STOP_WORDS, stemmed=True)
PLAIN = Analyzer()
