"""Quality filtering with interpretable rules over text statistics, learned from labelled documents.

Statistics and rules are row-level built-in Spark expressions, so applying them is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.decision_lists import Rule, first_matching_rule, learn_rules
from reviewloom.llm.samples import sample_labelled_documents
from reviewloom.llm.tables import WORD_PATTERN, with_derived_columns, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LABELLED_ROWS = 10_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Referencing it inside a lambda would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by `REPEAT_WINDOW`-word n-grams that occur more than once in the text."""
    starts = F.when(
        F.size(tokens) >= REPEAT_WINDOW,
        F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW),
    )
    all_ngrams = F.transform(
        starts,
        lambda start: F.array_join(F.slice(tokens, start + 1, REPEAT_WINDOW), " "),
    )

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        deltas = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(deltas, F.lit(0), lambda total, count: total + count)

    def count_repeated(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            _bind_once(_bind_once(F.sort_array(indexed), find_repeats), count_covered),
        ).otherwise(0)

    return _bind_once(all_ngrams, count_repeated)


def text_counts(text: Column) -> Column:
    """Return a struct of `COUNT_COLUMNS` and the other counts used by the features. Null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))

    def count_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
        )

    def build_counts(tokens: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
            "n_stops": count_chars("[.!?]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        words(text),
        lambda tokens: _bind_once(
            content_lines, lambda lines: build_counts(tokens, lines)
        ),
    )


def build_quality_features(counts: Column) -> dict[str, Column]:
    """Return the feature expressions available to rules, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _base_failure_reason(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return F.when(counts["n_words"] < MIN_WORDS, "too short").when(
        too_repetitive, "too repetitive"
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled_rows: int = MAX_LABELLED_ROWS,
) -> list[Rule]:
    """Learn rules that reject documents whose `label_col` is 0, training on those that pass the base checks.

    Rules are fitted on the statistics of at most `max_labelled_rows` labelled documents. Null ids and labels are
    ignored, and duplicate texts count once. Returns no rules unless both classes are present.
    """
    examples = sample_labelled_documents(docs, labels, label_col, max_labelled_rows)
    counts_df = examples.select(
        "label", text_counts(F.col("text")).alias("counts")
    ).distinct()
    features = build_quality_features(F.col("counts"))
    rows = (
        counts_df.orderBy(F.xxhash64("counts"), "label")
        .limit(max_labelled_rows)
        .withColumns({"failure": _base_failure_reason(F.col("counts")), **features})
        .collect()
    )
    rows = [row for row in rows if row.failure is None]
    return learn_rules(
        {name: [row[name] for row in rows] for name in features},
        [row.label == 0 for row in rows],
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `COUNT_COLUMNS` for each full text, `base_failed`, `kept`, and `rejected_by` (a readable reason, or null).

    The counts cover words, characters in words, the symbols `#*$%&|<>`, duplicates of earlier lines that contain a
    word, and words in repeated 8-grams. A text fails the base checks if it has fewer than 20 words or more than 30% of
    them are in repeated 8-grams. Otherwise the first matching rule, if any, rejects it.

    Null or empty text has all-zero counts and is rejected as too short. Rows are evaluated independently, so duplicate
    rows get the same result. Empty input returns no rows.
    """

    def build_output_columns(counts: Column) -> dict[str, Column]:
        failure = _base_failure_reason(counts)
        reason = F.coalesce(
            failure, first_matching_rule(rules, build_quality_features(counts))
        )
        count_cols = {name: counts[name] for name in COUNT_COLUMNS}
        return {
            **count_cols,
            "base_failed": failure.isNotNull(),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }

    return with_derived_columns(docs, text_counts(F.col("text")), build_output_columns)
