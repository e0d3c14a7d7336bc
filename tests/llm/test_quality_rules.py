"""Test text statistics against a pure Python reference, and test the quality rules learned from them."""

from __future__ import annotations

import random
from collections import Counter

from reviewloom.llm.decision_lists import Threshold, learn_rules
from reviewloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.helpers import table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    generate_text,
    split,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_python_reference(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "b",
        "a b c d",
        "\n",
        "\n \n",
        "#<é>",
        "😀\r",
        "one two three four five six seven eight",
    ]
    texts = edge_case_texts() + [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(300)
    ]
    result_df = apply_quality_rules(
        with_colliding_columns(make_corpus(spark, texts)).repartition(2), []
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_counts(row.text)
        assert [row[name] for name in COUNT_COLUMNS] == expected
        assert (
            row.base_failed
            == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
            != row.kept
        )
    assert_colliding_columns_preserved(rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_sequential_covering_recovers_a_noisy_disjunction_of_conjunctions():
    rng = random.Random(9)

    def get_true_label(row):
        return row["x"] > 0.9 or (row["y"] <= 0.3 and row["z"] > 0.5)

    def predict(row):
        return any(
            all(
                (row[condition.feature] > condition.value) == condition.above
                for condition in rule
            )
            for rule in rules
        )

    rows = [{name: rng.random() for name in "xyzw"} for _ in range(4000)]
    noisy_labels = [get_true_label(row) != (rng.random() < 0.03) for row in rows[:2000]]
    rules = learn_rules(
        {name: [row[name] for row in rows[:2000]] for name in "xyzw"}, noisy_labels
    )
    assert len(rules) <= 6
    assert sum(predict(row) == get_true_label(row) for row in rows[2000:]) > 0.98 * 2000


def test_learned_rules_match_quality_labels(spark):
    rng = random.Random(10)
    texts = [
        (n, generate_text(rng, 60).upper() if n % 4 == 0 else generate_text(rng, 60))
        for n in range(120)
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(60)] + [(None, 0), (61, None), (0, 0)],
    )
    docs_df = with_colliding_columns(make_corpus(spark, texts))
    rules = learn_quality_rules(docs_df, labels_df)
    assert [[condition.feature for condition in rule] for rule in rules] == [
        ["capital_share"]
    ]
    assert all(
        row.kept == (row.doc_id % 4 > 0)
        for row in apply_quality_rules(docs_df, rules).collect()
    )


def test_rejection_reason_is_first_matching_rule(spark):
    rules = [
        (Threshold("words", True, 40),),
        (Threshold("words", True, 25), Threshold("digit_share", False, 0.9)),
    ]
    docs_df = make_corpus(
        spark, [(n, generate_text(random.Random(n), n)) for n in (5, 25, 30, 50)]
    )
    reasons = [row.rejected_by for row in apply_quality_rules(docs_df, rules).collect()]
    assert reasons == [
        "too short",
        None,
        "words > 25 and digit_share <= 0.9",
        "words > 40",
    ]


def test_handles_empty_corpus(spark):
    docs_df = make_corpus(spark, [])
    assert learn_quality_rules(docs_df, table(spark, LABELS_SCHEMA, [(1, 0)])) == []
    assert apply_quality_rules(docs_df, []).collect() == []
