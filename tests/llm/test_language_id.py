"""Test language identification on handwritten and held-out texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewloom.llm.language_id import identify_languages, fit_language_profiles
from reviewloom.llm.samples import sample_balanced_texts
from tests.helpers import table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    generate_text,
    with_colliding_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    examples = [
        (
            1,
            "The children are walking through the garden and thinking of nothing. Zeitung!",
            "en",
        ),
        (
            2,
            "Die Kinder gehen durch den Garten und denken an die Wohnung, die Leitung und die Rechnung.",
            "de",
        ),
        (3, "Дети гуляют в саду", "ru"),
        (None, None, "fr"),
        (5, "the the the", None),
    ]
    return fit_language_profiles(
        with_colliding_columns(table(spark, LABELLED_SCHEMA, examples))
    )


def test_prefers_known_words_and_backs_off_to_ngrams(spark, profiles):
    cases = {
        "THE GARDEN": "en",
        "die kinder": "de",
        "zeitung": "en",
        "ordnung": "de",
        "talking, drinking": "en",
        "гулял": "ru",
        "123 !?": "und",
    }
    rows = identify_languages(make_corpus(spark, enumerate(cases)), profiles).collect()
    assert {row.text: row.lang_pred for row in rows} == cases
    assert profiles.languages == ["de", "en", "ru"]


def test_handles_edge_case_rows(spark, profiles):
    texts = [*edge_case_texts(), (7, "漢字")]
    rows = identify_languages(
        with_colliding_columns(make_corpus(spark, texts)), profiles
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letters
        assert 1 / 3 <= row.lang_score <= 1 if has_letters else row.lang_score == 0
    assert_colliding_columns_preserved(rows)
    assert identify_languages(make_corpus(spark, []), profiles).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    (row,) = identify_languages(
        make_corpus(spark, [(1, "words")]),
        fit_language_profiles(table(spark, LABELLED_SCHEMA, [])),
    ).collect()
    assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    rng = random.Random(2)
    records = [
        (n, generate_text(rng, 20), "rare" if n < 5 else "common") for n in range(3000)
    ]
    sample_df = sample_balanced_texts(
        table(spark, "doc_id long, text string, label string", records), 20_000
    )
    label_sizes = {
        row[0]: row[1:]
        for row in sample_df.groupBy("label")
        .agg(F.count("*"), F.sum(F.length("text")))
        .collect()
    }
    assert label_sizes["rare"][0] == 5 and 8000 < label_sizes["common"][1] <= 10_000
