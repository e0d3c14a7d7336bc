"""Tests for the clause grammar and toxicity model training. All abusive sentences are synthetic test data."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest

from reviewloom.llm.clause_grammar import PATTERNS, WordFlag, WordClass, match_clause
from reviewloom.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    ToxicityModel,
    learn_toxicity,
    score_toxicity,
)
from tests.helpers import table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    with_colliding_columns,
)

LABELS = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("Idiots and morons everywhere", True),
        ("I will kill you", True),
        ("I'm going to hurt your family", True),
        ("I am not angry but you are a moron", True),
        ("She said so. You are an idiot.", True),
        ("No, you idiot!", True),
        ("If not — I will hurt you", True),
        ("I said you are an idiot", True),
        ("I've told you I will kill you", True),
        ("She claimed I said you are an idiot", False),
        ("No, you are not an idiot", False),
        ("You are not an idiot.", False),
        ("You aren't a loser", False),
        ("I will never hurt you", False),
        ("He said you are an idiot", False),
        ('The note read "I will kill you"', False),
        ("The frost will kill the roses. You should cover them.", False),
        ("The Idiot is a novel", False),
    ],
)
def test_toxicity_depends_on_clause_context(text, toxic):
    assert (ToxicityModel().score(pa.array([text]))[0].as_py() >= THRESHOLD) == toxic


def test_match_clause_returns_all_matching_patterns():
    clause = [
        WordClass[name]
        for name in "INSULT NEGATION INTENT VIOLENCE TARGET CONTRAST REPORT INSULT".split()
    ]
    expected = [
        WordFlag.INSULT,
        WordFlag.THREAT | WordFlag.AIMED | WordFlag.NEGATED,
        WordFlag.INSULT | WordFlag.AIMED | WordFlag.REPORTED,
    ]
    assert [PATTERNS[pattern_id] for _, pattern_id in match_clause(clause)] == expected


def test_learns_insult_stem_but_not_cooccurring_words(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(80)]

    def make_text(num_insults):
        return " ".join(
            rng.choices(vocabulary, k=30)
            + [f"grolk{rng.choice(vocabulary)}" for _ in range(num_insults)]
        )

    texts = [
        make_text(3) + " bystander" * (n % 12 == 0) if n % 4 == 0 else make_text(0)
        for n in range(200)
    ]
    labels_df = table(
        spark,
        LABELS,
        [(n, int(n % 4 == 0)) for n in range(200)] + [(None, 1), (1, None), (0, 1)],
    )
    model = learn_toxicity(
        with_colliding_columns(make_corpus(spark, enumerate(texts))), labels_df
    )
    eval_texts = [
        "grolkish grolkery",
        "a bystander, a bystander, a bystander",
        make_text(0),
        "you are not grolkish",
    ]
    assert [
        score >= THRESHOLD for score in model.score(pa.array(eval_texts)).to_pylist()
    ] == [True, False, False, False]


def test_learns_word_that_is_prefix_of_known_insult(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(80)]
    texts = [
        " ".join(rng.sample(rng.choices(vocabulary, k=28) + ["grolk"] * 2, 30))
        for _ in range(50)
    ]
    texts += [" ".join(rng.choices(vocabulary, k=30)) for _ in range(150)]
    labels_df = table(spark, LABELS, [(n, int(n < 50)) for n in range(200)])
    model = learn_toxicity(
        make_corpus(spark, enumerate(texts)),
        labels_df,
        lexicon=Lexicon({"grolkbag": WordClass.INSULT}),
    )
    eval_texts = ["grolk grolk", "grolk grolkbag", "grolkery grolkery"]
    assert [
        score >= THRESHOLD for score in model.score(pa.array(eval_texts)).to_pylist()
    ] == [True, True, False]


def test_learns_all_interchangeable_insults(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(80)]
    insults = ["blarg", "drubb", "grolk", "krung", "snarg", "vorch", "zlug"]
    texts = [
        " ".join(rng.sample(rng.choices(vocabulary, k=30) + rng.sample(insults, 5), 35))
        for _ in range(50)
    ]
    texts += [" ".join(rng.choices(vocabulary, k=35)) for _ in range(150)]
    labels_df = table(spark, LABELS, [(n, int(n < 50)) for n in range(200)])
    assert (
        sorted(
            learn_toxicity(
                make_corpus(spark, enumerate(texts)), labels_df
            ).lexicon.innocent
        )
        == insults
    )


def test_edge_case_rows_with_empty_labels(spark):
    texts = [*edge_case_texts(), (9, "calm words " * 100_000 + "you idiot")]
    docs_df = with_colliding_columns(make_corpus(spark, texts))
    model = learn_toxicity(docs_df, table(spark, LABELS, []))
    rows = score_toxicity(docs_df, model).collect()
    assert [row.doc_id for row in rows if row.toxicity >= THRESHOLD] == [9]
    assert len(rows) == len(texts) and all(0 < row.toxicity < 1 for row in rows)
    assert_colliding_columns_preserved(rows)
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_word_with_benign_uses_is_downweighted_in_long_text():
    model = ToxicityModel(
        Lexicon(
            {"grolk": WordClass.INSULT, "snarg": WordClass.INSULT},
            innocent={"snarg": 1e-5},
        )
    )
    texts = [
        f"{word} {word}{padding}"
        for padding in ("", " calm" * 10_000)
        for word in ("grolk", "snarg")
    ]
    assert [
        score >= THRESHOLD for score in model.score(pa.array(texts)).to_pylist()
    ] == [True, True, True, False]
