"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from tests.helpers import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' intermediate columns, used to test for column name collisions.
INTERNAL_COLUMN_NAMES = [
    "key",
    "found",
    "value",
    "spans",
    "root",
    "piece",
    "copy",
    "unit",
    "rank",
    "label",
    "text_hash",
    "a.b",
]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(rng, num_words, vocab_size=500):
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edge_case_texts():
    """Return (id, text) pairs covering nulls, blanks, duplicate texts and ids, unusual characters and very long text."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (5, "the same id with another text"),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "İstanbul ÉCOLE 漢字 😀 no break \x00 nul\x1cseparator"),
        (2**63 - 1, f"{generate_text(rng, 60_000)}\n{duplicate_text}"),
        (6, "x" * 20_000),
    ]


def make_corpus(spark, texts):
    return table(spark, "doc_id long, text string", texts)


def with_colliding_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def assert_colliding_columns_preserved(rows):
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
