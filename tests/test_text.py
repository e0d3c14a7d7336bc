"""Test text analysis, search scoring and significant terms against hand-computed examples."""

from __future__ import annotations

import duckdb
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewloom.functions import porter
from reviewloom.functions.text import ENGLISH, PLAIN, tokenize
from reviewloom.operators.passages import mask_repeats
from reviewloom.plans import analysis, cohorts, language, search
from reviewloom.plans.text_index import index_documents
from reviewloom.queries.text import terms_sql
from reviewloom.schemas import DOCUMENTS, SEARCH_REQUESTS
from tests.helpers import assert_rows, document, rows, table

# Fully stemmed examples from Porter's paper, followed by domain terms and the three deviations from the paper.
STEMS = """
caresses caress, ponies poni, ties ti, caress caress, cats cat, feed feed, agreed agre, plastered plaster,
bled bled, motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, tanned tan,
falling fall, hissing hiss, fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat,
conditional condit, rational ration, digitizer digit, vietnamization vietnam, operator oper, feudalism feudal,
decisiveness decis, hopefulness hope, callousness callous, triplicate triplic, formative form, electrical electr,
goodness good, revival reviv, allowance allow, airliner airlin, gyroscopic gyroscop, replacement replac,
adjustment adjust, dependent depend, adoption adopt, communism commun, effective effect, probate probat,
rate rate, cease ceas, controll control, roll roll, generalizations gener, oscillators oscil, cement cement,
acne acn, breakouts breakout, hydrating hydrat, moisturizer moistur, sensitive sensit, irritation irrit,
irritated irrit, redness red, reaction reaction, drying dry, dried dri, dryness dryness, skin's skin',
as as, is is, possibly possibl, dermatology dermatolog
"""

SUFFIXES = [
    *porter.PLURAL_SUFFIXES,
    *porter.DOUBLE_SUFFIXES,
    *porter.DERIVATIONAL_SUFFIXES,
    *sorted(porter.RESIDUAL_SUFFIXES),
    "eed",
    "ed",
    "ing",
]
synthetic_words = st.builds(
    lambda base, suffixes: base + "".join(suffixes),
    st.text("abeilsttyyzwé1", min_size=1, max_size=6),
    st.lists(st.sampled_from([*SUFFIXES, "e", "y", "ll"]), max_size=2),
)


def documents(spark, *texts, **fields):
    return table(
        spark,
        DOCUMENTS,
        [
            document(i, review_text=text, **fields)
            for i, text in enumerate(texts, start=1)
        ],
    )


def test_known_stems():
    expected = dict(pair.split() for pair in STEMS.split(","))
    assert {word: porter.stem(word) for word in expected} == expected


@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(st.lists(synthetic_words, min_size=60, max_size=120))
def test_stemmer_matches_sql_implementation(words):
    query = terms_sql(
        f"SELECT 'review_text' AS search_field, '{' '.join(words)}' AS text"
    )
    sql_stems = dict(duckdb.sql(f"SELECT token, term FROM ({query})").fetchall())
    assert {token: porter.stem(token) for token in sql_stems} == sql_stems


def test_tokenize_handles_unicode(spark):
    texts = [
        "Don't.. a.b.c 1,000 x_y 'quoted'",
        "İSTANBUL ΟΔΟΣ Straße",
        "e\N{COMBINING ACUTE ACCENT}😀日本語 ½",
        "",
    ]
    actual = (
        documents(spark, *texts)
        .select("review_text", tokenize(F.col("review_text")))
        .collect()
    )
    word_pattern = r"[\p{L}\p{M}\p{N}_]+"
    assert dict(actual) == {
        text: regex.findall(f"{word_pattern}(?:['’.]{word_pattern})*", text.lower())
        for text in texts
    }


def test_stop_words_leave_gaps_in_positions(spark):
    docs_df = documents(spark, "The creams are NOT drying", None, "it is")
    assert_rows(
        analysis.analyze_text(docs_df),
        [(1, "review_text", 1, "cream"), (1, "review_text", 4, "dry")],
    )


def test_query_terms_use_field_analyzer(spark):
    assert ENGLISH.query_terms(spark, ["The Serums!", "of"]) == [["serum"], []]
    assert PLAIN.query_terms(spark, ["The Serums!"]) == [["the", "serums"]]


def test_long_text_is_analyzed_without_truncation(spark):
    docs_df = documents(spark, "a.b" * 50_000 + " filler" * 100_000 + " irritated")
    assert_rows(
        cohorts.cohort_members(docs_df, ["review_id"]), [("sensitive_reviews", 1, 1)]
    )


@pytest.mark.parametrize(
    ("query", "matched"),
    [("irritated", [1]), ("the", []), ("irr", []), ("oil irritant", [1, 3])],
)
def test_match_filter(spark, query, matched):
    docs_df = documents(spark, "No irritation", None, "oils")
    assert [row[0] for row in rows(cohorts.filter_by_query(docs_df, query))] == matched


def test_negation_scope_is_limited_to_nearby_words_in_same_clause(spark):
    negated = [
        "No stinging or redness.",
        "Didn’t irritate",
        "Lovely (zero irritation)",
        "Non-irritating",
    ]
    negated += [
        "Irritation-free formula",
        "It did not cause any stinging or redness",
        "Cheap but no redness",
    ]
    negated += [f"{'m' * 300_000}, redness-free"]
    affirmed = [
        "Not gentle, irritating",
        "No redness at first. Then redness!",
        "Casino redness",
        "Nothing but redness",
    ]
    affirmed += [
        "No scent but it gave me terrible redness",
        "I can't use it because it caused irritation",
    ]
    affirmed += [
        "I have never had such bad irritation",
        "Not only redness",
        "No idea why my face got this redness",
    ]
    for texts, is_negated in ((negated, True), (affirmed, False)):
        negations_df = cohorts.cohort_negations(
            documents(spark, *texts, "No scent", None)
        )
        assert [row[:3] for row in rows(negations_df)] == [
            ("sensitive_reviews", is_negated, len(texts))
        ]


@pytest.mark.parametrize("common_terms", [1, 100])
def test_index_entries(spark, common_terms):
    index = index_documents(
        documents(spark, "oil oils gel", "the oil", None), ["review_text"]
    )
    expected = [("oil", 1, 2, 3, 2), ("oil", 2, 1, 1, 2), ("gel", 1, 1, 3, 1)]
    assert_rows(index.entries(common_terms).drop("search_field"), expected)


def test_bm25_scores(spark):
    docs_df = documents(
        spark, "skin red", "skin skin oil gel", "oil gel mask", None, "the"
    )
    hits = rows(search.best_matches(docs_df, "skin"))
    assert hits == [
        (1, 2, pytest.approx(0.544215, abs=1e-6)),
        (2, 1, pytest.approx(0.590862, abs=1e-6)),
    ]
    doubled_scores = [(review_id, rank, 2 * score) for review_id, rank, score in hits]
    assert_rows(search.best_matches(docs_df, "skin skins"), doubled_scores)
    assert rows(search.ranked_search(docs_df, "the")) == []


def test_saved_searches_handle_queries_exceeding_max_filter_terms(spark):
    docs_df = documents(spark, "skin red", "skin skin oil gel", "oil gel mask")
    padding = " ".join(f"w{i}" for i in range(search.MAX_FILTER_TERMS))
    requests_df = table(
        spark,
        SEARCH_REQUESTS,
        [(7, "review_text", f"skin {padding}", None, None, None)],
    )
    assert_rows(
        search.SavedSearches(requests_df).search(docs_df).drop("request_id"),
        rows(search.best_matches(docs_df, "skin")),
    )


def test_significant_terms_require_at_least_three_documents(spark):
    low_rating_texts = ["sting"] * 4 + ["rash"] * 2 + [None] * 4
    records = [
        document(i, rating=1, review_text=text)
        for i, text in enumerate(low_rating_texts)
    ]
    records += [
        document(100 + i, rating=3, review_text="fine" if i else "sting")
        for i in range(90)
    ]
    terms_df = language.significant_terms(table(spark, DOCUMENTS, records))
    assert_rows(terms_df, [("low_rating_reviews", "sting", 4, 5, 2.8, 1)])


def test_boilerplate_is_significant_only_without_deduplication(spark):
    records = [
        document(
            i, rating=5 if i < 4 else 3, review_text="b c d e f g" if i < 4 else "x"
        )
        for i in range(9)
    ]
    docs_df = table(spark, DOCUMENTS, records)
    assert language.significant_terms(docs_df).count() == 0
    assert language.significant_terms(docs_df, ignore_repeats=False).count() == 6


def test_masks_repeated_term_sequences(spark):
    cases = [
        ("low", "abcdef", "abcdef"),
        ("low", "xabcdefy", "xy"),
        ("low", "abcdez", "abcdez"),
        ("high", "abcdef", "abcdef"),
        ("high", "qqqqqqqq", "q"),
        ("low", "bcdefy", ""),
        ("low", "", ""),
    ]
    records = [
        (doc_id, bucket, list(terms)) for doc_id, (bucket, terms, _) in enumerate(cases)
    ]
    masked_df = mask_repeats(
        table(spark, "id long, bucket string, terms array<string>", records),
        "id",
        ["bucket"],
    )
    assert ["".join(row.kept) for row in masked_df.orderBy("id").collect()] == [
        expected for _, _, expected in cases
    ]


def test_large_result_size_does_not_disable_top_k_pruning_for_other_requests(
    spark, as_if_large
):
    docs_df = documents(spark, *(f"oil {'gel ' * count}" for count in range(30)))
    base_request = {"search_field": "review_text", "query_text": "oil"}
    requests = [
        {"request_id": size, "result_size": size, **base_request}
        for size in (2, 10**9, 10**9 + 1)
    ]
    hits_df = search.SavedSearches(table(spark, SEARCH_REQUESTS, requests)).search(
        docs_df
    )
    assert (
        "row_number(), 2, Partial"
        in hits_df._jdf.queryExecution().executedPlan().toString()
    )
    expected = [
        (size, rank, rank)
        for size in (2, 10**9, 10**9 + 1)
        for rank in range(1, min(size, 30) + 1)
    ]
    assert_rows(hits_df.drop("score"), expected)


def test_mask_repeats_keeps_first_occurrence_across_int64_id_range(spark):
    doc_ids = [2**63 - 1, 0, -1, -(2**63) + 1, -(2**63)]
    docs_df = table(
        spark,
        "id long, terms array<string>",
        [(doc_id, [str(doc_id), *"abab"]) for doc_id in doc_ids],
    )
    expected = [(doc_id, [str(doc_id)]) for doc_id in doc_ids[:-1]] + [
        (doc_ids[-1], [str(doc_ids[-1]), "a", "b"])
    ]
    assert_rows(mask_repeats(docs_df, "id", run_length=2).drop("terms"), expected)
