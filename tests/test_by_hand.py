"""Tests against hand-computed results on a small synthetic dataset, covering thresholds, nulls and a duplicate product."""

from __future__ import annotations

import math
from datetime import date

import pytest

from reviewloom.plans import (
    cleaning,
    ingredients,
    language,
    products,
    profile,
    quality,
    segments,
)
from reviewloom.plans.search import SavedSearches
from reviewloom.schemas import DOCUMENTS, RAW_PRODUCTS, RAW_REVIEWS, SEARCH_REQUESTS
from tests.helpers import assert_rows, document, table

# Product A is duplicated, C has no reviews, and X is not in the catalogue. Review 2 was loaded twice and reposted as review 3.
PRODUCT_FIELDS = "product_id brand_name primary_category secondary_category price_usd loves_count ingredients highlights"
PRODUCTS = [
    (
        "A",
        "Acme",
        "Skincare",
        "Masks",
        "25",
        "10",
        "['Water, Oil, water']",
        "['Vegan']",
    ),
    (
        "A",
        "Acme",
        "Skincare",
        "Masks",
        "25",
        "30",
        "['Water, Oil, water']",
        "['Vegan']",
    ),
    ("B", None, "Skincare", None, "24.99", None, "Water", "['Vegan', 'Clean']"),
    ("C", "Cleo", "Skincare", "Masks", "$9", "1.5", None, None),
    (" ", "Gone", "Hair", None, "1", "1", None, None),
]
REVIEW_FIELDS = "product_id rating is_recommended skin_type total_feedback_count total_pos_feedback_count submission_time"
REVIEWS = [
    (1, "A", "5", "0", "Dry", "4", "3", "2020-01-01"),
    (2, "A", "4.9", "1", "dry", "0", "0", "2020-02-30"),
    (2, "A", "4.9", "1", "dry", "0", "0", "2020-02-30"),
    (3, "A", "4", "1", "dry", "0", "0", "2020-02-30"),
    (4, "B", "2", "1", "dry", None, None, None),
    (5, "B", "n/a", None, None, None, None, "2019-12-31"),
    (6, "X", "3", None, "oily", None, None, None),
    (7, None, "1", "0", "oily", None, None, "1999-01-01"),
]


def staged(fields, values):
    return {
        f"{name}_raw": value for name, value in zip(fields.split(), values, strict=True)
    }


@pytest.fixture(scope="module")
def raw_reviews(spark):
    brands = {1: "Acme", 3: "Old Acme", 6: "Unlisted"}
    records = [
        {
            "source_file": "f",
            "source_row_number": str(n),
            "brand_name_raw": brands.get(n),
            **staged(REVIEW_FIELDS, row),
        }
        for n, *row in REVIEWS
    ]
    return table(spark, RAW_REVIEWS, records)


@pytest.fixture(scope="module")
def raw_products(spark):
    return table(spark, RAW_PRODUCTS, [staged(PRODUCT_FIELDS, row) for row in PRODUCTS])


@pytest.fixture(scope="module")
def reviews(raw_reviews):
    return cleaning.typed_reviews(raw_reviews)


@pytest.fixture(scope="module")
def catalogue(raw_products):
    return cleaning.clean_products(raw_products)


@pytest.fixture(scope="module")
def mentions(catalogue):
    return cleaning.ingredient_terms(catalogue)


@pytest.fixture(scope="module")
def docs(spark):
    column_names = "product_id brand_name secondary_category rating review_text total_pos_feedback_count total_feedback_count"
    records = [
        (date(2020, 1, 31), "A", "Acme", "Masks", 1, "rash smell", 1, 1),
        (date(2020, 1, 1), "A", "Acme", "Masks", 2, "rash", 9, 10),
        (date(2020, 3, 1), "A", "Acme", "Masks", 2, "rash smell", 9, 10),
        (date(2020, 4, 1), "A", "Acme", "Masks", None, "rash", 50, 50),
        (None, "B", None, None, 1, "smell", 3, 2),
        (None, "B", None, None, 4, "rash", 1, 1),
        (None, "B", None, None, 5, None, 7, 7),
    ]
    doc_fields = [
        {"submission_time": day, **dict(zip(column_names.split(), row))}
        for day, *row in records
    ]
    return table(
        spark,
        DOCUMENTS,
        [
            document(review_id, **row)
            for review_id, row in enumerate(doc_fields, start=1)
        ],
    )


def test_duplicate_review_count_and_groups(reviews, raw_reviews):
    assert_rows(quality.duplicate_review_count(reviews), [(2,)])
    assert_rows(quality.duplicate_review_groups(raw_reviews), [(2, 4, "A", 3, 2)])


def test_rating_noise_and_missingness(reviews):
    assert_rows(quality.rating_noise(reviews), [(7, 1, 4, 1, 1, 1)])
    missingness_df = quality.missingness(
        reviews, ["is_recommended", "skin_type", "eye_color"]
    )
    assert_rows(
        missingness_df,
        [("is_recommended", 2, 7), ("skin_type", 1, 7), ("eye_color", 7, 7)],
    )


def test_cleaning_losses(raw_reviews, raw_products):
    losses_df = quality.cleaning_losses(raw_reviews, raw_products).where(
        "intact_values > 0 AND column_name NOT LIKE 't%'"
    )
    expected = [
        ("raw_reviews", "rating_raw", 1, 0, 1, 2, 4),
        ("raw_reviews", "is_recommended_raw", 1, 2, 0, 0, 5),
        ("raw_products", "price_usd_raw", 1, 0, 1, 0, 3),
        ("raw_products", "loves_count_raw", 1, 1, 0, 1, 2),
    ]
    assert_rows(losses_df, expected)


def test_join_checks_report_unmatched_rows_and_fan_out(reviews, raw_reviews, catalogue):
    expected_issues = [
        ("A", "repeated", 4, 2, 8),
        ("C", "unreviewed", 0, 1, 0),
        ("X", "orphan", 1, 0, 0),
    ]
    assert_rows(quality.join_integrity(reviews, catalogue), expected_issues)
    expected_counts = [
        (None, 1, 0, 0, 1, 1),
        (2, 1, 0, 0, 1, 1),
        (3, 1, 1, 0, 0, 0),
        (4, 3, 0, 3, 0, 6),
        (5, 1, 0, 0, 1, 2),
    ]
    assert_rows(quality.rating_reconciliation(reviews, catalogue), expected_counts)
    assert_rows(
        quality.catalogue_mismatches(raw_reviews, catalogue), [("A", 4, 0, 1, 0)]
    )


def test_delivery_drift(spark, reviews):
    skin_types = ("dry", "DRY", "wet", "")
    records = [
        {"source_file": "new", "product_id_raw": "A", "skin_type_raw": skin_type}
        for skin_type in skin_types
    ]
    incoming_df = table(spark, RAW_REVIEWS, records)
    distance = ((5 / 7 - 2 / 4) + 1 / 4 + (1 / 4 - 1 / 7) + 1 / 7) / 2
    expected = ("new", "skin_type", 4, 0.25)
    assert_rows(
        quality.delivery_drift(incoming_df, reviews, ["skin_type"]),
        [(*expected, 1 / 7, 1, distance)],
    )
    assert_rows(
        quality.delivery_drift(incoming_df, reviews.limit(0), ["skin_type"]),
        [(*expected, None, 4, None)],
    )


def test_dataset_profile(reviews, catalogue):
    assert_rows(
        profile.dataset_profile(reviews, catalogue),
        [(7, 3, 4, 4, 2, 2, "2019-12-31", "2020-02-30", 1)],
    )


def test_duplicate_product_double_counts_reviews_towards_min_reviews(
    reviews, catalogue
):
    product_a = (1, "A", None, "Acme", "Masks", 8, 4.25, 0.75, 4.25 * math.log10(9))
    product_b = (2, "B", None, None, None, 2, 2.0, 1.0, 2 * math.log10(3))
    for min_reviews, expected in [
        (2, [product_a, product_b]),
        (8, [product_a]),
        (9, []),
    ]:
        assert_rows(
            products.top_products(reviews, catalogue, min_reviews=min_reviews), expected
        )


def test_scorecards_and_price_bands(reviews, catalogue, mentions):
    columns = [
        "product_id",
        "review_count",
        "mean_rating",
        "contradictory_reviews",
        "ingredient_count",
    ]
    expected_scorecards = [
        ("A", 4, 4.25, 1, 2),
        ("A", 4, 4.25, 1, 2),
        ("B", 2, 2.0, 1, 1),
        ("C", 0, None, 0, 0),
    ]
    assert_rows(
        products.product_scorecard(reviews, catalogue, mentions).select(columns),
        expected_scorecards,
    )
    expected_bands = [
        ("Masks", 25.0, 2, 20.0, 8, 4.25),
        (None, 0.0, 1, None, 2, 2.0),
        ("Masks", None, 1, 1.0, 0, None),
    ]
    assert_rows(products.price_popularity(reviews, catalogue), expected_bands)


def test_segment_profile_and_rate_matrix(reviews, catalogue):
    masks_row = ("dry", "Masks", 8, 4.25, 0.75, 0.75, 1)
    assert_rows(
        segments.segment_profile(reviews, catalogue, min_reviews=8), [masks_row]
    )
    all_segments_df = segments.segment_profile(reviews, catalogue, min_reviews=1)
    assert_rows(
        all_segments_df,
        [
            masks_row,
            ("dry", None, 1, 2.0, 1.0, None, 2),
            ("unknown", None, 1, None, None, None, 1),
        ],
    )
    assert_rows(
        segments.rate_matrix(all_segments_df, ["dry", "unknown"]),
        [("Masks", 0.75, None, 1)],
    )


def test_ingredient_outcomes(reviews, mentions):
    # The join fans out: product A's four reviews are counted once per mention (four for water, two for oil).
    water = ("water", 2, 18, 70 / 17, 13 / 17, 16, 1, 1)
    oil = ("oil", 1, 8, 4.25, 0.75, 8, 0, 2)
    assert_rows(
        ingredients.ingredient_outcomes(mentions, reviews, min_reviews=8), [water, oil]
    )
    assert_rows(
        ingredients.ingredient_outcomes(mentions, reviews, min_reviews=9), [water]
    )
    by_skin_type_df = ingredients.ingredient_outcomes_by_skin_type(
        mentions, reviews, min_reviews=5
    )
    assert_rows(by_skin_type_df, [("water", "dry", 2, 5, 3.8, 0.8, 3.8)])
    assert_rows(
        ingredients.ingredient_pair_outcomes(mentions, reviews, 1, 4),
        [("oil", "water", 1, 4, 4.25, 0.75)],
    )
    assert_rows(ingredients.ingredient_pair_outcomes(mentions, reviews, 2, 4), [])


def test_highlight_outcomes(reviews, catalogue):
    outcomes_df = segments.outcomes_by_skin_type(
        cleaning.highlight_tags(catalogue), "highlight", reviews, min_reviews=5
    )
    assert_rows(outcomes_df, [("Vegan", "dry", 2, 5, 3.8, 0.8, 3.8)])


def test_category_rollup_and_monthly_rating_trend(docs):
    rollup_df = products.category_rollup(docs).where("depth IN (0, 2)")
    columns = [
        "depth",
        "secondary_category",
        "doc_count",
        "product_count",
        "mean_rating",
    ]
    assert_rows(
        rollup_df.select(columns),
        [(0, None, 7, 2, 2.5), (2, "Masks", 4, 1, 5 / 3), (2, None, 3, 1, 10 / 3)],
    )
    expected_trend = [
        ("A", date(2020, 1, 1), 2, 1.5, 2, 1.5, 1.5 * math.log10(3)),
        ("A", date(2020, 3, 1), 1, 2.0, 3, 5 / 3, 5 / 3 * math.log10(4)),
        ("A", date(2020, 4, 1), 1, None, 4, 5 / 3, 5 / 3 * math.log10(5)),
    ]
    assert_rows(products.monthly_rating_trend(docs), expected_trend)


def test_helpful_reviews_rank_nine_of_ten_votes_above_one_of_one(docs):
    select_exprs = [
        "product_id",
        "side",
        "candidate_count",
        "review_id",
        "round(score, 4)",
    ]
    most_helpful_df = products.helpful_reviews(docs).selectExpr(select_exprs)
    assert_rows(
        most_helpful_df,
        [("A", "critical", 3, 2, 0.5958), ("B", "favourable", 1, 6, 0.2065)],
    )


def test_saved_search_stats(spark, docs):
    requests = [
        (1, "review_text", "rashes smell", None, 2, 4),
        (2, "review_text", "rash", 1, None, None),
    ]
    searches = SavedSearches(
        table(spark, SEARCH_REQUESTS, [*requests, (3, None, "rash", None, None, None)])
    )
    expected = [
        (1, 3, 8 / 3, None, "Masks", 2),
        (2, 5, 2.25, None, "Masks", 4),
        (3, 0, None, None, None, 0),
    ]
    assert_rows(searches.stats(docs), expected)


def test_complaint_terms_require_at_least_three_reviews(docs):
    # "rash" appears in all three Acme complaints and three of four overall; "smell" appears in only two Acme complaints.
    assert_rows(
        language.brand_complaint_terms(docs),
        [("Acme", "rash", 3, 3, (1 - 0.75) / 0.75, 1)],
    )
