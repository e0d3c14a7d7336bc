"""Test that reports share input scans and match the results of each standalone analysis. Reviews are synthetic."""

from __future__ import annotations

from itertools import product

import pytest

from reviewloom.jobs import reports
from reviewloom.plans import (
    cohorts,
    facets,
    ingredients,
    language,
    profile,
    quality,
    segments,
)
from reviewloom.plans.cleaning import ingredient_terms
from reviewloom.plans.products import top_products
from reviewloom.schemas import DOCUMENTS, PRODUCTS, REVIEWS
from tests.helpers import assert_rows, document, rows, table, with_read_counter

TEXTS = {1: "acne and redness", 5: "hydrating for dry skin", 2**31 - 1: ""}
EDGE_CASE_FIELDS = product(
    ["P1", "P1", "P2", "P9", None],
    [1, 5, 5, 2**31 - 1, None],
    [0, 1, None],
    ["dry", "dry", None],
)
EDGE_CASE_REVIEWS = [
    document(
        i,
        product_id=product_id,
        rating=rating,
        is_recommended=flag,
        skin_type=skin_type,
        review_text=TEXTS.get(rating),
    )
    for i, (product_id, rating, flag, skin_type) in enumerate(EDGE_CASE_FIELDS)
]

pytestmark = pytest.mark.parametrize(
    "records", [EDGE_CASE_REVIEWS + EDGE_CASE_REVIEWS[:20], []], ids=["odd", "empty"]
)


def assert_stored_reports_match(stored_reports, expected_reports):
    for name, expected in expected_reports.items():
        assert stored_reports[name].dtypes == expected.dtypes, name
        assert_rows(stored_reports[name], rows(expected))


def test_statistics_report_shares_review_scans(spark, tmp_path, records):
    catalogue = [
        {"product_id": name, "primary_category": "Skincare", "ingredients": "Oil"}
        for name in ("P1", "P2", None)
    ]
    reviews = table(spark, REVIEWS, records)
    products = table(spark, PRODUCTS, catalogue + catalogue[:1])
    terms = ingredient_terms(products)
    instrumented_reviews, rows_read = with_read_counter(reviews)
    stored_reports = reports.write_statistics_report(
        instrumented_reviews, products, terms, str(tmp_path)
    )
    assert rows_read.value <= 6 * len(records)
    expected_reports = {
        "dataset_profile": profile.dataset_profile(reviews, products),
        "rating_distribution": profile.rating_distribution(reviews),
        "rating_summary": profile.rating_summary(reviews),
        "rating_noise": quality.rating_noise(reviews),
        "skin_type_distribution": profile.skin_type_distribution(reviews),
        "segment_profile": segments.segment_profile(reviews, products),
        "top_products": top_products(reviews, products),
        "ingredient_outcomes": ingredients.ingredient_outcomes(terms, reviews),
    }
    assert_stored_reports_match(stored_reports, expected_reports)


def test_search_report_shares_document_scans(spark, tmp_path, records):
    docs = table(spark, DOCUMENTS, records)
    instrumented_docs, rows_read = with_read_counter(docs)
    stored_reports = reports.write_search_report(instrumented_docs, str(tmp_path))
    assert rows_read.value <= 4 * len(records)
    analyses = [
        facets.rating_stats,
        facets.rating_facet,
        facets.skin_type_facet,
        facets.rating_buckets,
    ]
    analyses += [
        cohorts.cohort_stats,
        cohorts.cohort_top_categories,
        language.significant_terms,
    ]
    assert_stored_reports_match(
        stored_reports, {analyse.__name__: analyse(docs) for analyse in analyses}
    )
