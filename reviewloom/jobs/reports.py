"""The standard reports. Each result is saved under its name, overwriting the previous run's output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.matrix import to_long_format
from reviewloom.operators.tallies import preaggregate_counts
from reviewloom.plans import (
    analysis,
    cohorts,
    facets,
    ingredients,
    language,
    profile,
    quality,
    search,
    segments,
)
from reviewloom.plans.products import top_products
from reviewloom.plans.sums import review_sums
from reviewloom.scratch import materialize_to_parquet, checkpoint
from reviewloom.sources.store import Store, run_concurrently

# The key columns of each result. Results not listed here have a single row.
RESULT_KEYS = {
    "rating_distribution": ["rating"],
    "missingness": ["field_name"],
    "skin_type_distribution": ["skin_type"],
    "segment_profile": ["skin_type", "secondary_category"],
    "top_products": ["rank"],
    "top_ingredients": ["ingredient"],
    "ingredient_outcomes": ["ingredient"],
    "collection_stats": ["search_field"],
    "rating_facet": ["rating"],
    "brand_facet": ["brand_name"],
    "skin_type_facet": ["skin_type"],
    "cohort_stats": ["cohort"],
    "cohort_top_categories": ["cohort", "secondary_category"],
    "ranked_search": ["review_id"],
    "rating_buckets": ["bucket"],
    "significant_terms": ["bucket", "term"],
}

# Low-cardinality columns. Several results in both reports depend only on these.
_DISTRIBUTION_FIELDS = ("rating", "is_recommended", "skin_type")


def _write_results(
    store: Store, plans: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def write_result(name: str) -> DataFrame:
        return store.save(name, plans[name]())

    return run_concurrently(
        store.spark, {name: partial(write_result, name) for name in plans}
    )


def write_statistics_report(
    reviews: DataFrame, products: DataFrame, terms: DataFrame, results_folder: str
) -> dict[str, DataFrame]:
    """Write the profile, quality, segment, product and ingredient statistics, and return the saved results.

    Reviews are pre-aggregated once for the distributions and once for all results that join them to products.
    """
    extra_sums = [*segments.FEEDBACK_SUMS, *ingredients.EXTREME_RATING_SUMS]
    shared_plans = {
        "ratings": lambda: preaggregate_counts(reviews, *_DISTRIBUTION_FIELDS),
        "sums": lambda: checkpoint(
            review_sums(reviews, "product_id", "skin_type", also=extra_sums)
        ),
    }
    rating_counts, sums = run_concurrently(reviews.sparkSession, shared_plans).values()
    plans = {
        "dataset_profile": lambda: profile.dataset_profile(
            reviews, products, sums=sums
        ),
        "duplicate_review_count": lambda: quality.duplicate_review_count(reviews),
        "rating_distribution": lambda: profile.rating_distribution(rating_counts),
        "rating_summary": lambda: profile.rating_summary(reviews, rating_counts),
        "rating_noise": lambda: quality.rating_noise(rating_counts),
        "missingness": lambda: quality.missingness(reviews),
        "skin_type_distribution": lambda: profile.skin_type_distribution(rating_counts),
        "segment_profile": lambda: segments.segment_profile(sums, products),
        "top_products": lambda: top_products(sums, products),
        "top_ingredients": lambda: ingredients.top_ingredients(terms),
        "ingredient_outcomes": lambda: ingredients.ingredient_outcomes(terms, sums),
    }
    return _write_results(Store(reviews.sparkSession, results_folder), plans)


def write_search_report(
    docs: DataFrame, results_folder: str, query: str = search.DEFAULT_QUERY
) -> dict[str, DataFrame]:
    """Write the facet, cohort, search and significant-term results, and return the saved results.

    Text analysis and the rating and cohort pre-aggregations each run once and are shared across the results.
    """
    projected = docs.select(
        "review_id", "rating", "secondary_category", *analysis.SEARCH_FIELDS
    )
    analysed = materialize_to_parquet(
        analysis.with_terms(projected).drop(*analysis.SEARCH_FIELDS)
    )
    shared_plans = {
        "ratings": lambda: preaggregate_counts(docs, *_DISTRIBUTION_FIELDS),
        "members": lambda: cohorts.preaggregate_cohorts(analysed),
    }
    rating_counts, cohort_counts = run_concurrently(
        docs.sparkSession, shared_plans
    ).values()
    plans = {
        "significant_terms": lambda: language.significant_terms(
            analysed, ratings=rating_counts
        ),
        "ranked_search": lambda: search.with_document_fields(
            search.best_matches(analysed, query), docs
        ),
        "collection_stats": lambda: analysis.collection_stats(analysed),
        "cohort_stats": lambda: cohorts.cohort_stats(cohort_counts),
        "cohort_top_categories": lambda: cohorts.cohort_top_categories(cohort_counts),
        "rating_stats": lambda: facets.rating_stats(rating_counts),
        "rating_facet": lambda: facets.rating_facet(rating_counts),
        "brand_facet": lambda: facets.brand_facet(docs),
        "skin_type_facet": lambda: facets.skin_type_facet(rating_counts),
        "rating_buckets": lambda: facets.rating_buckets(rating_counts),
    }
    return _write_results(Store(docs.sparkSession, results_folder), plans)


def write_heatmap_report(
    segment_profile: DataFrame, results_folder: str
) -> dict[str, DataFrame]:
    """Write the recommendation heatmap's cells and legend for plotting, and return the saved results."""
    store = Store(segment_profile.sparkSession, results_folder)
    cells = store.save("heatmap_cells", segments.heatmap_cells(segment_profile))
    return {
        "heatmap_cells": cells,
        "heatmap_legend": store.save("heatmap_legend", segments.heatmap_legend(cells)),
    }


def report_on_tables(warehouse: Warehouse) -> None:
    """Write the statistics and heatmap reports for a warehouse's cleaned tables to its results folders."""
    tables = (
        warehouse.reviews.read(),
        warehouse.products.read(),
        warehouse.ingredients.read(),
    )
    results = write_statistics_report(*tables, warehouse.statistics_results)
    write_heatmap_report(results["segment_profile"], warehouse.heatmap_results)


def unpivot_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the statistics or search results into a single long-format DataFrame with one row per cell."""
    return reduce(
        DataFrame.union,
        (
            to_long_format(df, name, RESULT_KEYS.get(name, []))
            for name, df in results.items()
        ),
    )
