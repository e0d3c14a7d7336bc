"""Tests for the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import re

import pytest

from reviewloom.jobs.indexing import StoredIndex
from reviewloom.operators.joins import partial_broadcast_join
from reviewloom.operators.numbering import number_batches
from reviewloom.operators.passages import mask_repeats
from reviewloom.operators.upsert import deduplicate_by_version, possibly_changed, upsert
from reviewloom.plans import analysis, cleaning, cohorts, facets, ingredients, quality
from reviewloom.plans.text_index import index_documents
from reviewloom.queries import statistics
from reviewloom.queries.common import read_documents, read_reviews
from reviewloom.schemas import PRODUCTS
from reviewloom.sources.inputs import read_table
from tests.helpers import rows, write_parquet


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def large_and_unabridged(as_if_large, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )


@pytest.fixture
def docs(spark, data_dir):
    return read_documents(spark, data_dir)


def test_reviews_are_column_pruned_and_aggregated_before_product_join(spark, data_dir):
    plan = executed_plan(statistics.top_products(spark, data_dir))
    assert (
        "ReadSchema: struct<rating_raw:string,is_recommended_raw:string,product_id_raw:string>"
        in plan
    )
    assert re.search(
        r"Join.*?Exchange hashpartitioning\(product_id[^\n]*\n[^\n]*partial_count",
        plan,
        re.DOTALL,
    )


def test_review_id_assignment_shuffles_text_once_and_avoids_single_partition(
    spark, data_dir
):
    plan = executed_plan(
        cleaning.clean_reviews(read_table(spark, data_dir, "raw_reviews"))
    )
    assert "SinglePartition" not in plan
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


@pytest.mark.parametrize(
    "analyse",
    [
        analysis.analyze_text,
        analysis.collection_stats,
        analysis.frequent_terms,
        cohorts.cohort_stats,
        cohorts.cohort_top_categories,
    ],
)
def test_text_analysis_evaluates_arrow_udf_once(docs, analyse):
    plan = executed_plan(analyse(docs))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_terms_postings_and_cohorts_need_no_shuffle(docs):
    for df in (
        analysis.analyze_text(docs),
        cohorts.cohort_members(docs),
        index_documents(docs).postings,
    ):
        assert "Exchange" not in executed_plan(df)


def test_missingness_and_facets_scan_input_once(spark, data_dir, docs):
    reviews = read_reviews(spark, data_dir)
    for df in (
        quality.missingness(reviews),
        facets.rating_buckets(docs),
        facets.brand_facet(docs),
    ):
        assert executed_plan(df).count("FileScan") == 1


def test_top_k_per_group_is_pruned_before_shuffle(docs):
    assert re.search(
        r"WindowGroupLimit.*Partial", executed_plan(cohorts.cohort_top_categories(docs))
    )


def test_upsert_does_not_shuffle_unchanged_documents(docs):
    plan = executed_plan(
        upsert(docs, docs.where("rating = 1"), ["review_id"], ["rating"])
    )
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_mask_repeats_uses_hash_aggregation_on_fixed_width_key(docs):
    plan = executed_plan(
        mask_repeats(
            docs.selectExpr("review_id", "split(review_text, ' ') AS terms"),
            "review_id",
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(run_high#\d+L, run_low#\d+L, \d+\)", plan
    )
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    ("count", "key", "passes"),
    [
        pytest.param(0, "id", 1, id="no rows"),
        pytest.param(3000, "IF(id % 3 = 0, NULL, id % 1000)", 1, id="few match"),
        pytest.param(3000, "IF(id % 9 = 0, NULL, id % 120)", 2, id="most match"),
        pytest.param(330_000, "IF(id % 3 = 0, 7, id)", 2, id="a hot key"),
    ],
)
def test_partial_broadcast_join_broadcasts_frequent_keys_only_when_beneficial(
    spark, configure, count, key, passes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    facts = spark.range(count).selectExpr(f"{key} AS key", "id AS row")
    lookup = spark.range(110).selectExpr("nullif(id % 100, 50) AS key", "id AS detail")
    joined = partial_broadcast_join(facts, lookup, ["key"], prefilter=possibly_changed)
    assert executed_plan(joined).count("Union") == passes - 1
    assert rows(joined) == rows(facts.join(lookup, "key"))


def test_number_batches_does_not_shuffle_documents(docs):
    numbered = number_batches(docs, "review_id", 100, "chunk")
    assert "Exchange" not in executed_plan(numbered)
    assert rows(numbered) == rows(
        number_batches(docs, "review_id", 100, "chunk", max_bounds=0)
    )


def test_deduplication_does_not_shuffle_documents_with_unique_ids(docs):
    plan = executed_plan(deduplicate_by_version(docs, ["review_id"], ["rating"]))
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_term_filter_is_pushed_down_to_stored_index_scan(docs, warehouse):
    index = StoredIndex(warehouse)
    index.build(docs, ["review_title"])
    assert "PushedFilters: [In(term, [gel,oil])]" in executed_plan(
        index.read().restricted_to(["gel", "oil"]).postings
    )


@pytest.fixture
def long_lists(spark, tmp_path, configure):
    """Return ingredient rows far above the broadcast threshold, exploded from a synthetic catalogue far below it."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    formula = ", ".join(f"extract number {number}" for number in range(30))
    products = [
        {"product_id": f"P{n}", "primary_category": "Skincare", "ingredients": formula}
        for n in range(500)
    ]
    write_parquet(tmp_path / "products.parquet", PRODUCTS, products)
    return cleaning.ingredient_terms(
        spark.read.parquet(str(tmp_path / "products.parquet"))
    )


@pytest.fixture
def their_reviews(spark):
    """Return 100 synthetic reviews for each product in `long_lists`."""
    constant_cols = [
        "4 AS rating",
        "1 AS is_recommended",
        "'dry' AS skin_type",
        "'acne' AS review_text",
    ]
    return spark.range(50_000).selectExpr(
        "'P' || id % 500 AS product_id", *constant_cols
    )


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    df_cls, plans = type(spark.range(0)), []
    checkpoint = df_cls.checkpoint
    monkeypatch.setattr(
        df_cls,
        "checkpoint",
        lambda df: plans.append(executed_plan(df)) or checkpoint(df),
    )
    return plans


@pytest.mark.parametrize(
    ("report", "row_count"),
    [
        (ingredients.ingredient_pair_outcomes, 30 * 29 // 2),
        (ingredients.ingredient_outcomes, 30),
        (ingredients.ingredient_outcomes_by_skin_type, 30),
    ],
)
def test_ingredient_lists_are_not_broadcast(
    long_lists, their_reviews, checkpointed_plans, report, row_count
):
    result = report(long_lists, their_reviews)
    assert [
        (row.review_count, row.recommendation_rate) for row in result.collect()
    ] == [(50_000, 1.0)] * row_count
    assert "BroadcastHashJoin [product_id" not in "".join(
        [*checkpointed_plans, executed_plan(result)]
    )


def test_ingredient_lists_are_not_broadcast_in_cohort_join(long_lists, their_reviews):
    result = cohorts.ingredient_cohort_rates(
        their_reviews, long_lists, {"spots": "acne"}
    )
    assert [row[1:] for row in result.collect()] == [
        ("spots", 50_000, 50_000, 1.0, 1.0)
    ] * 30
    assert "BroadcastHashJoin [product_id" not in executed_plan(result)
