"""Cohort analyses. A cohort is the set of documents that contain any term of a query; cohorts may overlap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators.facets import field_stats, stack_metrics, terms_facet
from reviewloom.operators.joins import disable_broadcast
from reviewloom.operators.tallies import (
    count_rows,
    is_preaggregated,
    preaggregate_counts,
)
from reviewloom.plans.analysis import ANALYZERS, get_terms_column
from reviewloom.plans.ingredients import (
    MIN_INGREDIENT_REVIEWS,
    distinct_product_ingredients,
)
from reviewloom.plans.sums import outcome_metrics, review_sums
from reviewloom.scratch import checkpoint

# Tracked skin concerns and the query that defines each one.
SKIN_CONCERNS = {
    "acne_reviews": "acne breakout blemish",
    "dryness_reviews": "dry dryness hydrating moisturizer",
    "sensitive_reviews": "sensitive irritation redness reaction",
}

COHORT_FIELD = "review_text"

_NOT_A_LETTER = r"(?:^|[^\pL])"
_NEXT_WORD = r" +[^ .,;:!?…]+"

# Ordered rewrites that strip negated words from lowercase English text: drop emphatic negations such as "not only",
# end clauses at conjunctions, remove words marked by "non-" or "-free", and remove up to five words after a negation.
NEGATION_REWRITES = (
    (
        rf"{_NOT_A_LETTER}(?:not (?:only|just)|never(?:{_NEXT_WORD}){{0,3}} (?:such|so|this much|worse)) ",
        " ",
    ),
    (
        rf"{_NOT_A_LETTER}(?:and|but|because|since|so that|although|though|however|yet|until|except|just|only) ",
        ", ",
    ),
    (rf"{_NOT_A_LETTER}(?:non[- ]\pL+|\pL+-free|free (?:of|from){_NEXT_WORD})", " "),
    (
        rf"(?:{_NOT_A_LETTER}(?:no|not|never|neither|without|zero)|n['’]t)(?:{_NEXT_WORD}){{1,5}}",
        " ",
    ),
)


def cohort_terms(
    spark: SparkSession, cohorts: Mapping[str, str], field: str = COHORT_FIELD
) -> dict[str, list[str]]:
    """Return each cohort's query terms, using the field's analyzer."""
    return dict(
        zip(
            cohorts,
            ANALYZERS[field].query_terms(spark, list(cohorts.values())),
            strict=True,
        )
    )


def _count_matched_terms(terms: Column, query_terms: Sequence[str]) -> Column:
    return F.size(
        F.array_intersect(terms, F.lit(list(query_terms)).cast("array<string>"))
    )


def cohort_matches(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    cohorts: Mapping[str, str] = SKIN_CONCERNS,
    field: str = COHORT_FIELD,
) -> DataFrame:
    """Return one row per document and `cohort`, with `passthrough_cols` and `matched_terms` (0 for non-members)."""
    matches = [
        F.struct(
            F.lit(name).alias("cohort"),
            _count_matched_terms(F.col("_terms"), query_terms).alias("matched_terms"),
        )
        for name, query_terms in cohort_terms(docs.sparkSession, cohorts, field).items()
    ]
    return docs.select(
        *passthrough_cols, get_terms_column(docs, field).alias("_terms")
    ).select(*passthrough_cols, F.inline(F.array(*matches)))


def cohort_members(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("review_id", "product_id", "rating"),
    cohorts: Mapping[str, str] = SKIN_CONCERNS,
    field: str = COHORT_FIELD,
) -> DataFrame:
    """Return one row per cohort and member, with the number of distinct query terms matched."""
    members = cohort_matches(docs, passthrough_cols, cohorts, field).where(
        F.col("matched_terms") > 0
    )
    return members.select("cohort", *passthrough_cols, "matched_terms")


def filter_by_query(
    docs: DataFrame, query: str, field: str = COHORT_FIELD
) -> DataFrame:
    """Return the documents whose field contains any query term, without scoring or negation handling."""
    return cohort_members(docs, docs.columns, {"matches": query}, field).select(
        *docs.columns
    )


def preaggregate_cohorts(
    docs: DataFrame, cohorts: Mapping[str, str] = SKIN_CONCERNS
) -> DataFrame:
    """Match documents once and pre-aggregate member counts by cohort, rating and category."""
    fields = ["rating", "secondary_category"]
    return preaggregate_counts(cohort_members(docs, fields, cohorts), "cohort", *fields)


def cohort_stats(
    docs: DataFrame, cohorts: Mapping[str, str] = SKIN_CONCERNS
) -> DataFrame:
    """Compute size and rating statistics for every cohort, even if empty. Accepts `preaggregate_cohorts` output."""
    members = (
        docs if is_preaggregated(docs) else cohort_members(docs, ["rating"], cohorts)
    )

    def build_cohort_metrics(name: str) -> list[Column]:
        is_member = F.col("cohort") == name
        rating_metrics = field_stats(
            F.when(is_member, F.col("rating")), "rating", members
        )
        return [count_rows(members, is_member).alias("doc_count"), *rating_metrics]

    return stack_metrics(
        members, "cohort", {name: build_cohort_metrics(name) for name in cohorts}
    )


def cohort_top_categories(
    docs: DataFrame, cohorts: Mapping[str, str] = SKIN_CONCERNS, size: int = 10
) -> DataFrame:
    """Return each cohort's `size` most reviewed product categories. Accepts `preaggregate_cohorts` output."""
    members = (
        docs
        if is_preaggregated(docs)
        else cohort_members(docs, ["secondary_category"], cohorts)
    )
    return terms_facet(members, "secondary_category", size, by=["cohort"])


def cohort_negations(
    docs: DataFrame, cohorts: Mapping[str, str] = SKIN_CONCERNS
) -> DataFrame:
    """Compute review metrics per cohort, split by whether all of a review's mentions of the concern are negated.

    A mention is negated if it closely follows a negation in its clause, as in 'no stinging or redness', or is part of
    'non-irritating' or 'irritation-free'. Plain term matching counts these positive mentions as complaints, which
    inflates the cohort's ratings.
    """
    text = F.lower(COHORT_FIELD)
    for pattern, replacement in NEGATION_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    affirmed_terms = ANALYZERS[COHORT_FIELD].terms(text)
    cohort_flags = [
        F.struct(
            F.lit(name).alias("cohort"),
            (_count_matched_terms(F.col("all"), query_terms) > 0).alias("is_member"),
            (_count_matched_terms(F.col("affirmed"), query_terms) == 0).alias(
                "is_denied"
            ),
        )
        for name, query_terms in cohort_terms(docs.sparkSession, cohorts).items()
    ]
    members = (
        docs.withColumns(
            {"all": get_terms_column(docs, COHORT_FIELD), "affirmed": affirmed_terms}
        )
        .select("rating", "is_recommended", F.inline(F.array(*cohort_flags)))
        .where("is_member")
    )
    return review_sums(members, "cohort", "is_denied").select(
        "cohort", "is_denied", *outcome_metrics()
    )


def ingredient_cohort_rates(
    docs: DataFrame,
    terms: DataFrame,
    cohorts: Mapping[str, str] = SKIN_CONCERNS,
    min_docs: int = MIN_INGREDIENT_REVIEWS,
) -> DataFrame:
    """Compute the share of each ingredient's product reviews in each cohort, and its `lift` over all reviews."""
    per_product = checkpoint(
        cohort_matches(docs, ["product_id"], cohorts)
        .groupBy("product_id", "cohort")
        .agg(
            F.count("*").alias("docs"),
            F.count_if(F.col("matched_terms") > 0).alias("members"),
        )
    )
    rate = F.sum("members") / F.sum("docs")
    overall_rates = per_product.groupBy("cohort").agg(rate.alias("overall_rate"))
    ingredient_rates = (
        per_product.join(
            disable_broadcast(distinct_product_ingredients(terms)), "product_id"
        )
        .groupBy("ingredient", "cohort")
        .agg(
            F.sum("docs").alias("doc_count"),
            F.sum("members").alias("cohort_doc_count"),
            rate.alias("mention_rate"),
        )
        .where(F.col("doc_count") >= min_docs)
    )
    lift = F.try_divide("mention_rate", "overall_rate").alias("lift")
    return ingredient_rates.join(F.broadcast(overall_rates), "cohort").select(
        *ingredient_rates.columns, lift
    )
