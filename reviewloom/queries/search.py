"""Search queries: skin-concern cohorts, ranked search and saved searches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs.indexing import StoredIndex
from reviewloom.plans import cohorts, search
from reviewloom.queries.common import (
    open_warehouse,
    read_documents,
    read_ingredient_mentions,
    read_repartitioned_documents,
)
from reviewloom.queries.facets import RATING_METRICS_SQL, facet_sql
from reviewloom.queries.statistics import OUTCOMES_SQL
from reviewloom.queries.tables import CLEANED_TABLES_SQL
from reviewloom.queries.text import COLLECTION_TERMS_SQL, TEXT_INDEX_SQL, terms_sql
from reviewloom.queries.updates import UPDATED_DOCUMENTS_SQL
from reviewloom.sources.inputs import read_table

COHORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS cohort, 'review_text' AS search_field, '{query}' AS text"
    for name, query in cohorts.SKIN_CONCERNS.items()
)
COHORT_TERMS_SQL = terms_sql(COHORTS_SQL)
REQUEST_TERMS_SQL = terms_sql("SELECT *, query_text AS text FROM search_requests")
WITHIN_BOUNDS_SQL = "(min_rating IS NULL OR rating >= min_rating) AND (max_rating IS NULL OR rating <= max_rating)"


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the documents whose text matches any term of a skin-concern query."""
    return cohorts.cohort_members(read_repartitioned_documents(spark, data_dir))


COHORT_MEMBERS_SQL = f"""{COLLECTION_TERMS_SQL}
SELECT cohort, review_id, product_id, rating, count(DISTINCT term)::INT AS matched_terms
FROM text_terms JOIN ({COHORT_TERMS_SQL}) USING (term) JOIN review_docs USING (review_id) GROUP BY ALL
"""


def cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of reviews that mention acne, dryness or sensitivity."""
    return cohorts.cohort_stats(read_repartitioned_documents(spark, data_dir))


COHORT_STATS_SQL = f"""
SELECT cohort, count(review_id) AS doc_count, {RATING_METRICS_SQL}
FROM ({COHORTS_SQL}) LEFT JOIN ({COHORT_MEMBERS_SQL}) USING (cohort) GROUP BY 1
"""


def cohort_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most reviewed product categories for each skin-concern cohort."""
    return cohorts.cohort_top_categories(read_repartitioned_documents(spark, data_dir))


COHORT_TOP_CATEGORIES_SQL = facet_sql(
    f"({COHORT_MEMBERS_SQL}) JOIN review_docs USING (review_id)",
    "secondary_category",
    10,
    by="cohort",
)


def cohort_negations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cohort's review outcomes by whether the concern is affirmed or negated, as in 'no irritation'."""
    return cohorts.cohort_negations(read_repartitioned_documents(spark, data_dir))


_AFFIRMED_TEXT_SQL = reduce(
    lambda expr, rule: f"regexp_replace({expr}, $${rule[0]}$$, '{rule[1]}', 'g')",
    cohorts.NEGATION_REWRITES,
    "lower(review_text)",
)
_AFFIRMED_TEXTS_SQL = f"SELECT review_id, 'review_text' AS search_field, {_AFFIRMED_TEXT_SQL} AS text FROM review_docs"
COHORT_NEGATIONS_SQL = f"""
WITH affirmed AS (
    SELECT DISTINCT cohort, review_id, true AS is_affirmed
    FROM ({terms_sql(_AFFIRMED_TEXTS_SQL)}) JOIN ({COHORT_TERMS_SQL}) USING (term)
)
SELECT cohort, is_affirmed IS NULL AS is_denied, {OUTCOMES_SQL}
FROM (SELECT cohort, review_id FROM ({COHORT_MEMBERS_SQL})) LEFT JOIN affirmed USING (cohort, review_id)
JOIN review_docs USING (review_id) GROUP BY ALL
"""


def ingredient_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often reviews of products with each ingredient mention acne, dryness or sensitivity."""
    return cohorts.ingredient_cohort_rates(
        read_repartitioned_documents(spark, data_dir),
        read_ingredient_mentions(spark, data_dir),
    )


INGREDIENT_COHORT_RATES_SQL = f"""{CLEANED_TABLES_SQL}, flags AS (
    SELECT every.product_id, cohort, (matched_terms IS NOT NULL)::INT AS is_member,
        avg(is_member) OVER (PARTITION BY cohort) AS overall
    FROM (SELECT review_id, product_id, unnest({list(cohorts.SKIN_CONCERNS)}) AS cohort FROM review_docs) every
    LEFT JOIN ({COHORT_MEMBERS_SQL}) USING (cohort, review_id)
)
SELECT ingredient, cohort, count(*) AS doc_count, sum(is_member)::BIGINT AS cohort_doc_count,
    avg(is_member) AS mention_rate, mention_rate / nullif(any_value(overall), 0) AS lift
FROM flags JOIN contents USING (product_id) GROUP BY 1, 2 HAVING doc_count >= 100
"""


def _hits_sql(request_terms_sql: str) -> str:
    return f"""
WITH entries AS ({TEXT_INDEX_SQL}), fields AS (
    SELECT search_field, count(DISTINCT review_id) AS n, sum(term_freq) / n AS mean_length FROM entries GROUP BY 1
), scores AS (
    SELECT request_id, review_id, coalesce(result_size, 10) AS wanted,
        sum(ln(1 + (n - doc_freq + 0.5) / (doc_freq + 0.5))
            * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / mean_length))) AS score
    FROM ({request_terms_sql}) JOIN entries USING (search_field, term) JOIN fields USING (search_field)
    JOIN review_docs USING (review_id) WHERE {WITHIN_BOUNDS_SQL} GROUP BY ALL
)
SELECT request_id, review_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, review_id)::INT AS rank, score
FROM scores QUALIFY rank <= wanted
"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten reviews most relevant to 'sensitive skin irritation', with their product and text."""
    hits = search.best_matches(
        read_repartitioned_documents(spark, data_dir), search.DEFAULT_QUERY
    )
    return search.with_document_fields(hits, read_documents(spark, data_dir))


_SINGLE_REQUEST_SQL = f"""
SELECT 1 AS request_id, 'review_text' AS search_field, '{search.DEFAULT_QUERY}' AS text, 10 AS result_size,
    NULL::INT AS min_rating, NULL::INT AS max_rating
"""
RANKED_SEARCH_SQL = f"""
SELECT review_id, rank, score, {", ".join(search.DISPLAY_FIELDS)}
FROM ({_hits_sql(terms_sql(_SINGLE_REQUEST_SQL))}) JOIN review_docs USING (review_id)
"""


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in one batch, each with its own field, rating range and result limit."""
    return search.SavedSearches(read_table(spark, data_dir, "search_requests")).search(
        read_repartitioned_documents(spark, data_dir)
    )


BATCH_SEARCH_SQL = _hits_sql(REQUEST_TERMS_SQL)


def indexed_search(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the stored index if needed, apply the document updates, and run the saved searches against it."""
    index = StoredIndex(open_warehouse(spark, root))
    if not index.exists():
        index.build(read_repartitioned_documents(spark, data_dir))
    index.refresh(read_table(spark, data_dir, "doc_updates"))
    return search.SavedSearches(
        read_table(spark, data_dir, "search_requests")
    ).search_index(index.read())


UPDATED_SEARCH_SQL = f"""
WITH updated AS ({UPDATED_DOCUMENTS_SQL}) FROM (WITH review_docs AS (FROM updated) FROM ({BATCH_SEARCH_SQL}))
"""


def saved_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat every saved search as a cohort, and report its document count, mean rating and top category."""
    return search.SavedSearches(read_table(spark, data_dir, "search_requests")).stats(
        read_repartitioned_documents(spark, data_dir)
    )


SAVED_SEARCH_STATS_SQL = f"""{COLLECTION_TERMS_SQL}, hits AS (
    SELECT DISTINCT request_id, review_id, rating, is_recommended, secondary_category
    FROM ({REQUEST_TERMS_SQL}) JOIN terms USING (search_field, term) JOIN review_docs USING (review_id)
    WHERE {WITHIN_BOUNDS_SQL}
), leaders AS (
    SELECT request_id, secondary_category AS top_category, count(*) AS n
    FROM hits WHERE secondary_category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY n DESC, top_category) = 1
)
SELECT request_id, count(review_id) AS doc_count, avg(rating) AS avg_rating,
    avg(is_recommended) AS recommendation_rate, top_category, coalesce(n, 0) AS top_category_count
FROM search_requests LEFT JOIN hits USING (request_id) LEFT JOIN leaders USING (request_id) GROUP BY ALL
"""
