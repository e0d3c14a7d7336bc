"""Text analysis queries: tokenisation, vocabulary, the inverted index and significant terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewloom.functions import porter
from reviewloom.functions.text import ENGLISH_STOP_WORDS
from reviewloom.jobs.indexing import StoredIndex, compare_term_frequencies
from reviewloom.plans import analysis, language
from reviewloom.queries.common import open_warehouse, read_repartitioned_documents
from reviewloom.queries.updates import UPDATED_DOCUMENTS_SQL
from reviewloom.sources.inputs import read_table

# Regexes for the Porter stem conditions: contains a vowel, measure > 0, measure > 1, and a single short syllable.
_HAS_VOWEL = "^([aeiou]|[^aeiou][^aeiouy]*[aeiouy])"
_MEASURE_OVER_0 = f"{_HAS_VOWEL}[aeiou]*[^aeiou]"
_MEASURE_OVER_1 = f"{_MEASURE_OVER_0}[^aeiouy]*[aeiouy][aeiou]*[^aeiou]"
_SHORT_STEM = "^[^aeiou][^aeiouy]*[aeiouy][^aeiouwxy]$"


def _suffix_step_sql(
    words: str,
    suffixes: Mapping[str, str],
    condition: str,
    result: str = "base || ending",
) -> str:
    """Build SQL for one stemmer step: split off the longest suffix and rewrite the word if `condition` holds."""
    return f"""
SELECT token, CASE WHEN length(token) > 2 AND suffix <> '' AND ({condition}) THEN {result} ELSE term END AS term
FROM (
    SELECT *, regexp_extract(term, '({"|".join(sorted(suffixes))})$') AS suffix,
        left(term, length(term) - length(suffix)) AS base, MAP {dict(sorted(suffixes.items()))}[suffix] AS ending
    FROM ({words}))"""


def _stems_sql(tokens: str) -> str:
    """Build SQL that maps each distinct `token` in a table to its Porter stem, `term`."""
    step_1b_result = f"""CASE
        WHEN suffix = 'eed' THEN base || 'ee'
        WHEN regexp_matches(base, '(at|bl|iz)$') OR regexp_matches(base, '{_SHORT_STEM}') THEN base || 'e'
        WHEN base[-1] = base[-2] AND regexp_matches(base, '([^aeiouylsz]|([^aeiouy]|(^|[aeiou])y)(yy)+)$')
            THEN base[:-2]
        ELSE base END"""
    m_gt_0, m_gt_1 = (
        f"regexp_matches(base, '{pattern}')"
        for pattern in (_MEASURE_OVER_0, _MEASURE_OVER_1)
    )
    has_vowel = f"regexp_matches(base, '{_HAS_VOWEL}')"
    steps = [
        (porter.PLURAL_SUFFIXES, "true"),
        (
            dict.fromkeys(["eed", "ed", "ing"], ""),
            f"if(suffix = 'eed', {m_gt_0}, {has_vowel})",
            step_1b_result,
        ),
        ({"y": "i"}, has_vowel),
        (porter.DOUBLE_SUFFIXES, m_gt_0),
        (porter.DERIVATIONAL_SUFFIXES, m_gt_0),
        (
            dict.fromkeys(porter.RESIDUAL_SUFFIXES, ""),
            f"{m_gt_1} AND (suffix <> 'ion' OR base[-1] IN ('s', 't'))",
        ),
        ({"e": ""}, f"{m_gt_0} AND NOT regexp_matches(base, '{_SHORT_STEM}')"),
        ({"ll": "l"}, f"regexp_matches(term, '{_MEASURE_OVER_1}')"),
    ]
    query = f"SELECT DISTINCT token, token AS term FROM {tokens}"
    for step in steps:
        query = _suffix_step_sql(query, *step)
    return query


def terms_sql(texts_sql: str) -> str:
    """Build SQL that explodes rows with `search_field` and `text` into one row per `token_pos`, `token` and `term`."""
    return rf"""
WITH tokens AS (
    SELECT * EXCLUDE (text, found), (generate_subscripts(found, 1) - 1)::INT AS token_pos, unnest(found) AS token
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN_]+([''’.][\pL\pM\pN_]+)*') AS found FROM ({texts_sql}))
)
SELECT tokens.*, if(search_field = 'product_name', token, term) AS term
FROM tokens JOIN ({_stems_sql("tokens")}) USING (token)
WHERE search_field = 'product_name' OR token NOT IN {ENGLISH_STOP_WORDS}
"""


def document_terms_sql(docs: str, key: str = "review_id") -> str:
    """Build SQL that returns every term occurrence in the searchable fields of a document table."""
    fields = (
        f"SELECT {key}, '{name}' AS search_field, {name} AS text FROM {docs}"
        for name in analysis.SEARCH_FIELDS
    )
    return terms_sql(" UNION ALL ".join(fields))


# Shared CTEs for queries over the collection's terms.
COLLECTION_TERMS_SQL = f"""
WITH terms AS ({document_terms_sql("review_docs")}), text_terms AS (FROM terms WHERE search_field = 'review_text')
"""


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract search terms and their token positions from every review text and title."""
    return analysis.analyze_text(read_repartitioned_documents(spark, data_dir))


POSITIONED_TERMS_SQL = f"""{COLLECTION_TERMS_SQL}
SELECT review_id, search_field, token_pos, term FROM terms WHERE search_field <> 'product_name'
"""


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct tokens across all reviews with their stem and frequency."""
    return analysis.stem_vocabulary(read_repartitioned_documents(spark, data_dir))


STEM_VOCABULARY_SQL = f"""{COLLECTION_TERMS_SQL}
SELECT token, term, count(*) AS occurrences FROM terms WHERE search_field <> 'product_name' GROUP BY ALL
"""


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document counts, term counts and vocabulary size for each searchable field."""
    return analysis.collection_stats(read_repartitioned_documents(spark, data_dir))


COLLECTION_STATS_SQL = f"""{COLLECTION_TERMS_SQL}
SELECT search_field, (SELECT count(*) FROM review_docs) AS doc_count, count(DISTINCT review_id) AS docs_with_terms,
    count(term) AS total_terms, count(DISTINCT term) AS distinct_terms,
    total_terms / nullif(docs_with_terms, 0) AS mean_length
FROM (SELECT unnest({list(analysis.SEARCH_FIELDS)}) AS search_field) LEFT JOIN terms USING (search_field) GROUP BY 1
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that occur in at least 1% of reviews. Despite the name, the counts are exact."""
    return analysis.frequent_terms(
        read_repartitioned_documents(spark, data_dir)
    ).withColumnRenamed("doc_count", "approx_doc_count")


FREQUENT_TERMS_SQL = f"""{COLLECTION_TERMS_SQL}
SELECT term, count(DISTINCT review_id) AS approx_doc_count, (SELECT count(*) FROM review_docs) AS total_docs
FROM text_terms GROUP BY 1 HAVING 100 * approx_doc_count >= (SELECT count(*) FROM review_docs)
"""


def build_text_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and store the inverted index of review texts, titles and product names, and return its entries."""
    index = StoredIndex(open_warehouse(spark, root))
    index.build(read_repartitioned_documents(spark, data_dir))
    return index.read().entries()


TEXT_INDEX_SQL = f"""{COLLECTION_TERMS_SQL}
SELECT search_field, term, review_id, count(*) AS term_freq,
    sum(count(*)) OVER (PARTITION BY search_field, review_id)::BIGINT AS doc_length,
    count(*) OVER (PARTITION BY search_field, term) AS doc_freq
FROM terms GROUP BY 1, 2, 3
"""


def refresh_text_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply document updates to the stored index and return review text term frequencies before and after."""
    index = StoredIndex(open_warehouse(spark, root))
    if not index.exists():
        index.build(read_repartitioned_documents(spark, data_dir), ["review_text"])
    previous_frequencies = index.frequencies.read()
    index.refresh(read_table(spark, data_dir, "doc_updates"))
    changes = compare_term_frequencies(previous_frequencies, index.frequencies.read())
    return changes.where("search_field = 'review_text'").drop("search_field")


INDEX_CHANGES_SQL = f"""{COLLECTION_TERMS_SQL}, updated AS ({UPDATED_DOCUMENTS_SQL})
SELECT term, count(DISTINCT review_id) FILTER (NOT is_after) AS doc_freq_before,
    count(DISTINCT review_id) FILTER (is_after) AS doc_freq_after, count(*) FILTER (is_after) AS total_freq_after
FROM (SELECT *, false AS is_after FROM terms UNION ALL SELECT *, true FROM ({document_terms_sql("updated")}))
WHERE search_field = 'review_text' GROUP BY 1
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask duplicate passages within each rating bucket to measure how much of each review is boilerplate."""
    return language.repeated_passages(read_repartitioned_documents(spark, data_dir))


_MASKED_TERMS_SQL = f"""{COLLECTION_TERMS_SQL}, members AS (
    SELECT review_id, if(rating <= 2, 'low_rating_reviews', 'high_rating_reviews') AS bucket
    FROM review_docs WHERE rating <= 2 OR rating >= 5
), runs AS (
    SELECT *, list(term) OVER (
        PARTITION BY review_id ORDER BY token_pos ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS run
    FROM text_terms JOIN members USING (review_id)
), repeats AS (
    SELECT *, len(run) = 6 AND row_number() OVER (PARTITION BY bucket, run ORDER BY review_id, token_pos) > 1 AS again
    FROM runs
), masked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY review_id ORDER BY token_pos ROWS 5 PRECEDING) AS is_masked FROM repeats
)
"""
REPEATED_PASSAGES_SQL = f"""{_MASKED_TERMS_SQL}
SELECT review_id, bucket, count(*)::INT AS term_count, count(*) FILTER (is_masked)::INT AS masked_count,
    coalesce(string_agg(term, ' ' ORDER BY token_pos) FILTER (NOT is_masked), '') AS kept_terms
FROM masked GROUP BY 1, 2
"""


def _significant_terms_sql(
    by: str, evidence: str, background: str, background_size: str
) -> str:
    return f"""
SELECT {by}, term, doc_count, bg_count, (fg - bg) * fg / bg AS score,
    row_number() OVER (PARTITION BY {by} ORDER BY round(score, 6) DESC, term)::INT AS rank
FROM (
    SELECT *, doc_count / size AS fg, bg_count / ({background_size}) AS bg
    FROM (SELECT {by}, term, count(DISTINCT review_id) AS doc_count FROM {evidence} GROUP BY ALL)
    JOIN (SELECT term, count(DISTINCT review_id) AS bg_count FROM {background} GROUP BY 1) USING (term)
    JOIN (SELECT {by}, count(*) AS size FROM members GROUP BY 1) USING ({by}))
WHERE doc_count >= 3 AND fg > bg QUALIFY rank <= 20
"""


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most significant terms in each of the low and high rating buckets, ignoring duplicate passages."""
    return language.significant_terms(read_repartitioned_documents(spark, data_dir))


SIGNIFICANT_TERMS_SQL = _MASKED_TERMS_SQL + _significant_terms_sql(
    "bucket",
    "masked WHERE NOT is_masked",
    "text_terms",
    "SELECT count(*) FROM review_docs",
)


def brand_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find significant terms in each brand's low-rated reviews, using all low-rated reviews as the background set."""
    return language.brand_complaint_terms(read_repartitioned_documents(spark, data_dir))


BRAND_COMPLAINT_TERMS_SQL = f"""{COLLECTION_TERMS_SQL}, members AS (
    SELECT review_id, brand_name FROM review_docs WHERE rating <= 2
), complaints AS (FROM text_terms JOIN members USING (review_id))
{_significant_terms_sql("brand_name", "complaints", "complaints", "SELECT count(*) FROM members")}
"""
