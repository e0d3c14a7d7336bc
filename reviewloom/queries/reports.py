"""End-to-end jobs: the standard reports, the heatmap, and the full refresh from source files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import refresh, reports
from reviewloom.plans import segments
from reviewloom.queries import (
    facets,
    ingredients,
    interchange,
    quality,
    search,
    statistics,
    tables,
    text,
)
from reviewloom.queries.common import (
    open_warehouse,
    read_ingredient_mentions,
    read_products,
    read_reviews,
    read_repartitioned_documents,
)


def _long_format_sql(sql_by_name: Mapping[str, str]) -> str:
    """Build SQL that unpivots the named results into long format, with one row per metric value."""

    def build_unpivot_sql(name: str) -> str:
        key_columns = reports.RESULT_KEYS.get(name, [])
        first_key, second_key = [*key_columns, "NULL", "NULL"][:2]
        return f"""
SELECT '{name}' AS result_name, key_1, key_2, metric,
    CASE WHEN NOT cell.is_text THEN TRY_CAST(cell.value AS DOUBLE) END AS number_value,
    CASE WHEN cell.is_text THEN cell.value END AS text_value
FROM (
    SELECT {first_key}::VARCHAR AS key_1, {second_key}::VARCHAR AS key_2,
        {{'is_text': typeof(COLUMNS(*)) = 'VARCHAR', 'value': COLUMNS(*)::VARCHAR}} AS '\\0'
    FROM ({sql_by_name[name]})
) UNPIVOT (cell FOR metric IN (COLUMNS(* EXCLUDE (key_1, key_2))))
WHERE NOT list_contains({key_columns}::VARCHAR[], metric)
"""

    return " UNION ALL ".join(map(build_unpivot_sql, sql_by_name))


def statistics_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all profile, quality, segment, product and ingredient statistics, and return them in long format."""
    cleaned_tables = (
        read_reviews(spark, data_dir),
        read_products(spark, data_dir),
        read_ingredient_mentions(spark, data_dir),
    )
    output_dir = open_warehouse(spark, root).statistics_results
    return reports.unpivot_results(
        reports.write_statistics_report(*cleaned_tables, output_dir)
    )


STATISTICS_REPORT_SQL = _long_format_sql(
    {
        "dataset_profile": statistics.DATASET_PROFILE_SQL,
        "duplicate_review_count": quality.DUPLICATE_REVIEW_COUNT_SQL,
        "rating_distribution": statistics.RATING_DISTRIBUTION_SQL,
        "rating_summary": statistics.RATING_SUMMARY_SQL,
        "rating_noise": quality.RATING_NOISE_SQL,
        "missingness": quality.MISSINGNESS_SQL,
        "skin_type_distribution": statistics.SKIN_TYPE_DISTRIBUTION_SQL,
        "segment_profile": statistics.SEGMENT_PROFILE_SQL,
        "top_products": statistics.TOP_PRODUCTS_SQL,
        "top_ingredients": ingredients.TOP_INGREDIENTS_SQL,
        "ingredient_outcomes": ingredients.INGREDIENT_OUTCOMES_SQL,
    }
)


def search_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all facet, cohort, search and significant-term results, and return them in long format."""
    output_dir = open_warehouse(spark, root).search_results
    return reports.unpivot_results(
        reports.write_search_report(
            read_repartitioned_documents(spark, data_dir), output_dir
        )
    )


SEARCH_REPORT_SQL = _long_format_sql(
    {
        "collection_stats": text.COLLECTION_STATS_SQL,
        "rating_stats": facets.RATING_STATS_SQL,
        "rating_facet": facets.RATING_FACET_SQL,
        "brand_facet": facets.BRAND_FACET_SQL,
        "skin_type_facet": facets.SKIN_TYPE_FACET_SQL,
        "cohort_stats": search.COHORT_STATS_SQL,
        "cohort_top_categories": search.COHORT_TOP_CATEGORIES_SQL,
        "ranked_search": search.RANKED_SEARCH_SQL,
        "rating_buckets": facets.RATING_BUCKETS_SQL,
        "significant_terms": text.SIGNIFICANT_TERMS_SQL,
    }
)


def recommendation_heatmap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cells and legend of the category by skin type recommendation heatmap, and return the cells."""
    output_dir = open_warehouse(spark, root).heatmap_results
    return reports.write_heatmap_report(
        statistics.segment_profile(spark, data_dir), output_dir
    )["heatmap_cells"]


HEATMAP_CELLS_SQL = f"""
WITH profile AS ({statistics.SEGMENT_METRICS_SQL}), grid AS (
    SELECT secondary_category, unnest((SELECT list(DISTINCT skin_type) FROM profile)) AS skin_type
    FROM profile WHERE secondary_category IS NOT NULL GROUP BY 1 HAVING count(recommendation_rate) >= 4
)
SELECT secondary_category, skin_type,
    coalesce(MAP {segments.CATEGORY_LABELS}[secondary_category], secondary_category) AS category_label,
    list_position({list(segments.CATEGORY_ORDER)}, category_label) AS row_position, rate AS recommendation_rate,
    (rate - min(rate) OVER ()) / nullif(max(rate) OVER () - min(rate) OVER (), 0) AS scaled_rate,
    coalesce(printf('%.1f%%', rate * 100), 'N/A') AS cell_label
FROM grid LEFT JOIN (SELECT *, recommendation_rate AS rate FROM profile) USING (secondary_category, skin_type)
"""


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline from source CSV files to reports and a loaded collection, and return row counts per stage."""
    return refresh.full_refresh(spark, data_dir, open_warehouse(spark, root).root)


STAGE_COUNTS_SQL = rf"""
WITH raw_reviews AS ({tables.STAGED_REVIEWS_SQL}), raw_products AS ({tables.STAGED_PRODUCTS_SQL}), exported AS (
    SELECT review_id, submission_time <> '\N' AND {quality.valid_date_sql("submission_time")} IS NULL AS is_rejected
    FROM ({interchange.EXPORTED_DOCUMENTS_SQL})
)
SELECT 'staged_reviews' AS stage, count(*) AS row_count FROM raw_reviews
UNION ALL SELECT 'staged_products', count(*) FROM raw_products
UNION ALL SELECT 'cleaned_reviews', count(*) FROM ({tables.REVIEW_RECORDS_SQL})
UNION ALL SELECT 'product_info', count(*) FROM ({tables.CLEANED_PRODUCTS_SQL})
UNION ALL SELECT 'ingredient_terms', count(*) FROM ({tables.INGREDIENT_TERMS_SQL})
UNION ALL SELECT 'exported', count(*) FROM exported
UNION ALL SELECT 'bulk_pairs', count(*) FROM exported
UNION ALL SELECT 'rejected', count(*) FROM exported WHERE is_rejected
UNION ALL SELECT 'loaded', count(DISTINCT review_id) FROM exported WHERE is_rejected IS NOT TRUE
"""
