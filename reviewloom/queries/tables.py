"""Load delivered CSV files into the staging, cleaned and ingredient tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import staging
from reviewloom.jobs.warehouse import describe_tables, rebuild_tables
from reviewloom.plans import cleaning
from reviewloom.plans.staging import REVIEW_SHARDS, audit_csv_files
from reviewloom.queries.common import (
    open_warehouse,
    read_ingredient_mentions,
    read_products,
)
from reviewloom.schemas import PRODUCT_HEADERS, REVIEW_HEADERS
from reviewloom.sources.inputs import read_table


def number_sql(text: str) -> str:
    """Build SQL that parses a decimal string as a double, or null if it is invalid or not finite."""
    is_numeric = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def integer_sql(text: str) -> str:
    """Build SQL that parses a decimal string and truncates it to a 32-bit integer."""
    return f"TRY_CAST(trunc({number_sql(text)}) AS INTEGER)"


def trimmed_sql(text: str) -> str:
    """Build SQL that trims leading and trailing spaces and converts empty strings to null."""
    return f"nullif(trim({text}, ' '), '')"


def _csv_records_sql(lines_table: str) -> str:
    field_pattern = r'(?:"(?:[^"]|"")*")?[^,\n]*'
    return rf"""
WITH files AS (
    SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_number) AS content FROM {lines_table} GROUP BY 1
), split AS (
    SELECT file_name, list_filter(
        regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:{field_pattern},)*{field_pattern}\n'),
        lambda record: NOT regexp_full_match(record, '\r?\n')) AS records
    FROM files
), records AS (
    SELECT file_name, generate_subscripts(records, 1) - 1 AS record_number, unnest(records) AS record FROM split
), parsed AS (
    SELECT file_name, record_number, list_transform(
        regexp_extract_all(',' || regexp_replace(record, '\r?\n$', ''), ',({field_pattern})', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM records
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_number) AS header FROM parsed
"""


def _staged_sql(lines_table: str, headers: Mapping[str, str]) -> str:
    whitespace_pattern = r"[\pZ\x09-\x0D\x1C-\x1F\x85]+"
    columns = ", ".join(
        rf"nullif(regexp_replace(regexp_replace(fields[list_position(header, '{header}')], '[\t\r\n]', ' ', 'g'),"
        f" '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'), '') AS {name}"
        for header, name in headers.items()
    )
    return f"SELECT file_name, record_number, {columns} FROM ({_csv_records_sql(lines_table)}) WHERE record_number > 0"


def stage_review_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the delivered review shards using each file's header, adding the file name and record number."""
    warehouse = open_warehouse(spark, root)
    staging.stage_review_files(
        read_table(spark, data_dir, "review_csv_lines"), warehouse
    )
    return staging.staged_reviews(warehouse)


STAGED_REVIEWS_SQL = f"""
SELECT file_name AS source_file, record_number::VARCHAR AS source_row_number, * EXCLUDE (file_name, record_number)
FROM ({_staged_sql("review_csv_lines", REVIEW_HEADERS)}) WHERE file_name GLOB 'reviews_*_masked.csv'
"""


def stage_product_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the delivered catalogue files using each file's header."""
    warehouse = open_warehouse(spark, root)
    staging.stage_product_files(
        read_table(spark, data_dir, "product_csv_lines"), warehouse
    )
    return staging.staged_products(warehouse)


CATALOGUE_RECORDS_SQL = _staged_sql("product_csv_lines", PRODUCT_HEADERS)
STAGED_PRODUCTS_SQL = (
    f"SELECT * EXCLUDE (file_name, record_number) FROM ({CATALOGUE_RECORDS_SQL})"
)


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit review files for issues that staging tolerates: skipped files, header drift and ragged records."""
    return audit_csv_files(
        read_table(spark, data_dir, "review_csv_lines"), REVIEW_HEADERS, REVIEW_SHARDS
    )


_VALID_FIELD_PATTERN = (
    r"""(?:"(?:[^"]|"")*"\r?|(?:"(?:[^"\n]|"")*")?[^",\n][^,\n]*)?[,\n]"""
)
REVIEW_FILE_AUDIT_SQL = rf"""
WITH delivered AS (
    SELECT file_name, {list(REVIEW_HEADERS)} AS expected, NOT regexp_full_match(
        regexp_replace(string_agg(line_text || chr(10), '' ORDER BY line_number), '^\x{{FEFF}}', ''),
        '(?:{_VALID_FIELD_PATTERN})*') AS has_unclosed_quote
    FROM review_csv_lines GROUP BY 1
), described AS (
    SELECT delivered.*, record_number, fields, coalesce(header, []) AS header
    FROM delivered LEFT JOIN ({_csv_records_sql("review_csv_lines")}) parsed
        ON parsed.file_name = delivered.file_name AND NOT has_unclosed_quote
)
SELECT file_name, file_name GLOB 'reviews_*_masked.csv' AND NOT has_unclosed_quote AS is_staged,
    coalesce(max(record_number), 0) AS record_count,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records,
    to_json(list_filter(expected, lambda name: NOT list_contains(header, name)))::VARCHAR AS absent_columns,
    to_json(list_filter(header, lambda name: NOT list_contains(expected, name)))::VARCHAR AS unknown_columns,
    has_unclosed_quote
FROM described GROUP BY file_name, header, expected, has_unclosed_quote
"""


def append_staging(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Idempotently append the delivered reviews to the staging table and return row counts per source file."""
    warehouse = open_warehouse(spark, root)
    warehouse.raw_reviews.start_with(read_table(spark, data_dir, "raw_reviews"))
    staging.stage_review_files(
        read_table(spark, data_dir, "review_csv_lines"), warehouse
    )
    return staging.append_staged_reviews(warehouse)


APPENDED_STAGING_SQL = f"""
SELECT source_file, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, count(*) FILTER (product_id_raw IS NULL) AS null_product_rows
FROM (SELECT *, false AS added FROM raw_reviews UNION ALL SELECT *, true FROM ({STAGED_REVIEWS_SQL}))
GROUP BY 1
"""


def clean_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the typed review table, assigning consecutive IDs in file and record order."""
    warehouse = open_warehouse(spark, root)
    warehouse.reviews.overwrite(
        cleaning.clean_reviews(read_table(spark, data_dir, "raw_reviews"))
    )
    return warehouse.reviews.read()


REVIEW_RECORDS_SQL = f"""
SELECT source_file, source_row_number,
    {integer_sql("rating_raw")} AS rating,
    {integer_sql("is_recommended_raw")} AS is_recommended,
    {number_sql("helpfulness_raw")} AS helpfulness,
    {integer_sql("total_feedback_count_raw")} AS total_feedback_count,
    {integer_sql("total_neg_feedback_count_raw")} AS total_neg_feedback_count,
    {integer_sql("total_pos_feedback_count_raw")} AS total_pos_feedback_count,
    {trimmed_sql("submission_time_raw")} AS submission_time,
    {trimmed_sql("review_text_raw")} AS review_text,
    {trimmed_sql("review_title_raw")} AS review_title,
    {trimmed_sql("skin_tone_raw")} AS skin_tone,
    {trimmed_sql("eye_color_raw")} AS eye_color,
    coalesce(lower({trimmed_sql("skin_type_raw")}), 'unknown') AS skin_type,
    {trimmed_sql("hair_color_raw")} AS hair_color,
    trim(product_id_raw, ' ') AS product_id
FROM raw_reviews WHERE trim(product_id_raw, ' ') <> ''
"""
NUMBERED_REVIEWS_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, {integer_sql("source_row_number")} NULLS FIRST) AS review_id, *
FROM ({REVIEW_RECORDS_SQL})
"""
CLEANED_REVIEWS_SQL = (
    f"SELECT * EXCLUDE (source_file, source_row_number) FROM ({NUMBERED_REVIEWS_SQL})"
)

_RAW_REVIEWS_CTE_SQL = f"WITH raw_reviews AS ({STAGED_REVIEWS_SQL})"
DELIVERED_RECORDS_SQL = f"{_RAW_REVIEWS_CTE_SQL} {REVIEW_RECORDS_SQL}"
DELIVERED_REVIEWS_SQL = f"{_RAW_REVIEWS_CTE_SQL} {CLEANED_REVIEWS_SQL}"


def clean_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the typed product table."""
    warehouse = open_warehouse(spark, root)
    warehouse.products.overwrite(read_products(spark, data_dir))
    return warehouse.products.read()


PRODUCT_COLUMNS_SQL = f"""
    trim(product_id_raw, ' ') AS product_id,
    {trimmed_sql("product_name_raw")} AS product_name,
    {integer_sql("brand_id_raw")} AS brand_id,
    {trimmed_sql("brand_name_raw")} AS brand_name,
    {integer_sql("loves_count_raw")} AS loves_count,
    {number_sql("rating_raw")} AS product_rating,
    {integer_sql("reviews_raw")} AS product_review_count,
    {trimmed_sql("ingredients_raw")} AS ingredients,
    {number_sql("price_usd_raw")} AS price_usd,
    {integer_sql("limited_edition_raw")} AS limited_edition,
    {integer_sql("new_raw")} AS new_flag,
    {integer_sql("online_only_raw")} AS online_only,
    {integer_sql("out_of_stock_raw")} AS out_of_stock,
    {integer_sql("store_exclusive_raw")} AS store_exclusive,
    {trimmed_sql("highlights_raw")} AS highlights,
    {trimmed_sql("primary_category_raw")} AS primary_category,
    {trimmed_sql("secondary_category_raw")} AS secondary_category,
    {trimmed_sql("tertiary_category_raw")} AS tertiary_category
"""
CLEANED_PRODUCTS_SQL = f"SELECT {PRODUCT_COLUMNS_SQL} FROM raw_products WHERE trim(product_id_raw, ' ') <> ''"


def ingredient_terms(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the ingredient table, with one row per ingredient mention in a skincare product."""
    warehouse = open_warehouse(spark, root)
    warehouse.ingredients.overwrite(read_ingredient_mentions(spark, data_dir))
    return warehouse.ingredients.read()


INGREDIENT_TERMS_SQL = f"""
SELECT product_id, brand_name, product_name, primary_category, secondary_category,
    lower(trim(translate(piece, '[]"' || chr(39), ''), ' ')) AS ingredient
FROM (SELECT *, unnest(string_split(ingredients, ',')) AS piece FROM ({CLEANED_PRODUCTS_SQL}))
WHERE primary_category = 'Skincare' AND ingredient <> ''
"""


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the five tables that all reports read and return statistics for each stored table."""
    warehouse = open_warehouse(spark, root)
    rebuild_tables(
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "raw_products"),
        warehouse,
    )
    return describe_tables(warehouse)


WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {column_count} AS column_count,"
    f" count(DISTINCT {trimmed_sql(product_id_col)}) AS product_count FROM ({source_sql})"
    for name, column_count, product_id_col, source_sql in [
        ("raw_reviews_staging", 21, "product_id_raw", "FROM raw_reviews"),
        ("raw_product_info_staging", 27, "product_id_raw", "FROM raw_products"),
        ("cleaned_reviews", 15, "product_id", REVIEW_RECORDS_SQL),
        ("product_info", 18, "product_id", CLEANED_PRODUCTS_SQL),
        ("ingredient_terms", 6, "product_id", INGREDIENT_TERMS_SQL),
    ]
)

# Shared CTEs for queries over the cleaned tables.
CLEANED_TABLES_SQL = f"""
WITH reviews AS ({REVIEW_RECORDS_SQL}), products AS ({CLEANED_PRODUCTS_SQL}), mentions AS ({INGREDIENT_TERMS_SQL}),
    contents AS (SELECT DISTINCT product_id, ingredient FROM mentions)
"""
