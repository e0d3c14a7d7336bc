"""The warehouse folder layout, and the job that rebuilds the source tables for all reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom import files, schemas
from reviewloom.functions.parsing import blank_to_null
from reviewloom.plans.cleaning import clean_products, clean_reviews, ingredient_terms
from reviewloom.sources.database import create_database, register_table
from reviewloom.sources.journal import CommitLog
from reviewloom.sources.store import Store, Table, run_concurrently

# Names of the export table and the collection in a published database.
PUBLISHED_EXPORT = "skincare_reviews_es_export"
PUBLISHED_COLLECTION = "skincare_reviews"


class Warehouse(Store):
    """A store that defines the table and file locations for every job in the library."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.review_staging_files = self.path("staging/reviews")
        self.product_staging_files = self.path("staging/products")
        self.export_files = self.path("export/documents")
        self.bulk_files = self.path("export/bulk")
        self.statistics_results = self.path("results/statistics")
        self.search_results = self.path("results/search")
        self.heatmap_results = self.path("results/heatmap")
        self.delivery_exports = self.path("export/deliveries")

        # Rows are committed atomically with their list of source shards. The three cleaned tables also commit together.
        self.staged, self.cleaned = (
            CommitLog(spark, self.path(f"_journals/{name}"))
            for name in ("staged", "cleaned")
        )
        self.raw_reviews = self.table(
            "raw_reviews_staging", schemas.RAW_REVIEWS, self.staged
        )
        self.appended_shards = self.table(
            "checks/appended_shards", schemas.APPENDED_SHARDS, self.staged
        )
        self.raw_products = self.table(
            "raw_product_info_staging", schemas.RAW_PRODUCTS, self.staged
        )
        self.reviews = self.table("cleaned_reviews", schemas.REVIEWS, self.cleaned)
        self.applied_shards = self.table(
            "checks/applied_shards", schemas.APPENDED_SHARDS, self.cleaned
        )
        self.products = self.table("product_info", schemas.PRODUCTS, self.cleaned)
        self.ingredients = self.table(
            "ingredient_terms", schemas.INGREDIENT_TERMS, self.cleaned
        )
        self.broken_review_files = self.table("quarantine/review_files", schemas.LINES)
        self.broken_product_files = self.table(
            "quarantine/product_files", schemas.LINES
        )
        self.exported = self.table("exported_documents", schemas.EXPORTED_DOCUMENTS)
        self.collection = self.keyed_table(
            "review_docs", schemas.STORED_DOCUMENTS, ["review_id"], ["update_seq"]
        )

        self.published_names = {table: table.name for table in self.core_tables}
        self.published_names |= {
            self.exported: PUBLISHED_EXPORT,
            self.collection: PUBLISHED_COLLECTION,
        }
        self._database_note = self.path("database.txt")
        for table in self.published_names:
            table.on_change = self._register

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at `root`, which must exist: a mistyped path would otherwise read as empty tables."""
        files.require_folder(spark, root)
        return cls(spark, root)

    @property
    def core_tables(self) -> list[Table]:
        """The two staging tables and the three cleaned tables."""
        return [
            self.raw_reviews,
            self.raw_products,
            self.reviews,
            self.products,
            self.ingredients,
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name for `spark.sql`."""
        for table in [*self.core_tables, self.exported, self.collection]:
            table.read().createOrReplaceTempView(table.name)

    def publish_as(self, database: str) -> None:
        """Register the tables under `database` in the session catalogue, and re-register them on every change.

        Each is an external table over a single plain Parquet folder. No data is copied or computed, so if the
        catalogue is not persistent, call this again in each new session.
        """
        create_database(self.spark, database, self.path("database"))
        files.write_text_file(self.spark, self._database_note, database)
        for table in self.published_names:
            table.start_with(table.read())
            self._register(table)

    def _register(self, table: Table) -> None:
        if database := files.read_text_file(self.spark, self._database_note):
            create_database(self.spark, database, self.path("database"))
            published_schema = (
                schemas.DOCUMENTS if table is self.collection else table.schema
            )
            register_table(
                self.spark,
                database,
                self.published_names[table],
                published_schema,
                table.plain_folder(),
            )


def rebuild_tables(
    raw_reviews: DataFrame, raw_products: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Overwrite the staging tables, then rebuild the cleaned tables from them. Returns row counts by table."""
    with warehouse.staged.change(afresh=True):
        staged_counts = run_concurrently(
            warehouse.spark,
            {
                warehouse.raw_reviews.name: lambda: warehouse.raw_reviews.overwrite(
                    raw_reviews
                ),
                warehouse.raw_products.name: lambda: warehouse.raw_products.overwrite(
                    raw_products
                ),
            },
        )
    return staged_counts | rebuild_cleaned_tables(warehouse)


def rebuild_cleaned_tables(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the review, product and ingredient tables from the staging tables. Returns row counts by table."""
    reviews = warehouse.reviews
    products = warehouse.products
    ingredients = warehouse.ingredients
    with warehouse.cleaned.change(afresh=True):
        cleaned_counts = run_concurrently(
            warehouse.spark,
            {
                reviews.name: lambda: reviews.overwrite(
                    clean_reviews(warehouse.raw_reviews.read())
                ),
                products.name: lambda: products.overwrite(
                    clean_products(warehouse.raw_products.read())
                ),
            },
        )
        return cleaned_counts | {
            ingredients.name: ingredients.overwrite(ingredient_terms(products.read()))
        }


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row, column and distinct product counts of each stored staging and cleaned table."""

    def describe_table(table: Table) -> DataFrame:
        df = table.read()
        product_id = F.col(
            "product_id" if "product_id" in df.columns else "product_id_raw"
        )
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_distinct(blank_to_null(product_id)).alias("product_count"),
        )

    return reduce(DataFrame.union, map(describe_table, warehouse.core_tables))
