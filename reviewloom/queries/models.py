"""Models of ratings and review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.models import effects, meanings, topics, wording
from reviewloom.queries.common import (
    open_warehouse,
    read_ingredient_mentions,
    read_reviews,
    read_repartitioned_documents,
)


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings for reviewer bias, with shrinkage toward the mean for products with few reviews."""
    return effects.adjusted_product_ratings(read_reviews(spark, data_dir))


def ingredient_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each common ingredient's effect on ratings, controlling for the others."""
    return effects.ingredient_effects(
        read_ingredient_mentions(spark, data_dir), read_reviews(spark, data_dir)
    )


def predict_recommendation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a model to predict the recommendation flag from review text, and impute missing flags."""
    return wording.RecommendationModel(open_warehouse(spark, root)).train(
        read_repartitioned_documents(spark, data_dir)
    )


def predict_rating_from_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a model to predict ratings from review text, and flag reviews whose rating contradicts their text."""
    return wording.RatingModel(open_warehouse(spark, root)).train(
        read_repartitioned_documents(spark, data_dir)
    )


def infer_skin_type(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer the skin type of each review's author from the review text."""
    return wording.SkinTypeModel(open_warehouse(spark, root)).train(
        read_repartitioned_documents(spark, data_dir)
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the reviews and return the top terms and ratings per topic."""
    return topics.review_topics(read_repartitioned_documents(spark, data_dir))


def suggest_cohort_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest query expansion terms for each skin-concern cohort, based on word usage across all reviews."""
    return meanings.suggest_cohort_terms(read_repartitioned_documents(spark, data_dir))
