"""Linear models that predict a review's recommendation flag, star rating and author skin type from its text.

The features are the unigrams and bigrams of the text and the unigrams of the title. Stop words are kept because 'not'
and 'no' carry much of the meaning. Feature hashing retains every feature without having to build a vocabulary.
"""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom import files
from reviewloom.functions.text import tokenize
from reviewloom.models import linear
from reviewloom.schemas import DOUBLE, schema_of
from reviewloom.scratch import checkpoint
from reviewloom.session import literal_table
from reviewloom.sources.store import Store

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
TOLERANCE = 1e-4

# Size of the hashed feature space: this many hash slots per training example, clamped to these bounds.
_SLOTS_PER_EXAMPLE = 4
_MIN_SLOTS = 2**14
_MAX_SLOTS = 2**20
_EXAMPLES_PER_TASK = 20_000
_UNLIMITED = 2**31 - 1

SKIN_TYPE_LABELS = ("combination", "dry", "normal", "oily")

# Added to every document so that at least one feature exists even if no review has any text.
_CONSTANT_FEATURE = "<review>"


def with_text_features(docs: DataFrame) -> DataFrame:
    """Add a `wording` array column with the features extracted from each review's text and title."""
    tokens = F.col("_words")
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.size(tokens)),
        lambda first, second: F.concat_ws(" ", first, second),
    )
    title_tokens = F.transform(
        tokenize(F.col("review_title")), lambda token: F.concat(F.lit("title:"), token)
    )
    tokenized = docs.withColumn("_words", tokenize(F.col("review_text")))
    return tokenized.select(
        *docs.columns,
        F.concat(
            F.array(F.lit(_CONSTANT_FEATURE)), tokens, bigrams, title_tokens
        ).alias("wording"),
    )


class ReviewTextModel(ABC):
    """Base class for text models persisted in a store. One in five documents, selected by id, is held out for evaluation."""

    name: str
    target: str
    # One synthetic example with no text is added per label, so that a model can be fitted however little data there is.
    prior_labels: tuple[float, ...]

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def label(self) -> Column:
        """Return the target as a numeric label, or null where it is missing or invalid."""

    @abstractmethod
    def estimator(self, **params) -> Estimator:
        """Build the estimator with the given parameters."""

    @abstractmethod
    def predictions(self) -> list[Column]:
        """Return the prediction columns derived from the fitted model's output."""

    @abstractmethod
    def quality(self, held_out: DataFrame, training: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics. Both inputs contain the prediction columns and `label`."""

    def train(
        self,
        docs: DataFrame,
        max_examples: int | None = None,
        tolerance: float = TOLERANCE,
    ) -> DataFrame:
        """Fit and save the model, along with its metrics and predictions for all of `docs`. Return the predictions.

        Training uses every labelled document outside the holdout set. If there are more than `max_examples`, they are
        sampled by a hash of their id. Fitting stops when the relative improvement in loss falls below `tolerance`.
        """
        spark = docs.sparkSession
        is_example, example_count = _build_sample_filter(
            docs, ~_is_held_out() & self.label().isNotNull(), max_examples
        )
        example_count += len(self.prior_labels)
        priors = literal_table(
            spark, [(label,) for label in self.prior_labels], schema_of(label=DOUBLE)
        )
        priors = priors.coalesce(1).withColumn(
            "wording", F.array(F.lit(_CONSTANT_FEATURE))
        )

        slots = min(
            max(1 << (_SLOTS_PER_EXAMPLE * example_count).bit_length() - 1, _MIN_SLOTS),
            _MAX_SLOTS,
        )
        vectorizer = HashingTF(
            inputCol="wording", outputCol="features", binary=True, numFeatures=slots
        )
        text_features = with_text_features(docs).select(
            "review_id", self.target, "wording"
        )
        vectors = checkpoint(vectorizer.transform(text_features).drop("wording"))
        examples = vectors.where(is_example).select(self._label(), "features")
        examples = examples.union(vectorizer.transform(priors).drop("wording"))
        # Regularization weakens as the training set grows. Standardization is off, so rare terms are shrunk the most.
        reg_param = 0.5 / math.sqrt(example_count)
        estimator = self.estimator(
            regParam=reg_param, standardization=False, tol=tolerance, maxIter=_UNLIMITED
        )
        model, iterations = _fit(estimator, examples, example_count, slots)
        log.info(
            "Fitted %s to %d examples in %d iterations",
            self.name,
            example_count,
            iterations,
        )
        with files.replacing(spark, self._model_path()) as output_path:
            PipelineModel([vectorizer, model]).save(output_path)

        # Reload the model: a freshly fitted one references the session and cannot always be serialized to executors.
        reloaded_model = PipelineModel.load(self._model_path()).stages[-1]
        predictions = self.store.save(
            self._entry("predictions"), self._results(reloaded_model.transform(vectors))
        )
        labelled = predictions.select("*", self._label()).dropna(subset="label")
        metrics = self.quality(
            labelled.where("is_held_out"), labelled.where("NOT is_held_out")
        )
        log.info(
            "Held-out quality of %s: %s",
            self.name,
            self.store.save(self._entry("quality"), metrics).first(),
        )
        return predictions

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the saved model's predictions for `docs`."""
        text_features = with_text_features(docs).select(
            "review_id", self.target, "wording"
        )
        return self._results(
            PipelineModel.load(self._model_path()).transform(text_features)
        )

    def stored_quality(self) -> DataFrame:
        """Return the holdout metrics from the latest training run."""
        return self.store.table(self._entry("quality")).read()

    def _entry(self, artifact: str) -> str:
        return f"models/{self.name}/{artifact}"

    def _label(self) -> Column:
        return self.label().cast("double").alias("label")

    def _results(self, scored: DataFrame) -> DataFrame:
        return scored.select(
            "review_id",
            _is_held_out().alias("is_held_out"),
            self.target,
            *self.predictions(),
        )

    def _model_path(self) -> str:
        return self.store.path(self._entry("model"))


def _is_held_out() -> Column:
    return F.col("review_id") % HOLDOUT_MODULUS == 0


def _fit(
    estimator: Estimator, examples: DataFrame, example_count: int, slots: int
) -> tuple[Model, int]:
    """Return the fitted model and its iteration count. MLlib's solver is only cheap when the data fits in one task."""
    if example_count < _EXAMPLES_PER_TASK:
        model = estimator.fit(examples.coalesce(1))
        return model, model.summary.totalIterations
    # Each task shuffles a full gradient on every pass, so limit the task count by both data size and available cores.
    num_tasks = min(
        example_count // _EXAMPLES_PER_TASK + 1,
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    return linear.fit(estimator, examples, slots, num_tasks)


def _build_sample_filter(
    docs: DataFrame, is_eligible: Column, max_examples: int | None
) -> tuple[Column, int]:
    """Return a filter for eligible documents and its row count, downsampling only if they exceed `max_examples`."""
    if max_examples is None:
        return is_eligible, docs.where(is_eligible).count()
    normalized_hash = F.shiftrightunsigned(F.xxhash64("review_id"), 11) / 2.0**53
    fraction = 1.0
    while (
        count := docs.where(is_eligible & (normalized_hash < fraction)).count()
    ) > max_examples:
        fraction *= 0.98 * max_examples / count
    return is_eligible & (normalized_hash < fraction), count


class RecommendationModel(ReviewTextModel):
    """Predicts the probability that a review recommends its product, used to impute missing flags."""

    name, target, prior_labels = "recommendation", "is_recommended", (0.0, 1.0)

    def label(self) -> Column:
        return F.when(F.col("is_recommended").isin(0, 1), F.col("is_recommended"))

    def estimator(self, **params) -> Estimator:
        return LogisticRegression(probabilityCol="chances", **params)

    def predictions(self) -> list[Column]:
        probability = vector_to_array(F.col("chances"))[1]
        imputed = F.coalesce("is_recommended", (probability >= 0.5).cast("int"))
        return [probability.alias("probability"), imputed.alias("filled_recommended")]

    def quality(self, held_out: DataFrame, training: DataFrame) -> DataFrame:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        ).evaluate(held_out)
        has_both_labels = F.min("label") < F.max("label")
        return held_out.agg(
            F.count("*").alias("held_out_docs"),
            F.when(has_both_labels, auc).alias("area_under_roc"),
        )


class RatingModel(ReviewTextModel):
    """Predicts a review's star rating from its text, used to flag ratings that contradict the text."""

    name, target, prior_labels = "rating", "rating", (1.0, 5.0)

    def label(self) -> Column:
        return F.when(F.col("rating").between(1, 5), F.col("rating"))

    def estimator(self, **params) -> Estimator:
        return LinearRegression(solver="l-bfgs", **params)

    def predictions(self) -> list[Column]:
        predicted_rating = F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0))
        is_contradictory = F.coalesce(
            F.abs(self.label() - predicted_rating) >= 2, F.lit(False)
        )
        return [
            predicted_rating.alias("predicted_rating"),
            is_contradictory.alias("is_contradictory"),
        ]

    def quality(self, held_out: DataFrame, training: DataFrame) -> DataFrame:
        return held_out.withColumn(
            "usual", training.agg(F.avg("label")).scalar()
        ).selectExpr(
            "count(1) AS held_out_docs",
            "sqrt(avg(pow(label - predicted_rating, 2))) AS rmse",
            "sqrt(avg(pow(label - usual, 2))) AS baseline_rmse",
        )


class SkinTypeModel(ReviewTextModel):
    """Predicts the skin type of a review's author, so that reviews without one can be assigned to a segment."""

    name, target = "skin_type", "skin_type"
    prior_labels = tuple(map(float, range(len(SKIN_TYPE_LABELS))))

    def label(self) -> Column:
        return (
            F.nullif(
                F.array_position(F.lit(list(SKIN_TYPE_LABELS)), F.col("skin_type")),
                F.lit(0),
            )
            - 1
        )

    def estimator(self, **params) -> Estimator:
        return LogisticRegression(
            family="multinomial", probabilityCol="chances", **params
        )

    def predictions(self) -> list[Column]:
        predicted_skin_type = F.get(
            F.lit(list(SKIN_TYPE_LABELS)), F.col("prediction").cast("int")
        )
        confidence = F.greatest(
            F.array_max(vector_to_array(F.col("chances"))),
            F.lit(1 / len(SKIN_TYPE_LABELS)),
        )
        return [
            predicted_skin_type.alias("predicted_skin_type"),
            confidence.alias("confidence"),
        ]

    def quality(self, held_out: DataFrame, training: DataFrame) -> DataFrame:
        return held_out.withColumn(
            "usual", training.agg(F.mode("skin_type", deterministic=True)).scalar()
        ).selectExpr(
            "count(1) AS held_out_docs",
            "avg(int(skin_type = predicted_skin_type)) AS accuracy",
            "avg(int(skin_type = usual)) AS baseline_accuracy",
        )
