"""Validate results with no SQL equivalent against dense linear algebra, exact counts and held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from reviewloom.models import effects, linear, wording
from reviewloom.models.meanings import suggest_cohort_terms
from reviewloom.models.topics import review_topics
from reviewloom.plans import profile
from reviewloom.plans.cohorts import SKIN_CONCERNS, cohort_terms
from reviewloom.queries import models
from reviewloom.queries.common import read_documents
from reviewloom.schemas import DOCUMENTS
from tests.helpers import assert_rows, document, rows, table

RATINGS_SCHEMA = "product_id string, skin_type string, rating int"


def solve_ridge(design, target, penalties):
    design = np.array(design, dtype=float)
    return np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ np.array(target)
    ).tolist()


@pytest.fixture
def ratings():
    rng = random.Random(1)
    skin_types = ["dry", "dry", "oily", "unknown", "rare"]
    records = [
        (
            f"P{rng.choice([0, rng.randrange(12), rng.randrange(12)])}",
            rng.choice(skin_types),
            rating,
        )
        for rating in rng.choices([1, 2, 3, 4, 5, 5, 0, 10, None], k=600)
    ]
    return [*records, ("island", "only here", 1), ("unrated", "dry", None)]


@pytest.mark.parametrize(
    "max_direct", [effects.MAX_DIRECT_UNKNOWNS, 0], ids=["direct", "iterative"]
)
def test_adjusted_ratings_match_closed_form_ridge(spark, ratings, max_direct):
    valid_rows = [row for row in ratings if row[2] in range(1, 6)]
    products = sorted({row[0] for row in valid_rows})
    skin_types = sorted({row[1] for row in valid_rows})
    mean = float(np.mean([rating for _, _, rating in valid_rows]))
    design = [
        [name in (product, skin_type) for name in products + skin_types]
        for product, skin_type, _ in valid_rows
    ]
    solution = solve_ridge(
        design, [rating - mean for _, _, rating in valid_rows], [10] * len(design[0])
    )
    product_ratings = {
        name: [row[2] for row in valid_rows if row[0] == name] for name in products
    }
    expected = [
        (
            name,
            len(product_ratings[name]),
            float(np.mean(product_ratings[name])),
            mean + p,
        )
        for name, p in zip(products, solution)
    ]
    assert_rows(
        effects.adjusted_product_ratings(
            table(spark, RATINGS_SCHEMA, ratings), max_direct=max_direct
        ),
        expected,
    )


def test_ingredient_effects_match_closed_form_ridge(spark, ratings):
    rng = random.Random(2)
    formulas = {f"P{i}": {"water", *rng.sample("abcde", 2)} for i in range(11)} | {
        "unrated": {"z"}
    }
    mentions = table(
        spark,
        "product_id string, ingredient string",
        [(p, i) for p in formulas for i in formulas[p]] * 2,
    )
    examples = [
        (formulas[product], rating)
        for product, _, rating in ratings
        if product in formulas and rating in range(1, 6)
    ]
    design = [[True, *(name in formula for name in "abcde")] for formula, _ in examples]
    intercept, *slopes = solve_ridge(
        design, [rating for _, rating in examples], [0] + [10] * 5
    )
    coefs = dict(zip("abcde", slopes)) | {"water": 0.0, "z": 0.0}
    expected = [
        (name, sum(name in formula for formula, _ in examples), effect, intercept)
        for name, effect in coefs.items()
    ]
    assert_rows(
        effects.ingredient_effects(mentions, table(spark, RATINGS_SCHEMA, ratings)),
        expected,
    )
    assert (
        effects.ingredient_effects(mentions, table(spark, RATINGS_SCHEMA, [])).count()
        == 0
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    reviews = spark.range(90_000).selectExpr(
        "IF(id < 3, 'rare', IF(id % 3 = 0, 'dry', 'oily')) AS skin_type",
        "IF(id % 11 = 1, NULL, int(id % 7)) AS rating",
        "IF(id < 3, NULL, sin(id)) AS helpfulness",
        "int(1e6 / (id + 1)) AS total_feedback_count",
    )
    reviews_pdf = reviews.toPandas()
    estimates = rows(profile.approx_quantiles(reviews))
    assert len(estimates) == 8 * len(profile.PERCENTILES)
    for skin_type, field, percentile, count, value in estimates:
        values = reviews_pdf[field][reviews_pdf.skin_type == skin_type].dropna()
        target_rank = count * percentile / 100
        tolerance = count / 1000 + 1
        assert count == len(values) and (values == value).any()
        assert (values < value).sum() <= target_rank + tolerance and (
            values <= value
        ).sum() >= target_rank - tolerance


def test_approx_distinct_counts_are_within_tolerance(spark):
    reviews = spark.range(200_000).selectExpr(
        "IF(id < 5, 'tiny', concat('f', id % 3)) AS source_file",
        "concat('P', id % 1001) AS product_id",
        "IF(id < 5, NULL, concat('text ', id DIV 2)) AS review_text",
    )
    counts = [
        F.count("*"),
        F.count_distinct("product_id"),
        F.count_distinct("review_text"),
    ]
    exact = rows(reviews.rollup("source_file").agg(*counts))
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.03), pytest.approx(row[3], rel=0.03))
        for row in exact
    ]
    assert rows(profile.approx_distinct_profile(reviews)) == expected
    assert rows(profile.approx_distinct_profile(reviews.limit(0))) == [(None, 0, 0, 0)]


def test_recommendations_are_predicted_for_held_out_documents(
    spark, data_dir, warehouse
):
    predictions = models.predict_recommendation(spark, data_dir, warehouse.root)
    pdf = predictions.toPandas()
    assert len(pdf) == read_documents(spark, data_dir).count()
    assert (
        pdf.is_held_out == (pdf.review_id % 5 == 0)
    ).all() and pdf.probability.between(0, 1).all()
    assert (
        pdf.filled_recommended
        == pdf.is_recommended.fillna((pdf.probability >= 0.5).astype(int))
    ).all()

    positives, negatives = (
        pdf.probability[pdf.is_held_out & (pdf.is_recommended == flag)].to_numpy()
        for flag in (1, 0)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    model = wording.RecommendationModel(warehouse)
    assert auc >= 0.8
    assert model.stored_quality().first().area_under_roc == pytest.approx(auc)
    assert_rows(model.score(read_documents(spark, data_dir)), rows(predictions))


def test_ratings_are_predicted_for_held_out_documents(spark, data_dir, warehouse):
    pdf = models.predict_rating_from_text(spark, data_dir, warehouse.root).toPandas()
    is_rated = pdf.rating.between(1, 5)
    error = (pdf.rating - pdf.predicted_rating).abs()
    assert (
        pdf.predicted_rating.between(1, 5).all()
        and (pdf.is_contradictory == (is_rated & (error >= 2))).all()
    )
    metrics = wording.RatingModel(warehouse).stored_quality().first()
    assert metrics.rmse == pytest.approx(
        (error[is_rated & pdf.is_held_out] ** 2).mean() ** 0.5
    )
    assert metrics.rmse <= 0.85 * metrics.baseline_rmse


def test_skin_types_are_inferred_for_held_out_documents(spark, data_dir, warehouse):
    pdf = models.infer_skin_type(spark, data_dir, warehouse.root).toPandas()
    assert (
        pdf.predicted_skin_type.isin(wording.SKIN_TYPE_LABELS).all()
        and pdf.confidence.between(0.25, 1).all()
    )
    holdout = pdf[pdf.is_held_out & pdf.skin_type.isin(wording.SKIN_TYPE_LABELS)]
    metrics = wording.SkinTypeModel(warehouse).stored_quality().first()
    assert metrics.accuracy == pytest.approx(
        (holdout.skin_type == holdout.predicted_skin_type).mean()
    )
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.1


def test_held_out_labels_do_not_leak_into_training(spark, warehouse):
    def train_and_predict(held_out_rating):
        labels = [held_out_rating if i % 5 == 0 else 1 + 4 * (i % 2) for i in range(60)]
        docs = [
            document(i, rating=rating, review_text=["not good", "good"][i % 2])
            for i, rating in enumerate(labels)
        ]
        predictions = wording.RatingModel(warehouse).train(
            table(spark, DOCUMENTS, docs)
        )
        return predictions.select("review_id", "predicted_rating")

    expected = rows(train_and_predict(1))
    assert_rows(train_and_predict(5), expected)


def test_model_without_training_examples_predicts_uniform_probabilities(
    spark, warehouse
):
    predictions = wording.SkinTypeModel(warehouse).train(
        table(spark, DOCUMENTS, [document(1), document(5)])
    )
    assert [row.confidence for row in predictions.collect()] == pytest.approx(
        [0.25, 0.25]
    )


@pytest.mark.parametrize(("themes", "k"), [(3, 3), (3, 12), (5, 10)])
def test_topics_separate_synthetic_themes(spark, themes, k):
    rng = random.Random(3)

    def make_text(theme):
        return " ".join(
            ["skin cream", *(f"t{theme}w{rng.randrange(8)}" for _ in range(12))]
        )

    docs = [
        document(i, rating=1 + i % themes, review_text=make_text(i % themes))
        for i in range(600)
    ]
    topics = review_topics(
        table(spark, DOCUMENTS, [*docs, document(-1)]).coalesce(1), k, terms_per_topic=3
    ).collect()
    assert (
        sorted(topics)[0][:3] == (0, None, 1)
        and sum(topic.doc_count for topic in topics) == 601
    )
    # Reviews of theme N have rating N + 1 and terms prefixed with "tNw", so a pure topic's rating identifies its terms.
    assigned_topics = [topic for topic in topics if topic.doc_count and topic.topic_id]
    pure_topics = [
        topic
        for topic in assigned_topics
        if topic.leading_terms.startswith(f"t{topic.mean_rating - 1:g}w")
    ]
    assert sum(topic.doc_count for topic in pure_topics) == 600


def test_topics_cover_all_reviews_with_large_vocabulary(spark):
    docs = spark.range(200_000).selectExpr(
        "1 AS rating", "1 AS is_recommended", "'w' || id % 40000 AS review_text"
    )
    assert (
        sum(
            topic.doc_count
            for topic in review_topics(docs, k=3).collect()
            if topic.topic_id
        )
        == 200_000
    )


def test_topics_handle_minimal_and_empty_input(spark):
    topics = review_topics(
        table(spark, DOCUMENTS, [document(1, review_text="alone"), document(2)]), k=1
    )
    assert [row[:3] for row in rows(topics)] == [(0, None, 1), (1, "alon", 1)]
    assert review_topics(table(spark, DOCUMENTS, [])).count() == 0


def test_training_uses_single_document_terms_and_respects_max_examples(
    spark, warehouse, caplog
):
    caplog.set_level("INFO", "reviewloom")
    docs = table(
        spark,
        DOCUMENTS,
        [
            document(i, rating=1 + 4 * (i % 2), review_text=f"word{i}")
            for i in range(100)
        ],
    )
    train_predictions = (
        wording.RatingModel(warehouse).train(docs).where("NOT is_held_out").collect()
    )
    assert all(
        (row.predicted_rating > 3) == (row.rating > 3) for row in train_predictions
    )
    wording.RatingModel(warehouse).train(docs, max_examples=30)
    assert (
        15
        <= [
            record.args[1]
            for record in caplog.records
            if record.msg.startswith("Fitted")
        ][-1]
        <= 30 + 2
    )


def test_held_out_query_term_is_suggested_only_for_its_cohort(spark, data_dir):
    cohorts = SKIN_CONCERNS | {"acne_reviews": "acne blemish"}
    suggestions = suggest_cohort_terms(
        read_documents(spark, data_dir), cohorts
    ).collect()
    assert [row.cohort for row in suggestions if row.term == "breakout"] == [
        "acne_reviews"
    ]
    assert not {row.term for row in suggestions} & set(
        sum(cohort_terms(spark, cohorts).values(), [])
    )


def test_suggested_terms_share_context_with_query_terms(spark):
    templates = ["cleared my {} overnight", "painful {} along jaw", "caused {} again"]
    texts = [
        template.format(word)
        for template in templates
        for word in ("acne", "pimples", "pimples", "pimple")
    ]
    texts += ["lovely scent lingers", "pump broke again", None]
    docs = table(
        spark,
        DOCUMENTS,
        [document(i, review_text=text) for i, text in enumerate(texts * 5)],
    )
    suggestions = suggest_cohort_terms(
        docs, {"spots": "acne", "unheard": "zzz"}, size=1
    )
    assert rows(suggestions.drop("similarity", "lift", "margin")) == [
        ("spots", "pimpl", "pimples", "acn", 45, 1)
    ]


@pytest.fixture
def fitted_both_ways(spark, warehouse, monkeypatch, caplog):
    """Return a function that compares a multi-task fit with a single-task MLlib fit on the same examples."""
    caplog.set_level("INFO", "reviewloom")
    # Synthetic reviews: most words are rare, and the first word correlates with the labels.
    docs = spark.range(26_000).selectExpr(
        "id AS review_id",
        "transform(sequence(1, 6), n -> int(pow(300, pmod(xxhash64(id, n), 1000) / 1000))) AS words",
        "int(IF(id % 3 = 0, pmod(xxhash64(id), 4), words[0] % 4)) AS kind",
        "array_join(words, ' ') AS review_text",
        "string(words[0]) AS review_title",
        "1 + kind AS rating",
        "int(kind > 0) AS is_recommended",
        "array('combination', 'dry', 'normal', 'oily')[kind] AS skin_type",
    )

    def compare_solvers(model_cls, column):
        predictions = model_cls(warehouse).train(docs).orderBy("review_id").toPandas()
        assert (
            model_cls(warehouse)
            .score(docs)
            .orderBy("review_id")
            .toPandas()
            .equals(predictions)
        )
        monkeypatch.setattr(wording, "_EXAMPLES_PER_TASK", 30_000)
        expected = model_cls(warehouse).train(docs).orderBy("review_id").toPandas()
        iterations = [
            record.args[2]
            for record in caplog.records
            if record.msg.startswith("Fitted")
        ]
        return (predictions[column] - expected[column]).abs(), *iterations

    return compare_solvers


def test_distributed_skin_type_training_needs_fewer_iterations_than_mllib(
    fitted_both_ways,
):
    differences, iterations, mllib_iterations = fitted_both_ways(
        wording.SkinTypeModel, "confidence"
    )
    assert (differences < 0.01).all()
    assert iterations < mllib_iterations / 2


@pytest.fixture
def gathered(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    df_cls, sizes = type(spark.range(0)), []
    to_arrow = df_cls.toArrow

    def to_arrow_spy(df):
        result = to_arrow(df)
        sizes.append(result.nbytes)
        return result

    monkeypatch.setattr(df_cls, "toArrow", to_arrow_spy)
    return sizes


def test_distributed_recommendation_training_limits_data_collected_to_driver(
    fitted_both_ways, gathered
):
    differences, iterations, mllib_iterations = fitted_both_ways(
        wording.RecommendationModel, "probability"
    )
    assert (differences < 0.01).all()
    assert iterations < len(gathered) < mllib_iterations / 2
    assert max(gathered) < 300_000 and sum(gathered) < 4_000_000


def test_distributed_rating_training_limits_data_collected_to_driver(
    fitted_both_ways, gathered
):
    differences, iterations, mllib_iterations = fitted_both_ways(
        wording.RatingModel, "predicted_rating"
    )
    assert (differences < 0.04).all()
    assert iterations < len(gathered) < mllib_iterations / 2
    assert max(gathered) < 300_000 and sum(gathered) < 4_000_000


def test_large_vocabulary_coefficients_are_collected_once(spark, warehouse, gathered):
    # Synthetic reviews: the title determines the rating, and no two texts share a word.
    docs = spark.range(45_000).selectExpr(
        "id AS review_id",
        "concat('a', id, ' b', id, ' c', id) AS review_text",
        "string(id % 4) AS review_title",
        "int(1 + id % 4) AS rating",
    )
    model = wording.RatingModel(warehouse)
    model.train(docs)
    *iteration_bytes, coefficient_bytes = gathered
    assert (
        max(iteration_bytes) < 10_000
        and sum(iteration_bytes) < coefficient_bytes < 1_100_000
    )
    assert model.stored_quality().first().rmse < 0.02


def test_coefficients_across_slices_match_closed_form_ridge(spark, monkeypatch):
    monkeypatch.setattr(linear, "_STEPS_PER_CHECKPOINT", 3)
    # The second slice has no active features, the third is partial, and one of the three tasks gets no examples.
    rng = random.Random(4)
    indices = [0, 7, 65_535, 131_072, 135_000, 139_999]
    num_features = 140_000
    feature_sets = [
        set(rng.sample(indices[i // 100 :], rng.randint(1, 4))) for i in range(200)
    ]
    labels = [
        sum(index % 5 for index in active) + rng.random() for active in feature_sets
    ]
    records = [
        (label, SparseVector(num_features, dict.fromkeys(active, 1.0)))
        for label, active in zip(labels, feature_sets)
    ]
    examples = spark.createDataFrame(
        spark.sparkContext.parallelize(records, 2), ["label", "features"]
    )
    model, _ = linear.fit(
        LinearRegression(regParam=0.1, tol=1e-10), examples, num_features, tasks=3
    )

    design = [
        [True, *(index in active for index in indices)] for active in feature_sets
    ]
    expected = solve_ridge(
        design, labels, [0] + [200 * 0.1 / np.std(labels, ddof=1)] * len(indices)
    )
    assert [model.intercept, *model.coefficients.toArray()[indices]] == pytest.approx(
        expected, abs=1e-5
    )
    assert (model.numFeatures, model.coefficients.numNonzeros()) == (
        num_features,
        len(indices),
    )


@pytest.fixture
def examples_among(spark, warehouse, monkeypatch):
    """Return a function that counts the examples passed to the solver for N labelled reviews, skipping the fit."""

    class FitIntercepted(Exception):
        pass

    def intercept_fit(estimator, examples, *_):
        raise FitIntercepted(examples.count())

    monkeypatch.setattr(wording, "checkpoint", lambda df: df)
    monkeypatch.setattr(wording, "_fit", intercept_fit)

    def count_training_examples(model_cls, num_reviews):
        docs = spark.range(num_reviews).selectExpr(
            "id AS review_id",
            "string(id) AS review_text",
            "string(NULL) AS review_title",
            "int(1 + id % 4) AS rating",
            "int(id % 2) AS is_recommended",
        )
        with pytest.raises(FitIntercepted) as exc_info:
            model_cls(warehouse).train(docs)
        return exc_info.value.args[0] - len(model_cls.prior_labels)

    return count_training_examples


def test_recommendation_model_uses_full_training_set_at_scale(examples_among):
    assert examples_among(wording.RecommendationModel, 15_000_000) == 12_000_000


def test_rating_model_uses_full_training_set_at_scale(examples_among):
    assert examples_among(wording.RatingModel, 15_000_000) == 12_000_000
