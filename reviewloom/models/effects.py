"""Ridge regressions on ratings that separate product effects from skin type effects, and estimate ingredient effects.

Both pre-aggregate by product, so the reviews are scanned once and heavily reviewed products do not cause skew.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join
from reviewloom.operators.layout import prevent_filter_pushdown
from reviewloom.plans.ingredients import distinct_product_ingredients, top_ingredients
from reviewloom.schemas import DOUBLE, LONG, TEXT, schema_of
from reviewloom.scratch import checkpoint, checkpoint_with_metrics
from reviewloom.session import literal_table

PENALTY = 10.0

# Up to this many unknowns, the normal equations are collected to the driver and solved directly.
MAX_DIRECT_UNKNOWNS = 200

RELATIVE_RESIDUAL = 1e-12
MAX_ITERATIONS = 500

_SKIN_EFFECTS_SCHEMA = schema_of(skin_type=TEXT, effect=DOUBLE)
_INGREDIENT_EFFECTS_SCHEMA = schema_of(
    ingredient=TEXT, review_count=LONG, effect=DOUBLE, intercept=DOUBLE
)


def _rating_sums(reviews: DataFrame, *keys: str) -> DataFrame:
    valid_ratings = prevent_filter_pushdown(reviews.select(*keys, "rating")).where(
        F.col("rating").between(1, 5)
    )
    return valid_ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def adjusted_product_ratings(
    reviews: DataFrame, penalty: float = PENALTY, max_direct: int = MAX_DIRECT_UNKNOWNS
) -> DataFrame:
    """Return each product's rating, adjusted for reviewer skin type and shrunk toward the global mean.

    A rating of 1 to 5 is modelled as the global mean plus a product effect plus a skin type effect, with an L2
    `penalty` on the effects. Given the skin type effects, each product's effect has a closed form, which
    leaves a system with one unknown per skin type.
    """
    cells = checkpoint(_rating_sums(reviews, "product_id", "skin_type"))
    global_mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("total") - global_mean * F.col("n"))
    use_direct_solver = cells.select("skin_type").distinct().count() <= max_direct
    skin_effects = (
        _solve_directly(cells, penalty)
        if use_direct_solver
        else _solve_iteratively(cells, penalty)
    )

    product_effect = F.sum(F.col("excess") - F.col("n") * F.col("effect")) / (
        F.sum("n") + penalty
    )
    return (
        lookup_join(cells, skin_effects, ["skin_type"])
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("rating_count"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            (global_mean + product_effect).alias("adjusted_rating"),
        )
    )


def _subtract_product_effects(
    cells: DataFrame, value_expr: str, penalty: float
) -> DataFrame:
    """Sum `value_expr` per skin type as `net`, after subtracting the regularised product effects."""
    effects = cells.groupBy("product_id").agg(
        (F.sum(F.expr(value_expr)) / (F.sum("n") + penalty)).alias("share")
    )
    net = F.sum(F.expr(value_expr) - F.col("n") * F.col("share")).alias("net")
    return (
        lookup_join(cells, effects, ["product_id"])
        .groupBy("skin_type")
        .agg(net, F.sum("n").alias("ratings"))
    )


def _solve_directly(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for the skin type effects on the driver.

    The caller must check that `skin_type` has low cardinality, which also bounds the cells collected per product.
    """
    rows = _subtract_product_effects(cells, "excess", penalty).collect()
    skin_type_index = {row.skin_type: i for i, row in enumerate(rows)}
    couplings = (
        cells.groupBy("product_id")
        .agg(
            F.collect_list(F.struct("skin_type", "n")).alias("cells"),
            (F.sum("n") + penalty).alias("weight"),
        )
        .withColumn("a", F.explode("cells"))
        .withColumn("b", F.explode("cells"))
        .groupBy("a.skin_type", "b.skin_type")
        .agg(F.sum(F.col("a.n") / F.col("weight") * F.col("b.n")))
    )
    normal_matrix = np.diag([row.ratings + float(penalty) for row in rows])
    for skin_type_a, skin_type_b, coupling in couplings.collect():
        normal_matrix[
            skin_type_index[skin_type_a], skin_type_index[skin_type_b]
        ] -= coupling
    effects = np.linalg.solve(normal_matrix, np.array([row.net for row in rows]))
    return literal_table(
        cells.sparkSession, zip(skin_type_index, effects.tolist()), _SKIN_EFFECTS_SCHEMA
    )


def _solve_iteratively(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for the skin type effects by preconditioned conjugate gradients, keeping all vectors in DataFrames."""
    preconditioned = F.col("residual") / (F.col("ratings") + penalty)
    norm = F.sum(F.col("residual") * preconditioned)
    state = _subtract_product_effects(cells, "excess", penalty).withColumnRenamed(
        "net", "residual"
    )
    state, metrics = checkpoint_with_metrics(
        state.withColumns({"effect": F.lit(0.0), "direction": preconditioned}),
        norm=norm,
    )
    current_norm = initial_norm = metrics["norm"]
    for _ in range(MAX_ITERATIONS):
        if current_norm <= initial_norm * RELATIVE_RESIDUAL**2:
            return state.select(*_SKIN_EFFECTS_SCHEMA.names)
        with_direction = lookup_join(
            cells, state.select("skin_type", "direction"), ["skin_type"]
        )
        state = state.join(
            _subtract_product_effects(with_direction, "n * direction", penalty).drop(
                "ratings"
            ),
            "skin_type",
        )
        matvec = F.col("net") + penalty * F.col("direction")
        state, metrics = checkpoint_with_metrics(
            state, curvature=F.sum(F.col("direction") * matvec)
        )
        step = current_norm / metrics["curvature"]
        update = {
            "effect": F.col("effect") + step * F.col("direction"),
            "residual": F.col("residual") - step * matvec,
        }
        state, metrics = checkpoint_with_metrics(
            state.withColumns(update).drop("net"), norm=norm
        )
        state = state.withColumn(
            "direction",
            preconditioned + metrics["norm"] / current_norm * F.col("direction"),
        )
        current_norm = metrics["norm"]
    raise ArithmeticError(
        f"The skin type effects did not converge in {MAX_ITERATIONS} iterations"
    )


def ingredient_effects(
    terms: DataFrame, reviews: DataFrame, k: int = 30, penalty: float = PENALTY
) -> DataFrame:
    """Estimate the effect on ratings of each of the `k` most used ingredients, controlling for the others.

    A rating of 1 to 5 is modelled as an intercept plus the effects of its product's ingredients, with an L2
    `penalty` on the effects. Spark aggregates the normal equations, which have (`k` + 1) ** 2 entries.
    """
    if k > MAX_DIRECT_UNKNOWNS:
        raise ValueError(f"At most {MAX_DIRECT_UNKNOWNS} ingredients can be compared")
    product_ingredients = checkpoint(distinct_product_ingredients(terms))
    names = [
        row.ingredient for row in top_ingredients(product_ingredients, k).collect()
    ]

    # Feature 0 is the intercept, which every product has; an ingredient's index is its 1-based position in `names`.
    indices = F.collect_set(
        F.array_position(F.lit(names).cast("array<string>"), F.col("ingredient"))
    )
    products = product_ingredients.groupBy("product_id").agg(
        F.array_union(indices, F.array(F.lit(0))).alias("features")
    )
    pair_sums = (
        products.join(_rating_sums(reviews, "product_id"), "product_id")
        .withColumn("i", F.explode_outer("features"))
        .withColumn("j", F.explode_outer("features"))
        .groupBy("i", "j")
        .agg(F.sum("n"), F.sum("total"))
    )
    gram_matrix = np.zeros((len(names) + 1, len(names) + 1))
    totals = np.zeros(len(names) + 1)
    for i, j, count, total in pair_sums.collect():
        gram_matrix[i, j] = count
        if i == j:
            totals[i] = total
    counts = np.diag(gram_matrix)
    if not counts[0]:
        return literal_table(terms.sparkSession, [], _INGREDIENT_EFFECTS_SCHEMA)

    # An ingredient present in none or all of the ratings has zero variance, so its effect stays exactly 0.
    active = [0, *np.flatnonzero((counts > 0) & (counts < counts[0]))]
    normal_matrix = gram_matrix[np.ix_(active, active)] + np.diag(
        [0.0] + [penalty] * (len(active) - 1)
    )
    solution = np.zeros(len(counts))
    solution[active] = np.linalg.solve(normal_matrix, totals[active])
    rows = [
        (name, int(counts[i]), solution[i], solution[0])
        for i, name in enumerate(names, start=1)
    ]
    return literal_table(terms.sparkSession, rows, _INGREDIENT_EFFECTS_SCHEMA)
