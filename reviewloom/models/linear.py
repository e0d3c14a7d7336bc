"""Fit MLlib's linear models to large datasets with sparse, high-dimensional binary features.

MLlib's own solver scales every feature to unit variance. With an unstandardised penalty, rare features then have by
far the highest curvature, so the number of passes grows with the number of examples. Each pass also transfers
full-width vectors from every task. This solver minimises the same loss over the same examples with L-BFGS
(Nocedal, 1980), using a feature scaling that accounts for the penalty.

Examples stay on the executors in blocks, while coefficients, gradients and step history are partitioned into feature
slices. In each pass, the slices send every task the weights its examples need and receive its partial gradient. The
next step depends only on dot products (Chen, Wang and Zhou, 2014), so a pass collects those rather than the vectors.
The coefficients are collected once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewloom.scratch import get_checkpoint_folder

# Pickle this module by value so executors can compute gradients without having the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps margins (one row per output) and labels to the total loss and its gradient with respect to the margins.
LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

_EXAMPLES_PER_BLOCK = 2_500
_FEATURES_PER_SLICE = 2**16

# The L-BFGS history size, and the number of steps over which convergence is checked.
_REMEMBERED_STEPS, _JUDGED_STEPS = 8, 4
# After an executor failure, lost slices are recomputed from the last checkpoint.
_STEPS_PER_CHECKPOINT = 16


def fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    num_features: int,
    tasks: int,
) -> tuple[Model, int]:
    """Fit `estimator` with an unstandardised ridge penalty, and return the model and the iteration count.

    Each example has a `label` and a sparse `features` vector of size `num_features` with at least one nonzero entry.
    The labels must not all be equal. The examples are distributed evenly across `tasks` partitions.
    """
    count, label_stddev, max_label = examples.agg(
        F.count("*"), F.stddev("label"), F.max("label")
    ).first()
    spark = examples.sparkSession
    blocks = _partition_examples(examples, tasks)

    def solve(
        loss: LossFunction, num_outputs: int, curvature: float, penalty: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        return _fit_linear_model(
            spark,
            blocks,
            count,
            (num_outputs, num_features),
            loss,
            curvature,
            penalty,
            estimator.getTol(),
        )

    if isinstance(estimator, LinearRegression):
        # MLlib divides this penalty by the standard deviation of the labels.
        weights, intercepts, iterations = solve(
            _squared_loss, 1, 1.0, estimator.getRegParam() / label_stddev
        )
        return (
            _build_mllib_model(
                LinearRegressionModel,
                estimator.uid,
                DenseVector(weights[0]),
                float(intercepts[0]),
            ),
            iterations,
        )

    num_classes = int(max_label) + 1
    is_multinomial = estimator.getFamily() == "multinomial" or num_classes > 2
    loss, num_outputs = (
        (_softmax_loss, num_classes) if is_multinomial else (_logistic_loss, 1)
    )
    weights, intercepts, iterations = solve(
        loss, num_outputs, (num_classes - 1) / num_classes**2, estimator.getRegParam()
    )
    matrix = DenseMatrix(num_outputs, num_features, weights.ravel(), isTransposed=True)
    model = _build_mllib_model(
        LogisticRegressionModel,
        estimator.uid,
        matrix,
        DenseVector(intercepts),
        num_classes,
        is_multinomial,
    )
    return model.setProbabilityCol(estimator.getProbabilityCol()), iterations


def _build_mllib_model(kind: type[Model], *args: object) -> Model:
    """Build an MLlib model from given coefficients via its JVM constructor, which has no Python equivalent."""
    return kind(
        kind._new_java_obj(
            f"{kind.__module__}.{kind.__name__}".replace("pyspark", "org.apache.spark"),
            *args,
        )
    )


def _squared_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    errors = margins - labels
    return (errors**2).sum() / 2, errors


def _logistic_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_normaliser = np.logaddexp(0, margins)
    return (log_normaliser - labels * margins).sum(), np.exp(
        margins - log_normaliser
    ) - labels


def _softmax_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_probs = margins - np.logaddexp.reduce(margins)
    one_hot = np.arange(len(margins))[:, None] == labels
    return -log_probs[one_hot].sum(), np.exp(log_probs) - one_hot


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack examples into blocks with dictionary-encoded feature indices, which are cheap to reread on each pass."""
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_PER_BLOCK):
            block = batch.slice(start, _EXAMPLES_PER_BLOCK)
            feature_ids, codes = np.unique(
                block["slots"].flatten().to_numpy(), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "slots": [feature_ids.tobytes()],
                    "places": [
                        codes.astype(np.min_scalar_type(len(feature_ids))).tobytes()
                    ],
                    "lengths": [
                        block["slots"]
                        .value_lengths()
                        .to_numpy()
                        .astype(np.int32)
                        .tobytes()
                    ],
                    "labels": [block["label"].to_numpy().astype(float).tobytes()],
                }
            )


def _unpack_block(block: Row) -> tuple[np.ndarray, ...]:
    feature_ids = np.frombuffer(block.slots, np.int32)
    codes = np.frombuffer(block.places, np.min_scalar_type(len(feature_ids)))
    return (
        feature_ids,
        codes,
        np.frombuffer(block.lengths, np.int32),
        np.frombuffer(block.labels),
    )


def _partition_examples(examples: DataFrame, tasks: int) -> RDD:
    """Pack the examples into blocks and distribute them round-robin across `tasks` partitions.

    An RDD keeps its partitioner, so later passes do not shuffle the examples again.
    """
    indexed = examples.select(
        "label", F.unwrap_udt("features")["indices"].alias("slots")
    )
    packed = indexed.mapInArrow(
        _pack, "slots binary, places binary, lengths binary, labels binary"
    )
    keyed = packed.rdd.mapPartitionsWithIndex(
        lambda partition_id, blocks: enumerate(blocks, partition_id)
    )
    partitioned = keyed.partitionBy(tasks).map(
        lambda pair: _unpack_block(pair[1]), preservesPartitioning=True
    )
    get_checkpoint_folder(examples.sparkSession)
    partitioned.checkpoint()
    return partitioned


def _shuffle_all_to_all(records: RDD, num_partitions: int) -> RDD:
    """Shuffle the n-th record of each partition to partition n, as a single list ordered by source partition.

    A union with a co-partitioned RDD puts that list before the records of that RDD's partition n.
    """

    def sort_by_source(received: Iterator[tuple[int, tuple]]) -> Iterator[list]:
        yield [record for _, record in sorted(tagged for _, tagged in received)]

    keyed = records.mapPartitionsWithIndex(
        lambda source_id, partition: enumerate(
            (source_id, record) for record in partition
        )
    )
    return keyed.partitionBy(num_partitions).mapPartitions(
        sort_by_source, preservesPartitioning=True
    )


def _unpack_mask(mask: np.ndarray | bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(mask, np.uint8)).view(bool)


def _count_feature_frequencies(
    blocks: Iterator[tuple], num_slices: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each slice, a bitmask of the features in a task's examples and the example count for each of them."""
    frequencies = np.zeros(num_slices * _FEATURES_PER_SLICE, np.int64)
    for feature_ids, codes, *_ in blocks:
        frequencies[feature_ids] += np.bincount(codes)
    for counts in np.split(frequencies, num_slices):
        yield np.packbits(counts > 0), counts[counts > 0]


def _compute_partial_gradients(
    trial_weights: list[tuple], blocks: Iterator[tuple], loss: LossFunction
) -> Iterator[tuple]:
    """Yield, for each slice, a task's weight gradient, intercept gradient and total loss at `trial_weights`."""
    masks, sliced_weights, partial_intercepts = zip(*trial_weights)
    column_index = np.cumsum(_unpack_mask(np.concatenate(masks)), dtype=np.int32) - 1
    weights = np.hstack(sliced_weights).astype(float, order="C")
    intercepts = sum(partial_intercepts)
    weight_grad = np.zeros(weights.shape)
    intercept_grad = np.zeros(intercepts.shape)
    total_loss = 0.0
    for feature_ids, codes, lengths, labels in blocks:
        columns, codes, offsets = (
            column_index[feature_ids],
            codes.astype(np.intp),
            np.cumsum(lengths) - lengths,
        )
        margins = (
            np.array([np.add.reduceat(row[columns][codes], offsets) for row in weights])
            + intercepts
        )
        block_loss, margin_grad = loss(margins, labels)
        for weight_grad_row, margin_grad_row in zip(weight_grad, margin_grad):
            weight_grad_row[columns] += np.bincount(
                codes, np.repeat(margin_grad_row, lengths)
            )
        intercept_grad += margin_grad.sum(axis=1, keepdims=True)
        total_loss += block_loss
    slice_ends = np.cumsum([weight_slice.shape[1] for weight_slice in sliced_weights])
    for slice_grad in np.hsplit(weight_grad, slice_ends[:-1]):
        yield slice_grad.astype(np.float32), intercept_grad, total_loss


def _compute_step(state: SimpleNamespace, step_coeffs: np.ndarray) -> np.ndarray:
    """Return a slice's step as the linear combination of its directions given by `step_coeffs`."""
    return sum(
        np.multiply(*pair, dtype=float)
        for pair in zip(step_coeffs, state.directions, strict=True)
    )


def _compute_coefficients(state: SimpleNamespace, point: np.ndarray) -> np.ndarray:
    """Return a slice's weights per output, with its contribution to the intercept in the last column.

    The optimiser works on centred, scaled features, so `point` is converted back to the original feature space.
    """
    coefficients = point * state.scale
    coefficients[:, -1] -= coefficients[:, :-1] @ state.means
    return coefficients


def _compute_trial_weights(
    state: SimpleNamespace, step_coeffs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, for each task, its mask, the masked weights after a trial step and the slice's partial intercepts."""
    coefficients = _compute_coefficients(
        state, state.point + _compute_step(state, step_coeffs)
    )
    weights = coefficients[:, :-1].astype(np.float32)
    for mask in state.masks:
        yield mask, weights.compress(
            _unpack_mask(mask)[state.used], axis=1
        ), coefficients[:, -1:]


def _apply_step(
    shares: list[tuple],
    state: SimpleNamespace,
    step_coeffs: np.ndarray,
    history: list[int],
    count: int,
    penalty: float,
) -> SimpleNamespace:
    """Return a slice's state after a step, given the tasks' partial gradients in `shares`.

    The state includes the slice's contribution to the objective `value` and to the dot `products` of all directions.
    """
    step = _compute_step(state, step_coeffs)
    point = state.point + step
    gradient = np.zeros(step.shape)
    for mask, (weight_grad, intercept_grad, _) in zip(state.masks, shares, strict=True):
        gradient[:, np.flatnonzero(_unpack_mask(mask)[state.used])] += weight_grad
        gradient[:, -1:] += intercept_grad
    weights = _compute_coefficients(state, point)[:, :-1]
    gradient /= count
    gradient[:, :-1] += penalty * weights - gradient[:, -1:] * state.means
    gradient *= state.scale
    objective = (
        state.is_first * sum(loss for *_, loss in shares) / count
        + penalty / 2 * (weights**2).sum()
    )

    new_directions = [
        gradient,
        step.astype(np.float32),
        (gradient - state.directions[0]).astype(np.float32),
    ]
    retained = [i + offset for i in history for offset in (0, 1)]
    directions = new_directions + [state.directions[i] for i in retained]
    products = np.pad(state.products[np.ix_(retained, retained)], (3, 0))
    rows = np.reshape(new_directions, (3, -1))
    products[:, :3] = [
        rows @ direction.astype(float).ravel() for direction in directions
    ]
    products[:3] = products[:, :3].T
    updates = {
        "point": point,
        "directions": directions,
        "value": float(objective),
        "products": products,
    }
    return SimpleNamespace(**vars(state) | updates)


def _fit_linear_model(
    spark: SparkSession,
    blocks: RDD,
    count: int,
    shape: tuple[int, int],
    loss: LossFunction,
    curvature: float,
    penalty: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Minimise the mean loss plus penalty, and return the weights, intercepts and iteration count.

    `curvature` is a typical second derivative of the loss. It only affects the speed of convergence.
    """
    num_outputs, num_features = shape
    tasks = blocks.getNumPartitions()
    num_slices = -(-num_features // _FEATURES_PER_SLICE)

    def init_slice(
        slice_id: int, received: Iterator[list]
    ) -> Iterator[SimpleNamespace]:
        frequencies = np.zeros(_FEATURES_PER_SLICE)
        masks = []
        for mask, counts in next(received):
            frequencies[_unpack_mask(mask)] += counts
            masks.append(mask)
        state = SimpleNamespace(
            is_first=slice_id == 0,
            masks=masks,
            used=frequencies > 0,
            means=frequencies[frequencies > 0] / count,
        )
        # Scale only halfway to a unit Hessian diagonal. Full scaling would slow convergence for co-occurring features.
        state.scale = (
            curvature * np.append(state.means * (1 - state.means), 1) + penalty
        ) ** -0.25
        # Only the first slice includes the intercepts and the loss, to avoid double counting.
        state.scale[-1] *= state.is_first
        state.point = np.zeros((num_outputs, len(state.scale)))
        state.directions, state.products = [np.zeros(state.point.shape)], np.zeros(
            (1, 1)
        )
        yield state

    def take_step(
        slices: RDD,
        step_coeffs: np.ndarray,
        history: list[int],
        should_checkpoint: bool,
    ) -> tuple[RDD, float, np.ndarray]:
        weights = _shuffle_all_to_all(
            slices.flatMap(lambda state: _compute_trial_weights(state, step_coeffs)),
            tasks,
        )
        gradients = weights.union(blocks).mapPartitions(
            lambda records: _compute_partial_gradients(next(records), records, loss)
        )
        new_slices = (
            _shuffle_all_to_all(gradients, num_slices)
            .union(slices)
            .mapPartitions(
                lambda records: [
                    _apply_step(*records, step_coeffs, history, count, penalty)
                ],
                preservesPartitioning=True,
            )
        )
        new_slices.persist(StorageLevel.MEMORY_AND_DISK)
        if should_checkpoint:
            new_slices.checkpoint()
        stats = new_slices.map(lambda state: (state.value, state.products.tolist()))
        collected = (
            spark.createDataFrame(stats, "value double, products array<array<double>>")
            .toArrow()
            .to_pydict()
        )
        return (
            new_slices,
            sum(collected["value"]),
            np.sum(collected["products"], axis=0),
        )

    feature_counts = _shuffle_all_to_all(
        blocks.mapPartitions(
            lambda partition: _count_feature_frequencies(partition, num_slices)
        ),
        num_slices,
    )
    final_slices, iterations = _minimise_lbfgs(
        take_step, feature_counts.mapPartitionsWithIndex(init_slice, True), tolerance
    )
    packed = final_slices.map(
        lambda state: (
            np.packbits(state.used).tobytes(),
            _compute_coefficients(state, state.point).tobytes(),
        )
    )
    collected = (
        spark.createDataFrame(packed, "mask binary, coefficients binary")
        .toArrow()
        .to_pydict()
    )
    final_slices.unpersist()

    weights = np.zeros(shape)
    slice_coeffs = [
        np.frombuffer(buffer).reshape(num_outputs, -1)
        for buffer in collected["coefficients"]
    ]
    weights[:, _unpack_mask(b"".join(collected["mask"]))[:num_features]] = np.hstack(
        [coeffs[:, :-1] for coeffs in slice_coeffs]
    )
    return weights, sum(coeffs[:, -1] for coeffs in slice_coeffs), iterations


def _minimise_lbfgs(
    take_step: Callable[..., tuple[RDD, float, np.ndarray]],
    slices: RDD,
    tolerance: float,
) -> tuple[RDD, int]:
    """Run L-BFGS from `slices` until the relative improvement over the last few steps is at most `tolerance`.

    A step is a linear combination of directions: the gradient, then previous steps (latest first), each followed by
    its gradient difference. `take_step` applies one step in a single pass and returns the updated slices, the
    objective value and the dot products of the new directions.
    """
    slices, objective, products = take_step(slices, np.zeros(1), [], False)
    objectives = [objective]
    while (
        len(objectives) <= _JUDGED_STEPS
        or objectives[-1 - _JUDGED_STEPS] - objectives[-1] > tolerance * objectives[-1]
    ):
        positive_curvature_indices = [
            i for i in range(1, len(products), 2) if products[i, i + 1] > 0
        ]
        history = positive_curvature_indices[:_REMEMBERED_STEPS]
        step_coeffs = _compute_search_direction(products, history)
        # Backtracking line search: halve the step until the Armijo condition holds or rounding would hide the decrease.
        while (
            armijo_bound := objectives[-1] + 1e-4 * (products[0] @ step_coeffs)
        ) < objectives[-1]:
            new_slices, objective, new_products = take_step(
                slices,
                step_coeffs,
                history,
                len(objectives) % _STEPS_PER_CHECKPOINT == 0,
            )
            if objective <= armijo_bound:
                break
            new_slices.unpersist()
            step_coeffs = step_coeffs / 2
        else:
            break
        slices.unpersist()
        slices, products, objectives = (
            new_slices,
            new_products,
            [*objectives, objective],
        )
    return slices, len(objectives) - 1


def _compute_search_direction(products: np.ndarray, history: list[int]) -> np.ndarray:
    """Compute the coefficients of the quasi-Newton step with the L-BFGS two-loop recursion.

    `history` holds the indices, among the directions, of the previous steps used to estimate curvature.
    """
    step_coeffs = -np.eye(len(products))[0]
    alphas = []
    curvatures = products.diagonal(1)
    for i in history:
        alphas.append(products[i] @ step_coeffs / curvatures[i])
        step_coeffs[i + 1] -= alphas[-1]
    if history:
        step_coeffs *= curvatures[history[0]] / products.diagonal()[history[0] + 1]
    for i, alpha in zip(reversed(history), reversed(alphas)):
        step_coeffs[i] += alpha - products[i + 1] @ step_coeffs / curvatures[i]
    return step_coeffs
