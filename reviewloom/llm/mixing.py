"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with probability 0.4. Independent
Bernoulli sampling would miss the target through sampling variance. Instead, documents are paired and their expected
word counts are randomly redistributed until one is fully selected or rejected; the other is paired with the next
document. This preserves both the inclusion probabilities and the total. Undecided documents are merged up a tree of
small groups, so a source of any size is sampled in parallel. Only built-in functions run on the executors.

The document left undecided at the root tends to be one of the longest, and rounding it can put a small source far off
its target. Each source's few heavy documents are therefore sampled first, and the light ones absorb the residual.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.tables import unused_column_name, stored, with_lookup_columns, words
from reviewloom.operators.numbering import number_rows

FAN_IN = 64

# A document is heavy if it exceeds both its source's mean length and 1 / _HEAVY_PARTITIONS of the source's words,
# so each source has fewer than _HEAVY_PARTITIONS heavy documents.
_HEAVY_PARTITIONS = 256

_ROOT_ROUNDS_UP = "nodes = 1 AND 2 * undecided.mass >= undecided.words"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    ranked_sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked_sources.select(
        "source",
        F.get(weights, ((F.col("rank") - 1) % len(pattern)).cast("int")).alias(
            "weight"
        ),
    )


def _with_word_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, repeatedly redistributing any excess over a source's limit to the others."""
    limit = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(limit, weight * words_per_weight)
            )
        words_per_weight = remaining_words / remaining_weight


def _pivotal_sampling_step(state: Column, rival: Column) -> Column:
    """Redistribute the expected words of the undecided unit and `rival` so that one is selected or rejected."""
    pivot, selected = state["undecided"], state["won"]
    total_mass = pivot["mass"] + rival["mass"]
    max_mass = F.least(pivot["words"], total_mass)
    min_mass = F.greatest(total_mass - rival["words"], F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(pivot["unit"], rival["unit"]), 11) / 2.0**53
    )

    def allocate_mass(first: Column, second: Column) -> Column:
        remainder = second.withField("mass", total_mass - first["words"])
        first_selected = F.struct(
            remainder.alias("undecided"),
            F.array_append(selected, first["unit"]).alias("won"),
        )
        second_rejected = F.struct(
            first.withField("mass", total_mass).alias("undecided"),
            selected.alias("won"),
        )
        return F.when(total_mass >= first["words"], first_selected).otherwise(
            second_rejected
        )

    return F.when(
        uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass,
        allocate_mass(pivot, rival),
    ).otherwise(allocate_mass(rival, pivot))


def _assign_units_to_leaves(
    units: DataFrame, sources: DataFrame, heavy: bool, leaves: Column
) -> DataFrame:
    """Hash-partition each source's heavy or light units into `leaves` nodes, each unit with mass `chance * words`."""
    source_columns = ("source_size", "units", "chance")
    enriched_units = with_lookup_columns(
        units,
        sources,
        {"source": F.col("source")},
        lambda row: {c: row[c] for c in source_columns},
    )
    is_heavy = F.col("words") * F.least("units", F.lit(_HEAVY_PARTITIONS)) > F.col(
        "source_size"
    )
    undecided = F.struct(
        "unit",
        F.col("words").cast("double").alias("words"),
        F.expr("chance * words AS mass"),
    )
    return enriched_units.where(
        F.expr("chance > 0 AND words > 0") & (is_heavy == heavy)
    ).select(
        "source",
        F.pmod("unit", leaves).alias("node"),
        leaves.alias("nodes"),
        undecided.alias("undecided"),
    )


def _sample_within_nodes(candidates: DataFrame) -> DataFrame:
    """Sample each tree node, returning its word count (`entered`), selected units (`won`) and `undecided` unit."""
    nodes = candidates.groupBy("source", "node", "nodes").agg(
        F.sort_array(F.collect_list("undecided")).alias("queue"),
        F.sum("undecided.words").alias("entered"),
    )
    initial_state = F.struct(
        F.get("queue", 0).alias("undecided"), F.array().cast("array<long>").alias("won")
    )
    final_state = F.aggregate(
        F.slice("queue", 2, F.size("queue")), initial_state, _pivotal_sampling_step
    )
    return stored(
        nodes.withColumn("outcome", final_state).select(
            "source", "node", "nodes", "entered", "outcome.*"
        )
    )


def _get_sampled_units(settled: DataFrame) -> DataFrame:
    """Return the selected units, plus each root's undecided unit if its inclusion probability is at least 0.5."""
    selected = F.expr(f"if({_ROOT_ROUNDS_UP}, array_append(won, undecided.unit), won)")
    return settled.select("source", F.explode(selected).alias("unit"))


def _adjust_for_rounding_residual(sources: DataFrame, heavy: DataFrame) -> DataFrame:
    """Adjust each source's `chance` so that its light units absorb the rounding residual of the `heavy` ones."""
    residuals = heavy.withColumn(
        "over", F.expr(f"undecided.mass - if({_ROOT_ROUNDS_UP}, undecided.words, 0)")
    )

    def adjust_probability(root: Column) -> dict[str, Column]:
        adjustment = F.zeroifnull(
            F.try_divide(root["over"], F.col("source_size") - root["entered"])
        )
        return {"chance": F.least(F.col("chance") + adjustment, F.lit(1.0))}

    return stored(
        with_lookup_columns(
            sources, residuals, {"source": F.col("source")}, adjust_probability
        )
    )


def _sample_extra_copies(
    units: DataFrame, sources: DataFrame, fan_in: int
) -> DataFrame:
    """Return the (`source`, `unit`) pairs that get one extra copy beyond the integer part of their source's `rate`."""
    sources = sources.withColumn("chance", F.col("rate") % 1)
    levels = [
        _sample_within_nodes(
            _assign_units_to_leaves(units, sources, heavy=True, leaves=F.lit(1))
        )
    ]
    candidates = _assign_units_to_leaves(
        units,
        _adjust_for_rounding_residual(sources, levels[0]),
        heavy=False,
        leaves=F.ceil(F.col("units") / fan_in),
    )
    parent_exprs = [f"node DIV {fan_in} AS node", f"ceil(nodes / {fan_in}) AS nodes"]
    while True:
        levels.append(_sample_within_nodes(candidates))
        candidates = (
            levels[-1]
            .where("nodes > 1")
            .selectExpr("source", *parent_exprs, "undecided")
        )
        if candidates.isEmpty():
            return reduce(DataFrame.union, map(_get_sampled_units, levels))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given a table of `source` and `weight`.

    The word budget is `share` times the corpus word count, with each source capped at `max_copies` times its own size.
    Adds `size` (word count), `source_size`, the source's `target` and `copies`. A source deviates from its target by at
    most half the length of one of its documents: a light one, if the light documents can absorb the heavy ones'
    rounding residual. The result depends on the rows and `seed`, not on their partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies, and multiple weights for one
    source are summed. A null or empty text has size 0 and no copies. Ids may be null. Rows with the same source, id and
    text are sampled as a single unit of their combined size. Empty input produces no rows.
    """
    if share < 0 or max_copies < 0 or fan_in < 2:
        raise ValueError(
            "share and max_copies cannot be negative, and fan_in must be at least 2"
        )
    word_count = F.size(words("text")).cast("long")
    unit_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    source_key = {"source": F.col("source")}

    doc_sizes = docs.select("source", unit_key.alias("unit"), word_count.alias("size"))
    units = stored(
        doc_sizes.groupBy("source", "unit").agg(F.sum("size").alias("words"))
    )
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("units")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = with_lookup_columns(
        sources,
        weights,
        source_key,
        lambda row: {"weight": F.zeroifnull(row["weight"])},
    )
    sources = _with_word_targets(stored(sources), share, max_copies)
    sources = sources.withColumn("rate", F.try_divide("target", "source_size"))

    mix_plan = with_lookup_columns(
        docs.withColumn("size", word_count),
        sources,
        source_key,
        lambda row: {
            "source_size": row["source_size"],
            "target": row["target"],
            "copies": F.floor(row["rate"]),
        },
    )

    def compute_copies(sampled_unit: Column) -> dict[str, Column]:
        total_copies = F.col("copies") + sampled_unit.isNotNull().cast("int")
        return {
            "copies": F.when(F.col("size") > 0, total_copies).otherwise(0).cast("int")
        }

    return with_lookup_columns(
        mix_plan,
        _sample_extra_copies(units, sources, fan_in),
        {"unit": unit_key, **source_key},
        compute_copies,
    )


def replicate_rows(mix_plan: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row of the plan `copies` times."""
    copy_column = unused_column_name(mix_plan, "copy")
    return mix_plan.withColumn(
        copy_column, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_column)
