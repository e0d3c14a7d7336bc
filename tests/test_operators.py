"""Test the generic operators against plain Python reference results on skewed and edge-case data."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewloom.operators import matrix
from reviewloom.operators import upsert as upserts
from reviewloom.operators.facets import label_rows, terms_facet
from reviewloom.operators.joins import (
    broadcast_limit,
    lookup_join,
    checkpoint_and_measure,
    salted_join,
)
from reviewloom.operators.numbering import (
    number_rows,
    with_running_offset,
    with_surrogate_key,
)
from reviewloom.operators.quantiles import exact_medians, interpolated_quantile
from reviewloom.operators.ranking import top_k
from reviewloom.plans.segments import heatmap_cells, heatmap_legend
from tests.helpers import assert_rows, rows, table


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 1 and a third have a null key."""
    records = [[(1, 0), (None, i), (i, i)][i % 3] for i in range(3000)]
    return table(spark, "key int, value int", records).repartition(24)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup = table(
        spark,
        "key long, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-1, "e")],
    )
    assert_rows(
        salted_join(skewed, lookup, ["key"], how, rows_per_salt=50),
        rows(skewed.join(lookup, "key", how)),
    )


def test_salted_join_spreads_hot_keys(spark, as_if_large, skewed):
    lookup = table(spark, "key int, name string", [(1, "a")])
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.33
    assert (
        largest_task_share(
            salted_join(skewed, lookup, ["key"], "left", rows_per_salt=30)
        )
        < 0.25
    )


@pytest.mark.parametrize(("text_size", "broadcasts"), [(10, True), (2000, False)])
def test_lookup_join_respects_broadcast_threshold(
    spark, configure, skewed, text_size, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    lookup = checkpoint_and_measure(
        table(spark, "key int, texts array<string>", [(1, ["x" * text_size])])
    )
    joined = lookup_join(skewed, lookup, ["key"], "left")
    assert broadcast_limit(spark) == 1024
    assert (
        "broadcast" in joined._jdf.queryExecution().analyzed().toString()
    ) == broadcasts


def test_running_offset_across_range_partitions(spark, as_if_large):
    weights = [random.Random(i).randrange(5) for i in range(500)]
    df = table(spark, "id int, weight long", enumerate(weights))
    expected = [(i, weight, sum(weights[i + 1 :])) for i, weight in enumerate(weights)]
    assert_rows(
        with_running_offset(df, [F.desc("id")], F.col("weight"), "before"), expected
    )


@pytest.mark.parametrize("max_block_rows", [10_000, 10], ids=["by blocks", "crowded"])
def test_surrogate_key_is_dense_and_ordered(spark, as_if_large, max_block_rows):
    rng = random.Random(1)
    records = [
        (rng.choice(["f10", "f9", "é"]), rng.randrange(-9000, 30_000))
        for _ in range(600)
    ]
    records += [("f9", None)] * 50 + [("f10", 7)] * 300
    df = table(spark, "file string, position int", records)
    ordered = sorted(records, key=lambda row: (row[0], row[1] is not None, row[1] or 0))
    numbered = with_surrogate_key(df, ["file"], F.col("position"), "id", max_block_rows)
    assert_rows(
        numbered, [(*row, number) for number, row in enumerate(ordered, start=1)]
    )


def test_number_rows_spreads_duplicates_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, 4000, 1, 1).select(F.lit("same").alias("value"))
    numbered = number_rows(duplicates, ["value"], "id")
    assert sorted(row.id for row in numbered.collect()) == list(range(1, 4001))
    assert largest_task_share(numbered.where("id > 0")) < 0.5


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, as_if_large, k):
    df = spark.range(4000).selectExpr("IF(id % 4 = 0, NULL, 'hot') AS group", "id")
    groups = {
        None: range(3996, -1, -4),
        "hot": [i for i in range(3999, 0, -1) if i % 4],
    }
    expected = [
        (group, i, rank)
        for group, ids in groups.items()
        for rank, i in enumerate(ids[:k], start=1)
    ]
    assert_rows(top_k(df, [F.desc("id")], k, ["group"]), expected)


def test_terms_facet_breaks_ties_by_value_and_counts_remaining_rows(spark):
    df = table(
        spark, "value string", [(value,) for value in [*"bbaaccdE", None, None, None]]
    )
    assert_rows(terms_facet(df, "value", 2), [("a", 2, 1, 4), ("b", 2, 2, 4)])
    assert_rows(terms_facet(df, "value", 1, order=["value"]), [("E", 1, 1, 7)])


def test_labels_may_overlap(spark):
    conditions = {"small": F.col("id") < 2, "odd": F.col("id") % 2 == 1}
    assert_rows(
        label_rows(spark.range(3), "kind", conditions),
        [(0, "small"), (1, "small"), (1, "odd")],
    )


@pytest.mark.parametrize(
    "bits", [upserts.BITMAP_BITS, 128], ids=["sparse bitmap", "colliding bitmap"]
)
def test_upsert_is_order_independent_and_idempotent(spark, monkeypatch, bits):
    monkeypatch.setattr(upserts, "BITMAP_BITS", bits)
    rng = random.Random(2)
    stored = [(i, "stored", 150 if i % 7 == 0 else None) for i in range(200)]
    changes = [
        (rng.choice([3, rng.randrange(260)]), rng.choice(["new", None]), 2 * v + 1)
        for v in range(150)
    ]
    expected = {
        row[0]: row for row in sorted(stored + changes, key=lambda row: row[2] or 0)
    }.values()

    schema = "id long, text string, version long"
    merged = table(spark, schema, stored)
    for batch in (changes[70:], changes[:90]):
        merged = upserts.upsert(
            merged, table(spark, schema, batch), ["id"], ["version"]
        )
    assert_rows(merged, expected)


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([1, 2, 3, 4, *[5] * 6], 25 / 6),
        ([2, 2, 9], 2.0),
        ([1, 5], 1.0),
        ([1, 5, 5, None], 2.0),
        ([None], None),
    ],
)
def test_interpolated_median(spark, as_if_large, values, median):
    assert_rows(
        interpolated_quantile(table(spark, "x int", [(x,) for x in values]), "x"),
        [(median,)],
    )


def test_exact_medians(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-50, 2**31) // rng.choice([1, 2**28]) for _ in range(size)]
        for size in range(1, 30)
    }
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    expected = [
        (group, float(statistics.median(values))) for group, values in groups.items()
    ]
    assert_rows(
        exact_medians(table(spark, "group int, x int", records), "x", "group"), expected
    )


def test_heatmap_cells_and_legend(spark):
    rates = [
        ("Value & Gift Sets", skin_type, rate)
        for skin_type, rate in zip("abcd", [0.5, 0.8125, 1.0, 0.75])
    ]
    rates += [("Sunscreen", skin_type, 0.5) for skin_type in "abce"] + [
        ("Masks", skin_type, 0.1) for skin_type in "abc"
    ]
    rates += [("Masks", "d", None)] + [(None, skin_type, 0.0) for skin_type in "abcf"]
    schema = "secondary_category string, skin_type string, recommendation_rate double"
    cells = heatmap_cells(table(spark, schema, rates))
    by_cell = {row[:2]: row[2:] for row in rows(cells)}

    assert Counter(category for category, _ in by_cell) == {
        "Value & Gift Sets": 6,
        "Sunscreen": 6,
    }
    assert by_cell["Value & Gift Sets", "b"] == ("Gift Sets", 8, 0.8125, 0.625, "81.2%")
    assert by_cell["Sunscreen", "f"] == ("Sunscreen", None, None, None, "N/A")
    assert_rows(heatmap_legend(cells), [(0.5, 1.0, "50.0%", "100.0%")])


def test_min_max_scaling_returns_null_for_constant_values(spark):
    cells = table(spark, "rate double", [(0.5,), (0.5,)])
    assert_rows(matrix.min_max_scale_cells(cells, "rate", "scaled"), [(0.5, None)] * 2)
