"""Test source mixing against hand-computed targets and check the guarantees of pivotal rounding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from reviewloom.llm.mixing import assign_cyclic_weights, plan_mix, replicate_rows
from tests.helpers import assert_rows, table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    edge_case_texts,
    split,
    with_colliding_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order(spark, as_if_large):
    docs_df = table(
        spark,
        "source string",
        [(name,) for name in ["b", None, "B", "😀", "a10", "a2", "￮", "b"]],
    )
    expected = [
        ("B", 3.0),
        ("a10", 1.0),
        ("a2", 2.0),
        ("b", 3.0),
        ("￮", 1.0),
        ("😀", 2.0),
        (None, 3.0),
    ]
    assert_rows(assign_cyclic_weights(docs_df, [3, 1, 2]), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 290, "unweighted": 100}
    docs_df = table(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("tiny", 1.0),
            ("small", 0.5),
            ("small", 0.5),
            ("large", 1.0),
            ("absent", 9.0),
        ],
    )
    # A third of the 500-word budget exceeds the cap for "tiny"; half of the remaining 480 exceeds the cap for "small".
    expected = [
        ("tiny", 20.0, 2),
        ("small", 200.0, 2),
        ("large", 280.0, 1),
        ("unweighted", 0.0, 0),
    ]
    assert_rows(
        plan_mix(docs_df, weights_df).select("source", "target", "copies"), expected
    )


def test_rounding_meets_targets_without_bias_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(3)
    records = [
        (n, "w " * rng.choice([2, 9, 40]), rng.choice(["hot", "hot", "hot", "a", None]))
        for n in range(5000)
    ]
    docs_df = table(spark, SOURCE_DOCUMENTS_SCHEMA, records)
    weights_df = table(spark, WEIGHTS_SCHEMA, [("hot", 9.0), ("a", 1.0), (None, 4.0)])
    plan_df = plan_mix(docs_df, weights_df, share=1.2, fan_in=16)
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()
    rows = plan_df.collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
        assert {row.copies for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        for size in (2, 9, 40):
            copies = [row.copies for row in source_rows if row.size == size]
            assert sum(copies) / len(copies) == pytest.approx(sampling_rate, abs=0.08)
    replicated_rows = replicate_rows(
        plan_mix(docs_df.repartition(3), weights_df, share=1.2, fan_in=16)
    ).collect()
    assert Counter(row.doc_id for row in replicated_rows) == +Counter(
        {row.doc_id: row.copies for row in rows}
    )


@pytest.mark.parametrize(("share", "long_copies"), [(1.4, 1), (1.6, 2)])
def test_short_documents_offset_rounding_error_of_long_document(
    spark, share, long_copies
):
    docs_df = table(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(0, "w " * 3000, "s"), *((n, "w " * 100, "s") for n in range(1, 51))],
    )
    rows = plan_mix(
        docs_df, table(spark, WEIGHTS_SCHEMA, [("s", 1.0)]), share
    ).collect()
    assert [row.copies for row in rows if row.doc_id == 0] == [long_copies]
    assert abs(sum(row.size * row.copies for row in rows) - share * 8000) <= 50


@pytest.mark.parametrize(("share", "expected"), [(1.4, [1, 2, 2]), (1.6, [2, 1, 1])])
def test_minimises_rounding_error_with_too_few_short_documents(spark, share, expected):
    docs_df = table(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(0, "w " * 3000, "s"), (1, "w " * 10, "s"), (2, "w " * 20, "s")],
    )
    plan_df = plan_mix(docs_df, table(spark, WEIGHTS_SCHEMA, [("s", 1.0)]), share)
    assert_rows(plan_df.select("doc_id", "copies"), list(enumerate(expected)))


def test_handles_edge_case_rows(spark):
    records = [
        (*row, None if row[0] == 4 else "s" if row[1] else "wordless")
        for row in edge_case_texts()
    ]
    docs_df = with_colliding_columns(
        table(spark, SOURCE_DOCUMENTS_SCHEMA, records)
    ).selectExpr("*", "'stale' AS size", "'stale' AS copies")
    rows = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [3, 1, 2]), share=1.5
    ).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (n, len(split(text))) for n, text, _ in records
    )
    assert all(0 <= row.copies <= (2 if row.size else 0) for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert_colliding_columns_preserved(rows)


def test_handles_empty_corpus(spark):
    docs_df = table(spark, SOURCE_DOCUMENTS_SCHEMA, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []
