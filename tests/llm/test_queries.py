"""Tests for the built-in queries on sample tables, checked against SQL, brute force or held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewloom.llm import queries
from tests.helpers import assert_matches_sql
from tests.llm.test_neighbours import measure_recall
from tests.llm.test_sentence_pieces import library
from tests.llm.test_sharding import group_by_shard
from tests.llm.test_simhash import expected_components


@pytest.fixture(scope="module")
def documents(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def fraction_true(flags):
    return np.mean(list(flags))


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, documents
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, assign_fold(doc_id, 5) == 1) for doc_id in sorted(documents)
    ]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_repeated_substrings_match_reference_sql(spark, data_dir, database):
    assert_matches_sql(
        queries.repeated_substrings(spark, data_dir), database, queries.KEPT_WORDS_SQL
    )


def test_source_mix_meets_per_source_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir, documents):
    rows = [
        row
        for row in queries.document_languages(spark, data_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in documents if assign_fold(doc_id, 4) == 2
    }
    assert (
        fraction_true(row.lang_pred == documents[row.doc_id]["lang"] for row in rows)
        >= 0.98
    )


def test_piece_ids_match_sentencepiece(spark, data_dir, documents):
    rows = queries.piece_round_trip(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["piece_ids"] for row in rows} == {
        doc_id: library().encode(row["text"]) for doc_id, row in documents.items()
    }
    assert all(row["round_trip"] for row in rows)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, labels
):
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in labels if assign_fold(doc_id, 3) == 1
    }
    assert (
        fraction_true(row.predicted for row in rows if labels[row.doc_id]["toxic"])
        >= 0.8
    )
    assert (
        fraction_true(row.predicted for row in rows if not labels[row.doc_id]["toxic"])
        <= 0.02
    )


def test_quality_verdicts_match_reference_sql_and_labels(
    spark, data_dir, database, labels
):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "rejected_by"), database, queries.TEXT_COUNTS_SQL
    )
    rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert (
        fraction_true(row.kept == labels[row.doc_id]["quality"] for row in rows) >= 0.97
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, documents):
    expected = expected_components(
        [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    rows = queries.near_duplicate_groups(spark, data_dir).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_shards_are_balanced_and_preserve_text(spark, data_dir, documents):
    rows = queries.balanced_shards(spark, data_dir).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(row["text"].encode()) for doc_id, row in documents.items()
    }
    shards = group_by_shard(rows)
    sizes = [row.size for row in rows]
    assert all(
        abs(sum(row.size for row in shards[shard]) - sum(sizes) / 40) <= max(sizes)
        for shard in range(40)
    )


def test_embedding_neighbours_recall(spark, data_dir):
    embedding_rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in embedding_rows}
    rows = queries.embedding_neighbours(spark, data_dir).collect()
    assert (
        measure_recall(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )
