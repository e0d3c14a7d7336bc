"""Test each pipeline stage on a corpus seeded with known cases."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.types import StructType

import corpus_pipeline
from reviewloom.llm.tables import stored
from tests.helpers import write_parquet
from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_texts, generate_text, split
from tests.llm.test_sentence_pieces import library

# Input columns whose names collide with the columns added by the stages' operators.
EXTRA_COLUMNS = dict.fromkeys(
    [
        "toxicity",
        "fingerprint",
        "n_words",
        "n_removed",
        "size",
        "copies",
        "target",
        "key",
    ],
    "mine",
)


def write_tables(input_dir, texts):
    schema = StructType.fromDDL(
        ", ".join([DOCUMENTS_SCHEMA, *(f"{name} string" for name in EXTRA_COLUMNS)])
    )
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][i % 3],
            "n_chars": text and len(text) or 0,
            **EXTRA_COLUMNS,
        }
        for i, (doc_id, text) in enumerate(texts)
    ]
    write_parquet(input_dir / "documents.parquet", schema, records)
    write_parquet(
        input_dir / "labels.parquet", StructType.fromDDL("doc_id long, toxic int"), []
    )
    return str(input_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    clean_docs = {doc_id: generate_text(rng, 300) for doc_id in range(100, 130)}
    original_text = generate_text(rng, 200)
    copied_passage = " ".join(split(clean_docs[100])[20:80])
    # The toxic text is synthetic test data.
    dirty_docs = {
        200: f"{original_text}. You idiot!",
        201: clean_docs[101].upper(),
        202: f"{original_text} {copied_passage}",
        203: copied_passage,
    }
    input_dir = write_tables(
        tmp_path, [*clean_docs.items(), *dirty_docs.items(), *edge_case_texts()]
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        previous_df = docs_df
        docs_df = stored(stage(spark, docs_df, input_dir))
        stage_outputs.append(docs_df.collect())
        assert (
            docs_df.dtypes == previous_df.dtypes
            or stage is corpus_pipeline.encode_pieces
        )
    non_toxic, doc_deduped, passage_deduped, mixed, encoded = stage_outputs

    assert (
        len(non_toxic) == len(clean_docs) + len(dirty_docs) + len(edge_case_texts()) - 1
    )
    assert {row.doc_id for row in non_toxic} & dirty_docs.keys() == {201, 202, 203}
    assert {row.doc_id for row in doc_deduped} & dirty_docs.keys() == {202, 203}
    assert {
        row.doc_id: row.text
        for row in passage_deduped
        if row.doc_id in clean_docs | dirty_docs
    } == clean_docs | {202: original_text}
    assert all(row.n_chars == len(row.text or "") for row in passage_deduped)
    assert set(mixed) <= set(passage_deduped) and max(Counter(mixed).values()) == 2
    assert {row[name] for row in mixed for name in EXTRA_COLUMNS} == {"mine"}
    assert Counter(
        (row.doc_id, library().decode(row.piece_ids)) for row in encoded
    ) == Counter(r[:2] for r in mixed)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
