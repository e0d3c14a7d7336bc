"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm import mixing, sentence_pieces, simhash, substring_dedup, toxicity
from reviewloom.llm.queries import read, standard_mix, standard_pieces
from reviewloom.llm.tables import transform_preserving_columns, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7, using a model trained on `sf_dir` labels. Null and empty texts are kept."""
    model = toxicity.learn_toxicity(read(spark, sf_dir), read(spark, sf_dir, "labels"))
    is_non_toxic = F.col("toxicity") < toxicity.THRESHOLD
    return transform_preserving_columns(
        docs,
        ["text"],
        lambda df: toxicity.score_toxicity(df, model).where(is_non_toxic),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also appear in an earlier document.

    Documents that lose all their words are dropped; those that had none are kept. `n_chars` is updated for changed texts.
    """

    def deduplicate_spans(df: DataFrame) -> DataFrame:
        deduplicated_df = substring_dedup.remove_repeated_spans(df).where(
            "n_removed = 0 OR n_removed < n_words"
        )
        return deduplicated_df.withColumn(
            "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
        )

    return transform_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_spans
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero, one or two times according to the standard mix. Those with no words are dropped."""
    return transform_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: mixing.replicate_rows(standard_mix(df)),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `lang`, `source`, `piece_ids` (null for null text) and `n_pieces`."""
    encoded_df = sentence_pieces.encode_pieces(docs, standard_pieces())
    n_pieces = F.zeroifnull(F.array_size("piece_ids")).cast("long").alias("n_pieces")
    return encoded_df.select("doc_id", "lang", "source", "piece_ids", n_pieces)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
