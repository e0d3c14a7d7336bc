"""Predefined queries that run the corpus operators on a directory of `documents`, `labels` and `embeddings` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm import (
    language_id,
    language_model,
    mixing,
    neighbours,
    quality_rules,
    sentence_pieces,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from reviewloom.llm.piece_model import PieceModel
from reviewloom.llm.tables import WORD_PATTERN, words
from reviewloom.sources.inputs import table_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 40
QUERY_EVERY = 20
NEIGHBOURS = 20


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a budget of 150% of the words, and at most two copies per text."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )


def standard_pieces(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return sentence_pieces.load_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on four fifths of the corpus."""
    return language_model.score_documents(read(spark, data_dir), held_out=in_fold(1, 5))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and return word counts and a hash of the remaining words."""
    kept_hash = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    return substring_dedup.remove_repeated_spans(read(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_hash
    )


_WORDS_SQL = f"SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words FROM documents"

KEPT_WORDS_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = standard_mix(read(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on three quarters of the corpus."""
    docs = read(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to piece ids and check whether decoding reproduces the original text."""
    model = standard_pieces()
    encoded = sentence_pieces.encode_pieces(read(spark, data_dir), model)
    return sentence_pieces.decode_pieces(encoded, model, into="decoded").select(
        "doc_id",
        "piece_ids",
        F.zeroifnull(F.array_size("piece_ids")).cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on two thirds of the labels."""
    docs = read(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.learn_toxicity(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base checks and learned rules."""
    docs = read(spark, data_dir)
    rules = quality_rules.learn_quality_rules(docs, read(spark, data_dir, "labels"))
    evaluated_docs = quality_rules.apply_quality_rules(docs, rules)
    return evaluated_docs.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


TEXT_COUNTS_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8),
twice AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twice, range(8) AS steps(step) GROUP BY doc_id),
lined AS (SELECT *, [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines FROM texts)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance at most 3)."""
    groups = simhash.find_near_duplicates(read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size and add each text's CRC-32 (0 for null text)."""
    docs = read(spark, data_dir).withColumn("text_crc32", F.zeroifnull(F.crc32("text")))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the approximate top 20 other embeddings by inner product."""
    vectors = read(spark, data_dir, "embeddings")
    result = neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return result.matches.withColumn("sampled_recall", F.lit(result.recall))
