"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.tables import stored

MAX_LABELS = 4096
_STRATA_PER_HALVING = 8
_MAX_STRATA = 64 * _STRATA_PER_HALVING


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` distinct rows of `labels`, sampled by id hash.

    Null ids and labels other than 0 or 1 are ignored. The sampled labels are broadcast to avoid shuffling the text.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def sample_balanced_texts(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct pairs of `label` and full `text` within a budget of `max_bytes`, split equally across labels.

    Rows are hashed into strata of geometrically increasing size, and each label keeps the strata that fit its budget.
    A label with less text than its budget is included in full. Rows with a null label or text are dropped.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).cast("double") + 1
    df = examples.dropna(subset=["label", "text"]).withColumn(
        "level", F.floor(F.log2(row_hash) * _STRATA_PER_HALVING)
    )
    df = df.withColumn("stratum", F.xxhash64("label", "level"))
    stratum_sizes = df.groupBy("label", "level", "stratum").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    strata = stratum_sizes.limit(MAX_LABELS * _MAX_STRATA + 1).collect()
    labels = {stratum.label for stratum in strata}
    if len(labels) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels")
    bytes_by_label, selected_strata = Counter(), []
    for stratum in sorted(strata):
        if bytes_by_label[stratum.label] + stratum.bytes <= max_bytes / len(labels):
            bytes_by_label[stratum.label] += stratum.bytes
            selected_strata.append(stratum.stratum)
    return stored(
        df.where(F.col("stratum").isin(selected_strata))
        .select("label", "text")
        .distinct()
    )
