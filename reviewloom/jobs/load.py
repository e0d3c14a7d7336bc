"""Load the document collection from bulk chunks and reconcile the input and loaded document counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.jobs.checks import LoadError, require_no_invalid_chunks
from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.upsert import deduplicate_by_version
from reviewloom.plans.documents import (
    accepted,
    audit_chunks,
    check_bulk_lines,
    rejected,
)
from reviewloom.schemas import DOCUMENTS
from reviewloom.scratch import materialize_to_parquet
from reviewloom.sources.store import Store, run_concurrently

_POSITION_COLUMNS = ["file_name", "line_number"]

_AUDIT_TABLE = "checks/bulk_chunks"


def _require_valid_chunks(audit: DataFrame, store: Store) -> None:
    require_no_invalid_chunks(
        audit.where(F.col("status") != "ok"),
        "file_name",
        "are broken or hold rejected pairs",
        store,
    )


def check_chunks(lines: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Validate every chunk without loading it and save the audit. In strict mode, raise unless all are 'ok'."""
    audit = store.save(_AUDIT_TABLE, audit_chunks(lines, check_bulk_lines(lines)))
    if strict:
        _require_valid_chunks(audit, store)
    return audit


def load_collection(
    lines: DataFrame,
    warehouse: Warehouse,
    expected_count: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the collection from bulk chunks, keeping the last accepted document for each id.

    Also quarantines the rejected pairs and saves the per-chunk audit. Returns the saved one-row reconciliation of
    the loaded count against `expected_count`, which defaults to the number of input documents.

    In strict mode, an invalid chunk fails the job before the collection is overwritten, and a count mismatch
    fails it afterwards.
    """
    # Parse the JSON once, and keep the raw text only for rejected pairs, where it is needed for diagnosis.
    raw_columns = {
        name: F.when(F.col("reason").isNotNull(), F.col(name))
        for name in ("action", "body")
    }
    pairs = materialize_to_parquet(check_bulk_lines(lines).withColumns(raw_columns))
    rejected_pairs = rejected(pairs).select(*_POSITION_COLUMNS, "reason", *raw_columns)
    audit = run_concurrently(
        warehouse.spark,
        {
            "audit": lambda: warehouse.save(_AUDIT_TABLE, audit_chunks(lines, pairs)),
            "rejects": lambda: warehouse.save("quarantine/bulk_pairs", rejected_pairs),
        },
    )["audit"]
    if strict:
        _require_valid_chunks(audit, warehouse)

    versions = accepted(pairs).selectExpr(*_POSITION_COLUMNS, *DOCUMENTS.names)
    loaded_count = warehouse.collection.overwrite(
        deduplicate_by_version(versions, ["review_id"], _POSITION_COLUMNS).drop(
            *_POSITION_COLUMNS
        )
    )

    reconciliation = warehouse.save(
        "checks/load_counts", _reconcile_counts(audit, loaded_count, expected_count)
    )
    if strict:
        counts = reconciliation.first()
        if not counts.count_matches:
            raise LoadError(
                f"The collection holds {counts.loaded_count} documents, not {counts.expected_count}"
            )
    return reconciliation


def _reconcile_counts(
    audit: DataFrame, loaded: int, expected_count: int | None
) -> DataFrame:
    totals = audit.selectExpr(
        "sum((line_count + 1) DIV 2) AS offered",
        "sum(IF(status = 'odd', (line_count + 1) DIV 2, 0)) AS refused_count",
        "sum(rejected_count) AS rejected_count",
        "sum(pair_count - rejected_count) AS accepted",
    ).fillna(0)
    expected = F.coalesce(F.lit(expected_count).cast("long"), "offered")
    counts = totals.withColumns(
        {"expected_count": expected, "loaded_count": F.lit(loaded).cast("long")}
    )
    return counts.selectExpr(
        "expected_count",
        "refused_count",
        "rejected_count",
        "accepted - loaded_count AS replaced_count",
        "loaded_count",
        "loaded_count = expected_count AS count_matches",
    )
