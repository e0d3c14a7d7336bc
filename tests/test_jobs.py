"""Tests for batch job outputs, idempotency and recovery from interruptions. Malformed input is synthetic."""

from __future__ import annotations

import json
import logging

import pytest

from reviewloom.jobs import load, reports, staging, updates
from reviewloom.jobs.checks import INVALID_CHUNKS_TABLE, LoadError
from reviewloom.jobs.deliveries import apply_delivery
from reviewloom.jobs.indexing import StoredIndex
from reviewloom.jobs.refresh import full_refresh
from reviewloom.jobs.warehouse import Warehouse, rebuild_tables
from reviewloom.plans.text_index import index_documents
from reviewloom.schemas import (
    DOCUMENT_UPDATES,
    DOCUMENTS,
    PRODUCTS,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEWS,
)
from tests.helpers import (
    assert_rows,
    document,
    line_table,
    rows,
    stops,
    table,
    read_output_lines,
)

SHARD = "product_id,rating,submission_time\nP1,5,2020-01-01\nP1,1,2020-02-30\n ,3,\nP2,4,\nP9,2,\n"
CATALOGUE = 'product_id,primary_category,ingredients\nP1,Skincare,"Water, Oil"\nP2,Hair,Water\nP2,Hair,Water\n'


def make_bulk_pair(review_id, **body):
    return [json.dumps({"index": {"_id": review_id}}), json.dumps(body)]


def stop(*_):
    raise InterruptedError


def test_staged_append_is_idempotent_and_accepts_reused_file_names(spark, warehouse):
    name = "reviews_1_masked.csv"
    warehouse.raw_reviews.overwrite(
        table(spark, RAW_REVIEWS, [{"source_file": name, "source_row_number": "1"}] * 2)
    )
    for product, expected in [("P1", (2, 1, 3)), ("P1", (3, 0, 3)), ("P2", (3, 1, 4))]:
        assert (
            staging.stage_review_files(
                line_table(spark, {name: ["product_id", product]}), warehouse
            )
            == 1
        )
        assert_rows(staging.append_staged_reviews(warehouse), [(name, *expected, 2)])


def test_staging_quarantines_only_shards_with_unclosed_quotes(spark, warehouse):
    malformed_shards = {
        "reviews_small_masked.csv": ["product_id", '"P1', "", "P2"],
        "reviews_large_masked.csv": [
            "product_id,rating",
            '"P1,5',
            *["P2,4"] * 20_000,
            '"P3",1',
        ],
    }
    lines = line_table(
        spark, malformed_shards | {"reviews_sound_masked.csv": ["item", '"P', '4"']}
    )
    for _ in range(2):
        assert staging.stage_review_files(lines, warehouse, {"item": "product_id"}) == 1
    assert rows(staging.staged_reviews(warehouse).select("product_id_raw")) == [
        ("P 4",)
    ]
    assert rows(warehouse.broken_review_files.read()) == rows(
        line_table(spark, malformed_shards)
    )


def test_delivery_is_applied_exactly_once_after_interruptions(
    spark, warehouse, tmp_path, monkeypatch
):
    reviews = [
        {"source_file": "z", "source_row_number": str(n), "product_id_raw": f"P{n}"}
        for n in (1, 2, 3, 4)
    ]
    products = [
        {"product_id_raw": name, "brand_name_raw": "Old"}
        for name in ("P1", "P2", "P2", "P4", "P4")
    ]
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "reviews_1_masked.csv").write_text("item\nP4\nP9\n")
    (delivery_dir / "product_info.csv").write_text(
        "product_id,maker\nP1,Old\nP2,Old\nP3,New\n"
    )

    def run_delivery():
        changed = apply_delivery(
            str(delivery_dir),
            warehouse,
            {"item": "product_id"},
            {"maker": "brand_name"},
        )
        return rows(changed.select("review_id", "brand_name", "outcome"))

    rebuild_tables(
        table(spark, RAW_REVIEWS, reviews),
        table(spark, RAW_PRODUCTS, products),
        warehouse,
    )
    for interruption in stops(monkeypatch):
        with interruption:
            run_delivery()
        assert (
            warehouse.reviews.read().count(),
            warehouse.products.read().distinct().count(),
        ) in [(4, 3), (6, 4)]
    # P1 is unchanged, P2 is deduplicated, P3 arrives late for an existing review, and P4 remains duplicated.
    assert run_delivery() == [
        (2, "Old", "replaced"),
        (3, "New", "inserted"),
        *[(5, "Old", "inserted")] * 2,
    ]

    (delivery_dir / "reviews_0_masked.csv").write_text("product_id\nP1\n")
    assert run_delivery() == [(7, "Old", "inserted")]
    assert sorted(
        line[0] for line in read_output_lines(warehouse.delivery_exports)
    ) == list("23557")


@pytest.mark.parametrize("count", [0, 3])
def test_delivery_continues_id_sequence_without_counting_rows(
    spark, warehouse, tmp_path, monkeypatch, count
):
    stored = [
        {"source_file": "z", "source_row_number": "1", "product_id_raw": name}
        for name in ["P1", None] * count
    ]
    rebuild_tables(
        table(spark, RAW_REVIEWS, stored),
        table(spark, RAW_PRODUCTS, [{"product_id_raw": "P1"}]),
        warehouse,
    )
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "reviews_1_masked.csv").write_text("product_id\nP1\n")
    monkeypatch.setattr(type(spark.range(0)), "count", stop)
    assert rows(apply_delivery(str(delivery_dir), warehouse).select("review_id")) == [
        (count + 1,)
    ]


def test_published_tables_stay_current_for_catalog_and_path_readers(
    spark, warehouse, tmp_path
):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    for name in ("other", "product_info"):
        spark.range(3).write.saveAsTable(f"shop.{name}")
    warehouse.collection.overwrite(
        table(spark, DOCUMENTS, [document(1, rating=1), document(2, rating=2)])
    )
    warehouse.publish_as("shop")

    reopened = Warehouse(spark, warehouse.root)
    reopened.collection.merge(
        table(spark, DOCUMENT_UPDATES, [document(1, rating=5, update_seq=1)])
    )
    for name in "ab":
        reopened.raw_reviews.append(table(spark, RAW_REVIEWS, [{"source_file": name}]))
    for name, column, values in [
        ("skincare_reviews", "rating", [2, 5]),
        ("raw_reviews_staging", "source_file", "ab"),
    ]:
        location = (
            spark.sql(f"DESCRIBE EXTENDED shop.{name}")
            .where("col_name = 'Location'")
            .first()[1]
        )
        for df in (spark.table(f"shop.{name}"), spark.read.parquet(location)):
            assert rows(df.select(column)) == [(value,) for value in values]

    spark.sql("DROP TABLE shop.skincare_reviews")
    stamp = reopened.collection.stamp()
    Warehouse(spark, warehouse.root).publish_as("shop")
    assert (
        spark.table("shop.skincare_reviews").columns == DOCUMENTS.names
        and reopened.collection.stamp() == stamp
    )
    managed_tables = [
        entry.name
        for entry in spark.catalog.listTables("shop")
        if entry.tableType == "MANAGED"
    ]
    assert [spark.table(f"shop.{name}").count() for name in managed_tables] == [3, 3]


def test_rebuild_tables_is_idempotent(spark, warehouse):
    positions = [
        ("reviews_250_masked.csv", "1"),
        ("reviews_1000_masked.csv", "10"),
        ("reviews_1000_masked.csv", "2"),
    ]
    reviews = [
        {"source_file": name, "source_row_number": row, "product_id_raw": f"P{row}"}
        for name, row in positions
    ]
    ingredients = """['Water, 1,2-Hexanediol', "WATER, "]"""
    products = [
        {
            "product_id_raw": "P1",
            "primary_category_raw": "Skincare",
            "ingredients_raw": ingredients,
        },
        {},
    ]
    for _ in range(2):
        counts = rebuild_tables(
            table(spark, RAW_REVIEWS, reviews),
            table(spark, RAW_PRODUCTS, products),
            warehouse,
        )
        assert (
            list(counts.values())
            == [stored.read().count() for stored in warehouse.core_tables]
            == [3, 2, 3, 1, 4]
        )
    assert_rows(
        warehouse.reviews.read().select("review_id", "product_id"),
        [(1, "P2"), (2, "P10"), (3, "P1")],
    )
    assert [row[-1] for row in rows(warehouse.ingredients.read())] == [
        "1",
        "2-hexanediol",
        "water",
        "water",
    ]


def test_load_reconciles_all_bulk_pairs(spark, warehouse):
    chunks = {
        "a": make_bulk_pair(1, rating=1) + make_bulk_pair(2),
        "b": make_bulk_pair(1, rating=2) + make_bulk_pair(1, rating="x"),
        "c": make_bulk_pair(3) + ["{}"],
    }
    warehouse.collection.overwrite(table(spark, DOCUMENTS, [document(99)]))
    assert_rows(
        load.load_collection(line_table(spark, chunks), warehouse),
        [(6, 2, 1, 1, 2, False)],
    )
    assert_rows(
        warehouse.collection.read().select("review_id", "rating"), [(1, 2), (2, None)]
    )
    assert_rows(
        warehouse.table("quarantine/bulk_pairs").read(),
        [("b", 3, "bad_field: rating", *make_bulk_pair(1, rating="x"))],
    )
    audit = warehouse.table("checks/bulk_chunks").read()
    assert_rows(
        audit.select("file_name", "status"),
        [("a", "ok"), ("b", "errors"), ("c", "odd")],
    )


def test_strict_load_reports_invalid_chunks_and_leaves_collection_unchanged(
    spark, warehouse
):
    lines = line_table(
        spark,
        {
            "sound": make_bulk_pair(1),
            "mistyped": make_bulk_pair(2, rating="x"),
            "cut": make_bulk_pair(3)[:1],
        },
    )
    warehouse.collection.overwrite(table(spark, DOCUMENTS, [document(99)]))
    with pytest.raises(LoadError, match="2 chunk.*: cut, mistyped$"):
        load.check_chunks(lines, warehouse, strict=True)
    with pytest.raises(LoadError, match="cut, mistyped"):
        load.load_collection(lines, warehouse, strict=True)
    assert rows(warehouse.collection.read().select("review_id")) == [(99,)]


def test_strict_audit_reports_and_stores_all_invalid_chunks(spark, warehouse):
    names = [f"chunk_{number:03d}" for number in range(130)]
    with pytest.raises(
        LoadError, match=f"130 chunk.*{INVALID_CHUNKS_TABLE}: {', '.join(names)}$"
    ):
        load.check_chunks(
            line_table(
                spark, dict.fromkeys(names, ["{}"]) | {"sound": make_bulk_pair(1)}
            ),
            warehouse,
            strict=True,
        )
    assert [
        row[0] for row in rows(warehouse.table(INVALID_CHUNKS_TABLE).read())
    ] == names


def test_strict_load_reports_actual_and_expected_counts(spark, warehouse):
    with pytest.raises(LoadError, match="holds 1 documents, not 5"):
        load.load_collection(
            line_table(spark, {"a": make_bulk_pair(1)}),
            warehouse,
            expected_count=5,
            strict=True,
        )


def test_document_upsert_ignores_replayed_and_stale_updates(spark, warehouse):
    def upsert_batch(*changes):
        batch = [
            document(review_id, update_seq=seq, rating=rating)
            for review_id, seq, rating in changes
        ]
        merged = updates.upsert_documents(
            table(spark, DOCUMENT_UPDATES, batch), warehouse
        )
        return rows(merged.select("review_id", "rating", "outcome"))

    warehouse.collection.overwrite(
        table(spark, DOCUMENTS, [document(1, rating=1), document(2, rating=2)])
    )
    assert upsert_batch((1, 9, None), (1, 8, 4), (3, 7, 3)) == [
        (1, None, "replaced"),
        (2, 2, "kept"),
        (3, 3, "inserted"),
    ]
    assert [row[:2] for row in upsert_batch((1, 8, 4), (3, 7, 3))] == [
        (1, None),
        (2, 2),
        (3, 3),
    ]


def test_catalogue_upsert_is_idempotent(spark, warehouse):
    stored = [
        {"product_id": name, "brand_name": "old"} for name in ("P1", "P1", "P2", "P2")
    ]
    warehouse.products.overwrite(table(spark, PRODUCTS, stored))
    docs = [
        document(i, **product)
        for i, product in enumerate([*stored[1:3], {"product_id": "P3"}, {}])
    ]
    warehouse.collection.overwrite(table(spark, DOCUMENTS, docs))
    product_updates = table(
        spark, PRODUCTS, [{"product_id": "P1", "price_usd": 9.0}, {"product_id": "P3"}]
    )

    columns = ["product_id", "brand_name", "price_usd"]
    expected = [("P1", None, 9.0), ("P2", "old", None), ("P3", None, None)]
    for changed_ids in ([(0,)], []):
        updates.upsert_catalogue(product_updates, warehouse)
        assert (
            rows(
                updates.refresh_document_products(product_updates, warehouse).select(
                    "review_id"
                )
            )
            == changed_ids
        )
        assert_rows(
            warehouse.products.read().select(*columns), [*expected, expected[1]]
        )
        assert_rows(
            warehouse.collection.read().select(*columns),
            [*expected, (None, None, None)],
        )


def test_index_refresh_matches_full_rebuild_after_interruption(
    spark, warehouse, monkeypatch
):
    def make_docs(*versions):
        records = [
            document(review_id, update_seq=seq, review_text=text)
            for review_id, seq, text in versions
        ]
        return table(spark, DOCUMENT_UPDATES, records)

    fields = ["review_text"]
    first_batch = [
        (1, 5, "superseded"),
        (1, 6, "gel clay"),
        (2, 7, None),
        (4, 8, "clay clay"),
    ]
    expected = index_documents(
        make_docs((1, 6, "gel clay"), (2, 7, None), (3, None, "mask"), (4, 9, "mask")),
        fields,
    )
    for interruption in stops(monkeypatch):
        index = StoredIndex(warehouse)
        index.build(
            make_docs(
                (1, None, "oil oil gel"), (2, None, "gel mask"), (3, None, "mask")
            ),
            fields,
        )
        with interruption:
            index.refresh(make_docs(*first_batch))
        StoredIndex(warehouse).refresh(
            make_docs(*first_batch, (1, 2, "too late"), (4, 9, "mask"))
        )
        stored = index.read()
        for part in ("postings", "lengths", "frequencies"):
            assert_rows(getattr(stored, part), rows(getattr(expected, part)))


def test_full_refresh_raises_on_missing_input_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        full_refresh(spark, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_full_refresh_returns_zero_counts_for_empty_input(spark, warehouse, tmp_path):
    (tmp_path / "delivery").mkdir()
    counts = full_refresh(spark, str(tmp_path / "delivery"), warehouse.root)
    assert [row.row_count for row in counts.collect()] == [0] * 9


def test_full_refresh_resumes_and_detects_new_input(
    spark, warehouse, tmp_path, monkeypatch, caplog
):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "reviews_1_masked.csv").write_text(SHARD)
    (delivery_dir / "product_info.csv").write_text(CATALOGUE)
    caplog.set_level(logging.INFO, "reviewloom")

    def run_refresh():
        caplog.clear()
        counts = dict(full_refresh(spark, str(delivery_dir), warehouse.root).collect())
        return counts, [
            message.split()[2]
            for message in caplog.messages
            if message.startswith("Running")
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "load_collection", stop)
        run_refresh()
    expected = {
        "staged_reviews": 5,
        "staged_products": 3,
        "cleaned_reviews": 4,
        "product_info": 3,
        "ingredient_terms": 2,
        "exported": 4,
        "bulk_pairs": 4,
        "rejected": 1,
        "loaded": 2,
    }
    assert run_refresh() == (expected, ["load", "searches"])
    assert run_refresh() == (expected, [])
    assert_rows(
        warehouse.table("results/search/rating_stats").read(), [(2, 4, 5, 4.5, 9)]
    )
    assert_rows(
        warehouse.table("results/statistics/top_ingredients").read(),
        [("oil", 1, 1), ("water", 1, 2)],
    )
    assert_rows(
        warehouse.table("results/heatmap/heatmap_legend").read(),
        [(None, None, "N/A", "N/A")],
    )

    (delivery_dir / "reviews_2_masked.csv").write_text(SHARD)
    monkeypatch.setattr(reports, "report_on_tables", stop)
    with pytest.raises(InterruptedError):
        run_refresh()
    assert warehouse.reviews.read().count() == 8
