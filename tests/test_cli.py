"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

from reviewloom.cli import main
from reviewloom.queries import get_query_registry
from reviewloom.schemas import DOCUMENT_UPDATES, DOCUMENTS, SEARCH_REQUESTS
from tests.helpers import assert_rows, document, table, write_parquet


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_registry()
    )


def test_documentation_lists_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in get_query_registry() if f"| `{name}`" not in query_docs
    ] == []


def test_run_saves_full_result(spark, data_dir, tmp_path):
    assert main(["--save", str(tmp_path / "out"), "run", "brand_facet", data_dir]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15


def test_missing_directory_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["search", str(tmp_path / "nowhere"), "dry skin"]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_end_to_end_from_csv_ingestion_to_search(spark, warehouse, tmp_path, capsys):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "reviews_1_masked.csv").write_text(
        "product_id,stars,review_text\nP1,2,It stings\nP1,5,Lovely\n"
    )
    (input_dir / "product_info.csv").write_text("product_id,title\nP1,Night Cream\n")
    for command in (
        ["append", "--review-header", "stars=rating", str(input_dir)],
        ["clean"],
        ["catalogue", "--product-header", "title=product_name", str(input_dir)],
        ["drift", str(input_dir)],
        ["export"],
        ["bulk", warehouse.export_files],
        ["load", "--strict", warehouse.bulk_files],
    ):
        assert main([*command, warehouse.root]) == 0
    capsys.readouterr()

    assert main(["search", warehouse.root, "stinging"]) == 0
    output = capsys.readouterr().out
    assert "Night Cream" in output and "It stings" in output and "Lovely" not in output
    statement = (
        "SELECT avg(rating) FROM cleaned_reviews JOIN product_info USING (product_id)"
    )
    assert main(["sql", warehouse.root, statement]) == 0
    assert "3.5" in capsys.readouterr().out


def test_saved_searches_reflect_document_updates(spark, warehouse, tmp_path, capsys):
    updates_path, requests_path, results_path = (
        str(tmp_path / name)
        for name in ("changes.parquet", "requests.parquet", "answers")
    )
    write_parquet(
        updates_path,
        DOCUMENT_UPDATES,
        [document(1, update_seq=1), document(2, update_seq=2, review_text="oils")],
    )
    write_parquet(
        requests_path,
        SEARCH_REQUESTS,
        [{"request_id": 7, "search_field": "review_text", "query_text": "oil"}],
    )
    warehouse.collection.overwrite(
        table(spark, DOCUMENTS, [document(1, review_text="oil")])
    )
    assert main(["answer", requests_path, warehouse.root]) == 1
    assert "no text index" in capsys.readouterr().err

    for command in (
        ["index"],
        ["update", updates_path],
        ["--save", results_path, "answer", requests_path],
    ):
        assert main([*command, warehouse.root]) == 0
    assert_rows(spark.read.parquet(results_path).drop("score"), [(7, 2, 1)])

    warehouse.collection.merge(
        table(spark, DOCUMENT_UPDATES, [document(3, update_seq=3, review_text="oil")])
    )
    assert main(["answer", requests_path, warehouse.root]) == 1
    assert "changed since it was indexed" in capsys.readouterr().err
    for command in (
        ["update", updates_path],
        ["--save", f"{results_path}-again", "answer", requests_path],
    ):
        assert main([*command, warehouse.root]) == 0
    assert_rows(
        spark.read.parquet(f"{results_path}-again").drop("score"),
        [(7, 2, 1), (7, 3, 2)],
    )
