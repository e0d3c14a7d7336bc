"""Tests for reading and writing text formats. All malformed files are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import io
import json
import math
import random

import pytest
from reviewloom.plans.staging import audit_csv_files, stage_reviews
from reviewloom.schemas import DOCUMENTS, LINES
from reviewloom.sources.csv_records import BYTE_ORDER_MARK, read_records, split_records
from reviewloom.sources.lines import read_lines
from tests.helpers import assert_rows, document, line_table, rows, table


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    input_dir = tmp_path / "day=1" / "in box"
    input_dir.mkdir(parents=True)
    files = {
        "a b+c%20é.txt": [f"line {i}" if i % 9 else "" for i in range(2000)],
        "crlf.txt": ["x\r", "y\rz\r"],
    }
    for name, lines in files.items():
        (input_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    (input_dir / "packed.txt.gz").write_bytes(gzip.compress(b"no final break"))
    (input_dir / "_SUCCESS.txt").write_text("skipped\n")
    (input_dir / "other.csv").write_text("skipped\n")
    expected = rows(line_table(spark, files | {"packed.txt.gz": ["no final break"]}))
    assert_rows(read_lines(spark, str(input_dir), "*.txt*"), expected)


def test_read_lines_accepts_empty_directory_but_raises_if_missing(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError, match="missing"):
        read_lines(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("block_lines", [1, 3, 4096])
def test_csv_records_match_python_csv_reader(spark, as_if_large, block_lines):
    rng = random.Random(block_lines)
    fields = ["", "plain", " a ", '4" x 2"', '5"', "\\"]
    fields += ['""', '""""', '"a,b"', '"\n"', '"a\r\n\n""b"",\n,"', '"\n\n\n\nz"']
    files, expected = {}, []
    for file_index in range(12):
        line_ending = rng.choice(["\n", "\r\n"])
        content = "".join(
            ",".join(rng.choices(fields, k=rng.randrange(5))) + line_ending
            for _ in range(40)
        )
        files[f"f{file_index}"] = (rng.choice(["", BYTE_ORDER_MARK]) + content).split(
            "\n"
        )[:-1]
        parsed = filter(None, csv.reader(io.StringIO(content, newline="")))
        expected += [
            (f"f{file_index}", record_index, record)
            for record_index, record in enumerate(parsed)
        ]
    assert_rows(split_records(line_table(spark, files), block_lines).records, expected)


def test_columns_are_mapped_by_header_per_file(spark):
    lines_df = line_table(
        spark,
        {
            "a": ["", "x,y", "1,2,3", "4"],
            "b": ['"z', 'z",Y,x', "5,6,7"],
            "header only": ["x,y"],
        },
    )
    records_df = read_records(lines_df, {"x": "first", "y": "second"})
    assert_rows(
        records_df, [("a", 1, "1", "2"), ("a", 2, "4", None), ("b", 1, "7", None)]
    )


def test_large_field_is_not_truncated(spark):
    text = 'word, ""quoted"" ' * 20_000
    records_df = read_records(
        line_table(spark, {"a": ["x,y", f'"{text}', f'{text}",end']}),
        {"x": "x", "y": "y"},
    )
    assert rows(records_df) == [("a", 1, f"{text}\n{text}".replace('""', '"'), "end")]


@pytest.mark.parametrize("block_lines", [1, 4096])
def test_unterminated_quote_quarantines_only_affected_file(spark, block_lines):
    malformed_files = {
        "runaway": ["x", '"open', "", *["more"] * 600],
        "closed by another": ["x", '"open', "more", '"next"'],
    }
    parsed = split_records(
        line_table(spark, malformed_files | {"sound": ['"x', '",y\r', '"a', 'b"\r']}),
        block_lines,
    )
    assert_rows(parsed.records, [("sound", 0, ["x\n", "y"]), ("sound", 1, ["a\nb"])])
    assert_rows(parsed.broken_lines, rows(line_table(spark, malformed_files)))


def test_audit_includes_blank_and_unparseable_files(spark):
    lines_df = line_table(
        spark,
        {"blank": ["", "\r"], "open": ["x", '"1'], "ragged": ["x,z", "1", "1,2,3"]},
    )
    expected = [
        ("blank", True, 0, 0, 0, '["x"]', "[]", False),
        ("open", False, 0, 0, 0, '["x"]', "[]", True),
        ("ragged", True, 2, 1, 1, "[]", '["z"]', False),
    ]
    assert_rows(audit_csv_files(lines_df, {"x": "x"}), expected)


def test_staging_sanitizes_values_and_skips_non_matching_files(spark):
    shard_lines = [
        f"{BYTE_ORDER_MARK},review_text,rating\r",
        '0," a\r',
        'b\t\N{NO-BREAK SPACE}", \r',
    ]
    file_names = [
        "reviews_1_masked.csv",
        "reviews_1_draft.csv",
        "reviewsX1_masked.csv",
        "Reviews_1_masked.csv",
    ]
    staged_df = stage_reviews(line_table(spark, dict.fromkeys(file_names, shard_lines)))
    staged_df = staged_df.select(
        "source_file",
        "source_row_number",
        "loaded_index",
        "review_text_raw",
        "rating_raw",
    )
    assert_rows(staged_df, [("reviews_1_masked.csv", "1", "0", "a  b", None)])


def reference_parse_body(body):
    """Parse a body with Python's JSON parser; return (text, rating, price), or None if parsing or type checks fail."""
    try:
        fields = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    text, rating, price = map(fields.get, ("review_text", "rating", "price_usd"))
    type_checks = (
        type(text) is str,
        type(rating) is int and -(2**31) <= rating < 2**31,
        type(price) in (int, float),
    )
    if all(
        is_valid or value is None
        for is_valid, value in zip(type_checks, (text, rating, price))
    ):
        return text, rating, price if price is None else float(price)
