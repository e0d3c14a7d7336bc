"""Generate a small synthetic dataset of edge cases and malformed input for the tests.

The data is skewed: one product, one brand and one passage each appear in about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from reviewloom import schemas
from reviewloom.sources.inputs import INPUT_SCHEMAS, table_path
from tests.helpers import line_records, write_parquet

WORDS = (
    "acne Breakouts blemishes dry dried dryness hydrating moisturizers sensitive IRRITATED redness reaction skin "
    "skin's skin’s pH 5.5 crème légère 日本語 😀 the and no not lovely sticky greasy serum a_b don't... x.y. !!"
).split()
BOILERPLATE = (
    "I received this lovely serum free for testing and sharing my honest opinion"
)
NUMBERS = [
    None,
    "",
    "  ",
    " 5 ",
    "+4",
    "4.9",
    "-1.5",
    "-0.0",
    "1e1",
    "1e12",
    "1e999",
    ".5",
    "5.",
    "NaN",
    "4,0",
    "1d",
    "٤",
]
DATES = [
    None,
    " ",
    "2020-02-29",
    "2021-02-29",
    "2021-2-3",
    "2021/02/03",
    "\\N",
    "2019-11-03 08:15:00",
]
SKIN_TYPES = [
    "dry",
    " Dry ",
    "OILY",
    "oily",
    "normal",
    "normal",
    "combination",
    "combination",
    None,
    "UNKNOWN",
    "Très",
]
CATEGORIES = [
    "Masks",
    "Masks",
    "Value & Gift Sets",
    "Value & Gift Sets",
    "Sunscreen",
    None,
    "masks",
]
BRANDS = [
    "Hot",
    "Hot",
    "Hot",
    "Hot",
    "Hot",
    "Hot",
    "Hot",
    "Hot",
    None,
    "hot",
    "Émile",
    *"ABCDEFGHIJKLMNO",
]
PRODUCT_IDS = [f"P{number}" for number in range(30)]


class _EdgeCaseGenerator:
    def __init__(self):
        self.random = random.Random(11)
        self.pick = self.random.choice

    def mostly(self, default, alternatives, probability=0.12):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def text(self):
        words = self.random.choices(WORDS, k=self.pick([0, 1, 3, 8, 14]))
        return self.mostly(
            " ".join(words + [BOILERPLATE] * self.pick([0, 0, 0, 0, 1, 2])),
            [None, "", "the"],
        )

    def product_id(self):
        return self.mostly(
            self.mostly(self.pick(PRODUCT_IDS), ["P0"], 0.33),
            [None, " ", " P1 ", "p1", "GONE"],
            0.05,
        )

    def raw_review(self, row_index):
        return {
            "source_file": self.pick(
                ["reviews_1000_masked.csv", "reviews_250_masked.csv", "révisions.csv"]
            ),
            "source_row_number": str(row_index * 7 - 100),
            "rating_raw": self.mostly(self.pick("1234555"), NUMBERS),
            "is_recommended_raw": self.mostly(
                self.pick(["1.0", "1.0", "0.0"]), NUMBERS
            ),
            "helpfulness_raw": self.mostly("0.0", NUMBERS),
            **{
                f"{name}_raw": self.mostly("0", [*NUMBERS, "2147483647"])
                for name in schemas.FEEDBACK_COUNTERS
            },
            "submission_time_raw": self.mostly("2022-05-01", DATES),
            "review_text_raw": self.mostly(
                "same", [self.text(), "tab\tand\nbreak", "\\N"], 0.6
            ),
            "review_title_raw": self.mostly(None, [" ", "NULL", " padded "]),
            "skin_type_raw": self.pick(SKIN_TYPES),
            "product_id_raw": self.product_id(),
            "product_name_raw": self.mostly("Cream", ["cream", None, " Cream "]),
            "brand_name_raw": self.pick(["Hot", None]),
            "price_usd_raw": self.mostly("25", [*NUMBERS, "25.00"]),
        }

    def raw_product(self, product_id):
        start = self.pick([0, 0, 3, 20])
        ingredients = [
            f"Oil {number}"
            for number in range(start, start + 10)
            if self.random.random() < 0.92
        ]
        ingredients_raw = (
            f"['Water, {', '.join(ingredients)}', \"1,2-Diol, WATER, Cat's Claw., \"]"
        )
        price = self.pick(["25", "24.99", "60"])
        return {
            "product_id_raw": product_id,
            "product_name_raw": self.mostly("Cream", [None, 'A "4" x 2"" pad, soft']),
            "brand_id_raw": self.pick(NUMBERS),
            "brand_name_raw": self.pick(BRANDS[:11]),
            "loves_count_raw": self.mostly(str(self.random.randrange(6)), NUMBERS),
            "rating_raw": self.pick(NUMBERS),
            "ingredients_raw": self.mostly(
                ingredients_raw, [None, "[]", "Water", " , "]
            ),
            "price_usd_raw": self.mostly(
                price, [*NUMBERS, "$28.00", *["-1e-20"] * 4], 0.3
            ),
            "highlights_raw": self.pick(
                [None, "[]", """['Dewy, Light', "Men's", 'Dewy, Light']""", "['Vegan']"]
            ),
            "primary_category_raw": self.mostly(
                "Skincare", ["skincare", None, "Makeup"]
            ),
            "secondary_category_raw": (
                "Masks" if product_id == "P0" else self.pick(CATEGORIES)
            ),
        }

    def document(self, review_id):
        return {
            "review_id": review_id,
            "product_id": self.product_id(),
            "product_name": self.mostly(
                f"The Serum No. {self.random.randrange(14)}",
                [None, "é" * 256, "x" * 257],
            ),
            "brand_name": self.pick(BRANDS),
            "primary_category": self.mostly("Skincare", [None, "Makeup"]),
            "secondary_category": self.mostly(
                self.pick(CATEGORIES), "ABCDEFGHIJKL", 0.4
            ),
            "tertiary_category": self.pick([None, "Clay"]),
            "price_usd": self.mostly(25.0, [None, 1e-7, 1e21]),
            "rating": self.mostly(self.pick([1, 2, 3, 4, 5, 5]), [None, 0, 10, -3]),
            "is_recommended": self.pick([None, 0, 1, 1]),
            "helpfulness": self.pick([None, 0.5]),
            **dict.fromkeys(schemas.FEEDBACK_COUNTERS, 1),
            "submission_time": self.mostly(
                date(2020, 1, 31) + timedelta(self.random.randrange(90)), [None]
            ),
            "review_text": self.text(),
            "review_title": self.mostly(
                self.pick(WORDS), [None, 'two\nlines {"index":']
            ),
            "skin_tone": None,
            "eye_color": "blue",
            "skin_type": self.pick(SKIN_TYPES),
            "hair_color": "red",
        }

    def csv_lines(self, headers, raw_rows):
        columns = (
            self.random.sample([*headers, "locale"], len(headers) - 1)
            if raw_rows
            else list(headers)
        )
        columns = list(dict.fromkeys([*columns, "product_id"]))
        buffer = io.StringIO(newline="")
        quoting = self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.pick(["\n", "\r\n"])
        )
        writer.writerow(columns)
        for row in raw_rows:
            edge_cases = ['a,"b"\r\n\nc', "\N{NO-BREAK SPACE}x\\\t", "\n"]
            values = [
                self.mostly(row.get(headers.get(name)) or "", edge_cases, 0.02)
                for name in columns
            ]
            writer.writerow(self.mostly(values, [[], values[:4], [*values, "surplus"]]))
        return (
            self.pick(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + buffer.getvalue()
        ).split("\n")[:-1]

    def export_line(self):
        values = self.document(self.random.randrange(60)).values()
        fields = [
            "\\N" if value is None else str(value).replace("\n", " ")
            for value in values
        ]
        edge_cases = [text or "" for text in NUMBERS + DATES] + [
            "9223372036854775807",
            "9223372036854775808",
            "3000000000",
        ]
        fields = [self.mostly(field, edge_cases, 0.06) for field in fields]
        return "\t".join(
            self.mostly(fields, [[], fields[1:], [*fields, ""], ["", *fields[1:]]])
        )

    def bulk_pair(self):
        review_id = self.random.randrange(60)
        body = self.document(review_id)
        if self.random.random() < 0.4:
            body[self.pick(list(body))] = self.pick(
                ["4", 4, 4.0, True, [], {}, "", 2**31, 2**63, "2021-02-29", None]
            )
        body = self.mostly(
            body, [{}, {"extra": {"review_text": 1}, "rating": 3}, [body], None]
        )
        malformed_actions = [{"index": {"_id": "7"}}, {"index": {"_id": 1.5}}, {}]
        action = self.mostly({"index": {"_id": review_id}}, malformed_actions, 0.08)
        body_json = json.dumps(body, default=str, ensure_ascii=self.pick([True, False]))
        return [
            json.dumps(action),
            self.mostly(body_json, [body_json[:-9], body_json + body_json, ""], 0.08),
        ]


def generate_edge_case_tables():
    """Return the generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator()
    reviews = [generator.raw_review(row_index) for row_index in range(2400)]
    review_ids = [-(2**40), -1, 0, *range(4090, 4390), 2**53 + 1, 2**63 - 1]
    start_time = datetime(2024, 1, 1, 23, 30, tzinfo=UTC)
    updates = [
        {
            "update_seq": seq,
            "sent_at": start_time + timedelta(minutes=generator.random.randrange(4000)),
        }
        | generator.document(
            generator.mostly(
                generator.pick([generator.pick(review_ids), 9000 + seq % 20]),
                [4100],
                0.33,
            )
        )
        for seq in range(-5, 120)
    ]
    queries = [
        "irritation dry dry",
        "the and",
        None,
        "skin’s pH 5.5",
        "SERUM the",
        "unheard",
        "crème 日本語",
    ]
    requests = [
        {
            "request_id": request_id,
            "search_field": generator.pick(
                [
                    "review_text",
                    "review_text",
                    "review_title",
                    "product_name",
                    "body",
                    None,
                ]
            ),
            "query_text": generator.pick(queries),
            "result_size": generator.pick([None, 0, -1, 3, 3, 2000]),
            "min_rating": generator.pick([None, None, 2, 5]),
            "max_rating": generator.pick([None, None, 4]),
        }
        for request_id in range(80)
    ]
    shard_sizes = {
        "reviews_1_masked.csv": 70,
        "reviews__masked.csv": 40,
        "reviews_3_masked.csv": 0,
        "Reviews_masked.csv": 5,
    }
    chunks = {
        f"chunk_{suffix}": [line for _ in range(40) for line in generator.bulk_pair()]
        for suffix in ("aa", "ab", "B")
    }
    tables = {
        "raw_reviews": reviews + reviews[:30] + reviews[:1] * 20,
        "raw_products": [
            generator.raw_product(product_id)
            for product_id in [*PRODUCT_IDS, "P0", " P2", "P2", None, " ", "IDLE"]
        ],
        "review_docs": [generator.document(review_id) for review_id in review_ids],
        "doc_updates": updates + updates[:25],
        "search_requests": requests,
        "review_csv_lines": line_records(
            {
                name: generator.csv_lines(schemas.REVIEW_HEADERS, reviews[:size])
                for name, size in shard_sizes.items()
            }
        ),
        "product_csv_lines": line_records(
            {
                name: generator.csv_lines(
                    schemas.PRODUCT_HEADERS,
                    [generator.raw_product(generator.product_id()) for _ in range(20)],
                )
                for name in ("product_info_10.csv", "product_info_9.csv")
            }
        ),
        "export_lines": line_records(
            {
                name: [generator.export_line() for _ in range(70)]
                for name in ("000010_0", "00002_0", ".hidden", "_tmp")
            }
        ),
        "bulk_lines": line_records(
            chunks | {"odd": chunks["chunk_aa"][1:], "lone": ["{}"]}
        ),
    }
    tables["review_docs"][5]["helpfulness"] = math.nan
    tables["review_docs"][6]["helpfulness"] = math.inf
    for records in tables.values():
        generator.random.shuffle(records)
    return tables


def write_edge_case_tables(data_dir):
    for name, records in generate_edge_case_tables().items():
        write_parquet(table_path(data_dir, name), INPUT_SCHEMAS[name], records)
    return str(data_dir)
