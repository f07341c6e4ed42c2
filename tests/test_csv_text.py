"""Compare CSV expressions with Python's parser on all short combinations of text, commas, quotes and line breaks."""

import csv
import io
from itertools import product

from pyspark.sql.functions import explode

from starplate.functions.csv import ends_inside_quotes, split_fields, split_records
from tests import by_hand
from tests.awkward import csv_line
from tests.compare import as_tuples, assert_same_rows
from tests.rows import table


def generate_all_texts(max_tokens: int) -> list[str]:
    tokens = ["a", ",", '"', "\n", "\r\n"]
    return [
        "".join(text)
        for length in range(max_tokens + 1)
        for text in product(tokens, repeat=length)
    ]


def test_record_boundaries_match_python_csv_even_with_malformed_quotes(spark):
    df = table(
        spark,
        [(bom + text,) for text in generate_all_texts(6) for bom in ("", "\N{BOM}")],
        text="string",
    )
    for text, records, in_quotes in as_tuples(
        df.select("text", split_records("text"), ends_inside_quotes("text"))
    ):
        header, rows = by_hand.parse_csv(text)
        assert [by_hand.parse_csv(record) for record in records] == [
            (fields, []) for fields in [header, *rows] if fields
        ]
        *_, last_row = csv.reader(
            io.StringIO(text.removeprefix("\N{BOM}") + "\nEND", newline="")
        )
        assert in_quotes == (last_row != ["END"])


def test_fields_round_trip(spark):
    records = [
        list(fields)
        for fields in product([*generate_all_texts(3), " ", "\r"], repeat=2)
    ]
    serialized_df = table(
        spark, [(csv_line(fields),) for fields in records], record="string"
    )
    assert_same_rows(
        serialized_df.select(split_fields("record")), [(fields,) for fields in records]
    )


def test_multi_megabyte_field_is_not_truncated(spark):
    field = 'a "quoted", line\n' * 200_000
    file_df = table(spark, [(csv_line([field, "end"]) + "\n",)], text="string")
    records_df = file_df.select(explode(split_records("text")).alias("record"))
    assert records_df.select(split_fields("record")).first()[0] == [field, "end"]
