"""Small test corpora. All text is synthetic."""

import os
import random
import string
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import table

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row document found removed count size line place bucket node item score shard slot position offset kept "
    "host rule n_words n_tokens row_number range_id tie site response content id"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark, rows, doc_id="bigint", text="string", lang="string", source="string"
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, a duplicate row and an ID collision."""
    return [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \n\t\r\n", None, "a"),
        (None, random_text("no id", 40), "en", None),
        (None, None, None, None),
        (5, random_text("repeated", 40), "en", "b"),
        (5, random_text("repeated", 40), "en", "b"),
        (6, random_text("one", 40), "en", "b"),
        (6, random_text("other", 40), None, "b"),
        (7, "\n".join(random_text(line, 500) for line in range(40)), "en", "b"),
        (8, "\x00 1 + 1 \U0001f600   \xa0", "en", "b"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_COLUMNS, "a.b `c`"]}
    )


def read_input_rows(data_dir: object, name: str, *columns: str) -> list[tuple]:
    arrow_table = pyarrow.parquet.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


@cache
def library_tokenizer(name: str = "byte_bpe_50k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
