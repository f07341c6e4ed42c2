"""Test greedy string tiling against a brute-force reference, and leak detection on synthetic documents."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starplate.llm import decontamination, queries
from starplate.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from starplate.llm.tiling import greedy_tiles
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    with_clashing_columns,
)
from tests.rows import table


def tiles_by_brute_force(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and t + n < len(text)
                    and item[i + n] == text[t + n]
                ):
                    n += 1
                longest_match = (i, t, n) if n > longest_match[2] else longest_match
        i, t, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], text[t : t + n] = [object()] * n, [object()] * n


def benchmark(spark, rows):
    return table(spark, rows, item_id="bigint", text="string")


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.integers(-1, 1), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_tiling_matches_brute_force(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == tiles_by_brute_force(
        item, text, min_match
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 17])
def test_find_leaks_matches_brute_force_even_with_saturated_filter(
    spark, without_broadcast, stored_plans, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_FILTER_WORDS", (filter_words, filter_words))
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(2, 16)) for _ in range(15)]
    texts = [rng.choices("abcde", k=rng.randint(0, 50)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = tiles_by_brute_force(item, text, 3)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.6:
                expected.append(
                    (doc_id, item_id, coverage, [tile[1] for tile in tiles])
                )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(docs_df, benchmark_df, min_match=3, min_coverage=0.6)
    assert len(expected) > 30
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "coverage", "tiles.doc_start"), expected
    )


def test_flags_reordered_and_reformatted_passages_but_not_single_repeated_phrase(spark):
    first, second, third = (random_text(seed, 10) for seed in "abc")
    texts = [
        f"{random_text(1, 50)} {third} {random_text(2, 20)} {first}\n{second}",
        f"“{first.upper()}”—{second.replace(' ', ', ')}!",
        f"{first} {random_text(3, 9)} " * 20,
        random_text(4, 80),
        f"{random_text(5, 60_000)} {second} {third}",
    ]
    docs_df = documents(spark, enumerate(texts))
    item = f"{first} {second} {third}"
    leaks_df = find_leaks(docs_df, benchmark(spark, [(8, item), (7, item)]))
    assert_same_rows(
        flag_contaminated(docs_df, leaks_df).select(
            "doc_id", "contaminated", "n_items", "item_id", "coverage"
        ),
        [
            (0, True, 2, 7, 1.0),
            (1, True, 2, 7, 2 / 3),
            (2, False, 0, None, None),
            (3, False, 0, None, None),
            (4, True, 2, 7, 2 / 3),
        ],
    )


def test_finds_leaks_in_text_without_spaces(spark):
    han_chars = "".join(map(chr, range(0x4E00, 0x5600)))
    first, second, before, after = (
        random_text(seed, 4, han_chars).replace(" ", "") for seed in "abcd"
    )
    docs_df = documents(
        spark, enumerate([before + second + after + first + before, before + after])
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, [(7, first + second)]))
    assert_same_rows(leaks_df.select("doc_id", "item_id", "coverage"), [(0, 7, 1.0)])


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    items = [
        (1, None),
        (2, ""),
        (3, "1 1"),
        (None, random_text("no id", 40)),
        *[(5, random_text("repeated", 40))] * 2,
    ]
    leaks_df = find_leaks(
        docs_df,
        with_clashing_columns(benchmark(spark, [*items, (6, random_text("one", 40))])),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"), [(None, None), (5, 5), (6, 6)]
    )
    assert flag_contaminated(docs_df, leaks_df).count() == docs_df.count()
    is_contaminated = docs_df.text.isin(
        [random_text(seed, 40) for seed in ("no id", "repeated", "one")]
    )
    assert_same_rows(
        drop_contaminated(docs_df, leaks_df),
        docs_df.filter(docs_df.text.isNull() | ~is_contaminated),
    )


def test_finds_no_leaks_when_either_table_is_empty(spark):
    rows = [(1, random_text(1, 30))]
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).count() == 0
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).count() == 0


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_root):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    data_dir = str(data_root / "sf0.01")
    items = [
        normalize_text(text)
        for (text,) in read_input_rows(data_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert sum(flag for _, flag in expected) > 10
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
