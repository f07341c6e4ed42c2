"""Test line deduplication and its edit-distance join against a brute-force pairwise comparison."""

import random
import string

import duckdb
import pyarrow
import pytest

from starplate.llm import line_dedup, queries
from starplate.llm.edit_distance import (
    banded_distance,
    edit_sketch,
    passes_sketch_filter,
)
from starplate.llm.line_dedup import find_duplicate_lines, remove_lines
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    with_clashing_columns,
)
from tests.rows import table

LETTERS = "abé\U0001f600"


def apply_random_edits(rng, line, n_edits, letters=LETTERS):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *letters]) + line[pos + rng.randint(0, 1) :]
    return line


def deduplicate_by_brute_force(rows, max_edits, min_chars):
    doc_lines = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    line_keys = [
        (doc_id, n)
        for doc_id in doc_lines
        for n, line in enumerate(doc_lines[doc_id])
        if len(line) >= min_chars
    ]
    with duckdb.connect() as connection:
        texts = [doc_lines[doc_id][n] for doc_id, n in line_keys]
        # DuckDB computes edit distance over bytes, so map each character to a single byte.
        char_to_byte = {
            ord(char): code
            for code, char in enumerate(sorted(set("".join(texts))), start=1)
        }
        lines = {
            "n": list(range(len(line_keys))),
            "line": [text.translate(char_to_byte) for text in texts],
        }
        connection.register("lines", pyarrow.table(lines))
        min_distances = connection.sql(
            f"""SELECT b.n, min(levenshtein(a.line, b.line)) FROM lines a, lines b
            WHERE a.n < b.n AND abs(length(a.line) - length(b.line)) <= {max_edits} GROUP BY 1"""
        ).fetchall()
    duplicate_distances = {
        line_keys[n]: distance for n, distance in min_distances if distance <= max_edits
    }
    first_seen = {}
    for doc_id, lines in doc_lines.items():
        for n, line in enumerate(lines):
            if line.strip(string.whitespace) and first_seen.setdefault(
                line, (doc_id, n)
            ) != (doc_id, n):
                duplicate_distances[doc_id, n] = 0
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(lines)
                if (doc_id, n) not in duplicate_distances
            ),
            sum((doc_id, n) in duplicate_distances for n in range(len(lines))),
            sum(duplicate_distances.get((doc_id, n), 0) > 0 for n in range(len(lines))),
        )
        for doc_id, lines in doc_lines.items()
    ]


def deduplicate_lines(docs, **kwargs):
    return remove_lines(docs, find_duplicate_lines(docs, **kwargs))


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 9, 70, 150])))
        for _ in range(1000)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, 2 * limit + 2)))
        for line in lines
    ]
    distances_df = table(spark, pairs, a="string", b="string").selectExpr(
        f"{banded_distance('a', 'b', limit)} AS banded",
        "levenshtein(a, b) AS plain",
        f"{passes_sketch_filter(edit_sketch('a'), edit_sketch('b'), limit)} AS allowed",
    )
    for banded, exact, passes_filter in as_tuples(distances_df):
        assert banded == min(exact, limit + 1) and (passes_filter or exact > limit)


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 500), (1, 500), (2, 500), (2, 3), (3, 6)]
)
def test_deduplication_matches_brute_force(
    spark, without_broadcast, only_sql, max_edits, crowd
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices(LETTERS, k=size)) for size in (6, 7, 12, 13, 30, 31, 90)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
                for _ in range(8)
            ),
        )
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    result_df = deduplicate_lines(
        documents(spark, rows).select("doc_id", "text"),
        max_edits=max_edits,
        min_chars=6,
        crowd=crowd,
    )
    assert_same_rows(result_df, deduplicate_by_brute_force(rows, max_edits, 6))


@pytest.fixture
def pairs(monkeypatch):
    """Record the number of candidate line pairs in each edit-distance join."""
    original_match = line_dedup._with_earlier_match
    counts = []

    def match_spy(later_df, earlier_df, join_keys, max_edits):
        counts.append(
            later_df.select(join_keys)
            .join(earlier_df.select(join_keys), join_keys)
            .count()
        )
        return original_match(later_df, earlier_df, join_keys, max_edits)

    monkeypatch.setattr(line_dedup, "_with_earlier_match", match_spy)
    return counts


def test_templated_lines_avoid_all_pairs_comparison(spark, pairs):
    rng = random.Random(2)
    names = ["".join(rng.choices(string.ascii_letters, k=20)) for _ in range(2000)]
    lines = [
        f"{random_text('start', 14)} {name} {random_text('end', 14)}"
        for name in [*names, names[0][1:], names[1] + "xy"]
    ]
    assert_same_rows(
        find_duplicate_lines(documents(spark, enumerate(lines))).select(
            "document.doc_id"
        ),
        [(2000,), (2001,)],
    )
    assert sum(pairs) < 10 * len(lines)


def test_template_with_short_variable_field_yields_few_candidate_pairs(spark, pairs):
    numbers = list(
        enumerate(map(str, random.Random(3).sample(range(10**7, 10**8), 3500)))
    )
    lines = [
        (doc_id, f"Your order number {number} has left our warehouse")
        for doc_id, number in numbers
    ]
    expected = [
        (doc_id,)
        for doc_id, _, n_removed, _ in deduplicate_by_brute_force(numbers, 2, 1)
        if n_removed
    ]
    assert_same_rows(
        find_duplicate_lines(documents(spark, lines)).select("document.doc_id"),
        expected,
    )
    assert len(expected) > 100 and sum(pairs) < 10 * len(lines)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_finds_near_duplicates_that_deviate_from_template(
    spark, without_broadcast, only_sql, stored_plans, max_edits
):
    rng = random.Random(max_edits)
    lines = [
        f"Posted by user {''.join(rng.choices(LETTERS, k=7))} in the forum for local news"
        for _ in range(1200)
    ]
    variants = [
        lines[0][1:],
        f"{lines[1]}!",
        f">{lines[2][:-1]}",
        lines[3].replace("user ", "usr"),
        lines[4][:-2],
    ]
    rows = list(enumerate([*variants[:2], *lines, *variants[2:]]))
    result_df = deduplicate_lines(
        documents(spark, rows).select("doc_id", "text"), max_edits=max_edits, crowd=100
    )
    assert_same_rows(result_df, deduplicate_by_brute_force(rows, max_edits, 20))
    assert "overlay" in "".join(stored_plans)


def test_long_lines_are_compared_without_truncation(spark):
    line = random_text(1, 15_000)
    rows = [(1, line), (2, f"#{line[1:-1]}#"), (3, f"@{line[1:5000]}@{line[5001:-1]}@")]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "n_near"),
        [(1, 0), (2, 1), (3, 0)],
    )


def test_scales_to_document_with_many_lines(spark):
    line = random_text(1, 5)
    result_df = deduplicate_lines(documents(spark, [(1, "\n".join([line] * 200_000))]))
    assert_same_rows(result_df.select("text", "n_removed"), [(line, 199_999)])


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    assert_same_rows(deduplicate_lines(docs), [(*row, 0, 0) for row in as_tuples(docs)])


def test_null_id_sorts_first_and_blank_lines_are_preserved(spark):
    text = f"ok\n\n{random_text(1, 10)}\nok\n"
    result_df = deduplicate_lines(documents(spark, [(-1, text), (None, text)])).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [(None, f"ok\n\n{random_text(1, 10)}\n"), (-1, "\n")])


def test_short_lines_are_deduplicated_by_exact_match_only(spark, only_sql):
    rows = [
        (1, "Read more\n \n*"),
        (1, "Read more\n \n*"),
        (2, "Read more\n \nRead mode"),
        (3, "*\nRead more\n+"),
    ]
    result_df = deduplicate_lines(documents(spark, rows).select("doc_id", "text"))
    assert_same_rows(
        result_df,
        [(*rows[0], 0, 0), (*rows[1], 0, 0), (2, " \nRead mode", 1, 0), (3, "+", 2, 0)],
    )


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_sample_documents_match_reference(spark, small_data):
    expected = deduplicate_by_brute_force(
        read_input_rows(small_data, "documents", "doc_id", "text"), 2, 20
    )
    assert_same_rows(queries.deduplicated_lines(spark, small_data), expected)
