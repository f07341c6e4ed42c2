"""Removing lines that repeat an earlier line of the corpus but for a few edits. All SQL.

Similar lines are found by a segment-partition join (Li, Deng, Wang and Feng, 2011). If a line is cut into one
segment more than there may be edits, one segment survives whole, near its old place. So each line is indexed
under its length and segments, and probes the index with the few substrings that could be such a segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
)

from starplate.llm.documents import (
    digest,
    document_key,
    join_findings,
    pack_row,
    unpack_row,
)
from starplate.llm.edit_distance import (
    banded_distance,
    edit_sketch,
    passes_sketch_filter,
)
from starplate.llm.expressions import let
from starplate.llm.line_forms import find_templates, split_template_buckets
from starplate.llm.working import Store, stored, working_tables
from starplate.session import repartition_across_tasks

# Lines of crowded buckets are also cut into this many times as many segments.
_SEGMENT_REFINEMENTS = (1, 4, 16)


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, crowd: int = 1000
) -> DataFrame:
    """Each ``document`` with lines to remove: their numbers from 0 as ``removed``, and how many are ``n_near``.

    A line goes if an earlier one, by ``doc_id`` and then by number, is at most ``max_edits`` insertions,
    deletions and substitutions away. It is near if no earlier line is equal to it. Lines of under ``min_chars``
    characters are a few edits apart by chance, so they match only their equals, and stay if they are blank. The
    result is exact. ``crowd``, the most lines that are compared with as many others under one key, changes only
    how the work is divided.

    A null text has no lines. Repeated rows are one document, and do not remove each other's lines.
    """
    if min_chars <= max_edits:
        raise ValueError("Lines must be longer than the edits allowed")
    # The key is made before the lines are. In the same select, the whole text would be hashed once per line.
    texts = docs.select(document_key(), "text")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.selectExpr(
        "struct(document, number) AS place", "line", "length(line) AS size"
    )
    lines = lines.withColumn("is_long", col("size") >= min_chars)
    lines = lines.filter(r"is_long OR line RLIKE '\\S'").withColumn(
        "line_key", digest("line")
    )

    with working_tables(docs.sparkSession) as store:
        # Only hashes are shuffled here. The texts are fetched later, for the few lines that meet another.
        probes = {
            f"probe_{index}": _bucket_key(max_edits + 1, *probe)
            for index, probe in enumerate(_probes(max_edits))
        }
        distinct = lines.withColumns(probes).groupBy("line_key", "is_long", *probes)
        distinct = distinct.agg(
            F.min("place").alias("place"), count("*").alias("copies")
        )
        distinct = store(distinct.withColumn("line_id", monotonically_increasing_id()))

        meetings = _find_bucket_candidates(
            distinct.filter("is_long"), list(probes), max_edits, store
        )
        suspects = store(
            _with_line_text(
                texts, distinct.join(meetings, "line_id", "left_semi"), store
            )
        )
        is_crowded = col("members") > crowd
        members = meetings.filter(~is_crowded).join(suspects, "line_id")
        near = _with_earlier_match(members, members, ["bucket"], max_edits)
        if not meetings.filter(is_crowded).isEmpty():
            crowded = meetings.filter(is_crowded).select("bucket", "line_id")
            near = near.union(
                _match_in_hot_buckets(crowded, suspects, max_edits, crowd, store)
            )
        near = store(near.distinct())

        firsts = distinct.filter("copies > 1").selectExpr("line_key", "place AS first")
        copies = (
            lines.join(firsts, "line_key")
            .filter("place != first")
            .select("place", lit(False).alias("near"))
        )
        removed = copies.union(near.select("place", lit(True))).groupBy(
            "place.document"
        )
        numbers = sort_array(collect_set("place.number"))
        return stored(
            removed.agg(numbers.alias("removed"), count_if("near").alias("n_near"))
        )


def remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Every row of ``docs``, with ``duplicate_lines`` taken out of its ``text``, and ``n_removed`` and ``n_near``.

    A null text stays null, and a text that loses all its lines is empty. Columns with the new names are replaced.
    """
    between = "(stop, n) -> slice(lines, edges[n] + 2, stop - edges[n] - 1)"
    remaining = let(
        f"array_join(flatten(transform(array_append(removed, size(lines)), {between})), '\\n')",
        lines="split(row.text, '\\n')",
        edges="array_prepend(removed, -1)",
    )
    return unpack_row(
        join_findings(docs.select(document_key(), pack_row(docs)), duplicates, "left"),
        text=expr(f"if(removed IS NULL, row.text, {remaining})"),
        n_removed=expr("bigint(coalesce(array_size(removed), 0))"),
        n_near=expr("coalesce(n_near, 0)"),
    )


def _probes(max_edits: int) -> list[tuple[int, int, int]]:
    """The segment numbers, length gaps and shifts at which to look for a line that is no longer than this one.

    Some surviving segment has at most as many edits before it as segments, and likewise after it. The first
    ``max_edits + 1`` probes, with no gap and no shift, are the line's own segments.
    """
    return [
        (segment, gap, shift)
        for gap in range(max_edits + 1)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for segment in range(max_edits + 1)
        if abs(shift) <= segment and abs(gap - shift) <= max_edits - segment
    ]


def _bucket_key(
    pieces: int | str, segment: int | str, gap: int | str, shift: int | str
) -> Column:
    """The index key of a line that is ``gap`` shorter, if its ``segment`` of ``pieces`` is here after a ``shift``."""
    length = f"bigint(size - {gap})"
    start, stop = (
        f"int({length} * {number} div {pieces})"
        for number in (segment, f"({segment} + 1)")
    )
    return expr(
        f"xxhash64({length}, {pieces}, {segment}, substring(line, {start} + {shift} + 1, {stop} - {start}))"
    )


def _find_bucket_candidates(
    distinct: DataFrame, probes: list[str], max_edits: int, store: Store
) -> DataFrame:
    """Each ``line_id`` in each ``bucket`` where one line's probe finds another's segment, and its ``members``."""
    segments = distinct.select(
        "line_id", explode(array(*probes[: max_edits + 1])).alias("bucket")
    )
    # With the index stored, both sides of the join are plain shuffles, and adaptive execution splits a hot bucket.
    index = store(segments.groupBy("bucket").agg(F.min("line_id").alias("owner")))
    asked = distinct.select("line_id", explode(array(*probes)).alias("bucket"))
    hits = asked.join(index, "bucket").filter("line_id != owner")
    meetings = store(
        hits.select(
            "bucket", explode(array("line_id", "owner")).alias("line_id")
        ).distinct()
    )
    return store(meetings.join(store(_count_by_bucket(meetings, "members")), "bucket"))


def _count_by_bucket(meetings: DataFrame, name: str) -> DataFrame:
    return meetings.groupBy("bucket").agg(count("*").alias(name))


def _with_line_text(texts: DataFrame, lines: DataFrame, store: Store) -> DataFrame:
    """Fetch each ``line`` from its ``place``, and sketch it."""
    wanted = lines.groupBy("place.document").agg(
        collect_list(struct("line_id", "place")).alias("wanted")
    )
    fetched = let(
        "transform(wanted, one -> struct(one.line_id AS line_id, one.place AS place, lines[one.place.number] AS line))",
        lines="split(text, '\\n')",
    )
    found = join_findings(texts, store(wanted)).select(inline(expr(fetched)))
    return found.distinct().withColumn("sketch", expr(edit_sketch("line")))


def _match_in_hot_buckets(
    meetings: DataFrame, lines: DataFrame, max_edits: int, crowd: int, store: Store
) -> DataFrame:
    """The ``place`` of each line that matches an earlier one in a crowded bucket.

    A comparison with each bucket's first line settles a crowd of true near copies. Where many lines are still
    open after that, they are parted by their blanks if they follow one form, and else by finer segments. What
    remains is compared in pairs of blocks, with a key each.
    """

    def against_firsts(buckets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        members = buckets.join(lines, "line_id")
        firsts = members.groupBy("bucket").agg(
            expr("min(struct(place, line, sketch)) AS one")
        )
        firsts = store(firsts.select("bucket", "one.*"))
        matched = store(
            _with_earlier_match(members, firsts, ["bucket"], max_edits).distinct()
        )
        still_open = store(
            members.join(matched, "place", "left_anti").select("bucket", "line_id")
        )
        return (
            matched,
            still_open,
            store(_count_by_bucket(still_open, "open").filter(col("open") > crowd)),
        )

    earlier = meetings
    settled, later, busy = against_firsts(earlier)
    if not busy.isEmpty():
        forms = store(
            find_templates(
                earlier.join(busy, "bucket").join(lines, "line_id"), max_edits, store
            )
        )
        if not forms.isEmpty():
            earlier = store(
                split_template_buckets(earlier, forms, lines, max_edits, store)
            )
            settled, later, busy = against_firsts(earlier)
    if not busy.isEmpty():
        involved = (
            lines.join(side.join(busy, "bucket"), "line_id", "left_semi")
            for side in (later, earlier)
        )
        finer = _refine_buckets(*map(store, involved), max_edits, store)
        calm = (side.join(busy, "bucket", "left_anti") for side in (later, earlier))
        later, earlier = (
            store(side.unionByName(more)) for side, more in zip(calm, finer)
        )
    sizes = store(
        _count_by_bucket(later, "later_lines").join(
            _count_by_bucket(earlier, "earlier_lines"), "bucket"
        )
    )

    def in_blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(sizes, "bucket")
            .join(lines, "line_id")
            .selectExpr(
                "*",
                f"pmod(xxhash64(line_id), ceil({own}_lines / {crowd})) AS {own}_block",
                f"explode(sequence(0L, ceil({other}_lines / {crowd}) - 1)) AS {other}_block",
            )
        )

    later, earlier = in_blocks(later, "later", "earlier"), in_blocks(
        earlier, "earlier", "later"
    )
    return settled.union(
        _with_earlier_match(
            later, earlier, ["bucket", "later_block", "earlier_block"], max_edits
        )
    )


def _refine_buckets(
    later: DataFrame, earlier: DataFrame, max_edits: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """New buckets for lines that share a long segment with a crowd, as lines made from one template do.

    One of any ``max_edits + 1`` disjoint segments survives. So each ``later`` line is indexed under those that the
    fewest ``earlier`` lines probe, from whichever cut does best, and those lie where the template's lines differ.
    """

    def segments(lines: DataFrame) -> DataFrame:
        cuts = explode(
            array(*(lit(finer * (max_edits + 1)) for finer in _SEGMENT_REFINEMENTS))
        ).alias("pieces")
        cut = repartition_across_tasks(lines.select("line_id", "line")).select(
            "*", F.length("line").alias("size"), cuts
        )
        return cut.selectExpr("*", "explode(sequence(0, pieces - 1)) AS segment")

    asked = (
        segments(earlier)
        .selectExpr("*", f"explode(sequence({-max_edits}, {max_edits})) AS gap")
        .selectExpr("*", f"explode(sequence({-max_edits}, {max_edits})) AS shift")
        .filter(f"abs(shift) + abs(gap - shift) <= {max_edits}")
        .select(
            _bucket_key("pieces", "segment", "gap", "shift").alias("bucket"), "line_id"
        )
    )
    own = segments(later).select(
        "line_id", "pieces", _bucket_key("pieces", "segment", 0, 0).alias("bucket")
    )
    rarest = F.slice(
        sort_array(collect_list(struct("hits", "bucket"))), 1, max_edits + 1
    ).alias("rarest")
    choices = (
        own.join(store(_count_by_bucket(asked, "hits")), "bucket")
        .groupBy("line_id", "pieces")
        .agg(rarest)
    )
    # A finer cut puts each earlier line into more buckets, so it has to be better in proportion.
    best = expr(
        "min_by(rarest.bucket, struct(array_max(rarest.hits) * pieces, pieces)) AS buckets"
    )
    index = store(
        choices.groupBy("line_id")
        .agg(best)
        .select(explode("buckets").alias("bucket"), "line_id")
    )
    return (
        index,
        asked.join(store(index.select("bucket").distinct()), "bucket").distinct(),
    )


def _with_earlier_match(
    later: DataFrame, earlier: DataFrame, keys: list[str], max_edits: int
) -> DataFrame:
    """The ``place`` of each ``later`` line with a match. A semi-join stops at the first, and never builds pairs."""
    conditions = [
        *(f"later.{key} = earlier.{key}" for key in keys),
        passes_sketch_filter("later.sketch", "earlier.sketch", max_edits),
        "earlier.place < later.place",
        f"{banded_distance('later.line', 'earlier.line', max_edits)} <= {max_edits}",
    ]
    matched = later.alias("later").join(
        earlier.alias("earlier"), expr(" AND ".join(conditions)), "left_semi"
    )
    return matched.select("place")
