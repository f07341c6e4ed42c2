"""Parting a crowd of lines that fill one short blank in a common form, such as a date or an order number. All SQL.

Segments cannot do it: a short blank has no room for several segments that are each rare. But two similar blanks
become equal by deleting a few characters from each (Bocek, Hunt and Stiller, 2007). The alphabet, and not the
size of the corpus, bounds how many different blanks share such a variant.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, percentile_approx, xxhash64

from starplate.llm.edit_distance import common_affix_length
from starplate.llm.working import Store
from starplate.session import repartition_across_tasks

# A blank is short if it has no more variants than this, which at two edits means 23 characters.
_MAX_VARIANTS = 300
# The share of a form's lines that may depart from it on either side of the blank.
_OUTLIER_FRACTION = 0.01


def find_templates(members: DataFrame, max_edits: int, store: Store) -> DataFrame:
    """Each ``bucket`` whose lines share a ``form``: all but a short blank between a ``head`` and ``tail`` length."""
    examples = store(
        members.groupBy("bucket").agg(expr("min_by(line, xxhash64(line)) AS example"))
    )
    shorter = "least(length(line), length(example))"
    ends = (
        percentile_approx(
            expr(common_affix_length(end, "line", "example", shorter)),
            _OUTLIER_FRACTION,
        ).alias(name)
        for name, end in (("head", "left"), ("tail", "right"))
    )
    measured = (
        members.join(examples, "bucket")
        .groupBy("bucket")
        .agg(*ends, F.max(length("line")).alias("size"))
    )
    short = measured.filter(
        f"size - head - tail <= {_max_placeholder_width(max_edits)}"
    ).join(examples, "bucket")
    return short.selectExpr(
        "bucket",
        "head",
        "tail",
        "xxhash64(left(example, head), right(example, tail)) AS form",
    )


def split_template_buckets(
    meetings: DataFrame,
    forms: DataFrame,
    lines: DataFrame,
    max_edits: int,
    store: Store,
) -> DataFrame:
    """``meetings`` with each bucket of ``forms`` replaced by one for every variant that two of its blanks share.

    Cutting equally many characters off the ends of two lines never increases their distance. So similar lines
    still meet even if they depart from the form.
    """
    filled = (
        meetings.join(forms, "bucket").drop("bucket").distinct().join(lines, "line_id")
    )
    blanks = filled.selectExpr(
        "line_id",
        "form",
        "substring(line, head + 1, length(line) - head - tail) AS blank",
    )
    variants = repartition_across_tasks(blanks).withColumn("cut", lit(1))
    for _ in range(max_edits):
        # Deletions go from left to right, and the place after the end deletes nothing.
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(blank) + 1))")
        )
        variants = variants.withColumn("blank", expr("overlay(blank, '', cut, 1)"))
    variants = store(
        variants.select(xxhash64("form", "blank").alias("bucket"), "line_id").distinct()
    )
    shared = store(
        variants.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return meetings.join(forms, "bucket", "left_anti").unionByName(
        variants.join(shared, "bucket")
    )


def _max_placeholder_width(max_edits: int) -> int:
    def variants(width: int) -> int:
        return sum(comb(width, deleted) for deleted in range(max_edits + 1))

    return max(
        width for width in range(_MAX_VARIANTS) if variants(width) <= _MAX_VARIANTS
    )
