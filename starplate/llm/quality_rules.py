"""Quality rules for single documents, and verdicts on the hosts whose documents keep failing them. All SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, size, when

from starplate.functions.sql import labels_where, literal, quoted
from starplate.llm.documents import WORD_PATTERN
from starplate.llm.expressions import let
from starplate.llm.shrinkage import overall_rate, with_posterior_rate
from starplate.llm.working import stored
from starplate.operators.joins import skew_join

REPEAT_WINDOW = 8

# A document that fails one of these goes, whatever its host.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
# These also fire on good tables and listings, so a trusted host is forgiven them.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
}


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    trusted_under: float = 0.05,
    blocked_over: float = 0.5,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """One row per row of ``docs``: its ``text_statistics``, its failed rules, ``host_verdict`` and ``kept``.

    The shrunk share of a host's documents that fail any rule makes its ``host_verdict``. A ``blocked`` host
    loses all its documents, a ``trusted`` one only those that fail a base rule, and an ``ordinary`` one those
    that fail any rule.

    A null or empty text has no words, and so is too short. Documents with a null host have nothing in
    common, so their verdict is ordinary. Repeated rows each count. An empty table gives an empty result.
    """
    measured = text_statistics(
        docs.select("doc_id", col(quoted(host)).alias("host"), "text")
    )
    judged = stored(
        measured.select(
            "*",
            expr(" OR ".join(BASE_RULES.values())).alias("base_failed"),
            labels_where({**BASE_RULES, **host_rules}).alias("failed_rules"),
        )
    )
    hosts = stored(
        host_failure_rates(judged).selectExpr("host", "rate AS host_failure_rate")
    )
    rate = col("host_failure_rate")
    verdict = (
        when(rate > blocked_over, "blocked")
        .when(rate < trusted_under, "trusted")
        .otherwise("ordinary")
    )
    kept = "host_verdict != 'blocked' AND if(host_verdict = 'trusted', NOT base_failed, size(failed_rules) = 0)"
    joined = skew_join(judged, hosts, ["host"], "left")
    return joined.select(
        *judged.columns, rate, verdict.alias("host_verdict")
    ).withColumn("kept", expr(kept))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Each ``host`` with its documents (``trials``), those with ``failed_rules``, and their shrunk ``rate``."""
    counts = count("*").alias("trials"), count_if(size("failed_rules") > 0).alias(
        "failures"
    )
    hosts = stored(judged.filter("host IS NOT NULL").groupBy("host").agg(*counts))
    return with_posterior_rate(hosts.withColumn("prior_rate", overall_rate(hosts)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over all of it, without a shuffle and in time ``n log n``.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines with a word, and ``n_dup_lines``
    those equal to an earlier one. ``n_repeat_words`` counts the words in any 8-word window that occurs twice.
    """
    counts = f"""struct(
        bigint(size(words)) AS n_words,
        bigint(length(array_join(words, ''))) AS word_chars,
        bigint(regexp_count(whole, '[#*$%&|<>]')) AS n_symbols,
        bigint(size(lines)) AS n_lines,
        bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
        bigint({_count_repeated_words("words")}) AS n_repeat_words)"""
    counts = let(
        counts,
        whole="coalesce(text, '')",
        words=f"regexp_extract_all(whole, {literal(WORD_PATTERN)}, 0)",
        lines=f"transform(filter(split(whole, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)}), line -> xxhash64(line))",
    )
    return docs.select("*", inline(array(expr(counts)))).drop("text")


def _count_repeated_words(words: str) -> str:
    """Sorting the windows' hashes brings equal windows together. Most texts have none, and skip the sort."""
    twins = (
        "get(ranked, n - 1).hash <=> one.hash OR get(ranked, n + 1).hash <=> one.hash"
    )
    newly_covered = f"least({REPEAT_WINDOW}, start - get(starts, n - 1))"
    covered = let(
        f"aggregate(transform(starts, (start, n) -> {newly_covered}), 0, (total, more) -> total + more)",
        ranked="sort_array(transform(windows, (hash, start) -> named_struct('hash', hash, 'start', start)))",
        starts=f"sort_array(filter(ranked, (one, n) -> {twins}).start)",
    )
    firsts = f"sequence(1, size({words}) - {REPEAT_WINDOW - 1})"
    repeated = let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered})",
        windows=f"transform({firsts}, n -> xxhash64(slice({words}, n, {REPEAT_WINDOW})))",
    )
    return f"if(size({words}) <= {REPEAT_WINDOW}, 0, {repeated})"
