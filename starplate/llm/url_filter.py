"""URL filtering by explicit rules, and by the reputation that labelled pages give a host. All SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from starplate.functions.sql import literal, literals
from starplate.llm.shrinkage import overall_rate, with_posterior_rate
from starplate.llm.working import stored
from starplate.operators.joins import skew_join

# Under a two-letter country code, these labels belong to the public suffix, as in co.uk and com.au.
SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
# How alike the outcomes of two pages of one host, or of one domain, are taken to be.
SIBLING_CORRELATION = 0.03

# Each level of a host name, from the widest, with the level that gives it its prior.
_PARENT_LEVELS = {"suffix": None, "domain": "suffix", "site": "domain"}
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.3,
    deviations: float = 2.0,
    shared_suffixes: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``), with the ``verdict`` allow or block and its grounds.

    ``rules`` map a host and path prefix, such as ``example.net/en/``, to a verdict. A rule fits its host and
    all subdomains, and the longest one that fits decides. Among equally long ones, the first listed does.

    Other pages are judged by reputation. ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled
    page. A suffix's bad rate is shrunk towards the overall rate, a registered domain's towards its suffix's
    and a host's towards its domain's. A page gets the narrowest level that has labels, and is blocked if the
    ``lower_bound``, ``deviations`` posterior deviations under ``bad_rate``, is over ``max_bad_rate``. So a few
    bad pages condemn nobody, but a fresh subdomain does not escape a bad domain. List hosting platforms in
    ``shared_suffixes`` to make each of their tenants a domain.

    A null URL, or one without ``://``, has an empty host and path. Such a page, like one whose suffix has no
    labels, has a null rate and is allowed. Outcomes with no host or a null ``bad`` are ignored, and
    repeated ones each count. Either table may be empty.
    """
    rules = rules or {}
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule's verdict is allow or block")
    judged = _with_host_levels(
        pages.select("page_id", *host_and_path("url")), shared_suffixes
    )
    judged = stored(judged.withColumn("rule", _longest_matching_rule(list(rules))))

    # Hosts are far fewer than pages, so the three levels are looked up once per host.
    sites = judged.select(*_PARENT_LEVELS).distinct()
    for level, rates in compute_reputations(outcomes, shared_suffixes).items():
        posterior = rates.select(level, struct("rate", "rate_sd").alias(f"of_{level}"))
        sites = skew_join(stored(sites), posterior, [level], "left")
    known = coalesce("of_site", "of_domain", "of_suffix")
    bound = known["rate"] - least(known["rate"], deviations * known["rate_sd"])
    sites = stored(
        sites.select(
            "site", known["rate"].alias("bad_rate"), bound.alias("lower_bound")
        )
    )

    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    by_rule = when(col("rule").isNotNull(), col("rule").isin(blocking))
    verdict = when(
        coalesce(by_rule, col("lower_bound") > max_bad_rate), "block"
    ).otherwise("allow")
    return skew_join(judged, sites, ["site"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "domain",
        "bad_rate",
        "lower_bound",
    )


def compute_reputations(
    outcomes: DataFrame, shared_suffixes: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """The posterior bad ``rate`` and ``rate_sd`` of every labelled ``suffix``, ``domain`` and ``site``, by level."""
    labelled = _with_host_levels(
        outcomes.select("bad", *host_and_path("url")), shared_suffixes
    )
    counts = count("*").alias("trials"), count_if("bad").alias("failures")
    sites = stored(
        labelled.filter("bad IS NOT NULL AND site != ''")
        .groupBy(*_PARENT_LEVELS)
        .agg(*counts)
    )
    domains = _pool_evidence(sites, "suffix", "domain")
    evidence = {
        "suffix": _pool_evidence(domains, "suffix"),
        "domain": domains,
        "site": sites,
    }

    levels: dict[str, DataFrame] = {}
    for level, parent in _PARENT_LEVELS.items():
        if parent is None:
            groups = evidence[level].withColumn("prior_rate", overall_rate(sites))
        else:
            priors = levels[parent].select(parent, col("rate").alias("prior_rate"))
            groups = skew_join(evidence[level], priors, [parent])
        levels[level] = stored(with_posterior_rate(groups))
    return levels


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lowered, and then the path."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias(
        "host"
    ), path.alias("path")


def _pool_evidence(members: DataFrame, *keys: str) -> DataFrame:
    """Add up evidence at its effective sample size, so that one huge host cannot speak for its whole domain."""
    worth = f"1 / (1 + (trials - 1) * {SIBLING_CORRELATION}D)"
    totals = (
        expr(f"round(sum({name} * {worth}), 6) AS {name}")
        for name in ("trials", "failures")
    )
    return members.groupBy(*keys).agg(*totals)


def _with_host_levels(rows: DataFrame, shared_suffixes: Sequence[str]) -> DataFrame:
    """Add ``site``, the host without user, port and final dot, and its registered ``domain`` and public ``suffix``.

    An IP address is its own domain and suffix.
    """
    longest_first = sorted(shared_suffixes, key=len, reverse=True)
    shared = (
        f"WHEN endswith(site, {literal(f'.{name}')}) THEN {name.count('.') + 1}"
        for name in longest_first
    )
    suffix_labels = f"""CASE
        WHEN site RLIKE '^([0-9.]+$|\\\\[)' THEN 4
        {" ".join(shared)}
        WHEN length(substring_index(site, '.', -1)) = 2
            AND split_part(site, '.', -2) IN ({literals(SECOND_LEVEL_LABELS)}) THEN 2
        ELSE 1 END"""
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    return rows.withColumn("site", site).selectExpr(
        "*",
        f"substring_index(site, '.', -1 - {suffix_labels}) AS domain",
        f"substring_index(site, '.', -{suffix_labels}) AS suffix",
    )


def _longest_matching_rule(rules: Sequence[str]) -> Column:
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)
        fitting.append(when(fits, rule))
    return coalesce(*fitting, lit(None).cast("string"))
