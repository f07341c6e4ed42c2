"""Match Dallas's free-text violation descriptions to Chicago's violation codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from starplate.functions.sql import exprs
from starplate.functions.text import word_bigrams, words
from starplate.operators.joins import skew_join
from starplate.operators.latest import top_row_per_key
from starplate.plans import current, dallas
from starplate.session import materialize, repartition_small_scan
from starplate.sources.feeds import union_feeds

# A term counts as evidence for a code only if that code accounts for at least this share of its usage.
MIN_SPECIFICITY = 0.1
# A description is left unmatched if the evidence score of its best code is below this threshold.
MIN_EVIDENCE = 0.1

# Some Chicago codes appear both with and without a leading zero.
_CONFORMED_CODE = "regexp_replace(violation_code, '^0+(?=[0-9])', '') AS conformed_code"


def build_violation_crosswalk(chicago_df: DataFrame, dallas_df: DataFrame) -> DataFrame:
    """Build a conformed dimension that maps each city's ``violation_key`` to the equivalent Chicago code.

    Term weights for each code are learned from its descriptions and all comments recorded under it. Each Dallas
    description is assigned the code with the highest evidence score over its unigrams and bigrams.
    ``confidence`` is that code's share of the total evidence, and is 1 for Chicago's own codes. Descriptions
    with insufficient evidence are kept with a null code.
    """
    codes_df = materialize(
        current.get_latest_chicago_violation_codes(chicago_df).selectExpr(
            "*", _CONFORMED_CODE
        )
    )
    texts_df = materialize(dallas.dim_violation(dallas_df))
    matches_df = _select_best_codes(texts_df, _score_term_specificity(chicago_df))
    violations_df = union_feeds(
        chicago=codes_df.selectExpr(
            "violation_key",
            "violation_description AS violation_text",
            "conformed_code",
            "1D AS confidence",
        ),
        dallas=texts_df.withColumnRenamed("violation_desc", "violation_text").join(
            matches_df, "violation_key", "left"
        ),
    )
    code_lookup_df = top_row_per_key(
        codes_df, ["conformed_code"], ["violation_code"]
    ).selectExpr(
        "conformed_code",
        "violation_description AS conformed_description",
        "severity_level",
    )
    return skew_join(
        violations_df, code_lookup_df, ["conformed_code"], "left"
    ).selectExpr(
        "feed",
        "violation_key",
        "violation_text",
        "conformed_code",
        "conformed_description",
        "severity_level",
        "confidence",
    )


def _extract_terms(df: DataFrame, text_col: str, keep: str) -> DataFrame:
    """Explode each text into one row per distinct unigram or bigram ``term``, numbering ``position`` per type."""
    ngrams_df = df.select(
        keep, explode(array(words(text_col), word_bigrams(text_col))).alias("terms")
    )
    return ngrams_df.selectExpr(
        keep, "posexplode(array_distinct(terms)) AS (position, term)"
    )


def _score_term_specificity(chicago_df: DataFrame) -> DataFrame:
    """Compute each code's share of a term's usage, normalised as if all codes were cited equally often."""
    coded_df = chicago_df.filter("violation_code IS NOT NULL").selectExpr(
        _CONFORMED_CODE, "coalesce(violations, violation_description) AS text"
    )
    terms_df = _extract_terms(
        repartition_small_scan(coded_df), "text", keep="conformed_code"
    )
    counts_df = materialize(terms_df.groupBy("conformed_code", "term").count())
    citations_df = counts_df.groupBy("conformed_code").agg(
        expr("max(count) AS citations")
    )
    rates_df = skew_join(counts_df, citations_df, ["conformed_code"]).withColumn(
        "rate", expr("count / citations")
    )
    specificity = "rate / sum(rate) OVER (PARTITION BY term) AS specificity"
    scores_df = rates_df.selectExpr("conformed_code", "term", "rate", specificity)
    return scores_df.filter(f"specificity >= {MIN_SPECIFICITY}")


def _select_best_codes(texts_df: DataFrame, term_scores_df: DataFrame) -> DataFrame:
    """Select the top-scoring code for each text. Earlier terms weigh more because texts state the violation first."""
    terms_df = _extract_terms(texts_df, "violation_desc", keep="violation_key")
    candidate_groups = skew_join(terms_df, term_scores_df, ["term"]).groupBy(
        "violation_key", "conformed_code"
    )
    evidence_df = candidate_groups.agg(
        expr("sum(rate * specificity / (1 + position / 2)) AS evidence")
    )
    best_df = evidence_df.groupBy("violation_key").agg(
        *exprs(
            "max(struct(evidence, conformed_code)) AS best", "sum(evidence) AS total"
        )
    )
    return best_df.filter(f"best.evidence >= {MIN_EVIDENCE}").selectExpr(
        "violation_key", "best.conformed_code", "best.evidence / total AS confidence"
    )
