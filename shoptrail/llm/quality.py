"""Document-level quality rules, and host classification by rule failure rate.

Implemented entirely with built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from shoptrail.llm.columns import unique_column_names
from shoptrail.llm.words import WORDS_SQL
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``min_words`` and ``max_repeated_percent`` define the base rules."""

    min_words: int = 20
    max_repeated_percent: int = 30
    repeat_window: int = 8
    max_symbols_per_word: float = 0.5
    max_duplicate_line_share: float = 0.3


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates. ``strength`` is its effective sample size in documents."""

    mean: float
    strength: float


def measure_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and rule failure flags, computed over each document's full ``text``.

    Words are split on ASCII whitespace. Adds ``n_words``; ``word_chars``, their total code points;
    ``n_symbols``, the count of ``#*$%&|<>`` characters; ``n_dup_lines``, the non-blank lines that
    duplicate an earlier line; ``n_repeat_words``, the words in n-grams that repeat within the
    text; ``base_failed``; and ``rule_failed``, which covers all rules.

    Null or empty text gets zero for every metric and fails. Returns one row per input row.
    """
    words_col, lines_col = unique_column_names(documents, "words", "lines")
    tokenized = documents.withColumns(
        {
            words_col: expr(WORDS_SQL),
            lines_col: expr(
                r"filter(split(coalesce(text, ''), '\n'), l -> l RLIKE '[^ \\t-\\r]')"
            ),
        }
    )
    metric_exprs = {
        "n_words": f"size({words_col})",
        "word_chars": f"length(array_join({words_col}, ''))",
        "n_symbols": "coalesce(regexp_count(text, '[#*$%&|<>]'), 0)",
        "n_dup_lines": f"size({lines_col}) - size(array_distinct({lines_col}))",
        "n_repeat_words": _repeated_word_count_sql(words_col, rules.repeat_window),
    }
    base_failed = f"""n_words < {rules.min_words}
        OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words"""
    rule_failed = f"""base_failed OR n_symbols > {rules.max_symbols_per_word} * n_words
        OR n_dup_lines > {rules.max_duplicate_line_share} * size({lines_col})"""
    return (
        tokenized.withColumns(
            {name: expr(sql).cast("long") for name, sql in metric_exprs.items()}
        )
        .withColumn("base_failed", expr(base_failed))
        .withColumn("rule_failed", expr(rule_failed))
        .drop(words_col, lines_col)
    )


def _repeated_word_count_sql(words_col: str, width: int) -> str:
    """Build a SQL expression that counts the words covered by repeated ``width``-word n-grams."""
    starts = f"sequence(1, size({words_col}) - {width - 1})"
    ngram = f"slice({words_col}, i, {width})"
    # Sorting by content makes identical n-grams adjacent.
    sorted_ngrams = f"sort_array(transform({starts}, i -> struct(array_join({ngram}, ' ') AS w, i)))"
    repeated_starts = f"""transform(array({sorted_ngrams}), sorted -> sort_array(transform(
        filter(sorted, (x, n) -> x.w = get(sorted, n - 1).w OR x.w = get(sorted, n + 1).w),
        x -> x.i)))[0]"""
    # N-grams can overlap, so count only the words not covered by the previous one.
    covered_count = f"""aggregate({repeated_starts}, struct(0 AS total, {-width} AS last),
        (seen, i) -> struct(seen.total + least({width}, i - seen.last) AS total, i AS last),
        seen -> seen.total)"""
    # Fast path: most texts have no repeats, so skip the sort when all hashes are distinct.
    distinct_count = (
        f"size(array_distinct(transform({starts}, i -> xxhash64({ngram}))))"
    )
    return f"""CASE WHEN size({words_col}) <= {width} THEN 0
        WHEN {distinct_count} = size({words_col}) - {width - 1} THEN 0 ELSE {covered_count} END"""


def fit_prior(
    host_stats: DataFrame, min_strength: float = 2.0, max_strength: float = 200.0
) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` counts.

    Uses the method of moments, subtracting sampling noise from the variance of the host rates.
    Hosts are weighted equally so that one large host cannot dominate. ``max_strength`` ensures a
    host's own data eventually outweighs the prior, even when all other hosts have similar rates.
    """
    mean, variance, sampling_noise = host_stats.selectExpr(
        "avg(failures / documents)",
        "var_pop(failures / documents)",
        "avg(1 / documents)",
    ).first()
    if mean is None or not 0 < mean < 1 or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def classify_hosts(
    metrics: DataFrame, host_col: str, max_failure_rate: float = 0.5
) -> DataFrame:
    """Classify the hosts in ``host_col`` and join the result to each document's quality metrics.

    Failure rates are shrunk towards the mean across hosts, so that a small host is not rejected
    for a few bad documents. Adds ``host_documents``, ``host_failure_rate``, ``host_failed`` (the
    rate exceeds ``max_failure_rate``) and ``kept`` (neither the base rules nor the host failed).

    Documents with a null host get the prior mean and never fail the host check. Duplicate rows
    are counted separately. The input is materialized, so drop the text first if it is not needed.
    """
    output_names = ["host_documents", "host_failure_rate", "host_failed"]
    join_key, documents_col, failures_col = unique_column_names(
        metrics, "host", "documents", "failures"
    )
    keyed_metrics = materialize(
        metrics.withColumn(join_key, expr(f"coalesce('=' || {host_col}, '')"))
    )
    host_stats = materialize(
        keyed_metrics.groupBy(join_key).agg(
            count("*").alias(documents_col), count_if("rule_failed").alias(failures_col)
        )
    )
    has_host = col(join_key) != ""
    prior = fit_prior(
        host_stats.filter(has_host)
        .select(documents_col, failures_col)
        .toDF("documents", "failures")
    )
    rate = (col(failures_col) + prior.mean * prior.strength) / (
        col(documents_col) + prior.strength
    )
    output_exprs = [
        when(has_host, col(documents_col)).otherwise(0),
        when(has_host, rate).otherwise(prior.mean),
        has_host & (rate > max_failure_rate),
    ]
    return (
        skew_join(keyed_metrics, host_stats, [join_key], documents_col)
        .withColumns(dict(zip(output_names, output_exprs, strict=True)))
        .withColumn("kept", expr("NOT base_failed AND NOT host_failed"))
        .drop(join_key, documents_col, failures_col)
    )


def url_host(url_col: str) -> str:
    """Build a SQL expression for a URL's lowercase host without ``www.``, or null if absent."""
    return rf"regexp_replace(lower(try_parse_url({url_col}, 'HOST')), '^www\\.', '')"
