"""Session anomaly detection."""

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    SESSION_KEY,
    SESSION_COLUMNS,
    VIEW,
    has_usable_price,
    all_not_null,
    sales_revenue,
)
from shoptrail.sources.scratch import materialize

# Signal name -> (anomaly type that a high value suggests, SQL expression over session totals).
SIGNALS = {
    "events": ("scraping", "events"),
    "products_viewed": ("scraping", "products"),
    "events_per_minute": ("scraping", "events / (1 + seconds / 60)"),
    "purchases": ("fraud", "purchases"),
    "revenue": ("fraud", "revenue"),
    "purchases_without_cart": ("fraud", "greatest(purchases - carts, 0)"),
    "repeated_rows": ("logging_fault", "events - distinct_events"),
    "faulty_rows": ("logging_fault", "faults"),
    "hours": ("logging_fault", "seconds / 3600"),
}

# Log-scale bins of width 0.25; the last bin holds all values above roughly a trillion.
_BIN_SQL = "int(least(4 * ln(1 + {}), 111))"


def score_sessions(events: DataFrame, tail_threshold: float = 1e-3) -> DataFrame:
    """Return each session's anomaly ``score``, top signal (``main_sign``) and ``suspicion``.

    The baseline is each signal's empirical distribution over all sessions. A signal's surprisal
    is the negative log of its tail probability, the fraction of sessions at or above its value.
    The score is the sum of surprisals (based on ECOD, Li et al., 2022). Tail probabilities need no
    scaling and are insensitive to outlier magnitude. A session is ``unusual`` if any signal's tail
    probability is at most ``tail_threshold``.
    """
    bins = (
        f"{_BIN_SQL.format(expr)} AS {signal}_bin"
        for signal, (_, expr) in SIGNALS.items()
    )
    sessions = materialize(
        _session_totals(events).selectExpr(*SESSION_KEY, "events", *bins)
    )
    histograms = defaultdict(dict)
    signal_bins = sessions.unpivot(
        [], [f"{signal}_bin" for signal in SIGNALS], "sign", "bin"
    )
    for signal, bin_index, count in (
        signal_bins.groupBy("sign", "bin").count().collect()
    ):
        histograms[signal.removesuffix("_bin")][bin_index] = count

    signal_scores_sql = ", ".join(
        f"struct({_surprisal_array_sql(histograms[signal])}[{signal}_bin] AS surprise,"
        f" '{signal}' AS main_sign, '{anomaly_type}' AS suspicion)"
        for signal, (anomaly_type, _) in SIGNALS.items()
    )
    return sessions.selectExpr(
        "*", f"array({signal_scores_sql}) AS findings", "array_max(findings) AS main"
    ).selectExpr(
        *SESSION_COLUMNS,
        "events",
        "aggregate(findings.surprise, 0D, (sum, surprise) -> sum + surprise) AS score",
        "if(main.surprise > 0, main.main_sign, NULL) AS main_sign",
        f"main.surprise >= {-math.log(tail_threshold):e} AS unusual",
        "if(unusual, main.suspicion, NULL) AS suspicion",
    )


def _surprisal_array_sql(histogram: dict[int, int]) -> str:
    """Build a SQL array literal holding each bin's surprisal."""
    counts = [
        histogram.get(bin_index, 0)
        for bin_index in range(max(histogram, default=0) + 1)
    ]
    tail_counts = list(accumulate(reversed(counts)))[::-1]
    surprisals = (
        math.log(tail_counts[0] / count) if count else 0.0 for count in tail_counts
    )
    return f"array({', '.join(f'{surprisal:e}' for surprisal in surprisals)})"


def _session_totals(events: DataFrame) -> DataFrame:
    occurrences = col("copies")
    is_invalid = ~(
        has_usable_price() & all_not_null("event_type", "product_id")
    ).eqNullSafe(True)
    distinct_events = (
        events.filter(all_not_null(*SESSION_KEY))
        .groupBy(*SESSION_KEY, "product_id", "event_time", "event_type", "price")
        .agg(F.count("*").alias("copies"))
    )
    return distinct_events.groupBy(*SESSION_KEY).agg(
        F.expr("sum(copies) AS events"),
        F.expr("count(*) AS distinct_events"),
        F.expr(
            f"count(DISTINCT if(event_type = '{VIEW}', product_id, NULL)) AS products"
        ),
        F.expr(f"count_if(event_type = '{CART}') AS carts"),
        F.expr(f"count_if(event_type = '{PURCHASE}') AS purchases"),
        sales_revenue().alias("revenue"),
        F.sum(when(is_invalid, occurrences).otherwise(0)).alias("faults"),
        F.expr(
            "unix_seconds(max(event_time)) - unix_seconds(min(event_time)) AS seconds"
        ),
    )
