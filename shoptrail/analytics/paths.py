"""The most common sequences of actions in a session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lit,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
)

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    REMOVE,
    SESSION_KEY,
    VIEW,
    is_type,
    all_not_null,
)
from shoptrail.functions.times import time_bucket
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

# Event types included in a path, in tie-break order for events with the same timestamp.
ACTIONS = (VIEW, CART, REMOVE, PURCHASE)

LONG_PATH_THRESHOLD = 10_000
_STEPS_PER_CHUNK = 10_000


def top_session_paths(
    events: DataFrame, count: int = 50, long_path: int = LONG_PATH_THRESHOLD
) -> DataFrame:
    """Return the ``count`` most common session paths, such as ``view>cart>purchase``.

    Consecutive repeats count once. Paths are encoded as one digit per action and assembled from
    ten-minute chunks. Sessions with more than ``long_path`` steps are pruned by action counts
    first: identical paths have identical counts, so a long path is only assembled if enough
    sessions share its counts to reach the top ``count``.
    """
    chunks = materialize(_build_path_chunks(_drop_consecutive_repeats(events)))
    session_stats = materialize(_action_counts(chunks))
    chunks_with_stats = skew_join(chunks, session_stats, SESSION_KEY, "pieces")
    top_paths = materialize(
        _most_common_paths(chunks_with_stats.filter(col("steps") <= long_path), count)
    )
    top_counts = [row.sessions for row in top_paths.select("sessions").collect()]
    min_sessions = min(top_counts) if len(top_counts) == count else 1
    long_path_groups = (
        session_stats.filter(col("steps") > long_path).groupBy("actions").count()
    )
    candidates = materialize(long_path_groups.filter(col("count") >= min_sessions))
    if not candidates.isEmpty():
        top_long_paths = _most_common_paths(
            chunks_with_stats.join(candidates, "actions", "left_semi"), count
        )
        top_paths = (
            top_paths.union(top_long_paths)
            .orderBy(desc("sessions"), "path")
            .limit(count)
        )
    # The unpartitioned window is safe here because its input has at most `count` rows.
    rank = row_number().over(Window.orderBy(desc("sessions"), "path"))
    share = col("sessions") / session_stats.select(F.count("*")).scalar()
    return top_paths.select(
        "path", rank.alias("path_rank"), "sessions", share.alias("share")
    )


def _drop_consecutive_repeats(events: DataFrame) -> DataFrame:
    """Drop consecutive repeats per session and time bucket, and number the rest as ``turn``."""
    action = array_position(lit(list(ACTIONS)), col("event_type")).cast("string")
    bucket_window = Window.partitionBy(*SESSION_KEY, "bucket").orderBy(
        "event_time", "action"
    )
    return (
        events.filter(all_not_null(*SESSION_KEY) & is_type(*ACTIONS))
        .select(*SESSION_KEY, "event_time", action.alias("action"))
        .distinct()
        .withColumn("bucket", time_bucket("event_time"))
        .withColumn("previous", lag("action").over(bucket_window))
        .filter("NOT (action <=> previous)")
        .withColumn("turn", row_number().over(bucket_window))
    )


def _build_path_chunks(steps: DataFrame) -> DataFrame:
    """Concatenate each session's action digits into chunks of bounded length."""
    return steps.groupBy(
        *SESSION_KEY, expr(f"struct(bucket, turn div {_STEPS_PER_CHUNK}) AS piece_no")
    ).agg(_concat_in_order("turn", "action").alias("piece"))


def _action_counts(chunks: DataFrame) -> DataFrame:
    """Count each session's chunks (``pieces``), ``steps`` and steps per action (``actions``)."""
    digits = [str(digit) for digit in range(1, len(ACTIONS) + 1)]
    chunk_stats = chunks.selectExpr(
        *SESSION_KEY,
        "piece_no",
        "left(piece, 1) AS first",
        "right(piece, 1) AS last",
        *(f"length(piece) - length(replace(piece, '{d}')) AS n{d}" for d in digits),
    )
    # The window holds one small row per chunk. A repeat across a chunk boundary counts once.
    previous = lag("last").over(Window.partitionBy(*SESSION_KEY).orderBy("piece_no"))
    count_exprs = (
        f"sum(n{d}) - count_if(first = '{d}' AND previous = first)" for d in digits
    )
    return (
        chunk_stats.withColumn("previous", previous)
        .groupBy(*SESSION_KEY)
        .agg(
            expr("count(*) AS pieces"),
            expr(f"array({', '.join(count_exprs)}) AS actions"),
        )
        .withColumn("steps", expr("aggregate(actions, 0L, (total, n) -> total + n)"))
    )


def _most_common_paths(chunks: DataFrame, count: int) -> DataFrame:
    """Assemble and decode paths from chunks, and return the top ``count`` by ``sessions``."""
    path_counts = (
        chunks.groupBy(*SESSION_KEY)
        .agg(_concat_in_order("piece_no", "piece").alias("path"))
        .groupBy("path")
        .agg(F.count("*").alias("sessions"))
    )
    path = regexp_replace("path", r"(?<=.)(?=.)", ">")
    for digit, action in enumerate(ACTIONS, start=1):
        path = replace(path, lit(str(digit)), lit(action))
    return (
        path_counts.withColumn("path", path)
        .orderBy(desc("sessions"), "path")
        .limit(count)
    )


def _concat_in_order(order_col: str, digits_col: str) -> Column:
    """Build an aggregate that concatenates digits in order and drops consecutive repeats."""
    ordered = sort_array(collect_list(struct(order_col, digits_col)))
    return regexp_replace(array_join(ordered[digits_col], ""), r"(.)(?=\1)", "")
