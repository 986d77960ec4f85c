"""Joining rows to facts about their key when one key may hold much of the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc

from shoptrail.operators.columns import unique_column_name
from shoptrail.sources.scratch import materialize

# A key with fewer rows is no burden to a task.
HOT_ROWS = 10_000
# The most keys that are ever broadcast for being hot.
HOT_KEYS = 1000
# A table of so few keys, such as one per file, is broadcast whole.
FEW_KEYS = 200_000


def join_lookup(rows: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``join_per_key`` to a stored table that usually has few keys, and then without a shuffle."""
    keys = list(keys)
    # The size of the files costs no job, and a distinct key takes some bytes at least.
    stored_bytes = per_key._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if stored_bytes <= FEW_KEYS or per_key.count() <= FEW_KEYS:
        return rows.join(broadcast(per_key), keys)
    weight = unique_column_name("weight", rows.columns + per_key.columns)
    weighed = materialize(
        per_key.join(rows.groupBy(keys).agg(count("*").alias(weight)), keys)
    )
    return skew_join(rows, weighed, keys, weight).drop(weight)


def skew_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """An inner join to a table with one row per key, in which no task gets a hot key whole.

    ``weight`` is the column of ``per_key`` that tells how many rows a key has. The heaviest keys
    are joined by broadcast, so their rows stay in the tasks that read them. Any other key is
    small, or has less than ``1 / HOT_KEYS`` of the rows, and those are joined as usual.

    A large key must be in ``per_key`` even if its rows are not wanted; filter after the join.
    Both inputs may be read more than once; materialize one that is expensive to compute.
    """
    keys = list(keys)
    heavy = per_key.filter(col(weight) >= HOT_ROWS)
    if heavy.isEmpty():
        return rows.join(per_key, keys)
    hot = broadcast(heavy.orderBy(desc(weight), *keys).limit(HOT_KEYS))
    others = rows.join(hot, keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(per_key, keys))
