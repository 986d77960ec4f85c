"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    datediff,
    expr,
    greatest,
    lit,
)

from shoptrail.functions.money import total
from shoptrail.sources.scratch import materialize

MEASURES = ("sessions", "events", "revenue", "recency_days")


def segment_users(
    sessions: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each user's session count, event count, revenue, recency and k-means ``segment``.

    Features are log-transformed and standardised so that a single outlier account does not form
    its own cluster. Segments are numbered from least to most engaged.
    """
    latest_date = sessions.select(F.max("etl_date")).scalar()
    users = materialize(
        sessions.groupBy("user_id")
        .agg(
            expr("count(*) AS sessions"),
            expr("greatest(sum(event_count), 0) AS events"),
            greatest(total("total_revenue"), lit(0)).alias("revenue"),
            expr("max(etl_date) AS last_seen"),
        )
        .withColumn("recency_days", datediff(latest_date, "last_seen"))
        .drop("last_seen")
    )
    moments = users.selectExpr(
        *(
            f"struct(avg(ln(1 + {name})), stddev_pop(ln(1 + {name})))"
            for name in MEASURES
        )
    ).first()
    if moments[0][0] is None:
        return users.withColumn("segment", lit(0))
    features = [
        f"(ln(1 + {name}) - {mean:.12e}) / {stddev:.12e}" if stddev > 1e-9 else "0D"
        for name, (mean, stddev) in zip(MEASURES, moments, strict=True)
    ]

    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    distinct_points = (
        users.groupBy(*MEASURES).count().select(vector.alias("features"), "count")
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-2, weightCol="count"
    ).fit(materialize(distinct_points))
    centroids = sorted(model.clusterCenters(), key=lambda c: c[:-1].sum() - c[-1])
    distance_exprs = (
        " + ".join(
            f"pow({x} - {c:.12e}, 2)" for x, c in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    distances = expr(f"array({', '.join(distance_exprs)})")
    nearest_centroid = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest_centroid.cast("int"))
