"""Logistic regression over features defined as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Keeps weights finite when a small training set is linearly separable.
_L2_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a model for the boolean ``label`` and return its probability as a column expression.

    The expression uses the same input columns. If either class is missing from the training data,
    it falls back to the smoothed base rate for every row.
    """
    row_count, positive_count = examples.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({f})' for f in features)})")
    )
    training = examples.select(
        vector.alias("features"), expr(f"double({label}) AS label")
    )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(training)
    # Round the coefficients: their last digits depend on the order in which Spark sums partitions.
    terms = (
        f"{w:.6f}D * ({f})" for w, f in zip(model.coefficients, features, strict=True)
    )
    return expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
