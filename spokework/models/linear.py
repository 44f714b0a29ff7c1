"""Generalised linear models over ride attributes.

Grouping rides by their attributes gives a bounded number of groups, regardless of input size. A
model is fitted to those groups with their row counts as weights, so training scans the rides once
however many iterations the solver needs. The saved model is a table of coefficients, and
prediction is plain column arithmetic.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from spokework.schemas import DOUBLE, TEXT, record
from spokework.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_COEFFICIENTS_SCHEMA = record(feature=TEXT, coefficient=DOUBLE)
_INTERCEPT = "intercept"
# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3
_COEFFICIENT_TOLERANCE = 1e-2


@dataclass(frozen=True)
class LinearModel:
    """An MLlib GLM of the given `family`; `features` are SQL expressions over `traits` columns."""

    family: str
    traits: Sequence[str]
    features: Sequence[str]

    def train(self, rides: DataFrame, label: Column, path: str) -> None:
        """Fit the model and save its coefficients as a new table. Empty input gives all zeros."""
        groups = rides.groupBy(*self.traits).agg(
            avg(label).alias("label"), count("*").alias("weight")
        )
        vector = array_to_vector(
            expr(f"array({', '.join(map(_to_double_sql, self.features))})")
        )
        training_data = checkpoint(
            groups.select(vector.alias("features"), "label", "weight")
        )
        names = [_INTERCEPT, *self.features]
        table = pa.table(
            [names, self._fit(training_data)], names=_COEFFICIENTS_SCHEMA.names
        )
        rides.sparkSession.createDataFrame(table).write.parquet(path)

    def score(self, spark: SparkSession, path: str) -> Column:
        """Return the saved model's linear predictor as an expression over the `traits` columns."""
        saved_model = spark.read.schema(_COEFFICIENTS_SCHEMA).parquet(path)
        coefficients = dict(saved_model.take(len(self.features) + 1))
        terms = [
            f"{coefficients[name]!r}D * {_to_double_sql(name)}"
            for name in self.features
        ]
        return coefficients[_INTERCEPT] + expr(" + ".join(terms))

    def _fit(self, training_data: DataFrame) -> list[float]:
        if training_data.isEmpty():
            log.warning("there are no rides to train on, so the model knows nothing")
            return [0.0] * (len(self.features) + 1)
        model = GeneralizedLinearRegression(
            family=self.family,
            weightCol="weight",
            regParam=_RIDGE_PENALTY,
            tol=_COEFFICIENT_TOLERANCE,
        ).fit(training_data)
        return [model.intercept, *model.coefficients.toArray().tolist()]


def _to_double_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"
