"""Classification of riders as casual or member from ride time, distance and speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, exp, when

from spokework.functions.clock import MINUTE, seconds_between
from spokework.models import features
from spokework.models.features import LONGEST_SECONDS, SHORTEST_SECONDS
from spokework.models.linear import LinearModel
from spokework.operators.ordering import GlobalWindow

# Log speed is log distance minus log duration, except on round trips, where only duration is known.
_MODEL = LinearModel(
    family="binomial",
    traits=(*features.TRAITS, "log_minutes"),
    features=(
        *features.FEATURES,
        "log_minutes",
        "log_minutes IS NULL",
        "if(is_loop, log_minutes, 0)",
    ),
)


def with_label(rides: DataFrame) -> DataFrame:
    """Add `is_casual`, which is null where the rider type is missing or unknown."""
    return rides.withColumn("is_casual", features.is_casual())


def _with_features(rides: DataFrame) -> DataFrame:
    with_duration = rides.withColumn("took", seconds_between("started_at", "ended_at"))
    is_valid_duration = col("took").between(SHORTEST_SECONDS, LONGEST_SECONDS)
    return features.with_traits(with_duration).withColumn(
        "log_minutes",
        when(is_valid_duration, features.quantized_log(col("took") / MINUTE)),
    )


def train(rides: DataFrame, path: str) -> None:
    """Fit a logistic regression to rides with a non-null `is_casual` and save it."""
    _MODEL.train(_with_features(rides), col("is_casual").cast("double"), path)


def predict(rides: DataFrame, path: str) -> DataFrame:
    """Add `casual_probability` from the saved model, which does not use the rider type as input."""
    probability = 1 / (1 + exp(-_MODEL.score(rides.sparkSession, path)))
    return _with_features(rides).select(
        *rides.columns, probability.alias("casual_probability")
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC over the labelled rides; the value is None unless both classes occur.

    AUC is the probability that a casual ride scores above a member ride, with ties counting half.
    """
    score_window = GlobalWindow(
        predictions.groupBy("casual_probability").agg(
            count_if("is_casual").alias("casuals"),
            count_if(~col("is_casual")).alias("members"),
        ),
        "casual_probability",
    )
    members_below = score_window.running_total("members") - col("members") / 2
    auc = score_window.rows.withColumn("outscored", members_below).selectExpr(
        "try_divide(sum(casuals * outscored), double(sum(casuals)) * sum(members))"
    )
    return {"area_under_roc": auc.first()[0]}
