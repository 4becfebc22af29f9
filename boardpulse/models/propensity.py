"""Logistic regression propensity models for next-day return and registration.

Both models score a user as of the end of an anchor day. To prevent leakage, features use only rows
up to that day, and all training labels are known by the first scored day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_event, succeeded
from boardpulse.functions.times import to_day
from boardpulse.period import Period
from boardpulse.sources.workspace import materialize

REGULARIZATION = 0.1


def _daily_count_aggregates() -> dict[str, Column]:
    return {
        "events": F.count("*"),
        "views": F.count_if(is_event("view_topic")),
        "messages": F.count_if(is_event("write_message")),
        "topics": F.count_if(is_event("create_topic")),
        "logins": F.count_if(is_event("login")),
        "logouts": F.count_if(is_event("logout")),
        "errors": F.count_if(failed()),
    }


def _build_user_activity(logs: DataFrame) -> DataFrame:
    """Return each user's first visit day, registration day and counts per active day (``days``)."""
    count_aggs = _daily_count_aggregates()
    return (
        logs.groupBy("user_id", to_day().alias("day"))
        .agg(
            *[count.alias(name) for name, count in count_aggs.items()],
            F.max(is_event("first_visit")).alias("visited"),
            F.max(is_event("registration") & succeeded()).alias("registered"),
        )
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("visited"), F.col("day"))).alias("first_day"),
            F.min(F.when(F.col("registered"), F.col("day"))).alias("registration_day"),
            F.collect_list(F.struct("day", *count_aggs)).alias("days"),
        )
    )


def _build_features(anchor_day: Column) -> Column:
    """Build the feature array: anchor-day counts, prior activity and a next-day weekend flag."""
    anchor_activity = F.filter("days", lambda entry: entry.day == anchor_day)[0]
    prior_activity = F.filter("days", lambda entry: entry.day < anchor_day)
    prior_events = F.aggregate(
        prior_activity.events, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    tenure_days = F.datediff(anchor_day, F.array_min("days.day"))
    counts = [anchor_activity[name] for name in _daily_count_aggregates()]
    counts += [F.size(prior_activity), prior_events, tenure_days]
    is_next_day_weekend = F.weekday(anchor_day).isin(4, 5).cast("double")
    return F.array(*[F.log1p(count) for count in counts], is_next_day_weekend)


def _fit_probability_expr(examples: DataFrame, label_col: str) -> Column:
    """Fit a model and return the probability of ``label_col`` as an expression over ``features``.

    Falls back to the Laplace-smoothed base rate if the examples do not contain both classes.
    """
    total, positives = examples.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    training = examples.select(
        array_to_vector("features").alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = [F.col("features")[index] * weight for index, weight in enumerate(weights)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _predict(
    users: DataFrame,
    anchor_col: str,
    label_col: str,
    horizon_days: int,
    learn_until: date,
    scored: Period,
) -> DataFrame:
    if learn_until + timedelta(days=horizon_days) > scored.first:
        raise ValueError(
            f"outcomes of users up to {learn_until} are not known on {scored.first}"
        )
    anchor_day = F.col(anchor_col)
    columns = [
        "user_id",
        anchor_col,
        label_col,
        _build_features(anchor_day).alias("features"),
    ]
    examples = materialize(users.filter(anchor_day <= scored.last).select(*columns))
    probability = _fit_probability_expr(
        examples.filter(anchor_day <= learn_until), label_col
    ).alias("probability")
    return examples.filter(anchor_day >= scored.first).select(
        "user_id", anchor_col, label_col, probability
    )


def predict_next_day_return(
    logs: DataFrame, learn_until: date, scored: Period
) -> DataFrame:
    """Predict the probability of next-day activity for users who registered during ``scored``.

    Trains on users who registered up to ``learn_until``. ``returned`` is the observed label.
    """
    returned = F.array_contains("days.day", F.date_add("registration_day", 1))
    users = _build_user_activity(logs).withColumn("returned", returned)
    return _predict(users, "registration_day", "returned", 1, learn_until, scored)


def predict_registration(
    logs: DataFrame, learn_until: date, scored: Period, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that a visitor registers within ``horizon_days`` of their first day.

    Only visitors still unregistered at the end of that day are included. Trains on first visits up
    to ``learn_until``. ``registered`` is the observed label.
    """
    days_to_register = F.datediff("registration_day", "first_day")
    visitors = _build_user_activity(logs).filter(
        days_to_register.isNull() | (days_to_register > 0)
    )
    users = visitors.withColumn(
        "registered", (days_to_register <= horizon_days).eqNullSafe(True)
    )
    return _predict(users, "first_day", "registered", horizon_days, learn_until, scored)
