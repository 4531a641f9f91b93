"""Predict the probability of a departure delay from schedule features using logistic regression."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import staging_flight_date
from flightmart.functions.distance import distance_group
from flightmart.functions.flags import delay_flag
from flightmart.operators.reshape import explode_rows
from flightmart.sources.scratch import materialize

# The L2 (ridge) penalty, expressed as the prior standard deviation of a coefficient in log-odds.
_EFFECT_PRIOR_STDDEV = 0.2

# A service is an (airline, route, departure hour) group. With enough flights it gets its own feature, whose prior is
# _SERVICE_SPREAD times wider. This absorbs effects specific to a busy service so they do not bias other flights.
_BUSY_MIN_FLIGHTS = 100
_SERVICE_SPREAD = 10

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2000


def get_labeled_departures(staging: DataFrame) -> DataFrame:
    """Return non-cancelled flights with an id, a valid parsed date and a known delay, adding the ``delayed`` label."""
    return (
        staging.filter(~F.col("cancelled").eqNullSafe(True))
        .withColumns(
            {
                "flightdate": staging_flight_date(),
                "delayed": delay_flag(F.col("depdelay")),
            }
        )
        .dropna(subset=["transactionid", "flightdate", "depdelay"])
    )


def train(departures: DataFrame) -> PipelineModel:
    """Fit the model to convergence on labeled departures, giving each flight full weight.

    Flights with identical features and label are aggregated into one row, weighted by their count.
    Schedules repeat, so each optimizer iteration is much cheaper than a scan of all flights. One
    pseudo-observation per class keeps the fit well-defined when there are no real observations.
    """
    grouped = departures.groupBy(
        _categorical_features().alias("traits"), _service_key().alias("service")
    ).agg(F.count("*").alias("flights"), F.sum("delayed").alias("late"))
    flight_count = F.col("flights")
    delayed_count = F.col("late")
    is_busy = (
        F.sum(flight_count).over(Window.partitionBy("service")) >= _BUSY_MIN_FLIGHTS
    )
    features = F.col("traits")
    grouped = grouped.withColumn(
        "terms", F.when(is_busy, _terms(features, F.col("service"))).otherwise(features)
    )
    label_weights = explode_rows(
        [
            {"delayed": 1, "weight": delayed_count},
            {"delayed": 0, "weight": flight_count - delayed_count},
        ]
    )
    pseudo_observations = departures.sparkSession.sql(
        "VALUES (array(''), 0, 1), (array(''), 1, 1)"
    )
    weighted = (
        grouped.select("terms", label_weights)
        .filter("weight > 0")
        .union(pseudo_observations)
    )
    # A deterministic row order makes floating-point rounding reproducible, so the same input gives the same model.
    training_data = materialize(
        weighted.repartition("terms").sortWithinPartitions(*weighted.columns)
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(
        training_data
    )
    lr_model = LogisticRegression(
        labelCol="delayed",
        weightCol="weight",
        regParam=1
        / (_EFFECT_PRIOR_STDDEV**2 * training_data.agg(F.sum("weight")).first()[0]),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    ).fit(vectorizer.transform(training_data))
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the delay risk model has not settled after {_MAX_ITERATIONS} passes"
        )
    return PipelineModel([vectorizer, lr_model])


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add the departure delay ``probability`` to staged flights. ``flightdate`` must already be parsed as a date."""
    scored = model.transform(
        flights.withColumn("terms", _terms(_categorical_features(), _service_key()))
    )
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("probability")
    )


def backtest(staging: DataFrame, cutoff: date) -> DataFrame:
    """Train on flights before ``cutoff`` and return predictions and actual labels for the remaining flights."""
    departures = get_labeled_departures(staging)
    is_train = F.col("flightdate") < cutoff
    scored = score(train(departures.filter(is_train)), departures.filter(~is_train))
    return scored.select("transactionid", "flightdate", "delayed", "probability")


def _categorical_features() -> Column:
    """Build categorical features using only pre-departure data. Categories unseen in training have no effect."""
    features = {
        "airline": ["airlinecode"],
        "hour": [_departure_hour()],
        "airline and hour": ["airlinecode", _departure_hour()],
        "origin": ["originairportcode"],
        "destination": ["destairportcode"],
        "month": [F.month("flightdate")],
        "weekday": [F.weekday("flightdate")],
        "distance": [distance_group(F.col("distance"), width=500)],
    }
    return F.array(
        *(F.concat_ws("|", F.lit(name), *columns) for name, columns in features.items())
    )


def _service_key() -> Column:
    return F.concat_ws(
        "|",
        F.lit("service"),
        "airlinecode",
        "originairportcode",
        "destairportcode",
        _departure_hour(),
    )


def _departure_hour() -> Column:
    return F.floor(F.col("crsdeptime") / 100)


def _terms(features: Column, service_key: Column) -> Column:
    """Append the service key to the features, repeating it to scale up its value and weaken its regularization."""
    return F.concat(features, F.array_repeat(service_key, _SERVICE_SPREAD))
