"""Models that predict a year's flight delays from earlier years."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfwing.functions.flights import percentage
from shelfwing.operators.delays import (
    sum_delay_counts,
    select_distinct_flights,
    count_delays_by_year_month,
)
from shelfwing.workspace import checkpoint, new_scratch_path

# Risk model features. All are known before departure, which avoids target leakage.
RISK_FEATURES = {
    "airline": "carrier",
    "month": "month(sched_dep)",
    "weekday": "weekday(sched_dep)",
    "hour": "hour(sched_dep)",
}
N_HASHED_FEATURES = 2**14

# Precision of the Gaussian prior on each coefficient, for a typical effect size of about 0.4 in log odds.
PRIOR_PRECISION = 6.0

# Smoothing pseudo-count: rates are shrunk as if this many extra flights were observed at the expected rate.
PRIOR_FLIGHTS = 30


def delay_risk(feed: DataFrame, year: int) -> DataFrame:
    """Return the outcome and predicted delay ``probability`` of each flight from ``year`` onwards.

    The model is a logistic regression on origin, carrier, month, weekday and hour, trained on earlier
    years. Flights with the same features and label are aggregated into one weighted row, so training
    cost does not grow with the number of flights. Feature hashing bounds the model size and handles
    unseen categories.
    """
    feature_cols = ["origin", *RISK_FEATURES]
    feature_exprs = [f"{sql} AS {name}" for name, sql in RISK_FEATURES.items()]
    is_training = expr(f"sched_dep < TIMESTAMP_NTZ '{year}-01-01 00:00:00'")
    train_df = checkpoint(
        select_distinct_flights(feed.filter(is_training), *feature_exprs)
        .groupBy(*feature_cols, "delayed")
        .count()
    )
    n_flights, base_rate = train_df.selectExpr(
        "sum(count)", "coalesce(sum(count * int(delayed)) / sum(count), 0.5D)"
    ).first()
    test_df = select_distinct_flights(feed.filter(~is_training), *feature_exprs)
    if not n_flights or base_rate in (0, 1):
        return test_df.select(
            "flight_id", "delayed", lit(base_rate).alias("probability")
        )

    hasher = FeatureHasher(
        numFeatures=N_HASHED_FEATURES,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / n_flights,
        standardization=False,
        maxIter=30,
        tol=1e-3,
    )
    # Save and reload the model to drop its training summary. The summary references the SparkSession,
    # which cannot be serialized to tasks once it has observed metrics.
    model_path = new_scratch_path(feed.sparkSession, "delay-model")
    regression.fit(
        hasher.transform(train_df.selectExpr("*", "double(delayed) AS label"))
    ).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(test_df)
    )
    return predictions.select(
        "flight_id", "delayed", vector_to_array("probability")[1].alias("probability")
    )


def monthly_forecast(feed: DataFrame, year: int) -> DataFrame:
    """Return the forecast and actual delay percentage for each known origin and month of ``year``.

    The forecast is the month's rate across all airports plus the origin's average deviation from the
    monthly rates. Both are smoothed with ``PRIOR_FLIGHTS`` to avoid overfitting to noise at small airports.
    """
    counts = checkpoint(
        count_delays_by_year_month(
            feed.filter(f"sched_dep < TIMESTAMP_NTZ '{year + 1}-01-01 00:00:00'")
        )
    )
    past_counts = counts.filter(f"year < {year}").drop("year")
    month_spine = past_counts.selectExpr(
        "origin", "explode(sequence(1, 12)) AS month", "0L", "0L"
    )
    history = sum_delay_counts(past_counts.union(month_spine), "origin", "month")
    overall_rate = past_counts.selectExpr(
        "coalesce(sum(n_delayed) / sum(n_flights), 0)"
    ).first()[0]

    def smoothed_residual(expected_rate: Column, partition_col: str) -> Column:
        window = Window.partitionBy(partition_col)
        residual = F.sum(col("n_delayed") - col("n_flights") * expected_rate).over(
            window
        )
        return residual / (F.sum("n_flights").over(window) + PRIOR_FLIGHTS)

    seasonal_rates = history.withColumn(
        "season", overall_rate + smoothed_residual(lit(overall_rate), "month")
    )
    rates = seasonal_rates.withColumn(
        "rate", col("season") + smoothed_residual(col("season"), "origin")
    )
    forecasts = rates.selectExpr(
        "origin", "month", "least(greatest(rate, 0), 1) * 100 AS forecast_pct"
    )
    return forecasts.join(
        counts.filter(f"year = {year}"), ["origin", "month"], "left"
    ).select(
        "origin",
        "month",
        "forecast_pct",
        coalesce("n_flights", lit(0)).alias("n_flights"),
        percentage("n_delayed", "n_flights").alias("actual_pct"),
    )
