"""Customer value forecasting and RFM segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import cast_decimals_to_double, alias_columns
from martworks.functions.measures import days_between, coalesce_zero, safe_divide
from martworks.operators.warehouse.sales import join_orders_with_totals
from martworks.storage.scratch import materialize

HALF_LIVES_IN_DAYS = (90, 365)
# Weight of the global mean, in orders, when smoothing a customer's average order value.
VALUE_PRIOR_ORDERS = 20
CLUSTERING_SEED = 1


def forecast_customer_value(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each customer's net revenue for the year starting at `cutoff` from earlier orders.

    Order count is predicted by a linear regression on recent activity, trained on a snapshot taken
    one year before the cutoff. It is multiplied by the customer's average order value, shrunk
    towards the global mean. With under a year of history, the past order count is used instead.
    """
    snapshots = materialize(_build_snapshots(lines, orders, customers, cutoff))
    activity = F.array(*(f"activity_{half_life}" for half_life in HALF_LIVES_IN_DAYS))
    features_df = snapshots.withColumn("features", array_to_vector(activity))
    scoring_df = features_df.filter(F.col("as_of") == cutoff)
    training_df = features_df.filter(F.col("as_of") < cutoff)

    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.col("past_orders"))
    else:
        # Downweight highly active customers, whose higher variance would dominate the fit.
        weighted_df = training_df.withColumn("weight", 1 / (1 + F.array_max(activity)))
        estimator = LinearRegression(
            labelCol="next_orders", weightCol="weight", regParam=1e-6, solver="normal"
        )
        predictions = estimator.fit(weighted_df).transform(scoring_df)

    global_mean = scoring_df.select(
        safe_divide(F.sum("past_net_revenue"), F.sum("past_orders"))
    ).scalar()
    order_value = (F.col("past_net_revenue") + VALUE_PRIOR_ORDERS * global_mean) / (
        F.col("past_orders") + VALUE_PRIOR_ORDERS
    )
    zero = F.lit(0.0)
    forecast = F.greatest("prediction", zero) * F.greatest(order_value, zero)
    return predictions.select(
        "customer_id",
        "past_net_revenue",
        "actual_net_revenue",
        forecast.alias("predicted_net_revenue"),
    )


def _build_snapshots(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate customer features and next-year labels as of `cutoff` and one year earlier."""
    in_past = F.expr("order_date < as_of")
    in_next_year = F.expr("order_date >= as_of AND order_date < add_months(as_of, 12)")
    age_days = days_between("order_date", "as_of")
    return cast_decimals_to_double(
        join_orders_with_totals(lines, orders, "left")
        .withColumn(
            "as_of", F.explode(F.array(F.add_months(F.lit(cutoff), -12), F.lit(cutoff)))
        )
        .groupBy("customer_id", "as_of")
        .agg(
            *alias_columns(
                past_orders=F.count_if(in_past),
                next_orders=F.count_if(in_next_year),
                past_net_revenue=coalesce_zero(
                    F.sum(F.when(in_past, F.col("net_revenue")))
                ),
                actual_net_revenue=coalesce_zero(
                    F.sum(F.when(in_next_year, F.col("net_revenue")))
                ),
            ),
            *(
                F.sum(F.when(in_past, F.pow(0.5, age_days / half_life))).alias(
                    f"activity_{half_life}"
                )
                for half_life in HALF_LIVES_IN_DAYS
            ),
        )
        .filter("past_orders > 0")
        .join(customers, "customer_id", "left_semi")
    )


def segment_customers(
    orders: DataFrame, customers: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by k-means on standardized recency, log frequency and log spend."""
    customer_stats = materialize(
        orders.filter("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                last_day=F.unix_date(F.max("order_date")),
                order_count=F.count("*"),
                total_spend=coalesce_zero(F.sum("total_price")).cast("double"),
            )
        )
        .join(customers, "customer_id", "left_semi")
    )
    features = [
        -F.col("last_day"),
        F.ln("order_count"),
        F.expr("log1p(greatest(total_spend, 0))"),
    ]
    latest_day, *feature_stats = customer_stats.agg(
        F.max("last_day"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features),
    ).first()

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = customer_stats.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    if latest_day is None:
        clustered = features_df.withColumn("segment", F.lit(0))
    else:
        estimator = KMeans(
            k=num_segments,
            seed=CLUSTERING_SEED,
            maxIter=40,
            tol=0.01,
            predictionCol="segment",
        )
        clustered = estimator.fit(features_df).transform(features_df)
    recency = (F.lit(latest_day) - F.col("last_day")).alias("recency_days")
    return clustered.select(
        "customer_id", recency, "order_count", "total_spend", "segment"
    )
