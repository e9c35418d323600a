"""Predict the probability that a new order line arrives after its commit date."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.columns import alias_columns, union_all
from martworks.functions.measures import days_between, is_late, coalesce_zero
from martworks.operators.skew import skew_aware_join
from martworks.operators.warehouse.quality import VALID_LINE_CODES
from martworks.storage.scratch import Checkpoint, checkpointed, materialize

SHIP_MODES = VALID_LINE_CODES["shipmode"]
PRIORITIES = ["1", "2", "3", "4", "5"]
# Weight of the global mean, in order lines, when smoothing a supplier's mean handling time.
SUPPLIER_PRIOR_LINES = 2
# Day counts scale almost linearly up to about this value, and logarithmically beyond it.
USUAL_DAYS = 120
SUPPLIER_STATS_SCHEMA = "supplier_id BIGINT, excess_sum DOUBLE, excess_count BIGINT"


def enrich_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
    nations: DataFrame,
) -> DataFrame:
    """Join lines to their orders and add customer and supplier regions where available."""

    def lookup_regions(entities: DataFrame, role: str) -> DataFrame:
        with_nation = entities.join(nations, "nation_id")
        return with_nation.selectExpr(f"{role}_id", f"region_id AS {role}_region")

    orders_with_region = orders.join(
        lookup_regions(customers, "customer"), "customer_id", "left"
    )
    return lines.join(orders_with_region, "order_id").join(
        lookup_regions(suppliers, "supplier"), "supplier_id", "left"
    )


def _dampen_days(days: Column) -> Column:
    """Apply an asinh transform so outliers, such as mistyped years, don't skew a linear model."""
    return USUAL_DAYS * F.asinh(days / USUAL_DAYS)


def _line_attributes() -> Column:
    """Encode the attributes available at order time as a compact struct. Unknown codes map to 0."""
    return F.struct(
        *alias_columns(
            promised_days=_dampen_days(days_between("order_date", "commit_date")),
            same_region=F.expr("customer_region = supplier_region"),
            mode=F.find_in_set("ship_mode", F.lit(",".join(SHIP_MODES))),
            priority=F.find_in_set(
                F.left("order_priority", F.lit(1)), F.lit(",".join(PRIORITIES))
            ),
        )
    ).alias("traits")


def _supplier_delay_days(excess_sum: Column, excess_count: Column) -> Column:
    """Return the supplier's smoothed shipping delay relative to the global mean, in whole days."""
    return coalesce_zero(
        F.rint(excess_sum / (excess_count + SUPPLIER_PRIOR_LINES))
    ).alias("slowness")


def _build_features() -> Column:
    """Assemble the classifier's feature vector from the `traits` and `slowness` columns."""
    features = [
        "slowness",
        "traits.promised_days",
        "traits.promised_days IS NULL",
        "traits.same_region",
        *(f"traits.mode = {index + 1}" for index in range(len(SHIP_MODES))),
        *(f"traits.priority = {index + 1}" for index in range(len(PRIORITIES))),
    ]
    values = [F.expr(f"coalesce(double({feature}), 0)") for feature in features]
    return array_to_vector(F.array(*values)).alias("features")


@dataclass(frozen=True)
class LateDeliveryModel:
    """A logistic regression plus supplier stats, kept in a DataFrame as they grow with the data."""

    classifier: LogisticRegressionModel
    supplier_records: DataFrame

    @classmethod
    def train(cls, lines: DataFrame, cutoff: date) -> "LateDeliveryModel":
        """Train on rows from `enrich_order_lines` that were ordered and received before `cutoff`."""
        before_cutoff = (F.col("order_date") < cutoff) & (
            F.col("receipt_date") < cutoff
        )
        history_checkpoint = Checkpoint(
            lines.filter(before_cutoff & is_late().isNotNull()).select(
                "supplier_id",
                _line_attributes(),
                *alias_columns(
                    handling_days=_dampen_days(days_between("order_date", "ship_date")),
                    label=is_late().cast("double"),
                ),
            )
        )
        history = history_checkpoint.rows
        (mean_handling_days,) = history.agg(
            coalesce_zero(F.avg("handling_days"))
        ).first()
        excess_days = F.col("handling_days") - mean_handling_days
        supplier_stats = materialize(
            history.groupBy("supplier_id").agg(
                *alias_columns(
                    excess_sum=F.sum(excess_days), excess_count=F.count(excess_days)
                )
            )
        )

        # Leave-one-out encoding: exclude each line from its supplier's stats, as at scoring time.
        loo_sum = F.col("excess_sum") - coalesce_zero(excess_days)
        loo_count = F.col("excess_count") - excess_days.isNotNull().cast("int")
        # Collapse identical examples into weighted rows so iteration cost doesn't grow with volume.
        examples = (
            history.join(supplier_stats, "supplier_id", "left")
            .groupBy("traits", _supplier_delay_days(loo_sum, loo_count), "label")
            .count()
        )
        # Laplace smoothing: one blank example per class gives a probability of 0.5 without history.
        prior = lines.sparkSession.range(2).selectExpr(
            "double(id) AS label", "1L AS count"
        )
        estimator = LogisticRegression(
            weightCol="count", maxIter=25, tol=1e-4, regParam=1e-4
        )
        with checkpointed(union_all([examples, prior])) as training_df:
            history_checkpoint.release()
            return cls(
                estimator.fit(training_df.select("*", _build_features())),
                supplier_stats,
            )

    def save(self, path: str) -> None:
        self.classifier.save(f"{path}/classifier")
        self.supplier_records.write.parquet(f"{path}/supplier_records")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LateDeliveryModel":
        supplier_stats = spark.read.schema(SUPPLIER_STATS_SCHEMA).parquet(
            f"{path}/supplier_records"
        )
        return cls(LogisticRegressionModel.load(f"{path}/classifier"), supplier_stats)

    def score(self, lines: DataFrame) -> DataFrame:
        """Add `late_probability` to `enrich_order_lines` output, using only order-time features."""
        supplier_delay = _supplier_delay_days(
            F.col("excess_sum"), F.col("excess_count")
        )
        features_df = (
            skew_aware_join(lines, self.supplier_records, "supplier_id", "left")
            .select(*lines.columns, _line_attributes(), supplier_delay)
            .select("*", _build_features())
        )
        probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
        return self.classifier.transform(features_df).select(
            *lines.columns, probability
        )
