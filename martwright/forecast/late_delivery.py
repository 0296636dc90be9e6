"""Predict at purchase time whether an order will arrive after its estimated delivery date.

An order is late when its delivery time exceeds the estimate. State, seller and month of the year are
therefore target-encoded as "pace" features: the smoothed mean deviation of log delivery days from the
global mean. A logistic regression combines these features with the estimated delivery time. An order
with multiple sellers uses the pace of its slowest seller.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, month, when

from martwright.functions.numbers import null_to_zero
from martwright.functions.times import day_of, timestamp_ntz_literal, seconds_between
from martwright.models.star import Star, open_star
from martwright.operators.frames import (
    explode_rows,
    labels,
    alias_columns,
    union_by_name,
)
from martwright.operators.skew import salted_lookup_join
from martwright.session import materialize, new_scratch_path
from martwright.sources.files import Folder
from martwright.sources.tables import TIME

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2018, 6, 1)
FACTORS = ("state", "seller", "season")
FEATURES = ["allowed", *(f"{factor}_pace" for factor in FACTORS)]
# Smoothing pseudo-count: shrinks each pace toward the global mean as if by this many average deliveries.
PRIOR_DELIVERIES = 5
# Clip durations to between six hours and a year so that a single outlier cannot distort the model.
PLAUSIBLE_DAYS = (0.25, 365.0)
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing predictions with actual outcomes. ROC AUC is None unless both classes are present."""

    orders: int
    late_fraction: float | None
    mean_probability: float | None
    brier_score: float | None
    area_under_roc: float | None


def build_delivery_dataset(
    star: Star, plausible_days: tuple[float, float] = PLAUSIBLE_DAYS
) -> DataFrame:
    """Return purchase-time features, `is_late` and `took` (log delivery days) for delivered orders with an estimate.

    There is one row per order and seller. An order with no items gets a single row with a null seller.
    """

    def clipped_log(days: Column) -> Column:
        min_days, max_days = map(lit, plausible_days)
        return F.log(least(greatest(days.cast("double"), min_days), max_days))

    orders = star.orders(
        "order_id",
        "purchased_at",
        "estimated_delivery_date",
        "state",
        "is_delivered",
        "is_late",
        "delivery_days",
    )
    days_allowed = (
        seconds_between("purchased_at", col("estimated_delivery_date").cast(TIME))
        / SECONDS_PER_DAY
        + 1
    )
    derived_cols = alias_columns(
        seller=col("seller_sk"),
        season=month(day_of("purchased_at")).cast("string"),
        allowed=clipped_log(days_allowed),
        # Cast to decimal so that sums are deterministic regardless of task completion order.
        took=clipped_log(col("delivery_days")).cast("decimal(8,6)"),
    )
    return (
        orders.filter("is_delivered")
        .dropna(subset=["purchased_at", "estimated_delivery_date"])
        .join(
            star.items().select("order_id", "seller_sk").distinct(), "order_id", "left"
        )
        .select("order_id", "purchased_at", "state", "is_late", *derived_cols)
    )


def _explode_factor_levels(orders: DataFrame) -> DataFrame:
    """Unpivot state, seller and season into one row per distinct order, `factor` and `level`."""
    exploded = explode_rows(
        {"factor": factor, "level": col(factor)} for factor in FACTORS
    )
    return orders.select(
        *(name for name in orders.columns if name not in FACTORS), exploded
    ).distinct()


def _with_pace_features(
    levels: DataFrame, paces: DataFrame, in_training: bool
) -> DataFrame:
    """Return one row per order with the slowest pace per factor. Null or unseen levels get 0, the global mean.

    Training uses leave-one-out encoding to prevent target leakage.
    """
    residual_sum = col("total_excess")
    count = col("deliveries")
    if in_training:
        residual_sum = residual_sum - col("excess")
        count = count - 1
    pace = null_to_zero(residual_sum.cast("double") / (count + PRIOR_DELIVERIES))
    max_pace_cols = (
        F.max(when(col("factor") == factor, pace)).alias(f"{factor}_pace")
        for factor in FACTORS
    )
    joined = salted_lookup_join(levels, paces, ["level", "factor"], "left")
    return joined.groupBy(levels.drop("factor", "level").columns).agg(*max_pace_cols)


@dataclass(frozen=True)
class LateDeliveryModel:
    paces: DataFrame
    regression: PipelineModel

    @classmethod
    def train(cls, train_df: DataFrame, model_dir: str) -> LateDeliveryModel:
        """Fit the model on the deliveries in `train_df` and save it to the new directory `model_dir`."""
        spark = train_df.sparkSession
        global_mean = (
            train_df.select("order_id", "took")
            .distinct()
            .agg(F.sum("took") / F.count("took"))
            .scalar()
        )
        levels = materialize(
            _explode_factor_levels(train_df).withColumn(
                "excess", col("took") - global_mean
            ),
            "levels",
        )
        agg_cols = alias_columns(deliveries=F.count("*"), total_excess=F.sum("excess"))
        paces = (
            levels.dropna(subset=["level"]).groupBy("factor", "level").agg(*agg_cols)
        )
        paces.write.parquet(f"{model_dir}/paces")
        paces = spark.read.schema(paces.schema).parquet(f"{model_dir}/paces")

        # Add a near-zero-weight example of each class so the fit succeeds even if the training data lacks one.
        dummy_rows = labels(spark, "label", [0, 1]).select(
            "label", *alias_columns(weight=1e-6, **dict.fromkeys(FEATURES, 0.0))
        )
        examples = _with_pace_features(levels, paces, in_training=True).select(
            *FEATURES, *alias_columns(label=col("is_late").cast("int"), weight=1.0)
        )
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=1e-4),
        ]
        regression = Pipeline(stages=stages).fit(
            materialize(union_by_name([examples, dummy_rows]), "examples")
        )
        regression.save(f"{model_dir}/regression")
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LateDeliveryModel:
        return cls(
            spark.read.parquet(f"{model_dir}/paces"),
            PipelineModel.load(f"{model_dir}/regression"),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Return one row per order with `late_probability`, using only the estimated delivery time and the factors."""
        levels = materialize(_explode_factor_levels(orders), "levels")
        predictions = self.regression.transform(
            _with_pace_features(levels, self.paces, in_training=False)
        )
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        return predictions.select(
            *orders.drop(*FACTORS).columns, probability.alias("late_probability")
        )


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    label = col("is_late").cast("double")
    probability = col("late_probability")
    stats = predictions.agg(
        F.count("*"), avg(label), avg(probability), avg((probability - label) ** 2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    has_both_classes = stats[1] not in (None, 0, 1)
    return EvaluationMetrics(
        *stats,
        (
            evaluator.evaluate(predictions.withColumn("label", label))
            if has_both_classes
            else None
        ),
    )


def late_delivery_model(
    spark: SparkSession,
    input_dir: str,
    training_cutoff: datetime = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train on orders placed before `training_cutoff` and score the rest as a holdout set.

    The model and its holdout metrics are saved to the new directory `output`.
    """
    output = output or new_scratch_path(spark, "model")
    orders = materialize(
        build_delivery_dataset(open_star(spark, input_dir)), "deliveries"
    )
    is_train = col("purchased_at") < timestamp_ntz_literal(training_cutoff)
    model = LateDeliveryModel.train(orders.filter(is_train), output)
    scores = model.score(orders.filter(~is_train)).select(
        "order_id", "is_late", "late_probability"
    )
    predictions = materialize(scores, "scores")

    holdout_metrics = evaluate_predictions(predictions)
    Folder(spark, output).write_text(
        "quality.json", json.dumps(asdict(holdout_metrics))
    )
    log.info("stored the late delivery model in %s: %s", output, holdout_metrics)
    return predictions
