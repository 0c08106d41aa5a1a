"""Churn prediction: which recently active listeners will have no plays within the prediction horizon."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import timestamp_literal, micros_between
from playmart.session import materialize

# A listener is active if they have a play in the last ACTIVE_DAYS, and churns with none in the next HORIZON_DAYS.
ACTIVE_DAYS = 90
HORIZON_DAYS = 30

# Feature expressions over a listener's daily activity before a cutoff. Day -1 is the day before the cutoff.
FEATURES = (
    "ln(-max(day) FILTER (WHERE day < 0))",
    f"max(day) FILTER (WHERE day < 0) / {ACTIVE_DAYS}",
    f"min(day) / {ACTIVE_DAYS}",
    "ln(1 + count_if(day BETWEEN -7 AND -1))",
    "ln(1 + count_if(day BETWEEN -30 AND -1))",
    "ln(count_if(day < 0))",
    "ln(sum(plays) FILTER (WHERE day < 0))",
    # Expected number of active days since the last play, given the listener's usual activity rate.
    "ln(1 + count_if(day < 0) * -max(day) FILTER (WHERE day < 0) / -min(day))",
)


def predict_churn(
    plays: DataFrame, cutoff: datetime, training_cutoffs: int | None = None
) -> DataFrame:
    """Return the ``lapse_probability`` and observed ``lapsed`` label for each listener active at ``cutoff``.

    A logistic regression is trained on earlier cutoffs spaced one horizon apart: all available ones, or only
    the latest ``training_cutoffs``. Plays at or after ``cutoff`` are used only for the ``lapsed`` label.
    """
    examples = materialize(
        _build_examples(plays, cutoff, training_cutoffs), "lapse-cases"
    )
    examples = examples.withColumn("features", array_to_vector("inputs"))
    train = examples.filter("cutoffs_ago > 0")
    test = examples.filter("cutoffs_ago = 0")

    train_count, churn_count = train.selectExpr("count(*)", "count_if(lapsed)").first()
    if 0 < churn_count < train_count:
        labelled = train.selectExpr("features", "double(lapsed) AS label")
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labelled)
        scored = model.transform(test).withColumn(
            "lapse_probability", vector_to_array("probability")[1]
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = test.withColumn(
            "lapse_probability", F.lit((churn_count + 1) / (train_count + 2))
        )
    return scored.select("listener_id", "recent_plays", "lapsed", "lapse_probability")


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a churned listener scores higher than a retained one."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
    return evaluator.evaluate(
        predictions.selectExpr("lapse_probability", "double(lapsed) AS label")
    )


def _build_examples(
    plays: DataFrame, cutoff: datetime, training_cutoffs: int | None
) -> DataFrame:
    """Build one row per cutoff and active listener, with the features (``inputs``) and label (``lapsed``)."""
    # Each day contributes to the cutoff whose horizon contains it, and to later cutoffs whose lookback window does.
    label_cutoff = f"-floor(days_after / {HORIZON_DAYS})"
    cutoffs = f"sequence(greatest({label_cutoff} - ceil({ACTIVE_DAYS / HORIZON_DAYS}D), 0), {label_cutoff})"
    horizon_end = cutoff + timedelta(days=HORIZON_DAYS)
    day_micros = timedelta(days=1) // timedelta(microseconds=1)
    return (
        plays.filter(F.col("played_at") < timestamp_literal(horizon_end))
        .withColumn("cutoff", timestamp_literal(cutoff))
        .withColumn("micros", micros_between("cutoff", "played_at"))
        .groupBy(
            "listener_id",
            *named(
                days_after=f"(micros - pmod(micros, {day_micros})) DIV {day_micros}"
            ),
        )
        .agg(*named(plays="count(*)"))
        .selectExpr("*", f"explode({cutoffs}) AS cutoffs_ago")
        .filter(
            "true"
            if training_cutoffs is None
            else f"cutoffs_ago <= {int(training_cutoffs)}"
        )
        .selectExpr("*", f"days_after + cutoffs_ago * {HORIZON_DAYS} AS day")
        .filter(f"day >= -{ACTIVE_DAYS} AND day < {HORIZON_DAYS}")
        .groupBy("listener_id", "cutoffs_ago")
        .agg(
            *named(
                recent_plays="sum(plays) FILTER (WHERE day < 0)",
                lapsed="max(day) < 0",
                inputs=f"if(min(day) < 0, array({', '.join(FEATURES)}), NULL)",
            )
        )
        .filter("recent_plays > 0")
    )
