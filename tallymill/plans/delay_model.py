"""Linear regression model of unit response delays for emergency calls.

A model is a small table of ``feature``, ``value`` and ``weight``: one row for the intercept, one
for the unit's dispatch sequence, and one per value of each categorical feature, including null.
It can be stored and read like any table, and scoring needs only joins and arithmetic.
"""

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite, null_to_zero
from tallymill.operators.columns import with_computed
from tallymill.operators.joins import lookup_join
from tallymill.plans import fire_calls
from tallymill.storage import materialize

CATEGORICAL_FEATURES = ("call_type", "unit_type", "final_priority", "neighborhood")
SEQUENCE_FEATURE = "unit_sequence_in_call_dispatch"
INTERCEPT = "intercept"
FIRST_HOLDOUT_YEAR = 2019

_MODEL_SCHEMA = pa.schema(
    {"feature": pa.string(), "value": pa.string(), "weight": pa.float64()}
)

# One-hot columns always sum to one (collinearity); a tiny L2 penalty makes the solution unique.
_RIDGE_PENALTY = 1e-7

# StringIndexer has no null label, so null is encoded as "null" and other values get this prefix.
_NON_NULL_PREFIX = "="


def with_training_flag(
    calls_df: DataFrame, first_holdout_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Add ``in_training``: true for responses before ``first_holdout_year`` with a finite delay."""
    is_before_holdout = F.year(fire_calls.parse_call_date()) < first_holdout_year
    in_training = is_finite(F.col("delay_minutes")) & F.coalesce(
        is_before_holdout, F.lit(False)
    )
    return with_computed(calls_df, "in_training", in_training)


def fit(flagged_calls_df: DataFrame) -> DataFrame:
    """Fit a least-squares model on the training rows; return an empty table if there are none.

    Responses with identical features are pre-aggregated to a count and mean delay. A weighted fit
    on those aggregates has the same solution, so the input is scanned only once.
    """
    spark = flagged_calls_df.sparkSession
    features = [_encode_category(name).alias(name) for name in CATEGORICAL_FEATURES]
    training_df = materialize(
        flagged_calls_df.filter("in_training")
        .groupBy(*features, null_to_zero(SEQUENCE_FEATURE).alias(SEQUENCE_FEATURE))
        .agg(F.count("*").alias("responses"), F.avg("delay_minutes").alias("label"))
    )
    weights = [] if training_df.isEmpty() else _fit_weights(training_df)
    rows = [dict(zip(_MODEL_SCHEMA.names, weight)) for weight in weights]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA))


def score(calls_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_delay``. Unseen categories contribute zero; an empty model predicts null."""
    scalars_df = model_df.filter(
        F.col("feature").isin(INTERCEPT, SEQUENCE_FEATURE)
    ).select("feature", "weight")
    scalar_weights = dict(scalars_df.collect())
    prediction = F.lit(scalar_weights.get(INTERCEPT)) + null_to_zero(
        SEQUENCE_FEATURE
    ) * F.lit(scalar_weights.get(SEQUENCE_FEATURE))

    scored_df = calls_df
    dtypes = dict(calls_df.dtypes)
    for name in CATEGORICAL_FEATURES:
        weights_df = model_df.filter(F.col("feature") == name).select(
            F.col("value").cast(dtypes[name]).alias(name),
            F.col("weight").alias(f"_{name}_weight"),
        )
        scored_df = lookup_join(
            scored_df, weights_df, [name], match_nulls=True, keys_as_in=calls_df
        )
        prediction += null_to_zero(f"_{name}_weight")
    return scored_df.select(
        *calls_df.columns, prediction.cast("double").alias("predicted_delay")
    )


def errors(scored_df: DataFrame) -> DataFrame:
    """Compute RMSE and MAE separately for the training and holdout sets."""
    error = F.col("predicted_delay") - F.col("delay_minutes")
    return (
        scored_df.filter(is_finite(F.col("delay_minutes")))
        .groupBy("in_training")
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def _encode_category(feature: str) -> Column:
    return F.coalesce(
        F.concat(F.lit(_NON_NULL_PREFIX), F.col(feature).cast("string")), F.lit("null")
    )


def _fit_weights(training_df: DataFrame) -> list[tuple[str, str | None, float]]:
    index_cols = [f"{name}_index" for name in CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_indicators" for name in CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[SEQUENCE_FEATURE, *one_hot_cols], outputCol="features"
        ),
        LinearRegression(weightCol="responses", regParam=_RIDGE_PENALTY),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(training_df).stages

    # The encoder drops only the indexer's extra slot for unseen values, so each label has a weight.
    feature_slots = [(SEQUENCE_FEATURE, None)] + [
        (
            name,
            (
                label.removeprefix(_NON_NULL_PREFIX)
                if label.startswith(_NON_NULL_PREFIX)
                else None
            ),
        )
        for name, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray)
        for label in labels
    ]
    slot_weights = zip(
        feature_slots, regression.coefficients.toArray().tolist(), strict=True
    )
    return [
        (INTERCEPT, None, regression.intercept),
        *((*slot, weight) for slot, weight in slot_weights),
    ]
