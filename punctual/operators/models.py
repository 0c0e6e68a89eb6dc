"""Delay models trained with Spark ML on a time split of the flights.

Training, scoring and evaluation are distributed Spark ML stages: codes are
indexed and one-hot encoded, numeric facts are assembled into a feature
vector, and the fitted pipeline is saved so it can score new flights.
Examples dated before the split train the model; the rest test it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.functions import completed, departure_hour, not_cancelled

DEFAULT_SPLIT = "2008-01-01"

CLASSIFIER_RESULT = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ]
)

REGRESSION_RESULT = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("baseline_rmse", T.DoubleType()),
    ]
)

CATEGORIES = ("carrier", "origin", "dest", "dep_hour_code", "month_code", "weekday_code")


def schedule_features(flights: DataFrame) -> DataFrame:
    """Schedule facts as categorical codes: carrier, origin, destination,
    hour of departure, month and day of week (null codes kept as their own
    category)."""
    return flights.select(
        "*",
        F.coalesce(departure_hour("dep_time").cast("string"), F.lit("none")).alias("dep_hour_code"),
        F.month("flight_date").cast("string").alias("month_code"),
        F.dayofweek("flight_date").cast("string").alias("weekday_code"),
    )


def _encoders(categories) -> list:
    indexes = [f"{c}_ix" for c in categories]
    vectors = [f"{c}_vec" for c in categories]
    # One indexer for all columns counts their codes in one pass.
    return [
        StringIndexer(inputCols=list(categories), outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
    ]


def _split(examples: DataFrame, split_date: str):
    is_train = F.col("flight_date") < F.lit(split_date).cast("date")
    counts = examples.agg(
        F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test")
    ).first()
    return examples.where(is_train), examples.where(~is_train), counts["train"], counts["test"]


def late_arrival_model(
    flights: DataFrame, model_path: str, split_date: str = DEFAULT_SPLIT
) -> DataFrame:
    """Train a logistic model of `arr_delay > 0` for completed flights from
    the departure delay and schedule facts (never arrival fields), save it,
    and report the exact area under the ROC curve on the later flights."""
    examples = schedule_features(
        flights.where(completed() & F.col("arr_delay").isNotNull() & F.col("flight_date").isNotNull())
    ).select(
        "*",
        (F.col("arr_delay") > 0).cast("double").alias("label"),
        F.coalesce(F.col("dep_delay"), F.lit(0.0)).alias("dep_delay_value"),
        F.col("dep_delay").isNull().cast("double").alias("dep_delay_missing"),
    )
    train, test, n_train, n_test = _split(examples, split_date)
    assembler = VectorAssembler(
        inputCols=["dep_delay_value", "dep_delay_missing"] + [f"{c}_vec" for c in CATEGORIES],
        outputCol="features",
    )
    model = Pipeline(
        stages=_encoders(CATEGORIES) + [assembler, LogisticRegression(maxIter=50, regParam=1e-4)]
    ).fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    # numBins=0 keeps every distinct score, so the curve is exact and tied
    # scores count half.
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)
    return flights.sparkSession.createDataFrame([(n_train, n_test, float(auc))], CLASSIFIER_RESULT)


def departure_delay_model(
    flights: DataFrame, model_path: str, split_date: str = DEFAULT_SPLIT
) -> DataFrame:
    """Train a linear model of the departure delay from schedule facts only,
    save it, and compare its test RMSE with predicting the training mean."""
    examples = schedule_features(
        flights.where(not_cancelled() & F.col("dep_delay").isNotNull() & F.col("flight_date").isNotNull())
    ).withColumnRenamed("dep_delay", "label")
    train, test, n_train, n_test = _split(examples, split_date)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES], outputCol="features")
    # Ridge on the raw indicator scale: every airport, carrier and hour is
    # shrunk towards the mean equally, so a code seen on few flights cannot
    # take a large coefficient (standardising would scale rare indicators
    # up and leave them nearly unpenalised).
    regression = LinearRegression(maxIter=50, regParam=1.0, standardization=False)
    model = Pipeline(stages=_encoders(CATEGORIES) + [assembler, regression]).fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    mean = train.agg(F.avg("label")).first()[0]
    errors = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("baseline"),
    ).first()
    return flights.sparkSession.createDataFrame(
        [(n_train, n_test, float(errors["rmse"]), float(errors["baseline"]))], REGRESSION_RESULT
    )
