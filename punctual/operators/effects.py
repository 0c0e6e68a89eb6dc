"""Separating what carriers, origins and destinations add to a delay."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions import completed
from punctual.session import checkpoint_root

FACTORS = ("carrier", "origin", "dest")


def delay_by_carrier_and_airport(flights: DataFrame) -> DataFrame:
    """For each carrier, origin and destination, the mean arrival delay of its
    completed flights, and that delay adjusted for the other two.

    The adjusted delay is a common base plus the name's own effect, from the
    linear model with the least squared error plus squared effects.  The model
    is fitted to one row per carrier and route, weighted by flights, which has
    the same minimum as fitting it to the flights.  The driver holds one number
    per name, and their products while there are at most 4,096 names."""
    checkpoint_root(flights.sparkSession)
    used = flights.where(completed()).dropna(subset=[*FACTORS, "arr_delay"])
    routes = (
        used.groupBy(*FACTORS)
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("delay"))
        .checkpoint()
    )
    weight = F.sum("flights")
    mean = F.sum(F.col("flights") * F.col("delay")) / weight
    names = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("name")) for f in FACTORS]))
    means = (
        routes.select(names, "flights", "delay")
        .groupBy("factor", "name")
        .agg(weight.alias("flights"), mean.alias("avg_delay"))
    )
    return means.join(_adjusted(routes), ["factor", "name"])


def _adjusted(routes: DataFrame) -> DataFrame:
    spread = routes.agg(
        F.sum("flights").alias("flights"),
        F.sum(F.col("flights") * F.col("delay")).alias("total"),
        F.sum(F.col("flights") * F.col("delay") ** 2).alias("squares"),
    ).first()
    rows = []
    if spread.flights:
        deviation = max(spread.squares / spread.flights - (spread.total / spread.flights) ** 2, 0.0) ** 0.5
        indexes, vectors = [f"{f}_ix" for f in FACTORS], [f"{f}_vec" for f in FACTORS]
        # Indicators take their names from the codes and can't have an empty one.
        named = routes.withColumns({f: F.concat(F.lit("="), f) for f in FACTORS})
        # The model's error is a mean over flights, and it divides the penalty
        # by the delays' standard deviation.
        regression = LinearRegression(
            labelCol="delay", weightCol="flights", standardization=False, regParam=deviation / spread.flights,
            tol=1e-12, maxIter=1000,
        )
        model = Pipeline(
            stages=[
                StringIndexer(inputCols=list(FACTORS), outputCols=indexes),
                OneHotEncoder(inputCols=indexes, outputCols=vectors, dropLast=False),
                VectorAssembler(inputCols=vectors, outputCol="features"),
                regression,
            ]
        ).fit(named)
        names = [(f, label[1:]) for f, labels in zip(FACTORS, model.stages[0].labelsArray) for label in labels]
        fitted = model.stages[-1]
        rows = [(*n, float(fitted.intercept + e)) for n, e in zip(names, fitted.coefficients.toArray())]
    return routes.sparkSession.createDataFrame(rows, "factor string, name string, adjusted_delay double")
