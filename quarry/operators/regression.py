"""Least-squares linear regression and its error measures.

Fitting uses MLlib's normal-equation solver: one aggregation pass builds the
Gram matrix, so only a (features + 1)^2 summary reaches the driver.  Scoring
and error measures are column expressions over the fitted coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.features import assemble


@dataclass
class LinearFit:
    """A fitted linear model in plain numbers, plus the MLlib model."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    model: LinearRegressionModel

    def predict(self) -> Column:
        """Fitted value as a column expression; NULL when any feature is NULL."""
        value = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            value = value + F.lit(coef) * F.col(name).cast("double")
        return value

    def terms(self, spark) -> DataFrame:
        """One row per term: ``term, coefficient`` (the intercept last)."""
        rows = list(zip(self.features, self.coefficients)) + [("intercept", self.intercept)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def fit_ols(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    solver: str = "normal",
    max_iter: int = 100,
) -> LinearFit:
    """Ordinary least squares with intercept and no regularization."""
    data = assemble(df.select(*features, F.col(label).cast("double").alias("_label")), features, "_features")
    lr = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        solver=solver,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
    )
    model = lr.fit(data)
    return LinearFit(list(features), model.coefficients.toArray().tolist(), float(model.intercept), model)


def load_fit(path: str, features: Sequence[str]) -> LinearFit:
    """A model saved by ``LinearFit.model.write().save(path)``, ready to score
    rows that carry ``features`` (in the order it was fitted with)."""
    model = LinearRegressionModel.load(path)
    coefficients = model.coefficients.toArray().tolist()
    if len(coefficients) != len(features):
        raise ValueError(f"model has {len(coefficients)} coefficients for {len(features)} features")
    return LinearFit(list(features), coefficients, float(model.intercept), model)


def error_summary(df: DataFrame, fit: LinearFit, label: str) -> DataFrame:
    """One row: ``rows``, ``rmse`` and ``r2`` of ``fit`` over ``df``."""
    y = F.col(label).cast("double")
    scored = df.select(y.alias("y"), fit.predict().alias("p"))
    moments = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
        F.var_pop("y").alias("var_y"),
    )
    sst = F.col("var_y") * F.col("rows")
    return moments.select(
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
    )
