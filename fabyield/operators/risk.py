"""Failure risk model: the probability that a unit fails its test, learned from
its line, shift, product, station and test date.

A distributed logistic regression (Spark ML, L-BFGS over tree aggregation)
on one-hot encoded categories plus the day number and ISO week of the test.
Units are split deterministically by a hash of their id into training and
held-out sets, so a rerun gives the same model. `score_units` returns every
unit's failure probability. `failure_risk_drivers` ranks what drives failures by
an exact fit over all units.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("line_code", "shift_name", "product_code", "station_code", "week_key")


def features(detail: DataFrame) -> DataFrame:
    """Model inputs per unit: categories, day number and the failure label."""
    return detail.select(
        "test_result_id",
        "line_code",
        "shift_name",
        "product_code",
        "station_code",
        "test_date",
        F.date_format(F.trunc("test_date", "week"), "yyyy-MM-dd").alias("week_key"),
        F.datediff("test_date", F.lit("2000-01-01").cast("date")).cast("double").alias("day_number"),
        F.col("fail_count").cast("double").alias("label"),
    )


def _held_out(df: DataFrame, fraction_pct: int) -> F.Column:
    return F.pmod(F.xxhash64("test_result_id"), F.lit(100)) < fraction_pct


@dataclass
class RiskModel:
    model: PipelineModel
    held_out_auc: float
    feature_names: list[str]

    def score_units(self, detail: DataFrame) -> DataFrame:
        scored = self.model.transform(features(detail))
        return scored.select(
            "test_result_id", "line_code", "shift_name", "product_code", "station_code", "test_date",
            F.col("label").cast("int").alias("failed"),
            vector_to_array("probability")[1].alias("failure_probability"),
        )

    def coefficients(self) -> dict[str, float]:
        """The coefficient of every feature, such as line_code_vec_L1, under the name that the feature column gives it."""
        return dict(zip(self.feature_names, self.model.stages[-1].coefficients.toArray().tolist(), strict=True))


def train_failure_risk(detail: DataFrame, held_out_pct: int = 20, reg: float = 0.01) -> RiskModel:
    data = features(detail)
    train = data.where(~_held_out(data, held_out_pct))
    test = data.where(_held_out(data, held_out_pct))
    idx = [f"{c}_idx" for c in CATEGORIES]
    vec = [f"{c}_vec" for c in CATEGORIES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vec, "day_number"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           standardization=True, maxIter=100),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    groups = model.transform(train).schema["features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for group in groups.values() for a in group}
    return RiskModel(model, auc, [names[n] for n in sorted(names)])


FACTORS = {"line": "line_code", "station": "station_code", "product": "product_code", "shift": "shift_name", "month": "month"}
DRIVER_SCHEMA = "factor string, level string, units long, failures long, odds_ratio double"


def _effects(levels: np.ndarray, units: np.ndarray, failures: np.ndarray, size: int, penalty: float) -> np.ndarray:
    """The intercept and effects at the minimum, by Newton's method with step halving.

    levels has, for each cell of equal units, the numbers of its levels.
    """
    total = units.sum()
    cells = np.zeros((len(units), size + 1))
    cells[:, 0] = 1
    np.put_along_axis(cells, levels + 1, 1, 1)
    ridge = np.r_[0, np.full(size, penalty)]

    def loss(x: np.ndarray) -> float:
        odds = cells @ x
        return (units @ np.logaddexp(0, odds) - failures @ odds) / total + ridge @ x**2

    x = np.zeros(size + 1)
    x[0] = np.log(failures.sum() / (total - failures.sum()))
    for _ in range(100):
        risk = 1 / (1 + np.exp(-cells @ x))
        slope = cells.T @ (units * risk - failures) / total + 2 * ridge * x
        curve = (cells * (units * risk * (1 - risk))[:, None]).T @ cells / total + 2 * np.diag(ridge)
        step, now = np.linalg.solve(curve, slope), loss(x)
        while loss(x - step) > now + 1e-15 and np.abs(step).max() > 1e-13:
            step /= 2
        x -= step
        if np.abs(step).max() < 1e-12:
            break
    return x


def failure_risk_drivers(detail: DataFrame, penalty: float = 0.000005) -> DataFrame:
    """How each line, station, product, shift and month changes the odds of a failure, the others held equal.

    A logistic regression with one effect for each level. Units with the same
    five levels are counted together in Spark; there are at most as many such
    cells as combinations of the fixed-size dimensions and months, and only they
    reach the solver. odds_ratio compares a level with the average unit; it is
    null if all units pass or all fail.
    """
    months = detail.withColumn("month", F.date_format("test_date", "yyyy-MM"))
    cells = months.groupBy(*[F.col(column).alias(factor) for factor, column in FACTORS.items()]).agg(
        F.count(F.lit(1)).alias("units"), F.sum("fail_count").alias("failures")).toPandas()
    spark = detail.sparkSession
    if cells.empty:
        return spark.createDataFrame([], DRIVER_SCHEMA)
    units, failures = (cells[c].to_numpy(float) for c in ("units", "failures"))
    numbers, names = [], []
    for factor in FACTORS:
        codes, levels = cells[factor].factorize(sort=True, use_na_sentinel=False)
        numbers.append(codes + len(names))
        names += [(factor, None if level != level else level) for level in levels]
    levels = np.stack(numbers, 1)
    varied = 0 < failures.sum() < units.sum()
    effects = _effects(levels, units, failures, len(names), penalty)[1:] if varied else None
    rows = []
    for first, column in zip((c.min() for c in numbers), numbers, strict=True):
        for level in range(first, column.max() + 1):
            here = column == level
            odds = float(np.exp(effects[level] - units @ effects[column] / units.sum())) if varied else None
            rows.append((*names[level], int(units[here].sum()), int(failures[here].sum()), odds))
    return spark.createDataFrame(rows, DRIVER_SCHEMA).orderBy(F.desc("odds_ratio"), "factor", "level")
