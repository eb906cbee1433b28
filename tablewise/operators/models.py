"""Model fitting on MLlib's distributed estimators.

``fit_logistic`` minimizes C * Σ w_i * logloss_i + ½‖β‖² with an
unpenalized intercept.  MLlib minimizes (1/Σw) Σ w_i * logloss_i + λ/2 ‖β‖²,
so λ = 1 / (C * Σw); ``standardization=False`` keeps the penalty on the
coefficients as given.  Each L-BFGS iteration is one distributed aggregate.

``fit_least_squares`` solves ordinary least squares with an intercept
through the normal equations (MLlib's ``normal`` solver aggregates XᵀX
and Xᵀy in one pass, then solves a small system on the driver).  Full
one-hot blocks are collinear with the intercept, so the last level of each
block is left out of the fit: the column space, and hence every fitted
value, is the same, and the reported coefficient of a left-out level is 0.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.features import FeatureSpec
from tablewise.session import materialize


def fit_logistic(train: DataFrame, spec: FeatureSpec, label: str, c: float = 1.0,
                 class_weights: dict[int, float] | None = None, max_iter: int = 1000,
                 tol: float = 1e-12) -> LogisticRegressionModel:
    """L2-regularized binary logistic regression on ``spec``'s features."""
    weight = F.lit(1.0)
    if class_weights:
        weight = F.when(F.col(label) == 1, F.lit(float(class_weights[1]))).otherwise(
            F.lit(float(class_weights[0])))
    data = train.select(spec.vector().alias("features"), F.col(label).cast("double").alias("label"),
                        weight.alias("weight"))
    total_weight = data.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", family="binomial",
        regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol)
    return estimator.fit(data)


def coefficient_table(spark: SparkSession, names: list[str], coefficients: list[float],
                      intercept: float) -> DataFrame:
    """(feature, coefficient) rows plus one for the intercept."""
    rows = [(n, float(v)) for n, v in zip(names, coefficients)] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def probability_of_one(model: LogisticRegressionModel, scored_input: DataFrame) -> DataFrame:
    """Adds ``p1``, P(label = 1), from a fitted model to rows holding ``features``."""
    out = model.transform(scored_input)
    return out.withColumn("p1", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def _reduced_spec_columns(spec: FeatureSpec) -> tuple[list[Column], list[int]]:
    """Feature columns without the last level of each one-hot block, and the
    positions (in the full layout) they stand for."""
    cols, positions = [], []
    pos = 0
    indicators = spec.indicator_columns()
    for c in spec.categorical:
        n = len(spec.levels[c])
        for j in range(n):
            if j < n - 1:
                cols.append(indicators[pos])
                positions.append(pos)
            pos += 1
    for j, col in enumerate(spec.numeric_columns()):
        cols.append(col)
        positions.append(pos + j)
    return cols, positions


def reduced_vector(spec: FeatureSpec) -> Column:
    cols, _ = _reduced_spec_columns(spec)
    return array_to_vector(F.array(*cols))


def fit_least_squares(train: DataFrame, spec: FeatureSpec, label: str) -> LinearRegressionModel:
    data = train.select(reduced_vector(spec).alias("features"), F.col(label).cast("double").alias("label"))
    estimator = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
                                 elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return estimator.fit(data)


def full_coefficients(spec: FeatureSpec, model: LinearRegressionModel) -> list[float]:
    """Coefficients in the full one-hot layout (0 for left-out levels)."""
    _, positions = _reduced_spec_columns(spec)
    full = [0.0] * spec.width
    for pos, value in zip(positions, model.coefficients.toArray().tolist()):
        full[pos] = float(value)
    return full


def linear_prediction(spec: FeatureSpec, coefficients: list[float], intercept: float) -> Column:
    """b + β·x as a native expression over ``spec``'s feature columns."""
    terms = [F.lit(float(intercept))]
    for col, beta in zip([*spec.indicator_columns(), *spec.numeric_columns()], coefficients):
        if beta != 0.0:
            terms.append(col * F.lit(float(beta)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def fit_boosted_trees(train: DataFrame, features: str, label: str, rounds: int = 30, depth: int = 3,
                      seed: int = 42) -> GBTClassificationModel | float:
    """Boosted decision trees for a 0/1 label on a column of feature arrays.

    Returns the label itself if the rows have only one (NaN without rows), as
    there is nothing to tell apart then.
    """
    data = train.select(array_to_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    low, high = data.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return float("nan") if low is None else low
    # Few values per split and small steps keep single rows from deciding.
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=0.1,
                         minInstancesPerNode=20, subsamplingRate=0.8, featureSubsetStrategy="onethird", seed=seed).fit(data)


def fit_clusters(train: DataFrame, spec: FeatureSpec, clusters: int, seed: int, starts: int = 5) -> KMeansModel:
    """K-means on ``spec``'s features, none of which may be missing.  Of several
    starts, the one whose rows lie closest to their centres wins."""
    data = materialize(train.select(spec.vector().alias("features")))
    estimator = KMeans(k=clusters, maxIter=100, tol=1e-6)
    return min((estimator.fit(data, {estimator.seed: seed + start}) for start in range(starts)),
               key=lambda model: model.summary.trainingCost)


def nearest_cluster(df: DataFrame, spec: FeatureSpec, model: KMeansModel, out_col: str) -> DataFrame:
    """Add the number of the nearest centre, from 1; NULL if a feature is missing."""
    known = ~spec.missing()
    features = F.when(known, spec.array()).otherwise(F.array_repeat(F.lit(0.0), spec.width))
    placed = model.setFeaturesCol("_features").setPredictionCol("_nearest").transform(df.withColumn("_features", array_to_vector(features)))
    return placed.withColumn(out_col, F.when(known, F.col("_nearest") + 1)).drop("_features", "_nearest")
