"""Choosing the penalty of a logistic model by cross-validation.

All models of the search, one for each fold left out and each penalty, are
fitted together: a Newton step needs one pass over the rows, in which every
task sums the gradients and curvatures of all models.  Only those sums, whose
size depends on the number of features alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import running_totals
from tablewise.shipping import ship_package

MAX_STEPS = 60
TOLERANCE = 1e-10


def balanced_folds(df: DataFrame, key: str, folds: int, seed: int) -> DataFrame:
    """Add ``fold``, from 0.  All rows of a key share a fold, and the folds'
    numbers of distinct keys differ by one at most.  Folds depend on the keys
    and the seed only."""
    keys = df.select(key).distinct().withColumn("_h", F.xxhash64(F.lit(f"{seed}:"), key)).withColumn("_one", F.lit(1).cast("long"))
    placed = running_totals(keys, [], ["_h", key], ["_one"])
    fold = F.pmod(F.col("_one_before"), F.lit(folds)).cast("int")
    return df.join(placed.select(F.col(key).alias("_key"), fold.alias("fold")), df[key].eqNullSafe(F.col("_key"))).drop("_key")


def other_folds_moments(rows: DataFrame, features: str, first_numeric: int, width: int, folds: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population standard deviation of every feature over the rows
    outside each fold; 0 and 1 for the indicators before ``first_numeric`` and 1
    for features that do not vary."""
    numeric = range(first_numeric, width)
    found = rows.groupBy("fold").agg(F.count("*"), *[F.avg(F.col(features)[i]) for i in numeric],
                                     *[F.var_pop(F.col(features)[i]) for i in numeric]).collect()
    means, scales = np.zeros((folds, width)), np.ones((folds, width))
    for fold in range(folds):
        others = np.array([row[1:] for row in found if row[0] != fold], dtype=np.float64)
        if len(others):
            n, mean, variance = others[:, :1], *np.split(others[:, 1:], 2, axis=1)
            middle = (n * mean).sum(axis=0) / n.sum()
            spread = np.sqrt((n * (variance + (mean - middle) ** 2)).sum(axis=0) / n.sum())
            means[fold, first_numeric:], scales[fold, first_numeric:] = middle, np.where(spread > 0, spread, 1)
    return means, scales


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _with_intercept(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([(features - mean) / scale, np.ones((len(features), 1))])


def _sums(rows: DataFrame, models: np.ndarray, means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of each model, by fold left out and
    penalty, over the rows outside its fold."""
    folds, penalties, width = models.shape
    size = 1 + width + width * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, penalties, size))
        for batch in batches:
            x, y = _matrix(batch.column("features")), batch.column("label").to_numpy().astype(np.float64)
            own = batch.column("fold").to_numpy()
            for fold in range(folds):
                used = own != fold
                z, target = _with_intercept(x[used], means[fold], scales[fold]), y[used]
                for at in range(penalties):
                    margin = z @ models[fold, at]
                    p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                    total[fold, at, 0] += np.logaddexp(0, np.where(target > 0, -margin, margin)).sum()
                    total[fold, at, 1:1 + width] += z.T @ (p - target)
                    total[fold, at, 1 + width:] += ((z * (p * (1 - p))[:, None]).T @ z).ravel()
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    found = rows.select("features", "label", "fold").mapInArrow(run, "place long, value double") \
        .groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(folds * penalties * size)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(folds, penalties, size)


def fit_all(rows: DataFrame, penalties: list[float], means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Coefficients, the intercept last, by fold left out and penalty C.

    Each model minimizes C times the summed log loss of its rows plus half the
    squared length of its coefficients, without the intercept.  A Newton step
    that does not lower this is halved.
    """
    folds, width = means.shape[0], means.shape[1] + 1
    weight = np.array(penalties)[None, :]
    shrunk = np.append(np.ones(width - 1), 0)
    best = np.zeros((folds, len(penalties), width))
    tried, lowest, step = best.copy(), np.full(best.shape[:2], np.inf), np.zeros_like(best)
    for _ in range(MAX_STEPS):
        sums = _sums(rows, tried, means, scales)
        value = weight * sums[..., 0] + (shrunk * tried ** 2).sum(axis=-1) / 2
        better = value <= lowest
        gradient = weight[..., None] * sums[..., 1:1 + width] + shrunk * tried
        curvature = weight[..., None, None] * sums[..., 1 + width:].reshape(*value.shape, width, width) + np.diag(shrunk)
        # Without rows of both classes the intercept has next to no curvature.
        newton = np.linalg.solve(curvature + 1e-9 * np.eye(width), gradient[..., None])[..., 0]
        step = np.where(better[..., None], newton, step / 2)
        best, lowest = np.where(better[..., None], tried, best), np.where(better, value, lowest)
        tried = best - step
        if np.abs(step).max() < TOLERANCE:
            break
    return best


def held_out_probabilities(rows: DataFrame, penalties: list[float], models: np.ndarray, means: np.ndarray,
                           scales: np.ndarray) -> DataFrame:
    """Each row of ``rows`` once per penalty with the probability of label 1
    under the model that did not see its fold, and the log ``loss`` of that."""
    kept = [column for column in rows.columns if column != "features"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, own = _matrix(batch.column("features")), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            margin = np.zeros((len(x), len(penalties)))
            for fold in np.unique(own):
                margin[own == fold] = _with_intercept(x[own == fold], means[fold], scales[fold]) @ models[fold].T
            for at, penalty in enumerate(penalties):
                loss = np.logaddexp(0, np.where(y > 0, -margin[:, at], margin[:, at]))
                yield pa.record_batch([*[batch.column(name) for name in kept], pa.array(np.full(len(x), penalty)),
                                       pa.array(1 / (1 + np.exp(-np.clip(margin[:, at], -700, 700)))), pa.array(loss)],
                                      names=[*kept, "penalty_c", "probability", "loss"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != "features")
    return rows.mapInArrow(run, f"{fields}, penalty_c double, probability double, loss double")


def penalty_scores(held_out: DataFrame) -> DataFrame:
    """``log_loss`` and ``auc`` of each penalty over all held-out rows; ``chosen``
    marks the lowest loss, of ties the smallest penalty."""
    per_score = held_out.groupBy("penalty_c", "probability").agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"), F.sum("loss").alias("_loss"))
    ranked = running_totals(per_score.select("penalty_c", "probability", "_pos", "_neg", "_loss"),
                            ["penalty_c"], ["probability"], ["_pos"], descending=True)
    pairs = F.sum(F.col("_neg").cast("double") * (2 * F.col("_pos_before") + F.col("_pos")))
    scores = ranked.groupBy("penalty_c").agg(
        (F.sum("_loss") / F.sum(F.col("_pos") + F.col("_neg"))).alias("log_loss"),
        F.try_divide(pairs, 2.0 * F.sum("_pos") * F.sum("_neg")).alias("auc"))
    best = scores.agg(F.min(F.struct("log_loss", "penalty_c"))["penalty_c"].alias("_best"))
    return scores.crossJoin(F.broadcast(best)).select("penalty_c", "log_loss", "auc", (F.col("penalty_c") == F.col("_best")).alias("chosen"))


def cross_validate(rows: DataFrame, features: F.Column, first_numeric: int, width: int, label: str, key: str,
                   penalties: list[float], folds: int, seed: int, output: str) -> DataFrame:
    """Write the held-out probabilities of all ``rows`` for every penalty to
    ``output`` and return the scores of the penalties.

    ``features`` is the array of ``width`` features, of which those from
    ``first_numeric`` on are standardized by the rows outside each fold.
    """
    spark = rows.sparkSession
    ship_package(spark)
    dealt = balanced_folds(rows.select(key, F.col(label).alias("label"), features.alias("features")), key, folds, seed)
    dealt.write.mode("overwrite").parquet(f"{output}/folds")
    dealt = spark.read.parquet(f"{output}/folds")
    means, scales = other_folds_moments(dealt, "features", first_numeric, width, folds)
    models = fit_all(dealt, penalties, means, scales)
    held_out_probabilities(dealt, penalties, models, means, scales).write.mode("overwrite").parquet(f"{output}/held_out")
    return penalty_scores(spark.read.parquet(f"{output}/held_out"))
