"""Feature scaling, clustering and the delivery-time model (Spark MLlib).

Scaling statistics are one-row aggregates used as scalar subqueries, so
scaling never collects the feature table. K-means and gradient-boosted
trees are MLlib's distributed estimators; trees are grown on counts of rows
that no split tells apart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import saved

# Rows from which the values that trees may split at are found, about.
SPLIT_ROWS = 100_000


def zscore(df: DataFrame, columns: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<col>_z = (value - mean) / population std`` for each column.

    A constant column gives 0 (as scikit-learn's scaler does); a null value
    stays null.
    """
    columns = list(columns)
    moments = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c)
                       for c in columns])
    stats = moments.select(F.struct(*columns).alias("_s")).scalar()
    out = {}
    for c in columns:
        m, s = stats[c]["m"], stats[c]["s"]
        out[f"{c}{suffix}"] = (F.when(F.col(c).isNull(), None)
                               .when(s == 0, F.lit(0.0))
                               .otherwise((F.col(c).cast("double") - m) / s))
    return df.withColumns(out)


def kmeans_labels(points: DataFrame, features: Sequence[str], k: int, seed: int = 42,
                  label: str = "cluster", max_iter: int = 300) -> DataFrame:
    """Cluster rows on ``features`` with MLlib k-means and add an int label.

    ``k`` is lowered to the number of distinct points when there are fewer.
    Iterating until no centre moves (tolerance 0) leaves every point at least
    as close to its own cluster mean as to any other; centres that still move
    after ``max_iter`` passes raise an error.
    """
    features = list(features)
    # A feature that is unknown for a point (e.g. no durations) sits at the
    # centre of the standardised space rather than failing the fit.
    points = points.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
    distinct_points = points.select(*features).distinct().count()
    k_eff = max(1, min(k, distinct_points))
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(points)
    if k_eff == 1:
        return assembled.withColumn(label, F.lit(0)).drop("_features")
    model = KMeans(k=k_eff, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features",
                   predictionCol=label, initMode="k-means||").fit(assembled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"clusters didn't settle in {max_iter} passes")
    return model.transform(assembled).withColumn(label, F.col(label).cast("int")).drop("_features")


def split_points(values: np.ndarray, max_bins: int) -> list[float]:
    """Where trees may split a feature: halfway between neighbouring values, at
    ``max_bins`` - 1 places at most, with similar numbers of rows between them."""
    found, rows = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < max_bins:
        return middles.tolist()
    upto, step = np.cumsum(rows), len(values) / max_bins
    points, wanted = [], step
    for middle, below, above in zip(middles, upto[:-1], upto[1:], strict=True):
        if abs(below - wanted) < abs(above - wanted):
            points.append(float(middle))
            wanted += step
    return points


def fit_gbt(train: DataFrame, features: Sequence[str], target: str, seed: int = 42,
            max_iter: int = 40, max_depth: int = 4, step_size: float = 0.1, max_bins: int = 64) -> PipelineModel:
    """Fit boosted regression trees on ``train``; returns the MLlib model.

    Features stay numeric (the zone code is an ordered number, not a
    category), so trees split on code order.

    Each feature is first cut into ``max_bins`` bins. No tree tells rows with equal
    bins apart, so these become one row with their number and mean target, from which
    the same trees grow as from all of them. However many rows there are, the passes
    of the fit read ``max_bins`` ** features rows at most. Only the places of the cuts
    come from a sample, if there are more than ``SPLIT_ROWS`` rows.
    """
    features = list(features)
    bins = [f"_{name}_bin" for name in features]
    known = train.select(*[F.col(name).cast("double").alias(name) for name in features], F.col(target).alias("_target"))
    rows = known.count()
    sample = known.sample(SPLIT_ROWS / rows, seed) if rows > SPLIT_ROWS else known
    values = np.array(sample.select(*features).collect(), float).reshape(-1, len(features))
    # A bucket begins with its lower bound, but a value at a split belongs below it.
    cuts = [[-np.inf, *np.nextafter(split_points(column, max_bins) or [0.0], np.inf).tolist(), np.inf] for column in values.T]
    buckets = Bucketizer(splitsArray=cuts, inputCols=features, outputCols=bins)
    # A sum carries no note that bins are categories, in any order.
    places = [(F.col(name) + 0).alias(name) for name in bins]
    groups = saved(buckets.transform(known).groupBy(*places).agg(F.count("*").cast("double").alias("_rows"), F.avg("_target").alias("_target")))
    assembler = VectorAssembler(inputCols=bins, outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol="_target", weightCol="_rows", predictionCol="_pred",
                       maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
                       maxBins=max_bins, seed=seed, subsamplingRate=1.0)
    return PipelineModel([buckets, assembler, gbt.fit(assembler.transform(groups))])


def predict(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """``df`` with the predictions of a model of :func:`fit_gbt`."""
    return model.transform(df).select(*df.columns, F.col("_pred").alias(name))


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, max_steps: int = 60, tolerance: float = 1e-9) -> list[float] | None:
    """Intercept and one coefficient per feature that make the boolean ``label``
    most likely, without penalty.

    None if no single best set exists: without rows, with features that are constant
    or depend on each other, or if the features tell the labels apart without error.
    Rows with nulls are left out.

    Rows with equal features are counted first, and each of Newton's steps sums over
    these counts. If no best set exists, the steps never get small.
    """
    names = [f"x{i}" for i in range(len(features))]
    rows = train.select(*[F.col(f).cast("double").alias(n) for f, n in zip(features, names, strict=True)], F.col(label).cast("double").alias("y")).dropna()
    counts = saved(rows.groupBy(*names).agg(F.count("*").alias("n"), F.sum("y").alias("y")))
    total = F.sum("n")
    centre = counts.agg(total, *[F.sum(F.col("n") * F.col(x)) / total for x in names]).first()
    if not centre[0]:
        return None
    shifted = [F.col(x) - m for x, m in zip(names, centre[1:], strict=True)]
    scale = np.sqrt(np.array(counts.agg(*[F.sum(F.col("n") * x * x) / total for x in shifted]).first(), float))
    if (scale <= 1e-12 * (1 + np.abs(np.array(centre[1:])))).any():
        return None
    terms = [F.lit(1.0), *[x / float(s) for x, s in zip(shifted, scale, strict=True)]]
    size = len(terms)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def sums(weight, rest=()) -> tuple[np.ndarray, list[float]]:
        found = counts.agg(*[F.sum(weight * terms[i] * terms[j]) for i, j in pairs], *rest).first()
        matrix = np.zeros((size, size))
        for (i, j), value in zip(pairs, found, strict=False):
            matrix[i, j] = matrix[j, i] = value
        return matrix, list(found[len(pairs):])

    if np.linalg.cond(sums(F.col("n"))[0]) > 1e12:
        return None
    best, step, likelihood = np.zeros(size), np.zeros(size), -np.inf
    for _ in range(max_steps):
        at = sum((float(b) * t for b, t in zip(best + step, terms, strict=True)), F.lit(0.0))
        chance = 1 / (1 + F.exp(-at))
        # log(1 + exp(at)), without overflow
        soft = F.greatest(at, F.lit(0.0)) + F.log1p(F.exp(-F.abs(at)))
        curve, (now, *slope) = sums(F.col("n") * chance * (1 - chance), [
            F.sum(F.col("y") * at - F.col("n") * soft), *[F.sum((F.col("y") - F.col("n") * chance) * t) for t in terms]])
        if now < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            continue
        best, likelihood = best + step, now
        if not np.isfinite(curve).all() or np.linalg.matrix_rank(curve) < size:
            return None
        step = np.linalg.solve(curve, np.array(slope))
        if np.abs(step).max() < tolerance:
            slopes = (best + step)[1:] / scale
            return [float((best + step)[0] - slopes @ np.array(centre[1:])), *slopes.tolist()]
    return None
