"""Random-forest regression of scaled PM2.5 with MLlib, its importances and a grid search.

MLlib grows every tree as a distributed job over the training rows. It has no minimum
split size; ``min_split`` is approximated by ``minInstancesPerNode = max(leaf, ceil(split / 2))``,
the smallest child a split of that many rows can leave. Depth is capped at 30, MLlib's
limit, which stands for unlimited.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEATURES, LABEL
from .evaluation import regression_metrics

UNLIMITED_DEPTH = 30


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with no null feature or label (the vector assembler rejects nulls)."""
    return df.dropna(subset=[*features, label])


# Node statistics are bounded by nodes x features x bins, not by rows, so a larger batch of
# nodes per pass (maxMemoryInMB) and cached node ids cut the passes over the data for deep
# trees without changing the trees: every feature is considered at every split.
def forest_pipeline(features: Sequence[str] = FEATURES, label: str = LABEL, num_trees: int = 100,
                    max_depth: int = UNLIMITED_DEPTH, min_split: int = 2, min_leaf: int = 1,
                    seed: int = 42) -> Pipeline:
    """Bootstrapped trees, every feature considered at each split, mean of trees as prediction."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    rf = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="predicted",
                               numTrees=num_trees, maxDepth=min(max_depth, UNLIMITED_DEPTH),
                               minInstancesPerNode=max(min_leaf, math.ceil(min_split / 2)),
                               featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True, seed=seed,
                               maxBins=32, maxMemoryInMB=1024, cacheNodeIds=True)
    return Pipeline(stages=[assembler, rf])


def fit_forest(train: DataFrame, **params) -> PipelineModel:
    return forest_pipeline(**params).fit(complete_rows(train))


def predict(model: PipelineModel, df: DataFrame, name: str = "forest", key: str = "ts_second",
            label: str = LABEL) -> DataFrame:
    """Test predictions as (model, key, actual, predicted); rows with a null input are dropped."""
    scored = model.transform(complete_rows(df))
    return scored.select(F.lit(name).alias("model"), key, F.col(label).alias("actual"), "predicted")


def leading_trees(model: PipelineModel, count: int) -> PipelineModel:
    """The forest of the first ``count`` trees, which were grown independently of the later ones."""
    forest = model.stages[-1]
    java = forest._java_obj
    jvm = SparkContext._active_spark_context._jvm
    fewer = jvm.org.apache.spark.ml.regression.RandomForestRegressionModel(
        java.uid(), java.trees()[0:count], java.numFeatures())
    fewer = java.copyValues(fewer, java.extractParamMap())
    fewer.set(fewer.numTrees(), count)  # the sum over the trees is divided by this setting
    return PipelineModel([*model.stages[:-1], RandomForestRegressionModel(fewer)])


def cross_validate(data: DataFrame, settings: Sequence[tuple], folds: int, seed: int = 42, metric: str = "r2") -> dict[tuple, float]:
    """Mean R^2 (or other ``metric``) over the folds in ``_fold`` of each (num_trees, max_depth, min_split, min_leaf).

    Settings that give the same forest share one fit. The scores of fewer trees are those of
    the leading trees of the largest forest. A depth limit that the trees grown under the
    widest limit stay within changes nothing; a limit that would cut them is fitted by itself.
    """
    def smallest_child(setting):
        return max(setting[3], math.ceil(setting[2] / 2))

    most = max(s[0] for s in settings)
    sizes = sorted({s[0] for s in settings})

    def score(job):
        leaf, fold = job
        train, test = data.filter(F.col("_fold") != fold), data.filter(F.col("_fold") == fold)
        scores, by_trees, deepest = {}, {}, math.inf
        for depth in sorted({s[1] for s in settings if smallest_child(s) == leaf}, reverse=True):
            if deepest > depth:
                model = fit_forest(train, num_trees=most, max_depth=depth, min_leaf=leaf, seed=seed)
                deepest = max(tree.depth for tree in model.stages[-1].trees)
                preds = [predict(leading_trees(model, n), test, name=str(n)) for n in sizes]
                found = {r["model"]: r[metric] for r in regression_metrics(reduce(DataFrame.unionByName, preds)).collect()}
                by_trees = {n: found.get(str(n)) or 0.0 for n in sizes}
            scores |= {(n, depth, leaf): by_trees[n] for n in sizes}
        return scores

    jobs = [(leaf, fold) for leaf in sorted({smallest_child(s) for s in settings}) for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=data.sparkSession.sparkContext.defaultParallelism) as pool:
        scored = list(pool.map(score, jobs))
    return {s: sum(f[s[0], s[1], smallest_child(s)] for f in scored if (s[0], s[1], smallest_child(s)) in f) / folds
            for s in settings}


def importances(model: PipelineModel, features: Sequence[str] = FEATURES):
    """Impurity importances normalised to sum 1, as (feature, importance) pairs."""
    vec = model.stages[-1].featureImportances.toArray()
    total = float(sum(vec))
    return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(features, vec)]


def grid(trees=(50, 100, 200), depths=(UNLIMITED_DEPTH, 10, 20), splits=(2, 5, 10), leaves=(1, 2, 4)):
    """The study's 81 settings as (num_trees, max_depth, min_split, min_leaf)."""
    return [(t, d, s, lf) for t in trees for d in depths for s in splits for lf in leaves]
