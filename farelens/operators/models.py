"""Fare regressors: MLlib families plus three custom estimators, behind one fitted-model type.

``FareModel`` bundles the feature list, the fitted scaler and the regressor,
so that scoring a table applies exactly the steps used in training. Rows
with a null feature get a null prediction and are counted, never dropped.

Families:

* ``linear``, ``ridge``: MLlib ``LinearRegression`` (normal equations).
* ``decision_tree``: one unbootstrapped tree with square-root feature subsets.
* ``random_forest``: MLlib forests.
* ``gradient_boosting``: boosted trees on distributed histograms (``boosted_trees``).
* ``linear_svr``: squared epsilon-insensitive loss with both weight and
  intercept penalised; fitted by generalised Newton steps, each one
  distributed aggregate of the Gram matrix over the rows beyond epsilon.
* ``neural_network``: a ReLU network trained with Adam. Each epoch every
  task trains a copy on its own rows in mini-batches; the copies are
  averaged on the driver (parameter averaging), so only weights move.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.stats import regression_metric_aggs
from farelens.operators.boosted_trees import boosted_column, fit_boosted_trees
from farelens.operators.features import LABEL, ScalerModel, fit_scaler

MLLIB_FAMILIES = ("linear", "ridge", "decision_tree", "random_forest")
FAMILIES = MLLIB_FAMILIES + ("gradient_boosting", "linear_svr", "neural_network")

# Default settings of each family.
DEFAULT_PARAMS: dict[str, dict] = {
    "linear": {"fit_intercept": True},
    "ridge": {"alpha": 1.0},
    "decision_tree": {"max_depth": 8, "min_leaf": 1000, "max_features": "sqrt"},
    "random_forest": {"n_trees": 20, "max_depth": 10, "min_leaf": 100, "sample_rate": 0.01, "max_features": "all"},
    "gradient_boosting": {"rounds": 100, "max_depth": 5, "learning_rate": 0.1, "min_leaf": 50},
    "linear_svr": {"C": 1.0, "epsilon": 0.1},
    "neural_network": {"hidden": [32], "learning_rate": 0.001, "epochs": 10, "batch_size": 16384, "validation_share": 0.1},
}
SEED = 42
# Training rows per task worth spreading a small training set for.
ROWS_PER_TASK = 100_000


@dataclass
class ModelSpec:
    family: str
    params: dict = field(default_factory=dict)

    def resolved(self) -> dict:
        out = dict(DEFAULT_PARAMS[self.family])
        out.update(self.params)
        return out


def _assembled(df: DataFrame, features: list[str], invalid: str) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid=invalid).transform(df)


def all_present(features: list[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return cond


def _label_variance(df: DataFrame, label: str, weight: str | None) -> tuple[float, float]:
    w = F.col(weight) if weight else F.lit(1.0)
    row = df.agg(F.sum(w).alias("n"), (F.sum(w * F.col(label)) / F.sum(w)).alias("m"),
                 (F.sum(w * F.col(label) * F.col(label)) / F.sum(w)).alias("m2")).first()
    var = max((row["m2"] or 0.0) - (row["m"] or 0.0) ** 2, 0.0)
    return float(row["n"] or 0.0), var


def _mllib_estimator(family: str, p: dict, label: str, weight: str | None, train: DataFrame):
    common = {"featuresCol": "_features", "labelCol": label, "predictionCol": "_pred"}
    if family == "linear":
        est = LinearRegression(fitIntercept=bool(p["fit_intercept"]), regParam=0.0, solver="auto", **common)
    elif family == "ridge":
        # Ridge minimises |y - Xw|^2 + alpha |w|^2 over unscaled features. MLlib's
        # objective is 1/(2n) |y - Xw|^2 + regParam/2 |w|^2 with the label scaled
        # by its std, so the same minimiser needs regParam = alpha * std(y) / n.
        n, var = _label_variance(train, label, weight)
        reg = float(p["alpha"]) * (var**0.5) / n if n > 0 and var > 0 else 0.0
        est = LinearRegression(fitIntercept=True, regParam=reg, elasticNetParam=0.0, standardization=False,
                               solver="normal", **common)
    elif family == "decision_tree":
        est = RandomForestRegressor(numTrees=1, bootstrap=False, subsamplingRate=1.0, maxDepth=int(p["max_depth"]),
                                    minInstancesPerNode=int(p["min_leaf"]), featureSubsetStrategy=str(p["max_features"]),
                                    seed=SEED, **common)
    elif family == "random_forest":
        est = RandomForestRegressor(numTrees=int(p["n_trees"]), maxDepth=int(p["max_depth"]),
                                    minInstancesPerNode=int(p["min_leaf"]), subsamplingRate=float(p["sample_rate"]),
                                    featureSubsetStrategy=str(p["max_features"]), seed=SEED, **common)
    else:
        raise ValueError(family)
    if weight:
        est = est.setWeightCol(weight)
    return est


_MLLIB_LOADERS = {
    "linear": LinearRegressionModel,
    "ridge": LinearRegressionModel,
    "decision_tree": RandomForestRegressionModel,
    "random_forest": RandomForestRegressionModel,
}


def sum_arrays(df: DataFrame, column: str, weight: str | None = None) -> np.ndarray:
    """Element-wise sum over rows of an array column (optionally times a weight column).

    The sum runs on the executors as a grouped aggregate keyed by array
    position, so the driver receives one number per position, not one
    array per task.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    parts = df.select(F.posexplode(column).alias("pos", "v"), w.alias("w"))
    rows = parts.groupBy("pos").agg(F.sum(F.col("v") * F.col("w")).alias("s")).collect()
    out = np.zeros(len(rows))
    for r in rows:
        out[r["pos"]] = r["s"]
    return out


# ----------------------------------------------------------------------------- linear SVR


def _partition_gram(features: list[str], label: str, weight: str | None, theta: np.ndarray, eps: float):
    """Per-task sums for one Newton step: Gram matrix and gradient over rows beyond epsilon."""
    k = len(features) + 1

    def run(batches):
        h = np.zeros((k, k))
        g = np.zeros(k)
        loss = 0.0
        for pdf in batches:
            x = np.column_stack([pdf[features].to_numpy(dtype=float), np.ones(len(pdf))])
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            r = y - x @ theta
            excess = np.abs(r) - eps
            act = excess > 0
            if act.any():
                xa, wa = x[act], w[act]
                h += (xa * wa[:, None]).T @ xa
                g += ((wa * excess[act] * np.sign(r[act]))[:, None] * xa).sum(axis=0)
                loss += float((wa * excess[act] ** 2).sum())
        yield pd.DataFrame({"h": [h.ravel().tolist()], "g": [g.tolist()], "loss": [loss]})

    return run


def fit_linear_svr(df: DataFrame, features: list[str], label: str, weight: str | None, C: float, epsilon: float,
                   max_iter: int = 50, tol: float = 1e-8) -> np.ndarray:
    """Minimise 0.5 (|w|^2 + b^2) + C sum w_i max(0, |y_i - w.x_i - b| - eps)^2 by Newton steps.

    Each step is one pass: every task returns its Gram matrix and gradient
    sums (k x k numbers), which the driver adds and solves.
    """
    k = len(features) + 1
    theta = np.zeros(k)
    cols = list(features) + [label] + ([weight] if weight else [])
    data = df.select(*cols)
    prev = None
    for _ in range(max_iter):
        parts = data.mapInPandas(
            _partition_gram(list(features), label, weight, theta, epsilon), "h array<double>, g array<double>, loss double"
        )
        # One array holds the task's Gram matrix, gradient and loss; executors add them up.
        sums = sum_arrays(parts.select(F.concat("h", "g", F.array("loss")).alias("a")), "a")
        h = np.eye(k) + 2 * C * sums[: k * k].reshape(k, k)
        g = theta - 2 * C * sums[k * k : k * k + k]
        obj = 0.5 * float(theta @ theta) + C * float(sums[-1])
        step = np.linalg.solve(h, g)
        theta = theta - step
        if np.max(np.abs(step)) < tol or (prev is not None and abs(prev - obj) <= tol * max(1.0, abs(obj))):
            break
        prev = obj
    return theta


# ----------------------------------------------------------------------------- neural network


def _init_layers(sizes: list[int], seed: int) -> list[np.ndarray]:
    rnd = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (a + b))
        params.append(rnd.uniform(-bound, bound, size=(a, b)))
        params.append(np.zeros(b))
    return params


def mlp_forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def _mlp_grads(params, x, y, w):
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    out = acts[-1][:, 0]
    delta = ((out - y) * w / max(w.sum(), 1e-12))[:, None]
    grads = [None] * len(params)
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return grads


def batches_of(frames: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of all frames in batches of ``size``; the last one may be smaller."""
    held, rows = [], 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= size:
            every = pd.concat(held)
            whole = rows - rows % size
            for start in range(0, whole, size):
                yield every.iloc[start : start + size]
            held, rows = [every.iloc[whole:]], rows - whole
    if rows:
        yield pd.concat(held)


def _train_epoch(features, label, weight, params_flat, shapes, state, lr, batch):
    def unflatten(v):
        out, pos = [], 0
        for s in shapes:
            size = int(np.prod(s))
            out.append(np.array(v[pos : pos + size]).reshape(s))
            pos += size
        return out

    def run(batches):
        params = unflatten(params_flat)
        m = unflatten(state[0])
        v = unflatten(state[1])
        t = state[2]
        rows = 0
        for pdf in batches_of(batches, batch):
            x = pdf[features].to_numpy(dtype=float)
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            t += 1
            for i, g in enumerate(_mlp_grads(params, x, y, w)):
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                mh = m[i] / (1 - 0.9**t)
                vh = v[i] / (1 - 0.999**t)
                params[i] = params[i] - lr * mh / (np.sqrt(vh) + 1e-8)
            rows += len(pdf)
        if rows:
            flat = np.concatenate([p.ravel() for p in params])
            yield pd.DataFrame({"w": [flat.tolist()], "rows": [rows]})

    return run


def fit_mlp(df: DataFrame, features: list[str], label: str, weight: str | None, p: dict) -> dict:
    """Train the network by per-task Adam epochs and parameter averaging; keep the best validation epoch."""
    sizes = [len(features)] + [int(h) for h in p["hidden"]] + [1]
    params = _init_layers(sizes, SEED)
    shapes = [x.shape for x in params]
    flat = np.concatenate([x.ravel() for x in params])
    cols = list(features) + [label] + ([weight] if weight else [])
    data = df.select(*cols, F.xxhash64(F.lit(SEED), *[F.col(c) for c in cols]).alias("_h"))
    cut = int(-(2**63) + float(p["validation_share"]) * 2.0**64)
    train = data.where(F.col("_h") >= F.lit(cut)).drop("_h")
    valid = data.where(F.col("_h") < F.lit(cut)).drop("_h")
    best, best_loss, since = flat, None, 0
    zeros = [0.0] * len(flat)
    for _ in range(int(p["epochs"])):
        state = (zeros, zeros, 0)
        parts = train.mapInPandas(
            _train_epoch(list(features), label, weight, flat.tolist(), shapes, state, float(p["learning_rate"]),
                         int(p["batch_size"])),
            "w array<double>, rows bigint",
        )
        # Row-weighted average of the tasks' copies, summed on the executors.
        avg = sum_arrays(parts.select(F.concat("w", F.array(F.lit(1.0))).alias("a"), F.col("rows").cast("double").alias("r")), "a", "r")
        total = avg[-1]
        if total <= 0:
            break
        flat = avg[:-1] / total
        model = {"sizes": sizes, "weights": flat.tolist(), "shapes": [list(s) for s in shapes]}
        loss = valid.select(((mlp_column(model, features) - F.col(label)) ** 2).alias("e")).agg(F.avg("e")).first()[0]
        if loss is None or best_loss is None or loss < best_loss - 1e-4:
            best, best_loss, since = flat, loss, 0
        else:
            since += 1
            if since >= 2:
                break
    return {"sizes": sizes, "weights": best.tolist(), "shapes": [list(s) for s in shapes]}


def mlp_column(model: dict, features: list[str]) -> Column:
    """Vectorised network prediction as an Arrow-batched pandas UDF."""
    shapes = [tuple(s) for s in model["shapes"]]
    flat = np.array(model["weights"])
    params, pos = [], 0
    for s in shapes:
        size = int(np.prod(s))
        params.append(flat[pos : pos + size].reshape(s))
        pos += size

    @F.pandas_udf(T.DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(mlp_forward(params, x))

    return predict(*[F.col(f).cast("double") for f in features])


# ----------------------------------------------------------------------------- fitted model


class FareModel:
    """Scaler, feature list and fitted regressor of one model family."""

    def __init__(self, spec: ModelSpec, features: list[str], scaler: ScalerModel | None, fitted):
        self.spec = spec
        self.features = list(features)
        self.scaler = scaler
        self.fitted = fitted

    @property
    def family(self) -> str:
        return self.spec.family

    def _raw_prediction(self, df: DataFrame) -> DataFrame:
        fam = self.spec.family
        if fam in MLLIB_FAMILIES:
            out = self.fitted.transform(_assembled(df, self.features, "keep"))
            return out.drop("_features").withColumnRenamed("_pred", "_raw")
        if fam == "linear_svr":
            theta = self.fitted
            expr = F.lit(float(theta[-1]))
            for f, w in zip(self.features, theta[:-1]):
                expr = expr + F.lit(float(w)) * F.col(f)
            return df.withColumn("_raw", expr)
        if fam == "gradient_boosting":
            return df.withColumn("_raw", boosted_column(self.fitted, self.features))
        if fam == "neural_network":
            return df.withColumn("_raw", mlp_column(self.fitted, self.features))
        raise ValueError(fam)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Scale, predict, and null out predictions of rows with a missing feature."""
        scaled = self.scaler.transform(df) if self.scaler else df
        out = self._raw_prediction(scaled)
        return out.withColumn(output, F.when(all_present(self.features), F.col("_raw"))).drop("_raw")

    def predict_complete(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Scale and predict the rows that have every feature, and leave out all others.

        They are left out before the regressor runs. A filter on the prediction would make Spark run it twice a row.
        """
        scaled = self.scaler.transform(df) if self.scaler else df
        return self._raw_prediction(scaled.where(all_present(self.features))).withColumn(output, F.col("_raw")).drop("_raw")

    def predict_beside(self, df: DataFrame, output: str) -> DataFrame:
        """Add the prediction and leave every column of ``df`` as it was, so that other models can follow."""
        row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
        return self.transform(df.select(row, *self.features), output).select("_row.*", output)

    def importances(self) -> list[tuple[str, float]]:
        """Impurity importance for tree families, absolute coefficient for linear ones."""
        fam = self.spec.family
        if fam == "gradient_boosting":
            vals = self.fitted["importances"]
        elif fam in ("decision_tree", "random_forest"):
            vals = self.fitted.featureImportances.toArray()
        elif fam in ("linear", "ridge"):
            vals = np.abs(self.fitted.coefficients.toArray())
        elif fam == "linear_svr":
            vals = np.abs(np.asarray(self.fitted[:-1]))
        else:
            first = np.array(self.fitted["weights"][: len(self.features) * self.fitted["sizes"][1]])
            vals = np.abs(first.reshape(len(self.features), -1)).sum(axis=1)
        return list(zip(self.features, [float(v) for v in vals]))

    def coefficients(self) -> list[tuple[str, float]]:
        fam = self.spec.family
        if fam in ("linear", "ridge"):
            coefs = [float(v) for v in self.fitted.coefficients.toArray()]
            return list(zip(self.features, coefs)) + [("(intercept)", float(self.fitted.intercept))]
        if fam == "linear_svr":
            return list(zip(self.features, [float(v) for v in self.fitted[:-1]])) + [("(intercept)", float(self.fitted[-1]))]
        raise ValueError(f"{fam} has no coefficients")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"family": self.spec.family, "params": self.spec.params, "features": self.features,
                "scaled": self.scaler is not None}
        fam = self.spec.family
        if fam in MLLIB_FAMILIES:
            self.fitted.write().overwrite().save(os.path.join(path, "model"))
        elif fam == "linear_svr":
            meta["theta"] = [float(v) for v in self.fitted]
        elif fam == "gradient_boosting":
            trees = [(i, json.dumps(t)) for i, t in enumerate(self.fitted["trees"])]
            spark.createDataFrame(trees, "round int, tree string").write.mode("overwrite").parquet(os.path.join(path, "model"))
            meta["boosting"] = {k: v for k, v in self.fitted.items() if k != "trees"}
        else:
            meta["network"] = self.fitted
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "meta")
        )
        if self.scaler is not None:
            self.scaler.save(spark, os.path.join(path, "scaler"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FareModel":
        meta = json.loads(spark.read.parquet(os.path.join(path, "meta")).first()["meta"])
        fam = meta["family"]
        if fam in MLLIB_FAMILIES:
            fitted = _MLLIB_LOADERS[fam].load(os.path.join(path, "model"))
        elif fam == "linear_svr":
            fitted = np.array(meta["theta"])
        elif fam == "gradient_boosting":
            trees = spark.read.parquet(os.path.join(path, "model")).orderBy("round").collect()
            fitted = meta["boosting"] | {"trees": [json.loads(t["tree"]) for t in trees]}
        else:
            fitted = meta["network"]
        scaler = ScalerModel.load(spark, os.path.join(path, "scaler")) if meta["scaled"] else None
        return cls(ModelSpec(fam, meta["params"]), meta["features"], scaler, fitted)


def compare_models(models: dict[str, FareModel], rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Errors of several models in one pass: model, n, rmse, mae and mape (percent, labels of 1 or more).

    All models score the same rows: those with a label and every feature that any of the models uses.
    """
    features = list(dict.fromkeys(f for m in models.values() for f in m.features))
    scored = rows.where(all_present(features) & F.col(label).isNotNull()).select(label, *features)
    for name, model in models.items():
        scored = model.predict_beside(scored, f"by {name}")
    each = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"by {name}").alias("prediction")) for name in models])
    return scored.select(label, F.inline(each)).groupBy("model").agg(*regression_metric_aggs(label, "prediction", None))


def fit_model(
    spec: ModelSpec,
    train: DataFrame,
    features: list[str],
    label: str = LABEL,
    weight: str | None = None,
    scale_columns: list[str] | None = None,
    scaler: ScalerModel | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> FareModel:
    """Fit a family on rows with every feature and the label present.

    The scaler is fitted on the same rows, unweighted, unless one is given;
    ``scale_columns`` lists the columns it standardises (none when empty).
    """
    features = list(features)
    rows = train.where(all_present(features) & F.col(label).isNotNull())
    if scaler is None and scale_columns:
        scaler = fit_scaler(rows, [c for c in scale_columns if c in features])
    data = scaler.transform(rows) if scaler else rows
    p = spec.resolved()
    fam = spec.family
    if fam in MLLIB_FAMILIES:
        est = _mllib_estimator(fam, p, label, weight, data)
        cols = [label] + ([weight] if weight else [])
        vectors = _assembled(data, features, "skip").select("_features", *cols).persist(StorageLevel.MEMORY_AND_DISK)
        rows = vectors.count()
        # The number of tasks follows from the rows alone, so that the same data give the
        # same trees on any cluster.
        target = max(1, -(-rows // rows_per_task))
        if vectors.rdd.getNumPartitions() != target:
            spread = vectors.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
            spread.count()
            vectors.unpersist()
            vectors = spread
        try:
            fitted = est.fit(vectors)
        finally:
            vectors.unpersist()
    elif fam == "linear_svr":
        fitted = fit_linear_svr(data, features, label, weight, float(p["C"]), float(p["epsilon"]))
    elif fam == "gradient_boosting":
        fitted = fit_boosted_trees(data, features, label, weight, int(p["rounds"]), int(p["max_depth"]), int(p["min_leaf"]),
                                   float(p["learning_rate"]), float(p.get("l2", 0.0)), SEED)
    elif fam == "neural_network":
        fitted = fit_mlp(data, features, label, weight, p)
    else:
        raise ValueError(f"unknown family {fam}")
    return FareModel(spec, features, scaler, fitted)
