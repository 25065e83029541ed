"""Model jobs: fit each family, compare them, cross-validate, score trips and price quotes.

Models are trained on engineered features of clean train trips with a
positive label; the scaler is fitted on those rows. Test rows are test trips
with a non-null label and every feature present. Fitted models are stored in
the versioned model store under the session's working root.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.stats import regression_metric_aggs
from farelens.operators import evaluation as ev
from farelens.operators import features as ft
from farelens.operators import models as md
from farelens.operators.sampling import sample_exact
from farelens.plans.features import FeatureContext
from farelens.plans.inputs import CLEAN_TRAIN_SQL, clean_train_trips, tables, test_trips
from farelens.session import work_root
from farelens.sources.store import VersionedStore
from farelens.sources.tables import PICKUP, TripTables


class ModelingContext:
    """Feature tables and the model store for one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: TripTables = tables(spark, folder)
        self.features = FeatureContext(self.tables)
        self.store = VersionedStore(spark, name="models")
        self.key = hashlib.sha1((folder if "://" in folder else os.path.abspath(folder)).encode()).hexdigest()[:10]
        self._cache: dict[str, DataFrame] = {}

    def materialized(self, name: str, build) -> DataFrame:
        """A table built once per context and checkpointed to the shared checkpoint folder.

        Model fits read their input many times; the checkpoint keeps them from
        recomputing the de-duplication shuffle and lookups on every pass, and
        cuts the lineage so a lost executor only costs a re-read.
        """
        if name not in self._cache:
            work_root(self.spark)
            self._cache[name] = build().checkpoint(eager=True)
        return self._cache[name]

    def model_columns(self, trips: DataFrame) -> DataFrame:
        """The trips with label and engineered, unscaled features, without the zone attributes these are made from."""
        added = [c for c in (ft.LABEL, *ft.ENGINEERED_FEATURES) if c not in trips.columns]
        return self.features.engineered(trips).select(*trips.columns, *added)

    def reference_rows(self) -> DataFrame:
        """Engineered, unscaled features of clean train trips, whatever their label."""
        return self.materialized("reference", lambda: self.model_columns(clean_train_trips(self.tables)))

    def train_rows(self) -> DataFrame:
        """The reference rows that models are fitted on: those with a positive label."""
        return self.reference_rows().where(F.col(ft.LABEL) > 0)

    def test_rows(self) -> DataFrame:
        """Engineered, unscaled features of test trips with a non-null label and every feature."""
        def build():
            rows = self.model_columns(test_trips(self.tables))
            return rows.where(F.col(ft.LABEL).isNotNull() & md.all_present(list(ft.ENGINEERED_FEATURES)))

        return self.materialized("test", build)

    def fit(self, spec: md.ModelSpec, features=ft.ENGINEERED_FEATURES, train: DataFrame | None = None,
            weight: str | None = None) -> md.FareModel:
        train = self.train_rows() if train is None else train
        return md.fit_model(spec, train, list(features), ft.LABEL, weight, scale_columns=list(ft.SCALED_FEATURES))

    def stored(self, name: str, build) -> md.FareModel:
        """The latest stored model of ``name`` for this folder, fitting and storing it on first use."""
        full = f"{name}-{self.key}"
        path = self.store.latest_path(full)
        if path is None:
            model = build()
            _, path = self.store.save_model(full, model)
        return md.FareModel.load(self.spark, path)


def test_metrics(model: md.FareModel, test: DataFrame, name: str) -> DataFrame:
    """n_test, rmse, mae and mape (labels >= 1), 4 decimals, of a model on test rows."""
    m = model.predict_complete(test).agg(*regression_metric_aggs(ft.LABEL, "prediction", 4))
    return m.select(F.lit(name).alias("model"), F.col("n").alias("n_test"), "rmse", "mae", "mape")


# Default frozen model of the monitoring jobs: boosted trees with default settings.
FROZEN_SPEC = md.ModelSpec("gradient_boosting", {})


def frozen_model(mc: ModelingContext) -> md.FareModel:
    """The frozen reference model (boosted trees on engineered features), fitted once per folder."""
    return mc.stored("frozen_gradient_boosting", lambda: mc.fit(FROZEN_SPEC))


def _coefficient_rows(spark, model: md.FareModel, n_rows: int, fit_intercept: bool = True) -> DataFrame:
    rows = model.coefficients()
    if not fit_intercept:
        rows = [(f, c if f != "(intercept)" else 0.0) for f, c in rows]
    return spark.createDataFrame([(f, float(c), n_rows) for f, c in rows], "feature string, coefficient double, n_rows bigint")


def _labelled_clean(mc: ModelingContext) -> DataFrame:
    return ft.with_label(clean_train_trips(mc.tables)).where(F.col(ft.LABEL) > 0)


def fit_linear_fare_model(spark: SparkSession, folder: str, features=("trip_distance",), fit_intercept: bool = True) -> DataFrame:
    """Least-squares coefficients of the fare on raw numeric features; the model is stored and reloaded."""
    mc = ModelingContext(spark, folder)
    rows = _labelled_clean(mc).where(md.all_present(list(features)))
    model = md.fit_model(md.ModelSpec("linear", {"fit_intercept": fit_intercept}), rows, list(features))
    _, path = mc.store.save_model(f"linear-{mc.key}", model)
    reloaded = md.FareModel.load(spark, path)
    return _coefficient_rows(spark, reloaded, rows.count(), fit_intercept)


FIT_LINEAR_FARE_MODEL_SQL = CLEAN_TRAIN_SQL + """,
r AS (SELECT trip_distance AS x, total_amount - tip_amount AS y FROM clean_train
      WHERE total_amount - tip_amount > 0 AND trip_distance IS NOT NULL)
SELECT 'trip_distance' AS feature, regr_slope(y, x) AS coefficient, count(*) AS n_rows FROM r
UNION ALL
SELECT '(intercept)', regr_intercept(y, x), count(*) FROM r"""


def fit_ridge_fare_model(spark: SparkSession, folder: str, features=("trip_distance",), alpha: float = 1.0) -> DataFrame:
    """L2-penalised least squares of the fare on raw features, intercept unpenalised."""
    mc = ModelingContext(spark, folder)
    rows = _labelled_clean(mc).where(md.all_present(list(features)))
    model = md.fit_model(md.ModelSpec("ridge", {"alpha": alpha}), rows, list(features))
    return _coefficient_rows(spark, model, rows.count())


FIT_RIDGE_FARE_MODEL_SQL = CLEAN_TRAIN_SQL + """,
r AS (SELECT trip_distance AS x, total_amount - tip_amount AS y FROM clean_train
      WHERE total_amount - tip_amount > 0 AND trip_distance IS NOT NULL),
s AS (SELECT avg(x) AS mx, avg(y) AS my, count(*) AS n FROM r),
c AS (SELECT sum((x - mx) * (y - my)) / (sum((x - mx) * (x - mx)) + 1.0) AS slope, any_value(mx) AS mx,
             any_value(my) AS my, any_value(n) AS n FROM r, s)
SELECT 'trip_distance' AS feature, slope AS coefficient, n AS n_rows FROM c
UNION ALL
SELECT '(intercept)', my - slope * mx, n FROM c"""


def _fit_and_test(spark: SparkSession, folder: str, family: str, name: str, params: dict | None = None) -> DataFrame:
    mc = ModelingContext(spark, folder)
    model = mc.fit(md.ModelSpec(family, params or {}))
    mc.store.save_model(f"{name}-{mc.key}", model)
    return test_metrics(model, mc.test_rows(), name)


def fit_decision_tree_fare(spark: SparkSession, folder: str) -> DataFrame:
    """A depth-8 regression tree (leaf >= 1000, square-root feature subsets) and its test quality."""
    return _fit_and_test(spark, folder, "decision_tree", "decision_tree")


def fit_random_forest_fare(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-tree forest (depth 10, leaf >= 100, 1% of rows per tree) and its test quality."""
    return _fit_and_test(spark, folder, "random_forest", "random_forest")


def fit_boosted_trees_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 5, rate 0.1, leaf >= 50) and their test quality."""
    return _fit_and_test(spark, folder, "gradient_boosting", "gradient_boosting")


def fit_linear_svr_fare(spark: SparkSession, folder: str, features=("trip_distance",), C: float = 1.0, epsilon: float = 0.1) -> DataFrame:
    """Linear support-vector regression coefficients on standardised features."""
    mc = ModelingContext(spark, folder)
    train = mc.train_rows()
    scaler = ft.fit_scaler(train, ft.SCALED_FEATURES)
    model = md.fit_model(md.ModelSpec("linear_svr", {"C": C, "epsilon": epsilon}), train, list(features), scaler=scaler)
    return spark.createDataFrame(model.coefficients(), "feature string, coefficient double")


def fit_mlp_fare(spark: SparkSession, folder: str, nn_limit: int = 1_000_000, hidden=(32,)) -> DataFrame:
    """A ReLU network (Adam, early stopping) on engineered features, at most ``nn_limit`` sampled rows."""
    mc = ModelingContext(spark, folder)
    train = sample_exact(mc.train_rows(), nn_limit, md.SEED)
    model = mc.fit(md.ModelSpec("neural_network", {"hidden": list(hidden)}), train=train)
    n_train = train.count()
    m = test_metrics(model, mc.test_rows(), "neural_network")
    return m.select("model", F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "rmse", "mae", "mape")


# The six default families compared by the candidate leaderboard.
CANDIDATES = ("linear", "decision_tree", "random_forest", "gradient_boosting", "linear_svr", "neural_network")


def leaderboard(mc: ModelingContext, features=ft.ENGINEERED_FEATURES, train: DataFrame | None = None,
                test: DataFrame | None = None, save: bool = True, prefix: str = "candidate",
                nn_limit: int | None = None, svm_limit: int | None = None) -> DataFrame:
    """Fit every default family, score the test rows, and rank by MAE.

    ``nn_limit`` and ``svm_limit`` optionally train the network and the
    support-vector model on a seeded sample of at most that many rows.
    """
    train = mc.train_rows() if train is None else train
    test = mc.test_rows() if test is None else test
    scale = [c for c in ft.SCALED_FEATURES if c in features]
    scaler = ft.fit_scaler(train, scale)
    limits = {"neural_network": nn_limit, "linear_svr": svm_limit}
    parts = []
    for fam in CANDIDATES:
        rows = sample_exact(train, limits[fam], md.SEED) if limits.get(fam) else train
        model = md.fit_model(md.ModelSpec(fam, {}), rows, list(features), scaler=scaler)
        if save:
            mc.store.save_model(f"{prefix}_{fam}-{mc.key}", model)
        parts.append(test_metrics(model, test, fam))
    board = parts[0]
    for p in parts[1:]:
        board = board.unionByName(p)
    rows = board.collect()
    board = mc.spark.createDataFrame(rows, board.schema)
    return ev.leaderboard(board.select("model", "rmse", "mae", "mape"))


def champion_name(board: DataFrame) -> str:
    return ev.select_champion(board).first()["model"]


def train_candidate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the six default families on engineered train features and rank them by test MAE."""
    mc = ModelingContext(spark, folder)
    board = leaderboard(mc)
    out = os.path.join(mc.store.root, f"leaderboard-{mc.key}")
    board.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "board"))
    mc.spark.createDataFrame([(champion_name(board),)], "champion string").write.mode("overwrite").parquet(
        os.path.join(out, "champion")
    )
    return board


def feature_set_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Each family's test MAE with baseline against engineered features, as the percent gain."""
    mc = ModelingContext(spark, folder)
    engineered = leaderboard(mc, save=False)
    base_train = mc.train_rows()
    base_test = mc.test_rows()
    baseline = leaderboard(mc, ft.BASELINE_FEATURES, base_train, base_test, save=False)
    joined = baseline.select("model", F.col("mae").alias("baseline_mae")).join(
        engineered.select("model", F.col("mae").alias("engineered_mae")), "model", "inner"
    )
    gain = F.round(F.lit(100.0) * (F.col("baseline_mae") - F.col("engineered_mae")) / F.col("baseline_mae"), 1)
    return joined.select("model", "baseline_mae", "engineered_mae", gain.alias("gain_pct"))


def score_table(model: md.FareModel, trips_features: DataFrame) -> DataFrame:
    out = model.transform(trips_features)
    return out.select("trip_id", F.col(ft.LABEL).alias("label"), "prediction")


def score_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction per test trip from the stored frozen model; unscored rows are counted and kept."""
    mc = ModelingContext(spark, folder)
    model = frozen_model(mc)
    rows = mc.features.engineered(test_trips(mc.tables))
    # A trip stays without a prediction exactly when it lacks a feature, so they are counted without predicting.
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~md.all_present(model.features)).alias("unscored"))
    counts.write.mode("overwrite").parquet(os.path.join(mc.store.root, f"score_report-{mc.key}"))
    return score_table(model, rows)


# Monday 2026-06-01 00:00: the reference week used to place quote requests in time.
QUOTE_WEEK_START = "2026-06-01 00:00:00"


def quote_features(mc: ModelingContext, requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Turn quote requests into trip-like rows: a pickup time in the reference week and a validity flag."""
    d = F.col("day_of_week")
    h = F.col("pickup_hour")
    valid = (
        F.col("PULocationID").between(1, 265) & F.col("DOLocationID").between(1, 265)
        & h.between(0, 23) & d.between(0, 6) & F.col("trip_distance").isNotNull() & (F.col("trip_distance") >= 0)
    )
    start = F.lit(QUOTE_WEEK_START).cast("timestamp_ntz")
    pickup = F.timestamp_add("HOUR", h, F.timestamp_add("DAY", d, start))
    rows = (requests.dropDuplicates(["request_id"]) if dedupe else requests).select(
        F.col("request_id").alias("trip_id"),
        F.when(valid, pickup).alias(PICKUP),
        "trip_distance", "PULocationID", "DOLocationID",
        F.lit(None).cast("double").alias("total_amount"), F.lit(None).cast("double").alias("tip_amount"),
        valid.alias("_valid"),
    )
    return mc.features.engineered(rows)


def price_quotes(model: md.FareModel, features: DataFrame, floor: float = 3.0) -> DataFrame:
    scored = model.transform(features)
    quote = F.when(F.col("_valid") & F.col("prediction").isNotNull(), F.greatest(F.col("prediction"), F.lit(floor)))
    return scored.select(F.col("trip_id").alias("request_id"), quote.alias("quote"))


def quote_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Price each distinct quote request with the stored frozen model, floored at three dollars."""
    mc = ModelingContext(spark, folder)
    return price_quotes(frozen_model(mc), quote_features(mc, mc.tables.quote_requests()))


def model_feature_importance(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """The twenty largest importances of the frozen model, rank 1 the largest."""
    mc = ModelingContext(spark, folder)
    model = frozen_model(mc)
    df = spark.createDataFrame(model.importances(), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n).select("rank", "feature", "importance")


def permutation_importance(spark: SparkSession, folder: str, n_rows: int = 5000, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean and std of the R-squared drop when each feature is shuffled among the validation rows.

    All (feature, repeat) shuffles are scored in one job: rows are exploded
    per shuffle, each shuffle ranks rows by a seeded hash to pick a donor
    row, and the donor's value replaces the feature before scoring.
    """
    mc = ModelingContext(spark, folder)
    model = frozen_model(mc)
    feats = list(model.features)
    # The validation rows are a fixed, small set: the first n_rows test rows by trip_id.
    def build():
        rows = mc.test_rows().orderBy("trip_id").limit(n_rows)
        return rows.withColumn("_r", F.row_number().over(Window.orderBy("trip_id")) - 1).select("_r", ft.LABEL, *feats)

    base = mc.materialized("permutation_rows", build)
    shuffles = F.array(*[F.struct(F.lit(f).alias("_f"), F.lit(s).alias("_s")) for f in feats for s in range(repeats)])
    exploded = base.select("*", F.inline(shuffles))
    pos = F.row_number().over(Window.partitionBy("_f", "_s").orderBy(F.xxhash64(F.lit(seed), "_f", "_s", "_r"))) - 1
    exploded = exploded.withColumn("_pos", pos)
    donors = base.select(F.col("_r").alias("_pos"), F.array(*[F.col(f).cast("double") for f in feats]).alias("_vals"))
    joined = exploded.join(donors, "_pos", "inner")
    idx = {f: i + 1 for i, f in enumerate(feats)}
    fidx = F.element_at(F.create_map(*[x for f, i in idx.items() for x in (F.lit(f), F.lit(i))]), F.col("_f"))
    donor_val = F.element_at(F.col("_vals"), fidx)
    swapped = joined.select(
        "_f", "_s", ft.LABEL,
        *[F.when(F.col("_f") == f, donor_val).otherwise(F.col(f).cast("double")).alias(f) for f in feats],
    )
    scored = model.transform(swapped)
    mean_y = base.agg(F.avg(ft.LABEL)).first()[0]
    sst = base.agg(F.sum((F.col(ft.LABEL) - F.lit(mean_y)) ** 2)).first()[0]
    base_pred = model.transform(base)
    sse0 = base_pred.agg(F.sum((F.col(ft.LABEL) - F.col("prediction")) ** 2)).first()[0]
    r2_before = 1.0 - sse0 / sst if sst else 0.0
    drops = scored.groupBy("_f", "_s").agg(
        (F.lit(r2_before) - (F.lit(1.0) - F.sum((F.col(ft.LABEL) - F.col("prediction")) ** 2) / F.lit(sst))).alias("drop")
    )
    out = drops.groupBy(F.col("_f").alias("feature")).agg(
        F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std")
    )
    w = Window.orderBy(F.desc("importance_mean"), "feature")
    return out.withColumn("rank", F.row_number().over(w))
