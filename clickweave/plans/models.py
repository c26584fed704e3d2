"""Model jobs: train, score, explain, persist and log click models."""

from __future__ import annotations

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave import codes, days
from clickweave.operators import actions, daily, encoding, metrics, models, samples, sampling
from clickweave.plans import features as feat
from clickweave.plans.samples import labelled
from clickweave.session import job_dir, materialize, run_dir
from clickweave.sources import storage, tables


def model_frame(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, seed: int = 11) -> DataFrame:
    """The day's labelled samples with model features and a train/test split, cut from its lineage.

    The frame is stored in the shared folder: it feeds several passes of the
    estimator, and a lost executor then recomputes from the stored copy
    instead of re-running the joins.
    """
    frame = models.training_frame(labelled(spark, root, day), tables.load(spark, root, "item_features"), day)
    return materialize(models.split_frame(frame, seed), "model-frame")


def log_runs(spark: SparkSession, kind: str, rows: list[tuple], log: str | None = None) -> DataFrame:
    """Append rows to the run log, which all runs share unless ``log`` names another folder; returns them."""
    new = spark.createDataFrame(rows, models.RUN_LOG_SCHEMA)
    storage.append_partition(new.coalesce(1), log or job_dir(spark, "run_log"), {"kind": models.KIND_NUMBER[kind]})
    return new


def _train_and_score(spark: SparkSession, root: str, kind: str, day: int, folder: str | None,
                     log: bool) -> DataFrame:
    folder = folder or run_dir(spark, f"{kind}_models")
    frame = model_frame(spark, root, day)
    train = frame.where(F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    model = models.fit(train, kind)
    path = models.save_model(model, folder, kind)
    if kind in ("logistic", "linear"):
        last = model.stages[-1]
        terms = models.importances(model) + [("intercept", float(last.intercept))]
        spark.createDataFrame(terms, "term string, value double").write.mode("overwrite").parquet(
            f"{path}_coefficients")
    loaded = models.load_model(path)
    scored = models.score(loaded, test, kind)
    if log:
        written = materialize(scored, "scores")
        err = metrics.rmse(written).first()["rmse"]
        auc = metrics.roc_auc(written).first()["auc"]
        params = {p.name: v for p, v in model.stages[-1].extractParamMap().items()
                  if p.name in ("maxIter", "maxDepth", "stepSize", "minInfoGain", "subsamplingRate", "regParam",
                                "elasticNetParam")}
        row = models.run_row(kind, day, path.rsplit("/", 1)[-1], err, auc, params, models.importances(model))
        log_runs(spark, kind, [row])
        return written
    return scored


def train_logistic(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, folder: str | None = None) -> DataFrame:
    """Fit an L1 logistic click model on 70% of the day's samples and score the rest."""
    return _train_and_score(spark, root, "logistic", day, folder, log=False)


def train_linear(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, folder: str | None = None) -> DataFrame:
    """Fit a lasso regression on the 0/1 click label and score held-out rows."""
    return _train_and_score(spark, root, "linear", day, folder, log=False)


def train_gbt(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, folder: str | None = None) -> DataFrame:
    """Fit boosted regression trees, score held-out rows, save the model and append a run-log row."""
    return _train_and_score(spark, root, "gbt", day, folder, log=True)


def explain_model(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY) -> DataFrame:
    """Each feature's share of the boosted-tree click model's split gain."""
    frame = model_frame(spark, root, day)
    model = models.fit(frame.where(F.col("split") == "train"), "gbt")
    return spark.createDataFrame(models.importances(model), "feature string, importance double")


DEFAULT_GRID = {"maxDepth": [3, 4], "stepSize": [0.05, 0.1]}


def layout_frame(spark: SparkSession, root: str, day: int) -> tuple[DataFrame, dict[str, encoding.Layout]]:
    """Samples encoded in every full layout, with one train/test split for all, stored."""
    rows, layouts = feat.layout_samples(spark, root, day)
    split = sampling.split_column(("user_id", "item_id", "hour"), (0.7, 0.3), ("train", "test"), 11, salt="layout-split")
    return materialize(rows.withColumn("split", split), "layout-frame"), layouts


def _fit_layout(frame: DataFrame, layout: encoding.Layout, name: str, day: int, kind: str, params: dict, folder: str,
                suffix: str) -> tuple[tuple, float | None]:
    """Fit one model on a layout's vectors, save it with its feature names, and measure it on the held-out rows.

    Returns its run-log row and the error of predicting the training mean.
    """
    rows = frame.select("user_id", "item_id", F.col("label").cast("double").alias("label"), F.col(name).alias("features"), "split")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    mean = train.agg(F.avg("label")).first()[0]
    if mean is None or test.isEmpty():
        return models.run_row(kind, day, "", None, None, params | {"layout": name}, []), None
    model = models.fit(train, kind, None, **params)
    path = models.save_model(model, folder, kind, suffix)
    encoding.feature_names(frame.sparkSession, layout).write.parquet(f"{path}_features")
    scored = materialize(models.score(model, test, kind), "scores")
    error, base = metrics.rmse(scored).first()["rmse"], metrics.rmse(scored.withColumn("score", F.lit(mean))).first()["rmse"]
    auc = metrics.within_user_auc(scored).first()["auc"]
    found = models.importances(model, layout.names())
    return models.run_row(kind, day, path.rsplit("/", 1)[-1], error, auc, params | {"layout": name}, found), base


def run_experiment(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, kind: str = "gbt", grid: dict | None = None,
                   layout: str = "scaled", folder: str | None = None, log: str | None = None) -> DataFrame:
    """For each parameter set: fit on 70% of the samples, score 30%, and log error and within-user AUC.

    Samples are encoded in a full ``layout`` (scaled or vocabulary).  Models are
    saved with their feature names.  Returns the rows this experiment adds to the run log.
    """
    grid = grid or DEFAULT_GRID
    folder = folder or run_dir(spark, f"{kind}_experiment")
    frame, layouts = layout_frame(spark, root, day)
    est = models.estimator(kind)
    builder = ParamGridBuilder()
    for name in sorted(grid):
        builder = builder.addGrid(est.getParam(name), list(grid[name]))
    sets = [{p.name: v for p, v in param_map.items()} for param_map in builder.build()]
    return log_runs(spark, kind, [_fit_layout(frame, layouts[layout], layout, day, kind, params, folder, f"_{run}")[0]
                                  for run, params in enumerate(sets)], log)


def compare_feature_layouts(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, kind: str = "gbt",
                            folder: str | None = None, log: str | None = None) -> DataFrame:
    """Fit the same model on two full feature layouts of the same samples and compare them on the same held-out rows.

    Errors stand beside that of predicting the training mean.  Each model is saved with its feature names and logged.
    """
    folder = folder or run_dir(spark, "layout_comparison")
    frame, layouts = layout_frame(spark, root, day)
    sizes = frame.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test")).first()
    runs = {name: _fit_layout(frame, x, name, day, kind, {}, folder, f"_{name}") for name, x in layouts.items()}
    log_runs(spark, kind, [row for row, _ in runs.values()], log)
    return spark.createDataFrame(
        [(name, layouts[name].width, *sizes, row[3], base, row[4]) for name, (row, base) in runs.items()],
        "layout string, width int, train_rows long, test_rows long, rmse double, base_rmse double, auc double")


def backtest_click_model(spark: SparkSession, root: str, first_day: int = 20240311, last_day: int = 20240317, kind: str = "gbt",
                         folder: str | None = None, log: str | None = None) -> DataFrame:
    """Refit the click model for each day on all days before it and score that day, as production would have done.

    One row per day but the first, with the error of predicting the training mean
    beside the model's own.  Measures are null where a day has nothing to train on
    or to score.  Each model is saved and each day logged.
    """
    folder = folder or run_dir(spark, f"{kind}_backtest")
    run_days = [first_day]
    while run_days[-1] < last_day:
        run_days.append(days.shift(run_days[-1], 1))
    log_rows = daily.enrich_days(tables.load(spark, root, "raw_actions"), tables.load(spark, root, "users"), run_days,
                                 (codes.CLICK, codes.LABEL_EXPOSURE), ("user_id", "item_id", "hour_key", "action", "platform", "ext_info", "age"))
    labelled_days = samples.label_samples(materialize(log_rows, "enriched-days"), by=("day",))
    frame = materialize(models.training_frame(labelled_days, tables.load(spark, root, "item_features"), None), "backtest-frame")
    sizes = dict(frame.groupBy("day").count().collect())
    out, runs = [], []
    for day in run_days[1:]:
        known, asked = sum(n for d, n in sizes.items() if d < day), sizes.get(day, 0)
        if not known or not asked:
            out.append((day, known, asked, None, None, None))
            runs.append(models.run_row(kind, day, "", None, None, {}, []))
            continue
        train = frame.where(F.col("day") < day)
        model = models.fit(train, kind)
        path = models.save_model(model, folder, kind, f"_{day}")
        scored = materialize(models.score(model, frame.where(F.col("day") == day), kind), "scores")
        error, auc = metrics.rmse(scored).first()["rmse"], metrics.roc_auc(scored).first()["auc"]
        mean = train.agg(F.avg("label")).first()[0]
        out.append((day, known, asked, error, metrics.rmse(scored.withColumn("score", F.lit(mean))).first()["rmse"], auc))
        runs.append(models.run_row(kind, day, path.rsplit("/", 1)[-1], error, auc, {}, models.importances(model)))
    log_runs(spark, kind, runs, log)
    return spark.createDataFrame(out, "day long, train_rows long, test_rows long, rmse double, base_rmse double, auc double")


def rerank_served_articles(spark: SparkSession, root: str, day: int = codes.DEFAULT_DAY, folder: str | None = None) -> DataFrame:
    """Rank the articles served to each reader on the day after ``day`` by the click chance that ``day``'s model predicts.

    The model is fitted on all samples of ``day``, saved, and loaded again for scoring.
    """
    items = tables.load(spark, root, "item_features")
    train = materialize(models.training_frame(labelled(spark, root, day), items, day), "model-frame")
    path = models.save_model(models.fit(train, "gbt"), folder or run_dir(spark, "serving_models"), "gbt")
    served_on = days.shift(day, 1)
    readers = actions.valid_users(tables.scan_month_snapshot(tables.load(spark, root, "users"), served_on))
    served = tables.scan_day_hours(tables.load(spark, root, "ranker_scores"), served_on)
    scored = models.score(models.load_model(path), models.serving_frame(served, readers, items, served_on), "gbt", ("user_id", "content_id", "hour"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "content_id")
    return scored.select("user_id", "content_id", F.col("hour").cast("int").alias("hour"), "score", F.row_number().over(order).alias("rank"))
