"""Training jobs: features, labels, thresholds, sampling, the classifier and its evaluation.

The training slice is the last seven days of valid readings up to ``as_of``;
features and thresholds are computed on that slice only (they depend on it).
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.scoring import as_datetime, temperature_score, ts_literal
from faultscope.operators import features as feat
from faultscope.operators import labels as lab
from faultscope.operators import metrics, model, outcomes, sampling, selection, smote
from faultscope.plans.common import AS_OF, valid_slice
from faultscope.schema import SENSORS
from faultscope.session import cut_lineage, run_folder, stored, stored_meanwhile
from faultscope.sources.readings import has_infinite_sensor
from faultscope.sources.tables import table_path

TRAIN_DAYS = 7.0
SLICE_COLUMNS = ["reading_id", "f_device", "f_time", "f_err_code", "f_run_signal", "f_alarm", *SENSORS]


def training_slice(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float | None = TRAIN_DAYS) -> DataFrame:
    """Valid readings of the last ``days`` up to ``as_of`` (None: all history) with the label inputs."""
    if days is None:
        return valid_slice(spark, data_dir, SLICE_COLUMNS)
    return valid_slice(spark, data_dir, SLICE_COLUMNS, days=days, as_of=as_of)


def _labelled_rows(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float | None = TRAIN_DAYS):
    changes = lab.with_changes(training_slice(spark, data_dir, as_of, days))
    thresholds = lab.collect_thresholds(lab.label_thresholds(changes))
    rules = lab.rule_columns(thresholds)
    return changes.select("*", *[rules[k].alias(k) for k in rules]), thresholds


def fault_labels(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rule flags and the fault label of every reading of the training slice."""
    rows, _ = _labelled_rows(spark, data_dir, as_of)
    return rows.select("reading_id", "f_device", "by_error", "by_alarm", "by_level", "by_change", "is_fault")


def label_thresholds(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The six exact fleet-wide percentile thresholds of the training slice."""
    return lab.label_thresholds(lab.with_changes(training_slice(spark, data_dir, as_of)))


def label_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six thresholds, approximately, over all valid readings (no time filter)."""
    return lab.label_thresholds_approx(lab.with_changes(training_slice(spark, data_dir, days=None)))


def fault_source_counts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Readings flagged by each rule, total faults and fault rate of the training slice."""
    return lab.fault_source_counts(fault_labels(spark, data_dir, as_of))


def class_balance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Readings per class with the training and oversampling guards."""
    return lab.class_balance(fault_labels(spark, data_dir, as_of))


def engineer_features(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The 29-feature table of the training slice (devices with an infinite sensor left out)."""
    out = feat.engineer_features(training_slice(spark, data_dir, as_of))
    return out.drop(*[f"{s}_change_raw" for s in SENSORS])


def labelled_features_frame(spark: SparkSession, data_dir: str, as_of=AS_OF, days: float = TRAIN_DAYS,
                            devices=None, row_limit: int | None = None) -> DataFrame:
    """reading_id, f_device, f_time, features (29 values in model order) and is_fault.

    ``devices`` (one ID, a list or a one-column DataFrame) and ``row_limit``
    (the newest N readings of the slice) narrow the slice before features and
    thresholds are computed, since both depend on the slice; by default the
    whole slice is used.
    """
    slice_df = selection.filter_devices(training_slice(spark, data_dir, as_of, days), devices)
    if row_limit:
        slice_df = slice_df.orderBy(F.col("f_time").desc(), F.col("reading_id").desc()).limit(int(row_limit))
    # Thresholds and features read the slice six times; stored, its copies are dropped once.
    slice_df = stored(slice_df)
    thresholds = lab.collect_thresholds(lab.label_thresholds(lab.with_changes(slice_df)))
    feats = feat.engineer_features(slice_df, keep=["f_err_code", "f_alarm"])
    rules = lab.rule_columns(thresholds, "f_temp_change_raw", "f_amp_change_raw")
    return feats.select("reading_id", "f_device", "f_time", feat.feature_vector(feats), rules["is_fault"].alias("is_fault"))


def labelled_features(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The training input: the 29 features as one array and the fault label, per reading."""
    return labelled_features_frame(spark, data_dir, as_of).select("reading_id", "features", "is_fault")


def sensor_rolling_stats_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-reading rolling mean and deviation of every sensor over each device's whole history."""
    return feat.rolling_sensor_stats(valid_slice(spark, data_dir, ["reading_id", "f_device", "f_time", *SENSORS]))


def stratified_split(spark: SparkSession, data_dir: str, as_of=AS_OF, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the training slice's labels, keeping each class's share."""
    labels = fault_labels(spark, data_dir, as_of).select("reading_id", "is_fault")
    return sampling.stratified_split(labels, "is_fault", test_share, seed).select("reading_id", "is_fault", "split")


def stratified_folds(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded assignment of the training slice's readings to k class-stratified folds."""
    labels = fault_labels(spark, data_dir, as_of).select("reading_id", "is_fault")
    return sampling.stratified_folds(labels, "is_fault", k, seed).select("reading_id", "is_fault", "fold")


def smote_oversample(spark: SparkSession, data_dir: str, as_of=AS_OF, seed: int = 42) -> DataFrame:
    """The training features with synthetic fault rows added until faults equal non-faults.

    The labelled features are stored first: oversampling reads them
    several times (class counts, candidates, parents).
    """
    rows = stored(labelled_features_frame(spark, data_dir, as_of).select("reading_id", "features", "is_fault"))
    return smote.oversample(rows, seed=seed)


def _standin_scored_labels(spark, data_dir, as_of):
    rows, _ = _labelled_rows(spark, data_dir, as_of)
    return rows.select("reading_id", "is_fault", temperature_score().alias("fault_probability"))


def roc_auc(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact AUC of the temperature score against the rule labels of the training slice."""
    return metrics.roc_auc(_standin_scored_labels(spark, data_dir, as_of))


def classification_report(spark: SparkSession, data_dir: str, as_of=AS_OF, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall and F1 of the temperature score at 0.5 against the rule labels."""
    scored = _standin_scored_labels(spark, data_dir, as_of).withColumn(
        "predicted", (F.col("fault_probability") >= F.lit(threshold)).cast("int")
    )
    return metrics.classification_report(scored)


# -- the classifier ------------------------------------------------------------

class TrainingRefused(ValueError):
    """Too few faults or a single class: no model is trained or saved."""


def check_trainable(labelled: DataFrame) -> dict:
    balance = {r["is_fault"]: r["row_count"] for r in lab.class_balance(labelled).collect()}
    if balance.get(1, 0) < lab.MIN_FAULTS or balance.get(0, 0) < 1:
        raise TrainingRefused(f"training needs >= {lab.MIN_FAULTS} faults and both classes, got {balance}")
    return balance


def evaluate(scored: DataFrame) -> dict:
    """Hold-out AUC and classification report of scored rows (``is_fault``, ``fault_probability``)."""
    auc = metrics.roc_auc(scored).first()
    report = metrics.classification_report(
        scored.withColumn("predicted", (F.col("fault_probability") >= 0.5).cast("int"))
    ).collect()
    return {"auc": auc["auc"], "report": [r.asDict() for r in report]}


def _fold_result(folded: DataFrame, fold: int, params: dict | None):
    train = folded.filter(F.col("fold") != fold)
    test = folded.filter(F.col("fold") == fold)
    fitted = model.fit(train, params, in_place=True)
    r = metrics.roc_auc(fitted.probability(test)).first()
    return (fold, r["positives"] + r["negatives"], r["positives"], r["auc"])


def cross_validate(labelled: DataFrame, k: int = 5, seed: int = 42, params: dict | None = None,
                   parallelism: int = 5) -> DataFrame:
    """Refit on k-1 class-stratified folds and score the held-out fold, for each fold.

    Returns fold, n_rows, positives and auc (NULL when the fold holds one
    class). Like MLlib's ``CrossValidator(parallelism=...)``, fold fits are
    submitted from ``parallelism`` threads, so the scheduler overlaps the
    many small jobs of each boosted-tree fit. Rows that have a ``fold`` already keep it.
    """
    spark = labelled.sparkSession
    folded = labelled if "fold" in labelled.columns else stored(sampling.stratified_folds(labelled, "is_fault", k, seed))
    # All fits read the same rows in the same places, so these are shuffled once.
    folded = model.placed(folded.select("features", "is_fault", "fold"), rows_per_partition=model.ROWS_PER_SHARED_PARTITION)
    folded = folded.withColumn("features", model.as_vector(folded, "features")).persist()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(lambda f: _fold_result(folded, f, params), range(1, k + 1)))
    folded.unpersist()
    return spark.createDataFrame(sorted(rows), "fold int, n_rows bigint, positives bigint, auc double")


def cross_validation_summary(folds: DataFrame) -> DataFrame:
    """Mean, population standard deviation, min and max of the non-null fold AUCs."""
    return folds.agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"),
        F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"),
    )


def _oversampled(train: DataFrame, seed: int, keep=stored) -> DataFrame:
    """``train`` with synthetic faults; ``keep`` stores these, since a fit reads its rows more than once."""
    synthetic = keep(smote.oversample(train, seed=seed).filter("synthetic").select(*train.columns))
    return train.unionByName(synthetic)


_TRAINED: dict = {}


def train_model(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    days: float = TRAIN_DAYS,
    model_dir: str | None = None,
    params: dict | None = None,
    oversample: bool = True,
    folds: int = 5,
    seed: int = 42,
    devices=None,
    row_limit: int | None = None,
) -> dict:
    """Train, evaluate, cross-validate and save the fault model; returns where and how well.

    Steps: labelled features of the slice (stored, since several jobs
    read them); refusal with under 5 faults or one class; a seeded
    class-stratified 20% hold-out; SMOTE on the other 80% when both classes
    have 5 rows; the boosted-tree fit; hold-out AUC and per-class report;
    k-fold cross-validation on the labelled slice (not oversampled); model
    folder with feature order and importances (CSV with header), plus the
    metrics as JSON. The tables of rows are removed once all fits are done.
    """
    labelled = labelled_features_frame(spark, data_dir, as_of, days, devices, row_limit)
    with ExitStack() as tables:
        keep = lambda rows: tables.enter_context(stored_meanwhile(rows))
        with stored_meanwhile(labelled.select("reading_id", "features", "is_fault")) as labelled:
            balance = check_trainable(labelled)
            dealt = keep(sampling.split_and_folds(labelled, "is_fault", 0.2, max(folds or 1, 1), seed))
        train = dealt.filter(F.col("split") == "train").drop("split", "fold")
        test = dealt.filter(F.col("split") == "test").drop("split", "fold")
        # Oversampling shuffles the most; it ends before the fits place their rows.
        if oversample and min(balance.values()) >= lab.MIN_FAULTS:
            train = _oversampled(train, seed, keep)
        # The hold-out fit and the cross-validation fits are independent; run them side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            cv_job = pool.submit(cross_validate, dealt.drop("split"), folds, seed, params) if folds and folds > 1 else None
            fitted = model.fit(train, params)
            holdout = evaluate(fitted.probability(test))
            cv = cv_job.result() if cv_job is not None else None
    model_dir = model_dir or run_folder(spark, "fault-model")
    fitted.save(model_dir)
    summary = {"class_balance": balance, "holdout": holdout}
    if cv is not None:
        cv = cut_lineage(cv)
        summary["cross_validation"] = [r.asDict() for r in cv.collect()]
        summary["cross_validation_summary"] = cross_validation_summary(cv).first().asDict()
    spark.createDataFrame([(json.dumps(summary, default=str),)], "metrics string").coalesce(1).write.text(
        os.path.join(model_dir, "metrics")
    )
    return {"model_dir": model_dir, "model": fitted, "metrics": summary, "cross_validation": cv}


def trained_model(spark: SparkSession, data_dir: str, as_of=AS_OF, **kwargs) -> dict:
    """The model of :func:`train_model` for these inputs, trained once per process and state of the readings.

    Files added to the readings or written anew lead to another training.
    """
    stored = spark.read.parquet(table_path(data_dir, "readings"))
    state = stored.agg(F.count("*"), F.max("_metadata.file_modification_time")).first()
    key = (data_dir, *map(str, state), str(as_of), json.dumps(kwargs, sort_keys=True, default=str))
    if key not in _TRAINED:
        _TRAINED[key] = train_model(spark, data_dir, as_of, **kwargs)
    return _TRAINED[key]


def train_fault_model(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Train the fault model on seven days of labelled readings; returns its feature importances."""
    trained = trained_model(spark, data_dir, as_of)
    return model.saved_importances(spark, trained["model_dir"])


def cross_validate_model(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Five-fold class-stratified cross-validation of the model settings on the labelled slice.

    Cross-validation is one step of training, so this returns the folds of
    the (once per process) trained model.
    """
    return trained_model(spark, data_dir, as_of)["cross_validation"]


def feature_importance(spark: SparkSession, data_dir: str, as_of=AS_OF, top: int | None = 10) -> DataFrame:
    """The ten most important features of the saved model."""
    trained = trained_model(spark, data_dir, as_of)
    return model.feature_importance(model.saved_importances(spark, trained["model_dir"]), top)


# -- evaluation over time --------------------------------------------------------

def weekly_labelled_features(spark: SparkSession, data_dir: str, as_of=AS_OF, weeks: int = 8) -> DataFrame:
    """week (1 to ``weeks``), reading_id, features and is_fault of the readings before ``as_of``.

    Each week's rows are those of :func:`labelled_features_frame` with that week as the slice. Features restart and
    thresholds are taken per week, but all weeks are computed in one pass, keyed by the week.
    """
    end = as_datetime(as_of)
    start = end - timedelta(weeks=weeks)
    rows = valid_slice(spark, data_dir, SLICE_COLUMNS, start=start, end=end).filter(F.col("f_time") < ts_literal(end))
    week = F.floor(F.timestamp_diff("SECOND", ts_literal(start), F.col("f_time")) / (7 * 86_400)) + 1
    rows = rows.withColumn("week", week.cast("int")).withColumn("series", F.struct("week", "f_device"))
    feats = stored(feat.engineer_features(rows, exclude_infinite=False, keep=["week", "f_err_code", "f_alarm"], key="series"))
    changes = feats.select("week", "f_temp", "f_amp", "f_rate", F.col("f_temp_change_raw").alias("f_temp_change"),
                           F.col("f_amp_change_raw").alias("f_amp_change"))
    thresholds = lab.label_thresholds(changes, by=["week"])
    rules = lab.rule_columns({name: F.col(name) for name in lab.THRESHOLD_NAMES}, "f_temp_change_raw", "f_amp_change_raw")
    unusable = feats.filter(has_infinite_sensor()).select("series").distinct()
    # One row of thresholds for each week.
    return feats.join(unusable, "series", "left_anti").join(F.broadcast(thresholds), "week").select(
        "week", "reading_id", feat.feature_vector(feats), rules["is_fault"].alias("is_fault"))


def _next_week_result(labelled: DataFrame, week: int, params: dict | None) -> tuple[float | None, float, float]:
    """AUC, precision and recall on ``week`` of a model that knows the week before."""
    fitted = model.fit(labelled.filter(F.col("week") == week - 1), params, rows_per_partition=model.ROWS_PER_SHARED_PARTITION)
    scored = cut_lineage(fitted.probability(labelled.filter(F.col("week") == week)).select("is_fault", "fault_probability"))
    return metrics.roc_auc(scored).first()["auc"], *_precision_recall(scored)


def backtest_fault_model(spark: SparkSession, data_dir: str, as_of=AS_OF, weeks: int = 8, params: dict | None = None,
                         parallelism: int = 4) -> DataFrame:
    """Train the fault model on each week, score the next one, and report how well it still finds faults.

    One row for each week but the first: week_start, rows and faults of the training week and of the tested one, and
    AUC, precision and recall at 0.5. A week with too few faults or one class trains no model, which leaves the three
    NULL; AUC is also NULL if the tested week holds one class. As in cross-validation, no class is oversampled.
    """
    labelled = stored(weekly_labelled_features(spark, data_dir, as_of, weeks), by=["week"])
    counted = labelled.groupBy("week").agg(F.count("*").alias("n"), F.sum("is_fault").alias("faults")).collect()
    sizes = {r["week"]: (r["n"], r["faults"]) for r in counted}

    def tested(week: int) -> tuple:
        (rows, faults), (test_rows, test_faults) = sizes.get(week - 1, (0, 0)), sizes.get(week, (0, 0))
        trainable = lab.MIN_FAULTS <= faults < rows
        found = _next_week_result(labelled, week, params) if trainable else (None, None, None)
        start = as_datetime(as_of) - timedelta(weeks=weeks + 1 - week)
        return (start.date(), rows, faults, test_rows, test_faults, *found)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(tested, range(2, weeks + 1)))
    return spark.createDataFrame(rows, "week_start date, train_rows bigint, train_faults bigint, test_rows bigint, "
                                       "test_faults bigint, auc double, precision double, recall double")


def _precision_recall(scored: DataFrame) -> tuple[float, float]:
    """Precision and recall of faults at probability 0.5; 0 without a denominator."""
    fault, found = F.col("is_fault") == 1, F.col("fault_probability") >= 0.5
    hits = scored.agg(F.count_if(fault & found).alias("hits"), F.count_if(found).alias("found"), F.count_if(fault).alias("faults")).first()
    return hits["hits"] / max(1, hits["found"]), hits["hits"] / max(1, hits["faults"])


def refresh_fault_model(spark: SparkSession, data_dir: str, as_of=AS_OF, store: str | None = None,
                        params: dict | None = None, seed: int = 42) -> DataFrame:
    """Retrain on the newest week, and use the new model only if it finds that week's faults better.

    The current model knows the week before. Both are judged on a fifth of the newest week, which neither has seen. A
    week with too few faults or a single class gives no model. ``store`` (a new run folder by default) is what scoring
    jobs take as ``model_dir``: a better new model is put in use there. If the current one stays, the store is left
    as it is, or gets the current model if it has none. Returns one row for each of the two models.
    """
    end = as_datetime(as_of)
    weeks = {name: stored(labelled_features_frame(spark, data_dir, upto).select("reading_id", "features", "is_fault"))
             for name, upto in (("current", end - timedelta(days=TRAIN_DAYS)), ("new", end))}
    sizes = {name: week.agg(F.count("*").alias("n"), F.count_if(F.col("is_fault") == 1).alias("faults")).first()
             for name, week in weeks.items()}
    split = stored(sampling.stratified_split(weeks["new"], "is_fault", 0.2, seed))
    test = split.filter(F.col("split") == "test")
    weeks["new"] = split.filter(F.col("split") == "train")

    def judged(name: str):
        if not lab.MIN_FAULTS <= sizes[name]["faults"] < sizes[name]["n"]:
            return None, None
        fitted = model.fit(weeks[name], params)
        return fitted, metrics.roc_auc(fitted.probability(test)).first()["auc"]

    with ThreadPoolExecutor(max_workers=2) as pool:
        (current, current_auc), (new, new_auc) = pool.map(judged, ("current", "new"))
    better = new is not None and (current is None or (new_auc is not None and new_auc > current_auc))
    store = store or run_folder(spark, "fault-models")
    chosen = new if better else current
    if chosen is not None and (better or model.model_in_use(spark, store) is None):
        model.put_in_use(spark, store, chosen)
    held_out = test.count()
    rows = [("current", *sizes["current"], held_out, current_auc, current is not None and not better),
            ("new", *sizes["new"], held_out, new_auc, better)]
    return spark.createDataFrame(rows, "model string, week_rows bigint, week_faults bigint, test_rows bigint, auc double, in_use boolean")


# -- forecasts -------------------------------------------------------------------

def _forecast_rows(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """Features and ``is_fault`` (a fault report within the next day) of the ranges ``train`` and ``test``.

    Features restart in each range and never look ahead. The ranges lie a day apart, so no label of the training range
    depends on a reading of the tested one.
    """
    end = as_datetime(as_of)
    before = lambda days: ts_literal(end - timedelta(days=days))
    rows = valid_slice(spark, data_dir, SLICE_COLUMNS, start=end - timedelta(days=16), end=end)
    # A report at r lies in (t, t + 24 h] for the readings at t in [r - 24 h, r).
    ahead = rows.filter(outcomes.is_fault_report()).select(
        F.col("f_device").alias("device_id"), (F.col("f_time") - F.expr("INTERVAL '24' HOUR")).alias("start"), F.lit(True).alias("label"))
    part = (F.when((F.col("f_time") >= before(16)) & (F.col("f_time") < before(9)), "train")
            .when((F.col("f_time") >= before(8)) & (F.col("f_time") < before(1)), "test"))
    usable = rows.withColumn("part", part).filter(F.col("part").isNotNull() & ~has_infinite_sensor())
    feats = feat.engineer_features(usable.withColumn("series", F.struct("part", "f_device")), keep=["part"], key="series", to_date=True)
    feats = feats.select("part", "reading_id", F.col("f_device").alias("device_id"), F.col("f_time").alias("event_time"), feat.feature_vector(feats))
    return outcomes.with_covering_spans(feats, ahead).select(
        "part", "reading_id", F.col("device_id").alias("f_device"), F.col("event_time").alias("f_time"), "features",
        (F.size("covered_by") > 0).cast("int").alias("is_fault"))


def forecast_faults(spark: SparkSession, data_dir: str, as_of=AS_OF, model_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Forecast fault reports a day ahead, beside what really followed.

    A model learns from a week of readings whose next day is known, and scores a later week. Readings with an infinite
    sensor count as reports only. The model is saved in ``model_dir`` (a new run folder by default), with AUC,
    precision and recall over the scored week as JSON in ``metrics``. With too few readings before a fault, or a single
    class, nothing is trained or saved and the probabilities are NULL.
    """
    rows = stored(_forecast_rows(spark, data_dir, as_of), by=["part"])
    train, test = (rows.filter(F.col("part") == part) for part in ("train", "test"))
    try:
        check_trainable(train)
    except TrainingRefused:
        scored = test.withColumn("fault_probability", F.lit(None).cast("double"))
    else:
        fitted = model.fit(train, params)
        scored = stored(fitted.probability(test).drop("features"))
        model_dir = fitted.save(model_dir or run_folder(spark, "forecast-model"))
        precision, recall = _precision_recall(scored)
        found = {"auc": metrics.roc_auc(scored).first()["auc"], "precision": precision, "recall": recall}
        spark.createDataFrame([(json.dumps(found),)], "metrics string").coalesce(1).write.text(os.path.join(model_dir, "metrics"))
    return scored.select("reading_id", "f_device", "f_time", F.col("is_fault").alias("fault_ahead"), "fault_probability")
