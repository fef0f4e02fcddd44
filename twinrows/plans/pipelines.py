"""End-to-end jobs: synthesis, evaluation, comparison and request serving."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinrows.functions.columns import QUALITY_THRESHOLDS, RETENTION_THRESHOLDS, clean_missing, col, grade, joint_verdict
from twinrows.operators import classify as C
from twinrows.operators import density as D
from twinrows.operators import metadata as M
from twinrows.operators import profile as P
from twinrows.operators import quality as Q
from twinrows.operators import split as SP
from twinrows.operators.synthesizer import CopulaSynthesizer
from twinrows.operators.typed_tables import TableSynthesizer
from twinrows.schemas import LABEL, SAMPLE, SHARED_COLUMNS, with_field
from twinrows.sources import read_csv_table, read_table, write_csv_table, write_table

log = logging.getLogger(__name__)

# ------------------------------------------------------------------ synthesis


@dataclass
class SynthesisResult:
    sample: DataFrame
    class_profile: DataFrame
    imbalance: DataFrame
    metadata: DataFrame
    sample_profile: DataFrame
    preview: DataFrame
    model: TableSynthesizer


def label_override(spark: SparkSession, label: str = LABEL) -> DataFrame:
    """An override row that makes the label categorical."""
    return spark.createDataFrame([(label, "categorical", "label")], "column_name string, sdtype string, role string").withColumn(
        "updated_at", F.current_timestamp().cast("timestamp_ntz")
    )


def run_synthesis(spark: SparkSession, real: DataFrame, n: int = 50_000, seed: int = 42, out_dir: str = "", holdout: DataFrame | None = None) -> SynthesisResult:
    """Profile, type, fit, save, sample and write a synthetic table under ``out_dir``.

    ``out_dir/model`` holds the saved synthesizer and ``out_dir/synthetic``
    the sampled rows (replaced on every run, so a rerun after a stop
    rewrites the same output). Pass ``holdout`` (rows kept out of fitting,
    for example a test split) to avoid leaking evaluation rows into the model.
    """
    cleaned = clean_missing(real)
    fit_rows = cleaned if holdout is None else cleaned.join(holdout.select("txn_id").distinct(), "txn_id", "left_anti")
    class_profile = P.class_distribution(cleaned)
    imbalance = P.imbalance_summary(cleaned)
    metadata = M.detect_metadata(cleaned.select(*[col(c) for c in SHARED_COLUMNS]), label_override(spark))
    model = TableSynthesizer(label=LABEL, seed=seed).fit(fit_rows.select(*[col(c) for c in SHARED_COLUMNS]))
    model.save(spark, f"{out_dir}/model")
    model = TableSynthesizer.load(spark, f"{out_dir}/model")
    write_table(model.sample(spark, n), f"{out_dir}/synthetic")
    sample = read_table(spark, f"{out_dir}/synthetic", SAMPLE)
    result = SynthesisResult(sample, class_profile, imbalance, metadata, P.class_distribution(sample), P.preview(sample, "synth_id", 5), model)
    return _materialise(result, ["class_profile", "imbalance", "sample_profile", "preview"])


def _materialise(result, fields: list[str]):
    """Compute and cache the small report tables of a result, so each step is done once."""
    for name in fields:
        table = getattr(result, name).cache()
        table.count()
        setattr(result, name, table)
    return result


def sample_in_batches(spark: SparkSession, model: CopulaSynthesizer, n: int, out_dir: str, batch_rows: int = 100_000, max_batches: int | None = None) -> DataFrame:
    """Write an n-row sample as batches of synth_id ranges, resuming after a stop.

    Each batch is written to its own folder and then recorded in
    ``out_dir/_log`` (one JSON line file per committed batch). A restart reads
    the log and skips committed batches; a batch that was half written is
    overwritten. Rows depend only on (seed, synth_id), so the result equals
    one uninterrupted sample. ``max_batches`` stops after that many new
    batches (used to simulate a stop).
    """
    base = out_dir.rstrip("/")
    committed = _committed_batches(spark, f"{base}/_log", n, batch_rows, model.seed)
    done = 0
    for start in range(0, n, batch_rows):
        stop = min(start + batch_rows, n)
        if start in committed:
            continue
        if max_batches is not None and done >= max_batches:
            break
        write_table(model.sample_range(spark, n, start, stop), f"{base}/rows/batch={start:012d}")
        entry = json.dumps({"start": start, "stop": stop, "n": n, "batch_rows": batch_rows, "seed": model.seed})
        spark.createDataFrame([(entry,)], "entry string").coalesce(1).write.mode("overwrite").text(f"{base}/_log/batch={start:012d}")
        done += 1
    return read_table(spark, f"{base}/rows", with_field(SAMPLE, "batch", "long")).drop("batch")


def synthesize_table(spark: SparkSession, df: DataFrame, n: int, keys: Sequence[str] = (), label: str | None = None, seed: int = 42) -> DataFrame:
    """n synthetic rows with the columns and types of ``df``, its keys left out; every column is modelled by its detected type."""
    return TableSynthesizer(keys=keys, label=label, seed=seed).fit(df).sample(spark, n)


def saved_synthesizer(spark: SparkSession, path: str, real: DataFrame, seed: int) -> CopulaSynthesizer:
    """The model saved at ``path``; fitted on the real rows and saved there if there is none yet."""
    try:
        model = CopulaSynthesizer.load(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        CopulaSynthesizer(seed=seed).fit(real).save(spark, path)
        model = CopulaSynthesizer.load(spark, path)
    if model.seed != seed:
        raise ValueError(f"{path} holds a model with another seed")
    return model


def _committed_batches(spark: SparkSession, log_dir: str, n: int, batch_rows: int, seed: int) -> set[int]:
    try:
        entries = [json.loads(r[0]) for r in spark.read.text(log_dir).collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    for e in entries:
        if (e["n"], e["batch_rows"], e["seed"]) != (n, batch_rows, seed):
            raise ValueError(f"{log_dir} belongs to a different sample (n, batch size or seed differ)")
    return {int(e["start"]) for e in entries}


def committed_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The commit log of a batched sample as rows (start, stop)."""
    raw = spark.read.text(f"{out_dir.rstrip('/')}/_log")
    parsed = raw.select(F.from_json("value", "start long, stop long, n long, batch_rows long, seed long").alias("e"))
    return parsed.select("e.start", "e.stop").orderBy("start")


def serve_sample_requests(spark: SparkSession, real: DataFrame, requests: DataFrame, runs: DataFrame, out_dir: str, default_seed: int = 42) -> DataFrame:
    """Serve queued conditional sampling requests; write the rows with their request_id.

    A request is rejected (no rows, no error) when its run is not a finished
    run, when its amount range is empty, or when no real row has the wanted
    class and a non-NULL Amount within the bounds. One scan of the real table
    checks every request at once.
    """
    reqs = requests.join(runs.select("run_id", "status", "random_state"), "run_id", "left").orderBy("request_id").collect()
    cleaned = clean_missing(real)
    checks = []
    for i, r in enumerate(reqs):
        cond = col("Amount").isNotNull()
        if r["class_label"] is not None:
            cond = cond & (col(LABEL) == F.lit(int(r["class_label"])))
        if r["amount_min"] is not None:
            cond = cond & (col("Amount") >= F.lit(float(r["amount_min"])))
        if r["amount_max"] is not None:
            cond = cond & (col("Amount") <= F.lit(float(r["amount_max"])))
        checks.append(F.count_if(cond).alias(f"hit{i}"))
    counts = cleaned.agg(*checks).collect()[0] if checks else {}
    model = CopulaSynthesizer(seed=default_seed).fit(cleaned)
    outcomes, parts = [], []
    for i, r in enumerate(reqs):
        empty = r["amount_min"] is not None and r["amount_max"] is not None and r["amount_min"] > r["amount_max"]
        ok = r["status"] == "finished" and not empty and counts[f"hit{i}"] > 0
        n = int(r["num_rows"]) if ok else 0
        outcomes.append((int(r["request_id"]), int(r["run_id"]), "done" if ok else "rejected", n))
        if not ok or n == 0:
            continue
        seed = ((r["random_state"] if r["random_state"] is not None else default_seed) * 1_000_003 + int(r["request_id"])) % (1 << 62)
        label = int(r["class_label"]) if r["class_label"] is not None else None
        if r["amount_min"] is not None or r["amount_max"] is not None:
            rows = model.sample_between(spark, "Amount", r["amount_min"], r["amount_max"], n, label, seed)
        elif label is not None:
            rows = model.sample_conditions(spark, {label: n}, seed=seed)
        else:
            rows = model.sample_range(spark, n, 0, n, seed=seed)
        parts.append(rows.withColumn("request_id", F.lit(int(r["request_id"])).cast("long")))
    rows = spark.createDataFrame([], with_field(model.output_schema(), "request_id", "long"))
    for part in parts:
        rows = rows.unionByName(part)
    write_table(rows, f"{out_dir.rstrip('/')}/rows", partition_by=["request_id"])
    return spark.createDataFrame(outcomes, "request_id long, run_id long, status string, n_rows long").orderBy("request_id")


def import_csv(spark: SparkSession, path: str, schema: StructType, out_dir: str) -> DataFrame:
    """Store headed CSV files as a Parquet table under ``out_dir``, so that they are parsed only once; report its size."""
    write_table(clean_missing(read_csv_table(spark, path, schema)), out_dir)
    table = read_table(spark, out_dir, schema)
    log.info("imported %d rows and %d columns from %s", table.count(), len(table.columns), path)
    return table


# ------------------------------------------------------------------ utility


@dataclass
class UtilityResult:
    metrics: DataFrame
    predictions: DataFrame
    split_sizes: DataFrame
    confusion: DataFrame


def _split(real: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The labelled rows with their split, the training and the test rows; kept in memory or on disk, as they are read many times."""
    split = SP.stratified_split(real).cache()
    return split, split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def train_synthetic_test_real(real: DataFrame, synthetic: DataFrame) -> UtilityResult:
    """Train on synthetic rows and on real training rows; score both on the real test rows."""
    return _utility(_split(real), synthetic)


def _utility(parts: tuple[DataFrame, DataFrame, DataFrame], synthetic: DataFrame) -> UtilityResult:
    """Utility of synthetic rows for real rows that are already split.

    A model whose training rows hold a single class cannot be trained; its
    row carries NULL counts and scores.
    """
    split, train, test = parts
    spark = split.sparkSession
    labelled_syn = synthetic.filter(col(LABEL).isNotNull())
    models = C.fit_many({C.SYNTHETIC_MODEL: labelled_syn, C.REAL_MODEL: train})
    test = test.cache()
    preds = [C.predict(models[name], test).withColumn("model_name", F.lit(name)) for name in (C.SYNTHETIC_MODEL, C.REAL_MODEL) if models[name] is not None]
    if preds:
        predictions = preds[0] if len(preds) == 1 else preds[0].unionByName(preds[1])
        predictions = predictions.cache()
        scored = C.binary_metrics(predictions)
    else:
        predictions = spark.createDataFrame([], "txn_id long, actual int, probability double, predicted int, model_name string")
        scored = C.binary_metrics(predictions)
    missing = [(name,) for name in (C.SYNTHETIC_MODEL, C.REAL_MODEL) if models[name] is None]
    if missing:
        empty = spark.createDataFrame(missing, "model_name string")
        for c in ("tp", "fp", "fn", "tn"):
            empty = empty.withColumn(c, F.lit(None).cast("long"))
        for c in ("precision", "recall", "f1"):
            empty = empty.withColumn(c, F.lit(None).cast("double"))
        scored = scored.unionByName(empty)
    order = F.when(F.col("model_name") == C.SYNTHETIC_MODEL, 0).otherwise(1)
    result = UtilityResult(scored.orderBy(order), predictions, SP.split_summary(synthetic, split), C.confusion_matrix(predictions))
    return _materialise(result, ["metrics", "split_sizes", "confusion"])


def holdout_utility(real: DataFrame, n: int, seed: int, out_dir: str) -> DataFrame:
    """Utility of synthetic rows whose model never saw the test rows.

    The model is fitted on the training split only and saved under
    ``out_dir/model``; its sample is written to ``out_dir/synthetic``.
    """
    spark, base = real.sparkSession, out_dir.rstrip("/")
    # Repeats are found once; the split, the synthesizer and the classifiers all read the rows that are left.
    real = real.filter(col(LABEL).isNotNull()).dropDuplicates(["txn_id"]).cache()
    split, train, test = _split(real)
    split.count()
    real.unpersist()
    model = saved_synthesizer(spark, f"{base}/model", train, seed)
    write_table(model.sample(spark, n), f"{base}/synthetic")
    metrics = _utility((split, train, test), read_table(spark, f"{base}/synthetic", SAMPLE)).metrics
    sizes = {r["split"]: r for r in split.groupBy("split").agg(F.count("*").alias("n"), F.count_if(col(LABEL) == 1).alias("fraud")).collect()}
    return metrics.select(
        "model_name",
        F.when(F.col("model_name") == C.SYNTHETIC_MODEL, F.lit(n)).otherwise(F.lit(sizes["train"]["n"])).cast("long").alias("n_train"),
        F.lit(sizes["test"]["n"]).cast("long").alias("n_test"),
        F.lit(sizes["test"]["fraud"]).cast("long").alias("n_test_fraud"),
        *["tp", "fp", "fn", "tn", "precision", "recall", "f1"],
        F.lit(C.metric_retention(metrics).collect()[0]["f1_retention"]).cast("double").alias("f1_retention"),
    )


@dataclass
class EvaluationResult:
    summary: DataFrame
    shapes: DataFrame
    trends: DataFrame
    utility: UtilityResult
    metadata: DataFrame


def run_evaluation(real: DataFrame, synthetic: DataFrame) -> EvaluationResult:
    """Quality report, train-on-synthetic utility and the joint verdict in one row.

    Column types (label categorical), the per-column and per-pair quality
    tables and the two classifiers are computed side by side: Spark runs the
    jobs of the threads concurrently.
    """
    spark = real.sparkSession
    metadata = M.detect_metadata(clean_missing(real).select(*[col(c) for c in SHARED_COLUMNS]), label_override(spark))
    # The detail tables are computed once and the scores are their means.
    shapes = Q.column_shapes(real, synthetic).cache()
    trends = Q.column_pair_trends(real, synthetic).cache()
    with ThreadPoolExecutor(max_workers=3) as pool:
        types = pool.submit(M.column_types, metadata)
        shape_mean = pool.submit(lambda: shapes.agg(F.avg("score")).collect()[0][0])
        trend_mean = pool.submit(lambda: trends.agg(F.avg("score")).collect()[0][0])
        utility = train_synthetic_test_real(real, synthetic)
        if types.result().get(LABEL) != "categorical":
            raise ValueError("the label column must be categorical")
        shape_score, trend_score = shape_mean.result(), trend_mean.result()
    m = utility.metrics
    wide = m.groupBy().agg(
        *[F.max(F.when(F.col("model_name") == C.SYNTHETIC_MODEL, F.col(x))).alias(f"synthetic_{x}") for x in ("precision", "recall", "f1")],
        *[F.max(F.when(F.col("model_name") == C.REAL_MODEL, F.col(x))).alias(f"real_{x}") for x in ("precision", "recall", "f1")],
    )
    ret = C.retention_columns(wide)
    overall = shape_score if trend_score is None else (None if shape_score is None else (shape_score + trend_score) / 2.0)
    q = {"shape_score": shape_score, "trend_score": trend_score, "overall_quality": overall}
    w = wide.collect()[0]
    r = ret.collect()[0]
    row = [
        q["shape_score"],
        q["trend_score"],
        q["overall_quality"],
        w["synthetic_precision"],
        w["synthetic_recall"],
        w["synthetic_f1"],
        w["real_precision"],
        w["real_recall"],
        w["real_f1"],
        r["f1_retention"],
        r["f1_gap"],
        r["f1_gap_pct"],
    ]
    schema = (
        "shape_score double, trend_score double, overall_quality double, precision_synthetic double, recall_synthetic double, "
        "f1_synthetic double, precision_real double, recall_real double, f1_real double, f1_retention double, f1_gap double, f1_gap_pct double"
    )
    base = spark.createDataFrame([tuple(None if v is None else float(v) for v in row)], schema)
    summary = base.select(
        "shape_score",
        "trend_score",
        "overall_quality",
        grade(F.col("overall_quality"), QUALITY_THRESHOLDS).alias("quality_grade"),
        "precision_synthetic",
        "recall_synthetic",
        "f1_synthetic",
        "precision_real",
        "recall_real",
        "f1_real",
        "f1_retention",
        "f1_gap",
        "f1_gap_pct",
        grade(F.col("f1_retention"), RETENTION_THRESHOLDS).alias("retention_grade"),
        joint_verdict(F.col("overall_quality"), F.col("f1_retention")).alias("verdict"),
    )
    return EvaluationResult(summary, shapes, trends, utility, metadata)


def utility_of_runs(real: DataFrame, synthetic: DataFrame, by: str = "run_id") -> DataFrame:
    """F1 of a classifier trained on each run's rows against one real-trained baseline."""
    spark = real.sparkSession
    split, train, test = _split(real)
    runs = sorted(r[0] for r in synthetic.select(col(by)).distinct().collect())
    labelled = synthetic.filter(col(LABEL).isNotNull())
    trainings = {"__real__": train}
    for run in runs:
        trainings[run] = labelled.filter(col(by) == F.lit(run))
    models = C.fit_many(trainings)
    if models["__real__"] is None:
        raise ValueError("the real training rows hold a single class")
    test = test.cache()
    scored = []
    for name, model in models.items():
        if model is None:
            continue
        scored.append(C.scored_counts(C.predict(model, test), str(name)))
    merged = scored[0]
    for part in scored[1:]:
        merged = merged.unionByName(part)
    metrics = {r["model_name"]: r["f1"] for r in merged.collect()}
    f1_real = metrics["__real__"]
    rows = [(int(run), metrics.get(str(run)), f1_real) for run in runs]
    out = spark.createDataFrame(rows, "run_id long, f1_synthetic double, f1_real double")
    retention = F.when(F.col("f1_real") != 0, F.col("f1_synthetic") / F.col("f1_real") * F.lit(100.0))
    return out.select("run_id", "f1_synthetic", "f1_real", retention.alias("f1_retention")).withColumn(
        "grade", grade(F.col("f1_retention"), RETENTION_THRESHOLDS)
    ).orderBy("run_id")


def augmentation_check(real: DataFrame, added: DataFrame) -> DataFrame:
    """Compare a classifier on real training rows with one on real plus added synthetic rows."""
    spark = real.sparkSession
    split, train, test = _split(real)
    cols = list(SHARED_COLUMNS)
    plus = train.select(*[col(c) for c in cols]).unionByName(added.filter(col(LABEL).isNotNull()).select(*[col(c) for c in cols]))
    variants = {"real_only": train.select(*[col(c) for c in cols]), "real_plus_synthetic": plus}
    models = C.fit_many(variants)
    test = test.cache()
    rows = []
    for name in ("real_only", "real_plus_synthetic"):
        sizes = variants[name].agg(F.count(F.lit(1)).alias("n"), F.count_if(col(LABEL) == 1).alias("f")).collect()[0]
        m = C.scored_counts(C.predict(models[name], test), name).collect()[0]
        rows.append((name, int(sizes["n"]), int(sizes["f"]), m["precision"], m["recall"], m["f1"]))
    return spark.createDataFrame(rows, "variant string, n_train long, n_train_fraud long, precision double, recall double, f1 double")


def stress_test(real: DataFrame, requests: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """How much of each requested fraud scenario the classifier trained on real rows catches.

    The rows of each scenario are generated under ``out_dir``. A rejected
    scenario has no rows and a NULL recall.
    """
    spark = real.sparkSession
    scenarios = requests.filter(F.col("class_label") == 1)
    outcomes = serve_sample_requests(spark, real, scenarios, runs, out_dir)
    split = SP.stratified_split(real)
    model = C.train_classifier(split.filter(F.col("split") == "train"))
    tested = C.predict(model, split.filter((F.col("split") == "test") & (col(LABEL) == 1)))
    real_recall = tested.agg(F.avg("predicted")).first()[0]
    if outcomes.agg(F.sum("n_rows")).first()[0]:
        rows = read_table(spark, f"{out_dir.rstrip('/')}/rows", with_field(SAMPLE, "request_id", "long"))
        caught = C.predict(model, rows, "request_id").groupBy("request_id").agg(F.sum("predicted").alias("n_caught"))
    else:
        caught = spark.createDataFrame([], "request_id long, n_caught long")
    n_caught = F.coalesce("n_caught", F.lit(0))
    return scenarios.join(outcomes.select("request_id", "n_rows"), "request_id").join(caught, "request_id", "left").select(
        "request_id",
        "amount_min",
        "amount_max",
        "n_rows",
        n_caught.alias("n_caught"),
        (n_caught / F.nullif("n_rows", F.lit(0))).alias("recall"),
        F.lit(real_recall).cast("double").alias("real_recall"),
    )


# ------------------------------------------------------------------ comparison


@dataclass
class ComparisonResult:
    summary: DataFrame
    chosen: DataFrame
    densities: DataFrame
    classes: DataFrame
    rate_gap: DataFrame


def run_comparison(real: DataFrame, synthetic: DataFrame, out_dir: str, k: int = 5) -> ComparisonResult:
    """Tables behind the real-versus-synthetic charts, written under ``out_dir``.

    ``densities`` (Parquet), ``classes`` (Parquet) and ``summary`` (headed
    CSV) are written; the fraud-rate gap and the chosen columns are returned.
    """
    base = out_dir.rstrip("/")
    chosen = P.important_columns(real, k)
    densities = D.distribution_overlay(real, synthetic, k)
    write_table(densities, f"{base}/densities")
    classes = P.compare_classes(real, synthetic)
    write_table(classes, f"{base}/classes")
    gap = P.positive_rate_gap(real, synthetic)
    summary = P.compare_summary(real, synthetic)
    write_csv_table(summary.coalesce(1), f"{base}/summary")
    return _materialise(ComparisonResult(summary, chosen, densities, classes, gap), ["summary", "chosen", "rate_gap"])
