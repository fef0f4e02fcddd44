"""Jobs over a folder of card-transaction tables (one Parquet file per table).

Each job takes a SparkSession and the folder, reads the tables it needs by
their declared schemas, runs the operators and returns a DataFrame. Jobs
that write output take an output folder; without one they write under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.functions.columns import clean_missing, col, joint_verdict
from twinrows.operators import classify as C
from twinrows.operators import density as D
from twinrows.operators import metadata as M
from twinrows.operators import profile as P
from twinrows.operators import quality as Q
from twinrows.operators import split as SP
from twinrows.operators import detection, privacy, thresholds
from twinrows.operators import validity as V
from twinrows.operators.categories import fit_categories as _fit_categories
from twinrows.operators.modes import fit_modes as _fit_modes
from twinrows.operators.modes import normalize_by_mode as _normalize_by_mode
from twinrows.operators.synthesizer import CopulaSynthesizer
from twinrows.schemas import CARD_TXN, CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS, SAMPLE, SHARED_COLUMNS, SYNTH_TXN, with_field
from twinrows.session import scratch_path
from twinrows.sources import load_table, read_csv_table, read_table, table_path, table_shape, write_csv_table

DEFAULT_RUN = 7001
DEFAULT_SEED = 42


def real_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real transactions, read by declared schema."""
    return load_table(spark, data_dir, "card_txn")


def synthetic_run(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """The rows of one synthetic run."""
    return load_table(spark, data_dir, "synth_txn").filter(F.col("run_id") == F.lit(run_id))


def fitted_synthesizer(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> CopulaSynthesizer:
    """A synthesizer fitted on the real transactions."""
    return CopulaSynthesizer(seed=seed).fit(real_table(spark, data_dir))


# ------------------------------------------------------------------ tables and profiles


def load_real_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the real and synthetic tables as stored, after checking them against the declared schemas."""
    shapes = []
    for name in ("card_txn", "synth_txn"):
        load_table(spark, data_dir, name)
        shapes.append(table_shape(read_table(spark, table_path(data_dir, name)), name))
    return shapes[0].unionByName(shapes[1])


def write_synthetic_csv(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Write a run as a headed CSV folder (replacing old output) and read it back with its types."""
    out = out_dir or scratch_path(spark, "synthetic-csv")
    rows = synthetic_run(spark, data_dir, run_id).drop("run_id")
    write_csv_table(rows, out)
    schema = SYNTH_TXN.__class__([f for f in SYNTH_TXN.fields if f.name != "run_id"])
    return read_csv_table(spark, out, schema)


def import_real_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Import real transactions from headed CSV files into a Parquet table, and return it."""
    from twinrows.plans.pipelines import import_csv

    return import_csv(spark, csv_path, CARD_TXN, out_dir or scratch_path(spark, "imported"))


def detect_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type, role and value profile of every real column, with hand-set overrides applied (latest per column wins)."""
    return M.detect_metadata(real_table(spark, data_dir), load_table(spark, data_dir, "column_overrides"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real transaction: key, the 30 numeric features as an ordered array (missing as NULL), entry mode and label."""
    return P.assemble_features(real_table(spark, data_dir))


def column_values(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Numeric shared columns of the real table and of a run in long form, missing values dropped per column."""
    return P.column_values(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def with_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real transaction with its class name: Fraud for 1, Legitimate otherwise."""
    return P.with_class_names(real_table(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """The five rows of a run with the smallest synth_id."""
    return P.preview(synthetic_run(spark, data_dir, run_id), "synth_id", 5)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real rows and percentage per class; rows without a label count in the total only."""
    return P.class_distribution(real_table(spark, data_dir))


def imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate-to-fraud ratio and fraud percentage of the real table, given only for exactly two classes."""
    return P.imbalance_summary(real_table(spark, data_dir))


def compare_classes(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Real and synthetic rows and percentages per class, side by side and zero-filled."""
    return P.compare_classes(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def positive_rate_gap(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Fraud percentage of the real table and of a run, and their absolute gap."""
    return P.positive_rate_gap(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def rank_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each real feature column, ranked from largest to smallest."""
    return P.rank_by_variance(real_table(spark, data_dir))


def important_columns(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k real columns worth charting: Amount, Time, then V columns and the rest by variance."""
    return P.important_columns(real_table(spark, data_dir), k)


def compare_summary(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Mean, deviation, minimum and maximum of Amount, Time and Class on both sides."""
    return P.compare_summary(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per shared column for the real table and every run."""
    return P.missing_value_profile(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"))


def synthetic_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per class within every synthetic run."""
    return P.class_distribution(load_table(spark, data_dir, "synth_txn"), by=["run_id"])


def synthetic_imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate-to-fraud ratio and fraud percentage of every run holding exactly two classes."""
    return P.imbalance_summary(load_table(spark, data_dir, "synth_txn"), by=["run_id"])


# ------------------------------------------------------------------ quality


def ks_complement(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Shape score of each numeric column of a run: one minus the Kolmogorov-Smirnov distance to the real values."""
    return Q.ks_complement(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def approx_ks_complement(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """The KS shape scores estimated from quantile sketches (within 0.01), for tables too large to sort."""
    return Q.approx_ks_complement(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def tv_complement(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Shape score of each categorical column of a run: one minus the total variation distance of category shares."""
    return Q.tv_complement(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def column_shapes(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Shape score of every shared column of a run, with their mean."""
    return Q.column_shapes(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def column_shapes_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape score of every shared column for every run, all runs scored in one plan."""
    out = Q.column_shapes(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"), by="run_id")
    return out.select("run_id", "column_name", "metric", "score")


def column_pair_trends_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend score of every shared pair for every run, all runs scored in one plan."""
    out = Q.column_pair_trends(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"), by="run_id")
    return out.select("run_id", "column_a", "column_b", "metric", "score")


def per_class_column_shapes(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Shape scores computed within each class present on both sides."""
    return Q.per_class_column_shapes(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def correlation_similarity(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Trend score of each numeric pair: how closely the run's Pearson correlation matches the real one."""
    return Q.correlation_similarity(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def contingency_similarity(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Trend score of each pair with a categorical member: how closely the joint cell shares match."""
    return Q.contingency_similarity(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def column_pair_trends(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Trend score of every shared pair of a run, with their mean."""
    return Q.column_pair_trends(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def quality_report(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Row counts, shape and trend means and the overall quality score of a run."""
    return Q.quality_report(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def quality_grade(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Overall quality of a run graded at 0.9, 0.8 and 0.7."""
    return Q.quality_grade(quality_report(spark, data_dir, run_id)).select("overall_quality", "grade")


def evaluate_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and grade of every synthetic run, all runs scored in one plan."""
    report = Q.quality_report(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"), by="run_id")
    return Q.quality_grade(report).select("run_id", "n_synth", "shape_score", "trend_score", "overall_quality", "grade").orderBy("run_id")


def validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible values of every run by column, and how much of the real range or categories it covers."""
    return V.validity_report(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"))


def privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows that copy a real transaction, and how near the others come to one."""
    return privacy.privacy_audit(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def detection_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a classifier tells each run's rows from real ones; 1 means not at all."""
    return detection.detection_score(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"))


# ------------------------------------------------------------------ densities


def density_method(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Histogram or kernel estimate per numeric column, from the distinct values on both sides."""
    return D.density_method(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def histogram_density(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Fifty-bin density histograms of every numeric column on both sides, empty bins kept."""
    return D.histogram_density(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def kernel_density(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Exact Gaussian kernel densities of every numeric column on both sides on a 200-point grid."""
    return D.kernel_density(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def approx_kernel_density(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Kernel densities on the same grids from pre-binned values, within 1% of each peak."""
    return D.approx_kernel_density(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id))


def distribution_overlay(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN, k: int = 5) -> DataFrame:
    """Density series of the chosen columns, histogram or kernel estimate as each column calls for."""
    return D.distribution_overlay(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id), k)


# ------------------------------------------------------------------ modes and categories


def fit_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian modes (1 to 10) of every continuous real column within each class."""
    return _fit_modes(real_table(spark, data_dir))


def normalize_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled real value as its most probable mode and offset, decoded back for checking."""
    real = real_table(spark, data_dir)
    return _normalize_by_mode(real, _fit_modes(real))


def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies and cumulative intervals of the categorical real values, NULL as a value."""
    return _fit_categories(real_table(spark, data_dir))


# ------------------------------------------------------------------ synthesis


def sample_synthetic(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """n synthetic rows in the real class mix from a synthesizer fitted on the real table."""
    return fitted_synthesizer(spark, data_dir, seed).sample(spark, n)


def sample_conditions(spark: SparkSession, data_dir: str, quotas: dict | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly the requested number of synthetic rows for each requested class."""
    return fitted_synthesizer(spark, data_dir, seed).sample_conditions(spark, quotas or {1: 500})


def rebalance_training(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """Real labelled rows plus synthetic rows topping every class up to ratio x the largest class."""
    real = real_table(spark, data_dir).filter(col(LABEL).isNotNull())
    model = CopulaSynthesizer(seed=seed).fit(real)
    largest = max(model.class_counts)
    target = math.ceil(ratio * largest - 1e-9)
    quotas = {c: max(0, target - n) for c, n in zip(model.classes, model.class_counts)}
    cols = ["txn_id"] + list(SHARED_COLUMNS)
    real_rows = real.select(F.lit("real").alias("source"), *[col(c) for c in cols])
    synth = model.sample_conditions(spark, quotas).select(
        F.lit("synthetic").alias("source"), F.lit(None).cast("long").alias("txn_id"), *[col(c) for c in SHARED_COLUMNS]
    )
    return real_rows.unionByName(synth)


def sample_scenario(spark: SparkSession, data_dir: str, predicate: str = "Amount >= 1000", n: int = 500, label: int | None = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """n synthetic rows satisfying the predicate (and of the label, if set); raises if no real row does."""
    real = real_table(spark, data_dir)
    return CopulaSynthesizer(seed=seed).fit(real).sample_where(real, predicate, n, label)


def save_and_load_model(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Fit, sample, save, load and sample again; the two samples must be equal."""
    path = model_dir or scratch_path(spark, "model")
    model = fitted_synthesizer(spark, data_dir, seed)
    before = model.sample(spark, n)
    model.save(spark, path)
    loaded = CopulaSynthesizer.load(spark, path)
    after = loaded.sample(spark, n, partitions=3)
    differing = before.exceptAll(after).count() + after.exceptAll(before).count()
    if differing:
        raise AssertionError(f"{differing} rows differ after save and load")
    return after


def synthesize_transactions(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Profile, type, fit, save, sample n rows and write them; returns the written rows."""
    from twinrows.plans.pipelines import run_synthesis

    return run_synthesis(spark, real_table(spark, data_dir), n=n, seed=seed, out_dir=out_dir or scratch_path(spark, "synthesis")).sample


def synthesize_any_table(
    spark: SparkSession, data_dir: str, table: str = "lineitem", keys: tuple = ("l_orderkey", "l_partkey", "l_suppkey"), n: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """n synthetic rows of any table in the folder, by default of order lines; keys are left out."""
    from twinrows.plans.pipelines import synthesize_table

    return synthesize_table(spark, read_table(spark, table_path(data_dir, table)), n, keys, seed=seed)


def incremental_sampling(spark: SparkSession, data_dir: str, n: int = 50_000, batch_rows: int = 10_000, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Write an n-row sample in committed batches that a rerun resumes; returns the folder's rows."""
    from twinrows.plans.pipelines import sample_in_batches, saved_synthesizer

    out = out_dir or scratch_path(spark, "batches")
    model = saved_synthesizer(spark, f"{out}/model", real_table(spark, data_dir), seed)
    return sample_in_batches(spark, model, n, out, batch_rows)


def run_sample_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve every queued sampling request (rows written with their request_id); returns each request's outcome."""
    from twinrows.plans.pipelines import serve_sample_requests

    return serve_sample_requests(
        spark,
        real_table(spark, data_dir),
        load_table(spark, data_dir, "sample_requests"),
        load_table(spark, data_dir, "synth_runs"),
        out_dir or scratch_path(spark, "requests"),
    )


def sample_request_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows generated for every queued sampling request that can be met, with their request_id."""
    out = out_dir or scratch_path(spark, "requests")
    run_sample_requests(spark, data_dir, out)
    return read_table(spark, f"{out}/rows", with_field(SAMPLE, "request_id", "long")).select("request_id", *SAMPLE.fieldNames())


# ------------------------------------------------------------------ utility


def holdout_synthesis(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Train on synthetic rows and test on real rows that the synthesizer was not fitted on."""
    from twinrows.plans.pipelines import holdout_utility

    return holdout_utility(real_table(spark, data_dir), n, seed, out_dir or scratch_path(spark, "holdout"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split of the labelled real rows with exact per-class test quotas."""
    return SP.stratified_split(real_table(spark, data_dir)).select("txn_id", LABEL, "split")


def split_summary(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Sizes and fraud percentages of the synthetic training set and the real training and test sets."""
    return SP.split_summary(synthetic_run(spark, data_dir, run_id), SP.stratified_split(real_table(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Training weight of each labelled row of a run: fraud rows by the legitimate-to-fraud ratio."""
    rows = synthetic_run(spark, data_dir, run_id).filter(col(LABEL).isNotNull())
    return SP.with_class_weights(rows).select("synth_id", LABEL, "weight")


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability and label for each real test row from the classifier trained on real training rows."""
    split = SP.stratified_split(real_table(spark, data_dir))
    model = C.train_classifier(split.filter(F.col("split") == "train"))
    return C.predict(model, split.filter(F.col("split") == "test"))


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with a known label, one per (model, transaction)."""
    return C.dedupe_predictions(load_table(spark, data_dir, "txn_predictions"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled confusion matrix of each stored classifier's predictions."""
    return C.confusion_matrix(_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the fraud class for each stored classifier."""
    return C.binary_metrics(_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages for each stored classifier."""
    return C.classification_report(_predictions(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each stored classifier at every threshold, to choose one for rare fraud."""
    return thresholds.precision_recall_curve(load_table(spark, data_dir, "txn_predictions"))


def stress_test_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of each requested fraud scenario that the fraud classifier catches."""
    from twinrows.plans.pipelines import stress_test

    requests, runs = load_table(spark, data_dir, "sample_requests"), load_table(spark, data_dir, "synth_runs")
    return stress_test(real_table(spark, data_dir), requests, runs, out_dir or scratch_path(spark, "scenarios"))


def metric_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the real-trained classifier's F1, precision and recall the synthetic-trained one keeps."""
    return C.metric_retention(C.binary_metrics(_predictions(spark, data_dir)))


def retention_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 retention graded at 90, 80 and 70 percent."""
    return C.retention_grade(metric_retention(spark, data_dir))


def overall_assessment(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Joint verdict from run quality and the retention in the stored predictions."""
    quality = quality_report(spark, data_dir, run_id).select("overall_quality")
    retention = metric_retention(spark, data_dir).select("f1_retention")
    both = quality.unionByName(retention, allowMissingColumns=True).agg(F.max("overall_quality").alias("overall_quality"), F.max("f1_retention").alias("f1_retention"))
    return both.select("overall_quality", "f1_retention", joint_verdict(F.col("overall_quality"), F.col("f1_retention")).alias("verdict"))


def tstr(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Counts and scores of a classifier trained on a run and one trained on real rows, both on the real test rows."""
    from twinrows.plans.pipelines import train_synthetic_test_real

    return train_synthetic_test_real(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id)).metrics


def evaluate_synthetic(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Quality, train-on-synthetic utility, grades and the joint verdict of a run in one row."""
    from twinrows.plans.pipelines import run_evaluation

    return run_evaluation(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id)).summary


def tstr_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of a classifier trained on each run against one real-trained baseline, with retention and grade."""
    from twinrows.plans.pipelines import utility_of_runs

    return utility_of_runs(real_table(spark, data_dir), load_table(spark, data_dir, "synth_txn"))


def augmentation_utility(spark: SparkSession, data_dir: str, runs: tuple = (7003, 7004)) -> DataFrame:
    """Whether adding the runs' synthetic fraud rows to the real training rows improves the classifier."""
    from twinrows.plans.pipelines import augmentation_check

    added = load_table(spark, data_dir, "synth_txn").filter(F.col("run_id").isin(*runs) & (col(LABEL) == 1))
    return augmentation_check(real_table(spark, data_dir), added)


def compare_real_synthetic(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Tables behind the comparison charts (written under out_dir); returns the summary statistics."""
    from twinrows.plans.pipelines import run_comparison

    return run_comparison(real_table(spark, data_dir), synthetic_run(spark, data_dir, run_id), out_dir or scratch_path(spark, "comparison")).summary

