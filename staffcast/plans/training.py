"""Provider-level training rows, variable treatment and the tuned classifier.

Each provider-month row carries its department-month's request label.
The split is by whole cells, treatment is fitted on training rows only
(training rows get out-of-fold logit codes), and the classifier is tuned
by cross-validated F1 of class 1 before a final refit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import classifier as C
from staffcast.operators import treatment as T
from staffcast.operators.activity import MEASURES
from staffcast.operators.labels import request_label_panel
from staffcast.operators.metrics import auc_from_counts, classification_metrics, compact_scores
from staffcast.plans.jobs import inputs_key
from staffcast.plans.panel import KEYS, cleaned_activity
from staffcast.session import run_folder, written
from staffcast.sources.tables import read_activity, read_requests

MATRIX_COLUMNS = ("icce", "post_pd", "npi", "label", "provider_type", *MEASURES)
ROW_IDS = ("icce", "post_pd", "npi")
DEFAULT_TRIALS = 100


def labelled_activity(requests: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Activity rows with the unshifted request label of their department-month."""
    panel = request_label_panel(requests).select(*KEYS, F.col("target").alias("label"))
    return cleaned.select(*KEYS, "npi", "provider_type", *MEASURES).join(panel, list(KEYS)).select(*MATRIX_COLUMNS)


def training_matrix(requests: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Each cell's unshifted label on every activity row of that cell.

    Written as an inner join plus the cells without activity (an anti join
    against the distinct activity keys), rather than a left join from the
    small panel: a department-month holding a large share of the activity
    then stays splittable by adaptive skew handling.
    """
    panel = request_label_panel(requests).select(*KEYS, F.col("target").alias("label"))
    active = cleaned.select(*KEYS).distinct()
    empty = panel.join(active, list(KEYS), "left_anti")
    empty = empty.select(*KEYS, "label", *[F.lit(None).cast(t).alias(c) for c, t in
                                            [("npi", "bigint"), ("provider_type", "string")] + [(m, "double") for m in MEASURES]])
    return labelled_activity(requests, cleaned).unionByName(empty.select(*MATRIX_COLUMNS))


@dataclass
class Prepared:
    rows: DataFrame          # every training-matrix row with ``split``
    train: DataFrame
    test: DataFrame
    model: T.TreatmentModel
    train_treated: DataFrame
    test_treated: DataFrame


def prepare(spark: SparkSession, folder: str) -> Prepared:
    matrix = provider_training_matrix(spark, folder)
    rows = written(T.split_cells(matrix), "training_rows")
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    model = T.fit_treatment(train)
    oof = T.out_of_fold_codes(train).drop("fold", "level")
    train_treated = written(model.transform(oof, own_codes="code"), "train_treated")
    test_treated = written(model.transform(test), "test_treated")
    return Prepared(rows, train, test, model, train_treated, test_treated)


_prepared: dict[tuple, Prepared] = {}


def prepared(spark: SparkSession, folder: str) -> Prepared:
    key = inputs_key(spark, folder)
    if key not in _prepared:
        _prepared[key] = prepare(spark, folder)
    return _prepared[key]


def provider_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = written(cleaned_activity(read_activity(spark, folder)).select(*KEYS, "npi", "provider_type", *MEASURES), "cleaned_activity")
    return training_matrix(read_requests(spark, folder), cleaned)


def train_test_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder).rows.select(*ROW_IDS, "label", "split")


def numeric_mean_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder).model.means


def level_indicator_coding(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder).model.indicators


def level_prevalence_coding(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder).model.prevalence


def out_of_fold_logit_coding(spark: SparkSession, folder: str) -> DataFrame:
    return T.out_of_fold_codes(prepared(spark, folder).train).select(*ROW_IDS, "fold", "code")


def variable_significance_scores(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared(spark, folder)
    return T.significance_scores(p.train_treated, p.model.variables, "label",
                                 logit_variables=[f"{p.model.col}_logit_code"])


def treatment_apply(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared(spark, folder)
    return T.to_long_variables(p.test_treated, ROW_IDS, p.model.variables)


def _auc_by_split(scored: DataFrame) -> DataFrame:
    counts = compact_scores(scored, ["split"], "probability", "label")
    auc = auc_from_counts(counts, ["split"], "probability")
    rows = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(auc, "split", "left").select("split", "rows", "auc")


def scored_rows(p: Prepared, model: PipelineModel) -> DataFrame:
    tr = C.score(model, p.train_treated).withColumn("split", F.lit("train"))
    te = C.score(model, p.test_treated).withColumn("split", F.lit("test"))
    cols = [*ROW_IDS, "split", "label", "probability", "predicted"]
    return tr.select(*cols).unionByName(te.select(*cols))


def boosted_classifier_fit(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared(spark, folder)
    model = C.fit_classifier(p.train_treated, p.model.variables, C.Trial(3, 30, "tree"))
    return _auc_by_split(scored_rows(p, model))


_searches: dict[tuple, tuple] = {}


def tuned(spark: SparkSession, folder: str, n_trials: int = DEFAULT_TRIALS):
    key = (inputs_key(spark, folder), n_trials)
    if key not in _searches:
        p = prepared(spark, folder)
        model, trials = C.search(p.train_treated, p.model.variables, C.sample_trials(n_trials))
        out = run_folder(spark, "classifier_hyperparameter_search")
        trials.write.parquet(f"{out}/trials")
        model.write().save(f"{out}/model")
        _searches[key] = (PipelineModel.load(f"{out}/model"), spark.read.parquet(f"{out}/trials"))
    return _searches[key]


def classifier_hyperparameter_search(spark: SparkSession, folder: str, n_trials: int = DEFAULT_TRIALS) -> DataFrame:
    return tuned(spark, folder, n_trials)[1]


def classifier_scoring(spark: SparkSession, folder: str, n_trials: int = DEFAULT_TRIALS) -> DataFrame:
    model, _ = tuned(spark, folder, n_trials)
    return scored_rows(prepared(spark, folder), model)


def classifier_metrics(spark: SparkSession, folder: str, n_trials: int = DEFAULT_TRIALS) -> DataFrame:
    return classification_metrics(classifier_scoring(spark, folder, n_trials))


def feature_importance_ranking(spark: SparkSession, folder: str, n_trials: int = DEFAULT_TRIALS) -> DataFrame:
    model, _ = tuned(spark, folder, n_trials)
    return C.feature_importances(model, prepared(spark, folder).model.variables)


def treated_classifier_training(spark: SparkSession, folder: str, n_trials: int = DEFAULT_TRIALS) -> DataFrame:
    """The whole path: metrics per split returned, importances and trials written."""
    model, trials = tuned(spark, folder, n_trials)
    p = prepared(spark, folder)
    out = run_folder(spark, "treated_classifier_training")
    C.feature_importances(model, p.model.variables).write.parquet(f"{out}/importances")
    metrics = classification_metrics(scored_rows(p, model))
    metrics.write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
