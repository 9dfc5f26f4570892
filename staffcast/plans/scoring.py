"""A request classifier that is trained once, saved, and scores later months as they come."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from staffcast.operators.classifier import fit_classifier
from staffcast.operators.treatment import out_of_fold_codes
from staffcast.operators.treatment_stage import VariableTreatment
from staffcast.plans.panel import KEYS, cleaned_activity
from staffcast.plans.training import MATRIX_COLUMNS, MEASURES, labelled_activity, training_matrix
from staffcast.session import run_folder, written
from staffcast.sources.tables import read_activity, read_requests

LAST_TRAINING_MONTH = 201812
LAST_SCORED_MONTH = 201910


def train_request_model(matrix: DataFrame, path: str) -> None:
    """Fit treatment and boosted classifier on training-matrix rows and save them as one model.

    The classifier learns from out-of-fold codes, so no row's label enters its own inputs.  ``path``
    must not exist yet.
    """
    train = written(matrix, "training_rows")
    treatment = VariableTreatment().fit(train)
    treated = written(treatment.treat(out_of_fold_codes(train).drop("fold"), own_codes="code"), "treated_rows")
    classifier = fit_classifier(treated, treatment.variables)
    PipelineModel([treatment, *classifier.stages]).write().save(path)


def score_requests(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the ``probability`` of a request by the model saved at ``path``.

    Each row is scored by its provider type and measures alone; types that were not seen in training
    count as average.
    """
    scored = PipelineModel.load(path).transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("probability"))


def monthly_request_scoring(spark: SparkSession, folder: str, last: int = LAST_TRAINING_MONTH, target: str | None = None) -> DataFrame:
    """Probability of a request for every provider row after ``last``, from a model of the months up to it.

    The model is saved at ``target``, which must not exist yet; without it the run gets a folder of its own.
    """
    path = target or run_folder(spark, "request_model")
    requests = read_requests(spark, folder)
    cleaned = written(cleaned_activity(read_activity(spark, folder)).select(*KEYS, "npi", "provider_type", *MEASURES), "cleaned_activity")
    train_request_model(training_matrix(requests, cleaned).where(f"post_pd <= {last:d}"), path)
    later = cleaned.where(f"post_pd > {last:d} and post_pd <= {LAST_SCORED_MONTH}")
    return score_requests(labelled_activity(requests, later), path).select(*MATRIX_COLUMNS, "probability")
