"""Variable treatment as a Spark ML stage that can be put in a pipeline, saved and loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.operators.activity import MEASURES
from staffcast.operators.treatment import CATEGORY, TreatmentModel, fit_treatment

#: Put before the names of treated variables, so that the given columns stay as they are.
PREFIX = "treated_"
TABLES = ("means", "indicators", "prevalence", "logit_codes")
SETTINGS = ("measures", "fill", "bad_measures", "kept_levels", "col")


class VariableTreatment(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the treatment of measures and one category from labelled rows.

    A pipeline's later stages see the training rows with codes that include their own labels.  Where
    that matters, fit them on ``FittedTreatment.treat`` with out-of-fold codes.
    """

    measures = Param(Params._dummy(), "measures", "numeric input columns", TypeConverters.toListString)
    category = Param(Params._dummy(), "category", "text input column", TypeConverters.toString)
    label = Param(Params._dummy(), "label", "0/1 outcome column", TypeConverters.toString)
    minFraction = Param(Params._dummy(), "minFraction", "least share of rows of a level with its own indicator", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, measures: Sequence[str] = MEASURES, category: str = CATEGORY, label: str = "label", minFraction: float = 0.1) -> None:
        super().__init__()
        self._setDefault(measures=list(MEASURES), category=CATEGORY, label="label", minFraction=0.1)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FittedTreatment:
        category, label = self.getOrDefault("category"), self.getOrDefault("label")
        return FittedTreatment(fit_treatment(dataset, self.getOrDefault("measures"), category, label, self.getOrDefault("minFraction")))


class FittedTreatment(Model, MLReadable, MLWritable):
    """Adds the treated variables, their names led by ``treated_``, to any rows."""

    def __init__(self, treatment: TreatmentModel) -> None:
        super().__init__()
        self.treatment = treatment

    @property
    def variables(self) -> list[str]:
        return [PREFIX + v for v in self.treatment.variables]

    def treat(self, rows: DataFrame, own_codes: str | None = None) -> DataFrame:
        """``rows`` with the treated variables; ``own_codes`` names a column of out-of-fold codes."""
        given = {m: f"_given_{m}" for m in self.treatment.measures}
        treated = self.treatment.transform(rows.withColumns({copy: F.col(m) for m, copy in given.items()}), own_codes)
        kept = [F.col(given.get(c, c)).alias(c) for c in rows.columns if c != own_codes]
        return treated.select(*kept, *[F.col(v).alias(PREFIX + v) for v in self.treatment.variables])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.treat(dataset)

    def write(self) -> MLWriter:
        return TreatmentWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return TreatmentReader()


class TreatmentWriter(MLWriter):
    """Writes the settings as metadata and each table of codes as parquet."""

    def __init__(self, stage: FittedTreatment) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        treatment = self.stage.treatment
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"treatment": {name: getattr(treatment, name) for name in SETTINGS}})
        for name in TABLES:
            getattr(treatment, name).write.parquet(f"{path}/{name}")


class TreatmentReader(MLReader):
    def load(self, path: str) -> FittedTreatment:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        settings = {k: tuple(v) if isinstance(v, list) else v for k, v in metadata["treatment"].items()}
        stage = FittedTreatment(TreatmentModel(**{name: self.sparkSession.read.parquet(f"{path}/{name}") for name in TABLES}, **settings))
        stage._resetUid(metadata["uid"])
        return stage
