"""Jobs that check whether the models still fit: drift, balance, gaps, segments and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as K
from ..operators import learners as L
from ..operators.sampled_fits import Inputs
from ..session import spread
from . import features as FE
from .modeling import scoring_features
from .study import KEY, Study


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model input's mean in the training and the scoring cohort, and how far it has moved."""
    study = Study(spark, data_dir)
    scoring = L.model_frame(scoring_features(spark, data_dir)).df
    known = study.inputs.categories
    more = [(c, r[0]) for c in study.frame.categorical for r in scoring.select(c).distinct().collect() if (c, r[0]) not in known]
    return K.feature_drift(study.members, scoring, Inputs(study.inputs.numeric, tuple(sorted({*known, *more}))))


def propensity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether propensity weights make contacted and uncontacted members alike, by model input."""
    study = Study(spark, data_dir)
    return K.feature_balance(study.members.join(spread(study.propensity().select(KEY, "e_hat")), KEY), study.inputs)


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For how many members of either cohort each model input is null before gaps are filled."""
    training = FE.member_features(spark, data_dir, "counts+conc")
    return K.missing_shares(training, scoring_features(spark, data_dir), L.model_frame(training).features)


def segment_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn that contact prevents, with its standard error, by plan, clinical cohort and digital engagement."""
    study = Study(spark, data_dir)
    number = lambda name: F.col(name).cast("long") if dict(study.members.dtypes)[name] == "double" else F.col(name)
    names = ("plan_type", "clinical_cohort", "channels_used", "recently_disengaged")
    rows = study.members.join(spread(study.propensity().select(KEY, F.col("e_hat").alias("e"))), KEY).withColumnsRenamed({"outreach": "t", "churn": "y"})
    return K.segment_uplift(rows, {name: number(name) for name in names})


def uplift_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed uplift and churn by tenths of each learner's out-of-fold predictions."""
    study = Study(spark, data_dir)
    labels = study.members.select(KEY, F.col("outreach").alias("t"), F.col("churn").alias("y"))
    return K.uplift_calibration(study.predictions().select(KEY, "model", "e_hat", "p0", "p1", "tau").join(spread(labels), KEY))
