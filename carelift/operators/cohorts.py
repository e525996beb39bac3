"""Comparisons of groups of members, feature by feature or by what contact did for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .policy import ipw_weights, uplift_from_sums
from .ranking import global_rank
from .sampled_fits import Inputs

KEY = "member_id"


def feature_names(inputs: Inputs) -> list[str]:
    """A name for each input: the column's, with ``=value`` for the indicator of a text value."""
    return [*inputs.numeric, *(f"{name}={value}" for name, value in inputs.categories)]


def _by_feature(row: DataFrame, inputs: Inputs, values: list[str]) -> DataFrame:
    """One row per input from one row whose ``values`` are arrays over all inputs."""
    names = F.array(*map(F.lit, feature_names(inputs))).alias("feature")
    return row.select(F.inline(F.arrays_zip(names, *values)))


def feature_drift(training: DataFrame, scoring: DataFrame, inputs: Inputs) -> DataFrame:
    """feature, mean_train, std_train, mean_scoring, shift: how far each mean has moved, in training deviations."""
    columns = inputs.columns()
    train = training.agg(F.array(*map(F.avg, columns)).alias("mean_train"), F.array(*map(F.stddev_pop, columns)).alias("std_train"))
    rows = _by_feature(train.crossJoin(scoring.agg(F.array(*map(F.avg, columns)).alias("mean_scoring"))), inputs, ["mean_train", "std_train", "mean_scoring"])
    return rows.select("*", F.try_divide(F.col("mean_scoring") - F.col("mean_train"), F.col("std_train")).alias("shift"))


def feature_balance(members: DataFrame, inputs: Inputs, contacted: str = "outreach", e: str = "e_hat") -> DataFrame:
    """feature, diff_raw, diff_weighted: contacted against uncontacted members, in deviations, without and with propensity weights."""
    columns, arm = inputs.columns(), F.col(contacted) == 1
    weight = F.when(arm, 1 / F.col(e)).otherwise(1 / (1 - F.col(e)))

    def difference(w: Column) -> Column:
        mean = lambda x, own: F.try_divide(F.sum(F.when(own, x * w)), F.sum(F.when(own, w)))
        return F.array(*[mean(x, arm) - mean(x, ~arm) for x in columns])

    row = members.agg(F.array(*map(F.stddev_pop, columns)).alias("std"), difference(F.lit(1.0)).alias("raw"), difference(weight).alias("weighted"))
    return _by_feature(row, inputs, ["std", "raw", "weighted"]).select("feature", F.try_divide("raw", "std").alias("diff_raw"), F.try_divide("weighted", "std").alias("diff_weighted"))


def missing_shares(training: DataFrame, scoring: DataFrame, names: list[str]) -> DataFrame:
    """feature, nulls_train, share_train, nulls_scoring, share_scoring of the features that are null for some member."""
    inputs = Inputs(tuple(names), ())

    def count(rows: DataFrame, part: str) -> DataFrame:
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in names]
        return rows.agg(F.array(*nulls).alias(f"nulls_{part}"), F.array(*[F.try_divide(n.cast("double"), F.count(F.lit(1)).cast("double")) for n in nulls]).alias(f"share_{part}"))

    rows = _by_feature(count(training, "train").crossJoin(count(scoring, "scoring")), inputs, ["nulls_train", "share_train", "nulls_scoring", "share_scoring"])
    return rows.where("nulls_train + nulls_scoring > 0")


def segment_uplift(members: DataFrame, segments: dict[str, Column]) -> DataFrame:
    """segment, value, n, n_contacted, uplift, std_error of ``t, y, e`` members in each segment and in all."""
    parts = [F.struct(F.lit(name).alias("segment"), value.cast("string").alias("value")) for name, value in {**segments, "all": F.lit("all")}.items()]
    w0, w1, y = F.col("__w0"), F.col("__w1"), F.col("y")
    rows = members.select("t", "y", *ipw_weights("t", "y", "e"), F.inline(F.array(*parts)))
    sums = rows.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("t") == 1).alias("n_contacted"), *[F.sum(c).alias(c) for c in ("__w0", "__w0y", "__w1", "__w1y")],
        *[F.sum(w * w).alias(f"{name}_sq") for name, w in (("__w0", w0), ("__w1", w1))], *[F.sum(w * w * y).alias(f"{name}_sqy") for name, w in (("__w0", w0), ("__w1", w1))])

    def variance(name: str) -> Column:
        """sum((w (y - m))^2) / W^2, with y either 0 or 1."""
        m = F.try_divide(F.col(f"{name}y"), F.col(name))
        return F.try_divide(F.col(f"{name}_sqy") * (1 - 2 * m) + m * m * F.col(f"{name}_sq"), F.col(name) * F.col(name))

    enough = (w0 >= C.MIN_ARM_WEIGHT) & (w1 >= C.MIN_ARM_WEIGHT)
    return sums.select("segment", "value", "n", "n_contacted", uplift_from_sums(w0, F.col("__w0y"), w1, F.col("__w1y")).alias("uplift"),
                       F.when(enough, F.sqrt(F.greatest(F.lit(0.0), variance("__w0") + variance("__w1")))).alias("std_error"))


def uplift_calibration(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted against observed uplift and churn in equal bands of each model's ``tau``, the greatest first.

    ``predictions`` has model, member_id, t, y, e_hat, p0, p1 and tau.
    """
    ranked = global_rank(predictions, [("tau", False), (KEY, True)], ["model"])
    band = (F.floor(bands * (F.col("rank") - 1) / F.col("group_rows")) + 1).cast("int")
    risk = F.when(F.col("t") == 1, F.col("p1")).otherwise(F.col("p0"))
    rows = ranked.select("model", band.alias("band"), "tau", "y", risk.alias("risk"), *ipw_weights("t", "y", "e_hat"))
    sums = rows.groupBy("model", "band").agg(F.count(F.lit(1)).alias("n"), F.avg("tau").alias("uplift_predicted"), *[F.sum(c).alias(c) for c in ("__w0", "__w0y", "__w1", "__w1y")],
                                             F.avg("risk").alias("risk_predicted"), F.avg(F.col("y").cast("double")).alias("churn_rate"))
    observed = uplift_from_sums(*map(F.col, ("__w0", "__w0y", "__w1", "__w1y")))
    return sums.select("model", "band", "n", "uplift_predicted", observed.alias("uplift_observed"), F.col("__w0").alias("n0_eff"), F.col("__w1").alias("n1_eff"), "risk_predicted", "churn_rate")
