"""Cluster people by their work patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from shiftpay.functions.clock import is_weekend
from shiftpay.functions.pay_rules import BANDS
from shiftpay.operators.bands import person_days
from shiftpay.operators.shifts import PERSON
from shiftpay.policy import STANDARD_POLICY, PayPolicy
from shiftpay.toolkit.frames import extend, summarize
from shiftpay.toolkit.scratch import materialize_with

SHARE_COLUMNS = ("before_share", "after_share", "weekend_share", "overtime_share")


def build_work_profiles(
    shifts: DataFrame, policy: PayPolicy = STANDARD_POLICY, min_days: int = 10
) -> DataFrame:
    """Compute the ``SHARE_COLUMNS`` for each person with at least ``min_days`` worked and any paid time.

    The first two are fractions of quarter-hours worked; the other two are fractions of days worked.
    """
    profiles_df = summarize(
        person_days(shifts, policy),
        PERSON,
        days="count(*)",
        before_share=f"try_divide(sum(evening_before_q), sum({BANDS.total}))",
        after_share=f"try_divide(sum(evening_after_q), sum({BANDS.total}))",
        weekend_share=f"count_if({is_weekend('work_date')}) / count(*)",
        overtime_share=f"count_if({BANDS.total} > {policy.regular_q}) / count(*)",
    )
    return profiles_df.filter(f"days >= {min_days} AND before_share IS NOT NULL").drop(
        "days"
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` using k-means on the unscaled shares. IDs follow the centroids' sort order."""
    profiles_df, metrics = materialize_with(profiles, persons="count(*)")
    if not metrics["persons"]:
        return extend(profiles_df, cluster_id="0")
    features_df = profiles_df.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=20, tol=1e-3, solver="row").fit(
        features_df
    )
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        for centroid in sorted(centroid.tolist() for centroid in model.clusterCenters())
    )
    distances_df = extend(profiles_df, distances=f"array({distances})")
    nearest_cluster = "int(array_position(distances, array_min(distances)) - 1)"
    return extend(distances_df, cluster_id=nearest_cluster).drop("distances")
