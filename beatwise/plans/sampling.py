"""Random samples of incident rows.

Each row enters a sample independently with the given probability (Bernoulli sampling inside
each task, no shuffle). With a seed the draw repeats on the same input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.status import closed_flag
from beatwise.operators.joins import join_dimension


def sampled_closure_rates(incidents: DataFrame, stations: DataFrame, fraction: float = 0.1,
                          seed: int | None = None) -> DataFrame:
    """Per division: rows in a ``fraction`` sample and the closed-case rate estimated from it."""
    sample = incidents.select("area_id", "status").sample(withReplacement=False,
                                                          fraction=fraction, seed=seed)
    joined = join_dimension(sample, stations.select("area_id", "division"), "area_id")
    return (joined.groupBy("division")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 (F.avg(closed_flag("status")) * 100.0).alias("est_rate_pct")))


def stratified_incident_sample(incidents: DataFrame, stations: DataFrame, fraction: float = 0.1,
                               seed: int | None = None) -> DataFrame:
    """A ``fraction`` sample of incident rows in every division, with the division added.

    The rate is the same in every division, so each row is drawn independently after the join;
    every division's sample size is then binomial with its own row count.
    """
    cols = ["incident_id", "reported_at", "area_id", "offense", "status", "victim_age", "lat", "lon"]
    joined = join_dimension(incidents.select(*cols), stations.select("area_id", "division"),
                            "area_id")
    return (joined.sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("division", *cols))
