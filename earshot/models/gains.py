"""Calibration of each sniffer's receiver gain relative to its neighbours.

A *scene* is one beacon, window and site detected by two or more sniffers. Each score is modelled as
the scene's level plus the sniffer's offset, with a ridge penalty on the offsets. Eliminating the
levels from the least-squares problem leaves one sparse equation per sniffer::

    (n_scenes + ridge) * offset - sum over its scenes of their mean offset = excess

where ``excess`` sums the deviations of the sniffer's scores from each scene's mean. Scenes with the
same sniffers have the same coefficients, so they are pre-aggregated by *sniffer set* (the ``cast``
column), and sniffer pairs are never generated. The system is solved with the preconditioned
conjugate gradient method.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.values import is_valid_rssi
from earshot.operators import locate
from earshot.operators.graphs import BLOCK_ROWS
from earshot.operators.partitioning import fan_out
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize

# The system is diagonally dominant by a margin of ridge, so the error of each offset is bounded by
# the largest residual divided by ridge.
_TOLERANCE_DB = 1e-3


def calibrate_gains(
    readings: DataFrame,
    sniffers: DataFrame,
    ridge: float = 10.0,
    block_rows: int = BLOCK_ROWS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each sniffer's ``gain`` as a power ratio, with its sample size in ``n_scenes``.

    Sites are independent. A site with up to ``block_rows`` coefficients is solved in a single task,
    and larger sites use a distributed DataFrame implementation of the same method.
    """
    if ridge <= 0:
        raise ValueError("ridge must be positive")
    sniffer_sets = materialize(_aggregate_sniffer_sets(readings, sniffers, rules))
    large_sites = materialize(
        sniffer_sets.groupBy("site_id").count().where(F.col("count") > block_rows)
    )
    offsets = (
        fan_out(sniffer_sets.join(large_sites, "site_id", "anti"), "site_id")
        .groupBy("site_id")
        .applyInPandas(
            lambda site_pdf: _solve_locally(site_pdf, ridge),
            "sniffer_addr string, n_scenes bigint, offset double",
        )
    )
    if not large_sites.isEmpty():
        large_site_sets = sniffer_sets.join(large_sites, "site_id", "semi")
        offsets = offsets.union(_solve_distributed(large_site_sets, ridge))
    return offsets.withColumn("gain", F.pow(10.0, F.col("offset") / 10)).drop("offset")


def _aggregate_sniffer_sets(
    readings: DataFrame, sniffers: DataFrame, rules: Rules
) -> DataFrame:
    """Return the set ``size``, ``n_scenes`` and ``excess`` per sniffer set and member sniffer."""
    return (
        locate.sniffer_scores(readings.where(is_valid_rssi()), rules=rules)
        .join(sniffers, "sniffer_addr")
        .groupBy("datetime", "adv_addr", "site_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("sniffer_addr", "score"))).alias(
                "heard"
            ),
            F.avg("score").alias("level"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
        .withColumn("cast", F.unhex(F.md5(F.to_json("heard.sniffer_addr"))))
        .select("site_id", "cast", "size", "level", F.inline("heard"))
        .groupBy("site_id", "cast", "size", "sniffer_addr")
        .agg(
            F.count("*").alias("n_scenes"),
            F.sum(F.col("score") - F.col("level")).alias("excess"),
        )
    )


def _solve_locally(sniffer_sets: pd.DataFrame, ridge: float) -> pd.DataFrame:
    sniffer_idx, addresses = pd.factorize(sniffer_sets["sniffer_addr"])
    set_idx, _ = pd.factorize(sniffer_sets["cast"])
    coefficients = (sniffer_sets["n_scenes"] / sniffer_sets["size"]).to_numpy()
    n_scenes = np.bincount(sniffer_idx, sniffer_sets["n_scenes"]).astype(int)
    diagonal = n_scenes + ridge

    residual = np.bincount(sniffer_idx, sniffer_sets["excess"])
    offset = np.zeros_like(residual)
    direction = np.zeros_like(residual)
    prev_rho = 1.0
    while np.abs(residual).max() > ridge * _TOLERANCE_DB:
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        coupling = np.bincount(
            sniffer_idx,
            coefficients * np.bincount(set_idx, direction[sniffer_idx])[set_idx],
        )
        matvec = diagonal * direction - coupling
        alpha = rho / (direction @ matvec)
        offset = offset + alpha * direction
        residual = residual - alpha * matvec
        prev_rho = rho
    return pd.DataFrame(
        {"sniffer_addr": addresses, "n_scenes": n_scenes, "offset": offset}
    )


def _solve_distributed(sniffer_sets: DataFrame, ridge: float) -> DataFrame:
    sniffer_sets = materialize(sniffer_sets)
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("effect")
    diagonal = F.col("n_scenes") + ridge
    state = (
        sniffer_sets.groupBy("sniffer_addr")
        .agg(F.sum("n_scenes").alias("n_scenes"), F.sum("excess").alias("residual"))
        .withColumns({"offset": F.lit(0.0), "direction": F.lit(0.0)})
    )
    state, prev_rho = materialize(state), 1.0
    while True:
        max_residual, rho = state.agg(
            F.max(F.abs(residual)), F.sum(residual**2 / diagonal)
        ).first()
        if max_residual <= ridge * _TOLERANCE_DB:
            return state.select("sniffer_addr", "n_scenes", "offset")
        next_direction = residual / diagonal + rho / prev_rho * direction
        state = state.withColumn("direction", next_direction)
        members = sniffer_sets.join(state, "sniffer_addr")
        set_totals = members.groupBy("cast").agg(F.sum(direction).alias("total"))
        coupling = (
            sniffer_sets.join(set_totals, "cast")
            .groupBy("sniffer_addr")
            .agg(
                F.sum(F.col("n_scenes") / F.col("size") * F.col("total")).alias("pull")
            )
        )
        joined = state.join(coupling, "sniffer_addr")
        joined = joined.withColumn("effect", diagonal * direction - F.col("pull"))
        state = materialize(joined.drop("pull"))
        alpha = rho / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "offset": F.col("offset") + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        state, prev_rho = state.withColumns(updates), rho
