"""Fit ``gross = till level x day factor`` to match both the per-till and per-day totals.

This is a Poisson model with two fixed effects. Given the day factors, each till's level has a
closed form, which leaves a convex problem with one unknown per day. Newton's method converges in
a few iterations even when days are sparsely connected and iterative proportional fitting would
need thousands. Spark aggregates the gradient and Hessian over the tills; only those aggregates,
whose size depends solely on the number of days, are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage.folders import materialize

MAX_ITERATIONS = 200
# Convergence is quadratic, so after a step this small the remaining error is near 1e-12.
CONVERGENCE_TOLERANCE = 1e-6
# Totals within this relative tolerance are at the limit of floating-point precision.
NOISE_FLOOR = 1e-14
# Maximum change in a log factor per iteration, which keeps Newton's method from overshooting.
MAX_STEP_SIZE = 0.75


def fit_day_factors(daily_revenue: DataFrame, n_days: int) -> np.ndarray:
    """Fit one factor per day, normalized to mean 1 within each set of days connected by tills.

    ``daily_revenue`` has ``device_id``, ``day_no`` in ``[0, n_days)``, and a positive ``gross``.
    """
    observed = np.zeros(n_days)
    log_factors = np.zeros(n_days)
    day_totals = daily_revenue.groupBy("day_no").agg(F.sum("gross"), F.count("*"))
    for day_no, gross, n_tills in day_totals.collect():
        observed[day_no], log_factors[day_no] = gross, np.log(float(gross) / n_tills)

    calendars = materialize(_group_by_trading_calendar(daily_revenue), "calendars")
    for _ in range(MAX_ITERATIONS):
        overlap = _compute_overlap_matrix(calendars, np.exp(log_factors))
        reachable = _compute_day_reachability(overlap)
        step = _newton_step(overlap, observed, reachable)
        step_size = np.abs(step).max()
        log_factors += step * MAX_STEP_SIZE / max(step_size, MAX_STEP_SIZE)
        if step_size < CONVERGENCE_TOLERANCE or np.allclose(
            overlap.sum(axis=1), observed, NOISE_FLOOR, 0
        ):
            factors = np.exp(log_factors)
            return factors * reachable.sum(axis=1) / (reachable @ factors)
    raise ArithmeticError(f"the day factors did not settle in {MAX_ITERATIONS} passes")


def _group_by_trading_calendar(daily_revenue: DataFrame) -> DataFrame:
    """Group tills that traded on the same set of days and sum their revenue."""
    return (
        daily_revenue.groupBy("device_id")
        .agg(
            F.sort_array(F.collect_list("day_no")).alias("days"),
            F.sum("gross").alias("gross"),
        )
        .groupBy("days")
        .agg(F.sum("gross").cast("double").alias("gross"))
    )


def _compute_overlap_matrix(calendars: DataFrame, factors: np.ndarray) -> np.ndarray:
    """For each pair of days, sum till revenue weighted by both days' fitted shares of it."""
    partial_sums = calendars.mapInArrow(
        partial(_compute_partial_overlap, factors=factors), "entry long, value double"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    overlap = np.zeros((len(factors), len(factors)))
    overlap.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return overlap


def _compute_partial_overlap(
    batches: Iterator[pa.RecordBatch], factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    overlap = np.zeros((len(factors), len(factors)))
    for batch in batches:
        days = batch["days"].flatten().to_numpy()
        shares = np.zeros((batch.num_rows, len(factors)))
        shares[batch["days"].value_parent_indices().to_numpy(), days] = factors[days]
        shares /= shares.sum(axis=1, keepdims=True)
        overlap += shares.T @ (shares * batch["gross"].to_numpy()[:, None])
    entries = np.flatnonzero(overlap)
    yield pa.record_batch({"entry": entries, "value": overlap.flat[entries]})


def _compute_day_reachability(overlap: np.ndarray) -> np.ndarray:
    """Return the transitive closure of the graph of days connected by shared tills."""
    reachable = (overlap > 0) | np.eye(len(overlap), dtype=bool)
    for _ in range(len(overlap).bit_length()):
        reachable = reachable @ reachable
    return reachable


def _newton_step(
    overlap: np.ndarray, observed: np.ndarray, reachable: np.ndarray
) -> np.ndarray:
    """Compute the Newton update for the log factors.

    Only ratios matter within a connected component, so its highest-revenue day is held fixed
    while solving.
    """
    residual = observed - overlap.sum(axis=1)
    off_diagonal = overlap - np.diag(overlap.diagonal())
    hessian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
    reference_days = np.where(reachable, observed, -1).argmax(axis=1)
    is_free = reference_days != np.arange(len(observed))
    step = np.zeros(len(observed))
    step[is_free] = np.linalg.solve(
        hessian[np.ix_(is_free, is_free)], residual[is_free]
    )
    return step - reachable @ step / reachable.sum(axis=1)
