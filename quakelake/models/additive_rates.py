"""Maximum likelihood fit of event rates as a per-group background plus weighted excitations.

For fixed weights, each group's optimal background rate is the root of a single equation, solved
within the task that holds the group. The resulting profile log-likelihood is concave in the few
weights. One pass over the sites computes its value, gradient and Hessian, and Newton's method
maximizes it.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quakelake.algorithms.groups import repartition_by_keys
from quakelake.schema import build_struct
from quakelake.scratch import cached, materialize

# Convergence threshold for a step's predicted log-likelihood gain, in nats per event.
_TOLERANCE = 1e-9
# A single step cannot reduce a weight below this fraction of its current value.
_MIN_SHARE = 0.02
# Groups are hashed into this many blocks per shuffle partition. A task loads one block at a time.
_BLOCKS_PER_PARTITION = 4


class RateFit(NamedTuple):
    """The `sites` with `background` and `excited` rates, weights, and per-step log-likelihoods."""

    sites: DataFrame
    weights: np.ndarray
    log_likelihoods: list[float]


class _ProfileLikelihood(NamedTuple):
    events: float
    value: float
    slope: np.ndarray
    curvature: np.ndarray


def fit_additive_rates(
    sites: DataFrame,
    group_cols: Sequence[str],
    duration: float,
    exposure: np.ndarray,
    most_passes: int = 200,
) -> RateFit:
    """Fit rates to `sites`, which holds the event count `n` and `excitations` per group and time.

    Every group is observed for `duration`, and `exposure` is the integral of each excitation over
    all groups and that period. Raises if the weights do not converge within `most_passes`.
    """
    num_blocks = _BLOCKS_PER_PARTITION * int(
        sites.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed = sites.withColumn("_group", F.xxhash64(*group_cols))
    keyed = repartition_by_keys(
        keyed.withColumn("_part", F.pmod("_group", F.lit(num_blocks))), "_part"
    )
    # Parameterize by each excitation's expected event count, so all parameters share one scale.
    inv_exposure = np.divide(
        1, exposure, out=np.zeros(len(exposure)), where=exposure > 0
    )

    with cached(keyed):

        def evaluate(params: np.ndarray) -> _ProfileLikelihood:
            sum_terms, _ = _make_block_functions(params, inv_exposure, duration)
            terms = keyed.groupBy("_part").applyInArrow(
                sum_terms, "term int, value double"
            )
            totals = np.zeros(2 + len(exposure) * (1 + len(exposure)))
            for term, value in terms.groupBy("term").sum("value").collect():
                totals[term] = value
            gradient, *neg_hessian = totals[2:].reshape(-1, len(exposure))
            return _ProfileLikelihood(
                totals[0], totals[1] - params.sum(), gradient - 1, np.array(neg_hessian)
            )

        num_events = keyed.agg(F.sum("n")).first()[0] or 0
        initial = (exposure > 0) * num_events / 4 / len(exposure)
        params, history = (
            _maximise(evaluate, initial, most_passes) if num_events else (initial, [])
        )
        _, with_rates = _make_block_functions(params, inv_exposure, duration)
        schema = keyed.drop("excitations").schema
        schema = build_struct(schema, background=DoubleType(), excited=DoubleType())
        fitted = (
            keyed.groupBy("_part")
            .applyInArrow(with_rates, schema)
            .drop("_group", "_part")
        )
        return RateFit(materialize(fitted), params * inv_exposure, history)


def _maximise(
    objective: Callable[[np.ndarray], _ProfileLikelihood],
    params: np.ndarray,
    most_passes: int,
) -> tuple[np.ndarray, list[float]]:
    """Maximize `objective` over positive parameters using Newton's method with step halving."""
    current, step_size = objective(params), 1.0
    history = [current.value]
    for _ in range(most_passes):
        step = step_size * _bounded_step(current, lowest=(_MIN_SHARE - 1) * params)
        if current.slope @ step <= _TOLERANCE * current.events:
            return params, history
        candidate = objective(params + step)
        if candidate.value >= current.value:
            params = params + step
            current = candidate
            step_size = 1.0
            history.append(current.value)
        else:
            step_size /= 2
    raise RuntimeError(f"The rates had not settled after {most_passes} passes")


def _bounded_step(profile: _ProfileLikelihood, lowest: np.ndarray) -> np.ndarray:
    """Maximize the quadratic approximation by coordinate ascent, subject to step >= `lowest`."""
    step = np.zeros(len(lowest))
    damped_diag = np.diag(profile.curvature) + 1 / profile.events / 1e3
    for _ in range(1_000):
        previous_step = step.copy()
        for i, row in enumerate(profile.curvature):
            step[i] = max(
                lowest[i], step[i] + (profile.slope[i] - row @ step) / damped_diag[i]
            )
        if np.abs(step - previous_step).max() <= 1e-4 * np.abs(step).max():
            break
    return step


def _make_block_functions(
    params: np.ndarray, inv_exposure: np.ndarray, duration: float
) -> tuple[Callable, Callable]:
    """Return two per-block functions: one sums the likelihood terms, the other adds rate columns.

    Nested functions are serialized by value, so executors do not need this package installed.
    """

    def solve_background(block: pa.Table) -> tuple[np.ndarray, ...]:
        _, group_idx = np.unique(block["_group"].to_numpy(), return_inverse=True)
        n = block["n"].to_numpy()
        excitations = (
            block["excitations"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(n), -1)
        )
        excitations = excitations * inv_exposure
        excited = excitations @ params
        # Solve sum(n / rate) = duration. The sum's reciprocal is concave in the background rate,
        # so Newton's method converges to the root from below.
        background = np.full(group_idx.max() + 1, 1e-12 / duration)
        while True:
            rate = background[group_idx] + excited
            total = np.bincount(group_idx, n / rate)
            curvature = np.bincount(group_idx, n / rate**2)
            residual = np.maximum(total / duration - 1, 0)
            if residual.max() < 1e-10:
                return group_idx, n, excitations, background[group_idx], excited
            background += residual * total / curvature

    def sum_terms(block: pa.Table) -> pa.Table:
        group_idx, n, excitations, background, excited = solve_background(block)
        rate = background + excited
        weighted = excitations * (n / rate**2)[:, None]
        # A positive background rate decreases as the weights grow, which reduces the curvature.
        group_background = np.bincount(group_idx, background) / np.bincount(group_idx)
        inv_curvature = (group_background * duration > 1e-11) / np.bincount(
            group_idx, n / rate**2
        )
        coupling = np.stack([np.bincount(group_idx, column) for column in weighted.T])
        neg_hessian = weighted.T @ excitations - (coupling * inv_curvature) @ coupling.T
        value = n @ np.log(rate) - group_background.sum() * duration
        terms = np.concatenate(
            [[n.sum(), value], (n / rate) @ excitations, neg_hessian.ravel()]
        )
        return pa.table({"term": np.arange(len(terms), dtype=np.int32), "value": terms})

    def with_rates(block: pa.Table) -> pa.Table:
        *_, background, excited = solve_background(block)
        block = block.drop_columns("excitations").append_column(
            "background", [background]
        )
        return block.append_column("excited", [excited])

    return sum_terms, with_rates
