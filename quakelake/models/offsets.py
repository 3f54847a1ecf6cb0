"""Estimate each network's magnitude bias from events reported by two networks.

The offsets minimise the sum of squared residuals with an L2 penalty on the offsets. This gives
the linear system (I + L) x = b, where L is the Laplacian of the network graph, weighted by shared
events, and b holds each network's summed magnitude differences from its partners.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.functions.events import has_plausible_mag, list_entries, network_event_id
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize, materialize_measured

# Maximum number of networks for the dense solver, which limits the matrix to 2 MB.
MAX_DENSE_NETWORKS = 500

# Residual tolerance. It also bounds the solution error, as no eigenvalue of I + L is below 1.
_TOLERANCE = 1e-10


def fit_magnitude_offsets(
    events: DataFrame, dense_networks: int = MAX_DENSE_NETWORKS
) -> DataFrame:
    """Return the number of matched event `pairs` and the fitted `mag_offset` for each network."""
    magnitudes = materialize(
        events.where(has_plausible_mag()).select(
            *EVENT_KEY, F.col("mag").cast("double"), "ids"
        )
    )
    graph, metrics = materialize_measured(
        _build_network_graph(magnitudes),
        networks=F.count_if(F.col("net") == F.col("partner")),
    )
    solve = (
        _solve_dense
        if metrics["networks"] <= dense_networks
        else _solve_by_conjugate_gradients
    )
    return (
        graph.groupBy("net")
        .agg(F.sum("pairs").alias("pairs"))
        .join(solve(graph), "net")
    )


def _build_network_graph(magnitudes: DataFrame) -> DataFrame:
    """Build (`net`, `partner`) edges with pair counts and summed magnitude differences (`excess`).

    Every network also gets a zero-weight self-loop.
    """
    event = F.struct(*EVENT_KEY, "mag")
    associated_ids = magnitudes.select(
        event.alias("a"), F.explode(list_entries("ids")).alias("id")
    )
    pairs = (
        associated_ids.join(
            magnitudes.select(event.alias("b"), network_event_id().alias("id")), "id"
        )
        .where(F.col("a.net") != F.col("b.net"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    return (
        symmetric_pairs.select(
            "a.net", "b.net", F.lit(1), F.col("a.mag") - F.col("b.mag")
        )
        .union(magnitudes.select("net", "net", F.lit(0), F.lit(0.0)))
        .toDF("net", "partner", "pairs", "excess")
        .groupBy("net", "partner")
        .agg(F.sum("pairs").alias("pairs"), F.sum("excess").alias("excess"))
    )


def _solve_dense(graph: DataFrame) -> DataFrame:
    edges = pd.DataFrame(graph.collect(), columns=graph.columns)
    row_idx, nets = pd.factorize(edges["net"])
    adjacency = np.zeros((len(nets), len(nets)))
    adjacency[row_idx, nets.get_indexer(edges["partner"])] = edges["pairs"]
    excess = edges.groupby(row_idx)["excess"].sum().to_numpy(float)
    offsets = np.linalg.solve(np.diag(1 + adjacency.sum(axis=1)) - adjacency, excess)
    solution = pa.table({"net": pa.array(nets, pa.string()), "mag_offset": offsets})
    return graph.sparkSession.createDataFrame(solution)


def _solve_by_conjugate_gradients(graph: DataFrame) -> DataFrame:
    """Solve for the offsets with distributed conjugate gradients.

    The solution `x`, residual `r` and search direction `p` are stored as DataFrame columns.
    """
    x, r, p, matvec = map(F.col, ("x", "r", "p", "image"))
    initial_state = graph.groupBy("net").agg(
        F.lit(0.0).alias("x"), F.sum("excess").alias("r")
    )
    state, norms = materialize_measured(
        initial_state.withColumn("p", r), rr=F.sum(r * r)
    )
    while norms["rr"] > _TOLERANCE**2:
        neighbour_sums = (
            graph.join(state.select(F.col("net").alias("partner"), "p"), "partner")
            .groupBy("net")
            .agg(
                F.sum("pairs").alias("degree"), F.sum(F.col("pairs") * p).alias("pull")
            )
        )
        matvec_expr = (F.col("degree") + 1) * p - F.col("pull")
        with_matvec = state.join(neighbour_sums, "net").withColumn("image", matvec_expr)
        with_matvec, metrics = materialize_measured(
            with_matvec, curvature=F.sum(p * matvec)
        )
        step = norms["rr"] / metrics["curvature"]
        previous_rr = norms["rr"]
        updated = with_matvec.select(
            "net", (x + p * step).alias("x"), (r - matvec * step).alias("r"), "p"
        )
        state, norms = materialize_measured(updated, rr=F.sum(r * r))
        state = state.withColumn("p", r + p * (norms["rr"] / previous_rr))
    return state.select("net", x.alias("mag_offset"))
