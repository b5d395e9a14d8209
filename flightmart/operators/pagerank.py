"""Weighted PageRank by block Jacobi iteration.

A dangling node (one with no outgoing links) distributes its score uniformly, like the random jump,
so it only changes the scale of the solution. It is therefore enough to solve
``score = 1 + damping * inflow`` and normalise once. In that form the largest residual bounds every
score's relative error.

Nodes are hash-partitioned into blocks of bounded size. In each pass, one task per block iterates
over its internal links until the scores converge, and Spark then propagates contributions between
blocks. This never needs more passes than plain power iteration, and a graph with few blocks needs
far fewer.
"""

import sys
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from flightmart.operators.joins import aggregate_isolated, union_all
from flightmart.sources.scratch import materialize, release, supersede

ROWS_PER_BLOCK = 1_000_000

# Pickle the UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the ``score`` of each ``node``, given ``links`` with ``src``, ``dst`` and ``weight`` > 0.

    Scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = aggregate_isolated(links, ["src"], F.sum("weight").alias("outflow"))
    damped_weight = (damping * col("weight") / col("outflow")).alias("share")
    transitions = materialize(
        links.join(out_weights, "src").select("src", "dst", damped_weight)
    )
    n_blocks = max(1, ceil((nodes.count() + transitions.count()) / rows_per_block))

    def get_block_id(node_column: str) -> Column:
        return pmod(xxhash64(node_column), lit(n_blocks))

    intra_block_links = transitions.filter(
        get_block_id("src") == get_block_id("dst")
    ).groupBy(get_block_id("dst"))
    cross_block_links = transitions.filter(
        get_block_id("src") != get_block_id("dst")
    ).withColumnRenamed("src", "node")
    # Residuals within and between blocks add up, and normalising can double a relative error.
    max_residual = tolerance / 4

    def compute_block_scores(block_nodes: pa.Table, block_links: pa.Table) -> pa.Table:
        return _solve_block(block_nodes, block_links, max_residual)

    # A node's base score is the contribution from the random jump and from other blocks.
    scores = base_scores = nodes.select("node", lit(1.0).alias("base"))
    while True:
        blocks = (
            base_scores.select("node", "base")
            .groupBy(get_block_id("node"))
            .cogroup(intra_block_links)
        )
        schema = base_scores.select("node", "base", col("base").alias("score")).schema
        scores = supersede(
            scores, blocks.applyInArrow(compute_block_scores, schema.toNullable())
        )
        contributions = cross_block_links.join(scores, "node").select(
            col("dst").alias("node"), (col("share") * col("score")).alias("inflow")
        )
        base_scores = (
            union_all([scores, contributions])
            .groupBy("node")
            .agg(
                (1 + zeroifnull(F.sum("inflow"))).alias("base"),
                F.max("base").alias("assumed"),
            )
        )
        if base_scores.filter(
            F.abs(col("base") - col("assumed")) > max_residual
        ).isEmpty():
            release(transitions)
            total_score = scores.agg(F.sum("score")).scalar()
            return scores.select("node", (col("score") / total_score).alias("score"))


def _solve_block(nodes: pa.Table, links: pa.Table, max_residual: float) -> pa.Table:
    src, dst = (
        pc.index_in(links[endpoint], nodes["node"]).to_numpy()
        for endpoint in ("src", "dst")
    )
    base_scores = nodes["base"].to_numpy()
    weights = links["share"].to_numpy()
    prev_scores = np.zeros_like(base_scores)
    scores = base_scores
    while np.abs(scores - prev_scores).max() > max_residual:
        prev_scores = scores
        scores = base_scores + np.bincount(dst, weights * scores[src], len(base_scores))
    return nodes.append_column("score", pa.array(scores))
