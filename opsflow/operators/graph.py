"""Reachability in a directed graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.joins import salted_join
from opsflow.sources.scratch import materialize, create_scratch_dir

# Most searches finish within this many steps and avoid the cost of attempting path doubling.
_MAX_SINGLE_HOP_STEPS = 16

# Path doubling may produce up to twice as many paths as edges, or this many on a small graph.
_MIN_PATH_BUDGET = 1_000_000
_MAX_PATHS_THROUGH_NODE = 10_000


def compute_shortest_hops(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a seed ``node``, with its minimum number of ``hops``.

    ``edges`` are directed from ``source`` to ``target``. The search is breadth-first, with no depth
    limit. Each step is written once to shared storage, so lineage is truncated, a lost executor
    costs at most one step, and Spark knows the frontier's actual size when deciding whether to
    broadcast it.

    Deep searches use path doubling: paths are self-joined as long as their count stays within
    budget. Each self-join doubles the levels covered per step, so a long chain needs only a few
    extra steps.
    """
    scratch_dir = create_scratch_dir(seeds.sparkSession)
    edges = materialize(edges.where(F.col("source") != F.col("target")).distinct())
    new_nodes = seeds.select("node", F.lit(0).alias("hops")).distinct()
    reader = seeds.sparkSession.read.schema(new_nodes.schema)
    paths = edges
    stride = 1
    next_doubling_step = _MAX_SINGLE_HOP_STEPS
    step_dirs = []
    for step in count():
        step_dirs.append(f"{scratch_dir}/{step}")
        new_nodes.write.parquet(step_dirs[-1])
        # The frontier holds the last `stride` BFS levels, and each path advances `stride` hops.
        frontier = reader.parquet(step_dirs[-1])
        visited = reader.parquet(*step_dirs)
        if frontier.isEmpty():
            return visited
        if step == next_doubling_step:
            remaining_paths = _exclude_nodes(
                paths, "source", reader.parquet(*step_dirs[:-2])
            )
            if _can_double_paths(
                remaining_paths, limit=max(2 * edges.count(), _MIN_PATH_BUDGET)
            ):
                paths = materialize(_double_paths(remaining_paths))
                stride = 2 * stride
                frontier = reader.parquet(*step_dirs[-2:])
                next_doubling_step = step + 2
            else:
                next_doubling_step = 2 * step
        candidates = (
            salted_join(
                paths,
                frontier.withColumnRenamed("node", "source"),
                ["source"],
                "target",
            )
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("hops") + stride).alias("hops"))
        )
        new_nodes = _exclude_nodes(candidates, "node", visited)


def _exclude_nodes(df: DataFrame, node_col: str, nodes: DataFrame) -> DataFrame:
    return df.join(nodes.select(F.col("node").alias(node_col)), node_col, "left_anti")


def _can_double_paths(paths: DataFrame, limit: int) -> bool:
    """Check whether self-joining ``paths`` stays within the total and per-node path limits."""
    endpoints = paths.unpivot([], ["source", "target"], "end", "node")
    in_degree, out_degree = (
        F.count_if(F.col("end") == end) for end in ("target", "source")
    )
    per_node = endpoints.groupBy("node").agg(
        (in_degree.cast("double") * out_degree).alias("paths")
    )
    total, max_per_node = per_node.agg(F.sum("paths"), F.max("paths")).first()
    return (
        total is not None and total <= limit and max_per_node <= _MAX_PATHS_THROUGH_NODE
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    left, right = (paths.withColumnRenamed(end, "via") for end in ("target", "source"))
    doubled_paths = left.join(right, "via").select("source", "target")
    return doubled_paths.where(F.col("source") != F.col("target")).distinct()
