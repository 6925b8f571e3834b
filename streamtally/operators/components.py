"""Connected components by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Most nodes of a graph whose table of smallest neighbours is broadcast.  Then the
# edges of a hub stay spread over their tasks; in larger graphs Spark splits
# them by their size (``spark.sql.adaptive.skewJoin.enabled``).
BROADCAST_NODES = 200_000


def few_tasks(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` in one task per core if they are few: a round over a small graph
    would otherwise be spent on starting tasks and on their files."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism) if n_rows <= BROADCAST_NODES else rows


def _with_smallest(rows: DataFrame, group: str, member: str, n_rows: int) -> DataFrame:
    """Add the smallest ``member`` of each row's ``group`` as ``m``."""
    smallest = few_tasks(rows.groupBy(group).agg(F.min(member).alias("m")), n_rows)
    return rows.join(F.broadcast(smallest) if n_rows <= BROADCAST_NODES else smallest, group)


def _towards_smallest(edges: DataFrame, n_edges: int) -> DataFrame:
    """For every ``u``, point its neighbours ``v`` and itself at the smallest of them all."""
    return _with_smallest(edges, "u", "v", n_edges).withColumn("m", F.least("m", "u"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    found = _towards_smallest(both, 2 * n_edges).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return few_tasks(found.distinct(), 2 * n_edges)


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    # Every edge of a large star already leads from a node to a smaller one.
    found = _towards_smallest(edges, n_edges)
    return few_tasks(found.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(found.select("u", F.col("m").alias("v"))).where("u > v").distinct(), n_edges)


def linked_groups(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label each ``node`` with the smallest node of its connected group, where
    two nodes are linked when they share a ``via`` value (transitively).

    Nodes that share a value are first tied to the smallest of them.  Then two
    steps alternate until no edge changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest it knows.  Paths shrink
    by about half each time, so a long chain takes logarithmically many
    rounds.  Each round is checkpointed in ``spark.checkpoint.dir``, so the
    plan does not grow and a lost executor costs one round at most.  Returns
    ``node, label``; rows with a null are left out.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(via).alias("w")).where(
        F.col("n").isNotNull() & F.col("w").isNotNull()).distinct().checkpoint()
    n_pairs = pairs.count()
    pairs = few_tasks(pairs, n_pairs)
    links = few_tasks(_with_smallest(pairs, "w", "n", n_pairs).where("n > m")
                       .select(F.col("n").alias("u"), F.col("m").alias("v")).distinct(), n_pairs).checkpoint()
    seen = None
    while True:
        # Equal sets of edges have equal counts and sums of hashes.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        # A large star has no more edges than the graph it was made from, twice counted.
        links = _small_star(_large_star(links, state[0]), 2 * state[0]).checkpoint()
    found = pairs.select("n").distinct().join(links.withColumnRenamed("u", "n"), "n", "left")
    return few_tasks(found.select(F.col("n").alias(node), F.coalesce("v", "n").alias("label")), n_pairs)
