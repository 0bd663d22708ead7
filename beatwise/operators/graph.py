"""Connected components by randomised contraction.

Every round each node points at the neighbour (or itself) that ranks first, and the edges are
redrawn between the nodes pointed at. The first round ranks nodes by id: groups whose members all
link to their smallest one, as :func:`group_links` draws them, are done at once. Later rounds rank
by a random priority that changes each time, so a chain shrinks by a constant factor whatever its
numbering, and the number of rounds grows with the logarithm of the largest component. The loop
ends when no edge is left, so the answer never depends on a round limit.

A node with very many edges meets only partial aggregates (its smallest neighbour) and joins whose
hot partitions adaptive execution can split. Each round is written to the checkpoint folder, so
plans stay short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage


def connected_components(edges: DataFrame, src: str, dst: str, node: str = "node",
                         label: str = "component") -> DataFrame:
    """``node, label`` for every node with a link to another node.

    ``edges`` links two long ids per row, in either direction and with repeats; loops and NULL
    ends are ignored. The label of a component is its smallest node id.
    """
    live = cut_lineage(edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b"))
                       .where("_a <> _b").distinct())
    labels = (live.select(F.col("_a").alias(node)).union(live.select("_b")).distinct()
              .withColumn("_label", F.col(node)))
    turn = 0
    while not live.isEmpty():
        turn += 1

        def ranked(column: str):
            priority = F.col(column) if turn == 1 else F.xxhash64(F.col(column), F.lit(turn))
            return F.struct(priority.alias("priority"), F.col(column).alias("id"))

        ends = live.union(live.select("_b", "_a"))
        chosen = cut_lineage(
            ends.groupBy("_a").agg(F.min(ranked("_b")).alias("_best"))
            .select(F.col("_a").alias("_from"), F.least(ranked("_a"), "_best")["id"].alias("_to")))
        labels = (labels.join(chosen, F.col("_label") == F.col("_from"), "left")
                  .select(node, F.coalesce("_to", "_label").alias("_label")))
        if turn % 6 == 0:
            labels = cut_lineage(labels)
        other = chosen.select(F.col("_from").alias("_from2"), F.col("_to").alias("_to2"))
        live = cut_lineage(live.join(chosen, F.col("_a") == F.col("_from"))
                           .join(other, F.col("_b") == F.col("_from2"))
                           .select(F.least("_to", "_to2").alias("_a"),
                                   F.greatest("_to", "_to2").alias("_b"))
                           .where("_a <> _b").distinct())
    labels = cut_lineage(labels)
    smallest = labels.groupBy("_label").agg(F.min(node).alias(label))
    return labels.join(smallest, "_label").select(node, label)


def group_links(members: DataFrame, member: str, group_cols) -> DataFrame:
    """``src, dst`` edges that connect all members of each group to its smallest member.

    ``members`` holds one row per membership; a group of n members gives n - 1 edges, never all
    of its pairs.
    """
    keys = list(group_cols)
    first = members.groupBy(*keys).agg(F.min(member).alias("src"))
    return (members.join(first, keys).select("src", F.col(member).alias("dst"))
            .where("src <> dst"))
