"""Connected components of a bipartite graph by iterative minimum-label propagation.

Nodes on the left (for example person ids) are linked through shared right-hand values
(for example mailboxes). Every left node starts with its own id as label; each round a
right value takes the least label of its left nodes, then every left node takes the
least label of its right values. Labels only decrease, so the loop ends when a round
changes nothing; the final label of a node is the least id of its component.

Each round is two aggregations that combine map-side and one pointer-jumping join,
followed by a reliable checkpoint, so the lineage stays one round long and a lost
executor recomputes at most one round. The loop runs on the driver but only counts
changed labels; no node data passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str, via: str,
                         label: str = "component") -> DataFrame:
    """Label each row of ``nodes`` (column ``node``) with the least ``node`` of its component.

    ``edges`` holds (``node``, ``via``) links; nodes without links keep their own id.
    After each propagation round every node also takes the label of its label (pointer
    jumping), so long chains converge in a number of rounds that grows with the log of
    their length. The loop ends when a round changes nothing.
    """
    checkpoint_dir(nodes.sparkSession)
    links = edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    links = links.checkpoint(eager=True)
    labels = nodes.select(node).distinct().withColumn(label, F.col(node)).checkpoint(eager=True)
    while True:
        via_labels = links.join(labels, node).groupBy(via).agg(F.min(label).alias("_via_label"))
        offered = links.join(via_labels, via).groupBy(node).agg(F.min("_via_label").alias("_offer"))
        propagated = labels.join(offered, node, "left").select(
            node, F.least(F.col(label), F.coalesce("_offer", label)).alias(label), F.col(label).alias("_before")
        )
        hops = propagated.select(F.col(node).alias(label), F.col(label).alias("_hop"))
        updated = (
            propagated.join(hops, label, "left")
            .select(node, F.least(F.col(label), F.coalesce("_hop", label)).alias(label), "_before")
            .withColumn("_changed", F.col(label) < F.col("_before"))
            .drop("_before")
            .checkpoint(eager=True)
        )
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
