"""Connected components of a graph given as a table of links.

Alternates two rewrites of the link table until it stops changing: first every
node links its larger neighbours to its smallest one, then its smaller
neighbours and itself.  The table ends as one star per component, whose
centre is the smallest node.  Neighbour minima are partial aggregations, stored before
the join so that Spark can split a hot node's links; no component has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.settings import ensure_checkpoint_dir


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node around it."""
    if larger:
        around = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = around.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
    joined = around.join(least, "node").withColumn("least", F.least("least", "node"))
    if larger:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = (joined.select(F.col("other").alias("a"), F.col("least").alias("b"))
                 .union(joined.select("node", "least")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its smallest node,
    which has no row of its own.

    ``links`` has two columns of one sortable type; direction, repeats and
    links of a node to itself do not matter, links with a NULL are ignored.
    Nodes without links do not appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return links.toDF("node", "component")
        state = summary
        links = _relink(_relink(links, larger=True), larger=False).checkpoint()
