"""Connected components of a graph given as an edge table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows. The graph keeps its components and gets flatter, until
every node is linked straight to the smallest node of its component. Long
chains need few rounds, and no step gathers the neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeline.session import shared_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node among it and its neighbours."""
    pairs = edges
    if larger:
        pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = pairs.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = least.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for each node of ``edges(a, b)``.

    Edges may repeat, point either way and join a node to itself; edges with a
    null end are ignored. Nodes without an edge to another node are left out,
    so an empty table gives no rows.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, edges.select(mark.alias("m")).first()
    while now != before:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        before, now = now, edges.select(mark.alias("m")).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select("b", "b").distinct().toDF("node", "component")
    )
