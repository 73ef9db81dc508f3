"""Connected components of a bipartite graph of nodes and the texts they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.session import shared_dir, written


def _large_star(e: DataFrame) -> DataFrame:
    """Each vertex links its larger neighbours to the smallest of its neighbourhood."""
    both = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(F.col("b").alias("x"), F.col("a").alias("y")))
    mins = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return both.where(F.col("y") > F.col("x")).join(mins, "x").select(
        F.col("y").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Each vertex and its smaller neighbours link to the smallest of those neighbours."""
    mins = e.groupBy("a").agg(F.min("b").alias("m"))
    j = e.join(mins, "a")
    to_min = j.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = mins.select("a", F.col("m").alias("b"))
    return to_min.unionByName(own).distinct()


def _fingerprint(e: DataFrame):
    return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable along edges (a, b), for every other node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) contract each
    component into a star around its smallest node, in a logarithmic number of rounds; they
    go on until nothing changes. Every step is a grouping by node plus a join, with no pair
    ever emitted inside a group. Edges are checkpointed to the shared folder each round,
    keeping lineage short and making a lost executor cost at most one round.
    """
    shared_dir(edges.sparkSession)

    def cut(df):
        # Cached first, so writing the checkpoint does not compute the round a second time.
        cached = df.persist()
        out = cached.checkpoint()
        cached.unpersist()
        return out

    e = cut(edges.select("a", "b").where("a != b").distinct())
    before, after = None, _fingerprint(e)
    while before != after:
        e = cut(_small_star(_large_star(e)))
        before, after = after, _fingerprint(e)
    return e.select(F.col("a").alias("node"), F.col("b").alias("component"))


def linked_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label every node with the smallest node reachable through shared links.

    Nodes are numbered in their own order and each is tied to the first node of its links, so
    the rounds compare and move pairs of numbers instead of texts. A link shared by a huge
    number of nodes costs time linear in its degree.
    """
    edges = written(edges.select(node, link), "links")
    nodes = written(edges.select(node).distinct().orderBy(node).withColumn("id", F.monotonically_increasing_id()), "nodes")
    numbered = edges.join(nodes, node).select("id", link)
    first = numbered.groupBy(link).agg(F.min("id").alias("first"))
    stars = components(numbered.join(first, link).select(F.col("id").alias("a"), F.col("first").alias("b")))
    # Every node except the first of its component has one edge, to that node.
    labelled = nodes.join(stars.withColumnRenamed("node", "id"), "id", "left").select(
        node, F.coalesce("component", "id").alias("id"))
    return labelled.join(nodes.withColumnRenamed(node, "component"), "id").select(node, "component")
