"""Connected components of a graph given as a table of links.

Components are found by alternating two steps until nothing changes.  The
large-star step connects every node's larger neighbours to its smallest
neighbour, the small-star step connects its smaller neighbours to the smallest
of them.  Paths shorten by a factor each time, so a chain of thousands of links
takes a few rounds, not one round per link.  Each step is one partial minimum
and one join: a node linked to a third of all others is one aggregate key, and
its rows are on the side of the join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``(node, component)``, where ``component`` is the
    smallest node of the component.

    A link of a node to itself lists the node; a node without any link is not
    listed.  NULL ends are ignored, repeated and reversed links count once.
    """
    staging = Staging(links.sparkSession, "components")
    links = staging.write(links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    # every link points from the larger node to the smaller one
    stars = staging.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        new = staging.write(_small_star(_large_star(stars)))
        staging.drop(stars)
        stars = new
        # equal sums of link hashes: the set of links is the same as before
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def link_patients(patients: DataFrame) -> DataFrame:
    """Group patient keys that share a non-NULL hospital number or a non-empty
    health-card code, directly or through a chain: ``pid, group_id,
    group_size``; an unlinked patient is its own group of one.

    Patients and their numbers are the nodes of the graph, so no pairs of
    patients are formed.  Patient nodes sort before number nodes, which makes
    the smallest ``pid`` of a group its name.
    """
    keyed = patients.where(F.col("pid").isNotNull())
    patient = F.concat(F.lit("0:"), F.col("pid"))
    links = keyed.select(
        patient.alias("a"),
        F.explode(
            F.array(
                patient,
                F.concat(F.lit("1:nhc:"), F.col("nhc").cast("string")),
                F.when(F.col("cip") != "", F.concat(F.lit("1:cip:"), F.col("cip"))),
            )
        ).alias("b"),
    )
    groups = connected_components(links).where(F.col("node").startswith("0:"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.substring("node", 3, 2**31 - 1).alias("pid"), F.substring("component", 3, 2**31 - 1).alias("group_id"), "group_size"
    )
