"""Connected components, of plain graphs and of members that share identifiers.

Members sharing an identifier are linked through the identifier; pairs of members are never
formed, so an identifier shared by a million members costs a million edges, not half
a trillion. Every round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root

def min_label_components(edges: DataFrame, member: str = "member", node: str = "node") -> DataFrame:
    """(member, component) where component is the least member id reachable."""
    kinds = dict(edges.dtypes)
    # One type for both ends; members sort before identifiers, so the least end is a member.
    ends = edges.where(F.col(member).isNotNull() & F.col(node).isNotNull()).select(
        F.struct(F.lit(0).alias("kind"), F.col(member).alias("member"),
                 F.lit(None).cast(kinds[node]).alias("identifier")).alias("one"),
        F.struct(F.lit(1).alias("kind"), F.lit(None).cast(kinds[member]).alias("member"),
                 F.col(node).alias("identifier")).alias("other"),
    )
    return star_components(ends).where("node.kind = 0").select(
        F.col("node.member").alias("member"), F.col("component.member").alias("component")
    )


def star_components(edges: DataFrame, one: str = "one", other: str = "other") -> DataFrame:
    """(node, component) for every node of an undirected graph, where component is the least
    node reachable.

    Each round links every node to the least of its neighbours and itself, first for its
    greater neighbours (large stars), then for its smaller ones (small stars), until every
    component is one star. Chains shorten by a factor a round, so the rounds grow with the
    logarithm of the longest chain. A node's least neighbour is a map-side combined
    aggregate joined back to its edges, so no node's neighbours are gathered in one place.
    Edges with a null end are ignored; a node linked only to itself is its own component.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(one).alias("u"), F.col(other).alias("v")).where("u is not null and v is not null")
    alone = ends.where("u = v").select("u", "v")
    links = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = links.checkpoint(eager=True)
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every edge now points from the greater to the smaller node.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
            .checkpoint(eager=True)
        )
        same = F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)), F.count("*")
        if small.agg(*same).first() == links.agg(*same).first():
            break
        links = small
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(links.select("v", "v")).union(alone).groupBy("node").agg(
        F.min("component").alias("component")
    )
