"""Connected components of a graph spread over a cluster, and songs grouped by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import match_key
from starmart.session import shared_dir

#: A key with more than one in this many rows is hot, so there are never more hot keys than this.
HOT_SHARE = 1000


def tell_rows(rows: DataFrame, facts: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with one row of ``facts`` per key, whose ``size`` counts the key's rows.

    Rows of hot keys stay where they are and the few facts go to them, so no
    task gets all rows of one key.
    """
    hot = F.col("size") > n_rows // HOT_SHARE
    few = F.broadcast(facts.where(hot))
    rest = rows.join(few.select(*keys), keys, "left_anti")
    return rows.join(few, keys).unionByName(rest.join(facts.where(~hot), keys))


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) the smallest node reachable from every node: (node, component).

    Each round ties the smaller neighbours of every node to the smallest among
    them, then its larger neighbours to that one as well. This turns each
    component into a star around its smallest node. An edge is only ever moved,
    so dense groups never give more edges than they came with. Nodes without an
    edge to another node have no row.
    """
    shared_dir(edges.sparkSession)  # rounds are stored there
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("size"))
        others = tell_rows(edges, least.where("size > 1"), ["a"], now[0]).where("b != least")
        smaller = others.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        ends = smaller.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "b")
        centres = smaller.groupBy("b").agg(F.count("*").alias("size")).join(ends, "b", "left").withColumn("least", F.coalesce("least", "b"))
        edges = tell_rows(smaller, centres, ["b"], now[0]).select("a", F.col("least").alias("b")).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def canonical_songs(songs: DataFrame) -> DataFrame:
    """One common id for staged songs that plays cannot tell apart.

    Song ids are linked by a row each with equal title, artist name and whole
    seconds, and links carry on. One row per song_id: ``canonical_id`` is the
    smallest id of its group, ``song_ids`` the number of ids in it.
    """
    found = match_key(songs.where("song_id is not null")).select("song_id", "title", "artist_name", "_seconds").distinct().checkpoint()
    key = ["title", "artist_name", "_seconds"]
    of_key = found.dropna(subset=key).groupBy(*key).agg(F.min("song_id").alias("least"), F.count("*").alias("size")).where("size > 1")
    edges = tell_rows(found, of_key, key, found.count()).select(F.col("song_id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(edges).toDF("song_id", "canonical_id").checkpoint()
    sizes = groups.groupBy("canonical_id").agg(F.count("*").alias("size"))
    linked = tell_rows(groups, sizes, ["canonical_id"], groups.count())
    return found.select("song_id").distinct().join(linked, "song_id", "left").select(
        "song_id", F.coalesce("canonical_id", "song_id").alias("canonical_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("song_ids")
    )
