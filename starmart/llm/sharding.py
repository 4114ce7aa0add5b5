"""Dealing rows into shards on a hash ring whose shards have fixed room.

Every shard owns many points of a ring; a row belongs to the next point
clockwise from its own hash. A shard that is full passes further rows on
clockwise. The rooms add up to the number of rows, so the shards' row counts
differ by one at most, while most rows stay with the shard the ring gives them
and so keep it when the number of shards changes.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Places on the ring. They do not depend on the number of shards, so a row's place never changes.
SLICES = 1 << 16
POINTS_PER_SHARD = 128
PLACED = "slice int, from_row long, to_row long, shard int, first_slot long"


def ring_slice(*keys: Column) -> Column:
    """The slice of the ring that the hash of the keys falls into."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLICES)).cast("int")


def ring_points(spark, shards: int) -> list[tuple[int, int]]:
    """The slice and shard of every ring point, clockwise, from hashes of the points' names.

    A shard's points do not depend on how many other shards there are.
    """
    points = spark.range(shards * POINTS_PER_SHARD).select(
        ring_slice(F.lit("ring point"), F.col("id")).alias("slice"), (F.col("id") / POINTS_PER_SHARD).cast("int").alias("shard")
    )
    return sorted((p["slice"], p["shard"]) for p in points.collect())


def fill_shards(counts: list[int], points: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each slice go: (slice, first row, end, shard, slot of the first row).

    Each slice first fills the shard of the next ring point; what finds no room
    moves on clockwise, past full shards, once all slices had their turn.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed = []

    def place(part: int, start: int, shard: int) -> int:
        taken = min(counts[part] - start, room[shard] - used[shard])
        if taken:
            placed.append((part, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return start + taken

    left = [place(i, 0, points[bisect.bisect_left(points, (i, 0)) % len(points)][1]) for i in range(len(counts))]
    roomy = [x for x in points if used[x[1]] < room[x[1]]]
    for part, start in enumerate(left):
        while start < counts[part]:
            _, shard = roomy[bisect.bisect_left(roomy, (part, 0)) % len(roomy)]
            start = place(part, start, shard)
            if used[shard] == room[shard]:
                roomy = [x for x in roomy if x[1] != shard]
    return placed


def deal_into_shards(rows: DataFrame, shards: int, keys: list[str]) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``keys`` place a row on the ring and order the rows of a slice; they should
    tell rows apart. Rows equal in all keys, null keys among them, get slots of
    their own in any order. No rows give no rows. Columns already named
    ``shard`` or ``slot`` are replaced.

    The driver sees one count for each of ``SLICES`` slices, whatever the number
    of rows.
    """
    spark = rows.sparkSession
    sliced = rows.drop("shard", "slot").withColumn("_slice", ring_slice(*keys))
    found = dict(sliced.groupBy("_slice").count().collect())
    placed = fill_shards([found.get(i, 0) for i in range(SLICES)], ring_points(spark, shards), shards)
    places = F.broadcast(spark.createDataFrame(placed, PLACED))
    numbered = sliced.withColumn("_row", F.row_number().over(Window.partitionBy("_slice").orderBy(*keys)) - 1)
    here = (numbered["_slice"] == places["slice"]) & (numbered["_row"] >= places["from_row"]) & (numbered["_row"] < places["to_row"])
    return numbered.join(places, here).select(
        *[numbered[c] for c in rows.columns if c not in ("shard", "slot")],
        places["shard"],
        (places["first_slot"] + numbered["_row"] - places["from_row"]).cast(T.LongType()).alias("slot"),
    )


def document_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and its text's checksum."""
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = deal_into_shards(sized, shards, ["doc_id", "text_crc32", "size"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
