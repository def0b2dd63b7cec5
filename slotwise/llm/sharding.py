"""Even shards of whole groups by best-fit-decreasing packing.

Documents with equal texts form a group that stays in one shard. Packing runs at two
levels, so that no task or the driver sees all groups. Tasks first pack their groups,
the largest first, into bundles of a fixed capacity: each group enters the bundle with
the least room that still holds it, found in a balanced tree. The few thousand bundles
are then packed the same way into the shards, at the smallest capacity that needs no
further shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize

#: Bundles a shard is made of when all are full.
BUNDLES = 128
#: Documents numbered together inside a shard.
SLOT_ROWS = 65536


class RoomTree:
    """Bins ordered by the room they have left: a two-level balanced search tree."""

    def __init__(self, width: int = 256) -> None:
        self.width = width
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.tops: list[tuple[int, int]] = []  # the last entry of every leaf but the last

    def add(self, room: int, name: int) -> None:
        at = bisect_left(self.tops, (room, name))
        leaf = self.leaves[at]
        insort(leaf, (room, name))
        if len(leaf) > self.width:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.tops.insert(at, leaf[half - 1])

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.tops, (size, -1))
        while at < len(self.leaves):
            leaf = self.leaves[at]
            place = bisect_left(leaf, (size, -1))
            if place < len(leaf):
                found = leaf.pop(place)
                if not leaf and len(self.leaves) > 1:
                    del self.leaves[at]
                    del self.tops[min(at, len(self.tops) - 1)]
                return found
            at += 1
        return None


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Bin numbers from 0 for sizes in descending order; larger ones get bins of their own."""
    tree, bins, placed = RoomTree(), 0, []
    for size in sizes:
        room, name = tree.take(size) or (max(capacity, size), bins)
        bins += name == bins
        tree.add(room - size, name)
        placed.append(name)
    return placed


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Best-fit-decreasing packing into ``bins`` bins at the smallest capacity that does."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // bins), sizes[0])
    high = low + sizes[0]
    while max(best_fit(sizes, high)) >= bins:
        high *= 2
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(sizes, middle)) < bins:
            high = middle
        else:
            low = middle + 1
    return best_fit(sizes, high)


def _bundled(capacity: int):
    """Packs the groups of one task, which arrive in descending size."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, bins, first = RoomTree(), 0, None
        for frame in frames:
            names = []
            for size in frame["bytes"]:
                room, name = tree.take(size) or (max(capacity, size), bins)
                bins += name == bins
                tree.add(room - size, name)
                names.append(name)
            if len(frame):
                first = frame["task"].iloc[0] if first is None else first
                yield frame.assign(bundle=[(int(first) << 32) + x for x in names])[["key", "piece", "bytes", "bundle"]]

    return run


def shard_documents(
    documents: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deal all documents out to ``shards`` shards of nearly equal size.

    A document's size is the UTF-8 length of its text plus 8 bytes; a null text has no
    bytes. Equal texts go to one shard; only a group larger than an even shard is
    divided, by id, since no shard could hold it. Returns ``(id_column, size, text_crc32,
    law, shard, slot, grown_shard)`` per input row: ``law`` is ``bytes``, ``slot`` numbers
    a shard's rows from 0 without gaps, and ``grown_shard`` is null, as sizes do not fix
    where rows go when a shard is added. Null ids and repeated rows are dealt out like
    any others; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = materialize(documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("key"),
        F.xxhash64(F.col(id_column)).alias("spread"),
    ))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    even = max(1, -(-total // shards))
    capacity = max(1, even // BUNDLES)
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    # At most `shards` groups can be larger than an even shard.
    large = groups.where(F.col("bytes") > even).select(
        "key", F.ceil(F.col("bytes") / capacity).alias("pieces")
    )
    rows = rows.join(F.broadcast(large), "key", "left")
    piece = F.coalesce(F.pmod("spread", "pieces"), F.lit(0))
    rows = rows.withColumn("piece", piece).drop("pieces")
    items = rows.groupBy("key", "piece").agg(F.sum("size").alias("bytes"))
    tasks = min(BUNDLES, max(1, count // 50_000))
    packed = materialize(
        items.repartition(tasks, "key", "piece")
        .sortWithinPartitions(F.col("bytes").desc(), "key", "piece")
        .withColumn("task", F.spark_partition_id())
        .mapInPandas(_bundled(capacity), "key string, piece bigint, bytes bigint, bundle bigint")
    )
    # Bundles number at most about twice the full ones, plus one for each task.
    bundles = packed.groupBy("bundle").agg(F.sum("bytes").alias("bytes")).orderBy(F.col("bytes").desc(), "bundle").toPandas()
    bundles["shard"] = even_bins(bundles["bytes"].tolist(), shards)
    spark = documents.sparkSession
    places = spark.createDataFrame(
        [(int(b), int(s)) for b, s in zip(bundles["bundle"], bundles["shard"], strict=True)], "bundle bigint, shard int"
    )
    where = packed.join(F.broadcast(places), "bundle").select("key", "piece", "shard")
    dealt = rows.join(where, ["key", "piece"]).drop("key", "piece")
    dealt = materialize(dealt.withColumn("part", F.pmod("spread", F.lit(count // SLOT_ROWS + 16))))
    parts = dealt.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "part").orderBy("spread", "id", "text_crc32")
    numbered = dealt.withColumn("slot", F.row_number().over(inside) - 1).join(parts, ["shard", "part"])
    return numbered.select(
        F.col("id").alias(id_column), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("slot") + F.col("before")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
