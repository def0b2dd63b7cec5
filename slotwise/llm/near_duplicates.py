"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. A document's sketch is the ``SKETCH``
smallest hashes of its shingle set. Two sets with a Jaccard similarity of at
least ``threshold`` share at least ``overlap`` of the smallest hashes of their
union, all of which both sketches hold, but for a chance near 1e-5 at the
threshold itself (for sets that fit into their sketches the count is exact).
They therefore share one of the rarest ``SKETCH - overlap + 1`` values of each
sketch, and only those values enter the inverted lists: a passage that many
documents quote lists just the documents that consist mostly of it.

Lists are not expanded into all pairs. Every document of a list is first held
against one or two documents of that list; links found there merge documents
into components, and only documents of different components are compared
further. Around a large component many documents may lie just below the
threshold. They and its members are told apart by what each does not share with
the component's centre, the shingles that most members hold: two documents link
only if enough of these differences agree, and most differences are rare. Every
link is confirmed on the full shingle sets of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.words import mix, pack_texts, pieces, shingle_sets, tidy, unpack_texts
from slotwise.session import materialize

SKETCH = 32
#: Lists longer than this are also compared with a document drawn by the list's value.
LONG_LIST = 8
#: Parts into which the documents around one centre are dealt, so that no task meets them all.
CENTRE_PARTS = 256


def _longs(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) for x in sets)], dtype=np.int32)
    flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                sums = [mix(x).sum(dtype=np.uint64) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        _longs([x[:SKETCH] for x in sets]),
                    ],
                    ["id", "size", "key1", "key2", "sketch"],
                )

    return run


def _confirmed(width: int, percent: int):
    """Keeps the pairs whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                a, b = (shingle_sets(unpack_texts(part, end), width) for end in ("_a", "_b"))
                sets = zip(a, b, strict=True)
                keep = []
                for a, b in sets:
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * common >= percent * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _overlap(threshold: float) -> int:
    """Shared values that two sketches of the union's size have, 4.5 deviations below the mean."""
    return max(1, int(SKETCH * threshold - 4.5 * (SKETCH * threshold * (1 - threshold)) ** 0.5))


def _rarest_values(classes: DataFrame, threshold: float) -> DataFrame:
    """Inverted lists ``(value, id, size)`` of each sketch's rarest values that others share."""
    values = classes.select("id", "size", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").count().where("count > 1")
    kept = (
        values.join(shared, "value")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_set(F.struct("count", "value"))).alias("shared"))
    )
    needed = F.least(F.lit(_overlap(threshold)), F.ceil(F.lit(threshold) * F.col("size") - 1e-9))
    # Values that no other sketch holds are the rarest; they fill places but list nothing.
    alone = F.least(F.lit(SKETCH), "size") - F.size("shared")
    places = F.least(F.lit(SKETCH), "size") - needed + 1 - alone
    return (
        kept.where(places > 0)
        .select("id", "size", F.explode(F.slice("shared", F.lit(1), places.cast("int"))).alias("v"))
        .select("v.value", "id", "size")
    )


def _likely(one: str, other: str, threshold: float) -> Column:
    """Whether two sketches, in columns with these endings, allow the threshold."""
    shared = F.size(F.array_intersect(f"sketch{one}", f"sketch{other}"))
    fewest = F.ceil(F.lit(threshold) * F.greatest(f"size{one}", f"size{other}") - 1e-9)
    return shared >= F.least(F.lit(_overlap(threshold)), fewest)


def _links(likely: DataFrame, packed: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold."""

    def text(end: str) -> DataFrame:
        return packed.select(*[F.col(c).alias(f"{c}_{end}" if c != "id" else end) for c in ("id", "length", "packed")])

    return materialize(
        likely.join(text("a"), "a").join(text("b"), "b")
        .mapInArrow(tidy(_confirmed(width, round(100 * threshold))), "a bigint, b bigint")
    )


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                for name, found in zip(part.column("id"), shingle_sets(unpack_texts(part), width), strict=True):
                    ids = np.full(len(found), name.as_py(), dtype=np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.view(np.int64))], ["id", "shingle"])

    return run


def _shared_counts(packed: DataFrame, width: int) -> DataFrame:
    """``(id, shared)``: how many shingles of each text at least one other text holds."""
    rows = packed.mapInArrow(tidy(_shingle_rows(width)), "id bigint, shingle bigint")
    common = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    return rows.join(common, "shingle").groupBy("id").agg(F.count("*").alias("shared"))


def _shingles_of(documents: DataFrame, packed: DataFrame, width: int) -> DataFrame:
    """The rows of ``documents`` once for every shingle of their texts."""
    texts = packed.join(documents.select("id").distinct(), "id", "left_semi")
    return texts.mapInArrow(tidy(_shingle_rows(width)), "id bigint, shingle bigint").join(documents, "id")


def _held_shingles(placed: DataFrame, packed: DataFrame, width: int) -> DataFrame:
    """``(largest, shingle, central)``: what members of the lists' largest components hold.

    ``central`` marks the shingles that more than half of a component's members hold.
    """
    members = placed.select("id", F.col("component").alias("largest")).distinct()
    asked = placed.where("component <> largest").select("largest").distinct()
    members = members.join(asked, "largest", "left_semi")
    members = members.join(members.groupBy("largest").agg(F.count("*").alias("members")), "largest")
    return _shingles_of(members, packed, width).groupBy("largest", "shingle").agg(
        (2 * F.count("*") > F.max("members")).alias("central")
    )


def _inside_counts(placed: DataFrame, held: DataFrame, packed: DataFrame, width: int) -> DataFrame:
    """``(id, largest, inside)``: how many shingles of a text the members of a component hold.

    Counted for each document and the largest component of each of its lists, if it is not
    in it. Members put their shingles together, so a component counts once, not per member.
    """
    asked = placed.where("component <> largest").select("id", "largest").distinct()
    held = held.select("largest", "shingle")
    return _shingles_of(asked, packed, width).join(held, ["largest", "shingle"], "left_semi").groupBy(
        "id", "largest"
    ).agg(F.count("*").alias("inside"))


def _centre_differences(width: int, threshold: float):
    """Shingles that only a text or only its centre holds, for texts with half of the centre.

    The difference of two texts is at most that of each to the centre taken together, and a
    link allows a share of both sizes. ``weight`` is a text's difference less its own share.
    """
    share = (1 - threshold) / (1 + threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                near, weights, differences = [], [], []
                for centre, found in zip(part.column("centre"), shingle_sets(unpack_texts(part), width), strict=True):
                    centre = centre.values.to_numpy().view(np.uint64)
                    apart = np.setxor1d(found, centre, assume_unique=True)
                    near.append(len(found) >= len(apart))
                    if near[-1]:
                        weights.append(len(apart) - share * len(found))
                        differences.append(apart)
                kept = part.select(["id", "largest", "component"]).filter(pa.array(near, pa.bool_()))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(weights, pa.float64()), _longs(differences)],
                    ["id", "largest", "component", "weight", "differences"],
                )

    return run


def _around_centres(placed: DataFrame, held: DataFrame, packed: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(id, largest, component, weight, differences)`` of documents near a largest component's centre."""
    centres = held.where("central").groupBy("largest").agg(F.collect_list("shingle").alias("centre"))
    part = F.pmod(F.xxhash64("id"), F.lit(CENTRE_PARTS)).alias("part")
    # An id that stands for several texts has no differences of its own.
    text = F.xxhash64("packed")
    hashes = packed.groupBy("id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    documents = placed.select("id", "size", "component", "largest", part).distinct()
    documents = documents.join(hashes.where("low = high"), "id", "left_semi")
    centres = centres.join(documents.select("largest", "part").distinct(), "largest")
    return (
        documents.join(packed, "id")
        .join(centres, ["largest", "part"])
        .where(2 * F.col("size") >= F.size("centre"))
        .mapInArrow(
            tidy(_centre_differences(width, threshold)),
            "id bigint, largest bigint, component bigint, weight double, differences array<bigint>",
        )
    )


def _rarest_differences(rows: DataFrame, needed: Column, *columns: str) -> DataFrame:
    """One row for each of the rarest ``shared`` differences that a pair with ``needed`` in common can't avoid.

    ``left`` counts the differences from this one on.
    """
    places = F.size("shared") - F.greatest(F.lit(1), F.ceil(needed - 1e-6)) + 1
    rarest = F.posexplode(F.slice("shared", F.lit(1), places.cast("int"))).alias("at", "v")
    return (
        rows.where(places > 0)
        .select("largest", *columns, F.size("shared").alias("n"), rarest)
        .select("largest", *columns, "v.value", (F.col("n") - F.col("at")).alias("left"))
    )


def _pairs_around_centres(around: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` from different components whose differences to a centre allow a link.

    Two documents link if and only if they share at least half the sum of their weights in
    differences. Where that sum is not positive, both link with the centre's lightest
    document, so holding them against that one suffices. Other pairs share one of the
    rarest differences of each, as many as can be left out of what they need.
    """
    inside = F.col("component") == F.col("largest")
    bounds = around.groupBy("largest").agg(
        F.min("weight").alias("least"),
        F.min_by(F.struct("id", "component"), F.struct("weight", "id")).alias("first"),
        F.min(F.when(inside, F.col("weight"))).alias("least_inside"),
        F.min(F.when(~inside, F.col("weight"))).alias("least_apart"),
    ).where("least_apart IS NOT NULL")
    weighed = around.select("id", "largest", "component", "weight").distinct().join(bounds, "largest")
    with_first = weighed.where("component <> first.component AND weight + least <= 1e-6").select(
        F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b")
    )
    values = around.select("id", "largest", "component", F.explode("differences").alias("value"))
    # Differences that only one component has can't be shared by a pair.
    shared = values.groupBy("largest", "value").agg(
        F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("largest", "value", "count")
    kept = values.join(shared, ["largest", "value"]).groupBy("id", "largest").agg(
        F.sort_array(F.collect_set(F.struct("count", "value"))).alias("shared")
    )
    rows = materialize(kept.join(weighed.drop("first", "least"), ["id", "largest"]).withColumn("inside", inside))

    # Documents outside the component ask its members and the lighter ones of each other.
    weight, least_apart = F.col("weight"), F.col("least_apart")
    columns = ("id", "component", "weight", "inside")
    listed = _rarest_differences(rows, F.when(F.col("inside"), (weight + least_apart) / 2).otherwise(weight), *columns)
    asking = rows.where("NOT inside").withColumn("inside", F.explode(F.array(F.lit(True), F.lit(False))))
    least = F.when(F.col("inside"), F.col("least_inside")).otherwise(least_apart)
    asking = _rarest_differences(asking, (weight + least) / 2, *columns)
    for name in ("id", "component", "weight", "left"):
        asking = asking.withColumnRenamed(name, f"{name}_x")
    pairs = (
        listed.join(asking, ["largest", "value", "inside"])
        .where("component <> component_x")
        .where("inside OR struct(weight, id) < struct(weight_x, id_x)")
        .where(F.least("left", "left_x") >= (weight + F.col("weight_x")) / 2 - 1e-6)
    )
    pairs = pairs.select(F.least("id", "id_x").alias("a"), F.greatest("id", "id_x").alias("b"))
    return pairs.unionByName(with_first).distinct()


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Group documents that are linked by near-equal shingle sets.

    Returns one row ``(id_column, n_shingles, component_id, kept)`` per input row.
    ``component_id`` is the smallest id reachable over links of at least
    ``threshold`` Jaccard similarity; ``kept`` marks that document. A text with fewer
    than ``width`` words counts as one shingle; null texts and texts without words
    have none and stay alone. Texts under one repeated id count as one document. A
    row without an id stays alone, is kept and has a null component. Further columns
    of the input, whatever their names, are not read.
    """
    documents = documents.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")
    )
    signed = materialize(
        documents.mapInArrow(
            tidy(_signatures(width)),
            "id bigint, size bigint, key1 bigint, key2 bigint, sketch array<bigint>",
        )
    )
    keys = ["key1", "key2", "size"]
    first = signed.where("size > 0 AND id IS NOT NULL").groupBy(keys).agg(F.min("id").alias("id"))
    classes = materialize(signed.join(first, [*keys, "id"], "left_semi").select("id", "size", "sketch"))
    lists = materialize(_rarest_values(classes, threshold))

    heads = lists.groupBy("value").agg(
        F.min("id").alias("first"),
        F.min_by("id", F.xxhash64("id", "value")).alias("drawn"),
        F.count("*").alias("length"),
    ).where("length > 1")
    heads = materialize(heads.select(
        "value",
        "length",
        F.when(F.col("length") > LONG_LIST, F.array("first", "drawn"))
        .otherwise(F.array("first")).alias("heads"),
    ))
    listed = lists.join(heads, "value", "left_semi").select("id").distinct()
    texts = documents.where("id IS NOT NULL").mapInArrow(tidy(pack_texts), "id bigint, length bigint, packed binary")
    packed = materialize(texts.join(listed, "id", "left_semi"))
    pairs = (
        lists.join(heads, "value")
        .select("id", F.explode("heads").alias("head"))
        .where("id <> head")
        .select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b"))
        .distinct()
    )
    for end in ("a", "b"):
        sketch = classes.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}"))
        pairs = pairs.join(sketch, end)
    links = _links(pairs.where(_likely("_a", "_b", threshold)).select("a", "b"), packed, width, threshold)
    groups = connected_components(links)

    # Documents of one list that are still apart, without those compared above. A document
    # links with no other if too few of its shingles occur anywhere else among them.
    placed = lists.join(heads, "value").join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.where("length > 2").select(
        "value", "id", "size", "heads", F.coalesce("component", "id").alias("component")
    )
    counted = placed.groupBy("value", "component").count()
    largest = counted.groupBy("value").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts")
    ).where("parts > 1")
    placed = materialize(placed.join(largest, "value").where("NOT array_contains(heads, id)").drop("heads"))
    listed = placed.groupBy("id").agg(F.collect_set("value").alias("listed"))  # at most SKETCH values
    shared = _shared_counts(packed.join(listed.select("id"), "id", "left_semi"), width)
    placed = placed.join(shared, "id").where(F.col("shared") >= F.lit(threshold) * F.col("size") - 1e-9)
    placed = materialize(placed.join(listed, "id").join(classes.select("id", "sketch"), "id"))
    # No member of a component has more in common with a document than all members together,
    # so most documents need not be held against the members of their lists' largest ones.
    held = materialize(_held_shingles(placed, packed, width))
    around = materialize(_around_centres(placed, held, packed, width, threshold))
    central = around.select("id", "largest", F.lit(True).alias("central")).distinct()
    placed = placed.join(central, ["id", "largest"], "left").withColumn("central", F.coalesce("central", F.lit(False)))
    inside = F.coalesce("inside", F.lit(0))
    near = F.when(inside >= F.lit(threshold) * F.col("size") - 1e-9, True)
    apart = placed.where("component <> largest").join(
        _inside_counts(placed, held, packed, width), ["id", "largest"], "left"
    )
    apart = apart.select("value", F.col("id").alias("x"), inside.alias("inside_x"), *[
        F.col(c).alias(f"{c}_x") for c in ("size", "component", "shared", "sketch", "listed", "central")
    ], F.explode(F.array_compact(F.array(F.lit(False), near))).alias("in_largest"))
    # Two documents near the same centre are compared by their differences from it.
    others = F.when(F.col("central_x"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    apart = apart.withColumn("central", F.explode(others))
    fewest = F.lit(threshold / (1 + threshold)) * (F.col("size") + F.col("size_x")) - 1e-6
    common = F.least("shared", F.when(F.col("in_largest"), F.col("inside_x")).otherwise(F.col("shared_x")))
    rest = (
        apart.join(
            placed.withColumn("in_largest", F.col("component") == F.col("largest")), ["value", "in_largest", "central"]
        )
        .where((F.col("component") != F.col("component_x")) & (common >= fewest))
        .where(F.least("size", "size_x") >= F.lit(threshold) * F.greatest("size", "size_x") - 1e-9)
        .where((F.col("component") == F.col("largest")) | (F.col("id") < F.col("x")))
        .where(_likely("", "_x", threshold))
        # Two documents meet in many lists; their pair is made in the first of these only.
        .where(F.col("value") == F.array_min(F.array_intersect("listed", "listed_x")))
        .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b"))
    )
    more = _links(rest.unionByName(_pairs_around_centres(around)).distinct(), packed, width, threshold)
    for end in ("a", "b"):
        of_end = groups.select(F.col("node").alias(end), F.col("component").alias("to"))
        more = more.join(of_end, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    merged = connected_components(more).select(F.col("node").alias("group"), F.col("component").alias("merged"))
    members = (
        first.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("group", F.coalesce("component", "id"))
        .join(merged, "group", "left")
        .select(*keys, F.coalesce("merged", "group").alias("component_id"))
    )
    return signed.select("id", *keys).join(members, keys, "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )
