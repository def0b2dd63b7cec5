"""Mixing sources to target weights by budgets on a tree.

Documents hang on a tree whose levels are columns, for example domain, language and
source. A token budget flows from the root down: siblings share their parent's budget
by weight, but no node gets more than its documents give in the allowed number of
epochs. What a node cannot use goes to its siblings first; only what all of them
together cannot use reaches the level above. Each leaf then repeats its documents for
whole epochs and takes documents of the next one, in an order drawn from the seed, until
its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize

#: Ranges of the drawn order that are summed before any of them is sorted.
RANGES = 4096


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    value = F.lit(1.0)
    for name, weight in sorted(weights.items()):
        value = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(value)
    return value


def _shared_out(nodes: DataFrame, parents: Sequence[str], level: str) -> DataFrame:
    """Budgets of siblings: all get ``rate * weight``, or their most if that is less."""
    by_need = Window.partitionBy(*parents).orderBy(F.col("most") / F.col("weight"), level)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = F.col("most") <= F.col("rate") * F.col("weight")
    nodes = nodes.withColumn("rate", rate)
    # The first sibling that is not full sets the rate for itself and all after it.
    rate = F.min(F.when(~full, F.struct(F.col("most") / F.col("weight"), F.col(level), F.col("rate")))).over(
        Window.partitionBy(*parents)
    )
    nodes = nodes.withColumn("common", rate["rate"])
    return nodes.withColumn("budget", F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most"))).drop(
        "rate", "common", "weight"
    )


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    tokens: str,
    budget_share: float = 1.0,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Choose how often each document is used to reach the target weights.

    ``levels`` names the tree's columns from the root down, ``tokens`` the column with a
    row's token count. ``weights`` gives a level's values their weight (1 if not named;
    all above 0). The budget is ``budget_share`` of all tokens. Returns the input's rows
    that are used, with ``copies`` (a long, at least 1) added or replaced. The document
    that crosses the end of its leaf's budget is still used, so a leaf gets its budget and
    less than one document more. Null levels form leaves of their own, rows without
    tokens come along with every epoch, and an empty table gives no rows. Only built-in
    functions run here.
    """
    # Input columns go by number until the end, so that none clashes with a working column.
    numbered = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    documents = documents.toDF(*numbered.values())
    given = [weights.get(level, {}) if weights else {} for level in levels]
    short = {name.lower(): c for name, c in numbered.items()}
    levels, tokens, id_column = [short[x.lower()] for x in levels], short[tokens.lower()], short[id_column.lower()]
    names = [f"_level{i}" for i in range(len(levels))]
    drawn = documents
    for name, level in zip(names, levels, strict=True):
        drawn = drawn.withColumn(name, F.coalesce(F.col(level).cast("string"), F.lit("\0")))
    drawn = drawn.withColumn("_tokens", F.coalesce(F.col(tokens).cast("double"), F.lit(0.0)))
    leaves = materialize(drawn.groupBy(*names).agg(F.sum("_tokens").alias("held")))
    total = F.sum("held") * F.lit(float(budget_share))
    budgets = leaves.agg(F.coalesce(total, F.lit(0.0)).alias("budget")).withColumn("_root", F.lit(0))
    leaves = leaves.withColumn("_root", F.lit(0))
    for i, name in enumerate(names):
        parents = ["_root", *names[:i]]
        nodes = leaves.groupBy(*parents, name).agg((F.sum("held") * epochs).alias("most"))
        nodes = nodes.join(budgets, parents).withColumn("weight", _weight(name, given[i]))
        budgets = _shared_out(nodes, parents, name).drop("most")
    leaves = leaves.join(budgets, ["_root", *names]).drop("_root")
    whole = F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held") + 1e-9)).otherwise(F.lit(1))
    left = F.col("budget") - whole * F.col("held")
    left = F.when(left > F.col("held") * 1e-9, left).otherwise(0.0)  # no further document for a rounding error
    leaves = materialize(leaves.select(*names, whole.cast("bigint").alias("_whole"), left.alias("_left")))

    # The last epoch's order: a range of the drawn number first, then the number itself.
    place = F.xxhash64(F.lit(seed), F.col(id_column))
    drawn = drawn.withColumn("_place", place).withColumn("_range", F.pmod("_place", F.lit(RANGES)))
    sums = drawn.groupBy(*names, "_range").agg(F.sum("_tokens").alias("_in_range"))
    up_to = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_in_range").over(up_to), F.lit(0.0)))
    ranges = materialize(
        sums.join(leaves, names).select(
            *names, "_range", "_whole", "_left", "_before",
            (F.col("_before") + F.col("_in_range") < F.col("_left")).alias("_inside"),
            (F.col("_before") >= F.col("_left")).alias("_outside"),
        )
    )
    settled = drawn.join(ranges.where("_inside OR _outside"), [*names, "_range"])
    settled = settled.withColumn("copies", F.col("_whole") + F.col("_inside").cast("bigint"))
    cut = drawn.join(ranges.where("NOT _inside AND NOT _outside"), [*names, "_range"])
    order = Window.partitionBy(*names, "_range").orderBy("_place", id_column).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("_tokens").over(order), F.lit(0.0))
    cut = cut.withColumn("copies", F.col("_whole") + (reached < F.col("_left")).cast("bigint"))
    columns = [*[F.col(c).alias(name) for name, c in numbered.items() if name.lower() != "copies"], F.col("copies")]
    return settled.select(columns).unionByName(cut.select(columns)).where("copies > 0")
