"""Likely spellings: corrections of rejected cells, and meetings listed under two names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import text
from slotwise.session import stored

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

#: Hour, minutes and half of the day; seconds and trailing letters such as a zone may follow.
TWELVE_HOURS = r"^(0?[1-9]|1[0-2])(?::([0-5][0-9])(?::[0-5][0-9])?)?(AM|PM)\p{L}*\z"
#: Hours that only a 24-hour clock has, and minutes.
DAY_HOURS = r"^(00?|1[3-9]|2[0-3]):([0-5][0-9])(?::[0-5][0-9])?\z"

#: A word is an unbroken run of letters, marks and digits.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def _plain(column: Column) -> Column:
    """The text without full stops and white space."""
    return F.regexp_replace(column, r"\.|" + text.WS_CLASS, "")


def suggested_day(day_text: Column) -> Column:
    """The weekday that a cell means: as typed when accepted, else the only one that fits."""
    typed = F.lower(_plain(day_text))

    def fits(day: str) -> Column:
        swapped = [day[:i] + day[i + 1] + day[i] + day[i + 2 :] for i in range(len(day) - 1)]
        begins = F.lit(day).startswith(typed) & (F.char_length(typed) >= 3)
        return begins | (F.levenshtein(typed, F.lit(day)) <= 1) | typed.isin(swapped)

    found = F.array_compact(F.array(*[F.when(fits(day.lower()), F.lit(day)) for day in WEEKDAYS]))
    accepted = text.weekday_number(day_text).isNotNull()
    return F.when(accepted, day_text).when(F.size(found) == 1, F.get(found, F.lit(0)))


def suggested_time(time_text: Column) -> Column:
    """The start time that a cell means, as ``7:05 PM``; as typed when accepted."""
    typed = F.upper(_plain(time_text))

    def written(hour: Column, minute: Column, half: Column) -> Column:
        return F.concat(hour.cast("string"), F.lit(":"), F.coalesce(F.nullif(minute, F.lit("")), F.lit("00")), F.lit(" "), half)

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(typed, pattern, group)

    hour = part(DAY_HOURS, 1).try_cast("int")
    return (
        F.when(text.parse_clock(time_text)["matched"], time_text)
        .when(
            typed.rlike(TWELVE_HOURS),
            written(part(TWELVE_HOURS, 1).try_cast("int"), part(TWELVE_HOURS, 2), part(TWELVE_HOURS, 3)),
        )
        .when(
            typed.rlike(DAY_HOURS),
            written(F.when(hour == 0, 12).otherwise(hour - 12), part(DAY_HOURS, 2), F.when(hour == 0, "AM").otherwise("PM")),
        )
    )


def sheet_corrections(assessed: DataFrame) -> DataFrame:
    """Rows rejected for their weekday or time, with spellings that would be accepted."""
    rejected = assessed.filter(F.col("reject_reason").isin("bad_weekday", "bad_time"))
    return rejected.select(
        "site_id",
        "row_idx",
        "day_text",
        "time_text",
        suggested_day(F.col("day_text")).alias("suggested_day"),
        suggested_time(F.col("time_text")).alias("suggested_time"),
    )


def respelled_meetings(kept: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Rows whose name is nearly that of another row of the site with the same start.

    Names are compared as sets of words: words in both, divided by words in either. Rows
    with equal sets are grouped first, so thousands of copies make one set. Two different
    sets can only be similar enough when they share one of their rarest words, and which
    ones these are follows from the set's size; sets are joined on such words alone.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    slot = ["site_id", "next_occurrence"]
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(WORD), F.lit(1))))
    named = kept.filter(F.col("next_occurrence").isNotNull()).select(*slot, "row_idx", "name", words.alias("words"))
    rows = stored(named.filter(F.size("words") > 0))
    listing = F.struct("row_idx", "name")
    sets = rows.groupBy(*slot, "words").agg(F.min(listing).alias("first"), F.count(F.lit(1)).alias("rows"))
    sets = stored(sets)

    # Rows that share their words with another row: the first one, or the second for the first.
    repeated = rows.join(sets.filter("rows > 1").drop("rows"), [*slot, "words"])
    second = repeated.filter("row_idx != first.row_idx").groupBy(*slot, "words").agg(F.min(listing).alias("second"))
    same = repeated.join(second, [*slot, "words"]).select(
        "site_id",
        "row_idx",
        "name",
        F.when(F.col("row_idx") == F.col("first.row_idx"), F.col("second")).otherwise(F.col("first")).alias("twin"),
        F.lit(1.0).alias("similarity"),
    )

    # A set is known by its first row, so its words travel one by one and are gathered again.
    spread = sets.select(*slot, "first", "rows", F.explode("words").alias("word"))
    frequency = stored(spread.groupBy("word").agg(F.count(F.lit(1)).alias("_sets")))
    by_rarity = spread.join(frequency, "word").groupBy(*slot, "first", "rows").agg(
        F.array_sort(F.collect_list(F.struct("_sets", "word")))["word"].alias("words")
    )
    # A set of n words shares at least ceil(n * min_similarity) with any similar one.
    size = F.size("words")
    rare = size - F.ceil(size * F.lit(min_similarity) - F.lit(1e-9)).cast("int") + 1
    keys = by_rarity.select(
        *slot, "words", "first", "rows", F.explode(F.slice("words", F.lit(1), rare)).alias("word")
    )
    others = keys.select(*slot, "word", F.col("words").alias("_words"), F.col("first").alias("_twin"))
    shared = F.size(F.array_intersect("words", "_words"))
    similarity = shared / (F.size("words") + F.size("_words") - shared)
    pairs = keys.filter("rows = 1").join(others, [*slot, "word"]).filter("first != _twin")
    pairs = pairs.withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity)
    best = pairs.groupBy("site_id", "first").agg(
        F.min(F.struct((-F.col("similarity")).alias("_order"), "_twin", "similarity")).alias("_best")
    )
    near = best.select("site_id", "first.row_idx", "first.name", F.col("_best._twin").alias("twin"), "_best.similarity")
    return same.unionByName(near).select(
        "site_id", "row_idx", "name", F.col("twin.row_idx").alias("twin_row_idx"), F.col("twin.name").alias("twin_name"), "similarity"
    )
