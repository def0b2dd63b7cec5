"""Text rules for volunteer-typed sheet cells, as Spark column expressions.

The rules follow the behaviour of a browser-style script engine: its notion of
white space is wider than Java's ``\\s``, and its ``.`` stops only at the four
line terminators. Both are spelled out below so that Spark's Java regexes and
DuckDB's RE2 regexes agree with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a browser script engine's trim() and \s see it: tab, line feed,
# vertical tab, form feed, carriage return, space, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space and the byte order mark.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a regex character class, valid in Java and RE2.
WS_CLASS = (
    r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)

# Any character but a line terminator (line feed, carriage return, line and
# paragraph separators), which is what '.' means in the sheet's rules.
ANY_CHAR = r"[^\n\r\x{2028}\x{2029}]"

# ISO weekday numbers of the weekday names a sheet may use, with the common
# misspelling of Saturday accepted.
WEEKDAY_NUMBERS = {
    "monday": 1,
    "tuesday": 2,
    "wednesday": 3,
    "thursday": 4,
    "friday": 5,
    "saturday": 6,
    "satrday": 6,
    "sunday": 7,
}

# A 12-hour clock: one or two digits (or a space and a digit), a colon, optional
# white space, the minutes, anything, and AM or PM as the very last characters.
CLOCK_PATTERN = r"^(\d{1,2}| \d):" + WS_CLASS + r"*(\d+)" + ANY_CHAR + r"*(AM|PM)\z"

# First e-mail address in free text.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Audience words: women first, then men; plain substrings, case ignored.
WOMEN_TERMS = ("women", "woman", "female")
MEN_TERMS = ("men", "man", "male")

# Join-link tests for the platform, applied to the trimmed URL in this order.
SKYPE_PATTERN = "(?i)http" + ANY_CHAR + "://join" + ANY_CHAR + "skype" + ANY_CHAR
ZOOM_LINK_PATTERN = "(?i)http" + ANY_CHAR + "://" + ANY_CHAR + "*" + ANY_CHAR + "zoom" + ANY_CHAR + "us"

UNTITLED = "<Untitled Meeting>"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of the wide set above."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def cell(cells: Column, index: int) -> Column:
    """Element ``index`` (0-based) of a cell list; null when missing or empty text."""
    return F.nullif(F.try_element_at(cells, F.lit(index + 1)), F.lit(""))


def weekday_number(day_text: Column) -> Column:
    """ISO weekday (Monday 1 .. Sunday 7) of a weekday cell, null when unknown."""
    key = F.lower(trim_ws(day_text))
    expr = None
    for name, number in WEEKDAY_NUMBERS.items():
        expr = (F.when if expr is None else expr.when)(key == F.lit(name), F.lit(number))
    return expr


def parse_clock(time_text: Column) -> Column:
    """Parse 12-hour clock text into a struct(matched, hour, minute, in_range).

    The text is upper-cased but not trimmed. Without a match, hour, minute and
    in_range are null; a match can still be out of range (``13:00 PM``).
    """
    up = F.upper(time_text)
    matched = up.rlike(CLOCK_PATTERN)
    h = F.trim(F.regexp_extract(up, CLOCK_PATTERN, 1)).try_cast("int")
    minute_text = F.regexp_extract(up, CLOCK_PATTERN, 2)
    meridiem = F.regexp_extract(up, CLOCK_PATTERN, 3)
    hour = (
        F.when(meridiem == "AM", F.when(h == 12, F.lit(0)).otherwise(h))
        .otherwise(F.when(h == 12, F.lit(12)).otherwise(h + 12))
    )
    minute_long = minute_text.try_cast("bigint")
    in_range = (hour <= 23) & F.coalesce(minute_long <= 59, F.lit(False))
    return F.when(
        matched,
        F.struct(
            F.lit(True).alias("matched"),
            hour.alias("hour"),
            minute_text.try_cast("int").alias("minute"),
            in_range.alias("in_range"),
        ),
    ).otherwise(
        F.struct(
            F.when(time_text.isNotNull(), F.lit(False)).alias("matched"),
            F.lit(None).cast("int").alias("hour"),
            F.lit(None).cast("int").alias("minute"),
            F.lit(None).cast("boolean").alias("in_range"),
        )
    )


def has_ascii_digit(text: Column) -> Column:
    return F.coalesce(text.rlike("[0-9]"), F.lit(False))


def platform(join_url: Column) -> Column:
    """Connection platform named by a join URL, judged on the trimmed text."""
    u = trim_ws(join_url)
    return (
        F.when(u.isNull() | (u == ""), F.lit("unknown"))
        .when(u.contains("mailto:"), F.lit("email"))
        .when(u.contains(".zoom.us/"), F.lit("zoom"))
        .when(u.rlike(SKYPE_PATTERN), F.lit("skype"))
        .when(u.contains("tel:"), F.lit("phone-number"))
        .otherwise(F.lit("unknown"))
    )


def shared_link(join_url: Column) -> Column:
    """The trimmed join link when it names one room that meetings share, else null.

    A text without a colon is a remark, not a link, and one mailbox may serve many meetings.
    """
    link = trim_ws(join_url)
    return F.when(link.contains(":") & (platform(join_url) != "email"), link)


def _any_term(terms: tuple[str, ...], whole_words: bool) -> str:
    alternatives = "|".join(terms)
    if whole_words:
        return r"(?i)(?<!\p{L})(?:" + alternatives + r")(?!\p{L})"
    return "(?i)(?:" + alternatives + ")"


def gender(name: Column, whole_words: bool = False) -> Column:
    """WOMEN_ONLY, MEN_ONLY or ALL from words in a meeting name.

    By default any substring counts (``Fundamentals`` holds ``men``); with
    ``whole_words`` a term must be a whole run of letters.
    """
    return (
        F.when(name.rlike(_any_term(WOMEN_TERMS, whole_words)), F.lit("WOMEN_ONLY"))
        .when(name.rlike(_any_term(MEN_TERMS, whole_words)), F.lit("MEN_ONLY"))
        .otherwise(F.lit("ALL"))
    )


def _word_before_space(word: str) -> str:
    return "(?i)(?:^|" + WS_CLASS + ")" + word + WS_CLASS


def open_flag(name: Column) -> Column:
    """True when 'open' starts the name or follows white space, and white space follows."""
    return F.coalesce(name.rlike(_word_before_space("open")), F.lit(False))


def must_contact(join_url: Column) -> Column:
    """True when the untrimmed join URL is missing or empty."""
    return join_url.isNull() | (join_url == "")


def first_email(text: Column) -> Column:
    """Leftmost e-mail address in free text, lower-cased; null when none."""
    return F.when(
        text.contains("@"), F.lower(F.regexp_substr(text, F.lit(EMAIL_PATTERN)))
    )


def valid_id(meeting_id: Column) -> Column:
    """A meeting id is valid when present and free of ASCII letters."""
    return meeting_id.isNotNull() & ~F.coalesce(meeting_id.rlike("[A-Za-z]"), F.lit(False))


def pattern_flags(meeting_id: Column, password: Column, name: Column, join_url: Column) -> dict[str, Column]:
    """Six data-quality flags; a null input gives false."""

    def flag(c: Column, pattern: str) -> Column:
        return F.coalesce(c.rlike(pattern), F.lit(False))

    return {
        "id_digits": flag(meeting_id, "[0-9]{3}"),
        "password_chars": flag(password, "[A-Za-z0-9]"),
        "aa_token": flag(name, _word_before_space("aa")),
        "zoom_link": flag(join_url, ZOOM_LINK_PATTERN),
        "tel_link": flag(join_url, "(?i)tel:"),
        "mailto_link": flag(join_url, "(?i)mailto:"),
    }
