"""Case tables for the text rules, evaluated as Spark expressions."""

import pytest
from pyspark.sql import functions as F

from slotwise.functions import text


def evaluate(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    out = df.select("i", expr_fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r.r for r in out]


WEEKDAYS = [
    ("Monday", 1),
    (" SUNDAY ", 7),
    ("Satrday", 6),
    ("saturday", 6),
    ("\tFriday ", 5),
    ("Thursday　", 4),
    ("Mon", None),
    ("Mondays", None),
    ("Daily", None),
    ("Mon day", None),
    ("", None),
    (None, None),
]


def test_weekdays(spark):
    got = evaluate(spark, [w for w, _ in WEEKDAYS], text.weekday_number)
    assert got == [n for _, n in WEEKDAYS]


CLOCKS = [
    ("7:30 PM", (True, 19, 30, True)),
    ("7:30pm", (True, 19, 30, True)),
    ("7:30:00 PM", (True, 19, 30, True)),
    (" 7:30 PM", (True, 19, 30, True)),
    ("12:00 AM", (True, 0, 0, True)),
    ("12:15 PM", (True, 12, 15, True)),
    ("0:30 PM", (True, 12, 30, True)),
    ("13:00 AM", (True, 13, 0, True)),
    ("7:00-8:00 PM", (True, 19, 0, True)),
    ("11:00 AM - 12:00 PM", (True, 23, 0, True)),
    ("13:00 PM", (True, 25, 0, False)),
    ("7:75 PM", (True, 19, 75, False)),
    ("2:45 P.M.", (False, None, None, None)),
    ("19:30", (False, None, None, None)),
    ("7 PM", (False, None, None, None)),
    ("7.30 PM", (False, None, None, None)),
    ("7:30 PM ", (False, None, None, None)),
    ("7:30 PM EST", (False, None, None, None)),
    ("7:30 PM\n", (False, None, None, None)),
    ("7:30\nPM", (False, None, None, None)),
    ("７:30 PM", (False, None, None, None)),
]


def test_clock_text(spark):
    got = evaluate(spark, [c for c, _ in CLOCKS], text.parse_clock)
    assert [tuple(r) for r in got] == [e for _, e in CLOCKS]


NAMES = [
    (None, "ALL", False),
    ("Morning Circle", "ALL", False),
    ("Women's Group", "WOMEN_ONLY", False),
    ("Men's Group", "MEN_ONLY", False),
    ("Men and Women", "WOMEN_ONLY", False),
    ("Fundamentals", "MEN_ONLY", False),
    ("Open Discussion", "ALL", True),
    ("FEMALE open study", "WOMEN_ONLY", True),
    ("Doors Open", "ALL", False),
    ("Reopen Talk", "ALL", False),
    ("AA Study (Open)", "ALL", False),
    ("Open\tShare", "ALL", True),
    ("Opening", "ALL", False),
    ("Germantown", "MEN_ONLY", False),
]


def test_audience_and_open(spark):
    names = [n for n, _, _ in NAMES]
    assert evaluate(spark, names, text.gender) == [g for _, g, _ in NAMES]
    assert evaluate(spark, names, text.open_flag) == [o for _, _, o in NAMES]


def test_audience_repeated_rows_are_judged_alone(spark):
    names = ["Women's Group", "Women's Group", "Women's Group"]
    assert evaluate(spark, names, text.gender) == ["WOMEN_ONLY"] * 3


WHOLE_WORDS = [
    ("Women's Group", "WOMEN_ONLY"),
    ("Female-led", "WOMEN_ONLY"),
    ("Fundamentals", "ALL"),
    ("Womens", "ALL"),
    ("Germantown", "ALL"),
    ("Men and Women", "WOMEN_ONLY"),
    ("MEN only", "MEN_ONLY"),
    ("Männer man", "MEN_ONLY"),
    ("émale", "ALL"),
    (None, "ALL"),
]


def test_audience_whole_words(spark):
    got = evaluate(spark, [n for n, _ in WHOLE_WORDS], lambda c: text.gender(c, whole_words=True))
    assert got == [g for _, g in WHOLE_WORDS]


URLS = [
    (None, "unknown", True),
    ("https://example.zoom.us/j/1", "zoom", False),
    (" https://example.zoom.us/j/2 ", "zoom", False),
    ("https://zoom.us/j/3", "unknown", False),
    ("https://EXAMPLE.ZOOM.US/j/4", "unknown", False),
    ("https://join.skype.com/x", "skype", False),
    ("HTTPS://JOIN.SKYPE.COM/x", "skype", False),
    ("http://join.skype.com/x", "unknown", False),
    ("mailto:host@example.org", "email", False),
    ("mailto:host@example.org?body=https://example.zoom.us/j/9", "email", False),
    ("tel:+15555550100", "phone-number", False),
    ("https://meet.example.org/room", "unknown", False),
    (" ", "unknown", False),
    (" https://example.zoom.us/j/5 ", "zoom", False),
    ("", "unknown", True),
]


def test_platform_and_must_contact(spark):
    urls = [u for u, _, _ in URLS]
    assert evaluate(spark, urls, text.platform) == [p for _, p, _ in URLS]
    assert evaluate(spark, urls, text.must_contact) == [m for _, _, m in URLS]


CONTACTS = [
    (None, None),
    ("host@example.org", "host@example.org"),
    ("Write to Host@Example.org.", "host@example.org"),
    ("a@example.org or b@example.org", "a@example.org"),
    ("call 555-0100", None),
    ("ana at example dot org", None),
    # Underscore belongs to the local part of an address.
    ("a_b@example.org", "a_b@example.org"),
    ("Name <x.y+tag@mail.example.net>", "x.y+tag@mail.example.net"),
]


def test_first_email(spark):
    got = evaluate(spark, [c for c, _ in CONTACTS], text.first_email)
    assert got == [e for _, e in CONTACTS]


def test_valid_id_and_pattern_flags(spark):
    ids = ["884 0938 8259", "ask host", None, "123-456"]
    assert evaluate(spark, ids, text.valid_id) == [True, False, False, True]
    df = spark.createDataFrame(
        [("12 34", "  ", "aa meeting", "HTTPS://x.example.zoom.us/j", "TEL:1", "MailTo:x")],
        "meeting_id string, password string, name string, join_url string, a string, b string",
    )
    flags = text.pattern_flags(F.col("meeting_id"), F.col("password"), F.col("name"), F.col("join_url"))
    row = df.select(*[c.alias(n) for n, c in flags.items()]).first().asDict()
    assert row == {
        "id_digits": False,
        "password_chars": False,
        "aa_token": True,
        "zoom_link": True,
        "tel_link": False,
        "mailto_link": False,
    }


@pytest.mark.parametrize("ch", list(text.WHITE_SPACE))
def test_every_white_space_character_is_trimmed(spark, ch):
    assert evaluate(spark, [f"{ch}Monday{ch}"], text.weekday_number) == [1]
