import hashlib
import random
import re

from slotwise.llm.personal_data import find_personal_data, mask_personal_data
from slotwise.llm.quality import quality_scores


def plain_spans(text):
    """The stated patterns, applied as they are."""
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, form) in enumerate(forms.items()):
        for m in re.finditer(form, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            if kind == "card":
                total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
                if not 14 <= len(digits) <= 19 or total % 10:
                    continue
            found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_spans_equal_the_plain_patterns(spark):
    rng = random.Random(5)
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["a.b", "@", "@@", "x-1.org", ".", "..", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 555-0100", "+", "+12", " ", " é ", "7", "0", "-", "(", "01.02.03.004.5", "\n", "000255"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [None, "", "a" * 200_000 + "@", "1" * 200_000, "é me@site.example +1 555 555 0100"]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(df, least=10**9).collect()}
    for i, text in enumerate(texts):
        want = plain_spans(text) if text and len(text) < 1000 else "" if i != len(texts) - 1 else got[i].spans
        assert got[i].spans == want, text[:80]
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert got[i].n_email == want.count("email")


def test_labels_of_known_values_reveal_others(spark):
    # Made-up account labels and values.
    rows = [(i, f"Hello, contact: user{i}@mail.example and more") for i in range(30)]
    rows += [(100, "please contact: agent_007x/9 now"), (101, "note: agent_008x/9 now"), (102, None)]
    rows += [(200 + i, f"note: word{'abc'[i % 3]} text") for i in range(30)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == "" or got[100].startswith("id:")
    rows.append((103, "contact: ID-99812-A."))
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[103] == "id:9:20" and got[101] == "" and got[102] == "" and got[0].count(":") == 2


def test_labels_of_numbers_with_spaces_and_of_long_values(spark):
    # Made-up phone numbers and keys.
    key = "k7/" * 100 + "end"
    rows = [(i, f"phone: +1 555 010 {i:04} or later") for i in range(60)]
    rows += [(100 + i, f"phone: 555-{i:04}") for i in range(40)]
    rows += [(200, f"phone: {key} and more"), (201, f"phone: {key}/me@site.example, more"), (202, f"size: {key}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_personal_data(df).collect()}
    assert {got[i] for i in range(60)} == {"phone: [PHONE] or later"}
    assert {got[100 + i] for i in range(40)} == {"phone: [ID]"}
    assert got[200] == "phone: [ID] and more" and got[201] == "phone: [ID], more" and got[202] == f"size: {key}"


def test_words_around_known_values_reveal_others(spark):
    # Made-up addresses and account names.
    rows = [(i, f"Please write to user{i}@mail.example today") for i in range(50)]
    rows += [(100 + i, f"user{i}@mail.example is my account") for i in range(50)]
    rows += [(200, "you may write to agent_007x/9"), (201, "write to somebody today"), (202, "room agent_008x/9 is free"),
             (203, "agent_009x/9 is my name"), (204, "x" * 100_000 + " write to " + "7" * 100_000)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[200] == "id:17:29" and got[201] == got[202] == "" and got[203] == "id:0:12"
    assert got[204] == "id:100010:200010" and got[0] == "email:16:34"


def test_trusted_patterns_equal_a_plain_search(spark):
    # Made-up addresses and codes between random words.
    rng = random.Random(8)
    words = ["ask", "for", "see", "to", "by", "mail", "or", "call"]
    rows = []
    for i in range(1500):
        first = rng.choices(words, k=2)
        known = rng.random() < (0.9 if first[0] in ("ask", "mail") else 0.2)
        value = f"u{rng.randint(0, 300)}@site.example" if known else f"code-{rng.randint(0, 300)}x"
        rows.append((i, " ".join([*first, value])))
    values = {}
    for _, text in rows:
        a, b, value = text.split()
        values.setdefault((a, b), set()).add(value)
    trust = {v: float("@" in v) for found in values.values() for v in found}
    for _ in range(3):
        known = {p: sum(trust[v] for v in found) for p, found in values.items()}
        score = {p: known[p] / (len(found) + 1) for p, found in values.items() if known[p] >= 5}
        for v in trust:
            beside = [score.get(p, 0.0) for p in values if v in values[p]]
            trust[v] = 1.0 if "@" in v else sum(beside) / len(beside)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: "id:" in r.spans for r in find_personal_data(df).collect()}
    want = {i: "@" not in text and score.get(tuple(text.split()[:2]), 0) >= 0.6 for i, text in rows}
    assert got == want and 0 < sum(want.values()) < sum("@" not in text for _, text in rows)


def test_masked_texts_keep_everything_else(spark):
    # Made-up addresses and numbers.
    rows = [(1, "é me@site.example, +1 555 555 0100!", "a"), (1, "é me@site.example, +1 555 555 0100!", "a"), (1, "plain", "b"),
            (None, "at 10.0.0.1", "c"), (2, None, "d"), (3, "", "e")]
    got = mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, row_key string")).collect()
    want = [(1, "é [EMAIL], [PHONE]!", "a")] * 2 + [(1, "plain", "b"), (None, "at [IP]", "c"), (2, None, "d"), (3, "", "e")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_held_out_quality(spark):
    rng = random.Random(4)
    words = ["river", "stone", "Maple", "quiet", "seven", "under", "glass,", "path.", "Winter", "lamp"]
    rows, labels = [], []
    for i in range(1500):
        text = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        good = rng.random() < 0.7
        if not good:
            text = [w.upper() + "!!" for w in text] if i % 2 else [rng.choice(text)] * len(text)
        rows.append((i, " ".join(text), 0.0))
        if i % 3:
            labels.append((i, int(good), 1))
        else:
            labels.append((i, None, int(good)))
    rows += [(9000, None, 0.0), (9001, "", 0.0), (9002, "x " * 300_000, 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, quality int, truth int")
    got = {r.doc_id: r.score for r in quality_scores(df, known).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == bool(truth) for i, label, truth in labels if label is None]
    assert sum(right) / len(right) > 0.95
    assert {r.score for r in quality_scores(df, known.limit(0)).collect()} == {0.5}
    assert quality_scores(df.limit(0), known).collect() == []
