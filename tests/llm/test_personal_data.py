"""Personal data in made-up texts; no address or number in them belongs to anyone."""

import random
import re

import pytest
from llm.samples import ODD_TEXTS, sentences
from pyspark.sql import functions as F

from marquee.llm.personal_data import find_personal_data, running_sums, span_weights

DOCS = "doc_id long, text string, base string, kind int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def well_formed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plainly(text):
    """All matches of the plain patterns, one after the other, without those that are not well formed."""
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if well_formed(kind, m[0])]


def card(draw):
    digits = "4" + "".join(draw.choice("0123456789") for _ in range(14))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    return [rows[i] for i in range(len(texts))]


def test_base_spans_are_those_of_the_plain_patterns(spark):
    draw = random.Random(5)
    odd = [
        "a@b.cc_d@e.ff@g.hh.", "a@b.c.@d.e x@@y.z q@w", "%a@b-.c..d é@é.com ü.x@y.de", "@a.b a@.b a@b.", "🙂 me@x.org 🙂 1.2.3.4",
        "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.1 1..2.3.4 999.1.2.3.4", "5 -6 7--8 9", "+12 +123 +1 (222) 333-4444 +1 222 333 4444 10.1.2.3", "++1 2 3456789 (0) ",
        "4111 1111 1111 1111 5500-0000-0000-0004", "4111111111111111 4111111111111111", "0" * 12, "0" * 13, "0" * 20, "1" * 6_000, "a" * 6_000, "a." * 3_000, "1." * 3_000, "a@" + "b." * 3_000, "+1" + " " * 6_000,
    ]
    pieces = ["@", ".", " ", "-", "+", "1", "22", "0", "a", "b", "(", ")", "é", "4111111111111111", "x@y.z", "9.8.7.6"]
    texts = [*ODD_TEXTS, *odd, *["".join(draw.choice(pieces) for _ in range(draw.randint(1, 60))) for _ in range(300)]]
    texts.append(" ".join(f"u{i}@x.org {card(draw)}," for i in range(1500)))
    for text, (base, spans) in zip(texts, found(spark, texts)):
        assert base == plainly(text), (text or "")[:200]
        assert set(base) <= set(spans)


def test_what_strict_patterns_miss_is_added(spark):
    """Numbers side by side hide each other from the strict patterns; order numbers and versions are no personal data."""
    draw, words = random.Random(9), sentences(4, 400, 12)
    texts = []
    for i in range(0, 400, 4):
        texts.append(f"{words[i]} Pay by card {card(draw)}. {words[i + 1]}")
        texts.append(f"{words[i]} phone +1 (222) 555-{draw.randint(1000, 9999)}, {words[i + 2]}")
        texts.append(f"{words[i + 3]} order {draw.randrange(10**15, 10**16)}x {words[i + 1]}")
    two = f"see {card(draw)} {card(draw)} there"
    swallowed = "call +1 (222) 555-1234 101.102.103.104 now"
    *others, cards, phone = found(spark, [*texts, two, swallowed])
    assert cards == ([], [("card", 4, 20), ("card", 21, 37)])
    assert phone == ([("ip", 23, 38)], [("ip", 23, 38), ("phone", 5, 22)])
    assert all(base == spans for base, spans in others)


def test_odd_tables(spark):
    assert find_personal_data(spark.createDataFrame([], DOCS)).collect() == []
    rows = find_personal_data(spark.createDataFrame([(None, "a@b.c", None, 1), (1, "a@b.c", None, 1), (1, "a@b.c", None, 1), (2, None, None, 1)], DOCS))
    assert sorted((r.doc_id or 0, len(r.base), len(r.spans)) for r in rows.collect()) == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (2, 0, 0)]


def test_votes_of_reliable_labelers_weigh_more(spark):
    """Made-up votes on 20,000 spans: three labelers are right more or less often, and one abstains."""
    draw, rows = random.Random(1), []
    for _ in range(20_000):
        true = draw.random() < 0.3
        votes = [(1 if true else -1) * (1 if draw.random() < p else -1) for p in (0.95, 0.9, 0.8)]
        rows.append(("card", [*votes, 0], [0, 5 if true else 6]))
    weights = span_weights(spark.createDataFrame(rows, "kind string, votes array<int>, cells array<int>"))
    cells = weights[2 * 512 : 3 * 512]
    assert cells[0] == pytest.approx(-0.85, abs=0.2)
    assert cells[0] + cells[5] > 2 and cells[0] + cells[6] < -2
    assert not any(weights[:1024])


def test_running_sums(spark):
    numbers = [[], [3], list(range(50)), [1] * 1000]
    rows = spark.createDataFrame([(n,) for n in numbers], "n array<int>").select(running_sums(F.col("n"), 7)).collect()
    assert [r[0] for r in rows] == [[sum(n[: i + 1]) for i in range(len(n))] for n in numbers]
