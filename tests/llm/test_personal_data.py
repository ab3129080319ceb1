"""Protected values in texts with very many numbers, against plain patterns; all values are made up."""

import random
import re
import time

from adscope.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    good = {
        "email": (EMAIL, lambda m: True), "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, holds) in good.items() for m in pattern.finditer(text) if holds(m)]


def test_spans_of_all_kinds_equal_those_of_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a.b@c.example", "10.0.0.7", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-7788",
             "é", "7", " ", "-", ".", "+", "@", "12345678901234567890", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] == by_hand(texts[r.doc_id])


def test_texts_with_very_many_numbers_take_seconds(spark):
    texts = [", ".join(str(i % 997) for i in range(200_000)), " ".join(f"10.0.{i % 250}.{i // 250 % 250}" for i in range(20_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    assert time.monotonic() - began < 60
    assert found[0] == [] and [(s.kind, s.start, s.end) for s in found[1] if s.kind != "term"] == by_hand(texts[1])
