"""Personal data against Python's regular expressions and plain checksums.
All addresses, numbers and names here are made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurekit.llm import personal_data as P


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def plain_spans(text: str | None) -> str:
    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    }
    spans = [
        (m.start(), i, m.end(), name)
        for i, (name, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(spans))


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    parts = ["a@b.com", "@", "x.y_z%", "é", "𝒳", " ", " ", "-", ".", "+", "1.2.3.4", "256.1.1.1", "(030) ", "0000012.9.9.09"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (918) 555-4124", "12", "7", "c-d.org", "+49 30 555 0", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(700)]
    return texts + [None, "", "a@b@c.de", "a@b.com_x@y.org", "a@b.com.@c.d", "1.2.3.4.5.6.7.8", "40000000000000000000 2"]


def test_standard_spans_equal_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = P.find_personal_data(docs, P.STANDARD_KINDS).select("doc_id", P.list_spans(F.col("spans")))
    assert Counter(map(tuple, found.collect())) == Counter((i, plain_spans(t)) for i, t in enumerate(texts))
    assert P.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("IBAN DE89 3704 0044 0532 0130 00, thanks", ["iban"]),
        ("GB82WEST12345698765432", ["iban"]),
        ("DE89 3704 0044 0532 0130 01", []),
        ("her SSN is 219-09-9999", ["social_security"]),
        ("part 219-09-9999", []),
        ("call (918) 555-4124 now", ["local_phone"]),
        ("lot 918 555 4124", []),
        ("phone +1 (918) 555-4124", ["phone"]),
        ("née le 03.04.1981", ["birth_date"]),
        ("released 2001-04-03", []),
    ],
)
def test_checksums_and_context_decide(spark, text, kinds):
    found = P.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s.kind for s in found.spans] == kinds


def test_context_raises_the_score(spark):
    docs = spark.createDataFrame([(1, "mail a@b.com"), (2, "to a@b.com")], "doc_id long, text string")
    scores = {r.doc_id: r.spans[0].score for r in P.find_personal_data(docs).collect()}
    assert scores[1] > scores[2] >= P.MIN_SCORE


def test_very_long_texts(spark):
    long = ["a" * 1_000_000, "1" * 1_000_000, " " * 1_000_000, "1 " * 500_000, "a@b.com " * 80_000, "+1 " * 300_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id int, text string").repartition(6)
    began = time.time()
    found = {r.doc_id: r.n for r in P.find_personal_data(docs).select("doc_id", F.size("spans").alias("n")).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 80_000, 5: 0} and time.time() - began < 60
