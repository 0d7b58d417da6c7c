"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from brute import lower_ascii

from featurekit.llm import collocations


def plain_collocations(docs: list[tuple], min_count: int, max_words: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for m in range(1, max_words + 1):
                counts.update((lang, *words[i : i + m]) for i in range(len(words) - m + 1))
    rows = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        inside = [
            n for (other, *longer), n in counts.items()
            if other == lang and len(longer) > len(words) and n >= min_count
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if not any(100 * n >= 50 * a for n in inside):
            score, _, left, right = min(cuts)
            rows.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked, best = Counter(), []
    for lang, phrase, a, left, right, n, score in sorted(rows, key=lambda r: (-r[6], -r[2], r[1].encode())):
        ranked[lang] += 1
        if ranked[lang] <= top:
            best.append((lang, ranked[lang], phrase, a, left, right, n, score))
    return best


def made_up_texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["New", "york", "city", "the", "of", "a", "É", "é", "東京", "ﬀ", "𝒳", "l'eau", "x-1", " ", " "]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "\x0b", "! "]
    texts = []
    for i in range(60):
        said = "".join(rng.choice(words[: 4 + i % 12]) + rng.choice(ends) for _ in range(rng.randrange(80)))
        texts.append((rng.choice(["en", "fr", None]), said))
    return texts + [("en", None), (None, ""), ("xx", " .,"), ("en", texts[3][1]), ("hot", "a b " * 4000)]


@pytest.mark.parametrize("max_words, top", [(3, 2000), (4, 7), (2, 50)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, max_words, top):
    monkeypatch.setattr(collocations, "BUFFER_WORDS", 300)  # several stripes per word
    docs = spark.createDataFrame([(*t, "x", 1) for t in made_up_texts()], "lang string, text string, phrase string, n int")
    found = collocations.top_phrases(collocations.collocations(docs, 10, max_words), top)
    assert Counter(map(tuple, found.collect())) == Counter(plain_collocations(made_up_texts(), 10, max_words, top))


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.top_phrases(collocations.collocations(docs)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_019
    rows = [("en", "", 9 * big), ("en", "a", 2 * big), ("en", "b", 3 * big + 1), ("en", "a b", big)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counted)
    row = collocations.collocations(counted).first()
    assert row.score == 1_000_000 * big * big // (2 * big * (3 * big + 1)) and row.n == 9 * big
