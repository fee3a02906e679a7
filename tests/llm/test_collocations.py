"""Ranked phrases against counting every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationwise.llm import collocations

SCHEMA = "text string, lang string, phrase string, n long, score long"


def documents(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "Ä", "ä", "rare", "über", "x y"] + [f"w{i}" for i in range(25)]
    rows = [(None, "en"), ("", "en"), ("...", None), (" \t", "fr"), ("long " * 3000, "de")]
    for _ in range(n):
        text = ""
        for _ in range(rng.choice([1, 8, 60])):
            text += rng.choice(words) if rng.random() < 0.8 else "New York City"
            text += rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", ";", " : "])
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows + rows[-5:]


def expected(rows, longest, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {phrase: c for phrase, c in f.items() if len(phrase) > 1 and c >= least}
        found = []
        for phrase, a in candidates.items():
            if any(100 * c >= 50 * a and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for p, c in candidates.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], start=1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (4, 3, 7)])
def test_phrases_equal_counting_all(spark, longest, least, top):
    rows = documents(longest, 300)
    docs = spark.createDataFrame([(*row, "clash", 1, 1) for row in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs, longest, least, top).collect())) == expected(rows, longest, least, top)


def test_phrases_that_the_sample_lacks_are_found(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SAMPLE_COUNT", 10**9)  # nothing is proposed
    rows = documents(9, 150)
    docs = spark.createDataFrame([(*row, "clash", 1, 1) for row in rows], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == expected(rows, 3, 10, 2000)


def test_scores_stay_exact_for_huge_counts(spark):
    row = spark.sql("select cast(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) div (cast(a as decimal(16, 0)) * cast(b as decimal(16, 0))) as long) s from values (9000000000000L, 9000000000001L) t(a, b)").first()
    assert row.s == 10**6 * 9000000000000 // 9000000000001


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_powers_are_worked_out_once():
    """Many short texts share them, and a longer text gets the same numbers."""
    from stationwise.llm.arrow_text import BYTE_BASE, powers

    longer = powers(BYTE_BASE, 5000)
    assert np.shares_memory(powers(BYTE_BASE, 300), powers(BYTE_BASE, 200))
    assert [int(power) for power in longer[[0, 1, 4999]]] == [pow(BYTE_BASE, i, 1 << 64) for i in (0, 1, 4999)]
    assert (powers(BYTE_BASE, 300) == longer[:300]).all()
