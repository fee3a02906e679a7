"""Figures of every filter order against applying the filters one by one."""

import random
import re
from itertools import permutations

from stationwise.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, part string, failed int, good int"
LABELS = "doc_id long, quality int, toxic int, part string"


def documents():
    rng = random.Random(2)
    texts = [None, "", " \n ", "A" * 30]
    for _ in range(120):
        words = [rng.choice(["a", "b", "É", "Word", "LOUD", f"w{rng.randrange(99)}"]) for _ in range(rng.choice([5, 49, 50, 51, 90]))]
        texts.append(rng.choice([" ", "\n", "  ", "\x0b"]).join(words) + rng.choice(["", "", " #", "|", "  "]))
    texts = [rng.choice(texts) for _ in range(300)]
    return [(i, text, rng.choice(["x", "x", "y", None, ""])) for i, text in enumerate(texts)]


def expected(rows, quality, toxic):
    first, fails = {}, {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            *("A" if len(words) < 50 else ""),
            *("B" if 100 * len(set(words)) < 65 * len(words) else ""),
            *("C" if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else ""),
            *("D" if re.search(r"[#$%&*|]", text) else ""),
            *("E" if text in first else ""),
        }
        first.setdefault(text, i)
    out, shapley = {}, {}
    for part in {source or "" for _, _, source in rows}:
        own = [i for i, _, source in rows if (source or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, start=1):
                gone = [i for i in left if letter in fails[i]]
                redundant = sum(letter in fails[i] for i in own) - len(gone)
                left = [i for i in left if letter not in fails[i]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                unique = sum(fails[i] == {letter} for i in own)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, unique, sum(quality.get(i) == 1 for i in gone), sum(toxic.get(i) == 1 for i in gone))
    return {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in out.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    rows = documents()
    labels = [(i, i % 2 if i % 5 else None, int(i % 7 == 0)) for i in range(0, 300, 3)]
    docs = spark.createDataFrame([(*row, "clash", 1, 1) for row in rows], DOCUMENTS)
    marked = spark.createDataFrame([(*label, "clash") for label in [*labels, labels[0], (None, 1, 1)]], LABELS)
    found = filter_audit.filter_orders(docs.repartition(4), marked).collect()
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): tuple(r[name] for name in names) for r in found}
    assert len(found) == len(got) == 3 * 120 * 5
    assert got == expected(rows, {i: q for i, q, _ in labels}, {i: t for i, _, t in labels})


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "Ab", "x", "", 1, 1)] * 3 + [(None, "Ab", "x", "", 1, 1)], DOCUMENTS)
    labels = spark.createDataFrame([], LABELS)
    first = filter_audit.filter_orders(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (1, 3)
    assert filter_audit.filter_orders(docs.limit(0), labels).count() == 0
