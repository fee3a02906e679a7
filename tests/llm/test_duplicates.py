"""Near copies, repeated passages and benchmark passages against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_rows import documents, frame
from stationwise.llm import decontamination, near_duplicates, substring_dedup

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    text = text or ""
    return re.findall(pattern, text.translate(LOWER) if lower else text)


def groups(rows, k):
    """Smallest linked id of each row with a set, all pairs compared."""
    sets = {}
    for i, t in rows:
        w = words(t)
        sets[i] = frozenset(tuple(w[j : j + k]) for j in range(max(len(w) - k + 1, 1))) if w else frozenset()
    root = {i: i for i in sets if i is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = [i for i in root if sets[i]]
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in root}, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("few, small", [(16, 1000), (3, 6)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, few, small):
    monkeypatch.setattr(near_duplicates, "FEW", few)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small)
    monkeypatch.setattr(near_duplicates, "BLOCK", max(few, 5))
    rows = documents()
    component, size = groups(rows, 4)
    got = near_duplicates.near_duplicates(frame(spark, rows), shingle_words=4).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_shingles == size[r.id]
        if r.id is not None:
            assert r.component_id == component[r.id]


def test_links_at_the_limit_are_found_when_few_tokens_agree(spark):
    """Eight of ten words are shared, but only 25 of the 48 minwise tokens."""
    words = [f"s1510w{i}" for i in range(10)]
    docs = frame(spark, [(1, " ".join(words[:9])), (2, " ".join(words[1:]))])
    got = near_duplicates.near_duplicates(docs, shingle_words=1).collect()
    assert [r.component_id for r in got] == [1, 1]


def test_a_crowd_of_related_pages_branches_until_nodes_are_small(spark, monkeypatch):
    """Pages share seven tenths of their words; every tenth has a near copy."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 60)
    compared = []
    compare = near_duplicates.compare_in_blocks

    def watched(nodes, *rest):
        compared.extend(r["count"] for r in nodes.groupBy("node").count().collect())
        return compare(nodes, *rest)

    monkeypatch.setattr(near_duplicates, "compare_in_blocks", watched)
    template = [f"t{i}" for i in range(165)]
    rows = [(i, " ".join(template + [f"p{i}w{j}" for j in range(35)])) for i in range(300)]
    rows += [(1000 + i, rows[i][1] + " and ten more words at the end of the copy") for i in range(0, 300, 10)]
    got = {r.id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, rows), shingle_words=1).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    assert max(compared, default=0) <= 61


def test_a_crowd_of_short_pages_is_compared_where_it_meets(spark, monkeypatch):
    """Short pages are not dealt into so many blocks as long ones."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    dealt = []
    deal = near_duplicates.deal_into_blocks

    def watched(*args):
        dealt.append(deal(*args))
        return dealt[-1]

    monkeypatch.setattr(near_duplicates, "deal_into_blocks", watched)
    template = [f"t{i}" for i in range(65)]
    rows = [(i, " ".join(template + [f"p{i}w{j}" for j in range(35)])) for i in range(200)]
    got = {r.id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, rows), shingle_words=1).collect()}
    assert got == {i: i for i, _ in rows}
    assert 0 < sum(d.count() for d in dealt) <= near_duplicates.TREES * len(rows)


def test_joining_links_join_what_all_links_join():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [2, 3, 4, 5, 6], [7, 8], [7, 8])]
    assert {frozenset(x) for x in near_duplicates.joining_links(sets, np.arange(5), 80)} == {frozenset(x) for x in ((1, 0), (1, 2), (4, 3))}


@pytest.mark.parametrize("size", [3, 500])
def test_every_two_components_meet_and_no_member_is_dealt_out_needlessly(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", size)
    members = [(1, i, 0 if i < 20 else i, 0) for i in range(32)] + [(2, 40, 40, 40), (2, 41, 41, 40)]
    dealt = near_duplicates.deal_into_blocks(spark.createDataFrame(members, "node long, class_id long, component long, main long")).collect()
    tasks = defaultdict(list)
    for r in dealt:
        tasks[r.node, r.pair].append(r.class_id)
    met = {(a, b) for ids in tasks.values() for a in ids for b in ids}
    assert all((a, b) in met for n, a, x, _ in members for m, b, y, _ in members if n == m and x != y)
    blocks = -(-12 // size) + -(-20 // size)
    most = {i: blocks - 1 if i >= 20 else -(-12 // size) for i in range(32)} | {40: 1, 41: 1}
    assert Counter(r.class_id for r in dealt) == most


@pytest.mark.parametrize("bits", [28, 20])
def test_repeated_passages_go(spark, bits):
    rows = documents()
    rows += [(900, "a " * 90), (901, "start " + rows[40][1] + " " + rows[41][1])]  # a text that repeats itself
    count = Counter(tuple(w[j : j + 35]) for _, t in rows for w in [words(t, lower=False)] for j in range(len(w) - 34))
    want = defaultdict(set)
    for i, t in rows:
        w = words(t, lower=False)
        keep = [True] * len(w)
        for j in range(len(w) - 34):
            if count[tuple(w[j : j + 35])] > 1:
                keep[j : j + 35] = [False] * 35
        want[i].add((len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k)))
    got = substring_dedup.remove_repeats(frame(spark, rows), bits=bits).collect()
    assert len(got) == len(rows)
    assert all((r.n_words, r.n_removed, r.kept) in want[r.id] for r in got)


def test_benchmark_passages_are_found(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    rows = documents()
    long, short = words(rows[100][1], pattern), words(rows[70][1], pattern)
    items = [("b", " ".join(short[20:50])), ("a", ", ".join(short[22:40]).upper()), ("s", " ".join(short[60:66])), ("e", ""), (None, None), ("n", " ".join(long[:1]) + " nowhere" * 15)]
    windows = defaultdict(set)
    for i, t in items:
        w = words(t, pattern)
        for j in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[j : j + 13])].add(i)
    got = decontamination.contamination(frame(spark, rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    texts = defaultdict(set)
    for i, t in rows:
        w = words(t, pattern)
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    found |= windows[tuple(w[j : j + n])]
                    hit.update(range(j, j + n))
        texts[i].add((len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))
    assert len(got) == len(rows) and any(r.contaminated for r in got)
    assert all((r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) in texts[r.id] for r in got)


def test_short_items_change_nothing_else(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = frame(spark, [(1, f"before {passage} after"), (2, "the word is here, the word"), (3, "nothing of it"), (4, None)])

    def hits(items):
        found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
        return {r.id: (r.n_hit, list(r.item_ids)) for r in found}

    long = [("a", passage), ("b", passage)]
    assert hits(long) == {1: (20, ["a", "b"]), 2: (0, []), 3: (0, []), 4: (0, [])}
    assert hits([*long, ("c", "Word")]) == {1: (20, ["a", "b"]), 2: (2, ["c"]), 3: (0, []), 4: (0, [])}
    assert hits([("c", "word"), ("d", "the word")]) == {1: (0, []), 2: (4, ["c", "d"]), 3: (0, []), 4: (0, [])}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert substring_dedup.remove_repeats(none, bits=20).isEmpty()
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(none, items).isEmpty()
    clean = decontamination.contamination(frame(spark, [(1, "a text")]), items).first()
    assert (clean.n_words, clean.n_hit, clean.contaminated) == (2, 0, False)
