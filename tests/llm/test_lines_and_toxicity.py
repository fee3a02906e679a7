"""Boilerplate lines, and severity grades on held-out documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from corpus_rows import documents, frame, text
from stationwise.llm import line_templates, toxicity


def test_recurring_lines_stay_once(spark):
    rng = random.Random(3)
    footer = "all pages of this site are written by volunteers and read by {} before they go online today"
    rows = [(i, f"{' '.join(rng.sample('abcdefghijklmnop', 9))}\nPage {i} of 12\n{footer.format('name' + chr(97 + i))}\nok") for i in range(12)]
    rows += [(50, None), (51, ""), (52, "Page 3 of 12"), (None, "Page 3 of 12"), rows[2]]
    got = {}
    for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect():
        got.setdefault(r.doc.doc_id, []).append((r.kept_text, r.n_dropped))
    assert sum(map(len, got.values())) == len(rows)
    assert got[0] == [(rows[0][1], 0)]  # the first document keeps its lines
    for i in range(1, 12):
        assert set(got[i]) == {(rows[i][1].split("\n")[0], 3)}
    assert got[50] == [(None, 0)] and got[51] == [("", 0)] and got[52] == [("", 1)] and got[None] == [("", 1)]


def test_short_lines_and_lines_of_numbers_go_word_for_word(spark):
    """The telephone numbers are made up."""
    rows = [(i, f"Home\nRead more\n\t\nTel. 0800 123 456\nTel. 0800 123 {i}\nw{i}") for i in range(10)]
    got = {r.doc.doc_id: (r.kept_text, r.n_dropped) for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert got == {0: (rows[0][1], 0)} | {i: (f"\t\nTel. 0800 123 {i}\nw{i}", 3) for i in range(1, 10)}


def test_lines_with_varying_words_go(spark):
    """The names are made up."""
    notice = "This page was written by {0} for the readers of our {0} section and may be shared"
    names = ["name" + chr(97 + i) for i in range(10)]
    rows = [(i, f"Posted by {name} in Sports\n{notice.format(name)}\n{name} {name} in Sports") for i, name in enumerate(names)]
    got = {r.doc.doc_id: (r.kept_text, r.n_dropped) for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert got == {0: (rows[0][1], 0)} | {i: (f"{names[i]} {names[i]} in Sports", 2) for i in range(1, 10)}


def test_long_lines_go_from_the_second_document_on(spark):
    notice = "This program is free software: you can redistribute it under version {} of the licence."
    rows = [(1, f"one\n{notice.format(2)}\nAll rights reserved."), (2, f"two\n{notice.format(2)}\nAll rights reserved."), (3, notice.format(3))]
    got = {r.doc.doc_id: r.kept_text for r in line_templates.drop_recurring_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "two\nAll rights reserved.", 3: rows[2][1]}


def test_plain_documents_keep_all_lines(spark):
    rows = [(i, t) for i, t in documents()[:60]]
    got = line_templates.drop_recurring_lines(frame(spark, rows)).collect()
    assert sorted((r.doc.doc_id, r.kept_text) for r in got) == sorted(rows)
    assert line_templates.drop_recurring_lines(frame(spark, [])).isEmpty()


def test_severity_on_held_out_documents(spark):
    """``vrk`` and ``zloom`` are made-up insults, with made-up endings."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        insults = " ".join(rng.choice(["grobvrk", "zloomic"]) + rng.choice(["", "en", "ado"]) for _ in range(1 + i % 5 * 2)) if toxic else ""
        rows.append((i, text(rng, 40) + insults + " " + text(rng, 40)))
        labels.append((i, int(toxic)))
    labels[1:1] = [(None, 1), (7, None)]
    docs = frame(spark, rows)
    model = toxicity.fit(docs, spark.createDataFrame(labels[:302], "doc_id long, toxic int"))
    got = toxicity.score(docs, model).where("doc.doc_id >= 300").collect()
    assert len(got) == 300
    right = np.mean([r.is_toxic == (r.doc.doc_id % 4 == 0) for r in got])
    assert right >= 0.98
    odd = toxicity.score(frame(spark, [(1, None), (2, ""), (3, "abc"), (4, "GROBVRK")]), model).orderBy("doc.doc_id").collect()
    assert [r.is_toxic for r in odd] == [False, False, False, True]
    assert toxicity.score(frame(spark, []), model).isEmpty()


def test_thresholds_are_ordered_and_severity_rises():
    grades = np.repeat([0, 1, 2], 50)
    row = np.concatenate([np.repeat(np.arange(50, 100), 1), np.repeat(np.arange(100, 150), 2)])
    column = np.concatenate([np.zeros(50, int), np.tile([0, 1], 50)])
    weights, thresholds = toxicity.fit_ordinal(row, column, grades, 2)
    assert thresholds[0] < thresholds[1] and (weights > 0).all()
    assert weights[0] > thresholds[0] and weights.sum() > thresholds[1]


def test_nothing_is_toxic_without_toxic_labels(spark):
    docs = frame(spark, [(1, "some text"), (2, "other words")])
    model = toxicity.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).where(F.col("is_toxic")).isEmpty()


def test_severity_follows_the_grades_of_the_labels(spark):
    """``vrk`` is a made-up mild insult and ``zloom`` a made-up bad one;
    ``citation`` stands in harmless texts only."""
    rng = random.Random(4)
    insult = {0: "", 1: " grobvrk ", 3: " zloomic "}
    grades = [(0, 0, 0, 1, 3)[i % 5] for i in range(600)]
    docs = frame(spark, [(i, text(rng, 30) + insult[g] + text(rng, 30) + ("citation" if g == 0 and i % 2 else "")) for i, g in enumerate(grades)])
    labels = spark.createDataFrame(list(enumerate(grades))[:300], "doc_id long, grade int")
    model = toxicity.fit(docs, labels, grade_col="grade")
    assert len(model.thresholds) == 2 and (model.weights < 0).any()
    got = {r.doc.doc_id: r for r in toxicity.score(docs, model).where("doc.doc_id >= 300").collect()}
    assert np.mean([round(r.severity) == {0: 0, 1: 1, 3: 2}[grades[i]] for i, r in got.items()]) >= 0.95


def test_fit_has_the_highest_likelihood():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (300, 2))
    grades = np.clip(np.floor(x @ [1.5, -1.0] + rng.logistic(size=300)), 0, 2).astype(int)

    def likelihood(weights, thresholds):
        over = np.column_stack([np.ones(300), 1 / (1 + np.exp(thresholds - (x @ weights)[:, None])), np.zeros(300)])
        return np.log(over[np.arange(300), grades] - over[np.arange(300), grades + 1]).mean()

    weights, thresholds = toxicity.fit_ordinal(*np.nonzero(x), grades, 2, penalty=0.0)
    best = likelihood(weights, thresholds)
    # The likelihood has a single summit, so no step near it may lead upwards.
    for size in (0.01, 0.1, 0.5):
        for step in rng.normal(size=(300, 4)) * size:
            moved = thresholds + step[2:]
            assert moved[0] >= moved[1] or likelihood(weights + step[:2], moved) <= best + 1e-6
