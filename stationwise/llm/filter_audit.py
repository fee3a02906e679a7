"""How text filters interact: what each one removes in every possible order.

Documents are summed up as cells: how many of each part fail exactly which
filters.  A recursive query then builds every order of the filters, one more
filter at a time, and reads each step's figures off the cells, so the texts are
read once whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.session import materialize

BLANK = r"[ \t-\r]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of single texts, by letter."""
    words = F.array_remove(F.split(text, BLANK), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


# Every level adds one filter that an order does not have yet.  A cell's failed
# filters, packed as bits, and those applied so far tell what happens to it.
ORDERS = """
WITH RECURSIVE grown (part, filter_order, applied, steps) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<
        bit: int, kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
    FROM {cells}
    UNION ALL
    SELECT part, concat(filter_order, letter), applied | bit, concat(steps, array(struct(
        bit,
        aggregate(filter(cells, c -> c.failed & (applied | bit) = 0), 0L, (s, c) -> s + c.n) AS kept,
        aggregate(filter(cells, c -> c.failed & applied = 0 AND c.failed & bit != 0), 0L, (s, c) -> s + c.n) AS removed,
        aggregate(filter(cells, c -> c.failed & applied != 0 AND c.failed & bit != 0), 0L, (s, c) -> s + c.n) AS redundant,
        aggregate(filter(cells, c -> c.failed = bit), 0L, (s, c) -> s + c.n) AS unique_fails,
        aggregate(filter(cells, c -> c.failed & applied = 0 AND c.failed & bit != 0), 0L, (s, c) -> s + c.good) AS good_lost,
        aggregate(filter(cells, c -> c.failed & applied = 0 AND c.failed & bit != 0), 0L, (s, c) -> s + c.toxic) AS toxic_lost)))
    FROM grown JOIN {letters} ON applied & bit = 0 JOIN {cells} USING (part)
)
SELECT part, filter_order, posexplode(steps) AS (place, figures) FROM grown WHERE length(filter_order) = {count} LIMIT ALL
"""


def failure_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], copies: str, part: Column) -> DataFrame:
    """``part, cells``: for each set of failed filters, as bits in the order of
    the letters, its documents, and how many are good and toxic."""
    bit = {letter: 1 << i for i, letter in enumerate(sorted([*filters, copies]))}
    failed = reduce(Column.bitwiseOR, [F.when(fails, bit[letter]).otherwise(0) for letter, fails in filters.items()], F.lit(0))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    facts = docs.select(F.col("doc_id"), part.alias("part"), failed.alias("failed"), F.unhex(F.md5("text")).alias("digest"))
    marked = facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    facts = materialize(marked, "failures")
    cell = ["part", "failed", "good", "toxic"]
    # All documents count as copies first; the first of each text is then taken
    # back.  Both are plain counts, so a text of many copies is no hot spot.
    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *cell)).alias("first"))
    first = first.select("first.*").groupBy(*cell).agg(F.count("*").alias("n"))
    copy = F.col("failed").bitwiseOR(F.lit(bit[copies])).alias("failed")
    everything = facts.groupBy(*cell).agg(F.count("*").alias("n"))
    changes = (
        everything.select("part", copy, "good", "toxic", "n")
        .unionByName(first.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(first)
    )
    counted = changes.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))


def filter_orders(docs: DataFrame, labels: DataFrame, copies: str = "E") -> DataFrame:
    """``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley`` for every order of the filters.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality,
    toxic``; other columns are ignored.  Filters are those of ``text_filters``
    and ``copies``, which a text fails if a smaller id has the same.  A null
    text counts as empty and a null source as the part ``''``.  Documents
    without an id come after all others; of rows that repeat an id with its
    text all but one are copies.  A document labelled twice is good or toxic if
    any label says so.  Without documents there are no parts.

    ``shapley`` adds up what a step's filter removes over all orders.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    filters = text_filters(F.col("text"))
    rows = docs.select(docs["doc_id"], text.alias("text"), docs["source"].alias("source"))
    cells = materialize(failure_cells(rows, labels, filters, copies, F.coalesce("source", F.lit(""))), "cells")
    names = sorted([*filters, copies])
    spark = docs.sparkSession
    letters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(names)], "letter string, bit int")
    steps = materialize(spark.sql(ORDERS, cells=cells, letters=letters, count=len(names)), "orders")
    shapley = steps.groupBy("part", "figures.bit").agg(F.sum("figures.removed").alias("shapley"))
    return (
        steps.withColumn("bit", F.col("figures.bit"))
        .join(shapley, ["part", "bit"])
        .select("part", "filter_order", (F.col("place") + 1).cast("int").alias("step"), "figures.*", "shapley")
        .drop("bit")
    )
