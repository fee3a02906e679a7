"""Near-duplicate documents: a similarity join over word shingles.

Chosen-path join: a document's set of shingles is summed up by minwise tokens,
one for each of a fixed number of hash functions.  A tree branches documents
by the value of a chosen token, so that similar sets tend to take the same
branch.  Nodes that take few comparisons are compared exhaustively; larger ones
branch again, by further tokens that the path chooses, until all are small.
Independent trees bring the recall to its target: a pair at similarity 0.8 is
missed by all of eight first branchings with probability 0.2 ** 8.

A large node sends out eight paths, and at each later branching one in four
splits in two.  Of a pair at similarity 0.8 as many paths then stay together
as part, while less similar documents thin out.  Among pages of one template
at similarity 0.7, 10,000 need about twelve branchings and a million about 36;
there are 8 and 18 times as many rows in the end, and a pair at exactly 0.8 is
missed with a probability of 0.00002 and 0.004.

A mass of n copies has about n^2 links, but n - 1 of them join it.  So each
node is first linked to one of its members, and from then on only documents of
different components are compared: components come out as if all pairs had
been.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.session import bounded_broadcast, materialize

from .arrow_text import SMALL_CHUNK_BYTES, find_words, hash_runs, hash_words, lower_ascii, mix, text_chunks
from .components import connected_components
from .rows import keyed

TREES = 8
PATHS = 8
# Branchings between two looks at the nodes, and looks at most: together they
# use up most tokens, and what they leave in one node is compared.
STEPS = 3
LEVELS = 12
# Nodes are small if they take no more comparisons than so many documents with
# each other.  Branching sends out several paths, whose ends may take no more
# together, or it would make more work than it saves.
SMALL_NODE = 2800
# A task compares two blocks, each of so many sets of a thousand shingles.
BLOCK = 500
# Nodes of so few documents are compared pair by pair in a join.
FEW = 16
TOKENS = 48


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    for first, last, data, offsets in text_chunks(texts, SMALL_CHUNK_BYTES):
        data = lower_ascii(data)
        bounds, starts, ends = find_words(data, offsets)
        words = hash_words(data, starts, ends)
        runs = hash_runs(words, length)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= length:
                hashes = np.sort(runs[a : b - length + 1])
                yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
            else:  # fewer words are one shingle, none are no shingle
                yield hash_runs(words[a:b], b - a)[: b - a]


def minwise_tokens(hashes: np.ndarray, count: int = TOKENS) -> np.ndarray:
    """The upper half of the smallest hash under each of ``count`` functions."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(hashes), 4096):
        part = hashes[first : first + 4096]
        least = np.minimum(least, (part[None, :] * factors[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def summarize(rows: DataFrame, length: int) -> DataFrame:
    """``row_key, id, n_shingles, digest, tokens`` of each keyed row."""
    schema = T.StructType([*rows.select("row_key", "id").schema, *T._parse_datatype_string("n_shingles long, digest binary, tokens array<int>")])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, 3, dtype=np.uint64))
        for batch in batches:
            sizes, digests, tokens = [], [], []
            for hashes in shingle_sets(batch.column("text"), length):
                sizes.append(len(hashes))
                digests.append(np.array([mix(hashes ^ w).sum(dtype=np.uint64) for w in weights]).tobytes())
                tokens.append(minwise_tokens(hashes))
            values = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * TOKENS
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, values)],
                schema.names,
            )

    return rows.mapInArrow(summaries, schema)


def branch(nodes: DataFrame, paths: int) -> DataFrame:
    """Children of ``nodes``: the path chooses among the ``free`` tokens, those
    that it has not met, and their values branch."""
    chosen = [F.get("free", F.pmod(F.xxhash64("node", F.lit(i)), F.size("free")).cast("int")) for i in range(max(paths, 2))]
    if paths == 1:
        splits = F.pmod(F.xxhash64("node", F.lit(PATHS)), F.lit(4)) == 0
        chosen[1] = F.when(splits, chosen[1]).otherwise(chosen[0])
    child = F.transform(F.array_distinct(F.array(*chosen)), lambda i: F.struct(i.alias("by"), F.xxhash64("node", i, F.get("tokens", i)).alias("node")))
    children = nodes.select("class_id", "component", "n_shingles", "tokens", "free", F.explode(child).alias("child"))
    return children.select("class_id", "component", "n_shingles", "tokens", F.array_remove("free", F.col("child.by")).alias("free"), "child.node")


def close(a: str, b: str, least: float) -> Column:
    """Whether two sets can reach the similarity ``least``: their sizes allow
    it and enough minwise tokens agree.  Six standard deviations of the
    estimate are allowed for."""
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= least * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    agree = F.aggregate(F.zip_with(f"{a}.tokens", f"{b}.tokens", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return sizes & (agree >= int(TOKENS * least - 6 * (TOKENS * least * (1 - least)) ** 0.5))


def pairs_of(a: DataFrame, b: DataFrame, least: float, also: Column) -> DataFrame:
    joined = a.alias("x").join(b.alias("y"), (F.col("x.node") == F.col("y.node")) & also)
    return joined.where(close("x", "y", least)).select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b"))


def full_sets(wanted: DataFrame, classes: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """``class_id, hashes``: the whole set of each class in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = list(shingle_sets(part.column("text"), length))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("class_id"), pa.ListArray.from_arrays(ends, values)], ["class_id", "hashes"])

    # Few texts are wanted, so they are picked where they are read, if their keys can be sent there.
    keys = bounded_broadcast(classes.select("class_id", "row_key").join(wanted.distinct(), "class_id"))
    return materialize(rows.join(keys, "row_key").select("class_id", "text").mapInArrow(sets, "class_id long, hashes array<long>"), "sets")


def confirm(pairs: DataFrame, classes: DataFrame, rows: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")

    found = full_sets(pairs.select(F.col("a").alias("class_id")).union(pairs.select("b")), classes, rows, length)
    both = (
        pairs.join(found.select(F.col("class_id").alias("b"), F.col("hashes").alias("y")), "b")
        .join(found.select(F.col("class_id").alias("a"), F.col("hashes").alias("x")), "a")
        .withColumn("shared", F.size(F.array_intersect("x", "y")))
    )
    return materialize(both.where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b"), "links")


def joining_links(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between different components, as few as join them."""
    sizes = np.array([len(s) for s in sets])
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(shingles) + 1, np.int32)
    components, links = components.copy(), []
    names, counts = np.unique(components, return_counts=True)
    for i in np.flatnonzero(components != names[counts.argmax()]):
        own = shingles[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[shingles], starts)
        marked[own] = 0
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(similar & (components != components[i])):
            if components[j] != components[i]:
                links.append((int(i), int(j)))
                components[components == components[j]] = components[i]
    return links


def deal_into_blocks(nodes: DataFrame, weight: Column | None = None) -> DataFrame:
    """``node, class_id, component, pair``: members of each node for the tasks
    that compare them, each of which takes a ``pair`` of blocks.

    Members outside the node's main component are dealt into blocks, and so
    are those inside.  Every block outside meets every other block.  A task
    compares all it has, so a block meets itself on the way and is sent out
    for that only if it is the node's one block.  A block's members have a
    ``weight`` of about ``BLOCK`` in all, each 1 if none is given.
    """
    outer = F.col("component") != F.col("main")
    weight = F.lit(1) if weight is None else weight

    def blocks_of(members: Column) -> Column:
        return F.ceil(F.sum(F.when(members, weight).otherwise(0)) / BLOCK).cast("int")

    blocks = nodes.groupBy("node").agg(blocks_of(outer).alias("outside"), blocks_of(~outer).alias("inside"))

    def number(n: Column) -> Column:
        return F.pmod(F.xxhash64("class_id"), n).cast("int")

    count = F.col("outside") + F.col("inside")
    block = F.when(outer, number(F.col("outside"))).otherwise(F.col("outside") + number(F.greatest("inside", F.lit(1))))
    others = F.filter(F.sequence(F.lit(0), F.when(outer, count).otherwise(F.col("outside")) - 1), lambda o: (o != F.col("block")) | (count == 1))
    return nodes.join(blocks, "node").withColumn("block", block).select(
        "node", "class_id", "component", F.explode(F.transform(others, lambda o: F.struct(F.least("block", o).alias("i"), F.greatest("block", o).alias("j")))).alias("pair")
    )


def compare_in_blocks(nodes: DataFrame, classes: DataFrame, rows: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between the components of each node, all pairs compared; a task
    compares two blocks of members, so no task holds a node."""

    def compare(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        sets = list(members["hashes"])
        ids = members["class_id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in joining_links(sets, members["component"].to_numpy(), percent)], columns=["a", "b"], dtype="int64")

    sets = full_sets(nodes.select("class_id"), classes, rows, length)
    # Short texts take little memory, so more of them meet in one task and fewer copies are sent.
    weight = F.greatest(F.col("n_shingles"), F.lit(100)) / 1000
    return deal_into_blocks(nodes, weight).join(sets, "class_id").groupBy("node", "pair").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_key, id, n_shingles, component_id`` for each row of ``docs``.

    A document's set is its distinct runs of ``shingle_words`` words, ASCII
    letters in lower case; shorter texts are one run.  Documents are linked
    when their sets share ``percent`` of their union, and ``component_id`` is
    the smallest id that links lead to.  A null, empty or blank text has no
    set and no links.  Ids are integers; a row without one is in the component
    of rows with the same set, if there are any, or else in none.
    """
    least = percent / 100
    rows = keyed(docs, id_col, text_col)
    summary = materialize(summarize(rows, shingle_words), "summaries")
    linked = summary.where("n_shingles > 0 and id is not null")
    # Equal sets are one class, joined by its smallest id.
    classes = materialize(
        linked.groupBy("digest", "n_shingles").agg(F.min("id").alias("class_id"), F.min_by("row_key", "id").alias("row_key"), F.min_by("tokens", "id").alias("tokens")),
        "classes",
    )
    roots = F.explode(F.array(*[F.xxhash64(F.lit(t), F.get("tokens", F.lit(t))) for t in range(TREES)]))
    nodes = classes.select("class_id", "n_shingles", "tokens", roots.alias("node"))
    shared = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("class_id").alias("hub")).where("size > 1")
    nodes = materialize(nodes.join(shared.drop("size"), "node"), "nodes")
    # Linking each node to one member joins most copies; what is left to find
    # are links between components.
    links = confirm(pairs_of(nodes.where("class_id = hub"), nodes, least, F.col("x.class_id") < F.col("y.class_id")), classes, rows, shingle_words, percent)
    components = materialize(connected_components(links), "components")
    nodes = nodes.drop("hub").join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "class_id"))
    pairs, blocks = [], []
    for level in range(LEVELS + 1):
        parts = nodes.groupBy("node", "component").agg(F.count("*").alias("n"))
        sizes = parts.groupBy("node").agg(
            F.sum("n").alias("size"),
            (F.sum("n") * (F.sum("n") - F.max("n"))).alias("comparisons"),
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.count("*").alias("parts"),
        )
        nodes = materialize(nodes.join(sizes.where("parts > 1").drop("parts"), "node"), "nodes")
        few = nodes.where(F.col("size") <= FEW)
        pairs.append(pairs_of(few.where("component != main"), few, least, (F.col("x.component") > F.col("y.component")) | (F.col("y.component") == F.col("y.main"))))
        small = F.col("comparisons") <= SMALL_NODE**2 / (PATHS if level else 1)
        large = nodes.where((F.col("size") > FEW) & ~small)
        last = level == LEVELS or large.isEmpty()
        blocks.append(nodes.where((F.col("size") > FEW) & (F.lit(last) | small)).drop("free"))
        if last:
            break
        if level == 0:
            large = large.withColumn("free", F.sequence(F.lit(0), F.lit(TOKENS - 1)))
        nodes = branch(large, PATHS if level == 0 else 1)
        for _ in range(STEPS - 1):
            nodes = branch(nodes, 1)
    more = confirm(reduce(DataFrame.unionByName, pairs), classes, rows, shingle_words, percent)
    blocks = reduce(DataFrame.unionByName, blocks)
    more = materialize(more.unionByName(compare_in_blocks(blocks, classes, rows, shingle_words, percent)), "links")
    if not more.isEmpty():
        components = materialize(connected_components(links.unionByName(more)), "components")
    members = classes.select("digest", "n_shingles", "class_id").join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    members = members.select("digest", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    return summary.join(members, ["digest", "n_shingles"], "left").select(
        "row_key", "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
