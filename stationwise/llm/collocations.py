"""Phrases whose words belong together, such as names and fixed expressions.

Toivonen's method finds all phrases that occur often enough without counting
every run of words.  A sample of the documents proposes phrases.  A pass over
all documents counts the proposed ones and their border: phrases that were not
proposed though all of their parts were.  Where one on the border turns out to
be frequent, longer phrases with it may be so too, and a further pass counts
those; when no pass finds any, nothing is missing.

Passes count 64-bit hashes, and a bit for each hash tells workers which phrases
are proposed.  A bit may stand for several phrases, which then are counted in
vain.  A last pass counts the frequent phrases as text, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast, materialize

from .arrow_text import SMALL_CHUNK_BYTES, find_words, hash_runs, hash_words, mix, run_starts, text_chunks

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
# One document in so many is in the sample, which proposes what it holds twice.
SAMPLE = 8
SAMPLE_COUNT = 2
# The filter has 16 bits or more for each proposed phrase, up to 128 MB.
MIN_BITS, MAX_BITS = 20, 30
BLOCK_BITS = 20
# Phrases that a worker holds as text before it hands them on.
HELD_PHRASES = 200_000
# Occurrences that a worker gathers as hashes before it counts them.
HELD_HASHES = 1 << 20

# ASCII letters in lower case; marks that end a piece of text as line breaks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[ord(mark) for mark in ".,;:!?"]] = 10

LENGTH = np.uint64(7)  # the last three bits of a hash are the phrase's length


class Phrases:
    """All runs of up to ``longest`` words inside a piece, in a slice of texts.

    ``keys[k - 1][i]`` is the hash of the ``k`` words from word ``i`` on, where
    ``whole[k - 1][i]`` says that they stand in one piece.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, longest: int):
        self.data = PLAIN[data]
        self.bounds, self.starts, self.ends = find_words(self.data, offsets)
        words = hash_words(self.data, self.starts, self.ends)
        seed = np.repeat(seeds, np.diff(self.bounds))
        ends_piece = (self.data >= 10) & (self.data <= 13)
        piece = np.cumsum(ends_piece, dtype=np.int64)[self.starts]
        self.keys, self.whole = [], []
        for length in range(1, longest + 1):
            runs = hash_runs(words, length)
            with np.errstate(over="ignore"):
                self.keys.append((mix(runs + seed[: len(runs)]) & ~LENGTH) | np.uint64(length))
            self.whole.append(run_starts(self.bounds, length)[: len(runs)] & (piece[: len(runs)] == piece[length - 1 :][: len(runs)]))


def cells(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - int(math.log2(8 * len(flags))))


def has(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = cells(keys, flags)
    return (flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def flags_of(keys: DataFrame, bits: int) -> np.ndarray:
    """A bit for each cell of ``2 ** bits`` that a key falls into."""

    def to_bits(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << BLOCK_BITS, bool)
        flags[block["cell"].to_numpy()] = True
        return pd.DataFrame({"block": [key[0]], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    cell = F.shiftrightunsigned("key", 64 - bits)
    blocks = keys.select(F.shiftright(cell, BLOCK_BITS).alias("block"), cell.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("cell"))
    merged = np.zeros((1 << bits) // 8, np.uint8)
    for row in blocks.groupBy("block").applyInPandas(to_bits, "block long, flags binary").toLocalIterator():
        first = row["block"] << (BLOCK_BITS - 3)
        merged[first : first + (1 << (BLOCK_BITS - 3))] = np.frombuffer(row["flags"], np.uint8)
    return merged


def phrases_of(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int, Phrases]]:
    """``(first row, phrases)`` of slices of a batch of ``text, seed``."""
    seeds = batch.column("seed").to_numpy().view(np.uint64)
    for first, last, data, offsets in text_chunks(batch.column("text"), 2 * SMALL_CHUNK_BYTES):
        yield first, Phrases(data, offsets, seeds[first:last], longest)


def count_hashes(rows: DataFrame, longest: int, opened: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """``key, n`` of the phrases whose parts are all in ``opened``, but not all
    in ``before``; of all phrases without the two."""
    sets = rows.sparkSession.sparkContext.broadcast((opened, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, before = sets.value
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

        for batch in batches:
            for _, found in phrases_of(batch, longest):
                wanted = [found.keys[0][: 0 if before is not None else None]]
                for shorter, keys, whole in zip(found.keys, found.keys[1:], found.whole[1:]):
                    if opened is not None:
                        inner = has(opened, shorter)
                        whole = whole & inner[:-1] & inner[1:]
                    if before is not None:
                        inner = has(before, shorter)
                        whole = whole & ~(inner[:-1] & inner[1:])
                    wanted.append(keys[whole])
                held += wanted
                size += sum(map(len, wanted))
                if size > HELD_HASHES:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return rows.select("text", "seed").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_hashes(rows: DataFrame, longest: int, least: int) -> DataFrame:
    """``key`` of every phrase that occurs ``least`` times or more."""
    sampled = rows.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    proposed = materialize(count_hashes(sampled, longest - 1).where(F.col("n") >= SAMPLE_COUNT).select("key"), "proposed")
    bits = min(max(math.ceil(math.log2(proposed.count() + 1)) + 4, MIN_BITS), MAX_BITS)
    opened, before, passes = flags_of(proposed, bits), None, []
    while True:
        counted = count_hashes(rows, longest, opened, before).where(F.col("n") >= least)
        passes.append(materialize(counted.select("key"), "frequent"))
        parts = passes[-1].where(F.col("key").bitwiseAND(F.lit(7)) < longest)
        larger = opened | flags_of(parts, bits)
        if (larger == opened).all():  # nothing on the border was frequent
            return reduce(DataFrame.unionByName, passes)
        opened, before = larger, opened


def count_phrases(rows: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases that occur ``least`` times or
    more.  The empty phrase, of size 0, counts all words."""
    keys = frequent_hashes(rows, longest, least)
    bits = min(max(math.ceil(math.log2(keys.count() + 1)) + 4, MIN_BITS), MAX_BITS)
    frequent = rows.sparkSession.sparkContext.broadcast(flags_of(keys, bits))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        texts, langs, sizes = np.zeros(0, object), np.zeros(0, object), np.zeros(0, np.int32)

        def batch_of(langs, texts, sizes, totals):
            columns = [pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(totals, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            for first, found in phrases_of(batch, longest):
                n_words = np.diff(found.bounds)
                for one in set(lang[first : first + len(n_words)]):
                    yield batch_of([one], [b""], [0], [n_words[lang[first : first + len(n_words)] == one].sum()])
                at = [np.flatnonzero(whole & has(frequent.value, keys)) for keys, whole in zip(found.keys, found.whole)]
                size = np.repeat(np.arange(1, longest + 1), [len(places) for places in at])
                keys, where, n = np.unique(np.concatenate([keys[places] for keys, places in zip(found.keys, at)]), return_index=True, return_counts=True)
                at, size = np.concatenate(at)[where], size[where]
                place = np.searchsorted(known, keys)
                old = np.zeros(len(keys), bool)
                inside = place < len(known)
                old[inside] = known[place[inside]] == keys[inside]
                totals[place[old]] += n[old]
                new, data = np.flatnonzero(~old), found.data.tobytes()
                spans = zip(found.starts[at[new]].tolist(), found.ends[at[new] + size[new] - 1].tolist())
                words = np.empty(len(new), object)
                words[:] = [b" ".join(data[start:end].split()) for start, end in spans]
                document = np.searchsorted(found.bounds, at[new], side="right") - 1
                known, totals = np.insert(known, place[new], keys[new]), np.insert(totals, place[new], n[new])
                texts, langs = np.insert(texts, place[new], words), np.insert(langs, place[new], lang[first + document])
                sizes = np.insert(sizes, place[new], size[new])
                if len(known) > HELD_PHRASES:
                    yield batch_of(langs, texts, sizes, totals)
                    known, totals, texts, langs, sizes = known[:0], totals[:0], texts[:0], langs[:0], sizes[:0]
        yield batch_of(langs, texts, sizes, totals)

    named = rows.select("text", "seed", "lang").mapInArrow(name, "lang string, phrase string, size int, n long")
    return named.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, longest: int = MAX_WORDS, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each
    language in ``docs(text, lang)``.

    Phrases are two to ``longest`` words in a row, without ``.,;:!?`` or a line
    break between them, ASCII letters in lower case.  ``a`` counts a phrase,
    ``n`` all words of the language.  ``score`` is ``1000000 * a * a // (l * r)``
    with ``l`` and ``r`` counting the parts of the phrase, cut where it scores
    least.  A phrase goes if a longer one with it has half of its count or more.
    Equal scores are ranked by count and then by text.

    A null language is ``und``, a null text is empty, repeated rows count each
    time, and a language without a phrase of ``least`` occurrences has no row.
    """
    lang = F.coalesce(docs["lang"], F.lit("und"))
    rows = docs.select(docs["text"].alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed")).where("text != ''")
    counts = materialize(count_phrases(rows, longest, least), "phrases")
    found = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))

    def words(start: str, length: str):
        return F.array_join(F.slice("words", F.expr(start), F.expr(length)), " ")

    cuts = found.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", words("1", "cut").alias("left"), words("cut + 1", "size - cut").alias("right"))
    parts = counts.where("size > 0")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("cast(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0))) as long)"))
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    inner = found.where("size > 2").select(
        "lang", F.col("a").alias("longer"), "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    )
    inner = inner.select("lang", "longer", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", words("start", "length").alias("phrase"), "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.select("lang", "phrase", "a", "at.l", "at.r", "at.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(bounded_broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
