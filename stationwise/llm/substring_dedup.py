"""Repeated passages removed wherever they stand.

A passage repeats when the same run of words starts at two places.  Grouping
every run of a corpus would shuffle several times its size, so a count-min
sketch goes first.  Each run is known by the smallest hash among its shorter
runs of ``GRAM`` words; equal runs have the same one, at different places.
Tasks count those places in their own sketch and the sketches are added up.
Counts only err upwards, so every repeated run passes; a second pass over the
texts groups the runs that pass, and those alone, exactly.  Of these only the
few that turn out to stand alone are handed on to the pass that cuts the texts.

The merged sketch goes to every executor.  Its size is a parameter, not a
matter of the corpus: beyond about one place for each cell it lets more runs
through, which costs shuffling but never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import find_words, hash_runs, hash_words, mix, run_starts, text_chunks
from .rows import keyed

WINDOW_WORDS = 35
GRAM = 8
# Hash rows of the sketch and the binary logarithm of the cells in each.  Only
# one bit of a cell is sent out: whether it counted more than one place.
SKETCH_ROWS = 2
CELL_BITS = 28
BLOCK_BITS = 20


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def window_marks(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, marks, grams)``: where windows start, the smallest gram hash
    in each, and the hash of every gram that is smallest in some window."""
    gram = min(GRAM, window)
    starts = np.flatnonzero(run_starts(bounds, window))
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams, width = hash_runs(words, gram), window - gram + 1
    least = sliding(grams, width, np.minimum)
    inside = np.zeros(len(grams) + width - 1, np.uint64)
    inside[starts + width - 1] = least[starts]
    return starts, least[starts], grams[sliding(inside, width, np.maximum) == grams]


def cells(marks: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(marks + np.uint64(row)) >> np.uint64(64 - bits)


def repeated_cells(rows: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """For each sketch row, a bit for every cell that counted two places or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                bounds, starts, ends = find_words(data, offsets)
                _, _, grams = window_marks(hash_words(data, starts, ends), bounds, window)
                for row in range(SKETCH_ROWS):
                    found, places = np.unique(cells(grams, row, bits) | np.uint64(row << bits), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(places)], ["cell", "places"])

    def to_bits(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << BLOCK_BITS, bool)
        flags[block["cell"].to_numpy() & ((1 << BLOCK_BITS) - 1)] = True
        return pd.DataFrame({"block": [key[0]], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    sketch = rows.select("text").mapInArrow(count, "cell long, places long").groupBy("cell").agg(F.sum("places").alias("places"))
    blocks = sketch.where("places > 1").select("cell", F.shiftright("cell", BLOCK_BITS).alias("block"))
    merged = np.zeros((SKETCH_ROWS << bits) // 8, np.uint8)
    for block in blocks.groupBy("block").applyInPandas(to_bits, "block long, flags binary").collect():
        first = block["block"] << (BLOCK_BITS - 3)
        merged[first : first + (1 << (BLOCK_BITS - 3))] = np.frombuffer(block["flags"], np.uint8)
    return list(merged.reshape(SKETCH_ROWS, -1))


def passes(marks: np.ndarray, sketch: list[np.ndarray], bits: int) -> np.ndarray:
    """Whether the sketch counts each mark at two places or more."""
    keep = np.ones(len(marks), bool)
    for row, flags in enumerate(sketch):
        at = cells(marks[keep], row, bits)
        keep[keep] = (flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
    return keep


def repeated_starts(words: np.ndarray, bounds: np.ndarray, window: int, sketch: list[np.ndarray], bits: int) -> np.ndarray:
    """Where windows start that the sketch takes for repeated."""
    starts, marks, _ = window_marks(words, bounds, window)
    return starts[passes(marks, sketch, bits)]


def lone_windows(rows: DataFrame, sketch: Broadcast, window: int, bits: int) -> DataFrame:
    """``row, lone``: the words of each row at which windows start that the
    sketch takes for repeated, though they stand at one place only.

    They are few, and a window counted once is known by the count's own row,
    so places need no join with the counts.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, _, data, offsets in text_chunks(batch.column("text")):
                bounds, starts, ends = find_words(data, offsets)
                words = hash_words(data, starts, ends)
                at = repeated_starts(words, bounds, window, sketch.value, bits)
                document = np.searchsorted(bounds, at, side="right") - 1
                columns = rows[first + document], (at - bounds[document]).astype(np.int32), hash_runs(words, window)[at].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "window"])

    found = rows.select("row", "text").mapInArrow(places, "row long, start int, window long")
    counted = found.groupBy("window").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("start").alias("start"))
    return counted.where("n = 1").groupBy("row").agg(F.collect_list("start").alias("lone"))


def join_kept(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's words where ``keep`` holds, joined by one space."""
    kept = np.flatnonzero(keep)
    splits = np.searchsorted(kept, bounds)
    # All but a text's last kept word take the byte after them along as a space.
    space = np.ones(len(kept), np.int64)
    space[splits[1:][np.diff(splits) > 0] - 1] = 0
    begin, end = starts[kept], ends[kept]
    data = data.copy()
    data[end[space == 1]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin] += 1
    edges[end + space] -= 1
    sizes = np.concatenate([[0], np.cumsum(end + space - begin)])
    text = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes[splits].astype(np.int32)), pa.py_buffer(text))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", bits: int = CELL_BITS) -> DataFrame:
    """``row_key, id, n_words, n_removed, kept`` for each row of ``docs``.

    Words are runs of anything but ASCII white space.  Every word in a window
    of ``window`` words whose words also start at another place, in the same
    text or another, is removed; ``kept`` is the rest, joined by one space.  A
    null text has no words.  Rows repeated exactly count as two places.
    """
    rows = keyed(docs, id_col, text_col).withColumn("row", F.xxhash64("row_key"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(rows, window, bits))
    schema = T.StructType([*rows.select("row_key", "id").schema, *T._parse_datatype_string("n_words long, n_removed long, kept string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(first, last - first)
                bounds, starts, ends = find_words(data, offsets)
                begins = np.zeros(len(starts) + window, np.int64)
                begins[window + repeated_starts(hash_words(data, starts, ends), bounds, window, sketch.value, bits)] = 1
                lone = part.column("lone")
                begins[window + bounds[pc.list_parent_indices(lone).to_numpy()] + pc.list_flatten(lone).to_numpy()] = 0
                # A word is covered if a window starts at it or up to window - 1 words before.
                begun = np.cumsum(begins)
                keep = begun[window:] == begun[:-window]
                n_kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[bounds])
                columns = [pa.array(np.diff(bounds), pa.int64()), pa.array(np.diff(bounds) - n_kept, pa.int64()), join_kept(data, bounds, starts, ends, keep)]
                yield pa.RecordBatch.from_arrays([part.column("row_key"), part.column("id"), *columns], schema.names)

    return rows.join(lone_windows(rows, sketch, window, bits), "row", "left").select("row_key", "id", "text", "lone").mapInArrow(cut, schema)
