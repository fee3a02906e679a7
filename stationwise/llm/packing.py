"""Tokenized documents packed into training sequences of a fixed length.

Vector best fit: every open sequence has room left in three measures, namely
tokens, documents and attention cost (the sum of squared piece lengths).  A
piece goes to the sequence that can take it under all three and keeps the
smallest weighted norm of room.  Pieces are dealt into groups of bounded size
by a hash and each group is packed by one task, longest piece first, so the
groups cost at most a part-filled sequence each.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces packed together by one task.
GROUP_PIECES = 8192
WEIGHTS = (1.0, 0.01, 0.01)

# How byte-level BPE splits a text before it merges bytes.
# White space up to the end of a text is one match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# A text that stands for one token wherever it occurs.
END_MARK, END_MARK_ID = "<|endoftext|>", 50256
# Matching needs a stack as deep as a run of white space is long, but for one
# that ends a text; so texts are cut before the last character of longer runs,
# which belongs to the next match anyway.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}+(?=.)", re.S)


def whole_matches(text: str) -> Iterator[str]:
    """Parts of ``text`` that no match crosses."""
    start = 0
    for blank in LONG_BLANK.finditer(text):
        yield text[start : blank.end() - 1]
        start = blank.end() - 1
    yield text[start:]


def load_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut(n_tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all but the first are full."""
    start, length = 0, n_tokens % longest or longest
    while start < n_tokens:
        yield start, length
        start, length = start + length, longest


def tokenize(docs: DataFrame, ranks: dict[bytes, int], longest: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids``: each text's token ids and the end
    mark, cut into pieces.  A null text is an empty one."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def encode(text: str) -> np.ndarray:
            """The ids of ``text`` and the end mark."""
            ids = []
            for i, part in enumerate(text.split(END_MARK)):
                if i:
                    ids.append(END_MARK_ID)
                for whole in whole_matches(part):
                    ids += encoding.encode_ordinary(whole)
            ids.append(END_OF_TEXT)
            return np.array(ids, np.int32)

        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                rows, spans, ids = [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = encode(text.as_py() or "")
                    for piece, (start, length) in enumerate(cut(len(tokens), longest)):
                        rows.append(row)
                        spans.append((piece, start, length))
                        ids.append(tokens[start : start + length])
                piece, start, length = np.array(spans).T
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(ids))],
                    ["id", "piece", "start", "length", "ids"],
                )

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(pieces, f"id {id_type}, piece int, start long, length long, ids array<int>")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC of the ids as little-endian
    32-bit numbers."""
    kept = [f"`{name}` {kind}" for name, kind in pieces.dtypes if name != "ids"]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
            rest = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(crcs, pa.int64())], [*rest, "ids_crc32"])

    return pieces.mapInArrow(checksums, ", ".join([*kept, "ids_crc32 long"]))


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of pieces given in the order in which to place them."""
    full = np.array(capacity, float)
    scale = np.array(weights) / full
    room = np.empty((max(16, len(lengths)), 3))
    names = np.empty(len(room), np.int64)
    placed, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open = n_bins = 0
    for i, length in enumerate(lengths):
        need = np.array([length, 1, length * length], float)
        if i % 256 == 0:  # sequences without room for the shortest piece are done
            live = np.flatnonzero((room[:n_open] >= [lengths[-1], 1, lengths[-1] ** 2]).all(axis=1))
            room[: len(live)], names[: len(live)], n_open = room[live], names[live], len(live)
        fits = np.flatnonzero((room[:n_open, 0] >= length) & (room[:n_open, 1] >= 1) & (room[:n_open, 2] >= need[2]))
        if len(fits):
            left = (room[fits] - need) * scale
            at = fits[np.argmin(np.einsum("ij,ij->i", left, left))]
        else:
            at, n_open = n_open, n_open + 1
            room[at], names[at], n_bins = full, n_bins, n_bins + 1
        placed[i], offset[i] = names[at], full[0] - room[at, 0]
        room[at] -= need
    return placed, offset


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None, max_cost: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, a piece's place in its sequence.

    ``pieces`` has ``id, piece, length`` and any other columns; no piece may be
    longer than ``max_tokens`` or its square above ``max_cost``.  Without the
    last two limits only tokens bound a sequence.  Equal lengths are placed in
    order of id, so a rerun packs alike.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_cost or max_tokens**2)
    pieces = materialize(pieces, "pieces")
    n_groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        placed, group["offset"] = best_fit(group["length"].to_numpy(), capacity)
        group["sequence_id"] = placed * n_groups + key[0]
        return group.drop(columns="pack_group")

    kinds = [f"`{name}` {kind}" for name, kind in pieces.dtypes]
    group = F.pmod(F.xxhash64("id", "piece", "start", "length"), F.lit(n_groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(fill, ", ".join([*kinds, "offset long", "sequence_id long"]))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each packed sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
