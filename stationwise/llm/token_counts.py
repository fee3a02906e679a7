"""How many tokens a unigram tokenizer makes of each text, without the tokens.

A unigram tokenizer cuts each word into the pieces whose scores add up to
most.  An Aho-Corasick automaton finds every piece of the vocabulary in a word
in one pass, and dynamic programming carries only the best score and number of
pieces up to each letter.  Of equal scores the path whose last piece is
longest wins.  A letter that is no piece is unknown, at ten below the lowest
score, and neighbouring unknown letters count as one token.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
# Counts of so many words are kept by a task before it starts anew.
KEPT_WORDS = 1 << 20
# Python takes these separators for white space, Unicode does not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WORD = re.compile(r"(?:\S|[\x1c-\x1f])+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text) if SEPARATORS.search(text) else text.split()


def marked_parts(word: str) -> list[str]:
    """``word`` with the word mark in front; marks inside it start new words."""
    return [WORD_START + part for part in word.removeprefix(WORD_START).split(WORD_START)]


def load_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities by Zipf's law.

    The file's own scores only tell the order in which pieces were merged,
    the most frequent first.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -math.log(rank)) for rank, i in enumerate(ids, start=2)]


class PieceCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Pieces on the best path through ``word``."""
        n = len(word)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):  # longest first at each end
            matches[end].append(piece)
        scores, counts, ends_unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best = None
            found = matches[end - 1]
            for length, score in found:
                total = scores[end - length] + score
                if best is None or total > best:
                    best, start = total, end - length
            unknown = False
            if not found or found[-1][0] != 1:
                total = scores[end - 1] + self.unknown
                if best is None or total > best:
                    best, start, unknown = total, end - 1, True
            scores[end], ends_unknown[end] = best, unknown
            counts[end] = counts[start] + (not (unknown and ends_unknown[start]))
        return counts[n]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` of each row; a null text has none.

    Words are parted by white space, and each starts with the vocabulary's
    word mark, which is not added where the text has it already.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(pieces), {}
        for batch in batches:
            totals = []
            for text in batch.column(1):
                total = 0
                for word in words_of(text.as_py() or ""):
                    n = known.get(word)
                    if n is None:
                        if len(known) >= KEPT_WORDS:
                            known.clear()
                        n = known[word] = sum(map(counter.count, marked_parts(word)))
                    total += n
                totals.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema)
