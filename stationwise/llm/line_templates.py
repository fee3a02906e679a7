"""Boilerplate lines removed by their templates.

Lines descend a tree of fixed depth, as in log parsing: first by their number
of words, then by their leading words, then by the words that stay the same
while a field varies.  Words with digits are always fields.  After the leading
words, any one word of a line may be a field as well, and any two quarters of a
longer line, so a byline with another name, or a licence with another holder
and title, ends in the same leaf.
Very short lines and lines mostly of fields have too few words to tell fields
from text; their leaf is their exact words.  So is one leaf of a line too long
to recur by chance, for which two documents are enough.

A leaf is a hash, and counting its documents is one aggregate; all of it is
DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast, materialize

from .rows import row_key

# A template recurs when it is in so many documents.
MIN_DOCUMENTS = 10
# Lines of so many characters do not recur by chance: word for word, two
# documents are enough.
LONG_LINE = 50
LONG_LINE_DOCUMENTS = 2
# Shorter lines have no fields: what is left would match by chance.
MIN_WORDS = 3
LEADING_WORDS = 2
# Lines of so many words may vary in one word, or in two quarters of them.
ONE_FIELD_WORDS = 4
FIELD_WORDS = 12
QUARTERS = 4

# A word with a digit in it, found in one pass over the text.
FIELD = "<*>"
NUMBER_FIELD = r"(?<!\S)[^\s\d]*+\d\S*+"
BLANKS = " \t\r\f\v"


def words_of(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(BLANKS)), r"\s+")


def leaf(*parts: Column, long: bool = False) -> Column:
    """A hash of ``parts``, odd for the exact words of a long line."""
    found = F.xxhash64(*parts)
    return found.bitwiseOR(F.lit(1)) if long else found.bitwiseAND(F.lit(-2))


def leaves(words: Column, line: Column) -> Column:
    """The leaves that ``line`` ends in; ``words`` are its words with fields
    in place of those with digits.  A blank line has none."""
    size, rest = F.size(words), F.size(words) - LEADING_WORDS
    fixed = F.size(F.array_remove(words, FIELD))

    def without(place: Column) -> Column:
        return leaf(size, place, F.slice(words, F.lit(1), place), F.slice(words, place + 2, size))

    def quarter(number: int) -> Column:
        first, last = (F.floor(rest * n / QUARTERS).cast("int") for n in (number, number + 1))
        return F.slice(words, LEADING_WORDS + 1 + first, last - first)

    def with_quarters(a: int, b: int) -> Column:
        return leaf(size, F.slice(words, 1, LEADING_WORDS), F.lit(a), quarter(a), F.lit(b), quarter(b))

    exact = F.when(fixed == size, words).otherwise(words_of(line))
    long = F.when(F.char_length(line) >= LONG_LINE, F.array(leaf(exact, long=True))).otherwise(F.array().cast("array<long>"))
    # Lines that agree in all words share the leaves with a field left out too.
    ends = (
        F.when((size < MIN_WORDS) | (2 * fixed < size), F.array(leaf(exact)))
        .when((size < ONE_FIELD_WORDS) | ((size < FIELD_WORDS) & (2 * (fixed - 1) < size)), F.array(leaf(size, words)))
        .when(size < FIELD_WORDS, F.transform(F.sequence(F.lit(LEADING_WORDS), size - 1), without))
        .otherwise(F.array(*[with_quarters(a, b) for a, b in combinations(range(QUARTERS), 2)]))
    )
    return F.when(words[0] != "", F.concat(ends, long)).otherwise(F.array().cast("array<long>"))


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text", long_line_documents: int = LONG_LINE_DOCUMENTS
) -> DataFrame:
    """``docs`` as one column ``doc``, with ``kept_text`` and ``n_dropped``.

    Lines whose template is in ``min_documents`` documents or more go from all
    of them but the one with the smallest id, so nothing is lost altogether;
    so do long lines that ``long_line_documents`` share word for word.
    Every document is returned, even if no line is left.  Null texts stay null
    and blank lines stay.  Very short lines and lines mostly of numbers go if
    they recur word for word.  Of templates that only rows without an id have,
    all lines stay.
    """
    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    lines = F.split(F.regexp_replace("text", NUMBER_FIELD, FIELD), "\n")
    ends = F.zip_with(F.transform(lines, words_of), F.split("text", "\n"), leaves)
    found = materialize(rows.where("text is not null").select("row_key", "id", ends.alias("leaves")), "lines")

    counted = found.select("id", F.explode(F.array_distinct(F.flatten("leaves"))).alias("leaf"))
    enough = F.when(F.col("leaf") % 2 != 0, min(long_line_documents, min_documents)).otherwise(min_documents)
    templates = counted.groupBy("leaf").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).where(F.col("n") >= enough)
    places = found.select("row_key", "id", F.posexplode("leaves").alias("line", "leaves")).select("row_key", "id", "line", F.explode("leaves").alias("leaf"))
    later = places.join(bounded_broadcast(templates.select("leaf", "first_id")), "leaf").where("first_id is not null and not id <=> first_id")
    dropped = later.groupBy("row_key").agg(F.collect_set("line").alias("dropped"))

    packed = docs.select(F.struct("*").alias("doc"), row_key(docs, id_col, text_col).alias("row_key"), docs[text_col].alias("text"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    return packed.join(dropped, "row_key", "left").select(
        "doc",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )
