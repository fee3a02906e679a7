"""Keys and texts of document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_key, id, text`` of each row.

    The key is the id with a hash of the text: rows that share an id but not
    a text stay apart, exact repeats share a key and get the same result, and
    a null id is a value like any other.
    """
    return docs.select(
        row_key(docs, id_col, text_col).alias("row_key"),
        docs[id_col].alias("id"),
        docs[text_col].alias("text"),
    )


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    return F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"))
