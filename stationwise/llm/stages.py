"""Stages that turn raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, line_templates, near_duplicates
from .queries import packed_documents, table, toxicity_of
from .rows import row_key

# Of a near copy, recurring lines leave less than this share of the text.
LEAST_LEFT = 0.3


def columns_of(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs``, which is packed as ``doc``, some of them changed."""
    return [changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return toxicity_of(docs, tables).where("not is_toxic").select(*columns_of(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that recur across documents; every document stays.

    A document of which little would be left stays whole: it is most likely a
    copy, which ``drop_near_copies`` can only find by its text.  For the same
    reason long lines must recur as often as others here; a pair of near
    copies would lose the lines they share, and keep the edited ones twice.
    """
    kept = line_templates.drop_recurring_lines(docs, long_line_documents=line_templates.MIN_DOCUMENTS)
    length = F.char_length("kept_text")
    cut = (F.col("n_dropped") > 0) & (length >= LEAST_LEFT * F.char_length("doc.text"))
    return kept.select(
        *columns_of(
            docs,
            text=F.when(cut, F.col("kept_text")).otherwise(F.col("doc.text")),
            n_chars=F.when(cut, length.cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars")),
        )
    )


def matching(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs``, packed as ``doc``, whose ``row_key`` is in ``wanted``."""
    packed = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("row_key"))
    return packed.join(wanted.select("row_key").distinct(), "row_key", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, the one of smallest id,
    and one of rows that repeat an id with its text."""
    found = near_duplicates.near_duplicates(docs)
    return matching(docs, found.where("id <=> component_id")).dropDuplicates(["row_key"]).select(*columns_of(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents of which benchmark items cover a twentieth or more."""
    found = decontamination.contamination(docs, table(spark, tables, "benchmark"))
    return matching(docs, found.where("not contaminated")).select(*columns_of(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents that are left into sequences of 2048 tokens."""
    return packed_documents(docs)
