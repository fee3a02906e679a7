"""From raw documents to packed training sequences.

``STAGES`` are ``(name, function)`` in order.  A function takes
``(spark, docs, tables)``, where ``docs`` is what the stage before it kept and
``tables`` the folder with the labels and the benchmark, and returns a
DataFrame.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.llm import stages
from stationwise.session import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_boilerplate),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to ``documents``; each one's result is written, and
    read again as the next one's documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name)
    return docs
