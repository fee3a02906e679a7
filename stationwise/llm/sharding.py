"""Shards of nearly equal bytes, equal texts kept in one shard.

Longest processing time first: items sorted by size go, one after another, to
the shard that holds least so far, which a heap finds.  An item is either one
large group of equal texts or a bundle of small groups that a hash of the text
puts together.  Bundles and large groups are bounded in number whatever the
corpus holds, so the heap's work is bounded too; everything that grows with
the corpus is an aggregate or a join in Spark.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.session import materialize

# Bytes a row costs besides its text.
ROW_BYTES = 16
# Bundles of small groups for each shard: a shard ends within about one
# bundle, or 1/512 of its size, of the mean.
BUNDLES_PER_SHARD = 512
# Rows of a shard are numbered in so many parts at once.
SLOT_PARTS = 64


def longest_first(sizes: Iterable[tuple[int, int]], n_shards: int) -> dict[int, int]:
    """Shard of each ``(item, size)``: largest first, ties by item, always to
    the least loaded shard, ties to the smaller shard number."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        placed[item] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has no bytes, no
    CRC, and groups with the other null texts.  Slots count from 0 without
    gaps in each shard, by id inside each of its parts.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    text = docs[text_col]
    n_bundles = n_shards * BUNDLES_PER_SHARD
    rows = materialize(
        docs.select(
            docs[id_col].alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.coalesce(F.unhex(F.sha2(text.cast("binary"), 256)), F.lit(b"")).alias("digest"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    # At most n_bundles groups can be larger than 1 / n_bundles of all bytes.
    large = materialize(groups.where(F.col("size") > total / n_bundles), "shard-large").withColumn(
        "item", F.row_number().over(Window.orderBy("digest")).cast("long") + n_bundles
    )
    bundle = F.pmod(F.xxhash64("digest"), F.lit(n_bundles))
    small = rows.join(F.broadcast(large.select("digest")), "digest", "left_anti")
    items = small.groupBy(bundle.alias("item")).agg(F.sum("size").alias("size"))
    items = items.unionByName(large.select("item", "size"))
    placed = longest_first(((r["item"], r["size"]) for r in items.collect()), n_shards)
    shards = spark.createDataFrame(list(placed.items()) or [(0, 0)], "item long, shard int")
    placed_rows = (
        rows.join(F.broadcast(large.select("digest", "item")), "digest", "left")
        .withColumn("item", F.coalesce("item", bundle))
        .join(F.broadcast(shards), "item")
        .select("id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("id", "digest"), F.lit(SLOT_PARTS)).alias("part"))
    )
    return number_slots(placed_rows)


def number_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, part after part."""
    rows = materialize(rows, "shard-placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return (
        rows.withColumn("inside", inside)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select("id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the texts as one folder for each shard, in slot order within each file."""
    placed = assign_shards(docs, n_shards, id_col, text_col)
    texts = docs.select(docs[id_col].alias("id"), F.crc32(docs[text_col].cast("binary")).alias("text_crc32"), docs[text_col].alias("text"))
    same = texts["id"].eqNullSafe(placed["id"]) & texts["text_crc32"].eqNullSafe(placed["text_crc32"])
    (
        placed.join(texts.distinct(), same)
        .select(placed["id"], "shard", "slot", "text")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
