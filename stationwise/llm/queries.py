"""Ready-to-run jobs over a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    chat_format,
    collocations,
    decontamination,
    filter_audit,
    line_templates,
    near_duplicates,
    nearest_neighbours,
    packing,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, tables, "documents"), 40)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.with_checksum(packing.tokenize(docs, packing.load_ranks(packing.vocabulary_path())))
    return packing.pack(pieces).select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as byte-level BPE tokens in sequences of 2048."""
    return packed_documents(table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = table(spark, tables, "embeddings")
    found = nearest_neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near copies, by runs of four words."""
    found = near_duplicates.near_duplicates(table(spark, tables, "documents"), shingle_words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat."""
    kept = substring_dedup.remove_repeats(table(spark, tables, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def toxicity_of(docs: DataFrame, tables: str) -> DataFrame:
    spark = docs.sparkSession
    model = toxicity.fit(table(spark, tables, "documents"), table(spark, tables, "labels"))
    return toxicity.score(docs, model)


def toxicity_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, in grades of the labels above 0."""
    return toxicity_of(table(spark, tables, "documents").select("doc_id", "text"), tables).select("doc.doc_id", "severity", "is_toxic")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram tokens in every document."""
    pieces = token_counts.load_pieces(packing.vocabulary_path(name="piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, tables, "documents"), pieces).withColumnRenamed("id", "doc_id")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without lines that recur across documents."""
    kept = line_templates.drop_recurring_lines(table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", F.col("kept_text").alias("text"), "n_dropped")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it is read back from web archives."""

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"(\d+)$", 1).try_cast("long")

    read = warc.archive_pages(table(spark, tables, "pages"))
    return read.select(page("name").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What is read back from each conversation after it was formatted."""
    return chat_format.read_back(chat_format.format_conversations(turns))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.filter_orders(table(spark, tables, "documents"), table(spark, tables, "labels"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables, "documents"))
