"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document, page or piece. Digests
(checksums, counts) stand in for the texts and spans that the operators give.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.lake import lake_root
from hopvault.llm import archives, decontamination, extraction, language, packing, quality_model, quality_rules, repeats, search, sharding, similar


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def remainder(modulus: int) -> Column:
    """A document's fixed place among ``modulus`` parts, for holding some out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread all documents over 40 shards of nearly equal bytes."""
    map_path = f"{lake_root(spark)}/slot-maps/{uuid.uuid4().hex}"
    return sharding.shard_records(table(spark, source_dir, "documents"), map_path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of every document occurs in the benchmark."""
    hits = decontamination.benchmark_hits(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return hits.withColumn("n_hit", decontamination.covered_words(F.col("spans"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(documents, table(spark, source_dir, "labels").where(remainder(3) != 1))
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def ruled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep or reject every document by rules with certified cutoffs."""
    judged = quality_rules.judge_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("broken") == 0)).alias("kept"), "broken",
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, source_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the rows is held out."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    identified = language.identify_languages(documents, documents.where(remainder(4) != 2))
    return identified.select("doc_id", (remainder(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extraction.extract_text(table(spark, source_dir, "pages"), ("page_id", "url"))
    return extracted.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    found = similar.similar_documents(table(spark, source_dir, "documents"), shingle_words=3, percent=90)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once from all documents."""
    cut = repeats.without_repeats(table(spark, source_dir, "documents"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.withColumn("n_removed", removed).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all web pages to archives, and list them as they are read back."""
    pages = table(spark, source_dir, "pages")
    written = archives.write_archives(pages, f"{lake_root(spark)}/web-archives/{uuid.uuid4().hex}")
    records = archives.read_archives(written, payloads=False).where(F.col("record_type").isin("response", "revisit"))
    key = pages.schema["page_id"].dataType
    return records.select(
        archives.row_id(F.col("record_id")).cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        archives.row_id(F.col("refers_to")).cast(key).alias("refers_to"),
    )


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 50 documents that match every benchmark item best."""
    found = search.ranked_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("document_id").alias("doc_id"), "score")
