"""Ready-made corpus jobs over a folder of tables.

Each function takes ``(spark, sf_dir)``.  Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names in every Python process.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (near_duplicates, packing, passages, phrases, quality, ranking, repeats, search, sharding,
                           token_counts, token_files, url_filter, word_table)
from dealscope.session import work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 512)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to, named by its smallest id."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(docs).drop("text").checkpoint()
    classes = groups.groupBy("group_key").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")).checkpoint()
    return groups.join(classes, "group_key").select("doc_id", "class_id", "class_size", "n_links")


def shared_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 or more words that a document shares with another."""
    return passages.shared_passages(_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once every repeated string of 400 bytes is removed."""
    left = repeats.remove_repeats(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def coded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = word_table.code_texts(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    return search.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read each document's place and checksum back."""
    path = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path, with_ids=False)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of each document in 24 shards of nearly equal bytes."""
    placed = sharding.shard(_table(spark, sf_dir, "documents"), 24)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence of 2,048 tokens that each piece of each document is packed into."""
    docs = _table(spark, sf_dir, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), with_ids=False)
    return packing.pack(pieces, packing.packing_tasks(docs))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of the compression bands for each document."""
    return quality.quality_rules(_table(spark, sf_dir, "documents"))


URL_ALLOW = ["com/", "www.example.com/en/"]
URL_BLOCK = ["example.com/en/", "net/es/", "net/fr/"]


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the address of each page is allowed, by rules and a model of the addresses they decide."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_ALLOW, URL_BLOCK)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), 10)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))
