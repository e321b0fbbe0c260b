"""The operators over the tables of a folder, with short digests in place of texts and token lists."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.bpe import decode_ids, encode_texts
from cohortlens.llm.embeddings import near_duplicate_vectors
from cohortlens.llm.lines import LineIndex
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality import clean_by_lines
from cohortlens.llm.repeats import remove_repeats
from cohortlens.llm.token_files import read_token_files, with_corpus_starts, write_token_files
from cohortlens.llm.toxicity import fit_toxicity, score_toxicity
from cohortlens.llm.vector_search import largest_products
from cohortlens.session import new_work_dir

PACKED_END_ID = 1
STORED_END_ID = 2


def tokenizer(name: str, folder: str | None = None) -> str:
    """The path of a tokenizers file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer("word_bpe_49k.json"), PACKED_END_ID)


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text encoded and decoded again."""
    file = tokenizer("byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_documents(spark, tables_dir), file), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of nearly equal vectors of one label."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), min_cosine=0.98)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without the passages of earlier documents."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a classifier that never saw the labels of the held-out ones."""
    documents, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(documents, labels.where(~is_held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def texts_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without the lines that five or more documents hold."""
    documents, index = read_documents(spark, tables_dir), LineIndex.create(spark)
    index.insert(documents)
    return index.clean(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from newly written token files."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), folder, tokenizer("word_bpe_49k.json"), STORED_END_ID)
    documents = read_token_files(spark, folder).drop("ids").checkpoint()
    return with_corpus_starts(documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line-first rules for every document."""
    return clean_by_lines(read_documents(spark, tables_dir)).drop("text")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=3, min_percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
