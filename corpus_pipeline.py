"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables folder) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.lines import LineIndex
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.queries import PACKED_END_ID, read_documents, tokenizer
from cohortlens.llm.repeats import remove_repeats
from cohortlens.llm.toxicity import fit_toxicity, score_toxicity
from cohortlens.session import new_work_dir


def _carried(documents: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with a second name for each column, under which operators hand it through, and these names.

    So each row keeps its own columns without a join, also where ids are null or repeated.
    """
    names = {column: f"carried_{k}" for k, column in enumerate(documents.columns)}
    return documents.select("*", *[F.col(c).alias(n) for c, n in names.items()]), names


def _with_texts(edited: DataFrame, names: dict[str, str], text: Column) -> DataFrame:
    """The carried columns under their first names, with new texts and their lengths."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return edited.select(*[new.get(c, F.col(n)).alias(c) for c, n in names.items()])


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score exceeds the threshold of their language."""
    model = fit_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    rows, names = _carried(documents)
    scored = score_toxicity(rows, model, carry=list(names.values()))
    return scored.where("not toxic").select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_common_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that five or more documents hold from all but the last of these."""
    index = LineIndex.create(spark)
    index.insert(documents)
    rows, names = _carried(documents)
    return _with_texts(index.clean(rows, carry=[n for c, n in names.items() if c != "text"]), names, F.col("text"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    content = F.xxhash64("text")
    found = near_duplicates(documents.select("doc_id", "text", content.alias("content")), carry=["content"])
    # Rows with a null id are all kept, and so never have to be found here.
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped_id"), F.col("content").alias("dropped_content"))
    return documents.join(dropped, (F.col("doc_id") == F.col("dropped_id")) & (content == F.col("dropped_content")), "left_anti")


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents of which nothing else is left."""
    rows, names = _carried(documents)
    left = remove_repeats(rows, carry=[n for c, n in names.items() if c != "text"])
    text = F.col("kept").cast("string")
    # A cut can fall inside a character; what remains of it goes too.
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    edited = left.withColumn("new_text", whole).where("n_removed = 0 or trim(new_text) <> ''")
    return _with_texts(edited, names, F.col("new_text"))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return pack_documents(documents, tokenizer("word_bpe_49k.json"), PACKED_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`; each writes its result, which the next one reads."""
    folder, documents = new_work_dir(spark, "corpus"), read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/stage-{number}")
        documents = spark.read.parquet(f"{folder}/stage-{number}")
    return documents
