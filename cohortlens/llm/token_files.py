"""Files of token ids that give out single documents.

A file is a series of independent zstandard frames, one for each document, and a seek table in a
trailing skippable frame, so that common zstandard tools read the file too:

    frame*                       ids as little-endian unsigned 32-bit integers
    skippable frame              entries, then count (u32), then b"SEEK" and a line feed
    entry                        document id (i64), has id (u32), frame bytes (u32), ids (u64), crc32 of the ids (u32)

The line feed is the record end that Spark's text writer adds. Writing through it puts the files into
any store that Spark reaches, and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortlens.llm.encoding import encoder_of, share_definition, texts_of

FILE_BYTES = 16 << 20  # a file is closed once it holds so much
_ENTRY = np.dtype([("id", "<i8"), ("has_id", "<u4"), ("bytes", "<u4"), ("ids", "<u8"), ("crc", "<u4")])
_SKIPPABLE = (0x184D2A5E).to_bytes(4, "little")
_END = b"SEEK\n"


def _file(frames: list[bytes], entries: list[tuple]) -> bytes:
    table = np.array(entries, _ENTRY).tobytes()
    size = len(table) + 4 + len(_END)
    # The last byte of the table, a line feed, comes from the writer.
    return b"".join([*frames, _SKIPPABLE, size.to_bytes(4, "little"), table, len(entries).to_bytes(4, "little"), _END[:-1]])


def seek_table(content: bytes | memoryview) -> np.ndarray:
    """The entries of a file, in its order."""
    end = bytes(content[-len(_END):])
    if end != _END:
        raise ValueError("the file has no seek table at its end")
    count = int.from_bytes(content[-len(_END) - 4:-len(_END)], "little")
    stop = len(content) - len(_END) - 4
    return np.frombuffer(content[stop - count * _ENTRY.itemsize:stop], _ENTRY)


def read_documents(content: bytes | memoryview, wanted: Callable[[np.ndarray], np.ndarray] | None = None
                   ) -> Iterator[tuple[int, np.ndarray]]:
    """(place in the seek table, ids) of the wanted documents; no other frame is decompressed.

    `wanted` gets the seek table and returns a mask; the default is all documents. A frame that does
    not match its checksum is an error.
    """
    table = seek_table(content)
    ends = np.cumsum(table["bytes"].astype(np.int64))
    reader = zstandard.ZstdDecompressor()
    for k in np.flatnonzero(wanted(table)) if wanted else range(len(table)):
        ids = reader.decompress(content[ends[k] - table["bytes"][k]:ends[k]], max_output_size=int(4 * table["ids"][k]) or 1)
        if len(ids) != 4 * table["ids"][k] or zlib.crc32(ids) != table["crc"][k]:
            raise ValueError(f"document {table['id'][k]} is damaged")
        yield int(k), np.frombuffer(ids, "<u4")


def _to_files(definition, end_id: int, file_bytes: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames, entries, size = [], [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array([_file(frames, entries)], pa.large_binary())], names=["content"])
        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), texts_of(batch["text"])):
                ids = encoder.encode(text) + end
                frames.append(compressor.compress(ids))
                entries.append((key or 0, key is not None, len(frames[-1]), len(ids) // 4, zlib.crc32(ids)))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield pack()
                    frames, entries, size = [], [], 0
        if entries:
            yield pack()
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", file_bytes: int = FILE_BYTES) -> None:
    """Encode every text, add `end_id` to each, and write the ids to a new folder in ascending id order.

    A null text counts as empty and so has the end id alone. Rows with a null id come first; rows that
    share an id are all written. An empty table gives a folder without token files. The tokenizer
    must drop white space.
    """
    definition = share_definition(documents.sparkSession, tokenizer_file)
    (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_to_files(definition, end_id, file_bytes), "content binary")
     .select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            content = memoryview(content.as_buffer())
            if not len(content):
                continue
            table = seek_table(content)
            ids = [ids.tobytes() for _, ids in read_documents(content)]
            counts = table["ids"].astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([path] * len(table)), pa.array(table["id"], mask=table["has_id"] == 0),
                pa.array(np.cumsum(counts) - counts), pa.array(counts),
                pa.array(np.array([zlib.crc32(i) for i in ids], np.int64)), pa.array(ids, pa.large_binary())],
                names=["path", "id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(path, id, start, n_tokens, ids_crc32, ids) for each document of a folder; start counts within its file."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_documents, "path string, id long, start long, n_tokens long, ids_crc32 long, ids binary"
                            ).withColumnRenamed("id", id_column)


def with_corpus_starts(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Turn starts within files into starts within the whole folder, whose files follow each other by id."""
    key = F.col(id_column)
    files = documents.groupBy("path").agg(F.sum("n_tokens").alias("n"), F.min(key).alias("first"), F.max(key).alias("last"))
    order = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "path")  # one row for each file
    before = files.select("path", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return documents.join(before, "path").withColumn("start", F.col("start") + F.col("before")).drop("before")
