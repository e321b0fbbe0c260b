"""Removal of lines that many documents repeat, as an index that grows and shrinks with the corpus.

The index keeps, in the shared folder, one reference for each line and document, and for each shard of
line keys a cuckoo filter. The references are exact: they give the number of documents that hold a line
and the last of them. A document is deleted by references that cancel its own, so every change can be
undone. The filters tell which lines of new documents are surely new; only the others are looked
up in the stored references.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm.text_arrays import mix, with_columns
from cohortlens.session import new_work_dir

MIN_KEY_CHARS = 40
MIN_DOCUMENTS = 5
REFERENCES_PER_SHARD = 2_000_000  # what one task holds when it builds a filter
SLOTS = 4
_WHITE = b" \t\n\x0b\x0c\r"
_KEY = "key_a long, key_b long"
_FILTERS = "shard int, since int, filter binary"


def line_key(line: bytes) -> bytes:
    """Lines with equal keys are copies: ASCII white space at the ends and the case of A-Z do not count."""
    return line.strip(_WHITE).lower()


def key_digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _is_long(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)


class CuckooFilter:
    """A set of 64-bit keys in 16 bits each that can also forget; it never misses a key that it holds.

    Works on arrays of keys. A key's fingerprint lies in one of two buckets; the second follows from the
    first and the fingerprint, so an entry can move without its key. A full filter doubles its buckets by
    being built anew, which `build` does.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # (buckets, slots) fingerprints, 0 for a free slot; a power of two buckets

    @classmethod
    def build(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(3, int(len(keys) / SLOTS / 0.8)).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(keys):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = mix(keys.astype(np.uint64))
        marks = (hashed >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        return marks, (hashed & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, keys: np.ndarray, rounds: int = 500) -> bool:
        """Put in every key once more; False if they do not fit, and then the filter must be built anew."""
        marks, buckets = self._places(keys)
        for number in range(rounds):
            if not len(marks):
                return True
            # One newcomer for each bucket and round; entries without a free slot push one out.
            _, first = np.unique(buckets, return_index=True)
            own, own_marks = buckets[first], marks[first]
            free = self.table[own] == 0
            slots = np.where(free.any(axis=1), free.argmax(axis=1), number % SLOTS)
            if number % 2 == 0:  # try the other bucket before pushing
                full = ~free.any(axis=1)
                waiting = np.ones(len(marks), bool)
                waiting[first[~full]] = False
                self.table[own[~full], slots[~full]] = own_marks[~full]
                buckets[first[full]] = self._other(own[full], own_marks[full])
                marks, buckets = marks[waiting], buckets[waiting]
                continue
            pushed = self.table[own, slots]
            self.table[own, slots] = own_marks
            waiting = np.ones(len(marks), bool)
            waiting[first] = False
            out = pushed != 0
            marks = np.concatenate([marks[waiting], pushed[out]])
            buckets = np.concatenate([buckets[waiting], self._other(own[out], pushed[out])])
        return not len(marks)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        found = (self.table[buckets] == marks[:, None]).any(axis=1)
        return found | (self.table[self._other(buckets, marks)] == marks[:, None]).any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added; each takes one entry with it."""
        for mark, bucket in zip(*self._places(keys)):
            for place in (int(bucket), int(self._other(np.array([bucket]), np.array([mark]))[0])):
                slots = np.flatnonzero(self.table[place] == mark)
                if len(slots):
                    self.table[place, slots[0]] = 0
                    break

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, np.uint16).reshape(-1, SLOTS).copy())


def _references(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                lines = {k for k in map(line_key, (text or b"").split(b"\n")) if _is_long(k, least)}
                ids += [key] * len(lines)
                digests += map(key_digest, lines)
            halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                                             names=["id", "key_a", "key_b"])
    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, listed in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["dropped"].to_pylist()):
            parts = (text or b"").split(b"\n")
            lines.append(len(parts))
            if listed:
                gone = set(listed)
                parts = [p for p in parts if key_digest(line_key(p)) not in gone]
            dropped.append(lines[-1] - len(parts))
            texts.append(b"\n".join(parts))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[3:]],
                                         names=["id", "n_lines", "n_dropped", "text", *batch.schema.names[3:]])


class LineIndex:
    """The stored index; `create` starts one, and changes return once they are written."""

    def __init__(self, spark: SparkSession, folder: str, least_chars: int):
        self.spark, self.folder, self.least_chars = spark, folder, least_chars
        self.version, self.shards, self.references, self.filters = 0, 1, 0, None

    @classmethod
    def create(cls, spark: SparkSession, least_chars: int = MIN_KEY_CHARS) -> LineIndex:
        return cls(spark, new_work_dir(spark, "line-index"), least_chars)

    def _texts(self, documents: DataFrame, id_column: str, text_column: str, carry: Sequence[str] = ()) -> DataFrame:
        return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *[F.col(c) for c in carry])

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{name}-{v}" for v in range(1, self.version + 1)])

    def _apply(self, documents: DataFrame, id_column: str, text_column: str, step: int) -> None:
        version = self.version + 1
        texts = self._texts(documents, id_column, text_column).where("id is not null")
        (texts.mapInArrow(_references(self.least_chars), f"id long, {_KEY}").withColumn("step", F.lit(step))
         .write.parquet(f"{self.folder}/references-{version}"))
        changes = self.spark.read.parquet(f"{self.folder}/references-{version}")
        self._make_room(changes.count() * step)
        keys = (changes.groupBy("key_a", "key_b").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
                .withColumn("shard", F.pmod("key_a", F.lit(self.shards)).cast("int")))
        if version == 1:
            counts = keys.withColumn("change", F.lit(step))
        else:
            # Lines that the filters have never seen are counted from the change alone.
            screened = (keys.groupBy("shard").cogroup(self._filters().groupBy("shard"))
                        .applyInArrow(_screen, f"{_KEY}, n long, last long, shard int, known boolean")).checkpoint()
            self.version = version
            held = (self._stored("references").join(screened.where("known"), ["key_a", "key_b"], "left_semi")
                    .groupBy("key_a", "key_b", "id").agg(F.sum("step").alias("held")).where("held > 0")
                    .groupBy("key_a", "key_b").agg(F.count("*").alias("now"), F.max("id").alias("now_last")))
            now = F.when(F.col("known"), F.coalesce("now", F.lit(0))).otherwise(F.col("n") if step > 0 else F.lit(0))
            counts = screened.join(held, ["key_a", "key_b"], "left").select(
                "key_a", "key_b", now.alias("n"), F.when(F.col("known"), F.col("now_last")).otherwise(F.col("last")).alias("last"),
                "shard", F.when(now == 0, -F.col("known").cast("int")).otherwise((now == F.col("n")).cast("int")).alias("change"))
        counts.withColumn("version", F.lit(version)).write.parquet(f"{self.folder}/counts-{version}")
        self.version = version
        new = self._stored("counts").where(F.col("version") == version)
        changed = new.where("change > 0").select("shard", "key_b", "change", F.lit(version).alias("since"))
        if version > 1:
            # A line is forgotten by the filter that took it up, since others may hold a line that looks like it.
            gone = new.where("change < 0").select("key_a", "key_b", "shard", "change")
            taken = self._stored("counts").where("change > 0").groupBy("key_a", "key_b").agg(F.max("version").alias("since"))
            changed = changed.unionByName(gone.join(taken, ["key_a", "key_b"]).select("shard", "key_b", "change", "since"))
        self._write_filters(changed, f"filters-{version}")

    def _make_room(self, more: int) -> None:
        """Choose the number of shards; once the index has outgrown it, build the filters anew from all lines held."""
        self.references += more
        needed = self.references // REFERENCES_PER_SHARD + 1
        if self.version == 0:
            self.shards = needed
        elif needed >= 2 * self.shards:
            self.shards, self.filters = needed, None
            keys = self.counts().select(F.pmod("key_a", F.lit(needed)).cast("int").alias("shard"), "key_b", F.lit(1).alias("change"),
                                        F.lit(self.version).alias("since"))
            self._write_filters(keys, f"filters-{self.version}-of-{needed}")

    def _write_filters(self, changed: DataFrame, name: str) -> None:
        (changed.groupBy("shard").cogroup(self._filters().groupBy("shard"))
         .applyInArrow(_changed_filters, _FILTERS).write.parquet(f"{self.folder}/{name}"))
        self.filters = name

    def _filters(self) -> DataFrame:
        if self.filters is None:
            return self.spark.createDataFrame([], _FILTERS)
        return self.spark.read.parquet(f"{self.folder}/{self.filters}")

    def insert(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        """Add documents that the index does not hold. Rows with a null id are not counted."""
        self._apply(documents, id_column, text_column, 1)

    def delete(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        """Take out documents as they were inserted; counts are then as if they had never been there."""
        self._apply(documents, id_column, text_column, -1)

    def counts(self) -> DataFrame:
        """(key_a, key_b, n, last): the number of documents that hold each line, and the last of them."""
        if self.version == 1:
            return self._stored("counts").select("key_a", "key_b", "n", "last")
        latest = self._stored("counts").groupBy("key_a", "key_b").agg(F.max(F.struct("version", "n", "last")).alias("c"))
        return latest.select("key_a", "key_b", "c.n", "c.last").where("n > 0")

    def clean(self, documents: DataFrame, min_documents: int = MIN_DOCUMENTS, id_column: str = "doc_id",
              text_column: str = "text", carry: Sequence[str] = ()) -> DataFrame:
        """(id, n_lines, n_dropped, text) for every document, without the lines that the index counts too often.

        A line of at least `least_chars` code points that `min_documents` documents hold stays only in the
        largest id. A null or empty text has one empty line. Rows with a null id stay whole.
        The columns in `carry` come back with their row; their names must differ from all names used here.
        """
        repeated = self.counts().where(F.col("n") >= min_documents).select("key_a", "key_b", "last")
        gone = self._stored("references").where("step > 0").join(repeated, ["key_a", "key_b"]).where("id <> last")
        halves = [F.unhex(F.lpad(F.hex(k), 16, "0")) for k in ("key_a", "key_b")]
        lists = gone.groupBy("id").agg(F.collect_set(F.concat(*halves)).alias("dropped"))
        return (self._texts(documents, id_column, text_column, carry).join(lists, "id", "left").select("id", "text", "dropped", *carry)
                .mapInArrow(_without_lines, with_columns("id long, n_lines long, n_dropped long, text string", documents, carry))
                .withColumnRenamed("id", id_column))


def _screen(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Mark the keys that some filter of their shard may hold."""
    hashes, known = keys["key_b"].to_numpy(), np.zeros(len(keys), bool)
    for content in filters["filter"].to_pylist():
        known |= CuckooFilter.from_bytes(content).contains(hashes)
    return keys.select(["key_a", "key_b", "n", "last", "shard"]).append_column("known", pa.array(known))


def _changed_filters(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """Forget the lines that no document holds any more, each in the filter that took it up, and give new ones a filter.

    A filter built from all lines stands for every version up to its own.
    """
    shard = (changes if len(changes) else filters)["shard"][0].as_py()
    hashes, change, since = (changes[c].to_numpy() for c in ("key_b", "change", "since"))
    versions = np.sort(filters["since"].to_numpy())
    kept = []
    for version, content in zip(filters["since"].to_pylist(), filters["filter"].to_pylist()):
        one = CuckooFilter.from_bytes(content)
        one.remove(hashes[(change < 0) & (versions[np.minimum(np.searchsorted(versions, since), len(versions) - 1)] == version)])
        kept.append((version, one))
    if (change > 0).any():
        kept.append((int(since[change > 0][0]), CuckooFilter.build(hashes[change > 0])))
    return pa.table({"shard": pa.array([shard] * len(kept), pa.int32()), "since": pa.array([v for v, _ in kept], pa.int32()),
                     "filter": pa.array([one.table.tobytes() for _, one in kept], pa.binary())})
