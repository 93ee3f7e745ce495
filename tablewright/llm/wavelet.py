"""Token files as wavelet matrices: one compressed file per shard that answers access, count and locate.

A wavelet matrix holds the ids as bit planes, from the highest bit down; each plane is in the order left
by stably sorting on the planes above it. With a count of ones before every block of bits, a token is read
with one look-up per plane, and so are the number of occurrences of an id and the place of the k-th one.

A shard is one Parquet file with one row. Spark writes it, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import BYTES_PER_ID, default_tokenizer, encode_documents
from tablewright.workspace import run_dir, ship_by_value, table

#: A shard is closed by the document with which it reaches so many tokens.
SHARD_TOKENS = 1 << 22
BLOCK_BITS = 512

SHARD_COLUMNS = (
    "task int, shard int, start_in_task bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "planes array<binary>, ones_before array<binary>"
)


class WaveletMatrix:
    """Succinct sequence of unsigned integers."""

    def __init__(self, length: int, planes: list[bytes], ones_before: list[bytes]):
        self.length = length
        self._planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._before = [np.frombuffer(b, "<u4") for b in ones_before]
        self._zeros = [length - self._ones(k, length) for k in range(len(planes))]

    @staticmethod
    def build(values: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Bit planes, and the ones before each of their blocks."""
        planes, before = [], []
        values = values.astype(np.uint16 if not len(values) or values.max() < 1 << 16 else np.uint32)
        for bit in reversed(range(int(values.max()).bit_length() if len(values) else 0)):
            ones = (values & values.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones)
            planes.append(plane.tobytes())
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK_BITS // 8), dtype=np.int64)
            before.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            # Places are faster to take from than a mask is, since the bits follow no pattern.
            values = np.concatenate([values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))])
        return planes, before

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK_BITS
        bits = np.unpackbits(self._planes[plane][block * BLOCK_BITS // 8 : -(-end // 8)])
        return int(self._before[plane][block]) + int(bits[: end - block * BLOCK_BITS].sum())

    def _find(self, plane: int, one: bool, k: int) -> int:
        """Place of the k-th one or zero of a plane, counted from 0."""
        before = self._before[plane].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.length) - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self._planes[plane][block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[k - before[block]])

    def access(self, position: int) -> int:
        """The value at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for k, plane in enumerate(self._planes):
            bit = plane[position // 8] >> (7 - position % 8) & 1
            ones = self._ones(k, position)
            position = self._zeros[k] + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self._planes):
            return 0, 0
        for k in range(len(self._planes)):
            a, b = self._ones(k, start), self._ones(k, end)
            one = value >> (len(self._planes) - 1 - k) & 1
            start, end = (self._zeros[k] + a, self._zeros[k] + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a value between two positions."""
        first, last = self._range(value, start, self.length if end is None else end)
        return last - first

    def locate(self, value: int, k: int) -> int:
        """Position of the k-th occurrence of a value, counted from 0."""
        first, last = self._range(value, 0, self.length)
        if not 0 <= k < last - first:
            raise IndexError(k)
        position = first + k
        for plane in reversed(range(len(self._planes))):
            one = bool(value >> (len(self._planes) - 1 - plane) & 1)
            position = self._find(plane, one, position - self._zeros[plane] if one else position)
        return position

    def decode(self) -> np.ndarray:
        """All values in order: the sorting of each plane is undone from the last to the first."""
        width = len(self._planes)
        values = np.zeros(self.length, np.uint16 if width <= 16 else np.uint32)
        for k in reversed(range(width)):
            ones = np.unpackbits(self._planes[k], count=self.length).astype(bool)
            restored = np.empty_like(values)
            restored[~ones] = values[: self._zeros[k]]
            restored[ones] = values[self._zeros[k] :] | values.dtype.type(1 << (width - 1 - k))
            values = restored
        return values


def _shard(task: int, number: int, start: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    values = np.frombuffer(b"".join(texts), "<u4")
    planes, before = WaveletMatrix.build(values)
    row = {
        "task": pa.array([task], pa.int32()),
        "shard": pa.array([number], pa.int32()),
        "start_in_task": pa.array([start], pa.int64()),
        "n_tokens": pa.array([len(values)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_tokens": pa.array([[len(t) // BYTES_PER_ID for t in texts]], pa.list_(pa.int64())),
        "planes": pa.array([planes], pa.list_(pa.binary())),
        "ones_before": pa.array([before], pa.list_(pa.binary())),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(documents: DataFrame, path: str, shard_tokens: int = SHARD_TOKENS, tokenizer: bytes | None = None) -> None:
    """Write the ids of all documents, in ascending ``doc_id`` order, as one file per shard in ``path``.

    A document stands in one shard. Null and empty texts hold just the end id; a null ``doc_id`` comes
    first; repeated rows are written as often as they occur; an empty table writes no shard; other columns
    are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, start, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, texts = [], []
        for batch in encode_documents(batches, tokenizer):
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids.as_py())
                held += len(texts[-1]) // BYTES_PER_ID
                if held >= shard_tokens:
                    yield _shard(task, number, start, doc_ids, texts)
                    number, start, held = number + 1, start + held, 0
                    doc_ids, texts = [], []
        if texts:
            yield _shard(task, number, start, doc_ids, texts)

    ship_by_value(write)
    in_order = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = in_order.mapInArrow(write, SHARD_COLUMNS)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document."""
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    # One row per writing task, however large the corpus.
    per_task = shards.groupBy("task").agg(F.sum("n_tokens").alias("in_task"))
    before = F.coalesce(F.sum("in_task").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = per_task.select("task", before.alias("task_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
                ids = WaveletMatrix(one["n_tokens"], one["planes"], one["ones_before"]).decode().astype("<u4")
                ends = np.cumsum(one["doc_tokens"])
                begins = ends - one["doc_tokens"]
                for k in range(0, len(ends), 1000):
                    part = slice(k, k + 1000)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "task": pa.array([one["task"]] * len(ends[part]), pa.int32()),
                            "doc_id": pa.array(one["doc_ids"][part], pa.int64()),
                            "start": pa.array(begins[part] + one["start_in_task"], pa.int64()),
                            "n_tokens": pa.array(one["doc_tokens"][part], pa.int64()),
                            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins[part], ends[part], strict=True)], pa.binary()),
                        }
                    )

    ship_by_value(read)
    columns = ["task", "start_in_task", "n_tokens", "doc_ids", "doc_tokens", "planes", "ones_before"]
    read_back = shards.select(columns).mapInArrow(read, "task int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return read_back.join(F.broadcast(starts), "task").select("doc_id", (F.col("start") + F.col("task_start")).alias("start"), "n_tokens", "ids")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum."""
    path = run_dir(spark, "token-files") + "/shards"
    write_token_files(table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
