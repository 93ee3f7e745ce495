"""Pack tokenised documents into fixed windows with almost no padding.

Each task packs its own documents in blocks. A document first gives its full windows. The rests of a
block form a histogram of lengths, and non-negative least squares finds how often to repeat each shallow
combination of lengths that fills a window. What rounding leaves over is laid end to end and cut at the
window's borders, so only the last sequence of a block can hold padding to speak of. No rows move between
tasks, and a task that is run again packs its rows as before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tokens import BYTES_PER_ID, default_tokenizer, encode_documents
from tablewright.workspace import ship_by_value, table

#: Tokens of a sequence.
WINDOW = 2048
#: Lengths are rounded up to 1/128 of the window when combinations are chosen.
STEPS = 128
#: Documents are packed in blocks of about so many tokens, which bounds a task's memory.
BLOCK_TOKENS = 1 << 22
#: Sequence ids of a task begin at its number times this.
SEQUENCES_PER_TASK = 1 << 33

PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@cache
def combinations(steps: int) -> np.ndarray:
    """One to three lengths that add up to ``steps``, longest first; missing ones are 0."""
    rows = [(a, b, steps - a - b) for a in range(1, steps + 1) for b in range(min(a, steps - a) + 1) if steps - a - b <= b]
    return np.array(rows)


def non_negative_least_squares(matrix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squared error of matrix @ x (active-set method)."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(len(x), bool)
    for _ in range(3 * len(wanted)):
        gain = matrix.T @ (wanted - matrix @ x)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * (1 + wanted.sum()):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            trial = np.linalg.lstsq(matrix[:, columns], wanted, rcond=None)[0]
            if (trial > 1e-12).all():
                break
            low = trial <= 1e-12
            step = (x[columns][low] / (x[columns][low] - trial[low] + 1e-300)).min()
            x[columns] += step * (trial - x[columns])
            active[columns[x[columns] <= 1e-12]] = False
            x[~active] = 0
            if not active.any():
                return x
        x[:] = 0
        x[columns] = trial
    return x


def pack_rests(lengths: np.ndarray, window: int = WINDOW, steps: int = STEPS) -> list[tuple[int, int, int, int, int]]:
    """Place rests shorter than a window. Returns (rest, first token, tokens, sequence, offset) for each
    piece, with sequences from 0; only rests that no combination takes may be cut."""
    unit = -(-window // steps)
    size = -(-lengths // unit)
    queues = [np.flatnonzero(size == k)[::-1].tolist() for k in range(steps + 1)]
    left = np.array([len(q) for q in queues])
    rows = combinations(window // unit)
    matrix = np.zeros((steps + 1, len(rows)))
    for column in rows.T:
        np.add.at(matrix, (column, np.arange(len(rows))), 1)
    matrix[0] = 0
    repeats = np.rint(non_negative_least_squares(matrix, np.where(np.arange(steps + 1) > 0, left, 0.0)))
    placed, sequence = [], 0
    for k in np.argsort(-repeats, kind="stable"):
        parts = [int(p) for p in rows[k] if p]
        times = min(int(repeats[k]), *(len(queues[p]) // parts.count(p) for p in parts))
        for _ in range(times):
            offset = 0
            for p in parts:
                rest = queues[p].pop()
                placed.append((rest, 0, int(lengths[rest]), sequence, offset))
                offset += int(lengths[rest])
            sequence += 1
    offset = 0
    for queue in reversed(queues):
        for rest in queue:
            start, length = 0, int(lengths[rest])
            while start < length:
                taken = min(length - start, window - offset)
                placed.append((rest, start, taken, sequence, offset))
                start, offset = start + taken, offset + taken
                if offset == window:
                    sequence, offset = sequence + 1, 0
    return placed


def pack_block(doc_ids: list, texts: list[bytes], first_sequence: int, window: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of one block of tokenised documents, and the next free sequence id."""
    tokens = np.array([len(ids) // BYTES_PER_ID for ids in texts])
    full = tokens // window
    pieces, sequence = [], first_sequence
    for doc in np.flatnonzero(full):
        for k in range(full[doc]):
            pieces.append((doc, k * window, window, sequence, 0))
            sequence += 1
    rests = np.flatnonzero(tokens % window)
    placed = pack_rests(tokens[rests] % window, window) if len(rests) else []
    pieces += [(rests[r], int(full[rests[r]]) * window + start, length, sequence + s, offset) for r, start, length, s, offset in placed]
    sequence += max((p[3] for p in placed), default=-1) + 1
    columns = {
        "doc_id": pa.array([doc_ids[p[0]] for p in pieces], pa.int64()),
        "start": pa.array([p[1] for p in pieces], pa.int64()),
        "length": pa.array([p[2] for p in pieces], pa.int64()),
        "ids": pa.array([texts[p[0]][p[1] * BYTES_PER_ID : (p[1] + p[2]) * BYTES_PER_ID] for p in pieces], pa.binary()),
        "doc_tokens": pa.array([int(tokens[p[0]]) for p in pieces], pa.int64()),
        "sequence_id": pa.array([p[3] for p in pieces], pa.int64()),
        "offset": pa.array([p[4] for p in pieces], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns), sequence


def pack_documents(documents: DataFrame, window: int = WINDOW, tokenizer: bytes | None = None) -> DataFrame:
    """Pieces of all documents with their place in a sequence of ``window`` tokens.

    One row per piece: the document, the piece's first token there, its length and ids (little-endian
    unsigned 32-bit), the document's token count, and the sequence and offset where it stands. Pieces of a
    sequence follow each other without gaps. Null and empty texts are documents of just the end id; a null
    ``doc_id`` stays null, repeated rows are packed as often as they occur, an empty table gives no rows,
    and other columns are ignored.

    Texts are encoded and packed by the same Python worker: a second one for each task would double their memory.
    """
    tokenizer = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        doc_ids, texts, held = [], [], 0
        for batch in encode_documents(batches, tokenizer):
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids.as_py())
                held += len(texts[-1]) // BYTES_PER_ID
                if held >= BLOCK_TOKENS:
                    block, sequence = pack_block(doc_ids, texts, sequence, window)
                    yield from _parts(block)
                    doc_ids, texts, held = [], [], 0
        if texts:
            block, sequence = pack_block(doc_ids, texts, sequence, window)
            yield from _parts(block)

    ship_by_value(pack)
    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(pack, PIECE_COLUMNS)


def _parts(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed corpus with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
