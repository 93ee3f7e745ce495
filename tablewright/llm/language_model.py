"""Score texts with a hashed maximum-entropy language model.

A token's probability is that of its class in this context, times that of the token in its class. The most
frequent tokens are classes of their own; all others share classes by their last two bytes. The class comes
from a softmax over three hashed features: the word before, the word before that (a skip), and both together.
Tasks train on their own part of the corpus by gradient steps, and the weights are averaged by how often each
feature was seen. Within a class, tokens are weighted by their counts.

Counts of the whole vocabulary stay distributed. The tasks know those of a fixed number of frequent words;
the rest are joined by word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.shingles import split_texts
from tablewright.workspace import reread, run_dir, ship_by_value, table

#: Words whose counts every task knows, at most, besides those with classes of their own.
FREQUENT_WORDS = 1 << 18
#: Frequent tokens that are classes of their own, and the classes that the others share.
OWN_CLASSES, SHARED_CLASSES = 48, 16
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Hash buckets of each of the three features.
BUCKETS = 4096
STEP_TOKENS = 1 << 13
LEARNING_RATE = 0.3
ROUNDS = 1
#: Texts that a task splits into words at once.
TEXTS_AT_ONCE = 2000
#: Rows of the weight matrix with more tokens than this in a step are summed one by one.
SMALL_GROUP = 8


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need to know of the training tokens."""

    frequent: pa.Array  #: words by rank, from 1; the first ones are classes of their own
    log_counts: np.ndarray  #: log10(count + 1) by rank; 0 for rank 0
    log_sizes: np.ndarray  #: log10 of each class's summed count + 1
    tokens: int
    words: int


@dataclass(frozen=True)
class Tokens:
    """Tokens of some texts one after another."""

    words: pa.DictionaryArray
    starts: np.ndarray  #: where each text begins, and the last one ends
    ranks: np.ndarray  #: among the frequent words, or 0
    classes: np.ndarray
    rows: np.ndarray  #: of the weight matrix, see ``features``


def shared_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word[-2:]) % SHARED_CLASSES


def _split(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
    """Parts of a batch with the words of their texts, A-Z in lower case, and where each text begins."""
    for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
        part = batch.slice(k, TEXTS_AT_ONCE)
        lower = pc.ascii_lower(part.column(column).view(pa.string())).view(pa.binary())
        yield part, *split_texts(lower)


def look_up(words: pa.DictionaryArray, starts: np.ndarray, vocabulary: Vocabulary) -> Tokens:
    """What the model needs to know of each token; every distinct word is looked up once."""
    distinct, places = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy()
    ranks = pc.index_in(words.dictionary, value_set=vocabulary.frequent).fill_null(-1).to_numpy() + 1
    shared = np.fromiter(map(shared_class, distinct), np.int64, len(distinct))
    classes = np.where((ranks > 0) & (ranks <= OWN_CLASSES), ranks - 1, shared)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)) & np.uint64(0xFFFFFF)
    return Tokens(words, starts, ranks[places], classes[places], features(hashes.astype(np.int64)[places], starts))


def count_tokens(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, with the empty word for the ends of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for _, words, _ in _split(batch, 0):
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                held.append(pa.RecordBatch.from_arrays([words.dictionary, pa.array(n, pa.int64())], ["word", "n"]))
                if sum(part.num_rows for part in held) > 1_000_000:
                    yield from _summed(held)
                    held = []
        if held:
            yield from _summed(held)

    ship_by_value(count)
    texts = documents.select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    summed = pa.Table.from_batches(counts).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return summed.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches(max_chunksize=50_000)


def gather_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over all counts, and the frequent words.

    Words are frequent from a least count on, found from the number of words at each level of counts. So
    only the frequent words themselves leave the tasks, however many tasks there are.
    """
    level = F.floor(16 * F.log2("n"))
    least, room = None, FREQUENT_WORDS
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        room -= row.words
        if room < 0:
            break
        least = row.level
    top = counts.select("word", "n").orderBy(F.desc("n"), "word").limit(OWN_CLASSES).toArrow()
    others = counts.select("word", "n").where(level >= F.lit(least)).toArrow()
    own = top["word"].combine_chunks()
    others = others.filter(pc.invert(pc.is_in(others["word"], value_set=own)))
    frequent = pa.concat_tables([top, others])
    ending = F.crc32(F.substring("word", -2, 2)) % SHARED_CLASSES
    sizes = np.ones(CLASSES)  # one for all unknown words of a shared class
    sizes[:OWN_CLASSES] = 1e-300
    tokens = words = 0
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[OWN_CLASSES + row.ending] += row.n + row.words
        tokens, words = tokens + row.n, words + row.words
    for k, (word, n) in enumerate(zip(own.to_pylist(), top["n"].to_pylist(), strict=True)):
        sizes[k] = n + 1
        sizes[shared_class(word)] -= n + 1
    log_counts = np.log10(np.concatenate([[0], frequent["n"].to_numpy()]) + 1.0)
    return Vocabulary(frequent["word"].combine_chunks(), log_counts, np.log10(sizes), tokens, words)


def features(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows of the weight matrix for each token of some texts: word before, skip, and both."""
    one, two = np.ones((2, len(hashes)), np.int64)
    one[1:], two[2:] = hashes[:-1], hashes[:-2]
    begins = starts[:-1]
    one[begins] = two[begins] = 1
    two[np.minimum(begins + 1, len(two) - 1)] = 1  # the second token, or the first one of the next text
    both = (one * 0x9E3779B1 + two * 0x85EBCA77) >> 7
    return np.stack([one % BUCKETS, BUCKETS + two % BUCKETS, 2 * BUCKETS + both % BUCKETS])


def class_scores(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of all classes, one row per token, their exponentials, and the sums of these by token."""
    scores = weights.take(rows[0], axis=0)
    scores += weights[-1]
    scores += weights.take(rows[1], axis=0)
    scores += weights.take(rows[2], axis=0)
    with np.errstate(over="ignore"):
        powers = np.exp(scores)
        sums = np.einsum("ij->i", powers)
    if not ((sums > 1e-30) & (sums < 1e30)).all():  # too far from 1 for single precision
        scores -= scores.max(axis=1, keepdims=True)
        powers = np.exp(scores)
        sums = np.einsum("ij->i", powers)
    return scores, powers, sums


def sums_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in ``rows``, how often each occurs, and the sums of their ``values``."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    in_order, values = rows[order], values.take(order, axis=0)
    starts = np.flatnonzero(np.diff(in_order, prepend=-1))
    sizes = np.diff(starts, append=len(rows))
    sums = values.take(starts, axis=0)
    small = sizes <= SMALL_GROUP
    for k in range(1, SMALL_GROUP):
        longer = np.flatnonzero(small & (sizes > k))
        sums[longer] += values.take(starts[longer] + k, axis=0)
    for group in np.flatnonzero(~small):
        sums[group] = values[starts[group] : starts[group] + sizes[group]].sum(axis=0)
    return in_order[starts], sizes, sums


def gradient_step(weights: np.ndarray, spread: np.ndarray, seen: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One step on some tokens; ``spread`` gathers squared gradients and ``seen`` tokens by row."""
    _, error, sums = class_scores(weights, rows)
    error /= sums[:, None]
    error[np.arange(len(classes)), classes] -= 1
    for feature in rows:
        ids, counts, slope = sums_by_row(feature, error)
        spread[ids] += np.einsum("ij,ij->i", slope, slope)
        seen[ids] += counts
        weights[ids] -= LEARNING_RATE * slope / np.sqrt(spread[ids] + 1)[:, None]


def train_round(documents: DataFrame, vocabulary, weights: np.ndarray) -> np.ndarray:
    """Weights after every task has gone through its part of the corpus."""
    spark = documents.sparkSession
    known, start = vocabulary, spark.sparkContext.broadcast(weights)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = start.value.copy()
        spread, seen = np.zeros(len(own), np.float32), np.zeros(len(own), np.int64)
        rows, classes, held = [], [], 0

        def learn() -> None:
            tokens, of_token = np.concatenate(rows, axis=1), np.concatenate(classes)
            for k in range(0, len(of_token), STEP_TOKENS):
                gradient_step(own, spread, seen, tokens[:, k : k + STEP_TOKENS], of_token[k : k + STEP_TOKENS])

        for batch in batches:
            for _, words, starts in _split(batch, 0):
                tokens, begin = look_up(words, starts, known.value), 0
                for end in starts[1:].tolist():
                    if held + end - begin >= STEP_TOKENS or end == starts[-1]:
                        rows.append(tokens.rows[:, begin:end])
                        classes.append(tokens.classes[begin:end])
                        held, begin = held + end - begin, end
                    if held >= STEP_TOKENS:
                        learn()
                        rows, classes, held = [], [], 0
        if rows:
            learn()
        touched = np.flatnonzero(seen)
        for k in range(0, len(touched), 2000):
            part = touched[k : k + 2000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part].astype(float)), pa.array(own[part].tolist(), pa.list_(pa.float32()))], ["row", "seen", "weights"])

    ship_by_value(train)
    trained = documents.select(F.col("text").cast("binary")).mapInArrow(train, "row bigint, seen double, weights array<float>")
    vectors = trained.select("row", "seen", array_to_vector("weights").alias("weights"))
    averaged = vectors.groupBy("row").agg(Summarizer.mean(vectors["weights"], vectors["seen"]).alias("weights"))
    weights = weights.copy()
    for row in averaged.select("row", vector_to_array("weights", "float32").alias("weights")).collect():
        weights[row.row] = row.weights
    return weights


def language_model_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """All rows' ``doc_id`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are words between ASCII white space, A-Z in lower case, and one end per text; null and empty texts
    have just the end. ``base_score`` is the log10 probability by counts plus one in ``training``, where one
    count is left for unknown words; ``score`` is the model's. Unknown words get a probability in either.
    Null ids stay null, repeated rows get equal scores, and an empty table gives no rows. Without training
    texts all tokens are unknown.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "language-model")
    counts = reread(spark, count_tokens(training), f"{path}/counts")
    gathered = gather_vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(gathered)
    weights = np.zeros((3 * BUCKETS + 1, CLASSES), np.float32)
    weights[-1] = np.maximum(gathered.log_sizes, 0) * np.log(10)
    for _ in range(ROUNDS):
        weights = train_round(training, vocabulary, weights)
    model = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, row = vocabulary.value, model.value, TaskContext.get().partitionId() << 33
        for whole in batches:
            for batch, words, starts in _split(whole, 1):
                tokens, begins = look_up(words, starts, known), starts[:-1]
                classed = -known.log_sizes[tokens.classes]
                for k in range(0, len(classed), STEP_TOKENS):
                    part = slice(k, k + STEP_TOKENS)
                    scores, _, sums = class_scores(weights, tokens.rows[:, part])
                    classed[part] += (scores[np.arange(len(scores)), tokens.classes[part]] - np.log(sums)) / np.log(10)
                rare = np.flatnonzero(tokens.ranks == 0)
                found = {
                    "doc_id": batch.column(0),
                    # Stands for the row itself, since ids may repeat or be null.
                    "row": pa.array(np.arange(row, row + len(begins)), pa.int64()),
                    "n_tokens": pa.array(np.diff(starts), pa.int64()),
                    "n_known": pa.array(np.add.reduceat(tokens.ranks > 0, begins, dtype=np.int64)),
                    "counted": pa.array(np.add.reduceat(known.log_counts[tokens.ranks], begins)),
                    "classed": pa.array(np.add.reduceat(classed, begins)),
                    "rare": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(rare, starts), pa.int32()), words.dictionary.take(words.indices.take(pa.array(rare)))
                    ),
                }
                row += len(begins)
                yield pa.RecordBatch.from_pydict(found)

    ship_by_value(score)
    scored = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id bigint, row bigint, n_tokens bigint, n_known bigint, counted double, classed double, rare array<binary>"
    )
    scored = reread(spark, scored, f"{path}/scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"))
    whole = scored.drop("rare").join(rare, "row", "left").fillna(0, ["rare_known", "rare_counted"])
    counted = F.col("counted") + F.col("rare_counted")
    share = float(np.log10(gathered.tokens + gathered.words + 1))
    return whole.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(gathered.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * share).alias("base_score"),
        (counted + F.col("classed")).alias("score"),
    )


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from six sevenths of the ids."""
    documents = table(spark, data_dir, "documents")
    scores = language_model_scores(documents, documents.where(~_held_out(F.col("doc_id"))))
    return scores.withColumn("held_out", _held_out(F.col("doc_id")))
