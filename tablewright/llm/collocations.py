"""Phrases whose words belong together, found by counting every phrase that can matter.

Texts become rows of word numbers, where rare words and punctuation are breaks: no phrase with a rare part can
be frequent. Candidates grow word by word from phrases whose shorter parts are all frequent. A double-array trie
of the candidates goes to every task, which moves the states of all text positions at once, word by word, and
counts the accepting ones. The counts of all tasks are added up.

What goes to a task has a fixed size. More words or candidates than that are dealt with in several passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.ordering import with_position
from tablewright.llm.double_array import PhraseTrie
from tablewright.llm.text import lower_ascii
from tablewright.workspace import exists, reread, run_dir, ship_by_value, table

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase goes if a longer one around it has this share of its occurrences, in hundredths.
ABSORBED = 50
#: Words, and candidates, that are sent to the tasks in one pass.
WORDS_A_PASS = 1 << 22
PHRASES_A_PASS = 1 << 19
#: A task looks at about so many words at once. They are stored in shorter rows, since Spark hands over rows by number.
PIECE_WORDS = 1 << 17
ROW_WORDS = 1 << 9
#: Each task that counts candidates sends a number for nearly all of them, so it reads so many partitions.
PARTITIONS_A_COUNT = 4

BREAK = "\n"


def _spoken(documents: DataFrame) -> DataFrame:
    """``lang`` and ``words``, with BREAK where punctuation or a line end stands, and at the end."""
    text = F.concat(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(BREAK))
    words = F.split(F.regexp_replace(text, r"[.,;:!?\x0A-\x0D]+", f" {BREAK} "), r"[\x20\x09]+")
    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), words.alias("words"))


def _unnumbered(lang: Column, word: Column) -> Column:
    """What stands for a word until it has its number: a hash below 0."""
    return F.xxhash64(lang, word).bitwiseOR(F.lit(-(1 << 63)))


def _pieces(codes: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Parts of about so many words that end at a break."""
    ends = np.flatnonzero(codes == 0) + 1
    start = 0
    while start < len(codes):
        end = int(ends[np.searchsorted(ends, min(start + words, len(codes)))])
        yield codes[start:end]
        start = end


def word_codes(documents: DataFrame, vocabulary: DataFrame, path: str) -> DataFrame:
    """``codes``: all texts as rows of 32-bit word numbers, in pieces that end with a break. Words that are not in
    the ``vocabulary`` are breaks too."""
    word = F.transform("words", lambda w: F.when(w.isin("", BREAK), F.lit(0).cast("long")).otherwise(_unnumbered(F.col("lang"), w)))
    codes = _spoken(documents).select(word.alias("codes"))
    passes = -(-vocabulary.count() // WORDS_A_PASS)

    def numbered(known: Broadcast, last: bool) -> Callable:
        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, numbers = known.value
            for batch in batches:
                column = batch.column(0)
                whole = column.flatten().to_numpy() if pa.types.is_list(column.type) else np.frombuffer(b"".join(column.to_pylist()), np.int64)
                for piece in _pieces(whole, PIECE_WORDS):
                    place = np.minimum(np.searchsorted(hashes, piece), len(hashes) - 1)
                    piece = np.where(hashes[place] == piece, numbers[place], np.maximum(piece, 0) if last else piece)
                    piece = piece.astype(np.int32) if last else piece
                    rows = [row.tobytes() for row in _pieces(piece, ROW_WORDS)]
                    yield pa.RecordBatch.from_pydict({"codes": pa.array(rows, pa.binary())})

        return number

    for k in range(passes):
        hashed = vocabulary.where(F.expr(f"number % {passes} = {k}")).select(_unnumbered(F.col("lang"), F.col("word")).alias("hash"), "number")
        hashes, numbers = (c.to_numpy() for c in hashed.orderBy("hash").toArrow().columns)
        number = numbered(documents.sparkSession.sparkContext.broadcast((hashes, numbers)), k == passes - 1)
        ship_by_value(number)
        codes = reread(documents.sparkSession, codes.mapInArrow(number, "codes binary"), f"{path}/codes-{k}")
    return codes


def _sums(codes: DataFrame, count: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], words: int) -> DataFrame:
    """``phrase`` (its word numbers) and ``n``: what ``count`` finds in each piece, added up."""
    names = [f"word_{k}" for k in range(words)]

    def count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), PIECE_WORDS):
                phrases, found = count(piece.astype(np.int64))
                columns = [pa.array(column) for column in (*phrases.T, found)]
                yield from pa.table(columns, [*names, "n"]).to_batches(100_000)

    ship_by_value(count_task)
    rows = codes.mapInArrow(count_task, ", ".join(f"{name} bigint" for name in [*names, "n"]))
    return rows.groupBy(names).agg(F.sum("n").alias("n")).select(F.filter(F.array(*names), lambda w: w > 0).alias("phrase"), "n")


def _tries(phrases: DataFrame, words: int) -> Iterator[tuple[Broadcast, bool]]:
    """Tries of about PHRASES_A_PASS phrases, parted by their first word, and whether there is only one. Each goes
    when the next is asked for."""
    parts = -(-phrases.count() // PHRASES_A_PASS)
    for k in range(parts):
        part = phrases.where(F.pmod(F.xxhash64(F.get("phrase", F.lit(0))), F.lit(parts)) == k)
        columns = part.select([F.coalesce(F.get("phrase", F.lit(w)), F.lit(0)).cast("int").alias(f"word_{w}") for w in range(words)]).toArrow().columns
        if len(columns[0]):
            trie = PhraseTrie(np.stack([column.to_numpy() for column in columns], 1))
            sent = phrases.sparkSession.sparkContext.broadcast(vars(trie))
            del trie
            yield sent, parts == 1
            sent.destroy()


def _pairs(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of neighbours without a break."""
    at = np.flatnonzero((piece[:-1] > 0) & (piece[1:] > 0))
    pairs, found = np.unique(piece[at] << 32 | piece[at + 1], return_counts=True)
    return np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1), found


def _longer(sent: Broadcast, words: int, alone: bool) -> Callable:
    """Finds phrases of ``words`` words that begin, and if the trie is ``alone`` also end, with one of its phrases."""

    def find(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trie = PhraseTrie.of(sent.value)
        at, states = trie.starts(piece)
        for word in range(words - 1):
            at, states = trie.advance(piece, at, states, word)
        frequent = np.full(len(piece) + 1, not alone)
        frequent[at] = True
        on = frequent[at + 1] & (piece[at + words - 1] > 0)
        at, states = at[on], states[on]
        _, first, found = np.unique(states << 32 | piece[at + words - 1], return_index=True, return_counts=True)
        return piece[at[first][:, None] + np.arange(words)], found

    return find


def _occurrences(sent: Broadcast) -> Callable:
    def find(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trie = PhraseTrie.of(sent.value)
        phrases, found = np.unique(trie.occurrences(piece), return_counts=True)
        return trie.phrases[phrases].astype(np.int64), found

    return find


def phrase_counts(codes: DataFrame, path: str, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``phrase`` and ``n`` of all phrases of two to ``max_words`` words found at least ``min_count`` times."""
    spark = codes.sparkSession
    stored = spark.read.schema("phrase array<bigint>, n bigint").option("recursiveFileLookup", True)

    def add(rows: DataFrame, find: Callable, words: int, folder: str) -> None:
        _sums(rows, find, words).where(F.col("n") >= min_count).write.parquet(f"{path}/{folder}")

    add(codes, _pairs, 2, "candidates/words=2")
    for words in range(3, max_words + 1):
        for k, (trie, alone) in enumerate(_tries(stored.parquet(f"{path}/candidates/words={words - 1}"), words - 1)):
            add(codes, _longer(trie, words, alone), words, f"candidates/words={words}/pass={k}")
        if not exists(spark, f"{path}/candidates/words={words}"):
            break
    fewer = codes.coalesce(-(-codes.rdd.getNumPartitions() // PARTITIONS_A_COUNT))
    for k, (trie, _) in enumerate(_tries(stored.parquet(f"{path}/candidates"), max_words)):
        add(fewer, _occurrences(trie), max_words, f"counts/pass={k}")
    return stored.parquet(f"{path}/counts" if exists(spark, f"{path}/counts") else f"{path}/candidates")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with ``l``, ``r`` and ``score`` of its weakest cut."""
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(phrase) - 1)")))
    cuts = cuts.selectExpr("phrase", "n AS a", "k", "slice(phrase, 1, k) AS head", "slice(phrase, k + 1, size(phrase) - k) AS tail")
    cuts = cuts.join(counts.selectExpr("phrase AS head", "n AS l"), "head").join(counts.selectExpr("phrase AS tail", "n AS r"), "tail")
    wide = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in "alr"}
    score = F.expr(f"(1000000 * ({wide['a']} * {wide['a']})) div ({wide['l']} * {wide['r']})")
    return cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.*").drop("k")


def _without_absorbed(scored: DataFrame, phrases: DataFrame, absorbed: int) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer phrase."""
    part = F.expr("flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), k -> slice(phrase, k, n))))")
    around = phrases.where("size(phrase) > 2").select(F.explode(part).alias("phrase"), F.col("n").alias("longer"))
    most = around.groupBy("phrase").agg(F.max("longer").alias("longer"))
    return scored.join(most, "phrase", "left").where(F.expr(f"longer IS NULL OR 100 * longer < {absorbed} * a")).drop("longer")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Words are split at blanks and tabs, phrases end at punctuation and line ends, and A-Z count as lower case.
    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language, and
    ``score`` is a million times a * a / (l * r), rounded down. A phrase goes if a longer one around it has
    ``absorbed`` hundredths of its occurrences or more. Ties are ranked by ``a``, then by phrase.

    A null language is ``und``; null and empty texts have no words; repeated rows count as often as they occur;
    without frequent phrases there is no row. Other columns are ignored.
    """
    spark, path = documents.sparkSession, run_dir(documents.sparkSession, "collocations")
    spoken = _spoken(documents).select("lang", F.explode("words").alias("word")).where(~F.col("word").isin("", BREAK))
    words = reread(spark, spoken.groupBy("lang", "word").agg(F.count("*").alias("n")), f"{path}/words")
    frequent = with_position(words.where(F.col("n") >= min_count), [F.desc("n"), F.asc("lang"), F.asc("word")], "number")
    vocabulary = reread(spark, frequent, f"{path}/vocabulary")
    if vocabulary.isEmpty():
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    phrases = phrase_counts(word_codes(documents, vocabulary, path), path, min_count, max_words)
    counts = phrases.union(vocabulary.select(F.array("number"), "n"))
    kept = _without_absorbed(_scored(phrases, counts), phrases, absorbed)
    order = [F.desc("score"), F.desc("a")]
    in_lang = Window.partitionBy("lang")
    kept = kept.withColumn("number", F.get("phrase", F.lit(0))).join(vocabulary.select("number", "lang"), "number")
    kept = reread(spark, kept.drop("number").withColumn("rank", F.rank().over(in_lang.orderBy(*order))).where(F.col("rank") <= top), f"{path}/best")
    spelt = kept.select("*", F.posexplode("phrase").alias("place", "number")).join(vocabulary.select("number", "word"), "number")
    spelt = spelt.groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelt"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = spelt.withColumn("phrase", F.array_join("spelt.word", " ")).withColumn("rank", F.row_number().over(in_lang.orderBy(*order, "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the corpus."""
    return collocations(table(spark, data_dir, "documents"))
