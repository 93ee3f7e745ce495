"""Drop lines that many documents repeat.

Line hashes are dealt out by range and sorted by document and position, so one pass over each part meets
the first occurrence of a line in every document. The range covers the document too: a line that stands in
a third of all documents is spread over many tasks. The result is a bitmap per document; texts are read only
to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import WHITE_SPACE, lower_ascii
from tablewright.workspace import table

MIN_DOCUMENTS = 10
#: A line of more words is a passage, which may have a limit of its own.
PASSAGE_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, passage_documents: int | None = None, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``text_key`` and ``keep_bits`` of each document that loses a line.

    Lines are equal if they are so without white space at the ends and with A-Z in lower case. A line in at
    least ``min_documents`` documents goes everywhere, or everywhere but in its first place if ``keep_first``;
    for lines of over 50 words ``passage_documents`` may set another limit. Blank lines stay. Bit i of word k in ``keep_bits`` says whether line 64 k + i stays;
    words after the last line that goes are left out.
    """
    lines = documents.select("doc_id", _text_key(F.col("text")).alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    passage = F.size(F.split("line", " ")) > PASSAGE_WORDS if passage_documents else F.lit(False)
    hashed = (
        lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.length("line") > 0)
        .withColumn("key", lower_ascii(F.col("line")))
        .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "text_key", "position", passage.alias("passage"))
    )
    line, document = ["hash", "check"], ["doc_id", "text_key"]
    in_order = hashed.repartitionByRange(*line, *document).sortWithinPartitions(*line, *document, "position")
    in_document = Window.partitionBy(*line, *document).orderBy("position")
    firsts = in_order.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    place = F.struct(*document, "position")
    counted = firsts.groupBy(*line).agg(F.count("*").alias("documents"), F.min(place).alias("first_place"), F.bool_or("passage").alias("passage"))
    limit = F.when(F.col("passage"), passage_documents or min_documents).otherwise(min_documents)
    gone = hashed.drop("passage").join(counted.where(F.col("documents") >= limit), line)
    if keep_first:
        gone = gone.where(~place.eqNullSafe(F.col("first_place")))
    bit = F.expr("shiftleft(1L, position % 64)")
    words = gone.groupBy(*document, F.expr("position div 64").cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    in_words = F.array_sort(F.collect_list(F.struct("word", "bits")))
    filled = F.aggregate(
        in_words,
        F.array().cast("array<bigint>"),
        lambda done, w: F.concat(done, F.array_repeat(F.lit(-1).cast("long"), w["word"] - F.size(done)), F.array(w["bits"])),
    )
    return words.groupBy(*document).agg(filled.alias("keep_bits"))


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, passage_documents: int | None = None, keep_first: bool = False) -> DataFrame:
    """All documents with the text that ``keep_bitmaps`` leaves, and with ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line. Documents are told apart by id and text, so rows without an id work
    like others, and rows that repeat both count as one document and lose the same lines. A document may be
    left with an empty text. An empty table gives no rows; other columns pass through, apart from ones named
    ``n_lines`` or ``n_dropped``, which are replaced.
    """
    bitmaps = keep_bitmaps(documents, min_documents, passage_documents, keep_first).select(F.col("doc_id").alias("_of"), F.col("text_key").alias("_key"), "keep_bits")
    rows = documents.drop("keep_bits", "_of", "_key")
    matched = rows.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_of")) & (_text_key(F.col("text")) == F.col("_key")), "left")

    def stays(_: Column, position: Column) -> Column:
        bits = F.get("keep_bits", F.shiftright(position, 6))
        return F.coalesce(F.getbit(bits, position % 64) == 1, F.lit(True))

    lines = _lines(F.col("text"))
    kept = F.when(F.col("keep_bits").isNull(), lines).otherwise(F.filter(lines, stays))
    return (
        matched.withColumn("_kept", kept)
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
        .withColumn("text", F.array_join("_kept", "\n"))
        .drop("_of", "_key", "_kept", "keep_bits")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines found in ten or more documents are gone."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
