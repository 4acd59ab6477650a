"""A word index of the corpus, stored so that finding one word reads a small part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.tokens import tokens
from tallyloom.plans.words import distinct_lines
from tallyloom.session import stored

# Hexadecimal digits of a word's digest that name its folder: 256 folders.
FOLDER_DIGITS = 2
INDEX_SCHEMA = "word string, file string, n bigint, lines array<bigint>, weight double, part string"


def _part(word):
    """The start of a word's digest, after a letter so that it never reads as a number."""
    return F.concat(F.lit("h"), F.md5(word.cast("binary")))


def search_index(lines: DataFrame) -> DataFrame:
    """``word, file, n, lines, weight``: where each word occurs, and how much it says about a file.

    ``n`` counts the word's occurrences in the file and ``lines`` lists the lines that hold it.
    ``weight = n * ln(files / files with the word)``, over all files of the corpus, so a word that
    every file holds weighs nothing. Lines loaded twice count once.
    """
    corpus = distinct_lines(lines)
    on_line = corpus.select("file", "line_no", F.explode(tokens("line")).alias("word")).groupBy(
        "word", "file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    entries = stored(on_line.groupBy("word", "file").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines")), "entries")
    files = lines.select("file").distinct().count()
    spread = stored(entries.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "spread")
    return entries.join(spread, "word").select(
        "word", "file", "n", "lines",
        (F.col("n") * F.log(F.lit(float(files)) / F.col("n_files"))).alias("weight"))


def write_index(index: DataFrame, path: str, folder_digits: int = FOLDER_DIGITS) -> None:
    """Write :func:`search_index` to the new folder ``path``, in folders by the words' digests.

    Rows are sorted by folder, word and file across all tasks: a word of every file spreads over
    several of them, and the files of a folder hold narrow ranges of words.
    """
    parts = index.withColumn("part", F.substring(_part(F.col("word")), 1, 1 + folder_digits))
    order = ["part", "word", "file"]
    (parts.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("part").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index written by :func:`write_index`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path).drop("part")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``file, n, lines, weight`` of ``word``, most relevant file first.

    Reads only the word's folder, and of its files only the blocks whose range holds the word.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    found = index.where(F.startswith(_part(F.lit(word)), F.col("part")) & (F.col("word") == word))
    return found.select("file", "n", "lines", "weight").orderBy(F.desc("weight"), "file")
