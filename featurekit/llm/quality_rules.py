"""Quality rules that clean a document line by line before judging it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.storage import corpus_table

# Characters that separate words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 20
WINDOW_WORDS = 8
#: Percentage of words in repeated windows above which a document fails.
MAX_REPEATED_PERCENT = 30
#: Share of its characters that a document may lose to the line rules.
MAX_LOST_SHARE = 0.5

# Marks that end or structure sentences; a longer line without any is no prose.
SENTENCE_MARKS = ".!?,;:…。！？，،؟।"
# Words of a line without sentence marks that is still taken as a heading.
MAX_HEADING_WORDS = 10
# Marks between the links of a navigation bar or the cells of a table.
SEPARATORS = "|»›•>"
MIN_SEPARATORS = 3
# Phrases of page furniture in English, German, French and Spanish; a short line
# that has one is boilerplate.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "log in", "lorem ipsum", "privacy policy", "read more", "share this", "sign in", "sign up",
    "subscribe to", "terms of service", "terms of use",
    "alle rechte vorbehalten", "cookies akzeptieren", "hier klicken",
    "accepter les cookies", "cliquez ici", "tous droits réservés",
    "aceptar cookies", "haga clic aquí", "todos los derechos reservados",
]
MAX_BOILERPLATE_WORDS = 25


def count_characters(text: str | Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def word_array(text: str | Column) -> Column:
    """Words between white space; a text without words gives one empty word."""
    return F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def repeated_words(words: str, n_words: str, size: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more.

    Window hashes are sorted with their positions, so equal windows lie side
    by side; the cost stays near the text's length however much repeats.
    """
    def item(i: Column, k: int) -> Column:
        return F.get(F.col(words), i + k)

    hashes = F.transform(
        F.sequence(F.lit(0), F.col(n_words).cast("int") - size),
        lambda i: F.struct(
            F.xxhash64(*[item(i, k) for k in range(size)]).alias("hash"), i.alias("at")
        ),
    )

    def covered(pairs: Column) -> Column:
        again = F.filter(
            pairs,
            lambda p, j: (F.get(pairs, j - 1)["hash"] == p["hash"])
            | (F.get(pairs, j + 1)["hash"] == p["hash"]),
        )
        return F.aggregate(
            F.array_sort(F.transform(again, lambda p: p["at"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, at: F.struct(
                (at + size).alias("end"), (a["n"] + size - F.greatest(a["end"] - at, F.lit(0))).alias("n")
            ),
            lambda a: a["n"],
        )

    # A one-element transform evaluates the sorted pairs once for all uses.
    counted = F.transform(F.array(F.sort_array(hashes)), covered)[0]
    return F.when(F.col(n_words) > size, counted).otherwise(0).cast("long")


def failed_line(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, symbols or unpunctuated."""
    words = F.size(word_array(line))
    unpunctuated = (count_characters(line, SENTENCE_MARKS) == 0) & (words > MAX_HEADING_WORDS)
    navigation = (count_characters(line, SEPARATORS) >= MIN_SEPARATORS) & (
        6 * count_characters(line, SEPARATORS) >= words - 1
    )
    symbols = (count_characters(line, SYMBOLS) >= MIN_SEPARATORS) & (
        3 * count_characters(line, SYMBOLS) >= words - 1
    )
    furniture = (words <= MAX_BOILERPLATE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return unpunctuated | navigation | symbols | furniture


def clean_lines(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Remove failed lines from every row of ``docs`` and judge what is left.

    Returns doc_id, the cleaned text, the counts of the whole original text
    (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), n_lines,
    n_failed_lines, ``base_failed`` (too few words or too many of them in
    repeated windows) and ``kept``: not failed, and the line rules took no
    more than ``max_lost_share`` of its characters.  A null, empty or blank
    text has no words and is not kept; its cleaned text stays as it was.
    Every row is judged alone, so repeated rows give equal results.
    """
    blank = F.btrim("text", F.lit(SPACES)) == ""
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        word_array("text").alias("words"),
        F.split("text", "\n").alias("lines"),
        blank.alias("blank"),
    )
    counted = split.select(
        "doc_id",
        "text",
        "words",
        "lines",
        F.when(F.col("blank"), 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("full_lines"),
        F.filter("lines", lambda x: ~failed_line(x)).alias("good_lines"),
    )
    measured = counted.select(
        "doc_id",
        F.array_join("good_lines", "\n").alias("clean_text"),
        "n_words",
        (F.length("text") - count_characters("text", SPACES)).cast("long").alias("word_chars"),
        count_characters("text", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines")))
        .cast("long")
        .alias("n_dup_lines"),
        repeated_words("words", "n_words").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("good_lines")).alias("n_failed_lines"),
        F.length("text").alias("n_chars"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = F.col("n_chars") - F.length("clean_text")
    return measured.withColumn("base_failed", base_failed).select(
        *[c for c in measured.columns if c != "n_chars"],
        "base_failed",
        (~F.col("base_failed") & (lost <= max_lost_share * F.col("n_chars"))).alias("kept"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return clean_lines(corpus_table(spark, tables_dir, "documents")).drop("clean_text")
