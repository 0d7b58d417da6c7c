"""Phrases whose words occur together more often than apart, per language."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.llm.storage import corpus_table, store

MIN_COUNT = 10
MAX_WORDS = 3
#: A phrase is part of a longer one that has at least this share of its occurrences.
SUBSUMED_PERCENT = 50
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000

#: Words a task counts before it passes its stripes on; bounds its memory.
BUFFER_WORDS = 1 << 20
#: Groups of stripes: so many per shuffle partition at least, and one for so many
#: bytes of text, as each group is merged in memory.
GROUPS = 4
GROUP_BYTES = 1 << 24

# Ends of pieces become a byte that UTF-8 text never holds; A-Z become a-z.
_PIECE_END = b"\xff"
_BYTES = bytes(
    0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


class _Vocabulary(dict):
    """Numbers words in order of appearance; the piece end is number 0."""

    def __init__(self):
        super().__init__({_PIECE_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: str) -> np.ndarray:
        marked = text.encode("utf-8").translate(_BYTES) + _PIECE_END
        words = marked.replace(_PIECE_END, b" \xff ").split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _stripes(
    lang: str, texts: list[np.ndarray], vocabulary: _Vocabulary, max_words: int, parts: int
) -> pa.RecordBatch:
    """Counters of one language's texts, as text: a row per part, in it a line
    per first word, in it ``what follows:count`` for each phrase, all after tabs."""
    words = pa.array([b"", *list(vocabulary)[1:]], pa.binary()).cast(pa.string())
    word_hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    ids = np.concatenate([*texts, np.zeros(max_words, np.int64)])
    at = np.flatnonzero(ids)
    codes, mixed = ids[at], np.zeros(1, np.int64)
    # The empty prefix: its total is the number of words.
    heads, hashes, entries = [np.zeros(1, np.int64)], [mixed], [pa.array([f":{len(at)}"])]
    for length in range(1, max_words + 1):
        phrases, codes, n = np.unique(codes, return_inverse=True, return_counts=True)
        before, last = np.divmod(phrases, len(vocabulary))
        if length == 1:
            head, rest = last, pa.repeat("", len(last))
        else:
            head = head[before]
            rest = words.take(last) if length == 2 else pc.binary_join_element_wise(rest.take(before), words.take(last), " ")
        mixed = (mixed[before] * 31 + word_hashes[last]) & 0xFFFFFFFF
        heads.append(head)
        hashes.append(mixed)
        entries.append(pc.binary_join_element_wise(rest, pa.array(n).cast(pa.string()), ":"))
        follows = ids[at + length] > 0
        at, codes = at[follows], codes[follows] * len(vocabulary) + ids[at[follows] + length]

    part = np.concatenate(hashes) % parts
    keys = part * len(vocabulary) + np.concatenate(heads)
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    lines = pc.binary_join_element_wise(
        words.take(keys % len(vocabulary)),
        _joined(pa.concat_arrays(entries).take(order), starts, "\t"),
        "\t",
    )
    part, starts = np.unique(keys // len(vocabulary), return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang, pa.string()), len(part)), pa.array(part, pa.int32()), _joined(lines, starts, "\n")],
        ["lang", "part", "stripes"],
    )


def _joined(texts: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """Neighbouring texts as one, from each start to the next."""
    ends = pa.array([*starts, len(texts)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, texts), separator)


def _count_texts(batches, max_words: int, parts: int, buffer_words: int):
    """Stripes of a partition's (lang, text) rows, in blocks of bounded size."""
    vocabulary, texts, size = _Vocabulary(), {}, 0

    def flush():
        for lang, numbered in texts.items():
            yield _stripes(lang, numbered, vocabulary, max_words, parts)

    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            numbered = vocabulary.numbers(text)
            texts.setdefault(lang, []).append(numbered)
            size += len(numbered)
            if size >= buffer_words:
                yield from flush()
                vocabulary, texts, size = _Vocabulary(), {}, 0
    yield from flush()


def _merge_stripes(group: pa.Table, min_count: int) -> pa.Table:
    """The sums of one group's stripes, as frequent phrases."""
    lines = pc.list_flatten(pc.split_pattern(group["stripes"].combine_chunks(), "\n"))
    stripes = pc.split_pattern(lines, "\t")
    fields, starts = stripes.flatten(), np.asarray(stripes.offsets)[:-1]
    is_entry = np.ones(len(fields), bool)
    is_entry[starts] = False
    entries = pc.split_pattern(fields.filter(pa.array(is_entry)), ":").flatten()
    sums = (
        pa.table(
            {
                "head": fields.take(pa.array(starts)).take(pc.list_parent_indices(stripes).filter(pa.array(is_entry))),
                "rest": entries[::2],
                "n": entries[1::2].cast(pa.int64()),
            }
        )
        .group_by(["head", "rest"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    sums = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], min_count), pc.equal(sums["head"], "")))
    phrase = pc.if_else(
        pc.equal(sums["rest"], ""), sums["head"], pc.binary_join_element_wise(sums["head"], sums["rest"], " ")
    )
    lang = pa.repeat(group["lang"][0], len(sums))
    return pa.table({"lang": lang, "phrase": phrase, "n": sums["n_sum"]})


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """Occurrences ``n`` of every phrase of up to ``max_words`` words that
    occurs ``min_count`` times or more in its language: (lang, phrase, n).
    The empty phrase stands for the number of all words.

    Each task keeps a stripe per first word: a counter of what follows it, for
    every length up to ``max_words``.  Stripes of one word are merged
    elementwise, and the merged structure holds the extensions of each prefix
    as well as its total.  A hash of the whole phrase says which task merges an
    entry, so the stripe of a very frequent word is merged by all of them.
    """
    texts = docs.select(
        F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(GROUPS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES)
    buffer_words = BUFFER_WORDS
    stripes = texts.mapInArrow(
        lambda batches: _count_texts(batches, max_words, parts, buffer_words),
        "lang string, part int, stripes string",
    )
    return stripes.groupBy("lang", "part").applyInArrow(
        lambda group: _merge_stripes(group, min_count), "lang string, phrase string, n bigint"
    )


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Scored phrases of 2 to ``max_words`` words: lang, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and
    line ends; phrases don't cross pieces.  ``a`` counts the phrase, ``l`` and
    ``r`` its two parts at the weakest cut, ``n`` all words of the language.
    The score is ``a * a / (l * r)`` in millionths.  Phrases are left out if a
    longer one holds them and has ``subsumed_percent`` of their occurrences.
    Null texts count as empty and a null language as ``und``; repeated rows
    count each time; columns other than ``lang`` and ``text`` are ignored.  An
    empty table gives no rows.
    """
    counts = store(phrase_counts(docs, min_count, max_words), "phrase-counts")
    totals = counts.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = counts.filter("phrase <> ''").select("lang", "phrase", "n", F.split("phrase", " ").alias("words"))
    candidates = phrases.filter(F.size("words") > 1)

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.select(
        "lang", "phrase", F.col("n").alias("a"), "words",
        F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"),
    ).select(
        "lang", "phrase", "a", "k",
        part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("second"),
    )
    single = counts.select("lang", "phrase", "n")
    scored = cuts.join(single.toDF("lang", "first", "l"), ["lang", "first"]).join(
        single.toDF("lang", "second", "r"), ["lang", "second"]
    )
    # Products may need more than 64 bits; the quotient is at most SCORE_SCALE.
    score = F.expr(
        f"(cast({SCORE_SCALE} as decimal(38,0)) * a * a) div (cast(l as decimal(38,0)) * r)"
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform("
        "sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    longest = (
        candidates.filter(F.size("words") > 2)
        .select("lang", F.explode(inner).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    return (
        weakest.join(longest, ["lang", "phrase"], "left")
        .filter(F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True)))
        .join(totals, "lang")
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )


def top_phrases(scored: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank`` from 1, by
    score, then by count, then in byte order."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language is cut to its own best first.
    part = F.pmod(F.xxhash64("phrase"), F.lit(32))
    best = (
        scored.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        .filter(F.col("rank") <= top)
    )
    return (
        best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def mine_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the stored documents."""
    return top_phrases(collocations(corpus_table(spark, tables_dir, "documents")))
