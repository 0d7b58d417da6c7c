"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` stores, for every batch of documents, the positions at which
each test term occurs in them.  ``search_index`` looks phrases up in each such
block, starting from the phrase's rarest term and intersecting the
offset-adjusted positions of the others, rarest first.  The index is split by
document, so frequent terms and long posting lists are spread over all tasks,
and no text or posting is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.storage import corpus_table, store

WINDOW_WORDS = 13
#: How far each word may lie from its place in a phrase for a proximity match.
SLOP = 2
#: A document is contaminated if hits make up one in this many words or more.
MAX_CLEAN_SHARE = 20
#: Benchmark bytes that are searched for in one pass over the documents.
QUERY_BYTES = 2 * 1024 * 1024

# Bytes that words are made of (digits, letters, all of non-ASCII) in lower
# case; every other byte becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20
    for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: runs of digits, letters and non-ASCII."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def phrase_windows(words: list[bytes], size: int) -> list[list[bytes]]:
    """All runs of ``size`` consecutive words; a shorter text is one window."""
    if not words:
        return []
    return [words[i : i + size] for i in range(max(1, len(words) - size + 1))]


class PhraseSet:
    """The phrases of some benchmark items, as arrays of term numbers."""

    def __init__(self, items: list[tuple[str | None, str]], terms: dict[bytes, int], size: int):
        self.item_ids = [item_id for item_id, _ in items]
        rows, owners = [], []
        for owner, (_, text) in enumerate(items):
            for window in phrase_windows(split_words(text), size):
                rows.append([terms[w] for w in window] + [-1] * (size - len(window)))
                owners.append(owner)
        self.windows = np.array(rows, dtype=np.int64).reshape(-1, size)
        self.owners = np.array(owners, dtype=np.int64)
        self.lengths = (self.windows >= 0).sum(axis=1)


def query_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark items in blocks of bounded size, one block in memory at a time."""
    block, held = [], 0
    rows = items.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item_id, text in rows:
        if text:
            block.append((item_id, text))
            held += len(text)
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def build_index(docs: DataFrame, terms: dict[bytes, int], gap: int) -> DataFrame:
    """Store the positional index of ``docs`` for the given terms.

    One row per batch of documents: ``doc_ids``, the position of each
    document's first word (``starts``) and its word count (``n_words``); then
    the postings: for each term its number of positions (``term_counts``) and
    all positions grouped by term, ascending (``positions``).  Documents lie
    ``gap`` positions apart, so no phrase runs across two of them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        known = shared.value
        for batch in batches:
            numbers, starts, counts, at = [np.empty(0, np.int32)], [], [], 0
            for text in batch.column(1):
                words = split_words(text.as_py())
                found = map(known.get, words, repeat(-1))
                numbers.append(np.fromiter(found, dtype=np.int32, count=len(words)))
                numbers.append(np.full(gap, -1, dtype=np.int32))
                starts.append(at)
                counts.append(len(words))
                at += len(words) + gap
            numbers = np.concatenate(numbers)
            positions = np.flatnonzero(numbers >= 0).astype(np.int32)
            numbers = numbers[positions]
            order = np.argsort(numbers, kind="stable")
            per_term = np.bincount(numbers, minlength=len(known))
            lists = [starts, counts, per_term.astype(np.int32), positions[order]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0).to_pylist()], pa.list_(batch.column(0).type))]
                + [pa.array([x], pa.list_(pa.int32())) for x in lists],
                ["doc_ids", "starts", "n_words", "term_counts", "positions"],
            )

    blocks = docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_ids array<{id_type}>, starts array<int>, n_words array<int>, "
        "term_counts array<int>, positions array<int>",
    )
    return store(blocks.withColumn("block", F.monotonically_increasing_id()), "word-positions")


def occurrences(
    phrases: PhraseSet, term_counts: np.ndarray, positions: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, found) of every place where each word of a window lies
    within ``slop`` positions of its own place in the window.  ``found`` is the
    position of its rarest word; a start may lie before the document's."""
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(phrases.windows) or not len(positions):
        return none
    counts, positions = term_counts.astype(np.int64), positions.astype(np.int64)
    firsts = np.cumsum(counts) - counts
    span = int(positions.max()) + phrases.windows.shape[1] + slop + 1
    postings = np.repeat(np.arange(len(counts)), counts) * span + positions

    frequency = np.where(phrases.windows >= 0, counts[phrases.windows], len(positions) + 1)
    alive = np.flatnonzero(frequency.min(axis=1) > 0)
    if not len(alive):
        return none
    windows, by_rarity = phrases.windows[alive], np.argsort(frequency[alive], axis=1)
    rarest = by_rarity[:, 0]
    lead = windows[np.arange(len(alive)), rarest]
    n = counts[lead]
    window = np.repeat(np.arange(len(alive)), n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    lead_at = positions[np.repeat(firsts[lead], n) + nth]
    start = lead_at - rarest[window]
    for rank in range(1, windows.shape[1]):
        place = by_rarity[window, rank]
        term = windows[window, place]
        lowest = term * span + np.maximum(start + place - slop, 0)
        found = postings[np.minimum(np.searchsorted(postings, lowest), len(postings) - 1)]
        keep = (term < 0) | (
            (found >= lowest) & (found <= term * span + start + place + slop)
        )
        window, start, lead_at = window[keep], start[keep], lead_at[keep]
    return alive[window], start, lead_at


def _runs(doc, item, start, end) -> list[np.ndarray]:
    """Join overlapping and adjacent matches of an item in a document."""
    order = np.lexsort((start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(doc))[: len(at)] - 1
    return [doc[at], item[at], start[at], end[last]]


def search_index(index: DataFrame, phrases: PhraseSet, slop: int = SLOP) -> DataFrame:
    """Places in the indexed documents that match the phrases.

    One row per item and stretch of text: block and doc (the document's place
    in the index), item_id, first word, end (the word after the last) and
    ``exact``.  Proximity matches, whose words may each be off by ``slop``
    places, are reported where the item has no exact match in the document.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    names = ["block", "doc", "item_id", "start", "end", "exact"]

    def run(batches):
        known = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.column(0)[row].as_py()
                starts, counts, positions = (
                    batch.column(c)[row].values.to_numpy() for c in (1, 2, 3)
                )
                exact_places = np.empty(0, np.int64)
                for tolerance in sorted({0, slop}):
                    window, at, lead_at = occurrences(known, counts, positions, tolerance)
                    doc = np.searchsorted(starts, lead_at, side="right") - 1
                    item = known.owners[window]
                    at = np.maximum(at - starts[doc], 0)
                    places = doc * len(known.item_ids) + item
                    if tolerance:
                        new = ~np.isin(places, exact_places)
                        window, at, doc, item = window[new], at[new], doc[new], item[new]
                    else:
                        exact_places = places
                    doc, item, start, end = _runs(doc, item, at, at + known.lengths[window])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block] * len(doc), pa.int64()),
                            pa.array(doc, pa.int32()),
                            pa.array([known.item_ids[i] for i in item], pa.string()),
                            pa.array(start, pa.int64()),
                            pa.array(end, pa.int64()),
                            pa.array([tolerance == 0] * len(doc), pa.bool_()),
                        ],
                        names,
                    )

    return index.select("block", "starts", "term_counts", "positions").mapInArrow(
        run, "block bigint, doc int, item_id string, start bigint, end bigint, exact boolean"
    )


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """What each document of ``docs`` shares with the benchmark ``items``.

    One row per document row: doc_id, n_words, n_hit (words inside an exact
    match), ``item_ids`` and ``near_item_ids`` (items with exact and with
    proximity matches only, sorted as strings) and ``spans`` (start and end
    word of every exact match).  Null and empty texts have no words and match
    nothing.  Benchmark items without words are ignored; an item without an id
    counts towards ``n_hit`` but can't be listed.  Repeated documents and
    items are treated like any other.

    The items are the stated query set: they pass through the driver in
    blocks of ``QUERY_BYTES`` and each block is searched in the stored index.
    Only the set of their distinct words is held as a whole.
    """
    terms: dict[bytes, int] = {}
    for block in query_blocks(items, QUERY_BYTES):
        for _, text in block:
            for word in split_words(text):
                terms.setdefault(word, len(terms))
    index = build_index(docs, terms, gap=window_words + slop)

    matches = None
    for block in query_blocks(items, QUERY_BYTES):
        found = search_index(index, PhraseSet(block, terms, window_words), slop)
        matches = found if matches is None else matches.union(found)
    listed = index.select(
        "block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "row")
    ).select("block", "doc", F.col("row.doc_ids").alias("doc_id"), F.col("row.n_words").alias("n_words"))
    if matches is None:
        matches = listed.limit(0).selectExpr(
            "block", "doc", "'' item_id", "0L start", "0L end", "true exact"
        )
    spans = F.sort_array(F.collect_list(F.when(F.col("exact"), F.struct("start", "end"))))
    by_doc = matches.groupBy("block", "doc").agg(
        spans.alias("spans"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.sort_array(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias(
            "near_item_ids"
        ),
    )
    # Words covered by the spans, in order of their start, each counted once.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    none = F.array().cast("array<string>")
    return listed.join(by_doc, ["block", "doc"], "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
    )


def is_contaminated(max_clean_share: int = MAX_CLEAN_SHARE):
    """Condition: at least one word in ``max_clean_share`` lies in a match."""
    return (F.col("n_hit") > 0) & (max_clean_share * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and whether that
    makes it contaminated."""
    matches = benchmark_matches(
        corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
