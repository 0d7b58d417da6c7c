"""Packing tokenised documents into sequences of fixed length.

Only lengths are packed: each partition of pieces runs best-fit decreasing
and compares its bin count with a lower bound from dual feasible functions.
Bins that are full, and partitions that reach their bound, are finished; the
pieces of all other bins are dealt out anew and packed again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.storage import corpus_table, store

SEQUENCE_TOKENS = 2048
#: Token that ends every document.
END_ID = 0
#: Pieces that are packed together by one task.
PARTITION_PIECES = 100_000

# How byte-level vocabularies spell bytes that don't print: the printable
# bytes stand for themselves, the others for the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# How byte-level vocabularies split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The faster encoder's search runs out of stack in very long white space.
_LONG_SPACE = re.compile(r"\s{1000}")


@cache
def load_tokenizer(path: str):
    """A function from text to token ids for a byte-level BPE vocabulary in
    the ``tokenizers`` JSON format.

    Ids of these vocabularies are merge ranks, so the faster ``tiktoken``
    encoder gives the same ids as ``tokenizers`` itself, which encodes only
    texts with very long runs of white space.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    others = [b for b in range(256) if b not in set(_PRINTABLE)]
    spelled = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {
        bytes(spelled[c] for c in token): number
        for token, number in stored["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    slower = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return slower().encode(text, add_special_tokens=False).ids
        if any(mark in text for mark in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Token pieces of every row of ``docs``: doc_id, piece, start, length,
    ids_crc32 and, if asked for, the ``ids`` themselves.

    A document's tokens end with ``END_ID``.  Only documents longer than a
    sequence are cut; their first piece takes the remainder, so all others
    fill a sequence exactly.  A null text is an empty document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encode = load_tokenizer(tokenizer_path)
        for batch in batches:
            rows, ids = [], []
            for doc, text in enumerate(batch.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                cuts = [0, *range(len(tokens) % sequence_tokens or sequence_tokens, len(tokens), sequence_tokens)]
                for piece, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(tokens)])):
                    part = tokens[start:end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(part.astype(np.int32))
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            columns = [
                batch.column(0).take(pa.array(table[:, 0])),
                pa.array(table[:, 1], pa.int32()),
                *(pa.array(table[:, c]) for c in (2, 3, 4)),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + (", ids array<int>" if with_ids else ""),
    )


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that pieces of these lengths need.

    For each threshold k, a dual feasible function counts pieces over
    ``capacity - k`` as whole bins, drops those under k and keeps the rest;
    the best k gives the bound.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    number = np.cumsum(count)
    total = np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    large = number[capacity] - number[capacity - k]
    middle = total[capacity - k] - total[k - 1]
    return int((large - (-middle // capacity)).max(initial=-(-total[capacity] // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: the longest first, each into the fullest
    bin that still has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            if not by_room[room - length]:
                rooms |= 1 << (room - length)
            by_room[room - length].append(chosen)
    return bins, offsets


def pack_lengths(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
) -> DataFrame:
    """Place pieces (id, length) in as few bins of ``capacity`` as it can.

    Returns id, sequence_id and offset for every piece.  Ids must be unique;
    lengths lie between 1 and ``capacity``.  Pieces are dealt evenly to
    partitions of about ``partition_pieces`` by a hash of their id.  After each round, full
    bins and the bins of partitions whose lower bound is reached stay; with
    several partitions left, bins with room are opened again and their pieces
    exchanged between partitions, until an exchange saves no bin.
    """

    def pack(turn: int, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, weights=lengths)
        gap = len(used) - least_bins(lengths, capacity)
        # With a gap, every bin with room is reopened; without one, only the
        # emptiest bin, which may still be shared with another partition.
        reopened = used < capacity if gap else used == min(used.min(), capacity - 1)
        part = int(group["part"].iloc[0])
        return pd.DataFrame(
            {
                "id": group["id"],
                "length": lengths,
                "sequence_id": (turn << 56) + (part << 32) + bins,
                "offset": offsets,
                "done": ~reopened[bins],
            }
        )

    def deal_with(turn: int):
        return lambda group: pack(turn, group)

    schema = "id bigint, length bigint, sequence_id bigint, offset bigint, done boolean"
    places = ["id", "sequence_id", "offset"]
    bins = F.count(F.when(F.col("offset") == 0, 1))  # each has one piece at its start
    left, finished, n_open, turn = pieces.select("id", F.col("length").cast("long")), [], None, 0
    while True:
        parts = max(1, -(-left.count() // partition_pieces))
        dealt = left.withColumn("part", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(parts)))
        packed = store(dealt.groupBy("part").applyInPandas(deal_with(turn), schema), "packed-pieces")
        n_bins = packed.agg(bins).first()[0]
        if n_open is not None and n_bins >= n_open:  # nothing saved: the places before stay
            finished.append(left.select(places))
            break
        if parts == 1:
            finished.append(packed.select(places))
            break
        finished.append(packed.filter("done").select(places))
        left = packed.filter("not done")
        n_open, turn = left.agg(bins).first()[0], turn + 1
    return reduce(DataFrame.union, finished)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``sequence_tokens``.

    Returns the pieces of ``tokenize_pieces`` with ``sequence_id`` and
    ``offset``, the piece's first place in its sequence; a sequence has no
    gaps.  Each text is tokenised once.  Repeated rows are packed one by one;
    an empty table gives no pieces.
    """
    pieces = store(
        tokenize_pieces(docs, tokenizer_path, sequence_tokens, with_ids).withColumn(
            "id", F.monotonically_increasing_id()
        ),
        "token-pieces",
    )
    # A piece that fills a sequence needs no packing.
    whole = pieces.filter(F.col("length") == sequence_tokens).select(
        "*", (-F.col("id") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.filter(F.col("length") < sequence_tokens)
    packed = rest.join(pack_lengths(rest, sequence_tokens), "id")
    return whole.drop("id").union(packed.select(whole.columns).drop("id"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    docs = corpus_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file(), with_ids=False)
