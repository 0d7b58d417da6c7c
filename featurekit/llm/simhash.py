"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when
they differ in few bits."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.components import link_buckets, shared_buckets
from featurekit.llm.storage import corpus_table, store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Shingles whose bits are counted at once; bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a whole text; 0 if it has no word."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, fingerprint bigint"
    )


def block_masks(max_bits: int, shared_blocks: int = 3) -> list[int]:
    """Masks of the bits that candidates must share.

    With ``max_bits + shared_blocks`` blocks, fingerprints that differ in at
    most ``max_bits`` bits agree on ``shared_blocks`` whole blocks at least;
    there is one mask for each choice of them.  More shared blocks mean more
    masks, but fewer chance meetings when there are very many documents.
    """
    n = max_bits + shared_blocks
    edges = [round(i * 64 / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, shared_blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    shared_blocks: int = 3,
) -> DataFrame:
    """Near-duplicate groups: (doc_id, fingerprint, component_id) per row.

    ``component_id`` is the smallest doc_id that links reach; two documents
    are linked if their fingerprints differ in at most ``max_bits`` bits.
    Documents with equal fingerprints are one node of the graph, so large
    groups of copies cost one row.  Texts without words (null, empty, blank)
    have fingerprint 0 and are linked like any other.  Repeated rows give one
    row each; a group without any doc_id has a null component.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    nodes = store(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "print-nodes"
    )
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(block_masks(max_bits, shared_blocks))
    ]
    members = nodes.select(
        F.explode(F.array(*keys)).alias("bucket"), F.col("fingerprint").alias("id")
    ).distinct()

    values = nodes.select(F.col("fingerprint").alias("id"), F.col("fingerprint").alias("value"))
    groups = link_buckets(
        shared_buckets(members), values, lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits
    )
    placed = nodes.join(
        groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(
        placed.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hex."""
    groups = simhash_groups(corpus_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
