"""Fuzzy line deduplication with MinHash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.components import link_buckets, shared_buckets
from featurekit.llm.storage import corpus_table, store, unused_name
from featurekit.operators.joins import checked_broadcast

SHINGLE_CHARS = 12
MIN_SIMILARITY = 0.8
#: Band keys per line and hashes per key: lines as similar as the threshold
#: share a key with a probability of about 98 %, closer ones nearly always.
BANDS = 8
BAND_HASHES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def short_hash(value: str | Column) -> Column:
    """The upper half of a 64-bit hash."""
    return F.shiftright(F.xxhash64(value), 32).cast("int")


def shingle_hashes(line: str | Column, shingle_chars: int = SHINGLE_CHARS) -> Column:
    """Sorted distinct hashes of a line's character shingles.

    A shingle starts at each character; a line too short for one is its own.
    Hashes have 32 bits: two lines of 1000 characters share one by chance once
    in 4000 comparisons."""
    # With four bytes per character, a shingle is cut out without a search.
    last = 4 * F.greatest(F.length(line) - shingle_chars, F.lit(0)) + 1
    width = F.lit(4 * shingle_chars)
    hashes = let(
        F.encode(line, "UTF-32"),
        lambda wide: F.transform(
            F.sequence(F.lit(1), last, F.lit(4)), lambda i: short_hash(F.substring(wide, i, width))
        ),
    )
    return F.sort_array(F.array_distinct(hashes))


def sampled_hashes(line: str | Column, shingle_chars: int = SHINGLE_CHARS) -> Column:
    """Hashes of a lower-case line's shingles at its start and after each character
    other than b to z: about a quarter of an English text's shingles.

    The choice depends on the text alone, so similar lines have similar samples.
    These are enough to find candidates, which are then compared by all shingles."""
    shingles = F.regexp_extract_all(
        F.concat(F.lit(" "), line), F.lit(f"(?s)[^b-z](?=(.{{{shingle_chars}}}))"), F.lit(1)
    )
    hashes = F.sort_array(F.array_distinct(F.transform(shingles, short_hash)))
    return F.when(F.length(line) < shingle_chars, F.array(short_hash(line))).otherwise(hashes)


def band_keys(hashes: str | Column, bands: int = BANDS, band_hashes: int = BAND_HASHES) -> Column:
    """MinHash keys of a sorted hash array; similar sets share one of them.

    The hash range is a circle with one starting point per band.  A band's
    key is made of the first ``band_hashes`` hashes at or after its starting
    point: the minima of the set in an order of the shingles that starts there.
    """
    starts = [-(1 << 31) + i * ((1 << 32) // bands) for i in range(bands)]

    def keys(ring: Column, marked: Column) -> Column:
        before = [F.array_position(marked, s).cast("int") - i for i, s in enumerate(starts)]
        return F.array(
            *[F.xxhash64(F.lit(i), F.slice(ring, n, F.lit(band_hashes))) for i, n in enumerate(before)]
        )

    def both(hashes: Column) -> Column:
        marked = F.sort_array(F.concat(hashes, F.array(*[F.lit(s) for s in starts])))
        ring = F.concat(hashes, F.slice(hashes, 1, band_hashes))
        return let(F.struct(ring.alias("ring"), marked.alias("marked")), lambda x: keys(x["ring"], x["marked"]))

    return let(F.col(hashes) if isinstance(hashes, str) else hashes, both)


def common_hashes(a: Column, b: Column) -> Column:
    """How many values two arrays of distinct hashes share."""
    return F.size(F.array_intersect(a, b))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` as (file, at, doc).  Ids may be missing or repeated,
    so the file and the place in it tell rows apart.  Rows that don't come
    straight from files are stored first."""
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = store(docs, "documents")
    place = docs.metadataColumn("_metadata")
    return docs.select(
        F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"), F.struct("*").alias("doc")
    )


def document_lines(rows: DataFrame) -> DataFrame:
    """Lines of ``numbered_rows`` that aren't blank: file, at, doc_id, line
    number from 0, the line in lower case without outer spaces, and two hashes
    that identify it."""
    lines = rows.select(
        "file", "at", "doc.doc_id", F.posexplode(F.split("doc.text", "\n")).alias("line_no", "raw")
    )
    return (
        lines.filter(F.col("raw").rlike(r"\S"))
        .select("file", "at", "doc_id", "line_no", F.lower(F.trim("raw")).alias("line"))
        .select("*", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))
    )


def candidate_shingles(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Shingle sets (id, value) of ``lines`` (id, h1, h2), from the texts."""
    return store(
        document_lines(rows)
        .join(checked_broadcast(lines), ["h1", "h2"])
        .groupBy("id", "line")
        .agg(F.count(F.lit(1)))
        .select("id", shingle_hashes("line").alias("value")),
        "candidate-shingles",
    )


def similar_sets(a: Column, b: Column, min_similarity: float) -> Column:
    """Exact check that two sets have at least this Jaccard similarity."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = common_hashes(a, b)
    return (small >= min_similarity * large) & (
        common >= min_similarity * (small + large - common)
    )


def rarest_hashes(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Rows (bucket, id, place): a bucket for each of a set's rarest hashes.

    Similar sets share all but a few hashes.  So if each set lists one more
    than may be missing, rarest first, two similar ones have one in common.
    ``place`` holds the set's size and how many hashes are left from this one on."""
    hashes = sets.select("id", F.size("value").alias("size"), F.explode("value").alias("hash"))
    counts = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    ranked = hashes.join(counts, "hash").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("ranked")
    )
    listed = F.floor((1 - min_similarity) * F.col("size") + 1e-6).cast("int") + 1
    return (
        ranked.select("id", "size", F.posexplode(F.slice("ranked", F.lit(1), listed)).alias("at", "rare"))
        .filter("rare.n > 1")
        .select(
            F.col("rare.hash").cast("long").alias("bucket"),
            "id",
            F.struct("size", (F.col("size") - F.col("at")).alias("left")).alias("place"),
        )
    )


def may_be_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Whether two sets can be similar if the first hash that they share is at
    these places: no more hashes than are left there can be common."""
    needed = min_similarity / (1 + min_similarity) * (a["size"] + b["size"])
    return F.least(a["left"], b["left"]) >= needed - 1e-6


def repeated_lines(rows: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Lines of ``numbered_rows`` to remove: file, at and line numbers (``drop``).

    Equal lines, and lines that chains of similar pairs connect, form a
    component; its first line in order of (doc_id, file, place, line number)
    stays.  Rows without a doc_id come first.
    """
    line = ["h1", "h2"]
    # One pass over the texts computes all hashes; later steps move hashes only.
    occurrences = store(
        document_lines(rows)
        .select("file", "at", "doc_id", "line_no", *line, band_keys(sampled_hashes("line")).alias("keys")),
        "line-hashes",
    )
    repeated = store(occurrences.groupBy(line).count().filter("count > 1").select(line), "equal-lines")
    copies = checked_broadcast(repeated)
    signed = occurrences.select(*line, "keys")
    distinct = signed.join(copies, line, "left_anti").union(
        signed.join(copies, line, "left_semi").dropDuplicates(line)
    )
    shared = shared_buckets(distinct.select(*line, F.explode("keys").alias("bucket")))
    lines = store(
        shared.select(line).distinct().withColumn("id", F.monotonically_increasing_id()), "candidate-lines"
    )
    members = shared.join(lines, line).select("bucket", "id")
    sets = candidate_shingles(rows, lines)
    groups = link_buckets(
        members,
        sets,
        lambda a, b: similar_sets(a, b, min_similarity),
        lambda crowded: rarest_hashes(crowded, min_similarity),
        lambda a, b: may_be_similar(a, b, min_similarity),
    )
    linked = (
        groups.join(lines, "id")
        .select(*line, "component")
        .join(lines.toDF("root1", "root2", "component"), "component")
        .drop("component")
    )
    # Roots, and equal lines without a similar one, belong to themselves.
    alone = repeated.union(linked.select("root1", "root2")).distinct()
    roots = store(
        alone.join(linked, line, "full").select(
            *line, F.coalesce("root1", "h1").alias("root1"), F.coalesce("root2", "h2").alias("root2")
        ),
        "line-roots",
    )
    placed = store(
        occurrences.drop("keys").join(checked_broadcast(roots), line).drop(*line), "repeated-lines"
    )
    place = ["file", "at", "line_no"]
    firsts = (
        placed.groupBy("root1", "root2")
        .agg(F.min(F.struct("doc_id", *place)).alias("first"))
        .select(*[f"first.{c}" for c in place])
    )
    return (
        placed.join(checked_broadcast(firsts), place, "left_anti")
        .groupBy("file", "at")
        .agg(F.collect_list("line_no").alias("drop"))
    )


def dedupe_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Keep one line of every group of near-equal lines in ``docs``.

    Returns all rows and columns of ``docs`` with the repeated lines taken out
    of ``text``, plus ``n_removed_lines`` (``n_removed_lines_``, and so on, if
    ``docs`` has a column of that name).  Blank lines are layout: they stay and
    are never linked.  Null texts stay null.  Every row is a document of its
    own, also if its doc_id is missing or repeated.  A document of repeated
    lines only is left with an empty text.
    """
    rows = numbered_rows(docs)
    drops = store(repeated_lines(rows, min_similarity), "lines-to-remove")
    left = let(
        F.split("doc.text", "\n"),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "drop"), lambda i: lines[i]
            ),
            "\n",
        ),
    )
    joined = rows.join(checked_broadcast(drops), ["file", "at"], "left")
    removed = F.coalesce(F.size("drop"), F.lit(0))
    columns = [
        F.when(removed > 0, left).otherwise(F.col("doc.text")).alias("text")
        if c == "text"
        else F.col(f"doc.`{c}`")
        for c in docs.columns
    ]
    return joined.select(*columns, removed.alias(unused_name(docs, "n_removed_lines")))


def dedupe_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with only one of each group of near-equal lines left."""
    return dedupe_lines(corpus_table(spark, tables_dir, "documents"))
