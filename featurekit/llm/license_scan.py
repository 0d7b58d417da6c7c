"""Licence scans: canonical texts looked up by digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.license_texts import KNOWN_LICENSES, full_texts
from featurekit.llm.storage import corpus_table

# Spellings that licence texts use for the same word, as pattern and common form.
EQUIVALENT_SPELLINGS = [
    (r"\blicence", "license"),
    (r"\bsub-licens", "sublicens"),
    (r"\bcopyright (owner|holder)s?\b", "copyright holder"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
    (r"\b(author|organ|recogn|util|capital|initial|final)is(e|ing|ation)", "$1iz$2"),
    (r"\bfavour", "favor"),
    (r"\bfulfil\b", "fulfill"),
    (r"\bnon-?commercial", "noncommercial"),
    (r"https?://", ""),
    (r"\bthe\b", " "),
]


def canonical_text(text: str | Column) -> Column:
    """A licence text without what copies of it may change: case, copyright
    lines, list markers, equivalent spellings, punctuation and spacing.  Line
    ends stay."""
    out = F.lower(text)
    out = F.regexp_replace(
        out, r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b|\(c\)|©)(?=[^\n]*(?:\d{4}|\(c\)|©|[\[{<](?:yyyy|year)))[^\n]*$", ""
    )
    out = F.regexp_replace(
        out, r"(?m)^[^\p{L}\p{N}\n]*(?:\d+(?:\.\d+)*|[a-z]|[ivx]+)[.)](?=[ \t]+\S)", ""
    )
    for pattern, common in EQUIVALENT_SPELLINGS:
        out = F.regexp_replace(out, pattern, common)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(out, r"(?m)^ +| +$", "")


def digest(text: str | Column) -> Column:
    """Digest of a canonical text, whatever its line breaks."""
    return F.sha2(F.btrim(F.regexp_replace(text, r"\s+", " ")), 256)


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Known licence texts in ``docs``.

    ``licenses`` holds (license_id, text).  A document matches as a whole, or
    by any of its lines that is a whole known text, such as a notice.  Returns
    one row per document, licence and scope (``document`` or ``line``) with
    the number of matches; rows that share a doc_id are counted together.
    Documents without a match, null and empty texts give no row.  A known
    text that is empty after normalising never matches.
    """
    known = (
        licenses.select("license_id", canonical_text("text").alias("text"))
        .filter(F.btrim(F.regexp_replace("text", r"\s+", " ")) != "")
        .select("license_id", digest("text").alias("digest"))
        .distinct()
    )
    texts = docs.select("doc_id", canonical_text("text").alias("text")).select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("document").alias("scope"), F.col("text").alias("text"))),
                F.transform(
                    F.split("text", "\n"),
                    lambda x: F.struct(F.lit("line").alias("scope"), x.alias("text")),
                ),
            )
        ).alias("part"),
    )
    return (
        texts.filter("part.text <> ''")
        .select("doc_id", "part.scope", digest("part.text").alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id", "license_id", "scope")
        .agg(F.count(F.lit(1)).alias("n_matches"))
    )


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    licenses = spark.createDataFrame(KNOWN_LICENSES + full_texts(), "license_id string, text string")
    return find_licenses(corpus_table(spark, tables_dir, "documents"), licenses)
