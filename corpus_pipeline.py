"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that the
next stage reads as its documents.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import decontamination, line_dedup, packing, quality_classifier, simhash
from featurekit.llm.storage import corpus_table, store, unused_name


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Null and empty
    texts are judged like any other; an empty table stays empty."""
    labels = corpus_table(spark, tables_dir, "labels")
    model = quality_classifier.fit_on_training_folds(docs, labels)
    score = unused_name(docs, "score")
    return (
        quality_classifier.with_quality(docs, model, score)
        .filter(F.col(score) >= quality_classifier.MIN_SCORE)
        .select(docs.columns)
    )


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near-equal lines.  All rows stay, those with
    null texts as they are; ``n_chars`` is counted again."""
    cleaned = line_dedup.dedupe_lines(docs).select(docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, those without a
    doc_id last.  A row that repeats another's id and text goes.  Texts without
    words (null, empty, blank) are copies of each other."""
    # Ids may be missing or repeated; with the text's digest they name a row.
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.sha2("text", 256).alias("digest"))
    groups = simhash.simhash_groups(docs.select(key.alias("doc_id"), "text"))
    first_key = unused_name(docs, "first_key")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(first_key)).distinct()
    kept = docs.join(first, key == F.col(first_key), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages.  Null texts stay, as does
    everything if the benchmark is empty."""
    # Only the text decides, so its digest stands for the row.
    digest = F.sha2("text", 256)
    matches = decontamination.benchmark_matches(
        docs.select(digest.alias("doc_id"), "text"), corpus_table(spark, tables_dir, "benchmark")
    )
    bad_digest = unused_name(docs, "bad_digest")
    bad = matches.filter(decontamination.is_contaminated()).select(F.col("doc_id").alias(bad_digest))
    return docs.join(bad.distinct(), digest == F.col(bad_digest), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the remaining documents and place them in sequences.  A null
    text is an empty document; no documents give no sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, each on the stored result of the one before."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
