"""Keeping the loan tables current with Structured Streaming.

Each job takes a streaming DataFrame of raw lines (any source: a landing
folder of Parquet files, a message bus) and a checkpoint folder, and keeps
a table current in storage:

* ``stream_staged_loans`` stages accepted lines and upserts them by loan id;
* ``stream_state_monthly_rejects`` keeps state-month reject counts with a
  stateful aggregation (no watermark, so lines arriving years late are
  still counted; the state is one row per state and month);
* ``stream_loan_snapshot`` folds loan feature rows into the online snapshot;
* ``stream_feature_lookups`` answers feature requests from fixed snapshots
  and appends the answers to a results table; each micro-batch's keys are
  broadcast into a semi-join so the snapshot is never shuffled per batch.

Each micro-batch is appended to a plain table (``featurekit.sources.appended``),
of which readers take the newest row per key.  A batch that Spark replays after a
restart is appended again, which changes nothing; so lines are never lost or
doubled, also when several streams with their own checkpoints feed one table.  A
stream without lines leaves an empty table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurekit.operators.joins import checked_broadcast
from featurekit.operators.store import materialize_latest
from featurekit.plans import loans as L
from featurekit.sources.appended import write_batch_once
from featurekit.sources.fs import child_dirs

EPOCH = "micro_batch"
STAGED_COLUMNS = [*L.STAGED_ACCEPTED_COLUMNS, "ingested_at"]


def _append_to(rows: DataFrame, table_root: str):
    """A writer of micro-batches to the table, which exists from now on."""
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("append").parquet(table_root)
    return lambda batch, epoch_id: batch.write.mode("append").parquet(table_root)


def _start(
    stream: DataFrame, checkpoint: str, fn, available_now: bool, mode: str = "append"
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- staged loans ------------------------------------------------------------------


def stream_staged_loans(
    raw_lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stage arriving accepted lines (junk dropped) and upsert them by loan
    id into the table at ``table_root``; read it with ``read_staged_loans``."""
    staged = L.stage_accepted(raw_lines, carry=("ingested_at",))
    return _start(staged, checkpoint, _append_to(staged, table_root), available_now)


def read_staged_loans(spark: SparkSession, table_root: str) -> DataFrame:
    """Current staged row of every loan: its latest-ingested line."""
    lines = spark.read.parquet(table_root).select(*STAGED_COLUMNS)
    return materialize_latest(lines, ["loan_id"], "ingested_at").select(*STAGED_COLUMNS)


# --- state-month reject counts ----------------------------------------------------


def stream_state_monthly_rejects(
    raw_lines: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    name: str = "rejects",
) -> StreamingQuery:
    """Maintain reject counts per state and month from arriving rejected
    lines.  The running counts live in Spark's state store (checkpointed);
    each micro-batch appends the groups it changed.

    ``name`` tells apart the streams that share a table: their counts add up.
    A stream that starts anew under its old name, with an empty checkpoint,
    counts from 0 and replaces what it had counted before.
    """
    spark = raw_lines.sparkSession
    counts = L.state_monthly_rejects(L.stage_rejected(raw_lines))
    placed = lambda rows, run, epoch_id: rows.withColumns(
        {"stream": F.lit(name), "run": F.lit(run), "epoch": F.lit(epoch_id).cast("long")}
    )
    _append_to(placed(counts, 0, 0), table_root)
    run = spark.read.parquet(table_root).filter(F.col("stream") == name).agg(F.max("run")).first()[0] or 0
    # A checkpoint without a planned batch is new, and so is the run.
    run += not child_dirs(spark, checkpoint)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        placed(batch, run, epoch_id).write.mode("append").parquet(table_root)

    return _start(counts, checkpoint, publish, available_now, "update")


def read_state_monthly_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    """Rejects of every state and month, added up over the streams: each one's
    last published count in its last run."""
    published = spark.read.parquet(table_root)
    last_runs = published.groupBy("stream").agg(F.max("run").alias("run"))
    count = L.STATE_MONTH_COLUMNS[-1]
    groups = [c for c in L.STATE_MONTH_COLUMNS if c != count]
    return (
        published.join(F.broadcast(last_runs), ["stream", "run"])
        .groupBy("stream", *groups)
        .agg(F.max_by(count, "epoch").alias(count))
        .groupBy(*groups)
        .agg(F.sum(count).alias(count))
        .select(*L.STATE_MONTH_COLUMNS)
    )


# --- loan snapshot -------------------------------------------------------------------


def stream_loan_snapshot(
    raw_lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Fold arriving accepted lines, as loan feature rows inside the
    materialized range, into the online loan snapshot."""
    features = L.loan_features(L.stage_accepted(raw_lines, ("ingested_at",)), ("ingested_at",))
    in_range = features.filter(
        F.col("event_timestamp").between(F.lit(L.SNAPSHOT_START), F.lit(L.SNAPSHOT_END))
    )
    return _start(in_range, checkpoint, _append_to(in_range, table_root), available_now)


def read_loan_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    """Current snapshot: newest feature row per loan, latest load on ties."""
    newest = materialize_latest(
        spark.read.parquet(table_root), ["loan_id"], "event_timestamp", tie_break=["ingested_at"]
    )
    return newest.select(*L.LOAN_FEATURE_COLUMNS)


# --- feature lookups ------------------------------------------------------------------


LOOKUP_KEYS_BROADCAST_ROWS = 1_000_000


def answer_requests(
    batch: DataFrame, loan_snapshot: DataFrame, state_snapshot: DataFrame
) -> DataFrame:
    """Answer one batch of requests from the snapshots.

    The batch's distinct loan ids (bounded by the micro-batch size, and
    checked) are broadcast into a semi-join, so the loan snapshot is only
    scanned, never shuffled, and just the matching rows meet the batch.
    """
    keys = batch.select("loan_id").filter(F.col("loan_id").isNotNull()).distinct()
    matched = loan_snapshot.join(
        checked_broadcast(keys, LOOKUP_KEYS_BROADCAST_ROWS), "loan_id", "left_semi"
    )
    return L.lookup_online(
        batch, matched, state_snapshot, ["loan_amount", "fico_band"]
    ).select(*L.LOOKUP_COLUMNS)


def stream_feature_lookups(
    requests: DataFrame,
    loan_snapshot: DataFrame,
    state_snapshot: DataFrame,
    results_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer arriving requests from fixed snapshots and append the answers
    to a results table at ``results_path``.  Each micro-batch's answers are
    written as its own partition, and a batch Spark replays after a restart
    is skipped once committed, so every request is answered exactly once;
    read the table with ``read_feature_lookups``.  Batches are named after
    the checkpoint too, so several streams may share the results table."""
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    no_requests = requests.sparkSession.createDataFrame([], requests.schema)
    answer_schema = answer_requests(no_requests, loan_snapshot, state_snapshot).schema
    no_answers = requests.sparkSession.createDataFrame([], answer_schema)
    no_answers.write.mode("append").parquet(f"{results_path}/{EPOCH}=none")

    def answer(batch: DataFrame, epoch_id: int) -> None:
        write_batch_once(
            answer_requests(batch, loan_snapshot, state_snapshot),
            results_path, EPOCH, f"s{stream_id}-{epoch_id:012d}",
        )

    return _start(requests, checkpoint, answer, available_now)


def read_feature_lookups(spark: SparkSession, results_path: str) -> DataFrame:
    """All answers written so far."""
    return spark.read.parquet(results_path).select(*L.LOOKUP_COLUMNS)
