"""Document packing into training sequences that each hold a target mixture of sources.

Each source is a queue of its documents' tokens, with documents shuffled by hash. Deficit
round-robin interleaves the queues into one stream, which is split into fixed-size windows. Only the
last window may be partial.

Texts are tokenized once. A document's offset in its queue is a two-level prefix sum, so even a very
large source is distributed across all tasks, and the result is independent of input partitioning.

Every task holds the schedule for the largest sources in memory. The remaining sources are first
merged into one *pooled* queue by a second, DataFrame-based level of deficit round-robin, which
scales to any number of sources.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import arrays
from blotter.llm.round_robin import RoundRobin
from blotter.llm.tokenizing import token_ids
from blotter.operators.bounded import materialize_for_join
from blotter.session import get_shuffle_partitions
from blotter.storage import UniqueDirectory

_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shares: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Pack documents, each terminated by ``end_id``, into sequences of ``window`` tokens.

    Returns one row per document piece, with its ``doc_id``, ``source`` and ``doc_tokens``, its
    ``start`` in the document and its ``length``, its ``sequence_id`` and ``offset`` in that
    sequence, and its ``token_ids`` as little-endian uint32. Every token is in exactly one piece.

    ``shares`` maps sources to target proportions; the ``None`` key covers all unlisted sources
    combined. An exhausted source's share is redistributed to the rest, and sources without a share
    wait until the others are exhausted. By default each source gets its share of the corpus, which
    every window can satisfy. This holds for any number of sources: ``max_queues`` only limits how
    many are scheduled in a task's memory.

    Null text is treated as empty, and a null source as unlisted. Every row is packed, even with a
    null or duplicate id. Other columns are ignored, and empty input produces no pieces.
    """
    if window < 1 or any(share <= 0 for share in (shares or {}).values()):
        raise ValueError("the window and all shares must be positive")
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text("utf-8"))
    id_dtype = np.dtype(
        "<u2" if max(tokenizer.get_vocab_size(), end_id) < 2**16 else "<u4"
    )
    source = F.col("source").cast("string")
    tokenized = UniqueDirectory(spark, "tokens").store(
        docs.select(
            F.col("doc_id").cast("long"),
            source,
            F.xxhash64("doc_id", source, "text").alias("draw"),
            token_ids(spark, tokenizer, end_id, id_dtype).alias("ids"),
        ).withColumn("doc_tokens", (F.length("ids") / id_dtype.itemsize).cast("long"))
    )

    source_names = (
        sorted(shares.keys() - {None})
        if shares
        else _largest_sources(tokenized, max_queues)
    )
    queue_index = F.array_position(
        F.lit(source_names).cast("array<string>"), F.col("source")
    )
    queued = tokenized.withColumns(
        {"queue": F.coalesce(queue_index, F.lit(0)), "tokens": F.col("doc_tokens")}
    )
    tokens_by_queue = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    queue_lengths = [
        tokens_by_queue.get(queue, 0) for queue in range(len(source_names) + 1)
    ]
    weights = (
        [shares.get(name, 0) for name in (None, *source_names)]
        if shares
        else queue_lengths
    )
    schedule = RoundRobin.sharing(window, queue_lengths, weights)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slices_by_size(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], schedule, window, id_dtype)

    has_pool = not shares and len(source_names) == max_queues and queue_lengths[0] > 0
    is_pooled = F.lit(has_pool) & (F.col("queue") == 0)
    with_offsets = _with_shuffled_offsets(queued.filter(~is_pooled)).withColumn(
        "skipped", F.lit(0)
    )
    if has_pool:
        pooled_chunks = _interleave_pooled_sources(
            queued.filter(is_pooled), window, sum(queue_lengths), id_dtype
        )
        with_offsets = with_offsets.unionByName(
            pooled_chunks.select(with_offsets.columns)
        )
    return with_offsets.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, padding ``token_ids`` to ``window``.

    ``n_tokens`` is the token count before padding, and ``piece_offsets`` marks the boundaries at
    which attention must be reset.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("token_ids"),
    )


def _largest_sources(tokenized: DataFrame, limit: int) -> list[str]:
    sizes = (
        tokenized.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("n"))
    )
    return [
        source
        for source, _ in sizes.orderBy(F.desc("n"), "source").limit(limit).collect()
    ]


def _with_shuffled_offsets(queued: DataFrame) -> DataFrame:
    """Add ``ahead``, each document's token offset in its hash-ordered queue."""
    bucket_bits = get_shuffle_partitions(queued.sparkSession).bit_length() + 1
    return _with_queue_offsets(queued, F.shiftright("draw", 64 - bucket_bits), ["draw"])


def _interleave_pooled_sources(
    pooled: DataFrame, window: int, total_tokens: int, id_dtype: np.dtype
) -> DataFrame:
    """Split documents at round-robin turn boundaries and order the chunks by turn in queue 0.

    A chunk holds ``tokens`` ids, at offset ``skipped`` in its document and ``ahead`` in the queue.
    Quanta and deficits are in units of ``1 / total_tokens`` of a token. Each deficit starts at a
    hash-derived fraction; otherwise, sources with less than one token per round would all emit in
    the same rounds.
    """
    # Wrap the source in a struct to make the join key null-safe.
    pooled = pooled.withColumn("queue", F.struct("source"))
    quanta = pooled.groupBy("queue").agg((F.sum("tokens") * window).alias("quantum"))
    docs = _with_shuffled_offsets(pooled).join(materialize_for_join(quanta), "queue")
    initial_deficit = F.pmod(F.xxhash64("source"), F.lit(total_tokens))

    def get_turn(token_offset: Column, quantum: Column) -> Column:
        required_credit = (token_offset + 1).cast(
            "decimal(19)"
        ) * total_tokens - initial_deficit
        return F.call_function("div", required_credit - 1, quantum)

    def count_tokens_before(turn: Column, quantum: Column) -> Column:
        return F.call_function(
            "div",
            turn.cast("decimal(19)") * quantum + initial_deficit,
            F.lit(total_tokens),
        )

    # Clamp the quantum to at least one token, which gives the same splits without idle turns.
    clamped_quantum = F.greatest("quantum", F.lit(total_tokens))
    doc_start = F.col("ahead")
    doc_end = F.col("ahead") + F.col("tokens")
    step = F.col("step")
    steps = F.explode(
        F.sequence(
            get_turn(doc_start, clamped_quantum), get_turn(doc_end - 1, clamped_quantum)
        )
    )
    bounds = {
        "first": F.greatest(count_tokens_before(step, clamped_quantum), doc_start),
        "stop": F.least(count_tokens_before(step + 1, clamped_quantum), doc_end),
    }
    chunk_offset = F.col("first") - doc_start
    chunk_length = F.col("stop") - F.col("first")
    chunk_columns = {
        "queue": F.lit(0),
        "turn": get_turn(F.col("first"), F.col("quantum")),
        "skipped": chunk_offset,
        "tokens": chunk_length,
        "ids": F.substring(
            "ids",
            chunk_offset * id_dtype.itemsize + 1,
            chunk_length * id_dtype.itemsize,
        ),
    }
    chunks = (
        docs.withColumn("step", steps).withColumns(bounds).withColumns(chunk_columns)
    )
    turns_per_bucket = (
        total_tokens // (4 * window * get_shuffle_partitions(pooled.sparkSession)) + 1
    )
    bucket = F.floor(F.col("turn") / turns_per_bucket)
    return _with_queue_offsets(chunks, bucket, ["turn", "source", "first"])


def _with_queue_offsets(
    queued: DataFrame, bucket: Column, sort_columns: list[str]
) -> DataFrame:
    """Set ``ahead`` to each row's token offset in its queue, by bucket then ``sort_columns``."""
    queued = queued.drop("ahead").withColumn("section", bucket)

    def sum_preceding_tokens(partition_by: list[str], order_by: list[str]) -> Column:
        running_window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("tokens").over(running_window) - F.col("tokens")

    bucket_offsets = (
        queued.groupBy("queue", "section")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            "queue",
            "section",
            sum_preceding_tokens(["queue"], ["section"]).alias("ahead"),
        )
    )
    return queued.join(
        materialize_for_join(bucket_offsets), ["queue", "section"]
    ).withColumn(
        "ahead",
        F.col("ahead") + sum_preceding_tokens(["queue", "section"], sort_columns),
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobin, window: int, id_dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents into chunks at turn boundaries, then into pieces at window boundaries."""
    queue, queue_offset, num_tokens = (
        docs[name].to_numpy() for name in ("queue", "ahead", "tokens")
    )
    doc_offset = docs["skipped"].to_numpy()
    active_schedule = schedule.without_idle_turns()
    doc_idx, turn = _expand_ranges(
        active_schedule.turn_of(queue, queue_offset),
        active_schedule.turn_of(queue, queue_offset + num_tokens - 1),
    )
    chunk_start = np.maximum(
        active_schedule.sent_before(queue[doc_idx], turn), queue_offset[doc_idx]
    )
    chunk_end = np.minimum(
        active_schedule.sent_before(queue[doc_idx], turn + 1),
        (queue_offset + num_tokens)[doc_idx],
    )
    stream_start = schedule.output_place(queue[doc_idx], chunk_start)
    stream_end = stream_start + chunk_end - chunk_start

    chunk_idx, sequence_id = _expand_ranges(
        stream_start // window, (stream_end - 1) // window
    )
    piece_start = np.maximum(stream_start[chunk_idx], sequence_id * window)
    length = np.minimum(stream_end[chunk_idx], (sequence_id + 1) * window) - piece_start
    ids, _ = arrays.from_binary_array(docs["ids"], id_dtype)
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx[chunk_idx])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": (
                doc_offset[doc_idx] + chunk_start - queue_offset[doc_idx] - stream_start
            )[chunk_idx]
            + piece_start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": piece_start - sequence_id * window,
            "token_ids": arrays.to_binary_array(
                ids.astype("<u4"), arrays.lengths_to_offsets(length)
            ),
        }
    )


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ``[first, last]`` ranges into arrays of range indexes and values."""
    counts = np.maximum(last - first + 1, 0)
    return np.repeat(np.arange(len(first)), counts), arrays.concat_ranges(first, counts)
