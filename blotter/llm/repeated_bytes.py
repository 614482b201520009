"""Exact substring deduplication using a suffix array built by prefix-free parsing.

A byte window is a duplicate if its suffix shares a prefix of that length with an adjacent entry in
the corpus's suffix array. The suffix array is built per bucket, and only for candidate regions:

1. Parse the corpus into phrases and count them. A window containing a unique phrase cannot be a
   duplicate, so only the highly repetitive part of the corpus remains.
2. Key each remaining window by its minimizer (minimum substring hash), so identical windows share
   a key. Adjacent windows usually do too, and are shuffled as one excerpt. Identical excerpts are
   pre-aggregated before the shuffle, and excerpts of remaining hot keys are split into single windows.
3. In each bucket of keys, combine the suffix arrays of the dictionary and the parse to sort the
   suffixes, then compare adjacent suffixes byte by byte.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import arrays
from blotter.llm.blocks import Block, BlockedCorpus
from blotter.llm.count_min import CountMinSketch, estimate_block_counts
from blotter.llm.prefix_free import (
    MEAN_PHRASE_BYTES,
    TRIGGER_BYTES,
    PrefixFreeParse,
    rolling_hashes,
    suffix_order,
)
from blotter.llm.spans import SPANS_TYPE, Spans
from blotter.operators.bounded import broadcast_if_small
from blotter.storage import UniqueDirectory

_BUCKET_BYTES = 1024 * 1024
_EXCERPT_WINDOWS = 4096
_KEY_BYTES = 32
_COMPARE_BATCH_SIZE = 2048


def remove_repeated_bytes(
    docs: DataFrame, width: int = 400, crowded: int = 2000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Windows never cross
    document boundaries. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed ``spans``
    and ``kept_bytes``, which may contain partial characters. Keys with more than ``crowded``
    excerpts are split to mitigate skew, which does not affect the result.

    Null text is treated as empty. Each row is a separate document, even with a null or duplicate
    id, so duplicate rows match each other. Other columns are ignored.
    """
    if width < _KEY_BYTES:
        raise ValueError(f"repeats must have {_KEY_BYTES} bytes at least")
    staging_dir = UniqueDirectory(docs.sparkSession, "suffixes")
    corpus = BlockedCorpus.store(docs, staging_dir)
    sketch = CountMinSketch.sized_for(2 * corpus.n_bytes // MEAN_PHRASE_BYTES)
    with UniqueDirectory(docs.sparkSession, "excerpts") as temp_dir:
        excerpts = corpus.deliver(
            estimate_block_counts(
                sketch, corpus, lambda block: _complete_phrases(block)[0]
            ),
            lambda block, sketch_counts: _candidate_excerpts(
                block, sketch_counts, sketch, width
            ),
            "key long, block long, start long, excerpt binary",
        )
        repeats = staging_dir.store(
            _find_repeated_spans(excerpts, temp_dir, width, crowded)
        )
    return corpus.deliver(
        repeats,
        _remove_spans,
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary",
    )


def _find_repeated_spans(
    excerpts: DataFrame, temp_dir: UniqueDirectory, width: int, crowded: int
) -> DataFrame:
    """Return the repeated spans in the excerpts as ``block``, ``start`` and ``end``."""
    digest = F.unhex(F.md5("excerpt"))
    excerpts = temp_dir.store(excerpts.withColumn("digest", digest))
    distinct_excerpts = temp_dir.store(
        excerpts.groupBy("key", "digest", "excerpt")
        .agg(F.count("*").alias("copies"))
        .withColumn("n_bytes", F.length("excerpt"))
    )
    is_hot_key = F.count("*") > crowded
    n_windows = F.sum(F.col("n_bytes") - width + 1)
    bytes_per_key = F.when(is_hot_key, width * n_windows).otherwise(F.sum("n_bytes"))
    key_stats = temp_dir.store(
        distinct_excerpts.groupBy("key").agg(
            is_hot_key.alias("crowded"), bytes_per_key.alias("load")
        )
    )
    ((total_bytes,),) = key_stats.agg(F.sum("load")).collect()
    hot_keys = broadcast_if_small(key_stats.filter("crowded").select("key"))

    hot_windows = (
        distinct_excerpts.join(hot_keys, "key", "left_semi")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - width)))
        .withColumn("excerpt", F.substring("excerpt", F.col("shift") + 1, width))
        .select(
            F.col("digest").alias("whole"),
            "shift",
            digest.alias("digest"),
            "excerpt",
            "copies",
        )
    )
    distinct_windows = (
        hot_windows.groupBy("digest", "excerpt")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("key", F.xxhash64("digest"))
    )
    bucket = F.pmod(F.xxhash64("key"), F.lit(2 + (total_bytes or 0) // _BUCKET_BYTES))
    repeats = temp_dir.store(
        distinct_excerpts.join(hot_keys, "key", "left_anti")
        .drop("n_bytes")
        .unionByName(distinct_windows)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(
            lambda group: _find_bucket_repeats(group, width),
            "digest binary, first long, stop long",
        )
    )
    hot_repeats = hot_windows.join(repeats, "digest", "left_semi").select(
        "whole", "shift", F.col("shift") + width
    )
    return excerpts.join(repeats.union(hot_repeats), "digest").select(
        "block",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("stop")).alias("end"),
    )


def _complete_phrases(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, starts and ends of a block's phrases bounded by two triggers."""
    data, offsets = arrays.flat_bytes(block.texts)
    hashes = rolling_hashes(data)
    parse = PrefixFreeParse.of(hashes, offsets)
    is_complete = parse.is_whole()
    return (
        np.add.reduceat(hashes, parse.starts)[is_complete],
        parse.starts[is_complete],
        parse.ends[is_complete],
    )


def _candidate_excerpts(
    block: Block, sketch_counts: pa.Table, sketch: CountMinSketch, width: int
) -> pa.Table:
    """Split regions with no unique phrase into runs of windows that share a key."""
    data, offsets = arrays.flat_bytes(block.texts)
    phrase_hashes, starts, ends = _complete_phrases(block)
    is_unique = sketch.estimates(phrase_hashes, sketch_counts) == 1
    region_starts = np.sort(np.concatenate([offsets[:-1], starts[is_unique] + 1]))
    lengths = (
        np.sort(np.concatenate([offsets[1:], ends[is_unique] - 1])) - region_starts
    )
    # Adjacent regions overlap inside a phrase; assign shared windows to the later region only.
    lengths[:-1] = np.minimum(lengths[:-1], np.diff(region_starts) + width - 1)
    region_starts = region_starts[lengths >= width]
    lengths = lengths[lengths >= width]

    keys = _window_keys(data[arrays.concat_ranges(region_starts, lengths)], width)
    keys = keys[arrays.window_starts(arrays.lengths_to_offsets(lengths), width)]
    positions = arrays.concat_ranges(region_starts, lengths - width + 1)
    is_run_start = arrays.run_start_mask(keys)
    is_run_start[arrays.lengths_to_offsets(lengths - width + 1)[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    n_chunks = -(-np.diff(run_starts, append=len(keys)) // _EXCERPT_WINDOWS)
    run_starts = np.repeat(
        run_starts, n_chunks
    ) + _EXCERPT_WINDOWS * arrays.concat_ranges(0 * n_chunks, n_chunks)
    excerpt_starts = positions[run_starts]
    excerpt_ends = excerpt_starts + np.diff(run_starts, append=len(keys)) + width - 1
    return pa.table(
        {
            "key": keys[run_starts].view(np.int64),
            "block": np.full(len(run_starts), block.number),
            "start": excerpt_starts,
            "excerpt": pa.array(
                [
                    data[start:end].tobytes()
                    for start, end in zip(excerpt_starts, excerpt_ends)
                ],
                pa.binary(),
            ),
        }
    )


def _window_keys(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash of its ``_KEY_BYTES``-byte substrings."""
    keys = arrays.window_hashes(rolling_hashes(data), _KEY_BYTES - TRIGGER_BYTES + 1)
    for step in arrays.doubling_steps(width - _KEY_BYTES + 1):
        keys = np.minimum(keys[:-step], keys[step:])
    return keys


def _find_bucket_repeats(bucket: pa.Table, width: int) -> pa.Table:
    """Return the repeated spans of each distinct excerpt in a bucket."""
    data, offsets = arrays.flat_bytes(bucket["excerpt"].combine_chunks())
    keys = bucket["key"].to_numpy()
    is_duplicate = bucket["copies"].to_numpy() > 1
    # Duplicate excerpts repeat in full, so sort them only if a unique excerpt shares their key.
    needs_sort = np.isin(keys, keys[~is_duplicate])
    lengths = np.diff(offsets)[needs_sort]
    positions = arrays.concat_ranges(offsets[:-1][needs_sort], lengths)
    starts = positions[
        _repeated_windows(data[positions], arrays.lengths_to_offsets(lengths), width)
    ]
    spans = Spans.merged(
        np.concatenate([starts, offsets[:-1][is_duplicate]]),
        np.concatenate([starts + width, offsets[1:][is_duplicate]]),
        offsets,
    ).by_document()
    span_starts, span_ends = spans.values.flatten()
    digests = bucket["digest"].take(spans.value_parent_indices())
    return pa.table({"digest": digests, "first": span_starts, "stop": span_ends})


def _repeated_windows(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of windows that equal an adjacent window in suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    order = suffix_order(data, offsets, arrays.window_starts(offsets, width))
    windows = sliding_window_view(data, width)
    equals_next = np.zeros(len(order), bool)
    for start in range(0, len(order), _COMPARE_BATCH_SIZE):
        batch = windows[order[start : start + _COMPARE_BATCH_SIZE + 1]]
        equals_next[start : start + len(batch) - 1] = (batch[1:] == batch[:-1]).all(
            axis=1
        )
    return order[equals_next | np.roll(equals_next, 1)]


def _remove_spans(block: Block, repeats: pa.Table) -> pa.Table:
    data, offsets = arrays.flat_bytes(block.texts)
    removed_spans = Spans.merged(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), offsets
    )
    keep_mask, kept_offsets = removed_spans.remainder()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "spans": removed_spans.by_document(),
            "kept_bytes": arrays.to_binary_array(data[keep_mask], kept_offsets),
        }
    )
