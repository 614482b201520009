"""Word n-gram deduplication with a count-min sketch prefilter.

The first pass adds all windows of consecutive words to the sketch. The second groups windows with
an estimated count of at least two by their 128-bit digest; the sketch never underestimates, so
there are no false negatives. The third removes the duplicates. The text itself is never shuffled,
and digests are deduplicated within each block before the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.llm import arrays
from blotter.llm.blocks import Block, BlockedCorpus
from blotter.llm.count_min import CountMinSketch, group_by_shard, estimate_block_counts
from blotter.llm.spans import SPANS_TYPE, Spans
from blotter.llm.words import split_words, word_hashes
from blotter.storage import UniqueDirectory


def remove_repeated_windows(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once.

    All occurrences are removed, including the first and any within the same document. Returns
    ``doc_id``, ``n_words``, ``n_removed``, the merged removed ``spans`` as word indices, and
    ``kept_text``, the remaining words joined by single spaces.

    Null text has no words, and nothing is removed from text shorter than a window. Each row is a
    separate document, even with a null or duplicate id, so duplicate rows match each other. Other
    columns are ignored.
    """
    if width < 1:
        raise ValueError("a window needs a word")
    staging_dir = UniqueDirectory(docs.sparkSession, "windows")
    corpus = BlockedCorpus.store(docs, staging_dir)
    sketch = CountMinSketch.sized_for(corpus.n_words)
    estimates = estimate_block_counts(
        sketch, corpus, lambda block: _hash_windows(block, width, halves=1)[1][0]
    )
    candidates = corpus.deliver(
        staging_dir.store(estimates),
        lambda block, sketch_counts: _candidate_windows(
            block, sketch_counts, sketch, width
        ),
        "shard long, block long, starts binary, digests binary",
    )
    repeats = group_by_shard(sketch, candidates).applyInArrow(
        _verify_candidates, "block long, starts binary"
    )
    return corpus.deliver(
        staging_dir.store(repeats),
        lambda block, block_repeats: _remove_spans(block, block_repeats, width),
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string",
    )


def _hash_windows(
    block: Block, width: int, halves: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each window's starting word index and one or both 64-bit halves of its digest."""
    words, offsets = split_words(block.texts)
    starts = arrays.window_starts(offsets, width)
    hashes = word_hashes(words)[:halves]
    return starts, [arrays.window_hashes(half, width)[starts] for half in hashes]


def _candidate_windows(
    block: Block, sketch_counts: pa.Table, sketch: CountMinSketch, width: int
) -> pa.Table:
    """Return the block's distinct candidate duplicates, grouped by shard.

    The final row has no digests and lists windows already known to repeat within the block.
    """
    starts, halves = _hash_windows(block, width, halves=2)
    is_candidate = sketch.estimates(halves[0], sketch_counts) > 1
    starts = starts[is_candidate].astype(np.uint32)
    digests = np.column_stack([half[is_candidate] for half in halves])
    is_first, is_duplicate = _duplicate_masks(digests)
    distinct_indices = np.flatnonzero(is_first)
    shard_ids = (digests[distinct_indices, 1] % np.uint64(sketch.shards)).astype(
        np.int64
    )
    distinct_indices = distinct_indices[np.argsort(shard_ids, kind="stable")]
    shards, offsets = arrays.find_runs(np.sort(shard_ids))
    starts = np.concatenate([starts[distinct_indices], starts[is_duplicate]])
    return pa.table(
        {
            "shard": np.append(shards, hash((block.number,)) % sketch.shards),
            "block": np.full(len(offsets), block.number),
            "starts": arrays.to_binary_array(starts, np.append(offsets, len(starts))),
            "digests": arrays.to_binary_array(
                digests[distinct_indices].ravel(),
                2 * np.append(offsets, len(distinct_indices)),
            ),
        }
    )


def _duplicate_masks(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over 16-byte digests: first occurrences, and values that occur repeatedly."""
    values = arrays.to_binary_array(digests.ravel(), np.arange(0, digests.size + 1, 2))
    codes = values.dictionary_encode().indices.to_numpy()
    return (
        arrays.run_start_mask(np.maximum.accumulate(codes)),
        np.bincount(codes)[codes] > 1,
    )


def _verify_candidates(suspects: pa.Table) -> pa.Table:
    """Drop false positives and return the start indices of confirmed duplicate windows."""
    needs_check = pc.binary_length(suspects["digests"]).to_numpy() > 0
    local_repeats = suspects.filter(~needs_check)
    unverified = suspects.filter(needs_check)
    digests, _ = arrays.from_binary_array(
        unverified["digests"].combine_chunks(), np.uint64
    )
    starts, offsets = arrays.from_binary_array(
        unverified["starts"].combine_chunks(), np.uint32
    )
    _, is_duplicate = _duplicate_masks(digests)
    verified_starts = arrays.to_binary_array(
        starts[is_duplicate], arrays.lengths_to_offsets(is_duplicate)[offsets]
    )
    verified = pa.table({"block": unverified["block"], "starts": verified_starts})
    return pa.concat_tables(
        [verified, local_repeats.select(["block", "starts"]).cast(verified.schema)]
    )


def _remove_spans(block: Block, repeats: pa.Table, width: int) -> pa.Table:
    words, offsets = split_words(block.texts)
    starts = arrays.from_binary_array(repeats["starts"].combine_chunks(), np.uint32)[
        0
    ].astype(np.int64)
    removed_spans = Spans.merged(starts, starts + width, offsets)
    keep_mask, kept_offsets = removed_spans.remainder()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "spans": removed_spans.by_document(),
            "kept_text": pc.binary_join(
                arrays.to_list_array(words.filter(keep_mask), kept_offsets), " "
            ),
        }
    )
