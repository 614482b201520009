"""Near-duplicate grouping by an exact Jaccard join on word shingles, using count-vector R-trees.

Shingles are counted across the corpus and sorted by ascending frequency. Two similar sets must
share one of their leading shingles, their *prefix*, so sets whose prefix shingles are all unique
are filtered out. Identical sets are deduplicated. The rest are partitioned into *pages* of bounded
size, co-located with sets that share a prefix shingle, and each page is indexed by an R-tree. Sets
then probe pages in two passes:

1. Each set probes its home page and the first page of its hub, which connects nearly all groups.
2. A set that is still outside the dominant group for one of its prefix shingles probes the other
   pages containing that shingle.

A very large group of near-duplicates therefore costs about two probes per member, and no link is
missed. Pairs that pass the tree's bound are verified on their 64-bit shingle hashes unless they are
already connected, so each task emits only a spanning forest.

To count links, a set also probes every page containing one of its prefix shingles. Each matching
set has one home page, so it is counted exactly once, and a task emits only one sum per probe.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from blotter.llm import arrays
from blotter.llm.blocks import Block, BlockedCorpus
from blotter.llm.corpus import document_key
from blotter.llm.count_min import CountMinSketch, estimate_block_counts
from blotter.llm.count_tree import Box, CountVectors, is_similar
from blotter.llm.words import split_words, word_hashes
from blotter.operators.bounded import broadcast_if_small
from blotter.operators.components import connected_components
from blotter.storage import UniqueDirectory

# Each set uses one slot of page capacity, plus one more per this many shingles.
_SHINGLES_PER_DIMENSION = 2000


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    page_size: int = 400,
    count_links: bool = False,
) -> DataFrame:
    """Group documents transitively linked by a Jaccard similarity of at least ``threshold``.

    Documents are compared on their distinct shingles after ASCII lowercasing. A text shorter than
    ``shingle_words`` words is a single shingle. Each output row has ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id in its group. ``count_links`` adds ``n_links``, the exact
    number of other rows whose similarity to it meets the threshold. Identical sets are counted at
    no extra cost, but every link between distinct sets must be verified.

    A text that is null or has no words matches nothing. Every row is a separate document, even with
    a null or duplicate id. A group with only null ids has a null ``component_id``. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    with UniqueDirectory(spark, "shingles") as work_dir:
        corpus = BlockedCorpus.store(docs, work_dir)
        rows = _assign_groups(
            corpus, work_dir, threshold, shingle_words, page_size, count_links
        )
        component_ids = work_dir.store(
            rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        )
        columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            *(["n_links"] if count_links else []),
        ]
        return UniqueDirectory(spark, "groups").store(
            rows.join(component_ids, "group").select(columns)
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    page_size: int = 400,
) -> DataFrame:
    """Keep one row, with all its columns, from each :func:`group_near_duplicates` group.

    The row with the smallest id is kept, with nulls last. Ties are broken by a digest of the text,
    and arbitrarily among exact duplicates.
    """
    spark = docs.sparkSession
    with UniqueDirectory(spark, "shingles") as work_dir:
        corpus = BlockedCorpus.store(docs, work_dir)
        rows = _assign_groups(
            corpus, work_dir, threshold, shingle_words, page_size
        ).filter("may_link")
        rows = work_dir.store(
            rows.join(corpus.table.select("row", document_key().alias("key")), "row")
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
        survivors = work_dir.store(
            rows.groupBy("group").agg(F.min(sort_key)["key"].alias("winner"))
        )
        decisions = UniqueDirectory(spark, "fates").store(
            rows.join(survivors, "group")
            .groupBy("key", (F.col("key") == F.col("winner")).alias("stays"))
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
        )
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    unaffected_docs = keyed_docs.join(
        broadcast_if_small(decisions.select("key")), "key", "left_anti"
    )
    survivors = broadcast_if_small(decisions.filter("stays").select("key"))
    exact_duplicates = keyed_docs.join(survivors, "key", "left_semi")
    return unaffected_docs.union(exact_duplicates.dropDuplicates(["key"])).select(
        "document.*"
    )


def _assign_groups(
    corpus: BlockedCorpus,
    work_dir: UniqueDirectory,
    min_similarity: float,
    shingle_words: int,
    page_size: int,
    count_links: bool = False,
) -> DataFrame:
    """Return every ``row`` with its ``doc_id``, ``n_shingles`` and assigned ``group`` id."""
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    sketch = CountMinSketch.sized_for(corpus.n_words)
    profiles = work_dir.store(
        corpus.deliver(
            estimate_block_counts(
                sketch, corpus, lambda block: _shingle_sets(block, shingle_words)[0]
            ),
            lambda block, estimates: _build_set_profiles(
                block, estimates, sketch, shingle_words, threshold
            ),
            "row long, doc_id long, size long, digest binary, "
            "n_shared long, shared binary, prefix array<long>",
        )
    )
    candidates = profiles.filter(F.col("digest").isNotNull())
    representatives = work_dir.store(
        candidates.groupBy("digest").agg(F.min("row").alias("node"))
    )
    sets = candidates.withColumnRenamed("row", "node")
    paged_join = _PagedJoin(
        sets, representatives.select("node"), work_dir, threshold, page_size
    )
    join_results = representatives.join(paged_join.components(), "node", "left")
    columns = [
        "row",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("digest").isNotNull().alias("may_link"),
        F.coalesce("label", "node", "row").alias("group"),
    ]
    if count_links:
        counts = candidates.groupBy("digest").agg(F.count("*").alias("copies"))
        copy_counts = work_dir.store(
            representatives.join(counts, "digest").drop("digest")
        )
        join_results = join_results.join(paged_join.link_counts(copy_counts), "node")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    singletons = profiles.filter(F.col("digest").isNull())
    rows = candidates.join(join_results, "digest").unionByName(
        singletons, allowMissingColumns=True
    )
    return work_dir.store(rows.select(columns))


class _PagedJoin:
    """A similarity self-join over the distinct candidate sets, keyed by ``node``."""

    def __init__(
        self,
        sets: DataFrame,
        nodes: DataFrame,
        work_dir: UniqueDirectory,
        threshold: Fraction,
        size: int,
    ):
        self._sets = sets
        self._work = work_dir
        self._threshold = threshold
        self._page_size = size
        entries = (
            sets.join(broadcast_if_small(nodes), "node")
            .select(
                "node",
                "size",
                "n_shared",
                F.posexplode("prefix").alias("place", "token"),
            )
            .select(
                "node",
                "size",
                "token",
                (F.col("n_shared") - F.col("place")).alias("rest"),
            )
        )
        hubs = entries.groupBy("token").agg(
            F.min("node").alias("hub"), F.count("*").alias("sets")
        )
        self._entries = work_dir.store(
            entries.join(work_dir.store(hubs.filter("sets > 1")), "token")
        )
        members = self._entries.groupBy("node", "size").agg(F.min("hub").alias("hub"))
        self._homes = work_dir.store(
            self._in_parts(members, "hub")[0].select(
                "node",
                "size",
                F.xxhash64("hub", "part").alias("page"),
                F.xxhash64("hub", F.lit(0).cast("long")).alias("first_page"),
                F.col("node").alias("label"),
            )
        )

    def components(self) -> DataFrame:
        """Return each ``node`` with the ``label`` of its connected component."""
        initial_pages = F.explode(F.array_distinct(F.array("page", "first_page")))
        assignments = self._after(
            self._homes.withColumn("page", initial_pages), self._homes
        )
        return self._after(self._visits_of_stragglers(assignments), assignments).select(
            "node", "label"
        )

    def link_counts(self, copy_counts: DataFrame) -> DataFrame:
        """Compute the per-row ``n_links`` for each ``node``, given its number of ``copies``."""
        assignments = self._homes.join(copy_counts, "node")
        entries = self._work.store(self._entries.join(assignments.drop("size"), "node"))
        threshold = self._threshold
        page_groups = self._meetings(
            self._visits(entries, entries, "copies"), assignments, "copies"
        )
        near_matches = page_groups.applyInArrow(
            lambda page: _count_matches(page, threshold), "node long, n_links long"
        )
        exact_matches = copy_counts.select("node", F.col("copies") - 1)
        return (
            near_matches.union(exact_matches)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )

    def _in_parts(self, members: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Salt rows into page-sized parts; return the salted rows and each key's part count."""
        members = self._work.store(members)
        slots = F.sum(1 + F.col("size") / _SHINGLES_PER_DIMENSION)
        part_counts = self._work.store(
            members.groupBy(key).agg(F.ceil(slots / self._page_size).alias("parts"))
        )
        salt = F.pmod(F.xxhash64("node"), "parts")
        return members.join(part_counts, key).withColumn("part", salt), part_counts

    def _visits_of_stragglers(self, assignments: DataFrame) -> DataFrame:
        entries = self._work.store(self._entries.join(assignments.drop("size"), "node"))
        multi_label_tokens = self._work.store(
            entries.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(F.max_by("label", "count").alias("main"), F.count("*").alias("labels"))
            .filter("labels > 1")
        )
        entries = entries.join(multi_label_tokens, "token")
        probes = self._visits(
            entries.filter(F.col("label") != F.col("main")), entries, "label"
        )
        return probes.filter(F.col("page") != F.col("home"))

    def _visits(
        self, probe_entries: DataFrame, entries: DataFrame, payload_col: str
    ) -> DataFrame:
        """Find each ``page`` that may contain a match for the sets in ``probe_entries``."""
        page_stats = entries.groupBy("token", "page").agg(
            F.min("size").alias("smallest"), F.max("rest").alias("longest")
        )
        # Positional filter: overlap is bounded by the shorter suffix from the first shared shingle.
        max_overlap = F.least("rest", "longest")
        return (
            probe_entries.withColumnRenamed("page", "home")
            .join(page_stats, "token")
            .filter(
                is_similar(
                    max_overlap, F.col("size"), F.col("smallest"), self._threshold
                )
            )
            .select("node", "size", payload_col, "home", "page")
            .distinct()
        )

    def _meetings(
        self, probes: DataFrame, assignments: DataFrame, payload_col: str
    ) -> GroupedData:
        """Group each page's indexed sets with each salted part of its probes, attaching shingles."""

        def get_columns(is_probe: bool) -> list[Column | str]:
            return [
                "page",
                "part",
                "node",
                payload_col,
                F.lit(is_probe).alias("is_visitor"),
            ]

        probe_side, part_counts = self._in_parts(probes, "page")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        build_side = assignments.join(part_counts, "page").withColumn("part", all_salts)
        return (
            probe_side.select(get_columns(True))
            .union(build_side.select(get_columns(False)))
            .join(self._sets.select("node", "size", "shared"), "node")
            .groupBy("page", "part")
        )

    def _after(self, probes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Run the probes and return the page assignments with connected labels merged."""
        threshold = self._threshold
        edges = self._meetings(probes, assignments, "label").applyInArrow(
            lambda page: _spanning_edges(page, threshold), "a long, b long"
        )
        label_mapping = connected_components(self._work.store(edges)).toDF(
            "label", "merged"
        )
        relabelled = assignments.join(label_mapping, "label", "left")
        return self._work.store(
            relabelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
        )


def _shingle_sets(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes in ascending order, and their offsets."""
    words, offsets = split_words(pc.ascii_lower(block.texts))
    n_words = np.diff(offsets)
    # Zero-pad each document so that a short text still produces one full shingle.
    padded = np.insert(
        word_hashes(words)[0], np.repeat(offsets[1:], shingle_words - 1), 0
    )
    shingles = arrays.window_hashes(padded, shingle_words)
    starts = offsets[:-1] + (shingle_words - 1) * np.arange(len(n_words))
    stops = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    sorted_hashes = [
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    ]
    sets = [hashes[arrays.run_start_mask(hashes)] for hashes in sorted_hashes]
    return np.concatenate(sets), arrays.lengths_to_offsets(
        [len(hashes) for hashes in sets]
    )


def _build_set_profiles(
    block: Block,
    shard_estimates: pa.Table,
    sketch: CountMinSketch,
    shingle_words: int,
    threshold: Fraction,
) -> pa.Table:
    """Compute each set's size and, for join candidates, its digest, shared shingles and prefix."""
    shingles, offsets = _shingle_sets(block, shingle_words)
    estimates = sketch.estimates(shingles, shard_estimates)
    sizes = np.diff(offsets)
    n_shared = np.diff(arrays.lengths_to_offsets(estimates > 1)[offsets])
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    digests, shared, prefixes = ([None] * len(sizes) for _ in range(3))
    for doc in np.flatnonzero(n_shared >= min_overlap):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        hashes = shingles[doc_slice]
        counts = estimates[doc_slice]
        shared_hashes = hashes[counts > 1]
        rarest_first = shared_hashes[np.argsort(counts[counts > 1], kind="stable")]
        digests[doc], shared[doc] = (
            xxhash.xxh3_128_digest(hashes),
            shared_hashes.tobytes(),
        )
        prefixes[doc] = rarest_first[: len(shared_hashes) - min_overlap[doc] + 1].view(
            np.int64
        )
    return pa.table(
        {
            "row": block.rows,
            "doc_id": block.doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "n_shared": n_shared,
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


class _PageSearch:
    """An R-tree search of one page for its probe sets. Sets are identified by row index."""

    def __init__(self, page: pa.Table, threshold: Fraction):
        tokens, offsets = arrays.from_binary_array(
            page["shared"].combine_chunks(), np.uint64
        )
        self._sets = [tokens[start:stop] for start, stop in pairwise(offsets)]
        self._points = CountVectors.of(tokens, offsets, page["size"].to_numpy())
        self._is_visitor = page["is_visitor"].to_numpy()
        self._threshold = threshold

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's (probe, indexed set) pairs that pass the tree's overlap bound."""
        tree = Box.around(np.flatnonzero(~self._is_visitor), self._points)
        return tree.candidates(
            np.flatnonzero(self._is_visitor), self._points, self._threshold
        )

    def are_similar(self, a: int, b: int) -> bool:
        """Verify a candidate pair using its exact shingle overlap."""
        overlap = len(np.intersect1d(self._sets[a], self._sets[b], assume_unique=True))
        return is_similar(
            overlap, self._points.sizes[a], self._points.sizes[b], self._threshold
        )


def _spanning_edges(page: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges between the labels of a page's similar pairs, skipping already connected ones."""
    search = _PageSearch(page, threshold)
    labels = page["label"].to_numpy().copy()
    edges = []
    for probe_idx, build_idx in search.candidates():
        disconnected = labels[probe_idx] != labels[build_idx]
        for a, b in zip(probe_idx[disconnected], build_idx[disconnected]):
            if labels[a] != labels[b] and search.are_similar(a, b):
                edges.append((labels[a], labels[b]))
                labels[labels == labels[a]] = labels[b]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _count_matches(page: pa.Table, threshold: Fraction) -> pa.Table:
    """Count each probe's matches on a page, weighted by ``copies``, omitting unmatched probes."""
    search = _PageSearch(page, threshold)
    link_counts = np.zeros(len(page), np.int64)
    nodes = page["node"].to_numpy()
    copy_counts = page["copies"].to_numpy()
    for probe_idx, build_idx in search.candidates():
        for a, b in zip(probe_idx, build_idx):
            if nodes[a] != nodes[b] and search.are_similar(a, b):
                link_counts[a] += copy_counts[b]
    return pa.table({"node": nodes, "n_links": link_counts}).filter(link_counts > 0)
