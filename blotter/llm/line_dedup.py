"""Near-duplicate line removal using a partition-based edit-distance similarity join.

Exact duplicates are collapsed first. Each distinct line is split into k + 1 segments, where k is
the edit threshold, and probes the segment index of lines of similar length. Text is fetched only
for candidates that share a join key, and these are verified with banded bit-parallel edit distance.
Only built-in Spark functions are used.

Short lines have a lower edit threshold and therefore fewer segments. Each segmentation scheme is a
*tier*. A line is assigned to every tier in which it could have a match.

A segment shared by many lines, such as lines generated from one template, produces a hot key. These
lines are re-keyed on the parts that differ, and keys that are still hot are salted into tiles. Each
line probes a growing number of tiles and stops at its first match. Pairs are never materialized.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import document_key, with_text
from blotter.llm.edit_distance import (
    common_prefix_length,
    bigram_parities,
    segment_keys,
    segment_starts,
    within_edit_distance,
)
from blotter.llm.expressions import index_range, let
from blotter.operators.bounded import broadcast_if_small
from blotter.storage import UniqueDirectory

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_CHARS_PER_EDIT = 8
_LENGTH_BAND = 16
_HOT_KEY_LENGTH_BAND = 4
_TILE_GROWTH = 16
_CANDIDATE_COLUMNS = ("digest", "place", "line", "parities")

# The parity filter prunes most pairs cheaply, but only pays off for groups larger than this.
_SMALL_GROUP_LINES = 8


@dataclass(frozen=True)
class _LengthTier:
    """A range of line lengths, segmented for ``edits`` edits in length buckets ``band`` wide."""

    edits: int
    band: int
    shortest: int
    longest: float


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, tile_lines: int = 512
) -> DataFrame:
    """Remove from ``text`` every line that is a near-duplicate of an earlier line in the corpus.

    A line's edit threshold is ``min(max_edits, length // 8)``, based on its own length, because a
    fixed threshold would match all short words. Lines under eight characters are therefore removed
    only if they are exact duplicates.

    Lines are split on line feeds and ordered by ``doc_id``, nulls last, then by position. They are
    compared against the input, so the earlier line may itself be removed. Blank lines are always
    kept. ``tile_lines`` limits the number of indexed lines per join group and does not affect the
    result.

    Adds or replaces ``n_lines`` and ``n_removed``, preserving all rows and other columns. Null text
    stays null and has no lines. Rows with the same id are ordered by a hash of their text; rows
    with the same id and text are treated as one document and all receive its result.
    """
    cleaned = _clean_documents(docs, max_edits, tile_lines)
    document = F.col("document")
    for name in ("text", "n_lines", "n_removed"):
        document = document.withField(name, F.col(name))
    return with_text(cleaned.select(F.inline(F.array(document))), F.col("text"))


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 3, tile_lines: int = 512
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but adds no columns and drops rows that become blank."""
    cleaned = _clean_documents(docs, max_edits, tile_lines)
    document = F.col("document").withField("text", F.col("text"))
    keep_row = (F.col("n_removed") == 0) | F.col("text").rlike(_NON_WHITESPACE_PATTERN)
    return with_text(
        cleaned.select(F.inline(F.when(keep_row, F.array(document)))), F.col("text")
    )


def _clean_documents(docs: DataFrame, edits: int, tile_lines: int) -> DataFrame:
    """Return rows as ``document`` structs, with cleaned ``text``, ``n_lines`` and ``n_removed``."""
    spark = docs.sparkSession
    with UniqueDirectory(spark, "lines") as work:
        duplicates = _find_duplicate_positions(docs, work, edits, tile_lines)
        removals = UniqueDirectory(spark, "removals").store(
            duplicates.groupBy("place.key").agg(
                F.collect_set("place.number").alias("numbers")
            )
        )
    removed_indexes = F.coalesce("numbers", F.array())
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    text = F.col("document.text")
    lines = F.split(text, "\n")

    def drop_removed_lines(doc_lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(doc_lines)), removed_indexes),
            lambda i: doc_lines[i],
        )

    cleaned_text = F.when(
        F.size(removed_indexes) > 0, F.array_join(let(lines, drop_removed_lines), "\n")
    )
    return keyed_docs.join(broadcast_if_small(removals), "key", "left").select(
        "document",
        cleaned_text.otherwise(text).alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed_indexes).cast("long").alias("n_removed"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its sortable corpus position as ``place``."""
    position = F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "key", "number"
    )
    return (
        docs.select("doc_id", document_key().alias("key"), "text")
        .select(
            "doc_id", "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(_NON_WHITESPACE_PATTERN))
        .select(position.alias("place"), "line")
    )


def _build_tiers(edits: int) -> list[_LengthTier]:
    """Build tiers so that a line shares one with every line within its edit threshold.

    Short lines use the widest segments their exact length permits. Long lines have characters to
    spare, so they use wider length bands, which need fewer probes.
    """
    long_threshold = max(2 * _LENGTH_BAND, edits * _CHARS_PER_EDIT)
    bounds = [*(n * _CHARS_PER_EDIT for n in range(edits + 1)), long_threshold]
    short_tiers = [
        _LengthTier(n, n + 1, bounds[n] - n, bounds[n + 1] - 1 + n)
        for n in range(1, edits + 1)
    ]
    return [*short_tiers, _LengthTier(edits, _LENGTH_BAND, long_threshold, inf)]


def _tier_numbers(line: Column, tiers: list[_LengthTier]) -> Column:
    """Look up the indexes of a line's tiers by its length."""
    length_cap = tiers[-1].shortest + tiers[-1].edits
    tiers_by_length = (
        F.lit(
            [
                n
                for n, tier in enumerate(tiers)
                if tier.shortest <= length <= tier.longest
            ]
        )
        for length in range(length_cap + 1)
    )
    return F.array(*tiers_by_length)[F.least(F.length(line), F.lit(length_cap))]


def _by_tier(
    tiers: list[_LengthTier], value_fn: Callable[[_LengthTier], Column | int]
) -> Column:
    """Select the result of ``value_fn`` for each row's ``tier``."""
    return F.coalesce(
        *(F.when(F.col("tier") == n, value_fn(tier)) for n, tier in enumerate(tiers))
    )


def _find_duplicate_positions(
    docs: DataFrame, work: UniqueDirectory, edits: int, tile_lines: int
) -> DataFrame:
    line, tiers = F.col("line"), _build_tiers(edits)
    keys = _by_tier(
        tiers, lambda tier: segment_keys(line, tier.edits, tier.band, F.col("tier"))
    )
    occurrences = work.store(
        _explode_lines(docs)
        .withColumn("tier", F.explode_outer(_tier_numbers(line, tiers)))
        .select(
            "place", F.unhex(F.md5(line)).alias("digest"), "tier", keys.alias("keys")
        )
    )
    first_occurrence_aggs = [
        F.min("place").alias("place"),
        F.first("keys").alias("keys"),
    ]
    distinct_lines = work.store(
        occurrences.groupBy("digest", "tier").agg(*first_occurrence_aggs)
    )
    entries = _split_hot_keys(
        _find_candidates(docs, distinct_lines, work, tiers), work, tiers, tile_lines
    )
    near_duplicates = _near_an_earlier_line(entries, work, edits, tile_lines)
    retained_positions = distinct_lines.join(
        near_duplicates, "digest", "left_anti"
    ).select("place")
    return occurrences.join(retained_positions, "place", "left_anti")


def _entries(lines: DataFrame, tiers: list[_LengthTier]) -> DataFrame:
    """Explode ``keys`` into one row per key, flagging the line's own segments as ``indexed``."""
    other_columns = lines.drop("keys").columns
    entries = lines.select(*other_columns, F.posexplode("keys").alias("at", "key"))
    return entries.withColumn(
        "indexed", F.col("at") <= _by_tier(tiers, lambda tier: tier.edits)
    )


def _shared_keys(entries: DataFrame) -> DataFrame:
    """Return keys shared by an indexed entry and another; ``members`` counts indexed entries."""
    counts = [F.count_if("indexed").alias("members"), F.count("*").alias("entries")]
    return (
        entries.groupBy("key")
        .agg(*counts)
        .filter("members > 0 AND entries > 1")
        .drop("entries")
    )


def _find_candidates(
    docs: DataFrame,
    distinct_lines: DataFrame,
    work: UniqueDirectory,
    tiers: list[_LengthTier],
) -> DataFrame:
    """Return lines that share a join key, with their text and their ``entries`` for those keys."""
    entries = _entries(distinct_lines, tiers)
    candidate_entries = work.store(
        entries.join(broadcast_if_small(work.store(_shared_keys(entries))), "key")
        .groupBy("digest", "place", "tier")
        .agg(
            F.collect_list(F.struct("key", "at", "indexed", "members")).alias("entries")
        )
    )
    position_hash = F.xxhash64("place").alias("mark")
    candidate_hashes = broadcast_if_small(candidate_entries.select(position_hash))
    candidate_lines = (
        _explode_lines(docs)
        .select("*", position_hash)
        .join(candidate_hashes, "mark", "left_semi")
    )
    candidates = (
        candidate_lines.drop("mark").distinct().join(candidate_entries, "place")
    )
    in_large_group = F.array_max("entries.members") > _SMALL_GROUP_LINES
    parities = F.when(in_large_group, bigram_parities(F.col("line")))
    return work.store(candidates.withColumn("parities", parities))


def _split_hot_keys(
    candidates: DataFrame, work: UniqueDirectory, tiers: list[_LengthTier], tile: int
) -> DataFrame:
    """Return all entries, re-keying hot keys of templated lines on the parts that vary.

    Lines that match on a key are aligned at that key's segment. They can therefore be split there,
    and the common prefix and suffix of each side stripped without increasing any edit distance.
    """
    line = F.col("line")
    hot_segments = F.filter(
        "entries", lambda entry: entry["indexed"] & (entry["members"] > tile)
    )
    entries = candidates.select(
        *_CANDIDATE_COLUMNS,
        "tier",
        F.size(hot_segments).alias("crowded"),
        F.inline("entries"),
    )
    starts = _by_tier(tiers, lambda tier: segment_starts(line, tier.edits, tier.band))
    split_offset = F.greatest(starts[F.col("at")], F.lit(0))
    sides = {
        "before": F.left(line, F.col("cut")),
        "after": F.substr(line, F.col("cut") + 1),
    }
    hot_entries = (
        entries.filter(F.col("members") > tile)
        .withColumn("cut", split_offset)
        .withColumns(sides)
    )

    # Near-duplicates have hot keys on every segment, so re-keying them would only add work.
    affix_length = sum(
        F.col(f"{side}_ends.head") + F.col(f"{side}_ends.tail") for side in sides
    )
    num_segments = _by_tier(tiers, lambda tier: tier.edits + 1)
    is_template_skew = F.col("crowded") < 1 + num_segments * affix_length / F.col(
        "length"
    )
    templates = work.store(
        hot_entries.groupBy("key", "tier")
        .agg(
            F.avg("crowded").alias("crowded"),
            F.min(F.length(line)).alias("length"),
            *(
                _common_affix_lengths(F.col(side)).alias(f"{side}_ends")
                for side in sides
            ),
        )
        .filter(is_template_skew)
    )
    templates = broadcast_if_small(templates.drop("crowded", "length"))

    fixed_parts, variable_parts = [], []
    for side in sides:
        prefix_len = F.col(f"{side}_ends.head")
        suffix_len = F.col(f"{side}_ends.tail")
        fixed_parts += [F.left(side, prefix_len), F.right(side, suffix_len)]
        variable_parts.append(
            F.substring(side, prefix_len + 1, F.length(side) - prefix_len - suffix_len)
        )
    stripped_lines = hot_entries.join(templates, ["key", "tier"]).select(
        *_CANDIDATE_COLUMNS,
        "tier",
        F.concat(*variable_parts).alias("core"),
        F.xxhash64("tier", F.concat(*fixed_parts)).alias("template"),
    )
    variable_text = F.col("core")
    template_hash = F.col("template")
    keys = _by_tier(
        tiers,
        lambda tier: segment_keys(
            variable_text, tier.edits, _HOT_KEY_LENGTH_BAND, template_hash
        ),
    )
    rekeyed_entries = (
        _entries(
            stripped_lines.distinct().select(
                *_CANDIDATE_COLUMNS, "tier", keys.alias("keys")
            ),
            tiers,
        )
        .groupBy(*_CANDIDATE_COLUMNS, "key")
        .agg(F.bool_or("indexed").alias("indexed"))
    )
    unchanged_entries = entries.join(templates, ["key", "tier"], "left_anti")
    return work.store(
        rekeyed_entries.union(unchanged_entries.select(rekeyed_entries.columns))
    )


def _common_affix_lengths(text: Column) -> Column:
    """Aggregate texts into the lengths of their common prefix (``head``) and suffix (``tail``)."""
    prefix_len, suffix_len = (
        common_prefix_length(F.min(col), F.max(col)) for col in (text, F.reverse(text))
    )
    return F.struct(
        prefix_len.alias("head"),
        F.least(suffix_len, F.min(F.length(text)) - prefix_len).alias("tail"),
    )


def _near_an_earlier_line(
    entries: DataFrame, work: UniqueDirectory, edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``digest`` of each near-duplicate of an earlier line with a shared join key."""
    num_tiles = F.col("tiles")
    required_tiles = F.ceil(F.col("members") / tile_lines)
    tile_counts = work.store(
        _shared_keys(entries).select("key", required_tiles.alias("tiles"))
    )
    ((max_tiles,),) = tile_counts.agg(F.max(num_tiles)).collect()
    salted_entries = entries.join(broadcast_if_small(tile_counts), "key").withColumns(
        {"tile": F.pmod(F.xxhash64("digest"), num_tiles), "length": F.length("line")}
    )
    index = salted_entries.filter("indexed").select(
        "key", "tile", F.struct("*").alias("other")
    )
    other = F.col("other")
    hamming_distance = F.bit_count(F.col("parities").bitwiseXOR(other["parities"]))
    allowed_edits = F.least(
        F.lit(edits), (F.col("length") / _CHARS_PER_EDIT).cast("int")
    )
    may_match = (
        (F.abs(F.col("length") - other["length"]) <= allowed_edits)
        & (F.coalesce(hamming_distance, F.lit(0)) <= 4 * allowed_edits)
        & (other["place"] < F.col("place"))
    )
    is_within_threshold = within_edit_distance(
        F.col("line"), other["line"], edits, allowed_edits
    )
    is_match = F.when(may_match, is_within_threshold).otherwise(False)
    join_condition = (F.col("key") == other["key"]) & (F.col("probed") == other["tile"])

    matched_digests = entries.select("digest").filter(F.lit(False))
    tiles_probed = 0
    while tiles_probed < (max_tiles or 0):
        probe_limit = max(tiles_probed * _TILE_GROWTH, 1)
        tile_offsets = F.explode(
            F.sequence(F.lit(tiles_probed), F.least(F.lit(probe_limit), num_tiles) - 1)
        )
        probes = (
            salted_entries.filter(num_tiles > tiles_probed)
            .join(matched_digests, "digest", "left_anti")
            .withColumn("step", tile_offsets)
            .withColumn("probed", (F.col("tile") + F.col("step")) % num_tiles)
        )
        new_matches = probes.join(
            index.select("other"), join_condition & is_match, "left_semi"
        )
        matched_digests = matched_digests.union(
            work.store(new_matches.select("digest"))
        )
        tiles_probed = probe_limit
    return matched_digests
