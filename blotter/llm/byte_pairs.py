"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries inside each Spark task.

Texts are pre-tokenized into words with a regex. Each uncached word becomes one row per byte, and a
recursive query joins adjacent rows to the merge table and merges them until no ranked pair remains.
No shuffle is needed. Token ids are stored in the format trainers read: one binary value of
little-endian unsigned 32-bit integers per document.
"""

import base64
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from blotter.llm import arrays
from blotter.llm.corpus import text_or_empty
from blotter.llm.words import WordCache, Words

# Pre-tokenization regex used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each iteration merges the leftmost lowest-ranked pair in each word. A trained merge never enables
# one of lower rank, so later occurrences of that pair would be next. They are merged in the same
# iteration, skipping every other one where they overlap. A run of a million identical characters
# therefore needs only a few iterations.
MERGE_PAIRS_SQL = """
WITH RECURSIVE positions(word, start, stop, token, settled) AS (
    SELECT word, start, start + 1, token, false FROM letters JOIN single_bytes USING (byte)
    UNION ALL (
        WITH unsettled AS (FROM positions WHERE NOT settled),
        pairs AS (
            SELECT l.word, l.start, r.start AS middle, r.stop, merges.merged
            FROM unsettled l
            JOIN unsettled r ON r.start = l.stop
            JOIN merges ON merges.head = l.token AND merges.tail = r.token
        ),
        minimum AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
        lowest AS (
            SELECT *, start - (middle - start) * row_number() OVER (ORDER BY start) AS overlap
            FROM pairs SEMI JOIN minimum USING (word, merged)
        ),
        chosen AS (
            FROM lowest
            JOIN (SELECT word, overlap, min(start) AS leftmost FROM lowest GROUP BY ALL)
                USING (word, overlap)
            WHERE (start - leftmost) % (stop - start) = 0
        )
        SELECT word, start, stop, merged, false FROM chosen
        UNION ALL
        SELECT word, start, stop, token, minimum.merged IS NULL
        FROM unsettled
        ANTI JOIN (SELECT unnest([start, middle]) AS start FROM chosen) USING (start)
        LEFT JOIN minimum USING (word)
    )
)
SELECT word, start, token FROM positions WHERE settled ORDER BY start
"""

DECODE_TOKENS_SQL = """
SELECT document, string_agg(coalesce(spelling, error('unknown token id')), '' ORDER BY place)
FROM encoded LEFT JOIN tokens USING (token)
GROUP BY document
"""

_QUERY_BYTES = 1024 * 1024

# Words longer than _LONG_WORD bytes are encoded in overlapping sections.
_LONG_WORD, _SECTION, _OVERLAP = 2048, 96, 32


def read_vocabulary(ranks_path: str) -> dict[str, pa.Table]:
    """Read a ranks file with one Base64-encoded token and its rank per line.

    Returns two tables: ``tokens`` holds each token's bytes as a Latin-1 string, and ``merges`` maps
    token pairs to their merged token.
    """
    lines = filter(None, map(bytes.split, Path(ranks_path).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_path} lacks a token for some byte")
    merges = [
        (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
        for token, rank in ranks.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return {
        "tokens": pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "spelling": [*ranks]}
        ),
        "merges": pa.table([*columns], ["head", "tail", "merged"]),
    }


def encode_texts(
    docs_df: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Add the ``token_ids`` of each ``text`` and, with ``round_trip``, their ``decoded`` bytes.

    No special tokens are added. Null or empty text yields no ids, and long text is not truncated.
    Rows are encoded independently, regardless of id. Existing columns are preserved unless they
    share a name with an output column.
    """
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(ranks_path)
    )
    output_cols = ["token_ids", "decoded"] if round_trip else ["token_ids"]

    @F.arrow_udf(", ".join(f"{name} binary" for name in output_cols))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect(vocabulary.value) as conn:
            word_cache = WordCache(lambda new: _encode_words(conn, new))
            chunk_cache = WordCache(
                lambda new: arrays.to_list_array(*word_cache(_pretokenize(new)))
            )
            for texts in batches:
                for span in arrays.slices_by_size(texts, 2 * _QUERY_BYTES):
                    ids, offsets = chunk_cache(_split_into_chunks(texts[span]))
                    results = [arrays.to_binary_array(ids.astype("<u4"), offsets)]
                    if round_trip:
                        results.append(_decode_ids(conn, results[0]))
                    yield pa.StructArray.from_arrays(results, output_cols)

    encoded = encode(text_or_empty())
    return docs_df.withColumns({name: encoded[name] for name in output_cols})


def decode_tokens(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null gives empty bytes; an unknown id raises."""
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect(vocabulary.value) as conn:
            for token_ids in batches:
                yield _decode_ids(conn, token_ids.fill_null(b""))

    return df.withColumn("decoded", decode("token_ids"))


def _connect(vocabulary: dict[str, pa.Table]) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with the vocabulary, single-threaded as each task has one core."""
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in vocabulary.items():
        conn.from_arrow(table).create(name)
    conn.execute(
        "CREATE TABLE single_bytes AS "
        "SELECT unicode(spelling)::UTINYINT AS byte, token FROM tokens WHERE length(spelling) = 1"
    )
    return conn


def _split_into_chunks(texts: pa.Array) -> Words:
    """Split texts before each space that is adjacent to a visible ASCII character.

    No match of the split pattern crosses such a boundary, so the pattern only needs to run on
    distinct chunks.
    """
    data, offsets = arrays.flat_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Words(
        arrays.to_binary_array(data, bounds).view(pa.string()),
        np.searchsorted(bounds, offsets),
    )


def _pretokenize(chunks: pa.Array) -> Words:
    """Split chunks into words using ``SPLIT_PATTERN``.

    The faster ``regex`` engine has newer Unicode tables than the tokenizer libraries, so chunks
    with characters Python considers non-printable fall back to the ``tokenizers`` engine.
    """
    fast_split = regex.compile(SPLIT_PATTERN).findall
    fallback_split = Split(
        Regex(SPLIT_PATTERN), "removed", invert=True
    ).pre_tokenize_str
    matches = [
        (
            fast_split(chunk)
            if chunk.isprintable()
            else [word for word, _ in fallback_split(chunk)]
        )
        for chunk in chunks.to_numpy(False)
    ]
    words = pa.array(chain.from_iterable(matches), pa.string())
    return Words(
        words, arrays.lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
    )


def _encode_words(conn: duckdb.DuckDBPyConnection, words: pa.Array) -> pa.ListArray:
    is_long = pc.binary_length(words).to_numpy() > _LONG_WORD
    short_words, encoded = words.filter(~is_long), []
    for span in arrays.slices_by_size(short_words, _QUERY_BYTES // 2):
        word_idx, _, tokens = _merge_pairs(conn, *arrays.flat_bytes(short_words[span]))
        encoded.append(arrays.to_list_array(tokens, arrays.find_runs(word_idx)[1]))
    for long_word in words.filter(is_long):
        tokens = _encode_long_word(conn, np.frombuffer(long_word.as_buffer(), np.uint8))
        encoded.append(arrays.to_list_array(tokens, np.array([0, len(tokens)])))
    return pa.concat_arrays(encoded).take(
        np.argsort(np.argsort(is_long, kind="stable"))
    )


def _merge_pairs(
    conn: duckdb.DuckDBPyConnection, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run BPE and return each token's word index, byte offset in that word and id, in order."""
    word_idx = arrays.parent_indexes(offsets).astype(np.int32)
    # Leave a gap after each word so that pairs cannot merge across word boundaries.
    starts = np.arange(len(data), dtype=np.int32) + word_idx
    conn.register(
        "letters", pa.table({"word": word_idx, "start": starts, "byte": data})
    )
    word_idx, starts, tokens = conn.execute(MERGE_PAIRS_SQL).fetchnumpy().values()
    return word_idx, starts - word_idx - offsets[word_idx], tokens


def _encode_long_word(conn: duckdb.DuckDBPyConnection, data: np.ndarray) -> np.ndarray:
    """Encode a long word in few iterations by splicing overlapping sections at a shared token.

    A token sequence is the correct encoding if every adjacent pair is, so the splice is exact. If
    two adjacent sections share no token at the same position, as in a run of one character, fall
    back to encoding the whole word.
    """
    starts = np.arange(0, len(data) - _OVERLAP, _SECTION)
    lengths = np.minimum(_SECTION + _OVERLAP, len(data) - starts)
    sections = data[arrays.concat_ranges(starts, lengths)]
    section_idx, positions, tokens = _merge_pairs(
        conn, sections, arrays.lengths_to_offsets(lengths)
    )
    positions += starts[section_idx]
    packed_keys, counts = np.unique(positions << 32 | tokens, return_counts=True)
    shared_positions = packed_keys[counts > 1] >> 32
    splice_points = shared_positions[
        arrays.run_start_mask(shared_positions // _SECTION)
    ]
    if len(splice_points) < len(starts) - 1:
        return _merge_pairs(conn, data, np.array([0, len(data)]))[2]
    return tokens[np.searchsorted(splice_points, positions, "right") == section_idx]


def _decode_ids(conn: duckdb.DuckDBPyConnection, token_ids: pa.Array) -> pa.Array:
    decoded = [b""] * len(token_ids)
    for span in arrays.slices_by_size(token_ids, _QUERY_BYTES):
        ids, offsets = arrays.from_binary_array(token_ids[span], "<i4")
        doc_idx = arrays.parent_indexes(offsets).astype(np.int32)
        positions = np.arange(len(ids), dtype=np.int32)
        conn.register(
            "encoded", pa.table({"document": doc_idx, "place": positions, "token": ids})
        )
        for row_idx, text in conn.execute(DECODE_TOKENS_SQL).fetchall():
            decoded[span.start + row_idx] = text.encode("latin-1")
    return pa.array(decoded, pa.binary())
