"""Tokenization with the ``tokenizers`` library, using word caching to minimize tokenizer calls."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import arrays
from blotter.llm.corpus import text_or_empty
from blotter.llm.words import WordCache, Words, split_words

_Encoder = Callable[[pa.Array], pa.ListArray]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
_PROBE_TEXT = f" {_LETTERS}{_TRAILING_PUNCTUATION} The END,\tthe end.\n\x0b\x0c\rÉté?!  it's x1: a;b No:... "


def token_ids(
    spark: SparkSession, tokenizer: Tokenizer, eos_id: int, dtype: np.dtype
) -> Column:
    """Encode each row's ``text`` as token ids plus ``eos_id``, packed as binary ``dtype`` values.

    If a probe shows that the tokenizer ignores case and whitespace and splits off trailing
    punctuation, each task tokenizes only uncached words. Otherwise, full texts are tokenized.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_TEXT])
    has_preprocessors = None not in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    can_cache_words = has_preprocessors and _make_word_encoder(tokenizer)(
        probe
    ) == _make_text_encoder(tokenizer)(probe)
    make_encoder = _make_word_encoder if can_cache_words else _make_text_encoder
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = make_encoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for texts in batches:
            for chunk in arrays.slices_by_size(texts):
                encoded = encode(texts[chunk])
                offsets = encoded.offsets.to_numpy()
                ids_with_eos = np.insert(
                    encoded.values.to_numpy().astype(dtype), offsets[1:], eos_id
                )
                yield arrays.to_binary_array(
                    ids_with_eos, offsets + np.arange(len(offsets))
                )

    return tokenize(text_or_empty())


def _make_text_encoder(tokenizer: Tokenizer) -> _Encoder:
    return lambda texts: pa.array(
        [_encode_text(tokenizer, text) for text in texts.to_numpy(False)],
        _TOKEN_IDS_TYPE,
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _make_word_encoder(tokenizer: Tokenizer) -> _Encoder:
    """Build an encoder that caches token ids per word.

    Runs of ``_LETTERS`` go directly to the model, with a per-character translation table replacing
    the normalizer and pre-tokenizer.
    """
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
    }
    model_tokenize = tokenizer.model.tokenize

    def encode(parts: pa.Array) -> pa.ListArray:
        alpha_mask = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$").to_numpy(False)
        ids = [
            (
                [
                    token.id
                    for token in model_tokenize(part.translate(translation_table))
                ]
                if is_alpha
                else _encode_text(tokenizer, part)
            )
            for part, is_alpha in zip(parts.to_numpy(False), alpha_mask)
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    part_cache = WordCache(encode)
    word_cache = WordCache(
        lambda new_words: arrays.to_list_array(
            *part_cache(_split_trailing_punctuation(new_words))
        )
    )
    return lambda texts: arrays.to_list_array(*word_cache(split_words(texts)))


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Split each word into its letters (ASCII-lowercased) and trailing punctuation.

    A word that does not match ``_PLAIN_WORD_PATTERN`` yields itself and an empty string.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    letters = pc.if_else(is_plain, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    data, offsets = arrays.flat_bytes(words)
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(letters).to_numpy()
    return Words(
        arrays.to_binary_array(data, part_offsets).view(pa.string()),
        2 * np.arange(len(offsets)),
    )
