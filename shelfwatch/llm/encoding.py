"""Encode texts with a byte-level BPE tokenizer, tokenizing each distinct word only once."""

import os
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwatch.llm.arrays import binary_array, sizes_to_bounds, flatten_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_REMEMBERED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_BYTES = 64
_SEGMENTS_PER_TEXT = 256

# UTF-8 prefixes (all but the last byte) of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTE = 0xC2
_UNICODE_SPACE_LEAD_PAIRS = (0xE19A, 0xE280, 0xE281, 0xE380)


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-token boundaries; return the segments (mostly words) and per-text offsets.

    Concatenating the token ids of a text's segments gives the token ids of the text.
    """
    content, bounds = flatten_bytes(texts)
    is_boundary = _find_safe_boundaries(content)
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    return binary_array(content, segment_bounds), np.searchsorted(
        segment_bounds, bounds
    )


def _find_safe_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets that end a pre-token regardless of the wider context.

    These fall before a space or newline that follows non-whitespace, and before a comma or period
    that follows a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    prev_byte, next_byte = content[:-1], content[1:]
    before_space = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    before_punct = ((next_byte == ord(",")) | (next_byte == ord("."))) & (
        prev_byte - ord("a") < 26
    )
    is_boundary[1:-1] = before_space | before_punct
    after_multibyte = np.flatnonzero(before_space & (prev_byte > 127)) + 1
    lead_byte = content[after_multibyte - 2]
    lead_pair = (
        content.take(after_multibyte - 3, mode="clip").astype(np.uint16) << 8
        | lead_byte
    )
    is_boundary[after_multibyte] = (lead_byte != _UNICODE_SPACE_LEAD_BYTE) & ~np.isin(
        lead_pair, _UNICODE_SPACE_LEAD_PAIRS
    )
    return is_boundary


class SegmentEncoder:
    """Encode segments and cache the results. The tokenizer file must be readable by executors.

    The cache is bounded and lives only as long as the task this object is sent to.
    """

    def __init__(self, path: str | None = None):
        self._path = path or default_tokenizer_path()
        self._known: dict[bytes, bytes] = {}

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-segment offsets for segments from ``split_segments``."""
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, distinct)), object)
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        packed_ids[cache_misses] = self._encode_anew(distinct[cache_misses])
        self._remember(distinct[cache_misses], packed_ids[cache_misses])
        content, bounds = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return content.view(TOKEN_ID), bounds // TOKEN_ID.itemsize

    def _encode_anew(self, segments: np.ndarray) -> np.ndarray:
        """Encode uncached segments, concatenating them where safe as long texts encode faster."""
        content, byte_bounds = flatten_bytes(pa.array(segments, pa.large_binary()))
        must_split = ~_find_safe_boundaries(content)[byte_bounds]
        must_split[::_SEGMENTS_PER_TEXT] = True
        texts = binary_array(content, byte_bounds[must_split]).view(pa.large_string())
        tokenizer, token_lengths = _load_tokenizer(self._path)
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        bounds = np.searchsorted(sizes_to_bounds(token_lengths[ids]), byte_bounds)
        return binary_array(ids, bounds).to_numpy(zero_copy_only=False)

    def _remember(self, segments: np.ndarray, packed_ids: np.ndarray) -> None:
        if len(self._known) > _REMEMBERED_SEGMENTS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _REMEMBERED_SEGMENTS // 2))
        self._known.update(
            entry
            for entry in zip(segments, packed_ids)
            if len(entry[0]) <= _MAX_CACHED_SEGMENT_BYTES
        )


@cache
def _load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """Load a tokenizer once per process and return it with each token's byte length, by id."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added in tokenizer.get_added_tokens_decoder().items():
        content = np.frombuffer(added.content.encode(), np.uint8)
        if (
            _find_safe_boundaries(content).any()
            or added.lstrip
            or added.rstrip
            or added.single_word
        ):
            raise ValueError(
                f"The added token {added.content!r} of {path} spans pre-tokens."
            )
        token_lengths[token_id] = len(content)
    return tokenizer, token_lengths
