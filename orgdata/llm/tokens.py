"""Encode text to little-endian unsigned 32-bit token ids using a ``tokenizers`` file.

Any such file is supported. For byte-level BPE, two optimisations produce the same ids several times
faster. First, it never merges a word's leading space with the preceding text, or a letter with
punctuation, so texts are split at those boundaries and each distinct chunk is encoded once. Second,
when its merges are provably equivalent to rank-based merging, eligible chunks are encoded with the
faster ``tiktoken``.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from orgdata.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenizer pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The two libraries may use different Unicode versions and disagree beyond Latin, Greek and Cyrillic.
_OTHER_SCRIPTS = r"[^\x{0000}-\x{04FF}]"

# UTF-8 lead bytes above 0x20 that can start a whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE, _STOP, _COMMA = _CUT_BEFORE = b" .,"

_CHUNKS_PER_CALL = 128
# Rank-based merging is quadratic in word length.
_MAX_FAST_PATH_LENGTH = 10_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder_config(path: str) -> dict:
    """Load ``Encoder`` arguments from a tokenizer file as plain values that can be broadcast."""
    definition = Path(path).read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    if not _splits_at_words(tokenizer):
        return {"definition": definition}
    alphabet = byte_alphabet()
    ranks = {
        token.translate(alphabet).encode("latin-1"): token_id
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    added_tokens = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.zeros(max([*ranks.values(), *added_tokens.values()]) + 1, np.int64)
    token_bytes[list(ranks.values())] = list(map(len, ranks))
    token_bytes[list(added_tokens.values())] = [
        len(content.encode()) for content in added_tokens
    ]
    return {
        "definition": definition,
        "token_bytes": token_bytes,
        "ranks": ranks if _merges_by_rank(tokenizer) else None,
        "added_tokens": tuple(added_tokens),
    }


class Encoder:
    """Per-task text encoder that adds no special tokens."""

    def __init__(
        self,
        definition: str,
        token_bytes: np.ndarray | None = None,
        ranks: dict[bytes, int] | None = None,
        added_tokens: tuple[str, ...] = (),
    ) -> None:
        self._definition = definition
        self._token_bytes = token_bytes
        self._added_tokens = added_tokens
        self._by_rank = ranks and tiktoken.Encoding(
            "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset, treating nulls as empty."""
        if self._token_bytes is None:
            return self._encode_each(texts.fill_null(""))
        data, byte_offsets = flatten_bytes(texts)
        is_boundary = np.append(_safe_split_mask(data), True)
        is_boundary[byte_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._encode_chunks(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(chunk_offsets, byte_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Encode chunks in concatenated batches, then split the ids using token byte lengths."""
        data, byte_offsets = flatten_bytes(chunks)
        continues_batch = _safe_split_mask(data)[byte_offsets[:-1]] & (
            np.diff(byte_offsets) > 1
        )
        continues_batch[::_CHUNKS_PER_CALL] = False
        batches = to_binary_array(data, byte_offsets[np.append(~continues_batch, True)])
        ids, _ = self._encode_each(batches.cast(pa.string()))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return to_binary_array(
            ids.view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        has_other_scripts = pc.match_substring_regex(texts, _OTHER_SCRIPTS).to_pylist()
        ids_per_text = list(map(self._encode_one, texts.to_pylist(), has_other_scripts))
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids_per_text])
        return ids, lengths_to_offsets(np.fromiter(map(len, ids_per_text), np.int64))

    def _encode_one(self, text: str, has_other_scripts: bool) -> np.ndarray:
        fast_path_eligible = (
            not has_other_scripts and len(text) <= _MAX_FAST_PATH_LENGTH
        )
        if (
            self._by_rank
            and fast_path_eligible
            and not any(token in text for token in self._added_tokens)
        ):
            return self._by_rank.encode_to_numpy(text, disallowed_special=())
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, TOKEN_ID_DTYPE)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(
            byte in token.content.encode()
            for token in added_tokens
            for byte in _CUT_BEFORE
        )
    )


def _merges_by_rank(tokenizer: Tokenizer) -> bool:
    """Return whether ids follow merge order and each merged token encodes to itself.

    If so, the adjacent pair that forms the lowest-ranked candidate token always matches that
    token's merge rule.
    """
    merged_tokens = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    added_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    base_tokens = tokenizer.get_vocab().keys() - merged_tokens - added_tokens
    ids = list(map(tokenizer.token_to_id, merged_tokens))
    model = tokenizer.model
    return (
        base_tokens == set(pre_tokenizers.ByteLevel.alphabet())
        and ids == sorted(set(ids))
        and all(len(model.tokenize(token)) == 1 for token in merged_tokens)
    )


def byte_alphabet() -> dict[int, int]:
    """Map a byte-level vocabulary's code points from U+0100 onwards back to unprintable bytes."""
    code_points = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    return dict(
        enumerate((byte for byte in range(256) if byte not in code_points), start=0x100)
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces followed by non-whitespace, and periods or commas that follow an ASCII letter."""
    starts_word = np.arange(256) > _SPACE
    starts_word[list(_WHITESPACE_LEAD_BYTES)] = False
    mask = data == _SPACE
    mask[-1:] = False
    space_indices = np.flatnonzero(mask)
    mask[space_indices] = starts_word[data[space_indices + 1]]
    before_punctuation = np.flatnonzero((data[1:] == _STOP) | (data[1:] == _COMMA))
    lowercase_bytes = data[before_punctuation] | 0x20
    mask[before_punctuation + 1] = (lowercase_bytes >= ord("a")) & (
        lowercase_bytes <= ord("z")
    )
    return mask
