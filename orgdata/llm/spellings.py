"""Encoding and token-to-bytes mappings for byte-level BPE and SentencePiece tokenizers.

Both encode the text with a leading space and treat special token strings as plain text.
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from orgdata.llm.batches import lengths_to_offsets
from orgdata.llm.tokens import Encoder, byte_alphabet, load_encoder_config


def load_token_bytes_config(path: str) -> dict:
    """Load the ``TokenBytesEncoder`` arguments as plain values that can be broadcast.

    A ``.json`` file is read as a byte-level tokenizer, and any other file as a SentencePiece model.
    """
    return (
        _load_byte_level_config(path)
        if path.endswith(".json")
        else _load_sentencepiece_config(path)
    )


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text, returning an empty string for null or empty values."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    return pc.if_else(pc.equal(texts, ""), texts, prefixed).fill_null("")


class TokenBytesEncoder:
    """Per-task text encoder. ``spellings`` maps each token id to its bytes."""

    def __init__(
        self,
        spellings: list[bytes],
        byte_level: dict | None = None,
        pieces: bytes | None = None,
    ) -> None:
        self.spellings = pa.array(spellings, pa.binary())
        self._byte_level = byte_level and Encoder(**byte_level)
        self._pieces = pieces and SentencePieceProcessor(model_proto=pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if self._byte_level:
            return self._byte_level.encode(prepend_space(texts))
        token_ids = self._pieces.encode(texts.fill_null("").to_pylist(), num_threads=1)
        offsets = lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))
        return (
            np.fromiter(chain.from_iterable(token_ids), np.uint32, offsets[-1]),
            offsets,
        )


def _load_byte_level_config(path: str) -> dict:
    config = load_encoder_config(path)
    definition = json.loads(config["definition"])
    added_tokens = [
        token for token in definition["added_tokens"] if not token["special"]
    ]
    filtered_definition = json.dumps(definition | {"added_tokens": added_tokens})
    tokenizer = Tokenizer.from_str(filtered_definition)
    alphabet = byte_alphabet()
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(
            f"{path} is not a byte-level tokenizer, so its tokens spell no text"
        )

    vocab = tokenizer.get_vocab(with_added_tokens=False)
    id_to_bytes = {
        token_id: token.translate(alphabet).encode("latin-1")
        for token, token_id in vocab.items()
    }
    contents = tuple(token["content"] for token in added_tokens)
    id_to_bytes |= {
        tokenizer.token_to_id(content): content.encode() for content in contents
    }
    return {
        "spellings": [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        "byte_level": config
        | {"definition": filtered_definition, "added_tokens": contents},
    }


def _load_sentencepiece_config(path: str) -> dict:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)

    def get_token_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    return {
        "spellings": list(map(get_token_bytes, range(len(processor)))),
        "pieces": model,
    }
