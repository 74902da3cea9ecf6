"""A byte-level BPE tokenizer that uses a published vocabulary and can be serialized to executors."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from orderwake.llm.batches import lists, sizes_to_offsets, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The published pre-tokenization pattern. BPE merges are applied within each pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in pre-token length, so texts are encoded in chunks. A chunk ends before a word's leading
# space, which is already a pre-token boundary. Only runs with no such space are split midway, which is still lossless.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{8192}", re.DOTALL)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)


@dataclass
class Tokenizer:
    """BPE tokenizer. `ranks` maps token bytes to ids. The next id marks end of document; no text can produce it."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` rank file. Defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode a document as token ids, followed by `end_id`."""
        return np.append(self._ids(text), self.id_type.type(self.end_id))

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode a batch, faster than calling `encode` per text. Null is read as empty and invalid UTF-8 as U+FFFD.

        Tokens never cross the boundary before a word's leading space. Texts are therefore split there, and each
        distinct word, including its leading space and any trailing characters, is encoded only once.
        """
        prefixes, words = _split_before_words(
            [text.decode(errors="replace").encode() for text in encode_utf8(texts)]
        )
        dict_encoded = words.flatten().dictionary_encode()
        word_tokens = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        token_ids = word_tokens.values.to_numpy()
        text_offsets = word_tokens.offsets.to_numpy()[words.offsets.to_numpy()]
        end_token = np.array([self.end_id], self.id_type)
        body_ids_per_text = (
            token_ids[start:stop] for start, stop in pairwise(text_offsets)
        )
        return [
            np.concatenate([self._ids(prefix), body_ids, end_token])
            for prefix, body_ids in zip(prefixes, body_ids_per_text)
        ]

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode a document's token ids to text, skipping `end_id`."""
        return self._encoding.decode(token_ids[token_ids != self.end_id].tolist())

    def _ids(self, text: str) -> np.ndarray:
        return np.concatenate(
            [*map(self._encoding.encode_to_numpy, _CHUNK_PATTERN.findall(text) or [""])]
        ).astype(self.id_type)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Per-call overhead dominates, so words are joined, encoded and split again."""
        token_ids = self._ids(
            pc.binary_join(lists(words, [0, len(words)]), b"")[0].as_py().decode()
        )
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        return lists(
            token_ids,
            np.searchsorted(
                sizes_to_offsets(self._token_sizes[token_ids]), word_offsets
            ),
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        sizes = np.zeros(self.end_id, np.int32)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def _split_before_words(texts: list[bytes]) -> tuple[list[str], pa.ListArray]:
    """Split each text before every word's leading space. Return the first segments and the remaining segments."""
    # Prepend a newline to each text so its first segment is never empty and a trailing space never joins the next text.
    data = np.frombuffer(b"\n".join([b"", *texts]), np.uint8)
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_offsets], is_boundary[text_offsets] = (
        ~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]],
        True,
    )
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(),
        len(segment_offsets) - 1,
        [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)],
    )
    prefix_indices = np.searchsorted(segment_offsets, text_offsets)
    is_word = np.ones(len(segments), bool)
    is_word[prefix_indices[:-1]] = False
    prefixes = [
        prefix[1:].decode() for prefix in segments.take(prefix_indices[:-1]).to_pylist()
    ]
    return prefixes, lists(
        segments.filter(is_word), prefix_indices - np.arange(len(prefix_indices))
    )
