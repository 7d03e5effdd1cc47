"""Vectorised tokenization and hashing for batches of UTF-8 texts, with no per-word Python loop.

Words and shingles are compared by 64-bit hashes that depend only on their bytes.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from counterweight.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    sliding_uint64_view,
    ranges,
)

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and delimiters to 0.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# Spaces, punctuation and symbols in the Latin-1, General Punctuation and CJK punctuation blocks.
_UNICODE_PUNCTUATION = re.compile(r"[\x80-\xbf\xd7\xf7\u2000-\u206f\u3000-\u303f]")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], word_byte_table: bytes) -> TokenizedTexts:
        """Split texts into maximal runs of the bytes marked in ``word_byte_table``.

        The table must treat line feeds as delimiters.
        """
        data = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        bounds = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, boundaries[1::2] - starts, bounds)

    @classmethod
    def normalised(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Normalise case, Unicode form and punctuation, then split into alphanumeric words."""
        return cls.split([_normalize_text(text) for text in texts], ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the bytes of each word from ``start_index`` to ``end_index`` (exclusive)."""
        spans = zip(
            self.starts[start_index:end_index].tolist(),
            self.lengths[start_index:end_index].tolist(),
        )
        return [self.data[start : start + length] for start, length in spans]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        view = sliding_uint64_view(self.data)
        hashes = mix64(view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        chunks = (
            view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and per-text offsets.

        With ``keep_short``, a text with at least one but fewer than ``width`` words yields a
        single shingle containing all of them.
        """
        counts = self.counts
        offsets = counts_to_offsets(counts + width)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[ranges(offsets[:-1], counts)] = self.hashes()
        n_shingles = np.maximum(counts - width + 1, keep_short & (counts > 0))
        return rolling_hashes(padded_hashes, width)[
            ranges(offsets[:-1], n_shingles)
        ], counts_to_offsets(n_shingles)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
        )
    return mix64(window_hashes)


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    nfkc_text = unicodedata.normalize("NFKC", text.decode(errors="replace"))
    return _UNICODE_PUNCTUATION.sub(" ", nfkc_text).casefold().encode()
