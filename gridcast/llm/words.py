"""Words of whole columns of text as 64-bit hashes, found with array operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, MARK = 0, 1, 2
BYTES_AT_ONCE = 1 << 20  # array operations hold about 50 bytes for each byte of text


def _kinds() -> np.ndarray:
    kinds = np.full(256, MARK, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    kinds[128:] = WORD  # letters beyond ASCII
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first): ord(last) + 1] = WORD
    return kinds


KINDS = _kinds()


class Words(NamedTuple):
    """Hashes of all words in order, and where each text's words start (one more entry at the end)."""

    hashes: np.ndarray
    starts: np.ndarray

    def of(self, text: int) -> np.ndarray:
        """The words of one text."""
        return self.hashes[self.starts[text]: self.starts[text + 1]]

    def take(self, texts: np.ndarray) -> Words:
        """The words of some of the texts."""
        parts = [self.of(t) for t in texts]
        return Words(np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts])))

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each (one more at the end); null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hashed_words(texts: pa.Array, fold: bool, marks: bool) -> Words:
    """Runs of letters and digits, and with `marks` also runs of other visible characters.

    `fold` lower-cases letters of every script.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())) if fold else texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    kinds = KINDS[data]
    change = np.append(True, kinds[1:] != kinds[:-1])
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins = np.flatnonzero(change)
    lengths = np.diff(np.append(begins, len(data)))
    place = np.arange(len(data)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    values = data.astype(np.uint64) + np.uint64(1)
    hashes = mix(np.add.reduceat(values * powers[place], begins))
    kept = kinds[begins] != SPACE if marks else kinds[begins] == WORD
    return Words(hashes[kept], np.searchsorted(begins[kept], offsets))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each stretch of values; an empty stretch has 0."""
    total = np.append(0, np.cumsum(values))
    return total[starts[1:]] - total[starts[:-1]]
