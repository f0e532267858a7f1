"""Fast, exact encoding of whole texts with a byte-level BPE tokenizer file.

Byte-level BPE never merges across a space that follows a visible character,
so a text can be cut there, each distinct word encoded once, and the ids put
together again with array operations. The result equals encoding each text in
one call; texts whose spaces do not allow the cut are encoded that way.
"""

from __future__ import annotations

import itertools
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space after another white space character belongs to a longer run.
UNSAFE_SPACE = r"[\s\v\p{Z}\x{85}] "
# Letters that every normaliser keeps as one character, then ASCII punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
MOST_CACHED_WORDS = 500_000
# Distinct words grow with the text taken at once; so does memory.
BYTES_AT_ONCE = 4 << 20


def _byte_characters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes batches of texts to flat token ids, without adding special tokens.

    A special token's name within a text becomes that token, or ordinary ids
    with `names_as_text`, so that no text can hold a separator.
    """

    def __init__(self, path: str, names_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_as_text
        whole = self._whole
        self.space = "Ġ" if whole(" a") != whole("a") else ""
        self.lower = whole("A") == whole("a")
        self.characters = _byte_characters()
        self.newline = tuple(whole("\n"))
        self.ids = list(range(self.tokenizer.get_vocab_size()))  # one number object for each id keeps the word cache small
        self.words: dict[str, tuple[int, ...]] = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one run of letters or punctuation, written in byte stand-ins."""
        found = self.words.get(piece)
        if found is None:
            if len(self.words) >= MOST_CACHED_WORDS:
                self.words.clear()
            ids = self.ids
            found = self.words[piece] = tuple([ids[t.id] for t in self.tokenizer.model.tokenize(piece)])
        return found

    def _word(self, word: str, space: str) -> tuple[int, ...]:
        """Ids of one word, or of two with a line break between; space stands before it if given."""
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            first, line_break, second = word.partition("\n")
            if line_break and PLAIN_WORD.fullmatch(first) and PLAIN_WORD.fullmatch(second):
                return self._word(first, space) + self.newline + self._word(second, "")
            return tuple(self._whole((" " if space else "") + word))
        letters, marks = plain.groups()
        if self.lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.characters)
        ids = self._piece(space + letters)
        return ids + self._piece(marks) if marks else ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat uint32 ids of all texts and each text's number of ids; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        pieces = pc.split_pattern(texts, " ")
        starts = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
        sizes = np.diff(np.append(starts, len(pieces.flatten())))
        coded = pieces.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        known = [self._word(w, self.space) for w in coded.dictionary.to_pylist()]
        firsts = pieces.flatten().take(pa.array(starts)).to_pylist()
        unsafe = pc.match_substring_regex(texts, UNSAFE_SPACE).to_numpy(zero_copy_only=False)
        codes[starts] = len(known) + np.arange(len(firsts))
        if unsafe.any():  # the whole text stands at the first word, nothing at the others
            codes[np.repeat(unsafe, sizes)] = len(known) + len(firsts)
            codes[starts[unsafe]] = len(known) + np.flatnonzero(unsafe)
        known += [tuple(self._whole(texts[i].as_py())) if unsafe[i] else self._word(w, "")
                  for i, w in enumerate(firsts)]
        known.append(())
        lengths = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter(itertools.chain.from_iterable(known), np.uint32, lengths.sum())
        begins = np.cumsum(lengths) - lengths
        taken = lengths[codes]
        ends = np.cumsum(taken)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[codes] - ends + taken, taken)
        counts = np.add.reduceat(taken, starts) if len(starts) else np.zeros(0, np.int64)
        return flat[at], counts


@lru_cache(maxsize=2)
def encoder(path: str, names_as_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TextEncoder(path, names_as_text)


def in_text_blocks(batches, text: str = "text", most: int = BYTES_AT_ONCE):
    """Regroup Arrow batches into tables of about so many bytes of text, never splitting a row."""
    held, size = [], 0
    for batch in batches:
        step = max(1, int(len(batch) * most / max(1, batch[text].nbytes)))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            held.append(part)
            size += part[text].nbytes
            if size >= most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
