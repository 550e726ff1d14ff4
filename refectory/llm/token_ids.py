"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from refectory.llm.words import split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1

# Texts on which a tokenizer shows whether it encodes each white-space separated word
# on its own, and words on which its model shows whether it can be asked directly.
_GAPS = ("The cat's 12 été", "a\n\n b\t\tc.", " x  y\r\nŹ ", "don't\x0bstop!\x0c#7")
_WORDS = ("Planning,", "Überfluß", "señor!?", "ÉTÉ...", "the", "a***")

# A lower-case word of Latin letters, then ASCII marks other than apostrophes.
_PLAIN = re.compile(r"([a-zß-öø-ÿœ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + n) for n, b in enumerate(others)}


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """Encodes batches of texts and remembers the ids of words it has seen.

    Where the tokenizer treats words independently (white space dropped), each distinct
    word is encoded once and then looked up; other tokenizers encode the whole text.
    The memory starts again after ``memo_words`` words, which bounds its size.
    """

    def __init__(self, path: str, memo_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.memo_words = memo_words
        self.letters = _byte_letters()
        self.marks: dict[str, list[int]] = {}
        ids = lambda text: self._ids([text])[0]
        self.by_word = all(ids(text) == sum(self._ids(text.split()), []) for text in _GAPS)
        self.by_model = self.by_word and all(self._word_ids(w) == ids(w) for w in _WORDS)
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, word: str) -> list[int]:
        """A plain word is one piece for the model; asking the model alone skips the
        normalizer and the split pattern, which take most of the time."""
        if not (plain := _PLAIN(word.lower())):
            return self._ids([word])[0]
        core, marks = plain.groups()
        if not core.isascii():
            core = core.encode().decode("latin-1").translate(self.letters)
        if marks not in self.marks:
            self.marks[marks] = self._ids([marks])[0]
        return [t.id for t in self.model.tokenize(core)] + self.marks[marks]

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.pool = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[str]) -> None:
        n, end = len(self.memo), self.ends[len(self.memo)]
        encoded = [self._word_ids(w) for w in words] if self.by_model else self._ids(words)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        if n + len(words) >= len(self.ends):
            self.ends = np.r_[self.ends, np.zeros(n + len(words), np.int64)]
        if end + len(flat) > len(self.pool):
            self.pool = np.r_[self.pool[:end], np.empty(end + 2 * len(flat), np.uint32)]
        self.ends[n + 1 : n + 1 + len(words)] = end + np.cumsum(lengths)
        self.pool[end : end + len(flat)] = flat
        self.memo.update(zip(words, range(n, n + len(words)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text ``t`` has ``ids[offsets[t]:offsets[t + 1]]``; NULL has none."""
        if not self.by_word:
            encoded = self._ids([t or "" for t in texts.to_pylist()])
            offsets = np.r_[0, np.cumsum([len(ids) for ids in encoded], dtype=np.int64)].astype(np.int64)
            return np.fromiter((i for ids in encoded for i in ids), np.uint32, int(offsets[-1])), offsets
        words = split_words(texts)
        if len(self.memo) > self.memo_words:
            self._forget()
        if unseen := [w for w in words.distinct if w not in self.memo]:
            self._learn(unseen)
        at = np.fromiter(map(self.memo.__getitem__, words.distinct), np.int64, len(words.distinct))
        start, length = self.ends[at][words.codes], (self.ends[at + 1] - self.ends[at])[words.codes]
        before = np.r_[0, np.cumsum(length)]
        ids = self.pool[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        return ids, before[words.offsets]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int = END_OF_TEXT) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
