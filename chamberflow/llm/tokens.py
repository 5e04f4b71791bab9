"""Token ids of whole texts by a ``tokenizers`` file, and hashes of words."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Id that ends each document.
END_ID = 2
#: Words, and runs of lower-case letters, that a worker remembers before it starts afresh.
REMEMBERED = 500_000
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
_PROBE = "It's a Tést,  of WORDS!!! and 12.5 %%% (Größe)\nœuvre\tñandú&&& end."


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file's content, to be sent to the workers. The file is
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` unless a path is given."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Where the tokenizer drops white space and treats each word by itself, a word is encoded
    once and looked up from then on, which is several times faster than encoding the text.
    A probe text shows whether that holds; if not, each text is encoded whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(spec)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self._bytes = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})
        self._words: dict[str, bytes] = {}
        self._letters: dict[str, bytes] = {}
        self._by_word = self._joined(_PROBE) == self._whole(_PROBE)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        return self._joined(text) if self._by_word else self._whole(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _joined(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self._words) > REMEMBERED:
            self._words.clear()
        for word in set(words).difference(self._words):
            self._words[word] = self._word(word)
        return b"".join(map(self._words.__getitem__, words))

    def _word(self, word: str) -> bytes:
        plain = _PLAIN(word)
        if not plain:
            return self._whole(word) if word else b""
        letters, marks = plain[1].lower(), plain[2]
        known = self._letters.get(letters)
        if known is None:
            if len(self._letters) > REMEMBERED:
                self._letters.clear()
            found = self._tokenizer.model.tokenize(letters if letters.isascii() else letters.translate(self._bytes))
            known = self._letters[letters] = b"".join([t.id.to_bytes(4, "little") for t in found])
        if not marks:
            return known
        if marks not in self._words:
            self._words[marks] = self._whole(marks)
        return known + self._words[marks]


@lru_cache(maxsize=1)
def encoder(spec: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(spec)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order; words are what ASCII white space parts."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = ~_SPACE[raw]
    if not inside.any():
        return np.zeros(0, dtype=np.uint64)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    powers = _POWERS if place.max() < len(_POWERS) else np.cumprod(
        np.full(int(place.max()) + 1, _POWERS[0], dtype=np.uint64), dtype=np.uint64)
    return mix(np.add.reduceat(_BYTE_VALUES[raw[inside]] * powers[place], begins) + lengths.astype(np.uint64))


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """The distinct hashes of all runs of ``words`` words, sorted. A shorter text with words is
    one run; a text without words has none."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    runs = np.zeros(len(h) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9FB21C651E98DF25) + h[i:len(h) - size + 1 + i]
    return np.unique(mix(runs))
