"""Token ids of whole texts, equal to the tokenizer's own, with each distinct word encoded once.

A tokenizer that drops white space encodes a text as the ids of its words in
turn, so a worker keeps the ids of words it has met. New plain words are
encoded many to a call, and the vocabulary's end-of-word mark tells where
each one's ids end. A tokenizer without these properties gets whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Texts whose lower case and word boundaries are the same under every Unicode version.
PLAIN_TEXT = r"^[\x00-\x7FÀ-ÖØ-öø-ÿ]*$"
PLAIN_WORD = r"^([a-zß-öø-ÿ]+|[.,])$"


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """``max_words`` bounds the words kept in memory; the store starts anew when it is full."""

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}
        one = self._encode(["a", " b", "a  b\n"])
        self.by_word = one[0] + one[1] == one[2]
        with open(path, encoding="utf-8") as file:
            suffix = json.load(file)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=np.uint32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array, at_once: int = 500) -> None:
        """Adds ``words`` to the known ones."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        odd = words.filter(pc.invert(plain)).to_pylist()
        self.known.update(zip(odd, self._encode(odd)))
        words = words.filter(plain).to_pylist()
        for at in range(0, len(words), at_once):
            part = words[at:at + at_once]
            ids = np.frombuffer(self._encode([" ".join(part)])[0], dtype=np.uint32)
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(part):
                data, bounds = ids.tobytes(), [0, *(stops * 4).tolist()]
                self.known.update((w, data[a:b]) for w, a, b in zip(part, bounds, bounds[1:]))
            else:
                self.known.update(zip(part, self._encode(part)))

    @staticmethod
    def _simplified(texts: pa.Array) -> pa.Array:
        """Plain texts in lower case, with stops and commas set apart from the words before them: fewer distinct words
        with the same ids."""
        plain = pc.match_substring_regex(texts, PLAIN_TEXT)
        lower = pc.replace_substring_regex(pc.utf8_lower(texts), r"([a-zß-öø-ÿ])([.,])([ \t\n\r]|$)", r"\1 \2\3")
        return pc.if_else(plain, lower, texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start, with the end of the last; NULL has none."""
        texts = texts.fill_null("")
        if not self.by_word:
            each = self._encode(texts.to_pylist())
            return np.frombuffer(b"".join(each), dtype=np.uint32), np.cumsum([0, *(len(x) // 4 for x in each)])
        words = pc.ascii_split_whitespace(self._simplified(texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.max_words:
            self.known = {"": b""}
        if new := [i for i, w in enumerate(distinct) if w not in self.known]:
            self._learn(coded.dictionary.take(pa.array(new)))
        each = [self.known[w] for w in distinct]
        table = np.frombuffer(b"".join(each), dtype=np.uint32)
        lengths = np.fromiter(map(len, each), dtype=np.int64, count=len(each)) // 4
        starts = np.cumsum(lengths) - lengths
        picked = coded.indices.to_numpy()
        counts = lengths[picked]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = table[np.repeat(starts[picked] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = words.offsets.to_numpy()
        return ids, ends[bounds - bounds[0]]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
