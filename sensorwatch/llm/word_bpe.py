"""Encoding with a tokenizer that drops white space, a word at a time.

Such a tokenizer gives a text the ids of its words, one after the other, so
each distinct word needs encoding only once per worker. New words are encoded
together: one whose ids end one word for the tokenizer is told apart by that.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MOST_WORDS = 700_000
TOGETHER = 64
STRETCH = 1 << 18  # words whose ids are laid out at once
STOPS = (",", ".")


def tokenizer_json(spark: SparkSession, folder: str | None = None) -> str:
    """The tokenizer's file, read through Spark; in ``TOKENIZER_DIR`` by default."""
    path = os.path.join(os.path.abspath(folder or os.environ["TOKENIZER_DIR"]), "word_bpe_49k.json")
    return bytes(spark.read.format("binaryFile").load(f"file://{path}").select("content").first()[0]).decode()


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordEncoder:
    """The worker's own encoder, kept from task to task."""
    return WordEncoder(tokenizer)


class WordEncoder(dict):
    """Maps words to their ids, as bytes of 32-bit little-endian integers.

    Words are kept until there are ``MOST_WORDS``, then all are forgotten, so
    memory stays bounded whatever the corpus holds.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For some texts at a time: the number of the first, the ids of all,
        one text after the other, and how many ids each has."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self]
        if len(self) + len(new) > MOST_WORDS:
            self.clear()
            new = distinct
        self.learn(new)
        known = [self[word] for word in distinct]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, firsts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        used = words.indices.to_numpy()
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        del words, distinct, known
        cuts = [*np.flatnonzero(np.diff(bounds[:-1] // STRETCH, prepend=-1)).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            here = used[bounds[a] : bounds[b]]
            taken = sizes[here]
            ends = np.cumsum(taken)
            places = np.repeat(firsts[here] - (ends - taken), taken)
            places += np.arange(len(places))
            yield a, ids[places], np.diff(np.concatenate([[0], ends])[bounds[a : b + 1] - bounds[a]])

    def learn(self, words: Iterable[str]) -> None:
        # A comma or full stop behind a letter is a word of its own for the tokenizer.
        letters, stopped, alone = set(), [], [stop for stop in STOPS if stop not in self]
        for word in words:
            if not word:
                self[word] = b""
            elif word.isalpha():
                letters.add(word)
            elif word[-1] in STOPS and word[:-1].isalpha():
                stopped.append(word)
                if word[:-1] not in self:
                    letters.add(word[:-1])
            else:
                alone.append(word)
        letters = sorted(letters)
        groups = [letters[start : start + TOGETHER] for start in range(0, len(letters), TOGETHER)]
        for group, ids in zip(groups, self._encode([" ".join(group) for group in groups])):
            cuts = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
            if len(cuts) == len(group) + 1:
                raw = ids.tobytes()
                self.update((word, raw[a:b]) for word, a, b in zip(group, cuts, cuts[1:]))
            else:
                alone += group
        for word, ids in zip(alone, self._encode(alone)):
            self[word] = ids.tobytes()
        for word in stopped:
            self[word] = self[word[:-1]] + self[word[-1:]]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encoded]
