"""Token ids of whole texts, with a public tokenizer file and a cache of words per Python worker."""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np

from airsift.llm.common import worker_cache

# Words whose ids a worker keeps.
CACHE_WORDS = 600_000
# Characters of short texts whose words are looked up together, and new words that are encoded together.
TOGETHER = 1 << 16
NEW_WORDS = 500
# White space to Python, but not to the tokenizer, and what makes a word in a text that holds it.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# Marks that end a word. Apart from their word, it has the same ids as without them, so it is encoded only once.
MARKS = re.compile(r"(?<=[A-Za-z0-9])[!-.:;?]++(?!\S)")


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    The driver reads it and ships it to the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Exact for byte-level tokenizers whose split pattern drops white space, never crosses it, and parts letters and
    digits from the marks after them, such as the ``word_bpe`` vocabulary: a text's ids are then those of its words in order.
    A worker keeps the tokenizer and the ids of up to ``cache_words`` words from task to task.
    """

    def __init__(self, content: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.name, self.cache_words = f"tokens-{zlib.crc32(content.encode())}", cache_words
        cache = worker_cache(self.name, cache_words)
        if None not in cache:  # no word is None, so the tokenizer has its place there
            cache[None] = self._load(content)
        self.tokenizer, self.widths = cache[None]

    @staticmethod
    def _load(content: str) -> tuple:
        """The tokenizer, and how many bytes of text each of its ids stands for."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        suffix = json.loads(content)["model"].get("end_of_word_suffix") or ""
        vocabulary = tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            widths[i] = len(token.removesuffix(suffix))
        return tokenizer, widths

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The unsigned 32-bit ids of each text, closed with ``end_id``; a null text is empty."""
        end = np.array([end_id], dtype="<u4").tobytes()
        out, part, size = [], [], 0
        # A few texts at a time: the words of a whole batch take ten times the memory of its texts.
        for text in texts:
            if part and size + len(text or "") > TOGETHER:
                out += self._encode(part)
                part, size = [], 0
            part.append(text or "")
            size += len(part[-1])
        return [np.frombuffer(ids + end, dtype="<u4") for ids in out + self._encode(part)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        words = [WORD.findall(x) if SEPARATORS.search(x) else MARKS.sub(r" \g<0>", x).split() for x in texts]
        cache = worker_cache(self.name, self.cache_words)
        new = list(set().union(*words).difference(cache))
        for i in range(0, len(new), NEW_WORDS):
            part = new[i : i + NEW_WORDS]
            cache.update(zip(part, self._together(part) or self._singly(part)))
        return [b"".join(map(cache.__getitem__, x)) for x in words]

    def _singly(self, words: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _together(self, words: list[str]) -> list[bytes] | None:
        """The ids of each word from one text of all, which takes half the time; None if they can't be told apart.

        The bytes that the ids stand for show where each word ends, once it is normalised like the text.
        """
        text, normalizer = " ".join(words), self.tokenizer.normalizer
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        plain = (normalizer.normalize_str(text) if normalizer else text) + " "
        ends = np.flatnonzero(np.frombuffer(plain.encode(), np.uint8) == 32)
        ends -= np.arange(len(ends))
        reached = np.append(0, np.cumsum(self.widths[ids]))
        cuts = np.searchsorted(reached, ends)
        if len(ends) != len(words) or cuts[-1] != len(ids) or (reached[cuts] != ends).any():
            return None
        data, cuts = ids.tobytes(), [0, *(4 * cuts).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]
