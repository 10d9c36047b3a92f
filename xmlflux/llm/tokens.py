"""Subword ids of whole texts, with each distinct word tokenised once."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

MOST_WORDS = 600_000  # words remembered at a time, about 120 MB
CHUNK = 2_000_000  # characters tokenised at a time, unless one text is longer


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON, to send to the executors; by default of the word tokenizer in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# marks after a word, up to white space: the tokenizer parts these from letters and digits anyway
MARKS = re.compile(rb"[!-/:-@[-`{-~](?<=[A-Za-z0-9].)[!-/:-@[-`{-~]*(?=[ \t-\r]|\Z)")


def split(text: str) -> list[bytes]:
    """The words of a text. They are made alike where that can't change their ids, so fewer must be encoded."""
    data = text.encode("utf-8", "replace")
    if b"<|" not in data:  # may begin a special token
        data = MARKS.sub(rb" \g<0>", data)
        if b"\xcc" not in data and b"\xcd" not in data:  # accents of their own may join a letter of one case only
            data = data.lower()
    return data.split()


def normal(word: bytes) -> str:
    """A word composed (NFC) and in lower case, letter by letter."""
    if word.isascii():
        return word.lower().decode()
    text = unicodedata.normalize("NFC", word.decode("utf-8", "replace"))
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + count]``, one after another."""
    ends = np.cumsum(counts)
    return values[np.arange(counts.sum()) + np.repeat(starts - ends + counts, counts)]


class WordTokenizer:
    """Encodes words apart from each other: for tokenizers that drop case and white space."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(spec)
        # most of a word's cost is in normalising it, which Python does faster for plain words
        self.bare = Tokenizer.from_str(json.dumps(json.loads(spec) | {"normalizer": None}))
        (self.between,) = self.bare.encode("\0", add_special_tokens=False).ids
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts, self.counts, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, words: list[bytes]) -> None:
        """Encode new words and remember them."""
        plain = [w for w in words if b"\0" not in w and b"<|" not in w]
        odd = [w for w in words if b"\0" in w or b"<|" in w]
        joined = [" \0 ".join(map(normal, plain[i : i + 500])) for i in range(0, len(plain), 500)]
        found = []
        for e in self.bare.encode_batch_fast(joined, add_special_tokens=False):
            found += [*e.ids, self.between]
        ids = np.array(found, np.int32)
        ends = np.flatnonzero(ids == self.between)
        counts = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != self.between]
        for word in odd:
            own = self.whole.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids, counts = np.append(ids, np.array(own, np.int32)), np.append(counts, len(own))
        self.known.update(zip(plain + odd, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.uses = np.append(self.uses, np.zeros(len(counts), np.int64))
        self.ids = np.append(self.ids, ids)

    def forget(self) -> None:
        """Forget the less used half of the words."""
        order = np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2]
        words = list(self.known)
        self.known = {words[i]: n for n, i in enumerate(order)}
        self.starts, self.counts, self.uses = self.starts[order], self.counts[order], self.uses[order] // 2
        self.ids = gather(self.ids, self.starts, self.counts)
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str]):
        """Yield the ids of each text in turn."""
        at = 0
        while at < len(texts):
            chunk, size = [], 0
            while at < len(texts) and (not chunk or size + len(texts[at]) <= CHUNK):
                chunk.append(split(texts[at]))
                size += len(texts[at])
                at += 1
            words = [w for own in chunk for w in own]
            new = list(set(words).difference(self.known))
            if new and len(self.known) + len(new) > MOST_WORDS:
                self.forget()
                new = list(set(words).difference(self.known))
            if new:
                self.learn(new)
            which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            counts = self.counts[which]
            self.uses += np.bincount(which, minlength=len(self.uses))
            flat = gather(self.ids, self.starts[which], counts)
            ends = np.append(0, np.cumsum(counts))
            n = 0
            for own in chunk:
                yield flat[ends[n] : ends[n + len(own)]]
                n += len(own)


@lru_cache(maxsize=1)
def tokenizer(spec: str) -> WordTokenizer:
    """This process's tokenizer, kept between batches."""
    return WordTokenizer(spec)
