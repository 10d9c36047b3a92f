"""License scan: notices and identifier tags found by one pass of an Aho-Corasick automaton.

Texts are reduced to lower-case words, so line breaks and punctuation inside a notice don't
matter. After an ``SPDX-License-Identifier`` tag, the rest of the line is a licence expression:
a shunting-yard parser puts it in postfix order, and its value is how far it restricts reuse.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from xmlflux.llm.documents import map_texts

#: Phrases whose places are counted, and their labels
COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notice phrases that only add labels
NOTICES = {
    "apache license": "apache",
    "berkeley software distribution": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
TAG, TAG_WORDS = b"spdx-license-identifier:", "spdx license identifier"

#: How far each label restricts reuse: 0 not at all, 1 completely
RESTRICTION = {
    "0bsd": 0.1, "agpl": 0.8, "apache": 0.2, "artistic": 0.3, "bsd": 0.2, "cc-by": 0.2, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "cc-by-sa": 0.5, "cc0": 0.1,
    "cddl": 0.4, "epl": 0.4, "eupl": 0.5, "gpl": 0.6, "isc": 0.2, "lgpl": 0.4, "mit": 0.2, "mpl": 0.4, "ofl": 0.3, "psf": 0.2,
    "public-domain": 0.1, "reserved": 1.0, "unlicense": 0.1, "wtfpl": 0.1, "zlib": 0.2,
}
UNKNOWN = 0.5

_UPPER = bytes(range(65, 91))
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
#: Bytes of words stay, in lower case; all others become blanks.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@cache
def automaton() -> ahocorasick.Automaton:
    """All phrases with a blank on either side; the value is (blanks inside and before, phrase)."""
    found = ahocorasick.Automaton()
    for phrase in [*COUNTED, *NOTICES, TAG_WORDS]:
        found.add_word(f" {phrase} ", (len(phrase) + 1, phrase))
    found.make_automaton()
    return found


def postfix(tokens: list[str]) -> list[str]:
    """A licence expression in postfix order; ValueError if it isn't one."""
    out, waiting, operand_next = [], [], True
    for token in tokens:
        if operand_next != (token == "(" or token not in PRECEDENCE and token != ")"):
            raise ValueError(f"{token!r} is out of place")
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                raise ValueError("a bracket is closed that wasn't opened")
            waiting.pop()
        elif token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError("the expression is incomplete")
    return out + waiting[::-1]


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family without version and variant."""
    name = identifier.rstrip("+")
    known = [x for x in RESTRICTION if name == x or name.startswith(f"{x}-")]
    return max(known, key=len) if known else name


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels named in an expression, and its restriction.

    With ``or`` the freer licence may be chosen; ``and`` binds to both; an exception after
    ``with`` halves the restriction. What isn't an expression counts up to its first fault. Words that
    are no known licence, nor one's own ("licenseref-"), are such a fault.
    """
    tokens: list[str] = []
    for token in re.findall(r"[()]|[a-z0-9.+-]+", expression):
        named = label_of(token) in RESTRICTION or token.startswith("licenseref-") or tokens[-1:] == ["with"]
        if not (named or token in PRECEDENCE or token in "()"):
            break
        tokens.append(token)
    while tokens:
        try:
            ordered = postfix(tokens)
            break
        except ValueError:
            tokens.pop()
    else:
        return set(), 0.0
    stack: list[tuple[set[str], float]] = []
    for token in ordered:
        if token not in PRECEDENCE:
            stack.append(({label_of(token)}, RESTRICTION.get(label_of(token), UNKNOWN)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, a / 2))
        else:
            stack.append((left | right, min(a, b) if token == "or" else max(a, b)))
    return stack[0]


def scan(text: str) -> dict:
    """What one text says about its licence."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.translate(WORD_BYTES).split()
    joined = " " + b" ".join(words).decode("latin-1") + " "
    starts, base, labels, score = [], set(), set(), 0.0
    seen = word = 0
    tagged = False
    places = []
    for end, (length, phrase) in automaton().iter(joined):
        places.append((end - length, phrase))
    for at, phrase in sorted(places):
        word += joined.count(" ", seen, at)
        seen = at
        if phrase in COUNTED:
            starts.append(word)
            base.add(COUNTED[phrase])
        elif phrase == TAG_WORDS:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    labels |= base
    score = max((RESTRICTION[x] for x in labels), default=0.0)
    if tagged:
        for part in data.translate(LOWER).split(TAG)[1:]:
            named, restriction = evaluate(part.split(b"\n", 1)[0].decode("latin-1"))
            labels |= named
            score = max(score, restriction)
    return {
        "n_words": len(words), "n_base": len(starts),
        "first_word": starts[0] if starts else None, "last_word": starts[-1] if starts else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": score,
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its licence labels and ``score``, its restriction from 0 to 1.

    ``first_word`` and ``last_word`` are the first and last place of a counted phrase. A null or
    empty text has no words and no labels; copies are judged alike, and other columns are ignored.
    """

    def run(ids, texts):
        out = defaultdict(list, doc_id=ids)
        for text in texts:
            for name, value in scan(text).items():
                out[name].append(value)
        for name in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"):
            out[name]
        return out

    return map_texts(
        docs, run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
