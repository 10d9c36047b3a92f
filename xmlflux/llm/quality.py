"""Quality rules by distribution divergence.

Each document's histograms of character classes and of common words are compared with those of
its language by Jensen-Shannon distance (0: equal, 1: disjoint). The language references are counted over
the whole corpus: the mean character-class histogram of the language's documents, and the shares
of its most common words. Documents mostly in capitals or strewn with symbols don't count towards
them. Short texts have noisy histograms, so each comparison has a minimum
length below which it says nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlflux.llm.documents import keep, map_texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
REPEAT_WINDOW = 8

#: Character classes: lower case, upper case, digits, white space, symbols, exclamations, other ASCII, beyond ASCII
CLASSES = np.full(256, 6, np.uint8)
CLASSES[128:] = 7
for _code, _members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", SPACES, SYMBOLS, b"!")
):
    CLASSES[list(_members)] = _code
N_CLASSES = 8

MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def class_shares(data: bytes) -> np.ndarray:
    """Share of each character class among the bytes of a text."""
    counts = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=N_CLASSES)
    return counts / max(1, len(data))


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms that each sum to one, with logarithms to base 2."""
    m = (p + q) / 2
    divergence = 0.0
    for x in (p, q):
        seen = x > 0
        divergence += 0.5 * float(np.sum(x[seen] * np.log2(x[seen] / m[seen])))
    return min(1.0, max(0.0, divergence)) ** 0.5


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word, the same for equal words within one process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def repeated_words(h: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """How many of the hashed words lie in a run of ``window`` words that occurs twice or more."""
    n_words, n = len(h), len(h) - window + 1
    if n < 2:
        return 0
    width = 1
    while width < window:  # the hash of 2k words from those of k words
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15) + (h[width:] ^ (h[width:] >> np.uint64(29)))
        width *= 2
    ordered = np.sort(h)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = True
    starts[order[:-1][same]] = True
    edges = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(starts)
    edges[at] += 1
    edges[at + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str) -> tuple[bytes, np.ndarray, tuple[int, int, int, int, int]]:
    """The text's bytes, its words' hashes, and n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text) - (len(data) - len(data.translate(None, SPACES)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    h = hashes(words)
    return data, h, (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(h))


def language_references(docs: DataFrame, common_words: int = 40, min_words: int = 20) -> dict[str, tuple]:
    """Per language: mean character-class shares, its commonest words and their shares.

    Words of every length are counted, over every document. Only the finished references reach the driver: per language
    ``common_words`` words and eight shares. Languages are codes, of which a corpus has few.
    """

    def count(ids, texts, langs):
        words, totals = defaultdict(Counter), defaultdict(lambda: np.zeros(N_CLASSES + 2))
        for text, lang in zip(texts, langs, strict=True):
            data = text.encode("utf-8", "surrogatepass")
            own, shares = data.split(), class_shares(data)
            if len(own) < min_words or shares[0] + shares[7] < 0.6 or shares[4] + shares[5] > 0.01:
                continue
            words[lang or ""].update(own)
            totals[lang or ""] += [*shares, 1, len(own)]
        rows = [(lang, w, float(n)) for lang, found in words.items() for w, n in found.items()]
        # a word holds no blank, so these keys can't meet one
        rows += [(lang, b" %d" % i, float(x)) for lang, sums in totals.items() for i, x in enumerate(sums)]
        return dict(zip(("lang", "word", "n"), zip(*rows, strict=True), strict=True)) if rows else {"lang": [], "word": [], "n": []}

    counts = keep(
        map_texts(docs, count, "lang string, word binary, n double", "lang").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    is_sum = F.substring("word", 1, 1) == F.lit(b" ")
    # a word common in its language is counted in its own right; the rank is taken within slices first
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("word"), F.lit(64))).orderBy(F.desc("n"), "word")
    top = counts.where(~is_sum).withColumn("r", F.row_number().over(sliced)).where(F.col("r") <= common_words)
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = top.withColumn("r", F.row_number().over(ranked)).where(F.col("r") <= common_words)
    found: dict[str, tuple] = {}
    sums = {(r.lang, bytes(r.word)): r.n for r in counts.where(is_sum).collect()}
    shares = defaultdict(list)
    for r in top.collect():
        shares[r.lang].append((-r.n, bytes(r.word), r.n / sums[r.lang, b" %d" % (N_CLASSES + 1)]))
    for lang in {key[0] for key in sums}:
        classes = np.array([sums[lang, b" %d" % i] for i in range(N_CLASSES)]) / sums[lang, b" %d" % N_CLASSES]
        best = sorted(shares[lang])
        found[lang] = (classes, [w for _, w, _ in best], np.array([s for _, _, s in best]))
    return found


def judge(
    docs: DataFrame,
    *,
    max_class_distance: float = 0.2,
    max_word_distance: float = 0.4,
    min_class_chars: int = 100,
    min_words: int = 30,
) -> Callable[[list, list[str], list], dict]:
    """A function that judges texts (ids, texts, languages) against the languages of ``docs``.

    A text fails at once with fewer than 20 words or when more than 30 % of its words lie in
    repeated eight-word runs. Otherwise it is rejected if its character classes (from
    ``min_class_chars`` bytes) or its common words (from ``min_words`` words) are further from its
    language than allowed.
    """
    references = language_references(docs)

    def run(ids, texts, langs):
        common = {}  # the words' hashes in order, and their shares in that order
        for lang, (_, words, shares) in references.items():
            order = np.argsort(hashes(words))
            common[lang] = hashes(words)[order], shares[order]
        out = defaultdict(list)
        out["doc_id"] = ids
        for text, lang in zip(texts, langs, strict=True):
            data, h, measures = measure(text)
            for name, value in zip(MEASURES.split(", ")[1:], measures, strict=True):
                out[name.split()[0]].append(value)
            failed = len(h) < 20 or 100 * measures[-1] > 30 * len(h)
            reference = references.get(lang or "")
            of_classes = of_words = None
            if reference and len(data) >= min_class_chars:
                of_classes = distance(class_shares(data), reference[0])
            if reference and reference[1] and len(h) >= min_words:
                known, expected = common[lang or ""]
                at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                shares = np.bincount(at[known[at] == h], minlength=len(known)) / len(h)
                of_words = distance(np.append(shares, 1 - shares.sum()), np.append(expected, 1 - expected.sum()))
            out["base_failed"].append(failed)
            out["class_distance"].append(of_classes)
            out["word_distance"].append(of_words)
            out["kept"].append(
                not failed and (of_classes or 0) <= max_class_distance and (of_words or 0) <= max_word_distance
            )
        return out

    return run


def judge_quality(docs: DataFrame, **limits: float) -> DataFrame:
    """Measures, distances and verdict of every document: one row each, copies included.

    ``docs`` needs doc_id, text and lang; other columns are ignored, and ``limits`` are those of
    :func:`judge`. A null text is empty and fails; a null language is a language of its own; an
    empty table gives an empty result.
    """
    return map_texts(
        docs, judge(docs, **limits),
        f"{MEASURES}, base_failed boolean, kept boolean, class_distance double, word_distance double", "lang",
    )


def drop_poor(docs: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    verdict = judge(docs, **limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", "lang"))
            yield batch.filter(pa.array(verdict(None, [t or "" for t in texts], langs)["kept"], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
