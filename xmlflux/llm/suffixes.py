"""Repeated passages across a corpus, found with a distributed, sampled suffix array.

A passage is removed wherever a string of a given length that covers it starts more than once.
Sorting every suffix would move hundreds of times the corpus, so suffixes are sampled by content:
each window of that length elects the start of its smallest-hashed gram, about a third as long.
Equal windows elect the same place, so they meet in the order of the sampled suffixes.

1. Every text reports its elected suffixes. Those whose gram occurs once are done with; equal
   stretches of text count as one from here on, however often they occur.
2. Each task sorts its suffixes into runs, one for each key range, and front-codes them: a suffix
   holds only what differs from the one before it.
3. A loser tree merges the runs of a range. It compares two suffixes from the first byte not yet
   known to be equal, and yields each with the length it shares with the one before.
4. Windows are equal if their suffixes share enough and the few bytes before them agree.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.llm.documents import keep

LENGTH = 400  # bytes of the strings that remove_repeats looks for
CHUNK = 1 << 20  # window starts handled at a time

_U = np.uint64
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BASE = 0x9E3779B97F4A7C15
_POSITION = _U((1 << 24) - 1)


def offsets(length: int) -> int:
    """How many windows of ``length`` bytes can elect one place; their offsets fit in a byte."""
    return min(256, length * 16 // 25)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


UP = _powers(_BASE, CHUNK + 2 * LENGTH)
DOWN = _powers(pow(_BASE, -1, 2**64), CHUNK + 2 * LENGTH)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information in 64-bit numbers over all their bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if reach < width else x


def elect(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The elected suffixes of a chunk of at least ``length`` bytes.

    Returns gram hashes, hashes of the whole stretch of text their windows cover, the first window
    start, and how far the suffix and the last window start lie behind it.
    """
    gram = length - offsets(length) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * UP[: len(data)], out=sums[1:])
    grams = mixed((sums[gram:] - sums[:-gram]) * DOWN[: len(data) - gram + 1])
    # the place in the low bits makes the first of equal grams win
    ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    places = (sliding_min(ranked, offsets(length)) & _POSITION).astype(np.int64)
    turns = np.flatnonzero(np.diff(places)) + 1
    first, last = np.append(0, turns), np.append(turns, len(places)) - 1
    at = places[first]
    stretch = mixed((sums[last + length] - sums[first]) * DOWN[first])
    shape = ((at - first) << 8) | (last - first)
    return grams[at], mixed(stretch + shape.astype(np.uint64)), first, shape


def _elected(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, sizes, found = [], [], []
        for row, size, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer(text, np.uint8)
            for start in range(0, size - length + 1, CHUNK):
                gram, span, first, shape = elect(data[start : start + CHUNK + length - 1], length)
                found.append((gram, span, first + start, shape))
                rows.append(np.full(len(gram), row))
                sizes.append(np.full(len(gram), size))
        if found:
            gram, span, first, shape = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [gram.view(np.int64), span.view(np.int64), np.concatenate(rows), np.concatenate(sizes), first, shape]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            names = ["gram", "span", "row", "size", "first", "shape"]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], names)


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, then what names a text in joins (a hash and its size), then its UTF-8 bytes."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    names = F.xxhash64("doc_id", "text").alias("_row"), F.octet_length(data).alias("_size")
    return docs.select(*columns, *names, data.alias("_data"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column compressed, so that texts move in less than half their size."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array([pack(t) for t in batch.columns[-1].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffix of each wanted stretch, then what lies before it, backwards: one key to sort by."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = unpack(text)
            for x in wanted:
                first, at, last = x["first"], x["first"] + (x["shape"] >> 8), x["first"] + (x["shape"] & 255)
                key = data[at : last + length] + data[first:at][::-1]
                out.append((x["gram"], x["span"], x["n"], x["shape"], key))
        if out:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                ["gram", "span", "n", "shape", "key"],
            )


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
            return known + n - (differ.bit_length() + 7) // 8
        known += 64
    return end


def front_code(keys: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """A sorted run as shared lengths, the remaining bytes joined, and their lengths."""
    common = [0, *(shared(a, b) for a, b in zip(keys, keys[1:], strict=False))][: len(keys)]
    rests = [key[n:] for key, n in zip(keys, common, strict=True)]
    return common, b"".join(rests), [len(x) for x in rests]


def decoded(common: list[int], rests: bytes, lengths: list[int]) -> Iterator[tuple[int, bytes]]:
    """The keys of a front-coded run, each with the length it shares with the one before."""
    key, at = b"", 0
    for n, length in zip(common, lengths, strict=True):
        key = key[:n] + rests[at : at + length]
        at += length
        yield n, key


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs with a loser tree, as (run, length shared with the key before, key).

    Each loser remembers how long a prefix it shares with the key that beat it. A newcomer knows
    the same about the key just put out, so most matches are decided by these two lengths, and
    the others start behind them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size
    known = [0] * size
    for i, run in enumerate(runs):
        known[i], heads[i] = next(run, (0, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; ``known`` of the loser becomes the length it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = shared(x, y, known[a])
        if n == len(x) or (n < len(y) and x[n] < y[n]):
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    losers = [0] * size
    winners = [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best] is not None:
        yield best, known[best], heads[best]
        known[best], heads[best] = next(runs[best], (0, None))
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def equal_windows(shares: np.ndarray, keys: list[bytes], shapes: np.ndarray, counts: np.ndarray, length: int = LENGTH):
    """Which windows of sorted suffixes occur twice or more.

    Returns (suffix, window) index arrays of the repeated windows, and as (fingerprint, suffix,
    window, known to be repeated) those that may have equals beyond the first or the last suffix.
    """
    back, width = shapes >> 8, shapes & 255
    rights = length + width - back
    before = np.zeros((len(keys), offsets(length)), np.uint8)
    for i, (key, right) in enumerate(zip(keys, rights, strict=True)):
        before[i, : len(key) - right] = np.frombuffer(key, np.uint8, offset=right)
    left = np.zeros(len(keys), np.uint64)
    found, border = [], []
    for d in range(offsets(length)):  # d: how far the window starts before its suffix
        if d:
            left = left * _U(_BASE) + _BYTES[before[:, d - 1]]
        own = np.flatnonzero((d <= back) & (d >= back - width))
        if not len(own):
            continue
        group = np.cumsum(shares < length - d)
        prints = mixed(mixed(group[own].astype(np.uint64)) + left[own])
        _, which = np.unique(prints, return_inverse=True)
        total = np.bincount(which, counts[own])[which]
        windows = back[own] - d
        twice = total >= 2
        found.append((own[twice], windows[twice]))
        for end in {group[0], group[-1]}:
            near = np.flatnonzero(group[own] == end)
            if not len(near):
                continue
            right = hashlib.blake2b(keys[own[near[0]]][: length - d], digest_size=8).digest()
            name = mixed(left[own[near]] + _U(int.from_bytes(right, "little")))
            _, one = np.unique(name, return_index=True)
            border.append((name[one], own[near][one], windows[near][one], twice[near][one]))
    join = lambda parts, n: [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * n
    return join(found, 2), join(border, 4)


def _ranges(suffix: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows, as suffix, first and last window."""
    order = np.lexsort((window, suffix))
    suffix, window = suffix[order], window[order]
    new = np.flatnonzero((np.diff(suffix) != 0) | (np.diff(window) > 1)) + 1
    first, last = np.append(0, new), np.append(new, len(suffix)) - 1
    return (suffix[first], window[first], window[last]) if len(suffix) else (suffix, window, window)


RUN = "part int, common array<int>, rests binary, lengths array<int>, gram array<long>, span array<long>, n array<long>, shape array<int>"
HIT = "gram long, span long, from int, to int, print long, known boolean"


def _merged(table: pa.Table, length: int) -> pa.Table:
    """Merge the runs of one key range and find its repeated windows."""
    runs = table.to_pylist()
    order: list[tuple[int, int]] = []
    used = [0] * len(runs)
    keys, shares, seen = [], [], set()
    least = length
    for run, common, key in merge_runs([decoded(r["common"], r["rests"], r["lengths"]) for r in runs]):
        at = used[run]
        used[run] += 1
        least = min(least, common)
        name = runs[run]["gram"][at], runs[run]["span"][at]
        if name in seen:  # a repeated row of the table brought the same stretch again
            continue
        seen.add(name)
        order.append((run, at))
        keys.append(key)
        shares.append(least)
        least = length
    column = lambda name: np.array([runs[r][name][i] for r, i in order], np.int64)
    gram, span = column("gram"), column("span")
    (suffix, window), border = equal_windows(np.array(shares), keys, column("shape"), column("n"), length)
    suffix, first, last = _ranges(suffix, window)
    name, at, own, known = border
    blank = pa.nulls(len(suffix), pa.int64())
    hits = [gram[suffix], span[suffix], first, last, blank, np.ones(len(suffix), bool)]
    open_ends = [gram[at], span[at], own, own, name.astype(np.uint64).view(np.int64), known.astype(bool)]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]
    return pa.table(
        [pa.chunked_array([pa.array(x).cast(t), pa.array(y).cast(t)]) for x, y, t in zip(hits, open_ends, types, strict=True)],
        names=["gram", "span", "from", "to", "print", "known"],
    )


def without(data: bytes, parts: list[dict] | None, least_words: int = 0) -> tuple[bytes, int]:
    """What is left of a text without the given parts, and how many runs these form.

    Runs of fewer than ``least_words`` words stay.
    """
    left, at, runs = [], 0, []
    for start, end in sorted((x["start"], x["end"]) for x in parts or ()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    runs = [run for run in runs if not least_words or len(data[slice(*run)].split()) >= least_words]
    for start, end in runs:
        left.append(data[at:start])
        at = end
    return b"".join([*left, data[at:]]), len(runs)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = unpack(text)
            rest, runs = without(data, spans)
            out.append((doc_id, len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = zip(*out, strict=True) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"],
        )


def repeated_parts(docs: DataFrame, length: int = LENGTH, *, range_size: int = 40_000) -> DataFrame:
    """The ``_parts`` (start, end) of texts covered by strings of ``length`` bytes that start more than once.

    Texts are named by ``_row``, a hash of doc_id and text, and ``_size`` in bytes; parts may overlap.
    Memory is bounded by ``range_size`` distinct suffixes a task and by the longest text. A range
    may end amid equal prefixes, so windows at its ends are compared once more across ranges.
    """
    texts = _texts(docs).toDF("row", "size", "data").where(F.col("size") >= length)
    places = keep(
        texts.mapInArrow(partial(_elected, length=length), "gram long, span long, row long, size int, first int, shape int"),
        "suffixes",
    )
    stretches = places.groupBy("gram", "span").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("row", "size", "first", "shape"))
    )
    repeated = stretches.groupBy("gram").agg(F.sum("n").alias("all")).where("all > 1").select("gram")
    wanted = stretches.join(repeated, "gram").groupBy("row", "size").agg(
        F.collect_list(F.struct("gram", "span", "n", "first", "shape")).alias("wanted")  # of one text
    )
    keys = keep(
        texts.mapInArrow(_packed, texts.schema).join(wanted, ["row", "size"]).select("data", "wanted")
        .mapInArrow(partial(_cut, length=length), "gram long, span long, n long, shape int, key binary"),
        "suffix-keys",
    )
    # about 32 keys for each range, whatever the size of the corpus
    parts = -(-keys.count() // range_size)
    share = F.pmod("span", F.lit(max(1, range_size // 32))) == 0
    sample = sorted(bytes(r.key) for r in keys.where(share).select("key").collect()) if parts > 1 else []
    ends = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(*(batch.column(c).to_pylist() for c in ("key", "gram", "span", "n", "shape")), strict=True))
            by_part: dict[int, list] = {}
            for row in rows:
                by_part.setdefault(bisect_right(ends, row[0]), []).append(row)
            out = [
                (part, *front_code([x[0] for x in own]), *([x[i] for x in own] for i in range(1, 5)))
                for part, own in by_part.items()
            ]
            if out:
                lists = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3, pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), lists, strict=True)],
                    [x.split()[0] for x in RUN.split(", ")],
                )

    hits = keep(keys.mapInArrow(runs, RUN).groupBy("part").applyInArrow(lambda table: _merged(table, length), HIT), "suffix-matches")
    # windows at the ends of ranges: each range names one at most once
    across = hits.where("print is not null")
    again = across.groupBy("print").count().where("count > 1").select("print")
    across = across.where("not known").join(again, "print").select("gram", "span", "from", "to")
    found = hits.where("print is null").select("gram", "span", "from", "to").unionByName(across)
    return (
        places.join(found, ["gram", "span"])
        .select(F.col("row").alias("_row"), F.col("size").alias("_size"), F.struct(
            (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("end")
        ).alias("part"))
        .groupBy("_row", "_size").agg(F.collect_set("part").alias("_parts"))  # of one text
    )


def remove_repeats(docs: DataFrame, *, range_size: int = 40_000) -> DataFrame:
    """Each document without the passages that occur elsewhere, as ``kept_bytes``.

    A byte goes if a string of 400 bytes that covers it also starts anywhere else in the table,
    the same document included; all occurrences go. One row per row of ``docs``, with n_bytes,
    n_removed, n_spans (runs removed) and kept_sha256. A null text is empty; a null doc_id stays
    null; shorter texts stay whole; other columns are ignored.
    """
    removed = repeated_parts(docs, range_size=range_size)
    texts = _texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id")
    packed = texts.mapInArrow(_packed, texts.schema)
    return packed.join(removed, ["_row", "_size"], "left").select("doc_id", "_data", "_parts").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"
    )


def drop_repeats(docs: DataFrame, *, length: int = 250, least_words: int = 50) -> DataFrame:
    """``docs`` with the passages that occur elsewhere cut out of ``text``.

    A passage is a stretch of text of at least ``least_words`` words, all of it covered by strings of
    ``length`` bytes that also start elsewhere. Shorter phrases that documents share stay.

    All rows and columns stay; a column ``n_chars`` is counted anew. Bytes left of a character
    that a cut splits go too.
    """
    columns = docs.columns
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.columns[-1].to_pylist()
            texts = [
                without(t.encode("utf-8", "surrogatepass"), own, least_words)[0].decode("utf-8", "ignore") if own else t
                for t, own in zip(batch.column(at).to_pylist(), parts, strict=True)
            ]
            kept = [*batch.columns[:-1]]
            kept[at] = pa.array(texts, kept[at].type)
            yield pa.RecordBatch.from_arrays(kept, columns)

    rows = _texts(docs.select(F.struct(*columns).alias("all"), "doc_id", "text"), "all").drop("_data")
    rows = rows.join(repeated_parts(docs, length), ["_row", "_size"], "left")
    cut = rows.select("all.*", "_parts").mapInArrow(run, docs.schema)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else cut
