"""Operators that read documents one by one, and those that place them."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from xmlflux.llm import licenses, mixing, packing, quality, quotations, sharding
from xmlflux.llm.tokens import read_tokenizer, tokenizer

ODD = [None, "", " \n\t", "\0 a\0b <|endoftext|> ΑΣ é é İ", "word " * 3000, "Hello, World! it's 12.5%\nHello"]


@pytest.fixture(scope="module")
def docs(spark):
    plain = [" ".join(f"{'the of and to in'.split()[j % 5]} w{(i * j) % 97}" for j in range(40)) for i in range(60)]
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(ODD + plain)]
    return spark.createDataFrame([*rows, (None, "copy", "en", "s0"), rows[-1]], "doc_id long, text string, lang string, source string")


def test_quality_measures_of_small_texts(docs):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert found[0][1:6] == (0, 0, 0, 0, 0) and found[0].base_failed and not found[0].kept
    assert found[4].n_words == found[4].n_repeat_words == 3000 and found[4].base_failed
    assert (found[5].n_words, found[5].n_symbols, found[5].n_dup_lines) == (5, 1, 0)
    assert quality.drop_poor(docs).columns == docs.columns
    assert quality.drop_poor(docs).count() == quality.judge_quality(docs).where("kept").count()
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_common_words_of_any_script_are_counted(spark):
    rows = [(i, "यह किताब मेज पर है और वह घर में है " * 3, "hi") for i in range(3)]
    found = quality.language_references(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["hi"]
    assert found[1][0] == "है".encode() and "किताब".encode() in found[1] and abs(found[2].sum() - 1) < 1e-9


def test_quality_verdicts_agree_with_labels(spark):
    folder = f"{data_root()}/sf0.01"
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    counts = Counter((r.quality, r.kept) for r in judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect())
    assert counts[1, True] > 0.98 * (counts[1, True] + counts[1, False])
    assert counts[0, False] > 0.9 * (counts[0, True] + counts[0, False])


def test_licence_phrases_and_expressions(spark):
    texts = ["All rights\nreserved. CC-BY, cc by", None, "# SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0\nx", "accby"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0][1:7] == (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved")
    assert rows[1][1:7] == (0, 0, None, None, "", "") and rows[3].n_base == 0
    assert rows[2].labels == "apache,gpl,mit" and rows[2].score == 0.2


def test_words_that_name_no_licence_give_no_label():
    assert licenses.evaluate("see the license file") == (set(), 0.0)
    assert licenses.evaluate("mit see the license file")[0] == {"mit"}
    assert licenses.evaluate("(mit or licenseref-own) and gpl-2.0 with some-exception")[0] == {"mit", "licenseref-own", "gpl"}


def test_packed_pieces_give_back_every_text(docs):
    whole = tokenizer(read_tokenizer()).whole
    pieces = packing.pack_documents(docs.where("doc_id is not null").distinct()).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(ids[p.doc_id]) and len(p.ids) == 4 * p.length
        ids[p.doc_id] += memoryview(bytes(p.ids)).cast("I").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    for r in docs.where("doc_id is not null").collect():
        assert ids[r.doc_id] == [*whole.encode(r.text or "", add_special_tokens=False).ids, 2], r.doc_id
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 4096


def test_sources_interleave_within_a_block_of_their_weights(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 4 > 0, "big").otherwise(None).alias("source"))
    order = mixing.mix_sources(rows, {"big": 1.0, None: 1.0}, block_rows=8, bucket_rows=500).orderBy("mix_position").collect()
    assert len(order) == 4000 and len({r.mix_position for r in order}) == 4000
    small = 0
    for i, r in enumerate(order[:1900], 1):  # until the small source runs out
        small += r.source is None
        assert abs(small - i / 2) <= 8
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_mixing_keeps_columns_of_any_name(spark):
    rows = spark.range(90).selectExpr("id as doc_id", "'t' as text", "'s' as source", "id as _row", "id + 1 as _source", "id + 2 as column0")
    mixed = mixing.mix_sources(rows)
    assert mixed.columns == [*rows.columns, "mix_position"]
    assert sorted(tuple(r)[:-1] for r in mixed.collect()) == sorted(tuple(r) for r in rows.collect())


def _slots(blocks, weights):
    """Every source's slots, from the phases of a schedule."""
    phases, slots = mixing.schedule(blocks, weights), {}
    for source, n in blocks.items():
        own = [p for p in phases if source in p.first]
        ends = [*(p.first[source] for p in own[1:]), n]
        slots[source] = [p.start + (b - p.first[source]) // p.quota[source] * p.length + p.slots[source][(b - p.first[source]) % p.quota[source]]
                         for p, end in zip(own, ends, strict=True) for b in range(p.first[source], end)]
    return slots


def test_uneven_weights_hold_over_long_runs():
    weights = {f"s{i}": 1.0 for i in range(20)} | {"rare": 0.003, "big": 7.3}
    slots = _slots(dict.fromkeys(weights, 20_000), weights)
    end = slots["big"][-1] + 1  # the first source to run out
    assert end > 70_000
    for source, own in slots.items():
        due = np.array([i for i in own if i < end]) * weights[source] / sum(weights.values())
        assert np.all(np.abs(due - np.arange(len(due))) <= 1.001), source
    assert sorted(i for own in slots.values() for i in own) == list(range(20_000 * len(weights)))


def test_cycles_repeat_without_drift(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CYCLE", 64)
    blocks, weights = {"a": 3000, "b": 1000, "c": 777, "d": 1}, {"a": 33.0, "b": 20.0, "c": 10.0, "d": 1.0}
    slots = _slots(blocks, weights)
    assert sorted(i for own in slots.values() for i in own) == list(range(sum(blocks.values())))
    assert sum(len(own) for p in mixing.schedule(blocks, weights) for own in p.slots.values()) <= 4 * 66
    begin, end = slots["d"][0] + 1, slots["b"][-1] + 1  # a, b and c are left
    for source in "abc":
        had = np.searchsorted(slots[source], np.arange(begin, end)) - np.searchsorted(slots[source], begin)
        quota = round(weights[source] / 63 * 64)
        assert np.all(np.abs(had - np.arange(end - begin) * quota / 64) < 1), source
    rows = spark.createDataFrame([(i, "t", s) for s, n in blocks.items() for i in range(n)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(rows, weights, block_rows=1, bucket_rows=300).collect()
    assert {s: sorted(r.mix_position for r in mixed if r.source == s) for s in blocks} == slots


def test_sequences_follow_the_order_of_the_mix(spark):
    # short texts of one source come first, then long ones of another, then short ones again
    rows = [(i, "word " * (900 if 400 <= i < 800 else 90), i) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long").repartition(5)
    pieces = packing.pack_documents(docs, order="place", at_once=20_000).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(1200))
    found = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert max(abs(i - place) for place, i in enumerate(found)) < 300
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 4096


def test_shards_take_their_share_and_few_keys_move(spark):
    keys = spark.range(20_000).select("id", F.lit(1).alias("slot"))
    shards = {f"s{i}": 1.0 for i in range(9)} | {"s9": 2.0}
    before = {r.id: r.shard for r in sharding.assign_shards(keys, "id", shards).collect()}
    after = {r.id: r.shard for r in sharding.assign_shards(keys, "id", {k: v for k, v in shards.items() if k != "s3"}).collect()}
    counts = Counter(before.values())
    assert 1.7 < counts["s9"] / counts["s0"] < 2.3
    assert sum(before[i] != after[i] for i in before if before[i] != "s3") < 0.1 * len(before)


def test_quotes_link_replies_to_what_they_answer(spark):
    # made-up messages
    messages = [
        (1, "Shall we meet on Monday at noon?"),
        (2, "> Shall we meet  on monday at noon?\nNo, I am away then."),
        (3, ">> Shall we meet on Monday at noon?\n> No, I am away then.\nTuesday?"),
        (4, "> never written by anyone here\nHm."),
        (5, None), (None, "> Shall we meet on Monday at noon?\nYes"),
    ]
    found = {r.message_id: r[1:] for r in quotations.link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert found[1] == (None, 1, 0, "user", "Shall we meet on Monday at noon?")
    assert found[2] == (1, 1, 1, "assistant", "No, I am away then.")
    assert found[3] == (2, 1, 2, "user", "Tuesday?")
    assert found[4] == (None, 4, 0, "user", "Hm.") and found[5] == (None, 5, 0, "user", "")


def test_quotes_find_their_conversation_among_equal_messages(spark):
    # made-up mail: every conversation opens alike, and some go on alike
    said = lambda c, turn: ["Can you send me the report for this week?", f"Here is report {c % 3} of the finance team", "Thanks, that is all I need"][turn]
    rows = [(c * 10 + turn, "".join(f"> {said(c, turn - 1)}\n" * (turn > 0)) + said(c, turn)) for c in range(200) for turn in range(3)]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string").repartition(4)).collect()
    assert {(r.message_id, r.parent_id, r.conversation_id, r.depth) for r in found} == {
        (c * 10 + turn, c * 10 + turn - 1 if turn else None, c * 10, turn) for c in range(200) for turn in range(3)}
