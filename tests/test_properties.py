"""Property checks: escaping survives the whole conversion, and the routing laws always hold."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import DOC_XSD, DOC_XSLT, doc, message, write_folder
from xmlflux.functions import jvm
from xmlflux.plans import reports
from xmlflux.plans.runs import run_job

# Characters XML 1.0 allows in text, including ones that need escaping; no surrogates.
XML_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"
                                          ).filter(lambda c: c in "\t\n" or ord(c) >= 0x20), max_size=40)


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


@settings(max_examples=4, deadline=None)
@given(st.lists(XML_TEXT, min_size=1, max_size=30))
def test_escaped_text_round_trips_through_validate_transform_flatten(spark, texts):
    jvm.ensure_registered(spark)
    df = spark.createDataFrame([(i, doc(_escape(t))) for i, t in enumerate(texts)], "i int, v string")
    out = df.select(
        "i", jvm.validate(F.lit(DOC_XSD), F.col("v")).alias("val"),
        jvm.flatten(jvm.transform(F.lit(DOC_XSLT), F.col("v"))["result"]).alias("pairs"),
    ).collect()
    for r in sorted(out, key=lambda r: r.i):
        assert r.val.reason is None
        assert dict((p.name, p.text) for p in r.pairs)["id"] == texts[r.i]


KINDS = {
    "valid": lambda i: doc(f"v{i}"),
    "malformed": lambda i: f"<doc><id>{i}</id>",
    "out_of_range": lambda i: doc(f"r{i}", n="12"),
    "tombstone": lambda i: None,
    "halt": lambda i: doc(f"h{i}", note="halt"),
    "extra": lambda i: doc(f"e{i}", note="extra"),
}


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(sorted(KINDS)), st.booleans()), min_size=1, max_size=25))
def test_routing_laws_hold_for_any_mix(spark, tmp_path_factory, kinds):
    rows = []
    for i, (kind, copied) in enumerate(kinds):
        rows.append(message("in.a", i % 2, i, f"k{i % 3}", KINDS[kind](i)))
        if copied:
            rows.append(rows[-1])
    folder = write_folder(spark, str(tmp_path_factory.mktemp("laws")), rows)
    inv = reports.routing_invariants(run_job(spark, folder, "t-convert")).first()
    assert inv.records == len(kinds)
    assert inv.holds_total and inv.holds_subset
    assert inv.outputs == sum(k == "valid" for k, _ in kinds)
    assert inv.validation_errors == sum(k in ("malformed", "out_of_range", "tombstone") for k, _ in kinds)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=40))
def test_decoding_replaces_ill_formed_bytes_by_maximal_subparts(spark, blobs):
    from xmlflux.operators.convert import decode_text

    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_text(F.col("b")).alias("t")).collect()}
    assert got == {i: b.decode("utf-8", "replace") for i, b in enumerate(blobs)}
