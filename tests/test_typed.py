"""Framed records are read with the schema that wrote them, and their texts become values."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.functions.avro import encode_record, frame, parse_record_schema
from xmlflux.plans.typed import date_time, decimal, integer, typed_records


def _schema(*fields):
    return json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields]})


OLD = _schema(("a", "string"), ("n", "string"))
NEW = _schema(("b", ["string", "null"]), ("n", ["null", "string"]), ("a", "string"))


def test_each_message_is_read_with_its_own_schema(spark):
    registry = spark.createDataFrame([("s", 1, 7, OLD), ("s", 2, 300, NEW), ("s", 3, 7, OLD), ("other", 1, 8, OLD)],
                                     "subject string, version int, schema_id int, schema string")
    old, new = parse_record_schema(OLD), parse_record_schema(NEW)
    a, b, n = (F.col(c) for c in "abn")
    rows = spark.createDataFrame([(1, "é", "x", "1"), (2, "", None, None), (3, "z" * 300, "", "2")], "id int, a string, b string, n string")
    first = frame(F.lit(7), encode_record([a, F.coalesce(n, F.lit("-"))], old))
    second = frame(F.lit(300), encode_record([b, n, a], new))
    messages = rows.select("id", first.alias("value")).union(rows.select(F.col("id") + 10, second))
    # made up for the test: an unknown id, bytes after the record, no frame, no message
    odd = [frame(F.lit(8), encode_record([a, a], old)), F.concat(first, F.unhex(F.lit("00"))), F.unhex(F.lit("0101")), F.lit(None).cast("binary")]
    for i, value in enumerate(odd):
        messages = messages.union(rows.where("id = 1").select(F.lit(20 + i), value))
    found = {r.id: tuple(r)[1:] for r in typed_records(messages, registry, "s", {"a": None, "b": None, "n": integer}).collect()}
    assert found == {
        1: (7, "é", None, 1), 2: (7, "", None, None), 3: (7, "z" * 300, None, 2),
        11: (300, "é", "x", 1), 12: (300, "", None, None), 13: (300, "z" * 300, "", 2),
        20: (8, None, None, None), 21: (7, None, None, None), 22: (None,) * 4, 23: (None,) * 4,
    }


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=200), st.none() | st.text(max_size=5)), min_size=1, max_size=20))
def test_what_was_encoded_is_decoded(spark, rows):
    jvm.ensure_registered(spark)
    schema = parse_record_schema(_schema(("x", "string"), ("y", ["null", "string"])))
    rows = [tuple(v and v.encode("utf-8", "replace").decode() for v in r) for r in rows]
    table = spark.createDataFrame(rows, "x string, y string").coalesce(1)
    found = table.select(jvm.decode_strings(encode_record([F.col("x"), F.col("y")], schema), F.lit("s 0:1"))).collect()
    assert [tuple(r[0]) for r in found] == rows


@pytest.mark.parametrize(("cast", "values"), [
    (date_time, {
        "2026-05-04T10:00:00Z": dt.datetime(2026, 5, 4, 10), " 2026-05-04T10:00:00.1234567\n": dt.datetime(2026, 5, 4, 10, 0, 0, 123456),
        "2026-05-04T10:00:00-14:00": dt.datetime(2026, 5, 5), "2026-12-31T24:00:00.000+02:00": dt.datetime(2026, 12, 31, 22),
        "12026-01-01T00:00:00Z": None, "0001-01-01T00:00:00+01:00": None, "9999-12-31T24:00:00Z": None, "-0001-01-01T00:00:00": None,
    }),
    (integer, {" +007\t": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None, "0" * 40 + "12": 12, "-0": 0}),
    (decimal, {
        "5.": Decimal(5), "-.5": Decimal("-0.5"), "12.12345678999": Decimal("12.1234567899"), "-0.99999999999": Decimal("-0.9999999999"),
        "9" * 28: Decimal("9" * 28), "1" + "0" * 28: None, "0" * 40 + "1.50": Decimal("1.5"),
    }),
])
def test_texts_become_values(spark, cast, values):
    table = spark.createDataFrame([(v,) for v in values], "x string").select("x", cast(F.col("x")).alias("y"))
    assert {r.x: r.y for r in table.collect()} == values
