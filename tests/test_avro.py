"""Avro binary encoding as column expressions, checked against the Avro library's own files."""

import glob
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from xmlflux.functions.avro import encode_record, frame, parse_record_schema, varint
from xmlflux.sources.sinks import write_avro_files

ONE_STRING = '{"type":"record","name":"R","fields":[{"name":"f","type":"string"}]}'
MIXED = json.dumps({"type": "record", "name": "M", "namespace": "t", "fields": [
    {"name": "a", "type": "string"},
    {"name": "b", "type": ["null", "string"], "default": None},
    {"name": "c", "type": ["string", "null"]},
]})


def _hex(spark, column, rows, schema):
    return [r.h for r in spark.createDataFrame(rows, schema).select(F.hex(column).alias("h")).collect()]


def test_specification_example(spark):
    schema = parse_record_schema(ONE_STRING)
    body = encode_record([F.col("f")], schema)
    assert _hex(spark, body, [("é",)], "f string") == ["04C3A9"]
    assert _hex(spark, frame(F.lit(7), body), [("é",)], "f string") == ["000000000704C3A9"]


def test_varint_boundaries(spark):
    cases = {0: "00", 1: "01", 127: "7F", 128: "8001", 300: "AC02", 16383: "FF7F", 16384: "808001",
             2 ** 32 - 2: "FEFFFFFF0F"}
    rows = [(k,) for k in cases]
    assert _hex(spark, varint(F.col("n")), rows, "n long") == list(cases.values())


def _container_records(path):
    """Concatenated record bytes of every data block of uncompressed Avro container files."""

    def read_long(buf, i):
        shift = result = 0
        while True:
            b = buf[i]
            i += 1
            result |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (result >> 1) ^ -(result & 1), i

    out = b""
    for f in sorted(glob.glob(f"{path}/*.avro")):
        buf = open(f, "rb").read()
        i = 4
        while True:  # header metadata map
            n, i = read_long(buf, i)
            if n == 0:
                break
            for _ in range(abs(n)):
                ln, i = read_long(buf, i)
                i += ln
                ln, i = read_long(buf, i)
                i += ln
        i += 16
        while i < len(buf):
            _, i = read_long(buf, i)
            size, i = read_long(buf, i)
            out += buf[i:i + size]
            i += size + 16
    return out


def test_bytes_equal_the_avro_library(spark, tmp_dir):
    rows = [("", None, "x"), ("é" * 40, "b", None), ("x" * 8192, "ü" * 70, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string").coalesce(1)
    schema = parse_record_schema(MIXED)
    ours = b"".join(bytes(r.body) for r in df.select(
        encode_record([F.col("a"), F.col("b"), F.col("c")], schema).alias("body")).collect())
    spark.conf.set("spark.sql.avro.compression.codec", "uncompressed")
    write_avro_files(df, f"{tmp_dir}/avro", MIXED)
    assert _container_records(f"{tmp_dir}/avro") == ours


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300))
def test_string_length_prefix_round_trips(spark, text):
    body = spark.createDataFrame([(text,)], "f string").select(
        encode_record([F.col("f")], parse_record_schema(ONE_STRING)).alias("b")).first().b
    raw = text.encode("utf-8")
    shift = n = i = 0
    while True:
        byte = body[i]
        i += 1
        n |= (byte & 0x7F) << shift
        shift += 7
        if not byte & 0x80:
            break
    assert n >> 1 == len(raw) and bytes(body[i:]) == raw
