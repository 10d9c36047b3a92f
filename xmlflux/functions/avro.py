"""Avro schemas and Avro binary encoding as Spark column expressions.

Converted records only ever hold strings and nulls, so encoding needs no general codec: by the
Avro 1.x specification a record is its fields' encodings concatenated in schema order, a string
is the zig-zag varint of its UTF-8 byte length followed by those bytes, and a union value is the
zig-zag varint of its branch index followed by the value (a null has no bytes). The expressions
below build exactly that inside the JVM, so encoding stays in whole-stage code generation.

A framed value, as a schema registry's serializer writes it, is byte 0, the schema id as four
big-endian bytes, then the body.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from xmlflux.functions import jvm

_VARINT_BYTES = 5  # zig-zag of a non-negative 32-bit length fits in five 7-bit groups


@dataclass(frozen=True)
class AvroField:
    """One field of a record schema, with what binding and encoding need to know."""

    name: str
    type_json: str
    nullable: bool  # a union with a null branch
    takes_string: bool  # string, or a union with a string branch
    null_branch: int | None  # branch index of null in a union
    string_branch: int | None  # branch index of string in a union; None for a plain string


@dataclass(frozen=True)
class RecordSchema:
    """A parsed Avro record schema, kept together with its text."""

    text: str
    name: str
    fields: tuple[AvroField, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def _type_name(t) -> str | None:
    if isinstance(t, str):
        return t
    if isinstance(t, dict):
        return t.get("type") if isinstance(t.get("type"), str) else None
    return None


def parse_record_schema(text: str) -> RecordSchema:
    """Parse Avro schema JSON that must describe a record."""
    doc = json.loads(text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("not an Avro record schema")
    fields = []
    for f in doc.get("fields", []):
        t = f["type"]
        if isinstance(t, list):
            names = [_type_name(b) for b in t]
            null_b = names.index("null") if "null" in names else None
            str_b = names.index("string") if "string" in names else None
            fields.append(AvroField(f["name"], json.dumps(t), null_b is not None, str_b is not None, null_b, str_b))
        else:
            name = _type_name(t)
            fields.append(AvroField(f["name"], json.dumps(t), name == "null", name == "string", None, None))
    return RecordSchema(text, doc["name"], tuple(fields))


def varint(z: Column) -> Column:
    """Unsigned LEB128 varint bytes of a non-negative long (already zig-zag mapped)."""
    z = z.cast("long")
    parts = []
    for k in range(_VARINT_BYTES):
        group = F.shiftright(z, 7 * k).bitwiseAND(F.lit(0x7F))
        more = F.shiftright(z, 7 * (k + 1)) > 0
        byte = F.when(more, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        hexbyte = F.lpad(F.hex(byte), 2, "0")
        parts.append(hexbyte if k == 0 else F.when(F.shiftright(z, 7 * k) > 0, hexbyte).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def zigzag(n: Column) -> Column:
    """Zig-zag mapping of a non-negative int: 2n."""
    return n.cast("long") * 2


def encode_string(s: Column) -> Column:
    """Avro string: zig-zag varint of the UTF-8 byte length, then the bytes."""
    return F.concat(varint(zigzag(F.octet_length(s))), F.encode(s, "UTF-8"))


def branch_arrays(schema: RecordSchema) -> tuple[Column, Column]:
    """Per-field union branch indices of null and of string, -1 where there is none."""
    def arr(values: list[int]) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<int>")

    nulls = [-1 if f.null_branch is None else f.null_branch for f in schema.fields]
    strings = [-1 if f.string_branch is None else f.string_branch for f in schema.fields]
    return arr(nulls), arr(strings)


def encode_values(values: Column, null_branches: Column, string_branches: Column) -> Column:
    """Avro body of a record of string-or-null fields, from arrays in schema field order.

    A field with neither branch index is a plain string; otherwise it is a union, written as
    its null branch for a null value, else its string branch and the string. One expression
    covers every field and schema, which keeps generated code small when many jobs share a
    plan.
    """
    def field(v: Column, i: Column) -> Column:
        nb, sb = null_branches[i], string_branches[i]
        union = (nb >= 0) | (sb >= 0)
        return (
            F.when(~union, encode_string(v))
            .when(v.isNull(), varint(nb * 2))
            .otherwise(F.concat(varint(sb * 2), encode_string(v)))
        )

    return F.aggregate(F.transform(values, field), F.lit(b"").cast("binary"), lambda acc, b: F.concat(acc, b))


def encode_record(values: list[Column], schema: RecordSchema) -> Column:
    """Avro binary body of a record whose fields hold the given string values, in schema order."""
    if not schema.fields:
        return F.lit(b"").cast("binary")
    nulls, strings = branch_arrays(schema)
    return encode_values(F.array(*values).cast("array<string>"), nulls, strings)


def frame(schema_id: Column, body: Column) -> Column:
    """Registry framing: byte 0, the four-byte big-endian schema id, then the body."""
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(schema_id.cast("int")), 8, "0")), body)


def schema_id_of(value: Column) -> Column:
    """The schema id in a framed value; null for bytes that are not framed."""
    framed = (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return F.when(framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("int"))


def decode_values(value: Column, schema_id: Column, schemas: dict[int, RecordSchema]) -> Column:
    """The field values of a framed record, in the order of the schema that wrote it.

    ``schemas`` has the writer schemas by id. Null where the id is unknown or the body isn't a record
    of its schema.
    """
    fields = F.lit(None).cast("string")
    for number, schema in schemas.items():
        union = [f"{-2 if f.null_branch is None else f.null_branch}:{f.string_branch}" for f in schema.fields]
        spec = " ".join("s" if f.string_branch is None else u for f, u in zip(schema.fields, union, strict=True))
        fields = F.when(schema_id == number, F.lit(spec)).otherwise(fields)
    return jvm.decode_strings(F.substring(value, F.lit(6), F.octet_length(value)), fields)


def decoded_field(values: Column, schema_id: Column, schemas: dict[int, RecordSchema], name: str) -> Column:
    """One field of decoded values; null where the writer's schema lacks it."""
    field = F.lit(None).cast("string")
    for number, schema in schemas.items():
        if name in schema.field_names:
            field = F.when(schema_id == number, values[schema.field_names.index(name)]).otherwise(field)
    return field


def canonical_json(text: Column) -> Column:
    """JSON text with insignificant white space and key order removed, for equality tests."""
    return F.to_json(F.try_parse_json(text))
