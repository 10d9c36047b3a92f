"""Published topics as typed tables for analysis.

A topic holds messages from years of producers, each written with the schema version of its day. The
id in a message says which; the values in it are text, which XML schema types give a meaning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.functions.avro import decode_values, decoded_field, parse_record_schema, schema_id_of
from xmlflux.operators.convert import computed_once

WHITE = r"[ \t\r\n]"


def date_time(text: Column) -> Column:
    """xs:dateTime as a timestamp: UTC where no zone is given, digits after microseconds cut off."""
    text = F.regexp_replace(text, rf"^{WHITE}+|{WHITE}+$", "")
    # the end of a day may be written as its 24th hour
    midnight = text.rlike(r"T24:00:00(\.0+)?")
    clock = F.regexp_replace(F.regexp_replace(text, r"T24:", "T00:"), r"(\.[0-9]{6})[0-9]+", "$1")
    zoned = F.when(clock.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), clock).otherwise(F.concat(clock, F.lit("Z")))
    time = F.when(zoned.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"), zoned.try_cast("timestamp"))
    time = F.when(midnight, F.timestamp_add("DAY", F.lit(1), time)).otherwise(time)
    micros = F.unix_micros(time)  # a zone or a 24th hour can lead out of the years that a timestamp holds
    return F.when(micros.between(-62135596800000000, 253402300799999999), time)


def integer(text: Column) -> Column:
    """xs:integer as a long."""
    return F.regexp_extract(text, rf"^{WHITE}*([+-]?[0-9]+){WHITE}*$", 1).try_cast("long")


def decimal(text: Column) -> Column:
    """xs:decimal with ten digits after the point, further ones cut off."""
    return F.regexp_extract(text, rf"^{WHITE}*([+-]?(?=\.?[0-9])[0-9]*(\.[0-9]{{0,10}})?)[0-9]*{WHITE}*$", 1).try_cast("decimal(38,10)")


ORDER_TYPES: dict[str, Callable[[Column], Column] | None] = {
    "order_id": None, "sent": date_time, "account": None, "region": None, "code": None, "qty": integer, "limit": decimal, "side": None,
}


def typed_records(messages: DataFrame, registry: DataFrame, subject: str, types: dict[str, Callable[[Column], Column] | None]) -> DataFrame:
    """Messages with ``schema_id`` and a typed column for each name in ``types``, in place of ``value``.

    ``registry`` holds the subject's schemas; only these come to the driver. A field is null where the
    writer's schema lacks it, and where its value doesn't fit the column. Messages that can't be
    decoded stay, with all fields null.
    """
    jvm.ensure_registered(messages.sparkSession)
    known = registry.where(F.col("subject") == subject).select("schema_id", "schema").distinct().collect()
    schemas = {r.schema_id: parse_record_schema(r.schema) for r in known}
    rest = [c for c in messages.columns if c != "value"]
    number = F.col("schema_id")
    framed = messages.withColumn("schema_id", schema_id_of(F.col("value")))
    read = computed_once(framed, _values=decode_values(F.col("value"), number, schemas))
    fields = {name: decoded_field(F.col("_values"), number, schemas, name) for name in types}
    return read.select(*rest, "schema_id", *((cast or (lambda text: text))(fields[name]).alias(name) for name, cast in types.items()))
