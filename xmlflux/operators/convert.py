"""The conversion stages as DataFrame transformations.

Each stage adds columns and drops nothing; failed records carry their failure on. Stages work
unchanged on batch and streaming DataFrames, and on rows of several jobs at once (see
``operators.jobs``).

Columns added, in stage order:

- decode: ``key_text``, ``value_text`` (UTF-8, ill-formed bytes replaced by U+FFFD).
- validate: ``v_reason`` (null when valid; NULL_PAYLOAD, EMPTY, DOCTYPE, NOT_WELL_FORMED,
  SCHEMA_INVALID), ``v_message``, ``is_valid``, ``v_code`` (NULL_PAYLOAD or INVALID_XML).
- transform: ``t_failed`` (null for invalid records), ``t_message``, ``transformed``.
- flatten: ``pairs``, ARRAY<STRUCT<name, text>>, for records that reach binding.
- bind: ``b_code``, ``b_message`` and ``values``, the record's field values in schema order.
- status: ``stage``, ``code``, ``message`` of the first failure; all null for an output record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.functions.avro import RecordSchema
from xmlflux.operators.jobs import per_job
from xmlflux.sources.config import Job

DOCTYPE = "<!DOCTYPE"
NULL_PAYLOAD_MESSAGE = "org.xml.sax.SAXException: the payload is null (tombstone)"
EMPTY_MESSAGE = "org.xml.sax.SAXParseException; lineNumber: 1; columnNumber: 1; Premature end of file."
DOCTYPE_MESSAGE = "org.xml.sax.SAXException: document type declarations are not accepted"
VERSION_MESSAGE = "org.xml.sax.SAXParseException; lineNumber: 1; columnNumber: 1; only XML 1.0 documents are accepted"
# An XML declaration at the very start that names a version other than 1.0.
NOT_XML_1_0 = r"^<\?xml[ \t\r\n]+version[ \t\r\n]*=[ \t\r\n]*[\"'](?!1\.0[\"'])"
ERROR_TYPE = "array<struct<stage:string,code:string,message:string>>"


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst may copy a projected expression into a filter pushed below it, or into several
    consumers when projections collapse; for an XML parse that multiplies the work. Producing
    the columns through a one-element ``inline`` generator fences them: nothing is pushed or
    collapsed through it, and it stays inside whole-stage code generation.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def decode_text(b: Column) -> Column:
    """UTF-8 text of bytes; each ill-formed sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(b.cast("string"))


def decode(records: DataFrame) -> DataFrame:
    return records.withColumns({"key_text": decode_text(F.col("key")), "value_text": decode_text(F.col("value"))})


def with_status(decoded: DataFrame) -> DataFrame:
    """Every record starts unvalidated, with an empty error list."""
    return decoded.withColumns({"is_valid": F.lit(False), "errors": F.array().cast(ERROR_TYPE)})


def flag_null_payloads(decoded: DataFrame) -> DataFrame:
    """``null_payload`` marks tombstones, which fail validation without reaching a parser."""
    return decoded.withColumn("null_payload", F.col("value_text").isNull())


def unsafe_payload(text: Column) -> Column:
    """Payloads declaring a document type are set aside before any parser reads them."""
    return text.contains(DOCTYPE)


def validate(decoded: DataFrame, jobs: list[Job]) -> DataFrame:
    """Check well-formedness and the job's XSD; drop nothing, change no payload.

    Null, empty and DOCTYPE-bearing payloads, and documents declaring an XML version other than
    1.0, are decided by expressions, so no parser sees them.
    """
    jvm.ensure_registered(decoded.sparkSession)
    text = F.col("value_text")
    result = (
        F.when(text.isNull(), F.struct(F.lit("NULL_PAYLOAD").alias("reason"), F.lit(NULL_PAYLOAD_MESSAGE).alias("message")))
        .when(text == "", F.struct(F.lit("EMPTY").alias("reason"), F.lit(EMPTY_MESSAGE).alias("message")))
        .when(unsafe_payload(text), F.struct(F.lit("DOCTYPE").alias("reason"), F.lit(DOCTYPE_MESSAGE).alias("message")))
        .when(text.rlike(NOT_XML_1_0),
              F.struct(F.lit("NOT_WELL_FORMED").alias("reason"), F.lit(VERSION_MESSAGE).alias("message")))
        .otherwise(jvm.validate(per_job(jobs, lambda j: F.lit(j.xsd)), text))
    )
    return (
        computed_once(decoded, _v=result)
        .withColumns({
            "v_reason": F.col("_v.reason"),
            "v_message": F.col("_v.message"),
            "is_valid": F.col("_v.reason").isNull(),
            "v_code": F.when(F.col("_v.reason") == "NULL_PAYLOAD", F.lit("NULL_PAYLOAD"))
            .when(F.col("_v.reason").isNotNull(), F.lit("INVALID_XML")),
        })
        .drop("_v")
    )


def transform(validated: DataFrame, jobs: list[Job], all_records: bool = False) -> DataFrame:
    """Apply the job's stylesheet to valid records; a failure keeps the old payload.

    With ``all_records`` the stylesheet is applied to invalid records as well, except null,
    empty, DOCTYPE-bearing or not well-formed ones, which fail without being parsed again.
    """
    text = F.col("value_text")
    if all_records:
        parseable = F.col("v_reason").isNull() | (F.col("v_reason") == "SCHEMA_INVALID")
        unparsed = F.struct(F.lit(None).cast("string").alias("result"), F.col("v_message").alias("message"))
        result = F.when(parseable, jvm.transform(per_job(jobs, lambda j: F.lit(j.xslt)), text)).otherwise(unparsed)
    else:
        result = F.when(F.col("is_valid"), jvm.transform(per_job(jobs, lambda j: F.lit(j.xslt)), text))
    applied = F.col("is_valid") | F.lit(all_records)
    return (
        computed_once(validated, _t=result)
        .withColumns({
            "t_failed": F.when(applied, F.col("_t.message").isNotNull()),
            "t_message": F.col("_t.message"),
            "transformed": F.coalesce(F.col("_t.result"), text),
        })
        .drop("_t")
    )


def reaches_bind() -> Column:
    return F.col("is_valid") & ~F.col("t_failed")


def flatten(transformed: DataFrame) -> DataFrame:
    """The result's root children as ordered (name, text) pairs, for records going to binding."""
    return computed_once(transformed, pairs=F.when(reaches_bind(), jvm.flatten(F.col("transformed"))))


def field_value(pairs: Column, name: str) -> Column:
    """Text of the last pair named exactly ``name``; null when there is none."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["text"]


def _bind_values(schema: RecordSchema) -> Column:
    if not schema.fields:
        return F.array().cast("array<string>")
    return F.array(*[field_value(F.col("pairs"), f.name) for f in schema.fields])


def _bind_check(schema: RecordSchema) -> Column:
    """STRUCT<code, message> of the first binding failure, or null."""
    names = F.array(*[F.lit(n) for n in schema.field_names]).cast("array<string>")
    unknown = F.filter(F.col("pairs"), lambda p: ~F.array_contains(names, p["name"]))
    values = F.col("values")
    missing = F.coalesce(F.lit(None).cast("string"), *[
        F.when(values[i].isNull(), F.lit(f.name)) for i, f in enumerate(schema.fields) if not f.nullable])
    mismatch = F.coalesce(F.lit(None).cast("string"), *[
        F.when(values[i].isNotNull(), F.lit(f.name)) for i, f in enumerate(schema.fields) if not f.takes_string])

    def failure(code: str, message: Column) -> Column:
        return F.struct(F.lit(code).alias("code"), message.alias("message"))

    return (
        F.when(F.col("pairs").isNull(), failure("NOT_XML", jvm.parse_error(F.col("transformed"))))
        .when(F.size(unknown) > 0, failure(
            "UNKNOWN_FIELD", F.concat(F.lit("org.apache.avro.AvroRuntimeException: Not a valid schema field: "),
                                      unknown[0]["name"])))
        .when(missing.isNotNull(), failure(
            "MISSING_FIELD", F.concat(F.lit("org.apache.avro.AvroRuntimeException: Field "), missing,
                                      F.lit(f" of {schema.name} is not set and does not allow null"))))
        .when(mismatch.isNotNull(), failure(
            "TYPE_MISMATCH", F.concat(F.lit("org.apache.avro.AvroRuntimeException: Field "), mismatch,
                                      F.lit(f" of {schema.name} does not accept a string"))))
    )


def bind(flattened: DataFrame, jobs: list[Job]) -> DataFrame:
    """Fill the job's record fields by name from the pairs; the last pair of a name wins.

    Absent fields are null, never defaulted. A pair name the schema lacks, a missing required
    field or a set field that cannot hold a string fails the record.
    """
    reached = reaches_bind()
    return (
        computed_once(flattened, values=F.when(reached, per_job(jobs, lambda j: _bind_values(j.output_schema))))
        .withColumn("_b", F.when(reached, per_job(jobs, lambda j: _bind_check(j.output_schema))))
        .withColumns({"b_code": F.col("_b.code"), "b_message": F.col("_b.message")})
        .drop("_b")
    )


def status(bound: DataFrame) -> DataFrame:
    """Stage, code and message of each record's first failure; null for records to publish."""
    t_failed = F.coalesce(F.col("t_failed"), F.lit(False))
    return bound.withColumns({
        "stage": F.when(~F.col("is_valid"), F.lit("validate")).when(t_failed, F.lit("transform"))
        .when(F.col("b_code").isNotNull(), F.lit("bind")),
        "code": F.when(~F.col("is_valid"), F.col("v_code")).when(t_failed, F.lit("TRANSFORM_FAILED"))
        .otherwise(F.col("b_code")),
        "message": F.when(~F.col("is_valid"), F.col("v_message")).when(t_failed, F.col("t_message"))
        .otherwise(F.col("b_message")),
    })


def error_list(df: DataFrame, with_messages: bool = True) -> Column:
    """Every failure of a record in stage order: validate, transform, bind."""
    def entry(stage: str, code: Column, message: Column) -> Column:
        fields = [F.lit(stage).alias("stage"), code.alias("code")]
        if with_messages:
            fields.append(message.alias("message"))
        return F.struct(*fields)

    entries = F.array(
        F.when(~F.col("is_valid"), entry("validate", F.col("v_code"), F.col("v_message"))),
        F.when(F.col("t_failed"), entry("transform", F.lit("TRANSFORM_FAILED"), F.col("t_message"))),
        F.when(F.col("b_code").isNotNull(), entry("bind", F.col("b_code"), F.col("b_message"))),
    )
    return F.filter(entries, lambda e: e.isNotNull())


def convert(records: DataFrame, jobs: list[Job]) -> DataFrame:
    """All stages over records that carry a ``job`` column."""
    return status(bind(flatten(transform(validate(decode(records), jobs), jobs)), jobs))
