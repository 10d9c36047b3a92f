"""Builders for small data folders with the broker-dump and configuration tables.

Every document, schema and property here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

DOC_XSD = """<?xml version="1.0" encoding="UTF-8"?>
<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:element name="doc">
    <xs:complexType>
      <xs:sequence>
        <xs:element name="id" type="xs:string"/>
        <xs:element name="n">
          <xs:simpleType>
            <xs:restriction base="xs:integer"><xs:minInclusive value="0"/><xs:maxInclusive value="9"/></xs:restriction>
          </xs:simpleType>
        </xs:element>
        <xs:element name="note" type="xs:string" minOccurs="0"/>
      </xs:sequence>
    </xs:complexType>
  </xs:element>
</xs:schema>"""

DOC_XSLT = """<?xml version="1.0" encoding="UTF-8"?>
<xsl:stylesheet version="1.0" xmlns:xsl="http://www.w3.org/1999/XSL/Transform">
  <xsl:template match="/">
    <xsl:if test="doc/note = 'halt'"><xsl:message terminate="yes">halted</xsl:message></xsl:if>
    <flat>
      <id><xsl:value-of select="doc/id"/></id>
      <xsl:if test="not(doc/note = 'drop')"><n><xsl:value-of select="doc/n"/></n></xsl:if>
      <xsl:if test="doc/note = 'extra'"><extra>1</extra></xsl:if>
      <xsl:if test="doc/note = 'opt'"><opt>o</opt></xsl:if>
    </flat>
  </xsl:template>
</xsl:stylesheet>"""

FLAT_AVSC = json.dumps({"type": "record", "name": "Flat", "namespace": "t", "fields": [
    {"name": "id", "type": "string"},
    {"name": "n", "type": "string"},
    {"name": "opt", "type": ["null", "string"], "default": None},
]}, indent=2)

VALIDATION_ERROR_AVSC = json.dumps({"type": "record", "name": "ValidationError", "namespace": "e", "fields": [
    {"name": "ValidationError", "type": "string"}, {"name": "OriginalMessageKey", "type": "string"}]})
DEAD_LETTER_AVSC = json.dumps({"type": "record", "name": "DeadLetter", "namespace": "e", "fields": [
    {"name": "Exception", "type": "string"}, {"name": "OriginalMessageKey", "type": "string"}]})

FILES = {
    "xsd/doc.xsd": ("xsd", DOC_XSD),
    "xslt/doc.xsl": ("xslt", DOC_XSLT),
    "avro/flat.avsc": ("avsc", FLAT_AVSC),
    "bundled/validation-error.avsc": ("avsc", VALIDATION_ERROR_AVSC),
    "bundled/dead-letter.avsc": ("avsc", DEAD_LETTER_AVSC),
    "xsd/broken.xsd": ("xsd", "<xs:schema xmlns:xs='http://www.w3.org/2001/XMLSchema'><xs:element/>"),
    "xslt/broken.xsl": ("xslt", DOC_XSLT.replace("</xsl:stylesheet>", "")),
    "avro/not-record.avsc": ("avsc", '"string"'),
}

GOOD_JOB = [
    ("input-topics", "in.a,in.b"), ("xsd-file", "xsd/doc.xsd"), ("xsl-file", "xslt/doc.xsl"),
    ("avro-file", "avro/flat.avsc"), ("output-topic", "out"), ("validation-error-topic", "out.invalid"),
    ("dead-letter-queue", "out.dlq"),
]

REGISTRY = [
    ("out-value", 1, 11, FLAT_AVSC.replace("\n", " ")),
    ("out.invalid-value", 1, 12, VALIDATION_ERROR_AVSC),
    ("out.dlq-value", 1, 13, DEAD_LETTER_AVSC),
]


def doc(i: str, n: str = "1", note: str | None = None) -> str:
    extra = "" if note is None else f"<note>{note}</note>"
    return f"<doc><id>{i}</id><n>{n}</n>{extra}</doc>"


def message(topic, partition, offset, key, value, minutes=0, headers=None):
    enc = (lambda s: None if s is None else (s if isinstance(s, bytes) else s.encode("utf-8")))
    return (enc(key), enc(value), topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0, headers)


def write_folder(spark, path, messages, jobs=None, files=None, registry=None, commits=None):
    """Write the five tables of a data folder; ``jobs`` maps a job name to its property list."""
    from xmlflux.sources.tables import MESSAGE_SCHEMA

    spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{path}/xml_messages.parquet")
    props = [(job, line + 1, name, value) for job, lines in (jobs or {"t-convert": GOOD_JOB}).items()
             for line, (name, value) in enumerate(lines)]
    spark.createDataFrame(props, "job string, line int, name string, value string").write.parquet(
        f"{path}/job_properties.parquet")
    files = FILES if files is None else files
    spark.createDataFrame([(p, k, c, T0) for p, (k, c) in files.items()],
                          "path string, kind string, content string, modified_at timestamp").write.parquet(
        f"{path}/schema_files.parquet")
    spark.createDataFrame([(s, v, i, t, T0) for s, v, i, t in (REGISTRY if registry is None else registry)],
                          "subject string, version int, schema_id int, schema string, registered_at timestamp"
                          ).write.parquet(f"{path}/schema_registry.parquet")
    spark.createDataFrame(commits or [], "group_id string, topic string, partition int, committed_offset long, "
                                         "commit_ts timestamp, metadata string").write.parquet(
        f"{path}/committed_offsets.parquet")
    return path
