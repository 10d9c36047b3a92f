"""The JVM XML functions on small documents."""

import pytest
from pyspark.sql import functions as F

from xmlflux.functions import jvm

# A parcel weighs up to 30 kg and goes to one of three depots.
PARCEL_XSD = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:simpleType name="depot"><xs:restriction base="xs:string">
    <xs:enumeration value="north"/><xs:enumeration value="east"/><xs:enumeration value="harbour"/>
  </xs:restriction></xs:simpleType>
  <xs:simpleType name="kg"><xs:restriction base="xs:decimal"><xs:maxInclusive value="30"/></xs:restriction></xs:simpleType>
  <xs:element name="parcel"><xs:complexType>
    <xs:sequence><xs:element name="weight" type="kg"/></xs:sequence>
    <xs:attribute name="to" type="depot" use="required"/>
  </xs:complexType></xs:element>
</xs:schema>"""

# Lists how many parcels a van carries and the heaviest one; refuses vans marked as broken.
VAN_XSLT = """<xsl:stylesheet version="1.0" xmlns:xsl="http://www.w3.org/1999/XSL/Transform">
  <xsl:output omit-xml-declaration="yes"/>
  <xsl:template match="van[@broken]"><xsl:message terminate="yes">broken van</xsl:message></xsl:template>
  <xsl:template match="van">
    <load><parcels><xsl:value-of select="count(parcel)"/></parcels>
      <xsl:for-each select="parcel"><xsl:sort select="weight" data-type="number" order="descending"/>
        <xsl:if test="position() = 1"><heaviest><xsl:value-of select="weight"/></heaviest></xsl:if>
      </xsl:for-each></load>
  </xsl:template>
</xsl:stylesheet>"""


def parcel(weight, to="east"):
    return f'<parcel to="{to}"><weight>{weight}</weight></parcel>'


@pytest.fixture(scope="module")
def fns(spark):
    jvm.ensure_registered(spark)
    return spark


def _one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column.alias("r")).first().r


def test_valid_value_is_unchanged_and_valid(fns):
    r = _one(fns, jvm.validate(F.lit(PARCEL_XSD), F.col("v")), parcel(12.5))
    assert r.reason is None and r.message is None


def test_out_of_range_value_is_schema_invalid_with_position(fns):
    r = _one(fns, jvm.validate(F.lit(PARCEL_XSD), F.col("v")), parcel(31))
    assert r.reason == "SCHEMA_INVALID"
    assert "lineNumber: 1" in r.message and "columnNumber" in r.message


@pytest.mark.parametrize("text", ["<!#!junk", "", parcel(1) * 2, "\ufeff" + parcel(1), parcel(1)[:-3]])
def test_malformed_text_is_not_well_formed(fns, text):
    r = _one(fns, jvm.validate(F.lit(PARCEL_XSD), F.col("v")), text)
    assert r.reason == "NOT_WELL_FORMED"
    assert r.message.startswith("org.xml.sax.SAXParseException")


def test_junk_reports_line_one_column_three(fns):
    r = _one(fns, jvm.validate(F.lit(PARCEL_XSD), F.col("v")), "<!#!junk")
    assert "lineNumber: 1; columnNumber: 3;" in r.message


def test_null_document_gives_null(fns):
    assert _one(fns, jvm.validate(F.lit(PARCEL_XSD), F.col("v")), None) is None


def test_comments_and_processing_instructions_around_root_are_allowed(fns):
    text = '<?xml version="1.0"?><!-- c --><?pi x?>\n' + parcel(2) + "\n<!-- d -->"
    assert _one(fns, jvm.validate(F.lit(PARCEL_XSD), F.col("v")), text).reason is None


def test_transform_gives_the_stylesheets_result(fns):
    r = _one(fns, jvm.transform(F.lit(VAN_XSLT), F.col("v")), f"<van>{parcel(4)}{parcel(11.5)}{parcel(9)}</van>")
    assert r.message is None
    assert r.result == "<load><parcels>3</parcels><heaviest>11.5</heaviest></load>"


def test_transform_termination_and_junk_fail_without_throwing(fns):
    stopped = _one(fns, jvm.transform(F.lit(VAN_XSLT), F.col("v")), '<van broken="yes"/>')
    assert stopped.result is None and "xsl:message" in stopped.message
    junk = _one(fns, jvm.transform(F.lit(VAN_XSLT), F.col("v")), "<!#!junk")
    assert junk.result is None and junk.message


def _pairs(spark, text):
    got = _one(spark, jvm.flatten(F.col("v")), text)
    return None if got is None else [(p.name, p.text) for p in got]


@pytest.mark.parametrize("text, pairs", [
    ("<trip><via>Hamar</via><days>3</days><via>Otta</via></trip>", [("via", "Hamar"), ("days", "3"), ("via", "Otta")]),
    ("<r><a> x </a></r>", [("a", " x ")]),
    ("<r><a/></r>", [("a", "")]),
    ("<r><a>x</a><a>y</a></r>", [("a", "x"), ("a", "y")]),
    ("<r><a>x<i>y</i>z</a></r>", [("a", "xyz")]),
    ('<r k="v"><a q="1">x</a></r>', [("a", "x")]),
    ('<r xmlns:p="urn:p"><A>1</A><p:a>2</p:a></r>', [("A", "1"), ("p:a", "2")]),
    ("<r>\n  <a>1</a>\n</r>", [("#text", "\n  "), ("a", "1"), ("#text", "\n")]),
    ("<r><!--c--><![CDATA[<x>]]></r>", [("#comment", "c"), ("#cdata-section", "<x>")]),
    ("<r><?target data?></r>", [("target", "data")]),
    ("<r><a>&amp;&lt;</a></r>", [("a", "&<")]),
])
def test_flatten_lists_root_children_in_order(fns, text, pairs):
    assert _pairs(fns, text) == pairs


def test_flatten_of_malformed_text_is_null(fns):
    assert _pairs(fns, "<r><a></r>") is None


def test_root_element_local_name_and_namespace(fns):
    r = _one(fns, jvm.root_element(F.col("v")), '<u:update xmlns:u="urn:x"><u:a/></u:update>')
    assert (r.root, r.ns) == ("update", "urn:x")
    plain = _one(fns, jvm.root_element(F.col("v")), "<order/>")
    assert (plain.root, plain.ns) == ("order", "")
    assert _one(fns, jvm.root_element(F.col("v")), "<a/><b/>") is None


def test_artefact_checks(fns):
    df = fns.createDataFrame([
        ("xsd", PARCEL_XSD), ("xsd", "<xs:schema"), ("xslt", VAN_XSLT), ("xslt", VAN_XSLT[:-20]),
        ("avsc", '{"type":"record","name":"R","fields":[]}'), ("avsc", '"string"'), ("avsc", "{"),
    ], "kind string, text string")
    got = [r.p for r in df.select(jvm.artefact_problem(F.col("kind"), F.col("text")).alias("p")).collect()]
    assert [g is None for g in got] == [True, False, True, False, True, False, False]


def test_xpath_strings_match_xpath_string_from_one_parse(fns):
    text = "<o><h><id>a<![CDATA[<b>]]>&amp;c</id></h><n> 1 </n><m><x>p</x><x>q</x></m><e/></o>"
    paths = ["/o/h/id", "/o/n", "/o/m", "/o/m/x", "/o/missing", "/o/e"]
    df = fns.createDataFrame([(text,)], "v string")
    mine = df.select(jvm.xpath_strings(F.col("v"), paths).alias("a")).first().a
    builtin = [df.select(F.xpath_string("v", F.lit(p))).first()[0] for p in paths]
    assert mine == builtin == ["a<b>&c", " 1 ", "pq", "p", "", ""]
    assert _one(fns, jvm.xpath_strings(F.col("v"), paths), "<o>") is None


def test_transforms_and_failing_validations_interleave_on_one_thread(fns):
    # alternate rows that transform (with comments) and rows that fail validation (with comments)
    texts = []
    for i in range(200):
        texts.append(f"<van><!--c{i}-->{parcel(i)}</van>")
        texts.append(f"<!--x-->{parcel(i)}<bad/>")
    df = fns.createDataFrame([(t,) for t in texts], "v string").coalesce(1)
    rows = df.select(jvm.transform(F.lit(VAN_XSLT), F.col("v")).alias("t"),
                     jvm.validate(F.lit(PARCEL_XSD), F.col("v")).alias("val"),
                     jvm.root_element(F.col("v")).alias("root")).collect()
    assert all(r.t.result is not None for r in rows[0::2])
    assert all(r.val.reason == "NOT_WELL_FORMED" and r.root is None for r in rows[1::2])
