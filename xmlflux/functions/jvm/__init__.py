"""JVM-side XML column functions.

XSD validation, XSLT transformation and flattening call the JDK's own XML processors, which have
no Spark built-in equivalent. They run as Java UDFs inside the executors' JVM: no rows cross into
Python, and compiled schemas and stylesheets are cached once per executor.

The Java sources ship with this package. ``ensure_registered`` registers the functions on a
session. When the classes are not yet on the session's class path (for example because the jar
was not passed with ``--jars``), it compiles them with the JDK's ``javac`` once into a build
folder, adds the jar to the session (Spark ships it to the executors) and registers them.
"""

from __future__ import annotations

import glob
import hashlib
import os
import shutil
import subprocess
import tempfile
import zipfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_HERE = os.path.dirname(os.path.abspath(__file__))
_SRC = os.path.join(_HERE, "src")

# Registered name -> (Java class, return type).
FUNCTIONS = {
    "xmlflux_validate": ("xmlflux.jvm.ValidateXml", "struct<reason:string,message:string>"),
    "xmlflux_transform": ("xmlflux.jvm.TransformXml", "struct<result:string,message:string>"),
    "xmlflux_flatten": ("xmlflux.jvm.FlattenXml", "array<struct<name:string,text:string>>"),
    "xmlflux_parse_error": ("xmlflux.jvm.ParseError", "string"),
    "xmlflux_root_element": ("xmlflux.jvm.RootElement", "struct<root:string,ns:string>"),
    "xmlflux_artefact_problem": ("xmlflux.jvm.ArtefactProblem", "string"),
    "xmlflux_xpath_strings": ("xmlflux.jvm.XPathStrings", "array<string>"),
    "xmlflux_decode_strings": ("xmlflux.jvm.DecodeStrings", "array<string>"),
    "xmlflux_path_profile": ("xmlflux.jvm.PathProfile",
                             "array<struct<path:string,parent:string,nodes:long,parents:long,least:long,most:long,"
                             "has_children:boolean,chars:long>>"),
    "xmlflux_child_order": ("xmlflux.jvm.ChildOrder", "array<struct<parent:string,before:string,after:string>>"),
}

BUILD_DIR_CONF = "spark.xmlflux.jvm.buildDir"


def _sources() -> list[str]:
    return sorted(glob.glob(os.path.join(_SRC, "**", "*.java"), recursive=True))


def _spark_jars() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars", "*")


def _default_build_dir() -> str:
    """Beside the sources when the package folder is writable, else a per-user folder.

    The jar only needs to exist where the Spark driver runs; ``ADD JAR`` ships it on.
    """
    beside = os.path.join(_HERE, "build")
    if os.access(_HERE, os.W_OK):
        return beside
    return os.path.join(tempfile.gettempdir(), f"xmlflux-jvm-{os.getuid()}")


def build_jar(build_dir: str | None = None) -> str:
    """Compile the Java sources into a jar named after their content hash; reuse it if present."""
    sources = _sources()
    digest = hashlib.sha256()
    for path in sources:
        with open(path, "rb") as fh:
            digest.update(fh.read())
    build_dir = build_dir or _default_build_dir()
    os.makedirs(build_dir, exist_ok=True)
    jar = os.path.join(build_dir, f"xmlflux-jvm-{digest.hexdigest()[:12]}.jar")
    if os.path.exists(jar):
        return jar
    classes = tempfile.mkdtemp(prefix="classes-", dir=build_dir)
    subprocess.run(
        ["javac", "--release", "17", "-nowarn", "-cp", _spark_jars(), "-d", classes, *sources],
        check=True,
        capture_output=True,
    )
    partial = jar + f".{os.getpid()}.part"
    with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(classes):
            for name in files:
                full = os.path.join(root, name)
                zf.write(full, os.path.relpath(full, classes))
    os.replace(partial, jar)
    shutil.rmtree(classes, ignore_errors=True)
    return jar


def _register(spark: SparkSession) -> None:
    for name, (cls, rtype) in FUNCTIONS.items():
        spark.udf.registerJavaFunction(name, cls, rtype)


def ensure_registered(spark: SparkSession) -> None:
    """Register the XML functions on this session, building and adding the jar when needed."""
    if all(spark.catalog.functionExists(name) for name in FUNCTIONS):
        return
    try:
        _register(spark)
        return
    except Exception:
        pass
    jar = build_jar(spark.conf.get(BUILD_DIR_CONF, None))
    spark.sql(f"ADD JAR '{jar}'")
    _register(spark)


def validate(xsd_text: Column, xml_text: Column) -> Column:
    """STRUCT<reason, message>: reason null when valid, else NOT_WELL_FORMED or SCHEMA_INVALID.

    A literal artefact is passed as bytes, which Spark hands over without a copy per record.
    """
    return F.call_function("xmlflux_validate", xsd_text.cast("binary"), xml_text)


def transform(xslt_text: Column, xml_text: Column) -> Column:
    """STRUCT<result, message>: the serialized result, or the processor's error text."""
    return F.call_function("xmlflux_transform", xslt_text.cast("binary"), xml_text)


def flatten(xml_text: Column) -> Column:
    """ARRAY<STRUCT<name, text>> of the root's direct children; null when not well-formed."""
    return F.call_function("xmlflux_flatten", xml_text)


def parse_error(xml_text: Column) -> Column:
    """The parser's error text, with line and column, of text that is not well-formed, else null."""
    return F.call_function("xmlflux_parse_error", xml_text)


def root_element(xml_text: Column) -> Column:
    """STRUCT<root, ns> of the document element; null when not well-formed."""
    return F.call_function("xmlflux_root_element", xml_text)


def artefact_problem(kind: Column, text: Column) -> Column:
    """Null when an 'xsd', 'xslt' or 'avsc' artefact loads, else the error text."""
    return F.call_function("xmlflux_artefact_problem", kind, text)


def xpath_strings(xml_text: Column, paths: list[str]) -> Column:
    """ARRAY<STRING> of each path's XPath 1.0 string-value ('' when none), from one parse."""
    return F.call_function("xmlflux_xpath_strings", xml_text, F.lit("\n".join(paths)))


def decode_strings(body: Column, fields: Column) -> Column:
    """ARRAY<STRING> of an Avro record's values; null when the bytes are no such record.

    ``fields`` has "s" for each string field, and "<null branch>:<string branch>" for each union.
    """
    return F.call_function("xmlflux_decode_strings", body, fields)


def path_profile(xml_text: Column) -> Column:
    """One entry for each path of elements and attributes in a document; null when not well-formed."""
    return F.call_function("xmlflux_path_profile", xml_text)


def child_order(xml_text: Column) -> Column:
    """The (parent, before, after) paths of neighbouring children; before and after are '' for text in the parent."""
    return F.call_function("xmlflux_child_order", xml_text)
