"""First drafts of a new job's files, from the documents that its topic already holds.

The XSD takes every document seen: children come in a sequence when all documents agree on their
order, else in any order. The stylesheet lifts each element or attribute that occurs at most once
into a field of the Avro schema, and counts those that repeat. All values are text; narrower types are
left to the people who know the data.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from graphlib import CycleError, TopologicalSorter
from xml.sax.saxutils import quoteattr

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.plans.log import profile_xml_paths, readable_xml

STEP = re.compile(r"/(@?)(?:\{([^}]*)\})?([^/{]+)")
XML = "http://www.w3.org/XML/1998/namespace"  # always has the prefix xml
ROOT = r"^/(?:\{[^}]*\})?[^/{]+"


class Node:
    """An element or attribute at one path, with what all documents hold there."""

    def __init__(self, path: str, least: int, most: int):
        steps = STEP.findall(path)
        self.path, self.least, self.most = path, least, most
        self.attribute, self.uri, self.name = bool(steps[-1][0]), steps[-1][1], steps[-1][2]
        self.steps = steps
        self.above = path[: [m.start() for m in STEP.finditer(path)][-1]]
        self.children: list[Node] = []
        self.attributes: list[Node] = []
        self.follows: dict[str, set[str]] = defaultdict(set)  # child: those seen right before it
        self.text = False


def tree(paths: list, order: list) -> Node:
    """The root of the nodes at all paths, children in their order of occurrence where there is one."""
    nodes = {p["path"]: Node(p["path"], p["least"], p["most"]) for p in sorted(paths, key=lambda p: p["path"])}
    for path, node in nodes.items():
        if node.above:
            (nodes[node.above].attributes if node.attribute else nodes[node.above].children).append(node)
    for o in sorted(order, key=lambda o: (o["parent"], o["before"], o["after"])):
        if o["before"]:
            nodes[o["parent"]].follows[o["after"]].add(o["before"])
        else:
            nodes[o["parent"]].text = True
    return next(n for n in nodes.values() if not n.above)


def _occurs(node: Node) -> str:
    return ('' if node.least else ' minOccurs="0"') + ('' if node.most == 1 else ' maxOccurs="unbounded"')


def _content(node: Node, uri: str) -> str:
    """The model of an element's children. Those of other namespaces are taken as they come."""
    foreign = sorted({c.uri for c in node.children} - {uri, ""})
    own = {c.path: c for c in node.children if c.uri in (uri, "")}
    try:
        ordered = list(TopologicalSorter({c.path: node.follows[c.path] for c in node.children}).static_order())
    except CycleError:
        ordered = []
    if ordered and not foreign:
        return "<xs:sequence>" + "".join(_element(own[path], uri, _occurs(own[path])) for path in ordered) + "</xs:sequence>"
    wild = "".join(f'<xs:any namespace={quoteattr(f)} processContents="skip"/>' for f in foreign)
    return ('<xs:choice minOccurs="0" maxOccurs="unbounded">' + "".join(_element(c, uri, "") for c in own.values()) + wild + "</xs:choice>")


def _element(node: Node, uri: str, occurs: str) -> str:
    form = f' form="{"qualified" if node.uri else "unqualified"}"' if node.above else ""
    start = f"<xs:element name={quoteattr(node.name)}{form}{occurs}"
    attributes = "".join(
        f'<xs:attribute name={quoteattr(a.name)} type="xs:string" form="{"qualified" if a.uri else "unqualified"}"'
        f'{" use=" + quoteattr("required") if a.least else ""}/>' for a in node.attributes if a.uri in (uri, ""))
    if any(a.uri not in (uri, "") for a in node.attributes):
        attributes += '<xs:anyAttribute namespace="##other" processContents="skip"/>'
    if node.children:
        mixed = ' mixed="true"' if node.text else ""
        return f"{start}><xs:complexType{mixed}>{_content(node, uri)}{attributes}</xs:complexType></xs:element>"
    if attributes:
        return (f'{start}><xs:complexType><xs:simpleContent><xs:extension base="xs:string">{attributes}</xs:extension>'
                "</xs:simpleContent></xs:complexType></xs:element>")
    return f'{start} type="xs:string"/>'


def draft_xsd(root: Node) -> str:
    target = f" targetNamespace={quoteattr(root.uri)}" if root.uri else ""
    return f'<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"{target}>{_element(root, root.uri, "")}</xs:schema>'


def fields(root: Node) -> dict[str, tuple[Node, bool, bool]]:
    """Output fields by name: their node, whether it repeats, and whether every document has it."""
    found: list[tuple[Node, bool, bool]] = []

    def visit(node: Node, always: bool) -> None:
        found.extend((a, False, always and a.least > 0) for a in node.attributes)
        if not node.children:
            found.append((node, False, always))
        for child in node.children:
            if child.most > 1:
                found.append((child, True, True))
            else:
                visit(child, always and child.least > 0)

    visit(root, True)
    named: dict[str, tuple[Node, bool, bool]] = {}
    for node, repeats, always in found:
        words = [re.sub(r"[^A-Za-z0-9_]", "_", name) for _, _, name in node.steps] + (["count"] if repeats else [])
        # the shortest ending of the path that no other field has
        names = ["_".join(words[-n:]) for n in range(2 if repeats else 1, len(words) + 1)]
        names = [n if re.match("[A-Za-z_]", n) else f"_{n}" for n in names]
        names += [f"{names[-1]}_{i}" for i in range(2, len(found) + 2)]
        named[next(n for n in names if n not in named)] = (node, repeats, always)
    return named


def draft_xslt(root: Node) -> str:
    chosen = fields(root)
    uris = sorted({uri for node, _, _ in chosen.values() for _, uri, _ in node.steps} - {"", XML})
    prefix = {uri: f"n{i}:" for i, uri in enumerate(uris)} | {"": "", XML: "xml:"}
    body = ""
    for name, (node, repeats, always) in chosen.items():
        path = "".join(f"/{at}{prefix[uri]}{local}" for at, uri, local in node.steps)
        value = f'<{name}><xsl:value-of select="{f"count({path})" if repeats else path}"/></{name}>'
        body += value if always else f'<xsl:if test="{path}">{value}</xsl:if>'
    spaces = "".join(f" xmlns:{prefix[uri][:-1]}={quoteattr(uri)}" for uri in uris)
    hidden = f' exclude-result-prefixes="{" ".join(prefix[uri][:-1] for uri in uris)}"' if uris else ""
    return (f'<xsl:stylesheet version="1.0" xmlns:xsl="http://www.w3.org/1999/XSL/Transform"{spaces}{hidden}>'
            f'<xsl:template match="/"><record>{body}</record></xsl:template></xsl:stylesheet>')


def draft_avsc(root: Node) -> str:
    types = [{"name": name, "type": "string"} if always else {"name": name, "type": ["null", "string"], "default": None}
             for name, (_, _, always) in fields(root).items()]
    name = re.sub(r"[^A-Za-z0-9_]", "_", root.name)
    return json.dumps({"type": "record", "name": name if re.match("[A-Za-z_]", name) else f"_{name}", "fields": types}, indent=2)


def _drafts(paths: list, order: list) -> list[tuple[str, str]]:
    root = tree(paths, order)
    return [("xsd", draft_xsd(root)), ("xslt", draft_xslt(root)), ("avsc", draft_avsc(root))]


def draft_job_files(messages: DataFrame) -> DataFrame:
    """An XSD, a stylesheet and an Avro schema for each topic and root element of its well-formed documents.

    Columns: topic, root (a path), documents (how many have that root), kind and content. A topic
    with several roots gets files for each, as misrouted documents shouldn't shape the others' files.
    Only what the documents have in common is grouped, which is as small as the drafted files.
    """
    jvm.ensure_registered(messages.sparkSession)
    root = lambda path: F.regexp_extract(path, ROOT, 0).alias("root")
    path = F.struct("path", F.col("min_per_parent").alias("least"), F.col("max_per_parent").alias("most"))
    documents = F.max(F.when(F.col("path") == F.col("root"), F.col("documents"))).alias("documents")
    paths = profile_xml_paths(messages).select("*", root("path")).groupBy("topic", "root").agg(
        documents, F.collect_list(path).alias("paths"))
    steps = messages.select("topic", F.inline(jvm.child_order(readable_xml()))).distinct()
    orders = steps.groupBy("topic", root("parent")).agg(F.collect_list(F.struct("parent", "before", "after")).alias("order"))
    drafted = paths.join(orders, ["topic", "root"], "left")
    nothing = F.array().cast("array<struct<parent: string, before: string, after: string>>")
    files = F.udf(lambda paths, order: _drafts(paths, order), "array<struct<kind: string, content: string>>")
    return drafted.select("topic", "root", "documents", F.explode(files("paths", F.coalesce("order", nothing))).alias("file")).select(
        "topic", "root", "documents", "file.*")
