"""Path profiles equal counts over whole document trees."""

import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from conftest import data_root
from fixtures import message
from xmlflux.plans import log
from xmlflux.plans import queries as q
from xmlflux.sources.tables import MESSAGE_SCHEMA, messages


def _counted(documents):
    """The profile of (topic, text) documents, from their trees."""
    found, total = defaultdict(lambda: {"docs": set(), "n": 0, "per": [], "children": False, "chars": 0}), Counter()

    def visit(topic, number, path, node):
        own = found[topic, path]
        own["docs"].add(number)
        own["n"] += 1
        own["children"] |= len(node) > 0
        own["chars"] = max(own["chars"], len("".join(node.itertext())))
        total[topic, path] += 1
        for name, value in node.attrib.items():
            attribute = found[topic, f"{path}/@{name}"]
            attribute["docs"].add(number)
            attribute["n"] += 1
            attribute["per"].append(1)
            attribute["chars"] = max(attribute["chars"], len(value))
        for name, n in Counter(child.tag for child in node).items():
            found[topic, f"{path}/{name}"]["per"].append(n)
        for child in node:
            visit(topic, number, f"{path}/{child.tag}", child)

    for number, (topic, text) in enumerate(documents):
        root = ET.fromstring(text)
        total[topic, ""] += 1
        found[topic, f"/{root.tag}"]["per"].append(1)
        visit(topic, number, f"/{root.tag}", root)
    parent = {(t, p): next((t, p[:i]) for i in range(len(p) - 1, -1, -1) if (t, p[:i]) in total) for t, p in found}
    return {(t, p, len(own["docs"]), own["n"], 0 if len(own["per"]) < total[parent[t, p]] else min(own["per"]), max(own["per"]),
             own["children"], own["chars"]) for (t, p), own in found.items()}


def test_profiles_of_odd_documents(spark):
    # made up for the test
    texts = ["<a><b x='1'/><b>𝄞é<!-- no --><![CDATA[<]]></b></a>", "<a><c/></a>", "<a xmlns='u' xmlns:p='v' p:x='12'><b/><p:b><p:b/></p:b></a>",
             "<b>1<i>2</i>3</b>", "<a><b>" + "long " * 3000 + "</b></a>"]
    odd = ["<a>", None, "", "<!DOCTYPE a><a/>", "plain"]
    rows = [message("t", 0, i, "k", text) for i, text in enumerate(texts + odd)] + [message("t", 0, 0, "k", texts[0]), message("u", 0, 0, "k", texts[0])]
    found = {tuple(r) for r in log.profile_xml_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert found == _counted([("t", text) for text in texts] + [("u", texts[0])])


def test_profiles_of_a_dump(spark):
    folder = os.path.join(data_root(), "sf0.001")
    documents = messages(spark, folder).select(
        "topic", "partition", "offset", log.readable_xml().alias("text")).where("text is not null").distinct().collect()
    parsed = []
    for r in documents:
        if r.text.startswith("\ufeff"):
            continue  # the library's parsers refuse text after a byte-order mark
        try:
            ET.fromstring(r.text)
        except (ET.ParseError, ValueError):
            continue
        parsed.append((r.topic, r.text))
    assert {tuple(r) for r in q.profile_xml_paths(spark, folder).collect()} == _counted(parsed)
