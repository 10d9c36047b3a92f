"""XML jobs on the smallest data folder against a plain ElementTree computation of the same thing."""

import os
import xml.etree.ElementTree as ET

import pytest

from conftest import data_root
from xmlflux.plans import queries as q

ORDER_PATHS = {"order_id": "header/id", "sent": "header/sent", "account": "account/number",
               "region": "account/region", "code": "instrument/code", "qty": "instrument/qty",
               "limit": "instrument/limit", "side": "side"}


def _text(e):
    return "".join(e.itertext())


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_reshape_xpath(spark, folder):
    valid = {(r.topic, r.partition, r.offset) for r in q.validate_xml(spark, folder).collect() if r.is_valid}
    text = {(r.topic, r.partition, r.offset): r.value_text for r in q.decode_messages(spark, folder).collect()}
    rows = q.reshape_xpath(spark, folder).collect()
    assert len(rows) == len(text)
    for r in rows:
        k = (r.topic, r.partition, r.offset)
        if k not in valid:
            assert all(getattr(r, f) is None for f in ORDER_PATHS)
            continue
        root = ET.fromstring(text[k])
        for f, path in ORDER_PATHS.items():
            node = root.find(path)
            assert getattr(r, f) == ("" if node is None else _text(node)), (k, f)


def test_holdings_long_form(spark, folder):
    job = "positions-convert"
    valid = {(r.topic, r.partition, r.offset) for r in q.validate_xml(spark, folder, job).collect() if r.is_valid}
    text = {(r.topic, r.partition, r.offset): r.value_text for r in q.decode_messages(spark, folder, job).collect()}
    want = set()
    for k in valid:
        root = ET.fromstring(text[k])
        for i, h in enumerate(root.findall("holdings/holding")):
            want.add((*k, i + 1, _text(root.find("account")), _text(root.find("asOf")),
                      _text(h.find("code")), _text(h.find("units"))))
    assert {tuple(r) for r in q.holdings_long_form(spark, folder).collect()} == want


def test_flatten_xml(spark, folder):
    transformed = {(r.topic, r.partition, r.offset): r for r in q.transform_xml(spark, folder).collect()}
    got = {}
    for r in q.flatten_xml(spark, folder).collect():
        got.setdefault((r.topic, r.partition, r.offset), []).append((r.pos, r.name, r.text))
    for k, r in transformed.items():
        if r.failed is not False:
            assert k not in got
            continue
        root = ET.fromstring(r.transformed)
        want = [("#text", root.text)] if root.text else []
        for child in root:
            want.append((child.tag, _text(child)))
            if child.tail:
                want.append(("#text", child.tail))
        assert [(n, t) for _, n, t in sorted(got.get(k, []))] == want
