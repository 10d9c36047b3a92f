"""Reshaping valid documents with fixed XPath paths instead of a stylesheet.

A path's XPath 1.0 string-value is the first selected node's descendant text, untrimmed, with
entities and CDATA resolved, or '' when the path selects nothing. Only documents that passed
``operators.convert.validate`` are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.operators.convert import computed_once

# Flat order fields and the paths that fill them.
ORDER_PATHS = {
    "order_id": "/order/header/id",
    "sent": "/order/header/sent",
    "account": "/order/account/number",
    "region": "/order/account/region",
    "code": "/order/instrument/code",
    "qty": "/order/instrument/qty",
    "limit": "/order/instrument/limit",
    "side": "/order/side",
}

# How a position document reads as rows: the document fields and each holding's fields.
POSITION_SCHEMA = (
    "account STRING, asOf STRING, "
    "holdings STRUCT<holding: ARRAY<STRUCT<code: STRING, units: STRING>>>"
)


def reshape_xpath(validated: DataFrame, paths: dict[str, str] | None = None) -> DataFrame:
    """Add one string column per field: its path's string-value for valid documents, else null.

    All paths are evaluated over a single parse of each document (``jvm.xpath_strings``), with
    the same results as one ``xpath_string`` call per field.
    """
    paths = ORDER_PATHS if paths is None else paths
    values = F.when(F.col("is_valid"), jvm.xpath_strings(F.col("value_text"), list(paths.values())))
    with_values = computed_once(validated, _xpath=values)
    return with_values.select(
        "*", *[F.col("_xpath")[i].alias(name) for i, name in enumerate(paths)]).drop("_xpath")


def holdings_long_form(validated: DataFrame) -> DataFrame:
    """One row per holding of each valid position document, ``pos`` counting from 1.

    The document is read once with ``from_xml`` into account, as-of date and the holdings array,
    keeping surrounding white space; holdings explode in document order.
    """
    parsed = validated.where(F.col("is_valid")).withColumn(
        "_p", F.from_xml(F.col("value_text"), POSITION_SCHEMA,
                         {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}))
    return parsed.select(
        "*", F.posexplode(F.col("_p.holdings.holding")).alias("_pos", "_h")
    ).select(
        "*",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_p.account").alias("account"),
        F.col("_p.asOf").alias("as_of"),
        F.col("_h.code").alias("code"),
        F.col("_h.units").alias("units"),
    ).drop("_p", "_pos", "_h")
