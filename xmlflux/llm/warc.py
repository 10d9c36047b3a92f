"""Web pages in WARC archives: writing them with repeated payloads stored once, and reading archives back.

An archive has no index, and a payload may hold text that looks like the start of a record. So tasks
read every place that could start a record, with the place its length says the next one is at. Only
those on the chain from the start of the file are records; what lies between belongs to a payload.
The chain is followed within each stretch of a file first, then from stretch to stretch by doubling
the length of jumps, so that a file of any size is read by many tasks at once.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from xmlflux.llm.documents import keep
from xmlflux.llm.graph import map_groups
from xmlflux.operators.scan import running_max
from xmlflux.session import scratch_path

END = "\r\n\r\n"  # ends a record, its header, and the header of a response inside it
MAGIC = "WARC/"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STRETCH = 1 << 27


def write_warc(pages: DataFrame, path: str, *, least_bytes: int = 1000) -> str:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id holds
    the payload and the others are ``revisit`` records that refer to it. A null html is an empty
    payload; a null url or page_id leaves out its header, and a page without an id always holds its
    payload. Equal rows are written as often as they occur. Other columns are ignored. An empty table
    gives archives without records. Returns ``path``.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        F.octet_length(html).alias("size"), F.unhex(F.sha1(F.encode(html, "UTF-8"))).alias("digest"),
    )
    long = pages.where(F.col("size") >= least_bytes).select("page_id", "digest")
    holders = long.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    # ids and digests only: a payload that very many pages share isn't moved to one task
    revisits = long.join(holders, "digest").where("page_id <> holder").select("page_id", "digest", "holder").distinct()
    revisits = keep(revisits, "warc-revisits")  # so that Spark knows its size, and leaves pages where they are if it is small
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END)
    )
    again = F.col("holder").isNotNull()
    block = F.when(again, response).otherwise(F.concat(response, "html"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page), F.lit(">"))

    record = F.concat(
        F.lit(f"{MAGIC}1.1\r\n"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.lower(F.hex("digest")))),
        line("WARC-Refers-To", urn("holder")),
        line("WARC-Profile", F.when(again, F.lit(PROFILE))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(END), block,
    )
    marked = pages.join(revisits, ["page_id", "digest"], "left")
    marked.select(record.alias("record")).write.option("lineSep", END).text(path)
    return path


def _header(head: str, name: str, value: str = ".*?") -> Column:
    """The value of a header line, or null."""
    found = F.regexp_extract(F.col(head), rf"(?im)^{name}:[ \t]*({value})[ \t]*\r?$", 1)
    return F.nullif(found, F.lit(""))


def _follow(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """For each candidate of a stretch, the first place outside the stretch that its chain leads to."""
    leaves: dict[int, int | None] = {}
    for at, after in sorted(rows, reverse=True):
        leaves[at] = leaves.get(after, after)
        yield *key, at, after, leaves[at]


def _mark(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """Which candidates of a stretch are on the chain, given where it enters the stretch."""
    on = {at for at, _, entered in rows if entered}
    for at, after, _ in sorted(rows):
        if at in on:
            on.add(after)
        yield *key, at, at in on


def _chained(candidates: DataFrame) -> DataFrame:
    """(archive, stretch, at, real): whether a candidate can be reached from the start of its file.

    ``candidates`` has ``archive``, ``stretch``, ``at`` and ``after``, the place its length leads to or null.
    """
    place = "archive string, stretch long, at long"
    jumps = keep(map_groups(
        candidates.select("archive", "stretch", "at", "after"), ["archive", "stretch"], _follow, f"{place}, after long, leaves long"
    ), "warc-jumps")
    start = jumps.where("at = 0").select("archive", "at")
    entries = jumps.where("leaves is not null").select("archive", F.col("leaves").alias("at")).union(start).distinct()
    hops = keep(jumps.join(entries, ["archive", "at"]).where("leaves is not null").select("archive", "at", F.col("leaves").alias("to")), "warc-hops")
    reached = start
    while not hops.isEmpty():  # each turn, hops span twice as many stretches
        reached = keep(reached.union(reached.join(hops, ["archive", "at"]).select("archive", "to")), "warc-reached")
        further = hops.select("archive", F.col("at").alias("to"), F.col("to").alias("then"))
        hops = keep(hops.join(further, ["archive", "to"]).select("archive", "at", F.col("then").alias("to")), "warc-hops")
    entered = jumps.select("archive", "stretch", "at", "after").join(
        reached.distinct().withColumn("entered", F.lit(True)), ["archive", "at"], "left"
    ).select("archive", "stretch", "at", "after", "entered")
    return map_groups(entered, ["archive", "stretch"], _mark, f"{place}, real boolean")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archives in a folder, whatever their payloads hold.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload_bytes``, ``payload_digest``
    (lower-case hex SHA-1) and ``payload``. A response's payload is what follows its HTTP header. A
    revisit has no payload of its own: size and digest are those that its headers state for the full
    one. Headers a record lacks are null. A last record that was cut off is returned as far as it
    goes. Bytes before the first record, and archives without any, give no rows.
    """
    gap = len(END) + len(MAGIC)
    text = F.col("value")
    size = F.octet_length(text).cast("long")
    head = F.substring_index(text, END, 1)
    rows = spark.read.option("lineSep", END + MAGIC).text(path).select(
        F.monotonically_increasing_id().alias("row"), F.col("_metadata.file_path").alias("archive"),
        F.col("_metadata.file_block_start").alias("stretch"), size.alias("size"), F.octet_length(head).alias("head_size"),
        F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r?$", 1).try_cast("long").alias("length"),
        text.cast("binary").alias("content"),
    )
    kept = scratch_path(spark, "warc-rows")
    rows.write.option("compression", "zstd").parquet(kept)
    rows = spark.read.schema(rows.schema).parquet(kept)

    # where each candidate starts: the sizes of all rows before it in its stretch, and of all stretches before
    stretches = rows.groupBy("archive", "stretch").agg(F.sum(F.col("size") + gap).alias("bytes"))
    earlier = Window.partitionBy("archive").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("archive", "stretch", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    before = Window.partitionBy("archive", "stretch").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(F.col("size") + gap).over(before), F.lit(0))
    placed = rows.drop("content").withColumn("local", local).join(stretches, ["archive", "stretch"])
    filled = F.col("head_size") + len(END) + F.col("length")
    candidates = keep(placed.withColumn("at", F.col("base") + F.col("local")).select(
        "archive", "stretch", "row", "at", (F.col("at") + filled + gap).alias("after"),
        F.coalesce(F.col("size").isin(filled, filled + len(END)), F.lit(False)).alias("whole"),
    ), "warc-candidates")

    chained = candidates.join(_chained(candidates), ["archive", "stretch", "at"])
    record = F.when(F.col("real"), F.struct("at", F.coalesce("after", F.col("at") + 1).alias("after")))
    owned = running_max(chained, ["archive"], "at", record, "owner", inclusive=True, block=STRETCH)
    # a record whose payload holds the magic lies in several rows; what no length reaches belongs to none
    parts = owned.where("not (real and whole)").select(
        "row", "archive", "at", F.when(F.col("at") < F.col("owner.after"), F.col("owner.at")).alias("owner"))
    parts = keep(parts, "warc-parts")
    broken = rows.select("row", "content").join(parts, "row").groupBy("archive", "owner").agg(
        F.array_sort(F.collect_list(F.struct("at", F.col("content").cast("string").alias("text")))).alias("parts")
    )
    joined = F.array_join(F.transform("parts", lambda p: p["text"]), END + MAGIC)
    whole = rows.join(parts, "row", "left_anti").select(F.col("content").cast("string").alias("record"))
    return _records(whole.union(broken.where("owner is not null").select(joined)))


def _records(texts: DataFrame) -> DataFrame:
    """Records taken apart into headers and payloads."""
    texts = texts.select("record", F.substring_index("record", END, 1).alias("head")).where(
        F.col("head").rlike(r"^(WARC/)?[0-9.]+\r?\n"))
    length = F.regexp_extract("head", r"(?im)^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r?$", 1).try_cast("int")
    start = F.octet_length("head") + len(END) + 1
    block = F.substring(F.col("record").cast("binary"), start, F.coalesce(length, F.lit(0)))
    http = F.coalesce(_header("head", "Content-Type").startswith("application/http"), F.lit(False))
    texts = texts.select("head", http.alias("http"), block.alias("block")).withColumn(
        "inner", F.when(F.col("http"), F.substring_index(F.col("block").cast("string"), END, 1)))
    body = F.when(
        F.col("http"), F.substring(F.col("block"), F.octet_length("inner") + len(END) + 1, F.octet_length("block"))
    ).otherwise(F.col("block"))
    kind = F.lower(_header("head", "WARC-Type"))
    again = F.coalesce(kind == "revisit", F.lit(False))
    return texts.select(
        kind.alias("record_type"), _header("head", "WARC-Record-ID").alias("record_id"),
        _header("head", "WARC-Refers-To").alias("refers_to"), _header("head", "WARC-Target-URI").alias("url"),
        F.when(again, _header("inner", "Content-Length").try_cast("long")).otherwise(F.octet_length(body)).cast("long").alias("payload_bytes"),
        F.when(again, F.lower(F.regexp_replace(_header("head", "WARC-Payload-Digest"), "^(?i)sha1:", "")))
        .otherwise(F.sha1(body)).alias("payload_digest"),
        F.when(~again, body).alias("payload"),
    )


def page_of(urn: str) -> Column:
    """The page_id in a record's name, or null."""
    return F.regexp_extract(F.col(urn), r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
