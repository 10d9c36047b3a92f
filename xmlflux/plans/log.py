"""Analytics over the broker dump itself: copies, resends, lateness, keys, sizes and lag.

A broker record is identified by (topic, partition, offset); rows repeating these are verbatim
copies of one record. Each analysis projects the few columns it needs first, so the
de-duplication shuffles narrow rows, and the aggregations combine map-side before shuffling,
which keeps a hot key or a hot group of copies from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xmlflux.functions import jvm
from xmlflux.operators.convert import NOT_XML_1_0, decode_text, unsafe_payload
from xmlflux.operators.scan import DEFAULT_BLOCK, running_max, top_k
from xmlflux.session import scratch_path

RECORD_ID = ["topic", "partition", "offset"]
HOUR_US = 3600 * 1000 * 1000


def unique_records(messages: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per broker record with the given columns besides its identity.

    Copies are identical, so ``distinct`` over the projection keeps exactly one of each.
    """
    return messages.select(*RECORD_ID, *cols).distinct()


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """The dump with verbatim repeats collapsed: one row per (topic, partition, offset).

    Records a producer resent at other offsets are distinct records and stay.
    """
    return messages.distinct()


def late_records(messages: DataFrame, tolerance_us: int = HOUR_US) -> DataFrame:
    """Records more than ``tolerance_us`` older than some record at a lower offset of their partition.

    Copies are collapsed first, with map-side combine, so every offset block of the scan holds
    at most one row per offset even when one record is copied many times.
    """
    recs = unique_records(messages, "timestamp")
    scanned = running_max(recs, ["topic", "partition"], "offset", F.unix_micros("timestamp"), "prior_max_us",
                          inclusive=False)
    late = scanned.where(F.unix_micros("timestamp") < F.col("prior_max_us") - F.lit(tolerance_us))
    return late.select(*RECORD_ID, "timestamp",
                       (F.col("prior_max_us") - F.unix_micros("timestamp")).alias("lateness_us"))


def hot_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most records in each topic; ties go to the smaller key bytes."""
    counts = (
        unique_records(messages.where(F.col("key").isNotNull()), "key")
        .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    )
    # one ranking bucket per core at least: each first-step window holds a topic's keys / buckets
    buckets = max(64, messages.sparkSession.sparkContext.defaultParallelism)
    ranked = top_k(counts, ["topic"], k, [F.col("n").desc(), F.col("key").asc()], spread_col="key", buckets=buckets)
    return ranked.select("topic", F.col("rank").cast("int"), decode_text(F.col("key")).alias("key"), "n")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000 * 1000)).cast("int"))


def approx_distinct_keys(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per topic and UTC day, with exact record counts.

    HyperLogLog++ with relative standard deviation ``rsd``; 0.01 keeps estimates well within 5%.
    """
    recs = unique_records(messages, "key", "timestamp")
    return recs.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("keys_est"),
        F.count(F.lit(1)).alias("records"),
    )


def payload_size_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile payload bytes per topic, with exact count and maximum.

    ``percentile_approx`` with ``accuracy`` 10000 has a rank error of at most 0.01%.
    """
    sizes = unique_records(messages.where(F.col("value").isNotNull()), F.octet_length("value").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("size").cast("long").alias("max_bytes")
    ).select("topic", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
             F.col("q")[2].cast("double").alias("p99"), "max_bytes")


def partition_skew(messages: DataFrame) -> DataFrame:
    """Records per partition, its share of the topic, and the partition's busiest key."""
    recs = unique_records(messages, "key")
    per_key = recs.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("kn"))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("kn").alias("n"),
        F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("kn")).alias("neg_n"), F.col("key")))).alias("top"),
    )
    # one row per broker partition, so a window per topic stays small
    topic_n = F.sum("n").over(Window.partitionBy("topic"))
    return per_part.withColumn("topic_n", topic_n).select(
        "topic", "partition", F.col("n").cast("long").alias("n"),
        (F.col("n") / F.col("topic_n")).cast("double").alias("share"),
        decode_text(F.col("top.key")).alias("top_key"),
        F.coalesce(-F.col("top.neg_n"), F.lit(0)).cast("long").alias("top_key_n"),
    )


def producer_resends(messages: DataFrame) -> DataFrame:
    """Runs of two or more records with equal key and value at consecutive offsets of a partition.

    Keys compare null-safe; values must be non-null and equal. Each record is compared with its
    predecessor inside a block of offsets; values compare by byte length and SHA-256 digest, so
    payloads are read once and never shuffled. Where runs start is kept as a table under the
    checkpoint folder. Runs are then labelled by a blocked running maximum of run-start offsets and
    counted with map-side combine, so even a run holding a large share of a partition never sits
    in one task.
    """
    recs = unique_records(
        messages, "key",
        F.when(F.col("value").isNotNull(),
               F.concat(F.octet_length("value").cast("string"), F.lit(":"), F.sha2("value", 256))).alias("digest"),
    )
    own = F.floor(F.col("offset") / F.lit(DEFAULT_BLOCK))
    # the last record of a block is also dealt to the next block, whose first record follows it
    is_last = F.col("offset") % DEFAULT_BLOCK == DEFAULT_BLOCK - 1
    dealt = recs.select("*", F.explode(F.when(is_last, F.array(own, own + 1)).otherwise(F.array(own))).alias("block"))
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    same_as_prev = ((F.lag("offset").over(in_block) == F.col("offset") - 1)
                    & (F.lag("digest").over(in_block) == F.col("digest"))
                    & F.lag("key").over(in_block).eqNullSafe(F.col("key")))
    starts = dealt.withColumn("same", F.coalesce(same_as_prev, F.lit(False))).where(F.col("block") == own).select(
        *RECORD_ID, F.when(~F.col("same"), F.col("offset")).alias("starts_here"))
    path = scratch_path(messages.sparkSession, "run-starts")
    starts.write.parquet(path)
    flagged = messages.sparkSession.read.schema(starts.schema).parquet(path)
    # each record belongs to the run begun by the latest record at or before it that starts one
    runs = running_max(flagged, ["topic", "partition"], "offset", F.col("starts_here"), "run_start", inclusive=True)
    return (
        runs.groupBy("topic", "partition", "run_start").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("topic", "partition", F.col("run_start").alias("first_offset"), "copies")
    )


def compact_topic(messages: DataFrame, topic: str) -> DataFrame:
    """The topic as log compaction leaves it: the latest value per (partition, key).

    A tombstone as the latest value removes the key. Copies need no separate de-duplication:
    the highest offset picks one of identical rows.
    """
    latest = (
        messages.where((F.col("topic") == topic) & F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.max(F.struct("offset", "value")).alias("latest"))
    )
    return latest.where(F.col("latest.value").isNotNull()).select(
        "partition", "key", F.col("latest.offset").alias("offset"), F.col("latest.value").alias("value"))


def log_bounds(messages: DataFrame) -> DataFrame:
    """First offset and end offset (last plus one) of each (topic, partition) present."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))


def latest_commits(committed_offsets: DataFrame) -> DataFrame:
    """The commit in force per (group, topic, partition): latest commit time, larger offset on ties."""
    return committed_offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_ts", "committed_offset"))["committed_offset"].alias("committed"))


def consumer_lag(committed_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition's log."""
    commits = latest_commits(committed_offsets)
    joined = commits.join(log_bounds(messages), ["topic", "partition"], "left")
    lag = F.when(F.col("log_end").isNotNull(),
                 F.col("log_end") - F.greatest(F.col("committed"), F.col("log_start")))
    return joined.select("group_id", "topic", "partition", "committed", "log_start", "log_end", lag.alias("lag"))


def quarantine_unsafe_payloads(messages: DataFrame) -> DataFrame:
    """Records whose payload declares a document type; no parser ever reads them."""
    decoded = messages.select(*RECORD_ID, decode_text(F.col("key")).alias("key_text"),
                              decode_text(F.col("value")).alias("value_text"))
    return decoded.where(unsafe_payload(F.col("value_text"))).distinct()


def undecodable_payloads(messages: DataFrame) -> DataFrame:
    """Records with key or value bytes that are not UTF-8, or a value starting with a byte-order mark."""
    flags = messages.select(
        *RECORD_ID,
        (F.col("key").isNotNull() & ~F.is_valid_utf8(F.col("key").cast("string"))).alias("bad_key"),
        (F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string"))).alias("bad_value"),
        F.coalesce(F.substring("value", 1, 3) == F.unhex(F.lit("EFBBBF")), F.lit(False)).alias("bom"),
    )
    return flags.where(F.col("bad_key") | F.col("bad_value") | F.col("bom")).distinct()


def readable_xml() -> Column:
    """The payload's text where a parser may read it, else null."""
    text = decode_text(F.col("value"))
    return F.when(text.isNotNull() & ~unsafe_payload(text) & ~text.rlike(NOT_XML_1_0), text)


def profile_xml_paths(messages: DataFrame) -> DataFrame:
    """How often each element and attribute occurs in a topic's well-formed documents, and how long it gets.

    Paths hold local names, preceded by {namespace} where there is one. Each document is summed up
    in one pass; only the sums are compared for copies of a record, grouped and shuffled.
    """
    jvm.ensure_registered(messages.sparkSession)
    documents = unique_records(messages, jvm.path_profile(readable_xml()).alias("paths")).where("paths is not null")
    # an entry without a path counts the documents, which are the parents of root elements
    whole = F.struct(F.lit("").alias("path"), F.lit(None).cast("string").alias("parent"), F.lit(1).cast("long").alias("nodes"),
                     *(F.lit(0).cast("long").alias(c) for c in ("parents", "least", "most")),
                     F.lit(True).alias("has_children"), F.lit(0).cast("long").alias("chars"))
    entries = documents.select("topic", F.inline(F.concat("paths", F.array(whole))))
    paths = entries.groupBy("topic", "path", "parent").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("nodes").alias("occurrences"), F.sum("parents").alias("parents"),
        F.min("least").alias("least"), F.max("most").alias("max_per_parent"), F.max("has_children").alias("has_children"),
        F.max("chars").alias("max_chars"))
    above = paths.select("topic", F.col("path").alias("parent"), F.col("occurrences").alias("all_parents"))
    # a parent node that holds none makes the least number 0
    return paths.join(above, ["topic", "parent"]).select(
        "topic", "path", "documents", "occurrences",
        F.when(F.col("parents") < F.col("all_parents"), F.lit(0)).otherwise(F.col("least")).cast("long").alias("min_per_parent"),
        "max_per_parent", "has_children", "max_chars")


def root_element_counts(messages: DataFrame) -> DataFrame:
    """Records per topic by the root element's local name and namespace of well-formed payloads."""
    jvm.ensure_registered(messages.sparkSession)
    text = decode_text(F.col("value"))
    root = F.when(text.isNotNull() & ~unsafe_payload(text) & ~text.rlike(NOT_XML_1_0), jvm.root_element(text))
    recs = unique_records(messages, root.alias("r"))
    return recs.groupBy(F.col("r.root").alias("root"), F.col("r.ns").alias("ns"), "topic").agg(
        F.count(F.lit(1)).alias("n")).select("topic", "root", "ns", "n")


def key_variants(messages: DataFrame) -> DataFrame:
    """Keys that collide once padding and case are removed, with each variant's record count.

    Producers that pad or lower-case account keys split one account's records across several
    keys, which breaks keyed processing such as compaction. ``canonical`` is the trimmed,
    upper-cased key text; every group with two or more distinct key byte strings is listed.
    """
    keyed = unique_records(messages.where(F.col("key").isNotNull()), "key")
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "canonical", F.upper(F.trim(decode_text(F.col("key")))))
    variants = per_key.groupBy("topic", "canonical").agg(F.count(F.lit(1)).alias("variants")).where(
        F.col("variants") > 1)
    return per_key.join(variants, ["topic", "canonical"]).select(
        "topic", "canonical", decode_text(F.col("key")).alias("key"), "n", "variants")
