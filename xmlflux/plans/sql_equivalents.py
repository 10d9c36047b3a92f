"""SQL equivalents of the jobs whose results plain SQL can state, for checking them.

Each statement runs on DuckDB with the data folder's tables registered as views under their
table names. They compute the same results from the base columns by a different route (window
functions over whole partitions, direct joins), which is fine for checking at small scale.
Jobs that need an XML parser, a UTF-8 repair or an estimate have no statement here.
"""

from __future__ import annotations

# The job whose topics the per-job statements read.
ORDERS_JOB = "orders-convert"

LOAD_JOB_CONFIG = """
WITH props AS (
  SELECT DISTINCT job, line, name, value FROM job_properties
), latest AS (
  SELECT job, name, arg_max(value, line) AS value FROM props GROUP BY job, name
)
SELECT j.job,
       CASE WHEN max(CASE WHEN name = 'input-topics' THEN value END) IS NOT NULL
            THEN string_split(max(CASE WHEN name = 'input-topics' THEN value END), ',') END AS topics,
       max(CASE WHEN name = 'xsd-file' THEN value END) AS xsd_file,
       max(CASE WHEN name = 'xsl-file' THEN value END) AS xsl_file,
       max(CASE WHEN name = 'avro-file' THEN value END) AS avro_file,
       max(CASE WHEN name = 'output-topic' THEN value END) AS output_topic,
       max(CASE WHEN name = 'validation-error-topic' THEN value END) AS validation_error_topic,
       max(CASE WHEN name = 'dead-letter-queue' THEN value END) AS dead_letter_topic,
       max(CASE WHEN name = 'schema.registry.url' THEN value END) AS registry_url
FROM (SELECT DISTINCT job FROM props) j LEFT JOIN latest l ON l.job = j.job
GROUP BY j.job
"""

ORDERS_TOPICS = f"""
SELECT unnest(string_split(arg_max(value, line), ',')) AS topic
FROM (SELECT DISTINCT job, line, name, value FROM job_properties)
WHERE job = '{ORDERS_JOB}' AND name = 'input-topics'
"""

READ_TOPICS = f"""
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType, headers
FROM xml_messages WHERE topic IN ({ORDERS_TOPICS})
"""

FLAG_NULL_PAYLOADS = f"""
SELECT DISTINCT topic, partition, "offset", value IS NULL AS null_payload
FROM xml_messages WHERE topic IN ({ORDERS_TOPICS})
"""

DEDUPE_REDELIVERED = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType, headers FROM xml_messages
"""

LATE_RECORDS = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM xml_messages),
s AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r
)
SELECT topic, partition, "offset", timestamp,
       epoch_us(prior_max) - epoch_us(timestamp) AS lateness_us
FROM s WHERE timestamp < prior_max - INTERVAL 1 HOUR
"""

HOT_KEYS = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM xml_messages WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS n FROM r GROUP BY topic, key),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key, n FROM k WHERE rank <= 10
"""

PARTITION_SKEW = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM xml_messages),
p AS (SELECT topic, partition, count(*) AS n FROM r GROUP BY topic, partition),
k AS (
  SELECT topic, partition, key, count(*) AS kn,
         row_number() OVER (PARTITION BY topic, partition ORDER BY count(*) DESC, key ASC) AS rk
  FROM r WHERE key IS NOT NULL GROUP BY topic, partition, key
)
SELECT p.topic, p.partition, p.n,
       CAST(p.n AS DOUBLE) / sum(p.n) OVER (PARTITION BY p.topic) AS share,
       decode(k.key) AS top_key, coalesce(k.kn, 0) AS top_key_n
FROM p LEFT JOIN k ON k.topic = p.topic AND k.partition = p.partition AND k.rk = 1
"""

PRODUCER_RESENDS = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value FROM xml_messages),
s AS (
  SELECT r.topic, r.partition, r."offset",
         (p."offset" IS NOT NULL AND r.value IS NOT NULL AND p.value = r.value
          AND r.key IS NOT DISTINCT FROM p.key) AS same_prev
  FROM r LEFT JOIN r p ON p.topic = r.topic AND p.partition = r.partition AND p."offset" = r."offset" - 1
),
g AS (
  SELECT *, sum(CASE WHEN same_prev THEN 0 ELSE 1 END)
              OVER (PARTITION BY topic, partition ORDER BY "offset") AS grp
  FROM s
)
SELECT topic, partition, min("offset") AS first_offset, count(*) AS copies
FROM g GROUP BY topic, partition, grp HAVING count(*) >= 2
"""

COMPACT_ACCOUNTS = """
WITH r AS (SELECT DISTINCT partition, key, "offset", value FROM xml_messages
           WHERE topic = 'accounts' AND key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn FROM r)
SELECT partition, key, "offset", value FROM l WHERE rn = 1 AND value IS NOT NULL
"""

CONSUMER_LAG = """
WITH c AS (
  SELECT group_id, topic, partition,
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed
  FROM committed_offsets GROUP BY group_id, topic, partition
),
b AS (SELECT topic, partition, min("offset") AS log_start, max("offset") + 1 AS log_end
      FROM xml_messages GROUP BY topic, partition)
SELECT c.group_id, c.topic, c.partition, c.committed, b.log_start, b.log_end,
       b.log_end - greatest(c.committed, b.log_start) AS lag
FROM c LEFT JOIN b ON b.topic = c.topic AND b.partition = c.partition
"""

# Registered job name -> statement.
QUERIES = {
    "load_job_config": LOAD_JOB_CONFIG,
    "read_topics": READ_TOPICS,
    "flag_null_payloads": FLAG_NULL_PAYLOADS,
    "dedupe_redelivered": DEDUPE_REDELIVERED,
    "late_records": LATE_RECORDS,
    "hot_keys": HOT_KEYS,
    "partition_skew": PARTITION_SKEW,
    "producer_resends": PRODUCER_RESENDS,
    "compact_topic": COMPACT_ACCOUNTS,
    "consumer_lag": CONSUMER_LAG,
}
