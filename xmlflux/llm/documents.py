"""Shared steps of the corpus operators: Arrow batches of texts, and tables kept between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from xmlflux.session import scratch_path


def map_texts(docs: DataFrame, fn: Callable[[list, list[str]], dict], schema: str, *extra: str) -> DataFrame:
    """Apply ``fn(ids, texts, *extra columns)`` to Arrow batches of documents; a null text is empty.

    ``fn`` returns the columns of ``schema`` by name. Batches hold whole texts; Spark bounds their
    size by rows and bytes.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, *more = (column.to_pylist() for column in batch.columns)
            columns = fn(ids, [t or "" for t in texts], *more)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type, from_pandas=True) for f in arrow], schema=arrow
            )

    return docs.select("doc_id", "text", *extra).mapInArrow(run, schema)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later jobs then start from files every executor can read, so a lost executor costs only the
    tasks it was running.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
