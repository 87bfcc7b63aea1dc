"""Sources and exactly-once sinks shared by the streaming jobs.

How the sinks work: each micro-batch writes its rows into its own folder
``<sink>/batch_id=<N>/attempt=<id>``.  After a failure Spark re-runs the last
uncommitted batch with the same id and the same input (offsets are in the
checkpoint).  A replayed batch whose earlier attempt already committed (its
``_SUCCESS`` marker exists) writes nothing; otherwise it writes a new attempt
folder.  An attempt that failed midway left no data files (the commit
protocol only publishes complete output), so nothing is lost, nothing is
written twice and nothing is ever deleted.  Readers see the union of the
batch folders; for upserted results (running aggregates) they keep, per key,
the row of the latest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewatch.schema import TABLE_SCHEMAS
from tidewatch.sources.tables import is_folder, table_path


BATCH_BYTES = 1024 * 1024 * 1024


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None,
                      schema: T.StructType | None = None) -> DataFrame:
    """The table as a file stream with its declared schema.

    Each micro-batch takes new files of up to ``BATCH_BYTES`` in all (one file at
    least), so that a backlog of many small files doesn't pay the fixed costs of a
    micro-batch for each of them.  ``max_files`` bounds the number of files instead.

    A table stored as a folder of files is streamed from that folder; a table
    stored as a single file is picked out of the data folder by name.
    """
    schema = schema or TABLE_SCHEMAS[name]
    bound = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*bound)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _committed(spark: SparkSession, folder: str) -> bool:
    """True when some attempt under ``folder`` has published its output."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return bool(found)


def batch_folder_writer(sink: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None,
                        extra_sinks: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
    """foreachBatch function writing each micro-batch once to ``<sink>/batch_id=<N>/attempt=<id>``.

    ``prepare`` turns the micro-batch into the rows to write (any batch API);
    ``extra_sinks`` maps further sink folders to functions of the prepared rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        rows = prepare(batch, batch_id) if prepare else batch
        if extra_sinks:
            rows = rows.persist()
        targets = [(sink, lambda r: r), *(extra_sinks or {}).items()]
        for path, select in targets:
            folder = f"{path}/batch_id={batch_id}"
            if not _committed(spark, folder):
                select(rows).write.parquet(f"{folder}/attempt=a{attempt}")
        if extra_sinks:
            rows.unpersist()

    return write


def run_available(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Run a streaming query over everything available now and wait until it stops."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    query = w.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, sink: str, schema: T.StructType | None = None,
                 batch_id: int | str = "*") -> DataFrame:
    """All rows of a batch-folder sink (with their ``batch_id``), or those of one batch.

    Only one committed attempt counts per batch.

    An attempt that failed half-way leaves files without ``_SUCCESS``; they do not count.
    """
    reader = spark.read.option("basePath", sink)
    if schema is not None:
        reader = reader.schema(schema)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/batch_id={batch_id}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = sorted(f.getPath().getParent().toString() for f in found)
    batches = {attempt.rsplit("/", 1)[0]: attempt for attempt in reversed(attempts)}
    return reader.parquet(*(batches.values() or [sink])).drop("attempt")


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For upserted sinks: per key, the row of the highest batch_id."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "batch_id")
