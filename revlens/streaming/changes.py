"""What the streaming jobs share: file sources, tables that take only changes, and state on disk.

A target table is a folder of Parquet files to which every batch appends its changes. Readers fold
them: for each key the latest version counts. Folding is the same in any order and with repeats, so a
batch that runs again after a failure does no harm, and a small batch writes little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Keyed state lives in RocksDB on the executors' disks; batches upload its changes only.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream. ``path`` is a folder, or a file
    whose folder is watched for files of that name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def append_changes(changes: DataFrame, target: str, batch_id: int = 0) -> None:
    """Add a batch to a target table, which is made if there is none."""
    changes.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(target)


def read_changes(spark: SparkSession, target: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All changes, or those of batches before one, with their ``batch_id``."""
    schema = StructType([*schema.fields]).add("batch_id", "long")
    # Makes an empty table where there is none, and leaves any other alone.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(target)
    changes = spark.read.schema(schema).parquet(target)
    return changes if before is None else changes.where(F.col("batch_id") < before)


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state may outgrow the executors' memory. Only this stream is affected."""
    earlier = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
