"""A Parquet table written one folder per micro-batch, for exactly-once effect.

``foreachBatch`` hands each micro-batch over with its id.  Writing it to
``<path>/batch=<id>`` with overwrite makes a replay of that id after a restart
replace, not duplicate, what the first attempt wrote; the stream's checkpoint
then records the batch as done.  Readers see the union of the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.storage import path_exists


class BatchTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path}/batch={batch_id:012d}")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, before: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """All rows written by batches earlier than ``before`` (all batches if None).

        With the rows' ``schema`` the folder may lack data files, as it does when the
        first batch was stopped while it wrote.
        """
        if not self.exists():
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, StructField("batch", LongType())]))
        rows = reader.parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("batch") < F.lit(before))
        return rows
