"""Table sinks with idempotent, exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from millrace.functions import jsons
from millrace.functions.columns import quote_identifier
from millrace.settings import Schema, as_struct
from millrace.storage import ScratchSpace, Storage

BatchId = int | str


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from unions and joins."""
    return spark.createDataFrame([], as_struct(schema).toNullable()).limit(0)


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID, where each batch directory is committed atomically."""

    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    batch_column: str = "batch"

    @property
    def _options(self) -> dict[str, str]:
        return jsons.JSON_OPTIONS if self.format == "json" else {}

    def folder(self, batch_id: BatchId) -> str:
        return f"{self.path}/{self.batch_column}={batch_id}"

    def append(self, df: DataFrame, batch_id: BatchId) -> bool:
        """Write the batch unless it already exists, and return whether it was written."""
        return Storage(df.sparkSession).publish(
            self.folder(batch_id), self._writer(df).save
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.format)
            .options(**self._options)
            .partitionBy(*self.partition_by)
        )

    def has_batch(self, spark: SparkSession, batch_id: BatchId) -> bool:
        return Storage(spark).exists(self.folder(batch_id))

    def batch_before(self, spark: SparkSession, batch_id: int) -> int | None:
        """Return the ID of the latest committed micro-batch before ``batch_id``, or None."""
        if self.has_batch(spark, batch_id - 1):
            return batch_id - 1
        numeric_ids = (int(name) for name in self.batch_ids(spark) if name.isdigit())
        return max(
            (existing_id for existing_id in numeric_ids if existing_id < batch_id),
            default=None,
        )

    def batch_ids(self, spark: SparkSession) -> list[str]:
        return [name.partition("=")[2] for name in Storage(spark).names(self.path)]

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read all batches. If ``schema`` is given, select only its columns and treat a missing table as empty."""
        reader = spark.read.format(self.format).options(**self._options)
        if schema is None:
            return reader.option("mergeSchema", "true").load(self.path)
        if not Storage(spark).exists(self.path):
            return empty_table(spark, schema)
        return (
            reader.schema(schema)
            .load(self.path)
            .selectExpr(*map(quote_identifier, as_struct(schema).names))
        )

    def read_batch(
        self, spark: SparkSession, batch_id: BatchId, schema: Schema | None = None
    ) -> DataFrame:
        reader = spark.read.format(self.format).options(**self._options)
        return (reader.schema(schema) if schema else reader).load(self.folder(batch_id))


@dataclass(frozen=True)
class StateTable(BatchTable):
    """Versioned state carried between the micro-batches of a stream.

    The previous version is retained because a batch may be retried. Older versions written by this instance are
    deleted.
    """

    _scratch: ScratchSpace = field(
        default_factory=ScratchSpace, init=False, repr=False, compare=False
    )

    def before(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Read the state preceding ``batch_id`` with the schema of ``template_df``. The initial state is empty."""
        spark = template_df.sparkSession
        prev_id = self.batch_before(spark, batch_id)
        return (
            empty_table(spark, template_df.schema)
            if prev_id is None
            else self.read_batch(spark, prev_id, template_df.schema)
        )

    def append(self, df: DataFrame, batch_id: int) -> bool:
        spark = df.sparkSession
        published = self._scratch.publish(
            Storage(spark), self.folder(batch_id), self._writer(df).save
        )
        self._scratch.release(
            keep=map(self.folder, (batch_id, self.batch_before(spark, batch_id)))
        )
        return published

    def release(self) -> None:
        """Delete all state versions written by this instance."""
        self._scratch.release()
