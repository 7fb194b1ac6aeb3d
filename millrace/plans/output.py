"""Output directory for a job's tables and checkpoint."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.session import new_work_dir
from millrace.sinks.delivery import DeliveryConfig
from millrace.sinks.tables import BatchTable, StateTable
from millrace.storage import Storage


@dataclass(frozen=True)
class Output:
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Output:
        """Return an output at ``root``, defaulting to a new directory under the session's shared directory."""
        return cls(root or new_work_dir(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    def table(
        self, name: str, format: str = "parquet", partition_by: Sequence[str] = ()
    ) -> BatchTable:
        return BatchTable(self.path(name), format, partition_by)

    def state(self, name: str) -> StateTable:
        return StateTable(self.path(name))

    def delivery(self, batch_id: int | None = None) -> DeliveryConfig:
        """Return a delivery config with the dead-letter path for the whole job, or for ``batch_id`` if given."""
        dead_letter_table = self.table("dead_letters")
        return DeliveryConfig(
            dead_letter_table.path
            if batch_id is None
            else dead_letter_table.folder(batch_id)
        )

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as the table ``name``, unless an earlier run did, and return the stored table."""
        Storage(df.sparkSession).publish(self.path(name), df.write.parquet)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))
