"""Append-only archive of a log's full history, partitioned by event date."""

from dataclasses import dataclass
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from plantlake.sources.dated import EVENT_DATE, list_date_partitions
from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.renames import apply_pending_renames, plan_renames
from plantlake.sources.warehouse import Transaction, TableSnapshot

LOAD_NUMBER = "load_number"


@dataclass(frozen=True)
class Archive:
    """A partitioned Parquet table readable by any tool: ``<output>/<name>/event_date=<date>/load_number=<n>``.

    Each load is staged and moved into place only after it commits, so a failed attempt leaves no rows in the table.
    Late-arriving rows go to their event date's partition, under their load number. Rows with a null ``time`` go to
    the null date partition.
    """

    name: str
    schema: str
    time: str

    def add(self, txn: Transaction, df: DataFrame, load_number: int) -> None:
        """Stage one load's rows for ``settle`` to move into place after the transaction commits."""
        self.settle(txn)
        staging_dir = f"next/{self.name}/{uuid4().hex}"
        dated_df = df.withColumn(EVENT_DATE, to_date(self.time)).hint(
            "rebalance", EVENT_DATE
        )
        dated_df.write.partitionBy(EVENT_DATE).parquet(f"{txn.root}/{staging_dir}")
        partitions = HadoopFileSystem(txn.spark, txn.root).names_in(
            f"{txn.root}/{staging_dir}"
        )
        renames = [
            (f"{staging_dir}/{part}", f"{self.name}/{part}/{LOAD_NUMBER}={load_number}")
            for part in partitions
        ]
        plan_renames(txn, self.name, renames)

    def settle(self, snapshot: TableSnapshot) -> None:
        """Move any remaining staged partitions of the last committed load into place."""
        apply_pending_renames(snapshot, self.name)

    def read(self, snapshot: TableSnapshot) -> DataFrame:
        """Read all rows, including the ``event_date`` and ``load_number`` partition columns."""
        path = f"{snapshot.root}/{self.name}"
        return self._scan(
            snapshot,
            [path] if HadoopFileSystem(snapshot.spark, path).exists(path) else [],
        )

    def read_between(
        self, snapshot: TableSnapshot, start: date | datetime, end: date | datetime
    ) -> DataFrame:
        """Read the date partitions that overlap ``[start, end)``, without listing or opening files in any others."""
        path = f"{snapshot.root}/{self.name}"
        return self._scan(
            snapshot,
            list_date_partitions(
                HadoopFileSystem(snapshot.spark, path), path, start, end
            )
            or [],
        )

    def _scan(self, snapshot: TableSnapshot, paths: list[str]) -> DataFrame:
        reader = snapshot.spark.read.schema(
            f"{self.schema}, {EVENT_DATE} date, {LOAD_NUMBER} int"
        )
        return (
            reader.option("basePath", f"{snapshot.root}/{self.name}")
            if paths
            else reader
        ).parquet(*paths)
