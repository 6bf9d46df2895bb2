"""Plain Parquet tables at fixed paths, for tools that can only read by path."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.renames import apply_pending_renames, plan_renames
from plantlake.sources.warehouse import CODEC, Transaction, TableSnapshot


@dataclass(frozen=True)
class FixedPathTable:
    """A table stored at ``<output>/current/<name>``.

    Each version is staged and then renamed into place, so old and new rows never mix. The replaced version is kept
    under ``previous``. The directory is briefly missing between the two renames, and for longer on object stores
    that implement rename as a copy. Readers that can't tolerate this should use catalog tables.
    """

    name: str

    def stage(self, txn: Transaction, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stage a new version to swap in after the transaction commits. Return the staged and current rows."""
        apply_pending_renames(txn, self.name)
        current_dir = f"current/{self.name}"
        version = f"{self.name}/{uuid4().hex}"
        existing_dirs = (
            [current_dir]
            if HadoopFileSystem(txn.spark, txn.root).exists(f"{txn.root}/{current_dir}")
            else []
        )
        df.write.parquet(f"{txn.root}/next/{version}", compression=CODEC)
        renames = [(path, f"previous/{version}") for path in existing_dirs] + [
            (f"next/{version}", current_dir)
        ]
        plan_renames(txn, self.name, renames)

        def read_parquet(*paths: str) -> DataFrame:
            return txn.spark.read.schema(df.schema).parquet(
                *(f"{txn.root}/{path}" for path in paths)
            )

        return read_parquet(f"next/{version}"), read_parquet(*existing_dirs)

    def swap_in(self, snapshot: TableSnapshot) -> DataFrame:
        """Move the last committed version into place if it is still staged, and return its rows."""
        apply_pending_renames(snapshot, self.name)
        return snapshot.spark.read.parquet(f"{snapshot.root}/current/{self.name}")
