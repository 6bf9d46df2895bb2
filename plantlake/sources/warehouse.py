"""Parquet table storage with atomic commits, so readers never see partial writes.

A job writes new directories alongside the existing ones, validates them, and then commits a small manifest that
lists every table's current directories and the completed steps. Data and progress are therefore committed
atomically, so an interrupted job can be rerun without losing or duplicating rows.
Only one writer per output directory is supported. Nothing is ever deleted; see ``Warehouse.retired_folders``.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from uuid import uuid4

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantlake.operators.checks import require_unique
from plantlake.sources.checkpoints import get_checkpoint_dir
from plantlake.sources.files import HadoopFileSystem

# Anonymized keys are long hex digests, which zstd compresses by half and the default codec can't compress.
CODEC = "zstd"


class TableSnapshot:
    """A snapshot of the tables and job progress in one manifest. A table may have named partitions (parts)."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict) -> None:
        self.spark = spark
        self.root = root
        self._manifest = manifest
        self._files = HadoopFileSystem(spark, root)

    def progress(self, step: str) -> object:
        """Return the last value recorded for a step, or None if it never completed."""
        return self._manifest["progress"].get(step)

    def has(self, table: str) -> bool:
        """Return whether a table exists, even if it is empty."""
        return table in self._manifest["tables"]

    def parts(self, table: str) -> list[str]:
        """Return a table's sorted partition names, or an empty list if the table does not exist."""
        return (
            sorted(self._manifest["tables"][table]["parts"]) if self.has(table) else []
        )

    def folders(self, table: str) -> list[str]:
        """Return a table's data directories relative to its path, or an empty list if the table does not exist."""
        return [
            folder
            for part in self.parts(table)
            for folder in self._manifest["tables"][table]["parts"][part]
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if not self.has(table):
            raise KeyError(f"no table {table} in {self.root}")
        partition_folders = self._manifest["tables"][table]["parts"]
        selected = (
            partition_folders.keys()
            if partitions is None
            else partition_folders.keys() & set(partitions)
        )
        return self._scan(
            table,
            [folder for part in sorted(selected) for folder in partition_folders[part]],
        )

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._manifest["tables"][table]["schema"])
        )
        return reader.parquet(*(f"{self.root}/{table}/{folder}" for folder in folders))


class Warehouse(TableSnapshot):
    """The committed tables, models and job progress of one output directory.

    If ``root`` is omitted, a new directory is created under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        empty_manifest = {"version": 0, "tables": {}, "models": {}, "progress": {}}
        super().__init__(
            spark,
            str(root or f"{get_checkpoint_dir(spark)}/tables-{uuid4().hex}"),
            empty_manifest,
        )
        if manifest_path := next(self._newest_first(f"{self.root}/_manifests"), None):
            self._manifest = json.loads(self._files.read_text(manifest_path))

    def model_path(self, name: str) -> str:
        """Return the path of the current version of a Spark ML model."""
        return f"{self.root}/{self._manifest['models'][name]}"

    def retired_folders(self) -> Iterator[str]:
        """Yield unreferenced table directories, for a retention job to delete while no writer is active."""
        for table, entry in self._manifest["tables"].items():
            active_folders = {
                folder for folders in entry["parts"].values() for folder in folders
            }
            parent_folders = {
                folder.partition("/")[0] for folder in active_folders
            } - active_folders
            all_folders = self._files.names_in(f"{self.root}/{table}")
            for parent in parent_folders:
                all_folders += [
                    f"{parent}/{name}"
                    for name in self._files.names_in(f"{self.root}/{table}/{parent}")
                ]
            yield from (
                f"{self.root}/{table}/{folder}"
                for folder in sorted(set(all_folders) - active_folders - parent_folders)
            )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        new_manifest = deepcopy(self._manifest)
        new_manifest["version"] += 1
        yield Transaction(self.spark, self.root, new_manifest)
        # Store at most 1,000 manifests per directory so that finding the latest never requires a full listing.
        version_path = f"{new_manifest['version']:011,d}".replace(",", "/")
        self._files.create_text(
            f"{self.root}/_manifests/{version_path}.json", json.dumps(new_manifest)
        )
        self._manifest = new_manifest

    def publish(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite a single table in its own transaction and return the written data."""
        with self.change() as txn:
            return txn.replace(table, df, key)

    def _newest_first(self, folder: str) -> Iterator[str]:
        for name in reversed(self._files.names_in(folder)):
            if name.isdigit():
                yield from self._newest_first(f"{folder}/{name}")
            elif name.endswith(".json"):
                yield f"{folder}/{name}"


class Transaction(TableSnapshot):
    """A snapshot that includes uncommitted writes. Table writes return the written data for validation or reuse."""

    def replace(
        self, table: str, df: DataFrame, key: Sequence[str] = (), part: str = ""
    ) -> DataFrame:
        """Overwrite an unpartitioned table or a single partition. If ``key`` is given, raise on duplicate keys."""
        self._entry(table, df)["parts"][part] = [self._write(table, df, part)]
        written_df = self.read(table, [part])
        if key:
            require_unique(written_df, key, table)
        return written_df

    def append(self, table: str, df: DataFrame, part: str = "") -> DataFrame:
        """Append to an unpartitioned table or a single partition without reading or rewriting existing data."""
        new_folder = self._write(table, df, part)
        self._entry(table, df)["parts"].setdefault(part, []).append(new_folder)
        return self._scan(table, [new_folder])

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        part: Column,
        stale_partitions: Collection[str],
        sort_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Drop ``stale_partitions`` from a table and write ``df``, partitioned by ``part``, in a single write.

        Each task writes one file per table partition it holds, sorted by ``sort_cols``, so repartition by ``part`` first.
        """
        partitions = self._entry(table, df)["parts"]
        folder = uuid4().hex
        path = f"{self.root}/{table}/{folder}"
        sorted_df = df.withColumn("part", part).sortWithinPartitions("part", *sort_cols)
        sorted_df.write.partitionBy("part").parquet(path, compression=CODEC)
        new_partitions = {
            name.removeprefix("part="): [f"{folder}/{name}"]
            for name in self._files.names_in(path)
        }
        for name in stale_partitions:
            partitions.pop(name, None)
        if conflicts := new_partitions.keys() & partitions.keys():
            raise ValueError(
                f"rows would displace the parts {sorted(conflicts)} of {table}, which aren't outdated"
            )
        partitions.update(new_partitions)
        return self.read(table, new_partitions)

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted Spark ML model."""
        folder = f"{name}/{uuid4().hex}"
        model.save(f"{self.root}/{folder}")
        self._manifest["models"][name] = folder

    def record(self, step: str, value: object) -> None:
        """Record a completed step. ``value`` must be JSON-serializable."""
        self._manifest["progress"][step] = value

    def _entry(self, table: str, df: DataFrame) -> dict:
        entry = self._manifest["tables"].setdefault(table, {"parts": {}})
        entry["schema"] = df.schema.jsonValue()
        return entry

    def _write(self, table: str, df: DataFrame, part: str = "") -> str:
        folder = f"{part}/{uuid4().hex}".lstrip("/")
        df.write.parquet(f"{self.root}/{table}/{folder}", compression=CODEC)
        return folder
