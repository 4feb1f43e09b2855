"""Versioned tables under a root directory, updated using the write-audit-publish pattern.

Each write goes to a new directory. The rows are read back and counted, and only then is the version committed by
adding a small metadata record. Unlike with a plain Parquet overwrite, a job that fails midway leaves the previous
version readable. Each table supports one writer at a time.

A job that updates a table repeatedly deletes the directories it wrote once the last few versions no longer reference
them. Data written by other runs is never deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from forecourt.concurrency import map_concurrently
from forecourt.sources.files import Journal, hadoop_path
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import (
    check_row_count,
    register_external_table,
    read_table,
)

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a committed table version. ``progress`` tracks which batches it already contains."""

    folders: list[str]
    schema: dict
    rows: int
    progress: dict


@dataclass(frozen=True)
class Warehouse:
    """Storage for tables, reports, models and streaming checkpoints under ``root``.

    If ``database`` is set, every table is also registered in that database and read through the catalog.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    database: str | None = None
    keep_versions: int = 3
    # Table name -> directory written by this instance -> number of versions since it was last referenced.
    _unused_for: dict[str, dict[str, int]] = field(
        default_factory=lambda: defaultdict(dict), init=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def version(self, name: str) -> TableVersion | None:
        """Return the table's current version, or None if none has been committed."""
        record = self._versions(name).latest()
        return TableVersion(**record) if record else None

    def progress(self, name: str) -> dict:
        """Return the batch progress metadata stored with the table's current version."""
        version = self.version(name)
        return version.progress if version else {}

    def read(self, name: str) -> DataFrame:
        """Read a table, falling back to the session catalog if it is not in the warehouse."""
        version = self.version(name)
        if version is None:
            return read_table(self.spark, name)
        if self.database is None:
            return self._scan(name, version.folders, version.schema)
        if name not in self._unused_for:
            # Another run wrote this version, so it may not be registered in the catalog.
            self._link(self.database, name, version)
        return read_table(self.spark, f"{self.database}.{name}")

    def replace(self, name: str, df: DataFrame, progress: Mapping | None = None) -> int:
        """Overwrite the table and its schema with ``df``, and return the row count."""
        new_dirs, row_count = self._write_and_audit(name, df)
        self._make_current(
            name,
            TableVersion(
                new_dirs, df.schema.jsonValue(), row_count, dict(progress or {})
            ),
            new_dirs,
        )
        return row_count

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[int]:
        """Overwrite several tables concurrently, and return their row counts in input order."""
        return map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame, progress: Mapping | None = None) -> int:
        """Append to an unpartitioned table, creating it if needed, and return the number of rows added."""
        previous = self.version(name) or TableVersion([], df.schema.jsonValue(), 0, {})
        if (
            StructType.fromJson(previous.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"Rows of {df.schema.simpleString()} do not fit the table {name}"
            )
        new_dirs, row_count = self._write_and_audit(name, df)
        merged_progress = {**previous.progress, **(progress or {})}
        self._make_current(
            name,
            TableVersion(
                previous.folders + new_dirs,
                previous.schema,
                previous.rows + row_count,
                merged_progress,
            ),
            new_dirs,
        )
        return row_count

    def update_parts(
        self,
        name: str,
        partition_expr: Column,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Mapping | None = None,
    ) -> int:
        """Rewrite only the partitions affected by ``updates_df``, and return the table's total row count.

        ``partition_expr`` maps each row to an integer partition ID and must be the same in every call. ``merge_fn``
        receives the existing rows of the affected partitions and returns their full replacement.
        """
        previous = self.version(name) or TableVersion(
            [], updates_df.schema.jsonValue(), 0, {}
        )
        affected_partitions = {
            f"{_PARTITION_COLUMN}={partition_id}"
            for (partition_id,) in updates_df.select(partition_expr)
            .distinct()
            .collect()
        }
        # An unpartitioned directory may contain rows from any partition, so it is always rewritten.
        stale_dirs = [
            directory
            for directory in previous.folders
            if directory.partition("/")[2] in {"", *affected_partitions}
        ]
        existing_df = self._scan(name, stale_dirs, previous.schema)
        new_dirs, row_count = self._write_and_audit(
            name, merge_fn(existing_df), partition_expr
        )
        data_dirs = [
            directory for directory in previous.folders if directory not in stale_dirs
        ] + new_dirs
        total_rows = previous.rows - existing_df.count() + row_count
        merged_progress = {**previous.progress, **(progress or {})}
        self._make_current(
            name,
            TableVersion(data_dirs, previous.schema, total_rows, merged_progress),
            new_dirs,
        )
        return total_rows

    def compact(self, name: str) -> int:
        """Compact a table fragmented by many appends into one directory. Stop any stream writing to it first."""
        return self.replace(name, self.read(name), progress=self.progress(name))

    def publish(self, database: str, table_names: Sequence[str]) -> dict[str, int]:
        """Register the tables' current versions as external tables in ``database``, and return validated row counts.

        No data is copied. Published files are excluded from cleanup, so the catalog tables survive later writes.
        """
        versions = {name: self.version(name) for name in table_names}
        for name, version in versions.items():
            if version is None:
                raise LookupError(f"There is no table {name} in {self.root}")
            for directory in version.folders:
                self._unused_for[name].pop(directory, None)
        return {
            name: self._link(database, name, version)
            for name, version in versions.items()
        }

    def report(self, job_name: str, metrics: dict) -> dict:
        """Log a job's metrics, append them to its run history, and return them."""
        log.info("%s: %s", job_name, json.dumps(metrics, default=str))
        self.journal(f"reports/{job_name}").add(metrics)
        return metrics

    def journal(self, name: str) -> Journal:
        """Return the journal stored at ``name`` under the warehouse root."""
        return Journal(self.spark, f"{self.root}/{name}")

    def _versions(self, name: str) -> Journal:
        return self.journal(f"tables/{name}/versions")

    def _scan(self, name: str, data_dirs: Sequence[str], schema: dict) -> DataFrame:
        paths = [f"{self.root}/tables/{name}/{directory}" for directory in data_dirs]
        return self.spark.read.load(paths, self.format, StructType.fromJson(schema))

    def _write_and_audit(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> tuple[list[str], int]:
        new_dirs, observation = [uuid.uuid4().hex], Observation()
        location = f"{self.root}/tables/{name}/{new_dirs[0]}"
        observed_df = df.observe(observation, count("*").alias("rows"))
        if partition_expr is None:
            observed_df.write.save(location, self.format)
        else:
            observed_df.withColumn(_PARTITION_COLUMN, partition_expr).write.save(
                location, self.format, partitionBy=_PARTITION_COLUMN
            )
            filesystem, path = hadoop_path(self.spark, location)
            partition_dirs = [
                status.getPath().getName()
                for status in filesystem.listStatus(path)
                if status.isDirectory()
            ]
            new_dirs = [
                f"{new_dirs[0]}/{partition_dir}"
                for partition_dir in sorted(partition_dirs)
            ]
        row_count = self._scan(name, new_dirs, df.schema.jsonValue()).count()
        check_row_count(f"Reading back {name}", row_count, observation.get["rows"])
        return new_dirs, row_count

    def _make_current(
        self, name: str, version: TableVersion, new_dirs: Sequence[str]
    ) -> None:
        self._versions(name).add(asdict(version))
        if self.database:
            self._link(self.database, name, version)
        age_by_dir = self._unused_for[name]
        referenced_dirs = set(version.folders)
        age_by_dir.update(dict.fromkeys(new_dirs, 0))
        for directory in age_by_dir.keys() - referenced_dirs:
            age_by_dir[directory] += 1
            if age_by_dir[directory] >= self.keep_versions:
                filesystem, path = hadoop_path(
                    self.spark, f"{self.root}/tables/{name}/{directory}"
                )
                filesystem.delete(path, True)
                del age_by_dir[directory]

    def _link(self, database: str, name: str, version: TableVersion) -> int:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, f"{self.root}/catalog"],
        )
        dir_glob = (
            version.folders[0]
            if len(version.folders) == 1
            else f"{{{','.join(version.folders)}}}"
        )
        qualified_name = f"{database}.{name}"
        schema = StructType.fromJson(version.schema)
        register_external_table(
            self.spark,
            qualified_name,
            f"{self.root}/tables/{name}/{dir_glob}",
            schema,
            self.format,
        )
        check_row_count(
            f"Reading back {qualified_name}",
            read_table(self.spark, qualified_name).count(),
            version.rows,
        )
        return version.rows
