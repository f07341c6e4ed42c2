"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails midway. Instead, each write
goes to a new directory and is committed by a small pointer file listing the table's current
directories. Readers always see a consistent snapshot. Each table supports one writer at a time.

Files are never deleted, because only the table's owner knows when all readers of an old version have
finished. ``unused_folders`` lists the directories that can then be cleaned up.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starplate.functions.sql import literal, literals, quoted
from starplate.session import compressed_writer, scratch_path
from starplate.sources.folder import Folder, file_stream

Tags = Mapping[str, str]

BRONZE: Tags = {"quality": "bronze"}
SILVER: Tags = {"quality": "silver"}
GOLD: Tags = {"quality": "gold"}
QUARANTINE: Tags = {"quality": "quarantine"}
# Tag recording the number of bronze partitions a table was built from. Zero means unknown.
BRONZE_PARTS = "bronze_parts"

_APPEND_PREFIX = "appended-"
_DATA_PREFIX = "data-"
_DEFAULT_PART_LABEL = "all"
# Extracts a row's partition label from the name of its file's parent directory.
_PART_LABEL_SQL = f"nvl(regexp_substr(_metadata.file_path, '(?<=/{_APPEND_PREFIX}|/part=)[^/]+(?=/[^/]+$)'), '{_DEFAULT_PART_LABEL}')"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TablePointer:
    version: int = 0
    schema: dict = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    deleted: list[str] = field(default_factory=list)


class Warehouse:
    """Tables under one root directory. Each consists of labelled partitions (parts): batches, loads or months."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        """Return all table names in sorted order."""
        return [name for name in self._folder.names("*") if self.exists(name)]

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._pointer(table).version > 0

    def tags(self, table: str) -> dict[str, str]:
        """Return the table's tags, such as ``quality``, or an empty dict if the table does not exist."""
        return self._pointer(table).tags

    def parts(self, table: str) -> dict[str, str]:
        """Return the table's current partitions as a mapping of label to directory."""
        return {
            label: f"{self.root}/{table}/{folder}"
            for label, folder in self._pointer(table).parts.items()
        }

    def is_current(self, table: str, bronze_table: str) -> bool:
        """Return whether the table was built from all current partitions of ``bronze_table``."""
        return (
            0
            < int(self.tags(table).get(BRONZE_PARTS, 0))
            == len(self.parts(bronze_table))
        )

    def unused_folders(self, table: str) -> list[str]:
        """List directories left by old versions and interrupted writes. Call only when the table has no active writer."""
        parts = self._existing(table).parts
        # Streams keep reading each partition from its original append directory.
        in_use = {*parts.values(), *(_APPEND_PREFIX + label for label in parts)}
        partly_used = {folder.partition("/")[0] for folder in in_use if "/" in folder}
        folders = (
            set(self._folder.names(f"{table}/{{{_DATA_PREFIX},{_APPEND_PREFIX}}}*"))
            - partly_used
        )
        folders.update(
            part
            for folder in partly_used
            for part in self._parts_in(table, folder).values()
        )
        return [f"{self.root}/{table}/{folder}" for folder in sorted(folders - in_use)]

    def progress_path(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return f"{self.root}/{table}/progress"

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current table version, optionally limited to the given partition labels."""
        pointer = self._existing(table)
        labels = (
            pointer.parts
            if parts is None
            else [label for label in parts if label in pointer.parts]
        )
        folders = [f"{self.root}/{table}/{pointer.parts[label]}" for label in labels]
        return self.spark.read.schema(StructType.fromJson(pointer.schema)).parquet(
            *folders
        )

    def read_stream(self, table: str) -> DataFrame:
        """Read the table's appended partitions as a stream, excluding rows that have since been deleted."""
        pointer = self._existing(table)
        reader = file_stream(self.spark).schema(StructType.fromJson(pointer.schema))
        df = reader.parquet(f"{self.root}/{table}/{_APPEND_PREFIX}*")
        for condition in pointer.deleted:
            df = df.filter(f"({condition}) IS NOT TRUE")
        return df

    def replace(self, table: str, df: DataFrame, tags: Tags | None = None) -> DataFrame:
        """Create or overwrite the table and return its new contents. Existing tags are preserved."""
        previous = self._pointer(table)
        folder = _new_data_folder_name()
        compressed_writer(df).parquet(f"{self.root}/{table}/{folder}")
        self._advance(
            table, previous, df.schema.jsonValue(), tags, {_DEFAULT_PART_LABEL: folder}
        )
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, label: str, tags: Tags | None = None
    ) -> None:
        """Append ``df`` as partition ``label``. Does nothing if the partition exists, so replays are idempotent."""
        previous = self._pointer(table)
        if label not in previous.parts:
            self.prepare(table, df, label)
            self._advance(
                table,
                previous,
                df.schema.jsonValue(),
                tags,
                previous.parts | {label: _APPEND_PREFIX + label},
            )

    def prepare(self, table: str, df: DataFrame, label: str) -> None:
        """Stage a partition's files unless they already exist. They remain uncommitted until ``append``.

        The directory is renamed into place once the write completes, so ``read_stream`` never sees
        partial output from a failed attempt.
        """
        folder = f"{table}/{_APPEND_PREFIX}{label}"
        if not self._folder.names(folder):
            temp_folder = f"{table}/{_new_data_folder_name()}"
            compressed_writer(df).parquet(f"{self.root}/{temp_folder}")
            self._folder.rename(temp_folder, folder)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        labels: Iterable[str],
        tags: Tags | None = None,
    ) -> list[str]:
        """Overwrite the partitions in ``labels`` with ``df``, leaving other partitions' files untouched.

        ``partition_expr`` computes each row's label, which must consist of letters, digits and hyphens.
        Listed partitions that receive no rows are dropped. Returns the labels that were written.
        """
        previous = self._pointer(table)
        folder = _new_data_folder_name()
        compressed_writer(df.withColumn("part", partition_expr)).partitionBy(
            "part"
        ).parquet(f"{self.root}/{table}/{folder}")
        written_parts = self._parts_in(table, folder)
        replaced_labels = set(labels)
        retained_parts = {
            label: path
            for label, path in previous.parts.items()
            if label not in replaced_labels
        }
        if conflicts := sorted(retained_parts.keys() & written_parts.keys()):
            raise ValueError(
                f"Rows fall into parts of {table} that were not to be replaced: {conflicts}"
            )
        self._advance(
            table, previous, df.schema.jsonValue(), tags, retained_parts | written_parts
        )
        return sorted(written_parts)

    def delete(self, table: str, condition: str) -> None:
        """Delete rows matching a SQL condition, rewriting only the affected partitions.

        An emptied partition keeps its label and position, so a replayed ``append`` does not restore its rows.
        """
        previous = self._existing(table)
        folder = _new_data_folder_name()
        labels = [
            label
            for (label,) in self.read(table)
            .filter(condition)
            .selectExpr(_PART_LABEL_SQL)
            .distinct()
            .collect()
        ]
        if labels:
            retained_df = (
                self.read(table, labels)
                .filter(f"({condition}) IS NOT TRUE")
                .selectExpr("*", f"{_PART_LABEL_SQL} AS part")
            )
            compressed_writer(retained_df).partitionBy("part").parquet(
                f"{self.root}/{table}/{folder}"
            )
            rewritten_parts = {label: f"{folder}/part={label}" for label in labels}
            for part in rewritten_parts.values():
                Folder(self.spark, f"{self.root}/{table}/{part}").make()
            predicates = [
                *previous.deleted,
                f"{_PART_LABEL_SQL} IN ({literals(labels)}) AND ({condition})",
            ]
            self._advance(
                table,
                replace(previous, deleted=predicates),
                previous.schema,
                None,
                previous.parts | rewritten_parts,
            )

    def tag(self, table: str, tags: Tags) -> None:
        """Add or update tags without rewriting data."""
        previous = self._existing(table)
        self._advance(table, previous, previous.schema, tags, previous.parts)

    def publish(self, table: str, database: str) -> None:
        """Register the current version as the view ``database.table`` in the Spark catalog, with tags as properties."""
        pointer = self._existing(table)
        if not pointer.parts:
            raise ValueError(f"{table} has no files to publish yet")
        path_glob = quoted(
            f"{self.root}/{table}/{{{','.join(pointer.parts.values())}}}"
        )
        tags = {"version": str(pointer.version), **pointer.tags}
        properties = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in tags.items()
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(self.root + '/_catalog')}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table)} TBLPROPERTIES ({properties}) "
            f"AS SELECT * FROM parquet.{path_glob}"
        )

    def _parts_in(self, table: str, folder: str) -> dict[str, str]:
        names = self._folder.names(f"{table}/{folder}/part=*")
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _pointer(self, table: str) -> _TablePointer:
        text = self._folder.read_last(f"{table}/_version-*.json")
        return _TablePointer(**json.loads(text)) if text else _TablePointer()

    def _existing(self, table: str) -> _TablePointer:
        pointer = self._pointer(table)
        if not pointer.version:
            raise LookupError(f"No table {table} in {self.root}")
        return pointer

    def _advance(
        self,
        table: str,
        previous: _TablePointer,
        schema: dict,
        tags: Tags | None,
        parts: dict[str, str],
    ) -> None:
        pointer = _TablePointer(
            previous.version + 1,
            schema,
            {**previous.tags, **(tags or {})},
            parts,
            previous.deleted,
        )
        self._folder.create(
            f"{table}/_version-{pointer.version:010d}.json", json.dumps(asdict(pointer))
        )
        _log.info("Stored version %d of %s", pointer.version, table)


def _new_data_folder_name() -> str:
    return f"{_DATA_PREFIX}{uuid.uuid4().hex}"
