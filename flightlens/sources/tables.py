"""Versioned tables that remain readable during an overwrite.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job
loses the data, and a job cannot overwrite a table that it reads. Here every write goes to a new
directory and becomes the current version through a single small commit file::

    flights/version=v1-1f0c.../stored_year=2018/part-....parquet
    flights/_commits/0000000001.json

``PublishedTable`` also exposes its data at a fixed path for external tools. ``PatchedTable``
supports upserts and deletes without rewriting unchanged rows. ``Table.read`` reads all table types.

Files are never deleted. Each path supports one writer at a time; if two writes overlap, the second
to commit fails.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.operators.joins import bloom_anti_join
from flightlens.sources import files
from flightlens.sources.frames import create_literal_df
from flightlens.sources.scratch import cached
from flightlens.sources.writers import open_file_per_partition

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of appends to a partition before its small files are compacted.
MAX_PIECES = 32

# Directories for a published table's current and other versions. Spark's readers skip the latter.
CURRENT_VERSION_DIR = "version=current"
_STAGING_DIR = "_versions"

# Metadata columns of a patched table: the number of the patch that wrote a row, and a delete flag.
_PATCH = "_patch"
TOMBSTONE_COLUMN = "_removed"

CommitMarker = int | str | None
Partitions = Collection[int | None]
Transform = Callable[[DataFrame], DataFrame]


class Versions:
    """Versioned directories under one path, with a commit log that tracks the current ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit_count() > 0

    def mark(self) -> CommitMarker:
        """Return the latest commit's input marker, such as a batch ID, or None without a commit."""
        return self._latest()["mark"] if self.exists() else None

    def has_applied(self, number: int) -> bool:
        """Return whether batch ``number`` has already been committed."""
        mark = self.mark()
        return mark is not None and mark >= number

    def publish(
        self, write_fn: Callable[[str], None], mark: CommitMarker = None
    ) -> None:
        """Call ``write_fn`` with a new directory path and commit it as the current version."""
        number, version = self._begin()
        write_fn(f"{self.path}/{version}")
        self._commit(number, [version], mark)

    def note(self, mark: CommitMarker) -> None:
        """Commit a marker with no data."""
        self._commit(self._commit_count() + 1, [], mark)

    def current_folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return self._locate(self._latest()["folders"])

    def unused_folders(self) -> list[str]:
        """Return directories with no current data. Safe to delete while no job uses the path."""
        current, unused = set(self.current_folders()), []
        parent_dirs = {folder.rpartition("/")[0] for folder in current}
        for name in files.list_names(self.spark, self.path):
            version = f"{self.path}/{name}"
            if version in parent_dirs:
                unused += [
                    f"{version}/{part}"
                    for part in files.list_names(self.spark, version)
                ]
            elif name.startswith("version="):
                unused.append(version)
        if files.exists(self.spark, staging := f"{self.path}/{_STAGING_DIR}"):
            versions = (
                f"{staging}/{name}" for name in files.list_names(self.spark, staging)
            )
            unused += [version for version in versions if version not in parent_dirs]
        return [folder for folder in unused if folder not in current]

    def _locate(self, folders: list[str]) -> list[str]:
        """Resolve a commit's directories. A version moved out of staging has been published."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if folders and folders[0].startswith(_STAGING_DIR):
            version = "/".join([self.path, *folders[0].split("/")[:2]])
            if not files.exists(self.spark, version):
                return [
                    f"{self.path}/{CURRENT_VERSION_DIR}{path.removeprefix(version)}"
                    for path in paths
                ]
        return paths

    def _begin(self) -> tuple[int, str]:
        """Return the next commit number and a directory name unused by any interrupted write."""
        number = self._commit_count() + 1
        return number, f"version=v{number}-{uuid4().hex[:12]}"

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _commit_count(self) -> int:
        name = files.find_last_file_name(self.spark, f"{self.path}/_commits", ".json")
        return int(name.removesuffix(".json")) if name else 0

    def _latest(self) -> dict:
        if not (number := self._commit_count()):
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return json.loads(files.read_text(self.spark, self._commit_path(number)))

    def _commit(
        self, number: int, folders: list[str], mark: CommitMarker, **metadata
    ) -> None:
        record = json.dumps({"folders": folders, "mark": mark, **metadata})
        files.create_text(self.spark, self._commit_path(number), record)


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)


class Table(Versions):
    """A versioned table, optionally partitioned by one integer column.

    Rows are rebalanced on the partition column before a write to avoid small files; Spark splits
    partitions that are too large for one task. With only a few partitions that shuffle is not worth
    its cost, and ``gather=False`` skips it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        gather: bool = True,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path)
        self.partition_by = partition_by
        self.gather = gather
        self.file_format = file_format

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes are not visible."""
        commit = self._latest()
        schema = StructType.fromJson(commit["schema"])
        folders = commit["folders"]
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        if "key" in commit:
            return self._patched(folders, schema, commit["key"])
        return self._scan(folders, schema)

    def _patched(
        self, folders: list[str], schema: StructType, key: list[str]
    ) -> DataFrame:
        """Merge each partition's base (first) directory with the latest patch row for each key."""
        base_dirs = {
            _parse_partition_value(folder): folder for folder in reversed(folders)
        }
        rows = self._scan(list(base_dirs.values()), schema)
        if patch_dirs := [
            folder
            for folder in folders
            if base_dirs[_parse_partition_value(folder)] != folder
        ]:
            patches = self._scan(patch_dirs, schema)
            latest = F.max_by(
                F.struct("*"), F.struct(_PATCH, ~F.col(TOMBSTONE_COLUMN))
            ).alias("latest")
            unchanged = bloom_anti_join(rows, patches, key)
            rows = unchanged.unionByName(
                patches.groupBy(key).agg(latest).select("latest.*")
            )
        return rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(_PATCH, TOMBSTONE_COLUMN)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format.name).schema(schema)
        reader = reader.options(basePath=self.path, **self.file_format.read_options)
        paths = [files.escape_glob(path) for path in self._locate(folders)]
        return reader.load(paths).select(schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Partitions | None = None,
        mark: CommitMarker = None,
    ) -> "Table":
        """Overwrite the table, or only the given partitions, with ``rows``."""
        retained_dirs = []
        if partitions is not None and self.exists():
            folders = self._latest()["folders"]
            retained_dirs = [
                folder
                for folder in folders
                if _parse_partition_value(folder) not in partitions
            ]
        return self._write(rows, retained_dirs, mark)

    def append(
        self,
        rows: DataFrame,
        mark: CommitMarker = None,
        compact: Transform = lambda rows: rows,
    ) -> "Table":
        """Append ``rows`` to a partitioned table.

        Partitions that have reached ``MAX_PIECES`` directories are rewritten, with ``compact``
        applied to their existing rows.
        """
        folders = self._latest()["folders"] if self.exists() else []
        dir_counts = Counter(map(_parse_partition_value, folders))
        if fragmented := {
            partition for partition, count in dir_counts.items() if count >= MAX_PIECES
        }:
            return self.replace(
                rows.unionByName(compact(self.read(fragmented))), fragmented, mark
            )
        return self._write(rows, folders, mark)

    def merge(
        self, rows: DataFrame, merge_fn: Transform, mark: CommitMarker = None
    ) -> "Table":
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        if not self.exists():
            return self.replace(merge_fn(rows), mark=mark)
        if not self.partition_by:
            return self.replace(merge_fn(self.read().unionByName(rows)), mark=mark)
        with cached(rows):
            partitions = self.partitions_of(rows)
            return self.replace(
                merge_fn(self.read(partitions).unionByName(rows)), partitions, mark
            )

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Return the distinct partition values in ``rows``."""
        return {
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        }

    def replace_checked(
        self, rows: DataFrame, expected_count: int, mark: CommitMarker = None
    ) -> "Table":
        """Overwrite the table, committing only if the written row count is ``expected_count``."""
        return self._write(rows, [], mark, expected_count)

    def _write(
        self,
        rows: DataFrame,
        retained_dirs: list[str],
        mark: CommitMarker,
        expected_count: int | None = None,
    ) -> "Table":
        number, version = self._begin()
        target = f"{self.path}/{version}"
        if self.partition_by and self.gather:
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        if self.partition_by:
            with open_file_per_partition(rows.sparkSession):
                writer.partitionBy(self.partition_by).save(target)
            new_dirs = [
                f"{version}/{name}" for name in files.list_names(self.spark, target)
            ]
        else:
            writer.save(target)
            new_dirs = [version]
        if (
            expected_count is not None
            and (actual_count := self._scan(new_dirs, rows.schema).count())
            != expected_count
        ):
            raise RuntimeError(
                f"{actual_count} rows were written for {self.path}, not {expected_count}"
            )
        self._commit(
            number, retained_dirs + new_dirs, mark, schema=rows.schema.jsonValue()
        )
        return self


class PublishedTable(Table):
    """A table that supports only full overwrites and is readable by any tool at ``plain_path``.

    Each version is written to a staging directory and swapped with the previous one in two renames.
    External tools therefore never see a partial write or two versions at once, even at the table's
    root path. Unlike with a plain ``Table``, a read that began before the swap must be restarted.
    """

    @property
    def plain_path(self) -> str:
        """The directory that contains exactly the current version's files."""
        return f"{self.path}/{CURRENT_VERSION_DIR}"

    def _write(
        self,
        rows: DataFrame,
        retained_dirs: list[str],
        mark: CommitMarker,
        expected_count: int | None = None,
    ) -> "Table":
        if retained_dirs:
            raise ValueError(
                f"{self.path} is published, and can only be replaced whole"
            )
        return super()._write(rows, retained_dirs, mark, expected_count)

    def _begin(self) -> tuple[int, str]:
        number, version = super()._begin()
        self._draft = f"{_STAGING_DIR}/{version.partition('=')[2]}"
        return number, self._draft

    def _commit(
        self, number: int, folders: list[str], mark: CommitMarker, **metadata
    ) -> None:
        if self._commit_count() >= number:
            raise FileExistsError(f"{self.path} was replaced by another writer")
        if files.exists(self.spark, self.plain_path):
            archive_dir = self._latest().get("published") if self.exists() else None
            if not archive_dir or files.exists(
                self.spark, f"{self.path}/{archive_dir}"
            ):
                # The published directory was left by a write interrupted before its commit.
                archive_dir = f"{_STAGING_DIR}/stopped-{uuid4().hex[:12]}"
            files.rename(self.spark, self.plain_path, f"{self.path}/{archive_dir}")
        files.rename(self.spark, f"{self.path}/{self._draft}", self.plain_path)
        super()._commit(number, folders, mark, published=self._draft, **metadata)


class PatchedTable(Table):
    """A partitioned merge-on-read table that writes only inserted, updated or deleted rows.

    ``key`` is unique within a partition. Reads apply the patches to the base version, and a
    partition is compacted once it reaches ``MAX_PIECES`` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        key: Sequence[str],
        gather: bool = True,
    ):
        super().__init__(spark, path, partition_by, gather)
        self._key = [*key, partition_by]

    def replace(
        self,
        rows: DataFrame,
        partitions: Partitions | None = None,
        mark: CommitMarker = None,
    ) -> "Table":
        base_rows = rows.withColumns({TOMBSTONE_COLUMN: F.lit(False), _PATCH: F.lit(0)})
        return super().replace(base_rows, partitions, mark)

    def patch(self, changes: DataFrame, mark: CommitMarker = None) -> "Table":
        """Delete the keys flagged by ``TOMBSTONE_COLUMN``, then upsert the remaining changes."""
        dir_counts = Counter(map(_parse_partition_value, self._latest()["folders"]))
        if fragmented := {
            partition for partition, count in dir_counts.items() if count >= MAX_PIECES
        }:
            self.replace(self.read(fragmented), fragmented, self.mark())
        patch_rows = changes.withColumn(_PATCH, F.lit(self._commit_count()))
        return self._write(patch_rows, self._latest()["folders"], mark)

    def _commit(
        self, number: int, folders: list[str], mark: CommitMarker, **metadata
    ) -> None:
        super()._commit(number, folders, mark, key=self._key, **metadata)


def write_scored(
    scored: DataFrame,
    table: Table,
    input_count: int,
    as_strings: bool = False,
    mark: CommitMarker = None,
) -> DataFrame:
    """Overwrite a table with scored rows if their count is ``input_count``, and read them back.

    ``as_strings`` casts every column to string, for consumers that accept only strings.
    """
    if as_strings:
        scored = scored.select([scored[name].cast("string") for name in scored.columns])
    return table.replace_checked(scored, input_count, mark).read()
