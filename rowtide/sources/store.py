"""Versioned Parquet tables that tolerate failed and retried writes.

Plain Parquet has no MERGE, and overwriting a directory deletes it before the new data exists. Each write therefore
goes to a hidden directory and is committed by renaming it to `commit=<last>-<first>-<revision>`, after the range of
table versions it covers. A commit that starts at version 0 is a full snapshot. All other commits are incremental, so a
batch writes only what it changed.

A table supports one writer at a time and any number of readers.
"""

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rowtide.functions.sql import quoted
from rowtide.sources.folders import Folder
from rowtide.sources.tables import empty_query, empty_table

# Tiered compaction, if enabled: every 16th version compacts the last 16, every 256th the last 256, and so on.
COMPACT_EVERY = 16

# How long superseded commits are retained for in-flight readers.
GRACE_SECONDS = 6 * 3600


class _Commit(NamedTuple):
    last: int
    first: int
    revision: int = 0

    @property
    def folder(self) -> str:
        return f"commit={self.last:012d}-{self.first:012d}-{self.revision}"


def _list_commits(folder: Folder, glob_prefix: str = "") -> list[_Commit]:
    """List commits ordered by latest version, then widest version range, then latest revision."""
    commits = (
        _Commit(*map(int, name.removeprefix("commit=").split("-")))
        for name in folder.names(f"{glob_prefix}commit=*")
    )
    return sorted(
        commits, key=lambda commit: (-commit.last, commit.first, -commit.revision)
    )


def get_latest_version(spark: SparkSession, output: str) -> int:
    """Return the highest version of any table under `output`, or 0 if there is none."""
    return max(
        (commit.last for commit in _list_commits(Folder(spark, output), "*/")),
        default=0,
    )


def cluster_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `columns` to enable data skipping with Parquet statistics.

    End `columns` with a key so that a skewed value can be split across partitions.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


class StoredTable:
    """A versioned Parquet table that supports full overwrites and appends.

    Args:
        schema: The schema to store; missing columns are filled with nulls. Defaults to the schema of the first
            DataFrame written or of the stored files.
        partition_by: Partition columns.
        cluster_by: Columns to cluster full snapshots by.
        compact: Whether appends also compact small commits. Leave disabled if other programs tail the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        compact: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._compacts = compact
        self._newest_written: int | None = None
        self._written: set[_Commit] = set()
        self._superseded_at: dict[_Commit, float] = {}

    def next_version(self) -> int:
        """Return the version for the next write. A directory listing is only needed before this instance's first write."""
        if self._newest_written is not None:
            return self._newest_written + 1
        return next((commit.last + 1 for commit in _list_commits(self._folder)), 0)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.next_version() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self._scan(self._chain(version))

    def read_appended(self, version: int) -> DataFrame:
        """Read the rows appended in `version`."""
        commit = _Commit(version, version)
        if not self._folder.exists(commit.folder):
            commit = max(
                candidate
                for candidate in _list_commits(self._folder)
                if candidate.last == version
            )
        return self._scan([commit])

    def seed(self, df: DataFrame) -> None:
        """Write `df` as version 0 if the table does not exist."""
        if not self.exists():
            self._write(df, 0, 0)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` as a new version."""
        self._supersede(df, 0, self.next_version())

    def revise(self, df: DataFrame) -> None:
        """Overwrite the table without incrementing its version, so a stopped stream can resume its version sequence."""
        version = max(self.next_version() - 1, 0)
        self._supersede(
            df,
            0,
            version,
            sum(commit.last == version for commit in _list_commits(self._folder)),
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append `df` to the table. The write is skipped if `version` is already committed."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version >= next_version:
            self._write(df if next_version else self.folded(df), next_version, version)
        if self._compacts and version and version % COMPACT_EVERY == 0:
            self._compact(version)

    def folders(self, version: int | None = None) -> list[str]:
        """Return the Parquet directories that make up `version`, oldest first, for a catalog or another engine."""
        return [f"{self.path}/{commit.folder}" for commit in self._chain(version)]

    def superseded_folders(self) -> list[str]:
        """Return the directories unused by the latest version. A writer only deletes those it wrote itself."""
        return [
            f"{self.path}/{commit.folder}"
            for commit in sorted(set(_list_commits(self._folder)) - set(self._chain()))
        ]

    def folded(self, df: DataFrame) -> DataFrame:
        """Merge stored rows. The base implementation returns them unchanged."""
        return df

    def _chain(self, version: int | None = None) -> list[_Commit]:
        chain: list[_Commit] = []
        for commit in _list_commits(self._folder):
            if (
                commit.last == chain[-1].first - 1
                if chain
                else version is None or commit.last <= version
            ):
                chain.append(commit)
        if chain and chain[-1].first:
            raise FileNotFoundError(
                f"The table at {self.path} lacks its version {chain[-1].first - 1}"
            )
        return chain[::-1]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(f"No complete table at {self.path}")
            return empty_table(self.spark, self._schema.toDDL())
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        )
        return df.drop("commit") if self._schema is None else df.to(self._schema)

    def _write(
        self, df: DataFrame, first_version: int, last_version: int, revision: int = 0
    ) -> None:
        if self._schema is None:
            self._schema = df.schema.toNullable()
        else:
            df = df.to(self._schema)
        if self._cluster_by and first_version == 0:
            df = cluster_rows(df, self._cluster_by)
        commit = _Commit(last_version, first_version, revision)
        temp_dir_name = f"_writing-{uuid.uuid4().hex}"
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self.path}/{temp_dir_name}"
        )
        self._folder.rename(temp_dir_name, commit.folder)
        self._newest_written = last_version
        self._written.add(commit)

    def _supersede(
        self, df: DataFrame, first_version: int, last_version: int, revision: int = 0
    ) -> None:
        """Write a replacement commit, then delete this instance's superseded commits whose grace period has expired."""
        self._write(df, first_version, last_version, revision)
        now = time.monotonic()
        for commit, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at >= GRACE_SECONDS:
                self._folder.remove(commit.folder)
                del self._superseded_at[commit]
        superseded = self._written - set(self._chain())
        self._superseded_at |= dict.fromkeys(superseded, now)
        self._written -= superseded

    def _compact(self, version: int) -> None:
        span = COMPACT_EVERY
        while version % (span * COMPACT_EVERY) == 0:
            span *= COMPACT_EVERY
        recent_commits = [
            commit for commit in self._chain(version) if commit.first > version - span
        ]
        if len(recent_commits) > 1:
            self._supersede(
                self.folded(self._scan(recent_commits)),
                recent_commits[0].first,
                version,
            )


class MergeSpec(NamedTuple):
    """SQL expressions that merge each key's rows into one. Merging incrementally must give the same result.

    Attributes:
        key: Non-null key columns.
        aggregates: Aliased aggregate expressions, evaluated per key.
        columns: Expressions that derive the stored columns from the key and the aggregates.
        keep: Predicate for the rows visible to readers. Other rows are internal markers, such as tombstones.
        hidden: Stored columns that are not exposed to readers.
    """

    key: Sequence[str]
    aggregates: Sequence[str]
    columns: Sequence[str] = ("*",)
    keep: str = "true"
    hidden: Sequence[str] = ()


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, so appends do not need to read existing data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: MergeSpec,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, cluster_by=cluster_by, compact=True)
        self.fold = fold

    def read(self, version: int | None = None) -> DataFrame:
        """Read the merged table as of `version`, which defaults to the latest."""
        chain = self._chain(version)
        return self._visible(
            self.folded(self._scan(chain)) if len(chain) > 1 else self._scan(chain)
        )

    def read_unfolded(self, version: int | None = None) -> DataFrame:
        """Read all stored rows without merging, including superseded rows and markers. Requires no shuffle."""
        return super().read(version)

    def read_keys(
        self,
        keys_df: DataFrame,
        version: int | None = None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Read the rows that match `keys_df`, whose columns must be all or some of the key columns.

        `predicate` is pushed down to the scan. If it holds for a stored row, it must hold for all later rows of that key.
        """
        matched_df = (
            self.read_unfolded(version)
            .filter(predicate)
            .join(keys_df, keys_df.columns, "left_semi")
        )
        return self._visible(self.folded(matched_df))

    def query(self) -> str:
        """Return the SQL equivalent of `read`, for a view of the latest version."""
        merge_spec = self.fold
        commit_dirs = ",".join(commit.folder for commit in self._chain())
        relation = (
            f"parquet.{quoted(f'{self.path}/{{{commit_dirs}}}')}"
            if commit_dirs
            else f"({empty_query(self._schema.toDDL())})"
        )
        aggregate_query = f"SELECT {', '.join([*merge_spec.key, *merge_spec.aggregates])} FROM {relation} GROUP BY {', '.join(merge_spec.key)}"
        visible_columns = ", ".join(
            quoted(name) for name in self._schema.names if name not in merge_spec.hidden
        )
        return f"SELECT {visible_columns} FROM (SELECT {', '.join(merge_spec.columns)} FROM ({aggregate_query})) WHERE {merge_spec.keep}"

    def folded(self, df: DataFrame) -> DataFrame:
        grouped = df.to(self._schema).groupBy(*self.fold.key)
        return grouped.agg(*map(expr, self.fold.aggregates)).selectExpr(
            *self.fold.columns
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fold.keep).to(self._schema).drop(*self.fold.hidden)
