"""Merge-on-read upserts on plain Parquet, with cost proportional to the change, not the table.

Each upsert creates a numbered version: the folder `changes-<n>` holds the rows of the changed keys.
To limit the folder count, recent folders are compacted into `snapshot-<last>-<first>`. An older
folder is included only once later changes add up to its size, so each row is rewritten a
logarithmic number of times. Folders are bucketed by key, so lookups read only the relevant buckets.

A folder is committed once Spark writes its `_SUCCESS` marker, so an interrupted write leaves the
table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, struct
from pyspark.sql.types import StructType

from cinelake.filesystem import CreatedFolderTracker, join_path, glob_paths, folder_size
from cinelake.operators.joins import dimension_join
from cinelake.sinks.key_buckets import KeyBuckets


@dataclass(frozen=True)
class TableSpec:
    """The name, columns (as DDL) and key columns of a keyed table. Key matching is null-safe.

    Set `skewed` if a single key can account for much of the first version. Later versions must have
    few rows per key. Compaction runs only when it can replace more than `snapshot_every` folders.
    """

    name: str
    columns: str
    keys: Sequence[str]
    skewed: bool = False
    snapshot_every: int = 8

    def schema(self) -> StructType:
        """Return the table schema."""
        return StructType.fromDDL(self.columns)

    def open(self, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open this table under `folder`. It does not need to exist yet."""
        return KeyedTable(spark, folder, self)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the current rows of this table under `folder`."""
        return self.open(spark, folder).read()


@dataclass(frozen=True)
class _Part:
    """A committed folder holding the merged result of versions `first` through `last`."""

    name: str
    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Part":
        prefix, last, first, *_ = [*name.split("-"), "0"]
        return cls(name, int(last if prefix == "changes" else first), int(last))


def list_superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the folders of a keyed table that compaction has replaced and new readers will not open.

    A job deletes only the folders it wrote. Those from earlier runs are left to their owner.
    """
    committed = _list_committed_parts(spark, table_path)
    return sorted(
        join_path(table_path, part.name)
        for part in {*committed} - {*_select_active_parts(committed)}
    )


class KeyedTable:
    """A persisted table in which an upsert replaces all existing rows for each incoming key."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.path = join_path(folder, spec.name)
        self.schema = spec.schema()
        self._layout = spec
        self._written = CreatedFolderTracker(spark)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max((part.last for part in self._parts()), default=-1) + 1

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to version `before`.

        If `keys_of` is given, only rows with matching keys are returned; that DataFrame is
        evaluated several times. Filters on the result's key columns are pushed down to the scan.
        """
        parts = self._parts(before)
        if not parts:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return self._combine(parts, keys_of)

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert `df` as `version` and return the written rows, read back from storage.

        The latest version may be overwritten, for example on a retry.
        """
        if version < self.next_version() - 1:
            raise ValueError(
                f"{self.path} is already past version {version}. A job that starts from the "
                "beginning needs a new table."
            )
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        dataset = self._write(df.select(*columns), f"changes-{version:010d}")
        self._merge_if_due(version)
        return dataset.read()

    def _combine(
        self, parts: list[_Part], keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Merge `parts`, taking each key's rows from the latest part that contains it."""
        skewed = self._layout.skewed
        base_df, *change_dfs = [self._folder(part).read(keys_of) for part in parts]
        if keys_of is not None:
            base_df = self._match(base_df, keys_of, "left_semi", skewed)
        if not change_dfs:
            return base_df
        indexed_dfs = [
            df.withColumn("_turn", lit(index)) for index, df in enumerate(change_dfs)
        ]
        updates_df = reduce(DataFrame.union, indexed_dfs)
        if keys_of is not None:
            updates_df = self._match(updates_df, keys_of, "left_semi")
        unchanged_df = self._match(base_df, updates_df, "left_anti", skewed)
        if len(change_dfs) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self._layout.keys).orderBy(desc("_turn"))
            )
            updates_df = updates_df.withColumn("_age", recency_rank).filter(
                col("_age") == 1
            )
        return unchanged_df.union(updates_df.select(*self.schema.names))

    def _match(
        self, left_df: DataFrame, right_df: DataFrame, how: str, skewed: bool = False
    ) -> DataFrame:
        """Semi- or anti-join on the key columns, wrapped in a struct for null-safe equality."""
        join_key = struct(*self._layout.keys).alias("_key")
        keyed_df = left_df.select("*", join_key)
        keys_df = right_df.select(join_key).distinct()
        join_fn = dimension_join if skewed else DataFrame.join
        return join_fn(keyed_df, keys_df, ["_key"], how).drop("_key")

    def _merge_if_due(self, version: int) -> None:
        """Compact parts if needed, excluding the latest `version` as it may still be rewritten."""
        candidates = self._parts(before=version)
        if len(candidates) <= self._layout.snapshot_every:
            return
        sizes = [folder_size(self.spark, self._path_of(part)) for part in candidates]
        while candidates and sizes[0] > sum(sizes[1:]):
            candidates, sizes = candidates[1:], sizes[1:]
        if len(candidates) > self._layout.snapshot_every:
            previous_parts = self._parts()
            self._write(
                self._combine(candidates),
                f"snapshot-{candidates[-1].last:010d}-{candidates[0].first:010d}",
            )
            # Retain the previously active parts until the next compaction, for in-flight readers.
            self._written.remove(
                keep=tuple(map(self._path_of, previous_parts + self._parts()))
            )

    def _parts(self, before: int | None = None) -> list[_Part]:
        committed = _list_committed_parts(self.spark, self.path)
        return _select_active_parts(
            [part for part in committed if before is None or part.last < before]
        )

    def _path_of(self, part: _Part) -> str:
        return join_path(self.path, part.name)

    def _folder(self, part: _Part) -> KeyBuckets:
        return KeyBuckets(
            self.spark, self._path_of(part), self.schema, self._layout.keys
        )

    def _write(self, df: DataFrame, part_name: str) -> KeyBuckets:
        self._written.claim(join_path(self.path, part_name))
        return KeyBuckets.write(df, join_path(self.path, part_name), self._layout.keys)


def _list_committed_parts(spark: SparkSession, table_path: str) -> list[_Part]:
    success_markers = glob_paths(spark, table_path, "{changes,snapshot}-*/_SUCCESS")
    return [_Part.named(marker.split("/")[-2]) for marker in success_markers]


def _select_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the minimal set of parts that covers every version, oldest first."""
    active_parts = []
    for part in sorted(parts, key=lambda part: (-part.last, part.first)):
        if not active_parts or part.last < active_parts[0].first:
            active_parts.insert(0, part)
    return active_parts
