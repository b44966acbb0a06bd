"""A Parquet table with atomic overwrite of slices (logical partitions by day or week).

Overwriting partitions in place exposes partial writes to readers and loses rows if a job fails
midway. Instead, each write goes to a new directory and is committed by publishing a small versioned
manifest of the active directories. A failed write leaves only an orphaned directory.
"""

import json
import uuid
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillroll.functions.literals import isin_integers
from tillroll.operators.joins import prepare_skew_join
from tillroll.sources.files import Folder

# Values of the slice column; None selects the whole table.
Slices = list[int] | None


class Segment(NamedTuple):
    """A data directory, the slices it was written for, and the slices overwritten since."""

    folder: str
    written: Slices
    replaced: list[int]

    def serves(self, slices: Slices) -> bool:
        """Return whether this segment may contain current rows for any of the given slices."""
        slice_sets = [
            set(values) for values in (self.written, slices) if values is not None
        ]
        return not slice_sets or bool(
            set.intersection(*slice_sets).difference(self.replaced)
        )


class GroupSelection(NamedTuple):
    """Groups of rows, identified by their non-null ``keys`` and the slices containing them."""

    slices: Slices
    keys: DataFrame

    def match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(prepare_skew_join(self.keys.distinct()), self.keys.columns, how)


def collect_distinct_slices(df: DataFrame, column: str) -> Slices:
    """Return a column's distinct days or weeks, or None if any is null (nulls have no slice)."""
    values = [value for (value,) in df.select(column).distinct().collect()]
    return None if None in values else sorted(values)


def filter_by_slices(df: DataFrame, column: str, slices: Slices) -> DataFrame:
    return df if slices is None else df.filter(isin_integers(column, slices))


class SlicedTable:
    """A snapshot of the table when it was opened, plus changes made through this instance.

    Commits use optimistic concurrency: if another writer has committed in the meantime, the next
    commit fails instead of overwriting its changes. A table without ``slice_by`` is always read and
    replaced in full. Slices that span ``max_segments`` segments are compacted into one by the next
    insert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        slice_by: str | None = None,
        max_segments: int = 32,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._slice_by = slice_by
        self._max_segments = max_segments
        manifests = [
            name for name in self._folder.names("manifests") if name.endswith(".json")
        ]
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        entries = (
            json.loads(self._folder.read_text(_manifest_path(self.version)))
            if manifests
            else []
        )
        self._segments = [Segment(**entry) for entry in entries]

    def read(self, slices: Slices = None) -> DataFrame:
        """Return a snapshot of the given slices, unaffected by later writes."""
        folders_by_replaced = defaultdict(list)
        for segment in self._segments:
            if segment.serves(slices):
                folders_by_replaced[tuple(segment.replaced)].append(segment.folder)
        scans = [
            self._scan(folders, replaced)
            for replaced, folders in folders_by_replaced.items()
        ]
        df = reduce(DataFrame.union, scans) if scans else self._scan([], ()).limit(0)
        return filter_by_slices(df, self._slice_by, slices)

    def slices_from(self, min_slice: int) -> Slices:
        """Return the slices in the manifest from ``min_slice`` onward, or None if unknown."""
        written = [segment.written for segment in self._segments]
        return (
            None
            if None in written
            else sorted(
                {value for slices in written for value in slices if value >= min_slice}
            )
        )

    def replace(self, df: DataFrame, slices: Slices = None) -> None:
        """Overwrite the given slices with ``df``, whose rows must all belong to those slices."""
        if slices is None:
            self._commit([self._write(df, None)])
        elif slices:
            existing_segments = [
                (
                    segment._replace(replaced=sorted({*segment.replaced, *slices}))
                    if segment.serves(slices)
                    else segment
                )
                for segment in self._segments
            ]
            self._commit([*existing_segments, self._write(df, slices)])

    def read_groups(self, groups: GroupSelection) -> DataFrame:
        return groups.match(self.read(groups.slices), "left_semi")

    def replace_groups(self, df: DataFrame, groups: GroupSelection) -> None:
        """Overwrite the given groups with ``df``, preserving the other rows in their slices."""
        unchanged_df = groups.match(self.read(groups.slices), "left_anti")
        self.replace(unchanged_df.unionByName(df), groups.slices)

    def add_new(self, df: DataFrame, *id_columns: str) -> Slices:
        """Insert rows with new ids and return the slices of all rows in ``df``, new or not.

        Rows with the same id must be exact duplicates. They then share a slice, so deduplication
        only has to scan the slices present in ``df``. The operation is idempotent.
        """
        slices = collect_distinct_slices(df, self._slice_by) if self._slice_by else None
        if slices == []:
            return slices
        existing_df = self.read(slices)
        new_df = (
            df.select(existing_df.columns)
            .distinct()
            .join(existing_df.select(*id_columns), list(id_columns), "left_anti")
        )
        if (
            sum(segment.serves(slices) for segment in self._segments)
            >= self._max_segments
        ):
            self.replace(existing_df.unionByName(new_df), slices)
        else:
            self._commit([*self._segments, self._write(new_df, slices)])
        return slices

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by this version, safe to delete once no job uses them."""
        active = {segment.folder for segment in self._segments}
        return [
            self._data_path(name)
            for name in self._folder.names("data")
            if name not in active
        ]

    def _scan(self, folders: list[str], replaced: tuple[int, ...]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *map(self._data_path, folders)
        )
        if not replaced:
            return df
        return df.filter(
            isnull(self._slice_by) | ~isin_integers(self._slice_by, replaced)
        )

    def _write(self, df: DataFrame, slices: Slices) -> Segment:
        # Sort so that readers can skip unneeded slices using Parquet min/max statistics.
        sorted_df = df.sortWithinPartitions(self._slice_by) if self._slice_by else df
        folder_name = uuid.uuid4().hex
        sorted_df.write.parquet(self._data_path(folder_name))
        return Segment(folder_name, slices, [])

    def _commit(self, segments: list[Segment]) -> None:
        active_segments = [segment for segment in segments if segment.serves(None)]
        manifest_json = json.dumps([segment._asdict() for segment in active_segments])
        self._folder.publish_text(_manifest_path(self.version + 1), manifest_json)
        self.version += 1
        self._segments = active_segments

    def _data_path(self, name: str) -> str:
        return f"{self._folder.path}/data/{name}"


def _manifest_path(version: int) -> str:
    return f"manifests/{version:012d}.json"
