"""Output tables backed by a log of numbered versions.

Each write goes to its own directory and commits by creating the next manifest, a small file listing the directories
that make up the table. Readers use the latest manifest, so a job can fail at any point without corrupting the table,
and nothing is ever overwritten or deleted. If two writers conflict on a version number, one retries with the next. A
write may carry a label, such as a micro-batch id, as an idempotency key: a second write with that label is skipped.
"""

from __future__ import annotations

import json
import math
import posixpath
import secrets
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast import filesystem
from barcast.functions.literals import (
    ObservedRange,
    is_in_range,
    observe_range,
    span_of,
)
from barcast.functions.times import time_literal
from barcast.operators.reshape import last_per_key

# Minimum number of small parts that triggers compaction of an append-only table.
COMPACTION_PARTS = 8

_FILE_BYTES = 128 << 20
_RANDOM_REVISION_BITS = 24


class Part(NamedTuple):
    """A data directory of a table, with its size in bytes and its min/max time, where tracked."""

    name: str
    size: int = 0
    span: Sequence[str] | None = None


class Manifest(NamedTuple):
    """Metadata for one version: all ``parts`` of the table and the directory ``added`` by this write."""

    label: str | None
    file_format: str
    schema: dict
    added: str
    parts: list[Part]


class VersionLog:
    """The version log of one table path. Versions start at 1; the latest is found without a directory listing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._known = 0

    @property
    def version(self) -> int:
        """The latest version number, or 0 if nothing has been committed."""
        latest_version, step = self._known, 1
        while filesystem.is_file(
            self.spark, self._manifest_path(latest_version + step)
        ):
            latest_version = latest_version + step
            step = 2 * step
        while step := step // 2:
            if filesystem.is_file(
                self.spark, self._manifest_path(latest_version + step)
            ):
                latest_version += step
        self._known = latest_version
        return latest_version

    def exists(self) -> bool:
        return self.version > 0

    def has(self, label: str) -> bool:
        return self._labelled(label) is not None

    def folders(self) -> list[str]:
        """Return the data directories of the latest version. All others are only needed to read older versions."""
        return [self._folder(part.name) for part in self._parts()]

    def new_revision(self) -> int:
        """Return a revision greater than any issued before the last commit, with random bits to distinguish writers."""
        return (self.version + 1) << _RANDOM_REVISION_BITS | secrets.randbits(
            _RANDOM_REVISION_BITS
        )

    @contextmanager
    def new_version(
        self,
        schema: StructType,
        file_format: str,
        label: str | None = None,
        span: ObservedRange | None = None,
    ) -> Iterator[str]:
        """Yield a new output directory and commit it as a version if the block exits without an error."""
        draft = self._draft(schema, file_format, label)
        yield self._folder(draft.added)
        added = self._describe(draft, span)
        self._commit(draft, lambda parts: self._remaining(parts, added) + added)

    def _describe(self, draft: Manifest, span: ObservedRange | None) -> list[Part]:
        """Return the parts added by a write."""
        return [Part(draft.added)]

    def _remaining(self, parts: list[Part], added: list[Part]) -> list[Part]:
        """Return the existing ``parts`` to retain after a write."""
        return []

    def _draft(
        self, schema: StructType, file_format: str, label: str | None
    ) -> Manifest:
        return Manifest(
            label,
            file_format,
            schema.jsonValue(),
            f"data/{self.version + 1:08d}-{uuid.uuid4().hex}",
            [],
        )

    def _commit(
        self, draft: Manifest, update_parts: Callable[[list[Part]], list[Part]]
    ) -> None:
        while True:
            latest_version = self.version
            if draft.label:
                if self.has(draft.label):
                    return
                marker_path = f"{self._label_folder(draft.label)}/{latest_version + 1}.{uuid.uuid4().hex}"
                filesystem.write_text(self.spark, marker_path, "")
            manifest = draft._replace(
                parts=update_parts(
                    self._manifest(latest_version).parts if latest_version else []
                )
            )
            with suppress(FileExistsError):
                filesystem.write_text(
                    self.spark,
                    self._manifest_path(latest_version + 1),
                    json.dumps(manifest._asdict()),
                )
                return

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        span: ObservedRange | None = None,
    ) -> DataFrame:
        """Write a new version unless ``label`` is already committed, and read back the rows of that write."""
        if label and (existing_manifest := self._labelled(label)):
            return self._load(existing_manifest, [existing_manifest.added])
        with self.new_version(rows.schema, file_format, label, span) as version_dir:
            rows.write.save(
                version_dir, format=file_format, partitionBy=list(partition_by)
            )
        return self.spark.read.load(version_dir, file_format, rows.schema).select(
            rows.columns
        )

    def _load(
        self, manifest: Manifest, part_names: Sequence[str], **options: str
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [self._folder(name) for name in part_names]
        return self.spark.read.load(
            paths, manifest.file_format, schema, **options
        ).select(schema.names)

    def _manifest(self, version: int | None = None) -> Manifest:
        target_version = self.version if version is None else version
        if not filesystem.is_file(self.spark, self._manifest_path(target_version)):
            raise FileNotFoundError(
                f"no version {target_version or 'at all'} in {self.path}"
            )
        manifest = Manifest(
            **json.loads(
                filesystem.read_text(self.spark, self._manifest_path(target_version))
            )
        )
        return manifest._replace(parts=[Part(*part) for part in manifest.parts])

    def _parts(self) -> list[Part]:
        return (
            self._manifest(latest_version).parts
            if (latest_version := self.version)
            else []
        )

    def _labelled(self, label: str) -> Manifest | None:
        """Find the manifest with ``label``, if any. Each commit attempt leaves a marker naming its target version."""
        marker_paths = filesystem.glob(
            self.spark, f"{self._label_folder(label)}/[0-9]*"
        )
        versions = {
            int(posixpath.basename(marker_path).partition(".")[0])
            for marker_path in marker_paths
        }
        manifests = (
            self._manifest(version) for version in versions if version <= self.version
        )
        return next(
            (manifest for manifest in manifests if manifest.label == label), None
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _label_folder(self, label: str) -> str:
        return f"{self.path}/labels/{label}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"


class VersionedTable(VersionLog):
    """A table that is fully replaced by each write. Earlier versions remain readable."""

    def write(
        self,
        rows: DataFrame,
        label: str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` as a new version and read them back."""
        return self._write(rows, label, file_format, partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        manifest = self._manifest(version)
        return self._load(manifest, [manifest.added])


class AppendOnlyTable(VersionLog):
    """An append-only table.

    Small parts are compacted as they accumulate, so both the part count and the write amplification grow only
    logarithmically with table size. If a ``time`` column is given, its min and max are recorded for each part.
    """

    def __init__(self, spark: SparkSession, path: str, time: str | None = None) -> None:
        super().__init__(spark, path)
        self._time = time

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and read them back."""
        return self._append(self._for_storage(rows), label)

    def unseen(
        self, rows: DataFrame, key: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Return the ``rows`` whose ``key`` is not yet in the table. The key must determine the ``time`` column, if any.

        ``among`` is a predicate for the stored rows that could match, so the Parquet scan can skip the rest.
        """
        if not self.exists():
            return rows
        existing_df = self.appended_around(rows) if self._time else self.appended()
        if among is not None:
            existing_df = existing_df.where(among)
        return rows.join(
            existing_df.select(*key).distinct(), list(key), "left_anti"
        ).select(rows.columns)

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the ``rows`` with a new ``key``, making reruns idempotent, and return the full table."""
        self.append(self.unseen(rows, key))
        return self.read()

    def read(self) -> DataFrame:
        return self.appended()

    def appended(self) -> DataFrame:
        """Read the rows of all parts as stored, without merging."""
        manifest = self._manifest()
        return self._load(manifest, [part.name for part in manifest.parts])

    def appended_around(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows within the time range of ``rows``, pruning parts outside that range."""
        manifest = self._manifest()
        span = span_of(rows, self._time)
        candidate_parts = [
            part
            for part in manifest.parts
            if span and part.span and part.span[0] <= span[1]
        ]
        existing_df = self._load(
            manifest, [part.name for part in candidate_parts if part.span[1] >= span[0]]
        )
        return existing_df.where(is_in_range(existing_df, self._time, span))

    def latest_time(self) -> Column | None:
        """Return the maximum stored ``time`` as a literal, or None if there is none. Reads only metadata."""
        max_times = [part.span[1] for part in self._parts() if part.span]
        return time_literal(max(max_times)) if max_times else None

    def _for_storage(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self._time) if self._time else rows

    def _append(self, rows: DataFrame, label: str | None) -> DataFrame:
        observed_df, span = self._observed(rows)
        appended_df = self._write(observed_df, label, span=span)
        self._compact()
        return appended_df

    def _observed(self, rows: DataFrame) -> tuple[DataFrame, ObservedRange | None]:
        return observe_range(rows, self._time) if self._time else (rows, None)

    def _describe(self, draft: Manifest, span: ObservedRange | None) -> list[Part]:
        return [
            Part(
                draft.added,
                filesystem.get_directory_size(self.spark, self._folder(draft.added)),
                span() if span else None,
            )
        ]

    def _remaining(self, parts: list[Part], added: list[Part]) -> list[Part]:
        return parts

    def _compact(self) -> None:
        """Compact the smallest parts, up to the last one that is no larger than all smaller parts combined."""
        manifest = self._manifest()
        parts = sorted(manifest.parts, key=lambda part: part.size)
        cumulative_sizes = accumulate(part.size for part in parts)
        candidate_counts = [
            count
            for count, total in enumerate(cumulative_sizes, 1)
            if 2 * parts[count - 1].size <= total
        ]
        small_parts = parts[: max(candidate_counts, default=0)]
        if len(small_parts) < COMPACTION_PARTS:
            return
        num_files = math.ceil(
            (sum(part.size for part in small_parts) + 1) / _FILE_BYTES
        )
        compacted_df = self._for_storage(
            self._load(manifest, [part.name for part in small_parts]).coalesce(
                num_files
            )
        )
        draft = self._draft(compacted_df.schema, manifest.file_format, label=None)
        observed_df, span = self._observed(compacted_df)
        observed_df.write.save(self._folder(draft.added), draft.file_format)
        added = self._describe(draft, span)

        def replace_compacted_parts(current_parts: list[Part]) -> list[Part]:
            retained = [part for part in current_parts if part not in small_parts]
            # If a concurrent writer has already compacted some of the same parts, keep its result.
            return (
                retained + added
                if len(retained) + len(small_parts) == len(current_parts)
                else current_parts
            )

        self._commit(draft, replace_compacted_parts)


class MergeOnReadTable(AppendOnlyTable):
    """A table that merges all appended rows with ``combine`` on read, so an update writes only the changed rows.

    ``combine`` must preserve the columns and give the same result whether applied once or incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        time: str | None = None,
    ) -> None:
        super().__init__(spark, path, time)
        self.combine = combine

    def append(
        self, rows: DataFrame, label: str | None = None, is_combined: bool = False
    ) -> DataFrame:
        """Append ``rows`` and read them back. Set ``is_combined`` to skip ``combine`` for already merged rows."""
        return self._append(
            super()._for_storage(rows) if is_combined else self._for_storage(rows),
            label,
        )

    def read(self) -> DataFrame:
        manifest = self._manifest()
        df = self._load(manifest, [part.name for part in manifest.parts])
        return self.combine(df) if len(manifest.parts) > 1 else df

    def _for_storage(self, rows: DataFrame) -> DataFrame:
        return super()._for_storage(self.combine(rows))


class UpsertTable(MergeOnReadTable):
    """A table that keeps the most recently written row for each ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(
            spark, path, lambda rows: last_per_key(rows, key, ["_revision"])
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``rows`` by key and read them back."""
        versioned_df = rows.withColumn(
            "_revision", F.lit(self.new_revision()).cast("long")
        )
        return self.append(versioned_df, label).drop("_revision")

    def read(self) -> DataFrame:
        return super().read().drop("_revision")


class PartitionedTable(VersionLog):
    """A table with dynamic partition overwrite: each write replaces only the partitions it contains.

    The partition column must hold low-cardinality, non-null dates or integers, such as years.
    """

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path)
        self.column = column

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace every partition present in ``rows``."""
        self._write(
            rows.hint("rebalance", self.column), label, partition_by=[self.column]
        )

    def partitions(self) -> list[str]:
        """Return the partition values as strings."""
        return [part.name.rpartition("=")[2] for part in self._parts()]

    def read(self) -> DataFrame:
        manifest, parts_by_dir = self._manifest(), {}
        for part in manifest.parts:
            parts_by_dir.setdefault(posixpath.dirname(part.name), []).append(part.name)
        dfs = [
            self._load(manifest, names, basePath=self._folder(base_dir))
            for base_dir, names in parts_by_dir.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else self._load(manifest, [])

    def _describe(self, draft: Manifest, span: ObservedRange | None) -> list[Part]:
        partition_dirs = filesystem.glob(
            self.spark, f"{self._folder(draft.added)}/{self.column}=*"
        )
        return [
            Part(f"{draft.added}/{posixpath.basename(partition_dir)}")
            for partition_dir in partition_dirs
        ]

    def _remaining(self, parts: list[Part], added: list[Part]) -> list[Part]:
        replaced_partitions = {posixpath.basename(part.name) for part in added}
        return [
            part
            for part in parts
            if posixpath.basename(part.name) not in replaced_partitions
        ]
