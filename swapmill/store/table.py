"""Keyed Parquet tables with atomic replace, insert-if-absent, upsert and merge.

Each write is a regular Spark write to a new version, plus a small manifest listing the data
directories that make up the table at that version. A table supports one writer at a time.

A table with scattered updates also has a *patch*: one small directory of upserted and deleted
rows, which is merged on read with the base data using a broadcast anti-join.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swapmill.functions.columns import create_empty_df, parse_sort_orders
from swapmill.functions.ids import format_for_display
from swapmill.functions.times import utc_date
from swapmill.operators.conform import enforce_schema
from swapmill.schemas import Field, TableSpec
from swapmill.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)
from swapmill.store.versions import StagedVersion, VersionDirectory, version_name

_MANIFEST_FILE = "_manifest.json"
_ROWS = "rows"
_PATCH = "patch"

# A patch that would exceed this many rows is compacted into the base data instead.
MAX_PATCH_ROWS = 100_000


class DuplicateKeyError(ValueError):
    """Raised when a write would store duplicate keys."""


class BatchId(NamedTuple):
    """Identifies a micro-batch so that a table can detect replays."""

    stream: str
    number: int


class Changes(NamedTuple):
    """Row-level changes to a table. An updated row appears in both ``removed`` and ``added``.

    For append-only changes, ``removed`` and ``current`` are None. Otherwise ``current`` is the
    full snapshot after the changes.
    """

    added: DataFrame
    removed: DataFrame | None = None
    current: DataFrame | None = None


@dataclass
class _Manifest:
    """Metadata for one table version. ``folders`` maps each data directory to its partition."""

    columns: list[dict]
    buckets: int
    layout: dict = field(default_factory=dict)
    version: int = 0
    adopted: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    patch: str | None = None
    patch_rows: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)

    def has_seen(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )


class Table:
    """A versioned Parquet table. Write methods return the number of rows written.

    The spec determines whether it is partitioned by day or by hash bucket. ``buckets`` only
    applies to the first write.
    """

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec, buckets: int
    ):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._key = list(spec.key)
        self._buckets = buckets
        self._versions = VersionDirectory(spark, location)
        self._folder_column = (
            "block_date" if spec.day_of else "bucket" if spec.bucket_by else None
        )

    def as_declared(self) -> Table:
        """Return this table with the schema and layout recorded in its manifest."""
        manifest = self._manifest()
        fields = tuple(Field(**column) for column in manifest.columns)
        spec = TableSpec(self.spec.name, fields, **manifest.layout)
        return Table(self.spark, self.location, spec, manifest.buckets)

    def last_batch(self, stream: str) -> int | None:
        """Return the last batch number committed from ``stream``, if any."""
        return self._manifest().last_batches.get(stream)

    def acknowledge(self, batch: BatchId) -> None:
        """Record a batch as committed, even if it changed no rows."""
        manifest = self._manifest()
        if not manifest.has_seen(batch):
            with StagedVersion(self._versions, manifest.version + 1) as staged:
                self._publish(staged, manifest, batch)

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist."""
        return self._versions.latest()

    def has_files(self) -> bool:
        manifest = self._manifest()
        return bool(manifest.folders or manifest.adopted)

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it does not exist.

        The table starts empty, or with the external Parquet files at ``adopt``. Those are read
        in place and never modified, so adopting a large table copies no data.
        """
        if self.version():
            return
        manifest = self._manifest()
        manifest.adopted = adopt
        with StagedVersion(self._versions, 1) as staged:
            self._publish(staged, manifest)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, others are pruned before file listing."""
        return self._read(self._manifest(), partitions)

    def changes(self, from_version: int, to_version: int) -> Changes:
        """Return the row-level changes between two versions, where version 0 is the empty table.

        Only directories that differ are read, and rows that were rewritten unchanged are excluded.
        """
        old = self._manifest(from_version)
        new = self._manifest(to_version)
        current_df = self._read(new)
        if not old.patch and not new.patch:
            for data_dir in old.folders.keys() & new.folders.keys():
                del old.folders[data_dir], new.folders[data_dir]
            if old.adopted == new.adopted:
                old.adopted = new.adopted = None
        before_df = self._read(old)
        after_df = self._read(new)
        if not old.folders and not old.adopted:
            return Changes(after_df)
        added_df = checkpoint(after_df.exceptAll(before_df))
        removed_df, removed_count = checkpoint_and_count(before_df.exceptAll(after_df))
        return (
            Changes(added_df, removed_df, current_df)
            if removed_count
            else Changes(added_df)
        )

    def read_days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read the UTC day partitions from ``start_date`` to ``end_date``, inclusive."""
        return self.read(
            [
                day
                for day in self.partitions()
                if str(start_date) <= day <= str(end_date)
            ]
        )

    def partitions(self) -> set[str]:
        """Return the partitions that contain data."""
        manifest = self._manifest()
        listed, manifest.folders = set(manifest.folders.values()), {}
        scanned = (
            self.partitions_of(self._read(manifest))
            if manifest.adopted or manifest.patch
            else set()
        )
        return listed | scanned

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to. Collects only one value per day or bucket."""
        return {
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        }

    def append(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Append rows. Their keys must never have been written to the table before."""
        return self._write(df, self._manifest(), batch)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Overwrite the entire table with ``df``."""
        manifest = self._manifest()
        manifest.adopted, manifest.folders, manifest.patch = None, {}, None
        return self._write(df, manifest, batch)

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, batch: BatchId | None = None
    ) -> int:
        """Atomically drop ``partitions`` and append ``df``."""
        manifest = self._manifest()
        if manifest.patch:
            return self.patch(df, self.read(partitions), batch)
        return self._rewrite(manifest, partitions, df, batch)

    def patch(
        self,
        df: DataFrame,
        deletes_df: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> int:
        """Atomically delete the keys in ``deletes_df`` and upsert ``df``, which must have unique keys.

        Normally only the patch is written. If it exceeds ``MAX_PATCH_ROWS``, its new keys are appended
        to the base data first, and partitions are rewritten only if it is still too large.
        """
        if not self.has_files():
            return self.append(df, batch)
        manifest = self._manifest()
        if manifest.has_seen(batch):
            return 0
        patch_df = enforce_schema(df, self.spec).withColumn("_deleted", F.lit(False))
        prior_dfs = [self._read_patch(manifest)] if manifest.patch else []
        if deletes_df is not None:
            prior_dfs.insert(
                0, deletes_df.select(*self._key, F.lit(True).alias("_deleted"))
            )
        for prior_df in prior_dfs:
            patch_df = checkpoint(patch_df)
            patch_df = patch_df.unionByName(
                prior_df.join(patch_df, self._key, "left_anti"), True
            )
        patch_df, patch_count = checkpoint_and_count(patch_df)
        if patch_count <= MAX_PATCH_ROWS:
            return (
                self._write_patch(patch_df, patch_count, manifest, batch)
                if patch_count
                else 0
            )
        manifest.patch = None
        keys_df = broadcast_if_small(patch_df.select(self._key), patch_count)
        stale_df, stale_count = checkpoint_and_count(
            self._read(manifest).join(keys_df, self._key, "left_semi")
        )
        if stale_count <= MAX_PATCH_ROWS:
            inserts_df = patch_df.where("NOT _deleted").join(
                stale_df, self._key, "left_anti"
            )
            changed_df = checkpoint(patch_df.join(stale_df, self._key, "left_semi"))
            return self._write_patch(
                changed_df, stale_count, manifest, batch, inserts_df
            )
        affected_partitions = self.partitions_of(stale_df)
        compacted_df = self._patched(
            self._read(manifest, affected_partitions), patch_df, patch_count
        )
        return self._rewrite(manifest, affected_partitions, compacted_df, batch)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return existing rows whose key is in ``df``. Small key sets are broadcast to avoid a shuffle."""
        partition_counts = dict(df.groupBy(self._partition_name()).count().collect())
        return self._matching(df, partition_counts, sum(partition_counts.values()))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.has_files():
            return df
        return df.join(self.matching(df), self._key, "left_anti")

    def insert_new(self, df: DataFrame) -> int:
        """Insert rows with new keys, leaving existing rows unchanged. ``df`` must have unique keys."""
        return self.append(self.unseen(df))

    def upsert(self, df: DataFrame) -> int:
        """Insert rows, replacing existing rows with the same key. ``df`` must have unique keys."""

        def replace_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, self._key, "left_anti").unionByName(new_df)

        return (
            self.patch(df)
            if self.spec.scattered_updates
            else self._update(df, replace_by_key)
        )

    def merge(
        self,
        df: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> int:
        """Merge partial aggregates into the table. ``agg_fn`` must return one row per key."""
        return self._update(
            df,
            lambda existing_df, new_df: agg_fn(existing_df.unionByName(new_df)),
            batch,
        )

    def _update(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> int:
        """Rewrite the partitions that already contain a key from ``df`` and append to the rest."""
        if not self.has_files():
            return self.append(df, batch)
        df = enforce_schema(df, self.spec)
        if self._folder_column is None:
            return self.rewrite([""], merge_fn(self.read(), df), batch)
        stats_expr = F.struct(F.collect_set(self._partition_name()), F.count("*"))
        df, (partitions, row_count) = checkpoint_and_aggregate(df, stats_expr)
        existing_df = self._matching(df, partitions, row_count)
        if self.spec.scattered_updates:
            return self.patch(merge_fn(existing_df, df), batch=batch)
        affected_partitions = self.partitions_of(existing_df)
        return self.rewrite(
            affected_partitions, merge_fn(self.read(affected_partitions), df), batch
        )

    def _rewrite(
        self,
        manifest: _Manifest,
        partitions: Collection[str],
        df: DataFrame,
        batch: BatchId | None,
    ) -> int:
        manifest.folders = {
            d: p for d, p in manifest.folders.items() if p not in partitions
        }
        if manifest.adopted and partitions:
            is_retained = ~self._partition_name().isin(list(partitions))
            df = enforce_schema(df, self.spec).union(
                self._scan(manifest.adopted).where(is_retained)
            )
            manifest.adopted = None
        return self._write(df, manifest, batch)

    def _matching(
        self, df: DataFrame, partitions: Collection[str], row_count: int
    ) -> DataFrame:
        keys_df = broadcast_if_small(df.select(self._key), row_count)
        return self.read(None if self.spec.keys_move else partitions).join(
            keys_df, self._key, "left_semi"
        )

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if not version:
            layout = asdict(self.spec)
            del layout["name"]
            return _Manifest(list(layout.pop("fields")), self._buckets, layout)
        manifest_json = self._versions.files.read_text(
            f"{self._versions.path(version)}/{_MANIFEST_FILE}"
        )
        return _Manifest(**json.loads(manifest_json))

    def _path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def _read(
        self, manifest: _Manifest, partitions: Collection[str] | None = None
    ) -> DataFrame:
        data_dirs = [
            d
            for d, p in manifest.folders.items()
            if partitions is None or p in partitions
        ]
        df = self._scan(*map(self._path, data_dirs))
        partition_filter = (
            F.lit(True)
            if partitions is None
            else self._partition_name().isin(list(partitions))
        )
        if manifest.adopted:
            df = df.unionByName(self._scan(manifest.adopted).where(partition_filter))
        if manifest.patch:
            df = self._patched(
                df, self._read_patch(manifest), manifest.patch_rows
            ).where(partition_filter)
        return df

    def _read_patch(self, manifest: _Manifest) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.ddl}, _deleted boolean")
        return reader.parquet(self._path(manifest.patch))

    def _patched(
        self, df: DataFrame, patch_df: DataFrame, patch_count: int
    ) -> DataFrame:
        unchanged_df = df.join(
            broadcast_if_small(patch_df.select(self._key), patch_count),
            self._key,
            "left_anti",
        )
        return patch_df.where("NOT _deleted").drop("_deleted").unionByName(unchanged_df)

    def _scan(self, *paths: str) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.spec.ddl).parquet(*paths)
        return create_empty_df(self.spark, self.spec.ddl)

    def _partition(self) -> Column:
        if self.spec.day_of:
            return utc_date(self.spec.day_of)
        if self.spec.bucket_by:
            return F.pmod(F.xxhash64(*self.spec.bucket_by), self._manifest().buckets)
        return F.lit("")

    def _partition_name(self) -> Column:
        return self._partition().cast("string")

    def _write(
        self, df: DataFrame, manifest: _Manifest, batch: BatchId | None = None
    ) -> int:
        """Write ``df``, add its directories to ``manifest`` and commit, unless nothing would change."""
        if manifest.has_seen(batch):
            return 0
        is_append_only = manifest == self._manifest()
        with StagedVersion(self._versions, manifest.version + 1) as staged:
            rows_written = self._add_folders(df, staged, manifest)
            if rows_written or not is_append_only or not manifest.version:
                self._publish(staged, manifest, batch)
        return rows_written

    def _write_patch(
        self,
        patch_df: DataFrame,
        patch_count: int,
        manifest: _Manifest,
        batch: BatchId | None,
        inserts_df: DataFrame | None = None,
    ) -> int:
        """Commit ``manifest`` with a patch of ``patch_count`` rows, appending ``inserts_df`` if given."""
        with StagedVersion(self._versions, manifest.version + 1) as staged:
            insert_count = (
                0
                if inserts_df is None
                else self._add_folders(inserts_df, staged, manifest)
            )
            if patch_count:
                patch_df.coalesce(1).write.parquet(f"{staged.path}/{_PATCH}")
                manifest.patch, manifest.patch_rows = (
                    f"{version_name(staged.number)}/{_PATCH}",
                    patch_count,
                )
            self._publish(staged, manifest, batch)
        return insert_count + patch_count

    def _add_folders(
        self, df: DataFrame, staged: StagedVersion, manifest: _Manifest
    ) -> int:
        path = f"{staged.path}/{_ROWS}"
        rows_written = self._write_files(enforce_schema(df, self.spec), path)
        if rows_written:
            data_dirs = self._data_folders(path)
            self._verify_key([f"{path}/{data_dir}" for data_dir in data_dirs])
            version_prefix = f"{version_name(staged.number)}/{_ROWS}"
            manifest.folders |= {
                f"{version_prefix}/{d}": d.partition("=")[2] for d in data_dirs
            }
        return rows_written

    def _write_files(self, df: DataFrame, path: str) -> int:
        partition_cols = [self._folder_column] if self._folder_column else []
        sort_cols = [*partition_cols, *parse_sort_orders(self.spec.sort_by)]
        if partition_cols:
            df = df.withColumn(self._folder_column, self._partition())
        if sort_cols and not partition_cols:
            df = df.repartitionByRange(*sort_cols)
        else:
            # Rebalancing coalesces each small partition into one file and splits skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        df = df.observe(observation, F.expr("count(*) AS rows"))
        writer = (
            df.sortWithinPartitions(*sort_cols) if sort_cols else df
        ).write.partitionBy(*partition_cols)
        for col_name in self.spec.bloom_filters:
            writer = writer.option(f"parquet.bloom.filter.enabled#{col_name}", True)
        writer.parquet(path)
        return observation.get["rows"]

    def _data_folders(self, path: str) -> list[str]:
        if self._folder_column is None:
            return [""]
        return self._versions.files.names(path, f"{self._folder_column}=")

    def _verify_key(self, paths: list[str]) -> None:
        if not self.spec.verify_key:
            return
        duplicates_df = (
            self._scan(*paths).groupBy(*self.spec.key).count().where("count > 1")
        )
        if sample_row := format_for_display(duplicates_df).first():
            raise DuplicateKeyError(
                f"repeated key in {self.spec.name}: {sample_row.asDict()}"
            )

    def _publish(
        self, staged: StagedVersion, manifest: _Manifest, batch: BatchId | None = None
    ) -> None:
        manifest.version = staged.number
        if batch:
            manifest.last_batches[batch.stream] = batch.number
        self._versions.files.write_text(
            f"{staged.path}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        staged.publish()
