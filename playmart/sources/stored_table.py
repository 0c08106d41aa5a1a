"""Versioned Parquet tables with atomic commits.

Overwriting Parquet partitions in place deletes the old files before the new ones exist, so a job that
fails in between loses data. Instead, each write creates one new folder per month and then commits the list of
active folders. Spark lists and reads their files. A failed job leaves the previous version intact, and no
files are ever deleted.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.operators.joins import (
    SMALL_SALT_COUNT,
    lookup_join,
    split_by_bloom_filter,
    bloom_filter_join,
)
from playmart.operators.sizing import get_broadcast_threshold, fits_broadcast
from playmart.session import bounded_tasks, cached, materialize
from playmart.sources.paths import qualify_path, list_subdirectories
from playmart.sources.versions import VersionLog

# Maps each data folder to its month (e.g. 202403), or None if it is unpartitioned. Folders written by the
# table are relative to its versions folder; an external folder it was initialized from is a full URI.
Folders = Mapping[str, int | None]

_MONTH_PARTITION_COLUMN = "stored_month"

# Partition value for rows with a null time column. Sorts after every real month.
_UNDATED_PARTITION = 99_999_999

# Estimated broadcast size of a key made up of a few ids and timestamps.
_KEY_BYTES = 32


class StoredTable:
    """A versioned, single-writer Parquet table at ``location``.

    If ``time_col`` is set, files are partitioned by its month and sorted by it. Writes whose key
    includes that column scan only the affected months. Of the scanned folders, only those that
    contain a replaced row are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        time_col: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.time = time_col
        self._versions = VersionLog(spark, f"{location}/versions")

    def exists(self) -> bool:
        return self._versions.latest()[0] > 0

    def folders(self) -> Folders:
        """Return the active folders. Data in other folders under ``<location>/versions`` can be vacuumed."""
        return self._current()[1]

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        return self._versions.latest()[1].get("notes", {})

    def read(self, skipping: Collection[str] = ()) -> DataFrame:
        """Read the current version, excluding the folders in ``skipping``. Later commits do not affect the result."""
        return self._scan(
            {f: month for f, month in self.folders().items() if f not in skipping}
        ).drop("folder")

    def read_months_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for every month present in ``df``."""
        return self._scan(self.folders(), _count_rows_per_month(df, self.time)).drop(
            "folder"
        )

    def read_months_from(self, df: DataFrame, time_col: str | None = None) -> DataFrame:
        """Read undated rows and rows from the earliest ``time_col`` in ``df`` onward. May include earlier rows."""
        folders = self.folders()
        first_month = min(
            _count_rows_per_month(df, time_col or self.time) if folders else (),
            default=_UNDATED_PARTITION + 1,
        )
        return self.read(
            skipping={
                folder
                for folder, month in folders.items()
                if month and month < first_month
            }
        )

    def read_matching(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Read the stored rows that match a row in ``df`` on ``key_cols``."""
        folders = self.folders()
        months = (
            _count_rows_per_month(df, self.time)
            if folders and self.time in key_cols
            else None
        )
        return self._match(folders, months, df.select(*key_cols), "left_semi").drop(
            "folder"
        )

    @contextmanager
    def read_past(self, checkpoint_dir: str) -> Iterator[DataFrame]:
        """Yield the rows from folders added since the last checkpoint, for incremental reads.

        Progress is stored in the caller's ``checkpoint_dir`` and advances only if the block exits without error.
        """
        checkpoint_log = VersionLog(self.spark, f"{checkpoint_dir}/versions")
        (version, processed_folders), folders = checkpoint_log.latest(), self.folders()
        yield self.read(skipping=processed_folders)
        checkpoint_log.commit(version + 1, folders)

    def read_stream(self) -> DataFrame:
        """Stream rows as they are committed, excluding external initial data. For append-only tables."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._versions.folder}/*")

    def start_from(self, path: str, copy: bool = False) -> None:
        """Initialize the table from the Parquet files at ``path``, unless it already exists.

        With ``copy``, the data is copied and partitioned by month immediately. Otherwise the files are referenced
        in place and must not be moved or modified; the first write that replaces one of their rows copies them.
        """
        if self.exists():
            return
        source_df = self.spark.read.schema(self.schema).parquet(path)
        if copy:
            self.overwrite(source_df)
        else:
            self._versions.commit(
                1, {"folders": {qualify_path(self.spark, path): None}}
            )

    def overwrite(self, df: DataFrame, **metadata: object) -> None:
        (version, _), staging_dir = self._current(), self._versions.new_draft()
        self._commit(
            version + 1, {}, staging_dir, self._write(df, staging_dir), metadata
        )

    def append(self, df: DataFrame, **metadata: object) -> None:
        (version, folders), staging_dir = self._current(), self._versions.new_draft()
        self._commit(
            version + 1, folders, staging_dir, self._write(df, staging_dir), metadata
        )

    def without_stored(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        if not self.folders():
            return df
        existing_keys = self.read_matching(df, key_cols).select(*key_cols)
        return df.join(existing_keys, list(key_cols), "left_anti")

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Idempotently append the rows whose key is not yet in the table."""
        with cached(df):
            self.append(self.without_stored(df, key_cols))

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], stale: DataFrame | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing all stored rows that match on ``key_cols``.

        If ``stale`` is given, its keys identify the rows to delete instead, and its time column, if
        present, is used for partition pruning. Keys that contain a null never match.
        """
        (version, folders), staging_dir = self._current(), self._versions.new_draft()
        new_folders = self._write(df, staging_dir)
        if not folders:
            return self._commit(version + 1, {}, staging_dir, new_folders, {})
        if stale is None:
            # Read the keys back from the staged files to avoid recomputing the input.
            stale = self._scan(new_folders, root=staging_dir)
            months = set(new_folders.values()) if self.time in key_cols else None
        else:
            months = (
                _count_rows_per_month(stale, self.time)
                if self.time in stale.columns
                else None
            )

        matched_df = self._match(folders, months, stale.select(*key_cols), "left_semi")
        replaced_keys = materialize(
            matched_df.select(*key_cols, "folder").distinct(), "replaced-keys"
        )
        affected_folders = {
            folder: folders.pop(folder)
            for (folder,) in replaced_keys.select("folder").distinct().collect()
        }
        if affected_folders:
            new_folders |= self._write_as_dealt(
                self._without(affected_folders, replaced_keys.select(*key_cols)),
                staging_dir,
            )
        self._commit(version + 1, folders, staging_dir, new_folders, {})

    def _without(self, folders: Folders, keys_df: DataFrame) -> DataFrame:
        """Anti-join the rows in ``folders`` with ``keys_df``, shuffling only candidate matches."""
        df = self._scan(folders).drop("folder")
        key_cols = keys_df.columns
        if fits_broadcast(keys_df):
            return df.join(F.broadcast(keys_df), key_cols, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
        false_positives_df = lookup_join(
            candidates_df,
            keys_df,
            key_cols,
            "left_anti",
            spread_by=self._beside(key_cols),
            salts=SMALL_SALT_COUNT,
        )
        return unmatched_df.unionByName(self._rebalanced(false_positives_df))

    def _beside(self, key_cols: Sequence[str]) -> Sequence[str]:
        """Return the columns to salt a join by: the first non-key column, or ``key_cols`` if there is none."""
        return [name for name in self.schema.names if name not in key_cols][
            :1
        ] or key_cols

    def _match(
        self,
        folders: Folders,
        months: Collection[int] | None,
        keys_df: DataFrame,
        how: str,
    ) -> DataFrame:
        """Semi- or anti-join the rows in ``folders`` for ``months`` with ``keys_df``.

        Most keys in a batch fall in the current month, with a few late arrivals across many older months. If the
        batch is too large to broadcast, the late keys are still broadcast to avoid shuffling those older months.
        """
        key_cols, broadcast_months = keys_df.columns, set()
        if (
            self.time in key_cols
            and any(folders.values())
            and not fits_broadcast(keys_df)
        ):
            broadcast_months = _select_smallest_months(
                _count_rows_per_month(keys_df, self.time),
                get_broadcast_threshold(self.spark) // _KEY_BYTES,
            )

        dense_months_df = self._scan(
            {
                folder: month
                for folder, month in folders.items()
                if month not in broadcast_months
            },
            months,
        )
        joined_df = bloom_filter_join(
            dense_months_df, keys_df, how, spread_by=self._beside(key_cols)
        )
        if not broadcast_months:
            return joined_df
        broadcast_keys = keys_df.filter(
            _month_partition_value(self.time).isin(broadcast_months)
        )
        sparse_months_df = self._scan(
            {
                folder: month
                for folder, month in folders.items()
                if month in broadcast_months
            }
        )
        return joined_df.unionByName(
            sparse_months_df.join(F.broadcast(broadcast_keys), key_cols, how)
        )

    def _current(self) -> tuple[int, dict[str, int | None]]:
        version, state = self._versions.latest()
        return version, state.get("folders", {})

    def _scan(
        self, folders: Folders, months: Collection[int] | None = None, root: str = ""
    ) -> DataFrame:
        """Read ``folders``, adding a source ``folder`` column and filtering to ``months`` if given."""
        selected_folders = [
            f
            for f, month in folders.items()
            if months is None or month is None or month in months
        ]
        reader = self.spark.read.schema(self.schema)
        dfs = [
            reader.parquet(uri).withColumn("folder", F.lit(uri))
            for uri in selected_folders
            if ":" in uri
        ]
        if managed_paths := [
            f"{root or self._versions.folder}/{folder}"
            for folder in selected_folders
            if ":" not in folder
        ]:
            folder = F.regexp_extract(
                "_metadata.file_path",
                rf"/(\d+/\w+(/{_MONTH_PARTITION_COLUMN}=[^/]+)?)/[^/]+$",
                1,
            )
            dfs.append(reader.parquet(*managed_paths).withColumn("folder", folder))
        if not dfs:
            null_exprs = (
                f"NULL::{field.dataType.simpleString()} AS {field.name}"
                for field in self.schema
            )
            return self.spark.range(0).selectExpr(*null_exprs, "'' AS folder").limit(0)
        df = reduce(DataFrame.unionByName, dfs).select(*self.schema.names, "folder")
        return df if months is None else df.filter(_month_filter_sql(self.time, months))

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Add a rebalance hint so that Spark splits large months and coalesces small ones."""
        if not self.time:
            return df.hint("rebalance")
        return (
            df.withColumn(_MONTH_PARTITION_COLUMN, _month_partition_value(self.time))
            .hint("rebalance", _MONTH_PARTITION_COLUMN)
            .drop(_MONTH_PARTITION_COLUMN)
        )

    def _write(self, df: DataFrame, staging_dir: str) -> dict[str, int | None]:
        return self._write_as_dealt(
            self._rebalanced(df.select(*self.schema.names)), staging_dir
        )

    def _write_as_dealt(self, df: DataFrame, staging_dir: str) -> dict[str, int | None]:
        """Write ``df`` to ``staging_dir`` without repartitioning, producing one file per task and month."""
        write_id = uuid.uuid4().hex
        df = df.select(*self.schema.names)
        if not self.time:
            df.write.parquet(f"{staging_dir}/{write_id}")
            return {write_id: None}
        with_month_df = df.withColumn(
            _MONTH_PARTITION_COLUMN, _month_partition_value(self.time)
        )
        with bounded_tasks(df.sparkSession):
            with_month_df.sortWithinPartitions(
                _MONTH_PARTITION_COLUMN, self.time
            ).write.parquet(
                f"{staging_dir}/{write_id}", partitionBy=_MONTH_PARTITION_COLUMN
            )
        return {
            f"{write_id}/{partition}": int(partition.split("=")[1])
            for partition in list_subdirectories(
                self.spark, f"{staging_dir}/{write_id}"
            )
        }

    def _commit(
        self,
        version: int,
        retained_folders: Folders,
        staging_dir: str,
        new_folders: Folders,
        metadata: dict,
    ) -> None:
        folders = {
            **retained_folders,
            **{f"{version}/{folder}": month for folder, month in new_folders.items()},
        }
        self._versions.commit(
            version, {"folders": folders, "notes": metadata}, staging_dir
        )


def _month_partition_value(time_col: str) -> Column:
    return F.expr(
        f"coalesce(100 * year({time_col}) + month({time_col}), {_UNDATED_PARTITION})"
    )


def _count_rows_per_month(df: DataFrame, time_col: str) -> dict[int, int]:
    """Return the row count per month. The number of months is bounded, so collecting them is safe."""
    return dict(df.groupBy(_month_partition_value(time_col)).count().collect())


def _month_filter_sql(time_col: str, months: Collection[int]) -> str:
    """Build a range predicate on ``time_col`` for ``months`` that can be pushed down to unpartitioned files."""
    starts = (
        f"make_date({month // 100}, {month % 100}, 1)"
        for month in months
        if month != _UNDATED_PARTITION
    )
    ranges = (
        f"{time_col} >= {start} AND {time_col} < add_months({start}, 1)"
        for start in starts
    )
    return " OR ".join(
        [*ranges, f"{time_col} IS NULL" if _UNDATED_PARTITION in months else "false"]
    )


def _select_smallest_months(counts: Mapping[int, int], max_rows: int) -> set[int]:
    """Select months, smallest first, while their cumulative row count stays within ``max_rows``."""
    months = sorted(counts, key=counts.get)
    running_totals = accumulate(counts[month] for month in months)
    return {
        month
        for month, total in zip(months, running_totals, strict=True)
        if total <= max_rows
    }
