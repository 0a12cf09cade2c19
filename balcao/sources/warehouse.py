"""Table storage: plain Parquet directories under ``<root>/<layer>/<table>``, written with Spark's built-in writers."""

import json
import secrets
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from balcao.files import Location, ScratchFolder
from balcao.operators.frames import get_file_metadata
from balcao.session import new_scratch_path, set_unless_configured
from balcao.sources.schemas import (
    SchemaError,
    check_schema,
    to_ddl,
    find_forbidden_columns,
)
from balcao.sources.tables import CORE_TABLES, Table

_MIN_LISTING_TASKS = 16
# A partition is written without a shuffle if that adds at most one extra file per this many rows.
_ROWS_PER_EXTRA_FILE = 10_000


class MissingTableError(LookupError):
    """Raised when a table was never written or its first write did not complete."""


def partition_filter(table: Table, partitions: Iterable[Any]) -> Column:
    """Build a predicate that prunes a table scan to the given partitions."""
    return col(table.partition_by).cast("string").isin(sorted(map(str, partitions)))


def collect_partition_values(table: Table, df: DataFrame) -> list:
    """Collect the distinct values of the table's partition column in ``df``."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def rebalance_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Co-locate each table partition's rows in a few tasks, skipping the shuffle for rows already co-located.

    ``df`` is scanned more than once, so it should be read directly from files.
    """
    return _rebalance(table, df, *_analyze_partition_layout(table, df))


def _analyze_partition_layout(
    table: Table, df: DataFrame
) -> tuple[list[str], list[str], list[int]]:
    """Determine which table partitions in ``df`` need a shuffle to be written efficiently.

    Return the non-empty partition values as strings, the subset that needs a shuffle, and the IDs of the
    chunks (see :func:`_piece`) in that subset that are large enough to skip the shuffle anyway.
    """
    tagged_df = df.select(
        table.partition_by,
        _piece(table, df).alias("_piece"),
        spark_partition_id().alias("_task"),
    )
    chunks_df = tagged_df.groupBy(table.partition_by, "_piece").agg(
        F.count("*").alias("_size"), collect_set("_task").alias("_tasks")
    )
    is_large = col("_size") >= F.size("_tasks").cast("bigint") * _ROWS_PER_EXTRA_FILE
    stats_df = chunks_df.groupBy(table.partition_by).agg(
        F.sum("_size"),
        array_distinct(flatten(collect_set("_tasks"))),
        collect_list(when(is_large, col("_piece"))),
    )
    stats = {str(value): metrics for value, *metrics in stats_df.collect()}
    non_empty = sorted(stats)
    active_tasks = {task for _, tasks, _ in stats.values() for task in tasks}
    if 2 * len(active_tasks) < min(
        df.sparkSession.sparkContext.defaultParallelism, len(non_empty)
    ):
        return non_empty, non_empty, []
    to_shuffle = {
        value: large_chunks
        for value, (size, tasks, large_chunks) in stats.items()
        if len(tasks) > 1 + size // _ROWS_PER_EXTRA_FILE
    }
    return (
        non_empty,
        sorted(to_shuffle),
        sorted(chunk for large_chunks in to_shuffle.values() for chunk in large_chunks),
    )


def _piece(table: Table, df: DataFrame) -> Column:
    """Return a chunk ID for each (partition, source file) pair. Unlike a task ID, it is stable across scans."""
    metadata = get_file_metadata(df)
    return xxhash64(
        table.partition_by, lit("") if metadata is None else metadata["file_name"]
    )


def _rebalance(
    table: Table,
    df: DataFrame,
    non_empty: list[str],
    to_shuffle: list[str],
    large_chunks: list[int],
) -> DataFrame:
    if not to_shuffle:
        return df
    if to_shuffle == non_empty and not large_chunks:
        return df.hint("rebalance", table.partition_by)
    needs_shuffle = coalesce(partition_filter(table, to_shuffle), lit(True))
    if large_chunks:
        needs_shuffle = ~_piece(table, df).isin(large_chunks) & needs_shuffle
    return df.where(~needs_shuffle).unionByName(
        df.where(needs_shuffle).hint("rebalance", table.partition_by)
    )


def _configure_for_many_partitions(spark: SparkSession) -> None:
    """Tune the Spark defaults that perform poorly on tables with daily partitions."""
    # Run partition discovery with one task per core instead of one task per directory.
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    set_unless_configured(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_tasks),
    )
    # Small writes are dominated by per-file overhead rather than data size, so they should still use every core.
    set_unless_configured(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k"
    )
    # Rows written without a shuffle are sorted in the scan task, where they take many times their on-disk size.
    set_unless_configured(spark, "spark.sql.files.maxPartitionBytes", "32m")
    set_unless_configured(spark, "spark.sql.files.openCostInBytes", "512k")


class Warehouse:
    """Reads and writes the tables under a root directory. Each table supports one writer at a time.

    Parquet directories are not transactional, so new data is persisted before any visible data is modified:

    * An unpartitioned table alternates between two directories, ``a`` and ``b``. A single write overwrites
      the older one, which is then published by assigning it the higher version number.
    * A change to a partitioned table is staged in ``<root>/_staging`` and recorded in ``<root>/_state``
      before any partition is overwritten. If the job fails in between, :meth:`read` serves the
      staged rows and the restarted job completes the overwrite.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        _configure_for_many_partitions(spark)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the table's current data directory."""
        return (
            self._home(table) if table.partition_by else max(self._versions(table))[1]
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table can be read."""
        if not table.partition_by:
            return max(self._versions(table))[0] > 0
        if Location(self.spark, f"{self.path(table)}/_SUCCESS").exists():
            return True
        pending = self._pending(table)
        return bool(pending) and pending["partitions"] is None

    def read(self, table: Table, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the table, including any load timestamp. If ``partitions`` is given, only those are listed and read."""
        self._require(table)
        requested = None if partitions is None else set(map(str, partitions))
        pending = self._pending(table)
        if not pending:
            return self._scan(table, self.path(table), requested)
        df = self._scan(table, f"{self.root}/{pending['staged']}")
        if pending["partitions"] is not None:
            is_unchanged = ~partition_filter(table, pending["partitions"])
            df = (
                self._scan(table, self.path(table), requested)
                .where(is_unchanged)
                .unionByName(df)
            )
        return df if requested is None else df.where(partition_filter(table, requested))

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read several tables into the mapping that the audits expect."""
        return {table: self.read(table) for table in tables}

    def read_or_empty(
        self, table: Table, partitions: Iterable[Any] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table, partitions) if self.exists(table) else self._no_rows(table)
        )

    def partitions(self, table: Table) -> set[str]:
        """Return the values, as strings, of the partitions that may contain rows, without listing their files."""
        self._require(table)
        prefix = f"{table.partition_by}="
        names = Location(self.spark, self.path(table)).names()
        existing = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return existing.union(self._pending(table).get("filled", ()))

    def schema_on_disk(self, path: str) -> StructType:
        """Return the merged schema of all files under ``path``, which is empty for a partitioned table with no rows."""
        try:
            return self.spark.read.option("mergeSchema", "true").parquet(path).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()

    def register_views(self) -> None:
        """Register the current state of the twelve core tables as temp views with the same names."""
        for table in CORE_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def write(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Atomically overwrite the table. ``df`` may read from the table, and a failed write leaves it unchanged.

        Set ``gathered`` to skip the shuffle when each partition's rows are already co-located in a few tasks.
        """
        df = self._conform(table, df)
        if not table.partition_by:
            (_, older_path), (latest_version, _) = sorted(self._versions(table))
            self._save(table, df, "overwrite", older_path)
            Location(self.spark, f"{older_path}/_version").write_bytes(
                json.dumps({"number": latest_version + 1}).encode()
            )
        elif self.exists(table):
            self._stage(table, df, None)
        else:
            self._save(table, df, "overwrite", self.path(table), gathered=gathered)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        if not self.exists(table):
            self.write(table, df)
            return
        self.finish_pending(table)
        self._save(table, self._conform(table, df), "append", self.path(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Any],
        files: Mapping[Any, int] | None = None,
    ) -> None:
        """Atomically overwrite selected partitions. ``df`` may read from the table.

        All ``partitions`` are overwritten, even if ``df`` has no rows for them, as is every other partition
        present in ``df``. The rest are left untouched. ``files`` sets the maximum file count per partition.
        """
        if self.exists(table):
            files = {str(value): count for value, count in (files or {}).items()}
            self._stage(
                table, self._conform(table, df), set(map(str, partitions)), files
            )
        else:
            self.write(table, df)

    def overwrite_earlier_version(self, table: Table) -> None:
        """Copy an unpartitioned table over its previous version to purge deleted data from disk."""
        self.write(table, self.read(table))

    def earlier_version(self, table: Table) -> DataFrame:
        """Read an unpartitioned table's previous version, or whatever an interrupted write left in its place."""
        _, older_path = min(self._versions(table))
        return (
            self._scan(table, older_path)
            if Location(self.spark, older_path).exists()
            else self._no_rows(table)
        )

    def staging_folder(self, table: Table) -> ScratchFolder:
        """Return a new staging directory for the table. Raw data is staged inside the raw layer."""
        layer = "/raw" if table.layer == "raw" else ""
        return ScratchFolder(self.spark, table.name, f"{self.root}{layer}/_staging")

    def abandoned_staging(self) -> list[str]:
        """List the orphaned staging directories left by killed jobs. They must be deleted manually."""
        staging = Location(self.spark, f"{self.root}/_staging")
        referenced = {
            self.state(f"pending_{name.rpartition('-')[0]}").get("staged")
            for name in staging.names()
        }
        return [
            f"{staging.path}/{name}"
            for name in staging.names()
            if f"_staging/{name}" not in referenced
        ]

    def finish_pending(self, table: Table) -> None:
        """Apply the table's pending staged change, if any. This is idempotent.

        Writes call this automatically. A restarted job that may have nothing left to write must call it explicitly.
        """
        pending = self._pending(table)
        if not pending:
            return
        staged_df = self._scan(table, f"{self.root}/{pending['staged']}")
        path = self.path(table)
        to_shuffle = (
            [] if pending["files"] else pending.get("scattered", pending["filled"])
        )
        df = _rebalance(
            table, staged_df, pending["filled"], to_shuffle, pending.get("large", [])
        )
        if pending["partitions"] is None:
            self._save(table, df, "overwrite", path, gathered=True)
        else:
            self._save(
                table, df, "overwrite", path, "dynamic", pending["files"], gathered=True
            )
            # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
            empty_df = staged_df.drop(table.partition_by).limit(0)
            for value in set(pending["partitions"]) - set(pending["filled"]):
                partition_dir = Location(
                    self.spark, f"{path}/{table.partition_by}={value}"
                )
                if partition_dir.exists():
                    empty_df.write.mode("overwrite").parquet(partition_dir.path)
        self._set_pending(table, {})

    def state(self, name: str) -> dict[str, Any]:
        """Read a job's saved state. A file truncated by a crash is treated as empty, so the work is redone."""
        return self._read_note(f"{self.root}/_state/{name}.json")

    def save_state(self, name: str, state: dict[str, Any]) -> None:
        """Overwrite a job's saved state."""
        Location(self.spark, f"{self.root}/_state/{name}.json").write_bytes(
            json.dumps(state).encode()
        )

    def _stage(
        self,
        table: Table,
        df: DataFrame,
        requested: set[str] | None,
        files: dict | None = None,
    ) -> None:
        staging_dir = self.staging_folder(table)
        try:
            df.write.parquet(staging_dir.path, compression=self._codec())
        except Exception:
            staging_dir.discard()
            raise
        non_empty, to_shuffle, large_chunks = _analyze_partition_layout(
            table, self._scan(table, staging_dir.path)
        )
        partitions = None if requested is None else sorted(requested.union(non_empty))
        self.finish_pending(table)
        relative_path = staging_dir.path.removeprefix(f"{self.root}/")
        layout = {
            "filled": non_empty,
            "scattered": to_shuffle,
            "large": large_chunks,
            "files": files,
        }
        self._set_pending(
            table, {"staged": relative_path, "partitions": partitions, **layout}
        )
        self.finish_pending(table)
        staging_dir.discard()

    def _require(self, table: Table) -> None:
        if not self.exists(table):
            raise MissingTableError(
                f"{self._home(table)} has not been written completely."
            )

    def _codec(self) -> str:
        """Return the session's codec if set, otherwise zstd. Spark's default does not compress hex-encoded hashes."""
        return (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _versions(self, table: Table) -> list[tuple[int, str]]:
        """Return (version, path) for both directories of an unpartitioned table. Version 0 means unpublished."""
        paths = (f"{self._home(table)}/{name}" for name in "ab")
        return [
            (self._read_note(f"{path}/_version").get("number", 0), path)
            for path in paths
        ]

    def _read_note(self, path: str) -> dict[str, Any]:
        json_file = Location(self.spark, path)
        try:
            return json.loads(json_file.read_bytes()) if json_file.exists() else {}
        except json.JSONDecodeError:
            return {}

    def _pending(self, table: Table) -> dict[str, Any]:
        return self.state(f"pending_{table.name}") if table.partition_by else {}

    def _set_pending(self, table: Table, change: dict[str, Any]) -> None:
        self.save_state(f"pending_{table.name}", change)

    def _scan(
        self, table: Table, path: str, partitions: set[str] | None = None
    ) -> DataFrame:
        columns, paths = table.stored_columns, [path]
        if partitions is not None:
            parent = Location(self.spark, path)
            names = sorted(f"{table.partition_by}={value}" for value in partitions)
            paths = [f"{path}/{name}" for name in names if parent.holds(name)]
        if not paths:
            return self._no_rows(table)
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", path)
            .parquet(*paths)
            .selectExpr(*columns)
        )

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in table.stored_columns.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        check_schema(table.name, df.schema, table.stored_columns)
        df = df.selectExpr(*table.stored_columns)
        if table.layer != "raw" and (forbidden := find_forbidden_columns(df.schema)):
            raise SchemaError(
                f"{table.name}: {', '.join(forbidden)} must not leave the raw layer"
            )
        return df

    def _save(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        path: str,
        partition_mode: str = "static",
        files: Mapping[str, int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Write a small number of sorted files. Rebalancing splits skewed partitions and coalesces small ones."""
        partition_cols = [table.partition_by] if table.partition_by else []
        if files:
            file_counts = map_from_arrays(lit(list(files)), lit(list(files.values())))
            file_bucket = pmod(
                xxhash64(*table.grain),
                file_counts[col(table.partition_by).cast("string")],
            )
            df = df.repartition(*partition_cols, file_bucket)
        elif partition_cols and not gathered:
            df = df.hint("rebalance", *partition_cols)
        if table.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *table.cluster_by)
        options = {
            "compression": self._codec(),
            "partitionOverwriteMode": partition_mode,
            # Always write _SUCCESS, regardless of cluster config: it distinguishes complete tables from partial ones.
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            # By default all writes to a path share one temporary directory, so an append would also commit
            # any files left there by a killed write.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
        }
        df.write.mode(mode).options(**options).parquet(
            path, partitionBy=partition_cols or None
        )
