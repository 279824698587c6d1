"""Warehouse tables stored as plain Parquet directories with atomic commits.

Tables are stored in ``<location>/<layer>/<table>/v<number>/part=<name>/``. Every write goes to a
hidden temporary directory and is committed by rename: as a new partition for an append, or as the
next version for an overwrite. Updates write the changed rows next to the version, in
``v<number>-updates/update_no=<n>/``, and are merged on read, keeping the latest row per ID.
Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from orderloom.functions.sql import (
    literal,
    aliased_columns,
    parquet_table_ref,
    struct_of,
)
from orderloom.operators.keys import Outcomes, number_inserts
from orderloom.schema import CORE_ORDER, CORE_ORDER_LINE, Field, Table
from orderloom.session import build_file_stream_reader
from orderloom.sources.export import Export, conform_to_schema
from orderloom.sources.filesystem import FileSystem, Revisions
from orderloom.sources.scratch import create_scratch_folder
from orderloom.warehouse.turns import get_current_lock, take_turn

PART = Field("part", "string")

_UPDATE_NO = Field("update_no", "int")


def empty_table_sql(table: Table) -> str:
    """Build a query that returns an empty result with the table's schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return f"SELECT {null_columns} LIMIT 0"


def _merge_on_read_sql(table: Table, base_ref: str, updates_ref: str) -> str:
    columns = ", ".join(table.columns)
    key = table.id_column
    return f"""
        SELECT {columns} FROM {base_ref} ANTI JOIN {updates_ref} USING ({key})
        UNION ALL
        SELECT state.* FROM (
            SELECT max_by({struct_of(table.columns)}, update_no) AS state
            FROM {updates_ref} GROUP BY {key})"""


class Warehouse:
    """Tables stored under one root path, whose last segment prefixes the catalog namespaces."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualified(location)

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog namespace, e.g. ``erp_core`` for a warehouse at ``/data/erp``."""
        prefix = re.sub(r"\W", "_", self.location.rsplit("/", 1)[-1], flags=re.ASCII)
        return f"{prefix}_{layer}".lower()

    def owns_namespace(self, layer: str) -> bool:
        """Return whether the layer's namespace exists in the catalog and points to this location."""
        catalog = self.spark.catalog
        namespace = self.namespace(layer)
        return (
            catalog.databaseExists(namespace)
            and catalog.getDatabase(namespace).locationUri == f"{self.location}/{layer}"
        )

    def folder_of(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        return self._version_folder(table, self._version(table))

    def parts(self, table: Table) -> list[str]:
        """List the names of the table's stored partitions."""
        partition_dirs = self.files.names_in(self.folder_of(table), "part=")
        return [dir_name.removeprefix("part=") for dir_name in partition_dirs]

    def update_count(self, table: Table) -> int:
        """Return the number of updates that readers must merge until the next overwrite."""
        return self.files.last_number(
            partial(self._update_folder, self.folder_of(table))
        )

    def is_written(self, table: Table) -> bool:
        """Return whether the table may contain rows, without running a Spark job."""
        return self.files.has_entries(self.folder_of(table))

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the result."""
        version_dir = self.folder_of(table)
        base_df = self._before_updates(table)
        updates_dir = f"{version_dir}-updates"
        if not self.files.has_entries(updates_dir):
            return base_df
        if self.folder_of(table) != version_dir:
            # Retry after a concurrent overwrite, as these updates may predate the base rows.
            return self.read(table)
        updates_df = self.spark.read.schema(table.extended(_UPDATE_NO).ddl).parquet(
            updates_dir
        )
        return self.spark.sql(
            _merge_on_read_sql(table, "{rows}", "{states}"),
            rows=base_df,
            states=updates_df,
        )

    def _before_updates(self, table: Table) -> DataFrame:
        return self.read_with_parts(table).drop(PART.name)

    def read_with_parts(self, table: Table) -> DataFrame:
        """Read the base rows with their ``part`` partition column, without merging updates."""
        partitioned_table = table.extended(PART)

        def read_partitions(path: str) -> DataFrame:
            if not self.files.has_entries(path):
                return self.spark.sql(empty_table_sql(partitioned_table))
            return self.spark.read.schema(partitioned_table.ddl).parquet(path)

        df = read_partitions(self.folder_of(table))
        pending_dir = self._revisions(table).pending
        pending_partitions = [
            name.removeprefix("part=")
            for name in self.files.names_in(pending_dir, "part=")
        ]
        return (
            df.where(~df.part.isin(pending_partitions)).union(
                read_partitions(pending_dir)
            )
            if pending_partitions
            else df
        )

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        if (
            self._version(table)
            or self.update_count(table)
            or self._revisions(table).include()
        ):
            raise ValueError(
                f"{table.name} has been rewritten, which a stream cannot follow"
            )
        version_dir = self.folder_of(table)
        self.files.make_folder(version_dir)
        return build_file_stream_reader(self.spark, table.ddl).parquet(
            version_dir, recursiveFileLookup=True
        )

    def highest_id(self, table: Table) -> int:
        """Return the highest ID stored in the table or referenced by another table, at least 0.

        Higher IDs cannot collide with an orphaned foreign key. Writes maintain this high-water
        mark, so no table scan is needed.
        """
        return self._highest_note(table)[0]

    def assign_ids(
        self, table: Table, df: DataFrame, order_by: Sequence[str] = ()
    ) -> Outcomes:
        """Assign the table's next surrogate keys to rows whose ``outcome`` is ``inserted``."""
        return number_inserts(
            df, table.id_column, lambda: self.highest_id(table), order_by
        )

    def turn(self, table: Table = CORE_ORDER) -> AbstractContextManager[None]:
        """Wait for the table's exclusive write lock and hold it for the duration of the block.

        Staging tables, orders and lines share the load lock, which a load holds throughout. Every
        other table has its own lock, held only for the step that modifies it and never acquired
        before the load lock.
        """
        return take_turn(self.files, self._queue(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append the rows as one new partition, filling missing columns with their defaults."""
        temp_dir = self._draft_folder(table)
        is_first_write = not Warehouse.is_written(self, table)
        self._write(table, conform_to_schema(df, table), temp_dir)
        self.files.rename(temp_dir, f"{self.folder_of(table)}/part={uuid.uuid4().hex}")
        self._tell_catalog(table, has_moved=is_first_write)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        temp_dir = self._draft_folder(table)
        next_version_dir = self._version_folder(table, self._version(table) + 1)
        self._write(
            table, conform_to_schema(df, table), f"{temp_dir}/part={uuid.uuid4().hex}"
        )
        self.files.rename(temp_dir, next_version_dir)
        self._tell_catalog(table, has_moved=True)

    def update(self, table: Table, df: DataFrame) -> None:
        """Upsert complete rows by ID without rewriting any other rows."""
        temp_dir = self._draft_folder(table)
        update_no = self.update_count(table) + 1
        self._write(table, conform_to_schema(df, table), temp_dir)
        self.files.rename(
            temp_dir, self._update_folder(self.folder_of(table), update_no)
        )
        self._tell_catalog(table, has_moved=update_no == 1)

    def replace_parts(
        self,
        table: Table,
        df: DataFrame,
        label: str | None = None,
        emptied: Collection[str] = (),
    ) -> None:
        """Overwrite or add only the partitions named in the ``part`` column of ``df``.

        Partitions listed in ``emptied`` are overwritten even if ``df`` has no rows for them. The
        commit is atomic: after a crash, readers see either all old partitions or all new ones.
        """
        temp_dir = self._draft_folder(table)
        partitioned_df = conform_to_schema(df, table.extended(PART)).hint(
            "rebalance", PART.name
        )
        self._write(table, partitioned_df, f"{temp_dir}/new", partition_by=PART.name)
        for partition in emptied:
            self.files.make_folder(f"{temp_dir}/new/part={partition}")
        self._revisions(table).commit(temp_dir, label or uuid.uuid4().hex)

    def finish_write(self, table: Table, label: str) -> bool:
        """Complete any pending partition overwrite and return whether ``label`` was committed.

        To stay idempotent, a job that may be replayed calls this before reading the table to
        prepare the same write.
        """
        revisions = self._revisions(table)
        revisions.finish()
        return revisions.include(label)

    def register(self, table: Table) -> None:
        """Register the table in the catalog, or point its entry at the current directories.

        Sessions cache the file listing of an external table, so core tables are registered as
        views over their directories, which are listed again on every read.
        """
        qualified_name = f"{self.namespace(table.layer)}.{table.name}"
        registered_source = None
        while (source := self._source(table)) != registered_source:
            if table.layer == "core":
                ddl_command = (
                    "ALTER"
                    if self.spark.catalog.tableExists(qualified_name)
                    else "CREATE OR REPLACE"
                )
                self.spark.sql(f"{ddl_command} VIEW {qualified_name} AS {source}")
            elif self.spark.catalog.tableExists(qualified_name):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {literal(source)}"
                )
            else:
                self.files.make_folder(source)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.ddl}) USING parquet "
                    f"OPTIONS (recursiveFileLookup true) LOCATION {literal(source)}"
                )
            registered_source = source

    def _source(self, table: Table) -> str:
        version_dir = self.folder_of(table)
        if table.layer != "core":
            return version_dir
        if not self.files.has_entries(version_dir):
            return empty_table_sql(table)
        if self.update_count(table):
            return _merge_on_read_sql(
                table,
                parquet_table_ref(version_dir),
                parquet_table_ref(f"{version_dir}-updates"),
            )
        return (
            f"SELECT {', '.join(table.columns)} FROM {parquet_table_ref(version_dir)}"
        )

    def _tell_catalog(self, table: Table, has_moved: bool) -> None:
        qualified_name = f"{self.namespace(table.layer)}.{table.name}"
        is_stale = has_moved or table.layer != "core"
        if (
            is_stale
            and self.owns_namespace(table.layer)
            and self.spark.catalog.tableExists(qualified_name)
        ):
            self.register(table.declared)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        temp_dir: str,
        partition_by: str | None = None,
    ) -> None:
        """Write to ``temp_dir`` and update the ID high-water marks before the rows are visible."""
        observation = Observation()
        max_id_exprs = aliased_columns(
            **{column: f"coalesce(max({column}), 0)" for column in table.id_owners}
        )
        observed_df = df.observe(observation, *max_id_exprs) if max_id_exprs else df
        observed_df.write.parquet(temp_dir, partitionBy=partition_by)
        if lock := get_current_lock(self._queue(table)):
            lock.confirm()
        for column, owner in table.id_owners.items():
            self._note_id(owner, observation.get[column])

    def _home(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def _queue(self, table: Table) -> str:
        uses_load_lock = table.layer == "stg" or table.name in (
            CORE_ORDER.name,
            CORE_ORDER_LINE.name,
        )
        return f"{self.location}/_turns/{'loads' if uses_load_lock else table.name}"

    def _note_id(self, table: Table, max_id: int) -> None:
        """Raise the ID high-water mark, which is stored in a marker file's name.

        The mark never decreases. A writer that loses the rename race creates another marker.
        """
        high_water_mark, marker_path = self._highest_note(table)
        if max_id <= high_water_mark:
            return
        new_marker_path = f"{self._home(table)}/_ids/{max_id}-{uuid.uuid4().hex}"
        if marker_path:
            with suppress(OSError):
                self.files.rename(marker_path, new_marker_path)
        self.files.claim(new_marker_path)

    def _highest_note(self, table: Table) -> tuple[int, str | None]:
        marker_dir = f"{self._home(table)}/_ids"
        marker_names = self.files.names_in(marker_dir)
        return max(
            ((int(n.partition("-")[0]), f"{marker_dir}/{n}") for n in marker_names),
            default=(0, None),
        )

    def _version(self, table: Table) -> int:
        """Return the latest version. Old versions may be expired if their empty directories remain."""
        return self.files.last_number(partial(self._version_folder, table))

    def _version_folder(self, table: Table, version: int) -> str:
        return f"{self._home(table)}/v{version:08d}"

    @staticmethod
    def _update_folder(version_dir: str, update_no: int) -> str:
        return f"{version_dir}-updates/{_UPDATE_NO.name}={update_no}"

    def _draft_folder(self, table: Table) -> str:
        lock = get_current_lock(self._queue(table))
        return f"{lock.drafts if lock else self._home(table)}/_draft-{uuid.uuid4().hex}"

    def _revisions(self, table: Table) -> Revisions:
        return Revisions(
            self.files, self.folder_of(table), f"{self._home(table)}/_revisions"
        )


class TrialWarehouse(Warehouse):
    """A scratch warehouse that overlays selected source tables without copying them.

    Jobs run exactly as on a real warehouse but never modify the source. Reads combine the source's
    rows with this warehouse's writes until the table is overwritten here.
    """

    def __init__(self, source: Tables, tables: Collection[Table] = ()):
        super().__init__(source.spark, create_scratch_folder(source.spark, "trial"))
        self.source = source
        self._inherited = {table.name: table for table in tables}
        self._source_ids: dict[str, int] = {}

    def is_written(self, table: Table) -> bool:
        return self._inherits(table) or super().is_written(table)

    def _before_updates(self, table: Table) -> DataFrame:
        if not self._inherits(table):
            return super()._before_updates(table)
        source_df = self.source.read(table)
        return (
            source_df.union(super()._before_updates(table))
            if super().is_written(table)
            else source_df
        )

    def highest_id(self, table: Table) -> int:
        """Return the ID high-water mark, including source tables, which are scanned for it once."""
        if table.name not in self._source_ids:
            self._source_ids[table.name] = self._highest_source_id(table)
        return max(self._source_ids[table.name], super().highest_id(table))

    def _highest_source_id(self, table: Table) -> int:
        id_dfs = []
        for source_table in self._inherited.values():
            id_columns = [
                name
                for name, owner in source_table.id_owners.items()
                if owner.name == table.name
            ]
            if id_columns:
                max_id_expr = f"greatest(0L, {', '.join(id_columns)}) AS id"
                id_dfs.append(self.source.read(source_table).selectExpr(max_id_expr))
        if not id_dfs:
            return 0
        return (
            reduce(DataFrame.union, id_dfs)
            .selectExpr("coalesce(max(id), 0)")
            .first()[0]
        )

    def _inherits(self, table: Table) -> bool:
        return table.name in self._inherited and self._version(table) == 0


Tables = Export | Warehouse


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a location as either a warehouse or a directory of exported Parquet tables."""
    files = FileSystem(spark, location)
    is_warehouse = any(
        files.exists(f"{location}/{layer}") for layer in ("core", "stg", "inbox")
    )
    return Warehouse(spark, location) if is_warehouse else Export(spark, location)


def open_trial(spark: SparkSession, location: str, *tables: Table) -> TrialWarehouse:
    """Create a trial warehouse containing only the given tables from ``location``."""
    return TrialWarehouse(open_tables(spark, location), tables)
