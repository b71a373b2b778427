"""Warehouse tables: creation, appends with NOT NULL checks, layouts and atomic swaps.

Tables are Parquet with explicit locations, so a new session can reopen them. Each
append is one Spark write job; a required column holding NULL raises inside the write,
the job aborts and nothing is committed, leaving the table as it was. One writer per
table at a time is assumed. ``replace`` writes a new folder and then points the table at
it, which is the atomic swap Parquet tables allow. ``delete_rows`` writes only the files that
hold a deleted row again, each of which takes its old file's place at once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.schemas import TableSpec
from playmart.session import fresh_dir, fresh_name, stored, unsplit_files

NOT_NULL_MARKER = "NOT NULL violated"

LEDGER = TableSpec(
    name="load_ledger",
    schema=schemas.LOAD_LEDGER,
    required=("source_file", "loaded_at", "status"),
)

LOAD_ERRORS = TableSpec(
    name="load_errors",
    schema=schemas.struct(("source", schemas.S), ("file", schemas.S), ("line_no", schemas.L),
                          ("column_name", schemas.S), ("raw_value", schemas.S),
                          ("reason", schemas.S)),
    required=("source", "file", "reason"),
)

QUARANTINE = TableSpec(
    name="song_quarantine",
    schema=schemas.struct(("path", schemas.S), ("song_id", schemas.S), ("reason", schemas.S)),
    required=("path", "reason"),
)

SET_ASIDE = TableSpec(
    name="set_aside",
    schema=schemas.struct(("table_name", schemas.S), ("column_name", schemas.S), ("row", schemas.S)),
    required=("table_name", "column_name", "row"),
)

LOAD_AUDIT = TableSpec(
    name="load_audit",
    schema=schemas.struct(("table_name", schemas.S), ("run", schemas.I),
                          ("row_count", schemas.L)),
    required=("table_name", "run", "row_count"),
)

LEVEL_HISTORY = TableSpec(
    name="user_level_history",
    schema=schemas.struct(("user_id", schemas.L), ("level", schemas.S),
                          ("valid_from", schemas.TS), ("valid_to", schemas.TS),
                          ("is_current", schemas.T.BooleanType())),
    required=("user_id", "valid_from", "is_current"),
    key=("user_id", "valid_from"),
)

EXTRA_TABLES = {spec.name: spec for spec in (LEDGER, LOAD_ERRORS, QUARANTINE, SET_ASIDE, LOAD_AUDIT,
                                             LEVEL_HISTORY)}


# Where tables went since the warehouse was made, in order.
MOVES = "number int, table string, place string"


class NotNullViolation(RuntimeError):
    """A write stopped because a required column held NULL."""

    def __init__(self, table: str, cause: Exception):
        super().__init__(f"write to {table} stopped: {cause}")
        self.table = table


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Make a write fail on the first NULL in a required column."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(
            F.lit(f"{NOT_NULL_MARKER}: {table}.{c}"))).otherwise(F.col(c)))
    return out


class Warehouse:
    """The seven tables of a load (plus ledger, load errors, quarantine and an audit log)
    in one database whose table folders sit under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or fresh_name("playmart")
        self._generation = "g0"
        self._moved: dict[str, str] = {}
        self._moves = 0
        try:
            moves = spark.read.schema(MOVES).parquet(f"{self.root}/_locations").collect()
        except AnalysisException:
            moves = []
        for move in sorted(moves, key=lambda m: m.number):
            self._apply(move.table, move.place)

    def _apply(self, table: str, place: str) -> None:
        """``table`` now lives at ``place``; "*" starts a new folder for all tables."""
        self._moves += 1
        if table == "*":
            self._generation, self._moved = place, {}
        else:
            self._moved[table] = place

    def _record(self, places: dict[str, str]) -> None:
        """Note where tables move under the root, all in one file, so that a new session opens the
        current rows of each."""
        moves = []
        for table, place in places.items():
            self._apply(table, place)
            moves.append((self._moves, table, place))
        (self.spark.createDataFrame(moves, MOVES).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_locations"))

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """An empty warehouse in a new folder under the shared checkpoint root."""
        wh = cls(spark, fresh_dir(spark, "warehouse"))
        wh.create_tables()
        return wh

    # -------------------------------------------------------------- catalog
    def spec(self, name: str) -> TableSpec:
        return schemas.TABLES.get(name) or EXTRA_TABLES[name]

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return self._moved.get(name) or f"{self.root}/{self._generation}/{name}"

    def create_table(self, spec: TableSpec, location: str | None = None) -> None:
        layout = ""
        if spec.bucket_by:
            cols = ", ".join(spec.bucket_by)
            layout = f" CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {spec.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl()}) "
            f"USING parquet{layout} LOCATION '{location or self.location(spec.name)}'")

    def create_tables(self, names: Sequence[str] | None = None) -> None:
        """Create the tables if absent: staging, dimensions, then the fact."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.root}/_catalog'")
        specs = ([self.spec(n) for n in names] if names
                 else list(schemas.ALL_TABLES) + list(EXTRA_TABLES.values()))
        for spec in specs:
            self.create_table(spec)

    def drop_tables(self) -> None:
        """Drop the tables from the catalog, the fact before the dimensions it references.

        Their files stay where they are, and tables created later start in new folders.
        """
        for spec in list(reversed(schemas.ALL_TABLES)) + list(EXTRA_TABLES.values()):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")
        self._record({"*": f"g{uuid.uuid4().hex[:12]}"})

    def reset(self) -> None:
        """Leave empty tables: drop them and recreate them in new folders."""
        self.drop_tables()
        self.create_tables()

    def list_tables(self) -> DataFrame:
        """Names of the staging and star tables that exist; views and helper tables are left out."""
        names = [spec.name for spec in schemas.ALL_TABLES]
        return (self.spark.sql(f"SHOW TABLES IN `{self.database}`")
                    .where(~F.col("isTemporary") & F.col("tableName").isin(names))
                    .select(F.col("tableName").alias("tablename")))

    def table(self, name: str) -> DataFrame:
        """The stored table, re-listed first: streaming writes commit from a cloned
        session whose file listing this session would not see otherwise."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def sql(self, text: str) -> DataFrame:
        """Run SQL with the warehouse's database as the default for unqualified names."""
        current = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(text)
        finally:
            self.spark.catalog.setCurrentDatabase(current)

    # -------------------------------------------------------------- writes
    def _conform(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        return require_not_null(df.select(*cols), spec.required, spec.name)

    def _layout(self, spec: TableSpec, df: DataFrame, presorted: bool) -> DataFrame:
        if spec.sort_by and not spec.bucket_by and not presorted:
            return df.repartitionByRange(*spec.sort_by).sortWithinPartitions(*spec.sort_by)
        return df

    def append(self, name: str, df: DataFrame, presorted: bool = False) -> None:
        """Append rows by column name; a NULL in a required column aborts the write."""
        spec = self.spec(name)
        out = self._layout(spec, self._conform(spec, df), presorted)
        try:
            out.write.insertInto(self.qualified(name), overwrite=False)
        except Exception as exc:
            if NOT_NULL_MARKER in str(exc):
                raise NotNullViolation(name, exc) from exc
            raise

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows atomically: write a new folder, then repoint the table.

        Readers see either the old rows or the new ones, never a mix. The old folder is
        left in place for readers that still hold it.
        """
        self.publish({name: self.write_apart(name, df)})

    def write_apart(self, name: str, df: DataFrame, complete: bool = True, presorted: bool = False) -> str:
        """Write rows for a table to a new folder that ``publish`` can make the table's own.

        Unless ``complete``, rows that lack a required value are written as well. ``presorted`` rows
        are in the table's order already, as from ``assign_ids``.
        """
        spec = self.spec(name)
        rows = self._conform(spec, df) if complete else df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        out = self._layout(spec, rows, presorted)
        target = f"{self.root}/{self._generation}/{name}-{uuid.uuid4().hex[:12]}"
        writer = out.write.mode("errorifexists").format("parquet")
        if spec.bucket_by:
            staging = fresh_name(f"{name}_next")
            (writer.option("path", target)
                   .bucketBy(spec.buckets, *spec.bucket_by).sortBy(*spec.bucket_by)
                   .saveAsTable(f"`{self.database}`.`{staging}`"))
            self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{staging}`")
        else:
            writer.save(target)
        return target

    def publish(self, folders: dict[str, str]) -> None:
        """Make each table's rows those in its new folder. One committed file says so for all of them,
        so a session that opens the warehouse finds all new or none; old folders stay readable."""
        self._record(folders)
        for name, folder in folders.items():
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.qualified(name))

    def delete_rows(self, name: str, pick: Column | Callable[[DataFrame], DataFrame]) -> int:
        """Delete the rows of a table that ``pick`` selects from it; returns their number.

        ``pick`` is a condition on a row or, where that does not suffice, a function of the table. A
        condition costs no shuffle: each task reads whole files and writes what stays of them.

        Files without such a row are neither written nor read again. In the others the remaining
        rows keep their values and their order, and no copy of a deleted row stays behind. A file
        that loses all rows becomes an empty one. Each file changes at once; after a stop between
        two files, the same call deletes what is left.
        """
        place = [F.col(f"_metadata.{c}").alias(f"_{c}") for c in ("file_path", "row_index", "file_size")]
        table = self.table(name).select("*", *place)
        by_row = isinstance(pick, Column)
        gone = table.where(pick) if by_row else stored(
            pick(table).select("_file_path", "_row_index", "_file_size"), "deleted-rows")
        changed = gone.groupBy("_file_path").agg(F.count("*").alias("rows"), F.max("_file_size").alias("size")).collect()
        if not changed:
            return 0
        files = [r["_file_path"] for r in changed]
        schema = self.spec(name).schema
        numbers = self.spark.createDataFrame(list(enumerate(files)), "_number int, _file_path string")
        held = self.spark.read.schema(schema).parquet(*map(unquote, files)).select("*", *place)
        kept = (held.where(~F.coalesce(pick, F.lit(False))) if by_row
                else held.join(gone, ["_file_path", "_row_index"], "left_anti"))
        kept = kept.join(F.broadcast(numbers), "_file_path")
        folder = f"{self.root}/_rewritten/{uuid.uuid4().hex}"
        with unsplit_files(self.spark, max(r["size"] for r in changed)):
            ((kept if by_row else kept.repartition("_number")).sortWithinPartitions("_number", "_row_index")
             .select("_number", *schema.names).write.partitionBy("_number").parquet(f"{folder}/kept"))
        self.spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/empty")
        written = {int(re.search(r"/_number=(\d+)/", f)[1]): f for f in self._files(f"{folder}/kept")}
        empty, = self._files(f"{folder}/empty")
        self._take_places([(written.get(i), file) for i, file in enumerate(files)], empty)
        self.spark.catalog.refreshTable(self.qualified(name))
        return sum(r["rows"] for r in changed)

    def _files(self, folder: str) -> list[str]:
        return self.spark.read.schema("_none int").parquet(folder).inputFiles()

    def _take_places(self, moves: list[tuple[str | None, str]], empty: str) -> None:
        """Move each new file over its old one; a copy of ``empty`` stands in for a missing one."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        replacing = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        replacing[0] = hadoop.Options.Rename.OVERWRITE
        for new, old in moves:
            old = hadoop.Path(unquote(old))
            context = hadoop.FileContext.getFileContext(old.toUri(), conf)
            if new is None:
                copy = hadoop.Path(f"{unquote(empty)}-{uuid.uuid4().hex}")
                context.util().copy(hadoop.Path(unquote(empty)), copy)
                context.rename(copy, old, replacing)
            else:
                context.rename(hadoop.Path(unquote(new)), old, replacing)

    def count_rows(self, names: Sequence[str]) -> DataFrame:
        from playmart.plans.audits import table_counts

        return table_counts({n: self.table(n) for n in names})
