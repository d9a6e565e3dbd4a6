"""Catalog tables for targets, staging and the ledger, with crash-safe writes.

Tables are external Parquet tables in one catalog database whose files live
under a root folder on shared storage.  Writes never overwrite data that a
reader of the current state may still need:

* ``append``            adds rows.  To a table partitioned by write (``BY_WRITE``, or by
                        further columns) they appear with one catalog update, all or
                        none; to any other, file by file as Spark commits them.
* ``replace``           writes the next state to a new version folder, then
                        points the table at it with one catalog update
                        (``ALTER TABLE ... SET LOCATION``).  A stop midway
                        leaves the old state readable; older versions stay on
                        storage for recovery.
* ``replace_partitions`` adds the new rows as partitions of their own, then
                        takes the ones they replace out of the catalog.
* ``drop_partitions``   removes partitions from the table (catalog metadata);
                        their files are left where they are.

The library never deletes files itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(value) -> str:
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _unescape(text: str) -> str:
    """Undo the path escaping of partition values (``%XX``)."""
    from urllib.parse import unquote
    return unquote(text)


# Last partition column of every partitioned table: names the write that added the rows.
ARRIVAL = "_arrival"
# For tables that are added to and have no partitions of their own: each write is one.
BY_WRITE = (ARRIVAL,)


class TableStore:
    """Named tables of one catalog database rooted at a shared folder.

    Every write to a partitioned table adds partitions of its own, told apart by
    a hidden column.  A partition that was dropped therefore never shows its old
    files again, and rows that arrive while a reader works stay apart from those
    it has read.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"feedload_{uuid.uuid4().hex[:10]}"
        self._partitioning: dict[str, list[str]] = {}
        # The database folder lives beside its tables in the shared root, not in
        # the driver's working directory.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION {_quote(self.root + '/_database')}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _new_location(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"

    def create(self, table: str, schema_ddl: str, partition_by: Sequence[str] = (),
               replace: bool = False, comments: Mapping[str, str] | None = None) -> None:
        """Create an empty table if absent (or, with ``replace``, start it anew).

        Replacing drops the catalog entry only; the old files stay on storage.
        """
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self._partitioning.pop(table, None)
        if self.exists(table):
            return
        cols = schema_ddl
        if comments:
            parts = []
            for piece in schema_ddl.split(", "):
                col = piece.split(" ", 1)[0].strip("`")
                note = comments.get(col)
                parts.append(piece + (f" COMMENT {_quote(note)}" if note else ""))
            cols = ", ".join(parts)
        location = f"{self.root}/{table}/base" if partition_by else self._new_location(table)
        if partition_by:
            cols += f", `{ARRIVAL}` string"
        keys = [*(c for c in partition_by if c != ARRIVAL), ARRIVAL]
        partitioned = (f" PARTITIONED BY ({', '.join(f'`{c}`' for c in keys)})"
                       if partition_by else "")
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({cols}) USING parquet{partitioned} "
                       f"LOCATION {_quote(location)}")

    def create_like(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with a query's schema, if absent."""
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.create(table, ddl, partition_by)

    def read(self, table: str, arrivals: Iterable[str] | None = None) -> DataFrame:
        """A table's rows, or those that some writes added.

        Partition texts are never null; Spark stores an empty one as null, which
        is read back as empty.
        """
        df = self.spark.table(self.name(table))
        parts = self.partition_columns(table)
        if ARRIVAL not in df.columns:
            return df
        if arrivals is not None:
            df = df.filter(F.col(ARRIVAL).isin(*arrivals))
        return df.select(*[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in parts and t == "string" else F.col(c)
            for c, t in df.dtypes if c != ARRIVAL])

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def partition_columns(self, table: str) -> list[str]:
        """Partition columns of a table (looked up in the catalog once)."""
        if table not in self._partitioning:
            self._partitioning[table] = [
                c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}")
                if c.isPartition and c.name != ARRIVAL]
        return self._partitioning[table]

    def _by_write(self, table: str) -> bool:
        return ARRIVAL in self.spark.table(self.name(table)).columns

    def _ordered(self, table: str, df: DataFrame) -> DataFrame:
        """Rows in the table's column order; partitioned tables get a rebalance.

        The rebalance lets adaptive execution split a partition value that
        holds a large share of the rows over several writers and merge small
        ones, so a hot feed or slice neither stalls one task nor leaves
        thousands of tiny files.
        """
        target = self.read(table)
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in target.schema.fields])
        parts = self.partition_columns(table)
        return out.hint("rebalance", *parts) if parts else out

    def append(self, table: str, df: DataFrame, label: str = "") -> str:
        """Add rows (matched to the table's columns by name); returns the name of this write.

        The name starts with ``label``.
        """
        arrival, rows = label + uuid.uuid4().hex[:12], self._ordered(table, df)
        if self._by_write(table):
            rows = rows.withColumn(ARRIVAL, F.lit(arrival))
        rows.write.insertInto(self.name(table))
        return arrival

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df``, which may be computed from the table itself, the table's whole content.

        The new state is written to a fresh version folder first and then
        appears at once.  In a table partitioned by write, the old rows go right
        after the new ones have come: a reader in between sees both.
        """
        if self.partition_columns(table):
            raise ValueError(f"{table} is partitioned; use replace_partitions")
        if self._by_write(table):
            old = self.partitions(table)
            self.append(table, df)
            self.drop_partitions(table, old)
        else:
            self.publish(table, self.stage(table, df))

    def stage(self, table: str, df: DataFrame) -> str:
        """Write a candidate next state to a new version folder; return its location.

        Nothing changes for readers until ``publish``; a candidate can be
        checked first and simply never published.
        """
        location = self._new_location(table)
        self._ordered(table, df).write.mode("errorifexists").parquet(location)
        return location

    def read_staged(self, table: str, location: str) -> DataFrame:
        return self.spark.read.schema(self.read(table).schema).parquet(location)

    def publish(self, table: str, location: str) -> None:
        """Point the table at a staged version with one catalog update."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_quote(location)}")
        self.spark.catalog.refreshTable(self.name(table))

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Put ``df`` in the place of all partitions that it has rows for.

        The new rows are written first and the old partitions then leave the
        catalog, so no session setting is touched and writes to other tables may
        go on at the same time.  A reader in between sees both.  Repeating a
        stopped call completes it.
        """
        arrival, keys = self.append(table, df), self.partition_columns(table)
        listed = self.partitions(table)
        new = {tuple(p[k] for k in keys) for p in listed if p[ARRIVAL] == arrival}
        self.drop_partitions(table, [p for p in listed if p[ARRIVAL] != arrival
                                     and tuple(p[k] for k in keys) in new])

    def replace_keys(self, table: str, df: DataFrame, keys: Sequence[str], label: str) -> None:
        """Put ``df`` in the place of all rows that have one of its ``keys``.

        In a table partitioned by write, only writes that hold such a row are
        touched: their other rows go into the new write, and they leave the
        catalog after it has come (a reader in between sees both).  ``label`` names
        the new write, so repeating a stopped call completes it.  Any other table
        is written anew.
        """
        stored, staged = self.spark.table(self.name(table)), df.select(*keys).distinct()
        if not self._by_write(table):
            kept = stored.join(staged, [*keys], "left_anti")
            return self.replace(table, kept.unionByName(df.select(*kept.columns)))
        older = stored.filter(~F.col(ARRIVAL).startswith(label))
        touched = [r[0] for r in older.join(staged, [*keys], "left_semi").select(ARRIVAL)
                   .distinct().collect()]
        if not any(p[ARRIVAL].startswith(label) for p in self.partitions(table)):
            kept = older.filter(F.col(ARRIVAL).isin(*touched)).drop(ARRIVAL).join(
                staged, [*keys], "left_anti")
            self.append(table, kept.unionByName(df.select(*kept.columns)) if touched else df, label)
        self.drop_partitions(table, [{ARRIVAL: a} for a in touched])

    def location(self, table: str) -> str:
        """The folder that an unpartitioned table's current version lies in."""
        rows = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}")
        return rows.filter(F.col("col_name") == "Location").first()["data_type"]

    def partitions(self, table: str, **values) -> list[dict[str, str]]:
        """Partition values from the catalog (no data is read), optionally filtered."""
        spec = ""
        if values:
            spec = " PARTITION (" + ", ".join(f"`{k}` = {_quote(v)}"
                                              for k, v in values.items()) + ")"
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}{spec}").collect()
        out = []
        for row in rows:
            pairs = [piece.split("=", 1) for piece in row[0].split("/")]
            out.append({k: _unescape(v) for k, v in pairs})
        return out

    def drop_partitions(self, table: str, specs: Iterable[Mapping[str, object]]) -> None:
        """Remove partitions, each given as {column: value}; missing ones are ignored.

        Specs that don't name a write remove what all writes have added.
        """
        specs = list(specs)
        if specs and ARRIVAL not in specs[0]:
            keys = list(specs[0])
            wanted = {tuple(str(s[k]) for k in keys) for s in specs}
            specs = [p for p in self.partitions(table) if tuple(p[k] for k in keys) in wanted]
        for start in range(0, len(specs), 200):
            chunk = specs[start:start + 200]
            parts = ", ".join("PARTITION (" + ", ".join(f"`{k}` = {_quote(v)}"
                                                       for k, v in spec.items()) + ")"
                              for spec in chunk)
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {parts}")
        self.spark.catalog.refreshTable(self.name(table))

    def delete_where(self, table: str, predicate) -> None:
        """Delete rows where the predicate is true; rows where it is NULL stay."""
        keep = self.read(table).filter(~F.coalesce(predicate, F.lit(False)))
        self.replace(table, keep)

    def insert_rows(self, table: str, rows: Sequence[Sequence], schema: str | None = None) -> None:
        """Append literal rows under an explicit schema (or the table's), as one file: all or none."""
        ddl = schema or ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                  for f in self.read(table).schema.fields)
        self.append(table, self.spark.createDataFrame(list(rows), ddl).coalesce(1))

    def checkpoint(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result once and read it back (cuts lineage)."""
        location = self._new_location(f"_work/{label}")
        df.write.parquet(location)
        return self.spark.read.parquet(location)
