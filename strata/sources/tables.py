"""Named tables in Spark's session catalog, stored as Parquet under a root.

A name is ``catalog.schema.table`` (catalog and schema optional). It is a view
on the table's current version, an external Parquet table of its own. Readers
are never disturbed by writes:

* append adds new files (Spark's commit protocol publishes them on success);
* replace writes a complete new version and then replaces the view, so a write
  that fails or stops leaves the old table readable, whatever its layout;
* a merge into a table of key-hash buckets writes only the buckets it touches.
  The new version points to the new folders for these and to the old ones for
  all others, so all buckets change in one step;
* a small upsert can go to a change log beside the current version. The view then
  shows the newest logged row of each key and the stored rows of all other keys,
  until the table is written whole again;
* new columns are added before rows carrying them are appended, and older files
  read NULL for them.

The catalog entry of the version before last is dropped; data folders are left
to the storage's own retention rules, unless rows must not survive (``rewrite``).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_FAST_COMMIT = ("mapreduce.fileoutputcommitter.algorithm.version", "2")


@dataclass(frozen=True)
class TableName:
    catalog: str | None
    schema: str | None
    table: str

    @classmethod
    def parse(cls, name: str) -> "TableName":
        parts = name.split(".")
        if len(parts) > 3 or not all(parts):
            raise ValueError(f"bad table name {name!r}")
        parts = [None] * (3 - len(parts)) + parts
        return cls(parts[0], parts[1], parts[2])

    @classmethod
    def of(cls, catalog: str | None, schema: str | None, table: str) -> "TableName":
        return cls(catalog, schema, table)

    def __str__(self) -> str:
        return ".".join(p for p in (self.catalog, self.schema, self.table) if p)


@dataclass(frozen=True)
class StagedMerge:
    """Merged buckets that are written but not yet part of the table."""

    name: str | TableName
    rewritten: tuple[int, ...]
    folders: dict[int, str]
    rows: DataFrame
    properties: dict[str, str] = field(default_factory=dict)


class Lake:
    """Tables of one deployment: catalog entries plus Parquet folders.

    ``namespace`` prefixes the catalog databases so several lakes can share
    one session (for example, isolated runs in tests).
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "lake"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._made: dict[str, list[str]] = {}  # folders this object gave to each table

    # -- naming -----------------------------------------------------------
    def _name(self, name: str | TableName) -> TableName:
        return name if isinstance(name, TableName) else TableName.parse(name)

    def database(self, name: str | TableName) -> str:
        t = self._name(name)
        parts = [self.namespace, t.catalog, t.schema or "default"]
        return "_".join(p for p in parts if p)

    def ident(self, name: str | TableName) -> str:
        t = self._name(name)
        return f"`{self.database(t)}`.`{t.table}`"

    def new_location(self, name: str | TableName) -> str:
        t = self._name(name)
        folder = "/".join(p for p in (t.catalog, t.schema, t.table) if p)
        location = f"{self.root}/{folder}/v-{uuid.uuid4().hex[:16]}"
        self._made.setdefault(str(t), []).append(location)
        return location

    # -- catalog ----------------------------------------------------------
    def exists(self, name: str | TableName) -> bool:
        return self.spark.catalog.tableExists(self.ident(name))

    def read(self, name: str | TableName) -> DataFrame:
        """Scan a table by name."""
        return self.spark.table(self.ident(name))

    def schema(self, name: str | TableName) -> StructType:
        return self.read(name).schema

    def properties(self, name: str | TableName) -> dict[str, str]:
        """What the lake and its jobs noted on the current version."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(name)}").collect()
        return {r["key"]: r["value"] for r in rows if r["key"].startswith("strata.")}

    def _create_database(self, name: str | TableName) -> None:
        db = self.database(name)
        # Databases live under the lake root, not in a local warehouse folder.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/_databases/{db}.db'")

    def _new_version(self, name: str | TableName) -> str:
        return f"`{self.database(name)}`.`{self._name(name).table}__{uuid.uuid4().hex[:16]}`"

    def _switch(self, name: str | TableName, version: str, properties: dict[str, str], select: str | None = None) -> None:
        """Make ``version`` the table's current one, in one catalog change."""
        before = self.properties(name) if self.exists(name) else {}
        noted = {**properties, "strata.version": version}
        moved = before.get("strata.version", version) != version
        if moved:
            noted["strata.previous"] = before["strata.version"]
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in noted.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.ident(name)} TBLPROPERTIES ({listed}) AS {select or f'SELECT * FROM {version}'}")
        if "strata.log" in before and before["strata.log"] != noted.get("strata.log"):
            self.spark.sql(f"DROP TABLE IF EXISTS {before['strata.log']}")
        if moved and "strata.previous" in before:
            self.spark.sql(f"DROP TABLE IF EXISTS {before['strata.previous']}")  # external: the entry only

    def attach(self, name: str | TableName, path: str, fmt: str = "parquet") -> None:
        """Register existing files as a table without copying them."""
        self._create_database(name)
        if not self.exists(name):
            self._attach(name, path, fmt)

    def _attach(self, name: str | TableName, path: str, fmt: str = "parquet") -> None:
        version = self._new_version(name)
        self.spark.sql(f"CREATE TABLE {version} USING {fmt} LOCATION '{path}'")
        # A single file has no folder that could take more files.
        single = {"strata.single_file": "true"} if path.rstrip("/").endswith(f".{fmt}") else {}
        self._switch(name, version, single)

    def ensure(self, name: str | TableName, schema: StructType) -> bool:
        """Create an empty table if absent; True if it was created."""
        if self.exists(name):
            return False
        self._create_database(name)
        loc = self.new_location(name)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(loc)
        self.attach(name, loc)
        return True

    # -- writes -----------------------------------------------------------
    def widen(self, name: str | TableName, schema: StructType) -> list[str]:
        """Add to the table every column of ``schema`` it lacks (nullable)."""
        current = {f.name for f in self.schema(name).fields}
        added = [f for f in schema.fields if f.name not in current]
        if added:
            self.settle(name)
            properties = self.properties(name)
            version = properties["strata.version"]
            self.spark.sql(f"ALTER TABLE {version} ADD COLUMNS ({_columns(added)})")
            self._switch(name, version, properties)
        return [f.name for f in added]

    def align(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Columns of ``schema`` in its order; missing ones read NULL."""
        have = set(df.columns)
        return df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )

    def append(self, name: str | TableName, df: DataFrame, evolve: bool = True) -> None:
        """Append rows; the table is created on first use.

        With ``evolve`` the table first gains the new columns of ``df``.
        Existing files are never rewritten.
        """
        if not self.exists(name):
            self.replace(name, df)
            return
        if "strata.single_file" in self.properties(name):
            # The first append writes a new version with the old and new rows.
            self.replace(name, self.read(name).unionByName(df, allowMissingColumns=True))
            return
        self.settle(name)
        if evolve:
            self.widen(name, df.schema)
        version = self.properties(name)["strata.version"]
        self.align(df, self.spark.table(version).schema).write.mode("append").insertInto(version)
        self.spark.catalog.refreshTable(version)

    def replace(self, name: str | TableName, df: DataFrame) -> str:
        """Replace rows and schema atomically: the new version is written to a
        fresh folder, and only then does the name move to it."""
        self._create_database(name)
        loc = self.new_location(name)
        # Nothing reads the folder before the switch, so the faster task-level
        # commit is safe.
        df.write.mode("errorifexists").option(*_FAST_COMMIT).parquet(loc)
        self._attach(name, loc)
        return loc

    # -- change log ---------------------------------------------------------
    CHANGE = "_change"

    def log_upsert(self, name: str | TableName, batch: DataFrame, keys: Sequence[str], change: int) -> None:
        """Upsert one row per (non-NULL) key without reading or rewriting the
        table: readers see the row with the highest ``change`` number of a key
        instead of its stored rows. Columns go by name and have the table's types
        (see :meth:`align`); missing ones read NULL."""
        rows = batch.withColumn(self.CHANGE, F.lit(change).cast("long"))
        properties = self.properties(name)
        if "strata.log" not in properties:
            location = self.new_location(name)
            rows.write.parquet(location)
            self._show_log(name, self.schema(name), keys, location, properties)
            return
        rows.write.mode("append").parquet(properties["strata.log_location"])
        self.spark.catalog.refreshTable(properties["strata.log"])

    def _show_log(self, name: str | TableName, columns: StructType, keys: Sequence[str], location: str, properties: dict[str, str]) -> None:
        log, version = self._new_version(name), properties["strata.version"]
        change = StructField(self.CHANGE, LongType())
        self.spark.sql(f"CREATE TABLE {log} ({_columns([*columns.fields, change])}) USING parquet LOCATION '{location}'")
        names, by = ", ".join(f"`{f.name}`" for f in columns.fields), ", ".join(f"`{k}`" for k in keys)
        same = " AND ".join(f"stored.`{k}` = logged.`{k}`" for k in keys)
        newest = f"SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY `{self.CHANGE}` DESC) AS _newest FROM {log}"
        select = (
            f"SELECT {names} FROM {version} AS stored LEFT ANTI JOIN {log} AS logged ON {same} "
            f"UNION ALL SELECT {names} FROM ({newest}) WHERE _newest = 1"
        )
        self._switch(name, version, properties | {"strata.log": log, "strata.log_location": location}, select)

    def settle(self, name: str | TableName) -> None:
        """Write the table whole if it has a change log."""
        if "strata.log" in self.properties(name):
            self.replace(name, self.read(name))

    def rewrite(self, name: str | TableName, df: DataFrame) -> None:
        """Replace all rows, keep the layout, and leave no way back: earlier
        versions lose their catalog entries, and their folders are deleted if
        this object wrote them. Folders written by others stay."""
        before, spec = self.properties(name), self.bucket_spec(name)
        superseded = list(self._made.pop(str(self._name(name)), []))
        if spec:
            self.create_bucketed(name, df.drop(self.BUCKET), spec[1], spec[0])
        else:
            self.replace(name, df)
        now = self.properties(name)
        previous = now.pop("strata.previous")
        noted = {k: v for k, v in before.items() if k not in ("strata.version", "strata.previous", "strata.single_file", "strata.log", "strata.log_location")}
        self._switch(name, now["strata.version"], noted | now)
        self.spark.sql(f"DROP TABLE IF EXISTS {previous}")
        for folder in superseded:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    # -- key-hash buckets ---------------------------------------------------
    BUCKET = "_bucket"
    PIECE = "_piece"

    @staticmethod
    def bucket_of(keys, buckets: int):
        """The bucket of a row: a hash of its key columns modulo ``buckets``."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

    def dealing(self, name: str | TableName) -> dict[str, Column]:
        """Columns that tell the bucket of a row of a bucketed table, and one of
        eight pieces of it. A merge that shuffles its rows by them and keeps them
        can be written without another shuffle, in tasks smaller than a bucket."""
        buckets, keys = self.bucket_spec(name)
        piece = F.pmod(F.xxhash64(F.lit(self.PIECE), *[F.col(k) for k in keys]), F.lit(8)).cast("int")
        return {self.BUCKET: self.bucket_of(keys, buckets), self.PIECE: piece}

    def create_bucketed(self, name: str | TableName, df: DataFrame, keys: Sequence[str], buckets: int) -> None:
        """Write ``df`` as a table partitioned by key-hash bucket, so later
        merges rewrite only the buckets a batch touches."""
        self._create_database(name)
        folders = self._write_buckets(name, df, keys, buckets)
        noted = {"strata.buckets": str(buckets), "strata.bucket_keys": ",".join(keys)}
        self._publish_buckets(name, df.schema, folders, noted)

    def _write_buckets(self, name: str | TableName, df: DataFrame, keys: Sequence[str], buckets: int) -> dict[int, str]:
        """Write rows by bucket to a new place; gives each bucket's folder. Rows
        that have their bucket already (see :meth:`dealing`) need no shuffle."""
        loc = self.new_location(name)
        rows = df.drop(self.PIECE) if self.BUCKET in df.columns else df.withColumn(self.BUCKET, self.bucket_of(keys, buckets)).repartition(self.BUCKET)
        rows.write.mode("errorifexists").option(*_FAST_COMMIT).partitionBy(self.BUCKET).parquet(loc)
        return self._folders(self.spark.read.schema(rows.schema).parquet(loc))

    def _folders(self, table: DataFrame) -> dict[int, str]:
        """The folder of each bucket, from the names of the table's files."""
        folders = {unquote(file).rsplit("/", 1)[0] for file in table.inputFiles()}
        return {int(folder.rsplit("=", 1)[1]): folder for folder in folders}

    def _publish_buckets(self, name: str | TableName, schema: StructType, folders: dict[int, str], properties: dict[str, str]) -> None:
        version = self._new_version(name)
        columns = [f for f in schema.fields if f.name != self.BUCKET]
        self.spark.sql(
            f"CREATE TABLE {version} ({_columns(columns)}, `{self.BUCKET}` int) USING parquet "
            f"PARTITIONED BY (`{self.BUCKET}`) LOCATION '{self.new_location(name)}'"
        )
        if folders:
            parts = " ".join(f"PARTITION (`{self.BUCKET}` = {b}) LOCATION '{folder}'" for b, folder in sorted(folders.items()))
            self.spark.sql(f"ALTER TABLE {version} ADD {parts}")
        self._switch(name, version, properties)

    def bucket_spec(self, name: str | TableName) -> tuple[int, list[str]] | None:
        """(bucket count, key columns) of a bucketed table, else None."""
        properties = self.properties(name)
        if "strata.buckets" not in properties:
            return None
        return int(properties["strata.buckets"]), properties["strata.bucket_keys"].split(",")

    def stage_merge(
        self, name: str | TableName, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> StagedMerge:
        """Merge ``batch`` into a bucketed table without showing it yet.

        Only the buckets that hold the batch's keys are read and written:
        ``merge(stored_rows, batch)`` gives their new rows.
        """
        buckets, keys = self.bucket_spec(name)
        touched = sorted(r[0] for r in batch.select(self.bucket_of(keys, buckets)).distinct().collect())
        stored = self.read(name).filter(F.col(self.BUCKET).isin(touched)).drop(self.BUCKET)
        merged = merge(stored, batch)
        written = self._write_buckets(name, merged, keys, buckets) if touched else {}
        merged = merged.drop(self.BUCKET, self.PIECE)
        rows = self.spark.read.schema(merged.schema).parquet(*written.values()) if written else merged.limit(0)
        return StagedMerge(name, tuple(touched), written, rows)

    def publish(self, staged: StagedMerge, **noted: str) -> None:
        """Show a staged merge: all its buckets change in one step. ``noted``
        properties stay on the table until they are given anew."""
        properties = self.properties(staged.name)
        keep = {b: f for b, f in self._folders(self.read(staged.name)).items() if b not in staged.rewritten}
        properties |= {f"strata.{key}": value for key, value in noted.items()}
        self._publish_buckets(staged.name, staged.rows.schema, {**keep, **staged.folders}, properties)

    def merge_buckets(self, name: str | TableName, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Merge ``batch`` at once (see :meth:`stage_merge`); gives the number
        of buckets rewritten. Without any, the table stays as it is."""
        staged = self.stage_merge(name, batch, merge)
        if staged.rewritten:
            self.publish(staged)
        return len(staged.rewritten)

    def write(self, name: str | TableName, df: DataFrame, mode: str) -> None:
        """Write with a configured save mode."""
        if mode == "append":
            self.append(name, df)
        elif mode == "overwrite":
            self.replace(name, df)
        else:
            raise ValueError(f"unsupported write mode {mode!r}; use 'append' or 'overwrite'")


def buckets_for(rows: int, rows_per_bucket: int = 1_000_000, headroom: float = 4.0) -> int:
    """Buckets for a table expected to grow ``headroom`` times: about
    ``rows_per_bucket`` rows each, so a merge rewrites files of a useful size."""
    return max(1, math.ceil(rows * headroom / rows_per_bucket))


def _columns(fields: Sequence[StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
