"""Reading the source tables and publishing results.

Sources are addressed by name.  A caller binds each name to a location: a
folder holding ``<name>.parquet`` files or directories, an explicit mapping of
name to path, or a catalog table name.  Every source is cast to its declared
schema on read, and a missing column fails the load.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.schemas import SOURCE_SCHEMAS
from visitwise.sources.snapshots import write_version


class SchemaError(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of source ``name`` in order, cast to their declared types.

    Casts run under the session's ANSI mode, so a value that cannot be cast
    fails the job rather than becoming null.
    """
    schema = SOURCE_SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaError(f"source {name!r} lacks declared columns {missing}")
    types = dict((f.name.lower(), f.dataType) for f in df.schema.fields)
    cols = []
    for f in schema.fields:
        col = F.col(f"`{present[f.name.lower()]}`")
        if types[f.name.lower()] != f.dataType:
            col = col.cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def source_location(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def _is_table(location: str) -> bool:
    return "/" not in location and not location.endswith(".parquet")


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source from a parquet path, or from the catalog when ``location`` is a table name."""
    df = spark.table(location) if _is_table(location) else spark.read.parquet(location)
    return conform(df, name)


class Sources:
    """The source tables of one run, each conformed to its declared schema.

    Built from DataFrames (``Sources(appointment=df, ...)``) or from a loader
    called with a source name; a loaded source is read, validated and cast
    the first time a job touches it, so a job reads only the tables it uses.
    A source that is not bound reads as ``None``.
    """

    def __init__(self, loader: Callable[[str], DataFrame | None] | None = None, **frames: DataFrame | None):
        unknown = set(frames) - set(SOURCE_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown sources {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame | None:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name) if self._loader else None
        return self._frames[name]

    def with_appointment(self, appointment: DataFrame) -> "Sources":
        """The same sources with ``appointment`` replaced."""
        return Sources(self._loader, **{**self._frames, "appointment": appointment})


def load_sources(
    spark: SparkSession,
    locations: str | Mapping[str, str],
    names: tuple[str, ...] | None = None,
) -> Sources:
    """Bind the named sources to their locations; each is read on first use.

    ``locations`` is either a folder holding ``<name>.parquet`` for every
    source, or a mapping from source name to a path or catalog table.  A
    source that a mapping leaves out reads as ``None``; one missing from a
    folder fails the job that uses it.
    """
    wanted = set(names or SOURCE_SCHEMAS)

    def load(name: str) -> DataFrame | None:
        if name not in wanted:
            return None
        if isinstance(locations, str):
            loc = source_location(locations, name)
        elif name in locations:
            loc = locations[name]
        else:
            return None
        return read_source(spark, loc, name)

    return Sources(load)


def source_statement(spark: SparkSession, locations: str | Mapping[str, str] | Sources, name: str) -> str:
    """A query for source ``name`` with its declared columns and types, for use in a view's text."""
    if isinstance(locations, Sources):
        relation = f"{name}_{uuid.uuid4().hex}"
        getattr(locations, name).createOrReplaceTempView(relation)
    else:
        location = source_location(locations, name) if isinstance(locations, str) else locations[name]
        read_source(spark, location, name)
        relation = location if _is_table(location) else "parquet.`{}`".format(location.replace("`", "``"))
    columns = (f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in SOURCE_SCHEMAS[name].fields)
    return f"SELECT {', '.join(columns)} FROM {relation}"


def publish_view(spark: SparkSession, statement: str, name: str) -> DataFrame:
    """Expose a query as a session view.

    Spark keeps the view's text and plans it anew on every read, so files added
    to a source folder since are read too.  A view made from a DataFrame would
    keep the files it was made with.  A catalog table needs ``REFRESH TABLE`` first.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")
    return spark.table(name)


def publish_table(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the newest version of a parquet folder or of a catalog table.

    The rows are written beside earlier versions and only count once Spark has
    committed them, so a replacement that fails leaves the old contents
    readable.  A folder is read with :func:`snapshots.read_latest`; a catalog
    table is pointed to the new version.  Returns the stored rows.
    """
    spark = df.sparkSession
    if "/" in target:
        return spark.read.parquet(write_version(df, target, partition_by=partition_by))
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = write_version(df, f"{warehouse}/_versions/{target}", partition_by=partition_by)
    if not spark.catalog.tableExists(target):
        spark.catalog.createTable(target, path=path, source="parquet")
        return spark.table(target)
    old, new = ({f.name: f.dataType for f in t.schema} for t in (spark.table(target), spark.read.parquet(path)))
    if old != new:
        raise SchemaError(f"table {target!r} has other columns; drop it before storing these")
    spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
    spark.catalog.refreshTable(target)
    return spark.table(target)


def shared_state_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables, shared by every executor.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a ``_state`` folder under the warehouse is used, which
    is shared storage wherever the warehouse is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse, "_state")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared state folder for one run."""
    return os.path.join(shared_state_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
