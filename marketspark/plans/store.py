"""A folder of tables that jobs append to and replace, safely under restarts.

A table is a Parquet dataset, ``<root>/<table>/<version>``, in folders by the columns that ``PARTITIONS`` names and
by ``batch``.  Spark's dynamic partition overwrite does the writing: a job replaces just the partitions that it has
rows for, so a batch that died part way is written again over its own remains.  Replacing a whole table writes
its next version, which counts once Spark has marked it as finished.

An append may carry the name of its batch; a batch that is finished isn't added again.

A store may start from a *seed*: a folder of ``<table>.parquet`` datasets that the store reads as the first content
of its tables but never writes to.  Seeds from before bars had an interval are read with ``bar_interval =
'unknown'``, in every job.  One writer per store is assumed.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.schemas import ALL_TABLES, BUILTIN_FACTORS
from marketspark.sources.tables import conform, empty_frame, read_dataset, table_path

_BY_MONTH = {"of_interval": "bar_interval", "month": "left(cast(ts as string), 7)"}
#: The folders of large tables: each column's name and its value for a row.
PARTITIONS = {
    "price_volume": _BY_MONTH,
    "factor_values": {"builtin": f"cast(factor_name in {tuple(BUILTIN_FACTORS)} as string)", **_BY_MONTH},
    "factor_state": {"of_interval": "bar_interval", "month": "left(cast(day as string), 7)"},
}
#: Columns that a table's files hold besides its own: the arrival of bars that a later one may still revise.
EXTRA = {"price_volume": [T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType())]}
BATCH = "batch"
#: The batch of rows that are recomputed in place.
COMPUTED = "computed"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    can reach.  Only a ``local`` session without one gets a fresh folder of
    its own, since there the driver's disk is the executors' disk.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketspark-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used where one intermediate result feeds several branches (a small
    summary and the join back to it): without it Spark would recompute the
    whole upstream plan for each branch.  The written table also cuts the
    lineage, so a lost executor does not replay the upstream stages.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/marketspark-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


class Store:
    """Tables under ``root``, optionally seeded from ``seed``.

    ``seed_names`` gives the seed's own name for a table where it differs.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, seed_names: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed, self._seed_names = seed, seed_names or {}

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None, seed_names: dict[str, str] | None = None) -> "Store":
        """A new, empty store in the shared work folder, seeded from ``seed``."""
        return cls(spark, f"{shared_dir(spark).rstrip('/')}/marketspark-stores/{uuid.uuid4().hex}", seed, seed_names)

    # -- files ------------------------------------------------------------
    def _file(self, path: str):
        """A path and its file system, through Hadoop's API."""
        file = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), file

    def _exists(self, path: str) -> bool:
        system, file = self._file(path)
        return bool(system.exists(file))

    def is_folder(self, path: str) -> bool:
        """Whether ``path`` is a folder; false if it is a file or missing."""
        system, file = self._file(path)
        return bool(system.exists(file) and system.getFileStatus(file).isDirectory())

    def _versions(self, name: str) -> list[str]:
        system, file = self._file(f"{self.root}/{name}")
        return sorted(s.getPath().getName() for s in system.listStatus(file)) if system.exists(file) else []

    def _version(self, name: str) -> str:
        """The newest finished version; appends before any replacement go to the first."""
        return max((v for v in self._versions(name) if self._exists(f"{self.root}/{name}/{v}/_SUCCESS")), default="00000")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}/{self._version(name)}"

    def _seed_path(self, name: str) -> str | None:
        """Where the seed's rows of ``name`` lie, unless they are replaced or there are none."""
        path = self._seed and table_path(self._seed, self._seed_names.get(name, name))
        return path if path and self._version(name) == "00000" and self._exists(path) else None

    def _finished(self, name: str, batch: str) -> str:
        """The file that marks a named batch as finished."""
        return f"{self.root}/_batches/{name}/{batch}"

    # -- reads ------------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        return ALL_TABLES[name]

    def exists(self, name: str) -> bool:
        """Whether ``name`` has any content: a seed dataset or an own one."""
        return bool(self._seed_path(name)) or self._exists(self.table_dir(name))

    def partitioned(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns that name their folders."""
        return rows.withColumns({c: F.expr(value) for c, value in PARTITIONS.get(name, {}).items()})

    def _stored(self, name: str) -> T.StructType:
        return T.StructType([*self.schema(name), *EXTRA.get(name, [])])

    def own_rows(self, name: str, folders: Column | None = None) -> DataFrame:
        """The rows that the store wrote itself, with extra columns and those of their folders."""
        of_folders = T.StructType([T.StructField(c, T.StringType()) for c in [*PARTITIONS.get(name, {}), BATCH]])
        schema, path = T.StructType([*self._stored(name), *of_folders]), self.table_dir(name)
        rows = self.spark.read.schema(schema).parquet(path) if self._exists(path) else empty_frame(self.spark, schema)
        return rows if folders is None else rows.where(folders)

    def read(self, name: str, folders: Column | None = None, besides: str | None = None) -> DataFrame:
        """The current content of table ``name``.

        ``folders`` is a condition on its folders, see :meth:`near`; Spark lists and reads only those.
        ``besides`` names a batch whose rows are left out.
        """
        rows, seed = self.own_rows(name), self._seed_path(name)
        if besides is not None:
            rows = rows.where(F.col(BATCH) != batch_label(besides))
        columns = [*self.schema(name).names, *PARTITIONS.get(name, {})]
        rows = rows.select(*columns)
        if seed:
            rows = rows.unionByName(self.partitioned(name, read_dataset(self.spark, seed, self.schema(name))))
        return (rows if folders is None else rows.where(folders)).select(*self.schema(name).names)

    def near(self, name: str, rows: DataFrame) -> Column:
        """The condition that holds for the folders, such as months, that ``rows`` fall in; evaluates ``rows``."""
        columns = [c for c in PARTITIONS[name] if c != "builtin"]
        found = self.partitioned(name, rows).select(*columns).distinct().collect()  # as many as months and intervals
        near = F.lit(True)
        for at, column in enumerate(columns):
            values = {row[at] for row in found}
            near &= F.col(column).isin(sorted(values - {None})) | (F.col(column).isNull() if None in values else F.lit(False))
        return near

    # -- writes -----------------------------------------------------------
    def spread(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` of a table by month, with the days of a month in different tasks, so that a folder gets few files."""
        day = "day" if "day" in rows.columns else F.to_date("ts")
        keys = [F.expr(value) for c, value in PARTITIONS[name].items() if c != "builtin"] + [day]
        return rows.repartition(*keys)

    def _write(self, name: str, rows: DataFrame, batch: str | None, spread: bool = True, version: str | None = None) -> None:
        """Write into the given new version, or over the folders of the current one that ``rows`` fall in."""
        absent = {f.name: F.lit(None) for f in EXTRA.get(name, []) if f.name not in rows.columns}
        label = F.lit(batch) if batch is not None else F.col(BATCH)
        rows = conform(rows.withColumns({**absent, BATCH: label}), T.StructType([*self._stored(name), T.StructField(BATCH, T.StringType())]))
        if spread and name in PARTITIONS:
            rows = self.spread(name, rows)
        writer = self.partitioned(name, rows).write.partitionBy(*PARTITIONS.get(name, {}), BATCH)
        if version is None:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.root}/{name}/{version or self._version(name)}")

    def committed(self, name: str, batch: str | None) -> DataFrame | None:
        """The rows that ``batch`` added to ``name``, or None if it hasn't been added."""
        if batch is None or not self._exists(self._finished(name, batch_label(batch))):
            return None
        return self.own_rows(name, F.col(BATCH) == batch_label(batch)).select(*self.schema(name).names)

    def append(self, name: str, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Add ``rows`` to ``name``, once per ``batch`` if that is given; returns the rows as written.

        Rows of a named batch that are worked out from the table itself must leave out the batch's own remains
        (:meth:`read` with ``besides``).
        """
        before = self.committed(name, batch)
        if before is not None:
            return before
        label = batch_label(batch) if batch is not None else uuid.uuid4().hex
        self._write(name, rows, label)
        if batch is not None:
            system, file = self._file(self._finished(name, label))
            system.create(file, True).close()
        return self.own_rows(name, F.col(BATCH) == label).select(*self.schema(name).names)

    def replace(self, name: str, content: DataFrame, spread: bool = True) -> DataFrame:
        """Make ``content`` the whole of ``name``; returns it as written.

        ``content`` may be computed from the table itself: the new version is written in full before it counts.
        """
        version = f"{max(map(int, self._versions(name)), default=0) + 1:05d}"
        self._write(name, content, COMPUTED, spread, version)
        return self.read(name)

    def only_computed(self, name: str) -> bool:
        """Whether no built-in factor rows lie in the seed or in appended batches."""
        return not self._seed_path(name) and self.own_rows(name, (F.col("builtin") == "true") & (F.col(BATCH) != COMPUTED)).isEmpty()

    def recompute(self, name: str, rows: DataFrame, spread: bool = True) -> None:
        """Make ``rows`` the computed content of the folders that they fall in; other folders and batches stay."""
        self._write(name, rows, COMPUTED, spread)

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Write ``rows``, whole folders from :meth:`own_rows` with some values changed, back to their places."""
        self._write(name, rows, None)

    def upgrade(self, name: str) -> None:
        """Write a seeded table from before bars had an interval in its current form; others stay unwritten."""
        seed = self._seed_path(name)
        if seed and "bar_interval" in self.schema(name).names and "bar_interval" not in self.spark.read.parquet(seed).columns:
            self.replace(name, self.read(name))


def batch_label(batch: str) -> str:
    """A batch's name as it stands in its folder."""
    return hashlib.sha256(batch.encode()).hexdigest()[:24]
