"""Tables kept as one folder per committed run.

``<table>/run=<run id>/`` holds the rows one run wrote (its append, or its
upsert delta), optionally partitioned inside (bronze by day of creation).
Spark writes ``_SUCCESS`` when a run's write commits; readers only see
committed runs, so a failed or interrupted run leaves the table as it was,
and rerunning the same run id overwrites exactly that run's folder. A run
marked as a base (its id ends in ``-base``) replaces every earlier run, which is how a
compaction swaps in a rewritten table atomically while the old runs stay
readable until it completes.

Each run costs a write of its own rows only, never a rewrite of the table.
Folders are listed through Hadoop's FileSystem, so any store Spark can
write to works.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.time import UTC

RUN_PREFIX = "run="
COMMITTED = "_SUCCESS"
# Whether Spark marks a written folder as committed by itself.
MARK_WHEN_WRITTEN = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Commit a folder that was written without its marker."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMITTED}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()
# A run id ending in this suffix is a base: it replaces every earlier run.
# The flag is part of the folder name, so the base takes effect at the same
# instant its write commits.
BASE_SUFFIX = "-base"


def run_id(run_ts: dt.datetime) -> str:
    """Sortable folder id of a run time, in UTC with microseconds."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=UTC)
    return run_ts.astimezone(UTC).strftime("%Y%m%dT%H%M%S%f")


def run_time(rid: str) -> dt.datetime:
    """The run time a run id (or its base) stands for."""
    plain = rid[: -len(BASE_SUFFIX)] if rid.endswith(BASE_SUFFIX) else rid
    return dt.datetime.strptime(plain, "%Y%m%dT%H%M%S%f").replace(tzinfo=UTC)


class RunLogTable:
    """A table whose contents are the rows of its committed runs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: T.StructType | None = None,
    ):
        """``schema`` (data and partition columns) lets a table whose runs
        wrote no rows still be read; without it the schema is read from
        the files."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.schema = schema
        self._listed: list[str] | None = None

    # Hadoop FileSystem access -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def run_dir(self, rid: str) -> str:
        return f"{self.path}/{RUN_PREFIX}{rid}"

    def committed_runs(self, before: str | None = None, upto: str | None = None) -> list[str]:
        """Ids of committed runs from the latest base on, in run order.

        With ``before``, only runs that sort before that run id count, so a
        rerun of a run sees the table as it was before its first attempt;
        with ``upto``, runs up to and including it (its base included).
        """
        if self._listed is None:
            self._listed = self._list_committed()
        runs = self._listed
        if before is not None:
            runs = [r for r in runs if r < before]
        if upto is not None:
            runs = [r for r in runs if r <= upto or r == f"{upto}{BASE_SUFFIX}"]
        bases = [r for r in runs if r.endswith(BASE_SUFFIX)]
        if bases:
            runs = [r for r in runs if r >= bases[-1]]
        return list(runs)

    def _list_committed(self) -> list[str]:
        fs, p = self._fs_path(self.path)
        if not fs.exists(p):
            return []
        runs = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(RUN_PREFIX):
                rid = name[len(RUN_PREFIX):]
                if self._exists(f"{self.run_dir(rid)}/{COMMITTED}"):
                    runs.append(rid)
        runs.sort()
        return runs

    # Writing --------------------------------------------------------------------
    def commit_if_rows(
        self, rid: str, df: DataFrame, cluster_by: Sequence[str] = (), by_range: bool | None = None
    ) -> int:
        """Write ``df`` as run ``rid`` in one pass and return its row count.

        The rows are counted while they are written, and the run is committed
        only once it is known to have some. An empty run is removed again
        (this call made its folder); if the process stops before that, the
        folder was never committed and the table's mark has not moved.
        """
        observation = Observation(f"rows_{rid}")
        self._write(rid, df, cluster_by, committed=False, by_range=by_range, observation=observation)
        rows = int(observation.get.get("rows", 0) or 0)
        if rows == 0:
            fs, p = self._fs_path(self.run_dir(rid))
            fs.delete(p, True)
            if self._listed is not None:
                self._listed = [r for r in self._listed if r != rid]
        else:
            mark_committed(self.spark, self.run_dir(rid))
            self._remember(rid)
        return rows

    def ensure(self) -> None:
        """Create the table's folder if absent (an empty table reads as no rows)."""
        fs, p = self._fs_path(self.path)
        if not fs.exists(p):
            fs.mkdirs(p)

    def expected_columns(self) -> list[tuple[str, str]] | None:
        """(name, type) of the data columns: declared, or those of the last run."""
        skip = {"run", *self.partition_by}
        if self.schema is not None:
            return [(f.name, f.dataType.simpleString()) for f in self.schema.fields if f.name not in skip]
        runs = self.committed_runs()
        if not runs:
            return None
        last = self.spark.read.parquet(self.run_dir(runs[-1])).schema
        return [(f.name, f.dataType.simpleString()) for f in last.fields if f.name not in skip]

    def check_schema(self, df: DataFrame) -> None:
        """Refuse rows whose columns or types differ from the table's."""
        expected = self.expected_columns()
        if expected is None:
            return
        got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in self.partition_by]
        if got != expected:
            raise ValueError(f"schema mismatch for {self.path}: expected {expected}, got {got}")

    def commit(
        self,
        rid: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        base: bool = False,
        by_range: bool | None = None,
    ) -> str:
        """Write ``df`` as run ``rid``, replacing an earlier attempt of that run.

        The rows must have the table's columns and types. With ``base`` the
        run replaces all earlier runs once committed. ``by_range`` gives each
        file its own slice of the cluster columns, so that readers can skip
        files; without it only tables with partition columns are laid out so.
        Returns the run id.
        """
        if base:
            rid = f"{rid}{BASE_SUFFIX}"
        self._write(rid, df, cluster_by, committed=True, by_range=by_range)
        self._remember(rid)
        return rid

    def _remember(self, rid: str) -> None:
        if self._listed is not None:
            self._listed = sorted(set(self._listed) | {rid})

    def _write(
        self,
        rid: str,
        df: DataFrame,
        cluster_by: Sequence[str],
        committed: bool,
        by_range: bool | None = None,
        observation: Observation | None = None,
    ) -> None:
        self.check_schema(df)
        order = [*self.partition_by, *cluster_by]
        if by_range is None:
            by_range = bool(self.partition_by)
        # Range-partition on (partition columns, cluster columns): each task
        # writes a contiguous slice of days, so files stay few, and a day
        # holding many rows still splits across tasks by the cluster order.
        out = df.repartitionByRange(*order) if order and by_range else df
        out = out.sortWithinPartitions(*order) if order else out
        if observation is not None:
            # Counted after the exchange, whose sampling pass would count rows twice.
            out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = out.write.mode("overwrite").option("compression", "zstd").option(MARK_WHEN_WRITTEN, str(committed).lower())
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.run_dir(rid))

    # Reading --------------------------------------------------------------------
    def read(self, runs: Sequence[str] | None = None) -> DataFrame | None:
        """Rows of the committed runs (or of ``runs``), with a ``run`` column."""
        runs = self.committed_runs() if runs is None else list(runs)
        if not runs:
            return None
        paths = [self.run_dir(r) for r in runs]
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(T.StructType([*self.schema.fields, T.StructField("run", T.StringType())]))
        return reader.parquet(*paths)
