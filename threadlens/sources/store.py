"""Result tables, kept by run.

Every table under a root folder is an ordinary Parquet table partitioned by ``run_id``,
compressed with Zstandard because texts take most of the space. Each run writes
partitions of its own, so runs that overlap never touch each other's rows. When all
its tables are written, a run adds one row to the table ``runs``. Readers take the run
that finished last among those that hold every table they ask for: tables read together
belong together, and a run that fails or is still under way is never seen.

Partitions of failed or superseded runs stay on disk until someone deletes them;
:func:`finished_runs` lists the partitions still in use.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RUNS = "runs"
RUNS_SCHEMA = ("finished_at timestamp, tables map<string, struct<partitions: array<string>, row_count: bigint>>, "
               "run_id string")


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run: when it finished, and each table's partitions and row count."""
    path = f"{root.rstrip('/')}/{RUNS}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(RUNS_SCHEMA).parquet(path)
    return spark.createDataFrame([], RUNS_SCHEMA)


def last_run(spark: SparkSession, root: str, *names: str) -> Row | None:
    """The run that finished last of those holding all the named tables; None if there is none."""
    runs = finished_runs(spark, root)
    for name in names:
        runs = runs.where(F.map_contains_key("tables", F.lit(name)))
    return runs.orderBy(F.desc("finished_at"), F.desc("run_id")).limit(1).first()


def _partitions(spark: SparkSession, root: str, name: str, run_ids: list[str]) -> DataFrame:
    table = f"{root.rstrip('/')}/{name}"
    return (spark.read.option("basePath", table).parquet(*[f"{table}/run_id={run_id}" for run_id in run_ids])
            .drop("run_id"))


class Run:
    """A run that is storing its tables; readers see them after :meth:`finish`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.tables: dict[str, tuple[list[str], int]] = {}  # name -> partitions and number of rows
        self.extended: tuple[str, ...] = ()
        self.base: str | None = None
        self.changed = False

    def extend(self, *names: str) -> None:
        """Begin with the tables of the last run that holds all the named ones, to add rows to them."""
        last = last_run(self.spark, self.root, *names)
        if last is None:
            raise FileNotFoundError(f"never stored together under {self.root}: {', '.join(names)}")
        self.extended, self.base = names, last.run_id
        self.tables = {name: (list(t.partitions), t.row_count) for name, t in last.tables.items()}

    def _store(self, name: str, df: DataFrame) -> int:
        if name == RUNS or "run_id" in df.columns:
            raise ValueError("'runs' and 'run_id' are the names that tell runs apart")
        counted = Observation(f"rows_{name}")
        (df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("compression", "zstd").parquet(f"{self.root}/{name}/run_id={self.run_id}"))
        return int(counted.get["rows"])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a whole table and read it back."""
        rows = self._store(name, df)
        self.tables[name], self.changed = ([self.run_id], rows), True
        log.info("stored %-14s %s rows", name, rows)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to a table that this run extends, once; without rows the table stays as it is."""
        partitions, before = self.tables[name]
        if self.run_id in partitions:
            raise ValueError(f"this run has already written {name}")
        rows = self._store(name, df)
        if rows:
            self.tables[name], self.changed = ([*partitions, self.run_id], before + rows), True
        log.info("added %s rows to %s", rows, name)
        return rows

    def read(self, name: str) -> DataFrame:
        """A table as readers will see it when the run has finished."""
        return _partitions(self.spark, self.root, name, self.tables[name][0])

    def rows(self, name: str) -> int:
        """Number of rows that :meth:`read` gives."""
        return self.tables[name][1]

    def finish(self) -> None:
        """Let readers see this run's tables; a run that has changed nothing leaves no trace.

        A run that extends tables fails if they have changed since it began: its new rows
        rest on what it read then. Run it again in that case.
        """
        if not self.changed:
            return
        if self.base and last_run(self.spark, self.root, *self.extended).run_id != self.base:
            raise RuntimeError(f"{', '.join(self.extended)} have changed since this run began")
        last, now = last_run(self.spark, self.root), dt.datetime.now(dt.timezone.utc)
        if last is not None:  # clocks of different machines may disagree
            now = max(now, last.finished_at.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
        tables = {name: Row(partitions=partitions, row_count=rows) for name, (partitions, rows) in self.tables.items()}
        (self.spark.createDataFrame([(now, tables, self.run_id)], RUNS_SCHEMA).drop("run_id").coalesce(1)
         .write.parquet(f"{self.root}/{RUNS}/run_id={self.run_id}"))


@contextmanager
def new_run(spark: SparkSession, root: str) -> Iterator[Run]:
    """A run that finishes at the end of the block, and never if the block fails."""
    run = Run(spark, root)
    yield run
    run.finish()


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several stored tables of the same run, types intact."""
    last = last_run(spark, root, *names)
    if last is None:
        raise FileNotFoundError(f"never stored together under {root}: {', '.join(names)}")
    return [_partitions(spark, root, name, last.tables[name].partitions) for name in names]


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table, types intact."""
    return load_tables(spark, root, name)[0]


def write_table(df: DataFrame, root: str, name: str) -> int:
    """Replace one table in a run of its own; returns the rows written."""
    with new_run(df.sparkSession, root) as run:
        run.write(name, df)
    return run.rows(name)


def save_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the named tables in one run; one row per table with the number of rows written."""
    if not tables:
        raise ValueError("no tables to store")
    spark = next(iter(tables.values())).sparkSession
    with new_run(spark, root) as run:
        for name, df in tables.items():
            run.write(name, df)
    return spark.createDataFrame([(name, run.rows(name)) for name in tables], "table_name string, row_count bigint")
