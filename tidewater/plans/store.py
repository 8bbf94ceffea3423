"""A folder of tables that jobs write once and read back.

Every step of a run writes its output table under the run's folder and reads
it back, which cuts the lineage between steps. Each write goes to a new
version folder and becomes visible only when its commit file is written
afterwards, so a table that was being written when a run stopped is never
read, concurrent writers never clash, and nothing is ever deleted. A step
counts as complete only when its marker file exists, so an interrupted step
is simply redone on restart. Commit files, markers and run events are small
JSON files written through the Hadoop file system of the shared folder.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import state_root
from tidewater.sources.raw import SCHEMAS

# Raised when stored tables change their meaning, so that older ones are not reused.
LAYOUT = 1

# The column by which large tables are partitioned.
MONTH = "as_of_month"

# Tables hold many hashes and ids as text, which only a codec with entropy coding makes smaller.
CODEC = "zstd"

_LOCK = threading.RLock()


def by_month(df: DataFrame, day: str = "as_of_date") -> DataFrame:
    """Add the month of a date column, by which large tables are partitioned."""
    return df.withColumn(MONTH, F.date_format(day, "yyyy-MM"))


class Warehouse:
    """Tables of one warehouse state, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    # ----------------------------------------------------------------- naming
    @classmethod
    def for_run(cls, spark: SparkSession, *identity: object) -> "Warehouse":
        """The state folder of a run identified by its inputs and parameters.

        Inputs are named by ``sources.raw.data_version``, so new or changed files
        give a new folder. The same inputs and parameters give the same one:
        finished steps are reused and an interrupted run resumes where it stopped.
        """
        digest = hashlib.sha256(repr(identity).encode()).hexdigest()[:16]
        return cls(spark, f"{state_root(spark)}/tidewater/v{LAYOUT}/{digest}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty state folder."""
        return cls(spark, f"{state_root(spark)}/tidewater/scratch/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ file system
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, relpath: str) -> bool:
        hpath, fs = self._fs(self.path(relpath))
        return bool(fs.exists(hpath))

    def put_json(self, relpath: str, payload: object) -> bool:
        """Write a small JSON document once; it appears whole or not at all.

        Returns False (and leaves the existing document) when it already exists.
        """
        jvm = self.spark.sparkContext._jvm
        final, fs = self._fs(self.path(relpath))
        if fs.exists(final):
            return False
        tmp = jvm.org.apache.hadoop.fs.Path(self.path(relpath) + f".{uuid.uuid4().hex}.tmp")
        stream = fs.create(tmp, True)
        try:
            stream.write(bytearray(json.dumps(payload, default=str).encode("utf-8")))
        finally:
            stream.close()
        return bool(fs.rename(tmp, final))

    def _children(self, relpath: str) -> list[str]:
        hpath, fs = self._fs(self.path(relpath))
        if not fs.exists(hpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(hpath)]

    def get_json(self, relpath: str):
        hpath, fs = self._fs(self.path(relpath))
        if not fs.exists(hpath):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(hpath)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    # ----------------------------------------------------------------- tables
    def _commits(self, name: str, prefix: str) -> list[str]:
        return sorted(c for c in self._children(name)
                      if c.startswith(prefix) and c.endswith(".json"))

    def current_path(self, name: str) -> str | None:
        """Folder of the latest committed version of a table, or None."""
        commits = self._commits(name, "_commit-")
        if not commits:
            return None
        return self.get_json(f"{name}/{commits[-1]}")["path"]

    def has_table(self, name: str) -> bool:
        return any(self._commits(name, kind) for kind in ("_commit-", "_part-", "_grown-"))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              append: bool = False) -> DataFrame:
        """Write a new version of a table (or, with ``append``, a new part) and read it back."""
        vid = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = self.path(f"{name}/{'p' if append else 'v'}-{vid}")
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.put_json(f"{name}/{'_part' if append else '_commit'}-{vid}.json", {"path": path})
        self._frames.pop(name, None)
        return self.read(name, schema=df.schema if not partition_by else None)

    def grow(self, df: DataFrame | None, name: str, base: str, partition_by: list[str],
             earlier: "Warehouse | None" = None, replaces: set[str] | None = None,
             note: object = None, placed: DataFrame | None = None,
             derived: dict[str, Column] | None = None) -> DataFrame:
        """Add rows to a table that earlier loads wrote below the same ``base`` folder.

        Only the new rows are written. The table of ``earlier`` stays as it was.
        ``replaces`` names values of the partition column whose earlier rows the new
        ones stand in for; the files of all other partitions are kept. ``note`` is
        kept with the new state and becomes visible together with it.

        ``placed`` holds new rows that were read from a table with the same partitions
        and are still in that order: they are written where they are, without a shuffle.
        The columns of ``derived`` follow from a row's other columns. They are computed
        after the shuffle, so that it does not carry them.
        """
        before = earlier._commits(name, "_grown-") if earlier else []
        paths = earlier.get_json(f"{name}/{before[-1]}")["paths"] if before else []
        if replaces:
            gone = {f"{partition_by[0]}={value}" for value in replaces}
            paths = [p for path in paths for p in self._partition_folders(path) if p.rsplit("/", 1)[1] not in gone]
        vid = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{base}/load={vid}"
        rows = placed
        if df is not None:                                  # few files per partition, large partitions still split
            moved = (df.drop(*(derived or {})).hint("rebalance", *partition_by)
                     .withColumns(derived or {}).select(*df.columns))
            rows = moved if placed is None else moved.unionByName(placed)
        rows.write.mode("errorifexists").option("compression", CODEC).partitionBy(*partition_by).parquet(path)
        self.put_json(f"{name}/_grown-{vid}.json", {"base": base, "paths": [*paths, path],
                                                   "schema": rows.schema.jsonValue(), "note": note})
        self._frames.pop(name, None)
        return self.read(name)

    def note(self, name: str):
        """The note of a grown table's latest state, or None."""
        grown = self._commits(name, "_grown-")
        return self.get_json(f"{name}/{grown[-1]}").get("note") if grown else None

    def _partition_folders(self, path: str) -> list[str]:
        """The partition folders of one load; a path that already is one stands for itself."""
        if not path.rsplit("/", 1)[1].startswith("load="):
            return [path]
        hpath, fs = self._fs(path)
        return sorted(f"{path}/{st.getPath().getName()}" for st in fs.listStatus(hpath) if st.isDirectory())

    def adopt(self, name: str, earlier: "Warehouse") -> None:
        """Take over the current version of an earlier state's table; no data is copied."""
        commit = [c for kind in ("_commit-", "_grown-") for c in earlier._commits(name, kind)][-1]
        self.put_json(f"{name}/{commit}", earlier.get_json(f"{name}/{commit}"))

    def read(self, name: str, schema=None) -> DataFrame:
        if name not in self._frames:
            grown = self._commits(name, "_grown-")
            if grown:                                      # a table that several loads have added to
                table = self.get_json(f"{name}/{grown[-1]}")
                self._frames[name] = (self.spark.read.schema(StructType.fromJson(table["schema"]))
                                      .option("basePath", table["base"])
                                      .parquet(*table["paths"]).drop("load"))
                return self._frames[name]
            parts = [self.get_json(f"{name}/{c}")["path"] for c in self._commits(name, "_part-")]
            current = self.current_path(name)
            paths = ([current] if current else []) + parts
            if not paths:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._frames[name] = reader.parquet(*paths)
        return self._frames[name]

    # ------------------------------------------------------------------ steps
    def step_done(self, step: str):
        """Metrics of a completed step, or None when it has not completed."""
        return self.get_json(f"_steps/{step}.json")

    def mark_done(self, step: str, metrics: dict) -> None:
        self.put_json(f"_steps/{step}.json", metrics)

    def log_event(self, run_id: str, event_type: str, step: dict, status: str,
                  counters: dict | None = None, error: str | None = None,
                  actor: str = "tidewater") -> None:
        """Append a START or FINISH event of a load step to the run-event log."""
        counters = counters or {}
        event = {
            "event_id": None, "run_id": run_id, "event_type": event_type,
            "event_time": datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"),
            "pipeline_code": step.get("pipeline_code"), "target_layer": step.get("layer"),
            "target_table": step.get("table"), "operation": step.get("operation"),
            "status": status,
            "rows_read": counters.get("rows_read"),
            "rows_inserted": counters.get("rows_inserted"),
            "rows_updated": counters.get("rows_updated"), "rows_deleted": 0 if counters else None,
            "rows_quarantined": counters.get("rule_failures", 0) if counters else None,
            "error_message": error, "executed_by": actor,
        }
        self.put_json(f"audit/run_events/{run_id}-{event_type.lower()}.json", event)


    def run_events(self) -> DataFrame:
        """The events that ``log_event`` wrote, in the columns of the run-event log."""
        texts = ", ".join(f"{f.name} {'string' if f.name == 'event_time' else f.dataType.simpleString()}"
                          for f in SCHEMAS["run_events"])
        return (self.spark.read.schema(texts).option("pathGlobFilter", "*.json")
                .json(self.path("audit/run_events"))
                .withColumn("event_time", F.col("event_time").cast("timestamp_ntz")))


def locked():
    """Serialise a multi-step job within one Python process."""
    return _LOCK


_STEP_LOCKS: dict[tuple[str, str], threading.RLock] = {}
_STEP_GUARD = threading.Lock()


def step_lock(wh: Warehouse, step: str) -> threading.RLock:
    """The lock that makes one step of one warehouse run at most once at a time."""
    with _STEP_GUARD:
        return _STEP_LOCKS.setdefault((wh.root, step), threading.RLock())


def run_in_waves(steps: list[str], depends: dict[str, list[str]], ensure,
                 workers: int = 6) -> list:
    """Run ``ensure(step)`` for every step, each as soon as its dependencies finish.

    Steps whose dependencies are done run side by side as separate Spark
    jobs. Dependencies outside ``steps`` are left to ``ensure`` itself.
    """
    from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
    done: dict[str, object] = {}
    pending = list(steps)
    running: dict = {}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        while pending or running:
            for s in list(pending):
                if all(d in done or d not in steps for d in depends.get(s, [])):
                    running[pool.submit(ensure, s)] = s
                    pending.remove(s)
            finished, _ = wait(list(running), return_when=FIRST_COMPLETED)
            for future in finished:
                done[running.pop(future)] = future.result()
    return [done[s] for s in steps]
