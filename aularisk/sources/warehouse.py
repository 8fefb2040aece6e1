"""A warehouse of Parquet tables with restartable, per-source loads.

Layout below the warehouse root::

    raw/<resource>/batch=<source>--<previous mark>/   appended rows of one load
    raw/<resource>/run=<run>/src=<source>/            a replaced table's rows
    silver/<table>/run=<run>/, gold/<table>/run=<run>/ rebuilt layers
    _state/<layer>/<table>/                           one row per committed write

A write becomes visible only once its commit row is stored, and the commit
row is written after the data.  A batch with a key holds new versions of the
rows with the same key; readers get the newest.  ``compaction`` merges the
batches and commit rows that many small loads leave.  An append batch is named after its source
and the mark it started from, so a load that stopped after writing but
before committing rewrites the same folder when restarted: nothing is lost
and nothing is stored twice.  Each source loads on its own; a source that
fails (primary and fallback query) loads nothing and is reported, while the
others still load.  Marks are kept per source, in the cursor's own type.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aularisk.operators.windows import dedup_on_key
from aularisk.session import configure, folder_names, new_folder
from aularisk.sources.multi import Source
from aularisk.sources.resources import RESOURCES, Resource

COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("columns", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("mark_date", T.DateType()),
    T.StructField("mark_ts", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    # The row's own log entry, and how many loads its batch holds.
    T.StructField("entry", T.StringType()),
    T.StructField("loads", T.LongType()),
    # Earlier rows with the same value here give way to this batch's.
    T.StructField("key", T.StringType()),
    # Batches merged into this one, or taken into account by it.
    T.StructField("covers", T.ArrayType(T.StringType())),
    # In a compacted log: the entries it stands for.
    T.StructField("entries", T.ArrayType(T.StringType())),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("resource", T.StringType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("mark_date", T.DateType()),
    T.StructField("mark_ts", T.TimestampType()),
    T.StructField("error", T.StringType()),
])


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def folder_token(mark) -> str:
    """A folder name for a source or mark; different texts get different names."""
    text = mark.isoformat() if hasattr(mark, "isoformat") else str(mark)
    return "".join(ch if ch.isascii() and ch.isalnum() else f"-{ord(ch):x}-" for ch in text)


@dataclass
class LoadStatus:
    resource: str
    source_db: str
    status: str          # 'loaded', 'fallback' or 'failed'
    query: str | None    # the extract table that was read
    rows: int
    mark_date: dt.date | None
    mark_ts: dt.datetime | None
    error: str | None = None


class Warehouse:
    """Stored raw, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._logs: dict[tuple[str, str], list] = {}
        # Loads run in threads: no reader may put back a list older than a commit.
        self._lock = Lock()

    @classmethod
    def create(cls, spark: SparkSession, prefix: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse below the session's checkpoint folder."""
        return cls(spark, new_folder(spark, prefix))

    # ------------------------------------------------------------- state
    def _log_path(self, layer: str, name: str = "") -> str:
        return f"{self.root}/_state/{layer}/{name}".rstrip("/")

    def _commits(self, layer: str, name: str) -> list:
        """One table's live commit rows: one per batch, and few once compacted."""
        with self._lock:
            if (layer, name) not in self._logs:
                root = self._log_path(layer, name)
                names = folder_names(self.spark, root)
                read = self.spark.read.schema(COMMIT_SCHEMA)
                live = [n for n in names if n.startswith("commit-")]
                # An unfinished compacted log has no rows; the one before it counts.
                for merged in sorted((n for n in names if n.startswith("merged-")), reverse=True):
                    first = read.parquet(f"{root}/{merged}").select("entries").first()
                    if first is not None:
                        live = [merged, *(set(live) - set(first.entries))]
                        break
                self._logs[layer, name] = read.parquet(*[f"{root}/{n}" for n in live]).collect() if live else []
            return self._logs[layer, name]

    def commit_log(self, layer: str = "raw") -> DataFrame:
        """Every live commit row of a layer, as a DataFrame."""
        return self.spark.createDataFrame([c for n in self.tables(layer) for c in self._commits(layer, n)], COMMIT_SCHEMA)

    def commit(self, **values) -> None:
        """Store one commit row (see ``COMMIT_SCHEMA``) after its data."""
        entry = f"commit-{new_run_id()}"
        self.commit_together(values["layer"], values["resource"], entry, [{"loads": 1, **values, "entry": entry}])

    def commit_together(self, layer: str, name: str, entry: str, rows: Sequence[dict]) -> None:
        """Store commit rows that become visible at once."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [tuple({"committed_at": now, **r}.get(f.name) for f in COMMIT_SCHEMA.fields) for r in rows]
        # One folder and file per entry: concurrent loads never share an output
        # folder, and an entry appears only when its write completes.
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.parquet(f"{self._log_path(layer, name)}/{entry}")
        with self._lock:
            self._logs.pop((layer, name), None)

    def mark(self, resource: Resource, source: str):
        """The stored mark of a resource for one source, or None."""
        rows = [c for c in self._commits("raw", resource.name) if c.source_db == source]
        if not rows:
            return None
        # A source whose cursor is a timestamp has that as its mark, whatever the others have.
        for key in ("mark_ts", "mark_date"):
            values = [getattr(c, key) for c in rows if getattr(c, key) is not None]
            if values:
                return max(values)
        return None

    def marks(self) -> DataFrame:
        """Per (resource, source): the high-water mark of incremental loads."""
        log = self.commit_log().where(F.col("mode") == "append")
        return (log.groupBy("resource", "source_db")
                .agg(F.max("mark_date").alias("mark_date"), F.max("mark_ts").alias("mark_ts")))

    # ------------------------------------------------------------- reads
    def batches(self, layer: str, name: str) -> list:
        """The commits that make up a table, oldest first: of a replaced one each
        source's latest, so that a source that failed to load keeps its last
        good rows, and everything appended since."""
        rows = {c.path: c for c in sorted(self._commits(layer, name), key=lambda c: c.committed_at)}.values()
        latest: dict = {}
        for c in rows:
            if c.mode == "replace":
                latest[c.source_db] = max(latest.get(c.source_db, ""), c.run_id)
        return [c for c in rows if c.run_id == latest.get(c.source_db, c.run_id)
                or (c.mode == "append" and c.run_id > latest[c.source_db])]

    def exists(self, layer: str, name: str, exclude_path: str | None = None) -> bool:
        return any(c.path != exclude_path for c in self.batches(layer, name))

    def read(self, name: str, layer: str = "raw", run_id: str | None = None,
             exclude_path: str | None = None) -> DataFrame:
        """A stored table: every committed batch (append) or the latest run
        of each source (replace and rebuilt layers); ``run_id`` limits it to
        one run and ``exclude_path`` leaves one batch folder out."""
        rows = [c for c in (self.batches(layer, name) if run_id is None else self._commits(layer, name))
                if c.path != exclude_path and run_id in (None, c.run_id)]
        if not rows:
            raise KeyError(f"{layer} table {name} has no committed data")
        df = self.rows(rows)
        cursor = RESOURCES[name] if layer == "raw" and name in RESOURCES else None
        if cursor is not None and cursor.cursor_kind == "date" and cursor.cursor in df.columns:
            # Stored as detailed as the source has it, for later marks; read as the table promises.
            df = df.withColumn(cursor.cursor, F.to_date(cursor.cursor))
        return df

    def rows(self, batches: Sequence) -> DataFrame:
        """The rows of some of a table's batches, as they are stored.

        Sources may have stored different columns.  The result has all of them,
        in the order of the source with most; NULL fills what a source lacks,
        and differing types follow that source.
        """
        keyed = [c for c in batches if c.key]
        if keyed:
            return self._newest_rows([c for c in batches if not c.key], keyed)
        alike: dict[tuple, set[str]] = {}
        for c in batches:
            alike.setdefault((c.source_db or "", c.columns or ""), set()).add(c.path)
        widest_first = sorted(alike, key=lambda k: (-len(k[1].split(",")), k))
        df = None
        for key in widest_first:
            part = self.spark.read.parquet(*sorted(alike[key]))
            part = part.select(*key[1].split(",")) if key[1] else part
            if df is not None:
                types = dict(df.dtypes)
                part = part.select(*[F.col(c).cast(types[c]).alias(c) if types.get(c, t) != t else F.col(c)
                                     for c, t in part.dtypes])
            df = part if df is None else df.unionByName(part, allowMissingColumns=True)
        return df

    def _newest_rows(self, base: Sequence, keyed: Sequence) -> DataFrame:
        # Only the keys of the later batches are compared, not the whole table.
        key = keyed[0].key
        later = [self.spark.read.parquet(c.path).select(*c.columns.split(",")).withColumn("__batch", F.lit(i))
                 for i, c in enumerate(keyed, 1)]
        later = reduce(DataFrame.unionByName, later)
        newest = later.groupBy(key).agg(F.max("__batch").alias("__newest"))
        every = self.rows(base).withColumn("__batch", F.lit(0)).unionByName(later) if base else later
        return every.join(newest, key, "left").where(F.coalesce("__newest", F.lit(0)) == F.col("__batch")) \
            .select(*keyed[-1].columns.split(","))

    # ------------------------------------------------------------- loads
    def _extract(self, r: Resource, src: Source, table: str, mark) -> DataFrame:
        df = src.read(table).withColumn("source_db", F.lit(src.name))
        df = r.prepare(r.complete(df))
        if r.mode == "append":
            df = r.after_mark(df, mark)
        if r.key is not None:
            df = dedup_on_key(r.with_key(df), r.key)
            paths = self._candidate_paths(r, src.name, mark)
            if paths:
                # Fingerprints cover the cursor, so only stored rows of this
                # source past the mark can repeat a qualifying row.
                stored = self.spark.read.parquet(*paths)
                stored = r.after_mark(stored.where(F.col("source_db") == F.lit(src.name)), mark)
                df = df.join(stored.select(r.key), r.key, "left_anti").select(*df.columns)
        return df

    def _candidate_paths(self, r: Resource, source: str, mark) -> list[str]:
        """Stored batches that can hold rows of ``source`` past ``mark``.

        A batch loaded past a cursor ends at its commit mark, so batches of
        this source whose mark is not after ``mark`` are skipped unread, as
        are other sources' batches; batches without a mark (stream writes)
        are kept.
        """
        key = "mark_ts" if isinstance(mark, dt.datetime) else "mark_date"
        paths = set()
        for c in self.batches("raw", r.name):
            if c.source_db is not None and c.source_db != source:
                continue  # fingerprints include the source
            end = getattr(c, key)
            if end is None or end > mark:
                paths.add(c.path)
        return sorted(paths)

    def load(self, resource: Resource | str, sources: Iterable[Source],
             backfill: str | None = None,
             on_written: Callable[[Resource, Source, str], None] | None = None
             ) -> tuple[str, list[LoadStatus]]:
        """Load one resource from every source; returns the run id and one
        status per source.

        ``on_written`` is called after a source's rows are written and
        before its commit is stored (for progress reporting).
        """
        r = RESOURCES[resource] if isinstance(resource, str) else resource
        run = new_run_id()
        statuses = []
        for src in sources:
            prev = self.mark(r, src.name)
            start = prev if prev is not None else r.start_mark(backfill)
            if r.mode == "append":
                path = f"{self.root}/raw/{r.name}/batch={folder_token(src.name)}--{folder_token(start)}"
            else:
                path = f"{self.root}/raw/{r.name}/run={run}/src={folder_token(src.name)}"
            queries = [("loaded", r.table)] + ([("fallback", r.fallback)] if r.fallback else [])
            done, error, columns = None, None, None
            for label, table in queries:
                try:
                    df = self._extract(r, src, table, start)
                    columns = ",".join(df.columns)
                    df.write.mode("overwrite").parquet(path)
                    done = (label, table)
                    break
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
            if done is None:
                statuses.append(LoadStatus(r.name, src.name, "failed", None, 0, None, None, error))
                continue
            rows, mark_date, mark_ts = self._batch_stats(r, path, start)
            if on_written is not None:
                on_written(r, src, path)
            if r.mode == "append" and rows == 0:
                # Nothing new: the mark stays and no batch is committed.
                statuses.append(LoadStatus(r.name, src.name, done[0], done[1], 0,
                                           mark_date, mark_ts, None))
                continue
            self.commit(layer="raw", resource=r.name, source_db=src.name, mode=r.mode,
                        run_id=run, path=path, columns=columns, rows=rows,
                        mark_date=mark_date, mark_ts=mark_ts, query=done[1])
            statuses.append(LoadStatus(r.name, src.name, done[0], done[1], rows,
                                       mark_date, mark_ts, error if done[0] == "fallback" else None))
        return run, statuses

    def _batch_stats(self, r: Resource, path: str, start):
        # The new mark comes from the rows just written, not a new scan of
        # the source; it never moves back.
        batch = self.spark.read.parquet(path)
        if r.mode != "append":
            return batch.count(), None, None
        agg = batch.agg(F.count(F.lit(1)).alias("n"), F.max(r.cursor).alias("m")).first()
        # Every row is after ``start``, so the largest cursor never moves the mark back.
        mark = agg.m if agg.m is not None else start
        if not isinstance(mark, dt.datetime):
            return agg.n, mark, None
        return agg.n, mark.date() if r.cursor_kind == "date" else None, mark

    def appended(self, resource: str, run_id: str) -> DataFrame:
        """The rows a load run appended (or, for a replaced table, wrote); an
        empty table when the run had nothing new."""
        if any(c.run_id == run_id for c in self._commits("raw", resource)):
            return self.read(resource, "raw", run_id=run_id)
        return self.read(resource, "raw").where(F.lit(False))

    def load_all(self, sources_for: Callable[[Resource], Sequence[Source]],
                 names: Sequence[str] | None = None, backfill: str | None = None,
                 parallel: int = 4) -> list[LoadStatus]:
        """Load several resources (all by default), each with its own mode.

        Resources are independent, so up to ``parallel`` of them load at
        once as concurrent Spark jobs; their statuses keep the given order.
        """
        names = list(names or RESOURCES)
        resolved = [(RESOURCES[n], sources_for(RESOURCES[n])) for n in names]

        def one(item):
            r, sources = item
            return self.load(r, sources, backfill)[1]

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            results = list(pool.map(one, resolved))
        return [s for part in results for s in part]

    def statuses_frame(self, statuses: Sequence[LoadStatus]) -> DataFrame:
        rows = [(s.resource, s.source_db, s.status, s.query, s.rows, s.mark_date,
                 s.mark_ts, s.error) for s in statuses]
        return self.spark.createDataFrame(rows, STATUS_SCHEMA)

    # ------------------------------------------------------------- layers
    def write_table(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                    key: str | None = None, covers: Sequence[str] = ()) -> str:
        """Rebuild one silver or gold table as a new run; returns its path.

        With a ``key``, ``df`` holds all new rows of the key values in it, and
        the table's other rows stay as they are stored.  ``covers`` names the
        source batches that the result takes into account.
        """
        run = new_run_id()
        path = f"{self.root}/{layer}/{name}/run={run}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(layer=layer, resource=name, mode="append" if key else "replace", run_id=run, path=path,
                    columns=",".join(df.columns), key=key, covers=list(covers))
        return path

    def tables(self, layer: str) -> list[str]:
        return sorted(n for n in folder_names(self.spark, self._log_path(layer)) if self._commits(layer, n))
