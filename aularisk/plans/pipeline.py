"""The warehouse refresh: load every source, then rebuild silver and gold.

Each layer is written before the next is built, so gold reads stored
silver tables (the lineage is cut at every layer) and a layer can be
rebuilt on its own.  Large facts are written partitioned by academic year.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aularisk.plans.gold import BUILT_FROM_GOLD, gold_tables, mart_student_academic_summary
from aularisk.plans.layers import Layer
from aularisk.plans.silver import fact_academic_performance, silver_tables
from aularisk.sources.multi import Source, discover_sources
from aularisk.sources.resources import RESOURCES, Resource
from aularisk.sources.warehouse import LoadStatus, Warehouse

log = logging.getLogger(__name__)

# Silver tables written as one folder per academic year.
PARTITIONED_BY_YEAR = ("fact_academic_performance", "fact_attendance",
                       "fact_reinscription", "fact_dropout")


def folder_sources(spark: SparkSession, raw_dir: str) -> Callable[[Resource], list[Source]]:
    """Sources of a folder of multi-source extracts, found once per table."""
    found: dict[str, list[Source]] = {}

    def sources_for(r: Resource) -> list[Source]:
        if r.table not in found:
            found[r.table] = discover_sources(spark, raw_dir, r.table)
        return found[r.table]
    return sources_for


def all_view_sources(spark: SparkSession, raw_dir: str, r: Resource) -> list[Source]:
    """Sources that have the resource's table or, where that is missing, its fallback."""
    return discover_sources(spark, raw_dir, r.table, *([r.fallback] if r.fallback else []))


def report(statuses: Sequence[LoadStatus]) -> Sequence[LoadStatus]:
    """Log the sources that failed or used the fallback; raise where a resource got nothing at all."""
    for s in statuses:
        if s.status != "loaded":
            log.warning("%s of %s: %s%s", s.resource, s.source_db, s.status, f" ({s.error})" if s.error else "")
    for name in {s.resource for s in statuses}:
        errors = [f"{s.source_db}: {s.error}" for s in statuses if s.resource == name and s.status == "failed"]
        if len(errors) == sum(s.resource == name for s in statuses):
            raise RuntimeError(f"{name} could be loaded from no source; {'; '.join(errors)}")
    return statuses


def load_bronze(wh: Warehouse, sources_for: Callable[[Resource], Sequence[Source]],
                names: Sequence[str] | None = None,
                backfill: str | None = None) -> list[LoadStatus]:
    """Load every resource with its own mode (replace or cursor append)."""
    return wh.load_all(sources_for, names, backfill)


def _write_all(wh: Warehouse, layer: str, tables, parallel: int) -> list[str]:
    # Plans are built first (on this thread), then written as concurrent jobs.
    plans = [(name, tables[name]) for name in tables]

    def write(item):
        name, df = item
        parts = ("anio_academico",) if layer == "silver" and name in PARTITIONED_BY_YEAR else ()
        # Sorting inside each task (no shuffle) clusters a student's rows,
        # so Parquet statistics let student lookups skip row groups.  The year
        # comes first where it has folders, or writing would sort once more.
        keys = [*parts, *(c for c in ("alumno_id", "anio_academico") if c in df.columns and c not in parts)]
        if keys:
            df = df.sortWithinPartitions(*keys)
        wh.write_table(layer, name, df, parts)
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(write, plans))


def rebuild_silver(wh: Warehouse, as_of: dt.date | None = None, parallel: int = 4) -> list[str]:
    """Rebuild all dimensions and facts from the stored raw layer."""
    bronze = Layer({name: (lambda n=name: wh.read(n)) for name in RESOURCES})
    return _write_all(wh, "silver", silver_tables(bronze, as_of), parallel)


def rebuild_gold(wh: Warehouse, parallel: int = 4) -> list[str]:
    """Rebuild the marts and feature tables from the stored silver layer.

    Tables built from other gold tables come last and read those as stored, so
    nothing is computed twice.
    """
    silver = Layer({name: (lambda n=name: wh.read(n, "silver")) for name in wh.tables("silver")})
    tables = gold_tables(silver)
    first = [name for name in tables if name not in BUILT_FROM_GOLD]
    _write_all(wh, "gold", {name: tables[name] for name in first}, parallel)
    ready = gold_tables(silver, Layer({name: (lambda n=name: wh.read(n, "gold")) for name in first}))
    _write_all(wh, "gold", {name: ready[name] for name in BUILT_FROM_GOLD}, parallel)
    return list(tables)


def refresh_academic_summary(wh: Warehouse) -> bool:
    """Bring the stored academic summary up to date with the stored history.

    Only students with rows in batches that the mart doesn't know yet are
    computed again, over all their years, and stored beside the others' rows.
    One commit row makes them visible, so readers see the old or the new mart.
    A missing mart is built whole.  Returns whether anything changed; without
    new batches nothing does, and a refresh that stopped midway just runs again.
    """
    name = "mart_student_academic_summary"
    batches = wh.batches("raw", "historia_academica")
    known = {p for c in wh.batches("gold", name) for p in c.covers or []}
    new = [c for c in batches if c.path not in known and not (c.covers and known.issuperset(c.covers))]
    history = wh.read("historia_academica")
    if known and not new:
        return False
    if known:
        changed = wh.rows(new).select("alumno").distinct()
        history = history.join(changed, "alumno", "left_semi")
    wh.write_table("gold", name, mart_student_academic_summary(fact_academic_performance(history)),
                   key="alumno_id" if known else None, covers=[c.path for c in batches])
    return True


def layer_summary(wh: Warehouse, layer: str, names: Sequence[str]) -> DataFrame:
    """Rows per stored table of a layer."""
    parts = [wh.read(n, layer).agg(F.lit(layer).alias("layer"), F.lit(n).alias("tabla"),
                                   F.count(F.lit(1)).alias("filas")) for n in names]
    return reduce(DataFrame.unionByName, parts)


def full_refresh(wh: Warehouse, sources_for: Callable[[Resource], Sequence[Source]],
                 as_of: dt.date | None = None, backfill: str | None = None) -> DataFrame:
    """Load all sources, then rebuild silver and gold; rows per table."""
    statuses = report(load_bronze(wh, sources_for, backfill=backfill))
    silver = rebuild_silver(wh, as_of)
    gold = rebuild_gold(wh)
    loaded = sorted({s.resource for s in statuses if s.status != "failed"})
    return (layer_summary(wh, "raw", loaded)
            .unionByName(layer_summary(wh, "silver", silver))
            .unionByName(layer_summary(wh, "gold", gold)))
