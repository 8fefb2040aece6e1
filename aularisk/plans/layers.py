"""Access to a layer's tables by name, computed lazily and at most once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from aularisk.sources.raw import RawTables
from aularisk.sources.resources import RESOURCES


class Layer(Mapping):
    """A name -> DataFrame mapping whose entries are built on first use."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def first_load_views(raw: RawTables, backfill: str | None = None) -> Layer:
    """The raw layer as a first full load would store it.

    Lets every silver and gold plan run straight from extracts, without a
    stored warehouse; the result equals loading and then rebuilding.  Tables
    hold only the columns that those plans read, so that removing repeated
    rows doesn't read and shuffle the others.
    """
    def build(name):
        res = RESOURCES[name]

        def load() -> DataFrame:
            df = raw[res.table]
            return res.first_load(df.select([c for c in df.columns if not res.used or c in res.used]), backfill)
        return load
    return Layer({name: build(name) for name in RESOURCES})
