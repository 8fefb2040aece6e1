"""The history stream: restartable, de-duplicated, accepting late rows.

The landing files hold made-up history rows written by the test.
"""

from __future__ import annotations

import datetime as dt

from aularisk.session import new_folder
from aularisk.sources.warehouse import Warehouse
from aularisk.streaming import history_ingest
from aularisk.streaming.history_ingest import HISTORY_STREAM_SCHEMA, start_history_ingest
from fakes import FakeRaw, evaluation


def _write(spark, data_dir, folder, rows):
    df = FakeRaw(spark, f"{data_dir}/sf0.001", historia_academica=rows)["historia_academica"]
    df.select(*HISTORY_STREAM_SCHEMA.fieldNames()).coalesce(1).write.parquet(folder)


def test_stream_restarts_without_loss_or_repeats(spark, data_dir):
    landing = new_folder(spark, "test-landing")
    wh = Warehouse.create(spark, "test-stream")
    _write(spark, data_dir, f"{landing}/a", [evaluation(1, 2020, "P", "8"),
                                              evaluation(1, 2020, "P", "8"),
                                              evaluation(2, 2021, "D", "2")])
    start_history_ingest(spark, wh, f"{landing}/*").awaitTermination()
    assert wh.read("historia_academica").count() == 2
    # Later files: a re-delivered row, a late row, an undated row and a new one.
    _write(spark, data_dir, f"{landing}/b", [
        evaluation(2, 2021, "D", "2"), evaluation(3, 1999, "P", "7"),
        evaluation(4, 2020, "P", "6", fecha=None), evaluation(5, 2030, "P", "9")])
    start_history_ingest(spark, wh, f"{landing}/*").awaitTermination()
    # A restart with nothing new adds nothing.
    start_history_ingest(spark, wh, f"{landing}/*").awaitTermination()
    stored = wh.read("historia_academica")
    assert sorted(r.alumno for r in stored.collect()) == [1, 2, 3, 4, 5]
    assert stored.select("dwh_pk").distinct().count() == 5
    assert dt.date(1999, 6, 1) in [r.fecha for r in stored.collect()]


def test_batch_is_compared_by_date_before_rows_are_fingerprinted(spark, data_dir, monkeypatch):
    seen = []
    found = history_ingest._stored_candidates
    monkeypatch.setattr(history_ingest, "_stored_candidates",
                        lambda wh, batch, path: seen.append(batch.columns) or found(wh, batch, path))
    rows = FakeRaw(spark, f"{data_dir}/sf0.001", historia_academica=[evaluation(1, 2020, "P", "8")])["historia_academica"]
    wh = Warehouse.create(spark, "test-batch")
    for i in range(2):
        history_ingest.process_batch(wh, "test", rows, i)
    assert wh.read("historia_academica").count() == 1
    assert all("dwh_pk" not in columns for columns in seen)
