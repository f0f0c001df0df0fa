"""The stored registry lookup: refreshes equal rebuilds, leave older files alone, and survive a crash."""

from __future__ import annotations

import datetime
import os

import pytest

from fleetcost.operators import enrichment, incremental
from fleetcost.operators.incremental import LookupStore

CONFORMED = "file_id long, sheet_no int, row_no int, plate_text string, value_text string, manuf_text string, model_text string"
DAYS = [datetime.datetime(2024, 1, d) for d in range(1, 9)]


def listing(spark, days: dict[int, int]):
    return spark.createDataFrame([(i, DAYS[d]) for i, d in days.items()], "file_id long, modified_at timestamp")


def registry(spark, said: dict[int, dict[str, int]]):
    """Made-up registry rows: what each workbook says a plate is worth."""
    return spark.createDataFrame([(i, 1, n + 2, p, str(v), "2020", None) for i, plates in said.items() for n, (p, v) in enumerate(plates.items())], CONFORMED)


def values(df) -> dict[str, int]:
    return {r.plate: int(r.equip_value) for r in df.collect()}


def data_files(path) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_refreshes_equal_a_rebuild_and_change_no_stored_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_REFRESHES", 2)  # so that the store is also written whole in between
    said, days = {1: {"AAA": 100, "BBB": 50}, 2: {"BBB": 80, "CCC": 10}}, {1: 0, 2: 0}
    store = LookupStore(spark, f"{tmp_path}/store")
    store.build(listing(spark, days), registry(spark, said))
    for day, news in enumerate([{3: {"DDD": 5, "AAA": 300}}, {2: {"CCC": 7}}, {3: {}, 4: {"BBB": 60}}, {1: {"EEE": 9}}], 1):
        before = data_files(tmp_path)
        said, days = {**said, **news}, {**days, **dict.fromkeys(news, day)}
        changed = store.changed_files(listing(spark, days))
        assert {r.file_id for r in changed.collect()} == set(news)
        assert store.refresh(changed, registry(spark, said)) == len(news)
        assert before.items() <= data_files(tmp_path).items()
        assert values(store.lookup()) == values(enrichment.registry_lookup(registry(spark, said)))
        assert store.refresh(store.changed_files(listing(spark, days)), registry(spark, said)) == 0


def test_a_crash_before_the_log_line_leaves_the_earlier_lookup(spark, tmp_path, monkeypatch):
    store = LookupStore(spark, f"{tmp_path}/store")
    store.build(listing(spark, {1: 0}), registry(spark, {1: {"AAA": 100}}))
    said, files = registry(spark, {1: {"BBB": 5}}), listing(spark, {1: 1})

    def crash(*_):
        raise OSError("made up for the test")
    with monkeypatch.context() as m:
        m.setattr(LookupStore, "_publish", crash)
        with pytest.raises(OSError):
            store.refresh(store.changed_files(files), said)
    assert values(store.lookup()) == {"AAA": 100}
    assert store.refresh(store.changed_files(files), said) == 1 and values(store.lookup()) == {"BBB": 5}


def test_a_store_without_workbooks(spark, tmp_path):
    store = LookupStore(spark, f"{tmp_path}/store")
    store.build(listing(spark, {1: 0}).limit(0), registry(spark, {1: {"AAA": 1}}).limit(0))
    assert store.lookup().count() == 0
    assert store.refresh(listing(spark, {1: 0}), registry(spark, {1: {"AAA": 1}})) == 1
    assert values(store.lookup()) == {"AAA": 1}
