"""The facts store: merges equal a rebuild, leave stored files alone, and survive a crash at any step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetcost.operators import facts_store
from fleetcost.operators.enrichment import build_facts
from fleetcost.operators.cleaning import clean_ledger
from fleetcost.plans.fleet import Fleet


def contents(df) -> list:
    return sorted(df.collect(), key=str)


def files(path: str) -> dict[str, float]:
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(path) for n in names if n.startswith("part-")}


@pytest.fixture(scope="module")
def ledger(spark, small_tables):
    fleet = Fleet(spark, small_tables)
    raw = fleet.raw_ledger.where("row_seq % 7 = 0").persist()
    return raw, fleet.lookup.persist()


def test_merge_equals_rebuild_and_survives_crashes(spark, ledger, tmp_path, monkeypatch):
    raw, lookup = ledger
    store = facts_store.FactsStore(spark, f"{tmp_path}/store", lookup)
    plate = raw.groupBy("plate").count().where("count > 3 and plate rlike '^[A-Z]{3}[0-9]'").orderBy("plate").first()[0]
    late = F.coalesce((F.col("plate") == plate) & (F.col("row_seq") % 2 == 0), F.lit(False))
    store.build(raw.where(~late))
    before, stored = contents(store.facts()), files(tmp_path)

    def crash(*_):
        raise OSError("no space left")

    with monkeypatch.context() as m:  # both tables are written, the log isn't
        m.setattr(store, "_publish", crash)
        with pytest.raises(OSError):
            store.merge(raw.where(late))
    assert contents(store.facts()) == before
    assert store.merge(raw.where(late)) == raw.where(late).select("row_seq").distinct().count() > 0
    assert store.merge(raw) == 0
    expected = contents(build_facts(clean_ledger(raw), lookup))
    assert contents(store.facts()) == expected != before
    assert stored.items() <= files(tmp_path).items()
    newest = store._generations()[-1]
    added = store._read("facts", facts_store.FACTS, [newest])
    assert [r[0] for r in added.select("plate").distinct().collect()] == [plate.strip().upper()]

    monkeypatch.setattr(facts_store, "MOST_GENERATIONS", 1)
    store.merge(raw.limit(0))
    assert len(store._generations()) == 1 and contents(store.facts()) == expected


def test_a_store_fed_by_merges_only(spark, ledger, tmp_path):
    raw, lookup = ledger
    store = facts_store.FactsStore(spark, str(tmp_path), lookup)
    store.create()
    assert store.facts().count() == 0
    for part in (0, 1):
        store.merge(raw.where(F.col("row_seq") % 2 == part))
    assert contents(store.facts()) == contents(build_facts(clean_ledger(raw), lookup))


def test_building_drops_copies_as_it_writes(spark, ledger, tmp_path, monkeypatch):
    """One plate has all lines, a third of them sent twice; no other copy of the lines is stored."""
    raw, lookup = ledger
    one = raw.withColumn("plate", F.lit("ABC1D23"))
    store = facts_store.FactsStore(spark, str(tmp_path), lookup)
    monkeypatch.setattr(facts_store, "checkpointed", None)
    store.build(one.unionByName(one.where("row_seq % 3 = 0")))
    assert store.lines().count() == one.select("row_seq").distinct().count()
    assert contents(store.facts()) == contents(build_facts(clean_ledger(one), lookup))


def test_merging_stores_no_second_copy_of_lines(spark, ledger, tmp_path, monkeypatch):
    """Besides the store itself, only numbers of known lines and plates are written, and each fact's lines lie in one file."""
    raw, lookup = ledger
    store = facts_store.FactsStore(spark, str(tmp_path), lookup)
    store.create()
    kept, checkpointed = [], facts_store.checkpointed
    monkeypatch.setattr(facts_store, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    assert store.merge(raw) == raw.select("row_seq").distinct().count()
    assert kept == [["row_seq"], ["plate"]]
    lines = store._read("lines", facts_store.LINES, store._generations())
    facts = lines.select("plate", "month").distinct().count()
    assert lines.select("plate", "month", F.input_file_name()).distinct().count() == facts
