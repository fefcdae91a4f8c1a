"""The slot fact store after a stop in mid-batch, and the ledger stream on a new ledger."""

from __future__ import annotations

from pathlib import Path

import pytest

from attendlens.operators import marts
from attendlens.operators.facts import build_facts, fact_appointments
from attendlens.operators.staging import stage_appointments
from attendlens.plans.feeds import StagedFeeds
from attendlens.sources.feeds import read_feed
from attendlens.streaming import changelog
from attendlens.streaming.ledger import ledger_rows, start_ledger_stream
from attendlens.streaming.slots import RANGE, RANGE_FOLDERS, SlotFactStore, monthly_rates


def test_a_batch_repeated_after_a_stop_between_its_writes(spark, sf0001, scratch_dir, monkeypatch):
    feeds = StagedFeeds(spark, sf0001)
    billing = read_feed(spark, sf0001, "billing_lines")
    store = SlotFactStore(spark, scratch_dir, feeds.patients, feeds.doctors, billing, ids_per_range=700)
    slots = read_feed(spark, sf0001, "appointments").filter("appointment_id IS NOT NULL")
    store.on_slots(slots.filter("appointment_id % 2 = 0"), 0)
    write = changelog.write_version

    def stop_before_months(rows, folder, *others):
        if folder == store.month_log:
            raise InterruptedError
        write(rows, folder, *others)

    later = slots.filter("appointment_id % 2 = 1")
    with monkeypatch.context() as patch:
        patch.setattr(changelog, "write_version", stop_before_months)
        with pytest.raises(InterruptedError):
            store.on_slots(later, 1)
    store.on_slots(later, 1)
    expected = marts.no_show_by_month(feeds.fact.filter("appointment_id IS NOT NULL"))
    found = monthly_rates(store.current_month_counts()).select(*expected.columns)
    assert found.count() > 0
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_a_batch_reads_nothing_of_other_ranges(spark, sf0001, scratch_dir):
    feeds = StagedFeeds(spark, sf0001)
    billing = read_feed(spark, sf0001, "billing_lines")
    # With one record per patient and provider, each slot has one fact row.
    once = feeds.patients.dropDuplicates(["patient_id"]), feeds.doctors.dropDuplicates(["doctor_id"])
    store = SlotFactStore(spark, scratch_dir, *once, ids_per_range=100)
    slots = read_feed(spark, sf0001, "appointments").filter("rescheduled_to_id IS NULL AND rescheduled_from_id IS NULL")
    first = slots.agg({"appointment_id": "min"}).first()[0] // 100
    of_range = "appointment_id div 100 = {}"
    for n in range(3):
        store.on_slots(slots.filter(of_range.format(first + n)), n)
        store.on_billing(billing.filter(of_range.format(first + n)), n)
    for file in Path(scratch_dir).glob(f"*/*/{RANGE}=*/*.parquet"):
        file.write_bytes(b"cannot be read")
    store.on_slots(slots.filter(of_range.format(first + 3)), 3)
    store.on_billing(billing.filter(of_range.format(first + 3)), 3)
    counted = store.current_month_counts().agg({"total_appointments": "sum"}).first()[0]
    assert counted == slots.filter(f"appointment_id div 100 BETWEEN {first} AND {first + 3}").count()


def test_spread_ids_late_bills_and_repeated_slots(spark, sf0001, scratch_dir):
    feeds = StagedFeeds(spark, sf0001)
    store = SlotFactStore(spark, scratch_dir, feeds.patients, feeds.doctors, ids_per_range=1)
    slots, billing = (read_feed(spark, sf0001, name) for name in ("appointments", "billing_lines"))
    slots = slots.filter("appointment_id % 8 < 4").unionByName(slots.filter("appointment_id % 8 = 0"))
    store.on_slots(slots.filter("appointment_id % 8 < 2"), 0)
    store.on_billing(billing.filter("billing_id % 2 = 0"), 0)
    store.on_slots(slots.filter("appointment_id % 8 BETWEEN 2 AND 3 OR appointment_id % 40 = 0"), 1)
    store.on_billing(billing.filter("billing_id % 2 = 1"), 1)
    # Bills need no fact rows written again, and a load of many ranges makes few folders.
    assert len(list(Path(store.fact_log).glob("version=*"))) == 2
    assert len(list(Path(scratch_dir).glob(f"slots/*0/{RANGE}=*"))) <= RANGE_FOLDERS
    seen = slots.unionByName(slots.filter("appointment_id % 40 = 0"))
    expected = fact_appointments(build_facts(stage_appointments(seen), feeds.billing, feeds.patients, feeds.doctors))
    found = store.current_fact()
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_ledger_stream_starts_without_a_ledger(spark, sf0001, scratch_dir):
    decisions = read_feed(spark, sf0001, "review_decisions")
    decisions.write.parquet(f"{scratch_dir}/landing")
    query = start_ledger_stream(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/progress", f"{scratch_dir}/ledger", decisions
    )
    query.processAllAvailable()
    query.stop()
    ledger = ledger_rows(spark, f"{scratch_dir}/ledger")
    assert ledger.count() == ledger.select("appointment_id").distinct().count() > 0
