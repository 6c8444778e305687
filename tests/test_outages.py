"""Tests for the circuit breaker, using synthetic batches and sinks with injected failures."""

import json
from dataclasses import replace
from itertools import count

import pytest

from tests.builders import (
    SimulatedCrash,
    with_crashing_ledger,
    make_delivery,
    make_envelope,
    make_queue_df,
    record,
)
from tests.comparison import assert_same_rows, collect_rows
from wattloom.ingest import Warehouse
from wattloom.operators.verdicts import validate_queue_messages
from wattloom.sensors import GAS, IAQ
from wattloom.session import cached
from wattloom.sinks import AppendTable
from wattloom.sources.schemas import QUEUE_MESSAGES
from wattloom.streaming.outages import (
    CircuitBreaker,
    CircuitBreakerWarehouse,
    outage_journal_table,
)

AIR = make_envelope("iaq", record(value=1))
GAS_BODY = make_envelope("gas", record(temp=2), record(temp=3))


class FlakySink(AppendTable):
    is_down, tries = False, 0

    def append(self, df, commit_id=None):
        self.tries += 1
        if self.is_down:
            raise OSError("made-up outage")
        return super().append(df, commit_id)


class RestartingService:
    """Commits each batch through a new CircuitBreakerWarehouse to simulate a stream restart between batches."""

    def __init__(self, spark, root):
        self.spark = spark
        self.receipts = count()
        self.batches = count()
        self.air, self.gas = (
            FlakySink(spark, root / sensor.name, sensor.schema) for sensor in (IAQ, GAS)
        )
        destinations = {"iaq": self.air, "gas": self.gas}
        self.warehouse = replace(
            Warehouse.at(spark, root, QUEUE_MESSAGES), destinations=destinations
        )

    def batch(self, *bodies):
        deliveries = [
            make_delivery(next(self.receipts), body, message_id=body) for body in bodies
        ]
        return (
            validate_queue_messages(make_queue_df(self.spark, deliveries)),
            f"batch-{next(self.batches)}",
        )

    def commit(
        self, validated_df, commit_id, breaker=CircuitBreaker(2, 2), warehouse=None
    ):
        with cached(validated_df):
            return CircuitBreakerWarehouse(
                warehouse or self.warehouse, breaker
            ).commit_snapshot(validated_df, commit_id)

    def history(self, sensor_type):
        journal_df = (
            outage_journal_table(self.warehouse)
            .read()
            .filter(f"sensor_type = '{sensor_type}'")
            .orderBy("batch")
        )
        return collect_rows(
            journal_df.select("status", "rows_arrived", "rows_written", "rows_waiting")
        )


@pytest.fixture
def service(spark, tmp_path):
    return RestartingService(spark, tmp_path)


def test_failing_sink_backs_off_and_catches_up_without_blocking_other_sinks(service):
    steps = [
        (True, [GAS_BODY, "{"], ("failed", 2, 0, 2)),
        (True, [], ("failed", 0, 0, 2)),
        (True, [GAS_BODY, make_envelope("gas")], ("paused", 2, 0, 4)),
        (True, [GAS_BODY], ("failed", 2, 0, 6)),
        (False, [], ("paused", 0, 0, 6)),
        (False, [], ("written", 0, 6, 0)),
        (False, [], ("idle", 0, 0, 0)),
        (True, [GAS_BODY], ("failed", 2, 0, 2)),
        (False, [GAS_BODY], ("written", 2, 4, 0)),
    ]
    for service.gas.is_down, bodies, _ in steps:
        service.commit(*service.batch(AIR, *bodies), CircuitBreaker(failures=2, rest=1))

    assert service.history("gas") == [entry for _, _, entry in steps]
    assert service.history("iaq") == [("written", 1, 1, 0)] * len(steps)
    assert service.gas.tries == 6
    assert_same_rows(
        service.warehouse.balance(), [("iaq", 9, 0, 0, 9, 9), ("gas", 6, 1, 4, 10, 10)]
    )
    assert_same_rows(
        service.warehouse.ledger.read().select("body").dropna(),
        [("{",), *[(GAS_BODY,)] * 4],
    )


def test_overlapping_outages_replay_their_backlogs_independently(service):
    for service.air.is_down, service.gas.is_down in [
        (True, True),
        (False, True),
        (True, True),
        (False, False),
    ]:
        result = service.commit(
            *service.batch(AIR, GAS_BODY), CircuitBreaker(failures=9)
        )
    assert (result.rows_written, result.held) == ({"gas": 8, "iaq": 2}, {})
    assert (service.air.read().count(), service.gas.read().count()) == (4, 8)


def test_crashes_during_backlog_replay_do_not_lose_or_duplicate_rows(
    service, monkeypatch
):
    service.gas.is_down = True
    service.commit(*service.batch(GAS_BODY))
    service.gas.is_down, batch = False, service.batch(GAS_BODY)

    def crash(*_):
        raise SimulatedCrash("after acknowledging")

    with pytest.raises(SimulatedCrash):
        service.commit(*batch, warehouse=with_crashing_ledger(service.warehouse))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CircuitBreakerWarehouse, "_note", crash)
        service.commit(*batch)
    service.commit(*batch)
    service.commit(*batch)
    assert service.history("gas") == [("failed", 2, 0, 2), ("written", 2, 4, 0)]
    assert service.gas.read().count() == 4
