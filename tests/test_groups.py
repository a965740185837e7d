import time

import pytest

from txwatch.operators import groups
from txwatch.operators.groups import BATCHES_AHEAD, prefetch_batches


def test_prefetch_preserves_order_and_propagates_errors():
    def failing_source():
        yield from range(100)
        raise OSError("connection lost")

    received = []
    with pytest.raises(OSError, match="connection lost"):
        received.extend(prefetch_batches(failing_source()))
    assert received == list(range(100))


def test_prefetch_applies_backpressure_when_consumer_stalls():
    fetched = []
    batches = prefetch_batches(fetched.append(i) for i in range(1000))
    next(batches)
    time.sleep(2.5)
    assert BATCHES_AHEAD + 2 < len(fetched) < 2 * BATCHES_AHEAD
    assert len(list(batches)) == 999


def test_prefetch_buffer_is_bounded(monkeypatch):
    monkeypatch.setattr(groups, "MOST_BATCHES_AHEAD", 4)
    fetched = []
    batches = prefetch_batches(fetched.append(i) for i in range(1000))
    next(batches)
    time.sleep(0.5)
    assert len(fetched) == 6 and len(list(batches)) == 999
