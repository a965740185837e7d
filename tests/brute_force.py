"""Brute-force reference implementations of the windows, processing one row at a time in arrival order."""

from __future__ import annotations

import random
from collections import defaultdict, namedtuple

Payment = namedtuple("Payment", "seq key created_at amount duration tag")
PAYMENT_SCHEMA = "seq BIGINT, key STRING, created_at BIGINT, amount DOUBLE, duration BIGINT, tag BIGINT"


def generate_edge_case_payments(count: int, seed: int = 0) -> list[Payment]:
    """Generate payments with a hot key, tied timestamps, late arrivals, clock skew and varying durations."""
    rng = random.Random(seed)
    payments = []
    for index in range(count):
        delay = rng.choice([0] * 12 + [1, 3, 40, 200, -15, 10**6])
        payments.append(
            Payment(
                seq=2**60 + 3 * index,
                key=rng.choice(
                    ["pooled"] * 6 + ["shop", "shop", "", f"user {rng.randrange(20)}"]
                ),
                created_at=index // 3 - delay,
                amount=rng.randrange(-40, 400) / 4,
                duration=[30, 5, 0, 100, 2 * 10**6][index * 5 // count],
                tag=rng.choice([None, *range(8)]),
            )
        )
    return payments


def compute_windows(
    payments, bounds_fn, eviction_cutoff_fn=None
) -> dict[int, list[Payment]]:
    """Return each payment's window, keyed by `seq`. Both callbacks take the current payment."""
    history, windows = defaultdict(list), {}
    for payment in sorted(payments, key=lambda row: row.seq):
        key_history = history[payment.key]
        key_history.append(payment)
        if eviction_cutoff_fn:
            key_history[:] = [
                row
                for row in key_history
                if row.created_at >= eviction_cutoff_fn(payment)
            ]
        start, end = bounds_fn(payment)
        windows[payment.seq] = [
            row for row in key_history if start <= row.created_at <= end
        ]
    return windows


def own_span(payment: Payment) -> tuple[int, int]:
    return payment.created_at - payment.duration, payment.created_at


def own_cutoff(payment: Payment) -> int:
    return payment.created_at - payment.duration


def compute_totals(window: list[Payment]) -> tuple:
    amounts = [row.amount for row in window]
    return len(amounts), sum(amounts), max(amounts, default=None)
