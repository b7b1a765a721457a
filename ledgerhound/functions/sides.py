"""Helpers for aggregating the send and receive sides of transfers in one pass over the account legs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEND = "send"
RECV = "recv"
SIDES = (SEND, RECV)
OPPOSITE_SIDE = {SEND: RECV, RECV: SEND}


def when_side(side: str, value: Column | str) -> Column:
    """Return ``value`` (a column or column name) for legs on ``side``, else null so aggregates skip it."""
    if isinstance(value, str):
        return F.expr(f"CASE WHEN side = '{side}' THEN `{value}` END")
    return F.when(F.col("side") == side, value)


def count_legs(side: str, flag: str = "true") -> Column:
    """Count the legs on ``side`` where the boolean column ``flag`` is true."""
    return F.expr(f"count_if(side = '{side}' AND {flag})")


def counts_per_side(prefix: str, condition: Column | str) -> list[Column]:
    """Count the legs matching ``condition`` as ``<prefix>_send_count`` and ``<prefix>_recv_count``."""
    return [
        F.count_if(when_side(side, condition)).alias(f"{prefix}_{side}_count")
        for side in SIDES
    ]
