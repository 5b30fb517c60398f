"""Row-by-row model of a micro-batch stream with a watermark and deduplication within it,
used to check the set-based evaluation."""

from __future__ import annotations

import datetime as dt
from collections import OrderedDict


def simulate(rows, key, event_time, trigger, order, valid, delay=dt.timedelta(minutes=10)):
    """Returns (kept valid rows, late rows) for rows seen trigger by trigger in ``order``."""
    rows = sorted(rows, key=lambda r: (r[trigger], *[r[o] for o in order]))
    by_trigger = OrderedDict()
    for r in rows:
        by_trigger.setdefault(r[trigger], []).append(r)
    greatest, state, out, late = None, {}, [], []
    for number, batch in enumerate(by_trigger.values()):
        mark = greatest - delay if greatest is not None else None
        for r in batch:
            if r[event_time] is not None and mark is not None and r[event_time] <= mark:
                late.append(r)
                continue
            k = r[key]
            if k in state:
                # A kept row without a time blocks its id until its trigger ends.
                seen, until = state[k]
                if seen == number or mark is None or (until is not None and mark < until):
                    continue
            state[k] = number, r[event_time] + delay if r[event_time] is not None else None
            if valid(r):
                out.append(r)
        for r in batch:
            if r[event_time] is not None:
                greatest = r[event_time] if greatest is None else max(greatest, r[event_time])
    return out, late


def closed_windows(rows, minutes=5, delay=dt.timedelta(minutes=10)):
    if not rows:
        return {}
    mark = max(r["event_time"] for r in rows) - delay
    epoch = dt.datetime(1970, 1, 1)
    size = dt.timedelta(minutes=minutes)
    out = {}
    for r in rows:
        start = epoch + size * ((r["event_time"] - epoch) // size)
        if start + size > mark:
            continue
        acc = out.setdefault((start, r["event_type"]), [0, None, None, None])
        acc[0] += 1
        for i, c in enumerate(["bytes_up", "bytes_down", "duration_seconds"], start=1):
            if r[c] is not None:
                acc[i] = (acc[i] or 0) + r[c]
    return {k: tuple(v) for k, v in out.items()}
