"""Event-time semantics of a micro-batch stream, evaluated over its recorded arrivals.

A stream that reads landing data one trigger at a time (for example one trigger per day of
arrivals) behaves as follows, for a watermark delay ``d``:

* the watermark of trigger ``t`` is the greatest event time seen in triggers before ``t``,
  minus ``d`` (no watermark in the first trigger);
* a row whose event time is at or before its trigger's watermark is late and dropped; a row
  without an event time is never late;
* deduplication within the watermark keeps the first row seen per key; a kept row blocks
  later rows with its key while it is live, that is until the watermark reaches its event
  time plus ``d`` (without an event time: until its trigger ends and there is a watermark);
  after that the key may be emitted again;
* a tumbling window is emitted once, when the watermark passes its end.

Structured Streaming computes this incrementally with a state store (see
``switchyard.streaming``). The functions here compute the *same result* in one batch job
over the arrivals recorded in a landing table, for backfills, audits and exact tests:

1. per-trigger maxima (one row per trigger) give every trigger's watermark; the trigger
   table is bounded by the number of triggers, not by the data, and is broadcast;
2. the first row per (key, trigger) is found with a partial aggregation, so a hot key is
   reduced map-side before any shuffle;
3. per key, the at most one-per-trigger candidates are folded in trigger order with the
   ``aggregate`` higher-order function to decide which are kept.

Everything stays in built-in expressions; the only per-key array is bounded by the number
of triggers, however many rows share the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIGGER = "_trigger"
WATERMARK = "watermark"


def _interval(delay: str) -> Column:
    return F.expr(f"INTERVAL {delay}")


def trigger_watermarks(
    df: DataFrame, event_time: str, delay: str, trigger: str = TRIGGER
) -> DataFrame:
    """One row per trigger: ``trigger, watermark`` where watermark is the greatest
    non-NULL event time of all earlier triggers minus ``delay`` (NULL for the first).
    Also ``max_event_time`` of the trigger itself."""
    per_trigger = df.groupBy(trigger).agg(F.max(event_time).alias("max_event_time"))
    # One row per trigger: the running maximum over earlier triggers is computed on a
    # table whose size is the number of triggers.
    earlier = Window.orderBy(trigger).rowsBetween(Window.unboundedPreceding, -1)
    return per_trigger.withColumn(
        WATERMARK, F.max("max_event_time").over(earlier) - _interval(delay)
    )


def final_watermark(df: DataFrame, event_time: str, delay: str) -> Column:
    """Watermark after the last trigger, as a scalar subquery column."""
    return df.agg((F.max(event_time) - _interval(delay)).alias("w")).scalar()


def with_watermark(
    df: DataFrame, event_time: str, delay: str, trigger: str = TRIGGER
) -> DataFrame:
    """Attach each row's trigger watermark (column ``watermark``)."""
    marks = trigger_watermarks(df, event_time, delay, trigger).select(trigger, WATERMARK)
    return df.join(F.broadcast(marks), trigger, "left")


def is_late(event_time: str) -> Column:
    """At or before the trigger's watermark; never for a NULL event time."""
    return F.coalesce(F.col(event_time) <= F.col(WATERMARK), F.lit(False))


def dedup_within_watermark(
    df: DataFrame,
    key: str,
    event_time: str,
    delay: str,
    order: Sequence[str],
    trigger: str = TRIGGER,
) -> DataFrame:
    """Rows kept by deduplication within the watermark, for on-time rows that carry their
    trigger and ``watermark`` columns. ``order`` gives the order in which rows are seen
    within a trigger (unique per row). Output has the input's columns."""
    cols = df.columns
    rest = [c for c in cols if c not in (key, *order)]
    # Only the first row of a key in a trigger can be kept: a kept row is live for the rest
    # of its own trigger. Partial aggregation reduces hot keys before the shuffle.
    firsts = df.groupBy(key, F.col(trigger).alias("_t")).agg(
        F.min_by(
            F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]),
            F.struct(*[F.col(c) for c in order]),
        ).alias("_row")
    )
    cand = F.struct(
        F.col("_t").alias("t"),
        F.col(f"_row.{WATERMARK}").alias("w"),
        (F.col(f"_row.{event_time}") + _interval(delay)).alias("exp"),
        F.col("_row").alias("row"),
    )
    # Sorted by trigger only, so rows may hold values that have no order (VARIANT).
    per_key = firsts.groupBy(key).agg(
        F.array_sort(
            F.collect_list(cand),
            lambda a, b: F.when(a["t"] < b["t"], -1).when(a["t"] > b["t"], 1).otherwise(0),
        ).alias("_c")
    )
    row_type = per_key.schema["_c"].dataType.elementType["row"].dataType.simpleString()
    fold = F.expr(
        f"""aggregate(
              _c,
              named_struct('has', false, 'exp', CAST(NULL AS TIMESTAMP),
                           'kept', CAST(array() AS array<{row_type}>)),
              (s, x) -> IF(
                  s.has AND (x.w IS NULL OR x.w < s.exp),
                  s,
                  named_struct('has', true, 'exp', x.exp,
                               'kept', array_append(s.kept, x.row))),
              s -> s.kept)"""
    )
    kept = per_key.select(F.col(key), F.explode(fold).alias("_row"))
    return kept.select(
        *[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols]
    )


def late_rows(
    df: DataFrame, event_time: str, delay: str, trigger: str = TRIGGER
) -> DataFrame:
    """Rows a stream would drop as late, with their trigger's ``watermark``."""
    return with_watermark(df, event_time, delay, trigger).where(is_late(event_time))


def on_time_deduplicated(
    df: DataFrame,
    key: str,
    event_time: str,
    delay: str,
    order: Sequence[str],
    trigger: str = TRIGGER,
) -> DataFrame:
    """Watermark, late-row drop and deduplication within the watermark, in that order, as a
    stream with one trigger per ``trigger`` value applies them. The rule of the consuming
    table is applied afterwards by the caller."""
    marked = with_watermark(df, event_time, delay, trigger)
    on_time = marked.where(~is_late(event_time))
    kept = dedup_within_watermark(on_time, key, event_time, delay, order, trigger)
    return kept.drop(WATERMARK)


def closed_tumbling_windows(
    df: DataFrame,
    event_time: str,
    delay: str,
    duration: str,
    group_by: Sequence[str],
    aggregates: Sequence[Column],
    trigger: str = TRIGGER,
) -> DataFrame:
    """Append-mode tumbling-window aggregate of a stream, evaluated over its arrivals.

    The stream's own watermark (from its input rows of earlier triggers) drops late input;
    windows are half-open and epoch-aligned; a window is emitted once its end is at or
    before the watermark after the last trigger. Output: ``window_start, window_end``,
    the group columns and the aggregates."""
    marked = with_watermark(df, event_time, delay, trigger)
    on_time = marked.where(~is_late(event_time))
    closed_by = final_watermark(df, event_time, delay)
    agg = on_time.groupBy(F.window(F.col(event_time), duration).alias("_w"), *group_by).agg(
        *aggregates
    )
    return agg.where(F.col("_w.end") <= closed_by).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *group_by,
        *[a for a in agg.columns if a not in ("_w", *group_by)],
    )
