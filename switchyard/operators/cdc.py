"""Change data capture: change feeds applied as SCD Type 1 and Type 2 tables.

A change feed is a set of full-row envelopes: key columns, a ``sequence`` that orders the
changes of one key, and a delete flag. The result depends only on the *set* of changes,
never on arrival order, so late and replayed changes are harmless.

* ``scd1``: the highest-sequence change per key wins and replaces every column; if it is a
  delete the key has no row. Ties on sequence are broken deterministically (a delete wins,
  then the greatest tie-break column), which also makes a replayed batch idempotent. With
  ``keep_tombstones`` the deletes are kept so that a later fold cannot revive a key.
* ``scd2``: each key's changes in sequence order are cut into runs; a run starts at the first
  change, at a delete, after a delete, or where a tracked column changes (NULL equals NULL).
  Each upsert run is one version with values from its last change, ``valid_from`` its first
  sequence and ``valid_to`` the sequence of the next change (NULL while open).
* ``change_feed``: the row-level difference of two keyed snapshots as insert, delete,
  update_preimage and update_postimage rows.

SCD1 and the change feed are aggregations with map-side partial aggregation, so a key with
very many changes is reduced before the shuffle. SCD2 needs each key's changes in order and
is one window sort on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IS_DELETE = "_is_delete"
_WINNER = "_winner"


def _order_struct(sequence: str, tiebreak: Sequence[str], rest: Sequence[str]) -> Column:
    return F.struct(
        F.col(sequence).alias("_o_seq"),
        F.col(IS_DELETE).alias("_o_del"),
        *[F.col(c).alias(f"_o_t{i}") for i, c in enumerate(tiebreak)],
        *[F.col(c) for c in rest],
    )


def scd1(
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column,
    sequence: str = "sequence",
    tiebreak: Sequence[str] = ("event_id",),
    keep_tombstones: bool = False,
) -> DataFrame:
    """Current state per key from a change feed (SCD Type 1)."""
    df = changes.withColumn(IS_DELETE, F.coalesce(is_delete, F.lit(False)))
    return scd1_fold(df, keys, sequence, tiebreak, keep_tombstones)


def scd1_fold(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str = "sequence",
    tiebreak: Sequence[str] = ("event_id",),
    keep_tombstones: bool = False,
) -> DataFrame:
    """SCD1 over rows that already carry the ``_is_delete`` flag, such as a stored state
    with tombstones unioned with newly arrived changes."""
    cols = [c for c in changes.columns if c not in keys]
    rest = [c for c in cols if c != IS_DELETE]
    winner = changes.groupBy(*keys).agg(
        F.max(_order_struct(sequence, tiebreak, rest)).alias(_WINNER)
    )
    out = winner.select(
        *keys,
        *[F.col(f"{_WINNER}.{c}").alias(c) for c in rest],
        F.col(f"{_WINNER}._o_del").alias(IS_DELETE),
    )
    if keep_tombstones:
        return out
    return out.where(~F.col(IS_DELETE)).drop(IS_DELETE)


def scd1_by_period(
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column,
    period: Column,
    sequence: str = "sequence",
    tiebreak: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Current state of each key as it stood at the end of every period, in one pass.

    ``period`` is the period in which a change takes effect. Of the changes that took effect in
    a period or before, the one ``scd1`` would choose is the state at its end. Only the best
    change of each key and period leaves a task; the greatest of these so far is the state.

    One row per key and period with changes: the state's columns, ``_is_delete``,
    ``from_period`` and ``to_period`` (exclusive; NULL for the last)."""
    df = changes.withColumns({IS_DELETE: F.coalesce(is_delete, F.lit(False)), "from_period": period})
    rest = [c for c in changes.columns if c not in keys]
    best = df.groupBy(*keys, "from_period").agg(F.max(_order_struct(sequence, tiebreak, rest)).alias(_WINNER))
    w = Window.partitionBy(*keys).orderBy("from_period")
    state = best.select(
        *keys,
        F.max(_WINNER).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(_WINNER),
        "from_period",
        F.lead("from_period").over(w).alias("to_period"),
    )
    return state.select(
        *keys,
        *[F.col(f"{_WINNER}.{c}").alias(c) for c in rest],
        F.col(f"{_WINNER}._o_del").alias(IS_DELETE),
        "from_period",
        "to_period",
    )


# Sequence numbers that one task orders; a key's changes are cut at its multiples.
SEGMENT = 100_000


def _run_starts(w: Window, tracked: Sequence[str]) -> Column:
    prev_delete = F.lag(F.col(IS_DELETE)).over(w)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
    return prev_delete.isNull() | F.col(IS_DELETE) | prev_delete | changed


def _versions(
    marked: DataFrame, keys, cols, sequence, tiebreak, valid_from, valid_to
) -> DataFrame:
    """One version per upsert run from rows marked with ``_run``, ``_ends_run`` and
    ``_next_seq``."""
    runs = marked.groupBy(*keys, "_run").agg(
        F.max(_order_struct(sequence, tiebreak, cols)).alias(_WINNER),
        F.min(F.col(sequence)).alias(valid_from),
        F.max(F.when(F.col("_ends_run"), F.col("_next_seq"))).alias(valid_to),
        F.max(F.col(IS_DELETE)).alias(IS_DELETE),
    )
    return runs.where(~F.col(IS_DELETE)).select(
        *keys,
        *[F.col(f"{_WINNER}.{c}").alias(c) for c in cols],
        F.col(valid_from),
        F.col(valid_to),
    )


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column,
    tracked: Sequence[str],
    sequence: str = "sequence",
    tiebreak: Sequence[str] = ("event_id",),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    segment: int = SEGMENT,
) -> DataFrame:
    """Version history per key from a change feed (SCD Type 2), intervals in sequence units,
    half-open ``[valid_from, valid_to)``.

    Changes are ordered within segments of ``segment`` sequence numbers, so a key with very
    many changes is spread over many tasks. Runs are numbered inside each segment, then
    corrected at segment boundaries from a per-key window with one row per segment: whether a
    segment's first row really starts a run, how many runs precede the segment, and the
    sequence that follows its last row. A segment depends on the sequence number alone, so
    every part of the plan, and every rerun, cuts a key at the same places."""
    cols = [c for c in changes.columns if c not in keys]
    order = [F.col(sequence), F.col(IS_DELETE), *[F.col(c) for c in tiebreak]]
    df = changes.withColumns(
        {
            IS_DELETE: F.coalesce(is_delete, F.lit(False)),
            "_segment": F.coalesce(F.floor(F.col(sequence) / segment), F.lit(-1)),
        }
    )
    w = Window.partitionBy(*keys, "_segment").orderBy(*order)
    local = (
        df.withColumns(
            {
                "_run_start": _run_starts(w, tracked).cast("int"),
                "_next_seq": F.lead(F.col(sequence)).over(w),
            }
        )
        .withColumns(
            {
                "_local_run": F.sum("_run_start").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "_ends_run": F.lead("_run_start").over(w) == 1,
                "_is_last": F.lead(F.lit(1)).over(w).isNull(),
            }
        )
    )
    edge = F.struct(F.col(IS_DELETE).alias("d"), *[F.col(c).alias(f"t{i}") for i, c in enumerate(tracked)])
    segments = local.groupBy(*keys, "_segment").agg(
        F.min_by(edge, F.struct(*order)).alias("_first"),
        F.max_by(edge, F.struct(*order)).alias("_last"),
        F.min(F.col(sequence)).alias("_first_seq"),
        F.sum("_run_start").alias("_starts"),
    )
    sw = Window.partitionBy(*keys).orderBy("_segment")
    prev_last = F.lag("_last").over(sw)
    differs = F.lit(False)
    for i in range(len(tracked)):
        differs = differs | ~F.col(f"_first.t{i}").eqNullSafe(prev_last[f"t{i}"])
    true_start = prev_last.isNull() | F.col("_first.d") | prev_last["d"] | differs
    fixed = segments.withColumn("_true_first", true_start.cast("int")).withColumns(
        {
            "_offset": F.coalesce(
                F.sum(F.col("_starts") - 1 + F.col("_true_first")).over(
                    sw.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
            "_seg_next_seq": F.lead("_first_seq").over(sw),
            "_seg_next_start": F.lead("_true_first").over(sw) == 1,
        }
    ).select(*keys, "_segment", "_true_first", "_offset", "_seg_next_seq", "_seg_next_start")
    joined = local.join(fixed, [*keys, "_segment"], "inner")
    marked = joined.withColumns(
        {
            "_run": F.col("_offset") + F.col("_true_first") + F.col("_local_run") - 1,
            "_next_seq": F.when(F.col("_is_last"), F.col("_seg_next_seq")).otherwise(F.col("_next_seq")),
            "_ends_run": F.when(F.col("_is_last"), F.coalesce(F.col("_seg_next_start"), F.lit(False)))
            .otherwise(F.col("_ends_run")),
        }
    )
    return _versions(marked, keys, cols, sequence, tiebreak, valid_from, valid_to)


CHANGE_TYPE = "change_type"


def _feed_entries(sides: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Entries that lead from image ``_b`` to image ``_a`` of a row (NULL: there is none)."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))

    def entry(kind: str, image: str) -> Column:
        return F.struct(F.lit(kind).alias(CHANGE_TYPE), F.col(image).alias("_img"))

    entries = (
        F.when(F.col("_b").isNull(), F.array(entry("insert", "_a")))
        .when(F.col("_a").isNull(), F.array(entry("delete", "_b")))
        .otherwise(F.array(entry("update_preimage", "_b"), entry("update_postimage", "_a")))
    )
    present = F.col("_b").isNotNull() | F.col("_a").isNotNull()
    differing = sides.where(present & ~(F.col("_b").isNotNull() & F.col("_a").isNotNull() & same))
    return differing.select(*keep, F.explode(entries).alias("_c")).select(
        *keep, F.col(f"_c.{CHANGE_TYPE}").alias(CHANGE_TYPE), *[F.col(f"_c._img.{c}").alias(c) for c in columns]
    )


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row-level changes from snapshot ``before`` to snapshot ``after`` (both keyed by
    ``keys``): ``insert`` (only after), ``delete`` (only before, with the before row),
    ``update_preimage`` + ``update_postimage`` (present in both, some column differs,
    NULL equal to NULL). Unchanged keys give nothing. Applying the feed to ``before``
    gives ``after``.

    Planned as one aggregation over the union of both snapshots, so each side is shuffled
    once and no join is needed."""
    cols = after.columns
    img = F.struct(*[F.col(c) for c in cols])
    tagged = before.select(*keys, img.alias("_b"), F.lit(None).alias("_a")).unionByName(
        after.select(*keys, F.lit(None).alias("_b"), img.alias("_a")),
        allowMissingColumns=False,
    )
    sides = tagged.groupBy(*keys).agg(F.max("_b").alias("_b"), F.max("_a").alias("_a"))
    return _feed_entries(sides, cols)


def scd1_change_feed(
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column,
    in_before: Column,
    columns: Sequence[str],
    sequence: str = "sequence",
    tiebreak: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Change feed of an SCD1 table (state columns ``columns``) between two refreshes, from
    one pass over the changes: ``in_before`` marks the changes the earlier refresh had
    seen. Both winners of a key are found in the same aggregation, so the change log is
    read and shuffled once."""
    df = changes.select(
        *columns,
        F.coalesce(is_delete, F.lit(False)).alias(IS_DELETE),
        F.coalesce(in_before, F.lit(False)).alias("_in_before"),
    )
    in_before = F.col("_in_before")
    cols = [c for c in columns if c not in keys]
    order = _order_struct(sequence, tiebreak, cols)
    both = df.groupBy(*keys).agg(
        F.max(F.when(in_before, order)).alias("_bw"), F.max(order).alias("_aw")
    )
    out_cols = [*keys, *cols]

    def image(winner: str) -> Column:
        return F.when(
            F.col(winner).isNotNull() & ~F.col(f"{winner}._o_del"),
            F.struct(*[F.col(k) for k in keys], *[F.col(f"{winner}.{c}").alias(c) for c in cols]),
        )

    sides = both.select(*keys, image("_bw").alias("_b"), image("_aw").alias("_a"))
    return _feed_entries(sides, out_cols)


def scd1_change_log(
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column,
    refresh: Column,
    columns: Sequence[str],
    sequence: str = "sequence",
    tiebreak: Sequence[str] = ("event_id",),
) -> DataFrame:
    """What every refresh changes in an SCD1 table (state columns ``columns``) that starts empty:
    ``refresh`` and the entries of ``change_feed`` between the states before and after it.

    ``refresh`` is the refresh that brings a change in. A key's states are compared with each
    other, one row per key and refresh with changes, so no state of the whole table is built."""
    states = scd1_by_period(
        changes.select(*dict.fromkeys([*columns, sequence, *tiebreak]), is_delete.alias("_deleted"), refresh.alias("_refresh")),
        keys, F.col("_deleted"), F.col("_refresh"), sequence, tiebreak,
    )
    image = F.when(~F.col(IS_DELETE), F.struct(*[F.col(c) for c in columns]))
    w = Window.partitionBy(*keys).orderBy("from_period")
    sides = states.select(F.col("from_period").alias("refresh"), image.alias("_a"), F.lag(image).over(w).alias("_b"))
    return _feed_entries(sides, columns, ["refresh"])


def apply_change_feed(before: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed to a snapshot: the inverse of ``change_feed``, used to check it."""
    cols = before.columns
    touched = feed.select(*keys).distinct()
    kept = before.join(touched, list(keys), "left_anti").select(*cols)
    added = feed.where(F.col(CHANGE_TYPE).isin("insert", "update_postimage")).select(*cols)
    return kept.unionByName(added)
