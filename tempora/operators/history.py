"""Slowly changing dimensions of Type 2: one row per version with
``valid_from``, ``valid_to`` and an ``is_current`` flag.

Bounds are closed by default (a version is in force from ``valid_from`` to
``valid_to``, both inclusive, and the next version starts the day after it
ends). With ``bounds="half_open"`` a version is in force on
``valid_from <= d < valid_to`` and ends on the day the next one starts.
Open versions end on 9999-12-31. Windows partition by the entity key; a
key's versions are few, since each needs its own change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.dates import OPEN_END

CLOSED = "closed"
HALF_OPEN = "half_open"


def _in_force(at: Column, valid_from: str, valid_to: str, bounds: str) -> Column:
    if bounds == CLOSED:
        return (F.col(valid_from) <= at) & (at <= F.col(valid_to))
    if bounds == HALF_OPEN:
        return (F.col(valid_from) <= at) & (at < F.col(valid_to))
    raise ValueError(f"unknown bounds {bounds!r}")


def _end_before(next_start: Column, bounds: str) -> Column:
    return F.date_sub(next_start, 1) if bounds == CLOSED else next_start


def current_rows(history: DataFrame, flag: str = "is_current") -> DataFrame:
    """The versions in force now, by the current flag. Repeats are kept."""
    return history.where(F.col(flag))


def as_of(
    history: DataFrame,
    when: dt.date,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    bounds: str = CLOSED,
) -> DataFrame:
    """The versions in force on the date ``when``, whatever the flag says.

    The comparison is on the stored columns, so both bounds reach the
    Parquet scan as pushed filters.
    """
    return history.where(_in_force(F.lit(when), valid_from, valid_to, bounds))


def latest_changes(
    changes: DataFrame,
    keys: Sequence[str],
    effective: str,
    order: Sequence[str],
    attrs: Sequence[str],
) -> DataFrame:
    """One change per key and effective date: the greatest ``order`` values,
    then the greatest ``attrs`` (NULL lowest). Exact repeats count once.

    Columns: keys, ``effective``, attrs.
    """
    best = F.max(
        F.struct(
            *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
            *[F.col(c).alias(f"a{i}") for i, c in enumerate(attrs)],
        )
    ).alias("_best")
    won = changes.groupBy(*keys, effective).agg(best)
    return won.select(*keys, effective, *[F.col(f"_best.a{i}").alias(c) for i, c in enumerate(attrs)])


def build_history(
    changes: DataFrame,
    keys: Sequence[str],
    effective: str,
    attrs: Sequence[str],
    order: Sequence[str] = (),
    skip_unchanged: bool = True,
    bounds: str = CLOSED,
) -> DataFrame:
    """Derive a whole Type 2 dimension from a change log or repeated polls.

    Per key and effective date one change survives (see
    :func:`latest_changes`). With ``skip_unchanged`` a change that keeps
    every attribute (NULL equal to NULL) extends the current version instead
    of opening one. Columns: keys, attrs, ``valid_from``, ``valid_to``,
    ``is_current`` (true only on each key's last version).
    """
    survivors = latest_changes(changes, keys, effective, order, attrs)
    w = Window.partitionBy(*keys).orderBy(effective)
    if skip_unchanged:
        differs = F.lit(False)
        for a in attrs:
            differs = differs | ~F.col(a).eqNullSafe(F.lag(a).over(w))
        opens = F.lag(effective).over(w).isNull() | differs
        survivors = survivors.withColumn("_opens", opens).where(F.col("_opens")).drop("_opens")
    nxt = F.lead(effective).over(w)
    versions = survivors.withColumn("_next", nxt)
    return versions.select(
        *keys,
        *attrs,
        F.col(effective).alias("valid_from"),
        F.coalesce(_end_before(F.col("_next"), bounds), F.lit(OPEN_END)).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def apply_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    effective: str,
    attrs: Sequence[str],
    order: Sequence[str] = (),
    bounds: str = CLOSED,
    skip_unchanged: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply pending changes to a Type 2 history.

    Returns ``(new_history, rejected)``. Per key and effective date one
    change survives (see :func:`latest_changes`). ``L`` is the key's latest
    ``valid_from`` in the history:

    * changes before ``L`` are back-dated and rejected;
    * a change on ``L`` replaces the attributes of the current rows starting
      on ``L``; with no such row it opens a version;
    * every later change opens a version, even when nothing differs. A new
      version ends the day before the key's next applied change, or is open
      and current;
    * current rows close the day before the first change that opens a
      version and lose the flag;
    * unknown keys get only new versions, and all other rows pass unchanged;
    * with ``skip_unchanged`` a later change whose attributes equal those in
      force before it (NULL equal to NULL) is dropped instead of opening a
      version.

    History columns are keys, attrs, ``valid_from``, ``valid_to`` and
    ``is_current``; ``rejected`` has the surviving changes' columns.
    """
    keys, attrs = list(keys), list(attrs)
    survivors = latest_changes(changes, keys, effective, order, attrs)
    # Per key: the latest start, and the latest start of a current row; both
    # are dates, so this is a plain hash aggregate.
    latest = history.groupBy(*keys).agg(
        F.max("valid_from").alias("_L"),
        F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("_L_cur"),
    )
    tagged = survivors.join(latest, keys, "left")
    rejected = tagged.where(F.col(effective) < F.col("_L")).select(*keys, effective, *attrs)
    applied = tagged.where(F.col("_L").isNull() | (F.col(effective) >= F.col("_L")))
    if skip_unchanged:
        applied = _drop_unchanged(history, applied, keys, effective, attrs)
    replacing = (F.col(effective) == F.col("_L")) & F.coalesce(F.col("_L_cur") == F.col("_L"), F.lit(False))
    w = Window.partitionBy(*keys).orderBy(effective)
    applied = applied.withColumn("_next", F.lead(effective).over(w)).withColumn("_replacing", replacing)

    opened = applied.where(~F.col("_replacing")).select(
        *keys,
        *attrs,
        F.col(effective).alias("valid_from"),
        F.coalesce(_end_before(F.col("_next"), bounds), F.lit(OPEN_END)).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )

    summary = applied.groupBy(*keys).agg(
        F.min(F.when(~F.col("_replacing"), F.col(effective))).alias("_first_open"),
        F.max(F.when(F.col("_replacing"), F.struct(*[F.col(a).alias(a) for a in attrs]))).alias("_repl"),
        F.max("_L").alias("_L"),
    )
    # One pass over the history: current rows of changed keys are replaced
    # and closed, every other row passes unchanged.
    rows = history.join(summary, keys, "left")
    current = F.col("is_current")
    replaced = current & F.col("_repl").isNotNull() & (F.col("valid_from") == F.col("_L"))
    closes = current & F.col("_first_open").isNotNull()
    updated = rows.select(
        *keys,
        *[F.when(replaced, F.col(f"_repl.{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        "valid_from",
        F.when(closes, _end_before(F.col("_first_open"), bounds)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closes, F.lit(False)).otherwise(current).alias("is_current"),
    )
    cols = [*keys, *attrs, "valid_from", "valid_to", "is_current"]
    return updated.select(*cols).unionByName(opened.select(*cols)), rejected


def _drop_unchanged(
    history: DataFrame, applied: DataFrame, keys: list[str], effective: str, attrs: list[str]
) -> DataFrame:
    """Drop applied changes after ``L`` that keep the attributes in force before them."""
    # The attributes in force at L: those of the current row starting on L, if any.
    at_l = (
        history.where(F.col("is_current"))
        .groupBy(*keys, F.col("valid_from").alias("_from"))
        .agg(F.max(F.struct(*[F.col(a).alias(a) for a in attrs])).alias("_cur"))
    )
    with_cur = applied.join(at_l, [applied[k] == at_l[k] for k in keys] + [F.col("_from") == F.col("_L")], "left")
    with_cur = with_cur.select(applied["*"], "_cur")
    w = Window.partitionBy(*keys).orderBy(effective)
    same = F.lit(True)
    for a in attrs:
        before = F.coalesce(F.lag(F.struct(F.col(a).alias("v"))).over(w), F.struct(F.col(f"_cur.{a}").alias("v")))
        same = same & F.col(a).eqNullSafe(before["v"])
    has_before = F.lag(effective).over(w).isNotNull() | F.col("_cur").isNotNull()
    after_l = F.col("_L").isNull() | (F.col(effective) > F.col("_L"))
    flagged = with_cur.withColumn("_same", has_before & same & after_l)
    return flagged.where(~F.col("_same")).drop("_same", "_cur")


def join_point_in_time(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    how: str = "inner",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    bounds: str = CLOSED,
) -> DataFrame:
    """As-of join: each fact with every version of its key in force on ``at``.

    An equi-join on ``keys`` with the validity range as a residual
    condition, planned as a shuffle (or adaptive broadcast) hash or
    sort-merge join; skewed keys are split by adaptive execution. ``how`` is
    ``"inner"`` (unmatched facts vanish) or ``"left"`` (they stay, with NULL
    version columns; facts with a NULL key bypass the join). History columns
    other than the keys keep their names; rename clashing ones first.
    """
    h = history.select(*[F.col(k).alias(f"_h_{k}") for k in keys], *[c for c in history.columns if c not in keys])
    keyless = F.lit(False)
    for k in keys:
        keyless = keyless | F.col(k).isNull()
    joinable = facts.where(~keyless) if how == "left" else facts
    cond = [joinable[k] == h[f"_h_{k}"] for k in keys]
    at_col = joinable[at]
    if bounds == CLOSED:
        cond += [h[valid_from] <= at_col, at_col <= h[valid_to]]
    else:
        cond += [h[valid_from] <= at_col, at_col < h[valid_to]]
    joined = joinable.join(h, cond, how).drop(*[f"_h_{k}" for k in keys])
    if how != "left":
        return joined
    # Facts with a NULL key can match nothing. They skip the shuffle, so a
    # large NULL group never lands in one join task, and come back with NULL
    # version columns.
    versions = [f for f in h.schema.fields if not f.name.startswith("_h_")]
    unmatched = facts.where(keyless).select(
        *facts.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in versions]
    )
    return joined.unionByName(unmatched)


def overlap_pair_counts(
    history: DataFrame,
    keys: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Per key, the number of unordered pairs of rows whose closed ranges share a day.

    Identical rows form a pair; inverted rows share no day with anything.
    Pairs are counted by a sweep, never listed: of the C(n, 2) pairs of valid
    rows, those that do not overlap are the (earlier-ending, later-starting)
    pairs, counted by a running count of ends before each start. A key's versions
    are few and are counted in one task.
    Columns: keys, ``overlapping_pairs``.
    """
    valid = history.where(F.col(valid_from) <= F.col(valid_to))
    ends = valid.select(*keys, F.col(valid_to).alias("_d"), F.lit(1).alias("_kind"))
    starts = valid.select(*keys, F.col(valid_from).alias("_d"), F.lit(0).alias("_kind"))
    # At equal dates starts sort before ends, so only strictly earlier ends count.
    so_far = Window.partitionBy(*keys).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = ends.unionByName(starts).withColumn("_ends_before", F.sum("_kind").over(so_far))
    per_key = events.groupBy(*keys).agg(
        F.sum("_kind").alias("_n"),
        F.sum(F.when(F.col("_kind") == 0, F.col("_ends_before")).otherwise(0)).alias("_apart"),
    )
    return per_key.select(
        *keys, (F.col("_n") * (F.col("_n") - 1) / 2 - F.col("_apart")).cast("long").alias("overlapping_pairs")
    )


def untangle_versions(
    history: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    priority: Sequence[str] = (),
) -> DataFrame:
    """Versions (closed bounds) that cover the same days as ``history``, each day once.

    Where versions overlap, a day goes to the one with the greatest ``priority``
    columns, then the latest ``valid_from``, then the greatest ``values`` (NULL
    lowest), then the latest ``valid_to``. One row per run of days won by the same version: keys,
    ``values``, the run's bounds, and ``is_current`` for runs that end on
    9999-12-31. Inverted rows and rows without a bound cover nothing. A key's
    versions are few and are compared in one row.
    """
    before = [F.col(p).alias(f"_p{i}") for i, p in enumerate(priority)]
    days = F.struct(*before, F.unix_date(valid_from).alias("first"), *values, F.unix_date(valid_to).alias("last"))
    versions = history.where(F.col(valid_from) <= F.col(valid_to)).groupBy(*keys).agg(F.collect_set(days).alias("_v"))
    # The winner can only change where a version starts or has just ended.
    turns = versions.withColumn("_day", F.expr("array_sort(array_union(_v.first, transform(_v.last, d -> d + 1)))"))
    won = turns.withColumn("_won", F.expr("""
        transform(_day, d -> named_struct('day', d, 'by', array_max(filter(_v, v -> v.first <= d AND d <= v.last))))"""))
    runs = won.withColumn("_runs", F.expr("filter(_won, (w, i) -> i = 0 OR NOT (w.by <=> _won[greatest(i - 1, 0)].by))"))
    listed = runs.select(*keys, F.explode(F.expr("""
        transform(_runs, (r, i) -> named_struct('by', r.by, 'first', r.day, 'last', get(_runs, i + 1).day - 1))""")).alias("_r"))
    listed = listed.where("_r.by IS NOT NULL")
    return listed.select(
        *keys, *[F.col(f"_r.by.{v}").alias(v) for v in values],
        F.date_from_unix_date("_r.first").alias(valid_from), F.date_from_unix_date("_r.last").alias(valid_to),
        (F.date_from_unix_date("_r.last") == F.lit(OPEN_END)).alias("is_current"),
    )


def join_versions(
    history: DataFrame, keys: Sequence[str], values: Sequence[str], valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Versions that never overlap, with those joined that touch and have equal ``values`` (NULL equal to NULL).

    Columns: keys, ``values``, the bounds, and ``is_current`` for an open end.
    A key's versions are few and are compared in one task.
    """
    along = Window.partitionBy(*keys).orderBy(valid_from)
    goes_on = F.datediff(valid_from, F.lag(valid_to).over(along)) == 1
    for v in values:
        goes_on = goes_on & F.col(v).eqNullSafe(F.lag(v).over(along))
    numbered = history.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(along))
    runs = numbered.groupBy(*keys, "_run", *values).agg(F.min(valid_from).alias(valid_from), F.max(valid_to).alias(valid_to))
    return runs.select(*keys, *values, valid_from, valid_to, (F.col(valid_to) == F.lit(OPEN_END)).alias("is_current"))


def apply_late_changes(
    history: DataFrame, changes: DataFrame, keys: Sequence[str], effective: str, attrs: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Apply pending changes to a Type 2 history whatever their date, splitting the versions they fall into.

    ``history`` has closed bounds and no overlaps (see :func:`untangle_versions`).
    Per key and effective date one change survives (see :func:`latest_changes`).
    It holds until the day before the next version or surviving change, and
    inside a version no longer than that. All other days stay as they were.
    Versions that touch and agree are joined, so applying the same changes
    again changes nothing.
    """
    columns = [*keys, *attrs]
    versions = history.select(*columns, F.col("valid_from").alias("_at"), "valid_to")
    survivors = latest_changes(changes, keys, effective, order, attrs)
    timeline = versions.unionByName(survivors.withColumnRenamed(effective, "_at"), allowMissingColumns=True)
    # A version comes before a change of its first day.
    along = Window.partitionBy(*keys).orderBy("_at", F.col("valid_to").isNull())
    within = F.last("valid_to", ignorenulls=True).over(along)
    before_next = F.date_sub(F.lead("_at").over(along), 1)
    is_change = F.col("valid_to").isNull()
    placed = timeline.select(
        *columns, F.col("_at").alias("valid_from"),
        F.when(~is_change | (within >= F.col("_at")), F.least(within, before_next))
        .otherwise(F.coalesce(before_next, F.lit(OPEN_END))).alias("valid_to"),
    )
    return join_versions(placed.where(F.col("valid_from") <= F.col("valid_to")), keys, attrs)
