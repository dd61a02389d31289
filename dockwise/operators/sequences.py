"""Time-ordered window operations that avoid processing a key's whole history in one task.

Windows are partitioned by key and time bucket. When the lookback or lookahead is bounded, rows are
replicated into the neighbouring buckets that need them. Otherwise, a second pass over a few rows
per bucket handles the boundaries. Timestamps must be unique within a key.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    nvl2,
    pmod,
    posexplode,
    sequence,
    unix_micros,
    when,
)

from dockwise.functions import clock
from dockwise.functions.columns import (
    ColumnOrName,
    alias_columns,
    as_column,
    clip_upper,
    null_to_zero,
)

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def with_previous(
    frame: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str] = (),
    within: timedelta | None = None,
    offset: int = 1,
) -> DataFrame:
    """Add `previous_<name>` for `time` and each of `columns`, lagged by `offset` rows per key.

    The values are null if there is no such row, or if it is more than `within` earlier.
    """
    source_columns = {f"previous_{name}": name for name in (time, *columns)}
    if within is None:
        return _lead(frame, keys, time, source_columns, -offset)
    return _lead_within(frame, keys, time, source_columns, -offset, within)


def with_next(
    frame: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str] = (),
    within: timedelta | None = None,
    offset: int = 1,
) -> DataFrame:
    """Add `next_<name>` columns. This is the lead counterpart of `with_previous`."""
    source_columns = {f"next_{name}": name for name in (time, *columns)}
    if within is None:
        return _lead(frame, keys, time, source_columns, offset)
    return _lead_within(frame, keys, time, source_columns, offset, within)


def _lead_within(
    frame: DataFrame,
    keys: Sequence[str],
    time: str,
    source_columns: Mapping[str, str],
    offset: int,
    within: timedelta,
) -> DataFrame:
    """Compute a bounded lead in one shuffle by copying boundary rows to the days that need them."""
    replication_bound = clock.add_duration(time, -within if offset > 0 else within)
    days = sequence(
        clock.periods_since_epoch(time, clock.DAY),
        clock.periods_since_epoch(replication_bound, clock.DAY),
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(time)
    gap = clock.micros_between(time, lead(time, offset).over(day_window))
    in_range = F.abs(gap) <= clock.to_micros(within)
    leads = {
        name: when(in_range, lead(source, offset).over(day_window))
        for name, source in source_columns.items()
    }
    return (
        frame.select("*", posexplode(days).alias("_copy", "_day"))
        .withColumns(leads)
        .where("_copy = 0")
        .drop("_copy", "_day")
    )


def _lead(
    frame: DataFrame,
    keys: Sequence[str],
    time: str,
    source_columns: Mapping[str, str],
    offset: int,
) -> DataFrame:
    """Compute a lead in two shuffles: within each day, then across each key's day boundary rows."""
    day_window = Window.partitionBy(*keys, "_day").orderBy(time)
    intraday_leads = {
        name: lead(source, offset).over(day_window)
        for name, source in source_columns.items()
    }
    boundary_flags = {
        "_looks_out": lead(time, offset).over(day_window).isNull(),
        "_is_seen": lag(time, offset).over(day_window).isNull(),
    }

    crosses_day = col("_looks_out")
    day_unless_boundary = when(~(crosses_day | col("_is_seen")), col("_day"))
    boundary_window = Window.partitionBy(*keys, day_unless_boundary).orderBy(time)
    cross_day_leads = {
        name: when(crosses_day, lead(source, offset).over(boundary_window)).otherwise(
            col(name)
        )
        for name, source in source_columns.items()
    }
    return (
        frame.withColumn("_day", clock.periods_since_epoch(time, clock.DAY))
        .withColumns(boundary_flags | intraday_leads)
        .withColumns(cross_day_leads)
        .drop("_day", *boundary_flags)
    )


def find_runs(
    frame: DataFrame,
    keys: Sequence[str],
    time: str,
    value: ColumnOrName,
    predicate: Column | None = None,
    max_gap: timedelta | None = None,
    first_times: int = 0,
) -> DataFrame:
    """Return each key's maximal runs of consecutive rows with the same `value` (gaps and islands).

    Equality is null-safe, and a gap over `max_gap` ends a run. The output has the keys, `value`,
    `first_at`, `last_at` and `length`, plus `next_at` and `next_value` from the row after the run,
    regardless of the gap. `predicate` filters on these, before the second shuffle where possible.
    If `first_times` is N > 0, a column of that name lists up to the first N timestamps of the run.
    """
    predicate = lit(True) if predicate is None else predicate
    single_row_segments = frame.select(
        *keys,
        clock.periods_since_epoch(time, clock.DAY).alias("_day"),
        as_column(value).alias("value"),
        col(time).alias("first_at"),
        col(time).alias("last_at"),
        lit(1).alias("length"),
        lit(None).cast("timestamp").alias("next_at"),
        lit(None).alias("next_value"),
        array(time).alias("first_times"),
    )
    # Only a day's first and last runs can span days. A null `_day` puts them in the same window.
    day = col("_day")
    merge_segments = partial(
        _merge_run_segments,
        partition=[*keys, "_day"],
        max_gap=max_gap,
        listed=first_times,
    )
    daily_runs = (
        merge_segments(single_row_segments)
        .withColumn("_day", when(~col("_is_first") & isnotnull("next_at"), day))
        .where(day.isNull() | predicate)
    )
    return merge_segments(daily_runs).where(predicate).drop("_day", "_is_first")


def _merge_run_segments(
    pieces: DataFrame, partition: Sequence[str], max_gap: timedelta | None, listed: int
) -> DataFrame:
    """Merge adjacent segments of the same run. A segment with a non-null `next_at` ends its run.

    Only each run's last segment is kept. The run's start and length are derived from the previous
    kept segment, so a single sort replaces a window followed by an aggregation.
    """
    window = Window.partitionBy(*partition).orderBy("first_at")
    running_window = window.rowsBetween(*_THROUGH_CURRENT_ROW)
    run_continues = (
        isnull("next_at") & isnotnull("_after") & equal_null("value", "_after_value")
    )
    if max_gap is not None:
        run_continues &= clock.micros_between("last_at", "_after") <= clock.to_micros(
            max_gap
        )
    previous_total = lag("_total").over(window)
    length = col("_total") - null_to_zero(previous_total)
    window_columns = {
        "_after": lead("first_at").over(window),
        "_after_value": lead("value").over(window),
        "_total": F.sum("length").over(running_window),
        "_opening": F.min("first_at").over(running_window),
    }
    pieces = pieces.withColumns(window_columns)
    extra_columns = []
    if listed:
        # Take timestamps from the run's first segments. Any past its length belong to later runs.
        next_times = (
            lead("first_times", step).over(window) for step in range(1, listed)
        )
        candidate_times = flatten(array_compact(array("first_times", *next_times)))
        pieces = pieces.withColumn("_times", candidate_times).withColumns(
            {
                "_after_times": lead("_times").over(window),
                "_opening_times": first("_times").over(running_window),
            }
        )
        times_from_start = coalesce(lag("_after_times").over(window), "_opening_times")
        extra_columns = [
            F.slice(times_from_start, 1, clip_upper(length, listed).cast("int")).alias(
                "first_times"
            )
        ]
    return pieces.where(~run_continues).select(
        *partition,
        "value",
        coalesce(lag("_after").over(window), "_opening").alias("first_at"),
        "last_at",
        length.alias("length"),
        coalesce("next_at", "_after").alias("next_at"),
        nvl2("next_at", "next_value", "_after_value").alias("next_value"),
        isnull(previous_total).alias("_is_first"),
        *extra_columns,
    )


def with_preceding_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add sums (0 if none) and maxima (null if none) over all preceding rows of a non-null key.

    `block` must be non-decreasing in `order`. Each block is scanned independently and combined
    with the aggregates of the preceding blocks.
    """
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    block_aggs, prefix_aggs, results = {}, {}, {}
    for name, value in (sums or {}).items():
        block_aggs[f"_{name}"] = F.sum(value)
        prefix_aggs[f"_{name}"] = F.sum(f"_{name}").over(preceding_blocks)
        results[name] = null_to_zero(f"_{name}") + null_to_zero(
            F.sum(value).over(preceding_rows)
        )
    for name, value in (maxima or {}).items():
        block_aggs[f"_{name}"] = F.max(value)
        prefix_aggs[f"_{name}"] = F.max(f"_{name}").over(preceding_blocks)
        results[name] = greatest(f"_{name}", F.max(value).over(preceding_rows))

    df = frame.withColumn("_block", block)
    block_prefixes = (
        df.groupBy(*keys, "_block")
        .agg(*alias_columns(block_aggs))
        .withColumns(prefix_aggs)
    )
    return (
        df.join(block_prefixes, [*keys, "_block"])
        .withColumns(results)
        .drop("_block", *prefix_aggs)
    )


def with_trailing_max(
    frame: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    duration: timedelta,
    name: str,
) -> DataFrame:
    """Add the rolling maximum of `value` per key over the interval (`time` - `duration`, `time`].

    Time is split into blocks of length `duration`, so each window is a prefix of the current block
    plus a suffix of the previous one. Both are running maxima, so the cost is linear in row count.
    """
    block_shift = col("_ahead")
    block = Window.partitionBy(*keys, "_block")
    forward_window = block.orderBy("_offset").rowsBetween(*_THROUGH_CURRENT_ROW)
    backward_window = block.orderBy(desc("_offset"), block_shift).rowsBetween(
        *_THROUGH_CURRENT_ROW
    )
    prefix_max = F.max(when(block_shift == 0, col(value))).over(forward_window)
    suffix_max = F.max(when(block_shift == 1, col(value))).over(backward_window)
    block_columns = {
        "_block": clock.periods_since_epoch(time, duration) + block_shift,
        "_offset": pmod(unix_micros(time), clock.to_micros(duration)),
    }
    return (
        frame.withColumn("_ahead", explode(lit([0, 1])))
        .withColumns(block_columns)
        .withColumn(name, greatest(prefix_max, suffix_max))
        .where(block_shift == 0)
        .drop("_ahead", *block_columns)
    )
