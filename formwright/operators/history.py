"""Normalize a temporal dependency into a table of validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from formwright.functions.sql import quote, quote_all
from formwright.model import Columns, as_columns, require_columns
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, drop_null_rows, extend, select
from formwright.sources.scratch import materialize


def validity_periods(
    df: DataFrame, subject: Iterable[str], value: str, time: str, event_id: str
) -> DataFrame:
    """Collapse each subject's consecutive events with the same ``value`` into validity periods.

    Returns ``subject, period_no, value, valid_from, valid_to, n_events``; ``valid_to`` is the next
    period's start. Events are ordered by time, then ID, and those with a null time or value are
    dropped. To handle skewed subjects, events are range-partitioned evenly, runs are computed
    within each partition, and runs that cross partition boundaries are then merged.
    """
    subject = as_columns(subject)
    require_columns(df, [*subject, value, time, event_id])
    events = select(
        df, subject, _value=quote(value), _time=quote(time), _id=quote(event_id)
    )
    events = drop_null_rows(events, ["_value", "_time"]).distinct()
    partitioned = extend(
        events.repartitionByRange(*quote_all(subject), "_time", "_id"),
        _range="spark_partition_id()",
    )
    runs = materialize(_number_runs_per_range(partitioned, subject))

    runs_with_offsets = join_on(
        runs, _link_adjacent_ranges(runs, subject), [*subject, "_range"], "left"
    )
    single_range = runs_with_offsets.filter("_offset IS NULL")
    multi_range = aggregate(
        extend(
            runs_with_offsets.filter("_offset IS NOT NULL"), _period="_run + _offset"
        ),
        [*subject, "_period", "_value"],
        _from="min(_from)",
        _to="max_by(coalesce(_to, _next_from), _range)",
        _events="sum(_events)",
    )
    periods = select(
        single_range.withColumnRenamed("_run", "_period"), multi_range.columns
    ).union(multi_range)
    return select(
        periods,
        subject,
        period_no="CAST(_period AS INT)",
        **{value: "_value"},
        valid_from="_from",
        valid_to="_to",
        n_events="_events",
    )


def _number_runs_per_range(events: DataFrame, subject: Columns) -> DataFrame:
    """Group events into runs of equal values, numbered from 1 per subject and range partition."""
    partition_by = f"PARTITION BY _range, {', '.join(quote_all(subject))}"
    window = f"{partition_by} ORDER BY _time, _id, _value"
    flagged = extend(events, _starts=f"NOT (_value <=> lag(_value) OVER ({window}))")
    numbered = extend(
        flagged, _run=f"count_if(_starts) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    )
    runs = aggregate(
        numbered,
        ["_range", *subject, "_run", "_value"],
        _from="min(_time)",
        _events="count(*)",
    )
    return extend(runs, _to=f"lead(_from) OVER ({partition_by} ORDER BY _run)")


def _link_adjacent_ranges(runs: DataFrame, subject: Columns) -> DataFrame:
    """Return each range's period offset and the next range's start, for multi-range subjects."""
    ranges = aggregate(
        runs,
        [*subject, "_range"],
        _runs="count(*)",
        _start="min(_from)",
        _opening="min_by(_value, _run)",
        _closing="max_by(_value, _run)",
    )
    partition_by = f"PARTITION BY {', '.join(quote_all(subject))}"
    window = f"{partition_by} ORDER BY _range"
    linked = extend(
        ranges,
        _continues=f"int(_opening <=> lag(_closing) OVER ({window}))",
        _next_from=f"lead(_start) OVER ({window})",
        _ranges=f"count(*) OVER ({partition_by})",
    )
    return select(
        linked.filter("_ranges > 1"),
        [*subject, "_range", "_next_from"],
        _offset=f"sum(_runs - _continues) OVER ({window}) - _runs",
    )
