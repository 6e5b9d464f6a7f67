"""Monitor streams for dependency violations.

The monitors keep counts in Spark's state store, one small entry per value rather than a set per
group, so that a hot determinant key cannot exhaust executor memory. The counts changed by a batch
are upserted into stored tables. Counts increase monotonically, so each serves as its row's version,
which makes replaying a batch after a crash idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from formwright.functions.sql import quote, struct_of
from formwright.model import (
    Columns,
    Dependencies,
    Dependency,
    MultivaluedDependency,
    Relation,
    as_fds,
    label,
    merged,
)
from formwright.operators.conflicts import assign_fd_groups
from formwright.operators.incoming import classify_against_stored, get_stored_fd_values
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, empty_table, extend, select
from formwright.operators.tagging import TAG, aggregate_projections, constant_per_tag
from formwright.plans.merge import VersionedTables
from formwright.sources.formats import RANGE_COLUMN
from formwright.sources.scratch import materialize, observe_metrics
from formwright.sources.store import TableStore
from formwright.streaming.runtime import make_idempotent_appender, checkpointed_writer


class _CountTable:
    """A stored table of increasing counts. Reads return ``empty_df`` until the first batch."""

    def __init__(
        self, folder: str, name: str, empty_df: DataFrame, key: Columns, version: str
    ):
        self._store = TableStore(empty_df.sparkSession, f"{folder}/{name}")
        self._tables = VersionedTables(self._store, [version])
        self._shape = Relation(name, empty_df, key)

    def upsert(self, counts: DataFrame, _batch_id: int | None = None) -> None:
        self._tables.upsert([self._shape.with_rows(counts)])

    def read(self) -> DataFrame:
        return (
            self._tables.read(self._shape.name) if self._store.tables else self._shape
        ).df


class DependencyMonitor:
    """Detects LHS values in a stream that map to more than one RHS value.

    Rows are deduplicated by ``event_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fds: Dependencies,
        event_id: str,
    ):
        self._folder = folder
        self._fds = as_fds(fds)
        self._event_id = event_id
        empty_df = self._count_variants(empty_table(spark, schema))
        key = (TAG, "_group", "_variant")
        self._variants = _CountTable(
            folder, "variants", empty_df, key, version="_events"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = checkpointed_writer(
            self._count_variants(stream), self._folder
        ).outputMode("update")
        return writer.foreachBatch(self._variants.upsert)

    def conflicts(self) -> DataFrame:
        """Return one row per group that violates a dependency.

        Columns are ``lhs``, the LHS columns and ``n_events, n_variants, first_conflict_id``. The
        last is the smallest event ID whose RHS differs from that of the group's smallest ID.
        """
        variants_df = self._variants.read()
        groups_df = aggregate(
            variants_df,
            ["_group"],
            _all="sum(_events)",
            _variants="count(*)",
            _origin="min(_first)",
        )
        conflicting_variants_df = join_on(
            variants_df, groups_df.filter("_variants > 1"), ["_group"]
        )
        violations_df = aggregate(
            conflicting_variants_df.filter("_first > _origin"),
            [TAG, "_group", "_all", "_variants"],
            _conflict="min(_first)",
        )
        return select(
            violations_df,
            lhs=constant_per_tag([label(fd.lhs) for fd in self._fds]),
            **{
                name: f"_group.{quote(name)}"
                for name in merged(fd.lhs for fd in self._fds)
            },
            n_events="_all",
            n_variants="_variants",
            first_conflict_id="_conflict",
        )

    def _count_variants(self, events: DataFrame) -> DataFrame:
        tagged_df = assign_fd_groups(
            events.dropDuplicates([self._event_id]), self._fds, [self._event_id]
        )
        return aggregate(
            tagged_df,
            [TAG, "_group", "_variant"],
            _events="count(*)",
            _first=f"min({quote(self._event_id)})",
        )


class DailyDependencyCheck:
    """Counts events, late events and conflicting LHS values per day of event time (``made_at``).

    An event is late if ``logged_at`` is more than ``allowed_delay`` after ``made_at``. Events for
    which the boolean column ``exempt`` is true are counted, but excluded from the dependency check.
    Groups are partitioned into ranges of ``days_per_range`` days, and a batch reads only the
    partitions it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fd: Dependency,
        *,
        event_id: str,
        made_at: str,
        logged_at: str,
        exempt: str,
        allowed_delay: timedelta = timedelta(hours=1),
        days_per_range: int = 1,
    ):
        self._folder = folder
        self._event_id = event_id
        self._key = ("day", *fd.lhs)
        self._range = {RANGE_COLUMN: f"unix_date(day) DIV {days_per_range}"}
        deadline = f"{quote(made_at)} + make_dt_interval(0, 0, 0, {allowed_delay.total_seconds()})"
        self._facts = {
            "day": f"date({quote(made_at)})",
            "_late": f"{quote(logged_at)} > {deadline}",
            "_claim": f"IF({quote(exempt)}, NULL, {struct_of(fd.rhs)})",
        }
        empty_df = extend(self._count_groups(empty_table(spark, schema)), **self._range)
        self._groups = _CountTable(
            folder, "groups", empty_df, (RANGE_COLUMN, *self._key), version="_events"
        )
        self._days = _CountTable(
            folder, "days", self._sum_up(empty_df), ("day",), version="n_events"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = checkpointed_writer(
            self._count_groups(stream), self._folder
        ).outputMode("update")
        return writer.foreachBatch(self._update_days)

    def days(self) -> DataFrame:
        """Return the daily totals: ``day, n_events, late_events, n_keys, conflicting_keys``."""
        return self._days.read()

    def recount(self, ranges: Sequence[int]) -> DataFrame:
        """Recompute the daily totals for the given range partitions, reading only their groups."""
        return self._sum_up(
            self._groups.read().filter(
                f"{RANGE_COLUMN} IN ({', '.join(map(str, ranges))})"
            )
        )

    def _count_groups(self, events: DataFrame) -> DataFrame:
        """Count events per group. A group conflicts exactly when its min and max RHS differ."""
        return aggregate(
            extend(events.dropDuplicates([self._event_id]), **self._facts),
            self._key,
            _events="count(*)",
            _late="count_if(_late)",
            _conflicting="min(_claim) <> max(_claim)",
        )

    def _update_days(self, changed_groups: DataFrame, _batch_id: int) -> None:
        """Upsert the batch's groups, then recompute totals for the affected partitions only."""
        with_range_df = extend(changed_groups, **self._range)
        observed_df, get_metrics = observe_metrics(
            with_range_df, {"ranges": f"collect_set({RANGE_COLUMN})"}
        )
        self._groups.upsert(observed_df)
        if ranges := get_metrics().get("ranges"):
            self._days.upsert(self.recount(ranges))

    @staticmethod
    def _sum_up(groups: DataFrame) -> DataFrame:
        return aggregate(
            groups,
            ["day"],
            n_events="sum(_events)",
            late_events="sum(_late)",
            n_keys="count(_conflicting)",
            conflicting_keys="count_if(_conflicting)",
        )


class MultivaluedMonitor:
    """Tracks LHS values whose missing combinations prevent a lossless decomposition on ``mvd``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, mvd: MultivaluedDependency
    ):
        self._folder = folder
        self._mvd = mvd
        empty_df = self._count_combinations(empty_table(spark, schema))
        self._groups = _CountTable(
            folder, "groups", empty_df, mvd.lhs, version="n_rows"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = checkpointed_writer(
            self._count_combinations(stream), self._folder
        ).outputMode("update")
        return writer.foreachBatch(self._groups.upsert)

    def incomplete_groups(self) -> DataFrame:
        """Return LHS columns and ``n_rows, n_right, n_rest, missing_rows`` per incomplete group."""
        groups_df = extend(
            self._groups.read(), missing_rows="n_right * n_rest - n_rows"
        )
        return groups_df.filter("missing_rows > 0")

    def _count_combinations(self, df: DataFrame) -> DataFrame:
        """Deduplicate each projection, then count, since streaming has no distinct aggregates."""
        mvd, rest = self._mvd, self._mvd.rest(df.columns)
        projections = {
            "n_rows": mvd.columns + rest,
            "n_right": mvd.columns,
            "n_rest": mvd.lhs + rest,
        }
        distinct_df = aggregate_projections(df, list(projections.values()))
        count_exprs = {
            name: f"count_if({TAG} = {tag})" for tag, name in enumerate(projections)
        }
        return aggregate(distinct_df, mvd.lhs, **count_exprs)


class StreamFactValidator:
    """Validates each incoming event against reference tables, which the stream never updates."""

    TABLE = "verdicts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        known: Sequence[DataFrame],
        fds: Dependencies,
        event_id: str,
    ):
        self._store = TableStore(spark, folder)
        self._schema = schema
        self._fds = as_fds(fds)
        self._facts = materialize(get_stored_fd_values(known, self._fds))
        self._event_id = event_id

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def validate_batch(batch: DataFrame) -> list[Relation]:
            # Use the store's session: a stateful query's own session has adaptive query execution
            # disabled, and would not split the skewed join partition of a hot determinant key.
            events_df = materialize(batch, reader=self._store.spark)
            return [
                Relation(self.TABLE, self._judge(events_df), (self._event_id, "lhs"))
            ]

        projected_df = select(
            stream, merged([[self._event_id], *(fd.columns for fd in self._fds)])
        )
        writer = checkpointed_writer(
            projected_df.dropDuplicates([self._event_id]), self._store.folder
        )
        return writer.foreachBatch(
            make_idempotent_appender(self._store, validate_batch)
        )

    def verdicts(self) -> DataFrame:
        """Return the ID, ``lhs`` and 'new', 'agrees' or 'conflicts' per event and dependency."""
        if not self._store.tables:
            return self._judge(empty_table(self._store.spark, self._schema))
        return self._store.read(self.TABLE).df

    def _judge(self, events: DataFrame) -> DataFrame:
        return classify_against_stored(
            events, self._facts, self._fds, keep=[self._event_id]
        )
