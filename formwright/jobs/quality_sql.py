"""DuckDB reference queries for the enrolment data quality and repair jobs."""

from formwright.jobs import datasets_sql as sql

_FD_PAIRS = [
    (lhs, column) for lhs, rhs in sql.ENROLMENT_FDS.items() for column in sql.names(rhs)
]


def _all_not_null(columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in sql.names(columns))


_VARIANT_QUERIES = (
    f"""SELECT '{lhs}' AS lhs, {lhs}, {rhs}, count(*) AS n_rows,
        count(*) OVER (PARTITION BY {lhs}) AS n_variants
    FROM {sql.distinct("enrolments")} GROUP BY {lhs}, {rhs}"""
    for lhs, rhs in sql.ENROLMENT_FDS.items()
)
CONFLICTING_VALUES = f"""
SELECT lhs, {sql.ENROLMENT_COLUMNS}, n_rows, n_variants FROM ({sql.union(_VARIANT_QUERIES)})
WHERE n_variants > 1"""

CONFLICTS_AFTER_CLEANING = sql.union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER (n_raw > 1) AS raw_conflicts,
        count(*) FILTER (n_cleaned > 1) AS cleaned_conflicts,
        count(*) FILTER (n_real > 1) AS real_conflicts
    FROM (
        SELECT {sql.count_distinct_with_nulls(column)} AS n_raw, {sql.count_distinct_with_nulls("cleaned")} AS n_cleaned,
            count(DISTINCT cleaned) AS n_real
        FROM (SELECT *, {sql.clean(f"{column}::TEXT")} AS cleaned FROM {table}) GROUP BY {lhs}
    )"""
    for table, fds in (
        ("cafe_orders", sql.ORDER_FDS),
        ("enrolments", sql.ENROLMENT_FDS),
    )
    for lhs, rhs in fds.items()
    for column in sql.names(rhs)
)

_VALUE_COUNTS = (
    f"count({rhs}) OVER (PARTITION BY {lhs}, {rhs}) AS {rhs}_votes"
    for lhs, rhs in _FD_PAIRS
)
_MAJORITY_VALUES = (f"""if({_all_not_null(lhs)},
        first_value({rhs}) OVER (PARTITION BY {lhs} ORDER BY {rhs}_votes DESC, {rhs}),
        {rhs}) AS {rhs}""" for lhs, rhs in _FD_PAIRS)
ENROLMENTS_REPAIRED_BY_MAJORITY = f"""
SELECT DISTINCT {sql.ENROLMENT_COLUMNS} FROM (
    SELECT * REPLACE ({", ".join(_MAJORITY_VALUES)})
    FROM (SELECT *, {", ".join(_VALUE_COUNTS)} FROM {sql.distinct("enrolments")})
)"""

_FILL_EXPRESSIONS = ", ".join(
    f"""coalesce({rhs}, if({_all_not_null(lhs)} AND count(DISTINCT {rhs}) OVER (PARTITION BY {lhs}) = 1,
        max({rhs}) OVER (PARTITION BY {lhs}), NULL)) AS {rhs}"""
    for lhs, rhs in [("student_id,course", "professor"), *_FD_PAIRS]
)
# The longest dependency chain (enrolment -> professor -> room) needs two passes.
# The third is a safety margin.
ENROLMENTS_WITH_FILLED_NULLS = f"""
WITH once AS (SELECT * REPLACE ({_FILL_EXPRESSIONS}) FROM enrolments),
twice AS (SELECT * REPLACE ({_FILL_EXPRESSIONS}) FROM once)
SELECT DISTINCT * REPLACE ({_FILL_EXPRESSIONS}) FROM twice"""
