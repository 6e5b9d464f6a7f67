"""DuckDB SQL for the expected stored results of the streaming jobs after the last batch."""

from formwright.jobs import datasets_sql as sql
from formwright.jobs.warehouse_sql import CHANGED_ENROLMENT_ROWS

_ORDER_ROWS = (
    sql.select_table_rows(name, "wide", columns)
    for name, columns in sql.ORDER_TABLES.items()
)
INGESTED_ORDERS_AT_3NF = f"""
WITH wide AS MATERIALIZED {sql.cleaned_orders(sql.INGESTED_ORDERS)}
SELECT table_name, {sql.ATOMIC_ORDER_COLUMNS}
FROM ({sql.union(_ORDER_ROWS)})"""

DELIVERY_LOT_CODES = f"SELECT * FROM {sql.LOT_CODES}"

ENROLMENTS_FROM_CHANGES = f"""
SELECT table_name, {sql.ENROLMENT_COLUMNS}, change_id FROM ({sql.union(CHANGED_ENROLMENT_ROWS)})"""

_VIOLATING_GROUPS = (
    f"""SELECT '{lhs}' AS lhs, {lhs}, count(*) AS n_changes, {sql.count_distinct_with_nulls(rhs)} AS n_variants,
        min(change_id) FILTER (differs) AS first_conflict_id
    FROM (
        SELECT *, [{rhs}] IS DISTINCT FROM
            first_value([{rhs}]) OVER (PARTITION BY {lhs} ORDER BY change_id) AS differs
        FROM {sql.distinct("enrolment_changes")} WHERE NOT withdrawn
    )
    GROUP BY {lhs} HAVING n_variants > 1"""
    for lhs, rhs in sql.ENROLMENT_FDS.items()
)
FIRST_CONFLICTS = f"""
SELECT lhs, student_id, course, professor, n_changes, n_variants, first_conflict_id
FROM ({sql.union(_VIOLATING_GROUPS)})"""

DAILY_CONFLICTS = f"""
SELECT change_day, sum(n)::BIGINT AS n_changes, sum(late)::BIGINT AS late_changes,
    count(*) FILTER (professors > 0) AS n_keys, count(*) FILTER (professors > 1) AS conflicting_keys
FROM (
    SELECT changed_at::DATE AS change_day, count(*) AS n,
        count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS late,
        {sql.count_distinct_with_nulls("professor")} FILTER (NOT withdrawn) AS professors
    FROM {sql.distinct("enrolment_changes")} GROUP BY change_day, student_id, course
)
GROUP BY change_day"""

CHANGE_CLASSIFICATIONS = sql.union(
    f"""SELECT DISTINCT change_id, '{lhs}' AS lhs,
        CASE WHEN EXISTS (FROM enrolments e WHERE {sql.null_safe_equal("c", "e", f"{lhs},{rhs}")})
                THEN 'agrees'
            WHEN EXISTS (FROM enrolments e WHERE {sql.null_safe_equal("c", "e", lhs)}) THEN 'conflicts'
            ELSE 'new' END AS verdict
    FROM enrolment_changes c WHERE NOT withdrawn"""
    for lhs, rhs in sql.ENROLMENT_FDS.items()
)

INCOMPLETE_OFFERS = f"""
SELECT shop_id, drink_id, count(*) AS n_rows, {sql.count_distinct_with_nulls("milk")} AS n_milks,
    {sql.count_distinct_with_nulls("drink_size,syrup")} AS n_others, n_milks * n_others - n_rows AS missing_rows
FROM {sql.distinct("menu_options")} GROUP BY shop_id, drink_id HAVING missing_rows > 0"""
