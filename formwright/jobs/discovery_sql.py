"""DuckDB reference queries for the discovery jobs. Column sets are searched exhaustively."""

from itertools import permutations

from formwright.jobs import datasets_sql as sql


def _profile_column_sets(table: str, columns: str) -> str:
    """Select sorted ``names``, distinct count ``n`` and ``has_nulls`` for each column subset."""
    names = sorted(sql.names(columns))
    bitmask_filter = "lambda it, place: (bits >> (place - 1)) & 1 = 1"
    return f"""(
        SELECT list_filter({names}, {bitmask_filter}) AS names,
            count(DISTINCT list_filter(cells, {bitmask_filter})) AS n,
            count(*) FILTER (list_count(list_filter(cells, {bitmask_filter})) < bit_count(bits)) > 0
                AS has_nulls
        FROM range({2 ** len(names)}) AS sets(bits)
        LEFT JOIN (SELECT DISTINCT [{", ".join(f"{name}::TEXT" for name in names)}] AS cells
            FROM {table}) ON true
        GROUP BY bits)"""


_DELIVERY_ATTRIBUTES = (
    "shop_id,shop_name,town,district,province,supplier_id,supplier_name,ingredient,chilled,"
    "unit_price"
)
MINIMAL_DEPENDENCIES = f"""
WITH sets AS MATERIALIZED {_profile_column_sets("deliveries", _DELIVERY_ATTRIBUTES)},
holding AS MATERIALIZED (
    SELECT part.names, rhs
    FROM (SELECT *, unnest(names) AS rhs FROM sets) whole
    JOIN sets part
        ON part.names = list_filter(whole.names, lambda it: it <> rhs) AND part.n = whole.n
)
SELECT array_to_string(names, ',') AS lhs, rhs, len(names)::INT AS lhs_size
FROM holding h
WHERE NOT EXISTS (FROM holding smaller
    WHERE smaller.rhs = h.rhs AND smaller.names <> h.names
        AND list_has_all(h.names, smaller.names))"""

_ORDER_ATTRIBUTES = (
    "order_id,order_date,total_cost,customer_id,drink_id,drink_name,drink_size,food_id,"
    "food_quantity"
)
CANDIDATE_KEYS = sql.union(
    f"""WITH keys AS MATERIALIZED (
        FROM {_profile_column_sets(table, columns)} WHERE len(names) > 0 AND n = {sql.size(table, columns)}
    )
    SELECT '{table}' AS table_name, array_to_string(names, ',') AS key_columns,
        len(names)::INT AS n_columns, has_nulls
    FROM keys k
    WHERE NOT EXISTS (FROM keys smaller
        WHERE smaller.names <> k.names AND list_has_all(k.names, smaller.names))"""
    for table, columns in (
        ("tutorials", sql.TUTORIAL_COLUMNS),
        ("cafe_orders", _ORDER_ATTRIBUTES),
    )
)

_COLUMN_VALUES = (
    f"""SELECT DISTINCT '{table}' AS table_name, '{name}' AS column_name, typeof({name}) AS kind,
        {name}::TEXT AS cell FROM {table} WHERE {name} IS NOT NULL"""
    for table, columns in {
        "enrolments": sql.ENROLMENT_COLUMNS,
        "tutorials": "student_id,subject,tutor_id",
        "course_books": sql.BOOK_COLUMNS,
        "menu_options": sql.MENU_COLUMNS,
        "supply_deals": sql.DEAL_COLUMNS,
        "deliveries": f"delivery_id,shop_id,supplier_id,{sql.DELIVERY_TEXT_COLUMNS}",
    }.items()
    for name in sql.names(columns)
)
INCLUSION_DEPENDENCIES = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS n
    FROM ({sql.union(_COLUMN_VALUES)})
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
    p.column_name AS parent_column, c.n AS child_values, count(*) AS shared_values,
    count(*) / c.n AS containment, count(*) = c.n AS included
FROM cells c JOIN cells p ON c.kind = p.kind AND c.cell = p.cell AND c.table_name <> p.table_name
GROUP BY 1, 2, 3, 4, 5"""

APPROXIMATE_DEPENDENCY_SCORES = f"WITH roll AS MATERIALIZED {sql.distinct('enrolments')} " + sql.union(
    f"""SELECT '{lhs}' AS lhs, '{rhs}' AS rhs, count(*) AS n_groups,
        coalesce(sum(total - most), 0)::BIGINT AS rows_to_remove,
        1 - coalesce(sum(total - most) / sum(total), 0) AS confidence
    FROM (
        SELECT sum(n) AS total, max(n) AS most
        FROM (SELECT {lhs}, count(*) AS n FROM roll GROUP BY {lhs}, {rhs}) GROUP BY {lhs}
    )""" for lhs, rhs in permutations(sql.names(sql.ENROLMENT_COLUMNS), 2)
)

SINGLE_PRICE_CHECKS = """
SELECT supplier_id, sum(n)::BIGINT AS n_rows, count(*) AS n_groups,
    count(*) FILTER (n > 1) AS tested_groups, count(*) FILTER (prices > 1) AS violating_groups,
    CASE WHEN violating_groups > 0 THEN 'fails' WHEN tested_groups = 0 THEN 'untested'
        ELSE 'holds' END AS verdict
FROM (
    SELECT supplier_id, count(*) AS n, count(DISTINCT unit_price) AS prices
    FROM (SELECT DISTINCT * FROM deliveries WHERE unit_price IS NOT NULL)
    GROUP BY supplier_id, ingredient
)
GROUP BY supplier_id"""


def _score_determinants(rhs: str) -> str:
    """Build a query scoring subsets of the other enrolment columns as determinants of ``rhs``.

    Each subset is identified by the bitmask ``bits``.
    """
    names = sorted(sql.names(sql.exclude_columns(sql.ENROLMENT_COLUMNS, [rhs])))
    bitmask_filter = "lambda it, place: (bits >> (place - 1)) & 1 = 1"
    text_casts = ", ".join(f"{name}::TEXT" for name in names)
    return f"""SELECT bits, array_to_string(list_filter({names}, {bitmask_filter}), ',') AS lhs,
        '{rhs}' AS rhs, sum(n - most)::BIGINT AS rows_to_remove, count(*) AS n_groups,
        sum(if(n > 1, n, 0))::BIGINT AS tested_rows
    FROM (SELECT bits, sum(n) AS n, max(n) AS most
        FROM (SELECT bits, list_filter([{text_casts}], {bitmask_filter}) AS value, {rhs}, count(*) AS n
            FROM {sql.distinct("enrolments")}, range({2 ** len(names)}) sets(bits) GROUP BY ALL)
        GROUP BY bits, value)
    GROUP BY bits HAVING 50 * rows_to_remove <= sum(n)"""


COMPOSITE_APPROXIMATE_DEPENDENCIES = f"""
WITH holding AS MATERIALIZED ({sql.union(map(_score_determinants, sql.names(sql.ENROLMENT_COLUMNS)))})
SELECT * EXCLUDE (bits) FROM holding AS rule
WHERE bit_count(bits) > 1 AND NOT EXISTS (FROM holding AS part
    WHERE part.rhs = rule.rhs AND part.bits < rule.bits AND part.bits & rule.bits = part.bits)"""
