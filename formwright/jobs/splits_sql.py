"""DuckDB SQL for the expected results of the decomposition jobs. Every join is computed in full."""

from itertools import combinations, product

from formwright.jobs import datasets_sql as sql

REJOINED_ORDERS = f"""
WITH wide AS MATERIALIZED {sql.cleaned_orders("cafe_orders")}
SELECT {sql.ATOMIC_ORDER_COLUMNS}
FROM {sql.join_projections("wide", [sql.ORDER_KEY, *sql.KEYED_ORDER_TABLES.values()])}"""


def _build_lossless_join_query(
    name: str, table: str, columns: str, projections: list[str], where: str = "true"
) -> str:
    return f"""
    WITH rejoined AS MATERIALIZED (SELECT {columns} FROM {sql.join_projections(table, projections, where)})
    SELECT *, spurious_rows = 0 AND missing_rows = 0 AS lossless FROM (
        SELECT '{table}_{name}' AS split_name, {sql.size(table)} AS original_rows,
            (SELECT count(*) FROM rejoined) AS rejoined_rows,
            (SELECT count(*) FROM (FROM rejoined EXCEPT FROM {table})) AS spurious_rows,
            (SELECT count(*) FROM (FROM {table} EXCEPT FROM rejoined)) AS missing_rows
    )"""


_TUTORIAL_PROJECTIONS = ["tutor_id,subject", "student_id,tutor_id,weekly_hours"]
_SUPPLIER_PROJECTIONS = ["shop_id,supplier_id", "supplier_id,ingredient"]
_ALL_NOT_NULL = "COLUMNS(*) IS NOT NULL"
LOSSLESS_JOIN_CHECKS = sql.union(
    [
        _build_lossless_join_query(
            "3nf",
            "enrolments",
            sql.ENROLMENT_COLUMNS,
            list(sql.ENROLMENT_TABLES.values()),
        ),
        _build_lossless_join_query(
            "bcnf", "tutorials", sql.TUTORIAL_COLUMNS, _TUTORIAL_PROJECTIONS
        ),
        _build_lossless_join_query(
            "without_nulls",
            "tutorials",
            sql.TUTORIAL_COLUMNS,
            _TUTORIAL_PROJECTIONS,
            _ALL_NOT_NULL,
        ),
        _build_lossless_join_query(
            "4nf",
            "course_books",
            sql.BOOK_COLUMNS,
            ["course,professor", "course,textbook"],
        ),
        _build_lossless_join_query(
            "5nf", "supply_deals", sql.DEAL_COLUMNS, list(sql.DEAL_PAIRS)
        ),
        _build_lossless_join_query(
            "two_pairs", "supply_deals", sql.DEAL_COLUMNS, _SUPPLIER_PROJECTIONS
        ),
    ]
)

SPURIOUS_DELIVERIES = f"""
SELECT {sql.DEAL_COLUMNS} FROM {sql.join_projections("deliveries", sql.DEAL_PAIRS)}
EXCEPT SELECT {sql.DEAL_COLUMNS} FROM deliveries"""


def _build_candidate_queries(table: str, columns: str) -> list[str]:
    names = sorted(sql.names(columns))
    splits = set()
    for blocks in product(range(3), repeat=len(names)):
        if len(set(blocks)) == 3:
            projections = [
                [name for name, block in zip(names, blocks) if block != excluded]
                for excluded in range(3)
            ]
            projections = sorted(map(",".join, projections))
            splits |= {tuple(projections), *combinations(projections, 2)}
    return [
        _build_candidate_query(table, projections) for projections in sorted(splits)
    ]


def _build_candidate_query(table: str, projections: tuple[str, ...]) -> str:
    join_keys = [
        set(sql.names(a)) & set(sql.names(b)) for a, b in combinations(projections, 2)
    ]
    key_cardinalities = ", ".join(
        sql.size(table, ",".join(sorted(key))) for key in join_keys
    )
    return f"""SELECT '{table}' AS table_name, '{"|".join(projections)}' AS components,
        {len(projections)} AS n_components, count(*) - {sql.size(table)} AS spurious_rows,
        count(*) = {sql.size(table)} AS holds,
        greatest({key_cardinalities}) = {sql.size(table)} AS implied_by_keys
    FROM {sql.join_projections(table, projections)}"""


JOIN_DEPENDENCY_CANDIDATES = "\nUNION ALL\n".join(
    _build_candidate_queries("supply_deals", sql.DEAL_COLUMNS)
    + _build_candidate_queries("tutorials", sql.TUTORIAL_COLUMNS)
    + _build_candidate_queries("menu_options", sql.MENU_COLUMNS)
)


def _split_if_lossless(source: str) -> str:
    is_lossless = sql.lossless(sql.distinct(source, sql.DEAL_COLUMNS), sql.DEAL_PAIRS)
    tables = [
        sql.select_table_rows(
            f"{pair.replace(',', '_')}_5NF_relation", source, pair, is_lossless
        )
        for pair in sql.DEAL_PAIRS
    ] + [sql.select_table_rows(source, source, sql.DEAL_COLUMNS, f"NOT {is_lossless}")]
    return f"SELECT '{source}' AS source, table_name, {sql.DEAL_COLUMNS} FROM ({sql.union(tables)})"


TABLES_AFTER_DECLARED_SPLIT = sql.union(
    map(_split_if_lossless, ["supply_deals", "deliveries"])
)

MISSING_MENU_OPTIONS = f"""
SELECT {sql.MENU_COLUMNS}
FROM {sql.join_projections("menu_options", ["shop_id,drink_id,milk", "shop_id,drink_id,drink_size,syrup"])}
EXCEPT FROM menu_options"""

LOSSY_SPLIT_SIZES = f"""
SELECT course, {sql.count_distinct_with_nulls("student_id")} AS n_students,
    {sql.count_distinct_with_nulls("professor")} AS n_professors,
    {sql.count_distinct_with_nulls("student_id,professor")} AS original_rows,
    n_students * n_professors AS rejoined_rows, rejoined_rows - original_rows AS spurious_rows
FROM enrolments GROUP BY course"""

STUDENTS_WITH_SEVERAL_TUTORS = f"""
SELECT student_id, subject, tutor_id, count(*) OVER (PARTITION BY student_id, subject) AS n_tutors
FROM {sql.join_projections("tutorials", ["tutor_id,subject", "student_id,tutor_id"])}
QUALIFY n_tutors > 1"""
