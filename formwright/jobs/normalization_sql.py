"""DuckDB reference queries for the end-to-end normalization jobs."""

from formwright.jobs import datasets_sql as sql


def _union_tables(columns: str, queries: list[str]) -> str:
    return f"SELECT table_name, {columns} FROM ({sql.union(queries)})"


def _projections(source: str, tables: dict[str, str], where: str = "true") -> list[str]:
    return [
        sql.select_table_rows(name, source, columns, where)
        for name, columns in tables.items()
    ]


_LIST_TABLES = [
    sql.select_table_rows(
        f"{name}_relation",
        sql.elements("wide", parent_key, name),
        f"{parent_key}, element AS {name}",
    )
    for name, parent_key in sql.ORDER_LISTS.items()
]
_DRINK_MVD_HOLDS = sql.mvd_holds("wide", "order_id", "drink_id", "food_id")
_ORDER_ITEMS = {
    "order_id_4NF_relation": "order_id,drink_id",
    "order_id_drink_id_food_id_final_relation": "order_id,food_id",
}
_ORDERS_4NF = [
    *_LIST_TABLES,
    *_projections("wide", sql.KEYED_ORDER_TABLES),
    *_projections("wide", _ORDER_ITEMS, _DRINK_MVD_HOLDS),
    sql.select_table_rows(
        sql.ORDER_MAIN_TABLE, "wide", sql.ORDER_KEY, f"NOT {_DRINK_MVD_HOLDS}"
    ),
]
INGESTED_ORDERS_AT_4NF = f"""
WITH wide AS MATERIALIZED {sql.cleaned_orders(sql.INGESTED_ORDERS)}
{_union_tables(sql.ORDER_COLUMNS, _ORDERS_4NF)}"""

INGESTED_ENROLMENTS_AT_3NF = f"""
WITH wide AS MATERIALIZED {sql.INGESTED_ENROLMENTS}
{_union_tables(sql.ENROLMENT_COLUMNS, _projections("wide", sql.ENROLMENT_TABLES))}"""

ORDER_LIST_ELEMENTS = _union_tables(
    "order_id, customer_id, drink_id, food_id, element",
    [
        sql.select_table_rows(
            f"{name}_relation",
            sql.elements("cafe_orders", lhs, name),
            "*",
            f"EXISTS (FROM cafe_orders WHERE contains({name}, ','))",
        )
        for lhs, rhs in sql.ORDER_FDS.items()
        for name in sql.names(
            sql.exclude_columns(rhs, sql.names(sql.ORDER_INTEGER_COLUMNS))
        )
    ],
)

_ORDERS_2NF = dict(sql.ORDER_TABLES)
del _ORDERS_2NF["customer_id_relation"]
_ORDERS_2NF["order_id_relation"] += ",customer_name"
ORDERS_AT_2NF = f"""
WITH wide AS MATERIALIZED {sql.cleaned_orders("cafe_orders")}
{_union_tables(sql.ATOMIC_ORDER_COLUMNS, _projections("wide", _ORDERS_2NF))}"""

DELIVERIES_AT_3NF = _union_tables(
    sql.DELIVERY_COLUMNS.replace(
        "supplier_contact",
        "supplier_contact.email AS contact_email, supplier_contact.extension AS contact_extension",
    ),
    [
        sql.select_table_rows(
            "lot_codes_relation", sql.LOT_CODES, "delivery_id, lot_code AS lot_codes"
        ),
        *_projections("deliveries", sql.tables_from_fds(sql.DELIVERY_FDS)),
        sql.select_table_rows(
            "delivery_id_main_relation",
            "deliveries",
            "delivery_id, delivered_at, shop_id, supplier_id, ingredient, quantity, unit_price, "
            "handling, remark",
        ),
    ],
)

TUTORIALS_AT_BCNF = """
SELECT DISTINCT 'student_id_subject_final_relation' AS table_name,
    'student_id,tutor_id' AS key_columns, student_id, NULL::TEXT AS subject, tutor_id, weekly_hours
FROM tutorials
UNION ALL
SELECT DISTINCT 'tutor_id_BCNF_relation', 'tutor_id', NULL, subject, tutor_id, NULL
FROM tutorials"""

_PROFESSOR_MVD_HOLDS = sql.mvd_holds("course_books", "course", "professor", "textbook")
_BOOKS_SPLIT = {
    "course_4NF_relation": "course,professor",
    "course_professor_textbook_final_relation": "course,textbook",
}
_BOOKS_UNSPLIT = {"course_professor_textbook_main_relation": sql.BOOK_COLUMNS}
COURSE_BOOKS_AT_4NF = _union_tables(
    sql.BOOK_COLUMNS,
    _projections("course_books", _BOOKS_SPLIT, _PROFESSOR_MVD_HOLDS)
    + _projections("course_books", _BOOKS_UNSPLIT, f"NOT {_PROFESSOR_MVD_HOLDS}"),
)

MENU_OPTIONS_AT_4NF = f"""
WITH judged AS (
    SELECT *,
        {sql.mvd_holds("menu_options", "shop_id,drink_id", "drink_size", "milk,syrup")} AS sizes,
        {sql.mvd_holds("menu_options", "shop_id,drink_id", "milk", "drink_size,syrup")} AS milks
    FROM menu_options
)
SELECT 'shop_id_drink_id_drink_size_milk_syrup_'
        || if(sizes OR milks, 'final', 'main') || '_relation' AS table_name,
    shop_id, drink_id, if(sizes, NULL, drink_size) AS drink_size,
    if(milks, NULL, milk) AS milk, syrup
FROM judged
UNION
SELECT 'shop_id_drink_id_4NF_relation', shop_id, drink_id, drink_size, NULL, NULL
FROM judged WHERE sizes
UNION
SELECT 'shop_id_drink_id_4NF_relation' || if(sizes, '_1', ''), shop_id, drink_id, NULL, milk, NULL
FROM judged WHERE milks"""


def _build_deal_candidate_query(priority: int, join_keys: list[str]) -> str:
    pairs = [pair for pair in sql.DEAL_PAIRS if set(join_keys) & set(sql.names(pair))]
    non_unique_conditions = (
        f"{sql.size('supply_deals', name)} < {sql.size('supply_deals')}"
        for name in join_keys
    )
    return f"""SELECT {priority} AS place, {pairs} AS pairs
        WHERE {sql.lossless("supply_deals", pairs)} AND {" AND ".join(non_unique_conditions)}"""


_CANDIDATE_JOIN_KEYS = [
    ["shop_id"],
    ["supplier_id"],
    ["ingredient"],
    ["shop_id", "supplier_id", "ingredient"],
]
_DEALS_UNSPLIT = {"shop_id_supplier_id_ingredient_main_relation": sql.DEAL_COLUMNS}
_DEALS_5NF = [
    sql.select_table_rows(
        f"{pair.replace(',', '_')}_5NF_relation",
        "supply_deals",
        pair,
        f"EXISTS (FROM chosen WHERE list_contains(pairs, '{pair}'))",
    )
    for pair in sql.DEAL_PAIRS
] + _projections("supply_deals", _DEALS_UNSPLIT, "NOT EXISTS (FROM chosen)")
SUPPLY_DEALS_AT_5NF = f"""
WITH chosen AS MATERIALIZED (
    FROM ({sql.union(_build_deal_candidate_query(*candidate) for candidate in enumerate(_CANDIDATE_JOIN_KEYS))})
    ORDER BY place LIMIT 1
)
{_union_tables(sql.DEAL_COLUMNS, _DEALS_5NF)}"""


def _build_validation_queries(table: str, key: str, fds: dict[str, str]) -> list[str]:
    constraints = [
        ("key", key, "*"),
        *(("dependency", lhs, f"{lhs},{fds[lhs]}") for lhs in fds),
    ]
    return [
        f"""SELECT '{table}' AS table_name, '{kind}' AS kind, '{lhs}' AS lhs,
            count(*) AS violating_groups
        FROM (SELECT 1 FROM {sql.distinct(table, columns)} GROUP BY {lhs} HAVING count(*) > 1)"""
        for kind, lhs, columns in constraints
    ]


_VALIDATION_QUERIES = [
    *_build_validation_queries("enrolments", "student_id,course", sql.ENROLMENT_FDS),
    *_build_validation_queries(
        "tutorials", "student_id,subject", {"tutor_id": "subject"}
    ),
    *_build_validation_queries("deliveries", "delivery_id", sql.DELIVERY_FDS),
]
VALIDATION_REPORT = f"""
SELECT *, max(violating_groups) OVER (PARTITION BY table_name) = 0 AS published
FROM ({sql.union(_VALIDATION_QUERIES)})"""

# The running count equals a variant's own count only when it is strictly the most frequent.
_VARIANT_COUNTS = [
    f"count(*) OVER (PARTITION BY {lhs}, {sql.ENROLMENT_FDS[lhs]})"
    for lhs in sql.ENROLMENT_FDS
]
_QUARANTINE_CASES = [
    f"""WHEN count(*) OVER (PARTITION BY {lhs} ORDER BY votes[{position}] DESC) > votes[{position}]
        THEN '{lhs}'"""
    for position, lhs in enumerate(sql.ENROLMENT_FDS, start=1)
]
_QUARANTINE_QUERIES = [
    *_projections("judged", sql.ENROLMENT_TABLES, "reason IS NULL"),
    sql.select_table_rows("quarantine", "judged", "*", "reason IS NOT NULL"),
]
ENROLMENTS_WITH_QUARANTINE = f"""
WITH counted AS (SELECT *, [{", ".join(_VARIANT_COUNTS)}] AS votes FROM {sql.distinct("enrolments")}),
outvoted AS (SELECT *, CASE {" ".join(_QUARANTINE_CASES)} END AS lost FROM counted),
judged AS (
    SELECT {sql.ENROLMENT_COLUMNS}, coalesce(lost,
        if(count(*) OVER (PARTITION BY student_id, course, lost) > 1, 'key', NULL)) AS reason
    FROM outvoted
)
{_union_tables(f"{sql.ENROLMENT_COLUMNS}, reason", _QUARANTINE_QUERIES)}"""

_ENROLMENTS_2NF = {
    "student_id_relation": "student_id,first_name,last_name",
    "course_relation": "course,course_start,course_end",
    sql.ENROLMENT_MAIN_TABLE: "student_id,course,professor,professor_email,class_room",
}
_STAGE_TABLES = [
    ("1NF", "BaseTable_1NF", "enrolments", 1),
    *(
        (form, name, sql.distinct("enrolments", columns), run)
        for form, tables, run in (
            ("2NF", _ENROLMENTS_2NF, 1),
            ("3NF", sql.ENROLMENT_TABLES, 2),
        )
        for name, columns in tables.items()
    ),
]
RESUMED_STAGE_SIZES = sql.union(
    f"""SELECT '{form}' AS normal_form, '{name}' AS table_name, count(*) AS n_rows,
        {run} AS finished_in_run FROM {source}"""
    for form, name, source, run in _STAGE_TABLES
)
