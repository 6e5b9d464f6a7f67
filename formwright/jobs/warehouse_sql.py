"""DuckDB SQL for the expected results of jobs that publish, update and query normalized tables."""

from formwright.jobs import datasets_sql as sql

_CLEANED_ORDERS = f"wide AS MATERIALIZED {sql.cleaned_orders('cafe_orders')}"

_PUBLISHED_TABLES = [
    *(
        (name, sql.distinct("wide", columns), columns, key)
        for (name, columns), key in zip(
            sql.ORDER_TABLES.items(), [*sql.ORDER_FDS, sql.ORDER_KEY]
        )
    ),
    *(
        (
            f"{name}_relation",
            f"{sql.elements('wide', parent_key, name)} AS t({columns})",
            columns,
            columns,
        )
        for name, parent_key in sql.ORDER_LISTS.items()
        for columns in [f"{parent_key},{name}"]
    ),
]
CATALOG_COLUMNS = f"WITH {_CLEANED_ORDERS} " + sql.union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name,
        replace(lower(typeof(any_value({column}))), 'varchar', 'string') AS data_type,
        {column in sql.names(key)} AS is_key,
        count(*) AS n_rows, count(*) - count({column}) AS null_count FROM {source}"""
    for name, source, columns, key in _PUBLISHED_TABLES
    for column in sql.names(columns)
)


def _build_ddl_query(name: str, source: str, columns: str, key: str) -> str:
    lines = [f"'CREATE TABLE `{name}` ('"]
    for column in sql.names(columns):
        varchar_type = f"VARCHAR(' || greatest(255, max(length({column}))) || ')"
        lines.append(
            f"'    `{column}` {'BIGINT' if column == 'student_id' else varchar_type},'"
        )
    lines += [f"'    PRIMARY KEY (`{key.replace(',', '`, `')}`)'", "');'"]
    return f"""SELECT '{name}' AS table_name, concat_ws(chr(10), {", ".join(lines)}) AS ddl
        FROM {source}"""


_ENROLMENT_KEYS = dict(
    zip(sql.ENROLMENT_TABLES, ["student_id,course", *sql.ENROLMENT_FDS])
)
_BOOK_TABLES = {
    "course_4NF_relation": "course,professor",
    "course_professor_textbook_final_relation": "course,textbook",
}
CREATE_STATEMENTS = sql.union(
    [
        _build_ddl_query(name, "enrolments", sql.ENROLMENT_TABLES[name], key)
        for name, key in _ENROLMENT_KEYS.items()
    ]
    + [
        _build_ddl_query(name, "course_books", columns, columns)
        for name, columns in _BOOK_TABLES.items()
    ]
)

# Child table and columns of each foreign key. Projections of the same rows cannot have orphans.
_ORDER_FOREIGN_KEYS = [
    ("order_id_relation", "customer_id"),
    ("order_id_drink_id_relation", "order_id"),
    ("order_id_drink_id_relation", "drink_id"),
    ("order_id_food_id_relation", "order_id"),
    ("order_id_food_id_relation", "food_id"),
    (sql.ORDER_MAIN_TABLE, "order_id,drink_id"),
    (sql.ORDER_MAIN_TABLE, "order_id,food_id"),
    *(
        (f"{column}_relation", parent_key)
        for column, parent_key in sql.ORDER_LISTS.items()
    ),
]


def _build_foreign_key_query(child: str, key: str) -> str:
    parent = f"{key.replace(',', '_')}_relation"
    key_list = key.replace(",", "`, `")
    parent_rows = sql.distinct("wide", sql.ORDER_TABLES[parent])
    return f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, '{key}' AS key_columns,
        0::BIGINT AS orphan_rows, count(*) FILTER (n > 1) AS duplicate_parent_keys,
        coalesce(sum(n) FILTER ({key.replace(",", " + ")} IS NULL), 0)::BIGINT AS null_parent_keys,
        duplicate_parent_keys + null_parent_keys = 0 AS enforceable,
        'ALTER TABLE `{child}` ADD FOREIGN KEY (`{key_list}`) REFERENCES `{parent}` (`{key_list}`);' ddl
    FROM (SELECT {key}, count(*) AS n FROM {parent_rows} GROUP BY {key})"""


FOREIGN_KEY_STATEMENTS = f"""
WITH {_CLEANED_ORDERS}
{sql.union(_build_foreign_key_query(child, key) for child, key in _ORDER_FOREIGN_KEYS)}"""

_APPLIED_CHANGES = {
    name: sql.latest_changes(
        key, "true" if name == sql.ENROLMENT_MAIN_TABLE else "NOT withdrawn"
    )
    for name, key in _ENROLMENT_KEYS.items()
}
CHANGED_ENROLMENT_ROWS = [
    sql.select_table_rows(
        name, _APPLIED_CHANGES[name], f"{columns}, change_id", "NOT withdrawn"
    )
    for name, columns in sql.ENROLMENT_TABLES.items()
]
_UNCHANGED_ENROLMENT_ROWS = [
    sql.select_table_rows(
        name,
        f"enrolments e ANTI JOIN {_APPLIED_CHANGES[name]} c ON {sql.null_safe_equal('e', 'c', key)}",
        sql.ENROLMENT_TABLES[name],
    )
    for name, key in _ENROLMENT_KEYS.items()
]
MERGED_ENROLMENTS = f"""
SELECT table_name, {sql.ENROLMENT_COLUMNS}, change_id
FROM ({sql.union(CHANGED_ENROLMENT_ROWS + _UNCHANGED_ENROLMENT_ROWS)})"""


def _build_append_counts_query(name: str, columns: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, {sql.size("wide", columns)} AS rows_before,
        count(*) FILTER (stored) AS unchanged_rows,
        count(*) FILTER (NOT stored AND contested) AS conflicting_rows,
        count(*) FILTER (NOT stored AND NOT contested) AS inserted_rows
    FROM (
        SELECT EXISTS (FROM wide w WHERE {sql.null_safe_equal("w", "i", columns)}) AS stored,
            EXISTS (FROM wide w WHERE {sql.null_safe_equal("w", "i", key)})
                OR count(*) OVER (PARTITION BY {key}) > 1 AS contested
        FROM {sql.distinct("incoming", columns)} i
    )"""


_APPEND_COUNT_QUERIES = map(
    _build_append_counts_query,
    sql.KEYED_ORDER_TABLES,
    sql.KEYED_ORDER_TABLES.values(),
    sql.ORDER_FDS,
)
APPEND_COUNTS = f"""
WITH {_CLEANED_ORDERS}, incoming AS MATERIALIZED {sql.cleaned_orders(sql.INGESTED_ORDERS)}
SELECT *, rows_before + inserted_rows AS rows_after FROM ({sql.union(_APPEND_COUNT_QUERIES)})"""

_CHANGED_ENROLMENTS = f"""changed AS (
    SELECT {sql.ENROLMENT_COLUMNS} FROM enrolments ANTI JOIN enrolment_changes USING (student_id, course)
    UNION ALL
    SELECT {sql.ENROLMENT_COLUMNS} FROM {sql.latest_changes("student_id, course")} WHERE NOT withdrawn
)"""

_STALE_FACTS = (
    f"""SELECT '{lhs}' AS lhs, fact.*, count(*) AS n_rows,
        count(*) FILTER (NOT ({sql.null_safe_equal("fact", "held", rhs)})) AS stale_rows
    FROM {sql.distinct(sql.latest_changes(lhs, "NOT withdrawn"), f"{lhs},{rhs}")} fact
    JOIN {sql.distinct("changed")} held ON {sql.null_safe_equal("fact", "held", lhs)} GROUP BY ALL"""
    for lhs, rhs in sql.ENROLMENT_FDS.items()
)
UPDATE_ANOMALIES = f"""
WITH {_CHANGED_ENROLMENTS}
SELECT lhs, {sql.ENROLMENT_COLUMNS}, n_rows, stale_rows FROM ({sql.union(_STALE_FACTS)})
WHERE stale_rows > 0 AND stale_rows < n_rows"""

SNAPSHOT_DIFFERENCE = f"""
WITH {_CHANGED_ENROLMENTS}
SELECT 'left' AS side, * FROM (FROM enrolments EXCEPT FROM changed)
UNION ALL
SELECT 'right', * FROM (FROM changed EXCEPT FROM enrolments)"""

_LOST_FACTS = (
    f"""SELECT '{lhs}' AS lhs, {lhs}, {rhs}, count(*) AS deleted_rows
    FROM marked GROUP BY {lhs}, {rhs} HAVING bool_and(deleted)"""
    for lhs, rhs in sql.ENROLMENT_FDS.items()
)
DELETION_ANOMALIES = f"""
WITH marked AS (
    SELECT *, EXISTS (FROM enrolment_changes c
        WHERE withdrawn AND {sql.null_safe_equal("e", "c", "student_id,course")}) AS deleted
    FROM {sql.distinct("enrolments")} e
)
SELECT lhs, {sql.ENROLMENT_COLUMNS}, deleted_rows FROM ({sql.union(_LOST_FACTS)})"""

SURROGATE_KEYS = """
SELECT course, textbook, dense_rank() OVER (ORDER BY course) AS course_key,
    if(textbook IS NULL, NULL, dense_rank() OVER (ORDER BY textbook NULLS LAST)) AS textbook_key
FROM (SELECT DISTINCT course, textbook FROM course_books)"""

PRICE_HISTORY = """
WITH priced AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER in_order AS starts
    FROM (SELECT DISTINCT * FROM deliveries
        WHERE delivered_at IS NOT NULL AND unit_price IS NOT NULL)
    WINDOW in_order AS (PARTITION BY supplier_id, ingredient ORDER BY delivered_at, delivery_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY supplier_id, ingredient ORDER BY delivered_at, delivery_id)::INT AS period_no
    FROM priced
)
SELECT supplier_id, ingredient, period_no, unit_price, min(delivered_at) AS valid_from,
    lead(min(delivered_at)) OVER (PARTITION BY supplier_id, ingredient ORDER BY period_no) valid_to,
    count(*) AS n_deliveries
FROM numbered GROUP BY supplier_id, ingredient, period_no, unit_price"""

_ALLERGEN_QUERIES = (
    f"""SELECT order_id, element AS allergen, '{kind}' AS kind
    FROM {sql.distinct("cafe_orders", f"order_id, {kind}_id")}
    JOIN {sql.elements("cafe_orders", f"{kind}_id", f"{kind}_allergen")} USING ({kind}_id)"""
    for kind in ("drink", "food")
)
CUSTOMER_ALLERGENS = f"""
SELECT customer_id, allergen,
    count(DISTINCT order_id) FILTER (kind = 'drink') AS drink_orders,
    count(DISTINCT order_id) FILTER (kind = 'food') AS food_orders,
    count(DISTINCT order_id) AS n_orders
FROM ({sql.union(_ALLERGEN_QUERIES)})
JOIN {sql.distinct("cafe_orders", "order_id, customer_id")} USING (order_id)
WHERE customer_id IS NOT NULL AND allergen <> 'NONE'
GROUP BY customer_id, allergen"""

# Columns (in input order) and primary key of each exported table.
_LOAD_FILES = {
    "shop_id_relation": ("shop_id,shop_name,town", "shop_id"),
    "town_relation": ("town,district", "town"),
    "district_relation": ("district,province", "district"),
    "supplier_id_relation": (
        "supplier_id,supplier_name,contact_email,contact_extension",
        "supplier_id",
    ),
    "ingredient_relation": ("ingredient,chilled", "ingredient"),
    "delivery_id_main_relation": (
        "delivery_id,delivered_at,shop_id,supplier_id,ingredient,quantity,unit_price,handling,"
        "remark",
        "delivery_id",
    ),
    "lot_codes_relation": ("delivery_id,lot_codes", "delivery_id,lot_codes"),
}
_LOAD_TYPES = {
    "delivery_id": "BIGINT",
    "delivered_at": "TIMESTAMP",
    "shop_id": "BIGINT",
    "supplier_id": "BIGINT",
    "contact_extension": "INTEGER",
    "chilled": "BOOLEAN",
    "quantity": "INTEGER",
    "unit_price": "DECIMAL(10,2)",
}


def _build_load_file_query(table: str, columns: str, key: str) -> str:
    def format_column_ddl(name: str) -> str:
        varchar_type = (
            f"VARCHAR(' || greatest(255, max(length({name})) FILTER (loads)) || ')"
        )
        return f'"{name}" {_LOAD_TYPES.get(name, varchar_type)}'

    source = sql.distinct("lots" if table == "lot_codes_relation" else "flat", columns)
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in sql.names(key))
    lines = [
        *map(format_column_ddl, sql.names(columns)),
        f"""PRIMARY KEY ("{key.replace(",", '", "')}")""",
    ]
    return f"""SELECT '{table}' AS table_name, '3NF/{table}' AS path,
        count(*) FILTER (NOT loads) AS held_rows, count(*) FILTER (loads) AS file_rows,
        'CREATE TABLE "{table}" ({", ".join(lines)});' AS ddl
    FROM (SELECT *, {key_not_null} AND count(*) OVER (PARTITION BY {key}) = 1 AS loads FROM {source})"""


LOAD_FILE_REPORT = f"""
WITH flat AS (SELECT *, supplier_contact.email AS contact_email,
    supplier_contact.extension AS contact_extension FROM deliveries),
lots AS (SELECT delivery_id, lot_code AS lot_codes FROM {sql.LOT_CODES})
{sql.union(_build_load_file_query(table, *table_spec) for table, table_spec in _LOAD_FILES.items())}"""


def _fd_holds(lhs: str, rhs: str) -> str:
    return f"{sql.size('deliveries', lhs)} = {sql.size('deliveries', f'{lhs},{rhs}')}"


_PLACED = _fd_holds("district", "province")
_PRICED = _fd_holds("supplier_id,ingredient", "unit_price")
_MAIN_TABLE_COLUMNS = "delivery_id,shop_id,supplier_id,ingredient,chilled,quantity"

# Table, migration action, columns, and the condition under which this outcome applies.
_MIGRATED_TABLES = [
    ("shop_id_relation", "kept", "shop_id,shop_name,town", "true"),
    ("town_relation", "kept", "town,district,province", f"NOT {_PLACED}"),
    ("town_relation", "rewritten", "town,district", _PLACED),
    ("district_relation", "created", "district,province", _PLACED),
    (
        "delivery_id_main_relation",
        "rewritten",
        f"{_MAIN_TABLE_COLUMNS},unit_price",
        f"NOT {_PRICED}",
    ),
    ("delivery_id_main_relation", "rewritten", _MAIN_TABLE_COLUMNS, _PRICED),
    (
        "supplier_id_ingredient_relation",
        "created",
        "supplier_id,ingredient,unit_price",
        _PRICED,
    ),
]
_MIGRATED_ROWS = sql.union(
    sql.select_table_rows(
        table, "folded", f"'{action}' AS action, {columns}", condition
    )
    for table, action, columns, condition in _MIGRATED_TABLES
)

MIGRATED_DELIVERIES = f"""
WITH folded AS (SELECT d.* EXCLUDE (chilled), i.chilled FROM deliveries AS d
    JOIN {sql.distinct("deliveries", "ingredient,chilled")} AS i
    ON {sql.null_safe_equal("d", "i", "ingredient")})
SELECT table_name, action, delivery_id, shop_id, shop_name, town, district, province, supplier_id,
    ingredient, chilled, quantity, unit_price
FROM ({_MIGRATED_ROWS})"""
