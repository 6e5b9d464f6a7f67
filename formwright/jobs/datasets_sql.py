"""Shared DuckDB fragments for the ``_sql`` modules. Table constraints are duplicated on purpose."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

ORDER_COLUMNS = (
    "order_id,order_date,promocode_used,total_cost,total_drink_cost,total_food_cost,customer_id,"
    "customer_name,drink_id,drink_name,drink_size,drink_quantity,milk,drink_ingredient,"
    "drink_allergen,food_id,food_name,food_quantity,food_ingredient,food_allergen"
)
ORDER_INTEGER_COLUMNS = (
    "order_id,customer_id,drink_id,drink_quantity,food_id,food_quantity"
)
ORDER_KEY = "order_id,drink_id,food_id"
ORDER_LISTS = {
    "promocode_used": "order_id",
    "drink_ingredient": "drink_id",
    "drink_allergen": "drink_id",
    "food_ingredient": "food_id",
    "food_allergen": "food_id",
}
ORDER_FDS = {
    "order_id": "order_date,promocode_used,total_cost,total_drink_cost,total_food_cost,customer_id",
    "customer_id": "customer_name",
    "drink_id": "drink_name,drink_ingredient,drink_allergen",
    "food_id": "food_name,food_ingredient,food_allergen",
    "order_id,drink_id": "drink_size,drink_quantity,milk",
    "order_id,food_id": "food_quantity",
}

ENROLMENT_COLUMNS = (
    "student_id,first_name,last_name,course,professor,professor_email,course_start,course_end,"
    "class_room"
)
ENROLMENT_FDS = {
    "student_id": "first_name,last_name",
    "course": "course_start,course_end",
    "professor": "professor_email",
    "course,professor": "class_room",
}

DELIVERY_COLUMNS = (
    "delivery_id,delivered_at,shop_id,shop_name,town,district,province,supplier_id,supplier_name,"
    "supplier_contact,ingredient,chilled,quantity,unit_price,lot_codes,handling,remark"
)
DELIVERY_TEXT_COLUMNS = (
    "shop_name,town,district,province,supplier_name,ingredient,handling,remark"
)
DELIVERY_FDS = {
    "shop_id": "shop_name,town",
    "town": "district",
    "district": "province",
    "supplier_id": "supplier_name,supplier_contact",
    "ingredient": "chilled",
}

TUTORIAL_COLUMNS = "student_id,subject,tutor_id,weekly_hours"
BOOK_COLUMNS = "course,professor,textbook"
MENU_COLUMNS = "shop_id,drink_id,drink_size,milk,syrup"
DEAL_COLUMNS = "shop_id,supplier_id,ingredient"
DEAL_PAIRS = ("shop_id,supplier_id", "shop_id,ingredient", "supplier_id,ingredient")

# Regex character class matching Unicode whitespace.
WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]"

# CSV field values that are parsed as null.
NULL_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def names(columns: str) -> list[str]:
    return columns.split(",") if columns else []


def exclude_columns(columns: str, excluded: Iterable[str]) -> str:
    return ",".join(name for name in names(columns) if name not in excluded)


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean(expr: str) -> str:
    return trim(f"regexp_replace({expr}, '[{{}}]', '', 'g')")


def null_safe_equal(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality join condition on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names(columns)
    )


def distinct(source: str, columns: str = "*") -> str:
    return f"(SELECT DISTINCT {columns} FROM {source})"


def size(source: str, columns: str = "*") -> str:
    """Build a scalar subquery that counts distinct rows."""
    return f"(SELECT count(*) FROM {distinct(source, columns)})"


def count_distinct_with_nulls(columns: str) -> str:
    """Build an aggregate that counts distinct values, including null."""
    return f"count(DISTINCT row({columns}))" if columns else "1"


def count_combinations_per_group(source: str, lhs: str, rhs: str, rest: str) -> str:
    """Build a subquery counting actual and possible ``rhs``/``rest`` combinations per ``lhs``."""
    return f"""(SELECT {lhs}, {count_distinct_with_nulls(f"{rhs},{rest}".strip(","))} AS present,
        {count_distinct_with_nulls(rhs)} * {count_distinct_with_nulls(rest)} AS possible FROM {source} GROUP BY {lhs})"""


def mvd_holds(source: str, lhs: str, rhs: str, rest: str) -> str:
    group_counts = count_combinations_per_group(source, lhs, rhs, rest)
    return f"(NOT EXISTS (FROM {group_counts} WHERE present < possible))"


def join_projections(
    source: str, projections: Iterable[str], where: str = "true"
) -> str:
    """Build the natural join of projections. Each must share a column with an earlier one."""
    alias_by_column: dict[str, str] = {}
    from_clause = ""
    for position, projection in enumerate(projections):
        alias = f"piece_{position}"
        table = f"(FROM {distinct(source, projection)} WHERE {where}) AS {alias}"
        conditions = [
            null_safe_equal(alias_by_column[name], alias, name)
            for name in names(projection)
            if name in alias_by_column
        ]
        from_clause += (
            f" JOIN {table} ON {' AND '.join(conditions)}" if position else table
        )
        alias_by_column = dict.fromkeys(names(projection), alias) | alias_by_column
    return f"(SELECT {', '.join(f'{alias_by_column[name]}.{name}' for name in alias_by_column)} FROM {from_clause})"


def lossless(source: str, projections: Iterable[str]) -> str:
    return f"((SELECT count(*) FROM {join_projections(source, projections)}) = {size(source)})"


def select_table_rows(
    table_name: str, source: str, columns: str, where: str = "true"
) -> str:
    return f"SELECT DISTINCT '{table_name}' AS table_name, {columns} FROM {source} WHERE {where}"


def tables_from_fds(
    fds: Mapping[str, str], left_out: Iterable[str] = ()
) -> dict[str, str]:
    """Map table names to columns, with one table per functional dependency."""
    return {
        f"{lhs.replace(',', '_')}_relation": f"{lhs},{exclude_columns(rhs, left_out)}"
        for lhs, rhs in fds.items()
    }


def elements(source: str, parent_key: str, column: str) -> str:
    """Build a subquery exploding a comma-separated column into distinct (key, element) pairs."""
    return f"""(SELECT DISTINCT {parent_key}, {clean("piece")} AS element
        FROM (SELECT {parent_key}, unnest(string_split({column}, ',')) AS piece FROM {source})
        WHERE element <> '' AND {" AND ".join(f"{name} IS NOT NULL" for name in names(parent_key))})"""


def cleaned_orders(source: str) -> str:
    replacements = ", ".join(
        f"{clean(name)} AS {name}" for name in names(ORDER_TEXT_COLUMNS)
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {source})"


def is_integer(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def parse_csv_records(archive: str) -> str:
    """Build a subquery that parses an archive's CSV files into one row per record.

    Its columns are ``file_id``, ``encoding``, ``is_header``, ``fields`` (unquoted) and ``cells``
    (null tokens replaced with null).
    """
    return rf"""(
        WITH decoded AS (
            SELECT file_id, try(decode(csv_bytes)) AS utf8,
                CASE WHEN utf8 IS NULL THEN 'ISO-8859-1' ELSE 'UTF-8' END AS encoding,
                CASE WHEN utf8 IS NOT NULL THEN regexp_replace(utf8, '^\x{{FEFF}}', '')
                    ELSE array_to_string(list_transform(regexp_extract_all(hex(csv_bytes), '..'),
                        lambda byte: chr(('0x' || byte)::INT)), '') END AS content
            FROM {archive}
        ), records AS (
            SELECT file_id, encoding, unnest(cut) AS record, generate_subscripts(cut, 1) AS number
            FROM (SELECT *, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+') AS cut
                FROM decoded)
        )
        SELECT file_id, encoding, number = 1 AS is_header,
            list_transform(regexp_extract_all(',' || record, ',((?:[^",]|"[^"]*")*)', 1),
                lambda it: if(starts_with(it, '"'), replace(it[2:-2], '""', '"'), it)) AS fields,
            list_transform(fields, lambda it: if(it IN ({NULL_TOKENS}), NULL, it)) AS cells
        FROM records)"""


def has_invalid_integer(columns: str, integer_columns: str) -> str:
    cells = [
        f"cells[{names(columns).index(name) + 1}]" for name in names(integer_columns)
    ]
    invalid_conditions = (
        f"({cell} IS NOT NULL AND NOT {is_integer(cell)})" for cell in cells
    )
    return f"({' OR '.join(invalid_conditions)})"


def accepted_records(archive: str, columns: str, integer_columns: str) -> str:
    casts = ", ".join(
        f"try_cast(cells[{position}] AS {'BIGINT' if name in names(integer_columns) else 'TEXT'}) {name}"
        for position, name in enumerate(names(columns), start=1)
    )
    return f"""(SELECT file_id, encoding, {casts} FROM {parse_csv_records(archive)}
        WHERE NOT is_header AND len(cells) <= {len(names(columns))}
            AND NOT {has_invalid_integer(columns, integer_columns)})"""


def latest_changes(key: str, where: str = "true") -> str:
    return f"""(FROM enrolment_changes WHERE {where}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)"""


ORDER_TEXT_COLUMNS = exclude_columns(ORDER_COLUMNS, names(ORDER_INTEGER_COLUMNS))
ATOMIC_ORDER_COLUMNS = exclude_columns(ORDER_COLUMNS, ORDER_LISTS)
ORDER_MAIN_TABLE = "order_id_drink_id_food_id_main_relation"
KEYED_ORDER_TABLES = tables_from_fds(ORDER_FDS, left_out=ORDER_LISTS)
ORDER_TABLES = KEYED_ORDER_TABLES | {ORDER_MAIN_TABLE: ORDER_KEY}
ENROLMENT_MAIN_TABLE = "student_id_course_main_relation"
ENROLMENT_TABLES = {
    ENROLMENT_MAIN_TABLE: "student_id,course,professor"
} | tables_from_fds(ENROLMENT_FDS)

INGESTED_ORDERS = accepted_records("order_files", ORDER_COLUMNS, ORDER_INTEGER_COLUMNS)
INGESTED_ENROLMENTS = accepted_records(
    "enrolment_files", ENROLMENT_COLUMNS, "student_id"
)
LOT_CODES = f"""(SELECT DISTINCT delivery_id, {clean("code")} AS lot_code
    FROM (SELECT delivery_id, unnest(lot_codes) AS code FROM deliveries) WHERE lot_code <> '')"""
