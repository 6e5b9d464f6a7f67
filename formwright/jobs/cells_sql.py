"""DuckDB reference queries for the string cleaning and multivalued attribute jobs."""

from formwright.jobs import datasets_sql as sql

DEDUPLICATED_ORDERS = f"""
SELECT {sql.ORDER_COLUMNS}, count(*) AS copies
FROM {sql.cleaned_orders("cafe_orders")} GROUP BY ALL"""

HANDLING_INSTRUCTIONS = f"""
SELECT delivery_id, generate_subscripts(steps, 1)::INT AS position, unnest(steps) AS element
FROM (
    SELECT DISTINCT delivery_id, list_filter(
        list_transform(string_split(handling, ';'), lambda it: {sql.clean("it")}),
        lambda it: it <> '') AS steps
    FROM deliveries
)"""

DRINK_INGREDIENTS = f"""
SELECT drink_id, element AS drink_ingredient
FROM {sql.elements("cafe_orders", "drink_id", "drink_ingredient")}"""


def _aggregate_drink_elements(column: str) -> str:
    return f"""(SELECT drink_id, string_agg(element, ', ' ORDER BY element) AS listed, count(*) AS n
        FROM {sql.elements("cafe_orders", "drink_id", column)} GROUP BY drink_id)"""


RENESTED_DRINKS = f"""
SELECT drink_id, concat('{{', i.listed, '}}') AS drink_ingredient,
    concat('{{', a.listed, '}}') AS drink_allergen,
    coalesce(i.n, 0) AS n_ingredients, coalesce(a.n, 0) AS n_allergens
FROM {sql.distinct("cafe_orders", "drink_id")}
LEFT JOIN {_aggregate_drink_elements("drink_ingredient")} i USING (drink_id)
LEFT JOIN {_aggregate_drink_elements("drink_allergen")} a USING (drink_id)"""

_TEXT_COLUMNS = {
    "cafe_orders": sql.ORDER_TEXT_COLUMNS,
    "enrolments": sql.exclude_columns(sql.ENROLMENT_COLUMNS, ["student_id"]),
    "tutorials": "subject",
    "course_books": sql.BOOK_COLUMNS,
    "menu_options": "drink_size,milk,syrup",
    "supply_deals": "ingredient",
    "deliveries": sql.DELIVERY_TEXT_COLUMNS,
}
_LIST_LENGTHS = {
    table: {name: f"len(string_split({name}, ','))" for name in sql.names(text_columns)}
    for table, text_columns in _TEXT_COLUMNS.items()
}
_LIST_LENGTHS["deliveries"]["lot_codes"] = "len(lot_codes)"


def _is_multivalued(table: str, column: str) -> str:
    return (
        "true"
        if column == "lot_codes"
        else f"(coalesce(max({_LIST_LENGTHS[table][column]}), 0) > 1)"
    )


MULTIVALUED_PROFILE = sql.union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER ({length_expr} > 1) AS multivalued_cells,
        coalesce(max({length_expr}), 0)::INT AS max_elements,
        {_is_multivalued(table, column)} AS is_multivalued FROM {table}"""
    for table in ("cafe_orders", "deliveries")
    for column, length_expr in _LIST_LENGTHS[table].items()
)

ATOMICITY_CHECKS = sql.union(
    f"""SELECT '{table}' AS table_name,
        {" + ".join(f"{_is_multivalued(table, column)}::BIGINT" for column in length_exprs)}
            AS multivalued_columns,
        count(*) FILTER (greatest({", ".join(length_exprs.values())}) > 1) AS multivalued_rows,
        multivalued_columns = 0 AS is_1nf FROM {table}"""
    for table, length_exprs in _LIST_LENGTHS.items()
)
