"""DuckDB SQL for the expected results of the sizing jobs that return exact values."""

from formwright.jobs import datasets_sql as sql

_SPARK_TYPES = """MAP {
    'VARCHAR': 'string', 'BIGINT': 'bigint', 'INTEGER': 'int', 'BOOLEAN': 'boolean',
    'TIMESTAMP': 'timestamp_ntz', 'DECIMAL(10,2)': 'decimal(10,2)', 'VARCHAR[]': 'array<string>'
}"""

SCHEMA_PROFILE = sql.union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
        coalesce({_SPARK_TYPES}[typeof(any_value({name}))], 'struct<email:string,extension:int>')
            AS sql_type,
        if(sql_type = 'string', coalesce(max(length({name}::TEXT)), 0), NULL)::INT AS max_length,
        count(*) - count({name}) AS null_count, {name in sql.names(key)} AS is_key,
        max_length <= 255 AS fits_255
    FROM {table}"""
    for table, columns, key in [
        ("cafe_orders", sql.ORDER_COLUMNS, sql.ORDER_KEY),
        ("course_books", sql.BOOK_COLUMNS, sql.BOOK_COLUMNS),
        ("deliveries", sql.DELIVERY_COLUMNS, "delivery_id"),
    ]
    for position, name in enumerate(sql.names(columns), start=1)
)


def _size_in_bytes(source: str, columns: str) -> str:
    integer_columns = sql.names(sql.ORDER_INTEGER_COLUMNS)
    size_exprs = (
        (
            f"8 * count({name})"
            if name in integer_columns
            else f"ifnull(sum(strlen({name})), 0)"
        )
        for name in sql.names(columns)
    )
    return f"(SELECT ({' + '.join(size_exprs)})::BIGINT FROM {source})"


_SAVINGS_QUERIES = (
    f"""SELECT '{lhs}' AS lhs, count(*) AS wide_rows, {_size_in_bytes("wide", rhs)} AS wide_bytes,
        {sql.size("wide", f"{lhs},{rhs}")} AS split_rows,
        {_size_in_bytes(sql.distinct("wide", f"{lhs},{rhs}"), f"{lhs},{rhs}")} AS split_bytes
    FROM wide"""
    for lhs, rhs in sql.ORDER_FDS.items()
)
SAVINGS_PER_SPLIT = f"""
WITH wide AS MATERIALIZED {sql.cleaned_orders("cafe_orders")}
SELECT *, wide_bytes - split_bytes AS saved_bytes FROM ({sql.union(_SAVINGS_QUERIES)})"""

WIDTH_PERCENTILES = sql.union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {percentile} AS percentile,
        count({name}) AS n_values,
        list_sort(list(length({name})))[(n_values * {percentile} + 99) // 100]::INT AS width
    FROM {table} WHERE {name} IS NOT NULL"""
    for table, columns in (
        ("cafe_orders", sql.ORDER_TEXT_COLUMNS),
        ("deliveries", sql.DELIVERY_TEXT_COLUMNS),
    )
    for name in sql.names(columns)
    for percentile in (50, 90, 99)
)
