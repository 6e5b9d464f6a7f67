"""DuckDB reference queries for the CSV jobs."""

from formwright.jobs import datasets_sql as sql

_ARCHIVES = [
    ("order_files", sql.ORDER_COLUMNS, sql.ORDER_INTEGER_COLUMNS),
    ("enrolment_files", sql.ENROLMENT_COLUMNS, "student_id"),
]

TYPED_ORDER_RECORDS = f"SELECT * EXCLUDE (encoding) FROM {sql.INGESTED_ORDERS}"

DECODED_ENROLMENT_RECORDS = f"SELECT * FROM {sql.INGESTED_ENROLMENTS}"

INFERRED_COLUMN_TYPES = sql.union(rf"""
    SELECT '{archive}' AS source, place::INT AS position,
        mode({sql.trim("field")}) FILTER (is_header) AS column_name,
        count(*) FILTER (NOT is_header) - count(cell) AS null_count,
        count(cell) AS value_count,
        CASE WHEN bool_and({sql.is_integer("cell")}) FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell,
                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
    FROM (
        SELECT is_header, place, fields[place] AS field, if(is_header, NULL, cells[place]) AS cell
        FROM (SELECT *, unnest(generate_series(1, {len(sql.names(columns))})) AS place
            FROM {sql.parse_csv_records(archive)} WHERE len(fields) <= {len(sql.names(columns))})
    )
    GROUP BY place""" for archive, columns, _ in _ARCHIVES)

FILE_INGESTION_REPORT = sql.union(f"""
    SELECT '{archive}' AS source, file_id, coalesce(any_value(encoding), 'UTF-8') AS encoding,
        coalesce(max(len(list_filter(fields, lambda it: it <> {sql.trim("it")})))
            FILTER (is_header), 0) AS padded_headers,
        count(*) FILTER (NOT is_header) AS n_records,
        count(*) FILTER (NOT is_header AND extra > 0) AS surplus_records,
        count(*) FILTER (NOT is_header AND extra <= 0 AND bad) AS bad_integer_records,
        count(*) FILTER (NOT is_header AND extra <= 0 AND NOT bad) AS accepted_records,
        count(*) FILTER (NOT is_header AND extra < 0 AND NOT bad) AS short_records
    FROM {archive} LEFT JOIN (
        SELECT *, len(fields) - {len(sql.names(columns))} AS extra,
            {sql.has_invalid_integer(columns, integer_columns)} AS bad
        FROM {sql.parse_csv_records(archive)}
    ) USING (file_id)
    GROUP BY file_id""" for archive, columns, integer_columns in _ARCHIVES)

EXPORTED_DELIVERIES = """
SELECT DISTINCT delivery_id, delivered_at, chilled, quantity, unit_price, handling, remark
FROM deliveries"""
