"""DuckDB reference queries for the constraint checks and normal form audits."""

from formwright.jobs import datasets_sql as sql


def _label_columns(table: str, lhs: str, rhs: str) -> str:
    return f"'{table}' AS table_name, '{lhs}' AS lhs, '{rhs}' AS rhs"


def _variants(table: str, lhs: str, rhs: str) -> str:
    return f"(SELECT {sql.count_distinct_with_nulls(rhs)} AS variants FROM {table} GROUP BY {lhs})"


def _fd_constraints(table: str, fds: dict[str, str]) -> list[tuple[str, str, str]]:
    return [(table, lhs, rhs) for lhs, rhs in fds.items()]


_ENROLMENT_CONSTRAINTS = _fd_constraints("enrolments", sql.ENROLMENT_FDS)
_DELIVERY_CONSTRAINTS = _fd_constraints("deliveries", sql.DELIVERY_FDS)
_TUTOR_CONSTRAINT = ("tutorials", "tutor_id", "subject")

FUNCTIONAL_DEPENDENCY_CHECKS = sql.union(
    f"""SELECT {_label_columns(*constraint)}, count(*) AS n_groups,
        count(*) FILTER (variants > 1) AS violating_groups, violating_groups = 0 AS holds
    FROM {_variants(*constraint)}"""
    for constraint in [
        *_ENROLMENT_CONSTRAINTS,
        ("enrolments", "course", "professor"),
        *_DELIVERY_CONSTRAINTS,
    ]
)

_DECLARED_MVDS = [
    ("course_books", "course", "professor", "textbook"),
    ("menu_options", "shop_id,drink_id", "drink_size", "milk,syrup"),
    ("menu_options", "shop_id,drink_id", "milk", "drink_size,syrup"),
]

MULTIVALUED_DEPENDENCY_CHECKS = sql.union(
    f"""SELECT {_label_columns(*constraint[:3])}, count(*) AS n_groups,
        count(*) FILTER (present < possible) AS violating_groups,
        coalesce(sum(possible - present), 0)::BIGINT AS missing_rows, missing_rows = 0 AS holds
    FROM {sql.count_combinations_per_group(*constraint)}"""
    for constraint in [
        *_DECLARED_MVDS,
        ("supply_deals", "supplier_id", "ingredient", "shop_id"),
    ]
)

KEY_CHECKS = sql.union(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns,
        coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS duplicate_keys,
        coalesce(sum(n) FILTER ({key.replace(",", " IS NULL OR ")} IS NULL), 0)::BIGINT
            AS null_key_rows,
        duplicate_keys = 0 AS is_superkey
    FROM (SELECT {key}, count(*) AS n FROM {sql.distinct(table)} GROUP BY {key})"""
    for table, key in [
        ("cafe_orders", sql.ORDER_KEY),
        ("cafe_orders", "order_id,drink_id"),
        ("enrolments", "student_id,course"),
        ("tutorials", "student_id,subject"),
        ("tutorials", "student_id,tutor_id"),
        ("deliveries", "delivery_id"),
    ]
)

FOREIGN_KEY_CHECKS = sql.union(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS n_rows,
        count(*) FILTER (has_null) AS null_rows,
        count(*) FILTER (NOT has_null AND NOT has_parent) AS orphan_rows,
        {sql.count_distinct_with_nulls(join_keys)} FILTER (NOT has_null AND NOT has_parent) AS orphan_keys,
        orphan_rows = 0 AS holds
    FROM (
        SELECT *, {join_keys.replace(",", " IS NULL OR ")} IS NULL AS has_null,
            EXISTS (FROM {parent} p WHERE {sql.null_safe_equal("c", "p", join_keys)}) AS has_parent
        FROM {sql.distinct(child)} c
    )"""
    for child, parent, join_keys in [
        ("tutorials", "enrolments", "student_id"),
        ("enrolments", "course_books", "course,professor"),
        ("menu_options", "cafe_orders", "drink_id"),
        ("deliveries", "supply_deals", sql.DEAL_COLUMNS),
    ]
)


def _build_audit_query(
    constraints: list[tuple[str, str, str]], harmless: set[str]
) -> str:
    """Build an audit query. ``harmless`` lists non-violating determinants, hand-derived from the FDs."""
    return sql.union(
        f"""SELECT {_label_columns(table, lhs, rhs)}, count(*) FILTER (variants > 1) = 0 AS holds,
            count(*) AS n_groups,
            {sql.size(table)} - {sql.size(table, f"{lhs},{rhs}")} AS redundant_rows,
            {lhs not in harmless} AS violates
        FROM {_variants(table, lhs, rhs)}"""
        for table, lhs, rhs in constraints
    )


PARTIAL_DEPENDENCIES = _build_audit_query(
    _fd_constraints("cafe_orders", sql.ORDER_FDS) + _ENROLMENT_CONSTRAINTS,
    harmless={"customer_id", "professor", "course,professor"},
)

TRANSITIVE_DEPENDENCIES = _build_audit_query(
    [*_DELIVERY_CONSTRAINTS, *_ENROLMENT_CONSTRAINTS, _TUTOR_CONSTRAINT],
    harmless={"tutor_id"},
)

NON_KEY_DETERMINANTS = _build_audit_query(
    [
        _TUTOR_CONSTRAINT,
        ("tutorials", "student_id,subject", "tutor_id,weekly_hours"),
        ("tutorials", "student_id,tutor_id", "weekly_hours"),
    ],
    harmless={"student_id,subject", "student_id,tutor_id"},
)

_OTHER_DELIVERY_COLUMNS = sql.exclude_columns(
    sql.DELIVERY_COLUMNS, ["delivery_id", "ingredient"]
)
_NON_VIOLATING_MVDS = [
    ("supply_deals", "shop_id", "supplier_id,ingredient", ""),
    ("deliveries", "delivery_id", "ingredient", _OTHER_DELIVERY_COLUMNS),
]
VIOLATING_MULTIVALUED_DEPENDENCIES = sql.union(
    f"""SELECT {_label_columns(table, lhs, rhs)}, count(*) FILTER (present < possible) = 0 AS holds,
        count(*) AS n_groups,
        {sql.size(table)} - {sql.size(table, f"{lhs},{rhs}")} AS redundant_rows,
        holds AND {(table, lhs, rhs, other_columns) not in _NON_VIOLATING_MVDS} AS violates
    FROM {sql.count_combinations_per_group(table, lhs, rhs, other_columns)}"""
    for table, lhs, rhs, other_columns in _DECLARED_MVDS + _NON_VIOLATING_MVDS
)

_ORDER_LIST_COLUMN_COUNT = " + ".join(
    f"(EXISTS (FROM cafe_orders WHERE contains({name}, ',')))::INT"
    for name in sql.ORDER_LISTS
)
NORMAL_FORM_RATINGS = f"""
WITH counts(table_name, per_form) AS (VALUES
    ('cafe_orders', [{_ORDER_LIST_COLUMN_COUNT}, 5, 6, 6,
        {sql.mvd_holds("cafe_orders", "order_id", "drink_id", "food_id")}::INT, 0]),
    ('enrolments', [0, 2, 4, 4, 0, 0]),
    ('deliveries', [0, 0, 5, 5, 0, 0]),
    ('tutorials', [0, 0, 0, 1, 0, 0]),
    ('course_books', [0, 0, 0, 0, {sql.mvd_holds(*_DECLARED_MVDS[0])}::INT, 0]),
    ('supply_deals', [0, 0, 0, 0, 0, {sql.lossless("supply_deals", sql.DEAL_PAIRS)}::INT])
), rated AS (
    SELECT *, list_sum(per_form[1:place]) = 0 AS satisfied
    FROM (SELECT *, generate_subscripts(per_form, 1) AS place FROM counts)
)
SELECT table_name, ['1NF', '2NF', '3NF', 'BCNF', '4NF', '5NF'][place] AS normal_form,
    per_form[place]::BIGINT AS violations, satisfied,
    satisfied AND per_form[place + 1] IS DISTINCT FROM 0 AS is_highest
FROM rated"""
