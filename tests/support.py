"""Test helpers and plain Python reference implementations for the relational Spark operators."""

import random
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import combinations
from pathlib import Path

import duckdb


def collect_multiset(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows_equal(df, expected):
    assert collect_multiset(df) == Counter(expected)


def describe_layout(relations):
    """Map each table name to its columns and key, both as space-separated strings."""
    return {
        table.name: (" ".join(table.columns), " ".join(table.key))
        for table in relations
    }


def random_rows(seed, n_rows, *domain_sizes):
    """Rows of small integers, with nulls and repeats among them."""
    rng = random.Random(seed)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in domain_sizes)
        for _ in range(n_rows)
    ]
    return rows + rows[: n_rows // 5]


def project_row(row, columns):
    """Project a row onto ``columns``, naming its fields a, b, c and so on by position."""
    return tuple(row[ord(name) - ord("a")] for name in columns)


def group_rows(rows, columns):
    grouped = defaultdict(list)
    for row in rows:
        grouped[project_row(row, columns)].append(row)
    return grouped


def values(rows, columns):
    return {project_row(row, columns) for row in rows}


def determines(rows, lhs, rhs):
    return all(len(values(group, rhs)) == 1 for group in group_rows(rows, lhs).values())


def subsets(columns):
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def joined(relations):
    """Return the natural join of ``(columns, rows)`` relations, with columns sorted by name."""
    result = [{}]
    for columns, rows in relations:
        join_keys = [name for name in columns if result and name in result[0]]
        rows_by_key = defaultdict(list)
        for right in (dict(zip(columns, row)) for row in rows):
            rows_by_key[tuple(map(right.get, join_keys))].append(right)
        result = [
            left | right
            for left in result
            for right in rows_by_key[tuple(map(left.get, join_keys))]
        ]
    return [tuple(row[name] for name in sorted(row)) for row in result]


def join_projections(rows, components):
    return set(joined([(columns, values(rows, columns)) for columns in components]))


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with one view per Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the query's column names, types and rows, including duplicates."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
    connection.register("actual", df.toArrow())
    actual_schema, expected_schema = (
        [column[:2] for column in connection.execute(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert actual_schema == expected_schema
    missing = connection.execute(
        "FROM expected EXCEPT ALL FROM actual LIMIT 5"
    ).fetchall()
    unexpected = connection.execute(
        "FROM actual EXCEPT ALL FROM expected LIMIT 5"
    ).fetchall()
    assert (
        not missing and not unexpected
    ), f"{data_dir.name}: lacks {missing}, has {unexpected}"


def shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle data file of a local session, keyed by path."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the bytes of shuffle data it left on disk."""
    before = shuffle_file_sizes(spark)
    result = action()
    return result, sum(
        size for path, size in shuffle_file_sizes(spark).items() if path not in before
    )


def long_text_sql(seed_expr):
    """Build SQL for a synthetic 256-digit hex string that differs per value of ``seed_expr``."""
    return (
        f"concat(sha2(string({seed_expr}), 512), sha2(concat('-', {seed_expr}), 512))"
    )
