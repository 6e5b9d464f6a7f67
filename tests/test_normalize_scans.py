"""Tests that normalization rescans its input only when no smaller result can be reused."""

import pytest

from formwright import Declarations, normalize
from tests.support import collect_multiset, group_rows, values

SCHEMA = "a int, b int, c string, d string, e string, f string"
DECLARATIONS = Declarations(
    ["a", "b"], [("a", "c"), ("b", ["d", "e", "f"])], lists=["e", "f"]
)

# Synthetic test data: null keys, duplicates, and conflicts that a lossy CSV round trip would hide.
EDGE_CASE_ROWS = [
    (1, 1, "x", "", "p,q", None),
    (1, 1, "x", "", "p,q", None),
    (1, 1, "x", None, "{q, r}", ""),
    (2, 2, "y\r\nz", 'say "no"', None, "s"),
    (2, 3, "y\nz", "NULL", ",", "s"),
    (3, 3, "y", None, "p", "t"),
    (None, None, None, None, "p", "s"),
    (None, None, "", None, None, None),
]


def test_valid_dependencies_and_tables_sharing_a_determinant_add_no_scans(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    keys_df = spark.range(12, numPartitions=1).selectExpr("id % 3 AS a", "id % 4 AS b")
    df = keys_df.selectExpr(
        "*", "string(a) AS c", "string(b) AS d", "'p,q' AS e", "'r,s' AS f"
    )
    result = normalize(
        df.mapInArrow(count_rows, df.schema), DECLARATIONS, 2, str(tmp_path), "report"
    )
    assert [finding.holds for finding in result.findings] == [True] * 3
    # One scan each for the checksum, the base table, the main table, and determinants a and b.
    assert rows_read.value == 5 * 12


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_written_tables_and_findings_match_lazy_results(table, tmp_path, rows):
    def count_violations(lhs, rhs):
        return sum(
            len(values(group, rhs)) > 1 for group in group_rows(rows, lhs).values()
        )

    written = normalize(table(SCHEMA, rows), DECLARATIONS, 2, str(tmp_path), "report")
    lazy = normalize(table(SCHEMA, rows), DECLARATIONS, 2, on_violation="report")
    expected = [
        count_violations("ab", "cd"),
        count_violations("a", "c"),
        count_violations("b", "d"),
    ]
    assert [finding.violations for finding in written.findings] == expected
    assert written.findings == lazy.findings
    assert [collect_multiset(rel.df) for rel in written.tables] == [
        collect_multiset(rel.df) for rel in lazy.tables
    ]
