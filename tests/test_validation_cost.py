"""Tests that validating declarations shuffles only determinant (LHS) values."""

from formwright import Relation
from formwright.operators.validation import validate
from tests.support import long_text_sql, measure_shuffle_bytes


def test_dependent_columns_are_not_shuffled(spark):
    df = spark.range(3000).selectExpr(
        "greatest(id, 1) AS id",
        "nullif(id DIV 2, 5) AS team",
        f"{long_text_sql('id')} AS note",
        "IF(id = 10, array(1, NULL), array(NULL, 1)) AS floors",
    )
    staff = Relation("staff", df.union(df).distinct(), "id")
    fds = [("team", "note"), ("team", "floors")]
    findings, shuffle_bytes = measure_shuffle_bytes(spark, lambda: validate(staff, fds))
    assert [finding.violations for finding in findings] == [1, 1500, 1]
    assert shuffle_bytes < 3000 * 256
