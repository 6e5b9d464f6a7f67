"""Test that conflicts are classified from one row per group, regardless of distinct value count."""

from collections import Counter

from formwright.operators.conflicts import conflicts_after_cleaning
from tests.support import collect_multiset, long_text_sql, measure_shuffle_bytes


def test_classifies_conflicts_without_shuffling_all_distinct_values(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id % 2, 0) AS team",
        f"{long_text_sql('id')} AS note",
        "IF(id = 1, ' {x}', 'x') AS padded",
        "IF(id < 2, NULL, 4) AS gap",
        "CAST(NULL AS STRING) AS absent",
    )
    report_df = conflicts_after_cleaning(df, [("team", df.columns)])
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_multiset(report_df)
    )
    assert actual == Counter(
        [("note", 2, 2, 2), ("padded", 1, 0, 0), ("gap", 2, 2, 0), ("absent", 0, 0, 0)]
    )
    assert shuffle_bytes < 50_000
