"""Tests that CSV normalization keeps partition sizes bounded regardless of input size."""

import random

from formwright import Declarations, normalize_csv
from formwright.session import TEXT_BYTES_PER_TASK, session_for_text, clone_session
from tests.support import assert_rows_equal


def test_deduplication_partition_size_is_bounded(spark, tmp_path):
    session = clone_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    (tmp_path / "in").mkdir()
    # Synthetic test data: three files with 12 MB of random notes each.
    rng = random.Random(1)
    for file_index in range(3):
        records = (
            f'{file_index}-{n},"a,b",{rng.randbytes(2000).hex()}\n' for n in range(3000)
        )
        (tmp_path / "in" / f"{file_index}.csv").write_text(
            "id,tags,note\n" + "".join(records)
        )

    declarations = Declarations("id", lists="tags")
    result = normalize_csv(
        session, f"{tmp_path}/in/*.csv", declarations, 1, str(tmp_path / "out")
    )

    assert result.base.df.count() == 9000
    part_files = tmp_path.glob("out/1NF/BaseTable_1NF/*.csv")
    assert max(file.stat().st_size for file in part_files) < 16 * 1024 * 1024


def test_scan_partition_count_scales_with_uncompressed_size(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(4000, numPartitions=40).selectExpr(
        "repeat('x', 500) AS note"
    ).write.parquet(path)
    session = session_for_text(spark, 40 * TEXT_BYTES_PER_TASK)
    assert session.read.parquet(path).rdd.getNumPartitions() >= 40


def test_settings_for_more_or_smaller_partitions_are_preserved(spark):
    settings = {
        "spark.sql.shuffle.partitions": "500",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    session = clone_session(spark)
    for setting, value in settings.items():
        session.conf.set(setting, value)
    assert (
        session_for_text(session, TEXT_BYTES_PER_TASK).conf.getAll.items()
        >= settings.items()
    )


def test_edge_case_files_return_tables_in_caller_session_without_changing_config(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    header = "id,team,floor\n"
    contents = ["", header, header + "1,a,1\n1,a,1\n1,b,2\n", header + ",,3\n\n2\n"]
    for file_index, content in enumerate(contents):
        (tmp_path / "in" / f"{file_index}.csv").write_text(content)
    declarations = Declarations("id", [("team", "floor")])
    settings_before = spark.conf.getAll

    result = normalize_csv(
        spark,
        str(tmp_path / "in"),
        declarations,
        3,
        str(tmp_path / "out"),
        on_violation="report",
    )

    assert_rows_equal(
        result.table("id_main_relation").df,
        [(1, "a"), (1, "b"), (None, None), (2, None)],
    )
    assert_rows_equal(
        result.table("team_relation").df, [("a", 1), ("b", 2), (None, 3), (None, None)]
    )
    assert [finding.violations for finding in result.findings] == [1, 1]
    assert all(
        table.df.sparkSession is spark for table in [result.base, *result.tables]
    )
    assert spark.conf.getAll == settings_before
