"""Tests that jobs are idempotent when rerun against the same output directory."""

import pytest

from formwright import TableStore
from formwright.jobs import intake, normalization, streams, warehouse
from tests.support import collect_multiset


@pytest.mark.parametrize(
    "job",
    [
        intake.csv_write_round_trip,
        normalization.normalize_course_books_to_4nf,
        warehouse.merge_enrolment_changes,
        warehouse.migrate_normalized_tables,
        warehouse.publish_catalog_tables,
        streams.stream_list_extraction,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_returns_same_result(spark, data_root, tmp_path, job):
    first_run = collect_multiset(job(spark, str(data_root / "sf0.001"), str(tmp_path)))
    assert (
        first_run
        and collect_multiset(job(spark, str(data_root / "sf0.001"), str(tmp_path)))
        == first_run
    )


def test_export_overwrites_previous_output(spark, data_root, tmp_path):
    intake.csv_write_round_trip(spark, str(data_root / "sf0.01"), str(tmp_path))
    result_df = intake.csv_write_round_trip(
        spark, str(data_root / "sf0.001"), str(tmp_path)
    )
    assert collect_multiset(result_df) == collect_multiset(
        intake.csv_write_round_trip(spark, str(data_root / "sf0.001"))
    )


def test_reloading_same_files_inserts_and_quarantines_no_new_rows(
    spark, data_root, tmp_path
):
    def load():
        summary_df = warehouse.append_order_files(
            spark, str(data_root / "sf0.01"), str(tmp_path)
        )
        return sorted(summary_df.collect())

    def read_quarantine():
        return [
            collect_multiset(table.df)
            for table in TableStore(spark, f"{tmp_path}/set_aside").relations()
        ]

    first_run = load()
    quarantined = read_quarantine()
    second_run = load()
    assert all(quarantined) and read_quarantine() == quarantined
    assert any(row.inserted_rows for row in first_run)
    assert not any(row.inserted_rows for row in second_run)
    assert [row.rows_after for row in first_run] == [
        row.rows_after for row in second_run
    ]
