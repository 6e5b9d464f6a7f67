"""End-to-end normalization tests covering output, validation and resuming interrupted runs."""

import json
from dataclasses import replace

import pytest

from formwright import (
    BrokenDeclarations,
    Declarations,
    NormalForm,
    Output,
    TableStore,
    normalize,
    normalize_csv,
)
from formwright.cli import main
from formwright.jobs import normalization
from formwright.jobs.datasets import CAFE_ORDERS, build_3nf_tables
from formwright.operators.lists import clean_cells
from formwright.operators.lossless import check_lossless
from formwright.plans.guarded import (
    normalize_if_valid,
    normalize_majority,
    normalize_and_verify,
)
from formwright.plans.stages import RunStopped
from tests.support import assert_rows_equal, describe_layout

# Synthetic test data: the people and loans are fictional.
LOANS_CSV = """\
Loan, Book ,Member,MemberName,Title,Topics,Fee
1,10,7,Ines Moro,Tides\xa0,"{Sea, Moon}",$1.50\x20
1,11,7,Ines Moro,Ferns,{Plants},$1.50\x20
2,10,8,NULL,Tides,"{Sea,Moon} ",NONE
3,12,7,Ines Moro,Maps,NONE,$0.00\x20
4,13,too,many,fields,in,this,record
"""
LOANS_DECLARATIONS = Declarations(
    key=["Loan", "Book"],
    fds=[
        ("Loan", ["Member", "Fee"]),
        ("Member", "MemberName"),
        ("Book", ["Title", "Topics"]),
    ],
)
STAFF_DECLARATIONS = Declarations("id", [("team", "floor")], lists=())
STAFF_SCHEMA = "id int, team string, floor int"
STAFF_ROWS = [(1, "a", 1), (1, "a", 1), (2, "a", 1), (3, None, 2)]


@pytest.fixture
def loans(tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text(LOANS_CSV, encoding="utf-8-sig", newline="\r\n")
    return str(path)


def stop_at(form, table_name):
    return lambda *next_table: next_table == (form, table_name)


def test_normalize_csv_writes_tables_ddl_and_findings(spark, loans, tmp_path):
    output_dir = tmp_path / "out"
    result = normalize_csv(spark, loans, LOANS_DECLARATIONS, 3, str(output_dir))

    assert describe_layout(result.tables) == {
        "Loan_relation": ("Loan Member Fee", "Loan"),
        "Member_relation": ("Member MemberName", "Member"),
        "Book_relation": ("Book Title", "Book"),
        "Loan_Book_main_relation": ("Loan Book", "Loan Book"),
        "Topics_relation": ("Book Topics", "Book Topics"),
    }
    assert_rows_equal(
        result.table("Loan_relation").df,
        [(1, 7, "$1.50"), (2, 8, "NONE"), (3, 7, "$0.00")],
    )
    assert_rows_equal(result.table("Member_relation").df, [(7, "Ines Moro"), (8, None)])
    expected_topics = [(10, "Sea"), (10, "Moon"), (11, "Plants"), (12, "NONE")]
    assert_rows_equal(result.table("Topics_relation").df, expected_topics)
    assert result.is_lossless()

    assert sorted(path.name for path in output_dir.glob("*NF")) == ["1NF", "2NF", "3NF"]
    for stage in result.stages:
        ddl = (output_dir / stage.form.label / "create_tables.sql").read_text()
        assert ddl.count("PRIMARY KEY") == len(stage.relations)
        for table in stage.relations:
            part_file = next(output_dir.glob(f"{stage.form.label}/{table.name}/*.csv"))
            assert part_file.read_text().splitlines()[0] == ",".join(table.columns)
    findings = json.loads((output_dir / "findings.json").read_text())
    assert [finding["holds"] for finding in findings] == [True] * 4
    rejected_df = (
        TableStore(spark, str(output_dir / "set_aside")).read("rejected_records").df
    )
    assert [row.reason for row in rejected_df.collect()] == ["surplus_fields"]


def test_column_names_that_need_quoting_are_preserved_across_stages(table, tmp_path):
    names = ["a.b", "c`d", "select", "x y/z", "it's {0}"]
    df = table(
        "a int, b int, c string, d string, e string", [(1, 2, "x", "y,z", "w" * 300)]
    )
    declarations = Declarations(
        names[:2], [(names[0], names[2:4]), (names[2], names[4])], jds=()
    )
    result = normalize(df.toDF(*names), declarations, 5, str(tmp_path))
    assert {name for relation in result.tables for name in relation.columns} == set(
        names
    )
    assert result.is_lossless()
    assert (
        "`it's {0}` VARCHAR(300)"
        in (tmp_path / "5NF" / "create_tables.sql").read_text()
    )


def test_nothing_is_written_if_a_declaration_is_violated(table, tmp_path):
    with pytest.raises(BrokenDeclarations):
        normalize(
            table(STAFF_SCHEMA, [*STAFF_ROWS, (4, "a", 9)]),
            STAFF_DECLARATIONS,
            3,
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_resume_skips_completed_stages_and_reruns_incomplete_stage(table, tmp_path):
    df = table(STAFF_SCHEMA, STAFF_ROWS)
    output = Output(str(tmp_path), resume=True)
    should_stop = stop_at(NormalForm.THIRD, "id_main_relation")
    with pytest.raises(RunStopped):
        normalize(df, STAFF_DECLARATIONS, 3, replace(output, should_stop=should_stop))
    assert list(tmp_path.glob("3NF/_parts/team_relation/*/*.csv"))
    assert not (tmp_path / "3NF" / "team_relation").exists()
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("[12]NF/**/*")
    }

    result = normalize(df.repartition(2), STAFF_DECLARATIONS, 3, output)
    assert [stage.run for stage in result.stages] == [1, 1, 2]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("[12]NF/**/*")
    }
    assert_rows_equal(result.table("team_relation").df, [("a", 1), (None, 2)])
    with pytest.raises(ValueError, match="other columns or declarations"):
        normalize(df, replace(STAFF_DECLARATIONS, fds=()), 3, output)
    with pytest.raises(ValueError, match="other rows"):
        normalize(df.limit(1), STAFF_DECLARATIONS, 3, output)


def test_resume_ignores_stale_stages_from_previous_input(table, tmp_path):
    output = Output(str(tmp_path))
    normalize(table(STAFF_SCHEMA, STAFF_ROWS), STAFF_DECLARATIONS, 3, output)
    new_df = table(STAFF_SCHEMA, [(9, "z", 9)])
    should_stop = stop_at(NormalForm.SECOND, "id_main_relation")
    with pytest.raises(RunStopped):
        normalize(
            new_df, STAFF_DECLARATIONS, 3, replace(output, should_stop=should_stop)
        )
    result = normalize(new_df, STAFF_DECLARATIONS, 3, replace(output, resume=True))
    assert [stage.run for stage in result.stages] == [2, 3, 3]
    assert_rows_equal(result.table("team_relation").df, [("z", 9)])


def test_normalize_and_verify_returns_manifest_with_lossless_flag(table, tmp_path):
    assert_rows_equal(
        normalize_and_verify(
            table(STAFF_SCHEMA, STAFF_ROWS), STAFF_DECLARATIONS, str(tmp_path)
        ),
        [
            ("team_relation", "team,floor", "team", 2, True),
            ("id_main_relation", "id,team", "id", 3, True),
        ],
    )
    assert [path.name for path in tmp_path.glob("*NF")] == ["3NF"]


def test_normalize_if_valid_publishes_only_valid_tables(table, tmp_path):
    tables = {
        "bad": table(STAFF_SCHEMA, [*STAFF_ROWS, (4, None, None)]),
        "good": table(STAFF_SCHEMA, STAFF_ROWS),
    }
    report_df = normalize_if_valid(
        tables, dict.fromkeys(tables, STAFF_DECLARATIONS), str(tmp_path)
    )
    assert_rows_equal(
        report_df.filter("violating_groups > 0"),
        [("bad", "dependency", "team", 1, False)],
    )
    assert (tmp_path / "good" / "3NF").exists() and not (tmp_path / "bad").exists()


def test_minority_values_ties_and_duplicate_keys_are_quarantined(table, tmp_path):
    expected_quarantine = [
        (4, "a", 9, "team"),
        (5, "b", 1, "team"),
        (6, "b", None, "team"),
    ]
    expected_quarantine += [(7, "c", 1, "key"), (7, "d", 1, "key")]
    rows = [*STAFF_ROWS, (4, "e", 1), *(row[:3] for row in expected_quarantine)]
    result = normalize_majority(
        table(STAFF_SCHEMA, rows), STAFF_DECLARATIONS, str(tmp_path)
    )
    assert_rows_equal(result.quarantine.df, expected_quarantine)
    assert_rows_equal(
        result.normalization.table("team_relation").df, [("a", 1), (None, 2), ("e", 1)]
    )


def test_discovered_orders_schema_matches_declared_schema(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    normalization.normalize_from_discovered_dependencies(spark, data_dir, str(tmp_path))
    expected = build_3nf_tables(spark, data_dir, CAFE_ORDERS).tables
    assert describe_layout(
        TableStore(spark, str(tmp_path / "3NF")).relations()
    ) == describe_layout(expected)


def test_5nf_order_tables_rejoin_losslessly_to_1nf(spark, data_root, tmp_path):
    normalization.normalize_csv_orders_to_5nf(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    )
    stores = [TableStore(spark, str(tmp_path / form.label)) for form in NormalForm]
    assert all(store.tables for store in stores)
    base_df = stores[0].read("BaseTable_1NF").df
    final_tables = stores[-1].relations()
    dfs = [
        relation.df
        for relation in final_tables
        if set(relation.columns) <= set(base_df.columns)
    ]
    assert check_lossless(base_df, dfs).first().lossless


def test_cli_runs_normalize_and_rate_and_rejects_invalid_input(
    spark, loans, tmp_path, capsys
):
    common_args = [
        "--key",
        "Loan, Book",
        "--fd",
        "Book",
        "Title,Topics",
        "--fd",
        "Loan",
        "Member",
    ]
    assert (
        main(["normalize", loans, str(tmp_path / "out"), "--target", "2", *common_args])
        == 0
    )
    assert "CREATE TABLE `Book_relation` (" in capsys.readouterr().out

    assert main(["rate", loans, "--lists", "", "--jd", *common_args]) == 0
    assert "|1NF|0|true|true|" in capsys.readouterr().out.replace(" ", "")

    assert (
        main(
            [
                "normalize",
                loans,
                str(tmp_path / "no"),
                *common_args,
                "--fd",
                "Member",
                "Fee",
            ]
        )
        == 1
    )
    assert "Member -> Fee fails" in capsys.readouterr().err

    assert main(["rate", str(tmp_path / "absent.csv"), *common_args]) == 1


def test_cli_runs_job(spark, data_root, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(["job", "audit_bcnf", str(data_root / "sf0.001"), "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 3
