"""Tests for reports on small inputs against hand-computed results."""

from formwright import Declarations, Dependency, Relation, normalize_csv
from formwright.operators.anomalies import copies_left_stale, facts_lost_by_deletion
from formwright.operators.changes import apply_changes
from formwright.operators.conflicts import conflicts_after_cleaning
from formwright.operators.lossless import measure_split
from formwright.operators.profiling import measure_savings, profile_schema, rows_as_text
from formwright.operators.relational import select_from_distinct_rows, diff_relations
from formwright.operators.repair import mark_consistent_subset
from formwright.operators.spellings import case_collisions
from formwright.operators.validation import check_fd_per_group
from formwright.plans.guarded import normalize_majority
from formwright.sources.csv_records import read_content_records
from formwright.sources.csv_scan import build_ingestion_report
from tests.support import assert_rows_equal

STAFF_SCHEMA = "id int, team string, floor int"
TEAM_FLOOR_FDS = [("team", "floor")]


def test_update_anomaly_requires_both_current_and_stale_copies(table):
    rows = [(1, "some", 1), (2, "some", 2), (2, "some", 2), (3, "some", None)]
    rows += [(4, "all", 2), (5, "none", 1), (6, "unchanged", 1), (7, "unchanged", 2)]
    changes = [
        (1, "some", 9),
        (2, "some", 2),
        (3, "all", 2),
        (4, "none", 2),
        (5, "absent", 2),
    ]
    stale_df = copies_left_stale(
        table(STAFF_SCHEMA, rows), table(STAFF_SCHEMA, changes), TEAM_FLOOR_FDS, ["id"]
    )
    assert_rows_equal(stale_df, [("team", "some", 2, 3, 2)])


def test_deletion_anomaly_requires_deleting_all_rows_for_a_fact(table):
    df = table(
        STAFF_SCHEMA,
        [
            (1, "a", 1),
            (2, "a", 1),
            (3, None, 2),
            (3, None, 2),
            (4, None, 2),
            (5, "a", 9),
        ],
    )
    anomalies_df = facts_lost_by_deletion(
        df, table("id int", [(1,), (3,), (4,), (4,), (5,)]), TEAM_FLOOR_FDS
    )
    assert_rows_equal(anomalies_df, [("team", None, 2, 2), ("team", "a", 9, 1)])


def test_latest_change_upserts_or_deletes_all_rows_for_its_key(table):
    df = table(STAFF_SCHEMA, [(1, "a", 1), (1, "b", 1), (2, "a", 1), (3, "c", 3)])
    changes = [(1, "new", 2, 2, False), (1, "old", 2, 1, True)]
    changes += [(2, None, None, 1, True), (4, "d", 4, 1, None)]
    changes_df = table(f"{STAFF_SCHEMA}, version int, gone boolean", changes)
    merged_df = apply_changes(df, changes_df, "id", ["version"], "gone")
    assert_rows_equal(merged_df, [(1, "new", 2), (3, "c", 3), (4, "d", 4)])


def test_classifies_conflicts_by_cause(table):
    rows = [
        (1, "a"),
        (1, " {a}"),
        (2, "a"),
        (2, None),
        (3, "a"),
        (3, "b"),
        (4, "a"),
        (4, "a"),
    ]
    report = conflicts_after_cleaning(
        table("id int, name string", rows), [("id", "name")]
    )
    assert_rows_equal(report, [("name", 3, 2, 1)])


def test_storage_savings_account_for_new_table_size(table):
    df = table("id int, name string", [(1, "née " * 4)] * 3 + [(2, None)])
    assert_rows_equal(
        measure_savings(df, [("id", "name")]), [("id", 4, 60, 2, 8 + 20 + 8, 24)]
    )


def test_profile_counts_code_points_and_nulls(table):
    df = table("id int, name string", [(1, "é" * 256), (1, None), (None, "")])
    assert_rows_equal(
        profile_schema([Relation("t", df, "id")]),
        [
            ("t", "id", 1, "int", None, 1, True, 3, None),
            ("t", "name", 2, "string", 256, 1, False, 3, False),
        ],
    )


def test_reports_fd_status_per_group(table):
    rows = [
        (1, 1, "a", 1),
        (1, 2, "a", 1),
        (2, 1, "a", 1),
        (2, 2, "a", None),
        (2, 3, "b", 1),
    ]
    rows += [(3, 1, "a", 1), (3, 1, "a", 1)]
    report = check_fd_per_group(
        table(f"site int, {STAFF_SCHEMA}", rows), Dependency("team", "floor"), "site"
    )
    assert_rows_equal(
        report,
        [
            (1, 2, 1, 1, 0, "holds"),
            (2, 3, 2, 1, 1, "fails"),
            (3, 1, 1, 0, 0, "untested"),
        ],
    )


def test_measures_lossy_decomposition_per_lhs_value(table):
    df = table(
        STAFF_SCHEMA,
        [(1, "a", 1), (2, "a", 1), (3, "a", 2), (3, "a", 2), (4, None, None)],
    )
    assert_rows_equal(
        measure_split(df, Dependency("team", "floor")),
        [("a", 2, 3, 3, 6, 3), (None, 1, 1, 1, 1, 0)],
    )


def test_ingestion_report_counts_records_by_category(table):
    # Synthetic test data with deliberately malformed records.
    malformed_csv = ' id,name\n1,é\n2\n\n3,a,b\nx,a\n4,"two\nlines"'.encode("latin-1")
    files_df = table("_file int, content binary", [(1, malformed_csv), (2, b"")])
    records_df = read_content_records(files_df, file="_file", content="content")
    assert_rows_equal(
        build_ingestion_report(files_df, records_df, "id bigint, name string"),
        [(1, "ISO-8859-1", 1, 5, 1, 1, 3, 1), (2, "UTF-8", 0, 0, 0, 0, 0, 0)],
    )


def test_collisions_match_only_case_and_unicode_normalization_variants(table):
    decomposed = "Rene\N{COMBINING ACUTE ACCENT}"
    names = ["Weiß", "WEISS", "WEISS", "οδός", "ΟΔΌΣ", "RENÉ", decomposed]
    names += ["Rene", "ＷＥＩＳＳ", "weiss ", "", None]
    rows = [(index // 2, name) for index, name in enumerate(names)] + [
        (0, "Weiß"),
        (None, "weiß"),
    ]
    assert_rows_equal(
        case_collisions(table("id int, name string", rows), ["name", ["id", "name"]]),
        [
            ("name", "WEISS", "WEISS", 3, 2),
            ("name", "Weiß", "WEISS", 3, 1),
            ("name", "weiß", "WEISS", 3, 1),
            ("name", "ΟΔΌΣ", "ΟΔΌΣ", 2, 1),
            ("name", "οδός", "ΟΔΌΣ", 2, 1),
            ("name", "RENÉ", "RENÉ", 2, 1),
            ("name", decomposed, "RENÉ", 2, 1),
            ("id,name", "0|WEISS", "0|WEISS", 2, 1),
            ("id,name", "0|Weiß", "0|WEISS", 2, 1),
        ],
    )
    embedded_delimiter_df = table("a string, b string", [("x|y", "z"), ("X", "y|z")])
    assert case_collisions(embedded_delimiter_df, [["a", "b"]]).isEmpty()


def test_csv_without_schema_is_compared_using_inferred_types(spark, tmp_path):
    records = [
        '007,1,2.5,TRUE,"{x, y}"',
        '+7,2,25e-1,true,"y,x"',
        "8,1,NULL,,",
        "9,1,1,true,z,surplus",
    ]
    (tmp_path / "stock.csv").write_text(
        "\n".join(["item, shop,weight,cold,tags", *records])
    )
    declarations = Declarations(
        ["shop", "item"], [("item", ["weight", "cold", "tags"])]
    )
    result = normalize_csv(
        spark, str(tmp_path / "stock.csv"), declarations, 3, str(tmp_path / "out")
    )
    items = "item_relation", "item:bigint,weight:double,cold:boolean"
    main = "shop_item_main_relation", "item:bigint,shop:bigint"
    assert_rows_equal(
        rows_as_text(result.tables, ("item", "shop", "weight", "cold", "tags")),
        [
            *((*items, text) for text in ("7|2.500000|true", "8|NULL|NULL")),
            *((*main, text) for text in ("7|1", "7|2", "8|1")),
            *(
                ("tags_relation", "item:bigint,tags:string", text)
                for text in ("7|x", "7|y")
            ),
        ],
    )


def test_rows_differing_only_in_null_position_are_distinct(table):
    schema = "id int, a int, b int, c struct<x: int, y: int>, d double"
    rows = [(1, 1, None, None, 0.0), (1, 1, None, None, -0.0), (1, None, 1, None, 0.0)]
    rows += [
        (2, 1, 1, pair, 0.0)
        for pair in [(1, None), (None, 1), (None, None), None, None]
    ]
    assert_rows_equal(
        select_from_distinct_rows(table(schema, rows), "id"), [(1,)] * 2 + [(2,)] * 4
    )


def test_generated_column_names_do_not_collide_with_input_columns(table, tmp_path):
    df = table(
        "side int, reason string, kept int", [(1, "a", 1), (2, "a", 1), (3, "a", 2)]
    )
    declarations = Declarations("side", [("reason", "kept")])
    quarantine_df = normalize_majority(df, declarations, str(tmp_path)).quarantine.df
    assert_rows_equal(quarantine_df.select("side", "reason_"), [(3, "reason")])
    marked_df = mark_consistent_subset(df, declarations.key, declarations.fds)
    assert_rows_equal(marked_df.filter("NOT kept_").select("side"), [(3,)])
    assert_rows_equal(
        diff_relations(df, df.filter("side > 1")).select("side_", "side"), [("left", 1)]
    )
