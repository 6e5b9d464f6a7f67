"""Tests for the table store, catalog, scratch storage and DDL generation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from formwright import Relation, TableStore
from formwright.operators.ddl import create_statements, foreign_key_statements
from formwright.sources.catalog import load_relations, save_relations
from formwright.sources.scratch import materialize, new_scratch_path, short_lived_tables
from tests.support import assert_rows_equal


@pytest.fixture
def numbers(table):
    return lambda name, *values: Relation(
        name, table("n int", [(n,) for n in values]), "n"
    )


def test_overwrites_and_appends_are_visible_to_new_reader(spark, numbers, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace([numbers("a", 1), numbers("gone", 1)])
    [old_path] = store.paths(store.tables["a"])
    store.replace([numbers("a", 2), numbers("b", 2)], origin="test")
    store.update(appended=[numbers("a", 3)], rewritten=[numbers("b", 3)])

    reader = TableStore(spark, str(tmp_path))
    assert (list(reader.tables), reader.notes) == (["a", "b"], {"origin": "test"})
    assert_rows_equal(reader.read("a").df, [(2,), (3,)])
    assert_rows_equal(reader.read("b").df, [(3,)])
    assert reader.read("a").key == ("n",)
    assert old_path in reader.obsolete_folders() and Path(old_path).exists()
    assert not set(reader.paths(reader.tables["a"])) & set(reader.obsolete_folders())


def test_compaction_limits_folder_count_and_preserves_rows(spark, numbers, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for value in range(5):
        store.update(appended=[numbers("a", value)], batch_id=value)
        store.compact(max_folders=2)
    assert len(store.tables["a"].folders) == 2 and store.notes == {"batch_id": 4}
    assert_rows_equal(store.read("a").df, [(value,) for value in range(5)])


def test_failed_write_leaves_tables_unchanged(spark, numbers, tmp_path):
    TableStore(spark, str(tmp_path)).replace([numbers("a", 1)])
    failing_relation = Relation(
        "b", spark.range(1).selectExpr("int(raise_error('lost')) AS n"), "n"
    )
    with pytest.raises(PySparkException, match="lost"):
        TableStore(spark, str(tmp_path)).replace([numbers("a", 2), failing_relation])
    assert_rows_equal(TableStore(spark, str(tmp_path)).read("a").df, [(1,)])


def test_stale_writer_cannot_commit(spark, numbers, tmp_path):
    stale_writer = TableStore(spark, str(tmp_path))
    TableStore(spark, str(tmp_path)).replace([numbers("a", 1)])
    with pytest.raises(FileExistsError):
        stale_writer.replace([numbers("a", 2)])


def test_append_rejects_schema_mismatch(spark, table, numbers, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace([numbers("a", 1)])
    with pytest.raises(ValueError, match="cannot append"):
        store.update(appended=[Relation("a", table("n string", []), "n")])


def test_table_names_cannot_cause_path_traversal(spark, numbers, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace([numbers("../[x]*", 1), numbers("..", 2), numbers("_commits", 3)])
    assert [path.name for path in tmp_path.iterdir()] == ["store"]
    assert [
        relation.df.first().n
        for relation in TableStore(spark, store.folder).relations()
    ] == [1, 2, 3]


def test_republishing_overwrites_catalog_tables_and_preserves_keys(
    spark, table, tmp_path
):
    for value in (1, 2):
        df = table("`a, b` int, `select` string", [(value, "x")])
        save_relations(
            [Relation("Order No._relation", df, ["a, b"])], "published", str(tmp_path)
        )
    [stored] = load_relations(spark, "published", ["Order No._relation"])
    assert stored.key == ("a, b",)
    assert_rows_equal(stored.df, [(2, "x")])


def test_managed_table_is_never_dropped(spark, numbers, tmp_path):
    numbers("precious", 1).df.write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        save_relations([numbers("precious", 2)], "default", str(tmp_path))
    assert_rows_equal(spark.table("default.precious"), [(1,)])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_only_short_lived_tables_are_removed_on_context_exit(spark):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "formwright"
    long_lived_df = materialize(spark.range(3))
    paths_before = set(scratch_dir.iterdir())
    with short_lived_tables(spark):
        assert materialize(long_lived_df).count() == 3
    assert set(scratch_dir.iterdir()) == paths_before and long_lived_df.count() == 3


def test_foreign_key_is_enforceable_only_without_orphans_duplicates_or_null_keys(table):
    relations = [
        Relation(
            "members",
            table("id int, team int, desk int", [(1, 1, 1), (2, 9, None)]),
            "id",
        ),
        Relation("teams", table("team int, floor int", [(1, 1)]), "team"),
        Relation("floors", table("floor int, wing int", [(1, 1), (1, 2)]), "floor"),
        Relation("desks", table("desk int, lamp int", [(1, 1)]), "desk"),
        Relation("lamps", table("lamp int", [(1,), (None,)]), "lamp"),
    ]
    assert_rows_equal(
        foreign_key_statements(relations).drop("key_columns", "ddl"),
        [
            ("members", "teams", 1, 0, 0, False),
            ("members", "desks", 0, 0, 0, True),
            ("teams", "floors", 0, 1, 0, False),
            ("desks", "lamps", 0, 0, 1, False),
        ],
    )


def test_ddl_quotes_identifiers_preserves_types_and_sizes_varchars(table):
    df = table(
        "`order` bigint, `a.``b` string, long string, s struct<`x y`:decimal(5,2)>",
        [(1, None, "\N{GRINNING FACE}" * 256, None)],
    )
    [row] = create_statements([Relation("my table", df, ["order", "a.`b"])]).collect()
    assert row.ddl.splitlines() == [
        "CREATE TABLE `my table` (",
        "    `order` BIGINT,",
        "    `a.``b` VARCHAR(255),",
        "    `long` VARCHAR(256),",
        "    `s` STRUCT<`x y`: DECIMAL(5,2)>,",
        "    PRIMARY KEY (`order`, `a.``b`)",
        ");",
    ]
