"""Test raw CSV ingestion and lossless CSV round trips."""

import bz2
import csv
import gzip
import random
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from formwright import Relation, TableStore, read_csv
from formwright.sources.archive import unpack_files
from formwright.sources.csv_records import read_records
from formwright.sources.csv_scan import trim_headers
from tests.support import collect_multiset, assert_rows_equal

# Synthetic test data: text fragments that exercise CSV edge cases.
FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\0",
    "#",
    "'",
    "\t",
    "\xa0",
]
NON_LATIN1_FRAGMENTS = [
    "\N{GRINNING FACE}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
]


def make_edge_case_text(rng, fragments):
    return "".join(rng.choices(fragments, k=rng.randint(0, 5)))


def encode_field(rng, text):
    if rng.random() < 0.3 or any(char in text for char in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


@pytest.fixture(params=["whole files", "chunks"])
def scan(request, spark):
    """Return a CSV reader that reads files whole or forces the large-file path with tiny chunks."""
    if request.param == "whole files":
        return lambda path, schema=None: read_csv(spark, str(path), schema)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return lambda path, schema=None: read_csv(
        session, str(path), schema, whole_file_bytes=0
    )


def test_reads_edge_case_fields_with_mixed_encodings_and_line_endings(scan, tmp_path):
    rng, expected = random.Random(1), []
    for codec in ["utf-8", "utf-8-sig", "latin-1"]:
        fragments = (
            FRAGMENTS if codec == "latin-1" else FRAGMENTS + NON_LATIN1_FRAGMENTS
        )
        text = '"id",left,right\n'
        for row_id in range(150):
            fields = [make_edge_case_text(rng, fragments) for _ in range(2)]
            if row_id == 70:
                fields[0] = 'a cell of many lines, "longer" than a chunk\n' * 30
            text += ",".join(
                [str(row_id), *(encode_field(rng, field) for field in fields)]
            )
            text += rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            encoding = "ISO-8859-1" if codec == "latin-1" else "UTF-8"
            expected.append((encoding, row_id, *(field or None for field in fields)))
        (tmp_path / f"{codec} [1]+%41.csv").write_bytes(
            text.rstrip("\r\n").encode(codec)
        )

    result = scan(tmp_path, "id bigint, left string, right string")
    assert_rows_equal(result.located.drop("_file"), expected)
    files = {row[0] for row in collect_multiset(result.located)}
    assert files == {f"file:{path}" for path in tmp_path.iterdir()}
    assert result.rejected.isEmpty()


def test_reads_compressed_files_of_any_size(scan, tmp_path):
    data = 'id,name\n1,"two\nlines"\n2,é\n'.encode("latin-1")
    for name, compress in {
        "a.csv": bytes,
        "b.csv.gz": gzip.compress,
        "c.bz2": bz2.compress,
    }.items():
        (tmp_path / name).write_bytes(compress(data))
    assert_rows_equal(scan(tmp_path).rows, [(1, "two\nlines"), (2, "é")] * 3)


def test_rejects_reordered_headers_without_explicit_schema(scan, tmp_path):
    for i, header in enumerate(["city,name", "city , name", "Name,city"]):
        (tmp_path / f"{i}.csv").write_text(f"{header}\nx,y")
    with pytest.raises(ValueError, match="another order in the header of .*2.csv"):
        scan(tmp_path)
    assert_rows_equal(scan(tmp_path, "city string, name string").rows, [("x", "y")] * 3)


def test_unescapes_quotes_only_in_quoted_fields(scan, tmp_path):
    (tmp_path / "data.csv").write_text('a,b,c\nx""y,"x""y",""""\n,,z')
    assert_rows_equal(scan(tmp_path).rows, [('x""y', 'x"y', '"'), (None, None, "z")])


def test_handles_null_tokens_short_records_and_malformed_records(scan, tmp_path):
    # Synthetic test data: deliberately malformed records.
    bad_values = [" 5,x", "5.0,x", "9223372036854775808,x", '"5\n",x', "٥,x"]
    records = [
        "+1,NULL",
        '-2,"N/A"',
        "3,NONE",
        "4",
        'NA,5" nail',
        "6, NULL",
        "7,x,",
        *bad_values,
    ]
    (tmp_path / "data.csv").write_text("\n".join(["", " id , name", *records]))
    (tmp_path / "header only.csv").write_text("id,name\r\n")
    (tmp_path / "empty.csv").write_text("")

    result = scan(tmp_path, "id bigint, name string")
    accepted = [
        (1, None),
        (-2, None),
        (3, "NONE"),
        (4, None),
        (None, '5" nail'),
        (6, " NULL"),
    ]
    assert_rows_equal(result.rows, accepted)
    rejected = [
        ("surplus_fields", "7,x,"),
        *(("bad_value", record) for record in bad_values),
    ]
    assert_rows_equal(result.rejected.select("reason", "record"), rejected)


def test_one_invalid_utf8_byte_triggers_latin1_fallback_for_whole_file(scan, tmp_path):
    (tmp_path / "data.csv").write_bytes("name\né\n".encode() + b"x\n" * 500 + b"\xe9\n")
    assert collect_multiset(scan(tmp_path).rows) == Counter(
        {("Ã©",): 1, ("x",): 500, ("é",): 1}
    )


def test_chunk_boundaries_do_not_affect_parsing(spark, tmp_path):
    # Synthetic test data: a multiline header and literal quotes that do not delimit a field.
    records = [
        '"\n",x',
        '5" nail,"a\n""\n,"',
        '"a"b"c,"\n\n\n"',
        '",\n",",\n"',
        'plain,""',
    ]
    (tmp_path / "data.csv").write_text(
        "\n" * 40 + '"a\n\n\nb",c\n' + "\n".join(records * 6)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7")
    expected = collect_multiset(read_records(spark, str(tmp_path)))
    assert sorted(expected.values()) == [1] + [6] * len(records)
    assert (
        collect_multiset(read_records(session, str(tmp_path), whole_file_bytes=0))
        == expected
    )


def test_distributes_large_file_across_partitions(spark, tmp_path):
    body = "".join(f'{row_id},"a\nb"\n' for row_id in range(50_000))
    (tmp_path / "data.csv").write_text(f"id,text\n{body}")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_df = read_records(session, str(tmp_path), whole_file_bytes=0)
    rows_per_partition = collect_multiset(records_df.selectExpr("spark_partition_id()"))
    assert (
        rows_per_partition.total() == 50_001
        and max(rows_per_partition.values()) < 15_000
    )


def test_reads_long_quoted_field_without_truncation(spark, tmp_path):
    (tmp_path / "data.csv").write_text('text\n"' + 'a,""\n' * 200_000 + '"')
    assert (
        read_csv(spark, str(tmp_path), "text string").rows.first().text
        == 'a,"\n' * 200_000
    )


def test_schema_inference_is_strict_and_uses_all_files(spark, tmp_path):
    header = "\xa0whole ,real,huge,flag,letter,suffixed,padded,nothing,a.b`c,\n"
    (tmp_path / "one.csv").write_text(header + "1,1,1,TRUE,T,1,1,,1,1\n")
    (tmp_path / "two.csv").write_text(
        header + f"NA,-.5e3,{2**63},false,F,1D, 1,NULL,2,2\n"
    )
    assert read_csv(spark, str(tmp_path)).rows.dtypes == [
        ("whole", "bigint"),
        ("real", "double"),
        ("huge", "double"),
        ("flag", "boolean"),
        ("letter", "string"),
        ("suffixed", "string"),
        ("padded", "string"),
        ("nothing", "string"),
        ("a.b`c", "bigint"),
        ("column_10", "bigint"),
    ]


@pytest.mark.parametrize("schema", [None, "a string, b string"])
def test_rejects_colliding_header_names(spark, tmp_path, schema):
    (tmp_path / "data.csv").write_text("name, Name \nx,y\n")
    with pytest.raises(ValueError, match="collide"):
        read_csv(spark, str(tmp_path), schema)


def test_trim_headers(table):
    df = table("a int, b int", [])
    assert trim_headers(df.toDF("\xa0a ", "b c\t")).columns == ["a", "b c"]
    with pytest.raises(ValueError, match="collide"):
        trim_headers(df.toDF("a", " A"))


def test_exported_text_round_trips_as_standard_csv(spark, table, tmp_path):
    rng = random.Random(2)
    fragments = [*FRAGMENTS, *NON_LATIN1_FRAGMENTS, "NULL"]
    rows = [
        (make_edge_case_text(rng, fragments), make_edge_case_text(rng, fragments))
        for _ in range(2000)
    ]
    rows += [(None, None), ("", None), (None, "")]
    df = table("a string, b string", rows)
    store = TableStore(spark, str(tmp_path), "csv")
    store.export([Relation("pairs", df, ()), Relation("single", df.select("a"), ())])
    assert_rows_equal(store.read("pairs").df, rows)
    assert_rows_equal(store.read("single").df, [row[:1] for row in rows])

    records = []
    for path in tmp_path.glob("pairs/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [(record["a"], record["b"]) for record in csv.DictReader(file)]
    assert Counter(records) == Counter((a or "", b or "") for a, b in rows)


def test_round_trip_preserves_types(spark, table, tmp_path):
    ts = datetime(2025, 3, 30, 2, 30, 0, 123456)
    df = table(
        "a timestamp_ntz, b timestamp, c date, d decimal(20,10), e double, f boolean",
        [
            (
                ts,
                ts.replace(tzinfo=UTC),
                date(2024, 2, 29),
                Decimal("1E-9"),
                0.1 + 0.2,
                True,
            )
        ],
    )
    nested_df = table(
        "s struct<t:int>, u binary", [({"t": None}, b"\xff"), (None, None)]
    )
    store = TableStore(spark, str(tmp_path), "csv")
    store.replace([Relation("flat", df, ()), Relation("nested", nested_df, ())])
    assert store.read("flat").df.collect() == df.collect()
    assert collect_multiset(store.read("nested").df) == collect_multiset(nested_df)
    assert [stored.file_format for stored in store.tables.values()] == [
        "csv",
        "parquet",
    ]


def test_unpacked_files_match_archived_bytes(table, tmp_path):
    archive_df = table("file_id bigint, csv_bytes binary", [(1, b"\xff\r"), (-2, b"")])
    output_dir = tmp_path / "an in%20box"
    unpack_files(archive_df, str(output_dir))
    unpacked = {path.name: path.read_bytes() for path in output_dir.iterdir()}
    assert unpacked == {"1.csv": b"\xff\r", "-2.csv": b""}
