"""Split CSV files with mixed encodings into records, inside the JVM.

Spark's CSV reader supports one encoding and one line separator per scan, and reads a file with
multiline fields in a single task. Here each file is decoded as UTF-8 if all its bytes are valid
UTF-8 and as ISO-8859-1 otherwise, LF and CRLF may be mixed, and large files are read in parallel
chunks. Compressed files are always read in chunks, since their uncompressed size is unknown.

Output columns are ``_file``, ``_encoding``, ``_is_header`` and ``_record``. Empty lines are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from formwright.functions.sql import literal
from formwright.operators.relational import aggregate, extend, select
from formwright.sources.scratch import materialize

# Files up to this size are parsed in memory by one task each, which avoids a shuffle.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
LINES_PER_CHUNK = 2048

# File extensions that Spark's text reader treats as compressed.
_COMPRESSED_FILE_PATTERN = literal(r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FIELD_CONTENT_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}|[^,]*+)[^,]*+'
_UNTERMINATED_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|(?<=[^,\n])"|"{_QUOTED_CONTENT_PATTERN}")*+"'
_BYTE_ORDER_MARK = literal("\N{ZERO WIDTH NO-BREAK SPACE}")


def parse_fields_sql(record_expr: str) -> str:
    """Build a SQL expression that parses a record into an array of unquoted fields."""
    raw_fields = f"regexp_extract_all(concat(',', {record_expr}), {literal(_FIELD_CONTENT_PATTERN)})"
    unquote_expr = (
        """IF(startswith(it, '"'), replace(substring(it, 2), '""', '"'), it)"""
    )
    unquoted_fields = f"transform({raw_fields}, it -> {unquote_expr})"
    return f"""IF(contains({record_expr}, '"'), {unquoted_fields}, split({record_expr}, ','))"""


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from a single file, or recursively from all files in a folder."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    has_large_files = files_df.filter(_is_large_sql(whole_file_bytes)).count() > 0
    return _read_listed_files(
        files_df, [path] if has_large_files else [], whole_file_bytes
    )


def read_batch_records(
    batch_df: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from a ``binaryFile`` micro-batch, whose file count the trigger limits."""
    large_files = (
        batch_df.filter(_is_large_sql(whole_file_bytes)).select("path").collect()
    )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in large_files
    ]
    return _read_listed_files(batch_df, escaped_paths, whole_file_bytes)


def read_content_records(df: DataFrame, file: str, content: str) -> DataFrame:
    """Read records from files stored in a table.

    ``file`` and ``content`` are SQL expressions for each file's name and bytes.
    """
    raw_df = select(df, _file=file, _bytes=f"CAST({content} AS STRING)")
    text_df = extend(
        extend(raw_df, _utf8="is_valid_utf8(_bytes)", _has_header="true"),
        _text=f"IF(_utf8 AND startswith(_bytes, {_BYTE_ORDER_MARK}), substring(_bytes, 2), _bytes)",
    )
    return _with_encoding(_split_records(text_df))


def _read_listed_files(
    files_df: DataFrame, large_paths: list[str], whole_file_bytes: int
) -> DataFrame:
    small_files = files_df.filter(f"NOT {_is_large_sql(whole_file_bytes)}")
    records = read_content_records(small_files, file="path", content="content")
    if not large_paths:
        return records
    lines = files_df.sparkSession.read.text(
        large_paths, lineSep="\n", recursiveFileLookup=True
    )
    large_file_lines = lines.filter(
        _is_large_sql(whole_file_bytes, "_metadata.file_size", "_metadata.file_name")
    )
    return records.union(_parse_chunks(_chunk_lines(large_file_lines)))


def _is_large_sql(
    whole_file_bytes: int, size_col: str = "length", name_col: str = "path"
) -> str:
    return f"({size_col} > {whole_file_bytes} OR {name_col} RLIKE {_COMPRESSED_FILE_PATTERN})"


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into ``_file, _chunk, _lines`` rows; ``_chunk`` is the sort key."""
    numbered_lines = select(
        lines,
        ["value"],
        _file="_metadata.file_path",
        _block="_metadata.file_block_start",
        _line="monotonically_increasing_id()",
    )
    chunks = aggregate(
        extend(
            numbered_lines,
            _chunk=f"struct(_block, _line DIV {LINES_PER_CHUNK} AS _run)",
        ),
        ["_file", "_chunk"],
        _lines=r"array_join(sort_array(collect_list(struct(_line, value))).value, '\n') || '\n'",
    )
    return select(
        chunks, ["_chunk", "_lines"], _file="url_decode(replace(_file, '+', '%2B'))"
    )


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse each chunk independently, then reassemble the few records that span chunks."""
    annotated_df = extend(
        chunks.join(materialize(_compute_chunk_states(chunks)), ["_file", "_chunk"]),
        _text="""IF(_starts_open, '"' || _lines, _lines)""",
    )
    spans_previous = "(_starts_open AND _is_first)"
    spans_next = "(_ends_open AND _is_last)"
    complete_df = _split_records(annotated_df).filter(
        f"NOT {spans_previous} AND NOT {spans_next}"
    )

    fragments = _split_records(
        annotated_df.filter("_starts_open OR _ends_open")
    ).filter(f"{spans_previous} OR {spans_next}")
    keyed_fragments = extend(
        fragments,
        _origin=f"IF({spans_previous}, _opened_in, _chunk)",
        _part=f"IF({spans_previous}, substring(_record, 2), _record)",
    )
    reassembled_df = aggregate(
        keyed_fragments,
        ["_file", "_utf8", "_origin"],
        _is_header="bool_or(_is_header)",
        _record="array_join(sort_array(collect_list(struct(_chunk, _part)))._part, '')",
    )
    return _with_encoding(complete_df).union(_with_encoding(reassembled_df))


def _compute_chunk_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's parser state: ``_starts_open`` and ``_ends_open`` (inside quotes),
    ``_has_header``, ``_utf8`` and ``_opened_in`` (the chunk where its leading partial record began).

    A chunk's initial quote state is unknown in isolation, so both cases are evaluated. This shows
    whether the chunk preserves the state, toggles it or resets it to a fixed value. The actual state
    is that of the last reset, adjusted by the toggles since. Only these flags are shuffled to a
    single task per file.
    """
    pattern = literal(_UNCLOSED_QUOTE_PATTERN)
    transitions = select(
        chunks,
        ["_file", "_chunk"],
        _from_outside=f"_lines RLIKE {pattern}",
        _from_inside=f"""'"' || _lines RLIKE {pattern}""",
        _never_ends=f"""'"' || _lines RLIKE {literal(_UNTERMINATED_RECORD_PATTERN)}""",
        _valid="is_valid_utf8(_lines)",
        _blank=f"_lines RLIKE {literal(r'\A(?:\r?\n)*+\z')}",
    )
    file_window = "PARTITION BY _file ORDER BY _chunk"
    running_window = f"OVER ({file_window} ROWS UNBOUNDED PRECEDING)"
    toggle_counts = extend(
        transitions,
        _flips=f"count_if(_from_outside AND NOT _from_inside) {running_window}",
    )
    reset_expr = "IF(_from_outside = _from_inside, int(_from_inside) + _flips, NULL)"
    end_states = extend(
        toggle_counts,
        _ends_open=f"(coalesce(last({reset_expr}, true) {running_window}, 0) + _flips) % 2 = 1",
    )
    start_chunk_expr = "IF(_starts_open AND _never_ends, NULL, _chunk)"
    return select(
        extend(
            end_states, _starts_open=f"lag(_ends_open, 1, false) OVER ({file_window})"
        ),
        ["_file", "_chunk", "_starts_open", "_ends_open"],
        _opened_in=f"lag({start_chunk_expr}) IGNORE NULLS OVER ({file_window})",
        _has_header=f"NOT _blank AND count_if(NOT _blank) {running_window} = 1",
        _utf8="bool_and(_valid) OVER (PARTITION BY _file)",
    )


def _split_records(text_df: DataFrame) -> DataFrame:
    """Decode each ``_text`` and explode it into one row per ``_record``, with its position."""
    decoded_expr = "IF(_utf8, _text, decode(CAST(_text AS BINARY), 'ISO-8859-1'))"
    records_expr = f"array_remove(regexp_extract_all({decoded_expr}, {literal(_RECORD_PATTERN)}), '')"
    parsed_df = extend(extend(text_df, _records=records_expr), _count="size(_records)")
    # posexplode_outer keeps Catalyst from inferring a filter that would parse every text twice.
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(_records) AS (_index, _record)"
    )
    return extend(
        exploded_df.filter("_record IS NOT NULL"),
        _is_first="_index = 0",
        _is_last="_index = _count - 1",
        _is_header="_has_header AND _index = 0",
    )


def _with_encoding(records: DataFrame) -> DataFrame:
    return select(
        records,
        ["_file", "_is_header", "_record"],
        _encoding="IF(_utf8, 'UTF-8', 'ISO-8859-1')",
    )
