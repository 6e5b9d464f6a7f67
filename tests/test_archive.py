"""Test that archived files of any size are fully unpacked in small batches."""

import random

from formwright.sources.archive import unpack_files


def test_unpack_streams_large_files_in_small_batches(table, tmp_path, monkeypatch):
    # Synthetic test data: random bytes as file contents.
    contents = [
        random.Random(size).randbytes(size) for size in (0, 1, 12_000_001, 512, 513, 0)
    ]
    archive_df = table(
        "file_id bigint, csv_bytes binary", enumerate(contents)
    ).coalesce(1)
    map_in_arrow = type(archive_df).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 6_000_000
            return batch

        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(archive_df), "mapInArrow", checked_map_in_arrow)
    unpack_files(archive_df, str(tmp_path))
    assert [
        (tmp_path / f"{i}.csv").read_bytes() for i in range(len(contents))
    ] == contents
