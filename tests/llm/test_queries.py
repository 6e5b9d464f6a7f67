"""Test the corpus jobs on sample tables against SQL, plain Python or held-out labels."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from formwright.llm import bpe, queries, queries_sql
from tests.llm.corpus import collect_sorted
from tests.llm.test_repeats import expected_duplicate_masks
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    queries.minhash_near_dedup: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.substring_dedup: queries_sql.REPEATED_WORDS_REMOVED,
}


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def assign_fold(row, n_folds):
    return crc32(str(row.doc_id).encode()) % n_folds


@pytest.fixture
def run(spark, data_root):
    """Return a function that runs a job and pairs each row with its document and labels."""

    def run_job(job, scale):
        labels = {
            row["doc_id"]: row for row in read_parquet_rows(data_root / scale, "labels")
        }
        docs = sorted(
            read_parquet_rows(data_root / scale, "documents"),
            key=lambda doc: doc["doc_id"],
        )
        rows = collect_sorted(job(spark, str(data_root / scale)))
        assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
        return [(row, doc | labels.get(row.doc_id, {})) for row, doc in zip(rows, docs)]

    return run_job


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(job(spark, str(data_dir)), data_dir, EXPECTED_SQL[job])


def test_decontamination_flags_exactly_the_documents_with_benchmark_items(
    run, data_root
):
    items = [
        item["text"] for item in read_parquet_rows(data_root / "sf0.01", "benchmark")
    ]
    pairs = run(queries.benchmark_decontamination, "sf0.01")
    assert any(row.contaminated for row, _ in pairs)
    assert all(
        row.contaminated == any(item in doc["text"] for item in items)
        for row, doc in pairs
    )


def test_toxicity_classifier_detects_held_out_toxic_documents(run):
    pairs = run(queries.toxicity, "sf0.1")
    assert all(row.held_out == (assign_fold(row, 5) == 0) for row, _ in pairs)
    confusion = Counter(
        (doc.get("toxic"), row.predicted) for row, doc in pairs if row.held_out
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 99 * confusion[0, 1]
    )


def test_token_digests_match_reference_tokenizer(run):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    for row, doc in run(queries.bpe_round_trip, "sf0.001"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )


def test_held_out_text_has_low_bits_per_byte(run):
    pairs = run(queries.lm_scoring, "sf0.01")
    assert all(row.held_out == (assign_fold(row, 5) == 1) for row, _ in pairs)
    assert pairs[0][0].train_tokens == sum(
        row.n_tokens for row, _ in pairs if not row.held_out
    )
    assert np.median([row.bits_per_byte for row, _ in pairs if row.held_out]) < 3


def test_embedding_dedup_returns_one_row_per_vector(spark, data_root):
    rows = queries.embedding_near_dedup(spark, str(data_root / "sf0.001")).collect()
    vectors = read_parquet_rows(data_root / "sf0.001", "embeddings")
    assert sorted(row.vec_id for row in rows) == sorted(
        vector["vec_id"] for vector in vectors
    )


def test_suffix_array_dedup_matches_brute_force(run):
    pairs = run(queries.suffix_array_dedup, "sf0.001")
    texts = [doc["text"].encode() for _, doc in pairs]
    for (row, _), text, mask in zip(pairs, texts, expected_duplicate_masks(texts, 200)):
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        n_spans = bytes([False, *mask]).count(bytes([False, True]))
        assert row[1:] == (
            len(text),
            sum(mask),
            n_spans,
            sha256(deduplicated).hexdigest(),
        )


def test_quality_predictions_match_unseen_labels(run):
    pairs = run(queries.quality_classifier, "sf0.01")
    confusion = Counter((doc.get("quality"), row.predicted) for row, doc in pairs)
    assert (
        confusion[0, 0] > 19 * confusion[0, 1]
        and confusion[1, 1] > 49 * confusion[1, 0]
    )


def test_language_id_is_accurate_on_held_out_documents(run):
    pairs = run(queries.language_id, "sf0.01")
    assert all(row.held_out == (assign_fold(row, 3) == 1) for row, _ in pairs)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )
