"""Test all operators and pipeline stages on empty input, nulls, duplicates and column collisions."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from formwright.llm import bpe, queries
from formwright.llm.decontamination import flag_contaminated
from formwright.llm.language_id import identify_language, train_profiles
from formwright.llm.near_dedup import near_duplicate_groups
from formwright.llm.ppm import score_documents
from formwright.llm.quality import score_quality, train_quality
from formwright.llm.substring_dedup import remove_repeated_windows
from formwright.llm.suffix_dedup import remove_repeated_bytes
from formwright.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    replace_random_words,
    collect_sorted,
    add_toxic_words,
    generate_prose,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

COLLIDING_COLUMNS = (
    "key row node set block count ids decoded kept hits toxic toxicity quality score n_words "
    "n_removed n_bytes n_shingles component_id lang_pred is_training c0 a.b"
).split()

QUESTION = generate_prose("question", 24)

OPERATORS = {
    "decontamination": lambda docs: flag_contaminated(
        docs,
        docs.selectExpr(
            "doc_id AS item_id", "text AS question", "lang AS answer", "key"
        ),
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.withColumn("toxic", col("doc_id") % 2))
    ),
    "near duplicates": near_duplicate_groups,
    "tokens": lambda docs: bpe.encode_and_decode(docs, bpe.load_vocabulary()),
    "language model": lambda docs: score_documents(docs, col("doc_id") > 1),
    "repeated bytes": remove_repeated_bytes,
    "quality": lambda docs: score_quality(docs, train_quality(docs)),
    "language": lambda docs: identify_language(docs, train_profiles(docs)),
    "repeated words": remove_repeated_windows,
}


def make_document(doc_id, text):
    return doc_id, text, "north", "made up", len(text)


@pytest.fixture(scope="module")
def odd_docs(table):
    rows = [
        (None, None, None, None, None),
        (None, generate_prose("nameless", 30), None, None, None),
        make_document(1, ""),
        make_document(2, generate_prose("twice", 20)),
        make_document(2, generate_prose("twice", 20)),
        make_document(3, generate_prose("long", 20_000)),
    ]
    return table(DOCUMENTS_SCHEMA, rows).select(
        "*", *(lit("x").alias(name) for name in COLLIDING_COLUMNS)
    )


@pytest.fixture(scope="module")
def data_dir(table, tmp_path_factory):
    """Write a labelled corpus, with one test case per pipeline stage starting at ``doc_id`` 200."""
    original = generate_prose("original", 300)
    passage = generate_prose("passage", 60)
    texts = [
        (
            add_toxic_words(generate_prose(n, 90), n)
            if n % 4 == 0
            else generate_prose(n, 90)
        )
        for n in range(200)
    ]
    texts += [
        original,
        original,
        replace_random_words(original, 1, 3),
        f"{generate_prose('a', 80)}\n{passage}\n{generate_prose('b', 5)}",
        f"{passage} {generate_prose('c', 90)}",
        passage,
        f"{generate_prose('d', 80)} {QUESTION}",
    ]
    tables = {
        "documents": table(
            DOCUMENTS_SCHEMA, [make_document(*row) for row in enumerate(texts)]
        ),
        "labels": table(
            "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(160)]
        ),
        "benchmark": table(
            "item_id long, text string", [(1, QUESTION), (2, None), (None, "")]
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_edge_case_row(odd_docs, name):
    result_df = OPERATORS[name](odd_docs)
    rows = collect_sorted(result_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert [row.doc_id for row in rows] == [1, 2, 2, 3, None, None]
    assert rows[1] == rows[2]

    empty_df = OPERATORS[name](odd_docs.limit(0))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_clean_edge_case_rows(spark, odd_docs, data_dir, name, step):
    expected_df = odd_docs.distinct() if name == "minhash_near_dedup" else odd_docs
    result_df = step(spark, odd_docs, data_dir)
    assert result_df.dtypes == odd_docs.dtypes
    assert sorted(result_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
    assert step(spark, odd_docs.limit(0), data_dir).collect() == []


def test_tokenize_stage_handles_edge_case_rows(spark, odd_docs, data_dir):
    rows = collect_sorted(corpus_pipeline.tokenize(spark, odd_docs, data_dir))
    assert [row.round_trip for row in rows] == [True] * 6
    assert sum(row.n_tokens == 0 for row in rows) == 2
    assert corpus_pipeline.tokenize(spark, odd_docs.limit(0), data_dir).collect() == []


def test_passage_deduplication_updates_n_chars(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents")
    rows = corpus_pipeline.remove_repeated_passages(spark, docs, data_dir).collect()
    assert all(row.n_chars == len(row.text) for row in rows)


def test_pipeline_applies_all_stages_end_to_end(spark, data_dir):
    tokens_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = bpe.decode(tokens_df, bpe.load_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert dict(decoded_df.collect()) == {
        n: generate_prose(n, 90) for n in range(200) if n % 4
    } | {
        200: generate_prose("original", 300),
        203: f"{generate_prose('a', 80)}\n{generate_prose('b', 5)}",
        204: generate_prose("c", 90),
    }
