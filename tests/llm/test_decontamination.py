"""Test block-max WAND against brute-force scoring, and detection of injected benchmark leaks."""

import math
from collections import Counter

import numpy as np
import pytest

from formwright.llm import arrays
from formwright.llm.bm25 import Bm25Index
from formwright.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted,
    make_documents,
    generate_prose,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_bm25_threshold_search_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 200 for _ in range(600)]
    queries = [set(rng.zipf(1.3, rng.integers(1, 40)) % 200) for _ in range(60)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(1 + (600 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries):
            score = sum(weights.get(term, 0) for term in terms) / sum(weights.values())
            if score >= threshold:
                expected[query_id, entry_id] = score

    index = Bm25Index.of(
        np.concatenate(entries), arrays.sizes_to_offsets([len(e) for e in entries])
    )
    query_terms = np.array(
        [(q, t) for q, terms in enumerate(queries) for t in terms if t in doc_freq]
    )
    hits = index.search_all(
        query_terms[:, 0], index.terms.get_indexer(query_terms[:, 1]), threshold
    )
    assert expected
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.fixture(scope="module")
def planted(table):
    items = [
        (n, generate_prose(f"q{n}", 20, "south"), generate_prose(f"a{n}", 10, "south"))
        for n in range(30)
    ]
    items += [
        (30, generate_prose("essay", 500), None),
        (31, None, None),
        (32, "the end", ""),
        items[0],
    ]
    items += [
        (33, generate_prose("q33", 11), generate_prose("a33", 11)),
        (34, *items[1][1:]),
    ]

    def wrap_in_prose(leak):
        return f"{generate_prose(leak, 700)} {leak} {generate_prose(leak[::-1], 45)}"

    item_id_by_text = {
        wrap_in_prose(" ".join(items[0][1:])): 0,
        " ".join(items[1][1:]): 1,
        wrap_in_prose(
            " ".join(items[2][1:]).upper().replace(" ", "\xa0“").replace(".", "")
        ): 2,
        wrap_in_prose(replace_random_words(" ".join(items[3][1:]), 1, 3)): 3,
        wrap_in_prose(items[4][1]): 4,
        wrap_in_prose(" ".join(items[30][1].split()[200:240])): 30,
        f"{generate_prose('long', 30_000)} {items[5][1]} {items[5][2]}": 5,
    }
    reordered = " ".join(sorted(" ".join(items[6][1:]).split()))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        reordered,
        wrap_in_prose(generate_prose("q33", 11)),
        "the end",
        generate_prose(1, 3_000, "south"),
    ]
    return (
        make_documents(table, [*item_id_by_text, *clean_texts]),
        table(ITEMS_SCHEMA, items),
        [*item_id_by_text.values()],
        len(clean_texts),
    )


def test_flags_only_contaminated_documents(planted):
    docs, items, leaked_item_ids, n_clean = planted
    rows = collect_sorted(flag_contaminated(docs, items))
    assert [row.item_id for row in rows] == leaked_item_ids + [None] * n_clean
    assert [row.n_items for row in rows] == [1, 2, 1, 1, 1, 1, 1] + [0] * n_clean
    assert all(row.contaminated == (row.n_items > 0) for row in rows)
    assert (rows[0].question_overlap, rows[0].answer_overlap, rows[0].score) == (
        1,
        1,
        1,
    )
    assert (rows[4].question_overlap, rows[4].answer_overlap) == (1, 0)


def test_sharded_index_finds_same_leaks(planted):
    docs, items, leaked_item_ids, _ = planted
    rows = find_leaks(docs, items, index_bytes=4_000).collect()
    assert {(r.doc_id, r.item_id) for r in rows if r.leaked} == {
        *enumerate(leaked_item_ids),
        (1, 34),
    }
    assert [
        (r.question_overlap, r.answer_overlap) for r in rows if r.item_id == 33
    ] == [(1, 0)]


def test_sharding_preserves_scores_and_retrieved_items(table):
    items = [
        (
            n,
            f"{generate_prose(n % 3, 8)} {generate_prose(f'q{n}', 12)}",
            generate_prose(f"a{n}", n),
        )
        for n in range(40)
    ]
    docs = make_documents(
        table, [" ".join(question.split()[:14]) for _, question, _ in items]
    )
    unsharded, sharded = (
        {(r.doc_id, r.item_id, r.leaked): r.score for r in leaks_df.collect()}
        for index_bytes in (2**20, 2_500)
        for leaks_df in [
            find_leaks(docs, table(ITEMS_SCHEMA, items), index_bytes=index_bytes)
        ]
    )
    assert len(unsharded) > len(items)
    assert sharded == pytest.approx(unsharded)


@pytest.mark.parametrize(
    "filler", [generate_prose("middle", 20), "la " * 20], ids=["common", "repetitive"]
)
def test_flags_13_gram_overlap_at_any_item_offset(table, filler):
    words = (
        f"{generate_prose('start', 90)} {filler} {generate_prose('end', 84)}".split()
    )
    items = [(0, " ".join(words[:120]), " ".join(words[120:]))]
    items += [(n, filler, generate_prose(n, 30, "south")) for n in range(1, 20)]
    ngrams = [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
    short_ngrams = [ngram.rpartition(" ")[0] for ngram in ngrams]
    texts = [
        f"{generate_prose(n, n % 70, 'east')} {ngram}"
        for n, ngram in enumerate(ngrams + short_ngrams)
    ]
    rows = find_leaks(
        make_documents(table, texts), table(ITEMS_SCHEMA, items)
    ).collect()
    assert sorted(r.doc_id for r in rows if r.leaked and r.item_id == 0) == [
        *range(len(ngrams))
    ]


def test_empty_benchmark_flags_no_documents(table):
    flagged_df = flag_contaminated(
        make_documents(table, EDGE_CASE_TEXTS), table(ITEMS_SCHEMA, [])
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )
