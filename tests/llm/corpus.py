"""Helpers for small, fully synthetic test corpora built from random syllables and edge cases."""

import random

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x00 \x00",
    "Été ÉTÉ été naïve İstanbul",
    "漢字かな交じり文 😀😀 é",
    "1234 5678 !!! ???",
    "don't  we'll\n\n\nI'M   spaced \n",
]

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or".split(),
    "south": "ci ón rr as ue mi do ez ña ll ta í bo ja".split(),
    "east": "sch ung keit ö ch ver ge pf tz ü ein au be ß".split(),
}


def generate_prose(seed, n_words, language="north"):
    """Generate sentences of synthetic words, about a third of them short, high-frequency words."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    words = []
    for i in range(n_words):
        word = "".join(
            rng.choices(syllables, k=1 if rng.random() < 0.33 else rng.randint(2, 4))
        )
        word = word.capitalize() if i % 11 == 0 else word
        words.append(word + "." if i % 11 == 10 or i == n_words - 1 else word)
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` random words in ``text`` with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(table, texts, n_partitions=3):
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(DOCS_SCHEMA, list(enumerate(texts))).repartition(n_partitions)


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def min_component_labels(n_nodes, edges):
    """Label each node with the minimum node ID in its connected component."""
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def add_toxic_words(text, seed):
    """Insert a few made-up insults into ``text`` to simulate toxic language."""
    rng, words = random.Random(seed), text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zorble", "Quux!", "ZIGGYWUMP", "vlyx"]),
        )
    return " ".join(words)
