"""Byte-level BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs.

Each leaf holds the rank of the pair that starts at one position, with the position in its low bits.
Each inner node holds the minimum of its children, so the root is the leftmost lowest-ranked pair.
Each merge updates three leaves and their ancestors. Merging stops when no mergeable pair remains.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from formwright.llm import arrays
from formwright.llm.frames import NewColumns, annotate
from formwright.llm.text import Texts

# The byte-level pre-tokenization pattern. It splits text into pieces that are merged independently.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that a vocabulary file stores as the character with the same code point. The remaining bytes
# map to consecutive code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Minimum number of equal-width trees for a vectorized merge to be worth its overhead.
MIN_MERGE_BATCH_SIZE = 32

_POSITION_BITS = 32
_NO_MERGE = 2**62


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables: token id per byte, id pairs by rank, their merged ids, and bytes per token id.

    ``unassigned`` is a regex character class of the letters and numbers to treat as neither.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    tokens: Texts
    special: dict[str, int]
    unassigned: str


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format, by default from ``TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    config = json.loads(path.read_text(encoding="utf-8"))
    _validate_byte_level_config(config)
    ids = config["model"]["vocab"]
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, token_id in (ids | special).items():
        tokens[token_id] = (
            token.encode() if token in special else bytes(map(char_to_byte.get, token))
        )
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    return Vocabulary(
        byte_ids=np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        ),
        pairs=pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype="int64"
        ),
        merged=np.array([ids[left + right] for left, right in merges]),
        tokens=Texts.of(pa.array(tokens)),
        special=special,
        unassigned=_build_unassigned_char_class(),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into an ``ids`` column.

    Null or empty text yields no tokens. Special token strings map to their ids. Rank ties merge
    leftmost first, and pieces have no length limit. Other columns, including nulls, and duplicate
    rows are preserved. An existing ``ids`` column is replaced.
    """

    def encode_batch(column: pa.Array) -> NewColumns:
        return [_encode(column, vocabulary)]

    return annotate(docs, "text", encode_batch, "ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` text column.

    A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode_batch(column: pa.Array) -> NewColumns:
        return [_decode(column, vocabulary)]

    return annotate(encoded, "ids", decode_batch, "decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single pass over the rows."""

    def round_trip_batch(column: pa.Array) -> NewColumns:
        ids = _encode(column, vocabulary)
        return [ids, _decode(ids, vocabulary)]

    return annotate(docs, "text", round_trip_batch, "ids array<int>, decoded string")


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or further options is supported"
        )


@cache
def _build_unassigned_char_class() -> str:
    """Build a character class of the letters and numbers that Arrow treats as unassigned.

    The ``regex`` module may support a newer Unicode version than ``tokenizers`` and Arrow do.
    """
    chars = pa.array(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000)))))
    unassigned = chars.filter(pc.invert(pc.utf8_is_printable(chars))).to_pylist()
    is_unassigned = np.zeros(0x110000, bool)
    is_unassigned[[*map(ord, unassigned), 0x10FFFF]] = True
    starts, ends = arrays.find_true_runs(is_unassigned, np.array([0]))
    return f"[{''.join(f'{chr(start)}-{chr(end - 1)}' for start, end in zip(starts, ends))}]"


def _pretokenize(
    texts: list[str], vocabulary: Vocabulary
) -> tuple[list[str], list[int]]:
    """Split texts into pieces, including special tokens, and return them with per-text offsets."""
    # The exact pattern is several times slower, so use it only for the texts that need it.
    exact_pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda m: f"[{m[0]}--{vocabulary.unassigned}]",
        PRETOKENIZE_PATTERN,
    )
    patterns = regex.compile(PRETOKENIZE_PATTERN), regex.compile(
        exact_pattern, regex.VERSION1
    )
    needs_exact = pc.match_substring_regex(
        pa.array(texts), vocabulary.unassigned
    ).to_pylist()
    longest_first = sorted(vocabulary.special, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    pieces, offsets = [], [0]
    for text, use_exact in zip(texts, needs_exact):
        for i, part in enumerate(special_pattern.split(text)):
            pieces += [part] if i % 2 else patterns[use_exact].findall(part)
        offsets.append(len(pieces))
    return pieces, offsets


def _encode(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each distinct piece in the batch once, then gather the token ids for each text."""
    pieces, offsets = _pretokenize(Texts.of(column).strings(), vocabulary)
    dict_encoded = pa.array(pieces, pa.large_string()).dictionary_encode()
    unique_pieces = Texts.of(dict_encoded.dictionary)
    symbols = _merge_pieces(unique_pieces, vocabulary)
    for token, token_id in vocabulary.special.items():
        if (idx := dict_encoded.dictionary.index(token).as_py()) >= 0:
            symbols[unique_pieces.offsets[idx] : unique_pieces.offsets[idx + 1]] = -1
            symbols[unique_pieces.offsets[idx]] = token_id

    bounds = arrays.sizes_to_offsets(symbols >= 0)[unique_pieces.offsets]
    piece_ids = dict_encoded.indices.to_numpy()
    sizes = np.diff(bounds)[piece_ids]
    ids = symbols[symbols >= 0].astype(np.int32)[
        arrays.concat_ranges(bounds[piece_ids], sizes)
    ]
    return arrays.to_list_array(ids, arrays.sizes_to_offsets(sizes)[offsets])


def _merge_pieces(pieces: Texts, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges and return the id of the token starting at each byte, or -1 if none."""
    symbols = vocabulary.byte_ids[pieces.data]
    sizes = np.diff(pieces.offsets)
    heights = np.frexp(sizes - 1)[1]
    for height in set(heights.tolist()) - {0}:
        starts = pieces.offsets[:-1][heights == height]
        piece_sizes = sizes[heights == height]
        positions = arrays.concat_ranges(starts, piece_sizes)
        mask = np.arange(2**height) < piece_sizes[:, None]
        rows = np.full((len(starts), 2**height + 1), -1)
        rows[:, :-1][mask] = symbols[positions]
        if len(rows) >= MIN_MERGE_BATCH_SIZE:
            _merge_batch(rows, vocabulary)
        else:
            rows[:] = [_merge_single(row, vocabulary) for row in rows.tolist()]
        symbols[positions] = rows[:, :-1][mask]
    return symbols


def _merge_single(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge one piece in place. ``symbols`` must be padded with -1 to length ``2**k + 1``."""
    width, pairs = len(symbols) - 1, vocabulary.pairs
    next_pos = list(range(1, width + 2))
    prev_pos = list(range(-1, width))

    def compute_leaf(pos: int) -> int:
        pair = symbols[pos] << 32 | symbols[next_pos[pos]]
        return (
            pairs.get_loc(pair) << _POSITION_BITS | pos if pair in pairs else _NO_MERGE
        )

    tree = [_NO_MERGE] * width + [compute_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_MERGE:
        rank, pos = divmod(tree[1], 2**_POSITION_BITS)
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = int(vocabulary.merged[rank]), -1
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        for changed_pos in {max(prev_pos[pos], 0), pos, right_pos}:
            node = width + changed_pos
            min_key = compute_leaf(changed_pos)
            while node and tree[node] != min_key:
                tree[node], min_key = min_key, min(min_key, tree[node ^ 1])
                node >>= 1
    return symbols


def _merge_batch(rows: np.ndarray, vocabulary: Vocabulary) -> None:
    """Vectorized ``_merge_single``. Each iteration applies one merge to every unfinished row."""
    n_rows, width = len(rows), rows.shape[1] - 1
    symbols = rows.reshape(-1)
    next_pos = np.arange(1, rows.size + 1)
    prev_pos = np.arange(-1, rows.size - 1)

    def compute_leaves(pos: np.ndarray, row_start: np.ndarray) -> np.ndarray:
        rank = vocabulary.pairs.get_indexer(symbols[pos] << 32 | symbols[next_pos[pos]])
        return np.where(rank >= 0, rank << _POSITION_BITS | pos - row_start, _NO_MERGE)

    row_starts = np.arange(n_rows) * (width + 1)
    tree_starts = np.arange(n_rows) * 2 * width
    trees = np.full((n_rows, 2 * width), _NO_MERGE)
    all_positions = arrays.concat_ranges(row_starts, np.full(n_rows, width))
    trees[:, width:] = compute_leaves(
        all_positions, np.repeat(row_starts, width)
    ).reshape(n_rows, width)
    for size in width >> np.arange(1, width.bit_length()):
        children = trees[:, 2 * size : 4 * size]
        trees[:, size : 2 * size] = np.minimum(children[:, 0::2], children[:, 1::2])

    tree = trees.reshape(-1)
    while (unfinished := tree[tree_starts + 1] != _NO_MERGE).any():
        row_starts = row_starts[unfinished]
        tree_starts = tree_starts[unfinished]
        root_keys = tree[tree_starts + 1]
        pos = row_starts + (root_keys & 2**_POSITION_BITS - 1)
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = (
            vocabulary.merged[root_keys >> _POSITION_BITS],
            -1,
        )
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        for changed_pos in (np.maximum(prev_pos[pos], row_starts), pos, right_pos):
            node = width + changed_pos - row_starts
            min_key = compute_leaves(changed_pos, row_starts)
            for _ in range(width.bit_length()):
                tree[tree_starts + node] = min_key
                min_key = np.minimum(min_key, tree[tree_starts + (node ^ 1)])
                node >>= 1


def _decode(column: pa.Array, vocabulary: Vocabulary) -> list[str]:
    ids = column.flatten().fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (ids < len(vocabulary.tokens))
    ids = np.where(is_valid, ids, 0)
    sizes = np.diff(vocabulary.tokens.offsets)[ids] * is_valid
    data = vocabulary.tokens.data[
        arrays.concat_ranges(vocabulary.tokens.offsets[ids], sizes)
    ]
    offsets = arrays.sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return Texts(data, arrays.sizes_to_offsets(sizes)[offsets]).strings()
