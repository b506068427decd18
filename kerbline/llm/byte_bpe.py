"""Byte-level BPE tokenizer: config loading, pre-tokenization, and per-word merging."""

import heapq
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    flatten,
    lit,
    regexp_extract_all,
    split,
    when,
    zip_with,
)

from kerbline import files
from kerbline.llm.arrays import to_list_array, lengths_to_offsets

# Letters and numbers added in Unicode 14 to 16, which Java 17 treats as unassigned.
_NEWER_LETTERS = """
    0870-0887 0889-088E 08B5 08C8-08C9 0C5D 0CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF
    A7C0-A7C1 A7CB-A7CD A7D0-A7D1 A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592
    10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 105C0-105F3 10780-10785
    10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 11071-11072 11075
    1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF
    11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA
    16100-1611D 16A70-16ABE 16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122
    1B132 1B155 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0
    1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D
    31350-323AF
"""
_NEWER_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79
    1CCF0-1CCF9 1D2C0-1D2D3 1E4F0-1E4F9 1E5F1-1E5FA
"""
# Printable bytes map to themselves in the vocabulary; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_TO_BYTES = {0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
# Maximum word length in bytes, and words per batch, for vectorized merging.
_SHORT_WORD, _WORDS_AT_ONCE = 32, 2**14


class ByteBpe(NamedTuple):
    """Tokenizer lookup tables: bytes per token id, single-byte and added token ids, and merges.

    ``pairs`` is sorted and packs the two ids of each merge into one integer, with the left id in
    the high 32 bits. ``ranks`` holds each pair's rank, and ``merged`` maps a rank to its merged id.
    """

    pieces: dict[int, bytes]
    byte_ids: np.ndarray
    added: dict[str, int]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options))
            for token in config.get("added_tokens", [])
        )
    )


def read_tokenizer(spark: SparkSession, path: str) -> ByteBpe:
    """Read a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processing."""
    content = files.read_text(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    config = json.loads(content)
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    pieces = {
        vocab[token]: token.translate(_TO_BYTES).encode("latin-1") for token in vocab
    }
    piece_to_id = {piece: token_id for token_id, piece in pieces.items()}
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    pair_keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
    return ByteBpe(
        pieces | {token_id: token.encode() for token, token_id in added_tokens.items()},
        np.array([piece_to_id[bytes([byte])] for byte in range(256)], np.int64),
        added_tokens,
        np.sort(pair_keys),
        np.argsort(pair_keys),
        np.array([vocab[a + b] for a, b in pairs], np.int64),
    )


def _java_char_class(category: str, ranges: str) -> str:
    spans = (
        "-".join(rf"\x{{{code}}}" for code in span.split("-"))
        for span in ranges.split()
    )
    return rf"\p{{{category}}}[\p{{Cn}}&&[{''.join(spans)}]]"


def pre_tokenize(text: Column, tokenizer: ByteBpe) -> Column:
    """Split text into added tokens and words. Merges never cross these boundaries."""
    letter = _java_char_class("L", _NEWER_LETTERS)
    number = _java_char_class("N", _NEWER_NUMBERS)
    space = r"\p{IsWhite_Space}"
    word_regex = (
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|{space}+(?![^{space}])|{space}+"
    )

    def split_words(segment: Column) -> Column:
        return regexp_extract_all(segment, lit(word_regex), 0)

    if not tokenizer.added:
        return split_words(text)
    added_regex = "|".join(
        rf"\Q{token}\E" for token in sorted(tokenizer.added, key=len, reverse=True)
    )
    segments = zip_with(
        split(text, added_regex),
        regexp_extract_all(text, lit(added_regex), 0),
        lambda segment, token: array_compact(array_append(split_words(segment), token)),
    )
    return when(text.rlike(added_regex), flatten(segments)).otherwise(split_words(text))


def _merge_long_word(
    ids: list[int], ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to one word in O(n log n) time using a heap of candidate merges."""
    # Linked list terminated by -1, which also marks symbols merged into their predecessor.
    symbols = [*ids, -1]
    next_pos = list(range(1, len(ids) + 2))
    prev_pos = list(range(-1, len(ids)))

    def get_rank(pos: int) -> int | None:
        return ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

    heap = sorted(
        (rank, pos) for pos in range(len(ids)) if (rank := get_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) != rank:
            continue
        symbols[pos], symbols[next_pos[pos]] = merged_ids[rank], -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol >= 0]


def _encode_long(words: pa.Array, tokenizer: ByteBpe) -> Iterator[list[int]]:
    ranks = dict(zip(tokenizer.pairs.tolist(), tokenizer.ranks.tolist(), strict=True))
    merged_ids = tokenizer.merged.tolist()
    for word in words.to_pylist():
        if word in tokenizer.added:
            yield [tokenizer.added[word]]
        else:
            ids = tokenizer.byte_ids[np.frombuffer(word.encode(), np.uint8)]
            yield _merge_long_word(ids.tolist(), ranks, merged_ids)


def _lookup_merge_ranks(
    left: np.ndarray, right: np.ndarray, tokenizer: ByteBpe
) -> np.ndarray:
    """Return the merge rank of each id pair. Pairs with no merge rule rank last."""
    keys = left << 32 | right
    index = np.searchsorted(tokenizer.pairs, keys).clip(max=len(tokenizer.pairs) - 1)
    return np.where(
        tokenizer.pairs[index] == keys, tokenizer.ranks[index], len(tokenizer.pairs)
    )


def _encode_short(words: pa.Array, tokenizer: ByteBpe) -> pa.ListArray:
    """Encode short words with vectorized merges over a matrix of equal-length rows ending in -1.

    Each iteration emits the rows with no merge left. The rest shrink by one symbol and are
    batched with the words whose initial length matches the new length.
    """
    sizes = pc.binary_length(words).to_numpy()
    buffer = pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b"")[
        0
    ].as_py()
    offsets = lengths_to_offsets(sizes)
    byte_ids = tokenizer.byte_ids[np.frombuffer(buffer, np.uint8)]
    pending, finished = [], []
    for length in range(sizes.max(), 0, -1):
        word_idx = np.flatnonzero(sizes == length)
        symbols = np.full((len(word_idx), length + 1), -1)
        symbols[:, :-1] = byte_ids[offsets[word_idx, None] + np.arange(length)]
        pending.append(
            (
                word_idx,
                symbols,
                _lookup_merge_ranks(symbols[:, :-1], symbols[:, 1:], tokenizer),
            )
        )
        word_idx, symbols, ranks = map(np.concatenate, zip(*pending, strict=True))

        done = ranks.min(axis=1) == len(tokenizer.pairs)
        finished.append(
            (word_idx[done], np.full(done.sum(), length), symbols[done, :-1].ravel())
        )
        word_idx = word_idx[~done]
        symbols = symbols[~done]
        ranks = ranks[~done]

        row = np.arange(len(word_idx))
        merge_pos = ranks.argmin(axis=1)
        symbols[row, merge_pos + 1] = tokenizer.merged[ranks[row, merge_pos]]
        is_before = np.arange(length) < merge_pos[:, None]
        symbols = np.where(is_before, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for left in (np.maximum(merge_pos - 1, 0), merge_pos):
            ranks[row, left] = _lookup_merge_ranks(
                symbols[row, left], symbols[row, left + 1], tokenizer
            )
        pending = [(word_idx, symbols, ranks)]
    word_idx, lengths, ids = map(np.concatenate, zip(*finished, strict=True))
    return to_list_array(ids.astype(np.int32), lengths).take(np.argsort(word_idx))


def encode_words(words: pa.Array, tokenizer: ByteBpe) -> pa.ListArray:
    """Encode non-empty words as token ids, applying merges in rank order, leftmost first."""
    is_added = np.asarray(pc.is_in(words, pa.array(tokenizer.added.keys(), words.type)))
    is_short = (pc.binary_length(words).to_numpy() <= _SHORT_WORD) & ~is_added
    short_words = words.filter(is_short)
    long_words = words.filter(~is_short)
    chunks = [
        _encode_short(short_words[start : start + _WORDS_AT_ONCE], tokenizer)
        for start in range(0, len(short_words), _WORDS_AT_ONCE)
    ]
    chunks.append(
        pa.array(
            _encode_long(long_words, tokenizer) if len(long_words) else [],
            pa.list_(pa.int32()),
        )
    )
    return pa.concat_arrays(chunks).take(
        np.argsort(np.argsort(~is_short, kind="stable"))
    )
