"""Test that token IDs round-trip losslessly through Re-Pair grammars and token shards."""

import cProfile
import pstats
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import to_multiset
from tests.llm.corpora import corpus, generate_text, with_edge_case_rows
from tillstream.llm import re_pair, tokenizing
from tillstream.llm.arrays import sort_with_places
from tillstream.llm.queries import TOKENIZER_FILE, token_files, resolve_tokenizer_path
from tillstream.llm.re_pair import Grammar, pack_bits, unpack_bits
from tillstream.llm.token_shards import read_token_shards, write_token_shards
from tillstream.llm.tokenizing import Encoder

SEQUENCES = {
    "single": [7],
    "run": [3] * 4_097,
    "ascending copies": list(range(500)) * 8,
    "few symbols": np.random.default_rng(1).integers(3, size=5_000).tolist(),
    "noise": np.random.default_rng(2).integers(200_000, size=2_000).tolist(),
}


def expected_rows(rows: list[tuple], tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for row, offset, doc_tokens in zip(rows, offsets, ids)
    ]


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_expands_any_range_to_original_ids(generator, name):
    ids = SEQUENCES[name]
    grammar = Grammar.of(np.array(ids))
    spans = [sorted(generator.choices(range(len(ids) + 1), k=2)) for _ in range(30)]
    for start, end in [(0, len(ids)), *spans]:
        assert grammar.expand(start, end).tolist() == ids[start:end]


@pytest.mark.parametrize(
    ("name", "most"), [("run", 40), ("ascending copies", 1_050), ("noise", 2_000)]
)
def test_grammar_compresses_repeated_sequences(name, most):
    grammar = Grammar.of(np.array(SEQUENCES[name]))
    assert grammar.rules.size + grammar.sequence.size <= most


@pytest.mark.parametrize("values", [[], [0], [1, 0, 1], [5, 2**17, 9], [2**32 - 1] * 9])
def test_bit_packing_round_trips(values):
    assert unpack_bits(pack_bits(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_shards_match_reference_tokenizer(
    spark, as_if_large, generator, output, file
):
    fragments = [*"aZ9.'é́̌JΣİ \n\x0b\x1c\x85  😀", "'s", "'LL", "<|endoftext|>"]
    texts = ["".join(generator.choices(fragments, k=60)) for _ in range(150)]
    rows = with_edge_case_rows([*texts, generate_text(generator, 40_000)])
    rows = generator.sample([*rows, (3, "same id"), (-5, "negative id")], len(rows) + 2)
    write_token_shards(
        corpus(spark, rows), resolve_tokenizer_path(file), 2, output, shard_bytes=700
    )

    expected = expected_rows(rows, file)
    assert to_multiset(read_token_shards(spark, output)) == to_multiset(expected)
    filtered_df = read_token_shards(spark, output, doc_ids={3, 77, 150, 9_999})
    assert to_multiset(filtered_df) == to_multiset(
        [row for row in expected if row[0] in (3, 77, 150)]
    )


def test_empty_input_returns_no_rows(spark, output):
    write_token_shards(
        corpus(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 2, output
    )
    assert read_token_shards(spark, output).collect() == []


def test_stored_document_tokens_match_reference_tokenizer(
    spark, data_dir, stored_documents
):
    rows = expected_rows(
        [(doc["doc_id"], doc["text"]) for doc in stored_documents], TOKENIZER_FILE
    )
    assert to_multiset(token_files(spark, data_dir)) == to_multiset(
        [(*r[:3], zlib.crc32(r[3])) for r in rows]
    )


def test_per_word_encoding_matches_full_text_encoding(generator):
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    chars = [chr(code) for code in range(0x130)] + list("   stdmlrev'.,") * 20
    texts = ["".join(generator.choices(chars, k=80)) for _ in range(2_000)]
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder._goes_by_word
    for text, actual in zip(texts, np.split(ids, offsets[1:-1])):
        assert actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cached_words_avoid_per_word_python_calls(generator):
    encoder = Encoder(
        Path(resolve_tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    words = [
        "".join(generator.choices(string.ascii_letters, k=7)) for _ in range(20_000)
    ]
    encoder.encode(pa.array([" ".join(words)]))
    with cProfile.Profile() as profile:
        encoder.encode(pa.array([" ".join(words), ", ".join(words)]))
    assert pstats.Stats(profile).total_calls < len(words) / 10


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("_CACHED_WORDS", 300),
        ("hash_words", lambda words: np.zeros(len(words), np.uint64)),
    ],
)
def test_full_cache_and_hash_collisions_do_not_change_ids(
    monkeypatch, generator, name, value
):
    monkeypatch.setattr(tokenizing, name, value)
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    texts = ["".join(generator.choices("abcDé.!7   ", k=2_000)) for _ in range(4)]
    assert encoder._goes_by_word
    for text in [*texts, "", "?", "long" * 20] * 2:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rare_pairs_are_counted_in_one_pass_only(monkeypatch):
    sort_sizes = []

    def sort_spy(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sort_sizes.append(len(pairs))
        return sort_with_places(pairs)

    monkeypatch.setattr(re_pair, "sort_with_places", sort_spy)
    ids = SEQUENCES["noise"] + [3] * 256
    assert Grammar.of(np.array(ids)).expand(0, len(ids)).tolist() == ids
    assert len(sort_sizes) > 4 and sum(sort_sizes) < 1.5 * len(ids)
