"""Tests for document tokenization and sequence packing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import make_df, values
from tests.llm.corpora import documents, make_random_text
from wattlake.llm.packing import OpenBins, assemble_sequences, pack_pieces
from wattlake.llm.tokenization import tokenize_into_chunks


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_packer_matches_naive_best_fit(lengths, max_open):
    bins = OpenBins(20, max_open)
    open_loads = []
    load_by_bin = {}
    for length in lengths:
        best_load = max((load for load in open_loads if load + length <= 20), default=0)
        if best_load:
            open_loads.remove(best_load)
        if best_load + length < 20:
            if len(open_loads) == max_open:
                open_loads.remove(max(open_loads))
            open_loads.append(best_load + length)

        bin_id, offset = bins.place(length)
        assert offset == best_load == load_by_bin.get(bin_id, 0)
        load_by_bin[bin_id] = offset + length


@pytest.mark.parametrize("length", [None, 0, 21])
def test_invalid_chunk_length_raises(length):
    with pytest.raises(ValueError, match="1 to 20 tokens"):
        OpenBins(20, 2).place(length)


def test_packing_efficiency_stays_high_with_multiple_shards(spark):
    rng = random.Random(0)
    rows = [
        (n, 0, min(int(rng.lognormvariate(6.5, 1)) + 1, 4096), "old")
        for n in range(30_000)
    ]
    chunks_df = make_df(
        spark, "doc_id long, piece int, length long, offset string", rows
    )
    packed_df = pack_pieces(chunks_df, 4096, pieces_per_shard=8000)
    sequence_lengths = values(
        packed_df.groupBy("sequence_id").sum("length"), "sum(length)"
    )
    assert (
        sum(sequence_lengths) == sum(row[2] for row in rows)
        and max(sequence_lengths) <= 4096
    )
    assert sum(sequence_lengths) >= 0.998 * 4096 * len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_unpack_to_original_token_ids(spark, tokenizer_dir, name):
    texts = [
        None,
        "",
        " \n",
        "It's 12\u00a0ÉTÉS \u0301x\x1c🙂 <|endoftext|>.",
        make_random_text(0, 20_000),
    ]
    rows = [
        *enumerate([*texts, "a " * 63, "a " * 64]),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
    ]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), f"{tokenizer_dir}/{name}", 64, end_id=1
    )

    unpacked = []
    for sequence in assemble_sequences(pack_pieces(chunks_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        for offset, length, doc_id, chunk_index in sequence.pieces:
            unpacked.append((doc_id, chunk_index, ids[offset : offset + length]))

    expected = []
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, i // 64, ids[i : i + 64]) for i in range(0, len(ids), 64)]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("added", [[], ["word"], ["word. word"]])
def test_token_ids_match_tokenizer_on_edge_case_texts(
    spark, tokenizer_dir, tmp_path, added
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    tokenizer.add_tokens(added)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    parts = [
        "word",
        "Word",
        "WORDS",
        "J",
        "\u030c",
        "İ",
        "Σ",
        "ß",
        "7",
        "'s",
        "'S",
        "endoftext",
    ]
    parts += [*".,;!?'-_$)", *" \t\n\x0b\x1c\u00a0\u2028\0", ". ", "<|", "|>"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]

    chunks_df = tokenize_into_chunks(
        documents(spark, enumerate(texts)), path, 4096, end_id=1
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in values(chunks_df, "doc_id", "ids")
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_empty_corpus_returns_no_chunks(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    chunks_df = tokenize_into_chunks(documents(spark, []), tokenizer_path, 64, end_id=1)
    assert pack_pieces(chunks_df, 64).collect() == []
