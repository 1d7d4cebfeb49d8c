"""Tests that sequence packing matches a sequential deficit round-robin and round-trips every token."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flowforest.errors import InputError
from flowforest.llm import tokenizing
from flowforest.llm.packing import assemble_sequences, pack_documents
from flowforest.llm.plans import TRAINING_TOKENIZER, training_encoder
from flowforest.llm.round_robin import CREDIT_PER_TOKEN, DeficitRoundRobin
from flowforest.llm.tokenizing import DocumentEncoder, WordwiseEncoder
from flowforest.llm.vocabulary import tokenizer_file
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def simulate_token_schedule(
    sizes: list[int], weights: list[int], window: int
) -> list[tuple[int, int]]:
    """Return the (queue, token index) pair of each token in dequeue order."""
    sent = [0] * len(sizes)
    deficits = [0] * len(sizes)
    output = []
    while active := [queue for queue, size in enumerate(sizes) if sent[queue] < size]:
        shares = weights if any(weights[queue] for queue in active) else sizes
        for queue in active:
            deficits[queue] += int(
                np.ceil(
                    shares[queue]
                    / sum(shares[q] for q in active)
                    * window
                    * CREDIT_PER_TOKEN
                )
            )
            while deficits[queue] >= CREDIT_PER_TOKEN and sent[queue] < sizes[queue]:
                output.append((queue, sent[queue]))
                sent[queue] += 1
                deficits[queue] -= CREDIT_PER_TOKEN
    return output


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(0, 50)), min_size=1, max_size=6),
    st.integers(1, 20),
)
def test_locate_matches_simulated_schedule(queues, window):
    sizes, weights = map(list, zip(*queues, (0, 3), strict=True))
    schedule = np.array(simulate_token_schedule(sizes, weights, window))
    positions, remaining = DeficitRoundRobin(sizes, weights, window).locate(*schedule.T)
    assert positions.tolist() == list(range(sum(sizes)))
    assert (
        remaining.min() >= 1
        and (schedule[positions + remaining - 1, 0] == schedule[:, 0]).all()
    )


def assert_gapless_and_full(pieces: list, window: int) -> None:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[
            piece.sequence_id
        ] and 0 < 4 * piece.length == len(piece.ids)
        lengths[piece.sequence_id] += piece.length
    assert [lengths[sequence_id] for sequence_id in range(len(lengths) - 1)] == [
        window
    ] * (len(lengths) - 1)
    assert 0 < lengths[len(lengths) - 1] <= window


def test_wordwise_encoding_matches_tokenizer_ids(
    spark, like_a_cluster, generator, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    parts = [
        *"abcéßİΣж日1.,!'<|\u0301\u00a0\x1c\u2028😀    \n",
        "'s",
        "<|endoftext|>",
        "ἰ",
        "ͅ",
        "ª",
        "ǅ",
    ]
    texts = [
        *[None] * 120,
        *("".join(generator.choices(parts, k=n % 40)) for n in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    expected = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u2"
        )
        for text in texts
    ]
    result_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", training_encoder().ids(col("text"))
    )
    assert_rows(result_df, enumerate(ids.tobytes() for ids in expected))
    with pytest.raises(InputError, match="ends of words"):
        WordwiseEncoder(tokenizer_file("byte_bpe_50k.json"), 1)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text("abé", max_size=2), unique=True), max_size=6))
def test_encoding_cache_computes_each_word_once_and_preserves_order(requests):
    computed = []

    def encode_words(words: pa.StringArray) -> pa.Array:
        computed.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.uint8())
        )

    cache = tokenizing._EncodingCache(encode_words)
    for words in requests:
        assert cache.get(pa.array(words, pa.string())).to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert sorted(computed) == sorted(set().union(*requests))


@pytest.mark.parametrize(
    ("file", "encoder_type"),
    [(TRAINING_TOKENIZER, WordwiseEncoder), ("byte_bpe_50k.json", DocumentEncoder)],
)
def test_every_token_is_in_exactly_one_piece(
    spark, never_broadcast, generator, file, encoder_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(generator, 20_000),
        *(generate_text(generator, n) for n in range(150)),
    ]
    rows = [
        (n, text, [None, "big", "big", "small", f"rare-{n}"][n % 5])
        for n, text in enumerate(texts)
    ]
    encoder = encoder_type(tokenizer_file(file), 1)
    pieces = pack_documents(make_documents(spark, rows), encoder, window=128).collect()
    assert_gapless_and_full(pieces, 128)
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    assert ids_by_doc == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text, _ in rows
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)


def tokens_by_sequence(pieces_df) -> np.ndarray:
    return (
        pieces_df.toPandas()
        .pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .to_numpy()
    )


@pytest.fixture
def three_sources(spark, generator):
    return make_documents(
        spark,
        [
            (n, generate_text(generator, 5 + n % 40), "aaabbc"[n % 6])
            for n in range(300)
        ],
    )


def test_sequences_match_corpus_source_mix_without_drift(three_sources, like_a_cluster):
    counts = tokens_by_sequence(
        pack_documents(three_sources, training_encoder(), window=100)
    )
    surplus = (counts - 100 * counts.sum(axis=0) / counts.sum())[:-1]
    assert (
        len(counts) > 200
        and np.abs(surplus).max() <= 2
        and np.abs(surplus.cumsum(axis=0)).max() <= 2
    )


def test_target_shares_hold_and_renormalise_when_a_source_is_exhausted(three_sources):
    shares = {"a": 0.125, "b": 0.375, "c": 0.5}
    counts = tokens_by_sequence(
        pack_documents(three_sources, training_encoder(), 100, shares)
    )
    last_b, last_c = (np.flatnonzero(counts[:, source])[-1] for source in (1, 2))
    assert np.abs(counts[:last_c] - [12.5, 37.5, 50]).max() <= 1
    assert np.abs(counts[last_c + 2 : last_b - 1] - [25, 75, 0]).max() <= 1
    assert (counts[last_b + 1 : -1, 0] == 100).all()


def test_packing_is_independent_of_partitioning_and_keeps_duplicate_rows(
    spark, configure
):
    df = make_documents(spark, make_edge_case_rows())
    pieces = pack_documents(df, training_encoder(), window=16).collect()
    assert_gapless_and_full(pieces, 16)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    configure({"spark.sql.shuffle.partitions": "13"})
    assert_rows(
        pack_documents(df.repartition(5), training_encoder(), window=16), pieces
    )


def test_assemble_sequences_concatenates_pieces_in_order_and_pads(three_sources):
    pieces_df = pack_documents(
        three_sources.where("doc_id < 20"), training_encoder(), window=64
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=70_000, window=64).collect()
    )
    stream = b"".join(
        piece.ids for piece in pieces_df.orderBy("sequence_id", "offset").collect()
    )
    padding = (70_000).to_bytes(4, "little") * (64 - sequences[-1].n_tokens)
    assert (
        padding and b"".join(sequence.ids for sequence in sequences) == stream + padding
    )


def test_rejects_shares_summing_above_one(three_sources):
    with pytest.raises(InputError):
        pack_documents(three_sources, training_encoder(), shares={"a": 0.7, "b": 0.7})
