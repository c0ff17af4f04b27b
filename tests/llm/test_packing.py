import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from creaseline.llm.packing import RoundRobin, assemble_windows, pack_mixture
from creaseline.llm.queries import default_tokenizer_file
from creaseline.llm.tokens import TextEncoder, id_type_for
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　",
    "  ",
    *"aZé1.'語😀",
    "'s",
    "ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(
        (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(encoding="utf-8"),
        "<u2",
    )


def assert_token_ids_match(encoder, texts):
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_token_ids_match(encoder, texts)


def test_token_ids_match_reference_for_plain_and_edge_case_words(encoder):
    texts = [
        f"a{char}a 1{char}1 .{char}. {char}{char}  {char}'s\n\n{char}"
        for char in map(chr, range(0x900))
    ]
    assert_token_ids_match(
        encoder, [*texts, "ab" * 5000, " " * 5000 + "a", "a<|endoftext|>b <a>"]
    )


def test_encoder_falls_back_when_merges_cannot_be_inferred_from_ids():
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {
        token: token_id for token_id, token in enumerate([*alphabet, "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder = TextEncoder(tokenizer.to_str(), "<u2")
    assert encoder.ranked is None
    assert_token_ids_match(encoder, ["abc bc ab"])


@pytest.mark.parametrize("quanta", [(5.25, 2.5, 0.25), (0.125, 7.375, 0.5), (4, 3, 1)])
def test_closed_form_matches_deficit_round_robin(quanta):
    totals = (100, 37, 9)
    sent, deficits, stream = [0, 0, 0], [0, 0, 0], []
    while len(stream) < sum(totals):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1 and sent[queue] < totals[queue]:
                stream.append((queue, sent[queue]))
                sent[queue], deficits[queue] = sent[queue] + 1, deficits[queue] - 1

    queue, offsets, sizes = np.array(
        [(0, 0, 1), (0, 1, 60), (0, 61, 39), (1, 0, 37), (2, 0, 4), (2, 4, 5)]
    ).T
    actual = {}
    for doc, start, length, position in zip(
        *RoundRobin(np.array(totals), np.array(quanta), 8).cut(queue, offsets, sizes)
    ):
        assert position // 8 == (position + length - 1) // 8
        actual |= {
            position + i: (queue[doc], offsets[doc] + start + i) for i in range(length)
        }
    assert actual == dict(enumerate(stream))


def make_mixed_source_rows():
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "code"], [6, 3, 1], k=300)
    return [
        (doc_id, prose(rng, rng.randint(1, 150)), None, source)
        for doc_id, source in enumerate(sources)
    ]


def tokens_by_window_and_source(pieces, rows):
    pieces_pdf = pieces.toPandas().assign(
        source=lambda pdf: pdf.doc_id.map({row[0]: row[3] for row in rows})
    )
    return pieces_pdf.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )


def test_windows_match_source_proportions_regardless_of_partitioning(spark):
    rows = make_mixed_source_rows()
    pieces = pack_mixture(
        create_documents_df(spark, rows).repartition(5),
        default_tokenizer_file(),
        window=128,
    )
    counts = tokens_by_window_and_source(pieces, rows)
    target = 128 * counts.sum() / counts.sum().sum()
    assert (counts[:-1] - target).cumsum().abs().max().max() <= 3
    baseline_pieces = pack_mixture(
        create_documents_df(spark, rows), default_tokenizer_file(), window=128
    )
    assert sorted(pieces.collect()) == sorted(baseline_pieces.collect())


def test_upweighted_source_gets_larger_share_until_exhausted(spark):
    rows = make_mixed_source_rows()
    pieces = pack_mixture(
        create_documents_df(spark, rows),
        default_tokenizer_file(),
        window=128,
        weights={"code": 4},
    )
    counts = tokens_by_window_and_source(pieces, rows)
    expected_share = (
        4 * counts.code.sum() / (counts.sum().sum() + 3 * counts.code.sum())
    )
    assert (counts.code[:20] - 128 * expected_share).abs().max() <= 3
    assert counts.code[-20:].sum() == 0 and (counts[:-1].sum(axis=1) == 128).all()


def make_rows_with_many_sources():
    rng = random.Random(2)
    return [
        (doc_id, prose(rng, 100 - doc_id % 80), None, f"site{doc_id % 80}")
        for doc_id in range(160)
    ]


def test_sources_in_shared_queue_keep_their_proportions(spark):
    rows = make_rows_with_many_sources()
    counts = tokens_by_window_and_source(
        pack_mixture(create_documents_df(spark, rows), default_tokenizer_file()), rows
    )
    target = 1024 * counts.sum() / counts.sum().sum()
    assert (counts[:-1] - target).cumsum()[
        [f"site{i}" for i in range(64, 80)]
    ].abs().max().max() <= 3


def test_weight_applies_to_smallest_of_many_sources(spark):
    rows = make_rows_with_many_sources()
    pieces = pack_mixture(
        create_documents_df(spark, rows),
        default_tokenizer_file(),
        weights={"site79": 4, "absent": 2},
    )
    counts = tokens_by_window_and_source(pieces, rows)
    expected_share = (
        4 * counts.site79.sum() / (counts.sum().sum() + 3 * counts.site79.sum())
    )
    assert (counts.site79[:4] - 1024 * expected_share).abs().max() <= 3
    assert counts.site79[len(counts) // 2 :].sum() == 0


def test_windows_contain_each_token_once_with_edge_case_rows(spark):
    rows = make_mixed_source_rows()[:40] + make_edge_case_rows(1000)
    pieces = pack_mixture(
        create_documents_df(spark, rows, clashing=True),
        default_tokenizer_file(),
        max_queues=2,
    )
    windows = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_windows(pieces).collect()
    }
    assert all(
        len(windows[sequence_id]) == 1024 for sequence_id in range(len(windows) - 1)
    )

    actual, covered = Counter(), defaultdict(list)
    for piece in pieces.collect():
        ids = windows[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        covered[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)
    assert all(
        sorted(covered[sequence_id]) == list(range(len(ids)))
        for sequence_id, ids in windows.items()
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    assert actual == expected


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_mixture(create_documents_df(spark, []), default_tokenizer_file()).collect()
        == []
    )


@pytest.mark.parametrize(
    "listed", [False, True], ids=["ids by token", "tokens in a list"]
)
@pytest.mark.parametrize(
    ("added", "expected"),
    [([], "<u2"), (["w0", "<a>"], "<u2"), (["<a>", "<b>"], "<u4")],
)
def test_infers_id_dtype_without_building_tokenizer(
    monkeypatch, listed, added, expected
):
    vocabulary = {f"w{token_id}": token_id for token_id in range(2**16 - 1)}
    tokenizer = Tokenizer(
        models.Unigram([(word, -1.0) for word in vocabulary])
        if listed
        else models.WordLevel(vocabulary, "w0")
    )
    tokenizer.add_tokens(added)
    monkeypatch.delattr("creaseline.llm.tokens.Tokenizer")
    assert id_type_for(tokenizer.to_str(), 0) == expected
    assert id_type_for(tokenizer.to_str(), 2**16) == "<u4"


def test_large_batch_is_encoded_in_chunks(spark, monkeypatch):
    class SizeCheckingEncoder(TextEncoder):
        def encode(self, texts):
            assert texts.nbytes < 5 * 2**20
            return super().encode(texts)

    monkeypatch.setattr("creaseline.llm.packing.shared_encoder", SizeCheckingEncoder)
    docs = spark.range(100, numPartitions=1).selectExpr(
        "id doc_id", "repeat(' the', 20000) text", "'web' source"
    )
    assert (
        pack_mixture(docs, default_tokenizer_file()).groupBy().sum("length").first()[0]
        == 100 * 20_001
    )
