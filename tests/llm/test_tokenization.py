"""Test encoding and decoding against the SentencePiece library."""

import hashlib
import os
import random
import tracemalloc
from dataclasses import replace
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.llm.batches import chunk_by_bytes
from ledgerhound.llm.piece_model import NORMAL, BacktrackingEncoder, PieceModel
from ledgerhound.llm.queries import token_round_trip
from ledgerhound.llm.tokenization import DEFAULT_MODEL, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_rows,
    add_conflicting_columns,
)

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = PieceModel.parse(MODEL_FILE.read_bytes())
ENCODER = BacktrackingEncoder(MODEL)
TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    *(" " * count + "indented" + " " * count for count in range(40)),
    "▁literal ▁▁ marks▁",
    "<s> </s> <unk> <0x41>",
    "if (x) {\r\n\treturn;\r\r\n}",
    "=" * 5_001,
    "".join(random_words(2, 30_000)),
]


def encode_text(text: str, encoder: BacktrackingEncoder = ENCODER) -> list[int]:
    return encoder.encode([text])[0].as_py()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_round_trip_matches_sentencepiece(spark, tmp_path):
    texts = TOKENIZER_EDGE_CASES + [
        row["text"] for row in read_sample_rows("documents", "sf0.001")
    ]
    add_conflicting_columns(
        make_documents_df(spark, texts), "ids", "n_tokens"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in enumerate(
            REFERENCE_TOKENIZER.encode([text or "" for text in texts], add_eos=True)
        )
    ]
    assert sorted(token_round_trip(spark, str(tmp_path)).collect()) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(max_size=3),
            st.integers(0, len(MODEL.pieces) - 1).map(MODEL.pieces.__getitem__),
        )
    )
)
def test_encoding_arbitrary_pieces_and_characters_matches_sentencepiece(parts):
    assert encode_text("".join(parts)) == REFERENCE_TOKENIZER.encode("".join(parts))


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_bpe_merging_with_tied_and_unreachable_pieces(seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab ", repeat=size)
    ]
    pieces = ["a", "b", " ", *rng.sample(multichar_pieces, 60)]
    scores = {piece: float(rng.randint(-6, 0)) for piece in pieces}
    vocabulary = {
        "pieces": tuple(pieces),
        "kinds": (NORMAL,) * len(pieces),
        "scores": tuple(scores.values()),
    }
    encoder = BacktrackingEncoder(replace(MODEL, **vocabulary, dummy_prefix=False))
    for _ in range(20):
        tokens = rng.choices("ab ", k=40)
        while merge_positions := [
            i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in scores
        ]:
            best_position = max(
                merge_positions, key=lambda i: scores[tokens[i] + tokens[i + 1]]
            )
            tokens[best_position] += tokens.pop(best_position + 1)
        assert [
            pieces[piece_id] for piece_id in encode_text("".join(tokens), encoder)
        ] == tokens


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(3)
    id_pools = (
        range(3),
        range(3, 259),
        range(3 + 0x80, 3 + 0xF5),
        range(len(MODEL.pieces)),
        [REFERENCE_TOKENIZER.piece_to_id("▁"), 35],
    )
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(0, 9))]
        for _ in range(3_000)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None]], "ids array<int>"
    )
    decoded = ids_df.select(decode(F.col("ids"), MODEL)).collect()
    assert [text for (text,) in decoded] == [
        *map(REFERENCE_TOKENIZER.decode, id_sequences),
        None,
    ]
    with pytest.raises(Exception, match="32000 is not a piece id"):
        spark.range(1).select(
            decode(F.array((F.col("id") + 32_000).cast("int")), MODEL)
        ).collect()


def test_encode_adds_bos_and_eos_and_handles_empty_input(spark):
    ids = encode(F.col("text"), MODEL, add_bos=True, add_eos=True)
    assert make_documents_df(spark, [None, "a"]).select(ids).collect() == [
        ([1, 2],),
        ([1, *REFERENCE_TOKENIZER.encode("a"), 2],),
    ]
    assert make_documents_df(spark, []).select(ids).collect() == []


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="must be of the merge"):
        PieceModel.parse(b"")


@pytest.mark.parametrize("portion_bytes", [1, 50, 1 << 20])
def test_encodes_adjacent_texts_independently_for_any_chunk_size(portion_bytes):
    texts = [
        None,
        "",
        "  ",
        " ",
        None,
        " the",
        "re ",
        "",
        "重",
        "送",
        *EDGE_CASE_TEXTS,
        None,
    ]
    chunks = [
        chunk.to_pylist() for chunk in chunk_by_bytes(pa.array(texts), portion_bytes)
    ]
    assert all(
        len("".join(filter(None, chunk[1:])).encode()) < portion_bytes
        for chunk in chunks
    )
    encoded = [ids for chunk in chunks for ids in ENCODER.encode(chunk).to_pylist()]
    assert encoded == REFERENCE_TOKENIZER.encode([text or "" for text in texts])


@pytest.mark.parametrize("letters", ["中文", "ab"])
def test_encoder_memory_stays_bounded_for_texts_without_spaces(letters):
    encoder = BacktrackingEncoder(MODEL)
    lines = [letters * count for count in range(200, 400)]
    expected = REFERENCE_TOKENIZER.encode(lines)
    tracemalloc.start()
    try:
        assert all(
            encode_text(line, encoder) == ids for line, ids in zip(lines, expected)
        )
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < sum(map(len, lines))
