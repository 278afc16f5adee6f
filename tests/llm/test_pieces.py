from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.corpus import EDGE_CASE_ROWS
from tierhouse.llm.jobs import PIECE_MODEL, piece_digests, read_table
from tierhouse.llm.pieces import decode_pieces, encode_pieces, load_piece_model


@pytest.fixture(scope="module")
def model():
    return load_piece_model(PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_merge_ties(
    model, library
):
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(3000)] + pieces
    texts += [
        "".join(rng.choices("ae t▁\n\0=-.\U00010348漢", k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts += [
        f"{char * count}{suffix}"
        for char in " a=."
        for count in range(70)
        for suffix in ("", "x", "\n")
    ]
    texts += ["<s></s><unk><0x41>", "a" * 100_000, " " * 100_000]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_decode_matches_sentencepiece_on_control_ids_and_invalid_utf8(model, library):
    rng = random.Random(0)
    edge_case_ids = [0, 1, 2, 35, 198, 172, 229, 153, 132, 243, 259, 272, 28705]
    id_sequences = [
        rng.choices(
            rng.choice([edge_case_ids, range(len(library))]), k=rng.randrange(7)
        )
        for _ in range(5000)
    ]
    assert model.decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    ).to_pylist() == list(map(library.decode, id_sequences))


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(model):
    assert model.decode(
        pa.array([None, [None, 272], []], pa.list_(pa.int32()))
    ).to_pylist() == ["", "the", ""]
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(pa.array([[-1]], pa.list_(pa.int32())))


def test_sample_document_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(ids: list[int]) -> tuple:
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = {
        row.doc_id: compute_digests(library.encode(row.text))
        for row in read_table(spark, sample_dir).collect()
    }
    assert {
        row.doc_id: row[1:] for row in piece_digests(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_rows(odd_docs, model, library):
    rows = decode_pieces(encode_pieces(odd_docs, model), model).collect()
    expected = [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [(row.doc_id, row.piece_ids, row.decoded_text) for row in rows] == expected


def test_handles_empty_input(no_docs, model):
    assert decode_pieces(encode_pieces(no_docs, model), model).collect() == []
