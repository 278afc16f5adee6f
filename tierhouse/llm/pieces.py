"""SentencePiece encoding, using dynamic programming over prefixes, and decoding.

A sequence of pieces is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is
the BPE of its own text. Each prefix therefore has a unique last piece: of the pieces ending there, the only
one compatible with the last piece of the preceding prefix. An automaton finds the pieces that end at each
character, the prefix table stores the compatible one, and backtracking recovers the token ids.

The sentencepiece library is only used to load the model file. No shuffle is required.
"""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.llm.arrays import (
    SPACE,
    to_list_array,
    lengths_to_offsets,
    concat_utf8_bytes,
)
from tierhouse.llm.columns import valid_utf8_text, with_struct_fields
from tierhouse.llm.runtime import sliced_udf, iter_slices

SPACE_MARK = "▁"
# Each distinct word is encoded once per slice, so larger slices are more efficient.
ENCODE_BATCH_BYTES = 8 * 1024**2
MAX_CACHED_PAIRS = 300_000
# Sentinel bytes that never occur in UTF-8. CONTROL marks a control id, which emits no text but ends a byte sequence.
INVALID, CONTROL = b"\xfe", b"\xff"
# Python escapes each undecodable byte as a lone surrogate; SentencePiece emits a replacement character for each.
REPLACE_ESCAPES = dict.fromkeys(range(0xDC80, 0xDCFF), "\ufffd") | {0xDCFF: None}


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and no input normalization.

    Pieces are stored with plain spaces in place of ``SPACE_MARK``.
    """

    def __init__(self, path: str | Path) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]).replace(CONTROL, INVALID))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode() or CONTROL)
            else:
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                surfaces.append(piece.encode())
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.prints = np.array([surface != CONTROL for surface in surfaces])
        self.starts_word = np.zeros(len(processor), bool)
        self.starts_word[
            [piece_id for piece, piece_id in self.ids.items() if piece[0] == " "]
        ] = True
        # Automaton states are piece prefixes. Each maps to the pieces that are its suffixes, longest first.
        states = {
            piece[:length] for piece in self.ids for length in range(len(piece) + 1)
        }
        self.matches = {
            state: [state[i:] for i in range(len(state) - 1) if state[i:] in self.ids]
            for state in states
        }
        self.compatible = _PairCompatibilityCache(self.scores)

        probe = "  Ｆull-width ﬁt,\tunfathomable  é \U00010348 "
        is_supported = len(self.byte_ids) == 256 and not any(
            " " in piece.lstrip(" ") for piece in self.ids
        )
        if not is_supported or self.encode(pa.array([probe]))[
            0
        ].as_py() != processor.encode(probe):
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback and without normalization"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        text_bytes, text_offsets = concat_utf8_bytes(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        is_space = np.frombuffer(text_bytes, np.uint8) == SPACE
        # Pieces contain only leading spaces, so words can be encoded independently.
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(text_bytes)
        )
        words = words.dictionary_encode()
        word_offsets = np.searchsorted(boundaries, text_offsets)

        sort_order = pc.sort_indices(words.dictionary).to_numpy()
        encoded = self._encode_words(
            ["", *words.dictionary.take(sort_order).to_pylist()]
        )
        word_indices = (np.argsort(sort_order).astype(np.int32) + 1)[
            words.indices.to_numpy()
        ]
        # An empty text has no ids, not even one for the space prepended to every text.
        word_indices[word_offsets[:-1][np.diff(text_offsets) == 1]] = 0
        ids_by_word = encoded.take(word_indices)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[word_offsets]
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode sorted words, reusing the table entries for the prefix shared with the previous word."""
        matches = self.matches
        compatible = self.compatible
        vocab = self.ids
        states, last_pieces, prev_word = [""], [""], ""
        reversed_ids, offsets = [], [0]
        for word in reversed(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
            for next_char in word[prefix_length:]:
                state = states[-1] + next_char
                while state not in matches:
                    state = state[1:]
                for piece in matches[state]:
                    if compatible[last_pieces[-len(piece)], piece]:
                        break
                else:
                    piece = next_char
                states.append(state)
                last_pieces.append(piece)
            end, prev_word = len(word), word
            while end:
                piece = last_pieces[end]
                end -= len(piece)
                if piece in vocab:
                    reversed_ids.append(vocab[piece])
                else:
                    reversed_ids += [
                        self.byte_ids[byte] for byte in reversed(piece.encode())
                    ]
            offsets.append(len(reversed_ids))
        return to_list_array(
            np.array(reversed_ids, np.int32)[::-1],
            len(reversed_ids) - np.array(offsets)[::-1],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        values = pc.list_flatten(id_lists)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = values.drop_null().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError("an id is not in the vocabulary")
        texts = pc.binary_join(
            to_list_array(self.surfaces.take(ids), offsets),
            pa.scalar(b"", pa.large_binary()),
        )
        printable = np.flatnonzero(self.prints[ids])
        has_prefix_space = np.append(self.starts_word[ids[printable]], False)[
            np.searchsorted(printable, offsets[:-1])
        ]
        return pa.array(
            map(_decode_utf8_lossy, texts.to_pylist(), has_prefix_space.tolist()),
            pa.string(),
        )


class _PairCompatibilityCache(dict):
    """Bounded cache of whether applying BPE to two concatenated pieces yields those same two pieces."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        symbols, scores = list("".join(pair)), self.scores
        # Apply the highest-scoring merge first, breaking ties by leftmost position.
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merges)[1]
            symbols[i] += symbols.pop(i + 1)
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_compatible = symbols == [piece for piece in pair if piece]
        return is_compatible


def _decode_utf8_lossy(data: bytes, skipped: int) -> str:
    try:
        return data.decode()[skipped:]
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(REPLACE_ESCAPES)[
            skipped:
        ]


def load_piece_model(filename: str, model_dir: str | Path | None = None) -> PieceModel:
    """Load a model file from ``model_dir`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    return PieceModel(Path(model_dir or os.environ["TOKENIZER_DIR"], filename))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids``, matching the sentencepiece library's output without BOS or EOS ids.

    A null or empty text has no ids. Merges with equal scores are applied leftmost first.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    encode_udf = sliced_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.encode(texts),
        "array<int>",
        ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("piece_ids", encode_udf(valid_utf8_text()))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded_text`` column.

    Null ids are skipped, a null or empty list yields an empty string, and an out-of-vocabulary id raises an error.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = sliced_udf(
        df.sparkSession, lambda id_lists: model_bc.value.decode(id_lists), "string"
    )
    return df.withColumn("decoded_text", decode_udf(col("piece_ids")))


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces`, using one Python worker per task instead of two."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model_bc.value.encode(texts)
        decoded = pa.concat_arrays(
            [model_bc.value.decode(ids[row_slice]) for row_slice in iter_slices(ids)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["piece_ids", "decoded_text"])

    return_type = "struct<piece_ids: array<int>, decoded_text: string>"
    return with_struct_fields(
        docs,
        sliced_udf(
            docs.sparkSession, encode_and_decode, return_type, ENCODE_BATCH_BYTES
        )(valid_utf8_text()),
    )
