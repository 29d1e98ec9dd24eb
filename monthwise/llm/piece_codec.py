"""Encoding and decoding with a SentencePiece BPE model, matching the output of the SentencePiece library."""

from __future__ import annotations

import codecs
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from monthwise.llm.arrays import (
    flatten,
    to_list_array,
    to_python_list,
    pack_binary,
    offsets_to_row_indices,
    unpack_binary,
)
from monthwise.llm.backtracking import BacktrackingEncoder
from monthwise.llm.tasks import Batches, map_batches, text_bytes
from monthwise.llm.words import UnitCache
from monthwise.operators.tables import spread

PieceType = ModelProto.SentencePiece

ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, text string"

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_DECODE_ERROR_HANDLER = "monthwise-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def read_model(path: str) -> ModelProto:
    """Read and parse a SentencePiece model file."""
    return ModelProto.FromString(Path(path).read_bytes())


def piece_bytes(piece: PieceType) -> bytes:
    """Return the bytes that a normal or byte piece represents."""
    return (
        bytes.fromhex(piece.piece[3:5])
        if piece.type == PieceType.BYTE
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )


def encode_documents(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full `text` and return `doc_id` and the token `ids`, without BOS or EOS tokens.

    A null or empty text gives an empty array. Each input row gives one output row regardless of its `doc_id`, and
    other columns are ignored. Tied merges are applied leftmost first. Time and memory are linear in the text length.
    """
    codec_bc = docs_df.sparkSession.sparkContext.broadcast(
        PieceCodec(read_model(model_path))
    )

    def encode_batch(batch: pa.RecordBatch) -> Batches:
        yield [batch["doc_id"], to_list_array(*codec_bc.value.encode(batch["text"]))]

    return map_batches(_prepare_texts(docs_df), encode_batch, ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`. Null `ids` give an empty text; out-of-range IDs raise an error."""
    codec_bc = encoded_df.sparkSession.sparkContext.broadcast(
        PieceCodec(read_model(model_path))
    )

    def decode_batch(batch: pa.RecordBatch) -> Batches:
        yield [
            batch["doc_id"],
            batch["ids"],
            codec_bc.value.decode(*flatten(batch["ids"])),
        ]

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(ids_df, decode_batch, DECODED_SCHEMA)


def round_trip(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Encode and then decode each document.

    Equivalent to chaining `encode_documents` and `decode_documents`, but uses one Python worker per task, not two.
    """
    codec_bc = docs_df.sparkSession.sparkContext.broadcast(
        PieceCodec(read_model(model_path))
    )

    def encode_and_decode(batch: pa.RecordBatch) -> Batches:
        encoded = codec_bc.value.encode(batch["text"])
        yield [
            batch["doc_id"],
            to_list_array(*encoded),
            codec_bc.value.decode(*encoded),
        ]

    return map_batches(_prepare_texts(docs_df), encode_and_decode, DECODED_SCHEMA)


class PieceCodec:
    """Encoder and decoder for a SentencePiece model. Broadcast it so that each worker builds its encoder only once."""

    def __init__(self, model: ModelProto) -> None:
        _validate_model(model)
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._kinds = np.array([piece.type for piece in model.pieces])
        special = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: model.trainer_spec.unk_surface.encode(),
        }
        surfaces = [
            special[piece.type] if piece.type in special else piece_bytes(piece)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())

        self._scores = {}
        self._packed_ids = {}
        self._byte_ids = np.zeros(256, np.int32)
        # Two bytes that are not adjacent in any piece never merge, so it is safe to split a text between them.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece_id, (piece, surface) in enumerate(
            zip(model.pieces, surfaces, strict=True)
        ):
            if piece.type == PieceType.BYTE:
                self._byte_ids[surface[0]] = piece_id
            elif piece.type == PieceType.NORMAL:
                self._scores[surface.decode()] = piece.score
                self._packed_ids[surface.decode()] = struct.pack("=i", piece_id)
                self._may_cut[list(surface[:-1]), list(surface[1:])] = False

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts` and return the concatenated token IDs and per-text offsets."""
        normalized = [
            text.decode(errors=_DECODE_ERROR_HANDLER).replace(SPACE_MARK, " ")
            for text in to_python_list(texts)
        ]
        data, offsets = unpack_binary(
            pa.array([text and self._prefix + text for text in normalized], pa.string())
        )
        return self._cache.encode(data, offsets, self._may_cut[data[:-1], data[1:]])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token IDs to text."""
        data, piece_offsets = unpack_binary(self._surfaces.take(ids))
        texts = [
            text.decode(errors=_DECODE_ERROR_HANDLER)
            for text in to_python_list(pack_binary(data, piece_offsets[offsets]))
        ]
        piece_types = self._kinds[ids]
        starts = offsets[:-1].copy()
        if (piece_types == PieceType.CONTROL).any():
            # Control pieces produce no text, but the bytes on either side must not combine into one character.
            for row in np.unique(
                offsets_to_row_indices(offsets)[piece_types == PieceType.CONTROL]
            ):
                is_control = (
                    piece_types[offsets[row] : offsets[row + 1]] == PieceType.CONTROL
                )
                splits = piece_offsets[
                    [
                        offsets[row],
                        *offsets[row] + np.flatnonzero(is_control),
                        offsets[row + 1],
                    ]
                ]
                texts[row] = "".join(
                    part.decode(errors=_DECODE_ERROR_HANDLER)
                    for part in to_python_list(pack_binary(data, splits))
                )
                starts[row] += is_control.argmin()
        return [
            (
                text.removeprefix(self._prefix)
                if text and piece_types[start] == PieceType.NORMAL
                else text
            )
            for text, start in zip(texts, starts, strict=True)
        ]

    @cached_property
    def _cache(self) -> UnitCache:
        split = BacktrackingEncoder(self._scores).split
        get_packed_id = self._packed_ids.get

        def encode_unit(unit: bytes) -> bytes:
            return b"".join(
                [
                    get_packed_id(piece) or self._spell_in_bytes(piece)
                    for piece in split(unit.decode())
                ]
            )

        return UnitCache(lambda units: list(map(encode_unit, units)))

    def _spell_in_bytes(self, character: str) -> bytes:
        return self._byte_ids[list(character.encode())].tobytes()


def _prepare_texts(docs_df: DataFrame) -> DataFrame:
    return spread(docs_df.select(F.col("doc_id").cast("long"), text_bytes()))


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "be of the merge type": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "leave characters as they are": not (
            normalizer.precompiled_charsmap
            or model.denormalizer_spec.precompiled_charsmap
        ),
        "keep and mark every space": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "put spaces before words": not trainer.treat_whitespace_as_suffix,
        "have no user-defined or unused pieces": not {
            PieceType.USER_DEFINED,
            PieceType.UNUSED,
        }
        & {p.type for p in model.pieces},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
