"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalized with the model's precompiled character map, recording the source offset of every output byte. The
normalized text is segmented with the model's vocabulary, and piece boundaries are mapped back through those offsets.
The ids match those from the sentencepiece library. Encoding and decoding both run row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from io import BytesIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from forecourt.llm.expressions import text_or_empty, with_struct_fields
from forecourt.llm.normalizer import CharacterMap, Normalizer
from forecourt.llm.tasks import make_row_udf, read_model, configure_for_text

# Protobuf field numbers in the model file, and enum values for the piece type.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_ADD_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_USER_DEFINED, _BYTE = 4, 6
# Protobuf wire types.
_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Tokenize each text in full, adding the token ``ids`` and their UTF-8 byte offsets, ``starts`` and ``ends``.

    No BOS or EOS ids are added, and no sampling is used. Spans are contiguous and end-exclusive. When one character
    produces several pieces, the last gets its span and the others get empty spans. Null or empty text yields no
    pieces, and invalid UTF-8 is first replaced with U+FFFD. Each row is encoded independently, including duplicates.

    With ``decode``, the `decode_pieces` column is added in the same pass, which saves one Python worker per task.
    Models that treat whitespace as a suffix, or whose character map would rewrite their user-defined symbols, are
    rejected.
    """
    configure_for_text(docs.sparkSession)
    model = PieceModel(read_model(model_path))
    text = make_valid_utf8(text_or_empty(text_column)).cast("binary")
    if not decode:
        return with_struct_fields(
            docs, make_row_udf(model.encoder, _ENCODED_SCHEMA, text)
        )

    def make_round_trip() -> Callable[[bytes], tuple]:
        encoder = model.encoder()
        decoder = _make_decoder(model.definition)
        return lambda data: (*(encoded := encoder(data)), decoder(encoded[0]))

    return with_struct_fields(
        docs, make_row_udf(make_round_trip, f"{_ENCODED_SCHEMA}, decoded string", text)
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add the decoded text of each array of ids. Null ids are skipped, and a null array decodes to an empty string."""
    configure_for_text(df.sparkSession)
    return df.withColumn(
        output,
        make_row_udf(
            partial(_make_decoder, read_model(model_path)), "string", col(ids_column)
        ),
    )


def _make_decoder(definition: bytes) -> Callable[[np.ndarray | None], str]:
    processor = SentencePieceProcessor(model_proto=definition)

    def decode(ids: np.ndarray | None) -> str:
        # Arrow converts null ids to NaN.
        non_null_ids = (
            [] if ids is None else ids[~np.isnan(ids)].astype(np.int64).tolist()
        )
        return processor.decode(non_null_ids) if non_null_ids else ""

    return decode


class PieceModel:
    """The parts of a SentencePiece model needed for offset-preserving encoding."""

    def __init__(self, definition: bytes):
        self.definition = definition
        fields = list(_iter_protobuf_fields(definition))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        character_map = (
            CharacterMap(normalizer_spec[_CHARACTER_MAP])
            if normalizer_spec.get(_CHARACTER_MAP)
            else None
        )
        flags = (_ADD_LEADING_SPACE, _SQUEEZE_SPACES, _MARK_SPACES)
        self.normalizer = Normalizer(
            character_map, *(bool(normalizer_spec.get(flag, True)) for flag in flags)
        )
        self.lengths = np.array(
            [1 if p.get(_PIECE_TYPE) == _BYTE else len(p[_PIECE_TEXT]) for p in pieces],
            np.int32,
        )

        apply_character_map = Normalizer(character_map, False, False, False)
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        if trainer_spec.get(_SPACE_AS_SUFFIX_FIELD) or any(
            apply_character_map(symbol)[0] != symbol for symbol in user_symbols
        ):
            raise ValueError(
                "This model puts spaces after words, or shields symbols from its character map"
            )

        # Protobuf merges duplicate message fields, so appending this override disables the built-in normalization.
        override = bytes([_CHARACTER_MAP << 3 | _DELIMITED, 0]) + b"".join(
            bytes([flag << 3 | _VARINT, 0]) for flag in flags
        )
        self.segmenter = (
            definition
            + bytes([_NORMALIZER << 3 | _DELIMITED, len(override)])
            + override
        )

    def encoder(self) -> Callable[[bytes], tuple]:
        """Return a function that encodes UTF-8 text into token ids and their start and end byte offsets."""
        processor = SentencePieceProcessor(model_proto=self.segmenter)
        unk_id = processor.unk_id()

        def encode(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            normalized, source_offsets = self.normalizer(text)
            ids = np.array(processor.encode(normalized), np.int32)
            lengths = self.lengths.take(ids)
            if (ids == unk_id).any():
                # Unknown pieces have no fixed length, so measure the text that each piece covers.
                lengths = [
                    len(piece.encode())
                    for piece in processor.encode_as_pieces(normalized.decode())
                ]
            boundaries = np.concatenate(
                [source_offsets[:1], source_offsets.take(np.cumsum(lengths))]
            )
            return ids, boundaries[:-1], boundaries[1:]

        return encode


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint()
                if wire_type == _DELIMITED
                else {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
            )
