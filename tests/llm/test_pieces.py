import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from forecourt.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


def with_normalization_rules(model_proto, rule_name, **normalizer_options):
    """Return the serialized model with a built-in SentencePiece normalization rule and the same vocabulary."""
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule_name, **normalizer_options
    ).serialized_normalizer_spec()
    size = len(normalizer_spec)
    return (
        model_proto
        + bytes([3 << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
        + normalizer_spec
    )


@pytest.mark.parametrize(
    ("rule_name", "prefix", "squeeze"),
    [
        (None, True, False),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", False, True),
        ("nfkc", True, False),
    ],
)
def test_token_ids_and_spans_match_sentencepiece(
    model_path, rule_name, prefix, squeeze
):
    model_proto = Path(model_path).read_bytes()
    if rule_name:
        normalizer_options = {
            "add_dummy_prefix": prefix,
            "escape_whitespaces": True,
            "remove_extra_whitespaces": squeeze,
        }
        model_proto = with_normalization_rules(
            model_proto, rule_name, **normalizer_options
        )
    encode = PieceModel(model_proto).encoder()
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(4)
    fragments = [
        *"aeT   \t\n\x01\x00▁éﬁ①Ａ㍿ｶﾞ😀漢\u0301\u0323\u0302¨\u3000\u200b\u1100\u1161\u11a8",
        "the ",
        "ing",
    ]
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14))).encode()
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in reference_tokenizer.encode_as_proto(text).pieces
        ]
        assert list(zip(*(array.tolist() for array in encode(text)))) == expected, text


def test_edge_case_rows_round_trip_and_spans_reconstruct_text(spark, model_path):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "decoded", "result"
    )
    decoded_df = decode_pieces(encode_pieces(docs_df, model_path), model_path)
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    rows = decoded_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        text = (row.text or "").encode()
        assert row.ids == reference_tokenizer.encode(text)
        assert row.decoded == (reference_tokenizer.decode(row.ids) or "")
        assert (
            b"".join(text[start:end] for start, end in zip(row.starts, row.ends))
            == text
        )
    assert_extra_columns_preserved(decoded_df, "result")


def test_handles_null_ids_and_empty_input(spark, model_path):
    hello_ids = SentencePieceProcessor(model_file=model_path).encode("Hello")
    ids_df = make_df(
        spark, "n int, ids array<int>", [(1, None), (2, []), (3, [None, *hello_ids])]
    )
    assert collect_sorted_tuples(
        decode_pieces(ids_df, model_path).select("n", "decoded")
    ) == [(1, ""), (2, ""), (3, "Hello")]
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_rejects_model_that_treats_whitespace_as_suffix(model_path):
    suffix_setting = bytes([2 << 3 | 2, 3, 0xC0, 0x01, 1])
    with pytest.raises(ValueError, match="spaces after words"):
        PieceModel(Path(model_path).read_bytes() + suffix_setting)
