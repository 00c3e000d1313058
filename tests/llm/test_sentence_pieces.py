"""Test PrefixTable against a reference BPE implementation, and Spark encoding against SentencePiece."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldmetrics.llm import queries, tokenizing
from fieldmetrics.llm.prefix_table import PrefixTable
from fieldmetrics.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from fieldmetrics.llm.tokenizing import tokenizer_path
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.corpus import make_edge_case_documents, read_stored_rows, table


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file, add_bos=True, add_eos=True)


def reference_bpe_encode(text: str, pieces: dict[str, tuple[int, float]]) -> list[int]:
    symbols = list(text)
    while merges := [
        (-pieces[left + right][1], index)
        for index, (left, right) in enumerate(itertools.pairwise(symbols))
        if left + right in pieces
    ]:
        index = min(merges)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [
        n
        for symbol in symbols
        for n in ([pieces[symbol][0]] if symbol in pieces else symbol.encode())
    ]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_prefix_table_matches_reference_bpe_for_random_scores():
    """Cover tied scores, pieces that outscore their parts, unreachable pieces and out-of-vocabulary characters."""
    rng = random.Random(0)
    for _ in range(300):
        texts = {
            "".join(rng.choices("abé", k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 50))
        }
        pieces = {
            text: (256 + n, float(rng.randrange(5)))
            for n, text in enumerate(sorted(texts))
        }
        encoder = PrefixTable(pieces, range(256))
        for _ in range(30):
            text = "".join(rng.choices("abé?", [9, 6, 4, 1], k=rng.randrange(25)))
            assert encoder.encode(text) == reference_bpe_encode(text, pieces), (
                text,
                pieces,
            )


def test_token_ids_match_sentencepiece_for_random_pieces_and_whitespace(
    model_file, library, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_SEGMENTS", 500)
    rng = random.Random(1)
    pieces = [library.id_to_piece(n) for n in range(library.vocab_size())]
    extras = [
        " ",
        "  ",
        " " * 15,
        "\n",
        "\t",
        "\x00",
        "<s>",
        "</s>",
        "\U0001f9ec",
        "�",
        "====",
        "aaaa",
    ]
    texts = [" " * n + "x" for n in range(70)] + pieces
    sources = [pieces, pieces[:900], extras]
    texts += [
        "".join(rng.choice(rng.choice(sources)) for _ in range(12)) for _ in pieces
    ]
    model = SentencePieceModel(model_file)
    for start in range(0, len(texts), 8000):
        batch = texts[start : start + 8000]
        offsets, ids = model.encode(pa.array(batch))
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == library.encode(batch, num_threads=1)


def test_round_trip_query_matches_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids_to_bytes(ids), library.decode(ids).encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.piece_round_trips(spark, sample_dir), expected)


def test_edge_case_documents_round_trip_without_shuffle(spark, model_file, library):
    rows = make_edge_case_documents()
    model = SentencePieceModel(model_file)
    encoded_df = encode_documents(table(spark, "documents", rows), model)
    ids = {text: library.encode(text or "") for _, text in rows}
    assert_rows_equal(
        encoded_df,
        [(doc_id, len(ids[text]), ids_to_bytes(ids[text])) for doc_id, text in rows],
    )
    assert_rows_equal(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert "Exchange" not in get_executed_plan(
        encode_documents(spark.sql("SELECT 1 doc_id, 'a' text"), model)
    )


def test_handles_invalid_utf8_nulls_and_empty_input(spark, model_file):
    model = SentencePieceModel(model_file)
    # Synthetic input with deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        encode_documents(invalid_df, model, decode_again=True).first().decoded == "a�b"
    )
    no_bos_eos_df = encode_documents(
        table(spark, "documents", [(1, None)]), model, add_ends=False, decode_again=True
    )
    assert_rows_equal(no_bos_eos_df, [(1, 0, b"", "")])
    assert_rows_equal(
        decode_documents(spark.sql("SELECT 1 doc_id, binary(NULL) ids"), model),
        [(1, "")],
    )
    assert encode_documents(table(spark, "documents", []), model).isEmpty()


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Append a synthetic trainer spec that overrides the model type to unigram.
    with open(model_file, "rb") as source:
        (tmp_path / "unigram.model").write_bytes(source.read() + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="BPE"):
        SentencePieceModel(str(tmp_path / "unigram.model"))
