"""Test encoding against the tokenizers library on unsegmented text, and token file round trips."""

import io
import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fieldmetrics.llm import queries, tokenizing
from fieldmetrics.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from fieldmetrics.llm.token_store import TokenStore
from fieldmetrics.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    table,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　aZé7.,!'<|Σ̸́中\U0001f525",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ],
]


@cache
def both_encoders(path: str) -> tuple[DocumentEncoder, Tokenizer]:
    return DocumentEncoder(path, end_id=2), Tokenizer.from_file(path)


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    _, tokenizer = both_encoders(path or tokenizer_path("byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_encoding_matches_reference(path: str, texts: list[str | None]) -> None:
    offsets, ids = both_encoders(path)[0].encode(
        pa.array(["before", *texts], pa.string())[1:]
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, path) for text in texts
    ]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=20,
        max_size=20,
    )
)
@example(texts=EDGE_CASE_TEXTS)
@example(texts=[None])
def test_segmentation_preserves_token_ids(vocabulary, texts):
    assert_encoding_matches_reference(tokenizer_path(vocabulary), texts)


def test_segment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_SEGMENTS", 100)
    for seed in range(3):
        assert_encoding_matches_reference(
            tokenizer_path("byte_bpe_50k.json"), [prose(seed, 300)]
        )


def test_unrecognized_tokenizer_skips_segmentation(tmp_path):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "start"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert_encoding_matches_reference(
        str(tmp_path / "other.json"), ["one two, three", ""]
    )


class ByteCountingFile(io.BytesIO):
    """In-memory file that tracks the number of bytes read."""

    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += size
        return super().read(size)


@pytest.fixture
def token_file() -> tuple[bytes, list[np.ndarray]]:
    rng = np.random.default_rng(0)
    documents = [
        rng.integers(1 << 20, size=size, dtype="<u4")
        for size in [1, 99, 100, 0, 1000, *[37] * 300]
    ]
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, "<u4", frame_tokens=100)
    for doc_id, ids in enumerate(documents):
        writer.append(np.array([doc_id]), np.array([len(ids)]), ids)
    writer.finish()
    return stream.getvalue(), documents


def test_document_lookup_reads_only_required_frames(token_file):
    content, documents = token_file
    reader = TokenFileReader(stream := ByteCountingFile(content))
    stream.bytes_read = 0
    assert reader.document(200).tolist() == documents[200].tolist()
    assert stream.bytes_read < 2 * 450 < len(content) / 20
    assert [reader.document(index).tolist() for index in reader.doc_ids] == [
        ids.tolist() for ids in documents
    ]


def test_standard_zstd_reader_returns_raw_token_ids(token_file):
    content, documents = token_file
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert decompressed == np.concatenate(documents).tobytes()


def test_corruption_is_detected_and_other_frames_remain_readable(token_file):
    content, documents = token_file
    # Deliberately corrupt the first frame by flipping one bit.
    corrupted = bytearray(content)
    corrupted[50] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert reader.document(4).tolist() == documents[4].tolist()
    with pytest.raises(CorruptFileError, match="frame 0"):
        reader.document(1)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            TokenFileReader(io.BytesIO(truncated))


def test_stored_tokens_query_returns_all_documents_in_order(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    encoded = [np.array(reference_token_ids(text), "<u4") for text in texts]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(ids, offsets, map(len, encoded), map(zlib.crc32, encoded))
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected)


def test_token_store_supports_full_and_filtered_reads_of_edge_cases(spark, tmp_path):
    store_dir = tmp_path / "a store 100%"
    docs_df = table(spark, "documents", [*make_edge_case_documents(), (-5, "first")])
    encoder = DocumentEncoder(tokenizer_path("byte_bpe_50k.json"), end_id=2)
    store = TokenStore.write(
        docs_df, str(store_dir), encoder, frame_tokens=64, file_tokens=20
    )
    rows = sorted(
        (
            row
            for row in docs_df.select("doc_id", "text").collect()
            if row[0] is not None
        ),
        key=lambda row: row[0],
    )
    encoded = [np.array(reference_token_ids(text), "<u4") for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, encoded)
    ]

    # Simulate a partial file left by a task attempt on a lost executor.
    (store_dir / "tokens" / "000000-0000-unfinished.zst").write_bytes(b"half a file")
    assert store.files().count() > 2
    assert_rows_equal(TokenStore(spark, str(store_dir)).read(), expected)
    requested_ids_df = spark.createDataFrame(
        [(10,), (3,), (3,), (404,)], "doc_id bigint"
    )
    assert_rows_equal(
        store.read(requested_ids_df), [row for row in expected if row[0] in (3, 10)]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs_df, str(store_dir), encoder)
