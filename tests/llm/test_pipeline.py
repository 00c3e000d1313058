"""Test each pipeline stage's effect on the output, and that the pipeline and queries handle empty tables."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldmetrics.llm import chat, queries
from fieldmetrics.llm.sequence_store import SequenceStore
from fieldmetrics.llm.tables import read_table
from fieldmetrics.llm.tokenizing import tokenizer_path
from fieldmetrics.storage import get_checkpoint_root
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, prose, table, write_tables
from tests.sessions import settings


@pytest.fixture(autouse=True)
def pseudonym_key(spark):
    # Dummy key for tests only.
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: "made-up key"}):
        yield


def test_each_stage_handles_its_injected_cases_and_keeps_clean_documents(
    spark, tmp_path
):
    # The junk text, insults, benchmark item and email address are all synthetic.
    texts = {n: prose(n, 80) for n in range(100)}
    texts |= {n: prose(n, 80).upper().replace(" ", "!! ") for n in range(100, 140)}
    texts |= {n: f"{prose(n, 80)} nincompoop" for n in range(140, 180)}
    texts |= {
        200: None,
        201: prose(-1, 4000),
        202: f"{prose(-1, 4000)} w1",
        203: texts[0],
    }
    texts |= {
        204: f"{prose(204, 70)} {prose(999, 12)}",
        205: f"{prose(205, 80)} pat@mail.example.com",
    }
    docs = [(n, text, "en", None, len(text or "")) for n, text in texts.items()]
    labels = [(n, int(not 100 <= n < 140), int(n >= 140)) for n in range(180) if n % 4]
    tables = {
        "documents": [*docs, docs[1]],
        "labels": labels,
        "benchmark": [(1, prose(999, 12))],
    }
    data_dir = write_tables(tmp_path, tables)

    pieces = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.dtypes == read_table(spark, data_dir, "documents").dtypes
        for output in outputs
    )
    filtered, deduplicated, decontaminated, pseudonymized = (
        sorted(map(tuple, output.collect())) for output in outputs
    )
    assert [row[0] for row in filtered] == sorted([*range(100), 1, *range(201, 206)])
    assert [row[0] for row in deduplicated] == [*range(100), 201, 204, 205]
    assert decontaminated == [row for row in docs if row[0] in (*range(100), 201, 205)]
    assert pseudonymized[:-1] == decontaminated[:-1]
    assert "pat@mail" not in pseudonymized[-1][1] and pseudonymized[-1][4] == len(
        pseudonymized[-1][1]
    )
    assert {(piece.doc_id, piece.store) for piece in pieces} == {
        (row[0], f"{tmp_path}/out/sequences") for row in pseudonymized
    }

    store = SequenceStore(spark, pieces[0].store)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = {
        row[0]: [*tokenizer.encode(row[1], add_special_tokens=False).ids, 1]
        for row in pseudonymized
    }
    assert reassemble_documents(store.read_pieces()) == expected
    assert reassemble_documents(
        store.read_pieces(table(spark, "documents", [(201,)]))
    ) == {201: expected[201]}
    sizes = [row.n_tokens for row in store.read().collect()]
    assert max(sizes) <= queries.SEQUENCE_TOKENS and sum(sizes) == sum(
        map(len, expected.values())
    )
    assert store.certificates().first().n_sequences == len(sizes)


def reassemble_documents(pieces) -> dict[int, list[int]]:
    documents: dict[int, list[int]] = {}
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        documents.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    return documents


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", [0, 1, 2]),
        ("simhash_near_dedup", [1, 2, 10]),
        ("benchmark_decontamination", [4]),
        ("pii_pseudonyms", []),
        ("best_fit_packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name, dropped):
    rows = make_edge_case_documents()
    conflicting_cols = [
        "doc",
        "pseudonyms",
        "keep",
        "n_hit",
        "digest",
        "store",
        "gap",
        "component_id",
        "dotted.name",
    ]
    docs = table(spark, "documents", rows).drop("n_chars")
    docs = docs.withColumns(dict.fromkeys(conflicting_cols, F.lit("clash")))
    data_dir = write_tables(tmp_path, {"benchmark": [(1, "two words")]})
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "best_fit_packing":
        assert_rows_equal(
            result.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        extra_values = tuple(docs.first()[2:])
        assert result.dtypes == docs.dtypes
        assert_rows_equal(
            result,
            [
                row + extra_values
                for index, row in enumerate(rows)
                if index not in dropped
            ],
        )


def test_cli_exits_when_pseudonym_key_is_missing(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: ""}), pytest.raises(
        SystemExit
    ):
        corpus_pipeline.main([write_tables(tmp_path, {}), f"{tmp_path}/out"])
    assert (
        queries.PSEUDONYM_KEY_SETTING in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_query_cleans_up_intermediate_tables_and_preserves_session_conf(
    spark, sample_dir
):
    root = Path(urlparse(get_checkpoint_root(spark)).path)
    tables_before = set(root.glob("table-*"))
    conf_before = spark.conf.getAll
    queries.simhash_components(spark, sample_dir)
    assert (
        len(set(root.glob("table-*")) - tables_before) == 1
        and spark.conf.getAll == conf_before
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.embedding_neighbours,
        queries.stored_tokens,
        queries.language_model_scores,
        queries.page_texts,
        queries.benchmark_contamination,
        queries.simhash_components,
        queries.pseudonymized_documents,
        queries.quality_grades,
        queries.packed_pieces,
        queries.piece_round_trips,
        queries.phrase_collocations,
        queries.document_manifest,
        lambda spark, data_dir: chat.compute_audit_digests(
            chat.expand_conversations(read_table(spark, data_dir, "conversations"))
        ),
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
