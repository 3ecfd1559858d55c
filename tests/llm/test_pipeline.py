"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES, drop_near_duplicates, mix, run
from gatehouse.llm.queries import PSEUDONYM_KEY_CONF
from gatehouse.llm.tables import SCHEMAS
from gatehouse.session import session_settings
from gatehouse.sources.storage import stage
from gatehouse.sources.tables import table_path
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import text, with_conflicting_columns, extract_words

CARD_NUMBER = "4111111111111111"
TEXTS = {
    doc_id: text(doc_id, 60) + " rotten" * 3 * (doc_id % 4 == 0)
    for doc_id in range(100)
}
TEXTS |= {
    100: text(100, 60) + " rotten rotten",
    101: TEXTS[1],
    102: TEXTS[2] + " appended",
    103: f"{text(103, 40)} {text(900, 20)}",
    104: f"{text(104, 40)} {CARD_NUMBER}",
    105: None,
    106: "",
    107: text(107, 50_000),
    # Kept because the toxicity filter drops its near-duplicate before deduplication.
    108: text(4, 60),
}
DOCUMENTS = [
    (doc_id, doc_text, None, ["a", "b", None][doc_id % 3], None)
    for doc_id, doc_text in TEXTS.items()
]


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "documents": DOCUMENTS,
        "labels": [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(100)],
        "benchmark": [(1, text(900, 20))],
    }
    for name, rows in tables.items():
        create_df(spark, SCHEMAS[name], rows).write.parquet(
            table_path(str(tmp_path), name)
        )
    with session_settings(spark, {PSEUDONYM_KEY_CONF: "made-up key"}):
        yield str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = create_df(
        spark,
        SCHEMAS["documents"],
        [*DOCUMENTS, DOCUMENTS[3], (None, "no id", None, None, None)],
    )
    dropped_ids_by_stage = {}
    for name, transform in STAGES[:-1]:
        result_df = stage(
            transform(
                spark,
                with_conflicting_columns(
                    docs_df, "score", "kept", "size", "n_replaced"
                ),
                folder,
            )
        )
        assert result_df.columns == COLUMNS
        dropped_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
            )
        ]
        docs_df = result_df
    assert dropped_ids_by_stage == {
        "toxicity": list(range(0, 101, 4)),
        "near_duplicates": [3, 101, 102],
        "decontamination": [103],
        "pseudonyms": [],
    }
    retained_texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert [
        doc_id
        for doc_id, doc_text in retained_texts.items()
        if doc_text != TEXTS.get(doc_id, "no id")
    ] == [104]

    mixed_rows = collect_sorted_rows(
        mix(spark, with_conflicting_columns(docs_df, "size", "taken", "slot"), folder),
        "doc_id",
        "text",
        "n_chars",
    )
    assert all(
        retained_texts[doc_id].startswith(doc_text) and len(doc_text) == n_chars
        for doc_id, doc_text, n_chars in mixed_rows
    )
    total_words = sum(
        len(extract_words(doc_text)) for doc_text in retained_texts.values()
    )
    assert sum(
        len(extract_words(doc_text)) for _, doc_text, _ in mixed_rows
    ) == pytest.approx(1.5 * total_words, abs=2)
    assert set(retained_texts) - {doc_id for doc_id, _, _ in mixed_rows} == {105, 106}


def test_deduplication_keeps_distinct_texts_with_same_id(spark):
    rows = [(1, text(1, 30)), (1, text(1, 30)), (1, text(2, 30)), (2, text(2, 30))]
    docs_df = create_df(
        spark, SCHEMAS["documents"], [(*row, None, None, None) for row in rows]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(spark, docs_df, ""), "doc_id", "text"
    ) == sorted(rows[1:3])


def test_run_resumes_after_last_completed_stage_and_removes_own_intermediate_tables(
    spark, folder, output_dir, monkeypatch
):
    input_counts = []

    def drop_first_document(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        assert len(input_counts) != 3, "stopped"
        return docs_df.filter(docs_df["doc_id"] > len(DOCUMENTS) - input_counts[-1])

    def list_checkpointed_stages() -> list[str]:
        return sorted(table.name[0] for table in Path(output_dir).glob("?-*"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_document) for name in "abcd"]
    )
    with pytest.raises(AssertionError, match="stopped"):
        run(spark, folder, output_dir)
    assert list_checkpointed_stages() == ["b"]
    assert (
        run(spark, folder, output_dir).count()
        == run(spark, folder, output_dir).count()
        == len(DOCUMENTS) - 4
    )
    assert [len(DOCUMENTS) - count for count in input_counts] == [
        0,
        1,
        2,
        2,
        3,
    ] and list_checkpointed_stages() == ["b", "d"]

    create_df(spark, SCHEMAS["documents"], []).write.mode("overwrite").parquet(
        table_path(folder, "documents")
    )
    assert run(spark, folder, output_dir).isEmpty()


def test_empty_corpus_returns_no_rows(spark, folder):
    create_df(spark, SCHEMAS["documents"], []).write.mode("overwrite").parquet(
        table_path(folder, "documents")
    )
    assert collect_sorted_rows(run(spark, folder)) == []
