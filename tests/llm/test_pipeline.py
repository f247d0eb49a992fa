"""Tests that each pipeline stage removes its target content and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from courtledger.llm import bpe
from courtledger.llm.queries import VOCABULARY_FILE
from courtledger.llm.tables import SCHEMAS
from tests.llm import corpus
from tests.llm.corpus import random_text, records

FILTER_STAGES = corpus_pipeline.STAGES[:-1]
BENCHMARK_ITEM = random_text("item", 30)


def documents(spark, rows):
    full_rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(2)


@pytest.fixture(scope="module")
def texts():
    clean = {n: f"{random_text(n, 150)}\n{random_text(-n - 1, 150)}" for n in range(20)}
    # Deliberately corrupted text, for the classifier to reject.
    spam = {n: "BUY!! NOW!! " * (n + 30) for n in range(20, 40)}
    injected = {
        40: clean[0],
        41: f"{random_text(1, 150)}\n{random_text(41, 150)}",
        42: f"new {random_text(2, 150)}\n{random_text(-3, 150)} words",
        43: f"{random_text(43, 150)} {BENCHMARK_ITEM}\n{random_text(-44, 150)}",
        44: f"{random_text(44, 400)} {BENCHMARK_ITEM}\n{random_text(-45, 400)}",
        # A near duplicate that line dedup reduces to its edited half.
        45: f"{random_text(4, 150)}\nedited {random_text(-5, 150)}",
    }
    return clean | spam | injected


@pytest.fixture(scope="module")
def dataset(spark, texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    # These empty texts are labelled low quality and get dropped. The empty texts in the
    # edge-case rows are labelled high quality and are kept.
    empty_texts = {50 + n: "" for n in range(10)}
    labels = [(n, int(n < 20), 0) for n in (*range(40), *empty_texts)]
    documents(spark, (texts | empty_texts).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus.numbered(spark, [BENCHMARK_ITEM], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_injected_cases_and_keeps_clean_documents(spark, texts, dataset):
    encoded_df = corpus_pipeline.run(spark, dataset)
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    rows = records(bpe.decode(encoded_df, vocabulary))
    expected = {n: texts[n] for n in range(20)}
    expected |= {41: random_text(41, 150), 44: texts[44].replace(BENCHMARK_ITEM, "")}
    assert {row["doc_id"]: row["decoded"].decode() for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_edge_case_rows(spark, texts, dataset, name, stage):
    long_text = "\n".join(random_text(seed, 150) for seed in range(100, 400))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, texts[3]),
        (3, texts[3]),
        (4, long_text),
        (None, texts[5]),
    ]
    docs_df = documents(spark, edge_cases)
    input_df = corpus.with_colliding_columns(docs_df, "kept", "score", "n_hit")
    rows = records(stage(spark, input_df, dataset), "doc_id")
    expected = records(
        docs_df.distinct() if name == "jaccard_join" else docs_df, "doc_id"
    )
    if name == "bpe":
        assert [bool(row["n_tokens"]) for row in rows] == [
            bool(text) for _, text in edge_cases
        ]
    else:
        assert rows == expected


def test_keeps_unrelated_text_that_shares_id_with_near_duplicate(spark, texts, dataset):
    docs_df = documents(spark, [(4, texts[4]), (45, random_text("unrelated", 150))])
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, dataset)
    assert records(deduplicated_df, "doc_id") == records(docs_df, "doc_id")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input(spark, dataset, name, stage):
    empty_df = documents(spark, [])
    result_df = stage(spark, empty_df, dataset)
    assert records(result_df) == []
    assert (name, stage) not in FILTER_STAGES or result_df.dtypes == empty_df.dtypes
