import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm.queries import N_SHARDS, SCHEDULES
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df

BENCHMARK_TEXT = generate_text(30, seed=777)
CLEAN_DOCS = [
    (i, generate_text(100, seed=50 + i), "en", ("web", "news")[i % 2])
    for i in range(40)
]
NON_ENGLISH_DOC = (100, generate_text(100, 0, "κα λη μέ ρα σου το"), None, "web")
NEAR_DUPLICATE_DOC = (101, replace_words(CLEAN_DOCS[0][1], [50]), "en", "news")
CONTAMINATED_DOC = (102, f"{generate_text(100, seed=5)}\n{BENCHMARK_TEXT}", "en", "web")


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_TEXT)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_filters_previous_stage_output(spark, data_dir):
    docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            NON_ENGLISH_DOC,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            *make_edge_case_rows(),
        ],
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = sorted(
            -1 if doc_id is None else doc_id for (doc_id,) in docs[["doc_id"]].collect()
        )

    clean_ids = [-1, *range(40)]
    assert ids_by_stage["language_id"] == [*clean_ids, 101, 102, 9005, 9007, 9007, 9007]
    assert ids_by_stage["jaccard_join"] == [*clean_ids, 102, 9005, 9007, 9007]
    assert ids_by_stage["decontamination"] == [*clean_ids, 9005, 9007, 9007]
    # The single long book dominates the corpus, so both other sources are upsampled 2x.
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["resharding"]
        == sorted([*clean_ids, 9007, 9007] * 2 + [9005])
    )


def test_curriculum_is_preserved_globally_and_per_shard(spark, data_dir):
    sources = ["a"] * 2500 + ["b"] * 1000 + ["c"] * 500
    rows = [
        (i, generate_text(20, seed=1000 + i), "en", source)
        for i, source in enumerate(sources)
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir).toPandas().sort_values("position")

    progress = (np.arange(400) + 0.5).reshape(4, 100) / 400
    demand = np.array(
        [np.interp(progress, [0, 0.5, 1], weights).sum(axis=1) for weights in SCHEDULES]
    ).T
    boundaries = demand.sum(axis=1).cumsum()[:-1] / demand.sum()

    def compute_proportions(sources) -> np.ndarray:
        quarters = np.split(sources.to_numpy(), (boundaries * len(sources)).astype(int))
        return np.array(
            [[np.mean(quarter == source) for source in "abc"] for quarter in quarters]
        )

    expected = demand / demand.sum(axis=1, keepdims=True)
    assert (
        list(result.position) == list(range(6000))
        and result.shard.nunique() == N_SHARDS
    )
    assert compute_proportions(result.source) == pytest.approx(expected, abs=0.005)
    for _, shard in result.groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert compute_proportions(shard.source) == pytest.approx(expected, abs=0.2)


def test_empty_corpus_produces_empty_output(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    shards = corpus_pipeline.run(spark, data_dir)
    assert shards.columns[-2:] == ["shard", "slot"] and shards.isEmpty()
