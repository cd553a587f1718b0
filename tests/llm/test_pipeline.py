import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import count_ids
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus
from tillbook.storage.folders import materialize

pytestmark = pytest.mark.filterwarnings("ignore:a target is missed")


@pytest.fixture(scope="module", autouse=True)
def models_trained_once(spark, corpus):
    with pytest.MonkeyPatch.context() as patch:
        for name in ("corpus_toxicity_model", "corpus_domain_classifier"):
            model = getattr(queries, name)(spark, corpus)
            patch.setattr(queries, name, lambda *_, model=model: model)
        yield


def collect_stage_outputs(spark, docs, corpus) -> list:
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus), name))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs]


def test_stages_filter_deduplicate_mix_and_encode(spark, corpus):
    raw, non_toxic, deduplicated, mixed, encoded = collect_stage_outputs(
        spark, read_corpus(spark, corpus), corpus
    )

    is_kept = F.col("doc_id").isin(*count_ids(non_toxic))
    labels = read_corpus(spark, corpus, "labels").withColumn("kept", is_kept)
    retention_rates = dict(
        labels.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.2
    assert set(raw) > set(non_toxic) > set(deduplicated) > set(mixed)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.85 * len(non_toxic)
    )

    def english_share(rows) -> float:
        return sum(row.n_chars for row in rows if row.lang == "en") / sum(
            r.n_chars for r in rows
        )

    assert english_share(mixed) == pytest.approx(queries.DOMAIN_WEIGHTS["en"], abs=0.04)
    assert english_share(deduplicated) - english_share(mixed) > 0.04
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.round_trip for row in encoded
    )


def test_all_stages_handle_edge_case_rows(spark, corpus, odd_docs):
    raw, non_toxic, deduplicated, mixed, encoded = collect_stage_outputs(
        spark, odd_docs, corpus
    )
    assert count_ids(non_toxic) == count_ids(raw) and len(deduplicated) == 9
    assert set() < set(mixed) <= set(deduplicated)
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.round_trip for row in encoded
    )


def test_empty_corpus_returns_empty_result(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        [],
    )
