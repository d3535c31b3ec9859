"""End-to-end tests that each pipeline stage's output propagates to the next stage.

The insults and the password are synthetic test data.
"""

from collections import Counter

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from textvane.execution import checkpoint_to_parquet, create_small_df


def write_tables(data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(docs.sparkSession, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_redacts_and_packs_documents(spark, tmp_path):
    clean = {100 + n: generate_prose(60, n) for n in range(90)}
    toxic = {200 + n: f"{generate_prose(30, -n - 0.5)} nitwit" for n in range(40)}
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean.items(),
        *toxic.items(),
        (300, clean[100]),
        (101, clean[101]),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, (301, "my password=h7Gq2x9L")], ["a", "b", None]
        )
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic][:-5]]
    data_dir = write_tables(tmp_path, docs.drop("odd.name"), labels)

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_parquet(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduped, masked, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in results[:-1]
    )
    assert raw - non_toxic == Counter(list(toxic))
    assert (
        non_toxic - deduped == Counter([1, 2, 5, 300, 101, None]) and masked == deduped
    )
    changed = set(collect_sorted_rows(results[3].select("text", "n_chars"))) - set(
        collect_sorted_rows(results[2].select("text", "n_chars"))
    )
    assert changed == {("my password=[CREDENTIAL]", 24)}
    assert set(mixed) <= set(masked) and max(mixed.values()) == 2
    assert (
        Counter(row.doc_id for row in results[-1].filter("start = 0").collect())
        == mixed
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(results[-1])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, create_documents_df(spark, []), [])
        ).collect()
        == []
    )
