import corpus_pipeline
from clientele.llm.queries import documents
from tests.llm.rows import odd_texts, prose, table


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, sf0001):
    docs = documents(spark, sf0001)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001)
        assert name == "pieces" or after.columns == docs.columns
        docs = corpus_pipeline.staged(after, "test")
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[0] > 180 and kept[3] == kept[4] > 90


def test_odd_rows_pass_each_stage(spark):
    docs = table(spark, odd_texts() | {100 + i: " ".join(prose(i, 40)) for i in range(20)}, {i: "en" for i in range(100, 120)})
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() <= docs.count()
        assert stage(spark, table(spark, {}), "").count() == 0
