"""The stages one after another over small rows that hold every odd case."""

import corpus_pipeline


def test_stages_keep_the_columns_until_the_last(spark, frame, odd_rows, tmp_path):
    tables = str(tmp_path)
    docs = frame(odd_rows)
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i == 2)) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    for rows in (docs, docs.limit(0)):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
            result = stage(spark, rows, tables)
            assert i == len(corpus_pipeline.STAGES) or result.columns == docs.columns
            rows = result
    assert corpus_pipeline.run(spark, tables).count() > 0
