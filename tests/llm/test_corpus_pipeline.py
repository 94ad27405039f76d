from corpus_pipeline import with_position


def test_rows_keep_the_position_in_which_they_were_written(spark, scratch):
    rows = spark.range(3000).selectExpr("id", "repeat(uuid(), if(id < 2000, 1, 20)) as text")
    rows.repartitionByRange(5, "id").sortWithinPartitions("id").write.parquet(f"{scratch}/rows")
    docs = spark.read.parquet(f"{scratch}/rows")
    assert [r.id for r in docs.collect()] != list(range(3000))
    found = with_position(docs)
    assert found.columns == ["id", "text", "position"]
    assert found.filter("position = id").count() == found.count() == 3000
