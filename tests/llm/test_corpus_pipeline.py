"""The stages from raw documents to sequences, each on what the one before it kept."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, scratch, data_root, folder):
    source = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, source)
        out.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert docs.where("piece = 0").count() == counts[-1]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_clean_documents_stay(spark, scratch):
    text = "\n".join(" ".join(f"t{{0}}w{i}x{j}" for j in range(15)) + "." for i in range(8))
    docs = spark.createDataFrame([(i, text.format(i), "en", "s", 1) for i in range(20)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "quite some other words that no document has")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 20
