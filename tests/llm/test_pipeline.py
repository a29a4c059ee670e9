import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, folder).checkpoint()
            assert left.columns == docs.columns and left.dtypes == docs.dtypes, name
            assert 0.5 * docs.count() < left.count() <= docs.count(), name
            docs = left
        mixed = corpus_pipeline.mix_sources(spark, docs, folder)
        positions = [r.position for r in mixed.select("position").collect()]
        assert positions == sorted(positions) and len(positions) > 0.5 * docs.count()


def test_planted_cases(spark, tmp_path):
    """Made-up documents: each stage removes what it should, and nothing else."""
    plain = lambda i, n=60: " ".join(f"w{(i * 7919 + j * 104729) % 99991}" for j in range(n))
    rows = [(i, plain(i), "en", f"s{i % 3}", 0) for i in range(200)]
    rows += [(1000 + i, plain(500 + i) + " idiot moron scum", "en", "s0", 0) for i in range(60)]
    rows += [(2000, plain(0), "en", "s0", 0), (2001, plain(1) + "\n" + plain(777), "en", "s1", 0), (2002, plain(2, 59) + " other", "en", "s1", 0),
             (2003, plain(888) + " " + plain(900, 20), "en", "s2", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int(1000 <= r[0] < 1060)) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, plain(900, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in out.select("doc_id", "text").distinct().collect()}
    assert not [i for i in texts if 1000 <= i < 1060] and 2000 not in texts and 2003 not in texts
    assert texts.get(2001, plain(777)) == plain(777)
    assert set(texts) <= set(range(200)) | {2001, 2002}
    taken = out.agg(F.count("*")).first()[0]
    assert taken > 200
