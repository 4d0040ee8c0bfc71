"""The pipeline's stages on made-up documents, each of which one stage must catch."""
import numpy as np

import corpus_pipeline


def test_stages(spark, scratch_dir):
    rng = np.random.default_rng(6)
    draw = lambda n: " ".join(rng.choice([f"wort{c}{d}" for c in "abcdefghij" for d in "klmnopqrstuvwxyz"], n))
    item, passage, base = draw(30), draw(60), draw(200)
    texts = [base, base + " ende", draw(50) + " " + passage, passage + " " + draw(70), draw(20) + " " + item + " " + draw(20), draw(80), "", None, "123 !", base]
    rows = [(i, t, "de", "s", len(t) if t else 0) for i, t in enumerate(texts)] + [(5, texts[5], "de", "s", 0), (None, draw(50), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.columns == columns
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert kept == [[0, 1, 2, 3, 4, 5, 5, 9, None], [0, 2, 3, 4, 5, None], [0, 2, 3, 4, 5, None], [0, 2, 3, 5, None]]
    assert passage not in docs.where("doc_id = 3").first().text and passage in docs.where("doc_id = 2").first().text
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted({r.doc_id for r in packed.collect()}, key=str) == [0, 2, 3, 5, None]


def test_unlabelled_documents_stay(spark, scratch_dir):
    rows = [(i, t, None) for i, t in enumerate(["ein Wort", "été", "", None, "123 !"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, scratch_dir).collect()) == [0, 1]


def test_odd_columns_and_no_documents(spark, scratch_dir):
    """Columns named like those that stages add for themselves pass unchanged, and no documents give none."""
    names = ["_id", "_hash", "text_hash", "kept_id", "found_id", "spans", "id", "lang_pred"]
    passage = " ".join(f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(70))
    rows = [(i, t, "de", *[f"{n}{i}" for n in names]) for i, t in enumerate([passage + " eins zwei", " ".join(f"davor{chr(97 + i)}" for i in range(25)) + " " + passage, "ein kurzer Satz"])]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, empty = spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        for folder, table in (("some", docs), ("none", empty)):
            stage(spark, table, scratch_dir).write.parquet(f"{scratch_dir}/{folder}{i}")
        docs, empty = (spark.read.parquet(f"{scratch_dir}/{folder}{i}") for folder in ("some", "none"))
        assert docs.schema.names == empty.schema.names == ["doc_id", "text", "lang", *names] and not empty.count()
    assert sorted((r.doc_id, *r[3:]) for r in docs.collect()) == [(r[0], *r[3:]) for r in rows]
    assert corpus_pipeline.packed(spark, empty, scratch_dir).count() == 0
