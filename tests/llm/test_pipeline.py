"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.with_language(spark, docs, "").collect()) == [1, 4]


def test_columns_named_like_results_keep_their_values(spark, scratch):
    # Invented documents.
    names = ["score", "n_words", "size", "taken", "copy", "_row", "lang_pred"]
    rows = [(i, f"{w} goes its own way", "en", "web", *[f"{n} {i}" for n in names]) for i, w in enumerate(["one", "two", "six"])]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "lang", "source", *names, "copy_"]
    found = mix.collect()
    assert found and {tuple(r)[:-1] for r in found} <= set(rows)


def test_what_each_stage_keeps(spark, scratch):
    # Invented texts.
    prose = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    passage = "the quick brown fox jumps over the lazy dog and then sleeps"
    near = prose("b") + " more"
    texts = {
        1: prose("a"), 2: prose("a"), 3: prose("a").replace(" ", "\n"), 4: prose("b"), 5: near, 6: f"{prose('c')} {passage}",
        7: prose("d"), 8: "12 34", 9: None,
    }
    rows = [(i, text, "en", "web" if i % 2 else "books") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[:4] == [{1, 2, 3, 4, 5, 6, 7}, {1, 4, 5, 6, 7}, {1, 4, 6, 7}, {1, 4, 7}]
    # One and a half times all words: every document once, and some of them twice.
    assert kept[4] == kept[3] and {r["copy"] for r in docs.collect()} == {1, 2}
