"""The whole corpus pipeline on made-up documents."""

import random

import corpus_pipeline

OWN = {"copies": "mine", "size": "big", "target": 1.5, "taken": "yes", "source_size": 7, "n_words": "many", "n_removed": "few", "score": "good", "id": "x"}


def _documents(spark, n):
    """Documents of different words, one near copy, one benchmark leak and one without text, with columns named like those that stages add."""
    rng = random.Random(9)
    say = lambda k: " ".join("".join(rng.choices(["ka", "lo", "mi", "ta", "re"], k=4)) for _ in range(k))
    leak, texts = say(12), [say(60) for _ in range(n)]
    texts += [texts[0] + " " + say(1), f"{say(5)} {leak} {say(5)}", None]
    rows = [(i, t, "xa", "ab"[i % 2], *OWN.values()) for i, t in enumerate(texts)]
    kinds = {str: "string", float: "double", int: "int"}
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} {kinds[type(v)]}" for c, v in OWN.items())
    return spark.createDataFrame(rows, schema), spark.createDataFrame([(1, leak)], "item_id long, text string")


def test_stages_take_effect_and_own_columns_stay(spark, scratch):
    docs, items = _documents(spark, 40)
    docs.write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*[c for c in docs.columns if c != "copies"], "copies"]
    rows = found.collect()
    ids = {r.doc_id for r in rows}
    assert len(ids) == len(rows) > 20 and not ids & {41, 42} and not ids >= {0, 40}
    assert all(r[c] == v for r in rows for c, v in OWN.items() if c != "copies") and {r.copies for r in rows} <= {1, 2}


def test_no_documents_give_no_corpus(spark, scratch):
    docs, items = _documents(spark, 1)
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
