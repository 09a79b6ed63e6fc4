"""The corpus pipeline over small made-up tables with nulls, repeated rows and columns of clashing names."""

import random

import corpus_pipeline

FIELDS = "doc_id bigint, text string, lang string, source string, n_words int, decoded string, ids string, node string, r int"


def made_up(spark, folder, rows):
    spark.createDataFrame([(*r, 3, "own", "own", "own", 4) for r in rows], FIELDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", "what is the name of the river that runs through the old town"), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_drops_its_rows(spark, tmp_path):
    rnd = random.Random(5)
    word = {"en": lambda: "".join(rnd.choices(["the", "ing", "wh", "ough", "ly"], k=rnd.randint(1, 3))),
            "fr": lambda: "".join(rnd.choices(["é", "eau", "que", "ai", "oux"], k=rnd.randint(1, 3)))}
    rows = [(i, " ".join(word[lang]() for _ in range(120)), lang, "s") for i, lang in enumerate(["en", "fr"] * 20)]
    text = rows[4][1]
    rows += [(100, text, "en", None), (100, text, "en", None), (101, text + " the", "en", "s"), (None, rows[6][1] + " ing", None, None),
             (102, rows[8][1] + " what is the name of the river that runs through the old town " + rows[2][1], "en", "s"), (103, None, "en", "s"), (104, "", None, None)]
    found = made_up(spark, tmp_path, rows).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted({*range(40), 100} - {4})
    assert sum(r.doc_id is None for r in found) == 1
    assert all(r.restored and r.n_tokens == len(r.ids) > 0 and (r.n_words, r.decoded, r.node, r.r) == (3, "own", "own", 4) for r in found)


def test_no_documents(spark, tmp_path):
    assert made_up(spark, tmp_path, []).collect() == []
