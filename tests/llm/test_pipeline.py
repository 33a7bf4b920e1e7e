"""Which rows each stage of the corpus preparation keeps, on made-up documents."""

import random
from hashlib import sha256

import corpus_pipeline
from mealpath.llm.staging import stage

WORDS = ("harbour light keeper ship record town guest year river bridge market stone garden winter letter friend morning road house window "
         "story song field bread wine table child teacher school door summer rain forest bird mountain village evening lamp boat island").split()
ITEM = "What is the shortest way from the northern gate to the market when the bridge over the river is closed for repairs"
SECRET = "hunter2hunter2hunter2"  # made up for this test


def prose(draw, n):
    return " ".join("The {} of the {} was near the {}, and every {} had a {}.".format(*draw.sample(WORDS, 5)) for _ in range(n))


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    draw = random.Random(3)
    texts = {i: "$$ ## %% @@ !! ** " * draw.randint(3, 9) + str(draw.random()) if i % 2 else prose(draw, draw.randint(4, 12)) for i in range(300)}
    labels = [(i, 1 - i % 2, 0) for i in range(300)]
    texts |= {1000: texts[0], 1001: f"{prose(draw, 5)} {ITEM} {prose(draw, 5)}", 1002: f"{prose(draw, 6)} The password: {SECRET} opens it. {prose(draw, 6)}"}
    spark.createDataFrame([(i, text, "en", "blog", len(text)) for i, text in texts.items()], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, str(tmp_path)), "stage")
        kept.append({r.doc_id: r for r in docs.collect()})
    good = {i for i in texts if i >= 1000 or i % 2 == 0}
    assert set(kept[0]) == good
    assert set(kept[1]) == good - {1000}
    assert set(kept[2]) == set(kept[3]) == set(kept[4]) == good - {1000, 1001}
    assert kept[2][1002].text == texts[1002] and SECRET not in kept[3][1002].text
    for i, row in kept[3].items():
        assert row.text == texts[i] or i == 1002
        assert row.n_chars == len(row.text)
        assert kept[4][i].decoded_sha256 == sha256(row.text.encode()).hexdigest()
