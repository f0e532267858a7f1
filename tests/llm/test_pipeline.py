"""The corpus pipeline end to end over a small folder of odd rows."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    draw = random.Random(4)

    def prose(n):
        return " ".join("".join(draw.choices(["ta", "re", "mi", "son", "lu"], k=draw.randint(2, 6))) for _ in range(n))

    item, passage = f"{prose(20)}. {prose(8)}.", prose(70)
    texts = {i: "\n".join(prose(12) for _ in range(8)) for i in range(60)}
    texts |= {i: " ".join(w + "&&&" for w in prose(80).split()) for i in range(60, 90)}
    texts |= {100: texts[1].replace("ta", "TA"), 101: f"{prose(30)} {item} {prose(9)}",
              102: f"{prose(30)}\n{passage}", 103: f"{passage}\n{prose(40)}", 104: texts[2], 105: None, 106: ""}
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    rows = [(i, t, None, "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == schema.replace(",", "").split()[::2]
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert not set(range(60, 90)) & set(left[0]) and set(range(60)) < set(left[0])
    assert passage in left[1][102] and passage not in left[1][103] and 104 not in left[1]
    assert 100 not in left[2] and set(range(60)) < set(left[2])
    assert set(left[2]) - set(left[3]) == {101}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left[3])
