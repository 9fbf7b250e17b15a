"""The pipeline's stages take effect one after another and keep clean documents."""

import random

import corpus_pipeline
from bazaar.settings import new_work_dir

# Made-up question of a benchmark.
QUESTION = "Which of the three rivers that cross the old town was the first to carry a stone bridge in its middle part?"


def test_stages_take_effect(spark, documents):
    rng = random.Random(9)
    words = ["river", "stone", "under", "market", "early", "green", "people", "often", "seven", "hours", "light", "paper"]

    def prose(count):
        return " ".join(rng.choices(words, k=count))

    footer = "all rights reserved by the publisher of this made-up page"
    clean = [(n, f"{prose(60)}\n{prose(60)}", "en", "web") for n in range(60)]
    rows = clean + [(100 + n, f"{prose(50)}\n{footer}", "en", "web") for n in range(8)]
    rows += [(200, clean[0][1], "en", "web"), (201, f"{prose(40)} {QUESTION} {prose(40)}", "en", "web"),
             (202, None, None, "web"), (203, "12345 67890", None, "web")]
    folder = new_work_dir(spark, "pipeline_test")
    documents(*rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {202, 203}.isdisjoint(kept["language_id"]) and len(kept["language_id"]) == len(rows) - 2
    assert [n for n, text in kept["line_dedup"].items() if footer in text] == [107]
    assert set(kept["line_dedup"]) - set(kept["near_copies"]) == {200}
    assert set(kept["near_copies"]) - set(kept["benchmark_decontamination"]) == {201}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(kept["benchmark_decontamination"])
