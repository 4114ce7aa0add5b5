"""All stages of the corpus pipeline on one small folder. Texts, insults and keys are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import edited, prose

INSULTS = ["blagnorf", "blagnuff", "blagnix"]
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
ITEM, COPIED = prose(9001, 40), prose(9002, 200)


def test_every_stage_takes_out_its_own_and_leaves_the_rest(spark, tmp_path):
    toxic = {i for i in range(300) if i % 4 == 0}
    texts = {i: prose(i, 40) + (f" {INSULTS[i % 3]} {INSULTS[(i + 1) % 3]}" if i in toxic else "") for i in range(300)}
    labels = [(i, 1, int(i in toxic)) for i in texts]
    texts |= {
        1000: COPIED, 1001: COPIED, 1002: edited(COPIED, 90), 1003: f"{prose(9003, 60)} {ITEM} {prose(9004, 60)}",
        1004: f'{prose(9005, 30)} token = "{KEY}" {prose(9006, 30)}', 1005: None, 1006: "", 1007: None,
    }
    rows = [(i, text, None if i % 7 == 0 else "en", i, str(i)) for i, text in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, _row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept.keys() == texts.keys() - toxic - {1001, 1002, 1003}
    assert all((r.row, r._row, r.lang) == (i, str(i), None if i % 7 == 0 else "en") for i, r in kept.items())
    assert KEY not in kept[1004].text and kept[1004].text.startswith(prose(9005, 30))
    assert all(r.text == texts[i] for i, r in kept.items() if i != 1004)


def test_ids_are_decoded_from_storage(spark):
    """Encoding and decoding in one pass would hold two tokenizers for each core."""
    tokens = corpus_pipeline.tokenize(spark, spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "")
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert tokens.count() == 1
