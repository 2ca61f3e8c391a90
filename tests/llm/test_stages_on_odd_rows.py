"""Filtering stages on repeated rows and on rows without an id; the texts are made up for these tests."""

import random

from trialframe.llm import benchmark_overlap as BO
from trialframe.llm import near_duplicates as ND

RNG = random.Random(11)
TEXTS = [" ".join(RNG.choices([f"w{n}" for n in range(500)], k=60)) for _ in range(6)]
SCHEMA = "doc_id long, text string, _held int, count string"


def _rows(spark, rows):
    return spark.createDataFrame([(key, text, 1, "x") for key, text in rows], SCHEMA)


def test_repeated_rows_leave_one(spark):
    near = TEXTS[0].replace(" w", " w", 1) + " end"
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (2, near), (3, TEXTS[1]), (3, TEXTS[1]), (3, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[3]), (4, None), (4, None)]
    kept = [(row["doc_id"], row["text"]) for row in ND.drop_near_duplicates(_rows(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, TEXTS[0]), (3, TEXTS[1]), (3, TEXTS[2]), (None, TEXTS[3]), (4, None)], key=str)


def test_documents_without_id_that_hold_a_test_item_go(spark):
    item = " ".join(TEXTS[0].split()[10:40])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(None, TEXTS[0]), (None, TEXTS[1]), (None, None), (1, f"so {item} it was"), (2, TEXTS[2])]
    docs = _rows(spark, rows).drop("_held")
    kept = BO.drop_contaminated(docs, items)
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)
    assert kept.columns == docs.columns
