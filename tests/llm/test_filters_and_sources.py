"""Joins that pass a bitmap of keys first, and target weights for sources; all rows are made up."""

import random

import numpy as np
import pytest

from trialframe.llm import blocks, mixing
from trialframe.llm import repeated_passages as passages
from trialframe.llm import words


def _table(spark, kind):
    rows = [(n if n % 10 else None, f"t{n}", n) for n in range(400)]
    return spark.createDataFrame(rows, f"doc_id {kind}, text string, _bits int")


@pytest.mark.parametrize("kind", ["int", "long"])
def test_bitmap_passes_every_key_and_few_others(spark, kind):
    rows = _table(spark, kind)
    keys = spark.range(0, 10_000, 3).toDF("doc_id")
    passed = blocks.likely_in(rows, keys, "doc_id")
    found = {row["doc_id"] for row in passed.collect()}
    wanted = {n for n in range(400) if n % 10 and n % 3 == 0}
    assert wanted <= found and len(found - wanted) < 5
    assert passed.columns == rows.columns


@pytest.mark.parametrize("bits", [blocks.FILTER_BITS, blocks.BITMAP_BITS // 256])
def test_rows_without_a_key_stay_whatever_the_bitmap_lets_through(spark, monkeypatch, bits):
    monkeypatch.setattr(blocks, "FILTER_BITS", bits)
    rows = _table(spark, "long")
    kept = blocks.without(rows, spark.range(0, 10_000, 3).toDF("doc_id"), "doc_id")
    assert sorted(row["_bits"] for row in kept.collect()) == [n for n in range(400) if n % 10 == 0 or n % 3]
    assert kept.columns == rows.columns
    assert blocks.without(rows, spark.range(0).toDF("doc_id"), "doc_id").count() == 400


def test_groups_of_one_are_not_compared(spark):
    members = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "id long, root long")
    assert sorted(row["id"] for row in blocks.block_pairs(members, 10).collect()) == [1, 2]


def test_sources_meet_a_table_of_weights(spark):
    rng = random.Random(5)
    names = ["forum"] * 600 + ["news"] * 250 + ["books"] * 150
    rows = [(n, " ".join(rng.choices("abcdefghij", k=rng.randint(5, 60))), name, "x") for n, name in enumerate(names)]
    docs = spark.createDataFrame(rows + [(5000, None, "news", "x"), (5001, "a b", None, "x")], "doc_id long, text string, source string, tokens string")
    model = mixing.train_domains(docs, docs.where("doc_id % 2 = 0").select("doc_id", "source"), "source", origin="source")
    weights = {"forum": 2, "news": 1, "books": 1}
    rated = mixing.mixing_rates(docs, model, mixing.target_shares(model, weights), origin="source").collect()
    source = {row[0]: row[2] for row in rows}
    total = {name: sum(r["tokens"] * r["rate"] for r in rated if source.get(r["doc_id"]) == name) for name in weights}
    shares = np.array([total[name] for name in weights]) / sum(total.values())
    assert np.abs(shares - [0.5, 0.25, 0.25]).max() < 0.01
    assert len(rated) == 1002 and min(r["copies"] for r in rated) >= 1
    mixed = mixing.mix(docs, model, mixing.target_shares(model, weights), origin="source")
    assert mixed.columns == docs.columns
    with pytest.raises(ValueError, match="radio"):
        mixing.target_shares(model, {"radio": 1})


def test_passage_groups_follow_the_size_of_the_text(spark, monkeypatch):
    rng = random.Random(6)
    shared = " ".join(rng.choices("abcdefghijklmnop", k=30))
    rows = [(n, f"{rng.random()} {shared} {rng.random()}") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = {tuple(row[:1]) + tuple(row[2:4]) for row in passages.remove_repeated_passages(docs).collect()}
    monkeypatch.setattr(words, "TEXT_BYTES", 500)
    assert words.text_pieces(docs) > 20
    many = {tuple(row[:1]) + tuple(row[2:4]) for row in passages.remove_repeated_passages(docs).collect()}
    assert few == many == {(n, 32, 30 if n else 0) for n in range(200)}
