"""Ranked search against plain scoring, and the language network on odd rows; all texts are made up for these tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from trialframe.llm import language_network as LN
from trialframe.llm import ranked_search as RS

DOCS = "doc_id long, text string, id string, score int"
ITEMS = "item_id long, text string, rank int"


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _ranked(docs, items, k):
    """Every document scored in full for every item."""
    held = [(key, Counter(_terms(text))) for key, text in docs]
    holders, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    wanted, found = {}, set()
    for key, text in items:
        wanted.setdefault(key, set()).update(_terms(text))
    for item, terms in wanted.items():
        scored = []
        for key, counts in held:
            m = 10 + 90 * counts.total() * holders // length
            score = sum(
                floor(1000 * log((2 * holders + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms if counts[t]
            )
            scored += [(-score, key is not None, key or 0, key)] * (score > 0)
        found |= {(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored, key=lambda r: r[:3])[:k], 1)}
    return found


def test_best_documents_are_those_of_full_scoring(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(40)] + ["Äpfel", "äpfel", "a b", "l'été", "x_y"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(n, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for n in range(300)]
    docs += [docs[5], docs[5], (7, docs[5][1]), (None, docs[9][1]), (400, None), (401, ""), (402, "--- \n"), (403, "W1 w2 " * 20_000)]
    items = [(n, " ".join(rng.choices(words, k=8))) for n in range(12)]
    items += [items[0], (1, "w30 extra"), (None, "w3 w4"), (50, None), (51, ""), (52, "unheard")]
    monkeypatch.setattr(RS, "BLOCK_BYTES", 200)
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], DOCS).repartition(5)
    got = RS.best_documents(table, spark.createDataFrame([(*row, 1) for row in items], ITEMS), 4).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert {tuple(row) for row in got} == _ranked(docs, items, 4)


def test_common_terms_open_no_accumulator_once_the_best_are_out_of_reach():
    postings = RS.Postings(np.array([0, 1, 0, 1, 2, 3]), np.array([9, 8, 1, 1, 1, 1]), np.array([0, 2, 6]), np.array([9, 1]))
    item = RS.Item(np.array([0, 1]), np.array([10, 1]))
    assert RS.score_item(item, postings, 4, 2, 1).tolist() == [91, 81, 0, 0]
    assert RS.score_item(item, postings, 4, 3, 1).tolist() == [91, 81, 1, 1]


def test_whole_texts_decide_their_language_and_odd_rows_have_none(spark):
    rng = random.Random(3)
    kinds = {"aa": ["bado", "kimu", "lora"], "bb": ["zvrt", "çöğü", "wqx"]}
    texts = [(n, " ".join(rng.choices(kinds[lang], k=rng.randint(3, 200))), "x", 1, lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    texts += [(900, None, "x", 1, "aa"), (901, " 12 !", "x", 1, "bb"), (None, "bado", "x", 1, None), (902, "zvrt " * 30 + "bado kimu " * 40_000, "x", 1, None)]
    docs = spark.createDataFrame([*texts, texts[0]], DOCS + ", lang string")
    network = LN.train_network(docs, rounds=12)
    got = LN.predict_languages(docs, network).collect()
    assert len(got) == len(texts) + 1
    found = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in got}
    assert found[900] == found[901] == ("und", 0.0)
    assert found[902][0] == found[None][0] == "aa"
    assert all(found[n][0] == lang and 0 <= found[n][1] <= 1 for n, *_, lang in texts[:120])
    assert {row["lang_pred"] for row in LN.predict_languages(docs, LN.train_network(docs.limit(0))).collect()} == {"und"}


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(1)
    weights = [rng.normal(0, 0.3, (width, 256, LN.FILTERS)) for width in LN.WIDTHS]
    weights += [rng.normal(0, 0.3, (LN.FILTERS * len(LN.WIDTHS), 3)), np.zeros(3)]
    rows, truth = rng.integers(97, 110, (4, LN.WINDOW), dtype=np.uint8), np.array([0, 1, 2, 1])

    def loss():
        *filters, dense, bias = weights
        found = LN.probabilities(LN.Network([], filters, dense, bias), rows, [LN._pair_tables(w) for w in filters])
        return -np.log(found[np.arange(4), truth]).mean()

    slopes = LN._slopes(weights, rows, truth)
    for number, place in [(0, (1, 100, 2)), (2, (3, 99, 5)), (3, (7, 1)), (4, (2,))]:
        before = loss()
        weights[number][place] += 1e-6
        assert abs((loss() - before) / 1e-6 - slopes[number][place]) < 1e-4
        weights[number][place] -= 1e-6
