"""Operators against brute-force versions, on small rows that hold nulls, empty texts, ties and repeated rows."""

import hashlib
import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from trialframe.llm import benchmark_overlap as BO
from trialframe.llm import mixing as MX
from trialframe.llm import near_duplicates as ND
from trialframe.llm import near_vectors as NV
from trialframe.llm import ngram_scores as NG
from trialframe.llm import page_text as PT
from trialframe.llm import repeated_passages as RP
from trialframe.llm import sharding as SH
from trialframe.llm import words as WD
from trialframe.llm.labelled_pages import labelled_pages

# Texts of made-up words, invented for these tests.
VOCABULARY = [f"w{i}" for i in range(60)]


def _documents(spark, rows):
    """A documents table with columns whose names could clash with an operator's own."""
    schema = "doc_id long, text string, id string, part int, score string"
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], schema)


def _texts(seed=1, count=40):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 90))) for _ in range(count)]
    for i in range(0, count, 4):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], None, "", "  \n", "One two", "one TWO", "a b c d e\tf " * 2000]


def _shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def _components(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_passages_are_removed_as_by_definition(spark):
    rows = list(enumerate(_texts()))
    rows += [rows[3], (None, "w1 w2 w3 w4 w5")]
    width, first = 4, {}
    for key, text in rows:
        words = (text or "").split()
        for i in range(len(words) - width + 1):
            at = (-1 if key is None else key, i)
            window = tuple(words[i : i + width])
            first[window] = min(first.get(window, at), at)
    expected = Counter()
    for key, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] != (-1 if key is None else key, i):
                gone.update(range(i, i + width))
        expected[key, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    got = RP.remove_repeated_passages(_documents(spark, rows), width).collect()
    assert Counter((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in got) == expected
    assert all(sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"] for r in got)


@pytest.mark.parametrize("block", [2, 4096])
def test_near_duplicates_match_all_pairs(spark, block):
    rows = list(enumerate(_texts(2)))
    sets = {i: _shingles(t) for i, t in rows}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    label = _components(sets, links)
    got = ND.near_duplicate_groups(_documents(spark, [*rows, rows[5], (None, "one two")]), block=block).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            i = r["doc_id"]
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), label[i], label[i] == i)


def test_similarity_estimates_are_corrected_for_accidental_matches():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 2**63, 6000, dtype=np.uint64) * np.uint64(2))
    for shared in (0, 1000, 3000):
        errors = []
        for _ in range(30):
            rng.shuffle(pool)
            a, b = np.sort(pool[:3000]), np.sort(pool[3000 - shared : 6000 - shared])
            errors.append(ND.estimated_similarity(ND.sketch(a), 3000, ND.sketch(b)[None], np.array([3000]))[0] - shared / (6000 - shared))
        assert abs(np.mean(errors)) < 0.03


@pytest.mark.parametrize("block", [3, 4096])
def test_near_vectors_match_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 24))
    vectors = [v.tolist() for v in np.concatenate([base, base[:12] + 0.1 * rng.normal(size=(12, 24)), base[:3]])]
    vectors += [None, [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0], [2.0], []]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:35])}
    links = [(a, b) for a, b in itertools.combinations(units, 2) if units[a] @ units[b] >= 0.95]
    links.append((39, 40))
    degree, label = Counter(i for pair in links for i in pair), _components(range(len(vectors)), links)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = NV.near_vector_groups(table, block=block).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (degree[i], label[i], label[i] == i) for i in range(len(vectors))
    }


def test_shards_are_gapless_and_grow_into_the_new_one(spark, monkeypatch):
    monkeypatch.setattr(SH, "ROWS_PER_BLOCK", 300)
    docs = spark.range(2000).selectExpr("id AS doc_id", "'t' AS text", "'mine' AS shard", "1 AS slot")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(2).selectExpr("CAST(NULL AS bigint) AS doc_id", "text", "shard", "slot"))
    rows = SH.assign_shards(docs, 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7)
    assert len(rows) == 2007 and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.3 * min(map(len, slots.values()))
    assert 0.08 < np.mean([r["grown_shard"] == 7 for r in rows]) < 0.17


def test_test_items_are_found_inside_long_documents(spark):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(VOCABULARY, k=rng.randint(14, 40)))) for i in range(12)]
    items += [(20, None), (21, " "), (22, "Tiny item"), (None, "x"), items[0]]
    rows = []
    for key in range(60):
        words = rng.choices([f"v{i}" for i in range(900)], k=rng.randint(5, 3000))
        if key % 3 == 0:
            passage = items[key % 12][1].upper().split()
            words[7:7] = passage[: len(passage) - rng.randint(0, 4)]
        rows.append((key, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "tiny  ITEM"), (None, items[0][1])]
    expected = {
        (key, item) for (key, text), (item, wanted) in itertools.product(rows, items)
        if key is not None and item is not None and _shingles(wanted)
        and 100 * len(_shingles(text) & _shingles(wanted)) >= 75 * len(_shingles(wanted))
    }
    table = spark.createDataFrame(items, "item_id long, text string")
    got = BO.contaminated(_documents(spark, rows), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == sorted(expected) and len(expected) > 10


def test_short_items_are_found_inside_long_documents(spark):
    rng = random.Random(12)
    # Made-up questions of one to ten words, each in every third document.
    items = [(n * 10 + i, " ".join(f"q{n}x{i}x{j}" for j in range(n))) for n in range(1, 11) for i in range(3)]
    rows, expected = [], set()
    for key in range(45):
        words = [f"v{rng.randrange(900)}" for _ in range(rng.randint(520, 4000))]
        for item, text in items:
            if item % 3 == key % 3:
                at = rng.randrange(len(words) // 20) * 20
                words[at:at] = [*text.upper().split(), *["then"] * (20 - len(text.split()))]
                expected.add((key, item))
        rows.append((key, " ".join(words)))
    table = spark.createDataFrame([*items, (500, "q1x0x0 q1x0x0"), (501, "never there")], "item_id long, text string")
    got = BO.contaminated(_documents(spark, rows), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == sorted(expected)
    assert all(r["containment"] == 1 for r in got)


def test_scores_against_exact_counts(spark):
    rows = list(enumerate(_texts(8)))
    docs = _documents(spark, rows)
    learnt = docs["doc_id"] % 4 != 0
    model = NG.train_filter(docs.where(learnt))
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total, whole = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    got = {r["doc_id"]: r for r in NG.with_word_base(docs, learnt, model).collect()}
    alone = {r["doc_id"]: r["score"] for r in NG.score_texts(docs, model).collect()}
    assert alone == pytest.approx({key: row["score"] for key, row in got.items()})
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / whole) for w in words)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["train_tokens"] == total
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        # The filter holds rounded counts and may add what follows from neighbours, but never loses more than a half.
        assert base - 0.31 - 0.06 * len(words) <= got[i]["score"] < 0
    words = sorted(w for w in counts if w)
    read = NG.read_counts(model, NG.hash_words([w.encode() for w in words]), 1)
    exact = np.array([counts[w] for w in words])
    assert (np.abs(read - exact) <= 0.2 * exact + 0.5).mean() > 0.97


def test_filter_holds_every_pair_and_grows_with_the_texts(spark):
    rng = random.Random(11)
    texts = [" ".join(f"u{rng.randrange(3000)}" for _ in range(400)) for _ in range(20)]
    few, all_ = (NG.train_filter(_documents(spark, list(enumerate(texts[:n])))) for n in (5, 20))
    pairs = np.unique(np.concatenate([NG.ngrams(NG.tokens(t.encode()), 2) for t in texts]))
    assert (NG.read_counts(all_, pairs, 2) > 0).all()
    small, large = (m.table.selectExpr("sum(octet_length(bits))").first()[0] for m in (few, all_))
    assert large > 3 * small


def test_mixing_meets_the_targets(spark):
    rng = np.random.default_rng(9)
    members = [(i, int(n), [float(p), float(1 - p)]) for i, (n, p) in enumerate(zip(rng.integers(0, 90, 400), rng.beta(0.2, 0.6, 400)))]
    known = spark.createDataFrame(members, "doc_id long, tokens long, member array<double>")
    rows = MX.fit_rates(known, np.array([0.5, 0.5])).collect()
    reached = sum(r["rate"] * r["tokens"] * np.array(r["member"]) for r in rows)
    assert reached / reached.sum() == pytest.approx([0.5, 0.5], abs=1e-3)
    assert min(r["rate"] for r in rows) >= 0
    assert MX.fit_rates(known.limit(0)).count() == 0


def test_page_model_on_pages_it_has_not_seen():
    weights = PT.train_page_model(labelled_pages(200))
    right = total = 0
    for page in labelled_pages(60, seed=77):
        nodes = PT.PageTree(page).nodes
        odds = PT.marginals(PT._potentials(PT.node_features(nodes), weights), *PT._shape(nodes))
        judged = [(odd >= 0) == bool(node.label) for node, odd in zip(nodes, odds) if node.length and node.tag not in PT.HIDDEN]
        right, total = right + sum(judged), total + len(judged)
    assert right / total > 0.9
    page = "<nav><a href='/'>Home</a></nav><article><p>One &amp; <b>tw</b>o<p>three<br>four</article><footer>End</footer>"
    assert PT.main_text(page, weights) == "One & two three four"
    assert [PT.main_text(p, weights) for p in (None, "", "<div", "<script>x</script>")] == [""] * 4


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(1)
    parents, depths = np.array([-1, 0, 0, 1, 1, 3]), np.array([0, 1, 1, 2, 2, 3])
    own = rng.normal(0, 2, 6)
    weight = np.zeros((6, 2))
    for labels in itertools.product((0, 1), repeat=6):
        tied = sum(1 if labels[i] == labels[parents[i]] else -1 for i in range(1, 6))
        chance = np.exp(np.dot(labels, own) + PT.COUPLING * tied)
        weight[range(6), labels] += chance
    assert PT.marginals(own, parents, depths) == pytest.approx(np.log(weight[:, 1] / weight[:, 0]))


def test_digest_of_kept_words_is_of_their_text(spark):
    kept = RP.remove_repeated_passages(_documents(spark, [(1, "ä  b\nc")])).first()
    assert hashlib.sha256(kept["text"].encode()).hexdigest() == hashlib.sha256("ä b c".encode()).hexdigest()


def test_hashing_many_different_words_keeps_little_memory():
    tracemalloc.start()
    hashes = WD.hash_words([b"word%d" % n for n in range(400_000)])
    kept = tracemalloc.get_traced_memory()[0] - hashes.nbytes
    tracemalloc.stop()
    assert len(set(hashes.tolist())) == 400_000 and kept < 30e6
