"""Mixing documents to target weights of domains, with soft membership.

A classifier fitted on a labelled table gives every document a chance of
belonging to each domain: from its words, and from the origin it is filed under
where a column names one. Non-negative rates, one per document, are then fitted so
that the expected tokens of every domain meet its target: least squares by
projected gradient steps. The slope of a document's rate is its membership times
the domains' gaps, so a pass over the narrow table of memberships needs only the
gaps of the passes before, and only one sum per domain comes back.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.features import Rows, labelled_sample
from trialframe.llm.words import document_id, given_id, hash_words, split_words, text_bytes
from trialframe.session import work_dir

# Features below SIZE are hashed words, the ORIGINS above it are hashed origins.
SIZE = 1 << 16
ORIGINS = 1 << 12
ORIGIN_WEIGHT = 10.0
SETTLED = 0.005
TRAINING_ROWS = 3000
STEPS = 30
TOLERANCE = 1e-4
NEARLY_WHOLE = 0.95
# Targets are the domains' own shares to this power, which lifts the small ones.
FLATTEN = 0.7


class DomainModel(NamedTuple):
    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray


def with_origin(docs: DataFrame, origin: str | None) -> DataFrame:
    """doc_id and a text whose first line is a hash of the column ``origin``, empty where that is null or not given."""
    name = F.lit("") if origin is None else F.when(F.col(origin).isNull(), "").otherwise(F.xxhash64(F.col(origin)).cast("string"))
    return docs.select("doc_id", F.concat(name, F.lit("\n"), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))


def _read(filed: bytes | None) -> tuple[int, np.ndarray]:
    """Word count and distinct features of a text from :func:`with_origin`."""
    origin, _, text = (filed or b"").partition(b"\n")
    words = split_words(text, lower=True)
    columns = np.unique(hash_words(words) % np.uint64(SIZE)).astype(np.uint32)
    return len(words), np.append(columns, np.uint32(SIZE + int(origin) % ORIGINS)) if origin else columns


def features(filed: bytes | None) -> np.ndarray:
    return _read(filed)[1]


def _values(columns: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """The words of a text together weigh as much as one feature would; an origin outweighs them."""
    return np.where(columns < SIZE, 1 / np.sqrt(np.maximum(words, 1)), ORIGIN_WEIGHT)


def _chances(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def membership(model: DomainModel, columns: np.ndarray) -> np.ndarray:
    """P(domain) of one text; without any feature it has the domains' base shares."""
    return _chances(model.bias + _values(columns, int((columns < SIZE).sum())) @ model.weights[columns])


def fit(rows: Rows, steps: int = 60, rate: float = 0.5, penalty: float = 1e-4) -> DomainModel:
    """Multinomial logistic regression by full-batch steps, until the chances are off by SETTLED in all or ``steps`` are done."""
    domains, wanted = np.unique(rows.labels.astype(str), return_inverse=True)
    truth = np.eye(len(domains))[wanted]
    model = DomainModel(list(domains), np.zeros((SIZE + ORIGINS, len(domains))), np.log(truth.mean(axis=0)))
    owner, count = rows.owner(), len(truth)
    words = np.bincount(owner, rows.columns < SIZE, minlength=count)
    values = _values(rows.columns, words[owner])[:, None]
    held, row_starts = np.unique(owner, return_index=True)
    by_column = np.argsort(rows.columns, kind="stable")
    used, column_starts = np.unique(rows.columns[by_column], return_index=True)
    seen = np.full((len(used), len(domains)), 1e-8)
    for _ in range(steps if len(used) else 0):
        scores = np.tile(model.bias, (count, 1))
        scores[held] += np.add.reduceat(model.weights[rows.columns] * values, row_starts)
        error = (_chances(scores) - truth) / count
        if np.abs(error).sum() < SETTLED:
            break
        slope = np.add.reduceat(error[owner[by_column]] * values[by_column], column_starts)
        slope += penalty * model.weights[used] / count
        seen += slope**2
        model.weights[used] -= rate * slope / np.sqrt(seen)
    return model


def train_domains(docs: DataFrame, labelled: DataFrame, label: str, rows: int = TRAINING_ROWS, origin: str | None = None) -> DomainModel:
    """Fit on about ``rows`` rows of ``labelled`` (doc_id and a column naming the domain); without any, all is one domain."""
    sample = labelled_sample(with_origin(docs, origin), labelled, label, rows, features)
    return fit(sample) if len(sample.labels) else DomainModel(["all"], np.zeros((SIZE + ORIGINS, 1)), np.zeros(1))


def domain_tokens(docs: DataFrame, model: DomainModel, origin: str | None = None) -> DataFrame:
    """(doc_id, tokens, member): the words of each document and its chance of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["id"], batch["text"]):
                tokens, columns = _read(text)
                found.append((key, tokens, membership(shared.value, columns)))
            yield pd.DataFrame(found, columns=["id", "tokens", "member"])

    texts = with_origin(docs, origin).select(document_id(), text_bytes().alias("text"))
    return texts.mapInPandas(classify, "id long, tokens long, member array<double>").select(given_id(), "tokens", "member")


def target_shares(model: DomainModel, weights: Mapping[str, float]) -> np.ndarray:
    """Wanted weights by domain name as shares in the model's order; a domain not named gets none."""
    unknown = set(weights) - set(model.domains)
    if unknown:
        raise ValueError(f"no documents to learn these domains from: {sorted(unknown)}")
    shares = np.array([weights.get(name, 0.0) for name in model.domains], float)
    return shares / shares.sum()


def _overlaps(known: DataFrame, n: int) -> np.ndarray:
    """The sum of tokens * member[a] * member[b] for every two domains."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n))
        for batch in batches:
            if len(batch):
                members = np.stack(batch["member"].to_numpy())
                total += (members * batch["tokens"].to_numpy(float)[:, None]).T @ members
        yield pd.DataFrame({"pair": np.arange(n * n), "total": total.ravel()})

    sums = known.select("tokens", "member").mapInPandas(add, "pair int, total double").groupBy("pair").agg(F.sum("total").alias("total"))
    return sums.toPandas().sort_values("pair")["total"].to_numpy().reshape(n, n)


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the given steps, each projected to stay at 0 or above."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.col("member")[d] * float(s) for d, s in enumerate(step)), F.lit(0.0))
        rate = F.greatest(rate + change, F.lit(0.0))
    return rate


def fit_rates(known: DataFrame, shares: np.ndarray | None = None) -> DataFrame:
    """``known`` (doc_id, tokens, member) with rate, such that expected domain tokens match ``shares``.

    ``shares`` are the domains' target weights; without them the present shares
    are flattened. The total is the least at which no domain has to shrink, so
    rates are about 1 or more and good documents are repeated, not thrown away.
    Targets that no rates can meet raise an error that names the gap.
    """
    width = F.size("member")
    domains = known.select(width.alias("n")).limit(1).collect()
    if not domains:
        return known.withColumn("rate", F.lit(1.0))
    n = domains[0]["n"]

    def totals(rate: Column) -> np.ndarray:
        row = known.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("member")[d] * rate), F.lit(0.0)) for d in range(n)]).first()
        return np.array(row, float)

    supply = totals(F.lit(1.0))
    if supply.sum() == 0:
        return known.withColumn("rate", F.lit(1.0))
    wanted = (supply / supply.sum()) ** FLATTEN if shares is None else np.where(supply > 0, shares, 0.0)
    wanted = wanted / wanted.sum()
    target = wanted * (supply[wanted > 0] / wanted[wanted > 0]).max()
    # How far each domain's total moves with each entry of a step, as long as no rate stops at 0.
    slope = np.linalg.pinv(_overlaps(known, n), rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    gap = target - supply
    while np.abs(gap).max() > TOLERANCE * target.sum():
        if len(steps) == STEPS:
            missed = np.abs(gap).max() / target.sum()
            raise ValueError(f"no rates meet the target shares: after {STEPS} steps a domain is {missed:.2%} of all tokens off")
        steps.append(slope @ gap)
        gap = target - totals(_rate(steps))
    return known.withColumn("rate", _rate(steps))


def copies(rate: Column) -> Column:
    """Whole copies of a document: the rate rounded up or down by its id, so that the mean is the rate."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    times = F.floor(rate + draw).cast("int")
    # A rate that falls short of 1 by the fit's tolerance must not cost a document.
    return F.when(rate >= NEARLY_WHOLE, F.greatest(times, F.lit(1))).otherwise(times)


def mixing_rates(
    docs: DataFrame, model: DomainModel, shares: np.ndarray | None = None, origin: str | None = None
) -> DataFrame:
    """(doc_id, tokens, domain, member, rate, copies) for every row of ``docs``.

    Null and empty texts have no tokens: they belong to their origin's domain, or to all by
    their base shares, and get that domain's rate without counting toward its target.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing")
    domain_tokens(docs, model, origin).write.parquet(path)
    names = F.array(*map(F.lit, model.domains))
    likeliest = F.element_at(names, F.array_position("member", F.array_max("member")).cast("int"))
    rated = fit_rates(spark.read.parquet(path), shares)
    return rated.select("doc_id", "tokens", likeliest.alias("domain"), "member", "rate", copies(F.col("rate")).alias("copies"))


def mix(docs: DataFrame, model: DomainModel, shares: np.ndarray | None = None, origin: str | None = None) -> DataFrame:
    """The documents, each as often as its rate says, with all their columns. Rows without an id stay once."""
    rates = mixing_rates(docs, model, shares, origin).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    rated = docs.join(rates, docs["doc_id"] == rates["_id"], "left")
    times = F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))).alias("_copy")
    return rated.select(*[docs[c] for c in docs.columns], times).drop("_copy")
