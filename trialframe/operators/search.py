"""Answer search terms from stored studies: every study with all words of a term, scored by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.operators import silver as S

SUMMARY = f"{S.PS}.descriptionModule.briefSummary"
WORD = r"[\p{L}\p{M}\p{N}]+"


def words_of(text: Column) -> Column:
    """Runs of letters, marks and numbers, lower-cased, in order and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def search_kind(field: Column) -> Column:
    """Which text a term is looked up in: conditions (cond), intervention names (intr) or all text (term)."""
    return F.when(field.isin("cond", "intr"), field).otherwise("term")


def term_words(terms: DataFrame) -> DataFrame:
    """(term_id, term, kind, word, needed) for the distinct words of every term; ``needed`` is how many it has."""
    split = terms.select("term_id", "term", search_kind(F.col("field")).alias("kind"), F.array_distinct(words_of(F.col("term"))).alias("words"))
    return split.select("term_id", "term", "kind", F.explode("words").alias("word"), F.size("words").alias("needed"))


def word_counts(docs: DataFrame, words: list[str]) -> DataFrame:
    """Per study and kind of text that has any word: its length in words, and how often it has each of ``words``.

    The text itself ends here; scoring reads this narrow table twice, so write it first.
    """
    conditions = J.strings_of(J.array_at("doc", S.CONDITIONS))
    names = J.strings_of(F.transform(J.array_at("doc", S.INTERVENTIONS), lambda item: J.at(item, "$.name")))
    keywords = J.strings_of(J.array_at("doc", S.KEYWORDS))
    prose = F.array(J.string_at("doc", S.TITLE), J.string_at("doc", SUMMARY))
    conditions, names, keywords = (F.coalesce(part, F.array().cast("array<string>")) for part in (conditions, names, keywords))
    texts = {"cond": conditions, "intr": names, "term": F.concat(conditions, names, keywords, prose)}
    # Words never run across two strings: the line break between them belongs to none.
    rows = docs.select("nct_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), words_of(F.array_join(strings, "\n")).alias("held")) for kind, strings in texts.items()
    ])))
    wanted = F.array(*map(F.lit, sorted(words))).cast("array<string>")
    counts = F.transform(wanted, lambda word: F.struct(word.alias("word"), F.size(F.filter("held", lambda w: w == word)).alias("found")))
    found = F.filter(counts, lambda entry: entry["found"] > 0)
    return rows.where(F.size("held") > 0).select("nct_id", "kind", F.size("held").alias("length"), found.alias("counts"))


def search_studies(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term_id, term, nct_id, score): every study whose text has all words of a term.

    ``counts`` comes from :func:`word_counts`, ``terms`` from :func:`term_words`.
    Rare words, repeated words and short texts score higher.
    """
    texts = counts.groupBy("kind").agg(F.count(F.lit(1)).alias("studies"), F.avg("length").alias("mean_length"))
    hits = counts.select("nct_id", "kind", "length", F.inline("counts"))
    holders = hits.groupBy("kind", "word").agg(F.count(F.lit(1)).alias("holders"))
    weighed = terms.join(holders, ["kind", "word"]).join(texts, "kind")
    rarity = F.log(1 + (F.col("studies") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = rarity * 2.2 * F.col("found") / (F.col("found") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    scored = hits.join(weighed, ["kind", "word"]).groupBy("term_id", "term", "nct_id", "needed")
    return scored.agg(F.sum(weight).alias("score"), F.count(F.lit(1)).alias("have")).where("have = needed").select(
        "term_id", "term", "nct_id", "score"
    )
