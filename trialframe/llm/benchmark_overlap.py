"""Documents that hold test items, by size-partitioned MinHash containment search.

A set's sketch keeps the smallest hash of each of its registers. A short item
inside a long document shares few registers with it unless both are sketched at
the document's own scale, so documents are partitioned by set size: partition p
has 2**p registers, two to four for each shingle of its documents, and every item
is sketched once for each partition. One common register makes a candidate; the
exact overlap of the whole shingle sets decides.

A shared shingle is not the smallest of its register in up to 21 % of cases, so the
sketches serve only items of which at least FEW shingles must be there; those are
missed with a probability below 1e-5. Shorter items are looked up by every shingle of
a document and never missed. An item of fewer than WIDTH words is one run of its own
length and is looked up among the document's runs of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.blocks import likely_in, saved, without
from trialframe.session import work_dir

WIDTH = 5
BLANKS = " \t\n\v\f\r"
THRESHOLD = 75
LARGEST_PARTITION = 40
FEW = 8


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; an empty text has one empty word."""
    return F.split(F.btrim(F.lower(text), F.lit(BLANKS)), f"[{BLANKS}]+")


def shingles(text: Column, widths: Sequence[int] = (WIDTH,)) -> Column:
    """Sorted distinct hashes of word runs of each width; a shorter text is one run, an empty one none."""

    def runs(words: Column) -> Column:
        def of(width: int) -> Column:
            # Positions after the end are null, which the hash passes over.
            every = F.transform(words, lambda word, at: F.xxhash64(word, *[F.get(words, at + n) for n in range(1, width)]))
            return F.slice(every, 1, F.greatest(F.size(words) - (width - 1), F.lit(1)))

        return F.concat(*map(of, widths)) if len(widths) > 1 else of(widths[0])

    words = F.transform(words_of(text), lambda word: F.xxhash64(word))
    hashes = F.when(F.btrim(text, F.lit(BLANKS)) != "", _with(words, runs))
    return F.coalesce(F.sort_array(F.array_distinct(hashes)), F.array().cast("array<long>"))


def partition_of(size: Column) -> Column:
    return (F.ceil(F.log2(F.greatest(size, F.lit(1)))) + 1).cast("int")


def register_minima(sets: DataFrame, hashes: str, scale: str) -> DataFrame:
    """``sets`` without its sorted hashes, one row (least) for each register's smallest.

    A register is the leading ``scale`` bits, so its smallest hash is the first
    of the sorted array that has them.
    """
    kept = [c for c in sets.columns if c != hashes]
    before = F.concat(F.array(F.lit(None).cast("long")), F.slice(hashes, 1, F.size(hashes) - 1))
    each = sets.where(F.size(hashes) > 0).select(*kept, F.inline(F.arrays_zip(F.col(hashes).alias("least"), before.alias("before"))))

    def register(value: str) -> Column:
        return F.call_function("shiftrightunsigned", F.col(value), F.lit(64) - F.col(scale))

    return each.where(F.col("before").isNull() | (register("least") != register("before"))).drop("before")


def _sketched(docs: DataFrame, tests: DataFrame, threshold: int) -> DataFrame:
    """(doc_id, item_id) where a document and an item have the smallest hash of a register in common."""
    scales = F.sequence(partition_of(F.size("wanted") * threshold / 100), F.lit(LARGEST_PARTITION))
    sketches = register_minima(tests.select("item_id", "wanted", F.explode(scales).alias("scale")), "wanted", "scale")
    # The one-element explode keeps the optimiser from computing the set anew for each use.
    sets = docs.select("doc_id", F.explode(F.array(shingles(F.col("text")))).alias("held"))
    registers = register_minima(sets.withColumn("scale", partition_of(F.size("held"))), "held", "scale")
    sketches = saved(sketches, "benchmark-sketches")
    return likely_in(registers, sketches, "scale", "least").join(sketches, ["scale", "least"]).select("doc_id", "item_id")


def contaminated(docs: DataFrame, items: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) where a document holds a test item.

    An item is held when 100 * shared >= threshold * item_shingles, at any length. Null and
    empty texts, and rows without an id, hold nothing and are held by nothing.
    Repeated rows count once.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "benchmark")
    tests = items.where("item_id is not null").select(
        "item_id", shingles(F.col("text")).alias("wanted"), F.least(F.size(words_of(F.col("text"))), F.lit(WIDTH)).alias("width")
    )
    tests.where("size(wanted) > 0").distinct().write.parquet(f"{folder}/items")
    tests = spark.read.parquet(f"{folder}/items")
    widths = sorted({WIDTH, *(row["width"] for row in tests.select("width").distinct().collect())})
    needed = F.ceil(F.size("wanted") * threshold / 100).cast("int")
    known = docs.where("doc_id is not null")
    found = _sketched(known, tests.where(needed >= FEW), threshold)
    few = tests.where(needed < FEW)
    if not few.isEmpty():
        # A document that holds ``needed`` shingles of an item has one of any ``size - needed + 1``.
        keys = few.select("item_id", F.explode(F.slice("wanted", 1, F.size("wanted") - F.greatest(needed, F.lit(1)) + 1)).alias("run"))
        runs = known.select("doc_id", F.explode(shingles(F.col("text"), widths)).alias("run"))
        keys = saved(keys, "benchmark-runs")
        found = found.union(likely_in(runs, keys, "run").join(keys, "run").select("doc_id", "item_id"))
    found.distinct().write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    texts = likely_in(docs.select("doc_id", "text"), candidates, "doc_id").join(candidates, "doc_id", "left_semi")
    shared = F.size(F.array_intersect("held", "wanted"))
    checked = (
        texts.select("doc_id", shingles(F.col("text"), widths).alias("held"))
        .join(candidates, "doc_id")
        .join(tests, "item_id")
        .select("doc_id", "item_id", shared.alias("shared"), F.size("wanted").alias("item_shingles"))
    )
    return (
        checked.where(F.col("shared") * 100 >= F.col("item_shingles") * threshold)
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The documents that hold no test item, with all their columns.

    Documents without an id are told apart by a 64-bit hash of their text.
    """

    def clean(rows: DataFrame) -> DataFrame:
        found = contaminated(rows, items, threshold).select("doc_id").distinct()
        return without(rows, saved(found, "benchmark-held"), "doc_id")

    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return clean(docs)
    unnamed = clean(nameless.withColumn("doc_id", F.xxhash64("text"))).withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    return clean(docs.where("doc_id is not null")).unionByName(unnamed)
