"""Documents that contain passages of benchmark items, word for word or nearly so.

Three steps, all of them column expressions and joins:

1. Documents that share a word shingle with an item are looked through in full. Windows as long as
   the item are laid where they hold most of its shingles, in whatever order these come.
2. Windows and items get a SimHash fingerprint of their shingles. Fingerprints are indexed in eight
   blocks of eight bits, with up to two bits of a block flipped. Two fingerprints within 23 bits
   differ in at most two bits of some block, so the index finds all of them.
3. The shingles of each pair found, weighted by how often they occur, are compared exactly.

At the similarity limit of 0.8, fingerprints differ in about 10 bits on average with a deviation of 3,
so a radius of 23 bits costs hardly any passage.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import row_key

SHINGLE = 5  # words
SIMILARITY = 0.8
# An alike window shares at least eight ninths of its shingles with the item, so at least three in
# a row. Looking up every third one finds it. Items with fewer shingles need a smaller step.
STRIDE = 3
BLOCK = 8  # bits of a fingerprint indexed together
FLIPS = [0, *(sum(1 << i for i in c) for n in (1, 2) for c in combinations(range(BLOCK), n))]
RADIUS = 23  # bits; beyond it, all eight blocks can differ in three


def words(text: Column) -> Column:
    """Lower-case words of a text; everything but letters, marks and digits separates them."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def shingles(tokens: Column, every: int = 1) -> Column:
    """Hashes of the ``SHINGLE`` words at every ``every``-th word; of all words if there are fewer."""
    last = F.greatest(F.size(tokens) - SHINGLE, F.lit(0))
    return F.when(F.size(tokens) > 0, F.transform(
        F.sequence(F.lit(0), last, F.lit(every)),
        lambda i: F.xxhash64(F.slice(tokens, i + 1, SHINGLE)))).otherwise(F.array().cast("array<bigint>"))


def fingerprint(feature: Column) -> Column:
    """Aggregate: the 64 bits that are set in more than half of a group's hashes.

    Each sum counts three bits at once, 21 binary digits apart; a group can hold 2 million hashes.
    """
    three = (1 << 42) + (1 << 21) + 1
    sums = [F.sum(F.shiftrightunsigned(feature, k).bitwiseAND(F.lit(three))) for k in range(21)]
    packed, highest = F.array(*sums), F.sum(F.shiftrightunsigned(feature, 63))

    def bit(n: Column | int, count: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), n)
        return F.when(count * 2 > F.count("*"), one).otherwise(F.lit(0).cast("long"))

    def counted(n: Column) -> Column:
        return F.call_function("shiftright", F.get(packed, n % 21), F.floor(n / 21).cast("int") * 21).bitwiseAND(
            F.lit((1 << 21) - 1))

    return F.aggregate(F.sequence(F.lit(0), F.lit(62)), bit(F.lit(63), highest),
                       lambda bits, n: bits.bitwiseOR(bit(n, counted(n))))


def _prints(times: DataFrame, owner: str) -> DataFrame:
    """(owner, m, size, print) from how often each ``owner`` holds each shingle: (owner, m, shingle, times).

    Each occurrence of a shingle is hashed with its number, so that a repeated shingle weighs in the
    fingerprint what it weighs in the similarity.
    """
    each = times.select(owner, "m", "shingle", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("n"))
    return each.groupBy(owner, "m").agg(fingerprint(F.xxhash64("shingle", "n")).alias("print"),
                                        F.count("*").alias("size")).checkpoint()


def _indexed(prints: DataFrame, flips: list[int]) -> DataFrame:
    """Each fingerprint with the number and value of its blocks, changed by each of ``flips``."""
    return (prints.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(64 // BLOCK - 1))))
            .withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
            .withColumn("value", F.expr(f"(shiftrightunsigned(print, {BLOCK} * block) & {(1 << BLOCK) - 1}) ^ flip"))
            .drop("flip"))


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = benchmark.select(F.col(id_col).cast("long").alias("item_id"), words(F.col(text_col)).alias("w"))
    # Ids may be null or repeated, so items get numbers of their own.
    return rows.filter(F.size("w") >= SHINGLE).select(
        F.monotonically_increasing_id().alias("item"), "item_id", shingles(F.col("w")).alias("shingles"),
        (F.size("w") - SHINGLE + 1).alias("m")).checkpoint()


def _least_shared(a: Column, b: Column) -> Column:
    """How many shingles two alike lists of ``a`` and ``b`` shingles share at least."""
    return (a + b) * SIMILARITY / (1 + SIMILARITY) - 1e-9


def _windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(key, start, m): the windows of ``m`` shingles that hold most shingles of some item.

    Per item and stretch of ``m`` places, the window with most of the item's shingles is taken among
    those that begin with one. Counting runs over all places once, in order.
    """
    listed = items.select("item", "m", F.explode(F.array_distinct("shingles")).alias("shingle"))
    found = texts.select("key", F.size("shingles").alias("total"), F.posexplode("shingles").alias("at", "shingle")).join(
        listed, "shingle")
    # Each place is counted where it lies and asks, a window later, how many have come since.
    points = found.select("key", "item", "m", "total", "at", F.explode(F.array(
        F.struct(F.col("at").alias("place"), F.lit(1).alias("counts")),
        F.struct((F.col("at") + F.col("m")).alias("place"), F.lit(0).alias("counts")))).alias("p")).select("*", "p.*")
    upto = Window.partitionBy("key", "item").orderBy("place", "counts").rowsBetween(Window.unboundedPreceding, 0)
    counted = points.withColumn("seen", F.sum("counts").over(upto)).groupBy("key", "item", "m", "total", "at").agg(
        (F.max("seen") - F.min("seen") + 1).alias("shared"))
    size = F.least("m", F.col("total") - F.col("at"))
    best = counted.filter(F.col("shared") >= _least_shared(size, F.col("m"))).groupBy(
        "key", "item", "m", F.floor(F.col("at") / F.col("m"))).agg(
        F.max(F.struct("shared", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("key", (-F.col("best.before")).alias("start"), "m").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, start and key.

    An item is found where a window of as many words has a weighted similarity of at least 0.8 in
    shingles of five words; their order doesn't count. The best window found is returned per
    document and item, with the number of its first word. Case, punctuation and white space don't
    count. Items of fewer than five words are never found; null and empty texts neither contain nor
    are anything. ``key`` is the document's ``row_key``: rows repeated under one id are one document,
    and rows without an id are told apart by their texts. Empty tables give no rows.
    """
    id_, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(row_key(id_, text).alias("key"), id_.alias("doc_id"), text.alias("text"))
    items = _items(benchmark, item_id_col, item_text_col)
    stride = min(STRIDE, items.agg(F.min("m")).first()[0] or STRIDE)
    known = items.select(F.explode("shingles").alias("shingle")).distinct()
    # Words are a column of their own, or each shingle would split the text anew.
    sharing = rows.select("key", words(F.col("text")).alias("w")).select(
        "key", F.explode(shingles(F.col("w"), stride)).alias("shingle")).join(
        known, "shingle", "left_semi").select("key").distinct()
    texts = rows.join(sharing, "key", "left_semi").select(
        "key", "doc_id", words(F.col("text")).alias("w")).select("key", "doc_id", shingles(F.col("w")).alias("shingles")).checkpoint()

    windows = _windows(texts, items).withColumn("window", F.monotonically_increasing_id()).checkpoint()
    held = texts.join(windows, "key").select(
        "window", "m", F.explode(F.slice("shingles", F.col("start") + 1, F.col("m"))).alias("shingle")).groupBy(
        "window", "m", "shingle").agg(F.count("*").alias("times")).checkpoint()
    listed = items.select("item", "m", F.explode("shingles").alias("shingle")).groupBy("item", "m", "shingle").agg(
        F.count("*").alias("times"))
    targets = _prints(listed, "item").select("item", "m", F.col("print").alias("target"), F.col("print"))
    near = _indexed(_prints(held, "window"), [0]).join(
        _indexed(targets, FLIPS).drop("print"), ["m", "block", "value"]).filter(
        F.bit_count(F.col("print").bitwiseXOR(F.col("target"))) <= RADIUS).select("window", "item", "m", "size").distinct()

    shared = F.sum(F.least("times", "in_item"))
    # The windows' shingles grow with the documents, so they are not broadcast.
    alike = (near.join(held.drop("m").hint("merge"), "window")
             .join(listed.select("item", "shingle", F.col("times").alias("in_item")), ["item", "shingle"])
             .groupBy("window", "item", "m", "size").agg(shared.alias("shared"))
             .withColumn("similarity", F.col("shared") / (F.col("m") + F.col("size") - F.col("shared")))
             .filter(F.col("similarity") >= SIMILARITY))
    names = texts.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    return (alike.join(windows.select("window", "key", "start"), "window").join(items.select("item", "item_id"), "item")
            .groupBy("key", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
            .join(names, "key")
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "key"))
