"""Documents that contain passages of a benchmark, by a prefix-filtered set join.

Every run of `window` words of a benchmark item is a window. Its shingles are ordered by how
rare they are in the documents; a document that contains the window also contains its rarest
shingle, so that one alone is joined. Where it meets the text, the window's place follows from
the shingle's, must lie within the text, and is compared word by word. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What replaces ASCII characters: capitals become small letters, all but letters and digits blanks.
PLAIN = {chr(c): chr(c).lower() if chr(c).isupper() else " " for c in range(128) if chr(c).isupper() or not chr(c).isalnum()}
#: Words of a shingle.
SHINGLE = 3
#: Windows that are sent to all executors at once; larger benchmarks are searched in blocks.
BROADCAST = 1 << 20
#: Most 64-bit words of the bit map that shingles are checked against before any join.
MARKS = 1 << 16


def words_of(text: str) -> Column:
    """The words of a text column: runs of letters, digits and characters outside ASCII, A to Z in lower case."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "".join(PLAIN), "".join(PLAIN.values()))
    return F.array_remove(F.split(plain, " "), "")


def gram(words: Column, size: int, at: Column) -> Column:
    """Hash of the `size` words that begin at a place."""
    return F.xxhash64(F.lit(size), *(F.get(words, at + k) for k in range(size)))


def places(words: Column, size: int) -> Column:
    """Where the runs of `size` words begin; empty if there are fewer words."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))


def bit_map(grams: DataFrame, count: int) -> Column:
    """A bit for each hash in `gram`, as an array of a power of two of 64-bit words.

    It has a bounded size: with very many hashes it lets more pass, but never drops one.
    """
    size = min(MARKS, 1 << max(4, count // 4).bit_length())
    word, bit = F.shiftrightunsigned("gram", 6).bitwiseAND(size - 1), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("gram").bitwiseAND(63).cast("int"))
    marks = dict(grams.groupBy(word).agg(F.bit_or(bit)).collect())
    return F.split(F.lit(",".join(str(marks.get(k, 0)) for k in range(size))), ",").cast("array<bigint>")


def marked(marks: Column, size: Column, hashed: Column) -> Column:
    """Whether a hash's bit is set."""
    word = F.get(marks, F.shiftrightunsigned(hashed, 6).bitwiseAND(size - 1).cast("int"))
    return F.call_function("shiftrightunsigned", word, hashed.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1


def windows_of(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(item, words) for every window of every item; an item with fewer words is one window."""
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"), words_of(text).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return items.select("item", F.explode_outer(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words")).distinct()


def met_places(docs: DataFrame, key: str, text: str, wanted: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """(row, n, at, gram, begin, near): places whose shingle may be among `wanted`, with the words around.

    Each document also has one row with null `gram`. `row` tells documents apart by key and
    text. Only a bit map of the wanted shingles is looked at, so some places match none.
    """
    count = wanted.count()
    marks = bit_map(wanted, count)
    size = F.size(marks)
    name = F.struct(F.col(key).alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    whole = docs.select(name.alias("row"), words_of(text).alias("words"))
    words = F.col("words")

    def found(length: int) -> Column:
        begin = lambda at: F.greatest(at - window, F.lit(0))
        some = F.filter(places(words, length), lambda at: marked(marks, size, gram(words, length, at)))
        return F.transform(some, lambda at: F.struct(at.alias("at"), gram(words, length, at).alias("gram"), begin(at).alias("begin"), F.slice(words, begin(at) + 1, 2 * window).alias("near")))

    none = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("gram"), F.lit(0).alias("begin"), F.lit(None).cast("array<string>").alias("near")))
    # Every list has a row, so the outer form changes nothing but that the optimizer does not
    # test the lists for emptiness first, which would cut each text anew for every place.
    return whole.select("row", F.size(words).alias("n"), F.concat(none, *map(found, sizes)).alias("places")).select("row", "n", F.inline_outer("places"))


def window_shingles(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """(window, offset, gram) for every shingle of every window."""
    words = F.col("words")
    own = F.array().cast("array<struct<offset:int,gram:bigint>>")
    for size in sizes:
        some = F.transform(places(words, size), lambda at: F.struct(at.alias("offset"), gram(words, size, at).alias("gram")))
        own = F.when(F.least(F.size(words), F.lit(SHINGLE)) == size, some).otherwise(own)
    return windows.select("window", F.inline_outer(own))


def blocks(table: DataFrame, by: str, rows: int) -> list[DataFrame]:
    """The table in parts of about BROADCAST rows."""
    parts = max(1, -(-rows // BROADCAST))
    return [table.where(F.pmod(F.xxhash64(by), F.lit(parts)) == k) for k in range(parts)]


def covered(spans: Column) -> Column:
    """Number of places inside any of some spans (start, stop)."""
    step = lambda done, x: F.struct(F.greatest(done["upto"], x["stop"]).alias("upto"), (done["total"] + F.greatest(x["stop"] - F.greatest(x["start"], done["upto"]), F.lit(0))).alias("total"))
    return F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total")), step)["total"]


def contained(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: key, n_words, n_hit, items (sorted, as strings).

    `n_hit` counts the words inside any occurrence of a window, `items` names the benchmark
    items with a window that occurs. Null and empty texts have no words and no hits; items
    without an id or without words are left out. Repeated rows and keys, null among them, each
    have a row of their own. Other columns of both tables are ignored.
    """
    owners = windows_of(benchmark, item, item_text, window)
    windows = owners.select("words").distinct().withColumn("window", F.monotonically_increasing_id()).checkpoint()
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("size")).distinct().orderBy("size").collect()] or [SHINGLE]
    grams = window_shingles(windows, sizes).checkpoint()
    near = met_places(docs, key, text, grams.select("gram").distinct(), sizes, window).checkpoint()
    seen = near.where(F.col("gram").isNotNull()).groupBy("gram").count()
    rare = grams.join(seen, "gram").groupBy("window").agg(F.min(F.struct("count", "gram", "offset")).alias("rarest"), F.count("*").alias("met"), F.max("offset").alias("last"))
    # A window with a shingle that no document has occurs nowhere.
    rare = windows.join(rare.where("met = last + 1"), "window").select("window", F.col("words").alias("sought"), "rarest.gram", "rarest.offset").checkpoint()

    found = near.where("at < 0").select("row", "n", *(F.lit(None).cast(kind).alias(c) for c, kind in (("window", "long"), ("start", "int"), ("stop", "int"))))
    for block in blocks(rare, "window", rare.count()):
        start, size = F.col("at") - F.col("offset"), F.size("sought")
        met = near.join(F.broadcast(block), "gram").where((start >= 0) & (start + size <= F.col("n")))
        same = met.where(F.slice("near", start - F.col("begin") + 1, size) == F.col("sought"))
        found = found.union(same.select("row", "n", "window", start.alias("start"), (start + size).alias("stop")))
    found = found.checkpoint()

    span = F.when(F.col("window").isNotNull(), F.struct("start", "stop"))
    hits = found.groupBy("row").agg(F.count_if(F.col("window").isNull()).alias("copies"), F.max("n").alias("n"), F.collect_set(span).alias("spans"))
    named = found.where(F.col("window").isNotNull()).select("row", "window").distinct().join(owners.join(windows, "words").select("window", "item"), "window")
    named = named.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    result = hits.join(named, "row", "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return result.select(F.col("row.key").alias(key), F.col("n").cast("long").alias("n_words"), covered(F.col("spans")).cast("long").alias("n_hit"), items.alias("items"))
