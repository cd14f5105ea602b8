"""A prefix tree of conversations that were rebuilt from two parts, without rebuilding them.

A run of turns has a fingerprint: the sum of its turns' hashes, each times a power of a base by
its place. Fingerprints of two runs combine into that of the runs joined, and the fingerprint of
a run's end follows from those of the whole and of its beginning. So each rebuilt prefix gets its
fingerprint from sums over the stored conversations. Prefixes with equal fingerprints are one
node; that their turns are equal is verified against the stored turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinreg.llm.positions import numbered

#: Primes under 2^31, so that products fit 64 bits, and the bases tried until no fingerprints clash.
PRIMES, BASES = (2_147_483_647, 2_147_483_629), (1_000_003, 998_244_353, 715_827_883)
WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation, or ids of a node, that are handled together.
PIECE = 1024
NODE = ("depth", "f0", "f1")


def power(base: int, prime: int, exponent: Column) -> Column:
    """base^exponent modulo a prime, for exponents from 0 to 2^31 - 1."""
    squares = F.array(*(F.struct(F.lit(1 << j).alias("bit"), F.lit(pow(base, 1 << j, prime)).cast("long").alias("by")) for j in range(31)))
    return F.aggregate(squares, F.lit(1).cast("long"), lambda done, s: F.when(exponent.cast("long").bitwiseAND(s["bit"]) > 0, done * s["by"] % prime).otherwise(done))


def earlier(rows: DataFrame, group: str, at: str, sums: dict[str, str]) -> DataFrame:
    """Add the sum of columns over the rows of the same group with a smaller `at`.

    Long groups are summed in pieces, so that no task holds one whole.
    """
    cut = rows.withColumn("_piece", F.floor(F.col(at) / PIECE))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "_piece").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.groupBy(group, "_piece").agg(*(F.sum(c).alias(f"_s_{c}") for c in sums))
    pieces = pieces.select(group, "_piece", *(F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_b_{c}") for c in sums))
    own = cut.select("*", *(F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_i_{c}") for c in sums))
    joined = own.join(pieces, [group, "_piece"])
    return joined.select(*rows.columns, *((F.col(f"_b_{c}") + F.col(f"_i_{c}")).alias(to) for c, to in sums.items()))


def stored_turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, at, x, words): every turn's place in its conversation, hash and number of words."""
    whole = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = conversations.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), F.xxhash64(*whole).alias("x"), F.regexp_count(whole[1], F.lit(WORD)).cast("long").alias("words")
    )
    piece = F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(1 << 62)))
    order = rows.withColumn("order", F.struct("turn", "x"))
    return numbered(order, "conv", "order", "at", piece=piece).select("conv", F.col("at").cast("long").alias("at"), "x", "words")


def clash(conversations: DataFrame, role: str, text: str) -> bool:
    """Whether two different turns have the same hash."""
    whole = conversations.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(to) for c, to in ((role, "role"), (text, "text"))))
    seen = whole.groupBy(F.xxhash64("role", "text")).agg(*(f(c).alias(f"{c}{k}") for c in ("role", "text") for k, f in enumerate((F.min, F.max))))
    return not seen.where("role0 <> role1 or text0 <> text1").isEmpty()


def memberships(turns: DataFrame, block: int, heads: int, base: int) -> DataFrame:
    """(conv, depth, f0, f1, p0, p1, x, words): every prefix of every rebuilt conversation.

    f is the fingerprint of the prefix, p that of the prefix without its last turn x.
    """
    primes = dict(enumerate(PRIMES))
    terms = turns.withColumns({f"t{k}": F.pmod("x", F.lit(p)) * power(base, p, F.col("at")) % p for k, p in primes.items()})
    hashed = earlier(terms, "conv", "at", {f"t{k}": f"b{k}" for k in primes})
    hashed = hashed.select("conv", "at", "x", "words", *((F.col(f"b{k}") % p).alias(f"b{k}") for k, p in primes.items()), *(((F.col(f"b{k}") + F.col(f"t{k}")) % p).alias(f"a{k}") for k, p in primes.items())).checkpoint()

    taken = F.crc32(F.col("conv").cast("string").cast("binary")) % heads
    last = F.max(F.when(F.col("at") == taken - 1, F.struct("a0", "a1")))
    convs = hashed.groupBy("conv").agg(last.alias("own")).select("conv", "own", taken.alias("taken"), (F.col("conv") - F.col("conv") % block).alias("from"))
    first = hashed.where((F.col("at") < heads - 1) & (F.col("conv") % block == 0)).withColumnRenamed("conv", "from")
    begun = convs.join(first, "from").where(F.col("at") < F.col("taken"))
    known = begun.groupBy("conv").agg(F.count("*").alias("got"), F.max(F.struct("at", "a0", "a1")).alias("head"))
    parts = convs.join(known, "conv", "left").select("conv", "taken", "own", "head", F.coalesce("got", F.lit(0)).alias("got"))

    def moved(part: str, k: int) -> Column:
        """Fingerprint of the head joined with the turns after the first `taken`, up to here."""
        prime, start = primes[k], F.coalesce(F.col(f"head.a{k}"), F.lit(0))
        back = F.element_at(F.array(*(F.lit(pow(base, -j, prime)).cast("long") for j in range(heads))), (F.col("taken") - F.col("got") + 1).cast("int"))
        return (start + F.pmod(F.col(f"{part}{k}") - F.coalesce(F.col(f"own.a{k}"), F.lit(0)), F.lit(prime)) * back) % prime

    tail = hashed.join(parts, "conv").where(F.col("at") >= F.col("taken"))
    tail = tail.select("conv", (F.col("got") + F.col("at") - F.col("taken") + 1).alias("depth"), *(moved(part, k).alias(f"{to}{k}") for part, to in (("a", "f"), ("b", "p")) for k in primes), "x", "words")
    head = begun.select("conv", F.col("at") + 1, "a0", "a1", "b0", "b1", "x", "words")
    zero = F.lit(0).cast("long")
    return tail.union(head).union(convs.select("conv", *[zero] * 7))


def id_digests(ends: DataFrame) -> DataFrame:
    """(depth, f0, f1, digest): SHA-256 of the ids of each node, in order, joined by commas.

    Ids come in sorted parts and are hashed one part after another, so memory stays bounded.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if own != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield packed(done)
        if node:
            yield packed([(*node, digest.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "digest"])

    ids = F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",")
    parts = ends.groupBy(*NODE, F.floor(F.col("conv") / PIECE).alias("part")).agg(ids.alias("ids"))
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids").mapInArrow(hashed, "depth long, f0 long, f1 long, digest string")


def prefix_tree(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block: int = 20, heads: int = 4) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    Turns are ordered by `turn`, null first; turns of the same number follow in an order fixed
    by their contents. Conversation c is rebuilt from the first h turns of conversation
    c - c % `block` and its own turns after its first h, with h the CRC-32 of c modulo `heads`.
    Null roles and texts are empty; rows without a conversation id are left out, and so are
    other columns. A repeated row is a turn of its own.

    Columns: conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that members needn't store again, over the subtree) and ends_sha256 (of
    the ids of members that end here).
    """
    if clash(conversations, role, text):
        raise ValueError("two different turns have the same hash")
    turns = stored_turns(conversations, conv, turn, role, text).checkpoint()
    for base in BASES:
        members = memberships(turns, block, heads, base).checkpoint()
        same = [f(c).alias(f"{c}{at}") for c in ("p0", "p1", "x") for at, f in (("", F.min), ("_", F.max))]
        nodes = members.groupBy(*NODE).agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), *same).checkpoint()
        if nodes.where("p0 <> p0_ or p1 <> p1_ or x <> x_").isEmpty():
            break
    else:
        raise ValueError("different prefixes have the same fingerprint")

    up = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1"))
    counted = nodes.join(up.groupBy(*NODE).agg(F.count("*").alias("n_children")), [*NODE], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    valued = counted.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}).drop("words", "x", "x_", "p0_", "p1_").checkpoint()

    # A node's subtree holds the deeper nodes of its own smallest member, and for each other
    # member all nodes of which that one is the smallest.
    totals = valued.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("all_saved"))
    others = members.join(totals, F.col("conv") == F.col("conv_id")).groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("all_saved").alias("all_saved"))
    summed = earlier(valued, "conv_id", "depth", {"leaf": "leaf_before", "saved": "saved_before"}).join(others, [*NODE])

    ends = members.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("node")).select("conv", "node.*")
    parents = valued.select((F.col("depth") + 1).alias("depth"), F.col("f0").alias("p0"), F.col("f1").alias("p1"), F.col("conv_id").alias("parent_conv_id"))
    result = summed.join(parents, ["depth", "p0", "p1"], "left").join(id_digests(ends), [*NODE], "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") - F.col("leaf_before")).alias("n_leaves"),
        (F.col("all_saved") - F.col("saved_before")).alias("saved_tokens"), F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
