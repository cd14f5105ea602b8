"""Exact similarity join of documents on the Jaccard index of their word n-grams.

All n-grams have one global order: frequent ones last, then those of common words, else by
hash. Linked documents must share some of the first n-grams of both, which finds candidates. To
verify them, the n-grams are cut into fragments by hash; each fragment counts the overlap of the
candidates' parts in it, and the partial overlaps are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinreg.llm.benchmark_overlap import bit_map, marked
from clinreg.llm.components import smallest_reachable
from clinreg.llm.text_arrays import chunks, mixed, runs, shingles, utf8, word_hashes

#: Frequent n-grams that are known as such; more would only save time, not change results.
FREQUENT = 1 << 18
#: N-grams of a task that are searched for frequent ones together.
WATCHED = 1 << 22
#: Slots that words are counted in, and how many of a task's words make a slot common.
SLOTS, COMMON = 1 << 16, 1 << 14
#: Documents that share an n-gram and are paired all with all; larger sets are chained.
PAIRED = 32
#: Candidates of one block and their n-grams. Each block of a cluster meets all others, so small
#: ones would be sent many times.
BLOCK, BLOCK_GRAMS = 1024, 1 << 21
#: Parts that the n-grams are cut into, and candidates of one task.
FRAGMENTS, SHARD = 4, 1000


def digest(grams: np.ndarray) -> int:
    """One number for a set of n-grams, the same for equal sets."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([grams.sum() * np.uint64(3) + np.bitwise_xor.reduce(grams)], np.uint64)).view(np.int64)[0])


def word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the words of each text; none for null and for texts without words."""
    data, starts = utf8(texts)
    for low, high in chunks(starts):
        hashes, _, begins = word_hashes(data, starts[low : high + 1])
        for a, b in zip(begins[:-1], begins[1:]):
            yield hashes[a:b]


def slots(words: np.ndarray) -> np.ndarray:
    """Where words are counted; some share a slot."""
    return (words >> np.uint64(48)).astype(np.int64) % SLOTS


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def profiled(docs: DataFrame, words: int) -> DataFrame:
    """Documents (id, n, digest), and how often tasks saw repeated n-grams (gram, seen) and common words (slot, seen)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "digest", "gram", "slot", "seen"]
        held, known, size, counted = [], set(), 0, np.zeros(SLOTS, np.int64)

        def rows(**columns: pa.Array) -> pa.RecordBatch:
            none = pa.nulls(len(next(iter(columns.values()))), pa.int64())
            return pa.RecordBatch.from_arrays([columns.get(c, none) for c in names], names)

        def repeated() -> pa.RecordBatch:
            grams, seen = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, int))
            return rows(gram=signed(grams[seen > 1]), seen=pa.array(seen[seen > 1], pa.int64()))

        for batch in batches:
            counts, digests = [], []
            for hashes in word_lists(batch.column(1)):
                np.add.at(counted, slots(hashes), 1)
                grams = shingles(hashes, words)
                counts.append(len(grams))
                digests.append(digest(grams) if len(grams) else None)
                if digests[-1] not in known:
                    held.append(grams)
                    size += len(grams)
                    known.add(digests[-1])
                if size > WATCHED:
                    yield repeated()
                    held, size, known = [], 0, set()
            yield rows(id=batch.column(0), n=pa.array(counts, pa.int64()), digest=pa.array(digests, pa.int64()))
        yield repeated()
        common = np.flatnonzero(counted * COMMON > counted.sum())
        yield rows(slot=pa.array(common), seen=pa.array(counted[common]))

    return docs.mapInArrow(read, "id long, n long, digest long, gram long, slot long, seen long")


def least_shared(n, percent: int):
    """How many of its first n-grams a set of `n` shares at least with every linked set that is not smaller."""
    return np.minimum(-(-percent * n // 100), 1 + n // 20)


def first_grams(hashes: np.ndarray, words: int, percent: int, frequent: np.ndarray, seen: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a text, and those at the front of the order, which linked documents share."""
    grams, at = np.unique(runs(hashes, words), return_index=True)
    n = len(grams)
    size = n + percent * -n // 100 + int(least_shared(n, percent))
    total = np.r_[0, np.cumsum(weights[slots(hashes)])]
    common = total[np.minimum(at + words, len(hashes))] - total[at]
    near = np.minimum(np.searchsorted(frequent, grams), max(0, len(frequent) - 1))
    often = np.where(frequent[near] == grams, seen[near], 0) if len(frequent) else np.zeros(n, int)
    return grams, grams[np.lexsort((grams, common, often))[:size]]


def fronts(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, seen: np.ndarray, weights: np.ndarray) -> DataFrame:
    """(gram, digest, n) for the first n-grams of every distinct set in a task; n is the set's size."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            fronts_, digests, sizes = [np.zeros(0, np.uint64)], [], []
            for hashes in word_lists(batch.column(1)):
                if not len(hashes):
                    continue
                grams, front = first_grams(hashes, words, percent, frequent, seen, weights)
                if (name := digest(grams)) in known:
                    continue
                known.add(name)
                fronts_.append(front)
                digests.append(name)
                sizes.append(len(grams))
            lengths = [len(f) for f in fronts_[1:]]
            columns = [signed(np.concatenate(fronts_)), pa.array(np.repeat(np.array(digests, np.int64), lengths)), pa.array(np.repeat(np.array(sizes, np.int32), lengths))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "digest", "n"])

    return docs.mapInArrow(read, "gram long, digest long, n int")


def meetings(percent: int):
    """Pairs (a, b, shared) of sets that have an n-gram in common, from rows sorted by n-gram and size.

    Sets whose sizes alone rule out a link are not paired. Of more than PAIRED sets with the
    same n-gram and similar sizes only neighbours are paired, with `shared` 0: they count as
    candidates whatever else they share.
    """

    def pairs(gram: np.ndarray, name: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        # Sizes ascend, so where two neighbours differ too much, so do all sets on either side.
        begins = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (100 * n[:-1] < percent * n[1:])]) if len(gram) else np.zeros(0, int)
        sizes = np.diff(np.r_[begins, len(gram)])
        group, crowd = np.repeat(begins, sizes), np.repeat(sizes, sizes) > PAIRED
        out = []
        for step in range(1, PAIRED):
            same = np.flatnonzero(group[step:] == group[:-step]) if step < len(gram) else []
            if not len(same):
                break
            same = same[~crowd[same]] if step > 1 else same
            same = same[100 * n[same] >= percent * n[same + step]]
            out.append((name[same], name[same + step], np.where(crowd[same], 0, least_shared(n[same], percent))))
        a, b, s = (np.concatenate([o[k] for o in out]) if out else np.zeros(0, np.int64) for k in range(3))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(s.astype(np.int32))], ["a", "b", "shared"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            gram, name, n = (np.concatenate([h, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for h, c in zip(held, batch.columns))
            if not len(gram):
                continue
            new = np.r_[True, (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])]
            rows = gram[new], name[new], n[new]
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last:
                yield pairs(*(r[:last] for r in rows))
            held = tuple(r[last:] for r in rows)
            if len(held[0]) > 100_000:
                yield pairs(*held)
                held = tuple(h[-PAIRED - 1 :] for h in held)
        yield pairs(*held)

    return read


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of each set in `a` with each set in `b`."""
    counts = np.zeros((len(a), len(b)), np.float32)
    (all_a, of_a), (all_b, of_b) = ((np.concatenate(x), np.repeat(np.arange(len(x)), list(map(len, x)))) for x in (a, b))
    common = np.intersect1d(all_a, all_b)
    if a is b:
        values, times = np.unique(all_a, return_counts=True)
        common = values[times > 1]
    if len(common):
        found = []
        for grams, owner in ((all_a, of_a), (all_b, of_b)):
            at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
            hit = common[at] == grams
            order = np.argsort(at[hit], kind="stable")
            found.append((at[hit][order], owner[hit][order]))
        for low in range(0, len(common), 4096):
            marks = []
            for (at, owner), size in zip(found, counts.shape):
                part = slice(*np.searchsorted(at, [low, low + 4096]))
                mark = np.zeros((size, min(4096, len(common) - low)), np.float32)
                mark[owner[part], at[part] - low] = 1
                marks.append(mark)
            counts += marks[0] @ marks[1].T
    return counts.astype(np.int32)


def partial_overlaps(rows: pd.DataFrame) -> pd.DataFrame:
    """Overlaps within one fragment of the order, a matrix per pair of blocks."""
    out = []
    rows = rows.sort_values("digest").drop_duplicates(["cluster", "low", "high", "digest"])
    for (cluster, low, high), group in rows.groupby(["cluster", "low", "high"]):
        sides = [group[group["block"] == k] for k in ((low,) if low == high else (low, high))]
        if any(not len(s) for s in sides):
            continue
        sets = [[np.frombuffer(g, np.uint64) for g in s["grams"]] for s in sides]
        members = [s[["digest", "n", "copies"]].to_numpy().tobytes() for s in sides]
        counts = overlaps(sets[0], sets[-1])
        counts = counts.astype(np.uint16 if counts.max() < 1 << 16 else np.uint32)
        out.append((rows["shard"].iloc[0], cluster, low, high, members[0], members[-1], counts.tobytes()))
    return pd.DataFrame(out, columns=["shard", "cluster", "low", "high", "left", "right", "counts"])


def stars(linked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, rows, columns) for each connected part of a matrix of links, with the part's first row."""
    left = linked.any(axis=1)
    for first in range(len(linked)):
        if not left[first]:
            continue
        rows, columns, new = np.zeros(len(linked), bool), np.zeros(linked.shape[1], bool), np.array([first])
        while len(new):
            rows[new] = True
            added = linked[new].any(axis=0) & ~columns
            columns |= added
            new = np.flatnonzero(linked[:, added].any(axis=1) & ~rows)
        left &= ~rows
        yield first, np.flatnonzero(rows), np.flatnonzero(columns)


def summed(percent: int):
    """Links between sets from the sums of their partial overlaps.

    Rows (a, b, 0) are as few as connect the sets that links connect. A row (a, a, n) says that
    each document with set a is linked to n documents with other sets of the block.
    """

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((0, 3), np.int64)]
        for (_, low, high), group in rows.groupby(["cluster", "low", "high"]):
            left, right = (np.frombuffer(group[c].iloc[0], np.int64).reshape(-1, 3) for c in ("left", "right"))
            common = np.zeros(len(left) * len(right), np.int64)
            for counts in group["counts"]:
                common += np.frombuffer(counts, f"u{len(counts) // len(common)}")
            common = common.reshape(len(left), len(right))
            linked = (100 + percent) * common >= percent * (left[:, 1][:, None] + right[:, 1])
            if low == high:
                np.fill_diagonal(linked, False)
            for own, others in ((left, linked @ right[:, 2]), (right, left[:, 2] @ linked))[: 1 if low == high else 2]:
                some = others > 0
                out.append(np.stack([own[some, 0], own[some, 0], others[some]], axis=1))
            for first, rows_, columns in stars(linked):
                reached = np.r_[left[rows_, 0], right[columns, 0]]
                reached = np.unique(reached[reached != left[first, 0]])
                out.append(np.stack([np.full(len(reached), left[first, 0]), reached, np.zeros(len(reached), np.int64)], axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["a", "b", "n"])

    return links


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles, n_links and component_id.

    Words are what lies between blanks, tabs and line ends, with A to Z in lower case. A
    document is the set of its runs of `words` words; a shorter one is one run, and one
    without words or with null text is empty. Two documents are linked if their sets' common
    part is at least `percent` hundredths of their union; empty ones have no links.
    `n_links` counts the documents linked to this one directly, and `component_id` is the
    smallest key reachable by links. Keys are whole numbers, not null;
    rows that repeat a key are documents of their own, so links of one are links of its text.

    Documents with equal sets are compared as one. Candidates that many others resemble are
    compared in blocks, so no task holds a whole group.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    read = profiled(rows, words).checkpoint()
    sets = read.where(F.col("n").isNotNull()).select("id", "n", "digest")
    often = read.where(F.col("gram").isNotNull()).groupBy("gram").agg(F.sum("seen").alias("seen")).withColumn("height", F.floor(4 * F.log2("seen")))
    heights, room, lowest = sorted(often.groupBy("height").count().collect(), reverse=True), FREQUENT, 1 << 30
    for height, count in heights:
        room -= count
        lowest = height if room >= 0 else lowest
    often = often.where(F.col("height") >= lowest).select("gram", "seen").toPandas()
    frequent, seen = often["gram"].to_numpy(np.int64).view(np.uint64), often["seen"].to_numpy(np.int64)
    order = np.argsort(frequent)
    common = read.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.sum("seen").alias("seen")).toPandas()
    weights = np.zeros(SLOTS, np.int64)
    weights[common["slot"].to_numpy(np.int64)] = np.ceil(4 * np.log2(1 + common["seen"].to_numpy(float) / common["seen"].sum() * COMMON))

    front = fronts(rows, words, percent, frequent[order], seen[order], weights).repartition("gram").sortWithinPartitions("gram", "n", "digest")
    met = front.mapInArrow(meetings(percent), "a long, b long, shared int").groupBy("a", "b").agg(F.count("*").alias("times"), F.min("shared").alias("shared"))
    clusters = smallest_reachable(met.where("times >= shared")).checkpoint()

    first = sets.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("n").alias("n"))
    members = clusters.join(first, F.col("node") == F.col("digest")).select("id", F.col("component").alias("cluster"), "digest", "copies", "n").checkpoint()
    crowd = members.groupBy("cluster").agg(F.count("*").alias("size"), F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_GRAMS)).alias("blocks"))
    candidates, sent = crowd.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum(F.col("size") * F.col("blocks")), F.lit(0))).first()
    members = members.join(crowd, "cluster").select("id", "cluster", "digest", "copies", "blocks", F.pmod(F.xxhash64("digest"), "blocks").alias("block"))
    shards = max(1, sent // SHARD)
    # Few texts are candidates; a bit map keeps most others out of the join's shuffle.
    marks = bit_map(members.select(F.xxhash64("id").alias("gram")), candidates)
    some = rows.where(marked(marks, F.size(marks), F.xxhash64("id")))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, counts, cuts = [], [], [[] for _ in range(FRAGMENTS)]
            for hashes, name in zip(word_lists(batch.column("text")), batch.column("digest").to_pylist()):
                grams = shingles(hashes, words)
                own.append(len(grams) > 0 and digest(grams) == name)
                counts.append(len(grams))
                ends = np.searchsorted(grams, np.array([k * (2**64 // FRAGMENTS) for k in range(1, FRAGMENTS)], np.uint64))
                for k, part in enumerate(np.split(grams, ends)):
                    cuts[k].append(part.tobytes())
            same = [batch.column(c) for c in ("cluster", "digest", "copies", "blocks", "block")]
            for k in range(FRAGMENTS):
                fragment = pa.array(np.full(len(batch), k, np.int32))
                part = pa.RecordBatch.from_arrays([*same, pa.array(counts, pa.int64()), fragment, pa.array(cuts[k], pa.binary())], ["cluster", "digest", "copies", "blocks", "block", "n", "fragment", "grams"])
                yield part.filter(pa.array(own, pa.bool_()))

    cut = some.join(members, "id").mapInArrow(parts, "cluster long, digest long, copies long, blocks long, block long, n long, fragment int, grams binary")
    meeting = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    meeting = meeting.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    meeting = meeting.withColumn("shard", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(shards))).drop("blocks", "other")
    partial = meeting.groupBy("shard", "fragment").applyInPandas(partial_overlaps, "shard long, cluster long, low long, high long, left binary, right binary, counts binary")
    links = partial.groupBy("shard").applyInPandas(summed(percent), "a long, b long, n long").checkpoint()

    none = F.lit(None).cast("long")
    copied = first.where("copies > 1").select("digest", (F.col("copies") - 1).alias("links"), none.alias("component"))
    near = links.where("a = b").select("a", "n", none)
    known = copied.union(near).union(smallest_reachable(links).select("node", F.lit(0).cast("long"), "component"))
    known = known.groupBy("digest").agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    joined = sets.join(known, "digest", "left").withColumn("part", F.coalesce("component", "digest"))
    smallest = joined.where(F.col("part").isNotNull()).groupBy("part").agg(F.min("id").alias("least"))
    return joined.join(smallest, "part", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
