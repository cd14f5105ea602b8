"""Word phrases that occur together more often than their parts would by chance.

Phrases are counted level by level. A phrase can only be frequent if its beginning is, so the
frequent phrases of one level form a double-array trie that goes to all tasks. There NumPy
moves the states of all text positions through the trie at once, and counts what follows the
positions that end in an accepting state. Spark sums the counts of all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinreg.llm.text_arrays import BASE, LOWER, SPACES, chunks, mixed, utf8, word_hashes

#: Bytes that end a piece of text, which no phrase crosses.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\v\f\r"]] = True
#: Phrases of one trie; more are counted with several tries, one after another.
TRIE = 1 << 19
#: Positions of a task that are counted together.
HELD = 1 << 21


class Trie:
    """A double-array trie: symbol c leads from state s to slot base[s] + c if that slot's check is s.

    State 0 is the root, and a phrase's last state accepts it. A word is two symbols, the digits
    of its number, so that the followers of very frequent words lie close together.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        """`phrases` holds one phrase per row and one word key per column."""
        self.size = phrases.shape[1]
        self.symbols = np.unique(phrases)
        self.digit = 1 + int(len(self.symbols) ** 0.5)
        room = 2 * phrases.size + 2 * self.digit + 16
        self.base, self.check = np.zeros(room, np.int32), np.full(room, -1, np.int32)
        state = np.zeros(len(phrases), np.int64)
        for words in phrases.T:
            for digit in np.divmod(np.searchsorted(self.symbols, words), self.digit):
                edges, edge_of = np.unique(state * self.digit + digit, return_inverse=True)
                state = self._place(edges // self.digit, edges % self.digit)[edge_of]
        used = 2 + int(np.flatnonzero(self.check >= 0).max(initial=0))
        self.base, self.check = self.base[:used].copy(), self.check[:used].copy()
        self.phrase = np.full(used, -1, np.int32)
        self.phrase[state] = np.arange(len(phrases))

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Find free slots for some edges, sorted by parent; those of large families first."""
        slots = np.zeros(len(parents), np.int64)
        begins = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[begins, len(parents)])
        low = 1
        for k in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            family = slice(begins[k], begins[k] + sizes[k])
            steps = symbols[family] - symbols[begins[k]]
            at, tried = low, max(1, min(64, (1 << 18) // len(steps)))
            while True:
                free = np.flatnonzero(self.check[at : at + tried] < 0) + at
                free = free[free + steps[-1] < len(self.check) - 1]
                fits = np.flatnonzero((self.check[free[:, None] + steps] < 0).all(axis=1))
                if len(fits):
                    break
                at, tried = at + tried, min(2 * tried, max(64, (1 << 18) // len(steps)))
                if at + steps[-1] >= len(self.check) - 1:
                    more = len(self.check)
                    self.check, self.base = np.r_[self.check, np.full(more, -1, np.int32)], np.r_[self.base, np.zeros(more, np.int32)]
            first = free[fits[0]]
            slots[family] = first + steps
            self.check[slots[family]] = parents[begins[k]]
            # Where families hardly fit any more, only single edges are put in later.
            low = max(low, at - 64)
        single = begins[sizes == 1]
        if (short := len(single) + 2 - int((self.check < 0).sum())) > 0:
            self.check, self.base = np.r_[self.check, np.full(short, -1, np.int32)], np.r_[self.base, np.zeros(short, np.int32)]
        slots[single] = (np.flatnonzero(self.check[1:-1] < 0) + 1)[: len(single)]
        self.check[slots[single]] = parents[single]
        self.base[parents[begins]] = slots[begins] - symbols[begins]
        return slots

    def ends(self, keys: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The phrase that begins at each position, as its row, or -1.

        `joined` tells for each word whether the next one follows in the same piece.
        """
        symbol = np.minimum(np.searchsorted(self.symbols, keys), len(self.symbols) - 1)
        known = self.symbols[symbol] == keys
        state, alive = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
        for k in range(self.size):
            if k:
                alive[:-k] &= joined[k - 1 : len(keys) - 1]
                alive[-k:] = False
            n = len(keys) - k
            alive[:n] &= known[k:]
            for digit in np.divmod(symbol[k:], self.digit):
                slot = np.clip(self.base[state[:n]] + digit.astype(np.int64), 0, len(self.check) - 1)
                alive[:n] &= self.check[slot] == state[:n]
                state[:n] = np.where(alive[:n], slot, 0)
        return np.where(alive, self.phrase[state], -1)


def word_arrays(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts of some texts as (keys, joined, text of each word, bytes, first byte, end) arrays.

    A word's key is a hash of its language and its letters, A to Z in lower case.
    """
    data, starts = utf8(texts)
    codes = langs.dictionary_encode()
    names = np.array([int.from_bytes(hashlib.blake2b(str(x).encode(), digest_size=8).digest(), "little") for x in codes.dictionary.to_pylist()] or [0], np.uint64)
    tongue = names[codes.indices.to_numpy(zero_copy_only=False)] if len(langs) else names[:0]
    for low, high in chunks(starts):
        part = data[starts[low] : starts[high]]
        ends = ENDS[part]
        plain = np.where(ends, np.uint8(32), LOWER[part])
        hashes, first, begins = word_hashes(plain, starts[low : high + 1] - starts[low])
        if not len(hashes):
            continue
        owner = np.repeat(np.arange(low, high), np.diff(begins))
        with np.errstate(over="ignore"):
            keys = mixed(hashes + tongue[owner])
        piece = np.cumsum(ends)[first]
        joined = np.r_[(piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]), False]
        gaps = np.r_[np.flatnonzero(SPACES[plain]), len(plain)]
        stop = np.minimum(gaps[np.searchsorted(gaps, first)], starts[owner + 1] - starts[low])
        yield keys, joined, owner, plain, first, stop


def spelled(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The words at some places of a text as an Arrow array."""
    sizes = stop - first
    offsets = np.r_[0, np.cumsum(sizes)]
    letters = data[np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, lang, word, n) of all words of (text, lang) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def summed() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(held)
            keys, at, which = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
            n = np.bincount(which, table["n"].to_numpy(), len(keys)).astype(np.int64)
            yield from table.take(pa.array(at)).set_column(3, "n", pa.array(n)).combine_chunks().to_batches()

        for batch in batches:
            langs = batch.column(1).cast(pa.string())
            for keys, _, owner, data, first, stop in word_arrays(batch.column(0), langs):
                found, at, n = np.unique(keys, return_index=True, return_counts=True)
                words = spelled(data, first[at], stop[at]).cast(pa.string())
                held.append(pa.table({"key": found.view(np.int64), "lang": langs.take(pa.array(owner[at])), "word": words, "n": n}))
            if sum(map(len, held)) > HELD // 4:
                yield from summed()
                held.clear()
        if held:
            yield from summed()

    return docs.mapInArrow(count, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def longer_counts(docs: DataFrame, frequent: DataFrame, size: int, least: int) -> DataFrame:
    """(w0, …, n): how often each frequent phrase of `size` words is followed by each word, if `least` times.

    Each trie holds all frequent phrases that begin with some of the words, so no phrase is
    counted twice. The counts of one trie are stored before the next is built, so that only one
    is in memory.
    """
    names = [f"w{k}" for k in range(size + 1)]
    parts, total = max(1, -(-frequent.count() // TRIE)), None

    def follow(trie: Trie):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, waiting = [], 0

            def summed() -> pa.RecordBatch:
                columns = [np.concatenate(x) for x in zip(*held)]
                held.clear()
                code = np.zeros(len(columns[0]), np.uint64)
                with np.errstate(over="ignore"):
                    for words in columns:
                        code = mixed(code * BASE + words)
                _, at, n = np.unique(code, return_index=True, return_counts=True)
                order = np.lexsort([c[at] for c in columns[size - 1 :: -1]])
                at, n = at[order], n[order]
                return pa.RecordBatch.from_arrays([*(pa.array(c[at].view(np.int64)) for c in columns), pa.array(n)], [*names, "n"])

            for batch in batches:
                for keys, joined, *_ in word_arrays(batch.column(0), batch.column(1).cast(pa.string())):
                    if len(keys) <= size:
                        continue
                    phrase = trie.ends(keys, joined)[:-size]
                    at = np.flatnonzero((phrase >= 0) & joined[size - 1 : -1])
                    held.append([keys[at + k] for k in range(size + 1)])
                    waiting += len(at)
                if waiting * (size + 1) > 2 * HELD:
                    yield summed()
                    held, waiting = [], 0
            if waiting:
                yield summed()

        return count

    for part in range(parts):
        own = frequent.where(F.pmod(F.xxhash64("w0"), F.lit(parts)) == part).select(*names[:-1]).toArrow()
        if len(own):
            trie = Trie(np.stack([own[c].to_numpy().view(np.uint64) for c in names[:-1]], axis=1))
            del own
            found = docs.mapInArrow(follow(trie), ", ".join(f"{c} long" for c in (*names, "n")))
            del trie
            found = found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint()
            total = found if total is None else total.union(found)
    if total is None:
        return docs.sparkSession.createDataFrame([], ", ".join(f"{c} long" for c in (*names, "n")))
    return total


def cut_score(a: Column, k: int, left: Column, right: Column) -> Column:
    """(score, k, l, r) of one way to cut a phrase; 38 digits hold all products of counts."""
    whole = lambda c: c.cast("decimal(13,0)")
    score = F.call_function("div", whole(a) * whole(a) * F.lit(1_000_000).cast("decimal(7,0)"), whole(left) * whole(right))
    return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))


def mine(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, first: int = 2000) -> DataFrame:
    """The `first` best phrases of 2 and 3 words per language: lang, rank, phrase, a, l, r, n, score.

    Phrases lie within pieces of text that end at `.,;:!?` and line ends, and occur `least`
    times (a). A phrase is cut in two where that gives the lowest score a²/(l·r), in
    millionths, from the counts of its parts. Phrases of which half the occurrences or more
    lie in one longer frequent phrase are left out. Ties go to the more frequent phrase, then
    by bytes. Null and empty texts have no words; a null language is `und`. Other columns are
    ignored; no rows give no phrases.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    words = word_counts(rows).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    one = words.where(F.col("n") >= least)
    two = longer_counts(rows, one.select(F.col("key").alias("w0")), 1, least)
    three = longer_counts(rows, two, 2, least)

    part = lambda k: one.select(F.col("key").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("n").alias(f"n{k}"), *(["lang"] if k == 0 else []))
    longer = three.select("w0", "w1", "n").union(three.select("w1", "w2", "n")).groupBy("w0", "w1").agg(F.max("n").alias("longer"))
    pairs = two.join(longer, ["w0", "w1"], "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("n"), F.lit(True)))
    pairs = pairs.join(part(0), "w0").join(part(1), "w1")
    pairs = pairs.select("lang", F.concat_ws(" ", "t0", "t1").alias("phrase"), F.col("n").alias("a"), cut_score(F.col("n"), 1, F.col("n0"), F.col("n1")).alias("cut"))
    triples = three.join(two.select("w0", "w1", F.col("n").alias("n01")), ["w0", "w1"]).join(two.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("n").alias("n12")), ["w1", "w2"])
    triples = triples.join(part(0), "w0").join(part(1), "w1").join(part(2), "w2")
    cut = F.least(cut_score(F.col("n"), 1, F.col("n0"), F.col("n12")), cut_score(F.col("n"), 2, F.col("n01"), F.col("n2")))
    both = pairs.union(triples.select("lang", F.concat_ws(" ", "t0", "t1", "t2"), "n", cut))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= first).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
