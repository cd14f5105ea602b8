"""Collocations, conversation prefixes and benchmark passages against brute force."""

import hashlib
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinreg.llm import benchmark_overlap, collocations, conversation_prefixes


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_phrases(docs, least, first):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    rows = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if a < least or len(phrase) < 2:
                continue
            if any(len(p) > len(phrase) and n >= least and 100 * n >= 50 * a and phrase in (p[:2], p[1:]) for p, n in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:first], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("held, trie", [(1 << 22, 1 << 21), (50, 4)])
def test_collocations_equal_brute_force(spark, monkeypatch, held, trie):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "TRIE", trie)
    draw = random.Random(5)
    words = ["Le", "é", "of", "a", "new", "York", "york", "b c", "漢字", "x"]
    docs = [(None, "en"), ("", None), (" .,\n", "en"), ("of a new", None)]
    for k in range(150):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) + ("new york city " if draw.random() < 0.2 else "") for _ in range(draw.randrange(30)))
        docs.append((text, draw.choice(["en", "fr", None, "und"])))
    frame = spark.createDataFrame(docs, "text string, lang string").withColumns({"word": F.lit("mine"), "n": F.lit(1)})
    got = sorted(tuple(r) for r in collocations.mine(frame, least=5, first=20).collect())
    assert got == expected_phrases(docs, 5, 20) and len(got) > 20
    assert collocations.mine(frame.where("false")).count() == 0


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(1)
    phrases = np.unique(rng.integers(0, 60, (900, 2)), axis=0).astype(np.uint64)
    trie, text = collocations.Trie(phrases), rng.integers(0, 70, 5000).astype(np.uint64)
    joined = np.r_[rng.random(4999) < 0.9, False]
    rows = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    wanted = [rows.get((int(a), int(b)), -1) if j else -1 for a, b, j in zip(text, text[1:], joined)] + [-1]
    assert trie.ends(text, joined).tolist() == wanted


def test_a_trie_takes_little_more_than_its_phrases():
    rng = np.random.default_rng(2)
    phrases = np.unique((20_000 ** rng.random((60_000, 2))).astype(np.uint64), axis=0)
    assert len(pickle.dumps(collocations.Trie(phrases))) < 3 * phrases.nbytes


def expected_tree(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(t)] for c, t in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        built = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
        for d in range(len(built) + 1):
            members[built[:d]].append(c)
        ends[built].append(c)
    children = Counter(p[:-1] for p in members if p)
    rows = set()
    for p, m in members.items():
        under = [q for q in members if q[: len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in under if q)
        digest = hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()
        rows.add((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], sum(not children[q] for q in under), saved, digest))
    return rows


@pytest.mark.parametrize("piece", [1024, 3])
def test_conversation_prefixes_equal_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_prefixes, "PIECE", piece)
    draw, rows = random.Random(2), []
    # Made-up turns from few texts, so that many conversations begin alike.
    for conv in [*range(0, 70), *range(85, 95), 400]:
        for turn in range(draw.choice([1, 2, 3, 5, 8, 14])):
            rows.append((conv, turn or None, draw.choice(["user", None]), draw.choice(["hi there", "", None, "a b c"])))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"depth": F.lit("mine"), "x": F.lit(0)})
    got = [tuple(r) for r in conversation_prefixes.prefix_tree(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_tree(rows)
    assert conversation_prefixes.prefix_tree(frame.where("false")).count() == 0


def expected_overlap(text, items, window):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, named = word.findall(lowered(text)), set(), set()
    for item, passage in items:
        own = word.findall(lowered(passage))
        for i in range(max(1, len(own) - window + 1)) if own and item is not None else ():
            sought = own[i : i + window]
            for at in range(len(words) - len(sought) + 1):
                if words[at : at + len(sought)] == sought:
                    hit.update(range(at, at + len(sought)))
                    named.add(str(item))
    return len(words), len(hit), sorted(named)


@pytest.mark.parametrize("marks, blocks", [(1 << 20, 1 << 20), (16, 5)])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, marks, blocks):
    monkeypatch.setattr(benchmark_overlap, "MARKS", marks)
    monkeypatch.setattr(benchmark_overlap, "BROADCAST", blocks)
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(["A1", "b", "ñ", "c-d", "E", "f.", "7"]) for _ in range(n))
    items = [(1, some(9)), (2, some(4)), (10, some(30)), (11, "zz"), (12, "Yy xx"), (13, None), (14, "?!"), (None, "b b"), (1, some(6))]
    texts = [None, "", "- -", "zz", "zz yy xx zz", "ZZ"] + [some(draw.randrange(80)) for _ in range(40)]
    texts += [f"{some(5)} {items[2][1][k : k + 60]} {items[0][1]} {some(600)}" for k in (0, 7, 30)]
    docs = spark.createDataFrame([(k % 40 or None, t) for k, t in enumerate(texts)], "doc_id long, text string").withColumns({"n": F.lit("mine"), "item_id": F.lit(0)})
    docs = docs.union(docs.where("doc_id = 3"))
    found = benchmark_overlap.contained(docs, spark.createDataFrame(items, "item_id long, text string"), window=5)
    wanted = [(k % 40 or None, *expected_overlap(t, items, 5)) for k, t in enumerate(texts)]
    wanted += [w for w in wanted if w[0] == 3]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted)) and sum(w[2] > 0 for w in wanted) > 5
    nothing = benchmark_overlap.contained(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(nothing) == len(wanted) and not any(r.n_hit for r in nothing)
    assert benchmark_overlap.contained(docs.where("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
