"""Token counts, page texts, quality rules, source mixing, packing and the pipeline."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from clinreg.llm import html_text, jobs, length_batches, rules, source_mix, token_counts

# Invented texts: empty, long, repeated, with symbols and a vocabulary's special string.
TEXTS = [None, "", "  \n ", "it's 12,5 € \n\n end", "a<|endoftext|>b <|endoftext|>", "héé 漢字 🙂🙂  x", "to be or not to be or not to", "A b c\nA b c\n\n#*$ x", "w " * 60_000]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    library = Tokenizer.from_file(path)
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def page(body: str) -> str:
    return f"<html><head><title>T</title></head><body>{body}</body></html>"


def test_main_text_without_what_surrounds_it(spark):
    text = "<p>First &amp; <b>bo</b>ld\n line<br>two.<p>Second <i>one</i>, long enough to be the article of this page.</p>"
    pages = [
        (1, "https://a.example/1", page(f"<nav><a href='/'>Home</a></nav><div class='post-12'>{text}</div><div class='comments'><p>{'Nice! ' * 99}</p></div><footer>f</footer>")),
        (2, "https://a.example/2", page(f"<div class='sidebar'>{'menu ' * 50}</div><div class='post-7'>{text}<form>Mail <input></form><script>a='<p>no</p>'</script></div>")),
        (3, None, page(f"<article>{text}<aside>Ad</aside></article>")),
        (4, "https://a.example/4", None),
        (5, "nonsense", "a < b, no markup & all"),
    ]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("path", F.lit("mine"))
    found = {r.page_id: r.text for r in html_text.extract(docs).collect()}
    main = "First & bold line two. Second one, long enough to be the article of this page."
    assert found == {1: main, 2: main, 3: main, 4: "", 5: "a < b, no markup & all"}


@pytest.mark.parametrize("name", ["content no-sidebar", "post ad-free", "entry has-banner", "article-form", "social-science", "wide-header"])
def test_class_names_that_contain_a_listed_word_keep_their_article(name):
    text = "An article that is long enough to be the text of its page. " * 3
    found = html_text.Page(page(f"<div class='{name}'><p>{text}</p></div><div class='sidebar'>{'menu ' * 99}</div><div id='post-comments'>{'Nice! ' * 99}</div><div>Tiny rest.</div>"))
    assert found.text(None) == text.strip()


def test_the_vote_of_a_host_corrects_a_page(spark):
    body = lambda n, more: page(f"<div class='story'>{'Words of the story. ' * n}</div><div class='offer'>{'Buy one now. ' * more}</div>")
    rows = [(k, f"https://a.example/{k}", body(9, 1)) for k in range(5)] + [(9, "https://a.example/9", body(2, 60)), (10, "https://b.example/1", body(2, 60))]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[9] == "Words of the story. Words of the story." and found[10].startswith("Buy")
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_statistics_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string")
    for r in rules.statistics(docs).collect():
        text = r.text or ""
        words, places = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        again = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(r._stats[c] for c in rules.BASE) == expected


def test_rules_keep_good_documents_and_reject_junk(spark, mid_dir):
    found = jobs.document_rules(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("not base_failed")
    counts = Counter((r.quality, r.kept) for r in found.collect())
    assert counts[1, False] <= 0.01 * counts[1, True] and counts[0, False] > counts[0, True]


MANY = {"big": 1500.0} | {f"s{i}": 1.0 for i in range(3000)}


@pytest.mark.parametrize("weights, most", [({"a": 5, "b": 3, "c": 2}, 1), ({"a": 1, "b": 1, "c": 1}, 1), ({"a": 97, "b": 2, "c": 1}, 1), (MANY, 2)])
def test_sources_stay_close_to_their_targets_at_any_length(spark, weights, most):
    total, length = sum(weights.values()), 9000
    rows = [(s,) for s, w in weights.items() for _ in range(int(w / total * length) + 3)]
    docs = spark.createDataFrame(rows, "source string").withColumn("doc_id", F.monotonically_increasing_id())
    slots = {r._slot: r.source for r in source_mix.interleave(docs, weights=weights, block=1).select("_slot", "source").collect()}
    assert len(slots) == len(rows) and all(t in slots for t in range(length))
    seen = Counter()
    for t in range(length):
        seen[slots[t]] += 1
        checked = weights if t % 1000 == 999 or len(weights) < 9 else ("big", slots[t])
        assert all(abs(seen[s] - weights[s] / total * (t + 1)) < most for s in checked)


def test_mixing_keeps_every_row(spark):
    rows = [(i, f"t{i}", None if i % 9 == 0 else "big" if i % 3 else "small") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", F.lit("mine"))
    mixed = source_mix.mixed_order(docs, block=10, weights={"big": 1.0, "small": 1.0, None: 1.0}).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(900)) and mixed[0].slot == "mine"
    assert Counter(r.source for r in mixed[:300]) == {"big": 100, "small": 100, None: 100}


def test_batches_hold_every_byte_within_the_budget(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = length_batches.pack(docs, longest=1000, budget=4000, buckets=3).collect()
    size = Counter()
    for r in rows:
        size[r.doc_id] += r.length
        assert r.length <= r.padded_length
    assert size == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert all(sum(r.padded_length for r in rows if r.batch == b) <= 4000 for b in {r.batch for r in rows})
    assert length_batches.pack(docs.where("false")).count() == 0


def test_batches_follow_a_given_order(spark):
    docs = spark.createDataFrame([(i, "x" * 10, i % 3, -i) for i in range(90)], "doc_id long, text string, part int, at int")
    rows = length_batches.pack(docs, budget=320, order=(F.col("part"), F.col("at"))).collect()
    placed = sorted(rows, key=lambda r: (int(r.batch.split("-")[1]), r.place))
    assert [r.doc_id for r in placed] == sorted(range(90), key=lambda i: (i % 3, -i))


def test_bucket_bounds_waste_least():
    counts = {10: 5, 20: 1, 30: 7, 100: 2}
    waste = lambda bounds: sum(n * (min(b for b in bounds if b >= k) - k) for k, n in counts.items())
    assert waste(length_batches.best_bounds(counts, 2)) == min(waste([b, 100]) for b in (10, 20, 30))
