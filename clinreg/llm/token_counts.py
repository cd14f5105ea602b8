"""Token counts of whole texts under a byte-level BPE vocabulary.

The text is cut into pre-tokens. Each distinct pre-token of a batch is encoded once, for its
number of pieces only; a text's count is the sum over its pre-tokens. Token ids are never
kept.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family cut text before merging bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pre-tokens whose piece counts a task remembers between batches.
REMEMBERED = 500_000


def counter(vocabulary: str):
    """A function from texts to token counts that remembers the pieces of past pre-tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    cut = regex.compile("|".join([*map(regex.escape, special)])) if special else None
    words, pieces = regex.compile(PRE_TOKENS), {s: 1 for s in special}

    def pre_tokens(text: str) -> list[str]:
        if cut is None or not cut.search(text):
            return words.findall(text)
        found, at = [], 0
        for m in cut.finditer(text):
            found += [*words.findall(text[at : m.start()]), m[0]]
            at = m.end()
        return found + words.findall(text[at:])

    def count(texts: list[str | None]) -> list[int]:
        if len(pieces) > REMEMBERED:
            pieces.clear()
            pieces.update({s: 1 for s in special})
        cuts = [pre_tokens(t) if t else [] for t in texts]
        new = list(set().union(*cuts).difference(pieces))
        pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(pieces.__getitem__, c)) for c in cuts]

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; null and empty have none.

    `vocabulary_file` is a `tokenizers` JSON file with byte-level pre-tokens, read on the
    driver. No begin or end tokens are added; the vocabulary's special strings inside a text
    are one token each, as its library treats them.
    """
    vocabulary, made = Path(vocabulary_file).read_text(encoding="utf-8"), []

    def per_text(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(counter(vocabulary))
        count, counts = made[0], []
        for at in range(0, len(texts), 500):
            counts += count(texts[at : at + 500].to_pylist())
        return pa.array(counts, pa.int64())

    return docs.withColumn(to, F.arrow_udf(per_text, "long")(text))
