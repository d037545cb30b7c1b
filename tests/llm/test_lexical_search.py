"""Ranked search against a plain calculation over small texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, most=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    having = Counter(term for _, c in held for term in c)
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            m = 100 - 75 + (75 * counts.total() * n_docs // n_words if n_words else 0)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:most], 1):
            yield item_id, rank, None if no_id else doc_id, -score


@pytest.mark.parametrize("item_chars", [lexical_search.ITEM_CHARS, 300])
def test_search_matches_a_plain_calculation(spark, odd_docs, odd_rows, monkeypatch, item_chars):
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", item_chars)
    monkeypatch.setattr(lexical_search, "HELD_SCORES", 40)
    rng = random.Random(5)
    words = terms(" ".join(r["text"] or "" for r in odd_rows[13:38]))
    items = [(i, ", ".join(rng.choice(words) for _ in range(rng.randint(1, 30)))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "a A a"), (53, "nowhere"), (54, "ß İ K"), (54, "ß İ K"), (None, "This line")]
    found = lexical_search.search(odd_docs, spark.createDataFrame(items, "item_id int, text string").withColumn("rank", F.lit("x")))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = list(ranked([(r["doc_id"], r["text"]) for r in odd_rows], items))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert lexical_search.search(no_docs, items).count() == 0
    assert lexical_search.search(odd_docs, items.limit(0)).count() == 0


def test_only_whole_terms_count():
    sizes, texts, found, counts = lexical_search.TermCounter([b"ab", b"b"]).count([b"Ab-AB abb b", b"", b"b"])
    assert sizes.tolist() == [4, 0, 1]
    assert list(zip(texts.tolist(), found.tolist(), counts.tolist())) == [(0, 0, 2), (0, 1, 1), (2, 1, 1)]
