"""The pair model against plain Python, and on documents it was not trained on."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from carelens.llm.language_model import END, tokens, train_pair_model
from carelens.llm.shared import slices_by_size, text_bytes

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def test_slices_of_a_batch_keep_their_texts(odd_rows):
    texts = [r["text"] for r in odd_rows]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    found = []
    for part in slices_by_size([batch], "text", limit=300):
        hashes, sequence, sizes = tokens(part.column("text"))
        ends = np.cumsum(sizes)
        found += [hashes[sequence[a:b]].tolist() for a, b in zip(ends - sizes, ends)]
        assert text_bytes(part, "text") == [t.encode() if t else b"" for t in part.column("text").to_pylist()]
    assert found == [[xxhash.xxh64_intdigest(w.encode()) for w in words(t)] for t in texts]


def discounts(values):
    n = [sum(v == k for v in values) for k in (1, 2, 3, 4)]
    if not all(n):
        return [0, 0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))]


def plain_model(texts):
    """Probability of a word after another, by the textbook formulas."""
    single, pairs = Counter(), Counter()
    for text in texts:
        seen = words(text)
        single.update(seen)
        pairs.update(zip(["\n", *seen], seen))
    before, after = Counter(b for _, b in pairs), {}
    for (a, _), n in pairs.items():
        after.setdefault(a, []).append(n)
    d, e = discounts(pairs.values()), discounts(before.values())
    spare = sum(e[min(n, 3)] for n in before.values()) / len(pairs) / (len(single) + 1)

    def chance(a, b):
        alone = max(before[b] - e[min(before[b], 3)], 0) / len(pairs) + spare
        if a not in single:
            return alone
        return max(pairs[a, b] - d[min(pairs[a, b], 3)], 0) / single[a] + sum(d[min(n, 3)] for n in after[a]) / single[a] * alone

    return single, chance


def test_scores(odd_docs, odd_rows):
    train = [r for r in odd_rows if (r["doc_id"] or 0) % 3]
    model = train_pair_model(odd_docs.filter("coalesce(doc_id, 0) % 3 > 0"))
    single, chance = plain_model([r["text"] for r in train])
    total, distinct = sum(single.values()), len(single)
    assert (model.n_tokens, model.n_words) == (total, distinct)
    want = []
    for row in odd_rows:
        seen = words(row["text"])
        base = sum(log10((single[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in seen)
        want.append((row["doc_id"], len(seen), sum(w in single for w in seen), base, sum(log10(chance(a, b)) for a, b in zip(["\n", *seen], seen))))
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    for got, expected in zip(sorted(map(tuple, model.score(odd_docs).collect()), key=order), sorted(want, key=order), strict=True):
        assert got == pytest.approx(expected)


def test_probabilities_add_up_to_one(odd_docs, odd_rows):
    model = train_pair_model(odd_docs)
    tables = model.open()
    known = sorted({w for r in odd_rows for w in words(r["text"])} - {"\n"})
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(END), *(digest(w.encode()) for w in known), digest(b"never seen")], dtype=np.uint64)
    for context in (1, 5, len(known) + 1):
        sequence = np.array([x for w in range(len(hashes)) for x in (context, w)])
        assert model.probabilities(tables, hashes, sequence)[1][1::2].sum() == pytest.approx(1)


def test_held_out_text_is_likelier_than_by_single_words(spark):
    rng = random.Random(2)
    follow = {i: rng.sample(range(200), 4) for i in range(200)}

    def text():
        at, out = rng.randrange(200), []
        for _ in range(80):
            out.append(f"w{at}")
            at = rng.choice(follow[at])
        return " ".join(out)

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    model = train_pair_model(docs.filter("doc_id >= 80"))
    total = model.score(docs.filter("doc_id < 80")).selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert total[0] / total[2] > -1.0 and total[1] / total[2] < -2.0


def test_without_documents(no_docs, odd_docs):
    model = train_pair_model(no_docs)
    assert model.score(no_docs).count() == 0
    assert model.score(odd_docs).filter("score > 0 or n_known > 0 or isnan(score)").count() == 0
