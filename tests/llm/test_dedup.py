"""Exact, line and near-duplicate operators against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from carelens.llm import line_dedup
from carelens.llm.components import connected_components
from carelens.llm.exact_dedup import exact_duplicates
from carelens.llm.line_dedup import LineRuns, add_in_batches
from carelens.llm.shared import shared_folder
from carelens.llm.simhash import BKTree, fingerprint_links, keep_one_of_each_group, near_duplicates

SPACE = "[\x20\x09-\x0d]"


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_exact(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(SPACE + "+", " ", row["text"] or "")].append(row["doc_id"])
    out = Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        stays = True
        for i in sorted(ids, key=lambda i: (i is None, i)):
            out[(i, first, len(ids), stays, hashlib.sha256(text.encode()).hexdigest())] += 1
            stays = False
    return out


@pytest.mark.parametrize("options", [{}, {"part_chars": 50}, {"part_chars": 50, "polynomials": ((3, 2), (2, 1))}])
def test_exact_duplicates(odd_docs, odd_rows, options):
    """Also with many parts, and with fingerprints so weak that different texts share them."""
    assert as_counter(exact_duplicates(odd_docs, **options)) == expected_exact(odd_rows)


def key_of(line):
    return lower(re.sub(f"^{SPACE}+|{SPACE}+$", "", line))


def expected_lines(rows, min_docs):
    holders = defaultdict(list)
    for row in rows:
        for key in {key_of(line) for line in (row["text"] or "").split("\n")}:
            if len(key) >= 40:
                holders[key].append(row["doc_id"])
    out = Counter()
    for row in rows:
        lines = (row["text"] or "").split("\n")
        kept = [line for line in lines if len(holders[key_of(line)]) < min_docs
                or max((i for i in holders[key_of(line)] if i is not None), default=None) == row["doc_id"]]
        out[(row["doc_id"], "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    return out


@pytest.mark.parametrize("min_docs,common_docs", [(2, 1000), (5, 1000), (2, 4)])
def test_repeated_lines(spark, odd_docs, odd_rows, monkeypatch, min_docs, common_docs):
    monkeypatch.setattr(line_dedup, "COMMON_DOCS", common_docs)
    runs = LineRuns(spark, shared_folder(spark, "runs"), fanout=2)
    add_in_batches(runs, odd_docs, batches=3)
    found = runs.strip(odd_docs, min_docs, counts=("before", "gone"))
    assert found.columns == [*odd_docs.columns, "before", "gone"]
    assert as_counter(found.select("doc_id", "text", "before", "gone")) == expected_lines(odd_rows, min_docs)


def test_line_runs_merge_by_level_and_count_a_batch_once(spark, odd_docs):
    runs = LineRuns(spark, shared_folder(spark, "runs"), fanout=2)
    for name in ("a", "b", "b", "c"):
        runs.add(name, odd_docs)
    state = LineRuns(spark, runs.folder, fanout=2).state()
    assert state["batches"] == ["a", "b", "c"]
    assert sorted(level for level, _ in state["runs"]) == [0, 1]
    one = LineRuns(spark, shared_folder(spark, "runs"))
    one.add("a", odd_docs)
    assert runs.n_lines() == one.n_lines() == one.repeated(1).count()
    assert ({r.line: r.n_docs for r in runs.repeated(1).collect()} == {r.line: 3 * r.n_docs for r in one.repeated(1).collect()})


def expected_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(values, radius=3):
    """Lowest position that links lead to, for each value."""
    lowest = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if lowest[i] != lowest[j] and (a ^ b).bit_count() <= radius:
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
                    changed = True
    return lowest


@pytest.mark.parametrize("tree_size", [3, 20_000])
def test_near_duplicates(odd_docs, odd_rows, tree_size):
    rows = sorted(odd_rows, key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    values = [expected_fingerprint(r["text"]) for r in rows]
    lowest = expected_components(values)
    want = Counter((r["doc_id"], f"{v:016x}", rows[i]["doc_id"]) for r, v, i in zip(rows, values, lowest))
    assert as_counter(near_duplicates(odd_docs, tree_size=tree_size)) == want
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(rows[i]["doc_id"] for i in set(lowest))


def test_links_join_what_all_close_pairs_join(spark):
    """Dense groups of fingerprints, more than a tree holds."""
    import random

    rng = random.Random(3)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            values.add(centre := centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3, 4)))))
    values = sorted(values)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for tree_size in (4, 1000):
        links = fingerprint_links(frame, 3, tree_size)
        assert all(((a ^ b) & 2**64 - 1).bit_count() <= 3 for a, b in links.collect())
        root = {r.node: r.root for r in connected_components(links).collect()}
        got, want = defaultdict(set), defaultdict(set)
        for value, low in zip(signed, expected_components(values)):
            got[root.get(value, value)].add(value)
            want[low].add(value)
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_tree_finds_all_within_the_radius():
    tree, values = BKTree(2), list(range(0, 1024, 3))
    for value in values:
        tree.add(value)
    for value in range(50):
        assert {tree.values[i] for i in tree.within(value)} == {v for v in values if (v ^ value).bit_count() <= 2}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (60, 50)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(41)}, 60: 50, 50: 50}


def test_empty_tables(spark, no_docs):
    runs = LineRuns(spark, shared_folder(spark, "runs"))
    add_in_batches(runs, no_docs)
    for found in (exact_duplicates(no_docs), near_duplicates(no_docs), keep_one_of_each_group(no_docs), runs.strip(no_docs)):
        assert found.count() == 0
