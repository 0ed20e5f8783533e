"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import numpy as np
import pyarrow as pa

from tripflow.llm import near_duplicates as nd


def _sets(rows, words):
    out = {}
    for doc_id, text in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        out[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    return out


def _components(sets):
    least = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def _group_near_the_threshold(seed=3, size=160):
    """Made-up texts of one origin with a few words replaced, so that most pairs are 65 to 90% similar."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for doc_id in range(size):
        text = list(base)
        for at in rng.sample(range(200), rng.choice([2, 4, 5, 6, 7])):
            text[at] = f"x{rng.random()}"
        rows.append((doc_id * 7 - 50, " ".join(text)))
    return rows


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 24)  # so that bands are dealt over several blocks
    rows = _group_near_the_threshold() + [(5000, None), (5001, ""), (5002, "Two words"), (5003, "two\tWORDS"), (5004, "long " * 60_000)]
    rows += [(5005, rows[0][1]), (5005, rows[0][1])]
    documents = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, bucket string, label int")
    found = nd.near_duplicates(documents, words=4).collect()
    sets = _sets(rows, 4)
    want = _components(sets)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert 5 < len(set(want.values())) < len(want) - 20


def test_links_join_each_component_once():
    sets = [range(100), range(10, 110), range(20, 120), range(500, 510), range(5, 105)]
    array = pa.array([np.array(s) for s in sets], pa.list_(pa.int64()))
    links = nd.joining_links(np.arange(5), np.array([0, 1, 2, 3, 0]), array, 80)
    assert len(links) == 2 and {i for link in links for i in link} <= {0, 1, 2, 4}
