"""Repeated lines, hard negatives and the dataset manifest against brute force on made-up rows."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightjar.llm.hard_negatives import hard_negatives, threshold_join
from nightjar.llm.lines import BLANKS, drop_repeated_lines
from nightjar.llm.manifest import FANOUT, prove_records, record_digest


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def _texts():
    rng = np.random.default_rng(3)
    lines = [f"line {i}" for i in range(60)] + ["", " ", "MENU", " menu\t", "Ünder ", "ünder ", "\r", "É"]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 12))) for _ in range(120)]
    return texts + [None, "", "\n", "menu\nmenu\nMENU", "own\nown", *["copy\nof a text"] * 30, "x\n" * 20_000 + "menu"]


@pytest.mark.parametrize("least,keep_first", [(2, True), (10, False), (10, True)])
def test_repeated_lines_equal_brute_force(spark, least, keep_first):
    texts = _texts()
    rows = [(1000 - i, t, "made up") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    found = {r.doc_id: r for r in drop_repeated_lines(docs, least, keep_first=keep_first).collect()}
    assert len(found) == len(texts)
    held = Counter(k for t in texts for k in {_key(x) for x in (t or "").split("\n")})
    seen = set()
    for i, text, _ in sorted(rows):
        kept, lines = [], (text or "").split("\n")
        for line in lines:
            key = _key(line)
            if not key or held[key] < least or (keep_first and key not in seen):
                kept.append(line)
                seen.add(key)
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_repeated_lines_of_no_and_of_equal_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(docs).collect() == []
    docs = spark.createDataFrame([(None, "a\nb"), (7, "a"), (7, "a")], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["a", "a", "b"]


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 20))
    rows = []
    for i in range(700):
        label = int(rng.choice(4, p=[0.4, 0.3, 0.2, 0.1]))
        vector = centres[label] * rng.random() + rng.normal(size=20) * 0.4
        rows.append((i, vector.tolist(), label))
    rows += [(i, rows[40][1], i % 4) for i in range(700, 740)]  # one vector many times
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [0.0] * 20, [1.0] * 3, [-1e12] * 20]  # the last is too long for doubles
    rows += [(750 + i, v, 1) for i, v in enumerate(odd)]
    return [*rows, (800, [1.0] * 20, None), (801, [1.0] * 3, 2), (None, [1.0] * 20, 2)]


def _negatives_by_force(rows, is_anchor, positives=5, negatives=3):
    rows = [
        (i, [int(np.floor(256 * x)) for x in v], label)
        for i, v, label in rows
        if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()
    ]
    out = []
    for i, own, label in rows:
        if not is_anchor(i):
            continue
        scored = [(sum(a * b for a, b in zip(own, v)), j, other) for j, v, other in rows if j != i and len(v) == len(own)]
        scored.sort(key=lambda s: (-s[0], s[1]))
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 50 * positive <= 100 * s[0] <= 95 * positive]
            out += [(i, p, n + 1, j, positive, score) for n, (score, j, _) in enumerate(hard[:negatives])]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rows = _vectors()
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, row int")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, F.col("label"))
    expected = _negatives_by_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0, F.col("label")).collect() == []


def test_threshold_join_misses_no_pair():
    rng = np.random.default_rng(8)
    rows, anchors = (np.floor(rng.normal(size=(n, 37)) * rng.random(37) * 200) for n in (400, 50))
    exact = rows @ anchors.T
    for share in (0, 50, 90, 99.9):
        floors = np.percentile(exact, share, axis=0)
        r, a, score = threshold_join(rows, anchors, floors)
        assert set(zip(r, a)) == set(zip(*np.nonzero(exact >= floors))) and (score == exact[r, a]).all()


def _h(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def _climb(digests, at=None):
    """The top over some digests and, for leaf ``at``, the digests beside its way there."""
    beside = []
    while len(digests) > 1:
        runs = [digests[i : i + FANOUT] for i in range(0, len(digests), FANOUT)]
        if at is not None:
            at, place = divmod(at, FANOUT)
            beside += runs[at][:place] + runs[at][place + 1 :]
        digests = [_h(*run) for run in runs]
    return digests[0], beside


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300}, {None: 17, "a": 1, "b": 33}, {f"s{i:02}": 1 + i % 3 for i in range(40)}])
def test_every_record_is_proved(spark, sizes):
    rows = [(1000 * n + i, group, f"text {i}") for n, (group, size) in enumerate(sizes.items()) for i in range(size)]
    rows[0] = (*rows[0][:2], None)
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, tree int").repartition(3)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("another text")).otherwise(F.col("text"))
    digests = [record_digest(F.col("doc_id"), F.col("source"), text) for text in (F.col("text"), changed)]
    found = {r.doc_id: r for r in prove_records(table, *digests).collect()}
    assert len(found) == len(rows)

    def leaf(*values):
        return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    leaves = defaultdict(list)
    for i, group, text in rows:
        leaves[group].append(leaf(i, group, text))
    groups = sorted(leaves, key=lambda g: (g is not None, g))
    tops = [_climb(leaves[g])[0] for g in groups]
    root = _climb(tops)[0]
    for i, group, text in rows:
        r = found[i]
        own = leaves[group].index(r.leaf.hex())
        assert r.leaf.hex() == leaf(i, group, text) and r.root.hex() == root
        top, beside = _climb(leaves[group], own)
        assert r.subroot.hex() == top
        assert r.proof.hex() == "".join(beside + _climb(tops, groups.index(group))[1])
        if i % 5:
            assert r.folded_root == r.root
        else:
            changed_leaves = [*leaves[group]]
            changed_leaves[own] = leaf(i, group, "another text")
            changed_tops = [*tops]
            changed_tops[groups.index(group)] = _climb(changed_leaves)[0]
            assert r.folded_root.hex() == _climb(changed_tops)[0] != root


def test_an_empty_manifest(spark):
    table = spark.createDataFrame([], "doc_id long, source string, text string")
    assert prove_records(table, record_digest(F.col("text")), record_digest(F.col("text"))).collect() == []
