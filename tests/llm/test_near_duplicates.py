"""Near-duplicates against brute force on made-up rows."""

import math
import random
import re

import numpy as np
import pytest

from nightjar.llm.near_vectors import near_vectors
from nightjar.llm.passages import repeated_passages
from nightjar.llm.shingle_join import near_texts
from nightjar.llm.vector_search import top_products

DOCS = "doc_id long, text string, size int, component string"
VECTORS = "vec_id long, embedding array<float>, label int, links string"


def _components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _made_up_texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [draw.choice(words) for _ in range(draw.choice((3, 30, 120)))]
        for _ in range(6):
            text = list(base)
            for _ in range(draw.randrange(3)):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append(" ".join(text))
    rows += ["", None, " \n ", "One two", "one  TWO", "a", rows[0], "x " * 5000]
    return [(i * 3, text, 7, "extra") for i, text in enumerate(rows)]


def _expected(rows, size, percent):
    """(id, number of shingles, component) of each row, from all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[doc_id] = shingles or {tuple(words)} - {()}
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    root = _components(sets, pairs)
    return [(i, len(sets[i]), root[i]) for i in sorted(sets)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_texts_equal_brute_force(spark, size, percent):
    rows = _made_up_texts()
    docs = spark.createDataFrame([*rows, (None, "no id here", 1, "")], DOCS)
    found = near_texts(docs, words=size, percent=percent).collect()
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == _expected(rows, size, percent)
    assert [(r.n_shingles, r.component_id) for r in found if r.doc_id is None] == [(1, None)]


@pytest.mark.parametrize(("size", "percent", "shingles", "added"), [(3, 90, 45, 5), (5, 80, 40, 10)])
def test_rare_words_do_not_hide_a_link_at_the_threshold(spark, size, percent, shingles, added):
    draw = random.Random(6)
    words, weights = [f"w{i}" for i in range(300)], [1 / (i + 1) for i in range(300)]
    texts = []
    for family in range(60):
        base = draw.choices(words, weights, k=shingles + size - 1)
        rare = [f"rare{family}x{i}" for i in range(added)]
        middle = draw.randrange(size, len(base) - size)
        texts += [base, base + rare] if family % 2 else [base + base[:2], [*base[:middle], rare[0], *base[middle:], *base[:2]]]
    rows = [(i, " ".join(text), 0, "") for i, text in enumerate(texts)]
    expected = _expected(rows, size, percent)
    assert sum(i != component for i, _, component in expected) > 20
    found = near_texts(spark.createDataFrame(rows, DOCS), words=size, percent=percent).collect()
    assert sorted(map(tuple, found)) == expected


def test_near_texts_of_an_empty_table(spark):
    assert near_texts(spark.createDataFrame([], DOCS)).collect() == []


def _made_up_vectors():
    draw = np.random.default_rng(3)
    base = draw.normal(size=(15, 12))
    rows = [(i, (base[i % 15] + draw.normal(scale=0.12, size=12)).tolist(), i % 2, "") for i in range(120)]
    rows += [(200, rows[0][1], 0, ""), (201, rows[0][1], None, ""), (202, [0.0] * 12, 0, ""), (203, None, 0, "")]
    return rows + [(204, [math.nan] * 12, 0, ""), (205, [1.0, None], 0, ""), (206, [1.0, 2.0], 0, ""), (207, [2.0, 4.0], 0, "")]


def test_near_vectors_equal_brute_force(spark):
    rows = _made_up_vectors()
    unit = {}
    for i, vector, label, _ in rows:
        if vector and label is not None and None not in vector and all(map(math.isfinite, vector)) and any(vector):
            v = np.array(vector, np.float32).astype(float)
            unit[i] = (label, len(v)), v / np.linalg.norm(v)
    pairs = [(a, b) for a in unit for b in unit if a != b and unit[a][0] == unit[b][0] and unit[a][1] @ unit[b][1] >= 0.93]
    root = _components([r[0] for r in rows], pairs)
    expected = sorted((i, sum(a == i for a, _ in pairs), root[i], root[i] == i) for i, *_ in rows)
    assert sorted(map(tuple, near_vectors(spark.createDataFrame(rows, VECTORS)).collect())) == expected
    assert near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_top_products_equal_brute_force(spark):
    from pyspark.sql import functions as F

    rows = _made_up_vectors()
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v, *_ in rows if v and None not in v and all(map(math.isfinite, v))}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:4])]
    found = top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_shared_passage_is_found_and_clean_texts_are_not(spark):
    draw = random.Random(8)
    own = [" ".join(f"é{draw.randrange(10**6)}" for _ in range(150)) for _ in range(8)]
    shared = " ".join(f"p{draw.randrange(10**6)}" for _ in range(60))
    rows = [(i, f"{text[:90 * i]} {shared} {text[90 * i:]}" if i < 4 else text, 0, "") for i, text in enumerate(own)]
    found = repeated_passages(spark.createDataFrame([*rows, (9, None, 0, ""), (10, "", 0, "")], DOCS)).collect()
    assert {r.doc_id for r in found} == {1, 2, 3} and {r.first_doc_id for r in found} == {0}
    for r in found:
        assert dict((i, t) for i, t, *_ in rows)[r.doc_id][r.start : r.end].strip() in shared
