"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from chainloom.llm import jaccard

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _set(text, words):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def _groups(texts, words, percent):
    """Size of every text's shingle set, and the smallest place that links reach, by brute force."""
    sets = [_set(t, words) for t in texts]
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if min(len(left), len(right)) * 100 < percent * max(len(left), len(right)) or not left:
                continue
            if 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(s), find(k)) for k, s in enumerate(sets)}


@pytest.fixture(scope="module")
def edited_texts():
    """Invented texts of 4 to 120 words with copies in which some words differ, and a passage that many share."""
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(500)]
    passage = rng.choices(vocabulary, k=60)
    texts = list(ODD_TEXTS)
    for n in [4, 6, 9, 10, 11, 12, 14, 19, 20, 21, 22, 25, 30, 31, 40, 60, 90, 120] * 2:
        words = rng.choices(vocabulary, k=n)
        texts.append(" ".join(words))
        for edits in (0, 1, 1, 1, 2, 2, 3, 4):
            copy = list(words)
            for _ in range(edits):
                place = rng.randrange(len(copy))
                copy[place : place + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 2))
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=20)) for _ in range(40)]
    long = rng.choices(vocabulary, k=150)
    texts += [" ".join(long[:k] + ["new"] + long[k + 1 :]) for k in range(0, 150, 2)]  # each links with its neighbours only
    return texts


@pytest.mark.parametrize("boundary, tile", [(None, jaccard.TILE_SHINGLES), (0, 2_000), (12, 2_000), (29, jaccard.TILE_SHINGLES)])
def test_groups_equal_all_pairs_wherever_the_boundary_lies(make_docs, edited_texts, boundary, tile):
    found = jaccard.similar_groups(make_docs(edited_texts), 3, 90, boundary=boundary, tile_shingles=tile)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(edited_texts, 3, 90)


def test_other_similarity_and_shingle_length(make_docs, edited_texts):
    found = jaccard.similar_groups(make_docs(edited_texts), 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(edited_texts, 5, 80)


def test_repeated_rows_share_a_group_and_an_empty_table_gives_none(spark, make_docs):
    rows = [(4, "one two three four"), (4, "one two three four"), (2, "one two three four"), (9, None), (9, None)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90)
    assert sorted(map(tuple, found.collect())) == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (9, 0, 9), (9, 0, 9)]
    assert jaccard.similar_groups(make_docs([]), 3, 90).count() == 0


def test_links_between_tiles_join_what_all_pairs_join():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [np.unique(np.append(np.delete(base, rng.integers(0, 100, 4)), rng.integers(0, 2**63, 2, dtype=np.uint64))) for _ in range(60)]

    def joined(parts):
        root = list(range(60))
        for u, v in parts:
            a, b = root[u], root[v]
            root = [min(a, b) if r in (a, b) else r for r in root]
        return root

    def scan(places, n_left):
        u, v = jaccard.linked_positions([sets[k] for k in places], np.array(places), 90, n_left)
        return [(places[a], places[b]) for a, b in zip(u, v)]

    low, high = list(range(30)), list(range(30, 60))
    tiles = scan(low, 30) + scan(high, 30) + scan(low + high, 30)
    pairs = [(a, b) for a in range(60) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))]
    assert 0 < len(pairs) < 60 * 59 / 2
    assert joined(tiles) == joined(pairs)
