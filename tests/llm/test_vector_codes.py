"""Vector codes against the same rounds in plain Python."""

import hashlib
import math
import random

from chainloom.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error int"


def _codes(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by whole numbers of any length."""
    kept = sorted(((k, [math.floor(scale * x) for x in v], label) for k, v, label in rows), key=lambda r: r[:2])
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(row[p]) for row in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [nearest(row[p], book)[1] for row in cut]
            for k in set(chosen):
                members = [row[p] for row, c in zip(cut, chosen) if c == k]
                book[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(row[p], book) for p, book in enumerate(books)] for row in cut]
    errors = [sum(e for e, _ in row) for row in found]
    by_label = {label: sum(e for e, (_, _, other) in zip(errors, kept) if other == label) for _, _, label in kept}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    coded = [(k, label, "".join(f"{c:02x}" for _, c in row), e, by_label[label]) for (k, _, label), row, e in zip(kept, found, errors)]
    return coded, hashlib.sha256(text.encode()).hexdigest()


def _vectors(n, size=16):
    rng = random.Random(2)
    grid = [x / 64 for x in range(-64, 65)]  # exact as floats, with many ties
    return [(k * 3, rng.choices(grid, k=size), rng.choice([None, 1, 2])) for k in range(n)]


def _found(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    coded, books = vector_codes.encode_vectors(table, **options)
    assert coded.columns == ["vec_id", "label", "code", "error", "label_error"]
    return sorted(map(tuple, coded.collect()), key=lambda r: (r[0], r[2])), books


def test_codes_equal_plain_python(spark, monkeypatch):
    rows = _vectors(300)
    rows += [(rows[5][0], rows[5][1], 1)]  # a repeated id
    odd = [(-5, None, 1), (-4, [], 1), (-3, [float("nan")] + [0.0] * 15, 1), (-2, [float("inf")] + [0.0] * 15, 1), (-1, [None] * 16, 2), (901, [1.0], 2)]
    want, digest = _codes(rows, 8, 16, 6, 4096)
    got, books = _found(spark, rows + odd)
    assert got == sorted(want, key=lambda r: (r[0], r[2]))
    assert books.digest() == digest
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 400)  # many blocks
    assert _found(spark, rows)[0] == got


def test_few_rows_and_very_large_components(spark):
    rows = _vectors(5)
    want, digest = _codes(rows, 8, 16, 6, 4096)
    got, books = _found(spark, rows)
    assert (got, books.digest()) == (want, digest)
    large = [(k, [x * 2.0**30 for x in v], label) for k, v, label in _vectors(40)]
    want, digest = _codes(large, 4, 2, 3, 4096)
    got, books = _found(spark, large, parts=4, entries=2, rounds=3)
    fits = [(*r[:3], *(x if x < 2**63 else None for x in r[3:])) for r in want]
    assert (got, books.digest()) == (fits, digest)


def test_no_usable_vector(spark):
    for rows in ([], [(1, None, 1)]):
        assert _found(spark, rows) == ([], None)
