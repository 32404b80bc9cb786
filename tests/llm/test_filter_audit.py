"""The audit of filters against applying them one after another."""

import itertools
import random
import re
from collections import Counter, defaultdict

from chainloom.llm import filter_audit

from .conftest import ODD_TEXTS


def _failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        bool(re.search(r"[#$%&*|]", text)), text in earlier,
    )
    return {f for f, failed in zip("ABCDE", checks) if failed}


def _audit(docs, labels):
    """One row per part, order and step, by filtering the documents in that order."""
    earlier, failed = defaultdict(set), []
    for doc_id, text, _ in docs:
        earlier[text or ""].add(doc_id)
    for doc_id, text, source in docs:
        seen = {text or ""} if min(earlier[text or ""]) < doc_id else set()
        failed.append((source or "", _failed(text or "", seen), *labels.get(doc_id, (0, 0))))
    rows, shapley = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                fails = [f[1] for f in failed if f[0] == part and name in f[1]]
                shapley[part, name] += len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), len(fails) - len(gone), fails.count({name}), sum(f[2] for f in gone), sum(f[3] for f in gone)
                )
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in rows.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [
        " ".join(rng.choices(["Ab", "c#", *map(str, range(rng.choice([50, 400])))], k=rng.choice([150, 199, 200, 300]))) for _ in range(60)
    ]
    texts += rng.choices(texts, k=40)
    docs = [(k, t, rng.choice(["a", "b", None, ""])) for k, t in enumerate(texts)]
    docs += docs[20:23]  # repeated rows
    labels = {k: (rng.randint(0, 1), rng.randint(0, 1)) for k in range(0, len(texts), 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, source string, part string, mask int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(3, None, None), (0, 0, 0)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(table.repartition(5), marks).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _audit(docs, labels)
    assert len(found) == 3 * 600


def test_empty_tables(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(make_docs([]), labels).count() == 0
    assert filter_audit.audit_filters(make_docs(["a"]), labels).count() == 600
