"""The filter audit against applying every order of filters row by row; all texts are made up."""

import random
import re
from itertools import permutations

from adfunnel.llm import filter_audit


def applied(rows, filters):
    """rows: (part, failing filters, marked).  Results by part, order and step."""
    out, totals = {}, {}
    for part in {r[0] for r in rows}:
        everything = [r for r in rows if r[0] == part]
        for order in permutations(filters):
            left = everything
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                failing = [r for r in everything if f in r[1]]
                out[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(len(r[1]) == 1 for r in failing), sum(r[2] for r in gone))
                totals[part, f] = totals.get((part, f), 0) + len(gone)
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_filtering_row_by_row(spark):
    dice = random.Random(1)
    rows = [(dice.choice(["web", ""]), {f for f in "ABCD" if dice.random() < 0.4}, dice.randint(0, 1)) for _ in range(200)]
    table = [(p, *[(f in fails) or dice.choice([False, None]) for f in "ABCD"], m or dice.choice([0, None]), 5) for p, fails, m in rows]
    failures = spark.createDataFrame(table, "part string, A boolean, B boolean, C boolean, D boolean, good int, removed int")
    got = filter_audit.audit(failures, "ABCD", "part", ["good"]).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in got} == applied(rows, "ABCD")
    assert filter_audit.audit(failures.limit(0), "ABCD", "part").count() == 0


def test_failures_of_odd_texts(spark):
    texts = [None, "", "one", "ONE two", "x " * 60, "a#b", " ".join(f"w{i}" for i in range(60)), "x " * 60, "", "tab\tand\x0bfeed " * 20, "é" * 10 + "Q", "  word"]
    rows = [(i, t, None if i % 2 else "web", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in filter_audit.document_failures(spark.createDataFrame(rows, "doc_id long, text string, source string, digest int")).collect()}
    for i, t in enumerate(texts):
        t, words = t or "", re.findall(r"[^\x20\x09-\x0D]+", t or "")
        want = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), bool(re.search("[#$%&*|]", t)))
        assert (got[i].A, got[i].B, got[i].C, got[i].D, got[i].E) == (*want, t in [x or "" for x in texts[:i]])
        assert got[i].part == ("" if i % 2 else "web")


def test_coefficients_add_up_to_the_full_set():
    rows = filter_audit.shapley_coefficients(3)
    assert [sum(r[s] for r in rows) for s in range(8)] == [0] * 7 + [1]
