"""Repeated passages against a search for every string; all texts are made up."""

import random

import pytest

from adfunnel.llm import repeats


def found_by_search(rows):
    """What is left of each text without strings that an earlier text has, and the runs taken out."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        strings = [data[i : i + repeats.LEAST] for i in range(len(data) - repeats.LEAST + 1)]
        gone = [False] * len(data)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + repeats.LEAST] = [True] * repeats.LEAST
        seen |= set(strings)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out[key] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), runs)
    return out


def corpus():
    dice = random.Random(1)
    passages = ["".join(dice.choices("abé ", k=dice.randint(60, 200))) for _ in range(15)]
    rows = []
    for i in range(150):
        parts = [dice.choice(passages)[dice.randint(0, 50) : dice.randint(60, 200)] + "".join(dice.choices("abc", k=dice.randint(0, 30))) for _ in range(dice.randint(0, 6))]
        rows.append((i * 3, "".join(parts)))
    long = "".join(dice.choices("abcdefgh", k=300_000))
    odd = [None, "", "a" * 49, "a" * 50, "a" * 5000, "x" + "word " * 500 + "y", long, long[100:250_000], "nul\0" * 30, "nul\0" * 20]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("crowd", [100_000, 5])
def test_texts_without_repeats_match_a_search(spark, crowd):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in repeats.without_repeats(docs, crowd=crowd).collect()}
    assert got == found_by_search(rows)


def test_passages_come_with_all_their_occurrences(spark):
    dice = random.Random(2)
    text = lambda n: "".join(dice.choices("abcdefgh", k=n))
    inner = text(55)
    outer = "1" + inner + "2"
    rows = [(1, text(20) + outer + text(20)), (2, outer), (3, text(9) + inner + text(30)), (4, text(100)), (None, inner)]
    (found,) = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    covered = {}
    for r in found.collect():
        covered.setdefault((r.first_doc, r.doc), set()).update(range(r.start, r.start + r.length))
    assert covered[1, 2] == set(range(57))
    assert covered[1, 3] == set(range(9, 64))
    assert set(covered) == {(1, 2), (1, 3)}


def test_maximal_repeats_visits_intervals_whose_left_side_differs():
    # Suffixes 0 and 1 share 70 bytes with the same byte to their left; all three share 60.
    assert [*repeats.maximal_repeats([0, 70, 60], [7, 7, 8])] == [(60, 0, 2)]
    assert [*repeats.maximal_repeats([0, 70, 60, 10, 90], [7, 9, 9, -1, -1])] == [(70, 0, 1), (60, 0, 2), (90, 3, 4)]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.without_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "ab" * 40)] * 2 + [(2, "ab" * 40)]
    assert sorted((r.doc_id, len(r.kept)) for r in repeats.without_repeats(spark.createDataFrame(rows, schema)).collect()) == [(1, 80), (1, 80), (2, 0)]
