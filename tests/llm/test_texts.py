"""Operators on small tables with null, empty, very long and repeated texts; all texts are made up."""

import random
from io import BytesIO

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfunnel.llm import (
    decontamination,
    fingerprints,
    licences,
    near_duplicates,
    packing,
    personal_data,
    quotations,
    token_counts,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string"


def sentence(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdegiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """Rows with ids from 0, and columns whose names operators also use inside."""
    rows = [(i, t, "en", "s", len(t or ""), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "...", "one", "one", "word " * 30_000]


def test_near_duplicates(spark):
    base = sentence(200, 1).split()
    edited = [*base[:100], "changed", *base[101:]]
    docs = documents(spark, [" ".join(base), " ".join(edited), sentence(200, 2), " ".join(base), *ODD, None])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id = 2")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 9, 10]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_without_ids_are_linked(spark):
    base = sentence(200, 9).split()
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (40, 90, 150)]
    docs = documents(spark, [*texts, sentence(200, 10)]).withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))
    assert near_duplicates.without_near_duplicates(docs).count() == 2
    assert near_duplicates.without_near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 2


def test_large_group_of_edited_copies_is_one_class(spark):
    base = sentence(300, 3).split()
    copies = [" ".join([*base[:i], f"edit{i}", *base[i + 1 :]]) for i in range(0, 300, 2)]
    classes = near_duplicates.near_duplicate_classes(documents(spark, copies + [sentence(300, 4)])).collect()
    assert {r.class_id for r in classes} == {0, len(copies)}


def test_copies_that_only_resemble_their_original_are_one_class(spark):
    """Each copy, made up for the test, has edits in places of its own: 0.84 similar to the original, 0.71 to most others."""
    original = sentence(240, 5).split()
    texts = [" ".join(original)]
    for i in range(400):
        copy, dice = list(original), random.Random(i)
        for part in range(4):
            copy[60 * part + dice.randrange(5, 55)] = f"edit{i}x{part}"
        texts.append(" ".join(copy))
    classes = near_duplicates.near_duplicate_classes(documents(spark, texts + [sentence(240, 6)])).collect()
    assert len({r.class_id for r in classes}) == 2


def test_weighted_similarity_matches_plain_sets():
    one, other = sentence(60, 5).split(), sentence(60, 6).split()
    mixed = " ".join(one[:40] + other[:20])
    sets = [{tuple(t.split()[i : i + 5]) for i in range(56)} for t in (" ".join(one), mixed)]
    plain = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert near_duplicates.similarity(" ".join(one), mixed, 5, np.ones(near_duplicates.SLOTS)) == pytest.approx(plain)


def test_decontamination(spark):
    item = sentence(40, 7)
    words = item.split()
    edited = " ".join(w if i % 9 else "other" for i, w in enumerate(words))
    items = spark.createDataFrame([(1, item), (2, sentence(30, 8)), (3, "too short"), (4, None)], "item_id long, text string")
    docs = documents(spark, [f"{sentence(50, 9)} {item} {sentence(50, 10)}", f"{sentence(9, 11)} {edited}", sentence(100, 12), *ODD])
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 1 and 0.5 <= found[1, 1] < 1
    kept = decontamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(2, 3 + len(ODD)))
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_alignment_against_full_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(1, 9))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontamination.alignment(a, b) == table.max()


def test_personal_data(spark):
    text = "Mail a.b@c-d.org, call +1 (555) 010-9999 or see 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111, not 4111 1111 1111 1112é"
    docs = documents(spark, [text, "é" * 50 + " x@y.z@q.r", *ODD])
    found = {r.doc_id: r.s for r in personal_data.with_spans(docs).select("doc_id", personal_data.listed("_spans").alias("s")).collect()}
    parts = [("email", "a.b@c-d.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[0] == ",".join(f"{kind}:{text.rindex(part)}:{text.rindex(part) + len(part)}" for kind, part in parts)
    assert found[1] == "email:51:56" and not any(found[i] for i in range(2, 2 + len(ODD)))
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert clean[0].startswith("Mail [EMAIL], call [PHONE] or see 10.0.0.256 and [IP]; card [CARD], not") and clean[2] is None


def test_term_that_stands_for_a_person_is_replaced(spark):
    about = [f"{sentence(12, i)} Zebulon {sentence(3, i + 50)} z@mail.org {sentence(12, i + 90)}" for i in range(5)]
    docs = documents(spark, about + [sentence(40, i) for i in range(200, 260)])
    clean = personal_data.sanitised(docs).where("doc_id < 5").collect()
    assert all("Zebulon" not in r.text and "[TERM]" in r.text and "[EMAIL]" in r.text and r.n_chars == len(r.text) for r in clean)


def test_copies_and_shared_passages_keep_a_revealing_term(spark):
    """The name and the address are made up for the test."""
    about = [f"{sentence(12, i)} Zebulon {sentence(3, i + 50)} z@mail.org {sentence(12, i + 90)}" for i in range(5)]
    passage = f"{sentence(30, 7)} Yolandra y@mail.org {sentence(30, 8)}"
    sharing = [f"{sentence(20, i + 400)} {passage} {sentence(20, i + 500)}" for i in range(5)]
    docs = documents(spark, about + sharing + [sentence(40, i) for i in range(200, 260)])
    clean = personal_data.sanitised(docs.union(docs).union(docs)).where("doc_id < 10").collect()
    assert len(clean) == 30 and not any("Zebulon" in r.text or "Yolandra" in r.text for r in clean)


def test_term_far_from_the_address_is_replaced(spark):
    """The name and the address are made up for the test."""
    about = [f"Zebulon\n{sentence(80, i)}\nz@mail.org" for i in range(5)]
    clean = personal_data.sanitised(documents(spark, about + [sentence(40, i) for i in range(200, 260)])).where("doc_id < 5").collect()
    assert len(clean) == 5 and all(r.text.startswith("[TERM]\n") and r.text.endswith("\n[EMAIL]") for r in clean)


def test_values_of_the_same_texts_share_their_revealing_words(spark):
    """A list of made-up addresses and names in four texts: each name stands for the list, common words don't."""
    names = [f"{sentence(1, 70 + i)}{i}" for i in range(30)]
    listing = " ".join(f"{n} u{i}@mail.test" for i, n in enumerate(names))
    texts = [f"common {sentence(20, i)} {listing}" for i in range(4)] + [f"common {sentence(40, 100 + i)}" for i in range(200)]
    found = personal_data.with_base_spans(documents(spark, texts))
    terms = personal_data.revealing_terms(found).collect()
    assert len(terms) == 4
    assert all(set(names) <= set(r.terms) and "common" not in r.terms for r in terms)


def test_toxicity(spark):
    bad = [f"{sentence(20, i)} blorgface {sentence(20, i + 500)}" for i in range(40)]
    good = [sentence(40, i + 1000) for i in range(160)]
    labelled = spark.createDataFrame([(t, 1) for t in bad] + [(t, 0) for t in good], "text string, toxic int")
    docs = documents(spark, [f"you blorgface {sentence(9, 1)}", sentence(30, 2), *ODD])
    kept = toxicity.without_toxic(docs, labelled)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 2 + len(ODD)))
    assert toxicity.toxicity(docs, labelled.limit(0), ["doc_id"]).count() == docs.count()


def test_automaton_accepts_exactly_one_edit():
    lexicon = toxicity.Lexicon({"abcba", "cabbage"}, set())

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
        return row[-1]

    rng = random.Random(2)
    for _ in range(3000):
        word = list(rng.choice(["abcba", "cabbage"]))
        for _ in range(rng.randint(0, 2)):
            place = rng.randrange(len(word))
            word[place : place + rng.randint(0, 1)] = rng.choice(["", "a", "b", "x"])
        word = "".join(word)
        assert lexicon.within_one_edit(word) == (min(distance(word, w) for w in lexicon.words) <= 1), word


def test_quoted_terms_count_apart():
    lexicon = toxicity.Lexicon({"idiot"}, set())
    assert lexicon.features('they wrote "what an idiot" there')[:2] == pytest.approx([0, np.log(2)])
    assert lexicon.features("what an idiot, idoit")[0] == pytest.approx(np.log(2))
    long = f'they wrote "{sentence(200, 8)} idiot" and left, "idiot" he read'
    assert lexicon.features(long)[:2] == pytest.approx([0, np.log(3)])


def test_packing(spark):
    docs = documents(spark, [*ODD, *[sentence(n * 7, n) for n in range(1, 80)]])
    placed = packing.pack(docs, packing.byte_tokens()).toPandas()
    want = {r.doc_id: r.n for r in docs.select("doc_id", packing.byte_tokens().alias("n")).collect()}
    assert placed.groupby("doc_id").tokens.sum().to_dict() == want
    for _, sequence in placed.sort_values("position").groupby("sequence"):
        ends = (sequence.position + sequence.tokens).tolist()
        assert sequence.position.tolist() == [0, *ends[:-1]] and ends[-1] <= sequence.capacity.iloc[0]
        assert not any(ends[-1] <= c < sequence.capacity.iloc[0] for c in packing.CAPACITIES)
    assert packing.pack(docs.limit(0), F.lit(1)).count() == 0


def test_windows_with_very_many_sequences_keep_them_apart(spark):
    docs = spark.range(0, 100_500, 1, 1)
    placed = packing.pack(docs, F.when(F.col("id") < 50_000, 44).otherwise(2), "id", [2])
    most = placed.groupBy("sequence").agg(F.sum("tokens").alias("n")).agg(F.max("n"), F.count("n")).first()
    assert tuple(most) == (2, 50_000 * 22 + 50_500)


def test_fingerprints_add_up():
    whole, part, line = (r.astype("<u4").tobytes() for r in fingerprints.fingerprint_texts(["a b c d\nx y z", "x y z", "a b c d"]))
    assert fingerprints.insert(part, line) == whole and fingerprints.delete(whole, line) == part
    again = fingerprints.fingerprint_texts(["x y z\na b c d", None, "", sentence(20_000, 1)])
    assert again[0].tobytes() == whole and (again[1] == again[2]).all()


def test_warc_round_trip(spark, scratch):
    html = "<p>é" + "x" * 200
    pages = [(3, "http://a/", html), (1, "http://b/", html), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", html)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(table, scratch)).collect()}
    size = len(html.encode())
    assert got == {1: (size, "response", None), 3: (size, "revisit", 1), None: (size, "revisit", 1), 2: (5, "response", None), 4: (5, "response", None), 5: (0, "response", None)}


def test_damaged_archives_raise():
    good = warc.record(1, "u", b"payload", "0" * 64, 7, None)
    with pytest.raises(ValueError, match="digest"):
        list(warc.records(BytesIO(good)))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members(BytesIO(good[:-4])))


def test_tokens_on_a_boundary():
    assert token_counts.attribute(np.array([2, 3, 2, 4]), np.array([3, 0, 3, 5])).tolist() == [1, 0, 2, 1]
    assert token_counts.attribute(np.array([2]), np.array([1, 1])).tolist() == [1, 0]


def test_lines_join_to_their_text(spark):
    docs = documents(spark, ["a\n\nb", *ODD])
    joined = docs.select("text", F.array_join(token_counts.lines(), "").alias("again")).collect()
    assert all((r.text or "") == r.again for r in joined)


def test_quotations(spark):
    first, second = "Where is the key?\nI lost it.", "> Where is the key?\n> I lost it.\nUnder the mat."
    third = ">> Where is the key?\n> Under the mat.\nThanks!"
    rows = [(1, 0, first), (1, 1, second), (1, 2, third), (1, 3, "New topic"), (2, 0, None), (2, 1, "> unknown\nhm")]
    got = quotations.conversations(spark.createDataFrame(rows, "conversation long, message long, text string")).collect()
    links = {(r.conversation, r.message): (r.reply_to, r.thread, r.depth, r.position, r.text) for r in got}
    assert links[1, 1] == (0, 0, 1, 2, "Under the mat.") and links[1, 2] == (1, 0, 2, 3, "Thanks!")
    assert links[1, 3][:4] == (None, 3, 0, 1) and links[2, 1] == (None, 1, 0, 1, "hm") and links[2, 0][4] is None


def test_nested_quotes_link_where_the_first_level_has_no_source(spark):
    """Messages made up for the test; the second has no letters or digits."""
    rows = [(1, 0, "Where is the key?"), (1, 1, "> Where is the key?\n..."), (1, 2, ">> Where is the key?\n> ...\nHello?")]
    got = quotations.conversations(spark.createDataFrame(rows, "conversation long, message long, text string")).collect()
    assert {r.message: (r.reply_to, r.thread) for r in got} == {0: (None, 0), 1: (0, 0), 2: (0, 0)}


def test_rewrapped_quotes_link_and_long_conversations_keep_their_order(spark):
    """Messages made up for the test; extra columns are named like results."""
    first = "Please bring the long\nladder and the red paint. The shop closes\nat six."
    answer = "> Please bring the long ladder\n> and the red paint.\nWill do."
    rows = [(1, 0, first, "x", 9), (1, 9000, answer, "x", 9), (1, 9001, "> Will do.\nThanks", "x", 9), (1, 9001, "> Will do.\nThanks", "x", 9), (None, 1, "> Will do.", "x", 9)]
    messages = spark.createDataFrame(rows, "conversation long, message long, text string, thread string, depth long")
    got = quotations.conversations(messages).collect()
    links = sorted((r.message, r.reply_to, r.thread, r.depth, r.position) for r in got if r.conversation)
    assert links == [(0, None, 0, 0, 1), (9000, 0, 0, 1, 2), (9001, 9000, 0, 2, 3), (9001, 9000, 0, 2, 4)]
    assert [(r.reply_to, r.thread, r.position) for r in got if r.conversation is None] == [(None, 1, 1)]
    assert quotations.conversations(messages.limit(0)).count() == 0


def test_replies_against_a_plain_search(spark):
    """Conversations made up for the test: each message quotes one line or sentence of an earlier one."""
    dice, rows, want = random.Random(3), [], {}
    for c in range(6):
        own: list[list[str]] = []
        for m in range(30):
            source = dice.choice([None, *range(m)]) if m else None
            quote = "".join(f"> {part}\n" for part in own[source][: dice.randint(1, 2)]) if source is not None else ""
            own.append([f"{sentence(5, 1000 * c + 10 * m + k)}." for k in range(3)])
            rows.append((c, m, quote + " ".join(own[m])))
            want[c, m] = source
    got = quotations.conversations(spark.createDataFrame(rows, "conversation long, message long, text string")).collect()
    assert {(r.conversation, r.message): r.reply_to for r in got} == want
    for r in got:
        start, depth = r.message, 0
        while want[r.conversation, start] is not None:
            start, depth = want[r.conversation, start], depth + 1
        assert (r.thread, r.depth) == (start, depth)


def test_licences(spark):
    weights = licences.train([sentence(12, i) for i in range(400)])
    docs = documents(spark, [f"{sentence(9, 1)}\nReleased under the MIT License.", sentence(80, 2), "Licensed under the Apache License, Version 2.0.", *ODD])
    got = {r.doc_id: r.licences for r in licences.licences(docs, weights).collect()}
    assert got == {0: ["mit"], 1: [], 2: ["apache-2.0"]} | {i: [] for i in range(3, 3 + len(ODD))}


def test_held_out_licence_notices(spark):
    """Notices in other wordings and at other widths than those learnt from, in made-up texts."""
    import textwrap

    notices = {
        "gpl": "It is free software: redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "lgpl": "You can modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "agpl": "It is offered under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "cc-by-nc-nd": "This article is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "cc-by-nc": "This article is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "cc-by": "These slides are licensed under a Creative Commons Attribution 4.0 International License.",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that notices stay.",
        "epl-2.0": "The accompanying materials are made available under the terms of the Eclipse Public License 2.0 as of today.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documents.",
        "apache-2.0": "Code is licensed under the Apache License, Version 2.0 (the License).",
    }
    texts, want = [], []
    for k, (family, notice) in enumerate(notices.items()):
        for width in (30, 45, 200):
            around = [f"{sentence(25, 5000 + 7 * k + width + i)}." for i in range(2)]
            texts.append(f"{around[0]}\n" + "\n".join(f"# {line}" for line in textwrap.wrap(notice, width)) + f"\n\n{around[1]}")
            want.append([family])
    texts += ["Licensed under the European Union Public Licence, version 1.2.", "She lost her driving license under the bridge.", "A permission slip is needed."]
    want += [[], [], []]
    weights = licences.train([sentence(12, i) for i in range(400)])
    got = {r.doc_id: r.licences for r in licences.licences(documents(spark, texts), weights).collect()}
    wrong = [(texts[i], got[i]) for i in range(len(texts)) if got[i] != want[i]]
    assert not wrong
