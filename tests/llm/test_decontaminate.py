"""Benchmark passages: planted with edits, and odd rows."""

import random

import numpy as np

from busgrid.llm import decontaminate


def edits(piece, text):
    """Fewest edits between piece and any region of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(piece, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_alignment_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(100):
        piece, text = ([rng.randrange(4) for _ in range(n)] for n in (20, rng.randrange(1, 40)))
        cost, begin, end = decontaminate._align(np.array(piece), np.array(text), -25, 45)
        assert cost == edits(piece, text) == edits(piece, text[begin:end])


def test_planted_passages_are_found_and_others_not(spark):
    rng = random.Random(2)  # made-up words
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(30 + i)) for i in range(12)] + [(50, None), (51, ""), (52, "too short"), (None, prose(40))]
    docs, planted = [], set()
    for d in range(120):
        text = prose(150)
        if d % 3 == 0:
            i = d // 3 % 12
            passage = list(items[i][1].upper() if d % 2 else items[i][1].replace(" ", ",\n "))
            for _ in range(len(items[i][1]) // 60):
                passage[rng.randrange(len(passage))] = "q"
            text = text[:300] + " " + "".join(passage) + " " + text[300:]
            planted.add((d, i))
        docs.append((d, text, "x"))
    docs += [(200, None, ""), (201, "", ""), (202, "a " * 100_000, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(abs(r.begin - 301) <= 8 for r in found)
    kept = decontaminate.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == 123 - len(planted)
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_copied_parts_are_found_wherever_they_begin(spark):
    rng = random.Random(5)  # made-up letters
    prose = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    text, size = prose(186), decontaminate.SHORTEST_PART
    assert size < 80
    docs = [(at, prose(200) + " " + text[at:at + size] + " " + prose(200)) for at in range(len(text) - size + 1)]
    # seven edits close together in an else whole text of 90 letters
    short = prose(90)
    docs.append((500, prose(50) + short[:33] + "".join("0" if i % 4 == 0 else c for i, c in enumerate(short[33:60])) + short[60:] + prose(50)))
    docs = spark.createDataFrame([*docs, (900, prose(600))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, text), (2, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(at, 1) for at in range(len(text) - size + 1)} | {(500, 2)}
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()] == [900]


def test_short_texts_are_found_as_whole_words(spark):
    # the texts are made up
    bench = [(1, "Who painted the ceiling?"), (2, "水の沸点は標高が上がるとどう変わりますか"), (3, "Is it fine art?"), (4, "Why?"), (5, "Name the largest moon of the planet Saturn")]
    docs = [("Quiz: who painted the ceiling? Nobody knows.", {1}), ("who painted the ceilings", {1}), ("Who paint the ceiling", set()), ("who painted the ceilingwax", set()),
            ("答えよ水の沸点は標高が上がるとどう変わりますか百字で", {2}), ("水の沸点は標高が下がるとどう変わりますか。", {2}), ("so is it fine art now", {3}), ("this is it: fine arts", set()), ("his it fine art", set()), ("Why?", set()),
            ("now name the largest moon of planet Saturn", set()), ("name the largest moon of the planet saturm!", {5}), (None, set())]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame(bench, "item_id long, text string")
    rows = decontaminate.find_leaks(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, item) for i, (_, items) in enumerate(docs) for item in items}
    assert {docs[0][0][r.begin:r.end] for r in rows if r.doc_id == 0} == {"who painted the ceiling"}
    assert {r.doc_id for r in decontaminate.drop_leaks(table, bench).collect()} == {i for i, (_, items) in enumerate(docs) if not items}


def test_whole_benchmark_texts_in_stored_documents(table):
    docs, bench = table("documents", "sf0.1"), table("benchmark", "sf0.1")
    plain = lambda t: "".join(c for c in t.lower() if c.isalnum())
    items = [(r.item_id, plain(r.text)) for r in bench.collect()]
    texts = [(r.doc_id, plain(r.text)) for r in docs.select("doc_id", "text").collect()]
    whole = {(d, i) for d, t in texts for i, b in items if b in t}
    assert whole and whole == {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()}
