"""Repeated strings and near duplicates against brute force, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from circulation.llm.embedding_dedup import linked_vectors
from circulation.llm.jaccard_join import jaccard_groups
from circulation.llm.substring_dedup import remove_repeated_passages
from circulation.llm.suffix_dedup import remove_repeated_bytes

WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéßñ") for _ in range(rnd.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, long = prose(70), prose(3000)
    near = prose(120).split()
    texts = [prose(rnd.randint(0, 200)) for _ in range(20)] + [shared, f"{prose(40)}\n{shared} {prose(9)}", f"{shared}\t{prose(80)}", long, long + " end", prose(5) * 90]
    texts += [" ".join(near[:k] + ["changed"] + near[k:]) for k in (3, 60, 119)] + [None, "", " \n", "one", "One", "a b c d e", "A b c d e", texts[0], texts[3]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column with the name of a helper column must not get in the way.
    return spark.createDataFrame([(i, t, 1) for i, t in made_up_texts()], "doc_id long, text string, key int").repartition(3)


def test_repeated_bytes(docs):
    texts = {i: (t or "").encode() for i, t in made_up_texts()}
    seen = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(t, gone) if not g)
        assert len(got[i]["spans"]) == len(re.findall(b"\1+", bytes(gone)))


def test_passages_of_earlier_documents(docs):
    texts = {i: re.findall(WORD, t or "") for i, t in made_up_texts()}
    first = {}
    for i, t in texts.items():
        for k in range(len(t) - 49):
            first.setdefault(tuple(t[k : k + 50]), i)
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    for i, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - 49):
            if first[tuple(t[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        assert bytes(got[i]["kept"]).decode() == " ".join(w for w, g in zip(t, gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(t), sum(gone))


def reachable(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    least = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in least:
                least[at] = start
                todo += near[at]
    return least


@pytest.mark.parametrize("long", [0, 3, 64])
def test_families_of_near_copies(spark, long):
    """Copies of one text with ever more changes, so that many are just similar enough, or just not."""
    rnd = random.Random(long)
    core, texts = [f"w{i}" for i in range(90)], []
    for i in range(160):
        own = list(core if i % 3 else rnd.choice([t.split() for t in texts] or [core]))
        for _ in range(rnd.randint(0, 5)):
            own[rnd.randrange(len(own))] = f"x{rnd.randint(0, 30)}"
        texts.append(" ".join(own[rnd.choice([0, 0, 9]) :]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = reachable(range(len(sets)), links)
    got = jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), long=long).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want and len(set(want.values())) > 3


def test_jaccard_groups(docs):
    sets = {}
    for i, t in made_up_texts():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = reachable(sets, links)
    got = {r["doc_id"]: r for r in jaccard_groups(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_linked_vectors(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + rnd.standard_normal(16) * 0.15).tolist(), i % 2) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, None, 0), (92, [0.0] * 16, 0), (93, [float("nan")] * 16, 0), (94, [None, *[1.0] * 15], 0), (95, rows[0][1], None), (96, [1.0], 0), (97, [], 0)]
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), bits=2, tables=16).collect()}
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 90}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a in sound for b in sound if a < b and labels[a] == labels[b] and sound[a] @ sound[b] >= 0.93]
    count = Counter(x for link in links for x in link)
    assert links and {i: r["n_links"] for i, r in got.items()} == {i: count[i] for i in labels}
    assert {i: r["component_id"] for i, r in got.items()} == reachable(labels, links)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == jaccard_groups(none).count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
