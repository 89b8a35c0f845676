"""Benchmark passages, resampling towards a target and the manifest, against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from tillroll.llm import decontamination, merkle, resampling
from tillroll.llm.places import placed
from pyspark.sql import functions as F

NAMES = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(rng, n, most=50):
    return " ".join(rng.choice(NAMES) + str(rng.randrange(most)) for _ in range(n))


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def odd_documents(rng):
    """Nulls, empty, blank and very long texts, repeated rows and repeated ids."""
    rows = [(k, prose(rng, rng.randrange(1, 60)), f"s{k % 3}") for k in range(60)]
    rows += [(None, None, None), (None, None, None), (70, "", "s1"), (71, " \t\n", None), (72, prose(rng, 20_000), "s0")]
    return rows + rows[:3] + [(1, "another text under a used id", "s2"), (80, "é Ü　ñ É", "s2")]


# Places


def test_places_within_a_value_that_holds_most_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), rng.randrange(500)) for _ in range(3000)]
    got = placed(spark.createDataFrame(rows, "g string, x int").repartition(7), [F.col("x")], within="g").collect()
    for group in ("a", "b", None):
        own = sorted((r.place, r.x) for r in got if r.g == group)
        assert [p for p, _ in own] == list(range(len(own)))
        assert [x for _, x in own] == sorted(x for g, x in rows if g == group)
        assert {r.total for r in got if r.g == group} == {len(own)}


# Benchmark passages


def hit_words(texts, items, width):
    """(words, hit words, items) of each text, by trying every window."""
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(width, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(item)
    found = []
    for text in texts:
        own, hit, behind = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    behind |= windows[tuple(own[k : k + size])]
        found.append((len(own), len(hit), tuple(sorted(str(i) for i in behind if i is not None))))
    return found


def test_passages_equal_trying_every_window(spark, documents):
    rng = random.Random(2)
    long = prose(rng, 40)
    items = [(1, long), (2, prose(rng, 12)), (10, "Alpha, BETA; gamma"), (11, "é"), (12, None), (13, " - "), (None, prose(rng, 15)), (1, prose(rng, 11))]
    rows = odd_documents(rng)
    # Overlapping and repeated passages, changed in case and in what parts the words.
    rows += [(100 + k, f"{prose(rng, k)} {long.upper().replace(' ', ' -- ')} {long}", "s0") for k in range(40)]
    rows += [(200, "x ALPHA beta\ngamma alpha beta gamma y", "s1"), (201, "alpha beta gammas", "s1"), (202, "è é", None)]
    rows += [(203, " ".join(long.split()[:10]), "s1"), (204, " ".join(long.split()[:9]), "s1")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.passages(documents(rows), benchmark, width=10).collect()
    want = Counter((row[0], *found) for row, found in zip(rows, hit_words([r[1] for r in rows], items, 10)))
    assert Counter((r.document.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want


def test_passages_are_cut_out(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Über {passage}, end", "a"), (2, "clean", "a"), (3, f"{passage}\n{passage} x {passage}.", "a"), (4, None, "a")]
    docs = documents(rows)
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    cut = decontamination.without_passages(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Über , end", 2: "clean", 3: " x .", 4: None}
    whole = decontamination.without_passages(docs, benchmark, whole_documents=True)
    assert sorted(r.doc_id for r in whole.collect()) == [2, 4]


def test_passages_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.passages(documents([]), none).collect() == []
    (row,) = decontamination.passages(documents([(1, "a b", None)]), none).collect()
    assert (row.n_words, row.n_hit, row["items"], row.passages) == (2, 0, [], [])


# Resampling


def drawn(rows, target, percent, least_words, longest, buckets, seed):
    def features(text):
        own = words(text)
        return [crc32(b" ".join(own[k : k + n])) % buckets for n in range(1, longest + 1) for k in range(len(own) - n + 1)]

    s, t = Counter(), Counter()
    for _, text, _ in rows:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    every, wanted, found = sum(s.values()), sum(t.values()), []
    for doc_id, text, _ in rows:
        own = features(text)
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * (every + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in own)
        h = int(digest(f"{seed}:{'' if doc_id is None else doc_id}")[:8], 16)
        weight = gain // len(own) if own else 0
        found.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text))))
    longer = sorted((-r[3], r[0]) for r in found if r[4] >= least_words)
    ranks = Counter((doc_id, -score, k + 1) for k, (score, doc_id) in enumerate(longer[: percent * len(longer) // 100]))
    return Counter(r[:4] for r in found), ranks


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, documents, longest):
    rng = random.Random(3)
    rows = odd_documents(rng) + [(500 + k, prose(rng, 25, most=4), "s1") for k in range(60)]
    target = [prose(rng, 30, most=4) for _ in range(9)] + [None, ""]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(documents(rows), table, 30, least_words=20, longest=longest, buckets=100, seed=7).collect()
    each, ranks = drawn(rows, target, 30, 20, longest, 100, 7)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == each
    assert Counter((r.doc_id, r.score, r["rank"]) for r in got if r["rank"]) == ranks


def test_resampling_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(documents([]), none, 10).collect() == []
    (row,) = resampling.resample(documents([(1, None, None)]), none, 10).collect()
    assert (row.n_words, row.n_features, row.weight, row["rank"]) == (0, 0, 0, None)


# Manifest


def folded(leaves):
    """The root, and for every leaf the siblings level by level, of a plain tree."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 16]) for k in range(0, len(levels[-1]), 16)])
    paths = []
    for at in range(len(leaves)):
        path = []
        for nodes in levels[:-1]:
            first = at - at % 16
            path.append((nodes[first:at], nodes[at + 1 : first + 16]))
            at //= 16
        paths.append(path)
    return levels[-1][0], paths


def test_manifest_equals_a_plain_tree_and_finds_changes(documents):
    """One source has most rows; trees have up to four levels, each reduced in a table of its own."""
    rng = random.Random(4)
    rows = [(k, f"Text {k}", "big" if k % 9 else f"s{k % 40}") for k in range(5000)]
    rows += [(9000, "alone", "only"), (9001, None, None), (9002, "", None), (9003, None, None)]
    rng.shuffle(rows)
    docs = documents(rows).withColumn("seen", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.verified(docs, found={"text": "seen"}, columns=("doc_id", "source", "text"), height=1).collect()

    field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    leaf = lambda i, s, t: digest(field(i), field(s), field(t))
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, s))
    own = {s: sorted((i, leaf(i, s, t), leaf(i, s, t and t.lower()) if i % 7 == 0 else leaf(i, s, t)) for i, t, o in rows if o == s) for s in sources}
    trees = {s: folded([x[1] for x in own[s]]) for s in sources}
    root, tops = folded([trees[s][0] for s in sources])
    want = set()
    for s, top in zip(sources, tops):
        for (doc_id, old, new), path in zip(own[s], trees[s][1]):
            path = path + top
            for before, after in path:
                new = digest(*before, new, *after)
            want.add((doc_id, old, trees[s][0], root, digest(*(x for pair in path for side in pair for x in side)), new, new == root))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert {r.doc_id for r in got if not r.verified} == {i for i, t, _ in rows if i % 7 == 0 and t and t != t.lower()}


def test_manifest_of_repeated_rows_one_document_and_none(documents):
    columns = ("doc_id", "source", "text")
    assert merkle.verified(documents([]), columns=columns).collect() == []
    (row,) = merkle.verified(documents([(None, None, None)]), columns=columns).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("---") and row.verified
    rows = odd_documents(random.Random(6))
    got = merkle.verified(documents(rows), columns=columns).collect()
    again = merkle.verified(documents(rows[::-1]), columns=columns).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    assert Counter(got) == Counter(again)
