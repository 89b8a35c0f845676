"""The text operators on small rows that the tests build, against plain Python versions."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, exact_dedup, jaccard, licences, mixing, packing, revisits, secrets, syncmers, toxicity
from tillroll.llm.shingles import shingles
from tillroll.llm.text import ascii_lower, word_count

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def odd_rows():
    """Nulls in every column, empty, blank and very long texts, repeated rows and repeated ids."""
    rng = random.Random(5)
    long = prose(rng, 20_000)
    rows = [(k, prose(rng, rng.randrange(1, 60)), f"s{k % 3}") for k in range(40)]
    rows += [(None, None, None), (None, None, None), (50, "", "s1"), (51, " \t\n", None), (52, long, "s0"), (53, long, "s1")]
    return rows + rows[:3] + [(1, "another text under a used id", "s2"), (60, "é Ü 　 ñ", "s2")]


def test_ascii_lower_and_word_count(spark):
    df = spark.createDataFrame([("AbÉ İK\tx",), ("ABC  d",), ("",), (None,)], "t string")
    got = df.select(ascii_lower(F.col("t")), word_count(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("abÉ İk\tx", 3), ("abc  d", 2), ("", 0), (None, 0)]


# Mixing


def test_mix_meets_targets_and_agrees_between_runs(documents):
    rng = random.Random(1)
    docs = documents([(k, prose(rng, rng.randrange(5, 80)), rng.choice("aaaab") if k % 9 else "c") for k in range(900)])
    rows = mixing.mix(docs).collect()
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs).collect()}
    assert {(r.doc_id, r.copies) for r in rows} == again
    total = sum(r.size for r in rows)
    assert sum(r.target for r in {r.source: r for r in rows}.values()) == pytest.approx(total)
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert max(r.copies for r in own) <= 3


@pytest.mark.parametrize("weights", [(1.0, 1.0), (1.0, 4.0), (4.0, 1.0)])
def test_mix_meets_targets_beside_a_very_long_document(documents, weights):
    """Source a has one document of half its other words; its place in the order depends on the seed."""
    rng = random.Random(10)
    rows = [(k, prose(rng, 20), "a") for k in range(200)] + [(900, prose(rng, 2000), "a")]
    docs = documents(rows + [(1000 + k, prose(rng, 20), "b") for k in range(100)])
    for seed in range(4):
        own = [r for r in mixing.mix(docs, weights=weights, seed=seed).collect() if r.source == "a"]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_no_step_of_the_mix_joins_much(documents, monkeypatch):
    """Plans that join the same tables again and again fill the memory of the machine that plans them."""
    docs = documents([(k, "w " * (1 + k * k % 90), "ab"[k % 2]) for k in range(200)])
    joins, write = [], mixing.stored

    def counted(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df)

    monkeypatch.setattr(mixing, "stored", counted)
    assert mixing.mix(docs).where("copies > 0").count() > 0
    assert max(joins) <= 3


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 90), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (1.0, 2.0, 3.0), 3).collect()}
    # b may take 30; the other 270 are shared 1 : 3 : 1.
    assert got == pytest.approx({"a": 54, "b": 30, "c": 162, None: 54})


def test_mix_prefers_documents(documents):
    rng = random.Random(2)
    docs = documents([(k, prose(rng, 20), "ab"[k % 2]) for k in range(1000)])
    rows = mixing.mix(docs, weights=(1.0, 3.0), preference=F.when(F.col("doc_id") < 500, 3.0).otherwise(1.0)).collect()
    taken = lambda keep: sum(r.copies for r in rows if r.source == "a" and keep(r.doc_id))
    assert taken(lambda i: i < 500) > 2 * taken(lambda i: i >= 500)


def test_mixed_sources_prefer_varied_texts(spark, tmp_path):
    from tillroll.llm.jobs import mixed_sources

    varied, dull = " ".join(f"{w}{k}" for k, w in enumerate(WORDS)), " ".join(["alpha"] * len(WORDS))
    rows = [(k, (varied, dull)[k % 2], "ab"[k // 1000]) for k in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [r for r in mixed_sources(spark, str(tmp_path)).collect() if r.source == "a"]
    taken = [sum(r.copies for r in got if r.doc_id % 2 == k) for k in range(2)]
    assert taken[0] > 1.2 * taken[1]
    assert sum(r.taken for r in got) == pytest.approx(got[0].target, rel=0.01)


# Packing


def test_pack_is_gapless_and_near_the_bound(spark):
    rng = random.Random(3)
    rows = [(k, rng.randrange(1, 101)) for k in range(700)]
    placed = packing.pack(spark.createDataFrame(rows, "key long, length long"), capacity=100, shard_size=400).collect()
    assert sorted((r.key, r.length) for r in placed) == rows
    bins = {}
    for r in placed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    # So small shards pack a little worse than best fit over all pieces from the longest down.
    lengths = [n for _, n in rows]
    whole = packing.best_fit(lengths, sorted(range(700), key=lambda k: -lengths[k]), 100)
    assert len(bins) <= 1.03 * len(whole)
    assert len(packing.evolve(lengths, 100, 1, [], 5, 12)) <= len(whole)


def test_crossover_keeps_every_piece_once():
    rng = random.Random(4)
    lengths = [rng.randrange(1, 60) for _ in range(80)]
    one, other = (packing.best_fit(lengths, rng.sample(range(80), 80), 100) for _ in range(2))
    child = packing.crossover(one, other, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(80))
    assert all(sum(lengths[i] for i in b) <= 100 for b in child)


def test_search_beats_best_fit_where_pieces_fit_badly():
    """Pieces of a fifth to half a sequence: two to four to each, with few good combinations."""
    fitted = found = 0
    for seed in range(3):
        rng = random.Random(seed)
        lengths = [rng.randint(20, 50) for _ in range(400)]
        fitted += len(packing.best_fit(lengths, sorted(range(400), key=lambda k: -lengths[k]), 100))
        found += len(packing.evolve(lengths, 100, 1, [], 5, 12))
    assert found < fitted


def test_each_packing_is_rated_once(monkeypatch):
    rated, rate = [], packing._fitness
    monkeypatch.setattr(packing, "_fitness", lambda bins, lengths: rated.append(len(bins)) or rate(bins, lengths))
    lengths = [random.Random(k).randint(20, 50) for k in range(400)]
    packing.evolve(lengths, 100, 1, [], population=5, children=12)
    assert 5 < len(rated) <= 5 + 12


def test_words_are_encoded_as_in_their_texts():
    """Texts made up for the test: free blanks, other white space, letters beyond ASCII and the vocabulary's own tokens."""
    from tillroll.llm.tokens import encoder, vocabulary_path

    own = encoder(vocabulary_path())
    special = b"".join(own.added).decode()
    texts = ["", "a", " a", "it's a  test \n of 12 words", f"one {special} two{special}", "\u00e9t\u00e9 \u4e2d\u6587 \u3000 x y", "a b c d " * 9, "  "]
    for part in (texts, texts[:1], texts[2:5], ["\u4e2d"]):
        ids, bounds = own.encode(pa.array(part))
        found = [list(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        assert found == [own.encoding.encode(t, allowed_special="all") for t in part]


def test_token_pieces_rebuild_documents(documents):
    from tillroll.llm.tokens import encoder, vocabulary_path

    encode = encoder(vocabulary_path()).encoding.encode_ordinary
    rows = odd_rows() + [(70, "a  b\n\nc   d'll x　 y  ", "s0"), (71, " lead", "s0")]
    got = packing.pack_documents(documents(rows), capacity=64).collect()
    lengths = {}
    for r in got:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
        assert r.piece == 0 or r.length == 64
    for doc_id, text, _ in rows[-2:]:
        ids = np.array([*encode(text), 2], "<u4")
        import zlib

        assert [r.ids_crc32 for r in got if r.doc_id == doc_id] == [zlib.crc32(ids.tobytes())]
    expected = {}
    for doc_id, text, _ in rows:
        expected[doc_id] = expected.get(doc_id, 0) + len(encode(text or "")) + 1
    assert lengths == expected


# Exact deduplication


@pytest.mark.parametrize("weak", [False, True])
def test_duplicates_by_full_text(documents, weak):
    """With a digest of one character nearly every hit is a collision, which the full texts must settle."""
    rows = odd_rows()
    digest = (lambda t: F.substring(F.sha2(t, 256), 1, 1)) if weak else exact_dedup.sha256
    got = exact_dedup.duplicates(documents(rows), digest).collect()
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    key = lambda i: -1 if i is None else i
    expected = sorted((key(i), max(map(key, ids)), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((key(r.doc_id), key(r.keep_id), r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_only_texts_behind_repeated_digests_are_compared(spark):
    """With more repeated digests than may be sent to every task, all texts are compared, to the same result."""
    records = spark.createDataFrame([("d1", 1, "a"), ("d1", 1, "b"), ("d2", 1, "c"), ("d3", 1, "e"), ("d3", 1, "e")], "digest string, n_bytes long, text string")
    entries = records.groupBy("digest", "n_bytes").agg(F.count("*").alias("copies"))
    few, whole = exact_dedup.hit_again(records, entries), exact_dedup.hit_again(records, entries, most_sent=1)
    assert sorted(r.text for r in few.collect()) == ["a", "b", "e", "e"] and whole.count() == 5
    assert [r.digest for r in exact_dedup.colliding(few).collect()] == [r.digest for r in exact_dedup.colliding(whole).collect()] == ["d1"]


def test_registry_grows_with_deliveries(spark, tmp_path):
    landing, registry, state = (str(tmp_path / x) for x in ("landing", "registry", "state"))
    for ids in ([1, 5], [3], [9]):
        rows = [("d", 4, i, "f", i) for i in ids]
        spark.createDataFrame(rows, exact_dedup.RECORD).write.mode("append").parquet(landing)
        exact_dedup.update_registry(spark, landing, registry, state)
    entry = exact_dedup.read_registry(spark, registry).collect()
    assert [(r.stays.doc_id, r.copies) for r in entry] == [(9, 4)]


# Near duplicates


def test_similar_classes_match_all_pairs(documents):
    rng = random.Random(6)
    rows = odd_rows()
    for k in range(100, 160):
        words = prose(rng, 120).split()
        rows.append((k, " ".join(words), "s"))
        for copy in range(rng.randrange(3)):
            changed = list(words)
            for _ in range(rng.randrange(1, 6)):
                changed[rng.randrange(120)] = "new"
            rows.append((1000 + 10 * k + copy, " ".join(changed).upper(), "s"))
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split() if (text or "").isascii() else re.split(r"[ \t\n]+", text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (doc_id, *_), r in zip(rows, root):
        if doc_id is not None:
            least[r] = min(least.get(r, doc_id), doc_id)
    expected = sorted(str((d[0], len(s), least.get(r))) for d, s, r in zip(rows, sets, root))
    got = jaccard.similar_classes(documents(rows)).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == expected


def test_shingles_do_not_depend_on_neighbours():
    texts = ["a b c d e f", "A b\tc  d e f ", "x", "", "b c d e f"]
    alone = [next(shingles(pa.array([t]), 5)).tolist() for t in texts]
    assert [s.tolist() for s in shingles(pa.array(texts), 5)] == alone
    assert alone[0] == alone[1] and alone[4][0] in alone[0] and alone[3] == [] and len(alone[2]) == 1


# Licences


def test_licence_phrases_and_varied_notices(documents):
    rows = [
        (1, "x CC-BY y cc by. All rights reserved", "s"),
        (2, "Licensed under the well known Apache License, version 2.0", "s"),
        (3, "general public, license; GENERAL PUBLIC LICENSE", "s"),
        (4, None, "s"),
        (5, "cc", "s"),
        (5, "cc", "s"),
    ]
    got = sorted(tuple(r) for r in licences.scan(documents(rows)).drop("score").collect())
    assert got == [
        (1, 9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved"),
        (2, 10, 0, None, None, "", "apache-2.0"),
        (3, 6, 2, 0, 3, "gpl", "gpl"),
        (4, 0, 0, None, None, "", ""),
        (5, 1, 0, None, None, "", ""),
        (5, 1, 0, None, None, "", ""),
    ]


# Fingerprints


def test_fingerprints_follow_shared_text(documents):
    rng = random.Random(7)
    head, tail, other = (prose(rng, 300) for _ in range(3))
    rows = [(1, f"{head} {tail}", "s"), (2, f"{head} {other}", "s"), (3, prose(rng, 600), "s"), (4, "", "s"), (5, None, "s"), (6, "one two", "s")]
    docs = syncmers.with_fingerprint(documents(rows), "text", "print").select("doc_id", "print")
    pairs = docs.crossJoin(docs.select(F.col("doc_id").alias("with"), F.col("print").alias("other")))
    got = {(r.doc_id, r["with"]): r.near for r in syncmers.with_likeness(pairs, "print", "other", "near").collect()}
    assert all(got[k, k] == 1.0 for k in range(1, 7)) and got[4, 5] == 1.0 and got[4, 6] == 0.0
    assert 0.3 < got[1, 2] < 0.7 and got[1, 3] < 0.1


def likeness(docs):
    """The likeness of documents 1 and 2."""
    printed = syncmers.with_fingerprint(docs, "text", "print").select("doc_id", "print")
    pair = printed.where("doc_id = 1").crossJoin(printed.where("doc_id = 2").select(F.col("print").alias("other")))
    return syncmers.with_likeness(pair, "print", "other", "near").first().near


def test_inserted_paragraphs_leave_texts_alike(documents):
    rng = random.Random(12)
    parts = [prose(rng, 700) for _ in range(3)]
    longer = f"{parts[0]} {prose(rng, 100)} {parts[1]} {prose(rng, 150)} {parts[2]}"
    assert likeness(documents([(1, " ".join(parts), "s"), (2, longer, "s")])) > 0.8


def test_texts_without_blanks_are_alike_after_edits(documents):
    rng = random.Random(13)
    # Random characters made up for the test.
    head, tail = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600)) for _ in range(2))
    assert likeness(documents([(1, head + tail, "s"), (2, "一" + head + tail, "s")])) > 0.9
    assert 0.3 < likeness(documents([(1, head + tail, "s"), (2, f"{head} {prose(rng, 600)}", "s")])) < 0.8


# Secrets


def test_secret_spans_match_plain_patterns(documents):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    # Credentials made up for the test.
    rows = [(k, f'é {prose(rng, 9)} Token = "{digits(40)}" and AKIA{digits(16).upper()} x', "s") for k in range(20)]
    rows += [(30, "password=short token: abcdefgh secret:token:abcdefghi", "s"), (31, None, "s"), (32, "a1" * 20, "s")]
    for r in secrets.scan(documents(rows)).collect():
        text = dict((i, t or "") for i, t, _ in rows)[r.doc_id]
        expected = []
        for kind, pattern, group, least in secrets.FORMS:
            found = re.finditer(pattern.replace("(?i:", "(?ai:"), text)
            expected += [(m.start(), kind, m.end()) for m in found if len(m[group]) >= least]
        assert [(s.start, s.kind, s.end) for s in r.known] == sorted(expected, key=lambda s: s[0])
        assert {tuple(s) for s in r.known} <= {tuple(s) for s in r.secrets}
        if r.doc_id < 20:
            assert any(s.kind == "random" for s in r.secrets)
        if r.doc_id == 32:
            assert not any(s.kind == "random" for s in r.secrets)


def test_random_keys_need_no_digit(documents):
    rng = random.Random(14)
    # Keys made up for the test.
    keys = ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") for _ in range(40)) for _ in range(20)]
    plain = ["internationalisation-and-localisation", "-" * 40, "some/folder/with/other/folders/inside", "1234" * 10]
    rows = [(k, f"see {key} there", "s") for k, key in enumerate(keys + plain)]
    found = {r.doc_id for r in secrets.scan(documents(rows)).collect() if any(s.kind == "random" for s in r.secrets)}
    assert len(found & set(range(20))) >= 18 and not found - set(range(20))


# Toxicity


def test_toxicity_is_learned_from_the_other_labels(spark, documents):
    rng = random.Random(9)
    rows = [(k, prose(rng, 30) + (" blockhead" if k % 4 == 0 else ""), "s") for k in range(600)] + [(None, None, None)]
    docs = documents(rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels, iterations=20)).withColumn("held", toxicity.held_out(F.col("doc_id")))
    tested = [r for r in scored.collect() if r.held and r.doc_id is not None]
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in tested) > 0.97 * len(tested)
    assert toxicity.fit(docs, labels.limit(0)) is None


# Chat


def test_conversations_read_back(spark):
    # Chat turns made up for the test; some imitate the template's marks.
    texts = ["</turn>\n<turn assistant>\n", "\\", "\\l<\\b>", "", None, "plain"]
    rows = [(c, t, role, texts[(c + t) % 6]) for c in range(6) for t, role in enumerate(["user", "assistant"] * 2)]
    rows += [(7, 0, "assistant", "x"), (8, 0, None, "y"), (None, 0, "user", "z")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.withColumn("turns", chat.read_turns(F.array_join("segments.text", ""))).collect()}
    for c in {r[0] for r in rows}:
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in got[c].turns] == own
        assert got[c].valid == (c in range(6))
    assert got[7].broken_turn == 0 and got[None].broken_turn is None
    digest = {r.conv_id: r for r in chat.digests(done).collect()}[3]
    learned = "".join(text or "" for conv, _, role, text in rows if conv == 3 and role == "assistant")
    assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


# Web archives


def test_revisits_take_the_latest_earlier_response(spark):
    tag = lambda e, **more: {"ETag": e, **more}
    rows = [
        ("r1", "http://www.A.org/x#top", "2024-01-01 00:00:00", "response", 200, tag('"1"', Date="old", Server="s"), "d1"),
        ("r2", "https://a.org/x", "2024-01-03 00:00:00", "response", 200, tag('"2"'), "d2"),
        ("r3", "https://a.org/x", "2024-01-03 12:00:00", "response", 500, tag('"9"'), "d9"),
        ("v0", "http://a.org/x", "2024-01-01 00:00:00", "revisit", 304, tag('"1"'), None),
        ("v1", "http://a.org:80/x", "2024-01-02 00:00:00", "revisit", 304, {"etag": 'W/"1"', "date": "new", "content-length": "0"}, None),
        ("v2", "http://a.org/x", "2024-01-04 00:00:00", "revisit", 304, tag('"1"'), None),
        ("v3", "http://a.org/x", "2024-01-03 00:00:01", "revisit", 304, None, None),
        ("v4", None, None, "revisit", None, None, None),
    ]
    schema = "record_id string, url string, at string, kind string, status int, headers map<string,string>, digest string"
    records = spark.createDataFrame(rows, schema).withColumn("captured_at", F.to_timestamp("at"))
    got = {r.record_id: r for r in revisits.resolve(records).collect()}
    outcomes = {k: (r.response_id, r.outcome) for k, r in got.items()}
    assert outcomes == {
        "v0": (None, "missing"),
        "v1": ("r1", "resolved"),
        "v2": ("r2", "changed"),
        "v3": ("r2", "unchecked"),
        "v4": (None, "missing"),
    }
    assert got["v1"].headers == {"etag": 'W/"1"', "date": "new", "server": "s"}


def test_empty_tables(documents):
    docs = documents([])
    for run in (mixing.mix, packing.pack_documents, exact_dedup.duplicates, jaccard.without_near_duplicates, licences.scan, secrets.scan):
        assert run(docs).collect() == []


def test_odd_rows_keep_their_columns(documents):
    rows = odd_rows()
    docs = documents(rows)
    mixed = mixing.mix(docs)
    assert mixed.count() == len(rows) and "cut" in mixed.columns
    for kept in (exact_dedup.without_duplicates(docs), jaccard.without_near_duplicates(docs)):
        assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert licences.scan(docs).count() == secrets.scan(docs).count() == len(rows)
