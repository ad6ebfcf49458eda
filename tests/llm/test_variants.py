"""Spelling variants, shards and vector codes against brute force. All data is made up."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import resharding, spelling, vector_codes


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(chance, count):
    base = ["".join(chance.choice("abcé") for _ in range(chance.randint(6, 12))) for _ in range(count)]
    out = set(base)
    for word in base:
        for _ in range(6):
            at = chance.randrange(len(word))
            out.add(word[:at] + chance.choice(["", "a", "é", "ÿb"]) + word[at + chance.randint(0, 1):])
    return sorted(x for x in out if len(x) >= 7)


@pytest.mark.parametrize("size", [4096, 40])
def test_near_words_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "WORDS", size)  # small: every affix is crowded
    chance = random.Random(3)
    words = {w: 10 ** chance.randint(0, 4) * 2 for w in [*_variants(chance, 60), "a" * 500, "a" * 501, "a" * 499 + "b"]}
    rows = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    for r in rows:
        near = sorted((-words[w], w) for w in words if one_apart(w, r.word))
        assert (r.n, r.n_near) == (words[r.word], len(near)), r.word
        assert (r.best, r.best_n) == ((near[0][1], -near[0][0]) if near else (None, None))


def test_words_lose_letters_by_document_and_follow_their_forms(spark):
    texts = [(i, "Garden, GARDENS gardens\nxÉtéàïüß×ø don't " * 3) for i in range(200)] + [(None, "gardens"), (900, None), (901, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counts = Counter()
    for i, text in texts:
        for run in ["gardens"] * (len(text or "") // 7 and text.lower().count("gardens")) + (
                ["xÉtéàïüß×ø"] * text.count("xÉ") if text else []):
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    words = spelling.word_counts(docs)
    assert {r.word: r.n for r in words.collect()} == want
    rows = {r.word: r for r in spelling.spelling_forms(words).collect()}
    assert rows.keys() == want.keys() and rows["gardens"].form is None and rows["gardens"].root == "gardens"
    assert spelling.spelling_forms(spelling.word_counts(docs.limit(0))).count() == 0


def test_forms_lead_to_the_last_one(spark):
    chain = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 300, "abcdefghij": 4000, "zzzzzzzz": 5}
    rows = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert {w: r.form for w, r in rows.items()} == {
        "abcdefg": "abcdefgh", "abcdefgh": "abcdefghi", "abcdefghi": "abcdefghij", "abcdefghij": None, "zzzzzzzz": None}
    assert {r.root for w, r in rows.items() if w != "zzzzzzzz"} == {"abcdefghij"} and rows["zzzzzzzz"].root == "zzzzzzzz"


def test_flow_moves_the_fewest_bytes():
    chance = random.Random(1)
    for _ in range(50):
        sizes = {i: chance.randint(0, 50) for i in range(chance.randint(1, 8))}
        shards = chance.randint(1, 8)
        capacities = [-(-sum(sizes.values()) // shards)] * shards
        moves = resharding.transfers(sizes, capacities)
        sent, got = Counter(), Counter()
        for old, new, size in moves:
            sent[old] += size
            got[new] += size
        assert +sent == +Counter(sizes) and all(got[i] <= capacities[i] for i in range(shards))
        stays = sum(min(size, capacities[i]) for i, size in sizes.items() if i < shards)
        assert sum(size for old, new, size in moves if old != new) == sum(sizes.values()) - stays


def _shards(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append(r)
    return out


def test_shards_get_equal_sizes_and_gapless_slots(spark):
    chance = random.Random(5)
    texts = [(i, "é" * chance.randint(0, 300), "x") for i in range(900)] + [(i, "same text", "y") for i in range(900, 1400)]
    texts += [(7, "same text", "y")] * 3 + [(2000 + i, "long" * 5000, None) for i in range(3)] + [(None, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, slot string")
    placed = resharding.reshard(docs, F.pmod(F.xxhash64("text"), F.lit(9)), 7).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1] or "")
    assert sorted(((r.doc_id, r.text) for r in placed), key=key) == sorted(((a, b) for a, b, _ in texts), key=key)
    sizes = {}
    for shard, rows in _shards(placed).items():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        sizes[shard] = sum(len((r.text or "").encode()) + 16 for r in rows)
    assert sizes.keys() == set(range(7)) and max(sizes.values()) - min(sizes.values()) < 1500
    assert resharding.reshard(docs.limit(0), F.lit(0), 7).count() == 0


def test_shards_that_keep_their_documents_are_not_rewritten(spark, tmp_path):
    rows = [(i, "x" * 84, i % 4) for i in range(400)] + [(1000 + i, "y" * 84, 0) for i in range(40)]
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    resharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int").where("doc_id < 1000"), old)
    assert set(resharding.rewrite_affected(spark, old, new, 4).values()) == {old}
    more = str(tmp_path / "more")
    resharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), more)
    folders = resharding.rewrite_affected(spark, more, str(tmp_path / "evened"), 4)
    kept = [spark.read.parquet(f"{folder}/shard={shard}").count() for shard, folder in folders.items()]
    assert kept == [110] * 4


def test_products_of_large_numbers_are_exact():
    chance = random.Random(2)
    left, right = ([[chance.randint(-2 ** 29, 2 ** 29) for _ in range(7)] for _ in range(20)] for _ in range(2))
    got = vector_codes.exact_products(np.array(left), np.array(right))
    assert got.tolist() == [[sum(x * y for x, y in zip(a, b)) for b in right] for a in left]


def test_codes_equal_plain_python(spark):
    chance = random.Random(9)
    rows = [(i, [chance.choice([-1, 1]) * chance.random() for _ in range(6)], chance.choice([None, 1, 2])) for i in range(300)]
    rows += [(300, None, 1), (301, [1.0] * 5 + [None], 1), (302, [float("nan")] * 6, 1), (303, rows[0][1], 1), (304, [float("inf")] * 6, 1)]
    vectors = vector_codes.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5))
    books = vector_codes.learn(vectors, parts=3, entries=8, rounds=2)
    held = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, _ in rows if i < 300 or i == 303}
    cut = {i: [v[0:2], v[2:4], v[4:6]] for i, v in held.items()}
    want = [[cut[i][p] for i in sorted(cut)[:8]] for p in range(3)]

    def closest(part, p):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(want[p]))

    for _ in range(2):
        groups = defaultdict(list)
        for i in cut:
            for p in range(3):
                groups[p, closest(cut[i][p], p)[1]].append(cut[i][p])
        for (p, k), parts in groups.items():
            want[p][k] = [sum(x) // len(parts) for x in zip(*parts)]
    assert books.tolist() == want
    coded = vector_codes.with_group_error(vector_codes.encode(vectors, books, keep=("label",)), "label").collect()
    errors = {r.vec_id: r.error for r in coded}
    labels = {i: label for i, _, label in rows}
    assert errors == {i: sum(closest(cut[i][p], p)[0] for p in range(3)) for i in cut}
    for r in coded:
        assert list(r.code) == [closest(cut[r.vec_id][p], p)[1] for p in range(3)]
        assert r.group_error == sum(e for i, e in errors.items() if labels[i] == r.label)
    empty = vectors.limit(0)
    assert vector_codes.encode(empty, vector_codes.learn(empty)).count() == 0
