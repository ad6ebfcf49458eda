"""Operators that compare rows: lines, fingerprints, vectors, archives. All data is made up."""

import base64
import hashlib
import random

import numpy as np
import pytest

from storepulse.llm import line_dedup, simhash, spot_signatures, top_k, warc
from storepulse.llm.components import connected_components


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(text, times, chance):
    chars = list(text)
    for _ in range(times):
        at = chance.randrange(len(chars))
        chars[at:at + chance.randint(0, 1)] = chance.choice(["", "a", "b"])
    return "".join(chars)


@pytest.mark.parametrize("part", [20, 500])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(line_dedup, "PART", part)
    chance = random.Random(4)
    base = ["".join(chance.choice("abcdef ") for _ in range(chance.randint(15, 50))) for _ in range(15)]
    texts = ["\n".join(edited(chance.choice(base), chance.choice([0, 0, 1, 2, 4]), chance) for _ in range(chance.randint(0, 5)))
             for _ in range(80)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.line): r.near for r in line_dedup.repeated_lines(docs, 2, 20).collect()}
    lines = [(i, n, x) for i, text in enumerate(texts) for n, x in enumerate((text or "").split("\n")) if x.strip()]
    first = {}
    for i, n, x in lines:
        first.setdefault(x, (i, n))
    order = [x for x in first if len(x) >= 20]
    near = {b for k, b in enumerate(order) if any(edit_distance(a, b) <= 2 for a in order[:k])}
    assert got == {(i, n): first[x] == (i, n) for i, n, x in lines if first[x] != (i, n) or x in near}


def test_lines_go_and_columns_stay(spark):
    line = "this line is long enough to count as repeated text"
    docs = spark.createDataFrame([(1, f"{line}\nown", "x"), (2, f"a\n{line}\nb", None), (3, None, "y"), (4, "", "z")],
                                 "doc_id long, text string, _gone string")
    rows = line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in rows] == [(f"{line}\nown", 0), ("a\nb", 1), (None, 0), ("", 0)]
    assert [r._gone for r in rows] == ["x", None, "y", "z"]
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "Menu\n\n2019\n \n}"), (2, "2018\n\nMenu\n \n}\nMenu.")], "doc_id long, text string")
    rows = line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in rows] == [("Menu\n\n2019\n \n}", 0), ("2018\n\n \nMenu.", 2)]


def test_line_dedup_keeps_columns_called_like_its_own(spark):
    line = "this line is long enough to count as repeated text"
    names = ["id", "line", "lines", "key", "first", "near", "removed_lines"]
    docs = spark.createDataFrame([(1, line, *names), (2, f"{line}\nb", *names)], ["doc_id", "text", *names])
    rows = line_dedup.without_repeated_lines(docs, count_column="went").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, line, *names, 0), (2, "b", *names, 1)]


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_all_fingerprints_within_the_radius(spark):
    chance = random.Random(2)
    prints = {chance.getrandbits(64) for _ in range(100)}
    hot = next(iter(prints))
    prints |= {x ^ sum({1 << chance.randrange(64) for _ in range(3)}) for x in list(prints)}
    prints |= {hot ^ sum({1 << chance.randrange(64) for _ in range(3)}) for _ in range(900)}
    values = np.array(sorted(prints), np.uint64)
    label, near = np.arange(len(values)), np.bitwise_count(values[:, None] ^ values) <= 3
    while not np.array_equal(label, new := np.where(near, label, len(values)).min(axis=1)):
        label = new
    rows = spark.createDataFrame(list(enumerate(values.view(np.int64).tolist())), "id long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.links(rows, 3)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == label.tolist()


def test_near_duplicates_handle_odd_texts(spark):
    docs = spark.createDataFrame([(5, "A b c d"), (3, "a B\tc  d"), (9, None), (8, " \n"), (1, "one two"), (2, "É x y")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[5].component_id == rows[3].component_id == 3 and rows[9].component_id == 8
    assert rows[8].fingerprint == 0 and rows[1].component_id == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    chance = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in chance.integers(-3, 4, 5) / 4]) for i in range(700)]
    vectors += [(700, None), (701, [1.0, None]), (702, [float("nan")]), (800, [9.0, 9.0, 9.0, 9.0, 9.0])]
    rows = top_k.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in top_k.top_k(rows, rows.where("id % 100 = 0"), 4).orderBy("query_id", "rank").collect()]
    held = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors if i < 700 or i == 800}
    want = []
    for query in (i for i in held if i % 100 == 0):
        best = sorted((-int(v @ held[query]), i) for i, v in held.items() if i != query)[:4]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want


def test_archives_keep_payloads_once_and_filter_by_headers(spark, tmp_path):
    pages = [(3, "http://a/ b", "<p>é</p>\r\n\r\nWARC/1.1"), (1, None, "same"), (2, "http://c", "same"), (4, "u", None), (5, "v", "")]
    folder = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.record_id[10:-1]: r for r in warc.read_warc(spark, folder).collect()}
    for page, _, html in pages:
        row, payload = rows[str(page)], (html or "").encode()
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert bytes(row.payload) == payload if row.record_type == "response" else row.payload is None
    assert rows["2"].refers_to == "<urn:page:1>" and rows["5"].refers_to == "<urn:page:4>"
    revisits = warc.read_warc(spark, folder, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 2


def test_an_archive_without_pages_has_no_records(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_warc(spark, folder).collect() == []


def test_fingerprints_beside_edits_and_next_texts(spark):
    texts = {1: "the house and the garden of my old friend", 5: "the house and the garden of my old friend", 4: None, 9: "xyz", 7: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in spot_signatures.compare_with_edit(docs).collect()}
    order = sorted(texts, reverse=True)
    for this, following in zip(order, order[1:] + order[:1]):
        own, other = texts[this] or "", texts[following] or ""
        text = own[:len(own) - len(own) // 2] + other[:len(own) // 2]
        assert rows[this].edited_sha256 == hashlib.sha256(text.encode()).hexdigest() and rows[this].n_chars == len(own)
    assert rows[1].fingerprint == rows[5].fingerprint != rows[9].fingerprint
    assert rows[7].near_edited == 1.0 and rows[5].near_next == rows[9].near_next == 0.0
    assert spot_signatures.compare_with_edit(docs.limit(0)).count() == 0


def test_packed_archives_are_read_and_cut_ones_raise(spark, tmp_path):
    import gzip

    warc.write_warc(spark.createDataFrame([(1, "u", "first"), (2, "v", "second, and longer")],
                                          "page_id long, url string, html string").coalesce(1), str(tmp_path / "plain"))
    part = next((tmp_path / "plain").glob("part-*")).read_bytes()
    for name, content in {"packed/a.warc.gz": gzip.compress(part[:400]) + gzip.compress(part[400:]), "cut/a.warc": part[:-10],
                          "headers/a.warc": part[:60], "packed_cut/a.warc.gz": gzip.compress(part[:-10])}.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    rows = warc.read_warc(spark, str(tmp_path / "packed")).collect()
    assert sorted(bytes(r.payload) for r in rows) == [b"first", b"second, and longer"]
    for folder, payload in (("cut", True), ("cut", False), ("headers", True), ("packed_cut", False)):
        with pytest.raises(Exception, match="cut short|ends within"):
            warc.read_warc(spark, str(tmp_path / folder), payload).collect()


def test_signatures_equal_a_plain_version_and_survive_edits():
    chance = random.Random(8)
    words = [*spot_signatures.ANCHORS[:6], *("w" + str(i) for i in range(40))]
    texts = [" ".join(chance.choice(words) for _ in range(chance.randint(0, 60))) for _ in range(200)] + ["", "one", "the"]

    def chains(text):
        tokens, out, runs = text.split(), set(), []
        content = [(i, w) for i, w in enumerate(tokens) if w not in spot_signatures.ANCHORS]
        for i, w in enumerate(tokens):
            later = tuple(x for j, x in content if j > i)[:2]
            if w in spot_signatures.ANCHORS and len(later) == 2:
                out.add((w, *later))
        for k, (i, _) in enumerate(content):
            runs = runs + [[k]] if not k or i != content[k - 1][0] + 1 else [*runs[:-1], [*runs[-1], k]]
        for run in runs:
            if len(run) >= spot_signatures.BARE or len(content) == len(tokens):
                out |= {("", content[k][1], content[k + 1][1]) for k in run if k + 1 < len(content)}
        return out

    found = spot_signatures.signatures(texts)
    assert [len(x) for x in found] == [max(1, len(chains(text))) for text in texts]
    for a, b, x, y in zip(texts, texts[1:], found, found[1:]):
        p, q = chains(a) or {a}, chains(b) or {b}
        assert spot_signatures.likeness(x, y) == len(p & q) / len(p | q)
    foreign = " ".join(f"слово{i}" for i in range(50))
    assert spot_signatures.likeness(*spot_signatures.signatures([foreign, foreign.replace("слово7 ", "иначе ")])) > 0.8
