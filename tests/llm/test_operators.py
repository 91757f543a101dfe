"""Every corpus operator on small made-up rows, odd ones included, against a brute-force version."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forkcast.llm import (bpe, decontaminate, jaccard_join, jobs, licenses, lines, paragraphs, quality, token_counts, top_k,
                          urls)
from forkcast.llm.components import components
from tests.llm.test_words import plain_words

SCHEMA = "doc_id long, text string, source string, row string, id string"


def prose(seed: int, count: int) -> list[str]:
    """Made-up words."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 120), prose(2, 60)
    near = [*base[:50], "changed", *base[51:]]
    rows = [" ".join(base), " ".join(base), " ".join(near), " ".join([*prose(3, 40), *passage, *prose(4, 30)]),
            " ".join([*prose(5, 20), *passage, *prose(6, 50)]), " ".join(prose(7, 90)), None, "", " \n ", "one", "One", "a b"]
    return [(i, t) for i, t in enumerate(rows, 1)] + [(1, rows[0]), (None, rows[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i}", "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 9), (7, 7), (12, 11), (11, 10), (12, 2), (None, 1)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{n: 2 for n in (2, 3, 4, 5, 10, 11, 12)}, 8: 8, 9: 8}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_jaccard_components(docs, texts, empty, n, percent):
    sets = [{tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
            for w in (plain_words(t) for _, t in texts)]
    linked = [[bool(a) and i != j and 100 * len(a & b) >= percent * len(a | b) for j, b in enumerate(sets)]
              for i, a in enumerate(sets)]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j, link in enumerate(linked[i]) if link)]) for i in range(len(sets))]
    expected = []
    for i, (doc_id, _) in enumerate(texts):
        ids = [texts[j][0] for j in range(len(sets)) if group[j] == group[i] and texts[j][0] is not None]
        expected.append((doc_id, len(sets[i]), min(ids, default=None), sum(linked[i])))
    got = [tuple(r) for r in jaccard_join.jaccard_components(docs, n, percent).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert jaccard_join.jaccard_components(empty, n, percent).count() == 0


def test_near_copies_from_four_fifths(spark):
    def changed(words, count):
        return [f"new{i}" if i % 20 == 10 and i < 20 * count else w for i, w in enumerate(words)]
    one, two, passage = prose(20, 200), prose(21, 200), prose(22, 100)
    # Each changed word replaces five of 196 shingles: four leave a similarity of 0.81, five one of 0.77.
    rows = [one, changed(one, 4), two, changed(two, 5), *([*passage, *prose(30 + i, 60)] for i in range(20))]
    docs = spark.createDataFrame([(i, " ".join(words), "s", "x", "y") for i, words in enumerate(rows)], SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()}
    assert kept == set(range(len(rows))) - {1}


def test_nearest(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 60)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 8)
    rng = np.random.default_rng(8)
    rows = [(i, rng.integers(-3, 4, 4).tolist()) for i in range(200)] + [(500 + i, [1, 1, 1, 1]) for i in range(40)]
    odd = [(900, None), (901, [1, None, 2, 3]), (902, []), (None, [1, 1, 1, 1]), (903, [2, 2]), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k.nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 903"), 5).collect()}
    expected = set()
    for i, q in rows:
        if i % 50 == 0:
            best = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i)[:5]
            expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert got == expected
    assert top_k.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_contaminated(spark, docs, texts, empty):
    passage = prose(2, 60)
    items = spark.createDataFrame(
        [(1, " ".join(passage[:30])), (2, " ".join([*passage[:25], *prose(9, 3)])), (3, " ".join(prose(10, 30))),
         (4, None), (5, "a b"), (6, " ".join(passage[:30]))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.last_word) for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(4, 1): (40, 69), (5, 1): (20, 49), (4, 2): (40, 64), (5, 2): (20, 44), (4, 6): (40, 69), (5, 6): (20, 49)}
    assert decontaminate.contaminated(empty, items).count() == 0
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_lines(spark, empty):
    rows = [(i, f"own {i}\n  menu \nmore {i}", f"s{i % 9}") for i in range(30)]
    rows += [(40 + i, "few sites", f"s{i % 7}") for i in range(30)]
    rows += [(90, None, "s1"), (91, "", "s1"), (92, "menu", None), (None, "menu\nx", "s2"), (0, "other", "s3")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {(r.doc_id, r.text, r.row, r.id) for r in lines.without_repeated_lines(docs, sites=8).collect()}
    kept = {None: "menu\nx", 92: ""}  # the smallest id, here none at all, keeps the line
    expected = {(i, kept.get(i, t and t.replace("\n  menu ", "")), "x", "y") for i, t, _ in rows}
    assert got == expected
    assert lines.without_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    got = {r.doc_id: (r.first_word, r.end_word) for r in paragraphs.repeated_passages(docs).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert 40 <= got[4][0] < got[4][1] <= 100 and 20 <= got[5][0] < got[5][1] <= 80
    assert paragraphs.repeated_passages(empty).count() == 0


def test_altered_passages_inside_lines(spark):
    # Pairs of made-up documents share 60 words in the middle of a line, one of them replaced, added or left out.
    rows, rng = [], np.random.default_rng(12)
    for i in range(60):
        passage, at = prose(100 + i, 60), int(rng.integers(60))
        altered = [*passage[:at], *[[], ["changed"], ["changed", passage[at]]][i % 3], *passage[at + 1:]]
        rows += [" ".join([*prose(1000 + 4 * i + k, 70), *words, *prose(1002 + 4 * i + k, 80)])
                 for k, words in enumerate((passage, altered))]
    short = prose(13, 20)  # too few words in common for a passage
    rows += [" ".join([*prose(2000 + k, 70), *short, *prose(2010 + k, 70)]) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {}
    for r in paragraphs.repeated_passages(docs).collect():
        assert r.doc_id < 120 and 70 <= r.first_word < r.end_word <= 131
        found[r.doc_id] = found.get(r.doc_id, 0) + r.end_word - r.first_word
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split()[70:130] for t in rows[:120])]
    similar = [i for i in range(120) if len(sets[i] & sets[i ^ 1]) >= 0.8 * len(sets[i] | sets[i ^ 1])]
    assert len(similar) > 80 and np.mean([found.get(i, 0) >= 25 for i in similar]) >= 0.95


def test_every_similar_line_of_a_bucket_is_linked(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK", 8)
    rng, rows = np.random.default_rng(11), []
    for family in range(12):  # families share their first half, so their lines meet in buckets without being similar
        line = [*prose(20, 60), *prose(30 + family, 30)]
        for _ in range(8):
            line = [*line]
            line[60 + rng.integers(30)] = "changed"
            rows.append(" ".join(line))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bands = paragraphs.tune_bands(0.8)
    _, _, _, content, keys = paragraphs.paragraphs(pa.array(rows), 5, bands)
    content, sets = content.view(np.int64)[:len(rows)].tolist(), []
    for words in (plain_words(t) for t in rows):
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    links = [(content[i], content[j]) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if set(keys[i]) & set(keys[j]) and len(a & b) >= 0.8 * len(a | b)]
    group = {c: c for c in content}
    for _ in rows:
        for a, b in links:
            group[a] = min(group[a], group[b])
    index = docs.mapInArrow(paragraphs._index(5, bands), "doc_id long, first int, end int, content long, keys array<long>")
    got = {r.node: r.component for r in components(paragraphs.similar_lines(docs, index, 5, 0.8)).collect()}
    assert len(set(group.values())) > 1 and {c: got.get(c, c) for c in content} == group


def test_quality(spark, empty):
    rows = [(i, " ".join(prose(i, 30)) if i % 2 else " ".join(f"{w}###" for w in prose(i, 30)), "s", "x", "y")
            for i in range(400)] + [(900, None, "s", "x", "y"), (901, "", "s", "x", "y"), (None, "a b", "s", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, 0), (7, None)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), quality.train(docs, labels)).alias("score")).collect()
    unseen = [r for r in scored if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert np.mean([(r.score >= 0.7) == bool(r.doc_id % 2) for r in unseen]) > 0.98
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    model = quality.train(empty, labels)
    assert empty.select(quality.quality_score(F.col("text"), model)).count() == 0


def test_urls(spark):
    cases = [("http://a.Example.org/es/1", "example.org/es/", "block"), ("https://example.org/en/12?x", "example.org/en/1", "block"),
             ("https://other.org/fr", "org/", "allow"), ("http://x.com/fr/1#a/b", "com/fr/", "allow"),
             ("x://y.com/de/?q", "com/de/", "block"), ("https://notexample.org", None, "allow"), (None, None, None),
             ("no scheme", None, None), ("https://free-casino-bets.test/en/3", None, "block")]
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: r for r in urls.filter_urls(pages, jobs.URL_RULES, urls.labelled_urls(spark)).collect()}
    for i, (_, rule, verdict) in enumerate(cases):
        assert got[i].rule == rule and verdict in (None, got[i].verdict)
    assert (got[0].host, got[0].path, got[6].host, got[7].path) == ("a.example.org", "/es/1", "", "")
    assert got[3].path == "/fr/1"


def test_urls_of_hosts_kept_aside(spark):
    # Made-up addresses whose hosts are not among the examples.
    bad = ["http://grand-casino-bonus.test/en/4", "http://cheappills-store.test/", "http://www.ads-banner.test/c/9",
           "http://jackpot-slots.test/play", "http://quick-loans.test/apply", "http://pharmacy-pills.test/buy", "http://freebets.test/odds/3"]
    good = ["http://village.test/en/history/3", "http://www.observatory.test/en/stars/8", "http://blog.carpenter.test/2020/03/chairs",
            "http://orchestra.test/fr/concerts", "http://biology.test/en/papers/41", "http://tennis.test/en/results/5", "http://x.test", None]
    both = [(i, u) for i, u in enumerate(bad + good)] + [(0, bad[0])]
    pages = spark.createDataFrame(both, "page_id long, url string")
    got = [(r.page_id, r.verdict) for r in urls.filter_urls(pages, [], urls.labelled_urls(spark)).collect()]
    assert len(got) == len(both)  # repeated rows stay
    blocked = {i for i, verdict in got if verdict == "block"}
    assert len([i for i in blocked if i < len(bad)]) >= 6 and not [i for i in blocked if i >= len(bad)]
    assert urls.filter_urls(pages.limit(0), [], urls.labelled_urls(spark)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    rows = [None, "", "  ", "Don't STOP 123!!", "<|endoftext|>a<|startoftext|> b<|end", "ΑΣ ΌΣΟΣ e\u0301", "ab" * 400,
            "x\x1cy\x85z", "日本語 🙂👩‍👧", "the " * 50]
    got = bpe.encode_texts(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), path).collect()
    library = Tokenizer.from_file(path)
    for r in got:
        ids = library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_splits_every_code_point_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    encoder, library = bpe.WordEncoder(path), Tokenizer.from_file(path)
    points = [chr(c) for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    for few in (points[i:i + 10_000] for i in range(0, len(points), 10_000)):
        texts = [f"a{c}b É{c} {c}1" for c in few]
        ids, rows = encoder.encode(texts)
        for k, found in enumerate(library.encode_batch_fast(texts, add_special_tokens=False)):
            assert found.ids == ids[rows[k]:rows[k + 1]].tolist(), hex(ord(few[k]))


def test_encoder_learns_each_word_once():
    learned = []

    def learn(words):
        learned.extend(words)
        return np.array([ord(c) for word in words for c in word]), np.array([len(word) for word in words])
    memory = bpe.Memory(learn, {"<end>": 7})
    words = [*map(str, range(400_000)), "ññ", "\uf1f1", "ab", "\u6261", "<end>"]
    for _ in range(2):
        ids, ends = memory.ids(words)
        assert "".join(map(chr, ids[:-1])) == "".join(words[:-1]) and ids[-1] == 7 and ends[-1] == len(ids)
    assert sorted(learned) == sorted(words[:-1])
    ids, ends = memory.ids(["ab", "c"], np.array([1, 0, 1]))
    assert "".join(map(chr, ids)) == "cabc" and ends.tolist() == [0, 1, 3, 4]


def test_token_counts(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 0], "b": [1, 2, 3, 4, 5, 6, 7, 8, 9], "c": [], "d": [0], "e": [1, 0, 2]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u4").tobytes())
    for block in (4, 8, 1 << 20):
        rows = token_counts.token_counts(spark, str(tmp_path), end_id=0, dtype="<u4", block_bytes=block).collect()
        got = sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in rows)
        assert got == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("b", 0, 0, 9), ("d", 0, 0, 0), ("e", 0, 0, 1),
                       ("e", 1, 2, 1)]


def test_licenses(spark, empty):
    rows = ["Released UNDER the MIT-license. cc by/nc", "Apache License, Version 2.0", None, "", "nothing here",
            "Licensed under the GNU General Public License, version 3", "see cc-by-sa 4.0 license", "cc by cc by nc é"]
    got = {r.doc_id: r for r in licenses.license_labels(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    found = {i: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in got.items()}
    assert found == {0: (2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit"), 1: (1, 0, 0, "apache-2", "apache-2"),
                     2: (0, None, None, "", ""), 3: (0, None, None, "", ""), 4: (0, None, None, "", ""),
                     5: (0, None, None, "", "gpl"), 6: (0, None, None, "", "cc-by-sa"), 7: (1, 2, 2, "cc-by-nc", "cc-by-nc")}
    for i, text in enumerate(rows):
        assert got[i].n_words == len(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    assert licenses.license_labels(empty).count() == 0


def test_licenses_by_name_alone(spark):
    # Made-up statements without the word license.
    rows = {"released under MIT": "mit", "available under CC0 1.0": "cc0", "published under the WTFPL": "wtfpl",
            "distributed under the Mozilla Public 2.0 terms": "mpl-2", "under a Creative Commons Attribution 4.0": "cc-by",
            "they commit under summit": ""}
    got = licenses.license_labels(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {list(rows)[r.doc_id]: r.labels for r in got} == rows
    assert all((r.score > 0) == (r.labels != "") for r in got)
    names = {word for _, word, _ in licenses.NAMES}
    assert all(names & set(phrase.split()) for phrase in licenses.PHRASES)


def test_license_versions_texts_and_denials(spark):
    # Statements made up for the test, and the opening words of license texts.
    rows = {"Licensed under the Apache License, Version 1.1": "apache-1", "licensed under the Apache Software License 2.0": "apache-2",
            "released under the Mozilla Public License 1.1.": "mpl-1", "released under the Mozilla Public License, v2.0": "mpl-2",
            "available under the Artistic License 1.0": "artistic-1", "available under the Artistic License 2.0": "artistic-2",
            "licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa", "licensed under CC BY-ND 4.0": "cc-by-nd",
            "under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 license": "cc-by-nc-sa",
            "This is not licensed under the GPL.": "", "It was never in the public domain": "", "now in the public domain": "public-domain",
            "no longer released under the BSD license but under the MIT license": "mit",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit",
            "Redistribution and use in source and binary forms, with or without modification,": "bsd",
            "for any purpose with or without fee is hereby granted, provided": "isc",
            "we hereby invite you to a reproduction of the redistribution": ""}
    got = licenses.license_labels(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {list(rows)[r.doc_id]: r.labels for r in got} == rows
    assert all((r.score > 0) == (r.labels != "") for r in got)


def test_license_phrases_equal_a_plain_search(spark):
    rng, parts = np.random.default_rng(14), ["under the", "mit", "license", "Apache", "version 2", "cc", "by", "nc", "é", "x\n"]
    rows = [" ".join(rng.choice(parts, 60)) for _ in range(200)]
    for r in licenses.license_labels(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect():
        words = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", rows[r.doc_id].lower())
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (r.n_base, r.first_word, r.last_word) == (len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and \
            set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_jobs_keep_every_document(spark, odd_dir):
    ids = sorted((r.doc_id or 0) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect())
    for job in (jobs.document_classes, jobs.document_quality, jobs.licensed_documents, jobs.tokenized_documents,
                jobs.documents_without_boilerplate):
        assert sorted((r.doc_id or 0) for r in job(spark, odd_dir).select("doc_id").collect()) == ids
    sample = jobs.tokenized_documents(spark, odd_dir).where("n_tokens = 0").limit(1).collect()
    assert all(r.ids_sha256 == hashlib.sha256(b"").hexdigest() for r in sample)
