"""Aligned tokens and their counts against the tokenizer libraries and plain loops."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from forkcast.llm import alignment, jobs, pair_counts, perfect_hash

DIR = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(DIR, jobs.BYTE_TOKENIZER), os.path.join(DIR, jobs.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain_groups(text, first, second):
    """[(first ids, second ids)] between common byte ends; none where a tokenizer changes the text."""
    if not text:
        return []
    letters = alignment.byte_characters()
    a = [(i, bytes(letters.index(c) for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    groups, start = [], 0
    for end in sorted({*ends[0]} & {*ends[1]}):
        groups.append(tuple([i for (i, _), e in zip(side, own) if start < e <= end] for side, own in zip((a, b), ends)))
        start = end
    return groups


def test_aligned_documents(spark, libraries, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS", 5)
    monkeypatch.setattr(pair_counts, "SEGMENT_PAIRS", 16)
    monkeypatch.setattr(pair_counts, "BRANCHES", 2)
    texts = [None, "", " ", "\n", "the unbelievable misunderstandings", "the misunderstandings  of it\n\n  naïve café", "a\tb\r\n c ", "f(x);\r\n\r\n  }\r\r", "end;\r\n ",
             "日本語 🙂👩‍👧 Ωmega", "a▁b", "<|endoftext|> <s> </s> <0x41>", "=-" * 300, "zyxwvut" * 40, "the end", "the end", "x\x00y\x85z \x1c"]
    rows = [*enumerate(texts), (None, "the end"), (4, texts[4])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pair string").repartition(5)
    groups = [plain_groups(text, *libraries) for _, text in rows]
    links = [[(a, b) for first, second in found for a in first for b in second] for found in groups]
    counts = Counter(pair for found in links for pair in set(found))
    most = {}
    for (a, _), count in counts.items():
        most[a] = max(most.get(a, 0), count)
    expected = sorted((
        i if i is not None else -1, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(linked),
        sum(counts[pair] == most[pair[0]] for pair in linked), sum(counts[pair] for pair in linked),
        ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found))
        for (i, _), found, linked in zip(rows, groups, links))
    got = pair_counts.aligned_documents(docs, *FILES).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in got) == expected
    assert any(len(linked) > 100 for linked in links) and pair_counts.aligned_documents(docs.limit(0), *FILES).count() == 0


def test_ids_take_no_more_bytes_than_they_need(libraries):
    text = "the unbelievable misunderstandings of it"
    (row,) = pa.Table.from_batches(pair_counts._tokens(*FILES)(iter([pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})]))).to_pylist()
    assert np.frombuffer(row["a"], "<u2").tolist() == libraries[0].encode(" " + text, add_special_tokens=False).ids
    assert np.frombuffer(row["b"], "<u2").tolist() == libraries[1].encode(text)


def test_encoders_equal_the_libraries(libraries):
    pair = alignment.Pair(*FILES)
    points = [chr(c) for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000 and c != 0x2581]
    for few in (points[i:i + 20_000] for i in range(0, len(points), 20_000)):
        texts = [f"a{c}b  {c}\n{c}1{c} É{c} {c}  " for c in few]
        (a, a_text), (b, b_text) = pair.encode(texts)
        ends = [np.searchsorted(of, np.arange(len(few) + 1)) for of in (a_text, b_text)]
        for k, (one, two) in enumerate(zip(libraries[0].encode_batch_fast([" " + t for t in texts]), libraries[1].encode(texts))):
            assert one.ids == a[ends[0][k]:ends[0][k + 1]].tolist() and two == b[ends[1][k]:ends[1][k + 1]].tolist(), hex(ord(few[k]))


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash(count):
    keys = np.unique(np.random.default_rng(count).integers(0, 1 << 40, count))
    sizes, marks = perfect_hash.build(keys)
    slots = perfect_hash.PerfectHash(sizes, marks).slots(keys)
    assert sorted(slots.tolist()) == list(range(len(keys))) and 8 * len(marks) <= 5 * len(keys) + 8


def test_aligned_tokens(spark, odd_dir, libraries):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.aligned_tokens(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        if not docs[r.doc_id]:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
    sample = max((r for r in rows if r.doc_id is not None), key=lambda r: r.n_a)
    text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plain_groups(docs[sample.doc_id], *libraries))
    assert sample.groups_sha256 == hashlib.sha256(text.encode()).hexdigest()
