"""The reports on stored documents, column by column, against plain Python."""

import hashlib
import re
import string
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from refectory.llm import line_dedup, packing, secret_scan, simhash, substring_dedup, token_ids, token_records
from tests.llm.samples import documents, sample_texts, words

# Credentials made up for the test.
SECRETS = [
    'PassWord = "hunter2hunter2" and api_key:abc, token=é',
    "key AKIA" + "Q7" * 9 + " then " + "0123456789abcdef" * 2 + "\n日本 secret: " + "ab12" * 8,
]


@pytest.fixture(scope="module")
def texts():
    return sample_texts(seed=7) + SECRETS


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_report(spark, texts, folder):
    def known(text):
        shape = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [(*m.span(), 0) for m in re.finditer(shape, text, re.ASCII) if len(m[1]) >= 6]
        spans += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return sorted(spans, key=lambda s: (s[0], s[2]))

    got = rows_of(secret_scan.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = known(text or "")
        named = [f"{('assign', 'access', 'hex')[kind]}:{start}:{stop}" for start, stop, kind in spans]
        kinds = Counter(kind for *_, kind in spans)
        assert got[i][:4] == (kinds[0], kinds[1], kinds[2], sha256(",".join(named)))
        assert [s for s in got[i][4].split(",") if s and not s.startswith("random:")] == named


def test_token_reports(spark, texts, folder):
    tokenizer = Tokenizer.from_file(token_ids.vocabulary_path())
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]
    starts = list(accumulate(map(len, ids), initial=0))
    got = rows_of(token_records.token_record_digests(spark, folder), "start", "n_tokens", "ids_crc32")
    assert got == {i: (starts[i], len(own), zlib.crc32(own.tobytes())) for i, own in enumerate(ids)}

    want = {(i, p): (p * 4096, part) for i, own in enumerate(ids) for p, part in enumerate(np.split(own, range(4096, len(own), 4096)))}
    packed = packing.packed_documents(spark, folder).collect()
    assert len(packed) == len(want) and {(r["doc_id"], r["piece"]) for r in packed} == set(want)
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        start, part = want[r["doc_id"], r["piece"]]
        assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096


def test_repeated_text_report(spark, texts, folder):
    own = [words(t) for t in texts]
    window = lambda w, i: tuple(w[i : i + 35])
    seen = Counter(window(w, i) for w in own for i in range(len(w) - 34))
    want = {}
    for d, w in enumerate(own):
        gone = {j for i in range(len(w) - 34) if seen[window(w, i)] > 1 for j in range(i, i + 35)}
        want[d] = (len(w), len(gone), sha256(" ".join(x for j, x in enumerate(w) if j not in gone)))
    got = rows_of(substring_dedup.deduplicated_texts(spark, folder), "n_words", "n_removed", "kept_sha256")
    assert got == want and sum(n for _, n, _ in want.values()) > 0


def test_repeated_lines_report(spark, texts, folder):
    left = rows_of(line_dedup.remove_repeated_chunks(documents(spark, texts)), "text")
    got = rows_of(line_dedup.deduplicated_lines(spark, folder), "n_lines", "n_removed", "kept_sha256")
    for i, text in enumerate(texts):
        n_lines = 0 if text is None else text.count("\n") + 1
        assert (got[i][0], got[i][2]) == (n_lines, sha256(left[i][0] or ""))
        assert (got[i][1] == 0) == (left[i][0] == text)


def test_near_duplicate_report(spark, texts, folder):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def fingerprint(text):
        w = words((text or "").translate(lower))
        shingles = [" ".join(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = list(map(fingerprint, texts))
    component = list(range(len(texts)))
    for _ in texts:  # at most as many steps as there are documents
        component = [min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    got = rows_of(simhash.near_duplicates(spark, folder), "fingerprint", "component_id")
    assert got == {i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}
