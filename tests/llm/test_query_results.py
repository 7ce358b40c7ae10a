"""Results of whole queries over stored tables: digests, recall and the corpus pipeline."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

import corpus_pipeline
from featurelake.llm import jaccard_join, mixing, private_data, repeated_passages, sentencepiece_codec


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeat_digests_equal_a_scan_of_all_windows(spark, sf0001):
    got = {r.doc_id: tuple(r)[1:5] for r in repeated_passages.document_repeats(spark, sf0001).collect()}
    seen: set[bytes] = set()
    for r in sorted(documents(spark, sf0001), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        keep = np.ones(len(data) + 1, bool)
        for start in range(len(data) - 99):
            window = hashlib.blake2b(data[start : start + 100], digest_size=16).digest()
            if window in seen:
                keep[start : start + 100] = False
            seen.add(window)
        spans = int((np.diff(keep.astype(int)) == -1).sum()) + (not keep[0])
        kept = bytes(np.frombuffer(data, np.uint8)[keep[:-1]])
        assert got[r.doc_id] == (len(data), len(data) - len(kept), spans, sha(kept)), r.doc_id


def test_token_digests_equal_the_library(spark, sf0001):
    library = sentencepiece_codec.PieceCodec(sentencepiece_codec.model_bytes()).library
    got = {r.doc_id: tuple(r)[1:4] for r in sentencepiece_codec.document_tokens(spark, sf0001).collect()}
    for r in documents(spark, sf0001):
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert got[r.doc_id] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids).encode()))


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in twice) % 10 == 0


USUAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(d := re.sub("[ -]", "", v)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def test_private_data_digests_equal_the_plain_patterns(spark, odd):
    got = {r.doc_id: r for r in private_data.document_private_data(spark, odd).collect()}
    for doc_id, text in documents(spark, odd):
        found = [(kind, m.start(), m.end()) for kind, (pattern, fits) in USUAL.items() for m in re.finditer(pattern, text or "") if fits(m[0])]
        counts = Counter(kind for kind, _, _ in found)
        row, spans = got[doc_id], [":".join(map(str, f)) for f in found]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in USUAL)
        assert row.base_sha256 == sha(",".join(spans).encode()) and set(spans) <= set(row.spans.split(",")) | {""}


def test_near_duplicates_are_recalled(spark, sf001):
    rows = {r.doc_id: set(jaccard_join.shingles(r.text or "").tolist()) for r in documents(spark, sf001)}
    holders = defaultdict(list)
    for i, own in rows.items():
        for shingle in own:
            holders[shingle].append(i)
    common = Counter(pair for ids in holders.values() for pair in combinations(sorted(ids), 2))
    linked = [p for p, n in common.items() if n >= 0.8 * (len(rows[p[0]]) + len(rows[p[1]]) - n)]
    got = {r.doc_id: r for r in jaccard_join.document_near_duplicates(spark, sf001).collect()}
    links = Counter(i for p in linked for i in p)
    assert len(linked) > 50 and all(r.n_links <= links[i] for i, r in got.items())
    assert sum(got[i].class_id == got[j].class_id for i, j in linked) >= 0.98 * len(linked)


def test_pipeline_keeps_whole_documents(spark, sf0001):
    library = sentencepiece_codec.PieceCodec(sentencepiece_codec.model_bytes()).library
    texts = dict(map(tuple, documents(spark, sf0001)))
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    assert len({r.doc_id for r in tokens}) > len(texts) / 3 and max(Counter(r.doc_id for r in tokens).values()) <= mixing.MOST_REPEATS
    untouched = 0
    for r in tokens:
        assert r.decoded == library.decode(r.ids)
        whole = library.decode(library.encode(texts[r.doc_id] or ""))
        pattern = re.sub(r"\\\[(email|ip|card|phone)\\\]", ".+?", re.escape(r.decoded))
        assert re.fullmatch(pattern, whole, re.DOTALL), r.doc_id
        untouched += r.decoded == whole
    assert untouched > len(tokens) / 2
