"""Text operators against brute force, the tokenizer library and held-out labels."""

from __future__ import annotations

import hashlib
import random
import re
from array import array

import numpy as np
import pytest

from featurelake.llm import jaccard_join, language, mixing, private_data, repeated_passages, sentencepiece_codec, text_quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long, Score double, ids string"
LETTERS = random.Random(4)


def rows(texts):
    """Documents with made-up texts and columns whose names the operators use themselves."""
    return [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, 0.5, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    words = ["".join(LETTERS.choice("abcdefgh é") for _ in range(7)) for _ in range(400)]
    long_one = " ".join(LETTERS.choice(words) for _ in range(300))
    made = [None, "", "  ", "a b", "a b", "x" * 3000, long_one, long_one, long_one.replace(words[0], "zz") + " end"]
    for _ in range(40):
        start = LETTERS.randrange(1500)
        made.append(long_one[start : start + LETTERS.randrange(400)] + "".join(LETTERS.choice("ab \n") for _ in range(LETTERS.randrange(150))))
    return made


def test_tokens_equal_the_library_and_decode_back(spark, texts):
    model = sentencepiece_codec.model_bytes()
    library = sentencepiece_codec.PieceCodec(model).library
    odd = [*texts, "▁", " ▁ x", "<s> <0x0A>", "\x00\n\t", "😀 中文"]
    got = sentencepiece_codec.encode_documents(spark.createDataFrame(rows(odd), DOCS), model).collect()
    for r in got:
        ids = library.encode(odd[r.doc_id] or "", add_bos=True, add_eos=True)
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    codec = sentencepiece_codec.PieceCodec(model)
    assert codec.decode(array("I", [1, 3 + 0xC3, 2]).tobytes()) == library.decode([1, 3 + 0xC3, 2])


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(rows(texts), DOCS)
    got = {r.text_key: r for r in jaccard_join.near_duplicate_classes(docs).collect()}
    sets = [set(jaccard_join.shingles(t or "").tolist()) for t in texts]
    linked = np.array([[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    first = jaccard_join.roots(linked)
    for i, t in enumerate(texts):
        if sets[i]:
            r = got[hashlib.md5(t.encode()).digest()]
            assert (r.n_links, r.class_id) == (linked[i].sum(), first[i])
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if first[i] == i]


@pytest.mark.parametrize("together", [repeated_passages.TOGETHER, 2])
def test_repeated_passages_equal_brute_force(spark, texts, together, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    docs = spark.createDataFrame(rows(texts) + rows(texts)[6:7], DOCS)
    seen: set[bytes] = set()
    for r in sorted(set(map(tuple, repeated_passages.remove_repeated(docs).select("doc_id", "n_bytes", "kept").collect()))):
        data = (texts[r[0]] or "").encode()
        keep = np.ones(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                keep[start : start + 100] = False
            seen.add(window)
        assert r[1:] == (len(data), bytes(np.frombuffer(data, np.uint8)[keep])), r[0]


def test_repeats_in_texts_longer_than_one_hashing_segment(spark):
    made = random.Random(2)
    long_one = "".join(made.choices("abcdefghijklmnop ", k=2 * repeated_passages.SEGMENT + 500))
    border = long_one[repeated_passages.SEGMENT - 300 : repeated_passages.SEGMENT + 300]
    docs = spark.createDataFrame(rows([long_one + border, "x" + border + "y" * 99, long_one[-700:] + "end"]), DOCS)
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeated_passages.remove_repeated(docs).collect()}
    assert kept == {0: long_one, 1: "x" + "y" * 99, 2: "end"}


def test_different_surroundings_of_one_line_are_no_copies(spark):
    # Made-up texts, found by search: the hashes of the two surroundings agree in their upper 32 bits.
    line = "cbaxkuwistwkbgubostlzhlvvgvvqgfb"
    one = f"teotoraavnzroyadlwhlatsmikwviflrcg{line}svhsqcsfamynivlyngvmapvraxslrvygow"
    other = f"dkhrasdutdgombyqbfulxhwoowvzzlwcao{line}yujrrthuhjmiqdyhfhqrvtxxwmisfthnvx"
    docs = spark.createDataFrame(rows([one, other, one]), DOCS)
    for parts in (1, 3):  # compared within a task, and between tasks
        kept = {r.doc_id: bytes(r.kept).decode() for r in repeated_passages.remove_repeated(docs.repartition(parts, "doc_id")).collect()}
        assert kept == {0: one, 1: other, 2: ""}


def test_private_data_formats_and_learnt_contexts(spark):
    # Made-up identifiers: eight known phone numbers teach the label that also precedes one without a plus sign.
    known = [f"call phone +49 30 5555 {i:04d} now" for i in range(8)]
    odd = [None, "", "a.b@c.de, 1.2.3.400 1.2.3.4, 4111 1111 1111 1111", "call phone 030-5555-9999 now", "room 12345678 free"]
    docs = spark.createDataFrame(rows([*known, *odd]), DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_data.find_private_data(docs).collect()}
    assert found[8] == found[9] == found[12] == []
    assert found[10] == [("email", 0, 8), ("ip", 20, 27), ("card", 29, 48)]
    assert found[11] == [("phone", 11, 24)]
    redacted = private_data.redact_private_data(docs)
    assert redacted.columns == docs.columns
    assert {r.doc_id: r.text for r in redacted.collect()}[11] == "call phone [phone] now"


def test_unseen_numbers_do_not_weaken_their_context(spark):
    # Made-up numbers: eight with a plus sign teach the label, and thirty have none.  After "room" most words are no identifiers.
    known = [f"call phone +49 30 5555 {i:04d} now" for i in range(8)]
    unseen = [f"call phone 030-5555-{i:04d} now" for i in range(30)]
    rooms = [f"room +49 30 6666 {i:04d}" for i in range(8)] + [f"room {i}" for i in range(8)] + ["room 12345678"]
    docs = spark.createDataFrame(rows([*known, *unseen, *rooms]), DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_data.find_private_data(docs).collect()}
    assert all(found[i] == [("phone", 11, 24)] for i in range(8, 38))
    assert found[54] == []


def test_contexts_find_grouped_numbers_and_unusual_addresses(spark):
    # Made-up identifiers, the known ones to teach the two labels.
    known = [f"call phone +49 30 5555 {i:04d} now" for i in range(8)] + [f"mail to: n{i}@example.org today" for i in range(8)]
    odd = ["phone 030 5555 9999 now", "phone (030) 5555 / 9999, 12 rooms", "to: jane@müller.de today", "to: jane@localhost", "sizes 030 5555 9999"]
    docs = spark.createDataFrame(rows([*known, *odd]), DOCS)
    redacted = {r.doc_id: r.text for r in private_data.redact_private_data(docs).collect()}
    assert [redacted[i] for i in range(16, 21)] == ["phone [phone] now", "phone [phone] 12 rooms", "to: [email] today", "to: [email]", odd[4]]


def test_only_neighbouring_groups_of_digits_are_joined():
    for text, words in {
        "a 1 2 b": ["1", "2"],
        "030 5555 9999. 12": ["030 5555 9999.", "12"],
        "030 5555\n9999 1234567 x": ["030 5555", "9999 1234567"],
        "tel:030 5555 x9 9999": ["tel:030 5555", "x9", "9999"],
    }.items():
        assert [text[a:b] for a, b in private_data.joined_groups(text, private_data.words_with_signs(text, []))] == words


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(LETTERS.choice("a.@- ") for _ in range(14))
        assert list(private_data.emails(text)) == [m.span() for m in plain.finditer(text)]


def test_mix_meets_its_targets(spark, texts):
    docs = spark.createDataFrame(rows(texts), DOCS)
    takes = mixing.mix_sources(docs, block_words=20, shards=4).takes.collect()
    assert len(takes) == len(texts)
    for source in {r.source for r in takes}:
        own = [r for r in takes if r.source == source]
        assert abs(sum(t.words for r in own for t in r.takes) - own[0].target) <= max(r.size for r in own) / 2
        assert own[0].target <= 2 * own[0].source_size
    assert {len(r.takes) for r in takes if not r.size} == {1} and all(t.words == r.size and 0 <= t.shard < 4 for r in takes for t in r.takes)
    assert sorted(map(repr, takes)) == sorted(map(repr, mixing.mix_sources(docs.repartition(5), block_words=20, shards=4).takes.collect()))
    quotas = mixing.shard_quotas([10, 0, 7], 4)
    assert quotas.sum(0).tolist() == [10, 0, 7] and quotas.sum(1).max() - quotas.sum(1).min() <= 1
    mixed = mixing.mixed_documents(docs)
    times = {r.doc_id: len(r.takes) for r in mixing.mix_sources(docs).takes.collect()}
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in mixed.collect()) == sorted((i, t or "") for i, t in enumerate(texts) for _ in range(times[i]))


def test_targets_worked_out_by_hand():
    # 150 % of 800 words by weights 5, 2, 1, 5 (null last): a and c are full at twice their size, and the other two share the rest.
    assert mixing.target_sizes({"b": 300, "a": 100, None: 380, "c": 20}) == pytest.approx({"a": 200, "c": 40, "b": 960 * 2 / 7, None: 960 * 5 / 7})
    assert mixing.target_sizes({"only": 10}) == {"only": 15.0} and mixing.target_sizes({}) == {}


def test_models_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = text_quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    told = language.document_languages(spark, sf001).where("held_out").join(langs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in told]) > 0.95


def test_a_rare_language_keeps_its_contexts(spark):
    # Made-up words: one language has fifty times the text of the other.
    made = random.Random(5)
    words = {"common": "abcdefghij", "rare": "klmnopqrst"}
    rows_of = lambda lang, n: [(None, " ".join("".join(made.choice(words[lang]) for _ in range(6)) for _ in range(30)), lang) for _ in range(n)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows_of("common", 300) + rows_of("rare", 6))], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, size=500)
    assert [len(seen) for seen in model.seen] == [500, 500]
    assert model.predict(rows_of("rare", 1)[0][1])[0] == "rare"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert text_quality.fit_quality(docs, labels).score([None, "a"]).tolist() == [0.5, 0.5]
    assert language.fit_languages(docs).predict("abc") == ("und", 0.0)
    assert jaccard_join.drop_near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeated(docs).count() == 0
    assert private_data.redact_private_data(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert sentencepiece_codec.encode_documents(docs, sentencepiece_codec.model_bytes()).count() == 0
