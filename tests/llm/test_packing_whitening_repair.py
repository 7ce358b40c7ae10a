"""Packing, whitening and conversation repair against brute force and the tokenizer library."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake.llm import conversation_repair, packing, whitening

LETTERS = random.Random(6)

# ------------------------------------------------------------------ packing


@pytest.fixture(scope="module")
def definition():
    return packing.tokenizer_json()


def made_texts():
    words = ["".join(LETTERS.choice("abcdefgéß") for _ in range(LETTERS.randrange(1, 9))) for _ in range(300)]
    texts = [" ".join(LETTERS.choice(words) for _ in range(LETTERS.choice([1, 5, 20, 60]))) for _ in range(150)]
    odd = [None, "", " ", "a \n b", "don't  é x", "tab\t x y \x85z", "中文 字 😀", "<|endoftext|> a", "\x1c a", "a" * 5000, "x, y. Z's\r\n"]
    return texts + odd + odd[:2] + [" ".join(words) * 3]


def test_ids_equal_the_library(definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    alphabet = "ab Ab\n\t'sé́ñ中😀.,1² \x1c\x85<|>"
    texts = made_texts() + ["".join(LETTERS.choice(alphabet) for _ in range(40)) for _ in range(3000)]
    for text, ids in zip(texts, packing.ByteEncoder(definition).encode(texts), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_packed_pieces_give_back_the_documents(spark, definition):
    from tokenizers import Tokenizer

    texts, capacity = made_texts(), 64
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id string, length int")
    packed = packing.pack_documents(docs, definition, capacity).cache()
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= capacity
    library, pieces = Tokenizer.from_str(definition), defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert r.start == len(pieces[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(ids, np.uint32).tobytes())
        assert r.piece == 0 or r.length == capacity
        pieces[r.doc_id] += ids
    assert pieces == {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}
    total = sum(map(len, pieces.values()))
    assert sum(map(len, sequences.values())) == total
    assert len(sequences) <= 1.02 * total / capacity + 2
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("lengths", [[65] * 300, [600] * 20 + [*range(1, 20)] * 60, [1024] * 5, [LETTERS.randrange(1, 1025) for _ in range(700)]])
def test_packing_needs_about_as_few_sequences_as_best_fit(spark, lengths):
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 1024) - length)
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    used = defaultdict(int)
    rows = packing.pack(pieces).collect()
    for r in rows:
        used[r.sequence_id] += lengths[r.piece_id]
    assert sorted(r.piece_id for r in rows) == list(range(len(lengths))) and max(used.values()) <= 1024
    assert len(used) <= 1.03 * len(rooms) + 1


def test_each_piece_takes_the_last_free_gap(spark):
    for _ in range(200):
        is_gap = np.array([LETTERS.random() < 0.5 for _ in range(LETTERS.randrange(1, 30))])
        free, expected = [], set()
        for i, gap in enumerate(is_gap):
            if gap:
                free.append(i)
            elif free:
                expected.add((free.pop(), i))
        assert set(zip(*map(np.ndarray.tolist, packing.best_fits(is_gap)), strict=True)) == expected


# ---------------------------------------------------------------- whitening


def test_whitened_vectors_equal_the_eigenvectors(spark):
    made = np.random.default_rng(1)
    good = (made.normal(size=(400, 12)) @ made.normal(size=(12, 12)) * 0.2).astype(np.float32)
    good[5], good[:, 3], good[:, 7] = good[4], 0.5, good[:, 2]  # a repeated row, a dimension without variance and a dependent one
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist(), 3) for i, v in enumerate(good)] + [(1000 + i, v, 3) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    got = whitening.whiten_vectors(table).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(1024 * good.astype(float)).astype(int) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 8 * len(good) and set(got.n) == {len(good)}
    apart = {i: sum(int(d) ** 2 for d in len(x) * x[i] - x.sum(0)) for i in range(len(x))}
    assert dict(zip(got.vec_id, got.deviation, strict=True)) == apart
    for k in range(8):
        mine = got[got.component == k + 1]
        own = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(mine.whitened * np.sign(mine.whitened.iloc[0] * own[0]), own, atol=1e-8)
        assert np.allclose(mine.explained, values[-1 - k] / values.sum(), rtol=1e-9)
    assert 0 <= got.identity_error.max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [1.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten_vectors(table).count() == whitening.whiten_vectors(table.limit(0)).count() == 0
    more = table.unionByName(spark.createDataFrame([(4, [0.75, 0.5])], table.schema))
    assert {(r.vec_id, r.component, r.n) for r in whitening.whiten_vectors(more).collect()} == {(1, 1, 3), (2, 1, 3), (4, 1, 3)}


# ------------------------------------------------------------------- repair


def cheapest_repair(rows):
    """Cost, audit and repaired lines by trying all edits at every turn."""
    seen, turns = set(), []
    for role, text in rows:
        visible = re.sub(r"[ \t-\r]", "", text)
        turns.append((role, text, not visible or (role, text) in seen, visible[-1:] not in (".", "!", "?")))
        seen.add((role, text))

    @cache
    def best(i, done, inserted):
        found = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", done):
            found.append((0, "", ()))
        follows = "u" if done[-1:] != "u" else "a"
        name = {"u": "user", "a": "assistant"}[follows]

        def then(cost, letter, state, line, step=1, more=0):
            rest = best(i + step, state, more)
            if rest:
                found.append((cost + rest[0], letter + rest[1], (*line, *rest[2])))

        if inserted < 2:
            then(3, "I", shorter(done + follows), (f"{name}:",), 0, inserted + 1)
        if i < len(turns):
            role, text, must_go, cut = turns[i]
            then(4, "D", done, ())
            if not must_go:
                then(3 + 3 * cut, "R", shorter(done + follows), (f"{name}:{text}",))
                if role[:1] == follows or (role[:1] == "s" and not done):
                    then(3 * cut, "K", shorter(done + role[0]), (f"{role}:{text}",))
        return min(found, default=None)

    def shorter(done):
        return {"s": "s", "u": "u", "a": "ua"}[done[-1]]

    return best(0, "", 0)


@pytest.mark.parametrize("block", [2, 64])
def test_repaired_conversations_equal_brute_force(spark, monkeypatch, block):
    # Made-up chat turns with made-up faults.
    monkeypatch.setattr(conversation_repair, "LEAST_BLOCK", block)
    made = random.Random(block)
    texts, roles = ["Yes.", "No!", "cut off", "", " \n", None, "Why?", "é. "], ["user", "assistant", "system", "user", "assistant", "tool", None]
    rows = [(c if c else None, made.choice([t, t, t + 1, None]), made.choice(roles), made.choice(texts), 1) for c in range(150) for t in range(made.randrange(1, 9))]
    rows += [(500, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", 1) for t in range(300) if t % 50]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    blocks = conversation_repair.repair_blocks(table).cache()
    report = {r.conv_id: r for r in conversation_repair.repair_report(blocks).collect()}
    turns = defaultdict(list)
    for r in sorted(conversation_repair.repaired_turns(blocks).collect(), key=lambda r: r.turn):
        assert r.turn == len(turns[r.conv_id])
        turns[r.conv_id].append(f"{r.role}:{r.text}")
    assert set(report) == {r[0] for r in rows}
    for conv_id, got in report.items():
        mine = [(t, role or " ", " " if text is None else text) for c, t, role, text, _ in rows if c == conv_id]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, faults = set(), defaultdict(int)
        for _, role, text in mine:
            visible = text.strip()
            faults["blank" if not visible else "duplicate" if (role, text) in seen else "cut" if visible[-1] not in ".!?" else ""] += 1
            seen.add((role, text))
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:], strict=False))
        numbers = {t for t, _, _ in mine if t is not None}
        assert (got.blank, got.duplicate, got.truncated, got.illegal) == (faults["blank"], faults["duplicate"], faults["cut"], illegal)
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        if conv_id != 500:
            cost, audit, lines = cheapest_repair([r[1:] for r in mine])
            assert (got.cost, got.audit, turns[conv_id]) == (cost, audit, list(lines)), mine
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in turns[conv_id]))
        assert got.repaired_sha256 == hashlib.sha256("\n".join(turns[conv_id]).encode()).hexdigest()
    assert conversation_repair.repair_report(conversation_repair.repair_blocks(table.limit(0))).count() == 0
