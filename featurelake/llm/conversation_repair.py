"""Repair of conversations by the cheapest edits, found with checkpointed dynamic programming.

A repaired conversation has an optional system turn and then pairs of user and assistant turns, or is empty.  Keeping a turn costs
0, giving it the role user or assistant 3, deleting it 4 and inserting an empty turn 3.  Blank and repeated turns must go; a turn
that breaks off before its closing mark costs 3 more if it stays.  Among the cheapest edits, those whose initials (Delete, Insert,
Keep, Rerole) come first in ASCII order are taken.

Every state of the repair (at the start, after a system, user or assistant turn) has a least cost from each turn on.  Conversations are
sorted over range partitions and cut into blocks of about the square root of the longest one.  Each block has a matrix with its
least costs from state to state; multiplied from the last block to the first, these give the costs behind every
block, which are all that is stored.  Each block then works its own costs out again and walks forward from
every state that it may be entered in; a pass over the blocks picks the walk.  So no task ever holds a long conversation.

Turns are ordered by number, nulls first, and those of one number by role and text.  A null role or text counts as one space, so the turn is blank or
needs a role.  Equal rows are repeats of the first.  A null conv_id is a conversation of its own.  Other columns play no part;
an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.sources.stored import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 60
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that an inserted or newly named turn leads to, and the role that it has.
NEXT, ROLE = (USER, USER, ASSISTANT, USER), ("user", "user", "assistant", "user")
AT_END = np.array([0, NEVER, NEVER, 0])
SPACES = " \t\n\x0b\x0c\r"
LEAST_BLOCK, MOST_BLOCK_CHARS = 64, 4_000_000
LEGAL = {"su", "ua", "au"}


def steps_of(initial: str, truncated: bool) -> list[list[tuple[str, int, int]]]:
    """For each state, the edits of a turn that may stay: initial, cost and next state, in ASCII order."""
    more = TRUNCATED * truncated
    kept = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
    return [
        [("D", DELETE, state), *[("K", more, to) for (of, role), to in kept.items() if (of, role) == (state, initial)], ("R", REROLE + more, NEXT[state])]
        for state in range(4)
    ]


# Edits by kind of turn: "-" must go; the initials s, u, a and ? (any other role) may stay, in capitals if truncated.
STEPS = {"-": [[("D", DELETE, state)] for state in range(4)]}
STEPS |= {kind: steps_of(kind, False) for kind in "sua?"} | {kind: steps_of(kind.lower(), True) for kind in "SUA!"}


def with_inserts(costs: np.ndarray) -> np.ndarray:
    """Least costs by state when turns may be inserted first; two are enough, as a third leads back."""
    once = INSERT + costs[list(NEXT)]
    return np.minimum(np.minimum(costs, once), INSERT + once[list(NEXT)])


def transfer(kind: str) -> np.ndarray:
    costs = np.full((4, 4), NEVER)
    for state, steps in enumerate(STEPS[kind]):
        for _, cost, after in steps:
            costs[state, after] = min(costs[state, after], cost)
    return with_inserts(costs)


TRANSFER = {kind: transfer(kind) for kind in STEPS}


def before(costs: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least costs by state in front of something with the costs ``costs`` from state to state."""
    return np.minimum((costs + after).min(1), NEVER)


def walk(kinds: str, repeats: list[int], after: np.ndarray, last: bool) -> tuple[list[str], list[int]]:
    """The first of the cheapest edits in ASCII order, and the state that they lead to, from every state.

    ``after`` has the costs behind the block; the last block may also insert turns at its end.
    """
    costs = [after]
    for kind in reversed(kinds):
        costs.append(before(TRANSFER[kind], costs[-1]))
    rows = [c.tolist() for c in reversed(costs)]
    audits, exits = [], []
    for state in range(4):
        edits = []
        for i, kind in enumerate(kinds):
            while True:
                tight = next(((letter, to) for letter, cost, to in STEPS[kind][state] if cost + rows[i + 1][to] == rows[i][state]), None)
                if tight and (tight[0] == "D" or INSERT + rows[i][NEXT[state]] != rows[i][state]):
                    break
                edits.append("I")
                state = NEXT[state]
            edits.append(tight[0] + "D" * repeats[i])
            state = tight[1]
        while last and AT_END[state]:
            edits.append("I")
            state = NEXT[state]
        audits.append("".join(edits))
        exits.append(state)
    return audits, exits


def repaired(audit: str, state: int, roles: list[str], texts: list[str], repeats: list[int]) -> tuple[list[str], list[str]]:
    """Roles and texts of a block after its edits."""
    out_roles, out_texts = [], []
    row, skip = -1, 0
    for letter in audit:
        if skip:  # a repeat of the row before
            skip -= 1
            continue
        role, text = ROLE[state], ""
        if letter != "I":
            row += 1
            skip, text = repeats[row], texts[row]
            if letter == "D":
                continue
            role = roles[row] if letter == "K" else role
        out_roles.append(role)
        out_texts.append(text)
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
    return out_roles, out_texts


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns in order over range partitions, with the number of ``copies`` and whether role and text are ``new``."""
    space = F.lit(" ")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    said = turns.withColumn("said", F.md5(F.concat(F.length("role").cast("string"), space, "role", "text")))
    distinct = said.groupBy("conv_id", "turn", "said").agg(F.first("role").alias("role"), F.first("text").alias("text"), F.count("*").alias("copies"))
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = said.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("what")).agg(F.min(order)["turn"].alias("at"))
    # Each first is met by one row, so no conversation or text makes a hot key.
    is_first = F.col("conv_id").eqNullSafe(F.col("of")) & F.col("turn").eqNullSafe(F.col("at")) & (F.col("said") == F.col("what"))
    marked = distinct.join(firsts, is_first, "left").select("conv_id", "turn", "role", "text", "copies", F.col("what").isNotNull().alias("new"))
    dealt = stored(marked, "turns").repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 200))
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text")


def cut_blocks(turns: DataFrame, most: int) -> DataFrame:
    """Blocks of at most ``most`` turns of one conversation, with their counts and their costs from state to state."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def block(conv_id, part: int, number: int, rows: list[tuple]) -> dict:
        kinds, repeats, blank, duplicate, truncated = [], [], 0, 0, 0
        illegal, initials = 0, ""
        for _, role, text, copies, new in rows:
            seen = text.rstrip(SPACES)
            gone = not seen or not new
            blank += copies * (not seen)
            duplicate += (copies - new) * bool(seen)
            cut = not gone and seen[-1] not in ".!?"
            truncated += cut
            initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
            kinds.append("-" if gone else {"s": "S", "u": "U", "a": "A", "?": "!"}[initial] if cut else initial)
            repeats.append(copies - 1)
            illegal += copies - 1 + (bool(initials) and initials[-1] + initial not in LEGAL)
            initials += initial
        costs = np.where(np.eye(4, dtype=bool), 0, NEVER)
        for one, more in zip(reversed(kinds), reversed(repeats), strict=True):
            costs = np.minimum((TRANSFER[one][:, :, None] + costs[None]).min(1) + DELETE * more, NEVER)
        numbers = [r[0] for r in rows if r[0] is not None]
        return {
            "conv_id": conv_id, "part": part, "number": number, "kinds": "".join(kinds), "repeats": repeats, "costs": costs.ravel().tolist(),
            "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "ends": initials[0] + initials[-1],
            "least_turn": min(numbers, default=None), "most_turn": max(numbers, default=None), "turns": len(set(numbers)),
            "roles": [r[1] for r in rows], "texts": [r[2] for r in rows],
        }

    schema = (
        f"conv_id {kind}, part int, number int, kinds string, repeats array<long>, costs array<long>, blank long, duplicate long, truncated long, "
        "illegal long, ends string, least_turn long, most_turn long, turns long, roles array<string>, texts array<string>"
    )
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches):
        part, number = TaskContext.get().partitionId(), 0
        rows: list[tuple] = []
        of, chars, done = None, 0, []
        for batch in batches:
            for conv_id, turn, role, text, copies, new in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if rows and (conv_id != of or len(rows) >= most or chars > MOST_BLOCK_CHARS):
                    done.append(block(of, part, number, rows))
                    rows, number, chars = [], number + 1, 0
                of, chars = conv_id, chars + len(text)
                rows.append((turn, role, text, copies, new))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done = []
        if rows:
            yield pa.RecordBatch.from_pylist([block(of, part, number, rows)], schema=arrow)

    return turns.mapInArrow(run, schema)


def by_conversation(rows: DataFrame, backwards: bool = False) -> DataFrame:
    """Rows of blocks, each conversation's in order and in one task; there are few for each conversation."""
    order = [F.desc("part"), F.desc("number")] if backwards else ["part", "number"]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def in_order(batches):
    """The rows of all batches as dicts, grouped by conversation; one batch is held at a time."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["conv_id"])


def in_batches(rows, schema: pa.Schema, most: int = 256):
    held = []
    for row in rows:
        held.append({name: row[name] for name in schema.names})
        if len(held) >= most:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def mapped(rows: DataFrame, function, schema: str) -> DataFrame:
    """``function`` turns an iterator of batches into one of dicts with the columns of ``schema``."""
    arrow = rows.sparkSession.createDataFrame([], schema).toArrow().schema
    return rows.mapInArrow(lambda batches: in_batches(function(batches), arrow), schema)


def costs_behind(batches):
    """Least costs behind every block, going from the last to the first, and ``cost``, the least from the block's start on."""
    for _, blocks in in_order(batches):
        after = None
        for b in blocks:
            last = after is None
            after = with_inserts(AT_END) if last else after
            here = before(np.array(b["costs"]).reshape(4, 4), after)
            yield {"part": b["part"], "number": b["number"], "after": after.tolist(), "last": last, "cost": int(here[START])}
            after = here


def walks(batches):
    """Edits and exits of every block for every state that it may be entered in."""
    for batch in batches:
        for b in batch.to_pylist():
            audits, exits = walk(b["kinds"], b["repeats"], np.array(b["after"]), b["last"])
            yield b | {"audits": audits, "exits": exits}


def choose_walks(batches):
    """The walk of every block, entered as the one before was left; the last one has the conversation's counts."""
    for _, blocks in in_order(batches):
        state, end, place, cost, least, most = START, "", 0, None, None, None
        total = dict.fromkeys(COUNTS, 0)
        for b in blocks:
            audit = b["audits"][state]
            total = {name: total[name] + b[name] for name in COUNTS}
            total["illegal"] += bool(end) and end + b["ends"][0] not in LEGAL
            cost = b["cost"] if cost is None else cost
            if b["turns"]:
                total["turns"] -= most == b["least_turn"]
                least, most = b["least_turn"] if least is None else least, b["most_turn"]
            gaps = most - least + 1 - total["turns"] if total["turns"] else 0
            yield {"part": b["part"], "number": b["number"], "audit": audit, "entered": state, "place": place, "last": b["last"], "cost": cost, "gaps": gaps} | total
            place += len(audit) - audit.count("D")
            state, end = b["exits"][state], b["ends"][1]


COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
TOTALS = "cost long, gaps long, " + ", ".join(f"{c} long" for c in COUNTS)


def repair_blocks(conversations: DataFrame) -> DataFrame:
    """Repaired blocks of ``conversations`` (conv_id, turn, role, text), in the order of ``part`` and ``number``.

    Each has its ``audit`` (edits), the ``roles`` and ``texts`` that stay, and ``place``, the number of repaired turns before it.  The
    conversation's ``last`` block has its cost and counts: gaps in the turn numbers, blank, duplicate and truncated
    turns, and illegal neighbours.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    longest = conversations.groupBy("conv_id").count().agg(F.max("count")).collect()[0][0] or 0
    blocks = stored(cut_blocks(sorted_turns(conversations), max(LEAST_BLOCK, math.isqrt(longest))), "blocks")
    key = ["part", "number"]
    behind = mapped(by_conversation(blocks.select("conv_id", *key, "costs"), backwards=True), costs_behind, "part int, number int, after array<long>, last boolean, cost long")
    small = blocks.drop("roles", "texts", "costs").join(behind, key)
    columns = f"conv_id {kind}, part int, number int, last boolean, cost long, ends string, least_turn long, most_turn long, " + ", ".join(f"{c} long" for c in COUNTS)
    walked = mapped(small, walks, columns + ", audits array<string>, exits array<int>")
    chosen = mapped(by_conversation(walked), choose_walks, f"part int, number int, audit string, entered int, place long, last boolean, {TOTALS}")

    def repair(batches):
        for batch in batches:
            for b in batch.to_pylist():
                roles, texts = repaired(b["audit"], b["entered"], b["roles"], b["texts"], b["repeats"])
                yield b | {"roles": roles, "texts": texts}

    whole = blocks.select("conv_id", *key, "repeats", "roles", "texts").join(chosen, key)
    return mapped(whole, repair, f"conv_id {kind}, part int, number int, place long, audit string, roles array<string>, texts array<string>, last boolean, {TOTALS}")


def repaired_turns(blocks: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each turn, numbered from 0."""
    turns = blocks.select("conv_id", "place", F.posexplode(F.arrays_zip("roles", "texts")))
    return turns.select("conv_id", (F.col("place") + F.col("pos")).alias("turn"), F.col("col.roles").alias("role"), F.col("col.texts").alias("text"))


def repair_report(blocks: DataFrame) -> DataFrame:
    """One row for each conversation: counts, cost, whole audit and the SHA-256 of its repaired ``role:text`` lines.

    The digest is taken block by block, so that no conversation is held whole; its audit has one letter for each edit.
    """
    kind = blocks.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        for conv_id, found in in_order(batches):
            sha, audit = hashlib.sha256(), []
            for b in found:
                lines = "\n".join(f"{role}:{text}" for role, text in zip(b["roles"], b["texts"], strict=True))
                sha.update(("\n" * bool(b["place"] and b["roles"]) + lines).encode())
                audit.append(b["audit"])
            yield b | {"conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}

    report = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return mapped(by_conversation(blocks), digest, report)
