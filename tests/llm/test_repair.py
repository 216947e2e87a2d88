"""Conversation repair against trying every possible sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tests.conftest import spark
from vigil.llm import repair

ROWS = "conv_id long, turn long, role string, text string"
SHA = lambda lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()


def cheapest(turns):
    """(cost, audit, lines) by brute force over (role, text, fault) turns: up to two insertions before each and at the end."""
    inserts = [c for n in range(3) for c in product("ua", repeat=n)]
    best = None

    def go(k, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        for added in inserts:
            lines = out + [(repair.ROLES[s], "") for s in added]
            if not re.fullmatch("s?(ua)*u?", "".join(r[:1] for r, _ in lines)):
                continue
            now, letters = cost + 2 * len(added), audit + "I" * len(added)
            if k == len(turns):
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in lines)) and (not best or (now, letters) < best[:2]):
                    best = now, letters, [f"{r}:{t}" for r, t in lines]
                continue
            role, text, fault = turns[k]
            go(k + 1, now + 3, letters + "D", lines)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role:
                    go(k + 1, now + extra, letters + "K", lines + [(role, text)])
                for given in ("user", "assistant"):
                    go(k + 1, now + 2 + extra, letters + "R", lines + [(given, text)])

    go(0, 0, "", [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_repair_equals_brute_force(seed):
    rng = random.Random(seed)
    # made-up turns
    turns = [(rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), f"t{k}",
              rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for k in range(rng.randint(0, 4))]
    readings = repair.begin()
    for turn in turns:
        readings = repair.read_turn(readings, *turn)
    best = repair.finish(readings)
    cost, audit, lines = cheapest(turns)
    assert (best.cost, best.audit(), best.digest.hexdigest()) == (cost, audit, SHA(lines))


def test_faults_are_counted_and_repairs_applied(spark):
    # made-up turns: 1 is in order; 2 has each fault; 3 has NULLs only; 4 has no turns
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 6, "assistant", " \n"), (2, 9, "assistant", "Two"),
            (2, None, "user", "First?"), (3, None, None, None)]
    table = spark.createDataFrame(rows, ROWS).selectExpr("*", "'clash' as fault", "0 as cost").repartition(3)
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "conv_id long")
    made = repair.repair_conversations(table, asked)
    found = {r.conv_id: tuple(r)[1:] for r in made.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", SHA(["system:Be brief.", "user:Hi.", "assistant:Hello!"])),
        2: (2, 1, 1, 1, 3, 9, "KIKDDK", SHA(["user:First?", "assistant:", "user:One.", "assistant:Two"])),
        3: (0, 1, 0, 0, 0, 3, "D", SHA([])), 4: (0, 0, 0, 0, 0, 0, "", SHA([]))}
    turns = repair.repaired_turns(table, made).orderBy("conv_id", "turn").collect()
    lines = {i: [f"{t.role}:{t.text}" for t in turns if t.conv_id == i] for i in found}
    assert {i: SHA(x) for i, x in lines.items()} == {i: r[-1] for i, r in found.items()}
    assert repair.repair_conversations(table.limit(0)).count() == 0


def test_long_conversations_stream_through_small_batches(spark):
    # made-up turns, all of one conversation
    rows = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(5000)]
    found = repair.repair_conversations(spark.createDataFrame(rows, ROWS)).first()
    assert (found.cost, found.audit, found.illegal) == (4, "I" + "K" * 5000 + "I", 0)
