"""Repair of conversations whose turns are damaged or out of order.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn:

    conversation -> empty | head pairs        head -> empty | system        pairs -> pairs user assistant | user assistant

A parser for this grammar reads the turns and may also delete a turn, give it another role, or insert an empty one, each
at a cost. All readings are followed at once in a graph-structured stack: readings whose stacks have equal tops are
merged, and the cheapest one stays, of equally cheap ones the one whose list of edits sorts first. Spark orders and
distributes the turns; a conversation streams through its task turn by turn, so that its length does not matter.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import SPACE_CLASS, text_session

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # added for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}  # those that an edit can give
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# The parser: where a shifted symbol leads from the stack's top, and which symbols a completed state reduces to.
_SHIFT = {("start", "s"): "system", ("head", "u"): "user", ("user", "a"): "assistant",
          ("pairs", "u"): "next user", ("next user", "a"): "next assistant"}
_REDUCE = {"system": (1, "head"), "assistant": (2, "pairs"), "next assistant": (3, "pairs")}
_EMPTY_HEAD = ("start", "u")  # the head is empty where the first turn is a user's
ACCEPTING = ("start", "pairs")


def shift(stack: tuple[str, ...], symbol: str) -> tuple[str, ...] | None:
    """The stack after a turn with this role's initial, or None where the grammar does not allow it."""
    if (stack[-1], symbol) == _EMPTY_HEAD:
        stack = (*stack, "head")
    top = _SHIFT.get((stack[-1], symbol))
    if top is None:
        return None
    stack = (*stack, top)
    while stack[-1] in _REDUCE:
        pops, symbol = _REDUCE[stack[-1]]
        stack = (*stack[:-pops], symbol)
    return stack


def _openings(stack: tuple[str, ...]) -> tuple[tuple[tuple[str, ...], str], ...]:
    """The stacks that inserted turns lead to, with the inserted roles; longer runs only return to earlier tops."""
    found, edge = {stack[-1]: (stack, "")}, [(stack, "")]
    while edge:
        at, roles = edge.pop(0)
        for symbol in ROLES:
            after = shift(at, symbol)
            if after and after[-1] not in found:
                found[after[-1]] = after, roles + symbol
                edge.append(found[after[-1]])
    return tuple(found.values())


class Reading:
    """One way to read the turns so far: its stack, cost and place among equally long readings, and what it keeps.

    ``edits`` is a chain of the edits so far, shared between readings. ``digest`` has taken in the repaired turns.
    """

    __slots__ = ("stack", "cost", "place", "edits", "digest", "empty")

    def __init__(self, stack, cost, place, edits, digest, empty):
        self.stack, self.cost, self.place, self.edits, self.digest, self.empty = stack, cost, place, edits, digest, empty

    def audit(self) -> str:
        parts, link = [], self.edits
        while link:
            link, part = link
            parts.append(part)
        return "".join(reversed(parts))


def begin() -> list[Reading]:
    return [Reading(("start",), 0, 0, None, hashlib.sha256(), True)]


def _after(choices) -> list[Reading]:
    """The best reading for each stack top. ``choices``: (cost, place before, edits, reading, stack, added turns)."""
    best: dict[str, tuple] = {}
    for choice in choices:
        top = choice[4][-1]
        if top not in best or choice[:3] < best[top][:3]:
            best[top] = choice
    # no reading's edits are the beginning of another's, so the edits before decide first, then the latest ones
    out = []
    for place, (cost, _, edits, old, stack, turns) in enumerate(sorted(best.values(), key=lambda c: c[1:3])):
        digest, empty = old.digest, old.empty
        if turns:
            digest = digest.copy()
            for role, text in turns:
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
        out.append(Reading(stack, cost, place, (old.edits, edits) if edits else old.edits, digest, empty))
    return out


_MOVES: dict[tuple, tuple] = {}  # as worked out so far; workers get functions by value, which rules out functools.cache


def moves(stack: tuple[str, ...], initial: str, truncated: bool) -> tuple[tuple, ...]:
    """What can be done with a turn that stays, the best way to each stack top: (cost, edits, stack, roles added)."""
    key = stack, initial, truncated
    if key in _MOVES:
        return _MOVES[key]
    best: dict[str, tuple] = {}
    for opened, inserted in _openings(stack):
        cost = COSTS[INSERT] * len(inserted) + TRUNCATED * truncated
        for edit, symbol in [(KEEP, initial), *((REROLE, s) for s in ROLES)]:
            after = shift(opened, symbol)
            if after:
                move = (cost + COSTS[edit], INSERT * len(inserted) + edit, after,
                        (*(ROLES[s] for s in inserted), None if edit == KEEP else ROLES[symbol]))
                best[after[-1]] = min(best.get(after[-1], move), move, key=lambda m: m[:2])
    _MOVES[key] = tuple(best.values())
    return _MOVES[key]


def read_turn(readings: list[Reading], role: str, text: str, fault: str | None) -> list[Reading]:
    """All readings after one more turn; blank and duplicate turns can only be deleted."""
    choices = []
    for r in readings:
        choices.append((r.cost + COSTS[DELETE], r.place, DELETE, r, r.stack, ()))
        if fault not in ("blank", "duplicate"):
            for cost, edits, after, roles in moves(r.stack, role[:1], fault is not None):
                turns = [*((name, "") for name in roles[:-1]), (roles[-1] or role, text)]
                choices.append((r.cost + cost, r.place, edits, r, after, turns))
    return _after(choices)


def finish(readings: list[Reading]) -> Reading:
    """The cheapest reading that ends as a conversation may end."""
    choices = []
    for r in readings:
        for stack, inserted in _openings(r.stack):
            if stack[-1] in ACCEPTING:
                choices.append((r.cost + COSTS[INSERT] * len(inserted), r.place, INSERT * len(inserted), r, stack,
                                [(ROLES[s], "") for s in inserted]))
    best = min(choices, key=lambda c: c[:3])
    return _after([best])[0]


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _repair(batches):
    """Repairs of conversations whose turns come in order, one after the other, through any number of batches."""
    names = ["conv_id", *COUNTS, "cost", "audit", "repaired_sha256"]
    current, readings, counts, turns, last = None, None, None, None, None
    done: list[tuple] = []

    def close():
        best = finish(readings)
        low, high, distinct = turns
        gaps = high - low + 1 - distinct if distinct else 0
        done.append((current[0], gaps, *(counts[c] for c in COUNTS[1:]), best.cost, best.audit(), best.digest.hexdigest()))

    def flush():
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "turn", "role", "text", "fault"))):
            if current != (conv_id,):
                if current:
                    close()
                current, readings, turns, last = (conv_id,), begin(), [None, None, 0], None
                counts = dict.fromkeys(COUNTS, 0)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            if fault:
                counts[fault] += 1
            if last is not None and last + role[:1] not in LEGAL_NEIGHBOURS:
                counts["illegal"] += 1
            last = role[:1]
            readings = read_turn(readings, role, text, fault)
        if done:
            yield flush()
            done.clear()
    if current:
        close()
        yield flush()


def _order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and each turn's first ``fault``: blank, duplicate, truncated, or NULL.

    Blank turns hold white space only. A duplicate has the role and text of an earlier turn. The last visible character
    of a truncated turn ends no sentence. NULL role and text read as a space.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    visible = F.regexp_replace("text", f"{SPACE_CLASS}+$", "")
    return rows.withColumn("fault", F.when(visible == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(
        ~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Columns: conv_id; ``gaps``, turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal`` neighbours; the repair's ``cost``; ``audit``, one letter for
    each edit in order (K keep, R rerole, D delete, I insert); and ``repaired_sha256`` of the repaired turns as
    ``role:text`` lines. Turns go by number, those without one first; equal numbers by role and text. Repeated rows are
    duplicates. A turn with an empty role cannot stay as it is. ``conversations`` (conv_id) names those to report; without turns they have nothing wrong. Other columns
    are ignored.
    """
    text_session(turns.sparkSession)
    rows = with_faults(turns).repartition("conv_id").sortWithinPartitions(
        *_order(), F.col("fault").eqNullSafe("duplicate"))
    numbers = ", ".join(f"{c} long" for c in (*COUNTS, "cost"))
    found = rows.mapInArrow(_repair, f"conv_id long, {numbers}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    wanted = conversations.select("conv_id").distinct()
    return wanted.join(found, wanted["conv_id"].eqNullSafe(found["conv_id"]), "left").drop(found["conv_id"]).na.fill(
        0, [*COUNTS, "cost"]).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` after the edits that :func:`repair_conversations` lists; turns count from 0."""
    by_order = Window.partitionBy("conv_id").orderBy(*_order()[1:])
    rows = with_faults(turns).withColumn("row", F.row_number().over(by_order)).drop("turn", "fault")
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit != ''")
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.withColumn("row", F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(so_far)))
    made = edits.where(F.col("edit") != DELETE).join(rows, ["conv_id", "row"], "left").withColumn(
        "turn", F.row_number().over(so_far) - 1)
    head = F.max(((F.col("turn") == 0) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).cast("int")).over(
        Window.partitionBy("conv_id"))
    given = F.when((F.col("turn") - head) % 2 == 0, ROLES["u"]).otherwise(ROLES["a"])
    return made.select("conv_id", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(given).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
