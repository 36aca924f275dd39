"""Repairing the turn structure of damaged conversations at the least cost.

The roles of a conversation must follow a small grammar: perhaps a system turn,
then pairs of a user and an assistant turn. Turns are read as input of an LR
automaton that may also delete a turn, give it another role, or insert an empty
one, each at a price. All ways to go on are kept as tops of one graph-structured
stack; tops in the same state merge, the cheapest way to reach it stays, and tops
too dear to win any more are dropped. As soon as all tops agree on what was done to a turn, the turn is passed on, so
memory follows the stretch that is still open, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopvault.llm.textbytes import as_batch, result_schema

ROLES = {"u": "user", "a": "assistant"}
#: Price of every edit: keep, rerole, delete, insert; and of leaving a turn that breaks off.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: Any top can do what another would do next for at most so much more: it deletes
#: a system turn that the other could keep, and inserts a turn to fall into step.
SWITCH_COST = COSTS["D"] + COSTS["I"]
#: LR automaton of: conversation = nothing | pairs | system pairs; pairs = user assistant | pairs user assistant.
#: From a state, reading a role's initial leads to the next one.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
#: In these states a whole rule has been read: so many states leave the stack for one ``pairs``.
REDUCE = {5: 2, 7: 3}
PAIRS = {0: 3, 1: 4}
ACCEPTING = (0, 3, 4)

STEPS = "step long, action string, fault string, turn long, served_role string, role string, text string, cost long"


@dataclass(frozen=True, slots=True)
class Top:
    """A top of the graph-structured stack, and how it was reached.

    ``below`` links to the rest of the stack. ``audit`` holds the initials of the
    edits that are still open, ``roles`` the roles that they gave.
    """

    state: int
    below: Top | None
    cost: int = 0
    audit: str = ""
    roles: tuple[str | None, ...] = ()

    def follow(self, action: str, initial: str | None, role: str | None, extra: int = 0) -> Top | None:
        """This top after an edit that reads ``initial`` (None: nothing); None where the grammar forbids it."""
        state, below = self.state, self.below
        if initial is not None:
            state, below = SHIFT.get((state, initial)), self
            if state is None:
                return None
            if state in REDUCE:
                for _ in range(REDUCE[state] - 1):
                    below = below.below
                state = PAIRS[below.state]
        return Top(state, below, self.cost + COSTS[action] + extra, self.audit + action, (*self.roles, role))


def merge(tops: dict[int, Top], top: Top | None) -> bool:
    """Keep the cheaper way to a state, of equal ones the first by its edits' initials."""
    known = top and tops.get(top.state)
    if top is None or (known and (known.cost, known.audit) <= (top.cost, top.audit)):
        return False
    tops[top.state] = top
    return True


def with_inserts(tops: dict[int, Top]) -> dict[int, Top]:
    """All tops that inserted turns lead to as well."""
    tops, waiting = dict(tops), list(tops.values())
    while waiting:
        top = waiting.pop()
        waiting += [new for initial, role in ROLES.items() if merge(tops, new := top.follow("I", initial, role))]
    return tops


@dataclass
class Repair:
    """The stack of one conversation and its turns that are still open."""

    tops: dict[int, Top] = field(default_factory=lambda: {0: Top(0, None)})
    waiting: deque[tuple] = field(default_factory=deque)
    step: int = 0

    def read(self, fault: str | None, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take the next turn; yield the steps that no longer depend on later ones."""
        found: dict[int, Top] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for top in with_inserts(self.tops).values():
            merge(found, top.follow("D", None, None))
            if fault not in ("blank", "duplicate"):
                merge(found, top.follow("K", role[:1], role, extra))
                for initial, other in ROLES.items():
                    merge(found, top.follow("R", initial, other, extra))
        dearest = min(top.cost for top in found.values()) + SWITCH_COST
        self.tops = {state: top for state, top in found.items() if top.cost <= dearest}
        self.waiting.append((fault, turn, role, text))
        return self.settled(list(self.tops.values()))

    def finish(self) -> Iterator[tuple]:
        """The remaining steps of the cheapest way to a whole conversation."""
        ends = [top for top in with_inserts(self.tops).values() if top.state in ACCEPTING]
        return self.settled([min(ends, key=lambda top: (top.cost, top.audit))])

    def settled(self, tops: list[Top]) -> Iterator[tuple]:
        """Yield and drop the steps at the start on which all ``tops`` agree."""
        shared = 0
        for steps in zip(*(zip(top.audit, top.roles) for top in tops)):
            if any(step != steps[0] for step in steps):
                break
            shared += 1
        if not shared:
            return
        spent = 0
        for action, role in zip(tops[0].audit[:shared], tops[0].roles):
            fault, turn, served, text = (None, None, None, "") if action == "I" else self.waiting.popleft()
            cost = COSTS[action] + (TRUNCATED_COST if fault == "truncated" and action != "D" else 0)
            spent += cost
            yield self.step, action, fault, turn, served, role, None if action == "D" else text, cost
            self.step += 1
        self.tops = {top.state: Top(top.state, top.below, top.cost - spent, top.audit[shared:], top.roles[shared:]) for top in tops}


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``: blank, duplicate (role and text seen earlier in
    the conversation), truncated (no closing mark at its end), or null."""
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return turns.withColumn(
        "fault",
        F.when(blank, "blank").when(F.row_number().over(earlier) > 1, "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"),
    )


def repaired_turns(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per step of the cheapest repair of every conversation, in order.

    ``step`` counts from 0; ``action`` is K (kept), R (given the other ``role``), D
    (deleted; no role or text) or I (inserted, with an empty text). ``fault``,
    ``turn`` and ``served_role`` tell what was read, ``cost`` what the step cost.
    Blank and duplicate turns are always deleted. Of equally cheap repairs the
    one whose actions come first in ASCII order is taken.

    Turns go by number, those without one first; turns of one number by role and
    text. Null roles and texts are read as one space, so such turns are given a
    role or deleted. Rows without a conversation id make one conversation. Long
    texts are passed on whole. An empty table gives no steps. Each conversation is
    read in order by one task, turn by turn, however long it is.
    """
    order = (F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("fault").eqNullSafe("duplicate"))
    rows = turns.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
        *(F.coalesce(F.col(column), F.lit(" ")).alias(name) for column, name in ((role_column, "role"), (text_column, "text"))),
    )
    ordered = with_faults(rows.repartition("conversation")).sortWithinPartitions(*order).select("conversation", "fault", "turn", "role", "text")
    schema, target = result_schema(ordered, STEPS)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, work, steps, n_chars = None, None, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                conversation, *turn = (column[row].as_py() for column in batch.columns)
                if work is None or conversation != current:
                    if work is not None:
                        steps += [(current, *step) for step in work.finish()]
                    current, work = conversation, Repair()
                steps += [(current, *step) for step in work.read(*turn)]
                n_chars += len(turn[-1])
                if len(steps) >= 5000 or n_chars > 1 << 22:
                    if steps:
                        yield as_batch(steps, target)
                    steps, n_chars = [], 0
        if work is not None:
            steps += [(current, *step) for step in work.finish()]
        if steps:
            yield as_batch(steps, target)

    return ordered.mapInArrow(repair, schema).withColumnRenamed("conversation", conversation_column)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Report:
    """What was wrong with one conversation, and a digest of its repair."""

    def __init__(self) -> None:
        self.turns, self.first, self.last = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.joint = [], hashlib.sha256(), ""

    def add(self, action: str, fault: str | None, turn: int | None, served_role: str | None, role: str | None, text: str | None, cost: int) -> None:
        self.audit.append(action)
        self.cost += cost
        if action != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            if self.before is not None and self.before + served_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = served_role[:1]
        if action != "D":
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_reports(steps: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``: numbers missing between its
    first and last turn, turns with each fault, neighbouring roles that must not
    follow each other, the repair's cost and actions, and the SHA-256 of the
    repaired ``role:text`` lines. Texts are hashed as they pass by, never gathered."""
    key, *columns = steps.columns
    schema, target = result_schema(steps, REPORT)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                conversation, *step = (column[row].as_py() for column in batch.columns)
                if found is None or conversation != current:
                    if found is not None:
                        done.append((current, *found.row()))
                    current, found = conversation, Report()
                found.add(*step)
            if done:
                yield as_batch(done, target)
        if found is not None:
            yield as_batch([(current, *found.row())], target)

    ordered = steps.sortWithinPartitions(key, "step").select(key, *(column for column in columns if column != "step"))
    return ordered.mapInArrow(report, schema)
