"""Repaired conversations against a search over all ways to repair them.

All turns here are made up for the tests; some are broken on purpose.
"""

import functools
import hashlib
import random
import re

from hopvault.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, step string, cost int"
TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. \t", "é"]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """The least (cost, audit, lines) by trying every edit at every place."""

    @functools.cache
    def rest(i, before, inserted):
        options = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[before]

        def go(cost, action, line, then):
            if then:
                options.append((cost + then[0], action + then[1], line + then[2]))

        if inserted < 3:
            for initial, role in (("u", "user"), ("a", "assistant")):
                if initial in follows:
                    go(3, "I", (f"{role}:",), rest(i, initial, inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            go(4, "D", (), rest(i + 1, before, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in follows:
                    go(extra, "K", (f"{role}:{text}",), rest(i + 1, role[:1], 0))
                for initial, other in (("u", "user"), ("a", "assistant")):
                    if initial in follows:
                        go(3 + extra, "R", (f"{other}:{text}",), rest(i + 1, initial, 0))
        return min(options, default=None)

    return rest(0, "", 0)


def plain_report(rows):
    rows = sorted(((turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = faults_of(rows)
    cost, audit, lines = cheapest(tuple(rows), tuple(faults))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_conversations():
    rnd = random.Random(5)
    made = {None: [(1, "user", "Hm."), (0, "system", "S.")]}
    for key in range(300):
        made[key] = [(rnd.choice([None, *range(12)]), rnd.choice(ROLES), rnd.choice(TEXTS)) for _ in range(rnd.randint(1, 9))]
        made[key] += made[key][:1] * rnd.randint(0, 2)
    return made


def test_repairs_are_the_cheapest(spark):
    made = made_conversations()
    table = spark.createDataFrame([(key, *row, "s", 1) for key, rows in made.items() for row in rows], SCHEMA).repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in turns.repair_reports(turns.repaired_turns(table)).collect()}
    assert found == {key: plain_report(rows) for key, rows in made.items()}


def test_steps_follow_the_grammar_and_lose_no_turn(spark):
    made = made_conversations()
    table = spark.createDataFrame([(key, *row, "s", 1) for key, rows in made.items() for row in rows], SCHEMA)
    steps = {}
    for r in turns.repaired_turns(table).orderBy("conv_id", "step").collect():
        steps.setdefault(r.conv_id, []).append(r)
    for key, rows in made.items():
        assert [r.step for r in steps[key]] == list(range(len(steps[key])))
        assert sum(r.action != "I" for r in steps[key]) == len(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in steps[key] if r.action != "D"))


def test_a_long_conversation_passes_through_in_parts():
    repair, passed, waiting = turns.Repair(), 0, 0
    for turn in range(50_000):
        passed += len(list(repair.read(None, turn, ("user", "assistant", "user")[turn % 3], "Made up.")))
        waiting = max(waiting, len(repair.waiting))
    assert waiting < 20 and passed > 49_000


def test_very_long_texts_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, "user", "word " * 2_000_000 + ".", "s", 1), (1, 1, "assistant", "Ok.", "s", 1)], SCHEMA)
    report = turns.repair_reports(turns.repaired_turns(table)).first()
    assert (report.audit, report.cost) == ("KK", 0)
    assert turns.repair_reports(turns.repaired_turns(table.limit(0))).count() == 0
