"""Conversation repair against all possible edits of short conversations.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from harborline.llm.repair import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen
                      else "truncated" if last[0] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest_audit(turns):
    """(cost, audit) by trying every edit, whole audits compared as text."""
    faults = faults_of(turns)

    def ends(initials):
        return re.fullmatch(r"(s?(ua)+)?", initials) is not None

    def starts(initials):
        return re.fullmatch(r"s?(ua)*u?", initials) is not None

    @cache
    def best(i, tail, inserted):
        """The best rest of the audit after the role initials ``tail``."""
        options = []
        if i == len(turns) and ends(tail):
            options.append((0, ""))
        if i < len(turns):
            extra = 5 if faults[i] == "truncated" else 0
            options.append(step(2, "D", i + 1, tail, 0))
            if faults[i] in (None, "truncated"):
                options.append(step(extra, "K", i + 1, tail + (turns[i][1][:1] or "?"), 0))
                options += [step(1 + extra, "R", i + 1, tail + r, 0) for r in "ua"]
        if inserted < 2:
            options += [step(5, "I", i, tail + r, inserted + 1) for r in "ua"]
        return min((o for o in options if o), default=None)

    def step(cost, edit, i, tail, inserted):
        if not starts(tail):
            return None
        rest = best(i, tail, inserted)
        return rest and (cost + rest[0], edit + rest[1])

    return best(0, "", 0)


def made_up_conversations(count):
    rng = random.Random(5)
    for conv in range(count):
        turns = []
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""])
            turns.append((turn, role, rng.choice(["Yes.", "No!", "So then", " \n", f"Text {turn}.", f"Part {turn}"])))
        yield conv, turns


def test_cheapest_repair_of_all(spark):
    given = dict(made_up_conversations(400))
    rows = [(conv, *turn, "x") for conv, turns in given.items() for turn in turns]
    random.Random(1).shuffle(rows)
    repaired = repair_turns(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in summarise_repairs(repaired).collect()}
    for conv, turns in given.items():
        faults = faults_of(turns)
        assert (found[conv].cost, found[conv].audit) == cheapest_audit(tuple(turns)), turns
        assert [found[conv][f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
    by_conversation = {}
    for row in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        if row.edit != "D":
            by_conversation.setdefault(row.conv_id, []).append(row)
    for conv in given:
        kept = by_conversation.get(conv, [])
        assert re.fullmatch(r"(s?(ua)+)?", "".join(r.role[0] for r in kept))
        lines = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert found[conv].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_odd_turns(spark):
    rows = [(None, 1, "user", "Hello.", ""), (None, None, None, None, ""), (1, 5, "user", "Hi.", ""),
            (1, 9, "assistant", "Hi.", ""), (1, 9, "assistant", "Hi.", ""), (2, None, "user", "a " * 200_000 + "end.", "")]
    known = spark.createDataFrame([(None,), (1,), (2,), (3,), (3,)], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in summarise_repairs(repair_turns(turns), known).collect()}
    assert set(found) == {None, 1, 2, 3}
    assert (found[None].audit, found[None].blank, found[None].cost) == ("DD", 1, 4)
    assert (found[1].audit, found[1].gaps, found[1].duplicate, found[1].illegal) == ("KKD", 3, 1, 1)
    assert (found[2].audit, found[2].gaps, found[2].cost) == ("D", 0, 2)
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_turns(turns.limit(0)).count() == 0


def test_long_conversation_with_equal_turns(spark):
    length = 5000
    turns = spark.range(length).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "if(id % 3 = 0, 'Same.', concat('Text ', id, '.')) AS text")
    [row] = summarise_repairs(repair_turns(turns)).collect()
    equal = len(range(0, length, 3))
    assert row.duplicate == equal - 2 and len(row.audit) == length and row.gaps == 0
