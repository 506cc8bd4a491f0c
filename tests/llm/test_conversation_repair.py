"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import heapq
import random
import re

import pytest

from graphlens.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest(letters):
    """Least (cost, edits) by trying edits in order of cost; roles so far must begin a sound conversation."""
    begins = re.compile(r"s?(ua)*u?\Z")
    queue, seen = [(0, "", "", 0)], set()
    while queue:
        cost, audit, roles, done = heapq.heappop(queue)
        if done == len(letters) and SOUND.match(roles):
            return cost, audit
        if (audit, roles, done) in seen:
            continue
        seen.add((audit, roles, done))
        steps = [(2, "I", role, 0) for role in "ua"]
        if done < len(letters):
            turn = letters[done]
            steps.append((3, "D", "", 1))
            if turn != "-":
                steps += [(turn.isupper(), "K", turn.lower(), 1)] + [(2 + turn.isupper(), "R", role, 1) for role in "ua"]
        for price, edit, role, used in steps:
            if begins.match(roles + role):
                heapq.heappush(queue, (cost + price, audit + edit, roles + role, done + used))


def test_cheapest_repairs():
    draw = random.Random(5)
    cases = ["", "s", "x", "-", "ss", "aa", "uu"] + ["".join(draw.choices("suaxSUAX-", k=draw.randint(1, 5))) for _ in range(300)]
    for letters in cases:
        cost, audit, roles = cr.repair(letters)
        assert (cost, audit) == cheapest(letters), letters
        assert SOUND.match(roles.replace("-", ""))
        assert len(audit) == len(roles) and len(audit.replace("I", "")) == len(letters)


def test_long_conversation():
    cost, audit, _ = cr.repair("ua" * 3000 + "u" + "ua" * 3000)
    assert cost == 2 and audit.count("K") == len(audit) - 1


@pytest.fixture(scope="module")
def judged(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (1, 3, "user", "Hi."), (1, 4, "assistant", "Bye! "),
        (2, None, None, "Who?"), (2, 1, "user", None), (2, 2, "tool", " \t\n"), (3, 5, "agent", "Yes."), (None, 1, "user", "Lost."),
    ]
    rows = spark.createDataFrame([(*turn, "old") for turn in turns], "conv_id long, turn long, role string, text string, fault string")
    return cr.judge_turns(rows)


def test_faults(judged):
    found = {(r.conv_id, r.place): (r.fault, r.illegal) for r in judged.collect()}
    assert found == {
        (1, 1): (None, False), (1, 2): (None, False), (1, 3): ("truncated", False), (1, 4): ("duplicate", False), (1, 5): (None, False),
        (2, 1): (None, False), (2, 2): ("blank", True), (2, 3): ("blank", True), (3, 1): (None, False),
    }


def test_repaired_turns(judged):
    repairs = cr.repair_conversations(judged)
    assert {r.conv_id: (r.cost, r.audit) for r in repairs.collect()} == {1: (*cheapest("suA-a"),), 2: (9, "DDD"), 3: (2, "IK")}
    rows = sorted(cr.repaired_turns(judged, repairs).collect(), key=lambda r: (r.conv_id, r.place))
    spoken = lambda k: [(r.role, r.text) for r in rows if r.conv_id == k]
    assert spoken(2) == [] and spoken(3) == [("user", ""), ("agent", "Yes.")]
    assert SOUND.match("".join(role[0] for role, _ in spoken(1)))


def test_no_turns(judged):
    assert cr.repair_conversations(judged.limit(0)).count() == 0
