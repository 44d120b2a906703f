"""The cheapest edits, compared with all edits of short conversations. All turns are made up for the tests."""

import random
from functools import cache

from tillroll.llm.repair import Turn, cheapest_edits, edited, find_faults, repair_conversations, repair_report

TEXTS = ["Yes.", "No!", "And then", "", " \n", "Why?"]


def plain_edits(turns):
    """Cost and letters by comparing every way to repair each rest of a conversation."""

    @cache
    def best(at, last, inserted):
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if inserted < 2:
            ways.append(step(2, "I", best(at, follows[-1], inserted + 1)))
        if at < len(turns):
            turn = turns[at]
            extra = turn.fault == "truncated"
            ways.append(step(3, "D", best(at + 1, last, 0)))
            if turn.fault not in ("blank", "duplicate"):
                ways.append(step(2 + extra, "R", best(at + 1, follows[-1], 0)))
                if turn.role[:1] and turn.role[:1] in follows:
                    ways.append(step(extra, "K", best(at + 1, turn.role[:1], 0)))
        return min(ways, default=(10**9, ""))

    def step(cost, letter, rest):
        return cost + rest[0], letter + rest[1]

    return best(0, "", 0)


def test_cheapest_edits_equal_all_edits():
    draw = random.Random(5)
    for _ in range(1500):
        turns = [Turn(draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(TEXTS) + draw.choice(["", "x?"])) for _ in range(draw.randrange(9))]
        find_faults(turns)
        cost, letters = cheapest_edits(turns)
        assert (cost, letters) == plain_edits(turns), turns
        roles = "".join(role[0] for role, _ in edited(turns, letters))
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_long_conversation():
    turns = [Turn("user" if i % 2 == 0 or i % 50 == 49 else "assistant", f"Turn {i}.") for i in range(3000)]
    find_faults(turns)
    cost, letters = cheapest_edits(turns)
    assert cost == 2 * 60 and letters.count("R") + letters.count("I") == 60


def test_report(spark):
    schema = "turn long, extra string, conv_id long, role string, text string"
    rows = [
        (1, "x", 1, "user", "Hello."), (2, "x", 1, "assistant", "Hi!"), (2, "x", 1, "assistant", "Hi!"), (5, "x", 1, "user", "And"),
        (None, None, 2, None, None), (None, None, 2, "user", None),
        (-3, None, 3, "user", "word " * 100_000 + "."), (7, None, None, "assistant", "No id."),
    ]
    table = spark.createDataFrame(rows, schema)
    everyone = spark.createDataFrame([(1,), (2,), (3,), (None,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in repair_report(table, everyone).collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 6, "KKDD"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 0, 0, 0, 0, 0, ""),
    }
    repaired = {r.conv_id: [tuple(t) for t in r.repaired] for r in repair_conversations(table).collect()}
    assert repaired[1] == [("user", "Hello."), ("assistant", "Hi!")] and repaired[2] == []
    assert repair_report(table.limit(0), everyone.limit(0)).count() == 0
