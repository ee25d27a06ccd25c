"""Repair of conversations against all possible edits. All messages are made up for the tests."""

import hashlib
import itertools
import random
import re

from llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
TEXTS = ["Yes.", "No!", "cut off", "", " \n", "Why? "]


def fault_of(row, earlier):
    text = (row[1] or "").strip(" \t\n\v\f\r")
    if not text:
        return "blank"
    return "duplicate" if row in earlier else None if text[-1] in ".!?" else "truncated"


def all_repairs(rows):
    """The least (cost, letters, roles) by trying every edit, with up to two inserted messages at each place."""
    faults = [fault_of(r, rows[:i]) for i, r in enumerate(rows)]
    places = [("I" * len(x), 2 * len(x), x) for x in ("", "u", "a", "ua", "au")]
    best = None
    for edits in itertools.product("KRD", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        base = sum({"K": 0, "R": 2, "D": 3}[e] + (e != "D" and f == "truncated") for e, f in zip(edits, faults))
        ways = [(base, "", "")]
        for i in range(len(rows) + 1):
            ways = [(c + more, letters + ins, roles + r) for c, letters, roles in ways for ins, more, r in places
                    if best is None or c + more <= best[0]]
            if i < len(rows):
                new = {"K": [rows[i][0][:1]], "R": ["u", "a"], "D": [""]}[edits[i]]
                ways = [(c, letters + edits[i], roles + r) for c, letters, roles in ways for r in new]
            ways = [w for w in ways if re.fullmatch(r"(s?(ua)*u?)?", w[2])]
        for way in ways:
            if SOUND.fullmatch(way[2]) and (best is None or way < best):
                best = way
    return best


def plain_repair(rows):
    """Letters of the cheapest repair by dynamic programming over whole strings of edits."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(ways):
        for _ in range(4):
            for state, (cost, letters) in list(ways.items()):
                new = follow[state][-1]
                ways[new] = min(ways.get(new, (10 ** 9, "")), (cost + 2, letters + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for i, row in enumerate(rows):
        fault, ahead = fault_of(row, rows[:i]), {}
        for state, (cost, letters) in ways.items():
            steps = [(state, 3, "D")]
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                steps += [(follow[state][-1], 2 + more, "R")] + [(row[0][:1], more, "K")] * (row[0][:1] != "" and row[0][:1] in follow[state])
            for new, own, letter in steps:
                ahead[new] = min(ahead.get(new, (10 ** 9, "")), (cost + own, letters + letter))
        ways = inserted(ahead)
    return min(ways[s] for s in ("", "a") if s in ways)


def run(rows):
    repair, out = conversations.Repair(), []
    for i, row in enumerate(rows):
        out += repair.add({"role": row[0], "text": row[1], "fault": fault_of(row, rows[:i])})
    out += repair.finish()
    cost = sum(conversations.COSTS[e] + (e in "KR" and r["fault"] == "truncated") for e, _, r in out)
    return cost, "".join(e for e, _, _ in out), "".join(role[0] for _, role, _ in out if role)


def test_repairs_equal_a_search_of_all_edits():
    rng = random.Random(5)
    for _ in range(150):
        rows = [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(TEXTS) + rng.choice(["", str(rng.random()) + "."]))
                for _ in range(rng.randrange(5))]
        assert run(rows) == all_repairs(rows), rows


def test_long_conversations_equal_dynamic_programming_over_whole_strings():
    rng = random.Random(6)
    for n in range(250):
        roles = rng.choice([["user", "assistant"], ["assistant"], ["user"], ["system", "user", "assistant", ""], ["system"]])
        rows = [(rng.choice(roles), f"{rng.randrange(40)}{rng.choice(['.', '', '?'])}") for _ in range(n)]
        got = run(rows)
        assert got[:2] == plain_repair(rows), rows
        assert SOUND.fullmatch(got[2])


def test_edits_are_final_early():
    repair, most, done = conversations.Repair(), 0, 0
    for i in range(5000):
        done += len(repair.add({"role": ("user", "assistant", "assistant")[i % 3], "text": "x.", "fault": None}))
        most = max(most, i + 1 - done)
    assert most < 20


def test_table_with_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Well"), (2, None, None, None), (2, None, "system", "S."),
            (3, 4, "user", "a.\n"), (3, 4, "user", "a.\n"), (None, 1, "assistant", "b?"), (4, 2 ** 60, "user", "é!"), (4, 2 ** 60 + 1, "assistant", "c!")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, edit string, step int")
    edits = conversations.repairs(frame)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.summaries(edits).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert got == {
        1: (3, 0, 1, 1, 1, 4, "KDK", sha("user:Hi.\nassistant:Well")),
        2: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        3: (0, 0, 1, 0, 1, 5, "KDI", sha("user:a.\n\nassistant:")),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:é!\nassistant:c!")),
        None: (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:b?"))}
    assert [r["text"] for r in edits.where("conv_id = 4").orderBy("step").collect()] == ["é!", "c!"]
    assert conversations.summaries(conversations.repairs(frame.limit(0))).count() == 0
