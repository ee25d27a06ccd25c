"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has the roles (system)? (user assistant)+, or no message at all. The
edits are: keep a message, give it another role, delete it, or insert an empty one. A
Viterbi pass over the messages in order keeps the cheapest way into each state of that
pattern. The ways share a tree of back pointers with reference counts. As soon as all of them
go through one node, the edits up to it are final and leave the task, so a task holds the
undecided end of one conversation only, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What edits cost; a truncated message that stays adds one.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}

# States: 0 nothing yet, 1 after a system message, 2 after a user's, 3 after an assistant's.
_NEXT_ROLE = "uuau"
_STATE = {"s": 1, "u": 2, "a": 3}
_NEXT = [_STATE[r] for r in _NEXT_ROLE]
_COMPLETE = (0, 3)
# How much more, at most, the rest may cost from the second state than from the first one.
_DETOUR = [[0, 4, 5, 3], [0, 0, 2, 0], [2, 2, 0, 2], [0, 4, 2, 0]]

_WHITE = r"[\x20\x09-\x0D]"
_EDITS = ("conv_id long, step long, edit string, role string, text string, was_role string, turn long, "
          "fault string, edit_cost long")


class _Node:
    """One edit on some survivors' way."""

    __slots__ = ("edit", "row", "parent", "after", "ends")

    def __init__(self, edit: str, row, parent: _Node | None):
        self.edit, self.row, self.parent = edit, row, parent
        self.after: dict[str, _Node] = {}
        self.ends = 0  # survivors that end here; with ``after`` it tells whether the node is in use


def _split(a: str, b: str) -> tuple[str, str]:
    """Two different ways from their parting on; one edit each is enough if both go on."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return (a[0], b[0]) if a and b else (a, b)


class Repair:
    """The cheapest edits of one conversation; equal costs go to the least string of edits.

    ``add`` takes the next message, ``finish`` ends the conversation; both return the edits
    that became final, as (edit, role, row).
    """

    def __init__(self):
        self.root = _Node("", None, None)
        self.state = 0
        self.tips = {0: (0, self.root)}
        self.root.ends = 1
        # How the edits of two survivors differ where they part, so that complete ways are compared at once.
        self.parted = {(0, 0): ("", "")}
        self._advance([(0, 0, 0, "")], None)

    def _less(self, one: tuple, two: tuple) -> bool:
        """Whether a way (cost, from, state, edits) is better than another."""
        if one[0] != two[0]:
            return one[0] < two[0]
        a, b = self.parted[one[1], two[1]]
        return a + one[3] < b + two[3]

    def _best(self, ways: list[tuple]) -> dict[int, tuple]:
        best: dict[int, tuple] = {}
        while ways:
            way = ways.pop()
            cost, source, state, edits = way
            if state not in best or self._less(way, best[state]):
                best[state] = way
                ways.append((cost + COSTS[INSERT], source, _NEXT[state], edits + INSERT))
        return best

    def _advance(self, ways: list[tuple], row) -> None:
        best = self._best(ways)
        kept = {s: w for s, w in best.items() if all(w[0] <= v[0] + _DETOUR[s][t] for t, v in best.items())}
        self.parted = {(s, t): _split(self.parted[v[1], w[1]][0] + v[3], self.parted[v[1], w[1]][1] + w[3])
                       for s, v in kept.items() for t, w in kept.items()}
        tips = {}
        for state, (cost, source, _, edits) in kept.items():
            node = self.tips[source][1]
            for edit in edits:
                if edit not in node.after:
                    node.after[edit] = _Node(edit, None if edit == INSERT else row, node)
                node = node.after[edit]
            node.ends += 1
            tips[state] = (cost, node)
        for _, node in self.tips.values():
            node.ends -= 1
            while node.parent is not None and not node.ends and not node.after:
                del node.parent.after[node.edit]
                node = node.parent
        self.tips = tips

    def _final(self) -> list[tuple]:
        out = []
        while not self.root.ends and len(self.root.after) == 1:
            self.root = next(iter(self.root.after.values()))
            self.root.parent = None
            edit = self.root.edit
            if edit == KEEP:
                role = self.root.row["role"]
                self.state = _STATE[role[0]]
            elif edit == DELETE:
                role = None
            else:
                role = ROLES[_NEXT_ROLE[self.state]]
                self.state = _NEXT[self.state]
            out.append((edit, role, self.root.row))
            self.root.row = None
        return out

    def add(self, row: dict) -> list[tuple]:
        ways = []
        more = TRUNCATED if row["fault"] == "truncated" else 0
        for state, (cost, _) in self.tips.items():
            ways.append((cost + COSTS[DELETE], state, state, DELETE))
            if row["fault"] not in ("blank", "duplicate"):
                ways.append((cost + COSTS[REROLE] + more, state, _NEXT[state], REROLE))
                initial = (row["role"] or "")[:1]
                if initial == _NEXT_ROLE[state] or initial == "s" and state == 0:
                    ways.append((cost + more, state, _STATE[initial], KEEP))
        self._advance(ways, row)
        return self._final()

    def finish(self) -> list[tuple]:
        ends = [(cost, state, state, "") for state, (cost, _) in self.tips.items() if state in _COMPLETE]
        best = ends[0]
        for way in ends[1:]:
            best = way if self._less(way, best) else best
        self.parted = {(best[1], best[1]): ("", "")}
        for state, (_, node) in self.tips.items():
            node.ends -= state != best[1]
            while state != best[1] and node.parent is not None and not node.ends and not node.after:
                del node.parent.after[node.edit]
                node = node.parent
        self.tips = {best[1]: self.tips[best[1]]}
        self.tips[best[1]][1].ends = 0
        return self._final()


def with_faults(messages: DataFrame) -> DataFrame:
    """The messages with their first fault: blank, duplicate, truncated or null.

    A message is a duplicate if its conversation has an earlier one of equal role and text.
    Null texts are blank.
    """
    earlier = Window.partitionBy("conv_id", "role", F.xxhash64("text"), "text").orderBy(F.col("turn").asc_nulls_first())
    return messages.select("conv_id", "turn", "role", "text").withColumn("_nth", F.row_number().over(earlier)).select(
        "conv_id", "turn", "role", "text",
        F.when(F.coalesce(~F.col("text").rlike(rf"[^\x20\x09-\x0D]"), F.lit(True)), "blank")
        .when(F.col("_nth") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{_WHITE}*\z"), "truncated").alias("fault"))


def repairs(messages: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, one row each in the order of ``step``.

    ``messages`` has conv_id, turn, role and text; other columns play no part. Messages are
    taken by turn, nulls first, then by role and text. Columns: conv_id, step, edit (K keep,
    R new role, D delete, I insert), role and text as repaired (null if deleted), was_role,
    turn, fault and edit_cost. Rows without a conversation id form one conversation.

    Each conversation streams through one task in sorted order, and edits leave it as soon as
    they are final. The rows of a partition stay in this order.
    """
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, step, key = None, 0, object()
        out: list[tuple] = []

        def put(edits):
            nonlocal step
            for edit, role, row in edits:
                cost = COSTS[edit] + (TRUNCATED if edit in (KEEP, REROLE) and row["fault"] == "truncated" else 0)
                text = "" if edit == INSERT else None if edit == DELETE else row["text"]
                was = (None, None, None) if row is None else (row["role"], row["turn"], row["fault"])
                out.append((key, step, edit, role, text, *was, cost))
                step += 1

        def table():
            frame = pd.DataFrame(out, columns=["conv_id", "step", "edit", "role", "text", "was_role", "turn", "fault", "edit_cost"])
            out.clear()
            return frame.astype({"conv_id": "Int64", "turn": "Int64"})

        for batch in batches:
            for conv, turn, role, text, fault in zip(*(batch[c] for c in ("conv_id", "turn", "role", "text", "fault"))):
                conv, turn = (None if pd.isna(x) else int(x) for x in (conv, turn))
                if current is None or conv != key:
                    if current is not None:
                        put(current.finish())
                    current, step, key = Repair(), 0, conv
                put(current.add({"turn": turn, "role": role, "text": text, "fault": fault}))
            yield table()
        if current is not None:
            put(current.finish())
            yield table()

    # Ids and turns travel as text, as pandas turns long columns with nulls into doubles.
    ready = (with_faults(messages).repartition("conv_id")
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
             .withColumn("conv_id", F.col("conv_id").cast("string")).withColumn("turn", F.col("turn").cast("string")))
    return ready.mapInPandas(repair, _EDITS)


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation, read off the edits that ``repairs`` returns.

    gaps: turns missing between the first and the last; blank, duplicate and truncated:
    messages by first fault; illegal: neighbours whose roles may not follow each other; cost:
    of all edits; audit: the edits' letters; repaired_sha256: digest of the repaired
    conversation, a line "role:text" for each message.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, key, have = [], None, False

        def close():
            gaps = last - first + 1 - turns if turns else 0
            out.append((key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                        "".join(audit), digest.hexdigest()))

        for batch in batches:
            for conv, step, edit, role, text, was, turn, fault, own in batch.itertuples(index=False, name=None):
                if step == 0:
                    if have:
                        close()
                    key, have, digest, audit, cost, lines = None if pd.isna(conv) else int(conv), True, hashlib.sha256(), [], 0, 0
                    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
                    illegal, turns, first, last, before = 0, 0, 0, None, None
                audit.append(edit)
                cost += own
                if edit != DELETE:
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if edit != INSERT:
                    if fault in faults:
                        faults[fault] += 1
                    initial = (was or "")[:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if not pd.isna(turn) and int(turn) != last:
                        first, last, turns = first if turns else int(turn), int(turn), turns + 1
            yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
            out.clear()
        if have:
            close()
            yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    longs = ", ".join(f"{n} long" for n in names[:7])
    exact = edits.withColumn("conv_id", F.col("conv_id").cast("string")).withColumn("turn", F.col("turn").cast("string"))
    return exact.mapInPandas(summarize, f"{longs}, audit string, repaired_sha256 string")
