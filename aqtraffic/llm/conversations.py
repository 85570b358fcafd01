"""Repair of conversations: the cheapest edits that leave an optional system message, then user and assistant in turn.

A message may be kept, given the role of user or assistant, or deleted, and an empty message of either may be
added anywhere. Blank messages and repeats have to go. The rows of a conversation meet in one task, sorted by
turn, and stream through it from the last to the first. All that is carried from one batch to the next is what
the rest of the conversation costs from each of four states; each message leaves one small number that tells the
best edit from each state. At the first message, these lead back through the conversation in its own order.
Messages wait for that in memory up to a bound, and beyond it in a temporary file of the task.

Defined cases: a null text or role is empty; rows without a turn come first; rows of one turn are ordered by role
and text; rows without a conversation id form one conversation; a role is known by its first letter, and a message
without a role cannot keep it; a table without rows gives none; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import column, id_of

START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a message leads from each state, by the first letter of its role; others are not allowed there.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The only message that can be added in each state.
ADDED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
DELETE, CHANGE, ADD, CUT_OFF = 4, 3, 3, 3
#: What is left to do after the last message: nothing, or adding what is missing.
AT_END = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Characters of a conversation that wait in memory.
IN_MEMORY = 32 << 20
SPACE = " \t\n\x0b\x0c\r"
MESSAGES = "id long, position long, role string, text string, edit string"
REPORT = "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, sha256 string"


class Edits:
    """The best edits of a message from each state, known by small numbers.

    Costs are relative to the cheapest state, so only a few different ones ever occur, and each is worked out once.
    """

    def __init__(self):
        self.best: list[tuple[str, ...]] = []
        self.known: dict[tuple, tuple] = {}

    def before(self, costs: tuple[int, ...], letter: str, fault: str) -> tuple[tuple[int, ...], int, int]:
        """Costs from each state before the message, given those after it; what all states pay; the number of the edits."""
        key = costs, letter, fault
        if key not in self.known:
            found = [min(self._ways(state, *key)) for state in range(4)]
            least = min(cost for cost, _ in found)
            self.best.append(tuple(edits for _, edits in found))
            self.known[key] = tuple(cost - least for cost, _ in found), least, len(self.best) - 1
        return self.known[key]

    @staticmethod
    def _ways(state: int, costs: tuple[int, ...], letter: str, fault: str) -> Iterator[tuple[int, str]]:
        for added in range(3):
            paid, edits = added * ADD, "I" * added
            yield paid + DELETE + costs[state], edits + "D"
            if fault not in ("blank", "duplicate"):
                paid += CUT_OFF * (fault == "truncated")
                if (state, letter) in NEXT:
                    yield paid + costs[NEXT[state, letter]], edits + "K"
                yield paid + CHANGE + costs[NEXT[state, ADDED[state][0]]], edits + "R"
            state = NEXT[state, ADDED[state][0]]


class Conversation:
    """One conversation, taken in from its last message to its first."""

    def __init__(self, id_: int, edits: Edits):
        self.id, self.edits = id_, edits
        self.costs, self.cost = (0, 2 * ADD, ADD, 0), 0
        self.faults: Counter[str] = Counter()
        self.turns, self.last, self.first = 0, None, None
        self.letter: str | None = None
        self.rows: list[tuple[int, str, str]] = []
        self.size, self.file, self.parts = 0, None, []

    def add(self, role: str, text: str, fault: str, turn: int | None) -> None:
        letter = role[:1]
        self.costs, paid, edits = self.edits.before(self.costs, letter, fault)
        self.cost += paid
        self.faults[fault] += 1
        self.faults["illegal"] += self.letter is not None and letter + self.letter not in ("su", "ua", "au")
        self.letter = letter
        if turn is not None and turn != self.first:
            self.turns, self.first = self.turns + 1, turn
            self.last = turn if self.last is None else self.last
        self.rows.append((edits, role, text))
        self.size += len(text) + 64
        if self.size > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.parts.append(self.file.seek(0, 2))
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def _in_order(self) -> Iterator[tuple[int, str, str]]:
        yield from reversed(self.rows)
        for at in reversed(self.parts):
            self.file.seek(at)
            yield from reversed(pickle.load(self.file))

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Each edit in order, with the role and text that it leaves (of deleted messages: as they were)."""
        state = START
        for number, role, text in self._in_order():
            for edit in self.edits.best[number][state]:
                kept = role if edit in "KD" else ADDED[state]
                yield edit, kept, "" if edit == "I" else text
                state = state if edit == "D" else NEXT[state, kept[0]]
        for edit in AT_END[state]:
            yield edit, ADDED[state], ""
            state = NEXT[state, ADDED[state][0]]

    def report(self) -> tuple:
        audit, digest, between = [], hashlib.sha256(), ""
        for edit, role, text in self.repaired():
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (self.faults[k] for k in ("blank", "duplicate", "truncated", "illegal"))
        return self.id, gaps, *counts, self.cost + self.costs[START], "".join(audit), digest.hexdigest()


def _streamed(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    edits, current = Edits(), None
    for batch in batches:
        for id_, turn, no_turn, role, text, fault in zip(*(batch[c].tolist() for c in ("id", "turn", "no_turn", "role", "text", "fault"))):
            if current is None or current.id != id_:
                if current is not None:
                    yield current
                current = Conversation(id_, edits)
            current.add(role, text, fault, None if no_turn else turn)
    if current is not None:
        yield current


def _batches(rows: Iterator[tuple], names: list[str], limit: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """The rows in tables of at most about ``limit`` characters."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > limit:
            yield pd.DataFrame(some, columns=names)
            some, size = [], 0
    if some:
        yield pd.DataFrame(some, columns=names)


def _last_first(messages: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Each conversation in one partition, from the last message to the first, with each message's first fault.

    Repeats are numbered by a window inside the same partitions, so the messages are shuffled once.
    """
    text = lambda name: F.coalesce(column(name).cast("string"), F.lit(""))
    rows = messages.select(id_of(id_column).alias("id"), column(turn_column).cast("long").alias("at"), text(role_column).alias("role"), text(text_column).alias("text"))
    same = Window.partitionBy("id", F.sha2(F.concat_ws("\x00", "role", "text"), 256)).orderBy("at")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.repartition("id").withColumn("copy", F.row_number().over(same))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    ordered = rows.sortWithinPartitions("id", F.desc_nulls_last("at"), F.desc("role"), F.desc("text"), F.desc("copy"))
    return ordered.select("id", F.coalesce("at", F.lit(0)).alias("turn"), F.col("at").isNull().alias("no_turn"), "role", "text", fault.alias("fault"))


def repaired_messages(messages: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The repaired conversations: ``id``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K kept, R new role, I added)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((c.id, k, role, text, edit) for c in _streamed(batches)
                for k, (edit, role, text) in enumerate(m for m in c.repaired() if m[0] != "D"))
        return _batches(rows, ["id", "position", "role", "text", "edit"])

    return _last_first(messages, id_column, turn_column, role_column, text_column).mapInPandas(run, MESSAGES)


def repair_report(messages: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """For each conversation its faults, the cost and letters of the edits, and a digest of the repaired ``role:text`` lines.

    ``gaps`` counts turns missing between the first and the last, ``illegal`` neighbours whose roles cannot follow each other.
    """
    names = [c.split()[0] for c in REPORT.split(", ")]
    return _last_first(messages, id_column, turn_column, role_column, text_column).mapInPandas(
        lambda batches: _batches((c.report() for c in _streamed(batches)), names), REPORT)
