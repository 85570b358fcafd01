"""Repair of conversations. All messages here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from aqtraffic.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
CASES = {
    # turns, roles and texts; the edits and their cost; what is left
    1: ([(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], "KKK", 0, ["system:Be kind.", "user:Hi!", "assistant:Hello."]),
    2: ([(0, "user", "Hi!"), (1, "assistant", " \n"), (4, "assistant", "Hello.")], "KDK", 4, ["user:Hi!", "assistant:Hello."]),
    3: ([(None, "user", "Why?"), (3, "user", "Tell me.")], "KR", 3, ["user:Why?", "assistant:Tell me."]),
    4: ([(0, "user", "cut off")], "D", 4, []),
    5: ([(0, "user", "Why?")], "KI", 3, ["user:Why?", "assistant:"]),
    6: ([(0, None, "Who?"), (1, "assistant", "Me.")], "RK", 3, ["user:Who?", "assistant:Me."]),
    7: ([(0, "user", "One."), (1, "assistant", "Two."), (2, "user", "One.")], "KKD", 4, ["user:One.", "assistant:Two."]),
    None: ([(0, "user", None)], "D", 4, []),
}


def test_repair(spark, monkeypatch):
    rows = [(i, *m, "x") for i, (messages, *_) in CASES.items() for m in messages]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    report = {r.id: r for r in conversations.repair_report(frame).collect()}
    left = {}
    for r in sorted(conversations.repaired_messages(frame).collect(), key=lambda r: (r.id, r.position)):
        left.setdefault(r.id, []).append(f"{r.role}:{r.text}")
    for id_, (_, edits, cost, lines) in CASES.items():
        found = report[-(2**63) if id_ is None else id_]
        assert (found.audit, found.cost) == (edits, cost), id_
        assert left.get(found.id, []) == lines
        assert found.sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert (report[2].gaps, report[2].blank, report[2].illegal, report[7].duplicate, report[3].gaps) == (2, 1, 1, 1, 0)
    assert conversations.repair_report(frame.limit(0)).count() == 0 == conversations.repaired_messages(frame.limit(0)).count()


@pytest.mark.parametrize("bound", [1, 1 << 20])
def test_giant_conversation_over_many_batches(spark, bound):
    """One conversation over many Arrow batches, with its messages in memory or in a temporary file."""
    n = 5000
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Message {k}.", "") for k in range(n)]
    del rows[2001]
    before = conversations.IN_MEMORY
    try:
        conversations.IN_MEMORY = bound
        state = conversations.Conversation(1, conversations.Edits())
        for _, turn, role, text, _ in reversed(rows):
            state.add(role, text, "", turn)
    finally:
        conversations.IN_MEMORY = before
    whole = state.report()
    assert (state.file is not None) == (bound == 1)
    assert whole[1:7] == (1, 0, 0, 0, 1, 3) and whole[7] == "K" * 2001 + "I" + "K" * (n - 2002)
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).first()
    assert tuple(found) == whole
