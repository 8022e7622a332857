"""Conversation repair against trying out all edits, on made-up conversations with every kind of damage."""

import hashlib
import heapq
import random
import re

import pytest

from chainprice.llm import repair

SCHEMA = "conv_id bigint, turn int, role string, text string, place string"
SOUND = re.compile("(s?(ua)+)?")


def made_up_conversations(count=60):
    """Made-up turns: sound ones, and some that are missing, blank, cut short, repeated or by the wrong speaker."""
    draw = random.Random(11)
    rows = []
    for conv in range(count):
        roles = (["system"] if draw.random() < 0.5 else []) + ["user", "assistant"] * draw.randint(1, 3)
        for turn, role in enumerate(roles):
            damage = draw.randint(0, 9)
            text = {1: draw.choice(["", " \n", None]), 2: f"cut {turn}"}.get(damage, f"Said {draw.randint(0, 3)}. ")
            role = draw.choice(["user", "tool", "", None, "assistant"]) if damage == 4 else role
            rows += [(conv, None if damage == 5 else turn, role, text, "x")] * (damage != 0) * (2 if damage == 3 else 1)
    return rows + [(None, 1, "user", "Hm?", None), (None, 1, "assistant", "Hm.", None), (900, None, "user", None, None)]


def in_order(rows):
    """Turns of each conversation, with their faults."""
    found = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns = found.setdefault(conv, [])
        role, text = role or "", text or ""
        seen = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = None
        if not seen:
            fault = "blank"
        elif any((role, text) == (r, t) for _, r, t, _ in turns):
            fault = "duplicate"
        elif seen[-1] not in ".!?":
            fault = "truncated"
        turns.append((turn, role, text, fault))
    return found


def cheapest(turns):
    """Cost, audit and result of the best edits, by going through all of them from the cheapest on."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, said = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, said
        steps = [("I", 3, 0, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text, fault = turns[at]
            steps.append(("D", 4, 1, None, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                steps += [("K", extra, 1, role, text)] + [("R", 3 + extra, 1, r, text) for r in ("user", "assistant")]
        for edit, more, step, role, text in steps:
            now = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("(s?(ua)*u?)?", now):
                after = said if role is None else (*said, (role, text))
                heapq.heappush(heap, (cost + more, audit + edit, at + step, now, after))


@pytest.mark.parametrize("stretch", [1, 3, 1024])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rows = made_up_conversations()
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    edits = {}
    for r in sorted(found.edits.collect(), key=lambda r: r.place):
        edits.setdefault(r.conv_id, []).append(r)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.conversation_digests(found.edits).collect()}
    expected = in_order(rows)
    summaries = found.conversations.collect()
    assert sorted(map(str, expected)) == sorted(str(r.conv_id) for r in summaries)
    for r in summaries:
        turns = expected[r.conv_id]
        numbers = {t for t, *_ in turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        faults = [fault for *_, fault in turns]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        roles = [role[:1] or "?" for _, role, _, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, audit, said = cheapest(turns)
        assert (r.cost, r.audit) == (cost, audit)
        assert "".join(e.edit for e in edits[r.conv_id]) == audit
        assert tuple((e.role, e.text) for e in edits[r.conv_id] if e.edit != "D") == said
        if said:
            assert digests[r.conv_id] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in said).encode()).hexdigest()
        else:
            assert r.conv_id not in digests


def test_a_long_conversation_is_repaired_in_stretches(spark):
    # Made-up: one conversation with most of the rows, a repeated turn and one missing turn.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.", None) for i in range(5000) if i != 2001]
    rows += [(1, 4000, "user", "Line 4000.", None), (2, 0, "user", "Hi.", None), (2, 1, "assistant", "Hi.", None)]
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6)).conversations
    found = {r.conv_id: r for r in found.collect()}
    assert (found[2].cost, found[2].audit) == (0, "KK")
    assert (found[1].gaps, found[1].duplicate, found[1].illegal, found[1].cost) == (1, 1, 2, 7)
    assert found[1].audit == "K" * 2001 + "I" + "K" * 1999 + "D" + "K" * 999


def test_no_conversations(spark):
    found = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.conversations.collect() == [] and found.edits.collect() == []
    assert repair.conversation_digests(found.edits).collect() == []
