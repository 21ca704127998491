"""Repairs against trying every edit; all turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from strata.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """All edits of a short conversation by brute force: (cost, audit, lines) of the best."""
    best = None
    seen, faults = set(), []
    for role, text in turns:
        faults.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                      else "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    todo = [(0, "", [], 0, 0)]
    while todo:
        cost, audit, lines, at, new = todo.pop()
        initials = "".join(line[:1] for line in lines)
        if at == len(turns) and SOUND.fullmatch(initials):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        if re.search("[^sua]|.s|uu|aa|^a|sa", initials):
            continue
        if new < len(turns) // 2 + 2:
            todo += [(cost + 2, audit + "I", [*lines, f"{r}:"], at, new + 1) for r in ("user", "assistant")]
        if at < len(turns):
            (role, text), extra = turns[at], faults[at] == "truncated"
            todo.append((cost + 3, audit + "D", lines, at + 1, new))
            if faults[at] not in ("blank", "duplicate"):
                todo.append((cost + extra, audit + "K", [*lines, f"{role}:{text}"], at + 1, new))
                todo += [(cost + 2 + extra, audit + "R", [*lines, f"{r}:{text}"], at + 1, new) for r in ("user", "assistant")]
    return best, faults


def made_conversations(count, longest):
    draw = random.Random(11)
    rows = []
    for conv in range(count):
        for turn in range(draw.randint(1, longest)):
            rows.append((conv, draw.choice([turn, turn, turn + 3, None]), draw.choice(["user", "assistant", "system", "tool", None]),
                         draw.choice(["Yes.", "No!", "Well", " \n", "", None, f"Turn {turn}?", "Ok. \x1f"])))
    return rows


def test_repairs_match_trying_every_edit(spark):
    rows = made_conversations(60, 5)
    made = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, again string").repartition(5)
    got = {r["conv_id"]: r for r in repair.repair_reports(made).collect()}
    after = defaultdict(list)
    for r in repair.repaired_turns(made).orderBy("conv_id", "turn").collect():
        after[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        grouped[conv].append((turn is not None, turn or 0, role or " " if role is None else role, " " if text is None else text))
    assert set(got) == set(grouped)
    for conv, turns in grouped.items():
        turns.sort()
        (cost, audit, lines), faults = cheapest([t[2:] for t in turns])
        row, known = got[conv], {t[1] for t in turns if t[0]}
        assert (row["cost"], row["audit"], after[conv]) == (cost, audit, lines)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_a_giant_conversation_spills_and_stays_whole(spark, monkeypatch):
    conversation = repair.Conversation()
    conversation.back, conversation.said = (repair.SpooledTemporaryFile(1000) for _ in range(2))
    for turn in range(50_001):
        conversation.add(turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", False)
    found = conversation.finish()
    assert conversation.back._rolled and conversation.said._rolled
    assert found.cost == 2 and found.audit == "K" * 50_001 + "I"
    assert sum(1 for _ in conversation.repaired(found.audit)) == 50_002


def test_rows_without_an_id_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    made = spark.createDataFrame([(None, 1, "user", "Hm?"), (None, 2, "assistant", "Hm."), (5, 1, "user", "x" * 3_000_000)], schema)
    got = {r["conv_id"]: (r["audit"], r["cost"]) for r in repair.repair_reports(made).collect()}
    assert got == {None: ("KK", 0), 5: ("D", 3)}
    assert repair.repair_reports(made.limit(0)).count() == 0 == repair.repaired_turns(made.limit(0)).count()
