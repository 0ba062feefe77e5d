"""Conversation repair against a search through all edits.

All turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

from epiflow.llm import turn_repair

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.strip(SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and repaired lines, by trying every edit of every turn with up to two inserts between them."""
    found, best = faults(turns), None
    inserts = ["", "u", "a", "ua", "au"]
    for gaps in product(inserts, repeat=len(turns) + 1):
        for edits in product("KDua", repeat=len(turns)):
            cost, audit, roles, lines = 0, "", "", []
            for i, gap in enumerate(gaps):
                cost += 2 * len(gap)
                audit += "I" * len(gap)
                roles += gap
                lines += [f"{ROLES[g]}:" for g in gap]
                if i < len(turns):
                    edit, (_, role, text) = edits[i], turns[i]
                    if edit == "D":
                        cost, audit = cost + 3, audit + "D"
                        continue
                    if found[i] in ("blank", "duplicate"):
                        break
                    cost += (edit != "K") * 2 + (found[i] == "truncated")
                    audit += "K" if edit == "K" else "R"
                    new = role if edit == "K" else ROLES[edit]
                    roles += new[:1] or "?"
                    lines.append(f"{new}:{text}")
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, lines
    return best


def expected(turns):
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
    cost, audit, lines = cheapest(turns)
    found, known = faults(turns), {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(known) - min(known) + 1 - len(known) if known else 0, found.count("blank"), found.count("duplicate"), found.count("truncated"),
            illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_repair_equals_search_through_all_edits(spark, monkeypatch):
    # settle often, so that the stack is cut in the middle of conversations
    monkeypatch.setattr(turn_repair, "OPEN_TURNS", 1)
    rng = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "cut off", " \n", "", None, "Why? ", "é"]
    talks = {i: [(rng.choice([0, 1, 2, 3, 5, None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 3]))] for i in range(60)}
    talks[60] = [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi.")]
    table = spark.createDataFrame([(i, *t, "x") for i, turns in talks.items() for t in turns], "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turn_repair.edit_script(table)).collect()}
    assert found == {i: expected(turns) for i, turns in talks.items()}


def test_long_conversation_keeps_little_open():
    # made up: thousands of turns of one conversation, some with the wrong role
    rng, repair, most, edits = random.Random(1), turn_repair.Repair(), 0, []
    for i in range(20_000):
        role = "user" if rng.random() < 0.1 else ("user", "assistant")[i % 2]
        edits += repair.add(i, role, f"{i}.", None)
        most = max(most, len(repair.nodes))
    edits += repair.finish()
    roles = "".join(e[3][:1] for e in edits if e[0] != "Delete")
    assert re.fullmatch("(ua)+", roles)
    assert most < 1000


def test_script_rows_and_empty_table(spark):
    turns = [(1, 0, "user", "Hi."), (1, 2, "user", "Who?"), (2, 0, "assistant", "")]
    script = turn_repair.edit_script(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in script] == [
        (1, "Keep", "user", "Hi."), (1, "Rerole", "assistant", "Who?"), (2, "Delete", "assistant", "")]
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(turn_repair.edit_script(empty)).collect() == []
