"""Repair of conversations against a plain search and a plain reading of the fault rules.

All messages are made up for the tests.
"""

import hashlib
import random
from functools import lru_cache

import pytest

from bazaar.llm.conversations import join_stretches, repair_conversations, repaired_conversations, stretch_options

MESSAGE = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_best(messages):
    """Cheapest edits, first in the alphabet, by trying all of them from every message and last role on."""
    @lru_cache(maxsize=None)
    def best(at, last, inserts=0):
        offers = [(0, "")] if at == len(messages) and last in ("", "a") else []
        if inserts < 3:
            cost, audit = best(at, NEXT[last], inserts + 1)
            offers.append((cost + 5, "I" + audit))
        if at < len(messages):
            role, fault = messages[at]
            cost, audit = best(at + 1, last)
            offers.append((cost + 2, "D" + audit))
            if fault != "-":
                extra = 5 if fault == "!" else 0
                for new in "sua":
                    if new == NEXT[last] or new == "s" and last == "":
                        if new == role:
                            cost, audit = best(at + 1, new)
                            offers.append((cost + extra, "K" + audit))
                        elif new != "s":
                            cost, audit = best(at + 1, new)
                            offers.append((cost + extra + 1, "R" + audit))
        return min(offers, default=(10 ** 9, ""))

    return best(0, "")


@pytest.mark.parametrize("longest", [1, 4, 12])
def test_search_equals_trying_everything(longest):
    rng = random.Random(longest)
    for _ in range(250):
        messages = [(rng.choice("suuaax "), rng.choice("...!-")) for _ in range(rng.randint(1, longest * 3))]
        stretches = ["".join(map("".join, messages[at:at + longest])) for at in range(0, len(messages), longest)]
        cost, pieces = join_stretches([stretch_options(stretch) for stretch in stretches])
        assert (cost, "".join(audit for _, audit in pieces)) == plain_best(tuple(messages))


def plain_report(rows):
    """Faults and repaired text of one conversation's (turn, role, text) rows in order."""
    white = " \t\n\x0b\x0c\r"
    seen, codes, counts = set(), [], {"-b": 0, "-d": 0, "!": 0}
    for _, role, text in rows:
        ending = text.rstrip(white)[-1:]
        fault = "-b" if not ending else "-d" if (role, text) in seen else "!" if ending not in ".!?" else "."
        counts[fault] = counts.get(fault, 0) + 1
        codes.append((role[:1] or " ", fault[0]))
        seen.add((role, text))
    cost, audit = plain_best(tuple(codes))
    lines, last, left = [], "", iter(rows)
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter == "D":
            continue
        role = role if letter == "K" else {"u": "user", "a": "assistant"}[NEXT[last]]
        last = role[0]
        lines.append(f"{role}:{text}")
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    return (gaps, counts["-b"], counts["-d"], counts["!"], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_and_texts(spark):
    rng = random.Random(8)
    chats = {}
    for conv_id in range(40):
        size = 150 if conv_id == 7 else rng.randint(1, 9)  # one long conversation spans several stretches
        chats[conv_id] = [(turn, rng.choice(["user", "assistant", "system", "tool", ""]) if rng.random() < 0.2 else
                           ("user", "assistant")[turn % 2],
                           rng.choice(["Yes.", "Yes. ", " \t", "", "Why?\n", "Né!", f"Number {turn}", f"Is it {turn}?"]))
                          for turn in sorted(rng.sample(range(size + 3), size))]
    chats[50] = [(None, "user", "No turn.")]
    chats[51] = [(1, "user", "Same."), (1, "user", "Same."), (2, "assistant", "Good.")]
    chats[52] = [(1, " ", " ")]
    rows = [(conv_id, turn, None if role == " " else role, None if conv_id == 52 else text, "x")
            for conv_id, messages in chats.items() for turn, role, text in messages]
    rng.shuffle(rows)
    found = repaired_conversations(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], MESSAGE)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {key: plain_report(rows) for key, rows in chats.items()}
    assert len(found) == len(chats)


def test_repaired_messages(spark):
    rows = spark.createDataFrame([(1, 1, "user", "Hello.", "x"), (1, 2, "user", "Hello.", "x"), (1, 3, "user", "Hi.", "x")],
                                 MESSAGE)
    repair = repair_conversations(rows)
    assert repair.report.first().audit == "KDR"
    assert [(r.role, r.text) for r in repair.messages.orderBy("conv_id", "place").collect()] == [
        ("user", "Hello."), ("assistant", "Hi.")]
    assert repaired_conversations(rows.limit(0)).count() == 0
