"""Repair of chat conversations with the cheapest edits.

A sound conversation is empty, or alternates user and assistant and ends with the assistant,
after at most one system message.  Every message is kept, given another role, or deleted, and
empty messages may be inserted before it.  Blank and repeated messages must go; keeping a truncated one costs extra.

Messages are numbered in conversation order by a distributed sort and cut into short
stretches.  Within a stretch, iterative-deepening A* looks for the cheapest edits between any two
states of the alternation: a depth-first search tries the edits in the order of their letters
under a rising cost bound, and remembers for every failed state how much it needs at least.  The first path
that arrives is the cheapest one and the first in the alphabet.  Joining the stretches' answers in order
gives the best edits of the conversation, so a very long conversation is searched by many tasks.
Texts take no part in this; each is fetched once, for the messages that stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.settings import ensure_checkpoint_dir

WHITE = " \t\n\x0b\x0c\r"
STRETCH_BITS = 5  # a stretch covers at most 2 ** 5 messages

# Cost of each edit; its letter names it in an audit.
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
TRUNCATED = 5
NEVER = 1 << 30

# States of the alternation: nothing yet, after a system message, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
TURNS = {EMPTY: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Empty messages still missing at the end of a conversation.
MISSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def edits(message: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost, messages used up, and next state of every edit at a message, in alphabetical order.

    A message is the initial of its role and its fault: ``-`` must go, ``!`` is truncated, ``.`` has none.
    """
    role, fault = message
    wanted, following = TURNS[state]
    extra = TRUNCATED if fault == "!" else 0
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, following
    if fault != "-":
        if role == wanted:
            yield "K", KEEP + extra, 1, following
        elif role == "s" and state == EMPTY:
            yield "K", KEEP + extra, 1, SYSTEM
        if role != wanted:
            yield "R", REROLE + extra, 1, following


def cheapest(messages: str, start: int, goal: int, needs: dict[tuple[int, int], int]) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from ``start`` to ``goal``; None if there are none.

    ``needs`` holds what states are known to need up to ``goal``; it serves all starts.  Other states need at
    least what the faults and unknown roles ahead cost.
    """
    size = len(messages) // 2
    if goal == EMPTY and start != EMPTY or goal == SYSTEM and (
            start > SYSTEM or start == EMPTY and not any(
                messages[at] == "s" and messages[at + 1] != "-" for at in range(0, 2 * size, 2))):
        return None

    floor = [0]
    for at in range(2 * size - 2, -1, -2):
        floor.append(floor[-1] + (DELETE if messages[at + 1] != "." else REROLE if messages[at] not in "sua" else 0))
    floor.reverse()

    def least(at: int, state: int) -> int:
        if at == size:
            return 0 if state == goal else NEVER
        return needs.get((at, state), floor[at])

    def search(at: int, state: int, left: int) -> str | None:
        if least(at, state) > left:
            return None
        if at == size:
            return ""
        need = NEVER
        for letter, cost, used, following in edits(messages[2 * at:2 * at + 2], state):
            rest = search(at + used, following, left - cost)
            if rest is not None:
                return letter + rest
            need = min(need, cost + least(at + used, following))
        needs[at, state] = need
        return None

    while True:
        bound = least(0, start)
        if bound >= NEVER:
            return None
        path = search(0, start, bound)
        if path is not None:
            return bound, path


@lru_cache(maxsize=1 << 15)
def stretch_options(messages: str) -> list[tuple[int, int, int, str]]:
    """``start, goal, cost, audit`` of the best edits of a stretch between all states."""
    options = []
    for goal in range(4):
        needs: dict[tuple[int, int], int] = {}
        for start in range(4):
            found = cheapest(messages, start, goal, needs)
            if found:
                options.append((start, goal, *found))
    return options


def join_stretches(stretches: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of a whole conversation, and for each stretch its first state and letters.

    Letters compare like the whole audits they end up in: all answers of a stretch
    use up the same messages, so none is the beginning of another.
    """
    # Backwards: for each state the least cost from there on, the letters up to the next stretch, and its state there.
    ahead = {state: (INSERT * missing, "", state) for state, missing in MISSING.items()}
    choices = []
    for options in reversed(stretches):
        best = {}
        for start, goal, cost, audit in options:
            offer = (cost + ahead[goal][0], audit, goal)
            best[start] = min(best.get(start, offer), offer)
        ahead = best
        choices.append(best)
    cost, state, pieces = ahead[EMPTY][0], EMPTY, []
    for choice in reversed(choices):
        _, audit, following = choice[state]
        pieces.append((state, audit))
        state = following
    pieces[-1] = (pieces[-1][0], pieces[-1][1] + "I" * MISSING[state])
    return cost, pieces


@dataclass(frozen=True)
class Repair:
    """Outcome of :func:`repair_conversations`."""

    report: DataFrame  # one row per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit
    messages: DataFrame  # the repaired conversations: conv_id, place, role, text


BEST_EDITS = "cost long, illegal long, pieces array<struct<start int, audit string>>"
NEW_ROLES = "array<struct<row int, role string>>"


def repair_conversations(messages: DataFrame) -> Repair:
    """Find the faults of conversations and repair each one at least cost.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored.  Messages follow each other by
    turn, those without one first; in one turn the role and a digest of the text decide.  A NULL role or text
    counts as one space.  Messages without a conv_id are left out.

    A message's first fault counts: blank; duplicate, if role and text were seen before in the conversation;
    truncated, if it doesn't end with a full stop, exclamation or question mark.  ``gaps`` are the turns missing between the first and
    last one, and ``illegal`` the neighbours whose roles may not follow each other.  In ``audit`` a letter stands for each edit: D
    deletes, I inserts, K keeps and R gives another role.  ``place`` orders the repaired messages of a conversation.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    texts = messages.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    # The row number only spreads copies over the sort's tasks.
    ordered = (texts.select("conv_id", "turn", "role", digest, ending.alias("ending"),
                            F.monotonically_increasing_id().alias("spread"))
               .orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "spread").drop("spread")
               .checkpoint().withColumn("at", F.monotonically_increasing_id()))
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    judged = ordered.join(first, "at", "left").withColumn("fault", fault)

    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    sign = F.when(F.col("fault").isNull(), ".").when(F.col("fault") == "truncated", "!").otherwise("-")
    stretches = (judged.groupBy("conv_id", F.shiftright("at", STRETCH_BITS).alias("stretch"))
                 .agg(F.sort_array(F.collect_list(F.struct("at", F.concat(initial, sign).alias("code"), "role", "digest")))
                      .alias("rows"))
                 .withColumn("codes", F.array_join("rows.code", "")).checkpoint())
    repaired = (stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "codes"))).alias("found"))
                .select("conv_id", "found.stretch", F.pandas_udf(best_edits, BEST_EDITS)("found.codes").alias("best")).checkpoint())
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = faults.join(repaired, "conv_id").select(
        *faults.columns, "best.illegal", "best.cost", F.array_join("best.pieces.audit", "").alias("audit"))

    edited = (repaired.select("conv_id", F.explode(F.arrays_zip("stretch", F.col("best.pieces").alias("piece"))).alias("part"))
              .select("conv_id", "part.stretch", "part.piece")
              .join(stretches, ["conv_id", "stretch"])
              .select("conv_id", "stretch", "rows", F.posexplode(
                  F.pandas_udf(new_roles, NEW_ROLES)("codes", "piece.start", "piece.audit")))
              .select("conv_id", F.struct("stretch", F.col("pos").alias("edit")).alias("place"),
                      F.col("col.role").alias("new_role"), F.get("rows", "col.row").alias("old")))
    # Repeated messages are deleted, so role and text identify one that stays.
    kept = (edited.where("old is not null").select("conv_id", "place", "new_role", "old.role", "old.digest")
            .join(texts.select("conv_id", "role", "text", digest).dropDuplicates(["conv_id", "role", "digest"]),
                  ["conv_id", "role", "digest"])
            .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text"))
    inserted = edited.where("old is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(report, kept.unionByName(inserted))


def best_edits(codes: pd.Series) -> pd.DataFrame:
    """Best edits of conversations given as the codes of their stretches."""
    rows = []
    for stretches in codes:
        cost, pieces = join_stretches([stretch_options(stretch) for stretch in stretches])
        roles = "".join(stretches)[::2]
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        rows.append((cost, illegal, [{"start": start, "audit": audit} for start, audit in pieces]))
    return pd.DataFrame(rows, columns=["cost", "illegal", "pieces"])


def new_roles(codes: pd.Series, starts: pd.Series, audits: pd.Series) -> pd.Series:
    """What stays of each stretch: the row's number, none if inserted, and its role, none if unchanged."""
    result = []
    for messages, state, audit in zip(codes, starts, audits):
        row, kept = 0, []
        for letter in audit:
            if letter == "K" and messages[2 * row] == "s":
                state = SYSTEM
            elif letter != "D":
                state = TURNS[state][1]
            if letter != "D":
                kept.append({"row": None if letter == "I" else row, "role": None if letter == "K" else ROLES[state]})
            row += letter != "I"
        result.append(kept)
    return pd.Series(result)


def digest_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of repaired messages.

    A digest has to see a conversation's lines in order, so these pass one by one through one task, which keeps none of them.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if conv_id != conversation:
                    if state:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame([(conversation, state.hexdigest())], columns=["conv_id", "sha256"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return (messages.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
            .mapInPandas(digests, f"conv_id {kind}, sha256 string"))


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with ``repaired_sha256``, a digest of each repaired conversation."""
    repair = repair_conversations(messages)
    digests = digest_conversations(repair.messages).withColumnRenamed("sha256", "repaired_sha256")
    return repair.report.join(digests, "conv_id", "left").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
