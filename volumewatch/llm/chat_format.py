"""Rendering of conversations as training text, with roles repaired at least cost.

A legal conversation may open with a system turn, then alternates between user and
assistant, and ends with the assistant. Where the recorded roles break that rule, a
turn can be merged into the one before it, given another role, or preceded by an empty
turn. Dynamic programming over the states of the legal conversation finds the cheapest
combination; the repaired turns are then rendered.

A very long conversation is repaired in parts. For each part a small table holds the least
cost from every state before it to every state after it. Chaining these tables fixes the
states at the cuts, and with them the parts can be rendered apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.tables import read_table, settle
from volumewatch.operators.ranking import place_all

START, TURN_START, TURN_END = "start", "<|im_start|>", "<|im_end|>"
# Which roles may follow which; a conversation ends after the assistant.
FOLLOWS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
LAST = "assistant"
STATES = ("system", "user", "assistant")
END = "end"
TURNS_PER_PART = 4096


@dataclass(frozen=True)
class Costs:
    """What each repair costs; a turn without a known role is cheap to label."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3
    label: int = 1


@dataclass(frozen=True)
class Repair:
    """``steps``: per turn its action (keep, merge, relabel) and role, with inserted roles between."""

    cost: int
    steps: tuple[tuple[str, str], ...]


@cache
def _moves(role: str | None, costs: Costs) -> dict[str, list[tuple[str, int, tuple]]]:
    """Per state, how a turn can follow: the state after it, the cost and the steps."""
    moves = {}
    change = costs.label if role is None else costs.relabel
    for before in FOLLOWS:
        moves[before] = found = []
        for new in STATES:
            cost = 0 if new == role else change
            step = ("keep" if new == role else "relabel", new)
            if new in FOLLOWS[before]:
                found.append((new, cost, (step,)))
            for missing in FOLLOWS[before]:
                if new in FOLLOWS[missing]:
                    found.append((new, cost + costs.insert, (("insert", missing), step)))
        if before == role:
            found.append((before, costs.merge, (("merge", before),)))
    return moves


def _repairs(roles: list[str | None], costs: Costs, entry: str, leaves: Iterable[str]) -> dict[str, Repair]:
    """The cheapest repair from the state ``entry`` to each of ``leaves`` that can be reached."""
    # Per state: the cost to get there, the state before, and the steps in between.
    trail: list[dict[str, tuple[int, str, tuple]]] = []
    reached = {entry: 0}
    for role in roles:
        best: dict[str, tuple[int, str, tuple]] = {}
        moves = _moves(role if role in STATES else None, costs)
        for before, so_far in reached.items():
            for new, cost, steps in moves[before]:
                if new not in best or so_far + cost < best[new][0]:
                    best[new] = (so_far + cost, before, steps)
        trail.append(best)
        reached = {state: cost for state, (cost, _, _) in best.items()}
    endings = {
        state: (cost, ()) if state == LAST else (cost + costs.insert, (("insert", LAST),))
        for state, cost in reached.items()
        if state == LAST or LAST in FOLLOWS[state]
    }
    # A system turn alone still needs a question before the answer.
    if "system" in reached:
        endings["system"] = (reached["system"] + 2 * costs.insert, (("insert", "user"), ("insert", LAST)))
    repairs = {}
    for leave in leaves:
        if leave != END and leave not in reached:
            continue
        state = min(endings, key=lambda s: endings[s][0]) if leave == END else leave
        total, last = endings[state] if leave == END else (reached[state], ())
        taken = [last]
        for best in reversed(trail):
            _, state, steps = best[state]
            taken.append(steps)
        repairs[leave] = Repair(total, tuple(step for steps in reversed(taken) for step in steps))
    return repairs


def repair_roles(
    roles: list[str | None], costs: Costs = Costs(), entry: str = START, leave: str = END
) -> Repair:
    """The cheapest way to make the roles legal; of equally cheap ones, the first tried.

    No turns give no steps. Part of a conversation can be repaired between two states:
    ``entry``, the role of the turn before it, and ``leave``, the role of its last turn.
    """
    return _repairs(roles, costs, entry, [leave])[leave] if roles else Repair(0, ())


def crossings(roles: list[str | None], costs: Costs, first: bool) -> list[tuple[str, str, int, bool]]:
    """What a part of a conversation costs from each state to each state.

    Rows of entry, leave, cost, and whether its first turn is merged into the part before.
    """
    return [
        (entry, leave, repair.cost, repair.steps[0][0] == "merge")
        for entry in ([START] if first else STATES)
        for leave, repair in _repairs(roles, costs, entry, [*STATES, END]).items()
    ]


def cheapest_crossing(tables: list[list[tuple[str, str, int, bool]]]) -> list[tuple[str, str, bool]]:
    """Chain the ``crossings`` of a conversation's parts at least cost.

    Per part: entry, leave, and whether the next part goes on with its last turn.
    """
    reached, trail = {START: 0}, []
    for number, table in enumerate(tables, 1):
        best: dict[str, tuple[int, str, bool]] = {}
        for entry, leave, cost, merged in table:
            if entry in reached and (leave == END) == (number == len(tables)):
                total = reached[entry] + cost
                if leave not in best or total < best[leave][0]:
                    best[leave] = (total, entry, merged)
        trail.append(best)
        reached = {state: cost for state, (cost, _, _) in best.items()}
    chosen, leave, goes_on = [], END, False
    for best in reversed(trail):
        _, entry, merged = best[leave]
        chosen.append((entry, leave, goes_on))
        leave, goes_on = entry, merged
    return chosen[::-1]


def render(repair: Repair, texts: list[str | None], goes_on: bool = False) -> str:
    """The repaired turns in ChatML; merged texts are joined by a line feed.

    Turn markers inside a text lose their bars, so that a text can't open a turn. A first
    turn that is merged continues the part before; with ``goes_on`` the last turn stays open.
    """
    turns: list[tuple[str | None, list[str]]] = []
    remaining = iter(texts)
    for action, role in repair.steps:
        if action == "insert":
            turns.append((role, []))
            continue
        text = (next(remaining) or "").replace(TURN_START, "<im_start>").replace(TURN_END, "<im_end>")
        if action == "merge" and turns:
            turns[-1][1].append(text)
        else:
            turns.append((None, ["", text]) if action == "merge" else (role, [text]))
    shown = "".join(
        f"{TURN_START + role + chr(10) if role else ''}{chr(10).join(held)}{TURN_END}\n" for role, held in turns
    )
    return shown.removesuffix(f"{TURN_END}\n") if goes_on else shown


def _in_parts(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``turns`` with the number of their ``part``, by their position in the conversation.

    Also returns the turns of the conversations that have several parts. There is at most
    one of those for every 4096 turns, so their table can be sent to every task.
    """
    placed = place_all(turns, "place", [F.col(c) for c in ("conv_id", "turn", "role", "text")])
    first = placed.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    long = F.broadcast(settle(first.where(F.col("size") > TURNS_PER_PART).drop("size")))
    same = F.col("conv_id").eqNullSafe(F.col("long_id"))
    part = F.coalesce(F.floor((F.col("place") - F.col("first")) / TURNS_PER_PART), F.lit(0)).cast("bigint")
    return tuple(
        placed.join(long, same, how).withColumn("part", part).drop("long_id", "first") for how in ("left", "inner")
    )


def _states_at_cuts(turns: DataFrame, costs: Costs) -> DataFrame:
    """``long_id, long_part, entry, leave, goes_on``: between which states to repair each part."""
    table = "array<struct<entry string, leave string, cost bigint, merged boolean>>"

    @F.pandas_udf(table)
    def crossed(parts: pd.Series, roles: pd.Series) -> pd.Series:
        names = ("entry", "leave", "cost", "merged")
        return pd.Series(
            [
                [dict(zip(names, row, strict=True)) for row in crossings([t["role"] for t in held], costs, part == 0)]
                for part, held in zip(parts, roles, strict=True)
            ]
        )

    @F.pandas_udf("array<struct<long_part bigint, entry string, leave string, goes_on boolean>>")
    def chained(conversations: pd.Series) -> pd.Series:
        names = ("long_part", "entry", "leave", "goes_on")
        return pd.Series(
            [
                [
                    dict(zip(names, (part, *chosen), strict=True))
                    for part, chosen in enumerate(
                        cheapest_crossing([[tuple(row.values()) for row in part["costs"]] for part in parts])
                    )
                ]
                for parts in conversations
            ]
        )

    return (
        turns.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("place", "role"))).alias("roles"))
        .select("conv_id", "part", crossed("part", "roles").alias("costs"))
        .groupBy(F.col("conv_id").alias("long_id"))
        .agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
        .select("long_id", F.inline(chained("parts")))
    )


def format_conversations(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One training text per conversation.

    Columns: ``conv_id, part, n_turns, n_merged, n_relabelled, n_inserted, cost, text``.
    Turns go in the order of ``turn``, then role and text; a NULL turn comes first. Rows
    that repeat a turn exactly count once. NULL and unknown roles get the role that fits
    best; a NULL text is empty. Every 4096 turns form a part with a row of its own, so one
    endless conversation spreads over tasks, whatever its turn numbers. The conversation is
    repaired as a whole: its text is that of its parts, in order and with nothing between
    them, and their costs add up to the least. Other columns are ignored.
    """

    @F.pandas_udf("n_turns int, n_merged int, n_relabelled int, n_inserted int, cost int, text string")
    def formatted(turns: pd.Series, entry: pd.Series, leave: pd.Series, goes_on: pd.Series) -> pd.DataFrame:
        rows = []
        for held, *states, opened in zip(turns, entry, leave, goes_on, strict=True):
            repair = repair_roles([t["role"] for t in held], costs, *states)
            taken = [action for action, _ in repair.steps]
            counts = [taken.count(action) for action in ("merge", "relabel", "insert")]
            rows.append((len(held), *counts, repair.cost, render(repair, [t["text"] for t in held], opened)))
        names = ["n_turns", "n_merged", "n_relabelled", "n_inserted", "cost", "text"]
        return pd.DataFrame(rows, columns=names)

    turns, of_long = _in_parts(
        conversations.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), "text").distinct()
    )
    states = F.broadcast(_states_at_cuts(of_long, costs))
    same = F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("part") == F.col("long_part"))
    known = [F.coalesce("entry", F.lit(START)), F.coalesce("leave", F.lit(END)), F.coalesce("goes_on", F.lit(False))]
    return (
        turns.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .join(states, same, "left")
        .select("conv_id", "part", formatted("turns", *known).alias("f"))
        .select("conv_id", "part", "f.*")
    )


def formatted_conversations(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation with legal roles, rendered as one training text."""
    return format_conversations(read_table(spark, location, "conversations"))
