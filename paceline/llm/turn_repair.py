"""Repairs conversations whose turns were lost, repeated, cut or given to the wrong side.

A conversation should be an optional system turn and then pairs of a user's and an assistant's
turn.  Turns without a word and repeated ones are deleted; beyond that the cheapest edits
are wanted: deleting a turn, giving it to the other side, or inserting an empty one.

They are found by iterative-deepening A*: a depth-first search tries edits in the order of their
letters and gives up where the cost so far, plus what the remaining turns cost at least, passes a bound, which
then rises.  States from which a given rest of the bound did not suffice are kept, so they are not
searched again.  The first path that ends well is the cheapest, and of equals the first in ASCII order.

Long conversations are searched in pieces from the last to the first, each piece for every role that may
come before it, so the work grows with their length.  One task reads a conversation's turns in
order, first without and then with their texts, and never holds its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.shared import stored

KEEP, REROLE, INSERT, DELETE = "K", "R", "I", "D"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}  # in ASCII order
#: What a truncated turn costs unless it is deleted.
CUT_COST = 1
#: Where a conversation may stand: at its beginning, or after a system, a user or an assistant turn.
BEGINNING, SYSTEM, USER, ASSISTANT = range(4)
#: Roles, by initial, that may come next, and where they lead.
NEXT = {(BEGINNING, "s"): SYSTEM, (BEGINNING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role of an inserted or changed turn.
WANTED = {BEGINNING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Inserts that end a conversation well.
ENDINGS = {BEGINNING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Turns searched together.
PIECE = 40

WHITE_SPACE = " \t\n\x0b\f\r"
FAULTS = ["blank", "duplicate", "truncated"]

Turn = tuple[str, str | None]  # initial of the role, fault


def cheapest_edits(turns: list[Turn], state: int, ending: dict[int, int]) -> tuple[int, str, int]:
    """(cost, edits, state afterwards) from a state to the end of the turns, where going on costs ``ending``."""
    least = [min(ending.values())]
    for _, fault in reversed(turns):
        least.append(least[-1] + {None: 0, "truncated": CUT_COST}.get(fault, COST[DELETE]))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, left: int) -> tuple[str, int] | None:
        if i == len(turns):
            return ("", state) if ending[state] <= left else None
        if least[i] > left or failed.get((i, state), -1) >= left:
            return None
        initial, fault = turns[i]
        for edit, cost in COST.items():
            then = state if edit == DELETE else NEXT.get((state, initial)) if edit == KEEP else WANTED[state]
            if then is None or edit in (KEEP, REROLE) and fault in ("blank", "duplicate"):
                continue
            cost += CUT_COST * (edit in (KEEP, REROLE) and fault == "truncated")
            found = search(i + (edit != INSERT), then, left - cost) if cost <= left else None
            if found:
                return edit + found[0], found[1]
        failed[i, state] = left
        return None

    bound = least[0]
    while not (found := search(0, state, bound)):
        bound += 1
    return bound, *found


def repair_plan(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a whole conversation."""
    if not turns:
        return 0, ""
    ending = {state: len(inserts) * COST[INSERT] for state, inserts in ENDINGS.items()}
    pieces = []
    for at in reversed(range(0, len(turns), PIECE)):
        found = {state: cheapest_edits(turns[at:at + PIECE], state, ending) for state in (ending if at else [BEGINNING])}
        ending = {state: cost for state, (cost, _, _) in found.items()}
        pieces.append(found)
    edits, state = [], BEGINNING
    for found in reversed(pieces):
        _, letters, state = found[state]
        edits.append(letters)
    return ending[BEGINNING], "".join(edits) + ENDINGS[state]


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None)


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held = []
    yield pd.DataFrame(held, columns=columns, dtype=object)


def _plain(turns: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return turns.select(F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def fault() -> Column:
    """The first fault of a turn; ``copy`` numbers a conversation's equal turns."""
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    return F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest edits.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours whose roles do not follow each
    other.  ``audit`` has a letter for each edit: Keep, Rerole, Insert, Delete.

    Turns go by number, those without one first, equal numbers by role and text.  A null role or text counts as one
    space; a role other than system, user and assistant never fits.  Repeated rows are duplicates.
    """
    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conversation, each in groupby(_rows(batches), key=itemgetter(0)):
                found, low, high, different, illegal = [], None, None, 0, 0
                for _, number, initial, fault_ in each:
                    if number is not None and number != high:
                        low, high, different = number if low is None else low, number, different + 1
                    illegal += bool(found) and found[-1][0] + initial not in ("su", "ua", "au")
                    found.append((initial, fault_))
                counts = [sum(f == name for _, f in found) for name in FAULTS]
                yield conversation, high - low + 1 - different if different else 0, *counts, illegal, *repair_plan(found)

        return _frames(rows(), ["conversation", *(c.split()[0] for c in PLAN.split(", "))])

    copies = Window.partitionBy("conversation", "role", F.sha2("text", 256)).orderBy("turn")
    numbered = _plain(turns).repartition("conversation").withColumn("copy", F.row_number().over(copies))
    plans = numbered.sortWithinPartitions("conversation", "turn", "role", "text").select(
        "conversation", "turn", F.left("role", F.lit(1)).alias("initial"), fault().alias("fault")).mapInPandas(planned, f"conversation string, {PLAN}")
    return plans.select(F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *plans.columns[1:])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conversation, place, edit, role, text) of the turns that the plans leave, in order.

    A conversation's rows are neighbours in one partition.
    """
    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conversation, each in groupby(_rows(batches), key=itemgetter(0)):
                state, place = BEGINNING, 0
                for edit in next(each)[1]:
                    role, text = (None, "") if edit == INSERT else next(each)[3:5]
                    if edit == DELETE:
                        continue
                    state = NEXT[state, role[0]] if edit == KEEP else WANTED[state]
                    yield conversation, place, edit, role if edit == KEEP else ROLES[state], text
                    place += 1

        return _frames(rows(), ["conversation", "place", "edit", "role", "text"])

    none = F.lit(None)
    plan = plans.select(F.col("conv_id").cast("string").alias("conversation"), "audit", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"))
    both = plan.unionByName(_plain(turns).withColumn("audit", none.cast("string")))
    ordered = both.withColumn("later", F.col("audit").isNull()).repartition("conversation").sortWithinPartitions("conversation", "later", "turn", "role", "text")
    return ordered.select("conversation", "audit", "turn", "role", "text").mapInPandas(edited, "conversation string, place long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """(conversation, sha256) over the lines ``role:text`` of ``repaired_turns``, joined by line feeds."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conversation, each in groupby(_rows(batches), key=itemgetter(0)):
                found = hashlib.sha256()
                for _, place, _, role, text in each:
                    found.update(("\n" * (place > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                yield conversation, found.hexdigest()

        return _frames(rows(), ["conversation", "sha256"])

    return repaired.mapInPandas(hashed, "conversation string, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of each of ``conversations`` (conv_id) and ``repaired_sha256``, the digest of what it leaves.

    A conversation without turns has no faults, no edits and the digest of an empty text.
    """
    plans = stored(repair_plans(turns), "repair_plans")
    found = digests(repaired_turns(turns, plans)).toDF("conversation", "repaired_sha256")
    ids = conversations.select("conv_id").distinct()
    told = plans.join(found, F.col("conv_id").cast("string").eqNullSafe(F.col("conversation")), "left").drop("conversation").withColumnRenamed("conv_id", "known")
    zero = [F.coalesce(c, F.lit("" if c == "audit" else 0).cast(plans.schema[c].dataType)).alias(c) for c in plans.columns[1:]]
    return ids.join(told, F.col("conv_id").eqNullSafe(F.col("known")), "left").select(
        "conv_id", *zero, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
