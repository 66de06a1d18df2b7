"""Repair of damaged conversations: the cheapest edits after which turns alternate properly.

A sound conversation is empty, or has at most one system turn, then pairs of a
user's and an assistant's turn. Blank and repeated turns must go; a turn that
breaks off may stay at a price. The edits are found by depth-first
branch-and-bound over stretches of a bounded number of turns. A longer
conversation is searched once for each way to enter and leave a stretch, and the
best ways are then joined, so that one long conversation is many tasks' work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.frames import WorkTables, column
from salescope.llm.order import place_turns

PIECE_TURNS = 64
SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# Grammar states: nothing yet, after a system turn, after a user's, after an assistant's. A turn leads from one to the next.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
STATES = (OPEN, SYSTEM, USER, ASSISTANT)
STEPS = {(OPEN, "s"): SYSTEM, (OPEN, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDS = (OPEN, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
NEIGHBOURS = ("su", "ua", "au")
# A turn's code is the initial of its role (o: any other), in upper case if it is truncated, or this if it must go.
DOOMED = "x"

_PLANS = "conversation long, piece long, illegal long, codes string, pieces long, routes array<struct<entry:int,exit:int,cost:long,audit:string>>"
_CHOSEN = "conversation long, piece long, codes string, entry int, cost long, audit string"
_SPELT = "conversation long, piece long, at int, place long, role string"


def least_costs(codes: str) -> list[int]:
    """For every turn, a lower bound on what it and all later ones cost: single turns, and neighbours that cannot both stay."""
    alone = [COSTS[DELETE] if c == DOOMED or c.isupper() else int(c == "o") for c in codes]
    low = [0] * (len(codes) + 2)
    for i in range(len(codes) - 1, -1, -1):
        low[i] = alone[i] + low[i + 1]
        if i + 1 < len(codes) and not alone[i] and not alone[i + 1] and codes[i : i + 2] not in NEIGHBOURS:
            low[i] = max(low[i], 1 + low[i + 2])
    return low


def _edits(codes: str, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edit, next turn, next state and cost of all that can follow, in order of the edits' letters."""
    due = "a" if state == USER else "u"
    code = codes[row] if row < len(codes) else None
    if code:
        yield DELETE, row + 1, state, COSTS[DELETE]
    if code != DOOMED:  # an insertion before a turn that goes can as well follow it
        yield INSERT, row, STEPS[state, due], COSTS[INSERT]
        if code:
            own, extra = code.lower(), TRUNCATED_COST * code.isupper()
            if (state, own) in STEPS:
                yield KEEP, row + 1, STEPS[state, own], COSTS[KEEP] + extra
            if own != due:
                yield REROLE, row + 1, STEPS[state, due], COSTS[REROLE] + extra


def cheapest_edits(codes: str, entry: int = OPEN, exits: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """Least cost and, of the edits at that cost, the least string of their letters; null if no edits lead to ``exits``.

    The first search follows the most promising edits to any end, which gives
    the first incumbent. The second tries edits in order of their letters and drops
    a prefix if its lower bound cannot beat the incumbent or if a better one has
    reached the same turn and state. When its stack is empty, the incumbent is proved.
    """
    low, best = least_costs(codes), None
    for first_only in (True, False):
        stack, reached = [(0, entry, 0, "")], {}
        while stack:
            row, state, cost, audit = stack.pop()
            if USER > max(exits) < state:  # no way back
                continue
            if best and (cost + low[row], audit) > (best[0], best[1][: len(audit)]):
                continue
            here = (cost,) if first_only else (cost, audit)
            if (row, state) in reached and reached[row, state] <= here:
                continue
            reached[row, state] = here
            if row == len(codes) and state in exits:
                best = min(best or (cost, audit), (cost, audit))
                if first_only:
                    break
                continue
            further = [(r, s, cost + c, audit + edit) for edit, r, s, c in _edits(codes, row, state)]
            stack.extend(sorted(further, key=lambda n: n[2] + low[n[0]], reverse=True) if first_only else reversed(further))
        if best is None:
            return None
    return best


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            initials, codes = (row["before"] or "") + row["initials"], row["codes"]
            illegal = sum(initials[i : i + 2] not in NEIGHBOURS for i in range(len(initials) - 1))
            if row["pieces"] == 1:
                routes = [(OPEN, ASSISTANT, cheapest_edits(codes))]
            else:
                routes = [(a, b, cheapest_edits(codes, a, (b,))) for a in STATES for b in STATES]
            routes = [{"entry": a, "exit": b, "cost": found[0], "audit": found[1]} for a, b, found in routes if found]
            out.append({"conversation": row["conversation"], "piece": row["piece"], "illegal": illegal, "codes": codes, "pieces": row["pieces"], "routes": routes})
        route = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
        yield pa.RecordBatch.from_pylist(out, pa.schema([("conversation", pa.int64()), ("piece", pa.int64()), ("illegal", pa.int64()), ("codes", pa.string()), ("pieces", pa.int64()), ("routes", pa.list_(route))]))


def _join_routes(pieces: pd.DataFrame) -> pd.DataFrame:
    """The best way through all pieces of a long conversation."""
    pieces = pieces.sort_values("piece")
    best = {OPEN: (0, "", None)}
    for routes in pieces["routes"]:
        ahead = {}
        for route in routes:
            if route["entry"] in best:
                cost, audit, _ = best[route["entry"]]
                way = (cost + route["cost"], audit + route["audit"])
                if route["exit"] not in ahead or way < ahead[route["exit"]][:2]:
                    ahead[route["exit"]] = (*way, (best[route["entry"]][2], route))
        best = ahead
    _, _, chain = min((best[s] for s in ENDS if s in best), key=lambda w: w[:2])
    taken = []
    while chain:
        chain, route = chain
        taken.append((route["entry"], route["cost"], route["audit"]))
    entry, cost, audit = zip(*reversed(taken))
    return pieces[["conversation", "piece", "codes"]].assign(entry=entry, cost=cost, audit=audit)


def _spell(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave: the place of each in the damaged conversation, or none, and its new role, or none."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            place, state, at = row["piece"] * size, row["entry"], 0
            for edit in row["audit"]:
                if edit != DELETE:
                    own = row["codes"][place % size].lower() if edit == KEEP else "a" if state == USER else "u"
                    out.append((row["conversation"], row["piece"], at, None if edit == INSERT else place, None if edit == KEEP else ROLES[own]))
                    state, at = STEPS[state, own], at + 1
                place += edit != INSERT
        columns = list(zip(*out)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conversation", "piece", "at", "place", "role"])


class Repair(NamedTuple):
    """``report``: a row per conversation. ``turns``: the repaired turns, numbered by ``turn`` from 0 with gaps."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", piece_turns: int = PIECE_TURNS) -> Repair:
    """Find faults in conversations and mend them by the cheapest edits.

    Turns stand in order of ``turn`` (null first), equal ones by role and text. A
    turn has its first fault of: ``blank`` (nothing but white space), ``duplicate``
    (role and text occur earlier in the conversation) and ``truncated`` (does not
    end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours that must not follow
    each other, and ``gaps`` the missing numbers between the least and the greatest
    turn. Edits: K keeps a turn, R gives it the role user or assistant, D deletes
    it, I inserts an empty turn; ``cost`` is their total, ``audit`` their letters in
    order, the alphabetically least of the cheapest.

    The search takes ``piece_turns`` turns at a time; the result does not depend on it.
    A null role or text is one space. Repeated rows are duplicates. Ids are
    integers; rows without one are left out. Other columns are ignored. An empty
    table gives empty results.
    """
    tables = WorkTables(turns.sparkSession, "repair")
    source = turns.where(column(conversation).isNotNull()).select(
        column(conversation).cast("long").alias("conversation"), column(turn).cast("long").alias("turn"),
        F.coalesce(column(role), F.lit(" ")).alias("role"), F.coalesce(column(text), F.lit(" ")).alias("text"))
    placed = tables.save(place_turns(source, tables))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    told = placed.select("conversation", "place", "role", F.sha2("text", 256).alias("print"), last.alias("last"))
    firsts = told.groupBy("conversation", "role", "print").agg(F.min("place").alias("first"))
    initial = F.left("role", F.lit(1))
    judged = told.join(firsts, ["conversation", "role", "print"]).select(
        "conversation", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated").alias("fault"))
    code = F.when(F.col("fault").isin("blank", "duplicate"), DOOMED).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    listed = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "initial")))
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    pieces = tables.save(judged.groupBy("conversation", F.floor(F.col("place") / piece_turns).alias("piece")).agg(listed.alias("rows"), *counts).select(
        "conversation", "piece", "blank", "duplicate", "truncated",
        F.array_join("rows.code", "").alias("codes"), F.array_join("rows.initial", "").alias("initials")))
    whole = Window.partitionBy("conversation")
    around = pieces.select("conversation", "piece", "codes", "initials", F.count("*").over(whole).alias("pieces"), F.right(F.lag("initials").over(whole.orderBy("piece")), F.lit(1)).alias("before"))
    found = tables.save(around.mapInArrow(_search, _PLANS))
    short = found.where("pieces = 1").select("conversation", "piece", "codes", F.col("routes")[0]["entry"].alias("entry"), F.col("routes")[0]["cost"].alias("cost"), F.col("routes")[0]["audit"].alias("audit"))
    long = found.where("pieces > 1").groupBy("conversation").applyInPandas(_join_routes, _CHOSEN)
    chosen = tables.save(short.unionByName(long))

    numbers = placed.groupBy("conversation").agg(F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("turns"))
    gaps = F.coalesce(F.col("high").cast("decimal(20,0)") - F.col("low") + 1 - F.col("turns"), F.lit(0)).try_cast("long")
    edits = chosen.groupBy("conversation").agg(F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("piece", "audit"))).alias("audits"))
    faults = pieces.join(found.select("conversation", "piece", "illegal"), ["conversation", "piece"]).groupBy("conversation").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    report = numbers.join(faults, "conversation").join(edits, "conversation").select(
        F.col("conversation").alias(conversation), gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("audits.audit", "").alias("audit"))

    left = chosen.select("conversation", "piece", "codes", "entry", "audit").mapInArrow(lambda batches: _spell(batches, piece_turns), _SPELT).withColumnRenamed("role", "given")
    repaired = left.join(placed.select("conversation", "place", "role", "text"), ["conversation", "place"], "left").select(
        F.col("conversation").alias(conversation), (F.col("piece") * (8 * piece_turns) + F.col("at")).alias(turn), F.coalesce("given", "role").alias(role), F.coalesce("text", F.lit("")).alias(text))
    return Repair(report, repaired)
