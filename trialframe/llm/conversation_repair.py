"""Repair the structure of conversations with the fewest changes, found by an auction for shortest paths.

A sound conversation is empty or has an optional system turn and then pairs of a
user's and an assistant's turn. Turns are kept (K), given the role that is wanted
(R), deleted (D) or inserted (I). Every place between two turns, with what was said
last there, is a node of a lattice; an edit is an arc with a whole-number cost. Nodes
hold prices, at first 0. A path starts at a node and grows along an arc whose cost
equals the fall in price; where none does, the price of its last node rises until one
would, and the path shrinks by that node. Once the path arrives, its prices are the
distances to the end. A cheapest repair uses only arcs that match their prices, so
the first letter of such an arc at every node spells the alphabetically first one.

A long conversation is cut into pieces that are solved side by side for every state
in which one can be entered and left; the pieces are then chained by their costs.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.operators.indexing import ordered_index
from trialframe.session import work_dir

BLANKS = " \t\n\v\f\r"
PIECE_ROWS = 5000

# What was said last, as a state; END is the way out of a whole conversation.
NOTHING, SYSTEM, USER, ASSISTANT, END = range(5)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
WANTED = ("user", "user", "assistant", "user")
NEXT = (USER, USER, ASSISTANT, USER)
COMPLETE = (NOTHING, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

SOUND, BLANK, DUPLICATE, CUT_OFF = ".", "b", "d", "t"
ORDER = ["conv_id", "turn", "role", "digest"]


def _kept(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None where its role may not stand."""
    if state == NOTHING and initial == "s":
        return SYSTEM
    return NEXT[state] if initial == WANTED[state][0] else None


def _arcs(initials: str, faults: str, exit_state: int, place: int, state: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, place, state) of the edits at a node, in the order of their letters."""
    inside = place < len(faults)
    if not inside and exit_state != END:
        return []
    arcs = [("I", INSERT, place, NEXT[state])]
    if inside:
        arcs.insert(0, ("D", DELETE, place + 1, state))
        if faults[place] not in (BLANK, DUPLICATE):
            extra = TRUNCATED if faults[place] == CUT_OFF else 0
            kept = _kept(state, initials[place])
            if kept is not None:
                arcs.append(("K", extra, place + 1, kept))
            arcs.append(("R", extra + REROLE, place + 1, NEXT[state]))
    if exit_state in (NOTHING, SYSTEM):
        # No edit leads back to these states: without the others every path ends.
        arcs = [arc for arc in arcs if arc[3] <= exit_state]
    return arcs


def auction(initials: str, faults: str, exit_state: int) -> dict[tuple[int, int], float]:
    """Cost of the cheapest repair from every node to ``exit_state`` after the last turn; inf where there is none.

    Paths start at the last places first and stop at a node that an earlier path
    settled, so each start adds a few steps.
    """
    last = len(faults)
    ends = COMPLETE if exit_state == END else (exit_state,)
    price: dict[tuple[int, int], float] = {(last, state): 0 for state in ends}
    settled = set(price)
    for start in ((place, state) for place in range(last, -1, -1) for state in STATES):
        path = [start]
        while path and path[-1] not in settled:
            node = path[-1]
            arcs = _arcs(initials, faults, exit_state, *node)
            best, target = min(((cost + price.get((at, to), 0), (at, to)) for _, cost, at, to in arcs), default=(inf, node))
            if best == inf:
                price[node] = inf
                settled.add(path.pop())
            elif price.get(node, 0) < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                price.setdefault(node, 0)
                path.append(target)
        settled.update(path)
    return price


def first_edits(initials: str, faults: str, exit_state: int, entry: int, price: dict[tuple[int, int], float]) -> str:
    """The alphabetically first of the cheapest repairs that enter in ``entry``."""
    node, letters = (0, entry), []
    while not (node[0] == len(faults) and price[node] == 0):
        letter, _, *target = next(
            arc for arc in _arcs(initials, faults, exit_state, *node) if arc[1] + price[arc[2], arc[3]] == price[node]
        )
        letters.append(letter)
        node = tuple(target)
    return "".join(letters)


OPTIONS = (
    "conv_id {id}, turn {turn}, role string, digest string, start long, whole boolean, faults string, "
    "entry int, exit int, cost long, edits string, rank int"
)


def _solve_piece(table: pa.Table) -> pa.Table:
    """For the part of every conversation in a piece, its cheapest repair for each way in and out.

    Only the first and the last conversation of a piece can go on outside it.
    """
    rows = table.sort_by("place").to_pylist()
    parts = [list(part) for _, part in groupby(rows, key=lambda row: row["conv_id"])]
    found = []
    for number, part in enumerate(parts):
        initials = "".join(row["role"][:1] or " " for row in part)
        faults = "".join(row["fault"] for row in part)
        opens, closes = number == 0, number == len(parts) - 1
        options = []
        for exit_state in (*STATES, END) if closes else (END,):
            price = auction(initials, faults, exit_state)
            for entry in STATES if opens else (NOTHING,):
                if price[0, entry] < inf:
                    edits = first_edits(initials, faults, exit_state, entry, price)
                    options.append({"entry": entry, "exit": exit_state, "cost": price[0, entry], "edits": edits})
        ranks = {edits: rank for rank, edits in enumerate(sorted({option["edits"] for option in options}))}
        common = {name: part[0][name] for name in ORDER} | {"start": part[0]["place"], "whole": not opens and not closes, "faults": faults}
        found += [common | option | {"rank": ranks[option["edits"]]} for option in options]
    schema = pa.schema(
        [(name, table.schema.field(name).type) for name in ORDER]
        + [("start", pa.int64()), ("whole", pa.bool_()), ("faults", pa.string())]
        + [("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string()), ("rank", pa.int32())]
    )
    return pa.Table.from_pylist(found, schema)


def _chain_pieces(table: pa.Table) -> pa.Table:
    """The way in and out of each piece of one conversation on its cheapest, alphabetically first repair."""
    rows = table.sort_by([("start", "descending")]).to_pylist()
    ahead = {END: (0, 0)}  # state -> (cost to the end, rank of the letters to the end)
    chosen = []
    for start, options in groupby(rows, key=lambda row: row["start"]):
        ways: dict[int, tuple] = {}
        for row in options:
            if row["exit"] in ahead:
                cost, rank = ahead[row["exit"]]
                way = (row["cost"] + cost, row["rank"], rank, row["exit"])
                ways[row["entry"]] = min(ways.get(row["entry"], way), way)
        order = {letters: rank for rank, letters in enumerate(sorted({way[1:3] for way in ways.values()}))}
        ahead = {entry: (way[0], order[way[1:3]]) for entry, way in ways.items()}
        chosen.append((start, {entry: way[3] for entry, way in ways.items()}))
    state, found = NOTHING, []
    for start, exits in reversed(chosen):
        found.append({"start": start, "entry": state, "exit": exits[state]})
        state = exits[state]
    return pa.Table.from_pylist(found, pa.schema([("start", pa.int64()), ("entry", pa.int32()), ("exit", pa.int32())]))


STEPS = "conv_id {id}, step long, turn {turn}, given_role string, fault string, edit string, cost long, role string, text string"


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits meet the turns of their conversation in order; a batch and the edits not yet used are all that is held."""
    current, waiting, state, step, out = None, deque(), NOTHING, 0, []

    def add(edit: str, turn: dict | None, fault: str | None) -> None:
        nonlocal state, step
        role, text, cost = WANTED[state], "", {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if turn is not None:
            text = turn["text"]
            role = role if edit == "R" else turn["role"]
            cost += TRUNCATED if fault == CUT_OFF and edit != "D" else 0
        if edit != "D":
            state = _kept(state, role[:1])
        given = turn or {"turn": None, "role": None}
        out.append((current[0], step, given["turn"], given["role"], fault, edit, cost, role, text))
        step += 1

    def finish() -> None:
        while waiting:
            add(waiting.popleft()[0], None, None)

    kinds = None
    for batch in batches:
        if kinds is None:
            field = batch.schema.field
            text = pa.string()
            kinds = [field("conv_id").type, pa.int64(), field("turn").type, text, text, text, pa.int64(), text, text]
        for row in batch.to_pylist():
            if current != (row["conv_id"],):
                finish()
                current, state, step = (row["conv_id"],), NOTHING, 0
            if row["edits"] is not None:
                faults = iter(row["faults"])
                waiting.extend((edit, None if edit == "I" else next(faults)) for edit in row["edits"])
                continue
            while waiting[0][0] == "I":
                add(waiting.popleft()[0], None, None)
            add(waiting[0][0], row, waiting.popleft()[1])
        yield _batch(out, kinds)
        out.clear()
    if kinds is not None:
        finish()
        yield _batch(out, kinds)


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    names = ["conv_id", "step", "turn", "given_role", "fault", "edit", "cost", "role", "text"]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def _ends_well(trimmed: Column) -> Column:
    return F.right(trimmed, F.lit(1)).isin(".", "!", "?")


def repair_conversations(turns: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row for each edit of every conversation, in order: what stood there, what is wrong with it, what becomes of it.

    ``turns`` has conv_id, turn, role and text; other columns are left aside. Turns
    stand by number, those without one first; turns of one number by role and then by
    a checksum of their text. A null role or text is one space. Rows without conv_id
    form one conversation. ``fault`` is the first that applies: blank (b), the same role
    and text stood earlier (d), no mark at the end (t), or none (.). Blank and duplicate
    turns must go. Inserted turns have an empty text. The rows of a conversation come
    one after another in one partition.
    """
    spark = turns.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    given = turns.select("conv_id", "turn", role.alias("role"), F.sha2(text.cast("binary"), 256).alias("digest"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(BLANKS))
    looks = F.when(trimmed == "", BLANK).when(_ends_well(trimmed), SOUND).otherwise(CUT_OFF)
    placed = ordered_index(given.select(*ORDER, looks.alias("looks")), ORDER, -1, "place")
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("looks") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("looks"))
    flagged = placed.join(firsts, "place", "left").select(*ORDER, "place", fault.alias("fault"))

    kinds = {"id": turns.schema["conv_id"].dataType.simpleString(), "turn": turns.schema["turn"].dataType.simpleString()}
    folder = work_dir(spark, "conversations")
    pieces = flagged.groupBy(F.floor(F.col("place") / piece_rows).alias("piece"))
    pieces.applyInArrow(_solve_piece, OPTIONS.format(**kinds)).write.parquet(f"{folder}/options")
    options = spark.read.parquet(f"{folder}/options")
    open_ended = options.where("not whole")
    ways = open_ended.select("conv_id", "start", "entry", "exit", "cost", "rank").groupBy("conv_id")
    chosen = ways.applyInArrow(_chain_pieces, "start long, entry int, exit int")
    repairs = options.where("whole").unionByName(open_ended.join(chosen, ["start", "entry", "exit"], "left_semi"))

    edits = repairs.select(*ORDER, F.lit(None).cast("string").alias("text"), "start", "faults", "edits")
    merged = given.withColumns({"start": F.lit(None).cast("long"), "faults": F.lit(None).cast("string"), "edits": F.lit(None).cast("string")})
    merged = merged.unionByName(edits).repartition("conv_id")
    merged = merged.sortWithinPartitions(*ORDER, F.col("start").asc_nulls_last())
    return merged.mapInArrow(_apply_edits, STEPS.format(**kinds))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    counted = dict.fromkeys(names[1:7], 0)
    kind, current, done = None, None, []
    letters, digest, last_turn, last_initial, empty = [], None, None, None, True

    def finish() -> None:
        if current is not None:
            done.append({"conv_id": current[0], **counted, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()})

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        text = pa.string()
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, [kind, *[pa.int64()] * 6, text, text]))))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for row in batch.to_pylist():
            if current != (row["conv_id"],):
                finish()
                current, counted = (row["conv_id"],), dict.fromkeys(names[1:7], 0)
                letters, digest, last_turn, last_initial, empty = [], hashlib.sha256(), None, None, True
            letters.append(row["edit"])
            counted["cost"] += row["cost"]
            if row["edit"] != "D":
                digest.update((("" if empty else "\n") + f"{row['role']}:{row['text']}").encode())
                empty = False
            if row["edit"] == "I":
                continue
            for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT_OFF)):
                counted[name] += row["fault"] == fault
            initial = row["given_role"][:1]
            counted["illegal"] += last_initial is not None and last_initial + initial not in ("su", "ua", "au")
            if last_turn is not None and row["turn"] != last_turn:
                counted["gaps"] += row["turn"] - last_turn - 1
            last_turn, last_initial = row["turn"], initial
        yield batch_of(done)
        done.clear()
    if kind is not None:
        finish()
        yield batch_of(done)


def conversation_report(steps: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conv_id of ``conversations``: missing turn numbers, faults, role changes that may not be, and the repair.

    ``steps`` comes from :func:`repair_conversations`. ``audit`` spells the edits;
    ``repaired_sha256`` is a checksum of the repaired turns as ``role:text`` lines.
    It has to read a conversation from start to end, so one task streams each.
    A conversation without turns has zeros and the checksum of an empty text.
    """
    kind = steps.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"
    found = steps.mapInArrow(_summarise, schema).withColumnRenamed("conv_id", "_id")
    known = conversations.select("conv_id").distinct()
    return known.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
