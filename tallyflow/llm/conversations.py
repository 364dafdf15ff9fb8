"""Repairing the structure of conversations at the lowest cost.

A sound conversation is empty, or a possible system turn followed by pairs of a
user and an assistant turn. Each turn is judged by its first fault:

* ``blank``: only ASCII white space, or nothing;
* ``duplicate``: an earlier turn has its role and text;
* ``truncated``: its last character that is no white space is not ``.``, ``!`` or ``?``.

Edits are Keep (free), Rerole to user or assistant (2), Delete (3) and Insert
of an empty user or assistant turn (2). Blank turns and duplicates must go; a
truncated turn that stays costs 1. Of all cheapest repairs, the one whose edit
letters come first in ASCII order is taken.

While turns are read in order, only the first letter of the last role matters:
none, ``s``, ``u`` or ``a``. So a stretch of turns is divided in the middle. The
cost vector of these four states after the first half, and that of what the
second half still costs, show through which state the best repair crosses, and
each half is solved for itself in the same way. No table of all turns and states
is kept. A conversation of any length is cut into parts of ``PART_TURNS``, which
are divided likewise: each part is summed up by its costs from state to state,
and these sums decide the states at the borders of the parts.

Turns are ordered by ``turn``, NULL first, then role and text. A NULL role or text
is one space. Turns without a ``conv_id`` form one conversation.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import ordinal_within, with_adjacent

PART_TURNS = 4096
_SPACE = " \t\n\v\f\r"
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state after one more user or assistant turn
_NAMES = (None, None, "user", "assistant")
_END = "$"                                 # what follows the last turn
_FAR = 8                                   # from any state, edits for less lead on like from any other


def _turn_edits(kind: str, state: int) -> dict[int, tuple[int, str]]:
    """Cheapest ``(cost, letters)`` to each next state for one turn.

    ``kind`` is the role's first letter, in upper case if the turn is truncated, ``x`` or ``X`` for another role,
    or ``d`` if the turn must go.
    """
    if kind == _END:
        missing = {_SYSTEM: 2, _USER: 1}.get(state, 0)
        return {_NONE: (2 * missing, "I" * missing)}
    best: dict[int, tuple[int, str]] = {}
    for inserted in range(3):
        edits, stays = [(3, "D", state)], int(kind.isupper())
        if kind != "d":
            edits.append((2 + stays, "R", _NEXT[state]))
            kept = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(kind.lower())
            if kept == _NEXT[state] or kept == _SYSTEM and state == _NONE:
                edits.append((stays, "K", kept))
        for cost, letter, after in edits:
            best[after] = min(best.get(after, (99, "")), (2 * inserted + cost, "I" * inserted + letter))
        state = _NEXT[state]
    return best


@lru_cache(maxsize=1 << 12)
def _costs(step: str) -> tuple[tuple[tuple[int, int, int], ...], ...]:
    """``(next state, cost, order)`` from each state, for a turn or for a part that :func:`sum_up` summed up.

    ``order`` compares the edit letters that lead from one state to different ones.
    """
    if len(step) > 1:
        return tuple(tuple(map(tuple, moves)) for moves in json.loads(step))
    out = []
    for state in range(4):
        edits = sorted(_turn_edits(step, state).items(), key=lambda item: item[1][1])
        out.append(tuple((after, cost, order) for order, (after, (cost, _)) in enumerate(edits)))
    return tuple(out)


_Front = tuple[tuple[int, int] | None, ...]  # cost and order of the letters so far, by state


@lru_cache(maxsize=1 << 14)
def _forward(front: _Front, step: str) -> tuple[int, _Front]:
    """The front after a step, less its lowest cost, and that cost."""
    best: dict[int, tuple[int, int, int]] = {}
    for state, held in enumerate(front):
        if held:
            for after, cost, order in _costs(step)[state]:
                offer = (held[0] + cost, held[1], order)
                best[after] = min(best.get(after, offer), offer)
    low = min(cost for cost, _, _ in best.values())
    letters = sorted(offer[1:] for offer in best.values())
    return low, tuple((best[s][0] - low, letters.index(best[s][1:])) if s in best and best[s][0] <= low + _FAR else None for s in range(4))


@lru_cache(maxsize=1 << 14)
def _backward(left: tuple[int | None, ...], step: str) -> tuple[int | None, ...]:
    """What is still to pay before a step, given it after the step, less the lowest."""
    costs = [min((cost + left[after] for after, cost, _ in moves if left[after] is not None), default=None) for moves in _costs(step)]
    low = min(c for c in costs if c is not None)
    return tuple(None if c is None else c - low for c in costs)


def _only(state: int, held: object) -> tuple:
    return tuple(held if s == state else None for s in range(4))


def states_after(steps: list[str], enter: int, leave: int) -> list[int]:
    """The state after each step of the best way from ``enter`` to ``leave``."""
    if len(steps) == 1:
        return [leave]
    middle = len(steps) // 2
    front, left = _only(enter, (0, 0)), _only(leave, 0)
    for step in steps[:middle]:
        front = _forward(front, step)[1]
    for step in reversed(steps[middle:]):
        left = _backward(left, step)
    crossing = min((front[s][0] + left[s], front[s][1], s) for s in range(4) if front[s] and left[s] is not None)[2]
    return states_after(steps[:middle], enter, crossing) + states_after(steps[middle:], crossing, leave)


def sum_up(steps: list[str]) -> str:
    """Many steps as one: the cost from each state to each other."""
    out = []
    for state in range(4):
        front, total = _only(state, (0, 0)), 0
        for step in steps:
            low, front = _forward(front, step)
            total += low
        out.append([(after, total + held[0], held[1]) for after, held in enumerate(front) if held])
    return json.dumps(out)


def _sum_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = pa.array([sum_up(s) for s in batch.column("steps").to_pylist()], pa.string())
        yield pa.record_batch([batch.column("conv"), batch.column("part"), steps], names=["conv", "place", "step"])


def _solve_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        given = zip(*(batch.column(c).to_pylist() for c in ("steps", "enter", "leave")))
        after = [states_after(*g) for g in given]
        yield pa.record_batch([batch.column("conv"), batch.column("part"), batch.column("enter"), pa.array(after, pa.list_(pa.int32()))],
                              names=["conv", "part", "enter", "after"])


def _crossings(steps: DataFrame, part_turns: int) -> DataFrame:
    """``(conv, place, enter, leave)``: the states before and after each of ``steps (conv, place, step)``, places from 0."""
    part = F.floor(F.col("place") / part_turns).alias("part")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "step"))), lambda s: s.step)
    parts = steps.groupBy("conv", part).agg(ordered.alias("steps")).checkpoint()
    if parts.where("part > 0").isEmpty():
        known = parts.withColumns({"enter": F.lit(_NONE), "leave": F.lit(_NONE)})
    else:
        borders = _crossings(parts.mapInArrow(_sum_parts, "conv string, place long, step string"), part_turns)
        known = parts.join(borders.withColumnRenamed("place", "part"), ["conv", "part"])
    solved = known.select("conv", "part", "steps", "enter", "leave").mapInArrow(
        _solve_parts, "conv string, part long, enter int, after array<int>")
    each = solved.select("conv", "part", F.posexplode(F.arrays_zip(F.concat(F.array("enter"), "after").alias("before"), "after")))
    return (each.where("col.after IS NOT NULL")  # the last state has no step after it
            .select("conv", (F.col("part") * part_turns + F.col("pos")).alias("place"), F.col("col.before").alias("enter"),
                    F.col("col.after").alias("leave")))


def _edit_table(kinds: str) -> list[tuple[str, int, int, list[tuple[str, str | None]]]]:
    """``(kind, enter, leave, edits)`` for all turns; an edit is its letter and the role it gives."""
    out = []
    for kind in kinds:
        for enter in range(4):
            for leave, (_, letters) in _turn_edits(kind, enter).items():
                state, edits = enter, []
                for letter in letters:
                    state = _NEXT[state] if letter in "IR" else state
                    edits.append((letter, _NAMES[state] if letter in "IR" else None))
                out.append((kind, enter, leave, edits))
    return out


def repair_turns(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The edits that repair ``turns (conv_id, turn, role, text)``, one row for each.

    ``(conv_id, place, step, edit, role, text, turn, fault, illegal, cost)``: sorted by ``place`` and ``step``, the
    rows whose ``edit`` is not ``D`` are the repaired conversation, with ``role`` and ``text`` as they are there.
    ``fault`` is the turn's own, or NULL. ``illegal`` tells whether its role may not follow the one before. An
    inserted row has an empty text, no ``turn`` and no ``fault``.
    """
    spark, id_type = turns.sparkSession, turns.schema["conv_id"].dataType
    placed = ordinal_within(
        turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "turn",
                     *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]),
        ["conv"], [F.col("turn").asc_nulls_first(), "role", "text"], "place", keep_global="_g")
    shown = F.rtrim("text", F.lit(_SPACE))
    light = placed.select("conv", "place", "_g", F.left("role", F.lit(1)).alias("initial"), F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("_same"),
                          (shown == "").alias("_blank"), (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("_cut"))
    first = light.groupBy("conv", "_same").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("_first"))
    fault = F.when(F.col("_blank"), "blank").when(F.col("_first").isNull(), "duplicate").when(F.col("_cut"), "truncated")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    pair = F.concat("prev_initial", "initial")
    judged = (with_adjacent(light, ["conv"], "_g", ["initial"]).join(first, ["conv", "place"], "left").withColumn("fault", fault)
              .select("conv", "place", "fault", kind.alias("kind"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal")).checkpoint())
    ends = judged.groupBy("conv").agg((F.max("place") + 1).alias("place")).select("conv", "place", F.lit(None).alias("fault"), F.lit(_END).alias("kind"), F.lit(False).alias("illegal"))
    steps = judged.union(ends)

    crossed = _crossings(steps.select("conv", (F.col("place") - 1).alias("place"), F.col("kind").alias("step")), part_turns)
    table = spark.createDataFrame(_edit_table("suaxSUAXd" + _END), "kind string, enter int, leave int, edits array<struct<edit: string, role: string>>")
    edits = (steps.join(crossed.withColumn("place", F.col("place") + 1), ["conv", "place"]).join(F.broadcast(table), ["kind", "enter", "leave"])
             .select("conv", "place", "fault", "illegal", F.posexplode("edits").alias("step", "_e")))
    inserted = F.col("_e.edit") == "I"
    price = F.when(F.col("_e.edit") == "D", 3).otherwise(F.when(F.col("_e.edit") == "K", 0).otherwise(2)
                                                         + F.when((F.col("fault") == "truncated") & ~inserted, 1).otherwise(0))
    return (edits.join(placed.select("conv", "place", "turn", F.col("role").alias("_role"), "text"), ["conv", "place"], "left")
            .select(F.nullif("conv", F.lit("")).cast(id_type).alias("conv_id"), "place", "step", F.col("_e.edit").alias("edit"),
                    F.coalesce("_e.role", "_role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
                    F.when(~inserted, F.col("turn")).alias("turn"), F.when(~inserted, F.col("fault")).alias("fault"),
                    (F.col("illegal") & ~inserted).alias("illegal"), price.cast("long").alias("cost")))


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`.

    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired)``: ``gaps`` counts the turn numbers
    missing between the first and the last, ``audit`` joins the edit letters, and ``repaired`` is the array of
    repaired turns ``(role, text)``. A repaired conversation must fit a row here, which :func:`repair_turns` does not need.
    """
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    # distinct turns are counted apart, so that one long conversation is combined before it is shuffled
    turns = (edits.where("turn IS NOT NULL").select("conv_id", "turn").distinct().groupBy("conv_id")
             .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")).select(F.col("conv_id").alias("_id"), "gaps"))
    rows = F.sort_array(F.collect_list(F.struct("place", "step", "edit", "role", "text")))
    summed = edits.groupBy("conv_id").agg(*faults, F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), rows.alias("_rows"))
    stays = F.filter("_rows", lambda r: r.edit != "D")
    return (summed.join(turns, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
                    F.array_join(F.transform("_rows", lambda r: r.edit), "").alias("audit"),
                    F.transform(stays, lambda r: F.struct(r.role.alias("role"), r.text.alias("text"))).alias("repaired")))
