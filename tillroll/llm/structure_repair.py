"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A conversation should read: an optional system turn, then user and assistant turns in alternation, or
nothing at all. Edits bring it there: keep a turn, give it the role that the place needs, delete it, or
insert an empty turn. Costs from every turn to the end are computed backwards; the cheapest edits are
the arcs that meet these costs. Of several cheapest edit lists the one whose initials come first is
taken: arcs are ranked by their next one, two, four, ... initials, and pointers over as many arcs lead
along the list, so that a long conversation takes a logarithmic number of steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; the last one for keeping or reroling a cut-off turn
EDITS = np.array(["D", "I", "K", "R"])
# States: at the beginning, after a system, a user and an assistant turn.
EXPECTED = np.array([2, 2, 3, 2])  # the state after the turn that a state asks for
FITS = np.full((4, 4), -1)  # state and role initial (none, s, u, a) to the next state
FITS[0, 1], FITS[[0, 1, 3], 2], FITS[2, 3] = 1, 2, 3
FAR = 1 << 40
GROUP_ROWS = 50_000


def _costs(roles: np.ndarray, useless: np.ndarray, cut: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least cost from each state before each turn, and after the last one, to the end."""
    costs = np.full((ends[-1] + 1, 4), FAR)

    def settle(at: np.ndarray, plain: np.ndarray) -> None:
        once = np.minimum(plain, INSERT + plain[:, EXPECTED])
        costs[at] = np.minimum(once, INSERT + once[:, EXPECTED])

    settle(ends, np.tile([0, FAR, FAR, 0], (len(ends), 1)))
    order = np.argsort(-lengths, kind="stable")
    ends, lengths = ends[order], lengths[order]
    for back in range(1, lengths[0] + 1):
        at = ends[: np.searchsorted(-lengths, -back, side="right")] - back
        after, fits = costs[at + 1], FITS[:, roles[at]].T
        stay = np.where(fits >= 0, np.take_along_axis(after, np.maximum(fits, 0), 1), FAR) + KEEP
        used = np.minimum(stay, REROLE + after[:, EXPECTED]) + CUT_OFF * cut[at, None]
        settle(at, np.minimum(DELETE + after, np.where(useless[at, None], FAR, used)))
    return costs


def _cheapest_arcs(roles: np.ndarray, useless: np.ndarray, cut: np.ndarray, last: np.ndarray, costs: np.ndarray) -> tuple:
    """For every place, state and edit: the cost, the node (place * 4 + state) it leads to, and if it is optimal."""
    place, state = np.arange(len(costs))[:, None], np.arange(4)[None, :]
    fits = FITS[:, roles].T
    after = np.minimum(place + 1, len(costs) - 1)
    leads = np.stack([after * 4 + state, place * 4 + EXPECTED, after * 4 + np.maximum(fits, 0), after * 4 + EXPECTED], axis=2)
    barred, price = (useless | last)[:, None], CUT_OFF * cut[:, None]
    shape = fits.shape
    spent = np.stack([
        np.broadcast_to(np.where(last[:, None], FAR, DELETE), shape), np.full(shape, INSERT),
        np.where(barred | (fits < 0), FAR, KEEP + price), np.broadcast_to(np.where(barred, FAR, REROLE + price), shape),
    ], axis=2)
    return spent, leads, (spent < FAR) & (spent + costs.ravel()[leads] == costs[:, :, None])


def cheapest_edits(rows: pd.DataFrame) -> pd.DataFrame:
    """The edits of all conversations in `rows`, in order; see `plan_edits`."""
    rows = rows.sort_values(["conv_id", "position"])
    conv_ids, starts, lengths = np.unique(rows["conv_id"].to_numpy(), return_index=True, return_counts=True)
    ends = np.cumsum(lengths + 1) - 1  # a place for each turn and one after the last
    first = ends - lengths
    last = np.zeros(ends[-1] + 1, bool)
    last[ends] = True
    roles, cut, useless, position = np.zeros((4, len(last)), "int64")
    roles[~last], cut[~last], useless[~last], position[~last] = (rows[c] for c in ("role", "cut", "useless", "position"))
    useless = useless.astype(bool)
    costs = _costs(roles, useless, cut, ends, lengths)
    spent, leads, optimal = _cheapest_arcs(roles, useless, cut, last, costs)

    # Only optimal arcs from here on, and one more that stands for the end. No node has two arcs of one edit.
    arcs = np.flatnonzero(optimal.ravel())
    node, edit, stop = arcs // 4, arcs % 4, len(arcs)
    rank = np.append(edit + 1, 0)

    def least(nodes: np.ndarray) -> np.ndarray:
        """Of the arcs that leave each node the one of the lowest rank; the end where there is none."""
        best = np.full(costs.size, stop)
        order = np.lexsort([-rank[:-1], node])
        best[node[order]] = order
        return best[nodes]

    ahead = np.append(least(leads.ravel()[arcs]), stop)
    steps, jumps = np.append(np.ones(stop, "int64"), 0), []
    while True:
        jumps.append(ahead)
        if (ahead == stop).all():
            break
        _, rank = np.unique(rank * (stop + 5) + rank[ahead], return_inverse=True)
        steps, ahead = steps + steps[ahead], ahead[ahead]
    begin = least(first * 4)
    counts = steps[begin]
    conv = np.repeat(np.arange(len(conv_ids)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    path = begin[conv]
    for k, jump in enumerate(jumps):
        path = np.where(step >> k & 1, jump[path], path)
    taken, made = edit[path], np.isin(edit[path], [1, 3])
    to_user = leads.ravel()[arcs[path]] % 4 == 2
    return pd.DataFrame({
        "conv_id": conv_ids[conv], "step": step, "edit": EDITS[taken], "cost": spent.ravel()[arcs[path]],
        "position": pd.array(np.where(taken == 1, -1, position[node[path] // 4]), "Int64"),
        "new_role": np.where(made, np.where(to_user, "user", "assistant"), None),
    })


def inspect_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its `position` in the conversation, from 0, and its first `fault`, if any.

    `fault` is 'blank' (only white space), 'duplicate' (role and text occur earlier in the conversation)
    or 'truncated' (the text does not end with '.', '!' or '?'). `misplaced` is 1 if the role cannot
    follow the one before.
    """
    rows = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", (F.row_number().over(in_order) - 1).cast("long").alias("position"),
        (~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au")).alias("_misplaced"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("_seen"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.withColumn("_seen", seen).select(
        "conv_id", "turn", "role", "text", "position", fault.alias("fault"),
        F.coalesce(F.col("_misplaced").cast("long"), F.lit(0)).alias("misplaced"),
    )


def plan_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits for inspected turns: conv_id, step, edit, cost, position and new_role.

    `edit` is K(eep), R(erole), D(elete) or I(nsert), `position` the turn it applies to (-1 for an
    insert), `new_role` the role it gives. `turns` must be a stored table.
    """
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    plain = turns.select(
        "conv_id", "position", F.when(F.substring("role", 1, 1) == "", 0).otherwise(role).alias("role"),
        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("useless"),
        F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int").alias("cut"),
    )
    groups = turns.count() // GROUP_ROWS + 1
    return plain.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(groups))).applyInPandas(
        lambda _, rows: cheapest_edits(rows), "conv_id long, step long, edit string, cost long, position long, new_role string"
    )


def _joined(order: str, text: Column, between: str) -> Column:
    rows = F.sort_array(F.collect_list(F.when(text.isNotNull(), F.struct(F.col(order), text.alias("text")))))
    return F.array_join(F.transform(rows, lambda r: r["text"]), between)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are ordered by `turn`, NULL
    first, ties by role and text. A NULL role or text is empty; a row without conv_id belongs to no
    conversation and is left out. Repeated rows are duplicates. A conversation is the unit of repair.

    Repaired turns: conv_id, step (their order), edit, role and text. Report: conv_id, gaps (turn numbers
    missing between the first and the last), blank, duplicate, truncated and illegal (turns whose role
    cannot follow the one before), cost, audit (initials of the edits) and repaired_sha256, a digest of
    the repaired `role:text` lines.
    """
    scratch = Scratch(conversations.sparkSession)
    turns = scratch.store("turns", inspect_turns(conversations))
    edits = scratch.store("edits", plan_edits(turns))
    texts = turns.select("conv_id", "position", "role", "text")
    applied = edits.join(texts, ["conv_id", "position"], "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    outcome = applied.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), _joined("step", F.col("edit"), "").alias("audit"),
        F.sha2(_joined("step", line, "\n"), 256).alias("repaired_sha256"),
    )
    faults = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    found = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *faults, F.sum("misplaced").alias("illegal"),
    )
    return applied.filter("edit != 'D'").drop("cost"), found.join(outcome, "conv_id")
