"""Chat transcripts as training text, with turn roles repaired at least cost.

A legal conversation is an optional system message, then user and assistant in
turn. Dynamic programming over the automaton of legal turns decides for each
message whether to keep its role, relabel it, merge it with the one before, or
put an empty turn in between, so that the whole costs least. Then the repaired
conversation is rendered.

Long conversations are handled in blocks of turns. A block's cost table says
what it costs to pass it from any state to any other; the tables of a
conversation's blocks, which hold no text, are chained to find the states at the
borders, and every block is then repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, sorted_groups, text_column
from inmoframe.llm.storage import stored

# States are the role of the last turn; 0 is the start.
ROLES = ("", "system", "user", "assistant")
LEGAL = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
# Cost of each repair. A missing or unknown role may become any other for little.
MERGE, RELABEL, GUESS, INSERT = 1, 2, 1, 3
OPENING, CLOSING = "<|im_start|>{}\n", "<|im_end|>\n"
# Turn marks inside a message, perhaps broken up before. A backslash more keeps them from being read as turns.
_MARK = r"<(\\*)\|(im_start|im_end)\|>"
_BROKEN_MARK = r"<\\(\\*)\|(im_start|im_end)\|>"
BLOCK_TURNS = 4096
_NEVER = 1 << 40

_TABLE = T.StructType().add("conv_id", "long").add("block", "long").add("costs", T.ArrayType(T.LongType()))
_BORDER = T.StructType().add("conv", "long").add("at", "long").add("enter", "long").add("leave", "long").add("last", "boolean")
_RENDERED = T.StructType().add("conv_id", "long").add("block", "long").add("text", "string").add("cost", "long").add("n_turns", "long")


def step_cost(state: int, label: int) -> tuple[int, int]:
    """(cost, role of an empty turn to put in between or 0) of a turn labelled ``label`` after ``state``."""
    if label in LEGAL[state]:
        return 0, 0
    if label == state:
        return MERGE, 0
    for between in LEGAL[state]:
        if label in LEGAL[between]:
            return INSERT, between
    return _NEVER, 0


_STEPS = {(state, label): step_cost(state, label) for state in LEGAL for label in (1, 2, 3)}


def _label_cost(role: str | None, label: int) -> int:
    role = (role or "").strip().lower()
    return 0 if role == ROLES[label] else RELABEL if role in ROLES[1:] else GUESS


def cheapest_labels(roles: list[str | None], enter: int, leave: int | None = None) -> tuple[int, list[int]]:
    """(cost, label of each turn) of the cheapest repair from state ``enter`` to ``leave`` (None: any)."""
    costs, back = {enter: 0}, []
    for role in roles:
        best = {}
        for label in (1, 2, 3):
            found = min((cost + _STEPS[state, label][0], state) for state, cost in costs.items())
            if found[0] < _NEVER:
                best[label] = found[0] + _label_cost(role, label), found[1]
        costs = {label: cost for label, (cost, _) in best.items()}
        back.append({label: state for label, (_, state) in best.items()})
    if leave is None:
        leave = min(costs, key=lambda state: (costs[state], state))
    if leave not in costs:
        return _NEVER, []
    labels, state = [], leave
    for states in reversed(back):
        labels.append(state)
        state = states[state]
    return costs[leave], labels[::-1]


def _turns(rows: list[tuple]) -> list[tuple]:
    """The block's turns in order; a turn that came several times alike counts once."""
    return [row for k, row in enumerate(rows) if not k or row[:3] != rows[k - 1][:3]]


def _cost_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_TABLE)
    for batch_of_groups in _some(sorted_groups(batches, 2)):
        rows = []
        for (conv_id, block), turns in batch_of_groups:
            roles = [role for _, role, _ in _turns(turns)]
            rows.append((conv_id, block, [cheapest_labels(roles, enter, leave)[0] for enter in range(4) for leave in range(4)]))
        yield record_batch(rows, schema)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_BORDER)
    for batch in batches:
        rows = []
        for conv_id, blocks in zip(*[column.to_pylist() for column in batch.columns]):
            reached, back = {0: 0}, []
            for block in blocks:
                best = {
                    leave: min((cost + block["costs"][4 * enter + leave], enter) for enter, cost in reached.items())
                    for leave in range(1, 4)
                }
                reached = {leave: cost for leave, (cost, _) in best.items() if cost < _NEVER}
                back.append(best)
            leave = min(reached, key=lambda state: (reached[state], state))
            for k in reversed(range(len(blocks))):
                enter = back[k][leave][1]
                rows.append((conv_id, blocks[k]["block"], enter, leave, k == len(blocks) - 1))
                leave = enter
        yield record_batch(rows, schema)


def render(turns: list[tuple[str | None, str]], enter: int, leave: int | None, last: bool) -> tuple[str, int, int]:
    """(text, cost, turns written) of a block of (role, text) after state ``enter``.

    A turn is closed when the next one opens, so one that goes on in the next
    block stays open. Merged messages are joined by a line break.
    """
    cost, labels = cheapest_labels([role for role, _ in turns], enter, leave)
    parts, state, written = [], enter, 0
    for label, (_, text) in zip(labels, turns):
        between = _STEPS[state, label][1]
        if label == state:
            parts.append("\n" + text)
        else:
            for role in filter(None, (between, label)):
                parts += [CLOSING] * (state != 0) + [OPENING.format(ROLES[role])]
                state, written = role, written + 1
            parts.append(text)
    return "".join(parts) + CLOSING * last, cost, written


def _render_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_RENDERED)
    for groups in _some(sorted_groups(batches, 2)):
        rows = []
        for (conv_id, block), turns in groups:
            enter, leave, last = turns[0][4:]
            rows.append((conv_id, block, *render([(row[1], row[3]) for row in _turns(turns)], enter, leave, last)))
        yield record_batch(rows, schema)


def break_marks(text: Column) -> Column:
    """Message text whose turn marks can open or close no turn: ``<|im_end|>`` becomes ``<\\|im_end|>``."""
    return F.regexp_replace(text, _MARK, r"<$1\\|$2|>")


def restore_marks(text: Column) -> Column:
    """The message text as it was before ``break_marks``."""
    return F.regexp_replace(text, _BROKEN_MARK, "<$1|$2|>")


def _some(groups: Iterator, count: int = 256) -> Iterator[list]:
    """Groups a few hundred at a time."""
    held = []
    for group in groups:
        held.append(group)
        if len(held) == count:
            yield held
            held = []
    if held:
        yield held


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id, text, cost, n_turns``.

    ``turns`` has ``conv_id, turn, role, text``. ``cost`` is that of the repairs,
    ``n_turns`` what was written. Turn marks inside messages are broken up
    (``restore_marks`` gives them back). Null texts are empty; null turn numbers come first; a turn that is
    repeated alike counts once; turns of the same number are ordered by role.
    """
    text = break_marks(text_column(turns))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(0)).cast("long")
    narrow = turns.select(F.col("conv_id").cast("long"), block.alias("block"), F.col("turn").cast("long"), "role", F.xxhash64(text).alias("hash"), text.alias("text"))
    keys, order = ["conv_id", "block"], ["conv_id", "block", "turn", "role", "hash"]
    tables = narrow.select(*order).repartition(*keys).sortWithinPartitions(*order).mapInArrow(_cost_tables, _TABLE)
    chains = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
    borders = stored(chains.mapInArrow(_borders, _BORDER), "conversation-borders")
    placed = narrow.join(borders, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("at")))
    dealt = placed.select(*order, "text", "enter", "leave", "last").repartition(*keys).sortWithinPartitions(*order)
    rendered = dealt.mapInArrow(_render_blocks, _RENDERED)
    parts = F.sort_array(F.collect_list(F.struct("block", "text")))
    whole = rendered.groupBy("conv_id").agg(parts.alias("parts"), F.sum("cost").alias("cost"), F.sum("n_turns").alias("n_turns"))
    return whole.select("conv_id", F.array_join("parts.text", "").alias("text"), "cost", "n_turns")
