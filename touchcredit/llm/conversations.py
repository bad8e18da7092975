"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Four edits repair one: K keeps a row, R gives it the role
user or assistant, D deletes it, I inserts an empty turn.  Of the cheapest
repairs the one whose edits spell the first word in ASCII order counts.

Both wishes are one whole number, a repair's weight.  Its high digits are the
cost; below them, digits of fixed places spell the edits, and zeros follow the
last one, so that plain comparison of numbers puts the cheapest and first
repair lowest.  The lowest weight of every rest of the conversation, from its end to
its start and for each role that may be due there, gives the repair.

After every ``STRETCH`` rows the words spelt so far are set aside and replaced by
one digit, their order among each other.  That is all a later comparison needs,
because words that spell the same rows never begin one another.  So weights stay
short and a conversation of any length takes time in proportion to its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE_SPACE = " \t\n\x0b\x0c\r"

DELETE, INSERT, KEEP, REROLE = range(1, 5)
LETTERS = str.maketrans("1234", "DIKR")
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# What a repaired conversation has so far: nothing, a system turn, whole pairs, or a user turn without its answer.
EMPTY, SYSTEM, PAIRS, ASKED = range(4)
DUE = "uuua"
AFTER = (ASKED, ASKED, ASKED, PAIRS)
ROLES = {"u": "user", "a": "assistant"}

BATCH_SIZE = 1 << 22
STRETCH = 64
WIDTH = 4 * (3 * STRETCH + 4)
SPELT = (1 << WIDTH) - 1
NEVER = 1 << WIDTH + 64


def led_by(weight: int, edit: int, cost: int) -> int:
    """The weight of a repair that starts with ``edit`` and goes on as that of ``weight``."""
    return (weight >> WIDTH) + cost << WIDTH | edit << WIDTH - 4 | (weight & SPELT) >> 4


def with_inserts(weights: list[int]) -> list[int]:
    """The lowest weights if up to two turns may be inserted first; a third would lead back to where one was."""
    for _ in range(2):
        weights = [min(w, led_by(weights[AFTER[state]], INSERT, INSERT_COST)) for state, w in enumerate(weights)]
    return weights


def spelt(weight: int, order: list[int]) -> tuple[str, int]:
    """The edits a weight spells, and the state in which the words set aside before go on."""
    digits = f"{weight & SPELT:0{WIDTH // 4}x}".rstrip("0")
    edits = digits.rstrip("5678")
    return edits.translate(LETTERS), order[int(digits[-1]) - 5] if len(edits) < len(digits) else EMPTY


def cheapest_edits(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, edits) of the best repair of rows given as (first letter of the role, fault)."""
    weights, aside, order = with_inserts([0, NEVER, 0, NEVER]), [], []
    for left, (initial, fault) in zip(range(len(rows) - 1, -1, -1), reversed(rows), strict=True):
        rest, weights = weights, [led_by(w, DELETE, DELETE_COST) for w in weights]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for state in range(4):
                options = [weights[state], led_by(rest[AFTER[state]], REROLE, REROLE_COST + extra)]
                if initial == DUE[state]:
                    options.append(led_by(rest[AFTER[state]], KEEP, extra))
                elif initial == "s" and state == EMPTY:
                    options.append(led_by(rest[SYSTEM], KEEP, extra))
                weights[state] = min(options)
        weights = with_inserts(weights)
        if left and left % STRETCH == 0:
            aside.append([spelt(w, order) for w in weights])
            order = sorted(range(4), key=lambda state: weights[state] & SPELT)
            weights = [w >> WIDTH << WIDTH | 5 + order.index(state) << WIDTH - 4 for state, w in enumerate(weights)]
    edits, state = spelt(weights[EMPTY], order)
    words = [edits]
    for stretch in reversed(aside):
        edits, state = stretch[state]
        words.append(edits)
    return weights[EMPTY] >> WIDTH, "".join(words)


def turns_of(rows: DataFrame, *first: Column) -> DataFrame:
    """``rows`` with whole conversations in a partition, each by turn (nulls first), role and text."""
    return rows.sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def named(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under their usual names, with one space for null roles and texts."""
    return rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                       *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])


def streamed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(conv_id, its rows) of each conversation, with one batch in memory at a time."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    return groupby(rows, itemgetter(0))


def over_conversations(df: DataFrame, rows_of: Callable[[object, Iterator[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """(conv_id, ``columns``): what ``rows_of`` yields for each conversation of ``df``, whose partitions hold them in order."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in chain.from_iterable(rows_of(*each) for each in streamed(batches)):
            held.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))
            if size >= BATCH_SIZE:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)
    return df.mapInArrow(run, schema)


def examine(conv_id: object, rows: Iterable[tuple]) -> Iterator[tuple]:
    """The row of ``plan_repairs`` for one conversation, from rows of (conv_id, turn, initial, fault)."""
    found, kinds, turns, illegal = [0] * 4, [], [], 0
    for _, turn, initial, fault in rows:
        found[fault] += 1
        illegal += bool(kinds) and kinds[-1][0] + initial not in ("su", "ua", "au")
        kinds.append((initial, fault))
        if turn is not None and (not turns or turn != turns[1]):
            turns = [turns[0], turn, turns[2] + 1] if turns else [turn, turn, 1]
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    yield conv_id, gaps, *found[1:], illegal, *cheapest_edits(kinds)


def plan_repairs(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that make it sound.

    Columns: conv_id; gaps, the turn numbers missing between the first and the
    last; blank, duplicate and truncated, the rows whose first fault is that;
    illegal, the neighbours whose roles do not follow each other; cost; and
    edits, their letters in order.  Blank rows and rows that repeat role and text
    of an earlier one must go; rows that do not end in . ! or ? cost extra to keep.

    Rows without a turn come first, equal turns go by role and text.  Rows
    without a conv_id are one conversation.  Null roles and texts count as one
    space, so none is left in a repaired conversation.
    """
    rows = named(rows, conv_id, turn, role, text).repartition("conv_id")
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(last == "", BLANK).when(F.col("again"), DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT))
    judged = turns_of(rows.withColumn("again", again)).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    return over_conversations(judged, examine, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                               "cost long, edits string")


def edited(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired rows of one conversation: first comes a row holding its edits, then its own rows."""
    state, place = EMPTY, 0
    for edit in next(rows)[1]:
        _, _, turn, role, text = (None, None, None, None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[DUE[state]]
        state = SYSTEM if state == EMPTY and role[0] == "s" else AFTER[state]
        yield conv_id, place, turn, role, text, edit
        place += 1


def repair_conversations(rows: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, place, turn, role, text, edit): the turns of the repaired conversations.

    ``plans`` are those of ``plan_repairs`` over the same rows.  Inserted turns
    have no turn number.  Each conversation lies in one partition, by place.
    """
    rows = named(rows, conv_id, turn, role, text)
    nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
    both = plans.select("conv_id", "edits", *nothing).union(
        rows.select("conv_id", F.lit(None).cast("string"), "turn", "role", "text"))
    return over_conversations(turns_of(both.repartition("conv_id"), F.col("edits").isNull()), edited,
                              "place long, turn long, role string, text string, edit string")


def digest(conv_id: object, rows: Iterable[tuple]) -> Iterator[tuple]:
    """SHA-256 of one conversation's rows as lines of role:text."""
    code = hashlib.sha256()
    for _, place, _, role, text, _ in rows:
        code.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield conv_id, code.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines role:text of every conversation, of rows as ``repair_conversations`` returns them."""
    return over_conversations(repaired, digest, "sha256 string")
