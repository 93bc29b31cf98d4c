"""Formatting conversations as training windows that fit a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns. Every window after
the first starts with the system turn again and with a few turns of history. These repeats are
context only: the loss mask covers each assistant text in exactly one window.

Turns are shuffled once, by conversation. Only very long conversations take a second shuffle, which
spreads each of them over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    stack,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from txnscore.llm.tables import stored
from txnscore.llm.text import index_range, null_to_empty
from txnscore.plans.ranking import exclusive_running_sum
from txnscore.plans.skew import summarize_by_key

# A conversation with more turns is numbered in blocks of so many, each in a task of its own.
BLOCK_TURNS = 4096

_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Inside roles and texts, these markers and the ``reserved`` strings get a backslash after their
    first character. So do strings that look escaped already, which makes escaping reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or openers & set(c[1:]) for c in self._controls
        ):
            raise ValueError(
                "A control string needs two characters or more and no backslash,"
                " and can't hold the first character of any control string further on"
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._opener, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, self._opener + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """What stands before the text of a turn."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted window."""

        def read(turn: Column) -> Column:
            bare = substr(turn, lit(len(self.turn_start) + 1))
            parts = split(bare, re.escape(self.text_start))
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), read
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    @property
    def _opener(self) -> str:
        """Matches the first character of a control string, however often that was escaped."""
        forms = (rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self._controls)
        return f"({'|'.join(forms)})"


DEFAULT_TEMPLATE = ChatTemplate()


def count_tokens(text: Column) -> Column:
    """An estimate that needs no vocabulary: a token per six letters or digits, and per sign."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,6}|\S"))


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_turns: int = 2,
    max_turns: int = 256,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tokens_of: Callable[[Column], Column] = count_tokens,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    - ``conv_id`` and ``first_turn``, the place from 0 of its first new turn, name a window;
    - ``text`` is the formatted window, and ``n_tokens`` its size, with one token per marker;
    - ``n_repeated`` leading turns are context: the system turn and up to ``history_turns`` more;
    - ``loss_spans`` gives ``start``, from 0, and ``length`` in code points of each new assistant
      text.

    A window takes new turns while they fit ``max_tokens``, and ends at every ``max_turns``-th
    turn, so that no task holds a long conversation. A turn that doesn't fit even alone with the
    system turn is never cut: it gets its own window, marked ``over_budget``.

    Turns are ordered by ``turn``, null last, then by role and text; repeated rows all count. Null
    roles and texts are empty, and rows without ``conv_id`` form one conversation. Only a system
    turn that comes first is retained. Other columns are ignored; no turns give no windows.
    """
    if not 0 <= history_turns < max_turns:
        raise ValueError("history_turns must be at least 0 and less than max_turns")
    filled = (null_to_empty(col(name)).alias(name) for name in ("role", "text"))
    tokens = (tokens_of(col("role")) + tokens_of(col("text")) + 3).cast("long")

    def cut(number: Callable[[DataFrame], DataFrame], rows: DataFrame) -> DataFrame:
        numbered = number(rows.withColumn("tokens", tokens))
        return _build_sections(numbered, template, history_turns, max_turns)

    sections = summarize_by_key(
        turns.select("conv_id", "turn", *filled),
        "conv_id",
        ordinary=partial(cut, _number_turns),
        hot=partial(cut, _number_turns_in_blocks),
        hot_rows=BLOCK_TURNS,
    )
    members = transform(
        _window_spans(max_tokens, history_turns, max_turns),
        lambda span: struct(
            F.slice(
                "turns", span["history"] + 1, span["last"] - span["history"] + 1
            ).alias("span"),
            col("turns")[span["first"]]["place"].alias("first_turn"),
        ),
    )
    spans = sections.select("conv_id", "system", inline(members))
    retained = isnotnull("system") & (col("span")[0]["place"] > 0)
    shown = when(retained, array_prepend("span", col("system"))).otherwise(col("span"))
    # Behind a generator the turns are put together once, however many columns read them.
    windows = spans.select("conv_id", "first_turn", stack(lit(1), shown).alias("turns"))
    n_tokens = aggregate(
        "turns", lit(0).cast("long"), lambda n, turn: n + turn["tokens"]
    )
    repeated = F.filter("turns", lambda turn: turn["place"] < col("first_turn"))
    return windows.select(
        "conv_id",
        "first_turn",
        array_join("turns.formatted", "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size(repeated).alias("n_repeated"),
        _loss_spans(template).alias("loss_spans"),
        (n_tokens > max_tokens).alias("over_budget"),
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Read windows back, and sum up each conversation's new turns and masked text.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and ``loss_sha256`` the
    unescaped text under the mask. SHA-256 can't be taken in parts, so unlike the formatting, this
    audit holds a conversation's text in one row.
    """
    turns = F.filter(
        template.parse(col("text")), lambda _, index: index >= col("n_repeated")
    )
    end = lit("\n")
    lines = transform(turns, lambda turn: concat(turn["role"], end, turn["text"], end))
    masked = transform(
        "loss_spans",
        lambda span: template.unescape(
            substr("text", span["start"] + 1, span["length"])
        ),
    )
    part = struct(
        "first_turn", lines.alias("lines"), array_join(masked, "").alias("loss")
    )
    read = windows.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    all_lines = flatten("parts.lines")
    loss = array_join("parts.loss", "")
    return read.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _number_turns(sized: DataFrame) -> DataFrame:
    """Add each turn's ``place``, the tokens ``before`` it, and the retained ``system`` turn."""
    in_order = Window.partitionBy("conv_id").orderBy(*map(asc_nulls_last, _ORDER))
    system = when(col("role") == "system", struct(*_ORDER, "tokens"))
    return sized.withColumns(
        {
            "place": row_number().over(in_order).cast("long") - 1,
            "before": exclusive_running_sum("tokens", in_order),
            "system": first(system).over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def _number_turns_in_blocks(sized: DataFrame) -> DataFrame:
    """Like ``_numbered``, by prefix sums within blocks and the totals of the earlier blocks."""
    block = coalesce(floor(col("turn") / BLOCK_TURNS), lit(2**63 - 1))
    # Inside a struct, a null id joins like any other.
    sized = stored(
        sized.withColumns({"conversation": struct("conv_id"), "block": block})
    )
    keys = ["conversation", "block"]
    in_block = Window.partitionBy(*keys).orderBy(*_ORDER)
    by_block = Window.partitionBy("conversation").orderBy("block")
    opening = F.min(struct(*_ORDER, "tokens"))
    blocks = sized.groupBy(*keys).agg(
        count("*").alias("count"),
        F.sum("tokens").alias("tokens"),
        when(opening["role"] == "system", opening).alias("system"),
    )
    offsets = blocks.select(
        *keys,
        exclusive_running_sum("count", by_block).alias("place"),
        exclusive_running_sum("tokens", by_block).alias("before"),
        first("system").over(by_block).alias("system"),
    )
    return sized.join(offsets, keys).withColumns(
        {
            "place": col("place") + row_number().over(in_block) - 1,
            "before": col("before") + exclusive_running_sum("tokens", in_block),
        }
    )


def _build_sections(
    numbered: DataFrame, template: ChatTemplate, history_turns: int, max_turns: int
) -> DataFrame:
    """The formatted ``turns`` in sections of ``max_turns``, each led by the history before it."""

    def formatted(turn: Column, place: Column, before: Column) -> Column:
        header = template.header(turn["role"])
        whole = concat(header, template.escape(turn["text"]), lit(template.turn_end))
        return struct(
            place.cast("long").alias("place"),
            before.cast("long").alias("before"),
            turn["tokens"].alias("tokens"),
            whole.alias("formatted"),
            (turn["role"] == "assistant").alias("is_target"),
        )

    own = formatted(struct("role", "text", "tokens"), col("place"), col("before"))
    system = when(isnotnull("system"), formatted(col("system"), lit(0), lit(0)))
    reached = expr(
        f"sequence(place div {max_turns}, (place + {history_turns}) div {max_turns})"
    )
    return (
        numbered.withColumn("section", explode(reached))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list(own)).alias("turns"),
            first("system").alias("system"),
        )
        .withColumn("system", system)
    )


def _window_spans(max_tokens: int, history_turns: int, max_turns: int) -> Column:
    """A section's windows, as indexes of their ``history``, ``first`` new and ``last`` turn."""
    turns = col("turns")

    def fits(start: Column, end: Column) -> Column:
        system = when(turns[start]["place"] > 0, col("system.tokens"))
        span = turns[end]["before"] + turns[end]["tokens"] - turns[start]["before"]
        return span + coalesce(system, lit(0)) <= max_tokens

    def opened_at(index: Column) -> Column:
        earlier = sequence(greatest(index - history_turns, lit(0)), index)
        history = array_min(F.filter(earlier, lambda start: fits(start, index)))
        return struct(
            coalesce(history, index).alias("history"),
            index.alias("first"),
            index.alias("last"),
        )

    def take(spans: Column, index: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        closed = F.slice(spans, 1, F.size(spans) - 1)
        return when(
            fits(current["history"], index),
            array_append(closed, current.withField("last", index)),
        ).otherwise(array_append(spans, opened_at(index)))

    new = F.filter(
        index_range(F.size(turns)),
        lambda index: turns[index]["place"] >= col("section") * max_turns,
    )
    return aggregate(
        new, array().cast("array<struct<history:int,first:int,last:int>>"), take
    )


def _loss_spans(template: ChatTemplate) -> Column:
    header = length(template.header(lit("assistant")))

    def step(state: Column, turn: Column) -> Column:
        size = length(turn["formatted"])
        span = struct(
            (state["at"] + header).alias("start"),
            (size - header - len(template.turn_end)).alias("length"),
        )
        is_learned = turn["is_target"] & (turn["place"] >= col("first_turn"))
        spans = when(is_learned, array_append(state["spans"], span)).otherwise(
            state["spans"]
        )
        return struct((state["at"] + size).alias("at"), spans.alias("spans"))

    none = array().cast("array<struct<start:int,length:int>>")
    return aggregate("turns", struct(lit(0).alias("at"), none.alias("spans")), step)[
        "spans"
    ]
