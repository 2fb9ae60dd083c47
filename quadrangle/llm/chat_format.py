"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is formatted as ``<s>[ROLE]text</s>``, with ``INST`` as the user's role tag. Delimiter characters in the text
are escaped, so content cannot be mistaken for a delimiter and all turns can be parsed back.

Windows are assigned using prefix sums rather than a sequential scan: the cumulative token count is bucketed into steps
of a fixed stride, and each turn belongs to the step in which it ends. The stride is the token budget minus the system
turn and the history allowance. Only built-in Spark functions are used.

Text is shuffled once to partition it by section, and each section's windows are assembled within its partition. A
conversation within the size limit is a single section. For larger ones, prefix sums are computed in slices and each
step becomes its own section.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from quadrangle.llm.corpus import null_to_empty, stage
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import union_all
from quadrangle.operators.sliced import SlicedWindow, sum_before

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_TURN_START, _TURN_END = "<s>", "</s>"
_TURN_PATTERN = r"<s>\[([^\]]*)\]([^<]*)</s>"
_ROLE_TAGS = {SYSTEM: "SYS", USER: "INST", ASSISTANT: "/INST"}
_CUSTOM_ROLE_PREFIX = "ROLE "
# Order matters: the ampersand must be escaped first and unescaped last.
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;", "]": "&rsqb;"}
_SECTION_KEYS = ["conv_id", "section"]
_WINDOW_KEYS = [*_SECTION_KEYS, "span"]
_TURN_ORDER = ["unnumbered", "turn", "role"]
_ROW_BYTES = 64


def escape(text: Column) -> Column:
    """Escape characters that could be parsed as the start or end of a delimiter."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(_ESCAPES[char])), _ESCAPES, text
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return reduce(
        lambda acc, char: replace(acc, lit(_ESCAPES[char]), lit(char)),
        reversed(_ESCAPES),
        text,
    )


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count: one per run of up to four alphanumerics, and one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def _format_turn_prefix(role: Column) -> Column:
    known_tags = (when(role == name, tag) for name, tag in _ROLE_TAGS.items())
    tag = coalesce(*known_tags, concat(lit(_CUSTOM_ROLE_PREFIX), escape(role)))
    return concat(lit(f"{_TURN_START}["), tag, lit("]"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(tag: Column, text: Column) -> Column:
        known_roles = (
            when(tag == role_tag, name) for name, role_tag in _ROLE_TAGS.items()
        )
        role = coalesce(
            *known_roles, unescape(substr(tag, lit(len(_CUSTOM_ROLE_PREFIX) + 1)))
        )
        return struct(role.alias("role"), unescape(text).alias("text"))

    return zip_with(
        *(regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)),
        parse_turn,
    )


def _format_turn() -> Column:
    return concat(_format_turn_prefix(col("role")), escape(col("text")), lit(_TURN_END))


def _is_system() -> Column:
    return (col("position") == 0) & (col("role") == SYSTEM)


@dataclass(frozen=True)
class _TokenBudget:
    """Token and history limits for a training window."""

    max_tokens: int
    history_tokens: int
    history_turns: int

    def span(self) -> Column:
        """Compute the key of the window in which a turn is new, from ``tokens``, ``before`` and ``system_tokens``."""
        start = col("before")
        capacity = self.max_tokens - zeroifnull("system_tokens")
        stride = greatest(capacity - self.history_tokens, lit(1))
        # The first window reserves no tokens for history, so its step covers the full budget.
        overflow_tokens = greatest(start + col("tokens") - self.max_tokens, lit(0))
        step = when(_is_system(), 0).otherwise(ceil(overflow_tokens / stride))
        # Give a turn its own window if it starts so early that the step's remaining turns might not fit after it.
        is_standalone = ~_is_system() & (
            start < self.max_tokens + step * stride - capacity
        )
        return struct(step.alias("step"), is_standalone.alias("stands_alone"))


def _split_into_sections(turns: DataFrame, budget: _TokenBudget) -> DataFrame:
    """Build one ``section`` per step, with its context turns, and add ``position`` and the prefix sum ``before``."""
    # Slice boundaries come from a sample collected to the driver, so use only a short text prefix as the tie-breaker.
    slice_order = [*_TURN_ORDER, "lead"]
    sliced = SlicedWindow(["conv_id"], slice_order).cut(
        turns.withColumn("lead", left("text", lit(32)))
    )
    with_offsets = SlicedWindow(["conv_id"], [*slice_order, "text"]).scan(
        sliced, position=sum_before(lit(1)), before=sum_before(col("tokens"))
    )
    with_offsets = stage(with_offsets.select(*turns.columns, "position", "before"))

    system_turns = with_offsets.filter(_is_system()).select(
        "conv_id", col("tokens").alias("system_tokens")
    )
    steps = lookup(with_offsets, system_turns, ["conv_id"], null_safe=True).withColumn(
        "section", budget.span()["step"]
    )
    positions = sequence(
        F.min("position") - budget.history_turns, F.max("position") + 1
    )
    keys = steps.groupBy(*_SECTION_KEYS).agg(
        explode(array_union(array(lit(0)), positions)).alias("position")
    )
    return lookup(keys, with_offsets, ["conv_id", "position"], "inner", null_safe=True)


def _assign_sections(
    turns: DataFrame, budget: _TokenBudget, section_bytes: int
) -> DataFrame:
    """Split conversations larger than ``section_bytes`` into sections. ``section`` is null for all others."""
    size = F.sum(octet_length("text") + octet_length("role") + _ROW_BYTES).alias("size")
    large_ids = stage(
        turns.groupBy("conv_id")
        .agg(size)
        .filter(col("size") > section_bytes)
        .drop("size")
    )
    small, large = (
        lookup(turns, large_ids, ["conv_id"], how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    return union_all([small, _split_into_sections(large, budget)])


def _assign_turns_to_windows(sections: DataFrame, budget: _TokenBudget) -> DataFrame:
    """Explode each turn into one row per ``span`` that includes it as a new turn, system turn or candidate history."""
    spec = Window.partitionBy(*_SECTION_KEYS).orderBy(*_TURN_ORDER, "text")
    preceding, cumulative = (
        spec.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    position_columns = {
        "position": coalesce("position", count("*").over(preceding)),
        "before": coalesce("before", F.sum("tokens").over(preceding), lit(0)),
        "is_last": lead("tokens").over(spec).isNull(),
    }
    system_tokens = first(when(_is_system(), col("tokens"))).over(cumulative)
    turns = sections.withColumns(position_columns).withColumn(
        "system_tokens", system_tokens
    )
    turn = struct(
        "position",
        "before",
        "tokens",
        "is_last",
        "role",
        _format_turn().alias("written"),
    )
    turns = turns.withColumn("own", budget.span())

    def build_member(span: Column, turn: Column, is_new: Column) -> Column:
        return struct(span.alias("span"), turn.alias("member"), is_new.alias("is_new"))

    primary_span = col("own")
    next_spans = (
        when(~_is_system(), lead(primary_span, i + 1).over(spec))
        for i in range(budget.history_turns)
    )
    system = when(
        primary_span != lag(primary_span).over(spec),
        first(when(_is_system(), turn)).over(cumulative),
    )
    turns = turns.withColumns(
        {
            "spans": array_distinct(array(primary_span, *next_spans)),
            "system": system,
            "said": turn,
        }
    )
    members = transform(
        "spans", lambda span: build_member(span, col("said"), span == primary_span)
    )
    members = array_append(
        members, build_member(primary_span, col("system"), lit(False))
    )
    in_section = col("span.step") == coalesce("section", "span.step")
    rows = turns.select(*_SECTION_KEYS, "system_tokens", inline(members)).filter(
        in_section & isnotnull("member")
    )
    return rows.select(*_WINDOW_KEYS, "system_tokens", "is_new", "member.*")


def _assemble_windows(members: DataFrame, budget: _TokenBudget) -> DataFrame:
    """Concatenate the turns that fit each window and compute the loss spans of new assistant turns."""
    spec = Window.partitionBy(*_WINDOW_KEYS).orderBy("position")
    is_new = col("is_new")
    start = col("before")
    preceding, unbounded = (
        spec.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    min_start = greatest(
        F.max(start + col("tokens")).over(unbounded)
        + zeroifnull("system_tokens")
        - budget.max_tokens,
        F.min(when(is_new, start)).over(unbounded) - budget.history_tokens,
    )
    members = members.withColumn(
        "fits", is_new | _is_system() | (start >= min_start)
    ).filter("fits")

    prefix_length = length(_format_turn_prefix(col("role")))
    loss_span = struct(
        (zeroifnull(F.sum(length("written")).over(preceding)) + prefix_length)
        .cast("int")
        .alias("start"),
        (length("written") - prefix_length - len(_TURN_END)).alias("length"),
    )
    members = members.withColumn(
        "target", when(is_new & (col("role") == ASSISTANT), loss_span)
    )
    windows = members.groupBy(*_WINDOW_KEYS).agg(
        F.min(when(is_new, col("position"))).alias("first_turn"),
        array_join(
            sort_array(collect_list(struct("position", "written")))["written"], ""
        ).alias("text"),
        sort_array(collect_list("target")).alias("loss_spans"),
        count_if(~is_new).alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        (F.sum("tokens") > budget.max_tokens).alias("over_budget"),
        bool_or("is_last").alias("is_last"),
    )
    return windows.drop("section", "span")


def build_chat_windows(
    turns: DataFrame,
    *,
    max_tokens: int = 4096,
    history_tokens: int = 1024,
    history_turns: int = 2,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_bytes: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns within ``max_tokens``.

    Each turn is new in exactly one window. ``first_turn`` is the 0-based position of a window's first new turn. It is
    preceded by ``n_repeated`` context turns: the system turn, if the conversation starts with one, and up to
    ``history_turns`` previous turns that fit within ``history_tokens`` and the overall budget. ``loss_spans`` holds
    the 0-based ``start`` and the ``length``, in code points, of each new assistant text; repeated texts are masked.
    Turns are never truncated: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. ``is_last`` flags a conversation's final window. Conversations larger than ``section_bytes`` are
    split across tasks, which affects performance but not the output.

    Null texts and roles are treated as empty strings, and custom roles are preserved. Null turn numbers sort last,
    with ties broken by role and then text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form a single conversation. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_tokens < max_tokens or history_turns < 0:
        raise ValueError(
            "history_tokens must be from 0 to below max_tokens, and history_turns at least 0"
        )
    budget = _TokenBudget(max_tokens, history_tokens, history_turns)
    cleaned = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    token_count = greatest(count_tokens(_format_turn()), lit(1)).cast("long")
    with_tokens = cleaned.withColumns(
        {"unnumbered": col("turn").isNull(), "tokens": token_count}
    )
    return _assemble_windows(
        _assign_turns_to_windows(
            _assign_sections(with_tokens, budget, section_bytes), budget
        ),
        budget,
    )
