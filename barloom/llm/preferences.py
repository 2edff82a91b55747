"""Format preference pairs as a shared prompt and two completions with loss masks for preference training."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from barloom.llm.columns import column, let, with_struct_fields

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing``, ``separator``.

    Defaults to ChatML. The loss mask covers the text and ``closing`` of turns from the ``trained_roles``.
    Markers that appear inside a turn are replaced with ``stand_in``, which must not be part of any marker.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"
    stand_in: str = "�"

    def escape(self, turns: Column) -> Column:
        """Replace template markers in each role and text so they cannot end the turn or inject another."""

        def replace_markers(content: Column, markers: Iterable[str]) -> Column:
            literals = map(lit, filter(None, markers))
            return reduce(
                lambda acc, marker: replace(acc, marker, lit(self.stand_in)),
                literals,
                content,
            )

        def escape_turn(turn: Column) -> Column:
            role = replace_markers(
                turn["role"], (self.opening, self.closing, self.after_role)
            )
            return struct(
                role.alias("role"),
                replace_markers(turn["text"], (self.opening, self.closing)).alias(
                    "text"
                ),
            )

        return transform(turns, escape_turn)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return concat_ws("", transform(turns, self._written))

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for :meth:`render` as ``[start, end)`` spans of zero-based code point offsets."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - length(turn["text"]) - len(self.closing)
            return when(
                self.is_trained(turn), struct(start.alias("start"), end.alias("end"))
            )

        lengths = transform(turns, lambda turn: length(self._written(turn)))
        return F.filter(
            zip_with(turns, _prefix_sums(lengths), build_span),
            lambda span: span.isNotNull(),
        )

    def is_trained(self, turn: Column) -> Column:
        """Return whether the turn's role is one of the ``trained_roles``."""
        return turn["role"].isin(list(self.trained_roles))

    def _written(self, turn: Column) -> Column:
        parts = (
            self.opening,
            turn["role"],
            self.after_role,
            turn["text"],
            self.closing + self.separator,
        )
        return concat(*map(lit, parts))


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows with ``chosen`` and ``rejected`` conversations, each an array of ``role`` and ``text`` structs.

    Their longest common prefix, of length ``shared_turns``, is rendered once as ``prompt``. The remaining
    turns replace ``chosen`` and ``rejected``, with loss masks in ``chosen_mask`` and ``rejected_mask`` (see
    :meth:`ChatTemplate.mask`). ``status`` is the first matching value:

    - ``identical``: both completions are empty;
    - ``no_answer``: a completion has no turn to train on, for example when one side is missing;
    - ``escaped``: a role or text contained a template marker, which was replaced;
    - ``ok``.

    NULL conversations and texts are treated as empty, and a NULL role becomes the template's ``unknown_role``.
    Each input row produces one output row regardless of its length, without a shuffle, so duplicates are
    preserved and empty input returns no rows. The cost is O(n log n) for n turns.
    """

    def format_pair(prefix_length: Column) -> Column:
        suffixes = [F.slice(side, prefix_length + 1, size(side)) for side in SIDES]
        has_answer = [exists(suffix, template.is_trained) for suffix in suffixes]
        is_marker_free = [template.escape(col(side)) == col(side) for side in SIDES]
        status = (
            when(size("chosen") + size("rejected") == 2 * prefix_length, "identical")
            .when(~(has_answer[0] & has_answer[1]), "no_answer")
            .when(~(is_marker_free[0] & is_marker_free[1]), "escaped")
            .otherwise("ok")
        )
        completions = dict(zip(SIDES, map(template.escape, suffixes)))
        return struct(
            status.alias("status"),
            prefix_length.cast("long").alias("shared_turns"),
            template.render(template.escape(F.slice("chosen", 1, prefix_length))).alias(
                "prompt"
            ),
            *(
                template.render(turns).alias(side)
                for side, turns in completions.items()
            ),
            *(
                let(turns, template.mask).alias(f"{side}_mask")
                for side, turns in completions.items()
            ),
        )

    def normalise_conversation(side: str) -> Column:
        turns = coalesce(col(side), F.array())
        return transform(
            turns,
            lambda turn: struct(
                *_normalise_turn_columns(turn["role"], turn["text"], template)
            ),
        ).alias(side)

    turns_match = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    common_prefix_length = (
        array_position(array_append(turns_match, False), False).cast("int") - 1
    )
    return with_struct_fields(
        with_struct_fields(pairs, struct(*map(normalise_conversation, SIDES))),
        let(common_prefix_length, format_pair),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    pair_id: str = "conv_id",
) -> DataFrame:
    """Apply :func:`collect_conversations` and :func:`format_pairs` to two turn tables, one row per ``pair_id``."""
    pairs = format_pairs(
        collect_conversations(
            {"chosen": chosen, "rejected": rejected}, template, pair_id=pair_id
        ),
        template,
    )
    return pairs.select(
        column(pair_id),
        "status",
        "shared_turns",
        "prompt",
        *SIDES,
        "chosen_mask",
        "rejected_mask",
    )


def collect_conversations(
    tables: dict[str, DataFrame],
    template: ChatTemplate = ChatTemplate(),
    *,
    pair_id: str = "conv_id",
) -> DataFrame:
    """Group named turn tables into one row per ``pair_id``, with one conversation column per table.

    Each table needs ``pair_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are sorted
    by number, with ties broken by role and text. A NULL turn number is treated as 0, and NULL ids form their
    own group. Rows are deduplicated before the only shuffle, so a task holds no more data per id than it outputs.
    """

    def tag_turns(side_index: int, turns: DataFrame) -> DataFrame:
        turn_number = coalesce(col("turn").cast("long"), lit(0)).alias("number")
        turn = struct(
            turn_number,
            struct(*_normalise_turn_columns(col("role"), col("text"), template)).alias(
                "content"
            ),
        )
        return turns.select(
            column(pair_id).alias("pair"),
            lit(side_index).alias("side"),
            turn.alias("turn"),
        )

    agg_exprs = (
        f"sort_array(collect_set(turn) FILTER (WHERE side = {side_index})).content"
        for side_index in range(len(tables))
    )
    all_turns = reduce(
        DataFrame.union, map(tag_turns, range(len(tables)), tables.values())
    )
    return all_turns.groupBy("pair").agg(*map(expr, agg_exprs)).toDF(pair_id, *tables)


def _normalise_turn_columns(
    role: Column, text: Column, template: ChatTemplate
) -> list[Column]:
    fields = {"role": (role, template.unknown_role), "text": (text, "")}
    return [
        make_valid_utf8(coalesce(value.cast("string"), lit(default))).alias(name)
        for name, (value, default) in fields.items()
    ]


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan (1986). Appending to an array would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)
