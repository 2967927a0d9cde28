"""Format conversations as training text with a loss mask, and parse that text, using only Spark expressions."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from chargesift.llm.corpus import text_or_empty
from chargesift.operators.ordered import with_running_totals
from chargesift.operators.skew import apply_with_skew_handling


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a block of consecutive turns with the same role.

    A block is rendered as ``<turn>role<text>first<more>second</turn>`` followed by a newline.

    Each marker is a name in angle brackets. A marker inside a role or text is escaped by inserting a
    backslash after its opening bracket, even if it already has backslashes there. As a result, content
    never contains an unescaped marker, escaping is reversible, and all other text is unchanged.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    more: str = "<more>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if len(set(markers)) < len(markers) or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "Markers must be different names in angle brackets, without backslashes."
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"<{self._before_marker_name()}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._before_marker_name()}", "<")

    def _before_marker_name(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(_escape_regex(marker[1:]) for marker in astuple(self))}))"


STANDARD_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    trained_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points, of each ``trained_role`` message.
    Conversations are split into chunks of ``part_turns`` turns, numbered from 0 in ``part``, so that a very long
    one is spread across many rows and tasks. Concatenating its parts in order gives the full transcript.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation, and rows with
    a null ``turn`` sort last. Ties on ``turn`` are broken by role and text, and duplicate rows are kept. Other
    columns are ignored, and empty input yields no rows.
    """
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    numbered_df = apply_with_skew_handling(
        turns.select(
            "conv_id",
            "turn",
            coalesce("role", lit("")).alias("role"),
            text_or_empty().alias("text"),
        ),
        ["conv_id"],
        lambda df: df.withColumn(
            "place",
            row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols)),
        ),
        lambda df: with_running_totals(df, ["conv_id"], sort_cols, {"place": lit(1)}),
    )
    return (
        numbered_df.groupBy(
            "conv_id", expr(f"(place - 1) DIV {part_turns}").alias("part")
        )
        .agg(sort_array(collect_list(struct("place", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            "part",
            _merge_adjacent_turns(col("turns"), template).alias("blocks"),
        )
        .select(
            "conv_id",
            "part",
            array_join(
                transform("blocks", lambda block: _render_block(block, template)), ""
            ).alias("text"),
            _compute_loss_spans(col("blocks"), template, trained_role).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = STANDARD_TEMPLATE) -> Column:
    """Parse formatted text into each turn's original ``role`` and ``text``, reversing merging and escaping."""

    def build_turn(role: Column, escaped_text: Column) -> Column:
        return struct(role.alias("role"), template.unescape(escaped_text).alias("text"))

    def parse_block(block: Column) -> Column:
        role = substring_index(
            substring_index(block, template.body, 1), template.begin, -1
        )
        texts = split(
            substring_index(block, template.body, -1), _escape_regex(template.more)
        )
        return zip_with(
            array_repeat(template.unescape(role), size(texts)), texts, build_turn
        )

    blocks = F.filter(
        split(text, _escape_regex(template.end + "\n")), lambda block: block != ""
    )
    return flatten(transform(blocks, parse_block))


def extract_loss_span_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = STANDARD_TEMPLATE
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: template.unescape(
            substring(text, span.start + 1, span.end - span.start)
        ),
    )


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _merge_adjacent_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive turns with the same role into blocks of escaped ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        role = template.escape(turn.role)
        texts = array(template.escape(turn.text))
        last_block = try_element_at(blocks, lit(-1))
        merged = struct(
            last_block.role.alias("role"),
            concat(last_block.texts, texts).alias("texts"),
        )
        return when(
            last_block.role == role,
            array_append(F.slice(blocks, 1, size(blocks) - 1), merged),
        ).otherwise(
            array_append(blocks, struct(role.alias("role"), texts.alias("texts")))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_block(block: Column, template: ChatTemplate) -> Column:
    body = array_join(block.texts, template.more)
    return concat(
        lit(template.begin),
        block.role,
        lit(template.body),
        body,
        lit(template.end + "\n"),
    )


def _compute_loss_spans(
    blocks: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Compute the span of each ``trained_role`` message. Offsets follow the layout of :func:`_render_block`."""

    def build_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_block(block_acc: Column, block: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            end = acc.offset + length(text)
            updated_spans = array_append(
                acc.spans, struct(acc.offset.alias("start"), end.alias("end"))
            )
            is_trained_role = block.role == template.escape(lit(trained_role))
            return build_state(
                end + len(template.more),
                when(is_trained_role, updated_spans).otherwise(acc.spans),
            )

        body_state = build_state(
            block_acc.offset + length(block.role) + len(template.begin + template.body),
            block_acc.spans,
        )
        end_adjustment = len(template.end) + 1 - len(template.more)
        return aggregate(
            block.texts,
            body_state,
            accumulate_text,
            lambda acc: build_state(acc.offset + end_adjustment, acc.spans),
        )

    initial_state = build_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(blocks, initial_state, accumulate_block, lambda acc: acc.spans)
