"""Chat conversations as training text with a loss mask, in built-in functions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from ledgerwatch.llm.chat_parts import (
    ATTACHMENT_TYPES,
    ChatTemplate,
    TokenCosts,
    text_to_parts,
)
from ledgerwatch.llm.expressions import let, make_struct, total
from ledgerwatch.llm.words import null_to_empty
from ledgerwatch.operators.running import with_running_totals

TRAINED_ROLE = "assistant"


def format_chats(
    turns: DataFrame,
    parts: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    *,
    segment_chars: int = 1 << 16,
) -> DataFrame:
    """Write out conversations, with a placeholder in the place of each attachment.

    A conversation is usually one row. A longer one continues in further segments, each of the
    whole turns that start within `segment_chars`, so no row or task ever holds more than that
    and one turn. Its text is that of its segments in order.

    Every input row is a turn, repeated rows too. Turns go by `turn`, null last, and then by role
    and content. A null role, text or list of parts counts as empty, and rows without a `conv_id`
    form one conversation. An empty table gives an empty result.

    Args:
        turns: `conv_id`, `turn` and `role`; other columns are read only through `parts`.
        parts: Each turn's content, of `PARTS_TYPE`. By default it is the column `text`.

    Returns:
        `conv_id`, `segment`, `n_turns`, `formatted`, `n_tokens` (with attachments expanded),
        `loss_spans` (the `start` and `length` of each text of the assistant) and `attachments`
        (the `start`, `type`, `uri` and `tokens` of each placeholder, in order). Positions count
        the code points of `formatted` from 0.
    """
    role = null_to_empty("role")
    content = text_to_parts("text") if parts is None else coalesce(parts, array())
    pieces = _pieces(role, content, template, costs)
    flat = turns.select(
        "conv_id",
        isnull("turn").alias("unplaced"),
        "turn",
        role.alias("role"),
        pieces.alias("pieces"),
        # The last tie-break changes no result. It lets even a run of equal turns be cut up.
        monotonically_increasing_id().alias("tie"),
    )
    placed = with_running_totals(
        flat.withColumn("chars", _total_chars(col("pieces"))),
        ["conv_id"],
        ["unplaced", "turn", "role", "pieces", "tie"],
        sums={"end": col("chars")},
    )
    segments = placed.groupBy(
        "conv_id", expr(f"(end - chars) div {segment_chars} AS segment")
    )
    segments = segments.agg(
        count("*").alias("n_turns"),
        expr("flatten(sort_array(collect_list(struct(end, pieces))).pieces) AS pieces"),
    )

    located = zip_with(
        "pieces", _starts(col("pieces")), lambda p, at: p.withField("start", at)
    )
    trained = F.filter("pieces", lambda piece: piece.is_trained)
    attached = F.filter("pieces", lambda piece: piece.type.isNotNull())
    return segments.withColumn(
        "pieces", F.filter(located, lambda p: p.isNotNull())
    ).select(
        "conv_id",
        "segment",
        "n_turns",
        array_join("pieces.text", "").alias("formatted"),
        total(col("pieces.tokens")).alias("n_tokens"),
        transform(trained, _span_struct).alias("loss_spans"),
        transform(attached, _attachment_ref_struct).alias("attachments"),
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The `role` and `text` of each turn of a formatted text, unescaped."""

    def parse(turn: Column) -> Column:
        halves = split(
            replace(turn, lit(template.turn_start)), re.escape(template.role_end)
        )
        return let(
            halves,
            lambda h: make_struct(
                role=template.unescape(h[0]), text=template.unescape(h[1])
            ),
        )

    turns = split(formatted, re.escape(template.turn_end))
    return transform(F.filter(turns, lambda turn: turn != ""), parse)


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""

    def text_of(span: Column) -> Column:
        return template.unescape(substring(formatted, span.start + 1, span.length))

    return array_join(transform(loss_spans, text_of), "")


def _pieces(
    role: Column, parts: Column, template: ChatTemplate, costs: TokenCosts
) -> Column:
    """A turn as the pieces of text that it is written in: its header, its parts and its end."""

    def visited(part: Column) -> Column:
        attachment = when(part["type"].isin(*ATTACHMENT_TYPES), part["type"])
        return make_struct(
            text=template.visit(part),
            tokens=costs.visit(part),
            is_trained=(role == TRAINED_ROLE) & attachment.isNull(),
            type=attachment,
            uri=part["uri"],
        )

    def marker(text: Column, tokens: int) -> Column:
        nothing = lit(None).cast("string")
        fields = {"is_trained": lit(False), "type": nothing, "uri": nothing}
        return array(
            make_struct(text=text, tokens=lit(tokens).cast("bigint"), **fields)
        )

    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    end = marker(lit(template.turn_end), tokens=1)
    return concat(marker(header, tokens=3), transform(parts, visited), end)


def _total_chars(pieces: Column) -> Column:
    return total(transform(pieces, lambda piece: length(piece.text)))


def _starts(pieces: Column) -> Column:
    """Where each piece starts, and where the last one ends."""

    def add(starts: Column, piece: Column) -> Column:
        return array_append(starts, element_at(starts, -1) + length(piece.text))

    return aggregate(pieces, array(lit(0)), add)


def _span_struct(piece: Column) -> Column:
    return make_struct(start=piece.start, length=length(piece.text))


def _attachment_ref_struct(piece: Column) -> Column:
    return make_struct(
        start=piece.start, type=piece.type, uri=piece.uri, tokens=piece.tokens
    )
