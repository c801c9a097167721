"""Flatten conversations with text, images, audio and documents into training text using built-in Spark functions.

A turn's content is an array of `PART_SCHEMA` structs, which a visitor processes in order. Text is escaped and
appended. Each attachment becomes a placeholder plus a metadata record with its URI and the number of tokens the model
will expand it to.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweir.llm.columns import evaluate_once, text_or_empty

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_SEGMENT = 1024

_SPANS_SCHEMA = "array<struct<start: int, length: int>>"
_ATTACHMENTS_SCHEMA = (
    "array<struct<start: int, type: string, uri: string, tokens: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `role_start`, the role, `content_start`, the content and `turn_end`.

    These delimiters, the placeholders and the `reserved` strings are control strings. Inside a role or text, they are
    escaped by inserting a backslash after the first character, even if backslashes are already there. All other text
    is unchanged.
    """

    role_start: str = "<|role|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    other_attachment: str = "<|attachment|>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            prefix_matches = [
                other for other in self.controls if other.startswith(control)
            ]
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or len(prefix_matches) > 1
            ):
                raise ValueError(
                    f"{control!r} could be confused with another control string or with an escaped one"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = self.image, self.audio, self.document, self.other_attachment
        return (
            self.role_start,
            self.content_start,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener() + r"\\", "$1")

    def _opener(self) -> str:
        """Return a regex matching the first character of a control string, however many backslashes follow it."""
        patterns = (
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self.controls
        )
        return f"({'|'.join(patterns)})"


@dataclass(frozen=True)
class TokenRates:
    """Rates for converting attachment sizes to token counts. Null, non-positive or out-of-range sizes use defaults."""

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1

    def image(self, part: Column) -> Column:
        width, height = (
            _size_or_default(part[dim], self.default_pixels)
            for dim in ("width", "height")
        )
        return F.ceil(width / self.patch_pixels) * F.ceil(height / self.patch_pixels)

    def audio(self, part: Column) -> Column:
        return F.ceil(
            _size_or_default(part["seconds"], self.default_seconds)
            * self.audio_tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return (
            _size_or_default(part["pages"], self.default_pages).cast("long")
            * self.tokens_per_page
        )


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a content array with a single text part."""
    return F.array(
        F.from_json(F.lit('{"type": "text"}'), PART_SCHEMA).withField(
            "text", text.cast("string")
        )
    )


def turn_to_segment(turn: Column, segment_turns: int = TURNS_PER_SEGMENT) -> Column:
    """Return the `segment` that `format_conversations` assigns to a turn number."""
    return F.call_function("div", turn.cast("long"), F.lit(segment_turns)).alias(
        "segment"
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    rates: TokenRates = TokenRates(),
    trained_role: str = "assistant",
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` as training text. Ignores other columns and shuffles once.

    To bound row and task size for long conversations, turn numbers are bucketed into ranges of `segment_turns`, with
    one output row per range. Concatenating a conversation's segments in order gives its full text. The output columns
    are `conv_id`, `segment`, `n_turns`, `formatted`, `loss_spans`, `attachments` and `attachment_tokens`. Loss spans
    cover the text of `trained_role`, excluding delimiters and placeholders. Each `start` is a zero-based code point
    offset into `formatted`.

    A null role, text, part or content is treated as empty, and a part with no type as text. A part with an unknown
    type becomes a one-token attachment. Texts are never truncated. Rows with a null `conv_id` form one conversation,
    and rows with a null `turn` form a null segment, which sorts first. Duplicate rows are preserved, and rows with the
    same turn number are ordered by formatted text. Empty input yields empty output.
    """
    turn = F.col("turn").cast("long")
    role = text_or_empty("role")
    flat_turn = _ContentFlattener(template, rates, role == trained_role).turn(
        role, F.col("parts")
    )
    flattened_df = turns_df.select(
        "conv_id",
        turn_to_segment(turn, segment_turns),
        turn.alias("turn"),
        F.inline(F.array(flat_turn)),
    )

    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "text", "attachments"
    )
    offset = F.sum(F.length("text")).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length("text")
    with_offsets_df = flattened_df.withColumn("offset", offset.cast("int"))

    def collect_with_offsets(column: str) -> Column:
        shifted = F.transform(
            column,
            lambda entry: entry.withField("start", entry["start"] + F.col("offset")),
        )
        return F.sort_array(F.flatten(F.collect_list(shifted))).alias(column)

    segments_df = with_offsets_df.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("offset", "text")))["text"], ""
        ).alias("formatted"),
        collect_with_offsets("loss_spans"),
        collect_with_offsets("attachments"),
    )
    total_tokens = F.aggregate(
        "attachments.tokens", F.lit(0).cast("long"), lambda acc, tokens: acc + tokens
    )
    return segments_df.withColumn("attachment_tokens", total_tokens)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's unescaped `role` and `text`. Attachments remain as placeholders."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            F.substring_index(turn, template.content_start, side) for side in (1, -1)
        )
        text = F.substring_index(content, template.turn_end, 1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{template.role_start}\E"), ""),
        parse_turn,
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(code_points: Column, span: Column) -> Column:
        # Prepend a byte order mark so that decoding does not strip one at the start of the text.
        span_bytes = F.concat(
            F.lit(BOM_UTF32_BE),
            code_points.substr(4 * span["start"] + 1, 4 * span["length"]),
        )
        return template.unescape(F.decode(span_bytes, "UTF-32"))

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding characters.
    span_texts = evaluate_once(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
    return F.array_join(span_texts, "")


@dataclass(frozen=True)
class _ContentFlattener:
    """Visitor that flattens a turn's parts, accumulating `text`, `loss_spans`, `attachments` and `pending` raw text.

    Adjacent text parts are buffered and escaped together, because a control string could span their boundary.
    """

    template: ChatTemplate
    rates: TokenRates
    is_trained: Column

    def turn(self, role: Column, parts: Column) -> Column:
        template = self.template
        header = F.concat(
            F.lit(template.role_start),
            template.escape(role),
            F.lit(template.content_start),
        )
        initial_state = _build_state(header, F.array(), F.array(), F.lit(""))
        return F.aggregate(
            F.coalesce(parts, F.array()), initial_state, self.visit, self.finish
        )

    def visit(self, state: Column, part: Column) -> Column:
        part_type = F.coalesce(part["type"], F.lit("text"))
        template = self.template
        rates = self.rates
        return (
            F.when(part_type == "text", self.visit_text(state, part))
            .when(
                part_type == "image",
                self.visit_attachment(state, part, template.image, rates.image(part)),
            )
            .when(
                part_type == "audio",
                self.visit_attachment(state, part, template.audio, rates.audio(part)),
            )
            .when(
                part_type == "document",
                self.visit_attachment(
                    state, part, template.document, rates.document(part)
                ),
            )
            .otherwise(
                self.visit_attachment(state, part, template.other_attachment, F.lit(1))
            )
        )

    def visit_text(self, state: Column, part: Column) -> Column:
        pending = F.concat_ws("", state["pending"], F.make_valid_utf8(part["text"]))
        return _build_state(
            state["text"], state["loss_spans"], state["attachments"], pending
        )

    def visit_attachment(
        self, state: Column, part: Column, placeholder: str, token_count: Column
    ) -> Column:
        text, spans = self._flushed(state)
        record = F.struct(F.length(text), part["type"], part["uri"], token_count)
        attachments = F.concat(
            state["attachments"], F.array(record).cast(_ATTACHMENTS_SCHEMA)
        )
        return _build_state(
            F.concat(text, F.lit(placeholder)), spans, attachments, F.lit("")
        )

    def finish(self, state: Column) -> Column:
        text, spans = self._flushed(state)
        turn_text = F.concat(text, F.lit(self.template.turn_end))
        return F.struct(
            turn_text.alias("text"),
            spans.alias("loss_spans"),
            state["attachments"].alias("attachments"),
        )

    def _flushed(self, state: Column) -> tuple[Column, Column]:
        """Return the text and loss spans after flushing the pending text."""
        escaped = self.template.escape(state["pending"])
        span = F.array(F.struct(F.length(state["text"]), F.length(escaped))).cast(
            _SPANS_SCHEMA
        )
        spans = F.when(
            self.is_trained & (state["pending"] != ""),
            F.concat(state["loss_spans"], span),
        )
        return F.concat(state["text"], escaped), spans.otherwise(state["loss_spans"])


def _build_state(
    text: Column, loss_spans: Column, attachments: Column, pending: Column
) -> Column:
    fields = f"text: string, loss_spans: {_SPANS_SCHEMA}, attachments: {_ATTACHMENTS_SCHEMA}, pending: string"
    return F.struct(text, loss_spans, attachments, pending).cast(f"struct<{fields}>")


def _size_or_default(size: Column, default: float) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(default)
