"""Render conversations as training text that is verified to parse back into the same turns, in pure Spark SQL.

The grammar is::

    conversation = BEGIN turn*
    turn         = OPEN(role) text CLOSE(role) | OPEN url-encoded-role "\\n" text CLOSE

The parser treats every occurrence of a control string as a marker. Each turn is rendered, parsed and compared with
its source, with progressively stricter escaping until it round-trips. Most texts therefore need no escaping.
Escaping inserts a backslash after a control string's first character: ``</s>`` becomes ``<\\/s>``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekin.llm.expressions import let, null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    Attributes:
        begin: The marker that starts a conversation.
        roles: The opening and closing markers for each role with dedicated markers.
        other_roles: Fallback markers for all other roles. The role name is written on the first line of the turn.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_roles: tuple[str, str]

    def __post_init__(self):
        controls = self.controls
        marker_pairs = [*self.roles.values(), self.other_roles]
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        # Otherwise the end of a text and the following marker could combine into a spurious marker.
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "A character that starts a control string may occur nowhere else in one"
            )
        if any(
            other != control and other.startswith(control)
            for control in controls
            for other in controls
        ):
            raise ValueError("No control string may start with another one")
        if len(set(marker_pairs)) < len(marker_pairs):
            raise ValueError("Every role needs its own pair of markers")

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other_roles,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_roles=("[ROLE]", "[/ROLE]"),
)
CHATML = ChatTemplate(
    begin="<|startoftext|>", roles={}, other_roles=("<|im_start|>", "<|im_end|>")
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, formatted, loss_spans, round_trips)``.

    ``loss_spans`` lists the ``start`` and ``length``, in UTF-8 bytes, of the texts of ``loss_roles``, excluding their
    markers. ``round_trips`` indicates whether the full ``formatted`` string parses back into its source turns.

    Rows are not deduplicated. Turns are ordered by ``turn``, nulls last, with ties broken by role and content. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.

    Args:
        turns_per_part: Splits conversations into parts at every multiple of this turn number, so that very long ones
            are distributed across rows and tasks. If unset, ``part`` is 0 and each conversation must fit in a single
            string. Escaping always happens before turns are aggregated.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    message = _turn_struct(
        *(F.make_valid_utf8(null_to_empty(name)) for name in ("role", "text"))
    )
    messages_df = turns.select(
        "conv_id", part.alias("part"), "turn", message.alias("said")
    )
    rendered_turn = _render_turn(F.col("said"), template).alias("piece")
    checksum = F.xxhash64("said").alias("checksum")
    rendered_df = messages_df.select(
        "conv_id", "part", "turn", "said.role", rendered_turn, checksum
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "piece"
    )
    size, (prefix_size, suffix_size) = F.octet_length("piece"), map(
        F.octet_length, _role_markers(F.col("role"), template)
    )
    start = (
        F.sum(size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - size
        + len(template.begin.encode())
    )
    span = (start + prefix_size).cast("int").alias("start"), (
        size - prefix_size - suffix_size
    ).alias("length")
    with_offsets_df = rendered_df.select(
        "conv_id", "part", F.struct(*span, "role", "checksum", "piece").alias("turn")
    )
    grouped_df = with_offsets_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    loss_turns = F.filter("turns", lambda turn: turn["role"].isin(*loss_roles))
    spans = F.transform(
        loss_turns,
        lambda turn: F.struct(
            turn["start"].alias("start"), turn["length"].alias("length")
        ),
    )
    parsed_checksums = F.transform(
        parse_conversation("formatted", template), lambda turn: F.xxhash64(turn)
    )
    formatted_df = grouped_df.withColumn(
        "formatted", F.concat(F.lit(template.begin), F.array_join("turns.piece", ""))
    )
    return formatted_df.select(
        "conv_id",
        "part",
        "formatted",
        spans.alias("loss_spans"),
        parsed_checksums.eqNullSafe(F.col("turns.checksum")).alias("round_trips"),
    )


def parse_conversation(
    formatted: Column | str, template: ChatTemplate = INSTRUCT
) -> Column:
    """Parse a formatted conversation into unescaped ``(role, text)`` turns, or null if it is malformed."""
    control_pattern = _regex_alternation(template.controls)

    def parse_tokens(tokens: Column) -> Column:
        markers = tokens["markers"]
        segments = tokens["gaps"]

        def parse_turn(index: Column) -> Column:
            def is_enclosed_by(pair: tuple[str, str]) -> Column:
                return (F.get(markers, index) == pair[0]) & (
                    F.get(markers, index + 1) == pair[1]
                )

            body = F.get(segments, index + 1)
            name, text = (F.get(F.split(body, "\n", 2), line) for line in (0, 1))
            turn = F.when(
                is_enclosed_by(template.other_roles),
                _turn_struct(F.try_url_decode(name), unescape(text, template)),
            )
            for role, pair in template.roles.items():
                turn = turn.when(
                    is_enclosed_by(pair),
                    _turn_struct(F.lit(role), unescape(body, template)),
                )
            return F.when(F.get(segments, index + 2) == "", turn)

        def null_if_incomplete(turns: Column) -> Column:
            return F.when(
                F.forall(
                    turns,
                    lambda turn: turn["role"].isNotNull() & turn["text"].isNotNull(),
                ),
                turns,
            )

        has_valid_start = (
            (F.get(segments, 0) == "")
            & (F.get(markers, 0) == template.begin)
            & (F.get(segments, 1) == "")
        )
        opening_indices = F.filter(
            F.sequence(F.lit(0), F.size(markers) - 1), lambda index: index % 2 == 1
        )
        return F.when(
            has_valid_start,
            let(F.transform(opening_indices, parse_turn), null_if_incomplete),
        )

    markers = F.regexp_extract_all(formatted, F.lit(control_pattern), 0)
    segments = F.split(formatted, control_pattern)
    return let(F.struct(markers.alias("markers"), segments.alias("gaps")), parse_tokens)


def loss_text(
    formatted: str, loss_spans: str, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def concat_spans(utf8_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substring(utf8_bytes, span["start"] + 1, span["length"]).cast(
                    "string"
                ),
                template,
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return let(F.col(formatted).cast("binary"), concat_spans)


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Remove one backslash from each escaped control string."""
    first, rest = _control_patterns(template)
    return F.regexp_replace(text, rf"({first})\\(?=\\*+(?:{rest}))", "$1")


def _render_turn(message: Column, template: ChatTemplate) -> Column:
    """Render a turn with the lowest escaping level that round-trips. The highest level always does."""
    first, rest = _control_patterns(template)
    text, (prefix, suffix) = message["text"], _role_markers(message["role"], template)
    # Escaping levels: nothing, then control strings, then also text that already looks like an escaped control string.
    escape_patterns = F.array(
        F.lit(None),
        F.lit(rf"({first})(?={rest})"),
        F.lit(rf"({first})(?=\\*+(?:{rest}))"),
    )

    def keep_if_round_trips(rendered: Column) -> Column:
        return F.when(
            parse_conversation(F.concat(F.lit(template.begin), rendered), template)
            == F.array(message),
            rendered,
        )

    def try_escape(acc: Column, pattern: Column) -> Column:
        escaped = F.coalesce(F.regexp_replace(text, pattern, r"$1\\"), text)
        return F.coalesce(
            acc, let(F.concat(prefix, escaped, suffix), keep_if_round_trips)
        )

    return F.aggregate(escape_patterns, F.lit(None).cast("string"), try_escape)


def _role_markers(role: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the prefix and suffix that wrap a turn's text for the given role."""
    prefix = F.concat(F.lit(template.other_roles[0]), F.url_encode(role), F.lit("\n"))
    suffix = F.lit(template.other_roles[1])
    for name, (opening, closing) in template.roles.items():
        prefix = F.when(role == name, opening).otherwise(prefix)
        suffix = F.when(role == name, closing).otherwise(suffix)
    return prefix, suffix


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _control_patterns(template: ChatTemplate) -> tuple[str, str]:
    """Return regexes that match the first character and the remainder of a control string."""
    controls = template.controls
    return _regex_alternation([control[0] for control in controls]), _regex_alternation(
        [control[1:] for control in controls]
    )


def _regex_alternation(literals: Sequence[str]) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in dict.fromkeys(literals))
