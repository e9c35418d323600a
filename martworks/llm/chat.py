"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.chat_template import Template
from martworks.llm.corpus import IdSet, coalesce_empty
from martworks.operators.skew import skew_aware_join, with_position
from martworks.workers import map_rows

TURNS_PER_PART = 256
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings escaped by its `escape` filter."""

    source: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        self.compile()

    def compile(self) -> Template:
        return Template(self.source, self.constants, {"escape": self.escape})

    @cached_property
    def _control_start(self) -> re.Pattern:
        patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character."""
        return self._control_start.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


INSTRUCT = ChatFormat(
    """{{ bos }}
    {%- for message in messages %}
      {%- if message.role == 'user' %}[INST] {{ message.text | escape }} [/INST]
      {%- elif message.role == 'assistant' %}
        {{- ' ' }}{% generation %}{{ message.text | escape }}{% endgeneration %}{{ eos }}
      {%- else %}[ROLE] {{ message.role | escape }} [/ROLE] {{ message.text | escape }}{{ eos }}
      {%- endif %}
    {%- endfor %}""",
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"bos": "<s>", "eos": "</s>"},
)
_INSTRUCT_TURN = re.compile(
    r"\[INST\] (?P<asked>.*?) \[/INST\]|(?:\[ROLE\] (?P<role>.*?) \[/ROLE\])? (?P<said>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text.

    Each conversation is split into `parts` rows so that no task holds a very long conversation in
    memory. Concatenating `text` in `part` order gives the full conversation. `loss_spans` lists the
    spans to train on, as `start` and exclusive `end` code point offsets into the part's text.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null `conv_id`
    form one conversation.
    """
    sort_key = F.struct(F.isnull("turn").alias("is_null"), "turn").alias("place")
    df = turns_df.select(
        "conv_id", sort_key, *(coalesce_empty(c).alias(c) for c in ("role", "text"))
    )
    turn_counts_df = df.groupBy("conv_id").count()
    long_ids = IdSet(
        turn_counts_df.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", "role", "text"))
    ).alias("turns")
    short_df = (
        long_ids.outside(df)
        .groupBy("conv_id")
        .agg(sorted_turns, F.count("*").alias("count"))
    )
    long_parts = _with_parts(long_ids.inside(df), turns_per_part).groupBy(
        "conv_id", "part", "count"
    )
    parts_df = long_parts.agg(sorted_turns).unionByName(
        short_df.withColumn("part", F.lit(0))
    )

    def render_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
        template = chat_format.compile()
        for conv_id, part, total_turns, roles, texts in parts:
            rendered = template.render(
                list(zip(roles, texts)), part * turns_per_part, total_turns
            )
            yield conv_id, part, -(-total_turns // turns_per_part), *rendered

    return map_rows(
        parts_df.select("conv_id", "part", "count", "turns.role", "turns.text"),
        render_parts,
        "conv_id long, part long, parts long, text string, "
        "loss_spans array<struct<start: long, end: long>>",
    )


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and the conversation's turn `count`, without collecting it into one task."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = df.withColumns(
        {"key": F.struct("conv_id"), "opening": F.substring("text", 1, 32)}
    )
    order_cols = ["place", "role", "opening"]
    numbered_df = with_position(
        keyed_df, ["key"], order_cols, "position", tie_breaks=["text"]
    )
    counted_df = skew_aware_join(numbered_df, keyed_df.groupBy("key").count(), "key")
    return counted_df.withColumn("part", F.expr(f"position DIV {turns_per_part}"))


def parse_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a part rendered with `INSTRUCT`."""
    position = len("<s>") if text.startswith("<s>") else 0
    while position < len(text):
        turn = _INSTRUCT_TURN.match(text, position)
        if not turn:
            raise ValueError(f"No turn starts at position {position}")
        if turn["asked"] is not None:
            yield "user", unescape(turn["asked"])
        else:
            role = "assistant" if turn["role"] is None else unescape(turn["role"])
            yield role, unescape(turn["said"])
        position = turn.end()


def audit_instruct(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations rendered with `INSTRUCT` and compute audit counts and checksums.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256` over each role and text, both
    newline-terminated; `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and
    `formatted_chars`. SHA-256 must be computed sequentially, so a conversation's parts are streamed
    in order through a single task.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, starts, ends in parts:
                formatted_chars += len(text)
                for role, turn_text in parse_instruct_turns(text):
                    turns_hash.update(f"{role}\n{turn_text}\n".encode())
                    n_turns += 1
                for start, end in zip(starts, ends):
                    loss_text = unescape(text[start:end])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    multipart_df = formatted_df.filter("parts > 1").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "part").union(
        formatted_df.filter("parts = 1")
    )
    return map_rows(
        sorted_df.select("conv_id", "text", "loss_spans.start", "loss_spans.end"),
        audit_partition,
        "conv_id long, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )
