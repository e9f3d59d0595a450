"""Format conversations for training using only Spark SQL expressions.

A conversation's turns are collected as structs and sorted. Consecutive turns with the same role
are merged into a block, and the blocks are concatenated:

    <|im_start|>user<|im_sep|>Hello<|im_next|>Anyone there?<|im_end|><|im_start|>assistant...

Each step takes time proportional to the conversation's length, so long conversations scale well.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.strings import evaluate_once, null_to_empty

# Control strings from other common templates, which tokenizers may also treat as special tokens.
RESERVED_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit blocks and turns, and the roles included in the training loss."""

    block_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    next_turn: str = "<|im_next|>"
    block_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = RESERVED_STRINGS
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in self.markers + self.reserved
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        suffixes = "".join(marker[1:] for marker in self.markers)
        for marker in self.markers:
            if (
                marker[0] in suffixes
                or sum(other.startswith(marker) for other in self.markers) > 1
            ):
                raise ValueError(f"The marker {marker!r} can overlap with another")

    @property
    def markers(self) -> tuple[str, ...]:
        """The control strings emitted by this template."""
        return self.block_start, self.role_end, self.next_turn, self.block_end

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        controls = self.markers + self.reserved
        first_chars = re.escape("".join(sorted({control[0] for control in controls})))
        control_pattern = "|".join(map(re.escape, controls))
        return F.regexp_replace(
            text, rf"(?=[\\{first_chars}])(?=\\|{control_pattern})(?s:.)", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (role, texts) blocks."""
    indices = F.sequence(F.lit(0), F.size(turns))
    role_boundaries = F.filter(
        indices,
        lambda i: ~F.get(turns, i)["role"].eqNullSafe(F.get(turns, i - 1)["role"]),
    )

    def build_block(start: Column, end: Column) -> Column:
        texts = F.transform(F.sequence(start, end - 1), lambda i: turns[i]["text"])
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    def build_blocks(offsets: Column) -> Column:
        n_blocks = F.size(offsets) - 1
        return F.zip_with(
            F.slice(offsets, 1, n_blocks), F.slice(offsets, 2, n_blocks), build_block
        )

    return evaluate_once(role_boundaries, build_blocks)


def _block_segments(block: Column, template: ChatTemplate) -> Column:
    def build_segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    role = block["role"]
    header = F.concat(
        F.lit(template.block_start), template.escape(role), F.lit(template.role_end)
    )
    turn_segments = F.transform(
        block["texts"],
        lambda text, i: F.array(
            build_segment(F.when(i == 0, header).otherwise(template.next_turn)),
            build_segment(template.escape(text), role.isin(*template.trained_roles)),
        ),
    )
    return F.concat(
        F.flatten(turn_segments), F.array(build_segment(F.lit(template.block_end)))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training example per conversation from (`conv_id`, `turn`, `role`, `text`) rows.

    `formatted` holds the rendered text. `segments` is its loss mask: the same text split into
    (text, loss) structs, where `loss` is true only for the texts of trained roles.

    An example must fit in one row. If a conversation might not, set `turns_per_part` to split all
    conversations by turn number into examples identified by `part` and built by separate tasks.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    turn_number = F.col("turn")
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    part_cols = (
        [F.floor(turn_number / turns_per_part).alias("part")] if turns_per_part else []
    )
    conversations = turns.groupBy("conv_id", *part_cols).agg(
        F.collect_list(turn).alias("segments")
    )
    blocks = evaluate_once(F.sort_array("segments"), _merge_turns)
    segments = F.flatten(
        F.transform(blocks, lambda block: _block_segments(block, template))
    )
    examples = conversations.withColumn("segments", segments)
    return examples.withColumn("formatted", F.concat_ws("", "segments.text"))


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation back into its (role, text) turns."""

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, template.role_end, 1)
        role = template.unescape(F.substr(header, F.lit(len(template.block_start) + 1)))
        body = F.substring_index(block, template.role_end, -1)
        return evaluate_once(
            role,
            lambda name: F.transform(
                F.split(body, re.escape(template.next_turn)),
                lambda text: F.struct(
                    name.alias("role"), template.unescape(text).alias("text")
                ),
            ),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(template.block_end)), "")
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the segments included in the loss, without a separator, and unescape them."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescape(F.concat_ws("", loss_segments["text"]))
