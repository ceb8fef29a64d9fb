"""Convert conversations to training examples by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes one example. All preceding turns form its context, and the loss mask covers
only the reply. Each reply is therefore trained on exactly once, conditioned only on earlier turns.

Conversations can be arbitrarily long, so they are split into segments, the largest unit a task collects.
Examples share their preceding segments, so storage grows linearly with the number of turns.
Segmentation only affects storage: expanded examples and audit results do not depend on segment boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.llm.chat_template import ASSISTANT, DEFAULT_TEMPLATE, ChatTemplate
from tickermart.llm.documents import sanitize_text
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import pin
from tickermart.operators.slices import add_global_rank
from tickermart.scratch import store

SEGMENT_TURNS = 256


@dataclass(frozen=True)
class ChatExamples:
    """The result of `build_chat_examples`.

    Attributes:
        rows: One row per example: conv_id, n_turns (turns spanned), text, loss_start, loss_end, segmented
            and segment. The loss mask is [`loss_start`, `loss_end`) in zero-based code points of `text`, and
            covers the reply without its markers. In segment 0, `text` is the full example. In later segments,
            it omits the prefix formed by all earlier segments.
        segments: conv_id, segment and text for the conversations that span multiple segments (`segmented`).
    """

    rows: DataFrame
    segments: DataFrame
    template: ChatTemplate

    def written_out(self) -> DataFrame:
        """Expand `rows` so that each example has its full text, with loss mask offsets relative to that text.

        Output size is quadratic in conversation length. The work is distributed by segment.
        """
        segment_keys = ["conversation", "segment"]
        partial_df = self.rows.where("segment > 0").select("*", _conversation_key())
        segments_df = self.segments.select(
            _conversation_key(), F.col("segment").alias("earlier"), "text"
        )
        contexts_df = (
            partial_df.select(*segment_keys)
            .distinct()
            .withColumn("earlier", F.expr("explode(sequence(0L, segment - 1))"))
            .join(segments_df, ["conversation", "earlier"])
            .groupBy(*segment_keys)
            .agg(
                F.expr(
                    "concat_ws('', sort_array(collect_list(struct(earlier, text))).text) AS context"
                )
            )
        )
        mask = {
            column: F.col(column) + F.length("context")
            for column in ("loss_start", "loss_end")
        }
        expanded_df = partial_df.join(contexts_df, segment_keys).withColumns(
            {"text": F.concat("context", "text"), **mask}
        )
        examples_df = self.rows.where("segment = 0").union(
            expanded_df.select(*self.rows.columns)
        )
        return examples_df.withColumns(
            {"segmented": F.lit(False), "segment": F.expr("0L")}
        )

    def read_back(self) -> DataFrame:
        """Reconstruct conversations from their examples for auditing. Each conversation must fit in one row.

        Returns conv_id, turns (parsed from the longest example), trained_text (all text covered by a loss mask,
        in order), n_examples and formatted_chars (the total length of all examples, each with its full context).
        """
        cumulative_window = Window.partitionBy("conversation").orderBy("segment")
        segments_df = (
            self.segments.select("*", _conversation_key())
            .withColumn(
                "start",
                F.sum(F.length("text")).over(cumulative_window) - F.length("text"),
            )
            .groupBy("conversation")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(segment, text))).text AS segments"
                ),
                F.expr("sort_array(collect_list(start)) AS starts"),
            )
        )
        prefix_chars = F.expr(
            "aggregate(own_segments, 0L, (chars, own) -> chars + starts[int(own)])"
        )
        segmented_df = (
            self._summaries("segmented")
            .select("*", _conversation_key())
            .join(segments_df, "conversation")
            .withColumn(
                "text", F.expr("concat_ws('', slice(segments, 1, int(segment)), text)")
            )
            .withColumn("formatted_chars", F.col("formatted_chars") + prefix_chars)
        )
        # Aggregate unsegmented conversations separately: they are already partitioned by id and need no shuffle.
        unsegmented_df = self._summaries("NOT segmented")
        turns = self.template.parse(F.col("text")).alias("turns")
        return unsegmented_df.union(
            segmented_df.select(*unsegmented_df.columns)
        ).select("conv_id", turns, "trained_text", "n_examples", "formatted_chars")

    def _summaries(self, condition: str) -> DataFrame:
        target_text = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
        return (
            self.rows.where(condition)
            .withColumn("trained", self.template.unescape(target_text))
            .groupBy("conv_id")
            .agg(
                F.expr("max_by(text, n_turns) AS text"),
                F.expr("max(segment) AS segment"),
                F.expr("collect_list(segment) AS own_segments"),
                F.expr(
                    "concat_ws('', sort_array(collect_list(struct(n_turns, trained))).trained) AS trained_text"
                ),
                F.expr("count(*) AS n_examples"),
                F.expr("sum(length(text)) AS formatted_chars"),
            )
        )


def build_chat_examples(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    keep_unanswered: bool = False,
    segment_turns: int = SEGMENT_TURNS,
) -> ChatExamples:
    """Build one training example per assistant turn, with all preceding turns as context.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null id form one conversation. Text and
    context are never truncated. Extra columns are ignored, and empty input produces no examples.

    Args:
        turns_df: One row per turn, with conv_id, turn, role and text.
        keep_unanswered: If a conversation does not end in a reply, add it in full as an example with an empty mask.
        segment_turns: The maximum number of turns stored in one row.
    """
    if segment_turns < 1:
        raise ValueError(f"A segment needs at least one turn, not {segment_turns}.")
    message = F.struct(
        F.isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    keyed_df = turns_df.select("conv_id", _conversation_key(), message.alias("said"))
    long_convs = pin(
        keyed_df.groupBy("conversation")
        .count()
        .where(F.col("count") > segment_turns)
        .drop("count")
    )

    unsegmented_df = _render_segments(
        _as_single_segment(
            keyed_df.join(long_convs.as_join_side(), "conversation", "left_anti")
        ),
        template,
    )
    segmented_df = _render_segments(
        _split_into_segments(
            store(long_convs.matching(keyed_df, ["conversation"])), segment_turns
        ),
        template,
    )

    opener_len, closer_len = map(len, template.marks[ASSISTANT])
    examples_df = (
        unsegmented_df.unionByName(segmented_df)
        .selectExpr("*", "posexplode(replies) AS (place, is_reply)")
        .where(
            f"is_reply OR {keep_unanswered} AND is_last AND place + 1 = size(rendered)"
        )
        .withColumn(
            "text", F.expr("concat_ws('', start, slice(rendered, 1, place + 1))")
        )
        .selectExpr(
            "conv_id",
            f"segment * {segment_turns} + place + 1 AS n_turns",
            "text",
            f"length(text) - if(is_reply, length(rendered[place]) - {opener_len}, 0) AS loss_start",
            f"length(text) - if(is_reply, {closer_len}, 0) AS loss_end",
            "segmented",
            "segment",
        )
    )
    segment_texts_df = segmented_df.selectExpr(
        "conv_id", "segment", "concat_ws('', start, rendered) AS text"
    )
    return ChatExamples(examples_df, segment_texts_df, template)


def _conversation_key() -> Column:
    """Wrap the conversation id in a struct to make a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _as_single_segment(df: DataFrame) -> DataFrame:
    conversations_df = df.groupBy("conv_id").agg(F.collect_list("said").alias("turns"))
    return conversations_df.selectExpr(
        "*", "false AS segmented", "0L AS segment", "true AS is_last"
    )


def _split_into_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments of up to `segment_turns` consecutive turns.

    Turns are ranked in slices, and even identical turns are distributed across slices.
    """
    ranked_df = add_global_rank(
        df.withColumn("origin", F.spark_partition_id()),
        ["conversation", "said", "origin"],
        "rank",
    )
    rank_bounds_df = ranked_df.groupBy("conversation").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    return (
        join_aggregate(ranked_df, rank_bounds_df, ["conversation"])
        .groupBy("conv_id", F.expr(f"(rank - first) div {segment_turns} AS segment"))
        .agg(
            F.collect_list("said").alias("turns"),
            F.expr("bool_or(rank = last) AS is_last"),
        )
        .withColumn("segmented", F.lit(True))
    )


def _render_segments(segments_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace each segment's turns with its start marker (segment 0 only), rendered turns and reply flags."""
    columns = {
        "start": F.when(F.col("segment") == 0, template.start),
        "rendered": F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ),
        "replies": F.transform("turns", lambda turn: turn["role"] == ASSISTANT),
    }
    return (
        segments_df.withColumn("turns", F.sort_array("turns"))
        .withColumns(columns)
        .drop("turns")
    )
