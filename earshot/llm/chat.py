"""Chat formatting: build one training example per assistant turn using built-in Spark functions.

A turn is rendered as ``<turn><role>user</role>Hello</turn>`` followed by a newline. If a role or
text contains one of these four tags, it is escaped by inserting a backslash after the ``<``, in
addition to any already there. This prevents turn injection and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import sanitize_text
from earshot.operators.partitioning import fan_out

STRIPE_EXAMPLES = 32
_OPEN = "<turn><role>"
_MIDDLE = "</role>"
_CLOSE = "</turn>\n"
_TAG_SUFFIX_LOOKAHEAD = r"(?=\\*+/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Escape any chat template tags in ``text``."""
    return F.regexp_replace(text, f"<{_TAG_SUFFIX_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, rf"<\\{_TAG_SUFFIX_LOOKAHEAD}", "<")


def expand_examples(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    stripe_examples: int = STRIPE_EXAMPLES,
) -> DataFrame:
    """Expand turns into examples: ``conv_id, is_long, n_turns, is_last, text, loss_start, loss_end``.

    ``turns_df`` has columns ``conv_id, turn, role, text``. Each ``target_role`` turn produces an
    example that includes all preceding turns. Only that final reply is trainable: the zero-based
    code point range ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that ends
    with another role produces one extra example, containing the full conversation and an empty
    loss mask, so that no turn is dropped.

    A conversation must fit in a single row, since its last example does. Output size is quadratic
    in conversation length, so conversations with more than ``stripe_examples`` turns are flagged
    ``is_long`` and their examples are split into stripes built by multiple tasks. Every other
    conversation stays within one partition.

    Null roles and texts are treated as empty. Rows with a null ``turn`` sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Nothing is truncated, other columns are ignored, and empty input
    produces no examples.
    """
    turn_struct = F.struct(
        F.col("turn").isNull(),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        return F.concat(F.lit(_OPEN), role, F.lit(_MIDDLE), text, F.lit(_CLOSE))

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == target_role
        keep_last_turn = F.lit(keep_unanswered) & (index + 1 == F.size("turns"))
        trainable_chars = F.when(is_reply, F.length(escape(turn["text"]))).otherwise(0)
        target = F.struct(
            (index + 1).alias("n_turns"), trainable_chars.alias("trainable")
        )
        return F.when(is_reply | keep_last_turn, target)

    targets_df = conversations_df.select(
        "conv_id",
        F.transform("turns", render_turn).alias("rendered"),
        F.array_compact(F.transform("turns", build_target)).alias("targets"),
        F.size("turns").alias("length"),
    )
    is_long = F.col("length") > stripe_examples
    stripe_starts = F.sequence(
        F.lit(1), F.greatest(F.size("targets"), F.lit(1)), F.lit(stripe_examples)
    )
    stripes_df = targets_df.filter(is_long).withColumn(
        "first", F.explode(stripe_starts)
    )
    stripes_df = stripes_df.withColumn(
        "targets", F.slice("targets", F.col("first"), stripe_examples)
    )
    long_df = fan_out(stripes_df, "conv_id", "first").drop("first")
    # Make is_long a literal in each union branch, so a downstream filter prunes the other branch.
    short_df = targets_df.filter(~is_long).withColumn("is_long", F.lit(False))
    return _render_examples(short_df.union(long_df.withColumn("is_long", F.lit(True))))


def _render_examples(targets_df: DataFrame) -> DataFrame:
    examples_df = targets_df.select(
        "conv_id", "is_long", "rendered", F.inline("targets")
    ).select(
        "conv_id",
        "is_long",
        F.col("n_turns").cast("long"),
        (F.col("n_turns") == F.size("rendered")).alias("is_last"),
        F.concat_ws("", F.slice("rendered", 1, F.col("n_turns"))).alias("text"),
        "trainable",
    )
    loss_end = F.length("text").cast("long") - len(_CLOSE)
    loss_mask_columns = {
        "loss_start": loss_end - F.col("trainable"),
        "loss_end": loss_end,
    }
    return examples_df.withColumns(loss_mask_columns).drop("trainable")


def parse_turns(text: Column) -> Column:
    """Parse a rendered example back into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, _MIDDLE, 1), F.lit(len(_OPEN) + 1))
        content = F.substring_index(turn, _MIDDLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substr("text", start + 1, end - start))


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Aggregate examples into one row per conversation, for reconciliation against the input.

    ``n_turns`` and ``turns_sha256`` (the hash of role, newline, text, newline for each turn) come
    from the example containing the full conversation, and are null if there is no such example.
    ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples in order, and
    ``formatted_chars`` is the total length of all examples.

    Long conversations are aggregated separately so that the rest avoid an additional shuffle.
    """
    is_long = F.col("is_long")
    return _reconstruct_conversations(examples_df.filter(~is_long)).union(
        _reconstruct_conversations(examples_df.filter(is_long))
    )


def _reconstruct_conversations(examples_df: DataFrame) -> DataFrame:
    lines = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = examples_df.select(
        "conv_id",
        F.when(F.col("is_last"), lines).alias("lines"),
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    ).select(
        "conv_id",
        "reply",
        "n_chars",
        F.array_size("lines").cast("long").alias("n_turns"),
        F.when(F.col("lines").isNotNull(), F.sha2(F.concat_ws("", "lines"), 256)).alias(
            "digest"
        ),
    )
    loss_text = F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"])
    return parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )
