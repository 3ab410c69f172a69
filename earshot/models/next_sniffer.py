"""Predict a beacon's next sniffer with a second-order Markov model and first-order backoff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.analytics import tracks
from earshot.functions.times import DAY_S, period_start, add_seconds
from earshot.functions.values import argmax
from earshot.operators import positions
from earshot.operators.partitioning import join_summary
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize

# Weight of the first-order prior, as a pseudo-count of moves with the same second-order context.
PRIOR_MOVES = 3.0

_CONTEXT_COLUMNS = ["came_from", "from_sniffer"]


def extract_moves_with_context(
    fixes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return moves with ``came_from``, the sniffer one fix before the move's origin.

    It defaults to the origin if there is no such fix. This context distinguishes a beacon that is
    leaving after a stay from one that is passing through, and from one that has just switched
    from a neighbouring sniffer and will probably switch back.
    """
    move_fixes = tracks.with_adjacent_fixes(
        fixes, rules, previous=-1, earlier=-2
    ).filter(tracks.is_move())
    return move_fixes.select(
        "adv_addr",
        "datetime",
        F.coalesce("earlier.sniffer_addr", "previous.sniffer_addr").alias("came_from"),
        F.col("previous.sniffer_addr").alias("from_sniffer"),
        F.col("sniffer_addr").alias("to_sniffer"),
    )


def predict(training_moves: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``predicted_sniffer`` to ``moves``; null if no training move has the same origin."""
    counts = materialize(
        training_moves.groupBy(*_CONTEXT_COLUMNS, "to_sniffer").agg(
            F.count("*").alias("n")
        )
    )
    outgoing_total = F.sum("n").over(Window.partitionBy("from_sniffer"))
    transition_probs = (
        counts.groupBy("from_sniffer", "to_sniffer")
        .agg(F.sum("n").alias("n"))
        .select(
            "from_sniffer", "to_sniffer", (F.col("n") / outgoing_total).alias("share")
        )
    )
    first_order = transition_probs.groupBy("from_sniffer").agg(
        argmax("to_sniffer", "share").alias("usual")
    )
    second_order = (
        counts.join(transition_probs, ["from_sniffer", "to_sniffer"])
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            argmax("to_sniffer", F.col("n") + PRIOR_MOVES * F.col("share")).alias(
                "specific"
            )
        )
    )
    joined = join_summary(
        join_summary(moves, second_order, _CONTEXT_COLUMNS),
        first_order,
        ["from_sniffer"],
    )
    return joined.select(
        *moves.columns, F.coalesce("specific", "usual").alias("predicted_sniffer")
    )


def backtest(
    history: DataFrame, test_days: int = 2, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the moves of the last ``test_days`` UTC dates, training on all earlier moves."""
    latest_fix_time = positions.max_fix_time(history.filter(positions.is_complete()))
    is_test = F.col("datetime") >= add_seconds(
        period_start(latest_fix_time, DAY_S), (1 - test_days) * DAY_S
    )
    moves = extract_moves_with_context(positions.deduplicate_fixes(history), rules)
    moves = materialize(moves.withColumn("is_test", is_test))
    predictions = predict(
        moves.filter(~F.col("is_test")), moves.filter(F.col("is_test"))
    )
    return predictions.drop("came_from", "is_test")
