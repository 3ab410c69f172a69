"""Each visit's best whole track, trading signal strength against changes of sniffer.

This is the Viterbi algorithm. As every change costs the same, a track either stays where it is or
comes from the *leader*, the best track of the window before. So a pass is linear in the candidates,
and the leaders alone suffice to trace the way back.

The pass is made parallel in time by rank convergence (Maleki et al., 2014). Each slice first runs
as if nothing came before. It runs again whenever the slice before it ends differently than was
assumed, until none does. A track soon forgets its start, so this mostly takes one more sweep.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.functions.times import period_number
from earshot.operators import locate, timeline
from earshot.operators.partitioning import fan_out
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize

# The best track that is at a sniffer in a window: since when it has been there, how far it is
# behind the leader and, for the leader only, what it has gained on the one before.
_END = pa.schema(
    {
        "adv_addr": pa.string(),
        "slice": pa.int64(),
        "ms": pa.int64(),
        "sniffer_addr": pa.string(),
        "since_ms": pa.int64(),
        "score": pa.float64(),
        "gain": pa.float64(),
    }
)
_SLICE = ["adv_addr", "slice"]
_BATCH_ROWS = 10_000


def compute_best_tracks(
    readings: DataFrame, switch_cost: float = 6.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One sniffer per beacon and window, such that each visit has the highest ``track_score``.

    The score is the sum of the chosen mean signals, less ``switch_cost`` for each change. A task
    holds only one window's candidates at a time.
    """
    gap_ms = rules.expiry_s * 1000
    candidates = locate.sniffer_scores(readings, rules=rules).select(
        "adv_addr",
        period_number("datetime", max(timeline.SLICE_S, rules.expiry_s)).alias("slice"),
        F.unix_millis("datetime").alias("ms"),
        "sniffer_addr",
        "score",
        F.lit(True).alias("is_heard"),
    )
    ends = _compute_track_ends(materialize(candidates), switch_cost, gap_ms)
    in_order = Window.partitionBy("adv_addr").orderBy("ms")
    opens = F.coalesce(F.col("ms") - F.lag("ms").over(in_order) >= gap_ms, F.lit(True))
    scored = (
        ends.withColumn("visit_ms", F.max(F.when(opens, F.col("ms"))).over(in_order))
        .withColumn(
            "track_score",
            F.sum("gain").over(Window.partitionBy("adv_addr", "visit_ms")),
        )
        .sortWithinPartitions("adv_addr", F.desc("ms"), F.desc("gain"))
    )
    return scored.mapInArrow(_viterbi_backtrack, scored.schema).select(
        "adv_addr",
        F.timestamp_millis("ms").alias("datetime"),
        F.timestamp_millis("visit_ms").alias("visit_start"),
        "sniffer_addr",
        "track_score",
    )


def _compute_track_ends(
    candidates: DataFrame, switch_cost: float, gap_ms: int
) -> DataFrame:
    """The leader of every window, and all ends in the last window of each slice."""
    forward = partial(_viterbi_forward, switch_cost=switch_cost, gap_ms=gap_ms)
    sweeps, due, assumed = [], candidates, None
    while True:
        ordered = fan_out(due, *_SLICE).sortWithinPartitions(
            *_SLICE, "ms", "sniffer_addr"
        )
        ends = materialize(ordered.mapInArrow(forward, from_arrow_schema(_END)))
        sweeps.append(ends.withColumn("sweep", F.lit(len(sweeps))))
        # The last window of a slice is handed on, to serve as the first of the next.
        handed = ends.where(F.col("gain").isNull()).withColumn(
            "slice", F.col("slice") + 1
        )
        digest = F.bit_xor(
            F.xxhash64("sniffer_addr", F.rint(F.col("score") * 1e9).cast("long"))
        )
        starts = handed.groupBy(*_SLICE).agg(
            digest.alias("digest"), F.max("ms").alias("last_ms")
        )
        if assumed is None:
            firsts = ends.groupBy(*_SLICE).agg(F.min("ms").alias("ms"))
            reaching = starts.join(firsts, _SLICE).where(
                F.col("ms") - F.col("last_ms") < gap_ms
            )
            changed = assumed = materialize(reaching.select(starts.columns))
        else:
            news = starts.select(*_SLICE, F.col("digest").alias("new"))
            both = materialize(assumed.join(news, _SLICE, "left"))
            changed = both.where(F.col("new") != F.col("digest"))
            assumed = both.withColumn("digest", F.coalesce("new", "digest")).drop("new")
        if changed.isEmpty():
            break
        lead_in = handed.withColumn("is_heard", F.lit(False)).select(candidates.columns)
        due = candidates.union(lead_in).join(changed, _SLICE, "semi")
    ends = fan_out(reduce(DataFrame.union, sweeps), "adv_addr")
    is_final = F.col("sweep") == F.max("sweep").over(Window.partitionBy(*_SLICE))
    return ends.withColumn("is_final", is_final).where("is_final").select(_END.names)


def _viterbi_forward(
    batches: Iterator[pa.RecordBatch], switch_cost: float, gap_ms: int
) -> Iterator[pa.RecordBatch]:
    candidates = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ends = (
        (*key, *end)
        for key, rows in groupby(candidates, itemgetter(0, 1))
        for end in _viterbi_forward_slice(rows, switch_cost, gap_ms)
    )
    while rows := list(islice(ends, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_END)))


def _viterbi_forward_slice(
    candidates: Iterable[tuple], switch_cost: float, gap_ms: int
) -> Iterator[tuple]:
    """Scores are kept relative to the leader. A track further behind than a change is dropped."""
    tracks, last_ms = {}, None
    for ms, heard in groupby(candidates, itemgetter(2)):
        goes_on = bool(tracks) and ms - last_ms < gap_ms
        reached = []
        for _, _, _, sniffer, score, is_heard in heard:
            before, since_ms = (
                tracks.get(sniffer, (-switch_cost, ms)) if goes_on else (0.0, ms)
            )
            reached.append((before + score, sniffer, since_ms))
        gain, leader, since_ms = max(reached, key=itemgetter(0))
        if is_heard:
            yield ms, leader, since_ms, 0.0, gain
        close = (track for track in reached if track[0] - gain >= -switch_cost)
        tracks = {sniffer: (score - gain, since) for score, sniffer, since in close}
        last_ms = ms
    for sniffer, (score, since_ms) in tracks.items():
        yield last_ms, sniffer, since_ms, score, None


def _viterbi_backtrack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each leader, newest first, into the sniffer that the best track has in its window."""
    beacon = chosen = chosen_since = None
    for batch in batches:
        choices = []
        read = batch.select(["adv_addr", "ms", "sniffer_addr", "since_ms"])
        for owner, ms, sniffer, since_ms in zip(*read.to_pydict().values()):
            if owner != beacon or ms < chosen_since or sniffer == chosen:
                beacon = owner
                chosen = sniffer
                chosen_since = since_ms
            choices.append(chosen)
        place = batch.schema.get_field_index("sniffer_addr")
        traced = batch.set_column(place, "sniffer_addr", pa.array(choices, pa.string()))
        yield traced.filter(batch["gain"].is_valid())
