"""Graph analytics on beacon moves between sniffers: PageRank and shortest paths to exits."""

import heapq
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.analytics import tracks
from earshot.functions.times import millis_between
from earshot.functions.values import label_matches
from earshot.operators import graphs, timeline
from earshot.operators.medians import lower_median
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize


def flow_rank(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each sniffer's PageRank in the graph of moves, to within 0.1%. Ranks sum to 1."""
    # Fixes that are not moves become zero-weight self-loops, which keeps the sniffer in the graph.
    source = F.coalesce("previous.sniffer_addr", "sniffer_addr").alias("source")
    flows = (
        tracks.with_adjacent_fixes(fixes, rules, previous=-1)
        .groupBy(source, F.col("sniffer_addr").alias("target"))
        .agg(F.count_if(tracks.is_move()).alias("n_moves"))
    )
    total_out_weight = F.greatest(
        F.sum("n_moves").over(Window.partitionBy("source")), F.lit(1)
    )
    edges = flows.select(
        "source", "target", (F.col("n_moves") / total_out_weight).alias("share")
    )
    return graphs.page_rank(edges).toDF("sniffer_addr", "flow_rank")


def build_walkway_graph(
    fixes: DataFrame,
    sniffers: DataFrame,
    min_passages: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build directed edges within each site, weighted by the median time between arrivals."""
    arrivals = (
        tracks.with_adjacent_fixes(fixes, rules, previous=-1)
        .filter(F.coalesce(tracks.is_move(), F.lit(True)))
        .select(
            "slice",
            "adv_addr",
            "datetime",
            F.col("previous.sniffer_addr").alias("from_sniffer"),
            F.col("sniffer_addr").alias("to_sniffer"),
        )
    )
    passages = materialize(
        timeline.with_preceding(
            arrivals, ["adv_addr"], "datetime", F.col("datetime"), since=1
        )
        .filter(F.col("from_sniffer").isNotNull())
        .select(
            "from_sniffer",
            "to_sniffer",
            millis_between("since", "datetime").alias("took_ms"),
        )
    )
    sites = sniffers.select("sniffer_addr", "site_id")
    return (
        lower_median(passages, ["from_sniffer", "to_sniffer"], "took_ms")
        .filter(F.col("n_values") >= min_passages)
        .join(sites.toDF("from_sniffer", "site_id"), "from_sniffer")
        .join(sites.toDF("to_sniffer", "site_id"), ["to_sniffer", "site_id"])
        .select(
            "site_id", "from_sniffer", "to_sniffer", F.col("median").alias("cost_ms")
        )
    )


def compute_times_to_exit(
    edges: DataFrame, sniffers: DataFrame, block_rows: int = graphs.BLOCK_ROWS
) -> DataFrame:
    """Compute each listed sniffer's minimum ``travel_ms`` to an entrance.

    Ties are broken by the lowest hop count, which is returned as ``n_links``.
    """
    entrances = sniffers.filter(label_matches("zone_kind", "entrance")).select(
        "site_id",
        "sniffer_addr",
        F.lit(0).cast("long").alias("travel_ms"),
        F.lit(0).alias("n_links"),
    )
    distances = graphs.propagate_min_labels(
        materialize(edges.withColumnRenamed("to_sniffer", "sniffer_addr")),
        entrances,
        group="site_id",
        node="sniffer_addr",
        unit=["from_sniffer", "sniffer_addr"],
        relax=_shortest_paths_to_exits,
        block_rows=block_rows,
    )
    return sniffers.select("sniffer_addr").join(
        distances.drop("site_id"), "sniffer_addr", "left"
    )


def _shortest_paths_to_exits(block: pa.Table) -> Iterable[tuple]:
    """Run Dijkstra's algorithm on the reversed edges of one block."""
    edges = block.to_pydict()
    incoming_edges = defaultdict(list)
    for target, *edge in zip(
        edges["sniffer_addr"], edges["from_sniffer"], edges["cost_ms"]
    ):
        incoming_edges[target].append(edge)
    labels = set(zip(edges["travel_ms"], edges["n_links"], edges["sniffer_addr"]))
    queue = sorted(label for label in labels if label[0] is not None)
    settled = {}
    while queue:
        travel_ms, n_links, sniffer = heapq.heappop(queue)
        if sniffer not in settled:
            settled[sniffer] = (sniffer, travel_ms, n_links)
            for source, cost_ms in incoming_edges[sniffer]:
                heapq.heappush(queue, (travel_ms + cost_ms, n_links + 1, source))
    return settled.values()
