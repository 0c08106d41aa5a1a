"""The graph of artists who are credited together on a track."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import named
from playmart.ingest.items import explode_items
from playmart.operators.graphs import connected_components, shortest_paths
from playmart.operators.joins import lookup_join
from playmart.session import materialize


@dataclass(frozen=True)
class CollaborationGraph:
    """Undirected graph of ``nodes (node, collaborator_count)``, with ``edges (src, dst)`` in both directions."""

    nodes: DataFrame
    edges: DataFrame


def build_collaboration_graph(snapshots: DataFrame) -> CollaborationGraph:
    """Build the collaboration graph from the artist credits of all items, including invalid ones.

    Pairs are generated within a track's credit list, once per distinct list rather than per play.
    The artists are repartitioned first, so no single task generates all pairs of a long list.
    """
    artist_ids_sql = (
        "sort_array(array_except(item.track.artists.id, array('', NULL))) AS line_up"
    )
    pairs = materialize(
        explode_items(snapshots, schemas.ITEM_CREDITS_SCHEMA)
        .selectExpr(artist_ids_sql)
        .distinct()
        .selectExpr("explode(line_up) AS src", "line_up")
        .repartition("src", F.xxhash64("line_up"))
        .selectExpr("src", "explode(line_up) AS dst")
        .distinct(),
        "collaborations",
    )
    nodes = pairs.groupBy(*named(node="src")).agg(
        *named(collaborator_count="count_if(src != dst)")
    )
    return CollaborationGraph(nodes, pairs.filter("src != dst"))


def find_artist_components(graph: CollaborationGraph) -> DataFrame:
    """Return each artist's connected component, identified by its smallest artist ID, and the component size."""
    components = materialize(
        connected_components(graph.nodes, graph.edges), "components"
    )
    sizes = components.groupBy("component").agg(*named(component_size="count(*)"))
    return lookup_join(components, sizes, ["component"], spread_by=["node"]).selectExpr(
        "node AS artist_id",
        "component AS component_id",
        "component_size",
        "collaborator_count",
    )


def compute_hub_distances(graph: CollaborationGraph) -> DataFrame:
    """Return each artist's hop count from the artist with the most collaborators, or null if unreachable."""
    hub = graph.nodes.orderBy(F.desc("collaborator_count"), "node").limit(1)
    return graph.nodes.join(
        shortest_paths(hub, graph.edges), "node", "left"
    ).selectExpr("node AS artist_id", "hops", "via AS via_artist_id")
