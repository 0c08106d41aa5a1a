"""Find near-duplicates with SetSketch: LSH banding, likelihood screening, verification, connected components.

Identical shingle sets are first deduplicated into one *node*. Nodes with equal registers in a band share a
bucket. Near-duplicates collide in most bands, so buckets with the same smallest node, their *hub*, are merged
into its *neighbourhood*. Neighbourhoods are never truncated, collected in one task or exploded into row pairs.
They are processed in tiles of bounded size, in two passes:

1. Split each neighbourhood into small blocks and add the hub to each. This takes linear time, fully resolves
   small neighbourhoods, and connects a group of near-identical texts of any size.
2. Compare the pairs in split neighbourhoods that are still in different components. Nodes with too many
   shingles unique to their component are pruned, which removes large clusters that only share a passage. The
   remaining blocks are compared pairwise, except within the neighbourhood's largest component.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named, get_unique_column_name
from playmart.llm.arrays import iter_text_blocks
from playmart.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_on_row_key,
    select_keyed_texts,
    repartition_texts,
)
from playmart.llm.set_sketch import REGISTER_DTYPE, SetSketch
from playmart.llm.tile_matching import TileMatcher
from playmart.operators.graphs import connected_components
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.ranking import top_k
from playmart.session import materialize, releasing_shuffles

# A node's weight is 1, plus 1 for every this many shingles, so blocks of long texts hold fewer nodes.
_SHINGLES_PER_WEIGHT = 1000
_SECOND_PASS_GROWTH_FACTOR = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    *,
    sketch: SetSketch = SetSketch(),
    miss_rate: float = 1e-6,
    block_size: int = 32,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, group, component_id, kept)`` per row of ``docs (doc_id, text)``.

    Each text becomes a set of shingles of ``shingle_words`` words, with A-Z lower-cased and words split on
    ASCII whitespace; a shorter text is a single shingle. Rows are linked if the Jaccard similarity of their full
    sets (of 64-bit shingle hashes) is at least ``similarity``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if it equals the row's id. The false negative rate is about
    ``miss_rate`` at the threshold and far lower above it. ``group`` uniquely identifies a group within this
    result, even when ids are not unique.

    Null and blank texts have no shingles and are never linked. Duplicate rows get identical results, and rows
    that share only an id are evaluated on their own text. A row with a null id is linked normally, but is
    kept only if all ids in its group are null. Other columns are ignored. Empty input returns an empty result.

    ``block_size`` is the number of short texts per block in the first pass. It does not affect the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    matcher = TileMatcher(
        threshold, shingle_words, sketch, sketch.band_width(similarity, miss_rate)
    )
    with releasing_shuffles(docs.sparkSession):
        schema = (
            f"{ROW_KEY_SCHEMA}, n_shingles BIGINT, fingerprint BINARY, registers BINARY"
        )
        sketches = materialize(
            repartition_texts(docs).mapInArrow(
                partial(_compute_sketches, matcher=matcher), schema
            ),
            "sketches",
        )
        nodes = materialize(_deduplicate_shingle_sets(sketches), "shingle-sets")
        components = _assign_components(docs, nodes, matcher, block_size)

    min_ids = components.groupBy("component").agg(*named(smallest_id="min(first_id)"))
    labels = lookup_join(
        components, min_ids, ["component"], spread_by=["node"], salts=SMALL_SALT_COUNT
    )
    labels = labels.selectExpr("fingerprint", "component AS group", "smallest_id")
    return (
        lookup_join(
            sketches,
            labels,
            ["fingerprint"],
            "left",
            spread_by=ROW_KEY,
            salts=SMALL_SALT_COUNT,
        )
        .selectExpr(
            *ROW_KEY,
            "n_shingles",
            "group",
            "coalesce(smallest_id, doc_id) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the first row of each ``find_near_duplicate_groups`` group, preserving all columns of ``docs``.

    Exactly one row per group is kept, even if several rows share its smallest id or are exact duplicates.
    Rows without words belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, similarity, shingle_words)
    count_col = get_unique_column_name(docs, "copies")
    rank_col = get_unique_column_name(docs, "place")
    candidates = groups.filter("kept").groupBy("group", *ROW_KEY).count()
    representatives = top_k(
        candidates.filter("group IS NOT NULL"), ["group"], "text_hash", 1
    )
    ungrouped = candidates.filter("group IS NULL").withColumn("count", F.lit(1))
    retained_keys = (
        representatives.drop("rank")
        .union(ungrouped)
        .select(*ROW_KEY, F.col("count").alias(count_col))
    )
    retained_keys = materialize(retained_keys, "first-documents")

    docs_with_counts = join_on_row_key(docs, retained_keys)
    unique_docs = docs_with_counts.filter(F.col(count_col) == 1)
    if retained_keys.filter(F.col(count_col) > 1).isEmpty():
        return unique_docs.drop(count_col)
    duplicates = docs_with_counts.filter(F.col(count_col) > 1)
    deduplicated = top_k(
        duplicates, ["doc_id", "xxhash64(text)"], "string(struct(*))", 1, rank=rank_col
    ).drop(rank_col)
    return unique_docs.union(deduplicated).drop(count_col)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], matcher: TileMatcher
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2**19):
        shingle_sets = matcher.shingle_sets(block["text"])
        yield pa.record_batch(
            {
                **{name: block[name] for name in ROW_KEY},
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [
                    registers.tobytes()
                    for registers in matcher.sketch.sketch(shingle_sets)
                ],
            }
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its smallest doc id and a representative row key."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            *named(
                first_id="min(doc_id)",
                holder="first(struct(doc_id, text_hash, n_shingles, registers))",
            )
        )
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "fingerprint",
            "first_id",
            "holder.*",
        )
    )


def _assign_components(
    docs: DataFrame, nodes: DataFrame, matcher: TileMatcher, block_size: int
) -> DataFrame:
    """Return ``(node, fingerprint, first_id, component)`` for every node."""
    members = _build_neighbourhoods(nodes, matcher)
    candidates = materialize(
        _with_texts(docs, _shuffle_join(nodes, members.select("node").distinct())),
        "candidates",
    )
    sketches = candidates.drop("text")
    texts = candidates.select("node", "text")

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_sketches = _shuffle_join(tiles, sketches)
        screened = _repartition_by_tile(tile_sketches).mapInArrow(
            matcher.screen, tile_sketches.schema
        )
        edges = _repartition_by_tile(_shuffle_join(screened, texts)).mapInArrow(
            matcher.verify, "src BIGINT, dst BIGINT"
        )
        return materialize(edges, "links")

    def compute_components(edges: DataFrame) -> DataFrame:
        return materialize(
            connected_components(
                nodes.select("node", "fingerprint", "first_id"), edges
            ),
            "groups",
        )

    components = compute_components(
        find_edges(_build_first_pass_tiles(members, block_size))
    )
    oversized = _shuffle_join(
        members.filter(F.col("hub_weight") > block_size),
        components.select("node", "component"),
    )
    unresolved = materialize(_filter_mixed_neighbourhoods(oversized), "unsettled")
    if unresolved.isEmpty():
        return components

    prunable = _find_prunable_nodes(
        _shuffle_join(unresolved.select("node", "component").distinct(), texts), matcher
    )
    unresolved = materialize(
        unresolved.join(prunable, "node", "left_anti"), "unsettled"
    )
    new_edges = find_edges(
        _build_second_pass_tiles(unresolved, block_size * _SECOND_PASS_GROWTH_FACTOR)
    )
    return (
        components
        if new_edges.isEmpty()
        else compute_components(new_edges.union(components["node", "component"]))
    )


def _shuffle_join(left: DataFrame, right: DataFrame, key: str = "node") -> DataFrame:
    """Sort-merge join instead of broadcasting, since both sides grow with the corpus. AQE splits skewed keys."""
    return left.join(right.hint("merge"), key)


def _with_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    keyed_nodes = nodes.select(*ROW_KEY, "node", "n_shingles", "registers").hint(
        "merge"
    )
    node_texts = join_on_row_key(
        select_keyed_texts(docs).drop("text_hash"), keyed_nodes
    ).filter("node IS NOT NULL")
    return node_texts.drop("doc_id").dropDuplicates(["node"])


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "block")


def _build_neighbourhoods(nodes: DataFrame, matcher: TileMatcher) -> DataFrame:
    """Return ``(hub, node, weight, hub_weight)`` for every node in each hub's buckets, including the hub."""
    band_bytes = matcher.band_width * REGISTER_DTYPE.itemsize
    starts = range(1, matcher.bands * band_bytes, band_bytes)
    bucket_keys = ", ".join(
        f"xxhash64({start}, substring(registers, {start}, {band_bytes}))"
        for start in starts
    )
    weight = f"1 + n_shingles DIV {_SHINGLES_PER_WEIGHT} AS weight"
    banded = nodes.selectExpr(
        "node", weight, f"explode(array({bucket_keys})) AS bucket"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(*named(hub="min(node)", size="count(*)"))
        .filter("size > 1")
    )
    members = _shuffle_join(
        banded, materialize(shared_buckets.drop("size"), "buckets"), "bucket"
    )
    members = materialize(
        members.select("hub", "node", "weight").distinct(), "neighbourhoods"
    )
    weights = members.groupBy("hub").agg(*named(hub_weight="sum(weight)"))
    return materialize(
        lookup_join(
            members, weights, ["hub"], spread_by=["node"], salts=SMALL_SALT_COUNT
        ),
        "weighed",
    )


def _build_first_pass_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles of one block plus its hub, within which all node pairs are compared."""
    block = F.expr(f"pmod(xxhash64(node, hub), ceil(hub_weight / {block_size}))")
    non_hub_members = members.filter("node != hub").withColumn(
        "tile", F.xxhash64("hub", block)
    )
    tiles = non_hub_members.select("tile", "node").union(
        non_hub_members.select("tile", "hub").distinct()
    )
    return tiles.selectExpr("*", "node AS block", "node AS component")


def _filter_mixed_neighbourhoods(members: DataFrame) -> DataFrame:
    mixed_hubs = (
        members.groupBy("hub")
        .agg(*named(mixed="min(component) < max(component)"))
        .filter("mixed")
    )
    return lookup_join(
        members, mixed_hubs.select("hub"), ["hub"], "left_semi", spread_by=["node"]
    )


def _find_prunable_nodes(texts: DataFrame, matcher: TileMatcher) -> DataFrame:
    """Return nodes that share too few shingles with all other components combined to match any of them.

    A shingle unique to one component is counted for only one of the nodes that contain it. The bound remains
    safe, and needs a single aggregation instead of a join back on high-frequency shingles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = matcher.shingle_sets(block["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            id_columns = {
                name: np.repeat(block[name].to_numpy(), sizes)
                for name in ("node", "component")
            }
            hashes = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {**id_columns, "size": np.repeat(sizes, sizes), "shingle": hashes}
            )

    threshold = matcher.similarity
    return (
        texts.mapInArrow(
            explode_shingles,
            "node BIGINT, component BIGINT, size BIGINT, shingle BIGINT",
        )
        .groupBy("shingle")
        .agg(
            *named(
                private="min(component) = max(component)",
                node="min(node)",
                size="min_by(size, node)",
            )
        )
        .filter("private")
        .groupBy("node", "size")
        .count()
        .filter(
            f"{threshold.denominator} * (size - count) < {threshold.numerator} * size"
        )
    )


def _build_second_pass_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each *minor* block (nodes outside the largest component) with every block."""
    block_layout = (
        members.groupBy("hub", "component")
        .agg(*named(weight="sum(weight)"))
        .groupBy("hub")
        .agg(
            *named(
                largest="max(struct(weight, component)).component",
                minor_blocks=f"ceil((sum(weight) - max(weight)) / {block_size})",
                major_blocks=f"ceil(max(weight) / {block_size})",
            )
        )
        .filter("minor_blocks > 0")
    )
    return (
        lookup_join(members, block_layout, ["hub"], spread_by=["node"])
        .selectExpr(
            "*",
            """if(component = largest, minor_blocks + pmod(xxhash64(node), major_blocks),
                  pmod(xxhash64(node), minor_blocks)) AS own""",
            "explode(sequence(0, minor_blocks + if(component = largest, 0, major_blocks) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(hub, least(own, other), greatest(own, other)) AS tile",
            "node",
            "if(own = other, component, own) AS block",
            "component",
        )
    )
