"""Exact Jaccard self-join of documents' word shingles, using prefix trees.

The sets use one global ordering (see ``shared_shingles``), and documents with interchangeable sets form one
equivalence *class*. Classes are partitioned by min-hash into *tiles* of bounded size, so similar classes tend to
share a tile. Each tile is searched as a trie (see ``prefix_tree``). A class probes another tile only if a set there
shares a token of its prefix and can still reach the required overlap. Every similar pair passes these filters, so
there are no false negatives.

Edge cases:

- A text with fewer words than a shingle is one shingle. A null, empty or blank text has no shingles and no links.
  Long texts are not truncated. The similarity threshold is inclusive.
- Every input row gets a result. A repeated row is treated like any other duplicate. A null id is used as a group's
  id only if the group has no other id.
- Empty input returns no rows. Other columns are ignored or passed through, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    unhex,
    xxhash64,
)

from shardshift.llm.components import connected_components, contract_links
from shardshift.llm.frames import (
    filter_by_verdicts,
    releasing_shuffles,
    row_key_columns,
    to_utf8_bytes,
    with_group_totals,
)
from shardshift.llm.prefix_tree import PrefixTree
from shardshift.llm.shared_shingles import BLOCK_BYTES, build_ordered_sets
from shardshift.workspace import materialize

# Approximate maximum number of sets per tile. A tile holds fewer if they average more than _SET_TOKENS tokens.
SETS_PER_TILE = 256
_SET_TOKENS = 4096
# Tiles with the same min-hash form a tree of this degree, which the first pass uses to connect them.
_FAN_OUT = 16
# Memory budget for one batch of trie probes.
_PROBE_BYTES = 16 << 20


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return one row per input row: its id, ``n_shingles``, ``component_id``, ``component_size`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and one row with that id is kept.
    ``options`` are passed to ``JaccardJoin.build``.
    """
    groups = JaccardJoin.build(docs, id_col, text_col, **options).groups()
    return groups.select(
        col("id").alias(id_col), "n_shingles", "component_id", "component_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, unchanged."""
    return filter_by_verdicts(
        docs,
        JaccardJoin.build(docs, id_col, text_col, **options).groups(),
        id_col,
        text_col,
    )


@dataclass(frozen=True)
class JaccardJoin:
    """The materialized shingle sets of a corpus; see ``build``.

    :param members: ``(doc, variant, id, row_no, n_shingles, set_key)`` per document. ``set_key`` identifies its
        class, and is null if the document cannot have any links.
    :param sets: ``(set_key, n_shingles, tokens)`` per class.
    :param classes: ``(set_key, home, piece, tile, next_tile, has_company, is_clique)`` per class. ``home`` is its
        min-hash bucket. An oversized bucket is split into tiles, with ``piece`` as the salt. ``next_tile`` is the
        first tile of the bucket it would fall in without its min-hash shingle. ``is_clique`` is true if the
        members of the class are similar to each other.
    """

    members: DataFrame
    sets: DataFrame
    classes: DataFrame
    threshold: Fraction

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        threshold: float = 0.8,
        shingle_words: int = 5,
        block_bytes: int = BLOCK_BYTES,
        tile_sets: int = SETS_PER_TILE,
    ) -> JaccardJoin:
        """Order the sets and partition them into tiles. The last two options affect only speed and memory."""
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        doc_id = col(id_col).cast("long").alias("id")
        texts = docs.select(
            *row_key_columns(id_col, text_col),
            doc_id,
            to_utf8_bytes(text_col).alias("text"),
        )
        with releasing_shuffles(docs.sparkSession):
            members = build_ordered_sets(texts, shingle_words, ratio, block_bytes)
            members = materialize(
                members.withColumn("row_no", monotonically_increasing_id()), "members"
            )
            sets = members.filter("tokens IS NOT NULL").selectExpr(
                "set_key",
                "n_shingles",
                "least[0] AS home",
                "get(least, 1) AS next_home",
                "tokens",
            )
            sets = materialize(
                sets.dropDuplicates(["set_key"]).withColumn("shared", size("tokens")),
                "sets",
            )

            set_weight = 1 + expr(f"shared DIV {_SET_TOKENS}")
            bucketed = with_group_totals(
                sets.drop("tokens"), ["home"], "set_key", load=(F.sum, set_weight)
            )
            salt = pmod(xxhash64("set_key"), ceil(col("load") / tile_sets))
            classes = bucketed.select(
                "set_key",
                "home",
                salt.alias("piece"),
                xxhash64("home", salt).alias("tile"),
                xxhash64("next_home", lit(0).cast("long")).alias("next_tile"),
                (col("load") > set_weight).alias("has_company"),
                (_max_candidate_size(col("shared"), ratio) >= col("n_shingles")).alias(
                    "is_clique"
                ),
            )
            classes = materialize(classes, "classes")
        return cls(
            members.drop("least", "tokens"),
            sets.select("set_key", "n_shingles", "tokens"),
            classes,
            ratio,
        )

    def links(self) -> DataFrame:
        """Return ``(set_key, other_key)`` once per pair of similar classes, plus a self-link for each clique.

        Two documents are similar if and only if their classes in ``members`` are listed here.
        """
        ranked = self.classes.withColumn("standing", col("set_key"))
        pairs = self._search(self._routes(ranked), spanning=False).distinct()
        return pairs.union(
            self.classes.filter("is_clique").select("set_key", "set_key")
        ).toDF("set_key", "other_key")

    def link_counts(self) -> DataFrame:
        """Count each document's similar documents as ``(id, n_links)``, without expanding classes into pairs."""
        members = self.members.select(
            "id", coalesce("set_key", _salted_null_key()).alias("set_key")
        )
        links = materialize(self.links(), "class-links")
        symmetric_links = links.union(
            links.filter("set_key != other_key").select("other_key", "set_key")
        )
        class_sizes = materialize(
            self.members.groupBy(col("set_key").alias("other_key")).count(),
            "class-sizes",
        )
        neighbours = symmetric_links.join(class_sizes, "other_key").groupBy("set_key")
        neighbours = neighbours.agg(
            expr("sum(count) - count_if(set_key = other_key) AS n_links")
        )
        with_counts = members.join(
            materialize(neighbours, "partners"), "set_key", "left"
        )
        return with_counts.selectExpr("id", "coalesce(n_links, 0) AS n_links")

    def groups(self) -> DataFrame:
        """Return ``members`` with ``component_id``, ``component_size`` and ``kept``.

        A large group of near-duplicates has quadratically many links, but few are needed to connect it. So the first
        pass probes only two tiles per class: its own, and either an earlier tile of its bucket or its ``next_tile``.
        The full search in the second pass skips pairs that are already connected.
        """
        with releasing_shuffles(self.members.sparkSession):
            tiles_sql = f"IF(has_company, tile, NULL), IF(piece = 0, next_tile, xxhash64(home, piece DIV {_FAN_OUT}))"
            candidate_routes = self.classes.selectExpr(
                "set_key", "piece", f"explode(array({tiles_sql})) AS tile"
            )
            initial_routes = materialize(
                candidate_routes.join(self.classes.select("tile"), "tile", "semi"),
                "routes",
            )
            first_pass = connected_components(
                self._search(initial_routes, spanning=True)
            )

            with_sizes = with_group_totals(
                self._labelled(first_pass), ["label"], "set_key", peers=(F.sum, lit(1))
            )
            rank_key = concat(unhex(lpad(F.hex("peers"), 10, "0")), "label")
            ranked = materialize(
                with_sizes.select(
                    "set_key", "piece", "tile", rank_key.alias("standing")
                ),
                "standings",
            )
            components = connected_components(
                first_pass.union(self._search(self._routes(ranked), spanning=True))
            )

            linked = (
                self._labelled(components)
                .filter("is_clique OR component IS NOT NULL")
                .select("set_key", "label")
            )
            linked = materialize(linked, "linked")
            row_key = _salted_null_key()
            members = self.members.withColumn(
                "set_key", coalesce("set_key", row_key)
            ).join(linked, "set_key", "left")
            members = materialize(
                members.withColumn("label", coalesce("label", row_key)).drop("set_key"),
                "grouped",
            )

        totals = {
            "component_size": (F.sum, lit(1)),
            "keeper": (F.min, struct("doc", "variant", "row_no", "id")),
        }
        grouped = with_group_totals(members, ["label"], "row_no", **totals)
        return grouped.selectExpr(
            "*", "keeper.id AS component_id", "keeper.row_no = row_no AS kept"
        )

    def _labelled(self, components: DataFrame) -> DataFrame:
        labelled = self.classes.join(
            components.toDF("set_key", "component"), "set_key", "left"
        )
        return labelled.withColumn("label", coalesce("component", "set_key"))

    def _routes(self, classes: DataFrame) -> DataFrame:
        """Return ``(set_key, piece, tile)`` for the tiles where a class may match one with a higher ``standing``.

        Applies prefix and positional filtering. In each of two similar sets, the tokens from the first shared one
        onwards must allow enough overlap for the size of the other set. This holds only within a prefix, and the
        later the token, the smaller the maximum candidate size.
        """
        ratio = self.threshold
        min_overlap = expr(
            f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
        )
        prefixes = self.sets.select(
            "set_key",
            "n_shingles",
            size("tokens").alias("shared"),
            F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int")).alias(
                "prefix"
            ),
        )
        prefix_tokens = (
            prefixes.join(classes, "set_key")
            .select("*", posexplode("prefix").alias("position", "token"))
            .withColumn(
                "reach", _max_candidate_size(col("shared") - col("position"), ratio)
            )
        )
        tile_index = prefix_tokens.groupBy("token", "tile").agg(
            F.max("standing").alias("best"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest"),
        )
        tile_index = materialize(tile_index, "offers")
        # Drop each token's top-ranked classes, such as a whole group of near-duplicates, before joining to its tiles.
        max_ranks = materialize(
            tile_index.groupBy("token").agg(F.max("best").alias("leader")), "leaders"
        )
        all_probes = prefix_tokens.select(
            "token", "set_key", "piece", "standing", "n_shingles", "reach"
        )
        probes = materialize(
            all_probes.join(max_ranks, "token")
            .filter("standing < leader")
            .drop("leader"),
            "outranked",
        )
        hits = probes.join(tile_index, "token").filter(
            "standing < best AND smallest <= reach AND n_shingles <= widest"
        )
        return materialize(hits.select("set_key", "piece", "tile").distinct(), "routes")

    def _search(self, routes: DataFrame, spanning: bool) -> DataFrame:
        """Return the ``(high, low)`` keys of the similar classes found by probing the tiles in ``routes``.

        If ``spanning``, return only enough links to preserve connectivity. Each tile is replicated once per ``piece``
        among its probes, so a skewed bucket does not probe it in a single task.
        """
        replicas = routes.select("tile", "piece").distinct()
        build_side = replicas.join(
            self.classes.select("tile", "set_key"), "tile"
        ).withColumn("is_probe", lit(False))
        rows = build_side.unionByName(routes.withColumn("is_probe", lit(True))).join(
            self.sets, "set_key"
        )
        rows = rows.repartition("tile", "piece").sortWithinPartitions(
            "tile", "piece", "is_probe"
        )
        threshold = self.threshold

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = groupby(_iter_tile_entries(batches), attrgetter("tile", "piece"))
            links = chain.from_iterable(
                _search_tile(entries, threshold) for _, entries in tiles
            )
            return contract_links(links) if spanning else links

        return rows.mapInArrow(search_partition, "high binary, low binary")


class _TileEntry(NamedTuple):
    tile: int
    piece: int
    is_probe: bool
    set_key: bytes
    n_shingles: int
    tokens: np.ndarray


def _salted_null_key() -> Column:
    """Build a unique key for an unlinked row to avoid null-key skew. It is too short to collide with a class key."""
    return unhex(lpad(F.hex("row_no"), 16, "0"))


def _max_candidate_size(overlap: Column, threshold: Fraction) -> Column:
    """Return the largest size of a set that matches one of size ``n_shingles``, given ``overlap`` shared shingles."""
    scaled = overlap.cast("long") * (threshold.numerator + threshold.denominator)
    return call_function("div", scaled, lit(threshold.numerator)) - col("n_shingles")


def _iter_tile_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileEntry]:
    for batch in batches:
        token_lists = (tokens.values.to_numpy() for tokens in batch["tokens"])
        yield from map(
            _TileEntry,
            *(batch[name].to_pylist() for name in _TileEntry._fields[:-1]),
            token_lists,
        )


def _search_tile(
    entries: Iterable[_TileEntry], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Build a trie from a tile's own sets, which must come first in ``entries``, then probe it in batches."""
    sides = groupby(entries, attrgetter("is_probe"))
    build_side = list(next(sides)[1])
    tree = PrefixTree(
        [entry.tokens for entry in build_side],
        [entry.n_shingles for entry in build_side],
    )
    batch_size = max(
        1,
        min(
            4 * SETS_PER_TILE,
            _PROBE_BYTES // (len(tree.vocabulary) + 64 * max(tree.sizes)),
        ),
    )
    _, probe_side = next(sides)
    while probes := list(islice(probe_side, batch_size)):
        matches = tree.similar(
            [probe.tokens for probe in probes],
            [probe.n_shingles for probe in probes],
            threshold,
        )
        pairs = (
            (build_side[member].set_key, probes[hit].set_key)
            for member, hits in matches
            for hit in hits.tolist()
        )
        links = {
            (left, right) if left > right else (right, left)
            for left, right in pairs
            if left != right
        }
        if links:
            yield pa.record_batch(
                [pa.array(keys, pa.binary()) for keys in zip(*links)], ["high", "low"]
            )
