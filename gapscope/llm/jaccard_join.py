"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

Shingles are sorted by ascending document frequency. Two sets can only be similar if their short prefixes share a
shingle (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Documents with the same size
and prefix behave identically under these filters, so they are collapsed into one group. Group pairs are filtered
first, then expanded into member pairs and verified (Bouros et al., "Spatio-Textual Similarity Joins", 2012).

Shingles unique to one document cannot contribute to an overlap, so they are counted but not stored. Documents with
the same size and the same shared shingles, including exact duplicates, have the same links and are collapsed into a
single member of their group. Shingles are compared by 57-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from gapscope.execution import materialize
from gapscope.llm.batches import distinct_pairs, lengths_to_offsets
from gapscope.llm.scratch import ScratchTables
from gapscope.llm.text_blocks import BLOCK_BYTES, TextBlocks
from gapscope.llm.words import LOWERCASE_TABLE, Words
from gapscope.operators.components import connected_components
from gapscope.operators.joins import join_lookup, join_salted

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Target rows per tile (salt bucket) when splitting large groups, long posting lists and members with many pairs.
TILE_ROWS = 256

# Maximum number of links handled by a single task when computing connected components.
_FINAL_LINKS = 100_000

# A shingle's sort key is the magnitude of its document frequency, followed by this many bits of its hash.
_HASH_BITS = 57

_PROFILES = "row bigint, doc_id bigint, size bigint, profile binary, shared array<bigint>, centrality double"


@dataclass(frozen=True)
class JaccardJoin:
    """Grouped prefix index of a corpus. Documents are linked if their Jaccard similarity is at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document shorter than the shingle width is a single
    shingle; one with no words or null text has no shingles and no links. Each row is a separate document, even if its
    id is duplicated or null. Text is never truncated. Empty input produces no rows, and extra columns are ignored.
    """

    threshold: Fraction
    documents: DataFrame
    members: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        block_bytes: int = BLOCK_BYTES,
    ) -> JaccardJoin:
        """Compute shingle document frequencies, collapse the documents into groups and index their prefixes."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        min_ratio = Fraction(threshold).limit_denominator(1_000_000)
        scratch = ScratchTables.create(docs.sparkSession)
        with ScratchTables.create(docs.sparkSession) as staging:
            documents = TextBlocks.store(
                docs, staging, block_bytes
            ).with_document_frequencies(
                partial(_hash_shingles, width=shingle_words),
                partial(_build_profiles, threshold=min_ratio),
                _PROFILES,
            )
            documents = scratch.store(documents)
        members, groups = _group_documents(documents, min_ratio, scratch)
        return cls(
            min_ratio,
            documents,
            members,
            materialize(_build_postings(groups, min_ratio)),
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` for every row, labelling each component by its minimum id.

        Pairs that are already connected are skipped. Each member is first compared with the most central member of
        its group, and each group with the most central group for each prefix shingle, which connects a cluster of
        near-duplicates in linear time. The remaining cross-component candidates are then verified. ``component_id``
        is null if all ids in the component are null.
        """
        group_pairs = self.members.selectExpr("member AS a", "group AS b")
        leader_candidates = self.postings.filter(
            self._may_link("rest", "size", "leader_size")
        )
        seed_pairs = group_pairs.union(
            leader_candidates.selectExpr("group AS a", "leader AS b")
        )
        labels = connected_components(self._verify(seed_pairs), _FINAL_LINKS)
        extra_links = materialize(
            self._verify(self._candidates(self._labelled(labels)))
        )
        if not extra_links.isEmpty():
            labels = connected_components(
                labels.toDF("a", "b").union(extra_links.select("a", "b")), _FINAL_LINKS
            )

        connected = materialize(
            self._labelled(labels)
            .filter("is_linked")
            .select("profile", "doc_id", "component")
        )
        component_ids = connected.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        profile_components = join_lookup(
            connected, component_ids, ["component"]
        ).select("profile", "component_id")
        docs = self._per_document(profile_components)
        return docs.selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def links(self) -> DataFrame:
        """Return every link between representatives as ``doc_a, doc_b, similarity``, with ``doc_a <= doc_b``.

        A link applies to all documents that :meth:`membership` maps to those representatives. A self-link means that
        the representative's documents are linked to each other. Unlike :meth:`components`, the output can be
        quadratic in the size of a near-duplicate cluster.
        """
        unlabelled = self.members.withColumn("component", lit(None).cast("bigint"))
        self_pairs = self.members.filter("n_documents > 1").selectExpr(
            "member AS a", "member AS b"
        )
        links = self._overlaps(self._candidates(unlabelled).union(self_pairs))
        for side in "ab":
            ids = self.members.selectExpr(f"member AS {side}", f"doc_id AS id_{side}")
            links = join_lookup(links, ids, [side], is_stored=True)
        return links.selectExpr(
            "least(id_a, id_b) AS doc_a", "greatest(id_a, id_b) AS doc_b", "similarity"
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id, n_shingles, representative``, mapping each row to the minimum id with identical links."""
        docs = self._per_document(
            self.members.selectExpr("profile", "doc_id AS representative")
        )
        return docs.selectExpr(
            "doc_id", "n_shingles", "coalesce(representative, doc_id) AS representative"
        )

    def _may_link(self, overlap: str, size_a: str, size_b: str) -> Column:
        return _meets_threshold(self.threshold, overlap, size_a, size_b)

    def _labelled(self, labels: DataFrame) -> DataFrame:
        """Return the members with their ``component`` and an ``is_linked`` flag, which also counts self-links."""
        members = join_lookup(
            self.members,
            labels.toDF("member", "component"),
            ["member"],
            "left",
            is_stored=True,
        )
        is_linked = col("component").isNotNull() | self._may_link(
            "n_shared", "size", "size"
        )
        return members.withColumns(
            {"is_linked": is_linked, "component": coalesce("component", "member")}
        )

    def _per_document(self, profile_lookup: DataFrame) -> DataFrame:
        docs = self.documents.selectExpr(
            "row", "doc_id", "size AS n_shingles", "profile"
        )
        joined = join_lookup(
            docs.filter("profile IS NOT NULL"), profile_lookup, ["profile"], "left"
        )
        return joined.unionByName(
            docs.filter("profile IS NULL"), allowMissingColumns=True
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return member pairs ``a, b`` whose groups pass the filters, excluding pairs known to share a ``component``.

        A cell is a size-bounded subset of a group within one component. For each shingle, cells in the leader's
        component need not be paired with each other; the remaining cells (``is_outsider``) are paired with all cells.
        """
        cell = F.min("member").over(Window.partitionBy("group", "component", "tile"))
        members = materialize(
            members.select("member", "group", "component", cell.alias("cell"))
        )
        cells = members.filter("member = cell").drop("member")
        leader_components = members.filter("member = group").selectExpr(
            "group AS leader", "component AS home"
        )
        postings = join_lookup(
            self.postings, leader_components, ["leader"], is_stored=True
        )
        entries = join_salted(cells, postings, ["group"], portion_rows=TILE_ROWS)
        entries = entries.withColumn(
            "is_outsider", expr("coalesce(component != home, true)")
        )
        entries = materialize(entries.drop("group", "leader", "leader_size", "home"))

        join_flags = expr("explode(if(is_outsider, array(true, false), array(true)))")
        indexed = entries.filter("is_indexed").withColumn("is_outsider", join_flags)
        pairs = _join_tiled(indexed, entries, ["shingle", "is_outsider"])
        pairs = pairs.filter("coalesce(a.component != b.component, true)")
        pairs = pairs.filter(
            self._may_link("least(a.rest, b.rest)", "a.size", "b.size")
        )
        pairs = pairs.selectExpr(
            "least(a.cell, b.cell) AS a", "greatest(a.cell, b.cell) AS b"
        ).distinct()
        expanded = _join_pair_details(pairs, members.select("cell", "member"), "cell")
        return expanded.filter("a < b OR member_a < member_b").selectExpr(
            "member_a AS a", "member_b AS b"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        return self._overlaps(pairs.filter("a != b").distinct())

    def _overlaps(self, pairs: DataFrame) -> DataFrame:
        """Intersect each member pair's shingle sets and return ``a, b, similarity`` for pairs meeting the threshold."""
        pairs = _join_pair_details(
            pairs, self.documents.select("row", "size", "shared").dropna(), "row"
        )
        # Wrap in explode() so that the optimiser does not recompute the intersection in the filter.
        overlap = explode(array(size(array_intersect("shared_a", "shared_b")))).alias(
            "overlap"
        )
        links = pairs.select("a", "b", "size_a", "size_b", overlap).filter(
            self._may_link("overlap", "size_a", "size_b")
        )
        return links.selectExpr(
            "a", "b", "overlap / (size_a + size_b - overlap) AS similarity"
        )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Deduplicate documents, keeping the one with the minimum id in each :class:`JaccardJoin` component unchanged.

    Documents are dropped by id: rows that share an id are dropped only if each has a smaller id in its component.
    Rows with a null id are always kept, as are rows with no words, which have no links.
    """
    components = JaccardJoin.of(docs, threshold).components()
    drop_ids = (
        components.groupBy("doc_id")
        .agg(expr("bool_and(component_id < doc_id) AS is_copy"))
        .filter("is_copy")
    )
    flagged = join_lookup(
        docs.select("doc_id", struct("*").alias("original")),
        drop_ids,
        ["doc_id"],
        "left",
    )
    return flagged.filter("is_copy IS NULL").select("original.*")


def _meets_threshold(
    threshold: Fraction, overlap: str, size_a: str, size_b: str
) -> Column:
    """Check ``overlap / (size_a + size_b - overlap) >= threshold`` using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size_a} + {size_b})"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, LOWERCASE_TABLE)
    rows, starts, ends = words.windows(width, keep_short=True)
    return rows, words.window_hashes(starts, ends)


def _build_profiles(
    block: pa.Table,
    owners: np.ndarray,
    hashes: np.ndarray,
    magnitudes: np.ndarray,
    threshold: Fraction,
) -> dict:
    """Count each document's distinct shingles, and fingerprint (``profile``) those that share enough to be linked.

    Shingles are stored only on the first row of each profile in a block. ``centrality`` is highest for a document
    that has all of its cluster's common shingles and no unique ones.
    """
    sort_keys = (magnitudes.astype(np.uint64) << _HASH_BITS) | (
        hashes >> (64 - _HASH_BITS)
    )
    unique_keys, key_idx = np.unique(sort_keys, return_inverse=True)
    owners, key_idx = distinct_pairs(owners, key_idx)
    shingles = unique_keys[key_idx].view(np.int64)
    is_shared = shingles >> _HASH_BITS > 1
    sizes, n_shared = (
        np.bincount(rows, minlength=len(block)) for rows in (owners, owners[is_shared])
    )
    shingles = shingles[is_shared]
    offsets = lengths_to_offsets(n_shared)

    profiles = [None] * len(block)
    shared = [None] * len(block)
    centrality = np.zeros(len(block))
    seen = set()
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    ):
        keys = shingles[offsets[row] : offsets[row + 1]]
        profiles[row] = profile = blake2b(
            sizes[row].tobytes() + keys.tobytes(), digest_size=16
        ).digest()
        if profile not in seen:
            seen.add(profile)
            tie_break = int.from_bytes(profile[:4], "big") / 2**32
            shared[row], centrality[row] = (
                keys,
                float(((keys >> _HASH_BITS) - 1).sum()) ** 2 / sizes[row] + tie_break,
            )
    id_columns = {name: block[name] for name in ("row", "doc_id")}
    return {
        **id_columns,
        "size": sizes,
        "profile": profiles,
        "shared": shared,
        "centrality": centrality,
    }


def _group_documents(
    documents: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Collapse documents into members and members into groups. A group's id is that of its most central member."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"({numerator}L * size + {denominator - 1}L) div {denominator}L"
    profiled = documents.filter("profile IS NOT NULL").withColumn(
        "n_shared", expr("array_size(shared)")
    )
    profiled = profiled.withColumn(
        "prefix", expr(f"slice(shared, 1, int(n_shared - {min_overlap} + 1))")
    )
    members = profiled.groupBy("profile").agg(
        F.min("row").alias("member"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_documents"),
        *(
            F.max(name).alias(name)
            for name in ("size", "n_shared", "centrality", "prefix")
        ),
    )
    members = scratch.store(
        members.withColumn("key", expr("unhex(sha1(to_json(struct(size, prefix))))"))
    )
    groups = members.groupBy("key").agg(
        max_by("member", "centrality").alias("group"),
        count("*").alias("n_members"),
        *(
            F.max(name).alias(name)
            for name in ("size", "n_shared", "centrality", "prefix")
        ),
    )
    groups = scratch.store(groups)
    members = members.drop("prefix", "centrality")
    members = join_lookup(
        members, groups.select("key", "group", "n_members"), ["key"], is_stored=True
    )
    tile = pmod(xxhash64("member"), ceil(col("n_members") / TILE_ROWS))
    return (
        materialize(members.withColumn("tile", tile).drop("key", "n_members")),
        groups,
    )


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index, with one row per group and prefix shingle that can produce a candidate pair.

    ``rest`` counts the group's shingles from this position onward, an upper bound on any overlap starting here. The
    smaller set in a link always has ``is_indexed`` set at the first shared shingle. Shingles with identical posting
    lists would generate the same pairs, so only the first is kept. ``leader`` is the shingle's most central group.
    """
    postings = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    postings = postings.withColumn("rest", expr("n_shared - position"))
    postings = postings.withColumn(
        "is_indexed", _meets_threshold(threshold, "rest", "size", "size")
    )
    stats = postings.groupBy("shingle").agg(
        expr("sum(n_members) > 1 AND bool_or(is_indexed) AS is_useful"),
        max_by("group", "centrality").alias("leader"),
        max_by("size", "centrality").alias("leader_size"),
        bit_xor(xxhash64("group")).alias("roster"),
    )
    stats = (
        stats.filter("is_useful")
        .groupBy("leader", "leader_size", "roster")
        .agg(F.min("shingle").alias("shingle"))
    )
    postings = postings.select("shingle", "group", "size", "rest", "is_indexed")
    return join_lookup(postings, stats.drop("roster"), ["shingle"])


def _join_pair_details(pairs: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Join ``details`` to both sides of the pairs ``a, b``, adding the columns ``<name>_a`` and ``<name>_b``.

    The join is skewed because the leader of a near-duplicate cluster appears in almost all of its pairs. Hot keys are
    salted and their details replicated to spread those pairs across tasks. Unreferenced details are not shuffled.
    """
    pairs = materialize(pairs)
    detail_cols = [name for name in details.columns if name != key]
    keys = pairs.select(explode(array("a", "b")).alias(key))
    keys = materialize(
        keys.groupBy(key).agg(ceil(count("*") / TILE_ROWS).alias("n_tiles"))
    )
    details = join_lookup(details, keys, [key], is_stored=True)
    details = details.select(
        key, expr("explode(sequence(0, n_tiles - 1))"), *detail_cols
    )
    for side in "ab":
        pairs = join_lookup(
            pairs,
            keys.filter("n_tiles > 1").toDF(side, "n_tiles"),
            [side],
            "left",
            is_stored=True,
        )
        pairs = pairs.withColumn(
            f"tile_{side}", expr("pmod(xxhash64(a, b), coalesce(n_tiles, 1))")
        ).drop("n_tiles")
    for side in "ab":
        side_details = details.toDF(
            side, *(f"{name}_{side}" for name in ("tile", *detail_cols))
        )
        pairs = pairs.join(side_details.hint("merge"), [side, f"tile_{side}"])
    return pairs.drop("tile_a", "tile_b")


def _join_tiled(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many join returning structs ``a, b``, salting each key's right rows into size-bounded tiles."""
    tile_counts = materialize(
        right.groupBy(*on).agg(ceil(count("*") / TILE_ROWS).alias("n_tiles"))
    )
    left, right = (
        join_lookup(
            df.select(*on, struct("*").alias(side)), tile_counts, on, is_stored=True
        )
        for side, df in (("a", left), ("b", right))
    )
    left = left.select(*on, "a", expr("explode(sequence(0, n_tiles - 1)) AS tile"))
    right = right.select(*on, "b", expr("pmod(xxhash64(b.cell), n_tiles) AS tile"))
    return left.join(right.hint("merge"), [*on, "tile"]).select("a", "b")
