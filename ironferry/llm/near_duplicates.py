"""Near-duplicate detection: MinHash LSH finds candidate pairs, odd sketches filter them, and shingle sets verify them.

A skewed bucket can hold a third of the corpus, so its pairs are never enumerated. Only edges between components matter:

1. Documents with identical shingle sets are merged into one node.
2. Each node is compared with the most central member of its buckets, which finds most components in linear time.
3. In a small bucket, members outside its largest component are then compared with members of all other components.
4. In a large bucket, they are compared only with nodes that share their rarest shingles. This prefix filter is exact
   (Xiao et al., 2008), so it discards no edge between components.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ironferry.llm.batches import apply_text_udf
from ironferry.llm.components import connected_components
from ironferry.llm.frames import narrow_side, stored, materialise_with_metric
from ironferry.llm.sketches import SIGNATURE_SCHEMA, MinHash
from ironferry.sql import sql

# A pair is pruned if its estimated similarity is more than this many standard errors below the threshold.
SKETCH_MARGIN = 5
# A bucket is large if the members outside its largest component would need more than this many comparisons in total.
LARGE_BUCKET_THRESHOLD = 100
MEMBERS_PER_PART = 256
NODE_COLUMNS = ("node", "n_shingles", "component")
TEXT_KEY = "xxhash64(text) AS text_key"


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs using the ``sketch`` and ``shingles`` of each ``node`` in ``sets``."""

    sets: DataFrame
    minhash: MinHash
    threshold: float

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return SQL testing whether sets of these sizes sharing ``overlap`` shingles meet the Jaccard threshold."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return f"{ratio.denominator}L * ({overlap}) >= {ratio.numerator}L * ({size} + {other_size} - ({overlap}))"

    def plausible(self, estimate: str) -> str:
        return f"{estimate} >= {self.threshold - SKETCH_MARGIN * self.minhash.standard_error(self.threshold)}"

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs ``(a, b)`` whose exact similarity meets the threshold. Only the candidates' sets are shuffled."""
        pairs = stored(pairs)
        left_sets, right_sets = (
            self.sets.join(
                narrow_side(pairs.selectExpr(f"{side} AS node").distinct()),
                "node",
                "semi",
            )
            for side in "ab"
        )
        overlap = "size(array_intersect(x.shingles, y.shingles))"
        meets_threshold = self.reached("common", "size(x.shingles)", "size(y.shingles)")
        query = f"""SELECT /*+ MERGE(x, y) */ a, b
                    FROM pairs JOIN firsts x ON x.node = a JOIN seconds y ON y.node = b
                    WHERE exists(array({overlap}), common -> {meets_threshold})"""
        return stored(sql(query, pairs=pairs, firsts=left_sets, seconds=right_sets))


def _merge_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Map each document to a ``node``: the lowest ``doc_id`` with the same shingles, or its own if it has none."""
    fingerprints = sql(
        """SELECT doc_id, n_rows, chosen.*
           FROM (SELECT doc_id, count(*) AS n_rows, min(struct(text_key, fingerprint, n_shingles)) AS chosen
                 FROM signatures GROUP BY doc_id)""",
        signatures=signatures,
    ).transform(stored)
    duplicates = sql(
        "SELECT fingerprint, min(doc_id) AS node FROM sets WHERE n_shingles > 0 GROUP BY 1 HAVING count(*) > 1",
        sets=fingerprints,
    )
    merged = fingerprints.join(narrow_side(duplicates), "fingerprint", "left")
    return merged.selectExpr(
        "doc_id", "n_rows", "text_key", "n_shingles", "coalesce(node, doc_id) AS node"
    )


def _colliding_buckets(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, size, node, n_shingles)`` for buckets containing more than one node."""
    node_signatures = signatures.join(
        narrow_side(nodes), ["doc_id", "text_key"], "semi"
    )
    members = node_signatures.selectExpr(
        "explode(buckets) AS bucket", "doc_id AS node", "n_shingles"
    )
    collisions = sql(
        "SELECT bucket, count(*) AS size FROM members GROUP BY bucket HAVING size > 1",
        members=members,
    )
    return stored(members.join(narrow_side(collisions), "bucket").distinct())


def _compute_shingle_sets(
    documents: DataFrame, signatures: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return sketches and shingles for ``nodes``. Rereading their text is cheaper than storing every document's set."""
    keys = ["doc_id", "text_key"]
    nodes = narrow_side(nodes)
    texts = (
        documents.selectExpr("doc_id", TEXT_KEY, "text")
        .join(nodes, keys, "semi")
        .dropDuplicates(keys)
    )
    sketches = (
        signatures.select(*keys, "sketch")
        .join(nodes, keys, "semi")
        .dropDuplicates(keys)
    )
    shingles = apply_text_udf(minhash.shingle_sets, "array<bigint>").alias("shingles")
    return stored(
        texts.join(sketches.hint("merge"), keys).select(
            expr("doc_id AS node"), "sketch", shingles
        )
    )


def _pivot_pairs(members: DataFrame, verifier: _PairVerifier) -> DataFrame:
    """Pair each node with the most similar and the most central of its buckets' pivots that pass the sketch filter.

    A bucket's pivot is the member with the largest sum of bucket sizes. This is typically the original among edited
    copies, or the document with the least extra text among those that share a passage.
    """
    pivots = sql(
        """SELECT bucket, max(company) AS company, max(struct(company, -n_shingles, node)).node AS b
           FROM (SELECT *, sum(size) OVER (PARTITION BY node) AS company FROM members) GROUP BY bucket""",
        members=members,
    )
    return sql(
        f"""
        WITH estimated AS (
            SELECT a, b, company, {verifier.minhash.similarity("x.sketch", "y.sketch")} AS estimate
            FROM (SELECT DISTINCT node AS a, b, company FROM members JOIN pivots USING (bucket) WHERE node != b)
            JOIN sets x ON x.node = a JOIN sets y ON y.node = b)
        SELECT a, explode(array_distinct(array(max(struct(estimate, b)).b, max(struct(company, b)).b))) AS b
        FROM estimated WHERE {verifier.plausible("estimate")} GROUP BY a""",
        members=members,
        pivots=narrow_side(pivots),
        sets=verifier.sets,
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(narrow_side(components), "node", "left").withColumn(
        "component", expr("coalesce(component, node)")
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bucket's ``size``, ``main`` component and ``meetings``.

    ``meetings`` is the number of comparisons needed. The main component is the largest overall, which keeps large
    components off the probe side. ``crowded`` marks large buckets, and also small ones whose members are all in large
    buckets already, since including those adds no cost.
    """
    members = _with_component(members, components)
    bucket_stats = sql(
        """SELECT bucket, sum(size) AS size, max(rank).component AS main, min(smallest) AS smallest,
                  (sum(size) - max(rank).size) * double(sum(size)) AS meetings
           FROM (SELECT bucket, count(*) AS size, min(n_shingles) AS smallest,
                        struct(overall, count(*) AS size, component) AS rank
                 FROM members LEFT JOIN sizes USING (component) GROUP BY bucket, component, overall)
           GROUP BY bucket HAVING count(*) > 1""",
        members=members,
        sizes=narrow_side(
            components.groupBy("component").agg(expr("count(*) AS overall"))
        ),
    )
    return sql(
        f"""SELECT *, bool_and(in_crowd) OVER (PARTITION BY bucket, IF(meetings > {LARGE_BUCKET_THRESHOLD}, node, NULL)) AS crowded
            FROM (SELECT *, max(meetings) OVER (PARTITION BY node) > {LARGE_BUCKET_THRESHOLD} AS in_crowd FROM members)""",
        members=members.select("bucket", *NODE_COLUMNS).join(
            narrow_side(bucket_stats), "bucket"
        ),
    )


def _rebucket_by_rare_shingles(
    crowded: DataFrame, verifier: _PairVerifier
) -> tuple[DataFrame, DataFrame]:
    """Split large buckets by prefix filtering, returning the probe nodes and members for ``_cross_component_pairs``.

    Probe nodes are those outside a bucket's main component. If the rarest shingle one shares with another component
    is its ``reach``-th most frequent, their overlap is at most ``reach``. Each shingle whose bound could meet the
    threshold therefore becomes a bucket of the nodes containing it. Most probe nodes have too many shingles of their
    own to qualify, and aggregations prune them before any hot key is joined.
    """

    def can_meet_threshold(overlap: str) -> str:
        return verifier.reached(overlap, "n_shingles", f"greatest(smallest, {overlap})")

    def explode_shingles(nodes: DataFrame) -> DataFrame:
        return verifier.sets.join(narrow_side(nodes), "node").selectExpr(
            *nodes.columns, "explode(shingles) AS bucket"
        )

    inverted_index = explode_shingles(crowded.select(*NODE_COLUMNS).distinct())
    shingle_stats = sql(
        """SELECT bucket, count(*) AS size, IF(min(component) = max(component), min(node), NULL) AS owner
           FROM holders GROUP BY bucket""",
        holders=inverted_index,
    ).transform(stored)
    candidates = sql(
        f"""SELECT * EXCEPT (owned)
            FROM (SELECT node, n_shingles, component, min(smallest) AS smallest
                  FROM crowded WHERE component != main GROUP BY ALL)
            LEFT JOIN (SELECT owner AS node, count(*) AS owned FROM shingles GROUP BY owner) USING (node)
            WHERE {can_meet_threshold("n_shingles - coalesce(owned, 0)")}""",
        crowded=crowded,
        shingles=shingle_stats,
    )
    probe_nodes = sql(
        f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node ORDER BY size DESC, bucket) AS reach
                           FROM own JOIN shingles USING (bucket) WHERE owner IS NULL)
            WHERE {can_meet_threshold("reach")}""",
        own=explode_shingles(candidates),
        shingles=shingle_stats.hint("merge"),
    ).transform(stored)
    return probe_nodes, inverted_index.join(
        narrow_side(probe_nodes.select("bucket", "size").distinct()), "bucket"
    )


def _cross_component_pairs(
    outsiders: DataFrame, members: DataFrame, verifier: _PairVerifier
) -> DataFrame:
    """Return candidate pairs between ``outsiders`` and members of other components. Large buckets are salted."""
    n_salts = f"ceil(size / {MEMBERS_PER_PART})"
    sketches = verifier.sets.select("node", "sketch")
    return sql(
        f"""
        SELECT /*+ MERGE(y) */ greatest(x.node, y.node) AS a, least(x.node, y.node) AS b
        FROM (SELECT *, explode(sequence(0, {n_salts} - 1)) AS part FROM outsiders) x
        JOIN (SELECT *, pmod(xxhash64(node), {n_salts}) AS part FROM members) y USING (bucket, part)
        WHERE x.component != y.component
          AND {verifier.reached("least(x.reach, y.n_shingles)", "x.n_shingles", "y.n_shingles")}
          AND {verifier.plausible(verifier.minhash.similarity("x.sketch", "y.sketch"))}""",
        outsiders=outsiders.join(sketches, "node"),
        members=members.join(sketches, "node"),
    )


def _find_components(members: DataFrame, verifier: _PairVerifier) -> DataFrame:
    initial_components = connected_components(
        verifier.confirmed(_pivot_pairs(members, verifier))
    )
    members, max_comparisons = materialise_with_metric(
        _unresolved_members(members, initial_components), "max(meetings)"
    )
    if not max_comparisons:
        return initial_components
    small_buckets = members.where("NOT crowded")
    pairs = _cross_component_pairs(
        small_buckets.where("component != main").selectExpr("*", "n_shingles AS reach"),
        small_buckets,
        verifier,
    )
    if max_comparisons > LARGE_BUCKET_THRESHOLD:
        pairs = pairs.union(
            _cross_component_pairs(
                *_rebucket_by_rare_shingles(members.where("crowded"), verifier),
                verifier,
            )
        )
    edges = verifier.confirmed(pairs.distinct())
    return (
        initial_components
        if edges.isEmpty()
        else connected_components(edges.union(initial_components))
    )


def near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``. ``component_id`` is the lowest ``doc_id`` in the connected
    component, and that document is marked ``kept``. A lower threshold needs more or shorter bands.

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and is never linked.
    The ``n_rows`` rows sharing a ``doc_id`` count as one document, using the text with the lowest hash. Rows with a
    null ``doc_id`` cannot be linked and are excluded. Other columns are ignored, and empty input returns no rows.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    hashed = documents.select(
        "doc_id",
        expr(TEXT_KEY),
        apply_text_udf(minhash.signatures, SIGNATURE_SCHEMA).alias("signature"),
    )
    signatures = stored(hashed.select("doc_id", "text_key", "signature.*"))
    merged = _merge_identical_shingle_sets(signatures)
    nodes = merged.where("doc_id = node")
    members = _colliding_buckets(signatures, nodes.select("doc_id", "text_key"))
    candidates = nodes.join(members.select("node").distinct(), "node", "semi").select(
        "doc_id", "text_key"
    )
    verifier = _PairVerifier(
        _compute_shingle_sets(documents, signatures, candidates, minhash),
        minhash,
        threshold,
    )
    return _with_component(merged, _find_components(members, verifier)).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all columns, per ``near_duplicate_groups`` group. Rows with a null ``doc_id`` are retained."""
    groups = near_duplicate_groups(documents, threshold, minhash)
    duplicates, n_duplicate_ids = materialise_with_metric(
        groups.where("NOT kept OR n_rows > 1"), "count_if(kept)"
    )
    excluded_ids = narrow_side(duplicates.select("doc_id"))
    remaining = documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "anti"
    )
    if not n_duplicate_ids:
        return remaining
    deduplicated = sql(
        """SELECT inline(array(min_by(row, struct(xxhash64(row.text), to_json(row)))))
           FROM (SELECT struct(*) AS row FROM documents) SEMI JOIN kept ON row.doc_id = doc_id GROUP BY row.doc_id""",
        documents=documents,
        kept=narrow_side(duplicates.where("kept").select("doc_id")),
    )
    return remaining.union(deduplicated)
