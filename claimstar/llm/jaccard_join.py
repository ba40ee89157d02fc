"""Cluster near-duplicate documents by Jaccard similarity of word shingles, with no false negatives.

Similar pairs (links) are found by the metric-space join in :mod:`claimstar.llm.metric_join`.
Unrelated texts are all close to the maximum distance from any pivot, so with a single region for
the whole corpus every text would fall in every window. Two lossless steps therefore build the
initial regions for the join:

1. Signature filtering: prune texts that share too few signatures with other texts to have a link.
2. Prefix filtering: two remaining texts can link only if they share one of their rarest shingles.
   Texts connected in this way start in the same region.

Exact duplicates are processed only once. Shingles and signatures are compared by 64-bit hashes,
and texts and shingle sets by 128-bit digests.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    unhex,
    when,
    xxhash64,
)

from claimstar.llm import columnar
from claimstar.llm.frames import (
    materialize_and_clean_up,
    private_name,
    sliced_udf,
    with_struct_fields,
)
from claimstar.llm.metric_join import RegionSize, join_regions
from claimstar.llm.shingles import Similarity, to_list_array
from claimstar.operators.components import connected_components
from claimstar.operators.joins import prefilter_by_keys, skew_safe_join
from claimstar.runtime.scratch import materialize


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    region_size: RegionSize = RegionSize(),
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``component_id`` is the smallest key in the row's connected component, and ``n_links`` counts
    the other rows that it links to directly. The similarity threshold is inclusive.

    Null or blank texts have no shingles or links. Long texts are not truncated. Duplicate rows link
    to each other and each appear in the output. A row with a null key links like any other, but
    ``component_id`` is null only if every key in the component is null. Other columns are not read,
    and empty input produces empty output.
    """
    texts = _with_text_keys(docs, key, text)
    doc_keys = materialize(texts.drop("text"), "text-keys")
    clusters = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _cluster_texts(texts, doc_keys, similarity, region_size),
    )
    return skew_safe_join(doc_keys, clusters, ["text_key"], "left", "id").select(
        col("id").alias(key),
        expr("bigint(coalesce(size, 0)) AS n_shingles"),
        expr("coalesce(leader.id, id) AS component_id"),
        expr("coalesce(n_links, 0) AS n_links"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    region_size: RegionSize = RegionSize(),
) -> DataFrame:
    """Keep the row with the smallest key in each :func:`jaccard_join` component, unchanged.

    Null keys sort last and ties are broken arbitrarily. Rows with null or blank text have no links
    and are all kept.
    """
    texts = _with_text_keys(docs, key, text)
    clusters = materialize_and_clean_up(
        docs.sparkSession, lambda: _cluster_texts(texts, texts, similarity, region_size)
    )
    digest_col = private_name("text")
    row_number_col = private_name("place")
    representatives = clusters.filter("text_key = leader.text_key").select(
        col("text_key").alias(digest_col)
    )
    dedup_window = Window.partitionBy(digest_col).orderBy(asc_nulls_last(key))
    return (
        docs.filter(_has_words(text))
        .withColumn(digest_col, _digest(text))
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(representatives, digest_col, "left_semi")
        .drop(digest_col, row_number_col)
        .unionByName(docs.filter(~_has_words(text)))
    )


def _has_words(text: str) -> Column:
    return coalesce(col(text).rlike(r"[^\x20\x09-\x0D]"), lit(False))


def _digest(text: str) -> Column:
    return unhex(md5(text))


def _with_text_keys(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``id``, ``text``, its digest ``text_key`` (null if blank) and 64-bit hash ``tag``."""
    return docs.select(
        col(key).alias("id"),
        col(text).alias("text"),
        when(_has_words(text), _digest(text)).alias("text_key"),
        xxhash64(text).alias("tag"),
    )


def _cluster_texts(
    texts: DataFrame,
    doc_keys: DataFrame,
    similarity: Similarity,
    region_size: RegionSize,
) -> DataFrame:
    """Return shingle set ``size``, ``n_links`` and component ``leader`` for each ``text_key``."""
    distinct_texts = materialize(
        doc_keys.groupBy("text_key", "tag")
        .agg(count("*").alias("copies"), F.min("id").alias("id"))
        .filter("text_key IS NOT NULL")
        .join(_find_isolated_texts(texts, similarity), "tag", "left")
        .selectExpr(
            "text_key",
            "copies",
            "size",
            "struct(id IS NULL AS last, id, text_key) AS leader",
        ),
        "texts",
    )
    candidates = _shingle_candidates(
        texts,
        materialize(distinct_texts.filter("size IS NULL"), "suspects"),
        similarity,
    )
    shingle_sets = materialize(
        candidates.groupBy("set_key").agg(
            F.min("node").alias("node"),
            F.sum("copies").alias("copies"),
            F.min("leader").alias("leader"),
        ),
        "sets",
    )
    initial_regions = (
        _assign_initial_regions(candidates, similarity)
        .join(shingle_sets.select("node", "copies"), "node")
        .join(candidates.select("node", "shingles"), "node")
    )
    components = _resolve_components(
        shingle_sets,
        materialize(join_regions(initial_regions, similarity, region_size), "links"),
    )
    columns = ["text_key", "size", "leader", "n_links"]
    clustered = skew_safe_join(
        candidates.drop("leader"), components, ["set_key"], "inner", "text_key"
    )
    isolated = distinct_texts.filter("size IS NOT NULL").withColumn(
        "n_links", col("copies") - 1
    )
    return clustered.select(*columns).unionByName(isolated.select(*columns))


def _find_isolated_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``tag`` and ``size`` for texts whose signatures rule out a link to any other text."""

    def compute_signatures(batch: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(batch)
        signatures = to_list_array(
            [similarity.signatures(shingles) for shingles in shingle_sets]
        )
        return columnar.to_struct_array(
            size=[len(shingles) for shingles in shingle_sets], signatures=signatures
        )

    def get_isolation_thresholds(sizes: pa.Array) -> pa.Array:
        indices, distinct_sizes = columnar.dictionary_encode(sizes)
        thresholds = map(similarity.signatures_to_isolate, distinct_sizes.to_pylist())
        return pa.array(thresholds, pa.int64()).take(indices)

    with_signatures = with_struct_fields(
        texts,
        sliced_udf(compute_signatures, "size int, signatures array<long>")("text"),
    )
    return (
        with_signatures.select("tag", "size", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(
            F.min("tag").alias("tag"),
            F.max("tag").alias("last"),
            F.max("size").alias("size"),
        )
        .filter("tag = last")
        .groupBy("tag")
        .agg(F.max("size").alias("size"), count("*").alias("own"))
        .filter(col("own") >= arrow_udf(get_isolation_thresholds, "long")("size"))
        .drop("own")
    )


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``shingles``, their ``size`` and ``set_key``, and a ``node`` id to each candidate."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(batch)
        return columnar.to_struct_array(
            set_key=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            size=[len(shingles) for shingles in shingle_sets],
            shingles=to_list_array(shingle_sets),
        )

    candidate_texts = (
        prefilter_by_keys(texts.select("text_key", "text"), candidates, ["text_key"])
        .dropDuplicates(["text_key"])
        .join(candidates, "text_key")
    )
    fields = sliced_udf(
        compute_shingles, "set_key binary, size int, shingles array<long>"
    )("text")
    shingled = with_struct_fields(candidate_texts, fields).drop("text")
    return materialize(
        shingled.withColumn("node", monotonically_increasing_id()), "shingles"
    )


def _assign_initial_regions(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign a ``region`` to each ``node`` that may have a link, so that no link crosses regions.

    Uses prefix filtering: a set shares at least ``percent`` of its shingles with any match. If that
    minimum overlap is ``k`` shingles, the rarest shared shingle always remains after each set drops
    its ``k - 1`` most frequent ones.
    """
    node_shingles = candidates.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = node_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    prefix_shingles = materialize(
        skew_safe_join(node_shingles, shared_shingles, ["shingle"], "inner", "node")
        .withColumn("place", row_number().over(frequency_window))
        .filter(f"100L * place >= {similarity.percent}L * size")
        .select("shingle", col("node").alias("a")),
        "rare-shingles",
    )
    # Spark can split skewed join partitions only if neither side comes from an aggregate.
    min_nodes = materialize(
        prefix_shingles.groupBy("shingle").agg(F.min("a").alias("b")), "first-holders"
    )
    edges = skew_safe_join(prefix_shingles, min_nodes, ["shingle"], "inner", "a")
    components = connected_components(candidates.select("node"), edges)
    return components.filter("size > 1").selectExpr("node", "component AS region")


def _resolve_components(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component representative (``leader``) for each ``set_key``."""
    components = connected_components(
        shingle_sets.select("node"), links.selectExpr("node AS a", "root AS b")
    )
    members = materialize(
        shingle_sets.join(components, "node")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "set_key", "component", "leader", "nvl(links, 0) + copies - 1 AS n_links"
        ),
        "components",
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("leader").alias("leader")),
        "component-leaders",
    )
    return skew_safe_join(
        members.drop("leader"), representatives, ["component"], "inner", "set_key"
    )
