"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Order shingles by corpus frequency and index each set by its rarest shingles (prefix filtering).
   Identical sets are deduplicated before the join.
2. Group sets that often share posting lists into families. This only affects how work is
   distributed: a group of near-duplicates takes a few entries per list instead of one per member.
3. Probe the posting lists block by block to generate candidate family pairs.
4. Split families into bounded chunks and verify each chunk pair, deriving each set's overlaps from
   those of a similar set. Tasks emit only match counts and a spanning forest.
5. Merge the spanning forests into connected components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from docferry.llm.components import find_component_roots
from docferry.llm.frames import (
    alias_passthrough_columns,
    require_positive,
    restore_passthrough_columns,
    aggregate_counters,
)
from docferry.llm.set_skipping import (
    OverlapIndex,
    JaccardThreshold,
    probe_posting_list,
    min_reachable_ids,
)
from docferry.llm.words import Words, distinct, to_list_array, text_udf
from docferry.runtime import materialize
from docferry.sources.files import Location

# Hash buckets for counting shingles. Collisions change the shingle order, which only affects speed.
_NUM_COUNTERS = 1 << 22
# Long posting lists are salted into partitions of about this many entries.
_LIST_ENTRIES = 1024
_CHUNK_SHINGLES = 250_000

_WITNESS_COLUMNS = ["family", "partner", "seen", "needed"]


def jaccard_components(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, chunk_sets: int = 512
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their ``width``-word shingle sets.

    Two documents match if they score at least ``similarity``; no matching pair is missed. Returns
    one row per ``doc_id`` with ``n_shingles``, ``n_links`` (the number of other documents it
    matches) and ``component_id`` (the smallest id in its connected component). Shingles are
    compared by 64-bit hash after ASCII case folding. Each task compares two chunks of about
    ``chunk_sets`` sets each.

    Texts are never truncated, and a text shorter than ``width`` words is a single shingle. Null or
    blank texts have no shingles and match nothing. Rows with the same id are deduplicated to the
    text with the most shingles. Rows with a null id and any other columns are ignored. Empty input
    returns an empty result.
    """
    return _cluster_similar_documents(docs, width, similarity, chunk_sets).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, chunk_sets: int = 512
) -> DataFrame:
    """Keep only the row with the smallest id in each ``jaccard_components`` cluster, unchanged.

    Rows with a null id are not compared and are always kept.
    """
    components = _cluster_similar_documents(docs, width, similarity, chunk_sets)
    root_keys = components.filter("doc_id = component_id").select("doc_id", "text_hash")
    rows = docs.select(*_document_key(), *alias_passthrough_columns(docs.columns))
    deduped = rows.join(root_keys, root_keys.columns, "left_semi").dropDuplicates(
        root_keys.columns
    )
    return restore_passthrough_columns(
        deduped.unionByName(rows.filter("doc_id IS NULL")), docs.columns, {}
    )


def _document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _cluster_similar_documents(
    docs: DataFrame, width: int, similarity: float, chunk_sets: int
) -> DataFrame:
    require_positive(width=width, similarity=similarity, chunk_sets=chunk_sets)
    if similarity > 1:
        raise ValueError(f"similarity must be at most 1, not {similarity}")
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    texts = docs.select(*_document_key(), "text").filter("doc_id IS NOT NULL")

    with Location.temporary(docs.sparkSession, "jaccard") as temp_dir:
        folder = str(temp_dir)
        profiles = materialize(
            _build_set_profiles(texts, width, threshold), "profiles", folder
        )
        documents = (
            profiles.groupBy("doc_id")
            .agg(F.max(struct("size", "text_hash", "digest")).alias("chosen"))
            .select("doc_id", "chosen.*")
        )
        postings = materialize(_shared_postings(profiles), "postings", folder)
        sets = materialize(_deduplicate_sets(documents, postings), "sets", folder)
        candidates = _find_candidate_families(postings, sets, threshold)
        pairs = materialize(
            _pairs_to_verify(candidates, sets, chunk_sets), "pairs", folder
        )
        chunks = materialize(_build_chunks(pairs, sets, texts, width), "chunks", folder)
        links = materialize(_verify_pairs(pairs, chunks, threshold), "links", folder)
        return materialize(
            _with_components(documents, sets, links, folder), "components"
        )


def _with_components(
    documents: DataFrame, sets: DataFrame, links: DataFrame, folder: str
) -> DataFrame:
    edges = links.filter("doc_id > root").selectExpr(
        "doc_id AS child", "root AS parent"
    )
    roots = find_component_roots(edges, folder).withColumnRenamed("child", "doc_id")
    set_components = (
        sets.join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(roots, "doc_id", "left")
        .selectExpr(
            "digest",
            "nvl(parent, doc_id) AS root",
            "nvl(links, 0) + copies - 1 AS links",
        )
    )
    return documents.join(set_components, "digest", "left").selectExpr(
        "doc_id",
        "bigint(size) AS n_shingles",
        "nvl(root, doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
        "text_hash",
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [distinct(hashes) for hashes in Words(texts, fold_case=True).shingles(width)]


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles >> 32 & _NUM_COUNTERS - 1


def _build_set_profiles(
    texts: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each set's size, digest and prefix, with a partition count per prefix shingle."""

    def count_shingles(counters: np.ndarray, batch: pa.Array) -> None:
        np.add.at(
            counters, _counter_index(np.concatenate(_shingle_sets(batch, width))), 1
        )

    counters = aggregate_counters(texts, count_shingles, _NUM_COUNTERS)
    # Subtract the median as collision noise; the excess is attributed to one frequent shingle.
    excess = np.clip(
        counters - int(np.median(counters)), -(2**31), 2**31 - 1
    ).astype(np.int32)
    frequencies = texts.sparkSession.sparkContext.broadcast(excess)

    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = _shingle_sets(batch, width)
        prefixes = []
        parts = []
        for shingles in sets:
            frequency = frequencies.value[_counter_index(shingles)].astype(np.int64)
            rarest = np.sort(frequency << 32 | np.arange(len(shingles)))
            rarest = rarest[: threshold.prefix(len(shingles))]
            prefixes.append(shingles[rarest & 0xFFFFFFFF])
            parts.append(
                (np.maximum(rarest >> 32, 0) // _LIST_ENTRIES + 1).astype(np.int32)
            )
        columns = {
            "size": pa.array([len(shingles) for shingles in sets], pa.int32()),
            "digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            "shingle": to_list_array(prefixes),
            "parts": to_list_array(parts),
        }
        return pa.record_batch(columns).to_struct_array()

    profile_udf = text_udf(
        profile_batch, "size int, digest binary, shingle array<long>, parts array<int>"
    )
    profiles = texts.select("doc_id", "text_hash", profile_udf("text").alias("profile"))
    return profiles.select("doc_id", "text_hash", "profile.*")


def _hash_partition(key: str, parts: str) -> Column:
    return pmod(xxhash64(key), col(parts)).cast("int")


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _shared_postings(profiles: DataFrame) -> DataFrame:
    """Build postings, dropping singleton lists. ``leader`` is a list partition's smallest id."""
    entries = posexplode(arrays_zip("shingle", "parts")).alias("position", "entry")
    # Round up to a power of two so near-duplicates are partitioned consistently across lists.
    parts = F.pow(2, ceil(log2("entry.parts"))).cast("int").alias("parts")
    window = Window.partitionBy("shingle", _hash_partition("doc_id", "parts"))
    return (
        profiles.select("doc_id", "size", entries)
        .select("doc_id", "size", "position", "entry.shingle", parts)
        .withColumns(
            {
                "leader": F.min("doc_id").over(window),
                "last": F.max("doc_id").over(window),
            }
        )
        .filter("leader < last OR parts > 1")
        .drop("last")
    )


def _deduplicate_sets(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per distinct set with its smallest id, number of ``copies`` and ``family``.

    A set's family is its most frequent leader, or its own id if that count could be due to chance.
    """
    families = (
        postings.groupBy("doc_id", "size", "leader")
        .count()
        .filter("count > size / 32")
        .groupBy("doc_id")
        .agg(min_by("leader", struct(-col("count"), "leader")).alias("family"))
    )
    return (
        documents.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("text_hash", "doc_id").alias("text_hash"),
            F.count("*").alias("copies"),
        )
        .join(families, "doc_id", "left")
        .withColumn("family", coalesce("family", "doc_id"))
    )


def _find_candidate_families(
    postings: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return pairs (``family`` < ``partner``) that share enough prefix shingles to allow a match."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (
                field.to_numpy().tolist()
                for field in batch["entries"].flatten().flatten()
            )
            entries, pair_counts = zip(*fields), {}
            for length in batch["entries"].value_lengths().to_pylist():
                posting_list = [next(entries) for _ in range(length)]
                for pair, required in probe_posting_list(
                    posting_list, threshold
                ).items():
                    hits, min_required = pair_counts.get(pair, (0, required))
                    pair_counts[pair] = hits + 1, min(min_required, required)
            rows = np.array(
                [pair + counts for pair, counts in pair_counts.items()], np.int64
            )
            yield pa.record_batch(list(rows.reshape(-1, 4).T), _WITNESS_COLUMNS)

    # Probe each pair of partitions of a long posting list in a separate task.
    parts = _hash_partition("family", "parts"), col("other_part")
    return (
        postings.join(sets.select("doc_id", "family"), "doc_id")
        .groupBy("shingle", "parts", "family", "size")
        .agg(F.min("position").alias("position"))
        .withColumn("other_part", _explode_range("parts"))
        .groupBy("shingle", least(*parts), greatest(*parts))
        .agg(
            sort_array(collect_list(struct("size", "position", "family"))).alias(
                "entries"
            ),
            (F.min("family") < F.max("family")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .select("entries")
        .mapInArrow(probe_batches, "family long, partner long, seen long, needed long")
        .groupBy("family", "partner")
        .agg((F.sum("seen") >= F.min("needed")).alias("is_candidate"))
        .filter("is_candidate")
        .drop("is_candidate")
    )


def _pairs_to_verify(
    candidates: DataFrame, sets: DataFrame, chunk_sets: int
) -> DataFrame:
    """Return the candidate pairs plus within-family pairs, with the chunk count of each side."""
    n_chunks = ceil(
        greatest(F.count("*") / chunk_sets, F.sum("size") / _CHUNK_SHINGLES)
    )
    families = sets.groupBy("family").agg(
        F.count("*").alias("n_sets"), n_chunks.alias("n_chunks")
    )
    self_pairs = families.filter("n_sets > 1").selectExpr("family", "family AS partner")
    return (
        candidates.union(self_pairs)
        .join(families.selectExpr("family", "int(n_chunks) AS n_chunks"), "family")
        .join(
            families.selectExpr("family AS partner", "int(n_chunks) AS n_others"),
            "partner",
        )
    )


def _build_chunks(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Collect the full shingle sets of each family in ``pairs`` into chunks of ``members``."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return to_list_array(_shingle_sets(batch, width))

    both_sides = expr(
        "stack(2, family, n_chunks, partner, n_others) AS (family, n_chunks)"
    )
    shingles = text_udf(compute_shingles, "array<long>")("text")
    member = struct("doc_id", "copies", shingles.alias("shingles"))
    return (
        sets.join(pairs.select(both_sides).distinct(), "family")
        .join(texts, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
        .select(
            "family",
            _hash_partition("doc_id", "n_chunks").alias("chunk"),
            member.alias("member"),
        )
        .groupBy("family", "chunk")
        .agg(collect_list("member").alias("members"))
    )


def _verify_pairs(
    pairs: DataFrame, chunks: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each matched set's match count (``links``) and local ``root`` per chunk pair."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_pairs = zip(batch["members"], batch["partners"])
            matches = np.hstack(
                [_compare_chunks(a.values, b.values, threshold) for a, b in chunk_pairs]
            )
            yield pa.record_batch(list(matches), ["doc_id", "root", "links"])

    cross_pairs = (
        pairs.withColumn("chunk", _explode_range("n_chunks"))
        .repartition("family", "partner", "chunk")
        .withColumn("other", _explode_range("n_others"))
        .filter("family < partner OR chunk < other")
        .join(chunks.toDF("partner", "other", "partners"), ["partner", "other"])
        .join(chunks, ["family", "chunk"])
        .select("members", "partners")
    )
    self_pairs = chunks.filter(array_size("members") > 1).select("members")
    chunk_pairs = cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
    return chunk_pairs.mapInArrow(verify_batches, "doc_id long, root long, links long")


def _compare_chunks(
    members: pa.StructArray,
    partners: pa.StructArray | None,
    threshold: JaccardThreshold,
) -> np.ndarray:
    """Compare two chunks, or one with itself; return ids, roots and match counts as three rows."""
    ids, copies, sizes, sets = chunk = _unpack_chunk(members)
    other_chunk = chunk if partners is None else _unpack_chunk(partners)
    other_ids, other_copies, other_sizes, other_sets = other_chunk
    overlaps = OverlapIndex(other_sets).overlaps(sets)
    is_match = overlaps >= threshold.overlap(sizes[:, None], other_sizes)
    roots, other_roots = min_reachable_ids(is_match, ids, other_ids)
    if partners is None:
        result = np.array([ids, roots, is_match @ copies - copies])
    else:
        sides = [ids, roots, is_match @ other_copies], [
            other_ids,
            other_roots,
            copies @ is_match,
        ]
        result = np.hstack(sides)
    return result[:, result[2] > 0]


def _unpack_chunk(
    chunk: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    ids, copies, sets = chunk.flatten()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = np.split(sets.flatten().to_numpy(), np.cumsum(sizes)[:-1])
    return ids.to_numpy(), copies.to_numpy(), sizes, shingles
