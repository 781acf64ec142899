"""SimHash near-duplicate detection using the generalised pigeonhole principle.

Split the 64 bits into partitions and give partition ``i`` a threshold ``t[i]`` of -1 or more. If
the values ``t[i] + 1`` sum to ``max_distance + 1``, then two fingerprints within that Hamming
distance are within the threshold of at least one partition (Qin et al., "GPH: Similarity Search in
Hamming Space", 2018). This holds for any such thresholds, so each fingerprint can use its cheapest:

1. Correlated bits are grouped, which confines data skew to a few partitions.
2. Fixed-size histograms estimate the candidate count for each fingerprint and threshold.
3. Dynamic programming allocates the thresholds so as to avoid hot buckets.
4. Each fingerprint probes the buckets within its thresholds and verifies the candidates.

The estimates affect only the cost. The result always equals that of an all-pairs comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.operators.graph_joins import connected_components
from joblens.operators.merge import disable_broadcast
from joblens.operators.snapshots import snapshot

FINGERPRINT_BITS = 64
# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
CHUNK_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 30
# Larger buckets are salted into bands of about this many members to spread them across tasks.
BAND_MEMBERS = 2000

_SHINGLE_BATCH_SIZE = 65_536
_PROBE_BATCH_SIZE = 500_000

Batches = Iterator[pa.RecordBatch]


def _compute_simhash(content: bytes, shingle_words: int, seed: int) -> bytes:
    """Return the per-bit majority vote of a text's shingle hashes as big-endian bytes."""
    words = content.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(seed))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return np.packbits(2 * votes > n_shingles).tobytes()


def _fingerprint_batches(shingle_words: int, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        texts = (content.as_py() or b"" for content in batch["content"])
        packed = b"".join(_compute_simhash(text, shingle_words, seed) for text in texts)
        fingerprints = np.frombuffer(packed, ">i8").astype(np.int64)
        yield batch.drop_columns("content").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1


def _build_bit_mask(bits: tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _count_in_partition(
    tally: Callable[[np.ndarray], np.ndarray], batches: Batches
) -> Batches:
    counts = np.ravel(
        sum(tally(_unpack_bits(batch["fingerprint"].to_numpy())) for batch in batches)
    )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_cells, "count": counts[nonzero_cells].astype(np.int64)}
    )


def _aggregate_counts(
    rows: DataFrame, tally: Callable[[np.ndarray], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum the ``tally`` counts over all fingerprints; ``shape`` bounds what the driver collects."""
    partial_counts = rows.mapInArrow(
        partial(_count_in_partition, tally), "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(math.prod(shape))
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(shape)


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    return bits.T.astype(float) @ bits.astype(float)


def group_correlated_bits(
    joint_probs: np.ndarray, partitions: int
) -> list[tuple[int, ...]]:
    """Build equal-width bit partitions by greedily adding the bit that adds the least entropy.

    ``joint_probs[a, b]`` is the fraction of fingerprints that have both bits set.
    """

    def entropy(*probs: np.ndarray) -> np.ndarray:
        return -sum(p * np.log2(np.maximum(p, 1e-12)) for p in probs)

    p_set = np.diag(joint_probs)
    marginal_entropy = entropy(p_set, 1 - p_set)
    p_first_only = p_set[:, None] - joint_probs
    p_second_only = p_set - joint_probs
    p_neither = 1 - joint_probs - p_first_only - p_second_only
    conditional_entropy = (
        entropy(joint_probs, p_first_only, p_second_only, p_neither)
        - marginal_entropy[:, None]
    )

    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(partitions, 0, -1):
        group, added_entropy = [], marginal_entropy
        for _ in range(len(unassigned) // remaining):
            group.append(unassigned.pop(int(np.argmin(added_entropy[unassigned]))))
            added_entropy = np.minimum(added_entropy, conditional_entropy[group[-1]])
        groups.append(tuple(group))
    return groups


def _split_into_chunks(partition: tuple[int, ...]) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / CHUNK_BITS))


def _compute_chunk_values(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def _compute_chunk_histograms(pieces: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    chunk_values = (_compute_chunk_values(bits, chunk) for chunk in pieces)
    return np.stack(
        [np.bincount(values, minlength=2**CHUNK_BITS) for values in chunk_values]
    )


def _compute_distance_distribution(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the total relative frequency at each exact Hamming distance from each chunk value."""
    distribution = np.zeros((max_distance + 1, len(frequencies)))
    values = np.arange(len(frequencies))
    distribution[0] = frequencies
    for bit in range(CHUNK_BITS):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee full recall, by partition and fingerprint.

    ``costs[partition, t + 1, fingerprint]`` is the cost of threshold ``t``, from -1 up to the
    maximum distance. The values ``t + 1`` must sum to a fixed budget, the maximum distance plus one.
    """
    n_partitions, n_budgets, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        # Indexed by the total budget used so far, then by this partition's allocation.
        candidate_costs = np.full((n_budgets, n_budgets, n_fingerprints), np.inf)
        for allocation in range(n_budgets):
            candidate_costs[allocation:, allocation] = (
                min_costs[: n_budgets - allocation] + partition_costs[allocation]
            )
        choices.append(candidate_costs.argmin(axis=1))
        min_costs = candidate_costs.min(axis=1)

    allocations = np.empty((n_partitions, n_fingerprints), np.int64)
    allocations[0] = n_budgets - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            allocations[0], np.arange(n_fingerprints)
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1


@dataclass(frozen=True)
class BitStatistics:
    """The bit ``partitions`` and the relative frequency of each value in each of their chunks."""

    n_fingerprints: int
    partitions: list[tuple[int, ...]]
    piece_shares: np.ndarray

    def cost_model(self, max_distance: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps fingerprints to the costs for ``allocate_thresholds``.

        A partition's chunks are assumed independent, so their distance distributions are convolved.
        """
        distances = range(max_distance + 1)
        distributions = (
            _compute_distance_distribution(freqs, max_distance)
            for freqs in self.piece_shares
        )
        partition_chunks = [
            [(chunk, next(distributions)) for chunk in _split_into_chunks(bits)]
            for bits in self.partitions
        ]

        def estimate_costs(fingerprints: np.ndarray) -> np.ndarray:
            bits = _unpack_bits(fingerprints)
            costs = np.zeros(
                (len(partition_chunks), max_distance + 2, len(fingerprints))
            )
            for partition, chunks in enumerate(partition_chunks):
                candidate_counts = [
                    self.n_fingerprints * (distance == 0) for distance in distances
                ]
                for chunk, distribution in chunks:
                    chunk_probs = distribution[:, _compute_chunk_values(bits, chunk)]
                    candidate_counts = [
                        sum(
                            candidate_counts[d - k] * chunk_probs[k]
                            for k in range(d + 1)
                        )
                        for d in distances
                    ]
                probe_counts = np.array(
                    [math.comb(len(self.partitions[partition]), d) for d in distances]
                )
                costs[partition, 1:] = np.cumsum(
                    candidate_counts + PROBE_COST * probe_counts[:, None], axis=0
                )
            return costs

        return estimate_costs


def compute_bit_statistics(
    fingerprints: DataFrame, count: int, partitions: int
) -> BitStatistics:
    """Compute the bit statistics of ``count`` distinct fingerprints in two full passes."""
    joint_probs = (
        _aggregate_counts(
            fingerprints, _count_bit_cooccurrences, FINGERPRINT_BITS, FINGERPRINT_BITS
        )
        / count
    )
    groups = group_correlated_bits(joint_probs, partitions)
    chunks = [chunk for group in groups for chunk in _split_into_chunks(group)]
    histograms = _aggregate_counts(
        fingerprints,
        partial(_compute_chunk_histograms, chunks),
        len(chunks),
        2**CHUNK_BITS,
    )
    return BitStatistics(count, groups, (histograms / count).astype(np.float32))


def _probe_batches(
    statistics: BitStatistics, max_distance: int, batches: Batches
) -> Batches:
    """Yield each fingerprint as a ``probe`` for every ``bucket`` within its thresholds."""
    estimate_costs = statistics.cost_model(max_distance)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(estimate_costs(fingerprints))
        for bits, partition_thresholds in zip(statistics.partitions, thresholds):
            for distance in range(
                min(partition_thresholds.max(initial=-1), len(bits)) + 1
            ):
                flip_masks = np.fromiter(
                    map(_build_bit_mask, combinations(bits, distance)), np.int64
                )
                probes = fingerprints[partition_thresholds >= distance]
                n_batches = math.ceil(len(probes) * len(flip_masks) / _PROBE_BATCH_SIZE)
                for probe_batch in np.array_split(probes, n_batches):
                    buckets = (
                        (probe_batch[:, None] & _build_bit_mask(bits)) ^ flip_masks
                    ).ravel()
                    yield pa.record_batch(
                        {
                            "bucket": buckets,
                            "probe": probe_batch.repeat(len(flip_masks)),
                        }
                    )


def _build_spanning_edges(batches: Batches) -> Batches:
    """Reduce each batch's ``probe``-to-``neighbours`` edges to a forest with the same components."""
    for batch in batches:
        endpoints = (
            batch["probe"]
            .to_numpy()
            .repeat(batch["neighbours"].value_lengths().to_numpy())
        )
        endpoints = np.stack([endpoints, batch["neighbours"].flatten().to_numpy()])
        nodes, edges = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        edges = edges.reshape(2, -1)
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != (next_roots := roots[roots])).any():
                roots = next_roots
            edges = roots[edges]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
        )


def _links(
    fingerprints: DataFrame, statistics: BitStatistics, max_distance: int
) -> DataFrame:
    """Return a sparse edge list with the same components as all pairs within ``max_distance``."""
    # Bit partitions are disjoint, so a masked fingerprint also identifies its partition.
    bucket_keys = (
        F.col("fingerprint").bitwiseAND(_build_bit_mask(bits))
        for bits in statistics.partitions
    )
    members = fingerprints.select(
        F.explode(F.array(*bucket_keys)).alias("bucket"), "fingerprint"
    )
    hot_buckets = snapshot(
        members.groupBy("bucket")
        .agg(F.ceil(F.count("*") / BAND_MEMBERS).alias("bands"))
        .filter(F.col("bands") > 1)
    ).lookup
    n_bands = F.coalesce("bands", F.lit(1))
    index = snapshot(
        members.join(hot_buckets, "bucket", "left")
        .groupBy("bucket", F.pmod(F.xxhash64("fingerprint"), n_bands).alias("band"))
        .agg(F.collect_list("fingerprint").alias("members"))
    ).rows
    generate_probes = partial(_probe_batches, statistics, max_distance)
    probes = (
        fingerprints.mapInArrow(generate_probes, "bucket long, probe long")
        .join(hot_buckets, "bucket", "left")
        .select(
            "bucket",
            "probe",
            F.explode(F.sequence(F.lit(0), n_bands - 1)).alias("band"),
        )
    )
    # Each pair is found from both sides, so only the larger fingerprint emits the edge.
    probe = F.col("probe")
    neighbours = F.filter(
        "members",
        lambda member: (member < probe)
        & (F.bit_count(member.bitwiseXOR(probe)) <= max_distance),
    )
    # Spark estimates only one probe per fingerprint and would otherwise broadcast the probes.
    return (
        disable_broadcast(probes)
        .join(index, ["bucket", "band"])
        .select("probe", F.explode(F.array(neighbours)).alias("neighbours"))
        .filter(F.size("neighbours") > 0)
        .mapInArrow(_build_spanning_edges, "source long, target long")
    )


def find_hamming_components(
    rows: DataFrame, max_distance: int = 3, partitions: int = 2
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component_id`` and ``component_size``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A component's ID is
    its smallest ``doc_id``, and its size is its row count. More ``partitions`` mean fewer probes but
    more false-positive candidates; two keep those below one per probe for up to 2**32 fingerprints.
    """
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 1 <= partitions <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"max_distance must be below {FINGERPRINT_BITS}, and partitions from 1 to {FINGERPRINT_BITS}"
        )
    deduplicated = snapshot(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    # Repartition for parallelism: each fingerprint is only eight bytes but yields dozens of probes.
    n_shuffle_partitions = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fingerprints = deduplicated.rows.select("fingerprint").repartition(
        n_shuffle_partitions, "fingerprint"
    )
    statistics = compute_bit_statistics(
        deduplicated.rows.select("fingerprint"), deduplicated.count or 1, partitions
    )
    labels = connected_components(
        snapshot(_links(fingerprints, statistics, max_distance)).rows
    )

    labelled = snapshot(
        deduplicated.rows.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("label", F.coalesce("label", "fingerprint"))
    ).rows
    components = snapshot(
        labelled.groupBy("label").agg(
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
    ).rows
    return labelled.join(disable_broadcast(components), "label").select(
        "fingerprint", "component_id", "component_size"
    )


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    partitions: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Cluster documents transitively by fingerprints at most ``max_distance`` bits apart.

    Text is tokenized on ASCII whitespace, ignoring ASCII case. Every shingle of ``shingle_words``
    words votes with its XXH64 hash, duplicates included; a shorter text is a single shingle. A bit
    is set only by a strict majority, so a tie leaves it clear. Long texts are hashed in full, in
    bounded batches of shingles.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed long), ``component_id``
    (the component's smallest ``doc_id``) and ``component_size`` (its row count). A text that is null
    or has no words gets fingerprint zero and is clustered like any other. Repeated rows count as
    duplicates, and ``component_id`` is null only if every ``doc_id`` in the component is null. Other
    columns are ignored, and an empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("content")
    )
    compute_fingerprints = partial(_fingerprint_batches, shingle_words, seed)
    fingerprints = snapshot(
        texts.mapInArrow(compute_fingerprints, "doc_id long, fingerprint long")
    ).rows
    components = disable_broadcast(
        find_hamming_components(fingerprints, max_distance, partitions)
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and its near-duplicate cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0"))
    return find_simhash_duplicates(documents).withColumn("fingerprint", hex_fingerprint)
