"""Detect periodic runs (verbatim tandem repeats) in text, such as a looping generator's output.

A *run* of period ``q`` is a maximal span in which words ``q`` positions apart are identical. The
suffix at its start and the suffix ``q`` words later share a prefix as long as the rest of the run,
and no suffix starting between them shares that prefix.

To find runs, adjacent suffix array entries are merged with union-find in descending order of
longest common prefix (LCP), as in Kruskal's algorithm. Each set keeps its positions sorted. Two
positions that become adjacent at a distance no greater than the LCP form a candidate run, with
that distance as its period. Small-to-large merging takes O(n log^2 n) time for any periods.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Positions are stored in sorted chunks so that an insertion shifts at most this many elements.
CHUNK_POSITIONS = 2048

_BATCH_BYTES = 8 * 1024 * 1024
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(
            pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
        ),
        "n_dropped_words": pa.int64(),
        "collapsed": pa.binary(),
    }
)

Run = tuple[int, int, int]


class _Positions:
    """Sorted start positions of the suffixes in one union-find set."""

    __slots__ = ("bounds", "chunks", "size")

    def __init__(self, position: int):
        # bounds holds the last position of every chunk except the final one.
        self.chunks = [[position]]
        self.bounds = []
        self.size = 1

    def absorb(self, other: "_Positions") -> list[tuple[int, int]]:
        """Merge in ``other`` and return the adjacent pairs that have one position from each set."""
        new_positions = [position for chunk in other.chunks for position in chunk]
        for position in new_positions:
            chunk_index = bisect_left(self.bounds, position)
            insort(chunk := self.chunks[chunk_index], position)
            if len(chunk) > CHUNK_POSITIONS:
                mid = len(chunk) // 2
                self.chunks[chunk_index : chunk_index + 1] = chunk[:mid], chunk[mid:]
                self.bounds.insert(chunk_index, chunk[mid - 1])
        self.size += other.size

        pairs = []
        is_new = set(new_positions).__contains__
        for position in new_positions:
            predecessor, successor = self._neighbours(position)
            if predecessor is not None and not is_new(predecessor):
                pairs.append((predecessor, position))
            if successor is not None and not is_new(successor):
                pairs.append((position, successor))
        return pairs

    def _neighbours(self, position: int) -> tuple[int | None, int | None]:
        chunk_index = bisect_left(self.bounds, position)
        chunk = self.chunks[chunk_index]
        index = bisect_left(chunk, position)
        predecessor = (
            chunk[index - 1]
            if index
            else self.bounds[chunk_index - 1] if chunk_index else None
        )
        if index + 1 < len(chunk):
            return predecessor, chunk[index + 1]
        return predecessor, (
            self.chunks[chunk_index + 1][0] if chunk_index < len(self.bounds) else None
        )


def _compute_suffix_ranks(words: np.ndarray, min_lcp: int) -> np.ndarray | None:
    """Rank suffixes by prefix doubling; return None if doubling shows no LCP reaches ``min_lcp``."""
    ranks, prefix_length = words, 1
    while True:
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-prefix_length] = ranks[prefix_length:] + 1
        unique_keys, ranks = np.unique(
            ranks * (len(words) + 1) + next_ranks, return_inverse=True
        )
        prefix_length *= 2
        if len(unique_keys) == len(words):
            return ranks if prefix_length > min_lcp else None


def _compute_lcp(words: list[int], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and their LCP (Kasai et al., 2001)."""
    # The end-of-text sentinel sorts first and matches no word.
    predecessors = np.append(len(words), np.argsort(ranks))[ranks]
    lcps, lcp, words = [], 0, [*words, -1]
    for position, predecessor in enumerate(predecessors.tolist()):
        while words[position + lcp] == words[predecessor + lcp]:
            lcp += 1
        lcps.append(lcp)
        lcp -= lcp > 0
    return predecessors, np.array(lcps)


def find_runs_in_words(
    words: list[bytes], min_length: int = 24, min_exponent: int = 3
) -> list[Run]:
    """Return ``(start, length, period)`` for every run in a text, sorted by start, then period."""
    if len(words) < max(min_length, min_exponent):
        return []
    # A run's length minus its period is an LCP, so shorter LCPs cannot yield a qualifying run.
    min_lcp = max(min_exponent - 1, min_length - min_length // min_exponent)
    word_ids = list(map({}.setdefault, words, count()))
    ranks = _compute_suffix_ranks(np.array(word_ids), min_lcp)
    if ranks is None:
        return []
    predecessors, lcps = _compute_lcp(word_ids, ranks)
    edges = np.flatnonzero(lcps >= min_lcp)
    edges = edges[np.argsort(-lcps[edges])]

    parents = list(range(len(word_ids)))
    positions_by_root = {}
    runs = []

    def find_root(position: int) -> int:
        while parents[position] != position:
            parents[position] = parents[parents[position]]
            position = parents[position]
        return position

    for u, v, lcp in np.column_stack(
        [edges, predecessors[edges], lcps[edges]]
    ).tolist():
        u, v = find_root(u), find_root(v)
        larger = positions_by_root.pop(u, None) or _Positions(u)
        smaller = positions_by_root.pop(v, None) or _Positions(v)
        if larger.size < smaller.size:
            u, v, larger, smaller = v, u, smaller, larger
        parents[v], positions_by_root[u] = u, larger
        for start, repeat_start in larger.absorb(smaller):
            period = repeat_start - start
            is_long_enough = period + lcp >= max(min_length, min_exponent * period)
            # Later positions in a run are candidates too, so emit it only from its first position.
            if is_long_enough and (
                start == 0 or word_ids[start - 1] != word_ids[repeat_start - 1]
            ):
                runs.append((start, period + lcp, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    if not runs:
        return words
    starts, lengths, periods = np.array(runs).T
    start_counts = np.bincount(starts + periods, minlength=len(words) + 1)
    end_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
    return list(compress(words, (np.cumsum(start_counts - end_counts) == 0).tolist()))


def _find_runs_in_batches(
    min_length: int, min_exponent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_bytes = [], 0
        for row_number, (doc_id, content) in enumerate(zip(*batch.columns), 1):
            words = (content.as_py() or b"").split()
            runs = find_runs_in_words(words, min_length, min_exponent)
            retained_words = _collapse_runs(words, runs)
            collapsed = b" ".join(retained_words)
            rows.append(
                (
                    doc_id.as_py(),
                    len(words),
                    runs,
                    len(words) - len(retained_words),
                    collapsed,
                )
            )
            buffered_bytes += len(collapsed)
            if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_RESULT_SCHEMA))
                )
                rows, buffered_bytes = [], 0


def find_periodic_runs(
    documents: DataFrame, min_length: int = 24, min_exponent: int = 3
) -> DataFrame:
    """Find and collapse every run of at least ``min_length`` words and ``min_exponent`` periods.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or be
    nested, and each is reported once, with its smallest period. Texts are processed in full, one at
    a time, within their input partition. No shuffle is needed, and memory use per text is linear in
    its length.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period``, sorted by start, then period), ``collapsed`` (the words left after dropping all but
    the first period of each run, joined by single spaces) and ``n_dropped_words``. A null or empty
    text has no runs and collapses to an empty string. Null ids and duplicate rows get no special
    handling. Other columns are ignored, and empty input produces an empty result.
    """
    if min_exponent < 2:
        raise ValueError("a run repeats its period, so min_exponent must be at least 2")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    find_runs = partial(_find_runs_in_batches, min_length, min_exponent)
    results = texts.mapInArrow(find_runs, from_arrow_schema(_RESULT_SCHEMA))
    return results.withColumn("collapsed", F.col("collapsed").cast("string"))


def max_exponent_run(runs: str = "runs") -> Column:
    """Return the first run with the highest exact exponent (length / period), or null if none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_exponent, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's highest-exponent run and digests of its runs and collapsed text."""
    serialized_runs = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    exponent = F.call_function(
        "div", 1000 * F.col("steepest.length"), F.col("steepest.period")
    )
    return (
        find_periodic_runs(documents)
        .withColumn("steepest", max_exponent_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "steepest.*",
            exponent.alias("exponent_milli"),
            F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_dropped_words",
        )
    )
