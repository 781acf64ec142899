"""Byte-level BPE encoding and decoding, and exact token length statistics.

A merge can only join two bytes that are adjacent in some vocabulary token. Any other byte pair is
a *forced boundary* that no token can cross. Text is split at these boundaries, the fragments are
encoded independently, and their ids are concatenated. Fragments are short and repeat often, so each
task deduplicates the fragments in a chunk of texts and encodes them in one vectorized batch.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
# Tasks process whole texts in chunks of about this many bytes to bound memory usage.
CHUNK_BYTES = 2**20

_NO_MERGE = np.iinfo(np.int32).max
# Character classes and English contractions recognized by the byte-level pre-tokenizer regex.
_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables, which take a few megabytes regardless of corpus size."""

    byte_ids: np.ndarray
    # Whether each pair of bytes is adjacent in at least one token.
    inner_pairs: np.ndarray
    # Mergeable id pairs packed into sorted keys, their ranks, and the merged token id per rank.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    # Token bytes indexed by id. The last entry is an empty placeholder for unknown ids.
    spellings: pa.LargeBinaryArray
    added_ids: dict[str, int]


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Load a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` library format.

    Defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in unsupported)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    vocab = model["vocab"]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        i: token.translate(to_latin1).encode("latin-1") for token, i in vocab.items()
    }
    byte_to_id = {token[0]: i for i, token in id_to_bytes.items() if len(token) == 1}
    inner_pairs = np.zeros((256, 256), bool)
    for first, second in {
        pair for token in id_to_bytes.values() for pair in pairwise(token)
    }:
        inner_pairs[first, second] = True
    id_to_bytes |= {i: token.encode() for token, i in added_ids.items()}

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    keys = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
    )
    return Vocabulary(
        byte_ids=np.array([byte_to_id[byte] for byte in range(256)], np.int32),
        inner_pairs=inner_pairs,
        pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
        pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        spellings=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        ),
        added_ids=added_ids,
    )


def _get_offsets(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _slice_by_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_pretoken_starts(texts: list[str], class_cache: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters in ``texts`` that start a pre-token.

    ``class_cache`` stores the character class of each code point. Cache misses are resolved with
    the library's pre-tokenizer, so both implementations use the same Unicode version.
    """
    joined = "".join(texts)
    codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for codepoint in np.unique(codepoints[class_cache[codepoints] == _UNKNOWN]):
        class_cache[codepoint] = _SPACE
        for char_class, sample_char in ((_LETTER, "x"), (_NUMBER, "0"), (_SYMBOL, "!")):
            if len(pre_tokenizer.pre_tokenize_str(sample_char + chr(codepoint))) == 1:
                class_cache[codepoint] = char_class

    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[np.cumsum([0, *map(len, texts)])] = True
    char_class = class_cache[codepoints]
    is_last_space = (
        (char_class[:-1] == _SPACE) & (char_class[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    starts = is_text_start.copy()
    # A pre-token is a run of one character class; a space attaches to the next non-whitespace run.
    starts[1:-1] |= (char_class[1:] != char_class[:-1]) & ~(
        is_last_space & (codepoints[:-1] == ord(" "))
    )
    starts[:-2] |= is_last_space
    for contraction in _CONTRACTION.finditer(joined):
        start, end = contraction.span()
        if starts[start] and not is_text_start[start + 1 : end].any():
            starts[start + 1], starts[end] = False, True
    return starts[:-1]


def _apply_bpe_merges(
    fragments: pa.LargeBinaryArray, vocabulary: Vocabulary
) -> pa.LargeBinaryArray:
    """Encode fragments as packed token ids, applying each one's lowest-rank merge per iteration."""
    offsets = _get_offsets(fragments)
    ids = vocabulary.byte_ids[
        np.frombuffer(fragments.buffers()[2], np.uint8, offsets[-1])
    ]
    frag_idx = np.arange(len(fragments), dtype=np.int32).repeat(np.diff(offsets))
    rank = np.empty(len(ids), np.int32)
    changed = np.ones(len(ids), bool)
    finished_ids, finished_frag_idx = [], []
    while len(ids):
        is_last = np.append(frag_idx[1:] != frag_idx[:-1], True)
        left = np.flatnonzero((changed | np.roll(changed, -1)) & ~is_last)
        keys = ids[left].astype(np.int64) << 32 | ids[left + 1]
        key_idx = vocabulary.pair_keys.searchsorted(keys)
        is_mergeable = vocabulary.pair_keys[key_idx] == keys
        rank[left] = np.where(is_mergeable, vocabulary.pair_ranks[key_idx], _NO_MERGE)
        rank[is_last] = _NO_MERGE

        starts = np.flatnonzero(np.roll(is_last, 1))
        min_rank = np.minimum.reduceat(rank, starts).repeat(
            np.diff(starts, append=len(ids))
        )
        done = min_rank == _NO_MERGE
        finished_ids.append(ids[done])
        finished_frag_idx.append(frag_idx[done])

        # When pairs overlap, as in "aaa", merge every other pair starting from the left.
        left = np.flatnonzero((rank == min_rank) & ~done)
        run_start = np.maximum.accumulate(
            np.where(np.diff(left, prepend=-2) > 1, left, 0)
        )
        left = left[(left - run_start) % 2 == 0]
        ids[left] = vocabulary.merged_ids[rank[left]]
        changed, keep = np.zeros(len(ids), bool), ~done
        changed[left], keep[left + 1] = True, False
        ids = ids[keep]
        frag_idx = frag_idx[keep]
        rank = rank[keep]
        changed = changed[keep]

    frag_idx = np.concatenate(finished_frag_idx)
    ordered_ids = np.concatenate(finished_ids)[np.argsort(frag_idx, kind="stable")]
    return _slice_by_offsets(
        ordered_ids.astype("<u4"),
        ID_BYTES * np.append(0, np.bincount(frag_idx).cumsum()),
    )


def _encode_texts(
    texts: list[str], vocabulary: Vocabulary, class_cache: np.ndarray
) -> list[bytes]:
    """Split texts without added tokens into fragments, encode them, and concatenate the ids."""
    utf8_texts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    if not len(data):
        return utf8_texts
    is_boundary = np.zeros(len(data) + 1, bool)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_boundary[char_offsets[_find_pretoken_starts(texts, class_cache)]] = True
    is_boundary[1:-1] |= ~vocabulary.inner_pairs[data[:-1], data[1:]]
    is_boundary[-1] = True

    offsets = np.flatnonzero(is_boundary)
    fragments = _slice_by_offsets(data, offsets).dictionary_encode()
    encoded = _apply_bpe_merges(fragments.dictionary, vocabulary).take(
        fragments.indices
    )
    first_frag_idx = offsets.searchsorted(np.cumsum([0, *map(len, utf8_texts)]))
    return _slice_by_offsets(
        encoded.buffers()[2], _get_offsets(encoded)[first_frag_idx]
    ).to_pylist()


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each hold about ``CHUNK_BYTES`` of the given binary column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(lengths.cumsum() // CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _encode_batches(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(**tables.value)
    added_ids = {
        token: i.to_bytes(ID_BYTES, "little")
        for token, i in vocabulary.added_ids.items()
    }
    escaped_tokens = map(re.escape, sorted(added_ids, key=len, reverse=True))
    added_token_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
    class_cache = np.full(0x110000, _UNKNOWN, np.uint8)
    for chunk in _split_batches_by_size(batches, "text"):
        texts = (
            (raw or b"").decode(errors="replace") for raw in chunk["text"].to_pylist()
        )
        # Each list alternates between regular text segments and added tokens.
        splits = [added_token_pattern.split(text) for text in texts]
        segment_ids = iter(
            _encode_texts(
                [p for parts in splits for p in parts[::2]], vocabulary, class_cache
            )
        )
        packed_ids = [
            b"".join(
                added_ids[part] if i % 2 else next(segment_ids)
                for i, part in enumerate(parts)
            )
            for parts in splits
        ]
        yield chunk.drop_columns("text").append_column(
            "token_ids", pa.array(packed_ids, pa.binary())
        )


def _decode_batches(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_to_bytes = tables.value["spellings"]
    for chunk in _split_batches_by_size(batches, "token_ids"):
        packed_ids = [ids or b"" for ids in chunk["token_ids"].to_pylist()]
        ids = np.frombuffer(b"".join(packed_ids), "<u4")
        tokens = id_to_bytes.take(np.minimum(ids, len(id_to_bytes) - 1))
        first_token_idx = np.cumsum([0, *map(len, packed_ids)]) // ID_BYTES
        utf8_texts = _slice_by_offsets(
            tokens.buffers()[2], _get_offsets(tokens)[first_token_idx]
        ).to_pylist()
        texts = [raw.decode(errors="replace") for raw in utf8_texts]
        yield chunk.append_column("text", pa.array(texts, pa.string()))


def _map_batches(
    df: DataFrame, func: Callable, drop_col: str | None, output_ddl: str
) -> DataFrame:
    """Apply ``func``, which drops ``drop_col`` and appends the column defined by ``output_ddl``.

    Pass-through columns get temporary names because Spark treats a dot as nested field access.
    """
    reserved_cols = ("text", "token_ids")
    renamed = df.toDF(
        *(
            name if name in reserved_cols else f"_{i}"
            for i, name in enumerate(df.columns)
        )
    )
    new_field = StructType.fromDDL(output_ddl)[0]
    schema = StructType(
        [*(field for field in renamed.schema if field.name != drop_col), new_field]
    )
    output_cols = [*(name for name in df.columns if name != drop_col), new_field.name]
    return renamed.mapInArrow(func, schema).toDF(*output_cols)


def encode(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, without a shuffle.

    The ids match the output of the ``tokenizers`` library for the same ``tokenizer_file`` (see
    ``load_vocabulary``). No tokens are inserted and there is no padding or truncation. Special
    tokens in the text map to their ids. ``token_ids`` is packed in the format training jobs read:
    ``numpy.frombuffer(token_ids, "<u4")``.

    Null or empty text produces no tokens, and long text is encoded in full. Each row is encoded
    independently, regardless of its id. Other columns pass through unless they share a name with
    an output column. Empty input produces empty output.
    """
    tables = documents.sparkSession.sparkContext.broadcast(
        vars(load_vocabulary(tokenizer_file))
    )
    texts = documents.drop("token_ids").withColumn("text", F.col("text").cast("binary"))
    encoded = _map_batches(
        texts, partial(_encode_batches, tables), "text", "token_ids binary"
    )
    return encoded.withColumn(
        "n_tokens", (F.octet_length("token_ids") / ID_BYTES).cast("long")
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. An existing ``text`` column is replaced; all other columns pass through.
    """
    tables = encoded.sparkSession.sparkContext.broadcast(
        vars(load_vocabulary(tokenizer_file))
    )
    return _map_batches(
        encoded.drop("text"), partial(_decode_batches, tables), None, "text string"
    )


def compute_length_histogram(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per document length in tokens, with suffix sums for length statistics.

    ``n_documents`` counts documents with exactly ``n_tokens`` tokens. ``documents_from`` and
    ``tokens_from`` are the document and token counts for this length or longer.
    ``truncated_tokens`` is the total token count if every document is truncated to this length.
    ``quantile`` is the fraction of documents of this length or shorter. ``total_documents`` and
    ``total_tokens`` are the same in every row.

    The window sums run in a single task, but over distinct lengths rather than documents: a corpus
    of T tokens has at most sqrt(2 T) + 1 distinct lengths. Null and empty texts have length zero,
    and long texts count in full. Documents of equal length share a row, duplicate rows are each
    counted, other columns are ignored, and empty input produces an empty histogram.
    """
    histogram = (
        encode(documents.select("text"), tokenizer_file)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_documents"))
    )
    desc_window = Window.orderBy(F.desc("n_tokens"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    token_count = F.col("n_tokens") * F.col("n_documents")
    longer_doc_count = F.col("documents_from") - F.col("n_documents")
    return histogram.withColumns(
        {
            "documents_from": F.sum("n_documents").over(desc_window),
            "tokens_from": F.sum(token_count).over(desc_window),
            "total_documents": F.sum("n_documents").over(full_window),
            "total_tokens": F.sum(token_count).over(full_window),
        }
    ).withColumns(
        {
            "truncated_tokens": F.col("total_tokens")
            - F.col("tokens_from")
            + F.col("n_tokens") * F.col("documents_from"),
            "quantile": (F.col("total_documents") - longer_doc_count)
            / F.col("total_documents"),
        }
    )


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Compute ``truncated_documents`` and ``kept_tokens`` for each ``context_limit``."""
    limit = F.col("context_limit")
    # Among the lengths over a limit, the shortest has the largest suffix sums.
    exceeds_limit = F.col("n_tokens") > limit
    doc_count = F.max(F.when(exceeds_limit, F.col("documents_from")).otherwise(0))
    token_count = F.max(F.when(exceeds_limit, F.col("tokens_from")).otherwise(0))
    return (
        histogram.withColumn("context_limit", F.explode(F.lit(list(context_limits))))
        .groupBy("context_limit")
        .agg(
            doc_count.alias("truncated_documents"),
            (F.max("total_tokens") - token_count + limit * doc_count).alias(
                "kept_tokens"
            ),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` whose quantile reaches each probability (``share``)."""
    return (
        histogram.withColumn(
            "share", F.explode(F.lit([float(p) for p in probabilities]))
        )
        .filter(F.col("quantile") >= F.col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact histogram of document lengths in tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return compute_length_histogram(documents)


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(documents.select("doc_id", "text"))).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
