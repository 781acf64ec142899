"""A document quality classifier that learns passage importance from document-level labels.

Implements the gated attention model for multiple-instance learning of Ilse, Tomczak and Welling
(2018). Each document is a bag of passages. The passages are encoded, pooled by attention-weighted
mean, and scored. Only document-level labels are needed, and the model can learn to let a single
low-quality passage determine the score of a long document.

The model is small and is trained on the driver, on a bounded sample. Scoring is a single pass over
all passages of all documents, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblens.operators.snapshots import snapshot

PASSAGE_WORDS = 100
WORD_BINS = 128
NUM_FEATURES = 256 + WORD_BINS + 4
ENCODING_DIM = 32
ATTENTION_DIM = 16

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits for the sample collected to the driver.

    Labelled documents are sampled in hash order, without truncation, up to ``max_documents``
    documents and ``max_bytes`` of text.
    """

    max_documents: int = 8000
    max_bytes: int = 32 * 2**20
    steps: int = 1500
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


def extract_passage_features(content: bytes) -> np.ndarray:
    """Return one feature row per passage: byte and word histograms, lengths and repetition rates.

    The text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text without words
    produces a single row of zeros.
    """
    words = content.split()
    if not words:
        return np.zeros((1, NUM_FEATURES), np.float32)
    n_passages = -(-len(words) // PASSAGE_WORDS)
    passage_ids = np.arange(len(words)) * n_passages // len(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)
    lengths = np.fromiter(map(len, words), np.int64)

    def sqrt_histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * bins + bin_ids, minlength=n_passages * bins
        ).reshape(-1, bins)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True))

    def is_duplicated(keys: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse] > 1

    n_words = np.bincount(passage_ids)
    trigram_hashes = hashes + 3 * np.roll(hashes, 1) + 5 * np.roll(hashes, 2)
    return np.column_stack(
        [
            sqrt_histogram(
                passage_ids.repeat(lengths),
                np.frombuffer(b"".join(words), np.uint8),
                256,
            ),
            sqrt_histogram(passage_ids, hashes % WORD_BINS, WORD_BINS),
            np.log(n_words) / np.log(PASSAGE_WORDS),
            np.log(np.bincount(passage_ids, lengths) / n_words),
            np.bincount(passage_ids, is_duplicated(hashes + passage_ids)) / n_words,
            np.bincount(passage_ids, is_duplicated(trigram_hashes)) / n_words,
        ]
    ).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, bags: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Run the forward pass and return all activations, including one ``score`` per bag."""
    sizes = [len(bag) for bag in bags]
    starts = np.cumsum([0, *sizes[:-1]])
    bag_ids = np.arange(len(bags)).repeat(sizes)
    inputs = np.concatenate(bags) - weights["mean"]
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return {
        "starts": starts,
        "owner": bag_ids,
        "inputs": inputs,
        "encoded": encoded,
        "content": content,
        "gate": gate,
        "attention": attention,
        "pooled": pooled,
        "score": _sigmoid(pooled @ weights["output"] + weights["output_bias"]),
    }


def compute_gradients(
    weights: Weights, bags: list[np.ndarray], labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss for every trainable weight."""
    activations = forward(weights, bags)
    bag_ids = activations["owner"]
    encoded = activations["encoded"]
    attention = activations["attention"]
    content = activations["content"]
    gate = activations["gate"]
    d_output = (activations["score"] - labels) / len(bags)
    d_pooled = np.outer(d_output, weights["output"])[bag_ids]
    d_logits = attention * (d_pooled * (encoded - activations["pooled"][bag_ids])).sum(
        axis=1
    )
    d_gated = np.outer(d_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded = (attention[:, None] * d_pooled + d_via_attention) * (1 - encoded**2)
    return {
        "encoder": activations["inputs"].T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_logits,
        "output": activations["pooled"].T @ d_output,
        "output_bias": d_output.sum(keepdims=True),
    }


def fit(
    bags: list[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> Weights:
    """Minimise cross-entropy with AdamW. With no training bags, the model always scores 0.5."""
    rng = np.random.default_rng(config.seed)
    bag_means = [bag.mean(axis=0, dtype=float) for bag in bags]
    weights = {
        "mean": np.mean(bag_means or [np.zeros(NUM_FEATURES)], axis=0),
        "encoder": rng.normal(0, 0.1, (NUM_FEATURES, ENCODING_DIM)),
        "encoder_bias": np.zeros(ENCODING_DIM),
        "content": rng.normal(0, 0.2, (ENCODING_DIM, ATTENTION_DIM)),
        "gate": rng.normal(0, 0.2, (ENCODING_DIM, ATTENTION_DIM)),
        "attention": rng.normal(0, 0.2, ATTENTION_DIM),
        "output": np.zeros(ENCODING_DIM),
        "output_bias": np.zeros(1),
    }
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, config.steps + 1 if bags else 0):
        batch_indices = rng.integers(len(bags), size=config.batch_documents)
        lr = config.learning_rate * (1 - step / (config.steps + 1))
        for name, grad in compute_gradients(
            weights, [bags[i] for i in batch_indices], labels[batch_indices]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            scale = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-6
            update = first_moment[name] / (1 - 0.9**step) / scale
            weights[name] -= lr * (update + config.weight_decay * weights[name])
    return weights


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = (
            extract_passage_features(content.as_py() or b"")
            for content in batch["content"]
        )
        bags = [bag.astype(np.float16).tobytes() for bag in features]
        yield batch.drop_columns("content").append_column(
            "bag", pa.array(bags, pa.binary())
        )


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Features come from the text only. Null or invalid labels, null ids and labels without a matching
    document are dropped. Duplicate rows count once, and an id with both labels yields one example
    per class. Training is deterministic regardless of how the inputs are partitioned.
    """
    sort_keys = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id", "label"]
    sampled_labels = snapshot(
        labels.select("doc_id", "label")
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(config.max_documents)
    ).rows
    # ``sampled_labels`` has at most ``max_documents`` rows, which bounds the broadcast and window.
    examples = snapshot(
        documents.select("doc_id", F.col("text").cast("binary").alias("content"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text_hash", F.xxhash64("content"))
        .withColumn("n_bytes", F.coalesce(F.octet_length("content"), F.lit(0)))
        .filter(F.col("n_bytes") <= config.max_bytes)
        .dropDuplicates(["doc_id", "label", "text_hash"])
    ).rows
    join_keys = ["doc_id", "label", "text_hash"]
    sample_window = Window.orderBy(*sort_keys, "text_hash")
    within_limits = (
        examples.select(*join_keys, "n_bytes")
        .withColumn("place", F.row_number().over(sample_window))
        .withColumn("bytes_so_far", F.sum("n_bytes").over(sample_window))
        .filter(F.col("place") <= config.max_documents)
        .filter(F.col("bytes_so_far") <= config.max_bytes)
    )
    sample = (
        examples.join(F.broadcast(within_limits), join_keys)
        .select("place", F.col("label").cast("double"), "content")
        .mapInArrow(_featurize_batches, "place int, label double, bag binary")
        .toArrow()
    )
    order = np.argsort(sample["place"].to_numpy())
    bags = [
        np.frombuffer(sample["bag"][int(row)].as_buffer(), np.float16).reshape(
            -1, NUM_FEATURES
        )
        for row in order
    ]
    return fit(bags, sample["label"].to_numpy()[order], config)


def _score_batches(
    weights: Weights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, passage_counts, top_passages = [], [], []
        for content in batch["content"]:
            activations = forward(
                weights, [extract_passage_features(content.as_py() or b"")]
            )
            scores.append(activations["score"][0])
            passage_counts.append(len(activations["attention"]))
            top_passages.append(activations["attention"].argmax())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": pa.array(scores, pa.float64()),
                "n_passages": pa.array(passage_counts, pa.int64()),
                "leading_passage": pa.array(top_passages, pa.int64()),
            }
        )


def score_documents(documents: DataFrame, weights: Weights) -> DataFrame:
    """Score each document's full text with the predicted probability that its label is 1.

    Returns one row per input row: ``doc_id``, ``score``, ``n_passages`` and ``leading_passage``,
    the index of the passage with the highest attention weight (the first on ties). Null text is
    scored as an empty string. Null and duplicate ids pass through, other columns are ignored, and
    empty input produces an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("content")
    )
    return texts.mapInArrow(
        partial(_score_batches, weights),
        "doc_id long, score double, n_passages long, leading_passage long",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train on the ``quality`` label with a 75/25 holdout split by id, and score every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_documents(documents, train_classifier(documents, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "n_passages",
        "leading_passage",
    )
