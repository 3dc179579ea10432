"""A text-quality classifier by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage is encoded
from its characters and words. A gated attention layer, learnt together with the rest, says how
much each passage counts, and the weighted sum of the encodings is scored. (Ilse, Tomczak and
Welling, Attention-based Deep Multiple Instance Learning, 2018.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototrace.llm.arrow_text import distinct, pieces, span_hashes, utf8, word_bounds
from phototrace.session import ship_package

PASSAGE_WORDS = 100
TRAINING_DOCS = 8000
TRAINING_BYTES = 100_000_000
WORD_BUCKETS = 64
# Groups of bytes whose neighbourhoods describe the look of a text.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r\v\f", b".", b",", b"!?", b"'\"`", b"()[]{}<>", b"-_", b"|", b":;", b"#$%&*+/=@\\^~"]
N_GROUPS = len(BYTE_GROUPS) + 1
GROUP_OF_BYTE = np.full(256, len(BYTE_GROUPS), np.int64)
for _group, _bytes in enumerate(BYTE_GROUPS):
    GROUP_OF_BYTE[list(_bytes)] = _group
FEATURES = N_GROUPS * N_GROUPS + WORD_BUCKETS + 4


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage, and the number of passages before each text.

    A text without words has one passage of all its characters; null counts as empty.
    """
    data, bounds = utf8(texts)
    starts, ends, first = word_bounds(data, bounds)
    per_text = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    passages = np.append(0, np.cumsum(per_text))
    n = int(passages[-1])
    text = np.repeat(np.arange(len(texts)), per_text)
    nth = np.arange(n) - passages[text]
    begins = np.where(nth == 0, bounds[text], np.append(starts, 0)[np.minimum(first[text] + nth * PASSAGE_WORDS, len(starts))])
    sizes = np.diff(np.append(begins, len(data)))
    of_byte = np.repeat(np.arange(n), sizes)
    group = GROUP_OF_BYTE[data]
    pairs = np.bincount(of_byte[:-1] * N_GROUPS**2 + group[:-1] * N_GROUPS + group[1:], minlength=n * N_GROUPS**2)
    looks = np.sqrt(pairs.reshape(n, -1) / np.maximum(1, sizes)[:, None])

    words = span_hashes(data, starts, ends)
    of_word = np.searchsorted(begins, starts, side="right") - 1
    counts = np.bincount(of_word, minlength=n)
    share = 1 / np.maximum(1, counts)
    buckets = np.bincount(of_word * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS)
    again = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    different = distinct(np.uint64(1 << 40) * of_word.astype(np.uint64) + (words >> np.uint64(24)))
    statistics = [
        np.bincount(of_word[1:][again], minlength=n) * share,
        np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=n) * share,
        np.bincount(of_word, weights=ends - starts, minlength=n) * share / 20,
        np.log1p(counts) / 5,
    ]
    return np.column_stack([looks, np.sqrt(buckets.reshape(n, -1) * share[:, None]), *statistics]).astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and scorer; ``weights`` holds all of their arrays."""

    def __init__(self, encoding: int = 32, attention: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, encoding), "content": (encoding, attention), "gate": (encoding, attention), "weigh": (attention,), "score": (encoding,)}
        self.weights = {k: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
        self.weights |= {"encode_bias": np.zeros(encoding, np.float32), "score_bias": np.zeros(1, np.float32)}

    def forward(self, features: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags; ``bags`` has the first passage of each and the end of the last."""
        w, heads, sizes = self.weights, bags[:-1], np.diff(bags)
        code = np.tanh(features @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
        raw = (content * gate) @ w["weigh"]
        power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, heads), sizes))
        attention = power / np.repeat(np.add.reduceat(power, heads), sizes)
        bag = np.add.reduceat(attention[:, None] * code, heads)
        return {"code": code, "content": content, "gate": gate, "attention": attention, "bag": bag, "score": _sigmoid(bag @ w["score"] + w["score_bias"])}

    def gradients(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of a batch, by each of ``weights``."""
        w, sizes, f = self.weights, np.diff(bags), self.forward(features, bags)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        to_attention = (to_bag * f["code"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(to_attention * f["attention"], bags[:-1]), sizes)
        to_raw = (f["attention"] * (to_attention - mean))[:, None]
        to_content = to_raw * w["weigh"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_raw * w["weigh"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_code = f["attention"][:, None] * to_bag + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {
            "encode": features.T @ to_code, "encode_bias": to_code.sum(axis=0),
            "content": f["code"].T @ to_content, "gate": f["code"].T @ to_gate,
            "weigh": (to_raw * f["content"] * f["gate"]).sum(axis=0),
            "score": f["bag"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray, epochs: int = 12, least_steps: int = 1500, batch: int = 64, rate: float = 0.005, decay: float = 1e-4) -> None:
        """Adam on batches of whole bags, in an order that only the data and seed decide."""
        random = np.random.default_rng(0)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        epochs = max(epochs, -(-least_steps * batch // len(labels)))
        for epoch in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen, step = order[at : at + batch], step + 1
                rows = np.concatenate([np.arange(bags[i], bags[i + 1]) for i in chosen])
                found = self.gradients(features[rows], np.append(0, np.cumsum(np.diff(bags)[chosen])), labels[chosen])
                now = rate * (1 - epoch / epochs)
                for k, slope in found.items():
                    slope = slope + decay * self.weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope**2
                    self.weights[k] = self.weights[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)


def training_sample(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES) -> DataFrame:
    """``doc_id, text, quality`` of up to ``max_docs`` labelled documents, drawn by a hash of their ids.

    Their whole texts hold ``max_bytes`` at most. No id takes more than a hundredth of that, so that
    neither a very long text nor an id with very many rows displaces the others.
    """
    drawn = labels.where("quality in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "quality")), "doc_id")
    # Even an empty text has features, which take about as much memory as those of 500 bytes.
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 500)
    sizes = labelled.groupBy("doc_id").agg(size.alias("size")).select(F.xxhash64("doc_id"), "doc_id", "size").where(F.col("size") <= max_bytes // 100)
    chosen, total = [], 0
    for _, doc_id, taken in sorted(sizes.collect()):
        if total + taken <= max_bytes:
            chosen.append((doc_id,))
            total += taken
    ids = docs.sparkSession.createDataFrame(chosen, T.StructType([docs.schema["doc_id"]]))
    return labelled.join(F.broadcast(ids), "doc_id")


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES) -> AttentionModel:
    """Fit a model to a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are left out). Features are made
    where the texts are; the driver gets those of the sample only. Without any labelled
    document the model stays as it was drawn.
    """
    sample = training_sample(docs, labels, max_docs, max_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            features, bags = passage_features(piece.column("text"))
            rows = [features[a:b].astype(np.float16).tobytes() for a, b in zip(bags[:-1], bags[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("quality").cast(pa.int32()), pa.array(rows, pa.binary())], names=["doc_id", "quality", "features"])

    rows = sorted(sample.mapInArrow(run, "doc_id long, quality int, features binary").collect())
    model = AttentionModel()
    if rows:
        bags = np.append(0, np.cumsum([len(r.features) // (2 * FEATURES) for r in rows]))
        features = np.frombuffer(b"".join(r.features for r in rows), np.float16).reshape(-1, FEATURES)
        model.fit(features.astype(np.float32), bags, np.array([r.quality for r in rows], np.float32))
    return model


def score_documents(docs: DataFrame, model: AttentionModel, score: str = "score") -> DataFrame:
    """Add the chance that a document is of quality 1, from its whole text alone.

    Null counts as an empty text, which is scored like others. Repeated rows are scored each;
    further columns pass unchanged, but one named like the new one is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    kept = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = AttentionModel()
        scorer.weights = shared.value
        for piece in pieces(batches, "text"):
            found = scorer.forward(*passage_features(piece.column("text")))["score"]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found.astype(np.float64))], names=[*piece.schema.names, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType(), False)]))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """All documents with ``held_out``, ``score`` and ``predicted``: 1 from a score of ``least`` on."""
    model = train(docs, labels.where(~held_out()))
    scored = score_documents(docs.drop("held_out", "predicted"), model)
    return scored.withColumns({"held_out": held_out(), "predicted": (F.col("score") >= least).cast("int")})


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every stored document by what the stored quality labels teach."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return classify(docs.select("doc_id", "text"), labels).select("doc_id", "held_out", "score", "predicted")
