"""Language identification by averaged hashed subword embeddings and a linear softmax."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm.texts import blocks, folding, hash_sample, struct_of

BUCKETS = 1 << 13
# Digits, punctuation and control characters separate words.
_LETTERS = folding([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def subword_counts(text: bytes) -> np.ndarray:
    """How often each bucket is hit by the text's runs of three and four bytes, word ends included."""
    counts = np.zeros(BUCKETS, np.int64)
    for block in blocks(text.translate(_LETTERS)):
        b = np.frombuffer(b" " + block + b"  ", np.uint8).astype(np.uint32)
        three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
        inside = (b[1:-2] != 32)  # runs that don't start at a word's end
        for run in (three, three | b[3:] << np.uint32(24)):
            hashed = (run[inside] * np.uint32(2654435761)) >> np.uint32(32 - 13)
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


class LanguageModel:
    """A text's subword embeddings are averaged, and a linear softmax scores the languages."""

    def __init__(self, languages, weights, bias, temperature, accept):
        self.languages, self.weights, self.bias = languages, weights, bias
        self.temperature, self.accept = temperature, accept

    def probabilities(self, text: bytes) -> np.ndarray:
        counts = subword_counts(text)
        logits = (counts @ self.weights / max(1, counts.sum()) + self.bias) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def likeliest(self, text: bytes) -> str:
        return self.languages[int(self.probabilities(text).argmax())]


def _softmax(logits):
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def shares(counts: np.ndarray) -> np.ndarray:
    """The share of each bucket in a text's runs, as small numbers, since many texts are held at once."""
    return (counts / max(1, counts.sum())).astype(np.float16)


def fit(x: list, labels: np.ndarray, dims: int = 16, epochs: int = 12, seed: int = 1,
        wrong_accepted: float = 0.01) -> LanguageModel:
    """Trains on bucket shares by stochastic gradient descent, and calibrates on a held-back fifth.

    The temperature that makes the held-back texts likeliest turns scores into probabilities.
    ``accept`` is the lowest probability at which at most a share of ``wrong_accepted`` of the
    predictions accepted there is wrong; those below it are better rejected.
    """
    languages, y = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1, (BUCKETS, dims)).astype(np.float32)
    out, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(x))
    held, train = order[:len(x) // 5], order[len(x) // 5:]
    target = np.eye(len(languages), dtype=np.float32)[y]
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            texts = np.stack([x[i] for i in batch]).astype(np.float32)
            hidden = texts @ embedding
            error = (_softmax(hidden @ out + bias) - target[batch]) / max(1, len(batch))
            to_embedding = texts.T @ (error @ out.T)
            out -= rate * 0.05 * hidden.T @ error
            bias -= rate * 0.01 * error.sum(axis=0)
            embedding -= rate * 10 * to_embedding
    weights = embedding @ out
    if not len(held):
        return LanguageModel(languages.tolist(), weights, bias, 1.0, 0.0)
    logits = np.stack([x[i].astype(np.float32) @ weights for i in held]) + bias
    right = np.arange(len(held)), y[held]
    temperature = min(np.geomspace(0.05, 5, 40), key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-9).mean())
    p = _softmax(logits / temperature)
    best = np.argsort(-p.max(axis=1))
    wrong = np.cumsum(p.argmax(axis=1)[best] != y[held][best]) / np.arange(1, len(best) + 1)
    good = np.flatnonzero(wrong <= wrong_accepted)
    accept = float(p.max(axis=1)[best[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages.tolist(), weights, bias, float(temperature), accept)


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang",
          sample_rows: int = 2500) -> LanguageModel | None:
    """A model fitted to about ``sample_rows`` of the rows that have a text and a language.

    The rows are chosen by a hash of the id; tasks turn their whole texts into bucket shares, so
    what reaches the training process has a fixed size. Without any labelled row there is no model.
    """
    def count(batches):
        for batch in batches:
            found = [shares(subword_counts(v)).tobytes() for v in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"language": batch.column("language"), "shares": pa.array(found, pa.binary())})

    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = hash_sample(usable, id, sample_rows).select(F.col(language).alias("language"), F.col(text).cast("binary").alias("text"))
    labels, found = [], []
    for row in sample.mapInArrow(count, "language string, shares binary").toLocalIterator():
        labels.append(row.language)
        found.append(np.frombuffer(row.shares, np.float16))
    return fit(found, np.array(labels)) if labels else None


def identify(docs: DataFrame, model: LanguageModel | None, carry=("doc_id",), text: str = "text",
             unknown: str = "und") -> DataFrame:
    """The language of every whole text, from the text alone.

    Returns one row per input row: ``document`` (a struct of the carried columns), language, its
    probability ``score``, and ``accepted`` (the score reaches the model's calibrated bound). A null
    text, or one without any letter, is ``unknown`` with score 0 and isn't accepted; so is every
    text if there is no model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = sent.value
        for batch in batches:
            languages, scores = [], []
            for value, lettered in zip(batch.column("text").to_pylist(), batch.column("lettered").to_pylist()):
                best, score = unknown, 0.0
                if lettered and model:
                    p = model.probabilities(value)
                    best, score = model.languages[int(p.argmax())], float(p.max())
                languages.append(best)
                scores.append(score)
            yield pa.RecordBatch.from_pydict({
                "document": batch.column("document"), "language": pa.array(languages, pa.string()),
                "score": pa.array(scores, pa.float64()),
                "accepted": pa.array([bool(model) and s > 0 and s >= model.accept for s in scores], pa.bool_())})

    rows = docs.select(struct_of(docs, carry).alias("document"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(predict, f"document {kind}, language string, score double, accepted boolean")
