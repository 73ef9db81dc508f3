"""Toxicity scores from a small convolutional network over hashed word embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm import language
from reelstream.llm.texts import ALPHANUMERIC, hash_sample, kept, limit_batches, struct_of, word_hashes

BITS = 16
# A word's embedding is the sum of those of the word itself and of its first bytes, so that unseen
# words take part through their beginnings.
HEADS = (4, 5, 6)
WIDTHS = (1, 2, 3)
# The score at which a text counts as toxic; scores are calibrated so that it fits every language.
THRESHOLD = 0.3
# The weight of all languages' texts in the threshold of each, in toxic texts.
COMMON = 20
# Equal steps of the raw score in which labelled texts are counted.
_BINS = 1000
# Words of a text that are looked at together.
_BLOCK = 1 << 14


def word_buckets(text: bytes) -> np.ndarray:
    """The embedding buckets of each word: one column for the word, one for each of its beginnings."""
    return (word_hashes(text.translate(ALPHANUMERIC), HEADS) >> np.uint64(64 - BITS)).astype(np.uint16)


class ToxicityModel:
    """Filters of several widths over word embeddings, the highest response of each, a logistic output."""

    def __init__(self, dims: int, filters: int, seed: int):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.02, (1 << BITS, dims)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, dims, filters)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(len(WIDTHS) * filters, 0.5, np.float32)
        self.bias = np.float32(-2.0)
        self.languages, self.thresholds = None, {}

    def _words(self, buckets: np.ndarray) -> np.ndarray:
        """The embedding of each word, followed by padding, which lets short texts meet the wide filters."""
        words = np.zeros((len(buckets) + max(WIDTHS), self.embedding.shape[1]), np.float32)
        for column in buckets.T:
            words[:len(buckets)] += self.embedding[column]
        return words

    def responses(self, buckets: np.ndarray):
        """The highest response of each filter, and the word at which it starts; long texts go block by block."""
        best = np.full(self.out.size, -np.inf, np.float32)
        places = np.zeros(self.out.size, np.int64)
        for start in range(0, max(1, len(buckets)), _BLOCK):
            words = self._words(buckets[start:start + _BLOCK + max(WIDTHS) - 1])
            found = []
            for f in self.filters:
                n = len(words) - len(f) + 1
                response = sum(words[j:n + j] @ f[j] for j in range(len(f)))
                place = response.argmax(axis=0)
                found.append((response[place, np.arange(len(place))], place))
            highest, place = (np.concatenate(x) for x in zip(*found))
            places = np.where(highest > best, place + start, places)
            best = np.maximum(best, highest)
        return best, places

    def raw_score(self, buckets: np.ndarray) -> float:
        best = self.responses(buckets)[0]
        return float(1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ self.out + self.bias, -30, 30))))

    def score(self, text: bytes) -> float:
        """The raw score, stretched so that the threshold of the text's language becomes THRESHOLD."""
        raw = self.raw_score(word_buckets(text))
        own = self.languages and self.languages.likeliest(text)
        bound = self.thresholds.get(own, self.thresholds.get(None, THRESHOLD))
        if raw < bound:
            return THRESHOLD * raw / bound
        return THRESHOLD + (1 - THRESHOLD) * (raw - bound) / (1 - bound)

    def learn(self, buckets: np.ndarray, label: int, rate: float) -> None:
        """One step of gradient descent on one text; only the words with the highest responses matter."""
        best, places = self.responses(buckets)
        active = np.maximum(best, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ self.out + self.bias, -30, 30))) - label
        if abs(error) < 0.01:
            return
        back = error * self.out * (best > 0)
        self.out -= rate * 0.1 * error * active
        self.bias -= np.float32(rate * 0.1 * error)
        n = self.out.size // len(WIDTHS)
        for i, f in enumerate(self.filters):
            for k in np.flatnonzero(back[i * n:(i + 1) * n]):
                step, place = rate * back[i * n + k], places[i * n + k]
                for j, at in enumerate(buckets[place:place + len(f)]):
                    word = self.embedding[at].sum(axis=0)
                    self.embedding[at] -= step * f[j, :, k]
                    f[j, :, k] -= 0.1 * step * word


def _threshold(counts: np.ndarray) -> float:
    """The bound from which as many texts are flagged as are toxic, so that misses and false alarms balance.

    ``counts`` has the number of other and of toxic texts in each bin of the raw score.
    """
    flagged = np.cumsum(counts.sum(axis=0)[::-1])
    return float(np.clip(1 - (np.searchsorted(flagged, counts[1].sum()) + 1) / _BINS, 0.01, 0.99))


def thresholds(counts: dict) -> dict:
    """A threshold for all texts (None) and for each language, from its counts by label and bin.

    The counts of all texts take part in each language's, scaled to COMMON toxic texts, so the
    fewer toxic texts a language has, the nearer its threshold is to the common one.
    """
    every = sum(counts.values(), np.zeros((2, _BINS), np.int64))
    if not every[1].any():
        return {}
    common = every * (COMMON / every[1].sum())
    return {None: _threshold(every)} | {name: _threshold(own + common) for name, own in counts.items() if name is not None}


def fit(texts: list, labels: np.ndarray, dims: int = 8, filters: int = 4, epochs: int = 12, seed: int = 1):
    """A model trained on four fifths of the bucket arrays, and the places of these; it has no thresholds yet.

    The first embedding component starts as the bucket's evidence for toxicity: the log odds of
    toxic and other texts that hold it. Training then starts from words that matter.
    """
    model = ToxicityModel(dims, filters, seed)
    rng = np.random.default_rng(seed)
    train = rng.permutation(len(texts))[len(texts) // 5:]
    seen = np.zeros((2, 1 << BITS), np.float32)
    for i in train:
        seen[labels[i], np.unique(texts[i])] += 1
    totals = np.maximum(1, np.bincount(labels[train], minlength=2))
    evidence = np.log((seen[1] + 0.5) / (totals[1] + 1)) - np.log((seen[0] + 0.5) / (totals[0] + 1))
    model.embedding[:, 0] = np.where(seen.sum(axis=0) > 2, np.clip(evidence, -1, 4) / 4, 0)
    for f in model.filters:
        f[:, 0, :] = np.abs(f[:, 0, :]) + 0.5
    for epoch in range(epochs):
        for i in rng.permutation(train):
            model.learn(texts[i], int(labels[i]), 0.2 * (1 - epoch / epochs))
    return model, train


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          lang: str = "lang", sample_rows: int = 6000) -> ToxicityModel:
    """A model fitted to four fifths of about ``sample_rows`` labelled rows, chosen by a hash of the id.

    The thresholds come from all other labelled rows, however many there are: these are scored in
    place and counted by language, label and score.
    The chosen labels are few by construction and are broadcast to the texts, which aren't shuffled.
    Languages come from a language model fitted to about 1000 of these texts, both here and when scoring.
    Rows without a label or text are left out; without any labelled row, every score is low.
    """
    def encode(batches):
        for batch in batches:
            values = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "label": batch.column("label"), "buckets": pa.array([word_buckets(v).tobytes() for v in values], pa.binary())})

    def score(batches):
        for batch in batches:
            values = batch.column("text").to_pylist()
            bins = [min(_BINS - 1, int(sent.value.raw_score(word_buckets(v)) * _BINS)) for v in values]
            own = [sent.value.languages and sent.value.languages.likeliest(v) for v in values]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "bin": pa.array(bins, pa.int32()), "language": pa.array(own, pa.string())})

    limit_batches(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(id, F.col(label).cast("int").alias("label"))
    known = known.dropDuplicates([id]).withColumnRenamed(id, "id")
    chosen = hash_sample(known, "id", sample_rows)
    rows = kept(docs.where(F.col(text).isNotNull()).select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("language")).join(
            F.broadcast(chosen), "id"), "labelled-texts")
    kind = rows.schema["id"].dataType.simpleString()
    languages = language.train(rows, "id", "text", "language", sample_rows=1000)
    found = [(r.id, r.label, np.frombuffer(r.buckets, np.uint16).reshape(-1, 1 + len(HEADS)))
             for r in rows.select("id", "label", F.col("text").cast("binary").alias("text")).mapInArrow(
                 encode, f"id {kind}, label int, buckets binary").toLocalIterator()]
    if not found:
        return ToxicityModel(8, 4, 1)
    ids, toxic, texts = zip(*found)
    model, fitted = fit(list(texts), np.array(toxic))
    model.languages = languages
    sent = docs.sparkSession.sparkContext.broadcast(model)
    # Texts are scored where they lie; only scores meet the labels.
    scored = docs.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        score, f"id {kind}, bin int, language string")
    seen = docs.sparkSession.createDataFrame([(ids[i],) for i in fitted], f"id {kind}")
    unseen = known.join(F.broadcast(seen), "id", "left_anti")
    counts = {}
    for r in scored.join(unseen, "id").groupBy("language", "label", "bin").count().toLocalIterator():
        counts.setdefault(r.language, np.zeros((2, _BINS), np.int64))[r.label, r.bin] += r["count"]
    model.thresholds = thresholds(counts)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, carry=("doc_id",), text: str = "text") -> DataFrame:
    """``document`` (a struct of the carried columns) and the toxicity score of every whole text.

    Scores lie between 0 and 1; from THRESHOLD on, a text counts as toxic. Only the text is looked at.
    Null and empty texts have no words and get the score of none. The session's Arrow batches are limited.
    """
    limit_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    # Carried texts are scored where they are, instead of being sent to the task a second time.
    carried = text in carry

    def score(batches):
        for batch in batches:
            document = batch.column("document")
            texts = document.field(text).cast(pa.binary()) if carried else batch.column("text")
            scores = [sent.value.score(v.as_py() or b"") for v in texts]
            yield pa.RecordBatch.from_pydict({"document": document, "score": pa.array(scores, pa.float64())})

    rows = docs.select(struct_of(docs, carry).alias("document"), *([] if carried else [F.col(text).cast("binary").alias("text")]))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(score, f"document {kind}, score double")
