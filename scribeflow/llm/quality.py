"""Document quality by attention over passages.

Labels exist for whole documents, yet what gives a document away may stand in one
passage.  So a document is a bag of passages: each is encoded as a short vector,
a gated attention layer weighs the passages against each other, and a logistic
layer scores the weighted sum.  Attention and scoring are learned together from the
documents' labels (attention-based multiple-instance learning).

A passage's vector holds the shares of each kind of character, and how much of
the passage the document soon says again, which shows lists, tables, shouting,
strings of symbols and endless repetition in any language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.tables import sampled_labels

PASSAGE = 1000      # bytes
GRAM = 8            # bytes; a stretch this long that comes again counts as repeated
REACH = 4000        # bytes; within this distance, as any long text says common words again at some point
HIDDEN = 12

#: One kind for each ASCII sign, then lower case, upper case, digits, white space and other letters.
KINDS = np.full(256, len(string.punctuation) + 4)
for _i, _sign in enumerate(string.punctuation):
    KINDS[ord(_sign)] = _i
for _i, _group in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, string.whitespace)):
    KINDS[[ord(c) for c in _group]] = len(string.punctuation) + _i
N_KINDS = int(KINDS.max()) + 1
WIDTH = N_KINDS + 2


class PassageEncoder:
    """Turns a text into one vector per passage."""

    def encode(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
        n = max(1, round(len(raw) / PASSAGE))
        out = np.zeros((n, WIDTH), dtype=np.float32)
        if not len(raw):
            out[:, -1] = 1
            return out
        passage = np.arange(len(raw)) * n // len(raw)
        size = np.bincount(passage, minlength=n)
        kinds = np.bincount(passage * N_KINDS + KINDS[raw], minlength=n * N_KINDS).reshape(n, N_KINDS)
        out[:, :N_KINDS] = np.sqrt(kinds / size[:, None])
        if len(raw) >= GRAM:
            grams = np.ndarray(len(raw) - GRAM + 1, dtype="<u8", buffer=raw, strides=(1,))
            order = np.argsort(grams, kind="stable")        # equal stretches together, each before its next one
            again = (grams[order[1:]] == grams[order[:-1]]) & (np.diff(order) <= REACH)
            out[:, N_KINDS] = np.bincount(passage[order[:-1][again]], minlength=n) / size
        return out


class AttentionModel:
    """Gated attention over the passages of a document, and a logistic score of their weighted sum."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        start = {"gate": rng.normal(0, 0.3, (WIDTH, HIDDEN)), "look": rng.normal(0, 0.3, (WIDTH, HIDDEN)),
                 "pick": rng.normal(0, 0.3, HIDDEN), "out": np.zeros(WIDTH), "bias": np.zeros(1)}
        self.weights = {name: values.astype(np.float32) for name, values in start.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages are the rows of ``x`` from each of ``starts`` on."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        look, gate = np.tanh(x @ w["look"]), 1 / (1 + np.exp(-x @ w["gate"]))
        pull = (look * gate) @ w["pick"]
        pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), sizes))
        attention = pull / np.repeat(np.add.reduceat(pull, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * x, starts)
        score = 1 / (1 + np.exp(-(bag @ w["out"] + w["bias"])))
        return {"look": look, "gate": gate, "attention": attention, "bag": bag, "score": score, "sizes": sizes}

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 200) -> None:
        """Adam on the log loss, with both labels weighing the same."""
        w = self.weights
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        positive = labels.mean()
        weight = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive)) / len(labels)
        for step in range(1, steps + 1):
            f = self.forward(x, starts)
            error = (f["score"] - labels) * weight
            to_bag = np.repeat(error, f["sizes"])[:, None] * w["out"]
            worth = (to_bag * x).sum(axis=1)
            shared = np.repeat(np.add.reduceat(f["attention"] * worth, starts), f["sizes"])
            to_pull = (f["attention"] * (worth - shared))[:, None]
            grad = {"out": f["bag"].T @ error, "bias": error.sum(keepdims=True),
                    "pick": ((f["look"] * f["gate"]).T @ to_pull)[:, 0],
                    "look": x.T @ (to_pull * w["pick"] * f["gate"] * (1 - f["look"] ** 2)),
                    "gate": x.T @ (to_pull * w["pick"] * f["look"] * f["gate"] * (1 - f["gate"]))}
            for k, g in grad.items():
                g = g + 1e-4 * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = w[k] - 0.05 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)


def bags(encoded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All passages in one matrix, and where each document's start."""
    return np.concatenate(encoded), np.cumsum([0, *map(len, encoded[:-1])])


def learn(labelled: DataFrame) -> AttentionModel:
    """Fit the model on documents with ``text`` and ``quality`` (0 or 1)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = PassageEncoder()
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "quality": rows["quality"],
                                "passages": [tool.encode(t).tobytes() for t in rows["text"]]})

    rows = labelled.select("doc_id", "text", "quality").mapInPandas(
        run, "doc_id bigint, quality int, passages binary").toPandas().sort_values("doc_id", kind="stable")
    model = AttentionModel()
    if rows["quality"].nunique() == 2:
        x, starts = bags([np.frombuffer(p, np.float32).reshape(-1, WIDTH) for p in rows["passages"]])
        model.fit(x, starts, rows["quality"].to_numpy(np.float32))
    elif len(rows):
        model.weights["bias"][:] = 5 if rows["quality"].iloc[0] else -5
    return model


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """The columns of ``docs`` and the quality ``score`` (0 to 1) of every whole text.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null are
    left out, and of differing labels of one document the larger counts.  The model
    is fitted on about ``sample`` labelled documents, chosen by a hash of their id.
    One row per input row, repeated rows included; null and empty texts are scored
    as one empty passage.  Without labels every score is 0.5.  A ``score`` column of
    ``docs`` is replaced.
    """
    weights = learn(sampled_labels(docs.select("doc_id", "text"), labels, "quality", sample)).weights

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tool, model = PassageEncoder(), AttentionModel()
        model.weights = weights
        for texts in batches:
            yield pd.Series(model.forward(*bags([tool.encode(t) for t in texts]))["score"] if len(texts) else [], dtype=float)

    return docs.withColumn("score", score("text"))
