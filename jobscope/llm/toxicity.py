"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled texts, one on ordinary
language, one on toxic wording. Every window of a text is compressed with the
ordinary dictionary alone and with both; the bytes that toxic wording saves say
how much likelier the window is in a toxic text. Windows that save nothing speak
against it, so a text is judged by how dense its toxic wording is, not by its
length.

Learning takes a bounded sample of labelled texts (``max_toxic``,
``max_ordinary``) and runs in the session's own process; scoring covers every
window of every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, tanh

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
#: The shortest match in compression, in bytes.
MATCH = 5
ORDINARY_BYTES = 12_000
TOXIC_BYTES = 1_000
#: Ways to choose the toxic wording: bytes of the trained dictionary, of a piece of text and of a match. The best on unseen texts is taken.
CHOICES = [(size, *piece) for size in (2_000, 3_000, 4_000) for piece in ((12, 6), (16, 8))]
#: Savings of a window are told apart from -1 (or less) to 3 (or more) bytes.
SAVINGS = range(-1, 4)
#: Bytes of a word's beginning that are looked at when the classes are compared.
BEGINNING = range(3, 17)
#: The share of toxic texts that must have a beginning, and how much more frequent it must be in them, before it counts as toxic.
MIN_SHARE, MIN_RATIO = 0.025, 8


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes  # dictionary of ordinary text
    toxic: bytes  # toxic wording, then the same ordinary text
    weights: tuple[float, ...]  # evidence of a window by the bytes it saves, as in SAVINGS
    threshold: float  # evidence at which a text is as likely toxic as not

    def score(self, saved: np.ndarray) -> float:
        """0 to 1 for a text by the savings of its windows; without any toxic wording known it is 0."""
        if not any(self.weights):
            return 0.0
        return 0.5 + 0.5 * tanh((float(_histogram(saved) @ np.array(self.weights)) - self.threshold) / 2)


def _plain(text: str) -> bytes:
    return text.encode("utf-8", "replace").lower()


def _windows(text: str) -> list[bytes]:
    words = _plain(text).split()
    return [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


def _histogram(saved: np.ndarray) -> np.ndarray:
    return np.bincount(np.clip(saved, SAVINGS[0], SAVINGS[-1]) - SAVINGS[0], minlength=len(SAVINGS))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        write_dict_id=0,
        window_log=15,
        hash_log=14,
        chain_log=14,
        search_log=4,
        min_match=MATCH,
        strategy=zstandard.STRATEGY_LAZY2,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def savings(model_ordinary: bytes, model_toxic: bytes):
    """A function from a text to the bytes that each window saves with the toxic dictionary."""
    plain, toxic = _compressor(model_ordinary), _compressor(model_toxic)
    return lambda text: np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in _windows(text)], dtype=np.int64)


def _trained(samples: list[bytes], size: int, total: int, segment: int, match: int) -> bytes:
    """The last ``size`` bytes of a dictionary that zstandard trains on the samples; it puts the best text last."""
    try:
        return zstandard.train_dictionary(total, samples, k=segment, d=match).as_bytes()[-size:]
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(samples)[-size:].rjust(16, b"\0")


def _beginnings(words: Counter[bytes]) -> Counter[bytes]:
    found: Counter[bytes] = Counter()
    for word, n in words.items():
        for end in BEGINNING[: max(len(word) - BEGINNING[0] + 1, 0)]:
            found[word[:end]] += n
    return found


def _toxic_wording(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """For each toxic text its words that begin as words of ordinary texts rarely do, cut to that beginning.

    Most words of a toxic text are ordinary, so whole texts would teach the
    dictionary ordinary language again.
    """
    words = [Counter(_plain(t).split()) for t in toxic]
    in_toxic, in_ordinary = (_beginnings(Counter(w for t in of for w in _plain(t).split())) for of in (toxic, ordinary))
    texts = Counter(b for own in words for b in _beginnings(own).keys())
    size = max(sum(sum(own.values()) for own in words), 1), max(sum(len(t.split()) for t in ordinary), 1)
    evidence = {}
    for begin, n in in_toxic.items():
        ratio = n / size[0] * size[1] / (in_ordinary[begin] + 1)
        if texts[begin] >= max(3, MIN_SHARE * len(toxic)) and ratio >= MIN_RATIO:
            evidence[begin] = n * log(ratio)
    samples = []
    for own in words:
        cut = [max((evidence.get(word[:end], 0.0), end) for end in BEGINNING) for word in own]
        # A byte that no text holds keeps matches from running over from one word into the next.
        samples.append(b"".join(b"\0 " + word[:end] for (worth, end), word in zip(cut, own) for _ in range(own[word]) if worth))
    return [s + b"\0" for s in samples if s]


def _whole_words(trained: bytes, samples: list[bytes]) -> bytes:
    """The trained dictionary without words that zstandard cut off; in front of it the wording it lacks, the most frequent last."""
    words = Counter(word for s in samples for word in s.split(b"\0") if word)
    chosen = [word for word in dict.fromkeys(trained.split(b"\0")) if word in words]
    missing = [word for word, _ in words.most_common() if word not in chosen]
    return b"\0".join([b"", *reversed(missing), *chosen, b""])[-TOXIC_BYTES:]


def _balance(evidence: list[np.ndarray], threshold: float) -> float:
    """F2 of calling texts toxic from the threshold on: a missed toxic text weighs more than a false alarm. ``evidence``: of toxic texts, of ordinary ones."""
    right, wrong = (int((e >= threshold).sum()) for e in evidence)
    return 5 * right / (right + wrong + 4 * len(evidence[0]))


def fit_toxicity(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, weights and threshold from the others.

    Without texts of one of the classes there is nothing to tell apart: the
    model then scores every text 0.
    """
    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    part = lambda texts, held: [t for i, t in enumerate(texts) if (i % 3 == 0) == held]
    learnt = part(ordinary, False)
    plain = _trained([_plain(t)[i : i + 2000] for t in learnt for i in range(0, len(_plain(t)), 2000)], ORDINARY_BYTES, ORDINARY_BYTES + 4096, 64, 8)
    wording = _toxic_wording(part(toxic, False), learnt)
    best = (0.0, ToxicityModel(plain, plain, (0.0,) * len(SAVINGS), 0.0))
    for choice in CHOICES if wording and ordinary else []:
        both = _whole_words(_trained(wording, TOXIC_BYTES, *choice), wording) + plain
        saved = savings(plain, both)
        held = [np.array([_histogram(saved(t)) for t in part(texts, True)]) for texts in (toxic, ordinary)]
        shares = [(h.sum(axis=0) + 0.5) / (h.sum() + 0.5 * len(SAVINGS)) for h in held]
        weights = np.log(shares[0] / shares[1])
        evidence = [h @ weights for h in held]
        threshold = max((float(t) for t in np.arange(0.5, 8, 0.25)), key=lambda t: _balance(evidence, t))
        if _balance(evidence, threshold) > best[0]:
            best = (_balance(evidence, threshold), ToxicityModel(plain, both, tuple(weights.tolist()), threshold))
    return best[1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 3000,
    max_ordinary: int = 6000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fits the model on at most so many different labelled texts of each class.

    The sample is the labelled texts with the smallest hashes, so it doesn't
    depend on the order of rows, and copies count once.
    """
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    hashed = texts.select("doc_id", F.xxhash64("text").alias("hash")).join(marks, "doc_id").groupBy("hash", "label").agg(F.min("doc_id").alias("doc_id"))
    chosen = {}
    for label, most in ((1, max_toxic), (0, max_ordinary)):
        ids = hashed.filter(F.col("label") == label).orderBy("hash").limit(most).select("doc_id")
        chosen[label] = [r.text for r in texts.join(F.broadcast(ids), "doc_id", "left_semi").select("text").collect()]
    return fit_toxicity(chosen[1], chosen[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) of every row.

    Null and empty texts have no window and score low. A long text isn't
    likelier toxic than a short one with as much toxic wording in every
    thousand words. Repeated rows score alike. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = savings(model.ordinary, model.toxic)
        for batch in batches:
            scores = [model.score(saved(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
