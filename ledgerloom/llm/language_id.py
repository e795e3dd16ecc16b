"""Language identification with a string kernel.

Two texts are compared by the character n-grams (one to four letters long) that occur in both: the
blended-spectrum presence kernel ``|A & B| / sqrt(|A| |B|)``. A Nystroem map over landmark texts turns
the kernel into a short feature vector, on which one ridge regression per language is fitted. A text's
scores are the product of its n-gram presence row with one matrix, for a batch of texts at a time: that
matrix is the landmarks' presence matrix times the Nystroem map times the regression weights.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

MAX_N = 4
HASH_BITS = 17
UNKNOWN = "und"
#: A text may have so much smaller a share of familiar n-grams than nearly all labelled texts kept out of learning.
LIKENESS = 0.85


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per hashed n-gram, one column per language
    bias: np.ndarray
    familiar: np.ndarray  # hashed n-grams that several learned texts have
    least: float  # a text with a smaller share of familiar n-grams is like no learned language


def ngram_presence(text: str) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text's letters; any other characters are one gap."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = (codes > 127) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letters, codes, 32)
    codes = codes[np.append(True, letters[1:] | letters[:-1])].astype(np.uint32)
    seen = np.zeros(1 << HASH_BITS, dtype=bool)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in range(MAX_N):
        if len(codes) <= n:
            break
        gram = (gram[:len(codes) - n] + codes[n:]) * np.uint32(0x9E3779B1)
        seen[gram >> np.uint32(32 - HASH_BITS)] = True
    return np.flatnonzero(seen)


def packed_presence(text: str) -> bytes:
    """``ngram_presence`` in bounded space: the hashes of a short text, and one bit for each possible hash of a long one."""
    grams = ngram_presence(text)
    if 4 * len(grams) < 1 << HASH_BITS - 3:
        return grams.astype(np.uint32).tobytes()
    bits = np.zeros(1 << HASH_BITS, dtype=bool)
    bits[grams] = True
    return np.packbits(bits).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    """One bit for each possible hash."""
    if len(packed) == 1 << HASH_BITS - 3:
        return np.frombuffer(packed, np.uint8)
    row, grams = np.zeros(1 << HASH_BITS - 3, np.uint8), np.frombuffer(packed, np.uint32)
    np.bitwise_or.at(row, grams >> 3, (128 >> (grams & 7)).astype(np.uint8))
    return row


def _familiar(packed: list[bytes], by_language: list[list[int]]) -> tuple[np.ndarray, float]:
    """Familiar n-grams, from four fifths of the texts, and the least share of them, set by the other texts."""
    held_out = [i for own in by_language for i in own[4::5]]
    once, twice = np.zeros((2, 1 << HASH_BITS - 3), np.uint8)
    for i in {i for own in by_language for i in own}.difference(held_out):
        bits = _unpacked(packed[i])
        twice |= once & bits
        once |= bits
    shares = [np.bitwise_count(twice & bits).sum() / np.bitwise_count(bits).sum() for bits in (_unpacked(packed[i]) for i in held_out)]
    return np.unpackbits(twice).astype(bool), LIKENESS * float(np.quantile(shares, 0.05)) if shares else 0.0


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 1e-2) -> LanguageModel:
    """Fit on labelled texts; ``landmarks`` of them, evenly spread over the languages, span the map."""
    return fit_presence(list(map(packed_presence, texts)), languages, landmarks, ridge)


def fit_presence(packed: list[bytes], languages: list[str], landmarks: int = 400, ridge: float = 1e-2) -> LanguageModel:
    """``fit`` on the texts' n-grams from ``packed_presence``. Only those of the landmarks are unpacked all at once."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), np.float32), np.zeros(0, np.float32),
                             np.zeros(1 << HASH_BITS, bool), 0.0)
    by_language = [[i for i, x in enumerate(languages) if x == name] for name in names]
    chosen = [i for k in range(max(map(len, by_language))) for own in by_language for i in own[k:k + 1]][:landmarks]
    marks = np.stack([_unpacked(packed[i]) for i in chosen]).view(np.uint64)
    norm, kernel = np.zeros(len(packed)), np.zeros((len(packed), len(chosen)))
    for i, bits in enumerate(map(_unpacked, packed)):
        norm[i] = np.sqrt(np.bitwise_count(bits).sum(dtype=np.int64))
        kernel[i] = np.bitwise_count(marks & bits.view(np.uint64)).sum(axis=1, dtype=np.int64)
    kernel = kernel / norm[:, None] / norm[chosen]
    values, vectors = np.linalg.eigh(kernel[chosen])
    held = values > 1e-6 * values[-1]
    to_map = vectors[:, held] / np.sqrt(values[held])
    x = kernel @ to_map
    y = np.array([[name == own for name in names] for own in languages], dtype=np.float64)
    mean_x, mean_y = x.mean(axis=0), y.mean(axis=0)
    x = x - mean_x
    beta = np.linalg.solve(x.T @ x + ridge * len(x) * np.eye(x.shape[1]) / x.shape[1], x.T @ (y - mean_y))
    weights = np.zeros((1 << HASH_BITS, len(names)))
    for i, share in zip(chosen, to_map @ beta):
        weights[np.flatnonzero(np.unpackbits(_unpacked(packed[i])))] += share / norm[i]
    return LanguageModel(names, weights.astype(np.float32), (mean_y - mean_x @ beta).astype(np.float32), *_familiar(packed, by_language))


def predict(model: LanguageModel, texts: list[str | None], reject: bool = False) -> tuple[list[str], np.ndarray]:
    """Language and score of each text. A text without letters is ``und`` with score 0.

    The scores of all languages sum to 1, so they only tell languages apart. With ``reject``, a text that is like
    none of them is ``und`` too.
    """
    grams = [ngram_presence(t) if t and any(map(str.isalpha, t)) else np.zeros(0, dtype=np.int64) for t in texts]
    sizes = np.array([len(g) for g in grams])
    if not model.languages or not sizes.sum():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    used, at = np.unique(np.concatenate(grams), return_inverse=True)
    presence = np.zeros((len(texts), len(used)), dtype=np.float32)
    presence[np.repeat(np.arange(len(texts)), sizes), at] = 1
    scores = presence @ model.weights[used] / np.sqrt(np.maximum(sizes, 1))[:, None] + model.bias
    best = scores.argmax(axis=1)
    known = sizes > 0
    if reject:
        known &= presence @ model.familiar[used].astype(np.float32) >= model.least * sizes
    return ([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
            np.where(known, np.clip(scores.max(axis=1), 0, 1), 0))


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        yield pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("place"), pa.array(map(packed_presence, rows.column("text").to_pylist()), pa.binary())],
                                         names=["lang", "place", "bits"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all ``batches``, pickled."""
    packed, languages = [], []
    for rows in batches:
        packed += rows.column("bits").to_pylist()
        languages += rows.column("lang").to_pylist()
    model = fit_presence(packed, languages)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def fit_on_sample(labelled: DataFrame, sample: int = 4000) -> LanguageModel:
    """Fit on at most ``sample`` rows of ``text, lang``, the same share of them from each language.

    Rows are taken by a hash of the text, so the sample does not depend on how rows are stored. Rows
    without a language or without text are not used. The task that gathers the sample fits the model, and only that reaches the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample // 10).collect()
    share = {r["lang"]: min(1.0, sample / len(counts) / r["count"]) for r in counts}
    if not share:
        return fit([], [])
    draw = F.pmod(F.xxhash64("text", F.lit(8)), F.lit(1_000_000)) / 1_000_000
    wanted = F.element_at(F.create_map(*[F.lit(v) for pair in share.items() for v in pair]), F.col("lang"))
    # Texts become n-grams where they are, so long ones aren't sent.
    chosen = usable.where(draw < wanted).withColumn("place", F.xxhash64("text")).mapInArrow(_present, "lang string, place long, bits binary")
    gathered = chosen.orderBy("place", "lang").limit(sample + sample // 4)  # one partition
    fitted = gathered.mapInArrow(_fitted, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], [])


def with_language(docs: DataFrame, model: LanguageModel, batch: int = 256, reject: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone, replacing columns of these names.

    With ``reject``, texts like no learned language are ``und``.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                names, scores = predict(shared.value, part.column("text").to_pylist(), reject)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("lang_pred", StringType()),
                                                 StructField("score", DoubleType())]))
