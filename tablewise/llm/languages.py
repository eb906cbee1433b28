"""Language of a text, by error-correcting output codes.

Every language has a code word of bits, chosen far apart from the others.  One
linear classifier per bit reads the frequencies of letter groups in a text.
The text's language is that whose code word fits all classifiers' answers
best, counted by their losses on the side of each bit, so a few wrong bits do
no harm.  A text that fits two languages about as well is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.llm.texts import small_batches, text_buffer
from tablewise.shipping import ship_package

SAMPLE_TEXTS = 4_000
FEATURES = 2_048
BITS = 31
RIDGE = 1e-3
AMBIGUOUS = 0.2
UNKNOWN = "und"


def letter_groups(texts: pa.Array) -> np.ndarray:
    """How often groups of one to three letter bytes occur in each text, in
    hashed columns, as square roots of shares.  White space, digits and ASCII
    punctuation count as one kind of break."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    data = np.where(letter, data, 32).astype(np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, np.diff(offsets))
    counts = np.zeros(len(texts) * FEATURES, dtype=np.int64)
    group = np.zeros(len(data), dtype=np.uint32)
    for length in (1, 2, 3):
        n = len(data) - length + 1
        if n <= 0:
            break
        group = group[:n] * np.uint32(257) + data[length - 1:]
        same = text[:n] == text[length - 1:]
        column = (group * np.uint32(2654435769) >> np.uint32(21)).astype(np.int64)
        counts += np.bincount((text[:n] + column)[same & letter[:n]], minlength=len(counts))
    counts = counts.reshape(len(texts), FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the language, its score from 0 to 1, and whether a
        second one comes near."""
        answers = features @ self.weights[:-1] + self.weights[-1]
        # Loss of each answer if the bit were -1 or 1, weighted by its trust.
        loss = sum((self.trust * np.maximum(0, 1 - side * answers)) @ (self.codes == side).T for side in (-1, 1))
        fit = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        share = fit / fit.sum(axis=1, keepdims=True)
        best = np.argmin(loss, axis=1)
        score = share[np.arange(len(best)), best]
        return best, score, score < 1 - AMBIGUOUS


def code_words(count: int) -> np.ndarray:
    """Rows of -1 and 1 that differ in many places; the best of many draws."""
    random, best, apart = np.random.default_rng(17), None, -1
    for _ in range(200):
        codes = random.choice([-1, 1], (count, BITS))
        both = codes @ codes.T - 2 * BITS * np.eye(count, dtype=int)
        distance = int((BITS - both.max()) // 2) if count > 1 else BITS
        if distance > apart and (count == 1 or (np.abs(codes.sum(axis=0)) < count).any()):
            best, apart = codes, distance
    return best


def fit(features: np.ndarray, labels: np.ndarray) -> Model:
    """One ridge classifier per bit; a bit's trust is its share of right
    answers above chance."""
    languages, label = np.unique(labels, return_inverse=True)
    codes = code_words(len(languages))
    target = codes[label].astype(np.float64)
    weight = 1 / np.bincount(label)[label]
    design = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    scaled = design * weight[:, None]
    weights = np.linalg.solve(design.T @ scaled + RIDGE * np.eye(design.shape[1]), scaled.T @ target)
    right = (np.sign(design @ weights) == target).mean(axis=0)
    trust = np.maximum(2 * right - 1, 1e-6)
    return Model(languages.tolist(), codes, weights.astype(np.float32), trust / trust.sum())


def train(labelled: DataFrame) -> Model | None:
    """A model from ``text`` and ``lang``; None if nothing is labelled.

    Learns from about 4,000 texts, as many of each language, chosen by a hash
    of the text.
    """
    ship_package(labelled.sparkSession)
    count = labelled.select("lang").distinct().count()
    most = 1 + SAMPLE_TEXTS // max(count, 1)
    draws = labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("lang", F.xxhash64("text").alias("draw"))
    # The first of a language are among the first of its parts.
    chosen = draws.distinct().withColumn("part", F.pmod("draw", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= most)
    chosen = chosen.select("lang", "draw")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                rows = [row.tobytes() for row in letter_groups(part.column("text"))]
                yield pa.record_batch([part.column("lang"), part.column("draw"), pa.array(rows, pa.binary())],
                                      names=["lang", "draw", "features"])

    texts = labelled.select("lang", F.xxhash64("text").alias("draw"), "text").join(F.broadcast(chosen), ["lang", "draw"])
    rows = texts.mapInArrow(read, "lang string, draw long, features binary").dropDuplicates(["lang", "draw"]) \
        .orderBy("lang", "draw").collect()
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(row.features, np.float32) for row in rows]), np.array([row.lang for row in rows]))


def predict_language(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` from 0 to 1 and ``ambiguous``.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text without a model.  Columns of these names are replaced, and the
    text is left out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in docs.columns if name not in {text_col, "lang_pred", "score", "ambiguous"}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in small_batches(batch, "_text"):
                texts = part.column("_text").fill_null("")
                known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & (model is not None)
                names, score, unsure = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), ~known
                if known.any():
                    best, share, near = model.predict(letter_groups(texts.filter(pa.array(known))))
                    names[known], score[known], unsure[known] = np.array(model.languages, dtype=object)[best], share, near
                yield pa.record_batch([*[part.column(name) for name in kept], pa.array(names, pa.string()),
                                       pa.array(score), pa.array(unsure)], names=[*kept, "lang_pred", "score", "ambiguous"])

    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double", "ambiguous boolean"]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from the four fifths whose hashed
    id leaves a remainder; the others measure the accuracy."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    model = train(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return predict_language(docs.select("doc_id", "held_out", "text"), model)
