"""Languages of whole documents, as a mixture estimated from letter n-grams.

A document is taken as a mixture of languages, each of which draws n-grams with its
own probabilities. Expectation-maximisation finds the proportions that explain the
document best. Every further language must raise the log-likelihood by more than a
penalty that grows with the logarithm of the length, or it is left out of the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches

FEATURES = 1 << 14
TRAINING_DOCS = 20_000  # expected number of labelled documents of each language that the model is fitted on
STEPS = 12
PENALTY = 4.0  # times log(n-grams) for each further language; neighbouring n-grams overlap, hence above 1/2
UNKNOWN = "und"
_PIECE = 1 << 20
_FOLD = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)
_RESULT = "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>, fit double"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, one column per language."""

    languages: list[str]
    log_p: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed byte trigrams; all but letters counts as a space."""
    total = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), _PIECE):
        raw = _FOLD[np.frombuffer(f" {text[at : at + _PIECE].lower()} ".encode("utf-8", "replace"), np.uint8)]
        grams = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
        grams = grams[grams & np.uint32(0xFFFF) != 0x2020]  # runs of spaces say nothing
        total += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=FEATURES)
    return total


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = TRAINING_DOCS) -> LanguageModel:
    """Fit the n-gram probabilities on about ``sample`` labelled documents of each language.

    A language with fewer documents is learned from all of them. Rows without a text or label are left out. The counts that reach the driver are
    bounded by the number of languages and of hashed n-grams.
    """
    given = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    given = given.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    shares = {r["lang"]: min(1.0, sample / r["count"]) for r in given.groupBy("lang").count().collect()}
    chosen = given.sampleBy("lang", shares, seed=7) if min(shares.values(), default=1) < 1 else given

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[lang] = counts.get(lang, 0) + ngram_counts(text.as_py())
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * seen.size), pa.array(seen), pa.array(n[seen])], ["lang", "gram", "n"])

    summed = chosen.transform(map_batches, run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(summed.column("lang").to_pylist()))
    n = np.full((FEATURES, len(languages)), 0.1)
    if languages:
        column = np.searchsorted(languages, summed.column("lang").to_pylist())
        n[summed.column("gram").to_numpy(), column] += summed.column("n").to_numpy()
    return LanguageModel(languages, np.log(n / n.sum(axis=0)).astype(np.float32))


def _proportions(p: np.ndarray, n: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation-maximisation, and their log-likelihood."""
    share, total = start / start.sum(), n.sum()
    for _ in range(STEPS if share.size > 1 else 0):
        mass = p * share
        share = (n / mass.sum(axis=1)) @ mass / total
    return share, float(n @ np.log(p @ share))


def mixture(model: LanguageModel, text: str | None) -> tuple[list[tuple[str, float]], float | None]:
    """The text's languages with their proportions, largest first, and how well they explain it.

    That is the mean log-likelihood of an n-gram, less that of n-grams drawn evenly: random
    letters are below 0. A text without a letter has no language.
    """
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return [], None
    counts = ngram_counts(text)
    seen = np.flatnonzero(counts)
    n = counts[seen].astype(np.float64)
    log_p = model.log_p[seen].astype(np.float64)
    top = log_p.max(axis=1, keepdims=True)
    p = np.exp(log_p - top)  # the same factor for all languages changes no comparison
    share, _ = _proportions(p, n, np.ones(len(model.languages)))
    single = n @ (log_p - top)
    first, order = single.argmax(), np.argsort(-share, kind="stable")
    order = np.concatenate(([first], order[order != first]))
    best, likelihood, chosen = np.array([1.0]), float(single[first]), order[:1]
    for k in range(2, len(order) + 1):
        tried, found = _proportions(p[:, order[:k]], n, np.maximum(share[order[:k]], 1e-3))
        if found - likelihood <= PENALTY * np.log(n.sum() + 1):
            break
        best, likelihood, chosen = tried, found, order[:k]
    ranked = sorted(zip(-best, (model.languages[k] for k in chosen), strict=True))
    fit = (likelihood + float(n @ top[:, 0])) / n.sum() + np.log(FEATURES)
    return [(lang, float(-s)) for s, lang in ranked], float(fit)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every whole text.

    Returns one row per document: ``doc_id``, ``lang_pred`` (the language with the largest
    proportion), ``score`` (that proportion), ``languages`` (all with their shares) and
    ``fit`` (see ``mixture``; below 0 for random letters and languages never learned). A
    text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language. Null and repeated ids are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = [mixture(model, text.as_py()) for text in batch.column(1)]
            found = [x for x, _ in mixed]
            first = [x[0] if x else (UNKNOWN, 0.0) for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x[0] for x in first], pa.string()),
                    pa.array([min(1.0, x[1]) for x in first], pa.float64()),
                    pa.array(
                        [[{"lang": a, "share": b} for a, b in x] for x in found],
                        pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])),
                    ),
                    pa.array([fit for _, fit in mixed], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score", "languages", "fit"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).transform(map_batches, run, _RESULT)
