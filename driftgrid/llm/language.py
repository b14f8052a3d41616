"""Language identification for documents that may mix languages.

Each document is modelled as a mixture: every word was written in one of its
languages, and a language gives a word the product of the likelihoods of its
letter trigrams. Expectation-maximisation finds the proportions, and languages
leave the set one by one while a penalised likelihood says that the text is
explained as well without them. The main language is the one with the largest
proportion.

Trigram counts come from every labelled document. Each task sums its own
documents first, so what is shuffled and collected is bounded by the number of
languages times ``BUCKETS``.

Defined results: a text that is null or has no letter gets ``und`` with score 0,
and so does every text when no document is labelled. Ties go to the language
that sorts first. Rows are judged one by one, so repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14
BLOCK_BYTES = 1 << 18
#: Words whose letters are looked up at once, so that a very long text takes little memory.
WORDS_AT_ONCE = 1 << 15
#: Log-likelihood that one more language must add, times the log of the number of words.
PENALTY = 3.0
SMOOTHING = 0.5

LETTER = regex.compile(r"\p{L}")
SPACE = 32
#: Bytes that stand for themselves: ASCII letters and all parts of longer characters.
LETTERS_ONLY = np.array([b if b >= 128 or chr(b).isalpha() else SPACE for b in range(256)], dtype=np.uint8)

PREDICTION = "lang_pred string, score double, known boolean, n_langs int"


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket around every letter, where words start in it, and the word count of each text."""
    raw = [t.lower().encode() for t in texts]
    flat = LETTERS_ONLY[np.frombuffer(b"  " + b"  ".join(raw) + b"  ", dtype=np.uint8)]
    at = np.flatnonzero(flat[1:-1] != SPACE) + 1
    first = flat[at - 1] == SPACE
    code = (flat[at - 1].astype(np.uint32) << 16) | (flat[at].astype(np.uint32) << 8) | flat[at + 1]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    starts = np.flatnonzero(first)
    ends = np.cumsum([len(r) + 2 for r in raw]) + 1
    words_before = np.searchsorted(at[starts], ends)
    return code, starts, np.diff(words_before, prepend=0)


def blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``BLOCK_BYTES`` characters; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for a, b in blocks(texts):
                total += np.bincount(letter_trigrams(texts[a:b])[0], minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
            names=["lang", "bucket", "n"],
        )


class LanguageModel:
    """Trigram log-likelihoods by language, with the mixture inference over them."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float = PENALTY):
        self.languages = languages
        self.penalty = penalty
        smooth = counts + SMOOTHING
        self.table = np.log(smooth / smooth.sum(axis=0, keepdims=True)).astype(np.float32)

    def _fit(self, like: np.ndarray, doc: np.ndarray, starts: np.ndarray, n: np.ndarray, share: np.ndarray, steps: int):
        """Proportions of each document after some steps, and the log-likelihood they reach."""
        for _ in range(steps):
            mixed = like * share[doc]
            total = mixed.sum(axis=1)
            share = np.add.reduceat(mixed / total[:, None], starts, axis=0) / n[:, None]
        total = (like * share[doc]).sum(axis=1)
        return share, np.add.reduceat(np.log(total), starts)

    def _word_likelihoods(self, code: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum of the letters' log-likelihoods for each word and language."""
        ends = np.append(starts[WORDS_AT_ONCE::WORDS_AT_ONCE], len(code))
        parts = zip(range(0, len(starts), WORDS_AT_ONCE), ends, strict=True)
        return np.concatenate([np.add.reduceat(self.table[code[starts[i] : end]], starts[i : i + WORDS_AT_ONCE] - starts[i], axis=0) for i, end in parts])

    def _mixtures(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language proportions of texts that each hold a word, and whether any language explains them."""
        code, starts, n = letter_trigrams(texts)
        words = self._word_likelihoods(code, starts)
        doc = np.repeat(np.arange(len(texts)), n)
        first = np.cumsum(n) - n
        best = words.max(axis=1, keepdims=True)
        like = np.exp(np.maximum(words - best, -60)).astype(np.float64)
        share = np.full((len(texts), len(self.languages)), 1 / len(self.languages))
        share, fit = self._fit(like, doc, first, n, share, 6)
        share[share < 0.5 / n[:, None]] = 0
        share /= share.sum(axis=1, keepdims=True)
        share, fit = self._fit(like, doc, first, n, share, 2)
        left = np.flatnonzero((share > 0).sum(axis=1) > 1)
        while len(left):
            trial = share[left]
            weakest = np.where(trial > 0, trial, 2).argmin(axis=1)
            trial[np.arange(len(left)), weakest] = 0
            trial /= trial.sum(axis=1, keepdims=True)
            m = n[left]
            rows = np.repeat(first[left] - (np.cumsum(m) - m), m) + np.arange(m.sum())
            trial, without = self._fit(like[rows], np.repeat(np.arange(len(left)), m), np.cumsum(m) - m, m, trial, 4)
            drop = fit[left] - without < self.penalty * np.log(m + 1)
            share[left[drop]], fit[left[drop]] = trial[drop], without[drop]
            left = left[drop]
            left = left[(share[left] > 0).sum(axis=1) > 1]
        letters = np.add.reduceat(np.diff(np.append(starts, len(code))), first)
        reached = fit + np.add.reduceat(best[:, 0].astype(np.float64), first)
        return share, reached > -letters * np.log(BUCKETS)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        n = len(texts)
        lang, score = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
        known, n_langs = np.zeros(n, dtype=bool), np.zeros(n, dtype=np.int32)
        at = [i for i, t in enumerate(texts) if t is not None and LETTER.search(t)]
        if not self.languages:
            known[at], at = True, []
        judged = [texts.iloc[i] for i in at]
        for a, b in blocks(judged):
            share, explained = self._mixtures(judged[a:b])
            main, rows = share.argmax(axis=1), at[a:b]
            lang[rows] = np.array(self.languages, dtype=object)[main]
            score[rows] = np.clip(share.max(axis=1), 0, 1)
            known[rows], n_langs[rows] = explained, (share > 0).sum(axis=1)
        return pd.DataFrame({"lang_pred": lang, "score": score, "known": known, "n_langs": n_langs})


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", penalty: float = PENALTY) -> LanguageModel:
    """Learn a model from every row that has a text and a language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInArrow(_count_task, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    return LanguageModel(languages, counts, penalty)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (its proportion), ``known`` and ``n_langs`` for each text.

    ``known`` is false where even the best mixture explains the letters worse than chance does,
    and where there are no letters.
    """
    spark_model = model

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return spark_model.predict(texts)

    return predict(text)
