"""Language identification that allows a document to mix languages.

Each language is a distribution over letter trigrams, and a document is a mixture of them whose
proportions are found by expectation-maximisation. A language joins a document's set only if it
raises the likelihood by more than a penalty (Lui, Lau and Baldwin, 2014). One more component,
uniform over all trigrams, takes the text that no learned language explains.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from txnscore.functions.values import named
from txnscore.llm.tables import pack_input_columns, unpack_input_columns
from txnscore.llm.text import utf8_bytes
from txnscore.plans.skew import repartition_small_scan

UNDETERMINED = "und"
# A model takes 256 KiB per language, so this bounds what is collected and broadcast.
MAX_LANGUAGES = 512

_HASH_BITS = 16
_HASH_BUCKETS = 2**_HASH_BITS
_SLICE_CHARS = 2**20
# The share of each language's distribution that is borrowed, so that no trigram is impossible.
_SMOOTHING = 0.01
_EM_ITERATIONS = 500
_EM_TOLERANCE = 1e-4
_RESULT_TYPE = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("shares", pa.map_(pa.string(), pa.float64())),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """``likelihoods[cell, i]`` is the chance of a hashed trigram in ``languages[i]``.

    A last column holds the uniform component.
    """

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Count the trigrams of every whole text that has a language and a letter."""
    examples = labelled.select(
        named(lang_col).cast("string").alias("lang"),
        utf8_bytes(named(text_col)).alias("text"),
    ).where("lang IS NOT NULL")
    names = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    letters = labelled.sparkSession.sparkContext.broadcast(_letter_table())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_HASH_BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                cells, counts = _trigram_counts(text.as_py(), letters.value)
                totals[lang][cells] += counts
        for lang, counts in totals.items():
            cells = np.flatnonzero(counts)
            column = np.full(len(cells), names.index(lang))
            yield pa.record_batch({"lang": column, "cell": cells, "n": counts[cells]})

    partial = repartition_small_scan(examples).mapInArrow(
        count, "lang long, cell long, n long"
    )
    summed = partial.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    letters.destroy()
    counts = np.zeros((_HASH_BUCKETS, len(names)))
    counts[summed["cell"].to_numpy(), summed["lang"].to_numpy()] = summed[
        "n"
    ].to_numpy()
    seen = np.flatnonzero(counts.any(axis=0))
    return LanguageModel(
        tuple(names[index] for index in seen), _smooth_counts(counts[:, seen])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0, text_col: str = "text"
) -> DataFrame:
    """Add each text's main language ``lang_pred``, its share ``score``, and all ``lang_shares``.

    A further language must raise the log-likelihood of n trigrams by ``penalty * log(n)``. What
    the shares lack to 1 is text in no learned language; a text wholly of that kind gets the
    nearest language with score 0.

    Every row is kept and judged by itself, on its whole text, without a shuffle. A text that is
    null or has no letter is ``und`` with score 0, as is every text if the model knows no language.
    Of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.likelihoods, _letter_table())
    )
    languages = model.languages

    def identify(text: bytes) -> tuple[str, float, list[tuple[str, float]]]:
        likelihoods, letters = shared.value
        cells, counts = _trigram_counts(text, letters)
        if not len(cells) or not languages:
            return UNDETERMINED, 0.0, []
        chances = likelihoods[cells].astype(float)
        counts = counts.astype(float)
        alone = counts @ np.log(chances)
        shares = _select_mixture(
            chances, counts, alone, penalty * np.log1p(counts.sum())
        )[:-1]
        main = shares.argmax() if shares.any() else alone[:-1].argmax()
        listed = [(languages[index], shares[index]) for index in np.flatnonzero(shares)]
        return languages[main], min(1.0, shares[main]), listed

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def identify_all(texts: pa.Array) -> pa.Array:
        return pa.array([identify(text.as_py()) for text in texts], _RESULT_TYPE)

    # Marked like this, it isn't run a second time for a filter on its result.
    found = identify_all.asNondeterministic()(utf8_bytes(named(text_col)))
    return unpack_input_columns(
        pack_input_columns(repartition_small_scan(docs), found=found),
        lang_pred=col("found.lang"),
        score=col("found.score"),
        lang_shares=col("found.shares"),
    )


@cache
def _letter_table() -> np.ndarray:
    """For each code point, that of its small letter, or 0 if it is no letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _trigram_counts(text: bytes, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of the trigrams around each letter of a text, and their counts."""
    padded = f" {text.decode(errors='replace')} "
    cells = []
    for start in range(0, len(padded), _SLICE_CHARS):
        piece = padded[start : start + _SLICE_CHARS + 2]
        codes = letters.take(np.frombuffer(piece.encode("utf-32-le"), "<u4"))
        mixed = (
            (codes[:-2] * 0x9E3779B1 ^ codes[1:-1]) * 0x85EBCA77 ^ codes[2:]
        ) * 0xC2B2AE3D
        cells.append(mixed[codes[1:-1] != 0] >> (32 - _HASH_BITS))
    return np.unique(np.concatenate(cells), return_counts=True)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    uniform = np.full((_HASH_BUCKETS, 1), 1 / _HASH_BUCKETS)
    observed = np.hstack([counts / counts.sum(axis=0), uniform])
    borrowed = observed.mean(axis=1, keepdims=True)
    return ((1 - _SMOOTHING) * observed + _SMOOTHING * borrowed).astype(np.float32)


def _select_mixture(
    chances: np.ndarray, counts: np.ndarray, alone: np.ndarray, penalty: float
) -> np.ndarray:
    """The proportion of each component, 0 for those not worth their penalty.

    The set starts with the best single component. The others are tried in the order of their
    proportions in the mixture of all, whose likelihood also tells when none can pay any more.
    """
    chosen = [alone.argmax()]
    proportions = [1.0]
    likelihood = alone.max()
    overall, ceiling = _fit_mixture_weights(chances, counts)
    for candidate in np.argsort(-overall, kind="stable"):
        if ceiling - likelihood <= penalty:
            break
        if candidate not in chosen:
            trial, raised = _fit_mixture_weights(
                chances[:, [*chosen, candidate]], counts
            )
            if raised - likelihood > penalty:
                chosen = [*chosen, candidate]
                proportions = trial
                likelihood = raised
    shares = np.zeros(len(alone))
    shares[chosen] = proportions
    return shares


def _fit_mixture_weights(
    chances: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """The most likely proportions of the components, by EM, and their log-likelihood."""
    frequencies = counts / counts.sum()
    proportions = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(_EM_ITERATIONS):
        earlier = proportions
        proportions = earlier * (frequencies / (chances @ earlier) @ chances)
        if abs(proportions - earlier).max() < _EM_TOLERANCE:
            break
    return proportions, counts @ np.log(chances @ proportions)
