"""Language identification by character n-gram models.

Each language gets an interpolated Kneser-Ney model of its letters.  Counts of
all labelled texts come from Spark; each language has its own sorted arrays of all
its n-gram keys and their log probabilities.  A text has the language
with the lowest cross-entropy per character, and is rejected when even that is
far above what the language's own texts have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from veld.llm.staging import share, shared, stage
from veld.llm.words import small_batches
from veld.sources.tables import read_table

ORDER = 4  # characters of an n-gram; a key holds 16 bits of each
UNKNOWN = "und"
#: A text is rejected when its cross-entropy exceeds the language's mean by this share of it,
#: and by this many standard errors for the text's length.
REJECT_SHARE, REJECT_ERRORS = 0.35, 6.0

SLICE = 1 << 20  # characters of a text taken at a time; bounds the working memory

_SPACE = np.uint64(32)
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """Lower-case letter of each code point, folded to 16 bits; a space for what is no letter."""
    global _letters
    if _letters is None:
        lower = lambda c: ord(c.lower()) & 0xFFFF if len(c.lower()) == 1 else ord(c) & 0xFFFF
        _letters = np.array([lower(chr(i)) if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint64)
    return _letters


def ngrams(text: str | None) -> np.ndarray:
    """Key of the n-gram that ends at each character of ``text``'s words; empty if it has no letter."""
    if not text:
        return np.empty(0, np.uint64)
    codes = _letter_table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([np.full(ORDER - 1, _SPACE), codes, [_SPACE]])
    space = codes == _SPACE
    space[:ORDER - 1] = False
    codes = codes[~(space & np.concatenate([[False], codes[:-1] == _SPACE]))]
    if len(codes) < ORDER:
        return np.empty(0, np.uint64)
    keys = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        keys = (keys << np.uint64(16)) | codes[i:len(codes) - ORDER + 1 + i]
    return keys


def _slices(text: str | None) -> Iterator[np.ndarray]:
    """N-grams of a text, slice by slice; a slice counts as text of its own."""
    for start in range(0, len(text or ""), SLICE):
        keys = ngrams(text[start:start + SLICE])
        if len(keys):
            yield keys


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a task's texts per language."""
    for batch in small_batches(batches, "text"):
        found: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found.setdefault(lang, []).extend(_slices(text.as_py()))
        for lang, keys in found.items():
            if not keys:
                continue
            values, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)),
                                              pa.array(counts)], names=["lang", "key", "n"])


def _suffix(keys: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each n-gram."""
    return keys & np.uint64((1 << 16 * order) - 1)


class NgramModel:
    """Kneser-Ney model of one language over its sorted n-gram keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, floor: float):
        """``counts[i]`` is how often the language has the n-gram ``keys[i]``; any character has the share ``floor``."""
        self.floor = np.float32(np.log(floor))
        by_key = np.argsort(keys)
        levels = [(keys[by_key], counts[by_key])]
        for order in range(ORDER - 1, 0, -1):  # a shorter n-gram counts the different characters before it
            levels.append(np.unique(_suffix(levels[-1][0], order), return_counts=True))
        self.keys, self.probability, self.contexts, self.backoff = [], [], [], []
        for order, (known, seen) in enumerate(reversed(levels), 1):
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9)
            contexts, at, types = np.unique(known >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(at, seen)
            backoff = discount * types / total
            shorter = floor if order == 1 else self.probability[-1][np.searchsorted(self.keys[-1], _suffix(known, order - 1))]
            self.keys.append(known)
            self.probability.append(np.maximum(seen - discount, 0) / total[at] + backoff[at] * shorter)
            self.contexts.append(contexts)
            self.backoff.append(backoff)
        share = levels[0][1] / levels[0][1].sum()
        cost = -np.log(self.probability[-1])
        self.mean = (share * cost).sum()
        self.deviation = np.sqrt(max((share * cost**2).sum() - self.mean**2, 0))
        self.probability = [np.log(p).astype(np.float32) for p in self.probability]
        self.backoff = [np.log(b).astype(np.float32) for b in self.backoff]

    def log(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character."""
        if order == 0:
            return np.full(len(keys), self.floor)
        known = self.keys[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = self.probability[order - 1][at]
        new = np.flatnonzero(known[at] != keys)
        if len(new):
            contexts, wanted = self.contexts[order - 1], keys[new] >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
            weight = np.where(contexts[at] == wanted, self.backoff[order - 1][at], np.float32(0))
            out[new] = weight + self.log(_suffix(keys[new], order - 1), order - 1)
        return out


class LanguageModel:
    """The models of several languages."""

    def __init__(self, langs: list[str], keys: np.ndarray, lang: np.ndarray, counts: np.ndarray):
        """``counts[i]`` is how often language ``langs[lang[i]]`` has the n-gram ``keys[i]``."""
        self.langs = langs
        floor = 1 / (len(np.unique(_suffix(keys, 1))) + 1)
        by_lang = np.argsort(lang, kind="stable")
        bounds = np.searchsorted(lang[by_lang], np.arange(len(langs) + 1))
        self.models = [NgramModel(keys[own], counts[own], floor)
                       for own in (by_lang[start:end] for start, end in zip(bounds[:-1], bounds[1:]))]

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, rejected)`` of a text; ``(UNKNOWN, 0, True)`` if it has no letter.

        The score is the language's share of the likelihoods of up to 32
        characters, and 0 for a rejected text.
        """
        cost, length = np.zeros(len(self.langs)), 0
        for keys in _slices(text) if self.langs else ():
            keys.sort()  # neighbours are looked up faster
            cost -= [model.log(keys).sum(dtype=np.float64) for model in self.models]
            length += len(keys)
        if not length:
            return UNKNOWN, 0.0, True
        entropy = cost / length
        best = int(entropy.argmin())
        score = 1 / np.exp(np.clip(min(length, 32) * (entropy[best] - entropy), -700, 0)).sum()
        excess = entropy[best] - self.models[best].mean
        errors = REJECT_ERRORS * self.models[best].deviation / np.sqrt(length)
        rejected = bool(excess > REJECT_SHARE * self.models[best].mean + errors)
        return self.langs[best], 0.0 if rejected else float(score), rejected


def learn(labelled: DataFrame) -> LanguageModel:
    """Models of all languages in ``labelled`` (``text``, ``lang``); null texts and labels are left out.

    Every text is counted and every n-gram kept.  The model goes to the driver and
    all tasks; it grows with the different n-grams of the languages, not with the texts.
    """
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = stage(texts.mapInArrow(_counted, "lang string, key long, n long").groupBy("lang", "key")
                   .agg(F.sum("n").alias("n")), "ngram-counts")
    langs = sorted(row[0] for row in counts.select("lang").distinct().collect())
    found = counts.toPandas()
    position = {lang: i for i, lang in enumerate(langs)}
    return LanguageModel(langs, found["key"].to_numpy(np.int64).view(np.uint64),
                         found["lang"].map(position).to_numpy(np.int64), found["n"].to_numpy(np.float64))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with lang_pred, score and rejected in front; its ``text`` is all that counts.

    Existing columns of these three names are replaced.
    """
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    docs = docs.drop(*(field.name for field in added))
    sent = share(docs.sparkSession, model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared(sent)
        for batch in batches:
            rows = [model.identify(text.as_py()) for text in batch.column("text")]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))), *batch.columns],
                names=[*(field.name for field in added), *batch.schema.names])

    return docs.mapInArrow(found, StructType([*added, *docs.schema]))


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, by their id, that models do not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def language_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
