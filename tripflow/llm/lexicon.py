"""A toxicity score from a weighted lexicon, found in texts by one Aho-Corasick automaton.

The lexicon is learned from labelled texts: words, and beginnings of words, that
toxic texts hold far more often than clean ones. A word in a phrase that only clean
texts hold is excepted there. Texts are folded first, so that accents, letters that
merely look like others and digits in place of letters hide nothing. The weights
found in a text, over the root of its length, become a probability by a logistic
curve fitted on the same labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import texts
from tripflow.llm.words import inside_texts, row_of, window_hashes, word_hashes
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

#: At most so many labelled texts are learned from, chosen by a hash of their ids.
FIT_TEXTS = 20_000
#: Letters of the beginnings by which a word is known.
BEGINNINGS = [4, 5, 6, 7, 8]
#: An entry's weight is the logarithm of how much more often toxic texts hold it, less so many standard errors.
ERRORS, LEAST_WEIGHT = 2.5, 1.0
#: Clean texts that must hold a phrase, and no toxic one, for it to be an exception.
EXCEPTION_TEXTS = 3
#: Words added to each text's length, so that one word does not decide over a short text.
EXTRA_WORDS = 50
#: The least score of a text that is taken for toxic.
TOXIC_SCORE = 0.3

# Signs that pass for a Latin letter: digits and signs, Cyrillic letters, Greek letters. I, l and 1 are taken as one letter.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "i", "l": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ӏ": "i", "һ": "h",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}


def _folding() -> dict[int, str | None]:
    """Each letter of the Latin blocks and each full-width sign by its plain letter; invisible signs vanish."""
    table: dict[int, str | None] = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain.isascii():
            table[code] = LOOKALIKES.get(plain, plain)
    table |= {ord(sign): letter for sign, letter in LOOKALIKES.items()}
    return table | dict.fromkeys([0xAD, *range(0x300, 0x370), *range(0x200B, 0x2010), 0x2060, 0xFEFF])


_FOLDING = _folding()
_WORD = re.compile(r"[^\W_]+")


def folded_words(text: str | None) -> list[str]:
    """The words of a text in plain lower-case letters."""
    return _WORD.findall((text or "").lower().translate(_FOLDING))


def entries(word: str) -> list[str]:
    """The lexicon entries that a word could match: itself and its beginnings, after a space."""
    return [f" {word} ", *(f" {word[:n]}" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries, phrases in which they do not count, and the logistic curve."""
    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, line: str) -> dict[int, float]:
    """Where lexicon words begin in a line of words, each with its greatest weight, without those in excepted phrases."""
    found: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(line) if len(automaton) else ():
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        elif weight > found.get(start, 0):
            found[start] = weight
    for start, end in excepted:
        for place in [p for p in found if start <= p < end] if len(found) < end - start else range(start, end):
            found.pop(place, None)
    return found


def measure(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """The weights of a text's different lexicon words over the root of its length."""
    words = folded_words(text)
    line = f" {' '.join(words)} "
    different: dict[str, float] = {}
    for start, weight in matches(automaton, line).items():
        word = line[start:line.index(" ", start + 1)]
        different[word] = max(weight, different.get(word, 0))
    return sum(different.values()) / (len(words) + EXTRA_WORDS) ** 0.5


# ---------------------------------------------------------------- learning

def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of each text's five-word shingles, equal for most near copies; its id if it has none."""
    for batch in batches:
        least = batch.column("doc_id").to_numpy().astype(np.uint64)
        for first, hashes, bounds in word_hashes(batch.column("text"), lower=True):
            starts = inside_texts(bounds, 5)
            rows, at = np.unique(row_of(bounds)[starts], return_index=True)
            if len(rows):
                least[first + rows] = np.minimum.reduceat(window_hashes(hashes, 5)[starts], at)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least.view(np.int64))], [*batch.schema.names, "signature"])


def _tally(held: Iterator[tuple[set[str], bool]]) -> pa.RecordBatch:
    toxic, clean = Counter(), Counter()
    for pieces, is_toxic in held:
        (toxic if is_toxic else clean).update(pieces)
    every = list(toxic | clean)
    return pa.RecordBatch.from_arrays([pa.array(every, pa.string()), pa.array([toxic[p] for p in every], pa.int64()),
                                       pa.array([clean[p] for p in every], pa.int64())], ["piece", "toxic", "clean"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of each batch hold an entry."""
    for batch in batches:
        yield _tally(({e for word in set(folded_words(text)) for e in entries(word)}, toxic)
                     for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()))


def _phrases(automaton: ahocorasick.Automaton, text: str | None) -> set[str]:
    """Each lexicon word of a text with the word before it and with the word after it."""
    line, found = f" {' '.join(folded_words(text))} ", set()
    for start in matches(automaton, line):
        end = line.index(" ", start + 1)
        if start:
            found.add(line[line.rindex(" ", 0, start):end + 1])
        if end < len(line) - 1:
            found.add(line[start:line.index(" ", end + 1) + 1])
    return found


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight pull towards 0."""
    points, at = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ at, -30, 30)))
        pull = np.array([0.01, 0.01])
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + np.diag(pull), points.T @ (y - p) - pull * at)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def learn(documents: DataFrame, labels: DataFrame, most: int = FIT_TEXTS) -> Lexicon:
    """The lexicon that labelled texts teach.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows without it do not count).
    ``most`` bounds the texts that are read, and so the size of the lexicon, which
    every task holds. Near copies count once. Without toxic texts it is empty.
    """
    spark = documents.sparkSession
    chosen = labels.filter("toxic is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        (F.max("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = materialize(texts(documents).join(F.broadcast(chosen), "doc_id"), work_dir(spark, "labelled_texts"))
    signed = sample.mapInArrow(_signatures, "doc_id bigint, text string, toxic boolean, signature bigint")
    single = materialize(signed.groupBy("signature").agg(F.min_by(F.struct("text", "toxic"), "doc_id").alias("one")).select("one.*"),
                         work_dir(spark, "different_texts"))
    toxics, cleans = single.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxics:
        return Lexicon({}, offset=-30.0)

    counts = "piece string, toxic bigint, clean bigint"
    totals = single.mapInArrow(_count, counts).groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.ln(F.col("toxic") / toxics / ((F.col("clean") + 0.5) / (cleans + 1)))
    weight = ratio - ERRORS * F.sqrt(1 / F.col("toxic") + 1 / (F.col("clean") + 1))
    weights = {r.piece: r.weight for r in totals.filter("toxic > 1").select("piece", weight.alias("weight"))
               .filter(F.col("weight") > LEAST_WEIGHT).collect()}

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Lexicon(weights).automaton()
        for batch in batches:
            yield _tally((_phrases(automaton, text), toxic)
                         for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()))

    harmless = single.mapInArrow(count_phrases, counts).groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    exceptions = frozenset(r.piece for r in harmless.filter((F.col("toxic") == 0) & (F.col("clean") >= EXCEPTION_TEXTS)).collect())
    measured = _measured(sample, Lexicon(weights, exceptions), ["toxic"]).select("measure", "toxic").toPandas()
    return Lexicon(weights, exceptions, *_curve(measured["measure"].to_numpy(), measured["toxic"].to_numpy().astype(float)))


# ---------------------------------------------------------------- scoring

def _measured(documents: DataFrame, lexicon: Lexicon, others: list[str]) -> DataFrame:
    """``doc_id``, the columns ``others``, and each text's ``measure``."""
    kept = documents.select("doc_id", *others, "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = pa.array([measure(automaton, text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "measure"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop("text").schema)
    return kept.mapInArrow(find, f"{columns}, measure double")


def toxicity_scores(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every row.

    Whole texts are read, and nothing but texts. Null and empty texts get the score
    of texts without lexicon words; repeated rows are scored alike.
    """
    x = F.col("measure") * lexicon.slope + lexicon.offset
    return _measured(texts(documents), lexicon, []).select("doc_id", (1 / (1 + F.exp(-x))).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a lexicon that three quarters of the labels teach; ``held_out`` marks the rest."""
    documents, held_out = load_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = toxicity_scores(documents, learn(documents, load_table(spark, root, "labels").filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
