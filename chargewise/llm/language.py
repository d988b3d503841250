"""Language identification of texts that may switch language.

A model holds, per language, log-probabilities of short byte sequences inside words, and the scripts
that the language is written in. For a text, each word gets a score per language; languages that don't
use the word's script are out. Words in scripts that aren't listed are told apart by their bytes alone. The Viterbi algorithm then finds the best sequence of
languages, where each switch costs a penalty, so single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.common import kept_columns, read_texts, slices, written

UNDETERMINED = "und"
#: Labelled documents per language that a model learns from, at most.
SAMPLE_DOCS = 1_000
#: Price of a change of language between two words, in units of log-probability.
SWITCH_PENALTY = 8.0
#: Lengths of byte sequences, and slots that they are hashed to.
GRAMS = (2, 3, 4)
SLOTS = 1 << 16
#: Bytes of text that are scored at a time.
SCORED_BYTES = 128 << 10
#: Score of a language that doesn't use a word's script.
EXCLUDED = -50.0

#: First and last code point, script.
SCRIPTS = (
    (0x0041, 0x005A, "Latin"), (0x0061, 0x007A, "Latin"), (0x00C0, 0x024F, "Latin"), (0x1E00, 0x1EFF, "Latin"),
    (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"), (0x0530, 0x058F, "Armenian"), (0x0590, 0x05FF, "Hebrew"),
    (0x0600, 0x077F, "Arabic"), (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"), (0x0E00, 0x0E7F, "Thai"),
    (0x10A0, 0x10FF, "Georgian"), (0x3040, 0x30FF, "Kana"), (0x4E00, 0x9FFF, "Han"), (0xAC00, 0xD7A3, "Hangul"),
)
#: The first stands for characters that aren't letters, the second for letters of all other scripts. A word has the
#: last of its characters' scripts, so a listed one goes first.
SCRIPT_NAMES = ["", "other", *dict.fromkeys(name for _, _, name in SCRIPTS)]
NO_LETTER, OTHER = 0, 1


def _script_table() -> np.ndarray:
    """Script number by code point, for all that UTF-8 can spell."""
    table = np.zeros(1 << 21, np.uint8)
    # The planes from the fourth on have no letters.
    is_letter = np.fromiter(map(str.isalpha, map(chr, range(0x40000))), bool)
    table[:len(is_letter)][is_letter] = OTHER
    for first, last, name in SCRIPTS:
        table[first:last + 1][is_letter[first:last + 1]] = SCRIPT_NAMES.index(name)
    return table


SCRIPT_OF = _script_table()
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class Words:
    """The words of some texts, one text after another."""

    first: np.ndarray  # by text: the number of its first word; one more at the end
    scripts: np.ndarray  # by word
    letters: np.ndarray  # position of each byte in a word
    starts: np.ndarray  # by word: where its bytes start in ``letters``
    slots: list[tuple[np.ndarray, np.ndarray]]  # by length of sequence: where it ends in ``letters``, its slot


def read_scripts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Script number of the character that starts at each position; zero where none starts."""
    lead = data[at]
    scripts = np.where(lead < 0x80, SCRIPT_OF[lead], NO_LETTER).astype(np.uint8)
    longer = np.flatnonzero(lead >= 0xC0)
    start, lead = at[longer], lead[longer]
    more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    point = (lead & (0x3F >> more)).astype(np.int64)
    for k in (1, 2, 3):
        point = np.where(more >= k, point << 6 | data[start + k] & 0x3F, point)
    scripts[longer] = SCRIPT_OF[point]
    return scripts


def read_words(texts: list[bytes]) -> Words:
    # As many spaces follow as a cut-off character can lack bytes.
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b"   ", np.uint8)
    space = IS_SPACE[data]
    letters = np.flatnonzero(~space)
    begins = space[letters - 1]
    starts = np.flatnonzero(begins)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    offsets = np.append(0, np.cumsum(lengths))
    first = np.searchsorted(letters[starts], offsets)
    scripts = np.maximum.reduceat(read_scripts(data, letters), starts) if len(starts) else np.empty(0, np.uint8)
    # A sequence may take in the space before the word, but nothing before that.
    inside = np.arange(len(letters)) - np.repeat(starts, np.diff(np.append(starts, len(letters))))
    code, slots = np.zeros(len(letters), np.uint32), []
    for back in range(max(GRAMS)):
        code = code << np.uint32(8) | data[np.maximum(letters - back, 0)]
        if back + 1 in GRAMS:
            ends = np.flatnonzero(inside >= back - 1)
            mixed = (code[ends] + np.uint32(back)) * np.uint32(0x9E3779B1)
            slots.append((ends, mixed >> np.uint32(16)))
    return Words(first, scripts, letters, starts, slots)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    scores: np.ndarray  # SLOTS x languages
    allowed: np.ndarray  # scripts x languages

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language, words x languages."""
        by_byte = np.zeros((len(words.letters), len(self.languages)), np.float32)
        for ends, slots in words.slots:
            by_byte[ends] += self.scores[slots]
        scores = np.add.reduceat(by_byte, words.starts, axis=0) / len(GRAMS)
        scores[words.scripts == NO_LETTER] = 0
        return scores + np.where(self.allowed[words.scripts], 0, EXCLUDED).astype(np.float32)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Language number of each word: the best sequence of each text, with a price per switch.

    All texts advance together, a word at a time.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    going = np.searchsorted(-lengths, -np.arange(longest), side="left")
    number = np.min_scalar_type(scores.shape[1])
    states = np.arange(scores.shape[1], dtype=number)
    came_from = np.empty(scores.shape, number)
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for step in range(longest):
        n = going[step]
        now, at = value[:n], start[:n] + step
        best = now.argmax(axis=1)
        changed = now[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(now >= changed, states, best[:, None])
        value[:n] = np.maximum(now, changed) + scores[at]
    path = np.empty(len(scores), number)
    state = value.argmax(axis=1).astype(number)
    for step in reversed(range(longest)):
        n = going[step]
        at = start[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
          most_docs: int = SAMPLE_DOCS) -> Model:
    """Learn from up to ``most_docs`` whole documents per label, drawn by a hash of id and text.

    Rows without a label or text are left out. The driver gets one row of fixed size per label.
    """
    labelled = docs.select(F.col(label_column).cast("string").alias("label"), F.col(text_column).alias("text"),
                           F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 30)).alias("draw"))
    labelled = labelled.where("label IS NOT NULL AND text IS NOT NULL")
    sizes = written(labelled.groupBy("label").count(), "labels")
    # Thin out first, so that no label is put in order as a whole.
    few = labelled.join(sizes, "label").where(F.col("draw") < F.lit(2.0 * most_docs * (1 << 30)) / F.col("count"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample = few.withColumn("place", place).where(F.col("place") <= most_docs)

    def count(rows: pa.Table) -> pa.Table:
        slots, scripts = np.zeros(SLOTS, np.float32), np.zeros(len(SCRIPT_NAMES), np.float32)
        for part in (p for b in rows.to_batches() for p in slices(b, "text", 4 << 20)):
            words = read_words(part.column("text").to_pylist())
            scripts += np.bincount(words.scripts, minlength=len(scripts))
            for _, found in words.slots:
                slots += np.bincount(found, minlength=SLOTS)
        return pa.table({"label": rows["label"][:1], "slots": [slots.tobytes()], "scripts": [scripts.tobytes()]})

    counted = (sample.select("label", F.col("text").cast("binary").alias("text"))
               .groupBy("label").applyInArrow(count, "label string, slots binary, scripts binary")
               .orderBy("label").collect())
    if not counted:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.ones((len(SCRIPT_NAMES), 0), bool))
    slots = np.stack([np.frombuffer(r.slots, np.float32) for r in counted], axis=1) + np.float32(0.5)
    scripts = np.stack([np.frombuffer(r.scripts, np.float32) for r in counted], axis=1)
    # A language uses a script if a hundredth of its written words do; scripts that aren't listed rule out none.
    allowed = scripts >= 0.01 * np.maximum(1, scripts[1:].sum(axis=0))
    allowed[[NO_LETTER, OTHER]] = True
    allowed[~allowed.any(axis=1)] = True
    return Model([r.label for r in counted], np.log(slots / slots.sum(axis=0)), allowed)


def identify(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY, with_spans: bool = False,
             text_column: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """The main language of each text, and with ``with_spans`` the language of each stretch.

    Returns the columns of ``keep`` (``doc_id`` if None) and

    * ``lang_pred``: the language of most words with letters; ``und`` for a null text, a text
      without a letter, or a model without languages,
    * ``score``: that language's share of these words, 0 to 1; 0 for ``und``,
    * ``spans``: start and end (exclusive) in words, and language, of each stretch.

    Ties go to the language first in order of name. Rows are judged one by one, so repeated rows
    are no matter. An empty table gives an empty result.
    """
    keep = keep or ["doc_id"]
    names = docs.select(*keep).columns
    columns, text = kept_columns(docs, keep, text_column)
    inputs = docs.select(*columns)
    kept = [f"keep_{i}" for i in range(len(keep))]
    types = [inputs.schema[c].dataType.simpleString() for c in kept]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.languages)
        for batch in (p for b in batches for p in slices(b, text, (16 << 20) // max(4, count))):
            results = [(UNDETERMINED, 0.0, [])] * batch.num_rows
            first, scripts, scores = [np.zeros(1, np.int64)], [], []
            # Scores are small, but what they are made from is not.
            for part in slices(batch, text, SCORED_BYTES) if count else ():
                words = read_words(read_texts(part.column(text)))
                if len(words.starts):
                    scripts.append(words.scripts)
                    scores.append(model.word_scores(words))
                first.append(words.first[1:] + first[-1][-1])
            if scores:
                first, scripts = np.concatenate(first), np.concatenate(scripts)
                path = best_path(np.concatenate(scores), first, penalty)
                owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
                votes = np.bincount(owner * count + path, scripts != NO_LETTER, batch.num_rows * count).reshape(-1, count)
                best, total = votes.argmax(axis=1), votes.sum(axis=1)
                for i in np.flatnonzero(total):
                    spans = _spans(path[first[i]:first[i + 1]], model.languages) if with_spans else []
                    results[i] = (model.languages[best[i]], votes[i, best[i]] / total[i], spans)
            languages, shares, spans = zip(*results)
            columns = [pa.array(languages, pa.string()), pa.array(shares, pa.float64())]
            if with_spans:
                columns.append(pa.array(spans, span_type))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns],
                                             [*kept, "lang_pred", "score", "spans"][:len(kept) + len(columns)])

    ddl = ", ".join([*map(" ".join, zip(kept, types)), "lang_pred string, score double",
                     *["spans array<struct<start:int,end:int,lang:string>>"] * with_spans])
    return inputs.mapInArrow(label, ddl).withColumnsRenamed(dict(zip(kept, names)))


def _spans(path: np.ndarray, languages: list[str]) -> list[dict]:
    starts = np.flatnonzero(np.diff(path.astype(np.int64), prepend=-1))
    return [{"start": int(a), "end": int(b), "lang": languages[path[a]]}
            for a, b in zip(starts, [*starts[1:], len(path)])]
