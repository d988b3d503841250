"""Encoding texts with a public tokenizer, with each word encoded once.

Byte-pair encoding is the slow part, and most words of a text were seen before. The tokenizers that
this serves never join characters across a single space between words, nor across the start of a line, so a text's
ids are those of its words, one after another. Arrow numbers the words of many texts together, so that only distinct
words are looked up and encoded. Where white space meets a space, some tokenizers look at the run; such texts are then
encoded as a whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

#: Words that a Python worker remembers before it forgets all but the most frequent.
MOST_WORDS = 500_000
#: Bytes of text whose words are numbered and learned together.
LEARNED_BYTES = 2 << 20
#: Words that the tokenizer gets at once; it needs about a kilobyte for each.
WORDS_AT_ONCE = 4_000
#: Whether what follows a space begins a word. Otherwise the space may be part of a longer run of white space. The first
#: word of a text has a space of its own, the first of a later line has its line feed.
BEGINS_WORD = re.compile(rb"\n?[^\x09-\x0D\x1C-\x20\xC2\xE1-\xE3]| (?![\x09-\x0D\x1C-\x20])").match
#: What often closes a word. The tokenizers cut between a letter and these, so the word needn't be learned anew.
CLOSING = string.punctuation.encode() + b"\r\n"
#: How byte-level vocabularies write a space and a line feed.
SPACE, LINE_FEED = "\u0120", "\u010A"
#: How they write the bytes from 0x80 on that have no visible character in Latin-1. All others are written as there.
SPELLING = {byte: 0x122 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])}
#: White space as spaces, and capitals as small letters, too.
SPACED = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
LOWERED = SPACED.lower()


def default_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class WordEncoder:
    """Token ids of UTF-8 texts, as unsigned 32-bit integers in the machine's order (little-endian)."""

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        # A text's first word has no space before it; its key has, if that makes a difference.
        self.known: dict[bytes, bytes] = {}
        self.closings: dict[bytes, bytes] = {}
        # Tokens that end a word, or, where the tokenizer has no such mark, those that begin with its space.
        suffix = self.tokenizer.model.end_of_word_suffix
        self.marks_ends = bool(suffix)
        self.marked = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.marked[[i for token, i in self.tokenizer.get_vocab().items()
                     if (token.endswith(suffix) if suffix else token.startswith(SPACE) or token == LINE_FEED)]] = True
        # Words of letters can go to the model without being taken apart, where nothing changes the text before it is spelled
        # in bytes, or, if they are ASCII, where all that changes is their case.
        normalizer = self.tokenizer.normalizer
        self.changes_text = normalizer is not None
        self.lowers = (self.marks_ends and self.changes_text
                       and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelled = None
        if self.lowers or not (self.marks_ends or self.changes_text):
            self.spelled = Tokenizer(self.tokenizer.model)
            self.spelled.pre_tokenizer = CharDelimiterSplit(" ")

    def encode(self, text: bytes) -> bytes:
        return self._encode_part([text])[0]

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text; new words of neighbouring texts are learned together."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= LEARNED_BYTES:
                yield from self._encode_part(part)
                part, size = [], 0
        yield from self._encode_part(part)

    def _encode_part(self, texts: list[bytes]) -> list[bytes]:
        if not texts:
            return []
        words = pc.split_pattern(pa.array(map(self._spaced, texts), pa.large_binary()), " ")
        bounds = words.offsets.to_numpy()
        numbered = words.flatten().dictionary_encode()
        numbers, distinct = numbered.indices.to_numpy(), numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not self.marks_ends:
            numbers = numbers.copy()
            firsts = [b" " + distinct[i] for i in numbers[bounds[:-1]]]
            added = {word: len(distinct) + i for i, word in enumerate(dict.fromkeys(firsts))}
            numbers[bounds[:-1]] = [added[word] for word in firsts]
            distinct += added
        times = np.bincount(numbers, minlength=len(distinct))

        ids = list(map(self.known.get, distinct))
        for i in np.flatnonzero(times == 0):  # words that only begin texts
            ids[i] = b""
        missing = [i for i, found in enumerate(ids) if found is None]
        odd = [] if self.marks_ends else [i for i in missing if not BEGINS_WORD(distinct[i])]
        for i in odd:
            ids[i] = b""
        new = {distinct[i] for i in missing if ids[i] is None}
        if new:
            self._learn(new)
            for i in missing:
                if ids[i] is None:
                    ids[i] = self.known[distinct[i]]

        joined = pa.array(ids, pa.large_binary()).take(pa.array(numbers))
        _, offsets, data = joined.buffers()
        borders = np.frombuffer(offsets, np.int64)[bounds].tolist()
        data = memoryview(data or b"")
        out = [bytes(data[start:end]) for start, end in zip(borders, borders[1:])]
        if odd:
            is_odd = np.zeros(len(distinct), bool)
            is_odd[odd] = True
            for i in np.unique(np.searchsorted(bounds, np.flatnonzero(is_odd[numbers]), "right") - 1):
                out[i] = self._whole(texts[i])
        if len(self.known) > self.most_words:
            times[odd] = 0
            kept = np.argsort(-times, kind="stable")[:min(self.most_words // 2, np.count_nonzero(times))].tolist()
            self.known, self.closings = {distinct[i]: ids[i] for i in kept}, {}
        return out

    def _spaced(self, text: bytes) -> bytes:
        """The text with a space wherever it can be cut."""
        if self.marks_ends:  # white space parts words and has no tokens
            if self.lowers and b"\xCC" not in text and b"\xCD" not in text:  # no accents that join the letter before them
                lowered = text.translate(LOWERED)
                if not any(token in lowered for token in self.special):
                    return lowered
            return text.translate(SPACED)
        if b"\n" in text:  # before line feeds; of line feeds in a row, before the last
            return (text.replace(b"\n", b" \n") + b" ").replace(b" \n ", b"\n ")[:-1]
        return text

    def _whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Fill ``known`` for the given words, encoding as few as possible."""
        known, closings = self.known, self.closings
        letters: set[bytes] = set()
        others, closed = [], []
        for word in words:
            stem = word.rstrip(CLOSING)
            if not (stem.isalpha() or self._has_only_letters(stem.removeprefix(b"\n"))):
                others.append(word)
                continue
            if len(stem) < len(word):
                closed.append((word, stem))
            if stem not in known:
                letters.add(stem)
        if letters:
            self._learn_letters(letters)
        if others:
            self._learn_others(others)
        for word, stem in closed:
            marks = word[len(stem):]
            if marks not in closings:
                closings[marks] = self._whole(marks)
            known[word] = known[stem] + closings[marks]

    def _has_only_letters(self, word: bytes) -> bool:
        text = word.decode(errors="replace")
        # Some capitals, such as that of a dotted i, become a letter and a mark when the tokenizer changes their case.
        return text.isalpha() and (not self.changes_text or text.lower().isalpha())

    def _learn_letters(self, words: set[bytes]) -> None:
        """Words of letters only: the tokenizer takes each as one piece, whose first or last token is marked as such."""
        ordered = sorted(words, key=bytes.isascii)
        # ASCII words come last and are spelled as they are.
        others = bisect_left(ordered, True, key=bytes.isascii)
        for group, is_ascii in ((ordered[:others], False), (ordered[others:], True)):
            for start in range(0, len(group), WORDS_AT_ONCE):
                part = group[start:start + WORDS_AT_ONCE]
                if not self._learn_marked(self._encode_letters(b" ".join(part), is_ascii), part):
                    self._learn_others(part)

    def _encode_letters(self, text: bytes, is_ascii: bool) -> Encoding:
        if self.marks_ends:
            if self.lowers and is_ascii:
                return self._encode_fast(self.spelled, text.lower().decode())
            return self._encode_fast(self.tokenizer, text.decode())
        if self.spelled is None:
            return self._encode_fast(self.tokenizer, " " + text.replace(b"\n", b"").decode())
        spelled = text.decode("latin-1")
        if not is_ascii:
            spelled = spelled.translate(SPELLING)
        # A line feed is a piece of its own, and the word after it has no space.
        spelled = f" {spelled}".replace(" ", f" {SPACE}").replace(f"{SPACE}\n", f"{LINE_FEED} ")
        return self._encode_fast(self.spelled, spelled[1:])

    @staticmethod
    def _encode_fast(tokenizer: Tokenizer, text: str) -> Encoding:
        """Ids without their places in the text."""
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]

    def _learn_marked(self, encoded: Encoding, words: list[bytes]) -> bool:
        """Cut the ids of all words at the marked tokens, if there is one for each word."""
        ids = np.array(encoded.ids, np.uint32)
        edges = np.flatnonzero(self.marked[ids]) + self.marks_ends
        if len(edges) != len(words):  # a vocabulary without a token for some letter may lose the mark
            return False
        data = ids.tobytes()
        borders = (4 * (np.append(0, edges) if self.marks_ends else np.append(edges, len(ids)))).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, borders, borders[1:]))))
        return True

    def _learn_others(self, words: list[bytes]) -> None:
        plain, begins, length = [], [], 0
        for word in words:
            text = word.decode(errors="replace")
            if text and text == text.strip():
                plain.append(word)
                begins.append(length)
                length += len(text) + 1
            else:
                self.known[word] = self._whole(word.removeprefix(b" ") if word[:1] in b" \n" else b" " + word)
        if not plain:
            return
        text = (b" " + b" ".join(plain)).decode(errors="replace")
        # Where marks begin words, each has one, as a space stands nowhere else.
        if not self.marks_ends and self._learn_marked(self._encode_fast(self.tokenizer, text), plain):
            return
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        data = array("I", encoded.ids).tobytes()
        at = [start for start, _ in encoded.offsets]
        end = len(at)
        # From the last word back, its ids are those from its first character on.
        for word, begin in zip(reversed(plain), reversed(begins)):
            start = bisect_left(at, begin, 0, end)
            self.known[word] = data[4 * start:4 * end]
            end = start


@lru_cache(maxsize=4)
def encoder(path: str, most_words: int = MOST_WORDS) -> WordEncoder:
    """One encoder per file and Python worker; what it has learned serves later tasks too.

    It stays in the worker's memory while other steps run there: about 150 MB with the default, 100 MB with 200,000 words.
    """
    return WordEncoder(path, most_words)
