"""Toxicity by a string-kernel support vector machine over words and short word sequences.

Two strings are similar if they share subsequences of three bytes, also with gaps: the
kernel adds up all shared triples, each weighted down by ``DECAY`` for every byte that it
spans, up to ``SPAN`` bytes. Inserted characters and endings thus lower a similarity only
a little. Landmarks, words that mark toxic training texts and frequent clean words, stand
for the whole vocabulary (the Nyström method), and a linear support vector machine learns
to weigh them. The weighted landmarks add up to one weight per triple, so a text is scored
by looking up its triples, without comparing it with any landmark.

A space is a gap like any other character. Every word is judged by itself and together with
the words after it, so an insult written with spaces, or made of several harmless words, is
seen as one string.

Labels are given for whole texts. A toxic text needs only one toxic sentence and a sentence
only one toxic word, so a text is judged by its most suspicious words, and in training
each round picks the words that best explain the toxic texts.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.labelled import fitted, training_sample
from harvestry.llm.quality import logistic, scored
from harvestry.llm.words import SPACE, Words, hashed_words, text_buffers

TRAINING_ROWS = 6_000
DECAY, SPAN = 0.7, 5
GAPS = tuple((a, b) for b in range(2, SPAN) for a in range(1, b))
#: Landmarks of each kind, and words of each kind that the machine learns from.
LANDMARKS, EXAMPLES = 300, 3_000
ROUNDS, EVIDENCE, WITNESSES = 3, 12.0, 2
#: Most words of a sequence, and of one whose words have at most ``_SCRAP`` bytes, as in
#: an insult with a space after every letter.
PHRASE, SPACED = 3, 12
_SCRAP = 2
#: About how many clean sequences the machine is tried on.
CLEAN_PHRASES = 100_000
_TRIPLES = 2**18
#: Longest word with a length normaliser of its own.
_LONG = 64


_SYMBOL = (np.arange(256) & 31 | np.where(np.arange(256) >= 128, 32, 0)).astype(np.int32)
_SYMBOL[[b for b in range(33, 128) if not chr(b).isalpha()]] = 31
_SYMBOL[48:58] = 27 + np.arange(10) % 4
_SYMBOL[SPACE] = 0


def _framed(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as 6-bit symbols, with an empty one before and after every text, and the
    words' bounds in them, which take in the empty symbol on either side: so a triple also
    tells whether it begins or ends its word. Letters keep apart from each other."""
    texts = len(words.offsets) - 1
    symbol = np.zeros(len(words.data) + texts + 1, dtype=np.int32)
    symbol[np.arange(len(words.data)) + np.repeat(np.arange(1, texts + 1), np.diff(words.offsets))] = _SYMBOL[words.data]
    return symbol, words.start + words.text, words.end + words.text + 2


def _norms() -> np.ndarray:
    length = np.arange(_LONG + 1)
    squares = sum(np.maximum(length - b, 0) * DECAY ** (2 * b) for _, b in GAPS)
    return np.sqrt(np.maximum(squares, 1e-9))


_NORMS = _norms()


def _normaliser(length: np.ndarray) -> np.ndarray:
    return _NORMS[np.minimum(length, _LONG)]


def triples(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, triple, weight) of all gapped triples, normalised by word length."""
    symbol, start, end = _framed(words)
    found = []
    for a, b in GAPS:
        count = np.maximum(end - start - b, 0)
        word = np.repeat(np.arange(len(count)), count)
        at = start[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        code = symbol[at] << 12 | symbol[at + a] << 6 | symbol[at + b]
        found.append((word, code, np.full(len(word), DECAY**b)))
    word, code, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    return word, code, weight / _normaliser(end - start)[word]


def _sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every word, of every short sequence within one text, and of
    every longer one of scraps. One word repeated says no more than the word itself."""
    first = np.arange(len(words.text))
    long = np.concatenate([[0], np.cumsum(words.end - words.start > _SCRAP)])
    changes = np.concatenate([[0], np.cumsum(words.hash[1:] != words.hash[:-1])])
    found = [(first, first)]
    for k in range(1, SPACED):
        first = first[first + k < len(words.text)]
        first = first[words.text[first] == words.text[first + k]]
        if k >= PHRASE:
            first = first[long[first] == long[first + k + 1]]
        varied = first[changes[first] != changes[first + k]]
        found.append((varied, varied + k))
    begin, last = zip(*found, strict=True)
    return np.concatenate(begin), np.concatenate(last)


class Model(NamedTuple):
    """``weights`` of the triples, ``bias`` of a string; ``text`` weighs a text's features."""

    weights: np.ndarray
    bias: float
    text: np.ndarray

    def margins(self, words: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Signed distance from the machine's boundary of every sequence of words."""
        symbol, start, end = _framed(words)
        start, end, n = start[first], end[last], len(symbol)
        total = np.zeros(len(first))
        for b in range(2, min(SPAN, n)):
            weight = np.zeros(n - b, dtype=np.float32)
            for a in range(1, b):
                weight += self.weights[symbol[: n - b] << 12 | symbol[a : n - b + a] << 6 | symbol[b:]]
            # Sums up to each position give that of any sequence's own triples.
            sums = np.zeros(n + 1)
            np.cumsum(weight, out=sums[1 : n - b + 1], dtype=np.float64)
            total += DECAY**b * (sums[np.maximum(end - b, start)] - sums[start])
        return total / _normaliser(end - start) + self.bias

    def features(self, words: Words) -> np.ndarray:
        """Per text: the largest margin, and the number and share of words that are
        suspicious by themselves or with those after them."""
        n = len(words.offsets) - 1
        first, last = _sequences(words)
        margin = np.full(len(words.text), -2.0)
        np.maximum.at(margin, first, np.clip(self.margins(words, first, last), -2, 2))
        top = np.full(n, -2.0)
        np.maximum.at(top, words.text, margin)
        hits = np.bincount(words.text, weights=margin > 0, minlength=n)
        size = np.bincount(words.text, minlength=n)
        return np.column_stack([top, np.log1p(hits), np.log1p(1000 * hits / np.maximum(size, 1)), np.log1p(size), np.ones(n)])

    def score(self, words: Words) -> np.ndarray:
        return logistic(self.features(words) @ self.text)


def _as_words(strings: list[bytes]) -> Words:
    """Each string as one word, spaces included."""
    data, offsets = text_buffers(pa.array([s.decode("utf-8", "ignore") for s in strings], pa.string()))
    at = np.arange(len(strings))
    return Words(slice(0, len(strings)), at, at.astype(np.uint64), offsets[:-1], offsets[1:], data[: offsets[-1]], offsets)


class Landmarks(NamedTuple):
    """Weights of the triples ``codes`` (rows) in each landmark word (columns)."""

    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Landmarks:
        word, code, weight = triples(_as_words(words))
        codes, row = np.unique(code, return_inverse=True)
        weights = np.zeros((len(codes), len(words)), dtype=np.float32)
        np.add.at(weights, (row, word), weight)
        return cls(codes, weights)

    def similarity(self, words: list[bytes]) -> np.ndarray:
        """Kernel values of words (rows) with the landmarks (columns)."""
        row = np.full(_TRIPLES, -1)
        row[self.codes] = np.arange(len(self.codes))
        out = []
        for first in range(0, len(words), 1000):
            word, code, weight = triples(_as_words(words[first : first + 1000]))
            known = row[code] >= 0
            dense = np.zeros((len(words[first : first + 1000]), len(self.codes)), dtype=np.float32)
            np.add.at(dense, (word[known], row[code[known]]), weight[known])
            out.append(dense @ self.weights)
        return np.vstack(out)

    def table(self, mixture: np.ndarray) -> np.ndarray:
        """One weight per triple for a weighted sum of landmarks."""
        out = np.zeros(_TRIPLES, dtype=np.float32)
        out[self.codes] = self.weights @ mixture
        return out


def _stretched(words: list[bytes]) -> list[bytes]:
    """The words as writers hide them, with a mark or a space after every letter."""
    return [mark.join(w[i : i + 1] for i in range(len(w))) for w in words if w.isalpha() for mark in (b".", b" ")]


def _phrases(text: str | None) -> set[bytes]:
    """All sequences of two to ``PHRASE`` words."""
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + k]) for k in range(2, PHRASE + 1) for i in range(len(words) - k + 1)}


def _sampled_phrases(texts: list[str]) -> list[bytes]:
    """About ``CLEAN_PHRASES`` sequences of all the texts, chosen by their hash."""
    total = (PHRASE - 1) * sum(len((text or "").split()) for text in texts)
    limit = 2**32 * CLEAN_PHRASES // max(total, CLEAN_PHRASES)
    return sorted({phrase for text in texts for phrase in _phrases(text) if crc32(phrase) < limit})


def _scraps(texts: list[str]) -> list[bytes]:
    """All sequences of more than ``PHRASE`` words, which are those of scraps."""
    found: set[bytes] = set()
    for words in hashed_words(pa.array(texts, pa.string()), SPACE):
        first, last = _sequences(words)
        longer, data = last - first >= PHRASE, words.data.tobytes()
        found.update(data[a:b] for a, b in zip(words.start[first[longer]], words.end[last[longer]], strict=True))
    return sorted(found)


def _marking_phrases(toxic: list[str], clean: list[str], n_toxic: int) -> list[bytes]:
    """Sequences that mark those ``toxic`` texts which no single word explains."""
    bags = [_phrases(text) for text in toxic]
    counts = Counter(phrase for bag in bags for phrase in bag)
    often = {phrase: n for phrase, n in counts.items() if n >= 3}
    harmless = Counter(phrase for text in clean for phrase in _phrases(text) & often.keys()) if often else {}
    marked = _marking(often, harmless, n_toxic, max(len(clean), 1))
    return _explaining(sorted(marked, key=lambda p: (-often[p], len(p), p)), bags)


def _machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, both classes weighing the same, by Newton
    steps over the examples inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    inside = np.ones(len(y), dtype=bool)
    for _ in range(15):
        own = x[inside] * share[inside, None]
        w = np.linalg.solve(own.T @ x[inside] + 1e-5 * np.eye(len(w)), own.T @ y[inside])
        before, inside = inside, y * (x @ w) < 1
        if (before == inside).all() or not inside.any():
            break
    return w


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 1e-2 * w)
    return w


def _marking(toxic: dict, clean: dict, n_toxic: int, n_clean: int) -> list[bytes]:
    """Words in so many more toxic than clean texts that it is no chance: a likelihood
    ratio of at least ``EVIDENCE`` against one common rate, and at least ten times the rate."""
    found = []
    for word, a in toxic.items():
        b = clean.get(word, 0)
        if a >= 3 and len(word) > 2 and a * n_clean >= 10 * b * n_toxic:
            share = (a + b) / (n_toxic + n_clean)
            ratio = a * np.log(a / (n_toxic * share)) + (b * np.log(b / (n_clean * share)) if b else 0)
            if ratio >= EVIDENCE:
                found.append(word)
    return found


def _explaining(marked: list[bytes], bags: list[set[bytes]]) -> list[bytes]:
    """Those words, most frequent first, that toxic texts need to have ``WITNESSES`` each.
    Copies of a text share all their words; this leaves out the harmless ones."""
    inside: dict[bytes, list[int]] = {word: [] for word in marked}
    for i, bag in enumerate(bags):
        for word in bag & inside.keys():
            inside[word].append(i)
    witnesses = np.zeros(len(bags), dtype=int)
    found = []
    for word in marked:
        at = np.array(inside[word])
        if (witnesses[at] < WITNESSES).sum() >= 3:
            found.append(word)
            witnesses[at] += 1
    return found


def fit(texts: pa.Array, labels: np.ndarray) -> Model:
    """Learn from whole labelled texts. If only one class is there, every text gets that
    class's share as its score; without texts, 0.5."""
    counts: list[dict[bytes, int]] = [{}, {}]
    bags, whole = [], ([], [])
    for text, label in zip(texts.to_pylist(), labels, strict=True):
        whole[int(label)].append(text)
        own, bag = counts[int(label)], set((text or "").encode().lower().split())
        for word in bag:
            own[word] = own.get(word, 0) + 1
        if label:
            bags.append(bag)
    clean, toxic = counts
    n_clean, n_toxic = max((labels == 0).sum(), 1), max((labels == 1).sum(), 1)
    marked = sorted(_marking(toxic, clean, n_toxic, n_clean), key=lambda w: (-toxic[w], w))
    marked = _explaining(marked, bags)[:EXAMPLES]
    known = set(marked)
    unexplained = [text for text, bag in zip(whole[1], bags, strict=True) if not bag & known]
    marked += _marking_phrases(unexplained, whole[0], n_toxic)[:EXAMPLES]
    others = sorted((w for w in clean if len(w) > 2 and w not in known), key=lambda w: (-clean[w], w))
    model = Model(np.zeros(_TRIPLES, np.float32), -1.0, np.zeros(5))
    if marked and others:
        toxic_words = marked + _stretched(marked)
        chosen = toxic_words[:LANDMARKS] + others[:LANDMARKS]
        landmarks = Landmarks.of(chosen)
        values, vectors = np.linalg.eigh(landmarks.similarity(chosen).astype(np.float64))
        good = values > 1e-4 * values.max()
        onto = vectors[:, good] / np.sqrt(values[good])
        x = landmarks.similarity(toxic_words + others[:EXAMPLES]) @ onto
        # Clean texts have sequences too, and those must not look like insults.
        tried = others + _scraps(whole[0]) + _sampled_phrases(whole[0])
        for _ in range(ROUNDS):
            w = _machine(x, np.where(np.arange(len(x)) < len(toxic_words), 1.0, -1.0))
            model = Model(landmarks.table(onto @ w[:-1]), float(w[-1]), np.zeros(5))
            # The clean strings that look most like insults teach the next round.
            parts = [_as_words(tried[i : i + 50_000]) for i in range(0, len(tried), 50_000)]
            margin = np.concatenate([model.margins(part, part.text, part.text) for part in parts])
            hard = [tried[i] for i in np.argsort(-margin)[:EXAMPLES] if margin[i] > -1]
            if hard:
                x = np.vstack([x, landmarks.similarity(hard) @ onto])
    x = np.vstack([model.features(words) for words in hashed_words(texts, SPACE)] or [np.zeros((0, 5))])
    return model._replace(text=_logistic_fit(x, labels.astype(float)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, use: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """One row (doc_id, score, predicted) per document; a score of at least 0.5 predicts a
    toxic text. The model learns from at most ``rows`` labelled documents for which ``use``
    holds. Null and empty texts get the score of a text without suspicious words. Only the
    text is an input; other columns are ignored."""
    model = fitted(training_sample(docs, labels, "toxic", use, rows), fit)
    return scored(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
