"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows every string that occurs in it.  A document is cut,
from left to right, into the longest phrases that the automaton knows.  Text of the same language takes few long
phrases, other text many short ones, so the language that needs the fewest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
SYMBOLS = 64  # width of the table; letters beyond it have their transitions in a sorted list
LANE = 512
PORTION = 2_000_000


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``; state 0 is the start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = link[new] = copy
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
        last = new
    return steps


class CrossParser:
    """Suffix automata of several languages as one table that parses many texts at once.

    Letters are folded to lower case, anything else is one blank.  A table entry holds the next state and, in its
    lowest bit, whether a phrase ended because the automaton did not know it with the new letter.  The table has a column
    for each of the 62 most frequent letters; the transitions of all others, few per state, are looked up in a sorted list.
    """

    def __init__(self, samples: dict[str, list[str]], letters: int):
        self.languages = sorted(samples)
        texts = {language: "\n".join(sample).lower()[:letters] for language, sample in samples.items()}
        # 0 is a blank, 1 a letter that no sample has, then the samples' letters.
        self.symbols = np.array([chr(code).isalpha() for code in range(0x110000)], np.uint32)
        found, counts = np.unique([c for text in texts.values() for c in text if c.isalpha()] or ["a"], return_counts=True)
        for number, letter in enumerate(found[np.argsort(-counts, kind="stable")].tolist(), 2):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.symbols[ord(form)] = number
        self.n_symbols = len(found) + 2
        tables, rare, self.roots, size = [], {}, [], 0
        for language in self.languages:
            steps = suffix_automaton(self.read(texts[language]).tolist())
            table = np.repeat(np.array([[size << 1 | 1] * SYMBOLS], np.int32), len(steps), axis=0)
            for symbol, target in steps[0].items():
                if symbol < SYMBOLS:
                    table[:, symbol] = (size + target * SYMBOLS) << 1 | 1  # the letter starts the next phrase
            for state, edges in enumerate(steps):
                for symbol, target in edges.items():
                    if symbol < SYMBOLS:
                        table[state, symbol] = (size + target * SYMBOLS) << 1
                    else:
                        rare[(size + state * SYMBOLS) * self.n_symbols + symbol] = (size + target * SYMBOLS) << 1
            tables.append(table.ravel())
            self.roots.append(size)
            size += table.size
        self.table = np.concatenate(tables or [np.zeros(0, np.int32)])
        self.rare = np.array([-1, *sorted(rare)], np.int64)
        self.rare_entries = np.array([0, *(rare[x] for x in sorted(rare))], np.int32)

    def _look_up(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Table entries of rare letters, or -1."""
        key = state.astype(np.int64) * self.n_symbols + symbol
        place = np.searchsorted(self.rare, key, side="right") - 1
        return np.where(self.rare[place] == key, self.rare_entries[place], -1)

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The entries for the next letter of every lane (columns) in every language (rows)."""
        frequent = symbol < SYMBOLS
        entry = self.table[state + np.where(frequent, symbol, 1)]
        if not frequent.all():
            lanes = np.flatnonzero(~frequent)
            known = self._look_up(state[:, lanes], symbol[lanes])
            first = self._look_up(np.array(self.roots)[:, None], symbol[lanes])
            starts = np.where(first < 0, entry[:, lanes], first | 1)  # the letter starts the next phrase, if it can
            entry[:, lanes] = np.where(known < 0, starts, known)
        return entry

    def read(self, text: str) -> np.ndarray:
        """A text as symbols, runs of blanks as one."""
        out = self.symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        keep = np.ones(len(out), bool)
        keep[1:] = (out[1:] > 0) | (out[:-1] > 0)
        return out[keep]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and letters per text.  Texts are parsed in lanes of equal length side by side."""
        symbols = [self.read(text) for text in texts]
        sizes = np.array([len(x) for x in symbols], np.int64)
        letters = np.array([np.count_nonzero(x) for x in symbols], np.int64)
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(texts)), lanes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        starts = (np.cumsum(sizes) - sizes)[owner] + place * LANE
        lengths = np.minimum(sizes[owner] - place * LANE, LANE)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, owner = starts[order], lengths[order], owner[order]
        data = np.concatenate(symbols or [np.zeros(0, np.uint32)]).astype(np.int32)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(starts), axis=1)
        ended = np.ones(state.shape, np.int32)
        for step, active in enumerate(np.searchsorted(-lengths, -np.arange(LANE)).tolist()):
            if not active:
                break
            entry = self.step(state[:, :active], data[starts[:active] + step])
            ended[:, :active] += entry & 1
            state[:, :active] = entry >> 1
        return np.stack([np.bincount(owner, x, len(texts)) for x in ended], axis=1), letters

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's language and how clearly it won: 0 for a tie, near 1 if the next one needs far more phrases."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for rows, parts in _portions(texts):
            found, own = self.phrases(parts)
            np.add.at(counts, rows, found)
            np.add.at(letters, rows, own)
        first, second = np.sort(np.column_stack([counts, np.full(len(texts), np.inf)]), axis=1)[:, :2].T
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(counts.argmin(axis=1).tolist(), letters.tolist(), strict=True)]
        return names, np.where(letters > 0, 1 - first / np.maximum(second, 1), 0.0)


def _portions(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in portions of about two million characters, longer ones in several parts, with their numbers."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), PORTION):
            rows.append(row)
            parts.append(text[start : start + PORTION])
            size += len(parts[-1])
            if size >= PORTION:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def fit_languages(labelled: DataFrame, texts_per_language: int = 200, text_letters: int = 300, letters: int = 30_000) -> CrossParser:
    """Learn languages from (doc_id, text, lang); rows with a null text or lang are ignored.

    A bounded sample is enough: ``texts_per_language`` rows of each language by a hash of their id, the first
    ``text_letters`` characters of each distinct text, and ``letters`` characters in all.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    chosen = labelled.select("doc_id", "lang").withColumn("place", place).filter(F.col("place") <= texts_per_language)
    sample = labelled.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select(
        "lang", F.substring("text", 1, text_letters).alias("text")).distinct()
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", F.xxhash64("text")).collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return CrossParser(samples, letters)


def identified(text: Column, parser: CrossParser) -> Column:
    """The language of a whole text: a struct of (lang, score).

    ``lang`` is one that the parser learned, or ``und`` if the text is null or has no letter.  ``score`` runs from 0, two
    languages fit equally well, towards 1.  Ties go to the language that comes first alphabetically.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(parser)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.identify(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})
    return identify.asNondeterministic()(F.coalesce(text, F.lit("")))  # so that a later filter does not call it again
