"""A weighted finite-state grammar for detecting insults and threats.

A lexicon maps text to symbols. Three transducers flag the symbols that are negated, reported or aimed at someone, and
two more match insults and threats and score them using those flags. All five are composed into one transducer, and a
clause's weight is the weight of its path. For example, "you are an idiot" scores 3 and "he said you are an idiot"
scores 0.3, while "you are not an idiot" and "this will kill the process" both score 0.
"""

import re
from collections.abc import Iterable, Mapping
from enum import Flag, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from neolake.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from neolake.llm.tasks import Arrays
from neolake.llm.transducers import ArcTable, Transducer, compose
from neolake.llm.words import Words


class Symbol(Flag):
    """Word and punctuation categories, followed by the context flags that transducers add to them."""

    WORD = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()

    NEGATED = auto()
    REPORTED = auto()
    AIMED = auto()


# Lowercase terms by category. A term ending in "*" matches every word with that prefix.
Lexicon = Mapping[Symbol, Iterable[str]]

# Common English words by category. Words are split at apostrophes, so "t" and "ll" come from "don't" and "I'll".
ENGLISH_LEXICON: Lexicon = {
    Symbol.INSULT: (
        "asshole* bastard* bitch* clown clowns cretin* disgusting dumb dumbass fool fools fuck* idiot* imbecile* jerk"
        " jerks loser losers moron* pathetic scum scumbag* stupid trash vermin worthless"
    ).split(),
    Symbol.HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle torture".split(),
    Symbol.INTENT: "go going gonna ll shall should wanna want will".split(),
    Symbol.TARGET: "he her him she them they u you your yourself yourselves".split(),
    Symbol.NEGATOR: "cannot hardly neither never no nobody nor not t".split(),
    Symbol.REPORTER: "alleged called calls claimed claims quoted reported said says shouted told wrote yelled".split(),
    Symbol.PAUSE: "although because but however".split(),
}

UNTARGETED_INSULT_WEIGHT = 1.0
TARGETED_INSULT_WEIGHT = 3.0
THREAT_WEIGHT = 4.0
REPORTED_SPEECH_FACTOR = 0.1

_CONTEXT_FLAGS = Symbol.NEGATED | Symbol.REPORTED | Symbol.AIMED
_ALPHABET = [symbol for symbol in Symbol if symbol not in _CONTEXT_FLAGS]
_PUNCTUATION = {Symbol.QUOTE: b'"', Symbol.PAUSE: b",:", Symbol.STOP: b".!?;\n"}
_NO_SYMBOL = 255

# The forward scope of a negator or target, and the maximum gap between the parts of a pattern, both in symbols.
_SCOPE_LENGTH = 5
_MAX_GAP = 2


def _build_scope_transducer(
    trigger: Symbol, flag: Symbol, terminators: Symbol
) -> Transducer:
    """Build a transducer that flags the symbols in scope after ``trigger``. The state is the remaining scope length."""

    def arc(remaining: int, symbol: Symbol) -> tuple[int, Symbol, float]:
        if symbol & terminators:
            return 0, symbol, 0.0
        return (
            _SCOPE_LENGTH if symbol & trigger else max(remaining - 1, 0),
            symbol | flag if remaining else symbol,
            0.0,
        )

    return Transducer(0, arc)


def _mark_reported_speech(state: str, symbol: Symbol) -> tuple[str, Symbol, float]:
    """Flag quoted symbols, and the rest of a clause after a reporting verb, as reported speech."""
    if symbol & Symbol.STOP:
        return "own", symbol, 0.0
    if symbol & Symbol.QUOTE:
        return "own" if state == "quoted" else "quoted", symbol, 0.0
    if state == "own":
        return "indirect" if symbol & Symbol.REPORTER else "own", symbol, 0.0
    return state, symbol | Symbol.REPORTED, 0.0


def _score_insults(owed: float, symbol: Symbol) -> tuple[float, Symbol, float]:
    """Score insults. The state is the weight added to an untargeted insult if a target follows, as in "idiot, you"."""
    if symbol & Symbol.INSULT and symbol & Symbol.AIMED:
        return 0.0, symbol, TARGETED_INSULT_WEIGHT * _context_multiplier(symbol)
    if symbol & Symbol.INSULT:
        return (
            (TARGETED_INSULT_WEIGHT - UNTARGETED_INSULT_WEIGHT)
            * _context_multiplier(symbol),
            symbol,
            UNTARGETED_INSULT_WEIGHT * _context_multiplier(symbol),
        )
    return (
        owed if symbol & Symbol.PAUSE else 0.0,
        symbol,
        owed if symbol & Symbol.TARGET else 0.0,
    )


def _score_threats(
    state: tuple | None, symbol: Symbol
) -> tuple[tuple | None, Symbol, float]:
    """Score intent-harm-target sequences. The state is (expected symbol, remaining gap, context multiplier)."""
    if symbol & Symbol.INTENT:
        return (Symbol.HARM, 2 * _MAX_GAP, 1.0), symbol, 0.0
    if state is None or symbol & Symbol.STOP:
        return None, symbol, 0.0
    expected, gap, multiplier = state
    if not symbol & expected:
        return (expected, gap - 1, multiplier) if gap else None, symbol, 0.0
    if expected == Symbol.HARM:
        return (Symbol.TARGET, _MAX_GAP, _context_multiplier(symbol)), symbol, 0.0
    return None, symbol, THREAT_WEIGHT * multiplier


def _context_multiplier(symbol: Symbol) -> float:
    return (
        0.0
        if symbol & Symbol.NEGATED
        else REPORTED_SPEECH_FACTOR if symbol & Symbol.REPORTED else 1.0
    )


CASCADE = (
    _build_scope_transducer(Symbol.NEGATOR, Symbol.NEGATED, Symbol.PAUSE | Symbol.STOP),
    Transducer("own", _mark_reported_speech),
    _build_scope_transducer(Symbol.TARGET, Symbol.AIMED, Symbol.STOP),
    Transducer(0.0, _score_insults),
    Transducer(None, _score_threats),
)


class Grammar:
    """A toxic clause matcher built from a lexicon and the composed transducers."""

    FIELDS = "n_words long, n_clauses long, clause_weight double, worst_clause double"

    def __init__(self, lexicon: Lexicon = ENGLISH_LEXICON):
        self._machine = ArcTable(compose(*CASCADE), _ALPHABET)
        codes = {
            term: _ALPHABET.index(symbol)
            for symbol, terms in lexicon.items()
            for term in terms
        }
        self._words = pa.array(codes, pa.string())
        self._codes = np.array(
            [*codes.values(), _ALPHABET.index(Symbol.WORD)], np.uint8
        )
        self._stems: dict[int, list[str]] = {}
        for term in filter(lambda term: term.endswith("*"), codes):
            self._stems.setdefault(codes[term], []).append(re.escape(term[:-1]))
        punctuation_codes = {
            byte: _ALPHABET.index(symbol)
            for symbol, chars in _PUNCTUATION.items()
            for byte in chars
        }
        self._punctuation = bytes(
            punctuation_codes.get(byte, _NO_SYMBOL) for byte in range(256)
        )
        self._stop, self._insult, self._harm = map(
            _ALPHABET.index, (Symbol.STOP, Symbol.INSULT, Symbol.HARM)
        )

    def match(self, texts: pa.Array) -> Arrays:
        """Return each text's word count, number of positive-weight clauses, and total and maximum clause weight."""
        words = Words.folded(pc.replace_substring_regex(texts, "[“”„«»]", '"'))
        codes_by_byte = words.classify_bytes(self._punctuation).copy()
        codes_by_byte[words.starts] = self._look_up(words.strings())
        codes_by_byte[words.byte_offsets[1:] - 1] = self._stop
        positions = np.flatnonzero(codes_by_byte != _NO_SYMBOL)
        symbols = codes_by_byte[positions]

        # Skip clauses with no INSULT or HARM symbol: they always score 0, and STOP resets the state between clauses.
        boundaries = np.append(0, np.flatnonzero(symbols == self._stop) + 1)
        clauses = np.flatnonzero(
            segment_sums(
                (symbols == self._insult) | (symbols == self._harm), boundaries
            )
        )
        starts = boundaries[clauses]
        sizes = np.diff(boundaries)[clauses]
        weights = segment_sums(
            self._machine.weigh(symbols[concat_ranges(starts, sizes)]),
            sizes_to_offsets(sizes),
        )

        text_offsets = np.searchsorted(positions[starts], words.byte_offsets)
        max_weights = np.zeros(len(texts))
        np.maximum.at(
            max_weights,
            np.repeat(np.arange(len(texts)), np.diff(text_offsets)),
            weights,
        )
        return {
            "n_words": words.counts,
            "n_clauses": segment_sums(weights > 0, text_offsets),
            "clause_weight": segment_sums(weights, text_offsets),
            "worst_clause": max_weights,
        }

    def _look_up(self, words: pa.Array) -> np.ndarray:
        term_indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy()
        )
        codes = self._codes[term_indices]
        for code, stems in self._stems.items():
            has_stem = pc.match_substring_regex(
                words, f"^(?:{'|'.join(stems)})"
            ).to_numpy(zero_copy_only=False)
            codes[has_stem & (term_indices < 0)] = code
        return codes
