"""Convert texts to templates: token sequences with typed placeholders for numbers, units and names."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix, run_start_mask

LITERAL, NUMBER, UNIT, NAME = range(4)

# Single-word English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    dozen hundred thousand million billion
"""

# Units of length, mass, volume, time, money and a few other quantities. Currency signs and % are units too.
UNIT_WORDS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros rupee rupees yen
    percent degree degrees calorie calories volt volts watt watts
"""

# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every find for from
    given he her his how i if in is it let my no of on or she so suppose that the their then there these they
    this to was we what when where which while who why will with you
"""

# Character classes. A token is a run of letters, a run of digits, a single ideograph or a single unit symbol.
_GAP, _LETTER, _DIGIT, _IDEOGRAPH, _SIGN = range(5)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts as flat arrays: case-insensitive hashes, token kinds and per-text offsets."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, replacing each non-``LITERAL`` token with the placeholder for its kind."""
        placeholders = mix(np.arange(NAME + 1, dtype=np.uint64))
        return np.where(self.kinds == LITERAL, self.values, placeholders[self.kinds])

    def with_slots_up_to(self, max_kind: int) -> "Tokens":
        """Return the same tokens with every kind above ``max_kind`` reset to ``LITERAL``."""
        return Tokens(self.values, self.kinds * (self.kinds <= max_kind), self.bounds)


class Canonicaliser:
    """Splits texts into typed tokens, ignoring differences in punctuation, whitespace and Unicode form.

    A number is a digit sequence, optionally separated by periods or commas, or a number word. A name is any
    other capitalised word that is not a unit or a common sentence opener.
    """

    def __init__(self):
        kind_by_word_list = {
            NUMBER_WORDS: NUMBER,
            UNIT_WORDS: UNIT,
            SENTENCE_OPENERS: LITERAL,
        }
        lexicon = _tokenize(list(kind_by_word_list))
        order = np.argsort(lexicon.values)
        self._words = lexicon.values[order]
        self._kinds = np.repeat(
            list(kind_by_word_list.values()), np.diff(lexicon.bounds)
        )[order]

    def __call__(self, texts: Sequence[str]) -> Tokens:
        tokens = _tokenize(texts)
        lexicon_idx = np.searchsorted(self._words[:-1], tokens.values)
        matched_idx = np.flatnonzero(self._words[lexicon_idx] == tokens.values)
        tokens.kinds[matched_idx] = self._kinds[lexicon_idx[matched_idx]]
        return tokens


def _tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize texts and assign token kinds from their characters alone, without the lexicon."""
    # ß uppercases to SS, so expand it to "ss" to make a text match its uppercase form.
    texts = [
        unicodedata.normalize("NFKC", text).replace("ß", "ss") + " " for text in texts
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    class_table, is_upper, hash_table = _build_character_tables(code_points)

    char_classes = class_table[code_points]
    digit_idx = np.flatnonzero(char_classes == _DIGIT)
    between_digits = digit_idx[:-1][np.diff(digit_idx) == 2] + 1
    char_classes[between_digits[np.isin(code_points[between_digits], list(b".,"))]] = (
        _DIGIT
    )

    run_starts = np.flatnonzero(
        run_start_mask(char_classes) | (char_classes >= _IDEOGRAPH)
    )
    lengths = np.diff(run_starts, append=len(char_classes))
    positions = np.arange(len(char_classes)) - np.repeat(run_starts, lengths)
    weights = mix(np.arange(lengths.max(), dtype=np.uint64) + GOLDEN_RATIO_64) | 1
    run_hashes = np.add.reduceat(
        hash_table[code_points] * weights[positions], run_starts
    )

    is_token = char_classes[run_starts] != _GAP
    starts = run_starts[is_token]
    conditions = [
        char_classes[starts] == _DIGIT,
        char_classes[starts] == _SIGN,
        is_upper[code_points[starts]],
    ]
    token_kinds = np.select(conditions, [NUMBER, UNIT, NAME], LITERAL).astype(np.int8)
    return Tokens(
        mix(run_hashes[is_token]),
        token_kinds,
        np.searchsorted(starts, lengths_to_offsets([len(text) for text in texts])),
    )


def _build_character_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for the given code points: character class, uppercase flag and case-insensitive hash."""
    counts = np.bincount(code_points)
    class_table, is_upper, casefolded = (
        np.zeros(len(counts), dtype) for dtype in (np.uint8, bool, np.uint64)
    )
    for code_point in np.flatnonzero(counts):
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Lo" and unicodedata.east_asian_width(character) == "W":
            class_table[code_point] = _IDEOGRAPH
        elif category == "Sc" or character in "%°":
            class_table[code_point] = _SIGN
        else:
            class_table[code_point] = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
                category[0], _GAP
            )
        is_upper[code_point], casefolded[code_point] = character.isupper(), ord(
            character.casefold()[0]
        )
    return class_table, is_upper, mix(casefolded + GOLDEN_RATIO_64)
