"""Normalise obfuscated words to a canonical spelling, for matching against a lexicon normalised the same way."""

import re
import sys
import unicodedata

import numpy as np

from ratehouse.llm.words import to_code_points

# Digits and Cyrillic, Greek and phonetic letters that resemble a Latin letter. As 1 and I also resemble l, l maps to i.
HOMOGLYPHS = {
    "a": "4аαɑ",
    "b": "8вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еєε",
    "g": "9ɡ",
    "h": "нһΗ",
    "i": "1lіӏιıɩ",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "0оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}
# Symbols read as letters inside a word or, for a single $ or @, at either end of one. Elsewhere they are punctuation.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_SYMBOL_RUN_PATTERN = re.compile(r"[@$!]+")
_SYMBOL_TRANSLATION = str.maketrans(SYMBOL_SUBSTITUTIONS)
_UNSEEN, _DROPPED, _SPACE = 0, 1, ord(" ")
_folded_codes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _DROPPED
    if category[0] not in "LMN":
        return _SPACE
    lower = character.lower()[0]
    return ord(
        _HOMOGLYPH_TO_LETTER.get(character) or _HOMOGLYPH_TO_LETTER.get(lower, lower)
    )


def _replace_symbols(run: re.Match) -> str:
    alnum_before = run.string[run.start() - 1].isalnum()
    alnum_after = run.string[run.end()].isalnum()
    in_word = (
        alnum_before
        and alnum_after
        or run[0] in ("$", "@")
        and (alnum_before or alnum_after)
    )
    return run[0].translate(_SYMBOL_TRANSLATION) if in_word else " "


def fold_text(text: str) -> str:
    """Lowercase the text and replace homoglyphs, leaving a single space before, between and after its words.

    Fullwidth and mathematical letters are NFKC-normalised, and invisible characters and leftover combining accents
    are removed. Accented letters are preserved because they distinguish words.
    """
    codes = to_code_points(
        _SYMBOL_RUN_PATTERN.sub(
            _replace_symbols, unicodedata.normalize("NFKC", f" {text} ")
        )
    )
    folded = _folded_codes[codes]
    if folded.min() == _UNSEEN:
        for code in np.unique(codes[folded == _UNSEEN]):
            _folded_codes[code] = _fold_character(chr(code))
        folded = _folded_codes[codes]
    folded = folded[folded != _DROPPED]
    in_word = folded != _SPACE
    return (
        folded[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        .tobytes()
        .decode("utf-32-le")
    )
