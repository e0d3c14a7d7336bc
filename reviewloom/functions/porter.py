"""English stemmer based on Porter, "An algorithm for suffix stripping" (1980).

It includes three common deviations from the paper: words of one or two characters are unchanged, and step 2
maps 'bli' to 'ble' (instead of 'abli' to 'able') and 'logi' to 'log'.

This module imports nothing from the library because it is pickled by value and shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa

# Suffix tables for steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = {
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
}
MAX_SUFFIX_LENGTH = 7

# Stems are cached across batches within a task.
MAX_STEM_CACHE_SIZE = 2**18
_stem_cache: dict[str, str] = {}


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel in the word to 'v' and all other characters to 'c'."""
    pattern = [""]
    for letter in word:
        pattern.append(
            "v" if letter in "aeiou" or (letter == "y" and pattern[-1] == "c") else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_one_short_syllable(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _split_suffix(word: str, suffixes: Collection[str]) -> tuple[str, str]:
    """Return (base, suffix) for the longest matching suffix, or (word, "") if none matches."""
    for start in range(max(len(word) - MAX_SUFFIX_LENGTH, 0), len(word)):
        if word[start:] in suffixes:
            return word[:start], word[start:]
    return word, ""


def _replace_suffix(word: str, table: dict[str, str], min_measure: int) -> str:
    base, suffix = _split_suffix(word, table)
    return base + table[suffix] if suffix and _measure(base) >= min_measure else word


def _strip_tense_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        return base + "ee" if _measure(base) else word
    if not suffix or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_one_short_syllable(base) else base


def _strip_residual_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, RESIDUAL_SUFFIXES)
    if not suffix or (suffix == "ion" and not base.endswith(("s", "t"))):
        return word
    return base if _measure(base) > 1 else word


def stem(word: str) -> str:
    """Return the Porter stem of a lowercase word."""
    if len(word) <= 2:
        return word
    word = _strip_tense_suffix(_replace_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _strip_residual_suffix(
        _replace_suffix(
            _replace_suffix(word, DOUBLE_SUFFIXES, 1), DERIVATIONAL_SUFFIXES, 1
        )
    )
    if (
        word.endswith("e")
        and _measure(word[:-1])
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_lists(lists: pa.Array) -> pa.Array:
    """Stem an Arrow batch of token lists, using dictionary encoding so Python handles each distinct token once."""
    encoded_tokens = lists.values.dictionary_encode()
    distinct_tokens = encoded_tokens.dictionary.to_pylist()
    if len(_stem_cache) > MAX_STEM_CACHE_SIZE:
        _stem_cache.clear()
    _stem_cache.update(
        {token: stem(token) for token in distinct_tokens if token not in _stem_cache}
    )
    stems = pa.array(
        [_stem_cache[token] for token in distinct_tokens],
        encoded_tokens.dictionary.type,
    )
    return pa.ListArray.from_arrays(lists.offsets, stems.take(encoded_tokens.indices))
