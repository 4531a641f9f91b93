"""Transducers that deobfuscate identifiers while tracking character offsets in the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic and Greek homoglyphs, each followed by the Latin letter it resembles.
_HOMOGLYPHS = dict("""
    аa еe кk оo рp сc уy хx ѕs іi јj һh ԁd ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT ХX ЅS ІI ЈJ
    αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX
    """.split())
_PUNCTUATION_MAP = {"\N{MINUS SIGN}": "-", "\N{IDEOGRAPHIC FULL STOP}": "."}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
_DIGITS = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
} | {"oh": "0"}
_NUMBER_WORDS = {**_DIGITS, "plus": "+", "dash": "-"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# HTML character references and URL-encoded punctuation used in identifiers.
_NAMED_ESCAPE = "&(?:commat|period|plus|hyphen|ndash|nbsp|shy|zwnj|zwj);"
_ESCAPE = re.compile(
    rf"&#[0-9]{{1,7}};|&#[xX][0-9a-fA-F]{{1,6}};|{_NAMED_ESCAPE}|%40|%2[0BDEbde]"
)

_DIGIT_WORD = f"(?:(?:{'|'.join(_REPEAT_COUNTS)}) )?(?:{'|'.join(_DIGITS)})"
_NUMERAL = rf"(?:{_DIGIT_WORD}|[0-9]++)\b"
_NUMBER_SEPARATOR = r"(?: dash |[ ().-]{1,3})"
_NUMBER = re.compile(
    rf"\b(?:plus )?{_NUMERAL}(?:{_NUMBER_SEPARATOR}{_NUMERAL})++", re.IGNORECASE
)
_NUMBER_OR_PHONE = re.compile(rf"{_NUMBER.pattern}|\bplus [0-9]++", re.IGNORECASE)
_NUMBER_WORD = re.compile(rf"plus | dash |\b(?:{_DIGIT_WORD})\b", re.IGNORECASE)
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_SPELLED_DOT = rf"(?: ?{_OPEN}(?:dot|\.){_CLOSE} ?| dot |_dot_)"
_OBFUSCATED_DOT = rf"(?:{_SPELLED_DOT}| \. )"
# A bare "at" is common in prose, so treat it as "@" only before a domain with an obfuscated dot and a known TLD.
_COMMON_TLDS = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu"
_COUNTRY_TLDS = "|".join("""
    a[cdefgilmoqrstuwxz] b[abdefghijmnoqrstvwyz] c[acdfghiklmnoruvwxyz] d[ejkmoz] e[ceghrstu] f[ijkmor]
    g[abdefghilmnpqrstuwy] h[kmnrtu] i[delmnoqrst] j[emop] k[eghimnprwyz] l[abcikrstuvy] m[acdeghklmnopqrstuvwxyz]
    n[acefgilopruz] om p[aefghklmnrstwy] qa r[eosuw] s[abcdeghijklmnorstuvxyz] t[cdfghjklmnortvwz] u[agksyz]
    v[aceginu] w[fs] y[et] z[amw]
    """.split())
# Many country-code TLDs are also words, as in "look at the dot in the middle" or "at noon . It rained".
_DOT_IN_PROSE = r"(?:the|a|this|that|each|every) dot (?:am|as|at|be|by|do|in|is|it|me|my|no|so|to|us)\b(?! dot )"
_OBFUSCATED_TLD = (
    rf"(?:{_OBFUSCATED_DOT}(?:{_COMMON_TLDS})|{_SPELLED_DOT}(?:{_COUNTRY_TLDS}))\b"
)
_OBFUSCATED_DOMAIN = rf"(?!{_DOT_IN_PROSE})(?:[a-z0-9-]++(?:\.|{_OBFUSCATED_DOT})){{0,4}}[a-z0-9-]++{_OBFUSCATED_TLD}"

# RE2 syntax. Text that does not match contains no digits or "@", either before or after deobfuscation.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|{_NAMED_ESCAPE}|[^\x00-\x7F\x{{C0}}-\x{{12F}}\x{{132}}-\x{{17E}}]"
    rf"|(?i:{_OPEN}at{_CLOSE}|{_OBFUSCATED_DOT}|(?:{_DIGIT_WORD}){_NUMBER_SEPARATOR}(?:{_DIGIT_WORD}))"
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrite rule that replaces each match from ``find`` with the result of ``output``."""

    find: Callable[[str], Iterable[re.Match[str]]]
    output: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the rewritten text and the output and source spans of each edit."""
        parts, edits, last_end, offset = [], [], 0, 0
        for match in self.find(text):
            if (replacement := self.output(match[0])) != match[0]:
                start = match.start() + offset
                edits.append(_Edit(start, start + len(replacement), *match.span()))
                parts += [text[last_end : match.start()], replacement]
                last_end = match.end()
                offset = offset + len(replacement) - len(match[0])
        return "".join([*parts, text[last_end:]]), edits


class NormalizedText:
    """Text with all transducers applied. ``changed`` indicates whether any of them modified it."""

    def __init__(self, source: str) -> None:
        self.text, self._steps = source, []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)
        self.changed = any(self._steps)

    def read_lone_words(self) -> bool:
        """Decode numbers that contain only one spelled-out word, and return whether the text changed.

        This is a separate pass because the word could also be ordinary prose next to an already complete number.
        """
        self.text, edits = Transducer(
            _find_remaining_number_words, _decode_number_words
        ).apply(self.text)
        self._steps.append(edits)
        return bool(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its span in the source text."""
        for edits in reversed(self._steps):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end


def _map_to_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    if num_edits := bisect_right(edits, position, key=lambda edit: edit.start):
        last_edit = edits[num_edits - 1]
        if position < last_edit.end:
            return last_edit.source_start, last_edit.source_end
        position += last_edit.source_end - last_edit.end
    return position, position + 1


@cache
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if category == "Nd":
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    if len(normalized) == 1 and normalized.isascii():
        return normalized
    return _HOMOGLYPHS.get(character) or _PUNCTUATION_MAP.get(character, character)


def _find_number_words(text: str) -> Iterator[re.Match[str]]:
    """Yield the spelled-out words of each number that contains at least two of them."""
    for number in _NUMBER.finditer(text):
        if len(words := list(_NUMBER_WORD.finditer(text, *number.span()))) > 1:
            yield from words


def _find_remaining_number_words(text: str) -> Iterator[re.Match[str]]:
    """Yield the spelled-out words that remain in numbers.

    A leading "one", "un" or "oh" is treated as prose, because payment card numbers start with 2 or higher.
    """
    for number in _NUMBER_OR_PHONE.finditer(text):
        for word in _NUMBER_WORD.finditer(text, *number.span()):
            is_leading = word.start() == number.start() and not text.endswith(
                "+", 0, word.start()
            )
            if not (is_leading and _decode_number_words(word[0]) in ("0", "1")):
                yield word


def _decode_number_words(words: str) -> str:
    """Convert a number word, or a phrase such as "double five", to its digits or symbol."""
    repeat_word, _, name = words.strip().lower().rpartition(" ")
    return (
        _NUMBER_WORDS[name] * _REPEAT_COUNTS.get(repeat_word, 1)
        if name in _NUMBER_WORDS
        else words
    )


_AT = re.compile(
    rf" ?{_OPEN}(?:at|@){_CLOSE} ?| @ |(?: at |_at_)(?={_OBFUSCATED_DOMAIN})",
    re.IGNORECASE,
)
_DOT = re.compile(rf"{_OBFUSCATED_DOT}(?=[^\W_])", re.IGNORECASE)
_TRANSDUCERS = [
    Transducer(_ESCAPE.finditer, lambda escape: html.unescape(unquote(escape))),
    Transducer(re.compile(r"[^\x00-\x7F]").finditer, _normalize_character),
    Transducer(_AT.finditer, lambda _: "@"),
    Transducer(_DOT.finditer, lambda _: "."),
    Transducer(_find_number_words, _decode_number_words),
]
