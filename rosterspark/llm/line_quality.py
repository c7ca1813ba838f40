"""Line-first quality rules.

Each line is judged by itself: does it read like prose, like navigation or
like boilerplate? Failing lines are taken out, and a document that loses too
much of its text this way is rejected as a whole. Where prose follows a menu on
the same line, only the menu goes. Counts over the whole text
(repeated word windows, length) reject a document before its lines matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterspark.llm.tables import map_batches, read
from rosterspark.llm.words import ASCII_SPACE, Slice, Words, find_words, slices, span_hashes, windows

RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_chars long"
)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

_SYMBOL = re.compile(r"[#*$%&|<>{}\\~^=_]")
#: Digits, punctuation and pictures; all else belongs to a letter, also the vowel signs and marks of many scripts.
_NO_LETTER = re.compile("[\\d!-/:-@\\[-`{-~\u00a1-\u00bf\u2000-\u206f\u2190-\u2bff\u3000-\u303f\U0001f000-\U0001faff]")
_BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|accept (?:all )?cookies"
    r"|subscribe to our newsletter|sign up|log ?in|enable javascript|lorem ipsum|click here|read more)\b|©|\(c\) \d{4}",
    re.IGNORECASE,
)
_MENU = re.compile(r"(?:[^|>»•·/]{1,30}[|>»•·/]\s*){3,}")
_SPACED_MENU = re.compile(r"(?:[^|>»•·/]{1,30}[|>»•·/]\s+){3,}")
_SEPARATOR = re.compile(r"[|>»•·/]")


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the document's verdict."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.3  # punctuation: more symbols than this is markup or noise
    max_shouts_per_word: float = 0.5  # punctuation: exclamation and question marks
    min_letters: float = 0.5  # share of letters among characters that are no white space
    boilerplate_words: int = 30  # a longer line that names a policy is prose about it
    phrase_words: int = 10  # up to so many words, one boilerplate phrase is enough, else it takes two
    entry_chars: int = 80  # text after a menu with more characters per entry than this is prose
    max_lost: float = 0.5  # share of a document's characters that its failing lines may hold


def after_menu(line: str, rules: LineRules = LineRules()) -> str:
    """The line without a menu at its start; short entries that follow belong to the menu.

    Prose may begin with slashes as in "and/or", so only separators before a
    space are cut from it.
    """
    menu = _MENU.match(line)
    if not menu:
        return line
    rest = line[menu.end() :]
    if len(rest) <= rules.entry_chars * (1 + len(_SEPARATOR.findall(rest))):
        return ""
    spaced = _SPACED_MENU.match(line)
    return line[spaced.end() :] if spaced else line


def line_fault(line: str, rules: LineRules = LineRules()) -> str | None:
    """The rule that a line fails: punctuation, navigation, boilerplate or none."""
    words = len(line.split())
    if not words:
        return None
    solid = len(line) - line.count(" ")
    if not line.isascii():  # scripts without spaces: some two characters of three bytes make a word
        words = max(words, (len(line.encode()) - len(line)) // 4)
    if len(_SYMBOL.findall(line)) > rules.max_symbols_per_word * words + 1:
        return "punctuation"
    if line.count("!") + line.count("?") > rules.max_shouts_per_word * words + 2:
        return "punctuation"
    if not after_menu(line, rules):
        return "navigation"
    if solid > 20 and solid - len(_NO_LETTER.findall(line)) < rules.min_letters * solid:
        return "punctuation"
    if words < rules.boilerplate_words and len(_BOILERPLATE.findall(line)) > (words > rules.phrase_words):
        return "boilerplate"
    return None


def clean_lines(text: str, rules: LineRules = LineRules()) -> tuple[str, int]:
    """The text without its failing lines and menus, and how many characters those hold."""
    kept, lost = [], 0
    for line in text.split("\n"):
        rest = after_menu(line, rules) or line
        if line_fault(rest, rules):
            lost += len(line)
        else:
            kept.append(rest)
            lost += len(line) - len(rest)
    return "\n".join(kept), lost


def _per_text(part: Slice, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[part.offsets])


def repeated_lines(part: Slice, words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(part.data == 0x0A)
    start = np.union1d(part.offsets[:-1], breaks + 1)
    end = np.append(start[1:], len(part.data))
    text = np.searchsorted(part.offsets, start, "right") - 1
    at_break = (end > start) & (part.data[np.maximum(end, 1) - 1] == 0x0A) if len(part.data) else end > start
    end = end - at_break
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    line = span_hashes(part.data, start, end)
    order = np.lexsort((end - start, line, text))
    same = np.ones(max(len(order) - 1, 0), bool)
    for column in (text, line, end - start):
        same &= column[order][1:] == column[order][:-1]
    return np.bincount(text[order][1:][same], minlength=len(part))


def repeated_words(part: Slice, words: Words, width: int = 8) -> np.ndarray:
    """Per text, words inside a window that occurs twice or more in it."""
    at, window = windows(words, width)
    text = words.text[at]
    order = np.lexsort((window, text))
    same = (window[order][1:] == window[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    hits = at[order[again]]
    cover = np.bincount(hits, minlength=len(words.hash) + 1) - np.bincount(hits + width, minlength=len(words.hash) + 1)
    inside = np.cumsum(cover)[: len(words.hash)] > 0
    return np.bincount(words.text[inside], minlength=len(part))


def measure(texts: pa.Array, rules: LineRules = LineRules()) -> dict[str, object]:
    """Counts, verdict and cleaned text of each text of a column."""
    found: dict[str, list[np.ndarray]] = {}
    for part in slices(texts):
        words = find_words(part)
        count = np.diff(words.first)
        repeat = repeated_words(part, words)
        for name, value in {
            "n_words": count,
            "word_chars": _per_text(part, _STARTS_CHARACTER[part.data] & ~ASCII_SPACE[part.data]),
            "n_symbols": _per_text(part, _SYMBOLS[part.data]),
            "n_dup_lines": repeated_lines(part, words),
            "n_repeat_words": repeat,
            "base_failed": (count < rules.min_words) | (100 * repeat > rules.max_repeat_percent * count),
        }.items():
            found.setdefault(name, []).append(value)
    columns: dict[str, object] = {name: np.concatenate(parts) for name, parts in found.items()}
    cleaned = [clean_lines(text or "", rules) for text in texts.to_pylist()]
    size = np.fromiter((len(text or "") for text in texts.to_pylist()), np.int64, len(texts))
    lost = np.fromiter((n for _, n in cleaned), np.int64, len(cleaned))
    columns["lost_chars"] = lost
    columns["kept"] = ~columns["base_failed"] & (lost <= rules.max_lost * size)
    columns["clean_text"] = [text for text, _ in cleaned]
    return columns


def judge_lines(
    df: DataFrame, keep: list[str], text: str = "text", rules: LineRules = LineRules(), with_text: bool = True
) -> DataFrame:
    """``keep`` columns of each row with its counts, verdict and, if asked for, its ``clean_text``.

    A null text counts as empty: no words, so it fails the length rule. Other
    columns of ``df`` play no part, repeated rows are judged one by one and an
    empty table gives an empty result.
    """
    results = RESULTS + ", clean_text string" * with_text
    return map_batches(df.select(*dict.fromkeys([*keep, text])), keep, results, lambda batch: measure(batch.column(text), rules))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_lines(read(spark, data_dir, "documents"), ["doc_id"], with_text=False)
