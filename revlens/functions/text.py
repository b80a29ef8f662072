"""Sentence splitting, normalisation and tokenization as Spark column expressions.

Rules:

* Blanks are space, tab, CR and LF. Leading and trailing blanks of a body are removed.
* A sentence ends after a run of ``.``, ``!`` or ``?`` plus any directly following closing
  characters (double quote, single quote, ``)`` or ``]``) when a run of blanks follows; that
  blank run is dropped. Nothing else is changed, so ``3.50`` and ``Good.<br />Buy`` stay whole.
* Normalising deletes every code point that is not a Unicode letter, number, ``_`` or blank,
  then lower-cases. Tokens are the non-empty pieces between blank runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\r\n"
BLANK_CLASS = "[ \\t\\r\\n]"
# End-of-sentence run followed by blanks; group 1 is the run, kept with the sentence.
SENTENCE_END = "(?<![.!?])([.!?]++[\"')\\]]*+)" + BLANK_CLASS + "++"
# Marks a sentence boundary while splitting. The escape and the boundary character of a body, and
# periods held back from ending a sentence, are written as an escape and a digit meanwhile.
BOUNDARY = "\u001f"
ESCAPE = "\u001e"
ESCAPED = {ESCAPE: ESCAPE + "0", BOUNDARY: ESCAPE + "1", ".": ESCAPE + "2"}
NOT_WORD_OR_BLANK = "[^\\p{L}\\p{N}_ \\t\\r\\n]"

# Abbreviations that commonly end with a period inside a sentence, without that period.
DEFAULT_ABBREVIATIONS = ("mr", "dr", "e.g", "vol", "no", "u.s", "ca")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(text: str) -> str:
    """Escape ``text`` for a Java regular expression."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def abbreviation_pattern(abbreviations: Sequence[str]) -> str:
    """Matches a listed abbreviation plus a single period, at the body start or after a blank,
    with a blank right after the period."""
    alternatives = "|".join(_regex_literal(a) for a in sorted(set(abbreviations), key=len, reverse=True))
    return f"(?iu)(^|{BLANK_CLASS})({alternatives})\\.(?={BLANK_CLASS})"


def split_sentences(body, abbreviations: Sequence[str] = ()) -> Column:
    """``array<string>`` of sentences in reading order; null for a null body, empty for a blank one."""
    text = F.btrim(_col(body), F.lit(BLANKS))
    for char in (ESCAPE, BOUNDARY):
        text = F.replace(text, F.lit(char), F.lit(ESCAPED[char]))
    text = _hold_abbreviations(text, abbreviations)
    marked = F.regexp_replace(text, SENTENCE_END, "$1" + BOUNDARY)
    pieces = F.filter(F.split(marked, BOUNDARY), lambda s: s != F.lit(""))
    return F.when(F.contains(text, F.lit(ESCAPE)), F.transform(pieces, _unescaped)).otherwise(pieces)


def _unescaped(sentence: Column) -> Column:
    for char in (".", BOUNDARY, ESCAPE):
        sentence = F.replace(sentence, F.lit(ESCAPED[char]), F.lit(char))
    return sentence


# An end run and its blanks followed by more text: the body has at least two sentences.
SECOND_SENTENCE = "(?<![.!?])[.!?]++[\"')\\]]*+" + BLANK_CLASS + "++[^ \\t\\r\\n]"


def _hold_abbreviations(text: Column, abbreviations: Sequence[str]) -> Column:
    """Write the periods of listed abbreviations so that they end no sentence."""
    if not abbreviations:
        return text
    return F.regexp_replace(text, abbreviation_pattern(abbreviations), "$1$2" + ESCAPED["."])


def has_sentences(body, at_least: int = 2, abbreviations: Sequence[str] = ()) -> Column:
    """Whether a body has at least ``at_least`` sentences; false for a null body.

    For two, a single regex search replaces splitting: a boundary always has text on both
    sides once the body is trimmed, so two sentences means one boundary with text after it.
    Filters written this way also stay cheap when the optimizer copies them below projections.
    """
    if at_least == 2:
        return F.coalesce(_hold_abbreviations(_col(body), abbreviations).rlike(SECOND_SENTENCE), F.lit(False))
    return F.coalesce(count_sentences(body, abbreviations) >= at_least, F.lit(False))


def count_sentences(body, abbreviations: Sequence[str] = ()) -> Column:
    """Sentences in a body; null for a null body."""
    return F.size(split_sentences(body, abbreviations))


def normalize(sentence) -> Column:
    """Strip everything but letters, numbers, ``_`` and blanks, then lower-case."""
    return lower(F.regexp_replace(_col(sentence), NOT_WORD_OR_BLANK, ""))


def lower(text) -> Column:
    """Lower case that does not depend on the JVM's locale, as under a collation."""
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def tokenize(normalized) -> Column:
    """Word tokens of normalised text; order and repeats kept, no empty tokens."""
    return F.filter(F.split(_col(normalized), BLANK_CLASS + "+"), lambda s: s != F.lit(""))


def has_words(sentence) -> Column:
    """Whether a sentence has tokens: any letter, number or ``_`` is part of one."""
    return _col(sentence).rlike("[\\p{L}\\p{N}_]")


def sentence_tokens(sentence) -> Column:
    return tokenize(normalize(sentence))
