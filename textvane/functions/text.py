"""HTML text extraction, normalisation and tokenisation using only built-in Spark expressions."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

# Matches comments, non-text elements and all other tags. Unclosed markup matches to the end of the input.
MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|template)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*>?|\z)"
    r"|[a-z/!?][^>]*>?)"
)
# Match runs of Unicode whitespace and runs of anything but ASCII letters. Both skip a single space, since
# replacing it would be a no-op.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f](?:[\s\x1c-\x1f]+|(?<! ))"
NON_LETTERS_PATTERN = r"\P{Alpha}(?:\P{Alpha}+|(?<! ))"
# A sentence runs from its first letter to the next full stop, exclamation mark or question mark.
SENTENCE_PATTERN = "[a-z][^.!?]*"

# HTML5 named entities, keyed without the ampersand and semicolon.
NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
# HTML interprets numeric entities 128 to 159 as Windows-1252 bytes.
WINDOWS_1252_CODES = [
    ord(bytes([n]).decode("cp1252", "ignore") or chr(n)) for n in range(128, 160)
]

# The lookup table appears in query plans, so use hex-encoded UTF-8 to avoid newlines and non-printing characters.
_NAMED_ENTITY_HEX_JSON = json.dumps(
    {name: text.encode().hex() for name, text in NAMED_ENTITIES.items()}
)
# A number with too many digits matches neither pattern, so it becomes null and is treated as out of range.
_ENTITY_NUMBER_SQL = """try_cast(coalesce(
    conv(regexp_extract(piece, '^#[xX]0*([0-9a-fA-F]{1,6});'), 16, 10),
    regexp_extract(piece, '^#0*([0-9]{1,7});')) AS INT)"""
# Zero, surrogates and values outside the Unicode range map to the replacement character (U+FFFD).
_CODE_POINT_SQL = f"""transform(array({_ENTITY_NUMBER_SQL}), n -> CASE
    WHEN n >= 128 AND n < 160 THEN array{tuple(WINDOWS_1252_CODES)}[n - 128]
    WHEN n > 0 AND n < {0xD800} OR n > {0xDFFF} AND n <= {0x10FFFF} THEN n
    ELSE {0xFFFD} END)[0]"""
_ENTITY_TEXT_SQL = f"""CASE
    WHEN piece RLIKE '^#([0-9]+|[xX][0-9a-fA-F]+);'
        THEN decode(unhex('0000FEFF' || lpad(hex({_CODE_POINT_SQL}), 8, '0')), 'UTF-32')
    WHEN piece RLIKE '^[a-zA-Z0-9]+;'
        THEN string(unhex(from_json('{_NAMED_ENTITY_HEX_JSON}', 'map<string, string>')[substring_index(piece, ';', 1)])) END"""
# For a fragment of text split on "&", decode its leading entity, or restore the "&" if there is none.
_DECODE_FRAGMENT_SQL = f"""(piece, place) ->
    IF(place = 0, piece, coalesce({_ENTITY_TEXT_SQL} || substr(piece, instr(piece, ';') + 1), '&' || piece))"""


def unquote(value: Column) -> Column:
    """Remove one enclosing pair of double quotes, if present."""
    return regexp_replace(value, r'(?s)\A"(.*)"\z', "$1")


def extract_text(html: Column) -> Column:
    """Replace markup with spaces, then decode entities. Null is treated as an empty string."""
    return decode_entities(regexp_replace(coalesce(html, lit("")), MARKUP_PATTERN, " "))


def decode_entities(text: Column) -> Column:
    """Decode each semicolon-terminated named, decimal and hexadecimal entity exactly once."""
    return array_join(
        call_function("transform", split(text, "&"), expr(_DECODE_FRAGMENT_SQL)), ""
    )


def plain_text(html: Column) -> Column:
    """Extract text from HTML and normalise whitespace, preserving case, digits and punctuation."""
    return trim(regexp_replace(extract_text(html), WHITESPACE_PATTERN, " "))


def clean_text(html: Column) -> Column:
    """Extract text from HTML as lowercase tokens of ASCII letters, separated by single spaces."""
    return lower(trim(regexp_replace(extract_text(html), NON_LETTERS_PATTERN, " ")))


def words(clean: Column) -> Column:
    """Split clean text into an ordered array of words, which is empty if there are none."""
    return array_remove(split(clean, " "), "")


def sentences(html: Column) -> Column:
    """Extract sentences from HTML, each as an array of clean words. Sentences without words are dropped."""
    # Replace non-ASCII characters first, because some of them lowercase to ASCII letters.
    lower_ascii = lower(regexp_replace(extract_text(html), r"\P{ASCII}", " "))
    raw_sentences = regexp_extract_all(lower_ascii, lit(SENTENCE_PATTERN), 0)
    return transform(
        raw_sentences, lambda sentence: regexp_extract_all(sentence, lit("[a-z]+"), 0)
    )
