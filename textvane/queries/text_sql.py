"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.text`."""

import json
import sys
from html.entities import html5

from textvane.functions.text import WINDOWS_1252_CODES
from textvane.queries.corpus_sql import LOAD_CORPUS

_HIDDEN_ELEMENT_PATTERN = "|".join(
    rf"<{name}[\s/>].*?(?:</{name}(?:>|[\s/][^>]*>?)|\z)"
    for name in ("script", "style", "template")
)
_MARKUP_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|{_HIDDEN_ELEMENT_PATTERN}|<(?-i:[a-zA-Z/!?])[^>]*>?"
)
_WHITESPACE_CHARS = "".join(
    rf"\x{{{code:x}}}" for code in range(0x3001) if chr(code).isspace()
)
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
).replace("'", "''")
_CODE_POINT = "try_cast(replace(lower(piece[3:-2]), 'x', '0x') AS BIGINT)"
_DECODED_ENTITY = f"""CASE
    WHEN regexp_full_match(piece, '&#([0-9]+|[xX][0-9a-fA-F]+);') THEN chr((CASE
        WHEN {_CODE_POINT} BETWEEN 128 AND 159 THEN {WINDOWS_1252_CODES}[{_CODE_POINT} - 127]
        WHEN {_CODE_POINT} BETWEEN 1 AND {0xD7FF} OR {_CODE_POINT} BETWEEN {0xE000} AND {sys.maxunicode} THEN {_CODE_POINT}
        ELSE {0xFFFD} END)::INT)
    WHEN piece LIKE '&%;' THEN coalesce(('{_NAMED_ENTITIES_JSON}'::JSON::MAP(VARCHAR, VARCHAR))[piece], piece)
    ELSE piece END"""


def strip_html_sql(html_expr: str) -> str:
    """Build a SQL expression that extracts plain text from HTML."""
    without_markup = (
        f"regexp_replace(coalesce({html_expr}, ''), '{_MARKUP_PATTERN}', ' ', 'g')"
    )
    tokens = f"regexp_extract_all({without_markup}, '&#?[a-zA-Z0-9]+;|[^&]+|&')"
    decoded = f"coalesce(array_to_string(list_transform({tokens}, lambda piece: {_DECODED_ENTITY}), ''), '')"
    return f"trim(regexp_replace({decoded}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def word_list_sql(text_expr: str) -> str:
    """Build a SQL expression that tokenizes text into lowercase runs of ASCII letters."""
    return f"list_transform(regexp_extract_all({text_expr}, '[a-zA-Z]+'), lambda word: lower(word))"


def review_words_sql(condition: str) -> str:
    """Build a subquery that selects the reviews matching ``condition`` and tokenizes them into ``words``."""
    words = word_list_sql(strip_html_sql("review"))
    return f"(SELECT corpus, line_no, id, sentiment, {words} AS words FROM ({LOAD_CORPUS}) WHERE {condition})"


LABELED_AND_TEST_WORDS = review_words_sql("corpus != 'unlabeled'")

PLAIN_TEXT = f"SELECT corpus, line_no, {strip_html_sql('review')} AS text FROM ({LOAD_CORPUS}) WHERE corpus != 'unlabeled'"

PAGE_TEXT = f"""
SELECT page_id, text, len({word_list_sql("text")})::INT AS n_words FROM (SELECT page_id, {strip_html_sql("html")} AS text FROM pages)
"""

CLEAN_TEXT = f"SELECT corpus, line_no, coalesce(array_to_string(words, ' '), '') AS clean FROM {LABELED_AND_TEST_WORDS}"

TOKENIZE_WORDS = f"SELECT corpus, line_no, words, len(words)::INT AS n_words FROM {LABELED_AND_TEST_WORDS}"

SENTENCE_CORPUS = f"""
WITH reviews AS (
    SELECT corpus, line_no, regexp_split_to_array({strip_html_sql("review")}, '[.!?]+') AS pieces FROM ({LOAD_CORPUS})),
pieces AS (SELECT corpus, line_no, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM reviews)
SELECT corpus, line_no, (row_number() OVER (PARTITION BY corpus, line_no ORDER BY place) - 1)::INT AS sentence_no,
    {word_list_sql("piece")} AS words
FROM pieces WHERE regexp_matches(piece, '[a-zA-Z]')
"""
