"""SQL expressions for parsing the CSV dialect used by input files.

Records end in LF or CRLF, and blank lines are skipped. A field that starts with a quote may
contain commas, line breaks and doubled quotes. Backslash is not an escape character.

Spark's CSV reader is unsuitable here: it cannot read files stored in a column, and it does not
distinguish records with too few fields (invalid) from records with extra fields (valid).
"""

from collections.abc import Sequence

from changefold.functions.text import matches, text_literal

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
_WELL_FORMED_FIELD = f'(?:{_QUOTED}|(?!"){_UNQUOTED})'
_RECORD = rf'[^"\r\n]++(?=\r?\n)|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+'


def decode_file_content(content: str) -> str:
    """Decode a file's bytes as UTF-8, stripping any leading byte order mark (BOM)."""
    has_bom = f"substring({content}, 1, 3) = X'EFBBBF'"
    return f"string(IF({has_bom}, substring({content}, 4), {content}))"


def split_records(text: str) -> str:
    """Split a file into records, including the header, and strip their line terminators."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = f"regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1)"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def parse_header(record: str) -> str:
    """Parse a header record into column names."""
    return f"transform({split_fields(record)}, field -> {unquote('field')})"


def fields_equal(record: str, values: Sequence[str]) -> str:
    """Check whether a record's fields, quoted or not, exactly match ``values``."""

    def escape_regex(text: str) -> str:
        return "".join(rf"\x{{{ord(character):x}}}" for character in text)

    def build_field_pattern(value: str) -> str:
        quoted = escape_regex('"' + value.replace('"', '""') + '"')
        return quoted if "," in value else f"(?:{quoted}|{escape_regex(value)})"

    pattern = rf"\A{','.join(map(build_field_pattern, values))}\z"
    return f"{record} RLIKE {text_literal(pattern)}"


def has_valid_quoting(record: str) -> str:
    """Check that every quoted field is terminated and has no text after its closing quote."""
    is_well_formed = matches(record, f"{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+")
    return f"""(NOT contains({record}, '"') OR {is_well_formed})"""


def ends_in_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field.

    ``starts_in_quotes`` is true if the line continues a quoted field, false if it starts a record.
    """
    content = '(?:[^"]++|"")*+'
    unterminated = f'(?:(?:"{content}"|(?!"))[^,]*+,)*+"{content}'
    pattern = (
        f'{content}(?:"[^,]*+,{unterminated})?+' if starts_in_quotes else unterminated
    )
    return (
        f"""IF(contains({line}, '"'), {matches(line, pattern)}, {starts_in_quotes})"""
    )
