"""Column expressions for reading feed lines: trimming, strict JSON decoding and typing.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen
on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.rules import (
    DECODED_SCHEMA,
    NUMERIC_PATTERN,
    RAW_TIMESTAMP_PATTERN,
    READING_FIELDS,
    SILVER_TIMESTAMP_FORMAT,
    SILVER_TIMESTAMP_PATTERN,
    WHITESPACE_CLASS,
)

_TRIM_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"

# from_json options for a strict RFC 8259 reading: no single quotes, NaN, Infinity,
# unquoted names, leading zeros or raw control characters.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

_DECODE_SCHEMA = DECODED_SCHEMA.add("_corrupt", "string")

# A JSON text in tokens: a string, a structural character, or what stands between those.
_JSON_TOKEN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^"{}\[\],:]++'

# Values that the parser may spell differently: numbers with trailing zeros, exponents, many
# digits or a size that Java prints with an exponent, and a reading field's arrays and objects.
_NUMBER = r"-0[,}\s]|-?(?:[0-9]++(?:[eE]|\.[0-9]++(?:[eE]|(?<=[0-9]0)[,}\s]))|[0-9.]{17}|0\.00|[0-9]{8,}+\.)"
_RESPELLED = rf':\s*(?:{_NUMBER})|(?:{"|".join(READING_FIELDS)}|\\[^"]*+)"\s*:\s*[\[{{]'
_PERHAPS_RESPELLED = rf":\s*(?:[\[{{]|{_NUMBER})"

# A flat JSON object without escapes, its keys in any order.  Each reading field has a group, which
# keeps the last of several equal keys.  Everything is possessive or ends at a quote: no backtracking.
_SPACE = r"[ \t\r\n]*+"
_PLAIN_STRING = '[^"\\\\' + "".join(rf"\x{code:02X}" for code in range(32)) + ']*"'
_PLAIN_VALUE = (
    rf'(?:"{_PLAIN_STRING}|-?+(?:0|[1-9][0-9]{{0,99}}+)(?:\.[0-9]{{1,99}}+)?+(?:[eE][+-]?+[0-9]{{1,99}}+)?+|true|false|null)'
)
_PLAIN_PAIR = "|".join(
    [rf'{field}"{_SPACE}:{_SPACE}({_PLAIN_VALUE})' for field in READING_FIELDS] + [rf"{_PLAIN_STRING}{_SPACE}:{_SPACE}{_PLAIN_VALUE}"]
)
_PLAIN_OBJECT = rf'\A\{{(?:{_SPACE}"(?:{_PLAIN_PAIR}){_SPACE}(?:,(?={_SPACE}")|\}}\z))++\z'
_PLAIN_BYTES = 32_768  # the JSON parser refuses very long names
_SEPARATOR = "\x01"  # no JSON string holds it unescaped


def trim_line(line: Column) -> Column:
    """Strip leading and trailing Unicode white space (a byte-order mark is kept).

    The regular expressions only run on lines that do not begin and end with a brace, as nearly
    all do; every line without white space at its ends is returned as is.
    """
    edge = f"^[{WHITESPACE_CLASS}]$"
    needs_trim = F.substring(line, 1, 1).rlike(edge) | F.substring(line, -1, 1).rlike(edge)
    trimmed = F.when(needs_trim, F.regexp_replace(line, _TRIM_PATTERN, "")).otherwise(line)
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(trimmed)


def plain_values(text: Column) -> Column:
    """The reading fields of a flat JSON object without escapes, each as the line writes it.

    An array with an empty text before the fields' and an empty text for an absent field.  One
    pass of a regular expression takes a fraction of a parser's time.  Any other text comes back
    as an array that does not begin with an empty text, or as null.
    """
    groups = "".join(f"{_SEPARATOR}${place}" for place in range(1, len(READING_FIELDS) + 1))
    short = text.startswith("{") & text.endswith("}") & (F.octet_length(text) < _PLAIN_BYTES)
    return F.when(short, F.split(F.regexp_replace(text, _PLAIN_OBJECT, groups), _SEPARATOR))


def plain_field(value: Column) -> Column:
    """A field of ``plain_values``: strings by their content, null and absent ones as null."""
    content = F.substr(value, F.lit(2), F.char_length(value) - 2)
    return F.when(value.startswith('"'), content).when(~value.isin("", "null"), value)


def parse_line(text: Column) -> Column:
    """Everything that takes a JSON parser or a scan of the line, as one struct.

    ``parsed`` is the strict reading; ``whole`` tells whether the text ends with its first value;
    ``written`` holds the reading fields as the line writes them, where the parser might spell one
    differently (``18.50``, ``1E2``, ``[1, 2]``).
    """
    return F.struct(
        decode_record(text).alias("parsed"),
        ends_with_first_value(text).alias("whole"),
        F.when(is_respelled(text), written_fields(text)).alias("written"),
    )


def is_respelled(text: Column) -> Column:
    """True when the parser might spell a reading field of this line differently.

    Looking for field names at every character is slow, so a test without them comes first.
    """
    return text.rlike(_PERHAPS_RESPELLED) & text.rlike(_RESPELLED)


def written_fields(text: Column) -> Column:
    """The reading fields of a JSON object as a struct of JSON texts, each exactly as written.

    One pass over the tokens keeps the nesting depth and the place where the current top-level
    value began.  The last of several equal keys counts.
    """
    no_text = F.lit(None).cast("string")
    start = F.struct(
        F.lit(0).alias("depth"), F.lit(1).alias("at"), F.lit(1).alias("begin"), no_text.alias("string"), no_text.alias("key"),
        *[no_text.alias(f) for f in READING_FIELDS],
    )

    def step(held: Column, token: Column) -> Column:
        top = held["depth"] == 1
        named = top & (token == ":")
        ended = top & token.isin(",", "}")
        value = F.btrim(F.substr(text, held["begin"], held["at"] - held["begin"]), F.lit(" \t\r\n"))
        depth = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(
            (held["depth"] + depth).alias("depth"),
            (held["at"] + F.char_length(token)).alias("at"),
            F.when(named, held["at"] + 1).otherwise(held["begin"]).alias("begin"),
            F.when(top & token.startswith('"'), token).otherwise(held["string"]).alias("string"),
            F.when(named, _unescaped(held["string"])).otherwise(held["key"]).alias("key"),
            *[F.when(ended & (held["key"] == f), value).otherwise(held[f]).alias(f) for f in READING_FIELDS],
        )

    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN), F.lit(0))
    return F.aggregate(tokens, start, step, lambda held: F.struct(*[held[f].alias(f) for f in READING_FIELDS]))


def _unescaped(string: Column) -> Column:
    """The content of a JSON string."""
    escaped = F.get_json_object(F.concat(F.lit('{"s":'), string, F.lit("}")), "$.s")
    return F.when(string.contains("\\"), escaped).otherwise(F.substr(string, F.lit(2), F.char_length(string) - 2))


def is_single_json_object(text: Column, line: Column) -> Column:
    """True when ``text`` is exactly one JSON object and nothing else; ``line`` is its ``parse_line``.

    A corrupt record marks a grammar error; the parser stops after the first value.
    """
    return text.startswith("{") & text.endswith("}") & line["parsed"]["_corrupt"].isNull() & line["whole"]


def ends_with_first_value(text: Column) -> Column:
    """True when nothing follows the JSON object that ``text`` begins with; ``text`` ends with a brace.

    An object cannot end before the first closing brace, so most lines need no parser.  In others,
    trailing content is caught by parsing ``[text,0]``: it has exactly two elements only when the text
    is one value, or when text after the value closes the array itself, which ``[text]`` shows.
    """
    pair = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    alone = F.when(text.contains("]"), F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1).otherwise(True)
    return F.when(F.locate("}", text) == F.char_length(text), True).otherwise(F.coalesce(pair & alone, F.lit(False)))


def field_text(line: Column, field: str) -> Column:
    """A decoded field: strings by their content, numbers, arrays and objects as the line writes them."""
    written = line["written"][field]
    return F.when(written.rlike(r"\A[-0-9\[{]"), written).otherwise(line["parsed"][field])


def decode_record(text: Column) -> Column:
    """Parse a trimmed line strictly: a struct with the eight reading fields and ``_corrupt``.

    String values come back unescaped; numbers, booleans, objects and arrays come back
    as their JSON text; null and absent keys as null.  Keys match case-sensitively.
    """
    return F.from_json(text, _DECODE_SCHEMA, _STRICT_JSON)


def is_numeric_text(value: Column) -> Column:
    """True when a decoded value reads in full as a decimal number."""
    return F.coalesce(value.rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_value(value: Column) -> Column:
    """A decoded value as a double when it is numeric, else null."""
    return F.when(is_numeric_text(value), value.try_cast("double"))


def truncated_int(value: Column) -> Column:
    """A numeric value truncated toward zero to a 32-bit integer; null when not numeric or out of range.

    The fraction is cut from the text, so no rounding can carry into the whole part; only
    numbers with an exponent go through a wide decimal or, beyond its range, a double.
    """
    whole = F.regexp_replace(F.substring_index(value, ".", 1), r"^([+-]?)\z", "$10").try_cast("int")
    scaled = F.coalesce(value.try_cast("decimal(38,18)").try_cast("int"), value.try_cast("double").try_cast("int"))
    return F.when(is_numeric_text(value), F.when(value.rlike("[eE]"), scaled).otherwise(whole))


def silver_timestamp(value: Column) -> Column:
    """Parse the exact zero-padded ``yyyy-MM-dd'T'HH:mm:ss`` form as UTC; anything else is null."""
    return F.when(
        F.coalesce(value.rlike(SILVER_TIMESTAMP_PATTERN), F.lit(False)) & ~value.startswith("0000"),
        F.try_to_timestamp(value, F.lit(SILVER_TIMESTAMP_FORMAT)),
    )


def raw_timestamp_ok(value: Column) -> Column:
    """The raw validator's timestamp test: a real date and time with one- or two-digit fields.

    The padded form, which nearly all lines have, is not taken apart.
    """
    padded = F.coalesce(value.rlike(SILVER_TIMESTAMP_PATTERN), F.lit(False))
    return F.when(padded, silver_timestamp(value).isNotNull()).otherwise(_loose_timestamp_ok(value))


def _loose_timestamp_ok(value: Column) -> Column:
    parts = [F.regexp_extract(value, RAW_TIMESTAMP_PATTERN, i).try_cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    padded = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", year, month, day, hour, minute, second)
    shaped = F.coalesce(value.rlike(RAW_TIMESTAMP_PATTERN), F.lit(False))
    real = F.try_to_timestamp(padded, F.lit(SILVER_TIMESTAMP_FORMAT)).isNotNull() & (year >= 1)
    return shaped & F.coalesce(F.when(shaped, real), F.lit(False))
