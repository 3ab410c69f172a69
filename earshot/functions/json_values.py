"""Parse flat JSON objects with strict syntax and lenient type coercion. Never fails on bad input.

Nearly all inputs match the schema and need only a plain typed parse (the fast path). The rest
fall back to a second, more expensive parse that distinguishes a missing key, a JSON null and a
string that only looks like another type.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER, TEXT = "double", "string"

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_FIELD = "_error"

# The fallback parse reads every value as a string; this prefix marks the actual JSON strings.
_STRING_MARKER = "~"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_NUMBER = rf'\A(?:{_STRING_MARKER}?-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|"-?Infinity")\z'
_DECIMAL_TEXT = (
    rf"\A{_STRING_MARKER}\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
)
_MARKER_OR_CONTAINER = rf"(?s)\A(?:{_STRING_MARKER}|[{{\[].*)"


def parse_typed(text: Column, field_types: Mapping[str, str]) -> Column:
    """Run the fast-path parse of ``text``. ``field_types`` maps keys to ``NUMBER`` or ``TEXT``."""
    schema = ", ".join(
        f"`{key}` {dtype}"
        for key, dtype in {**field_types, _CORRUPT_RECORD_FIELD: TEXT}.items()
    )
    return F.from_json(
        text,
        schema,
        {**_STRICT_SYNTAX, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def extract_lenient_fields(
    text: Column, parsed: Column, field_types: Mapping[str, str]
) -> Column:
    """Extract the fields of ``text`` as a struct, given its ``parse_typed`` result in ``parsed``.

    The struct is null unless the text is exactly one JSON object, and a field is null only if its
    key is absent. For duplicate keys, the last value is used. The extra field ``coerced`` lists the
    keys whose value was null, or non-numeric where a number was expected.
    """
    # If the only closing brace is the last character, there is no nested object or trailing data.
    ends_at_first_brace = F.concat(F.substring_index(text, "}", 1), F.lit("}")) == text
    is_fast_path = (
        ends_at_first_brace
        & ~text.contains("[")
        & parsed[_CORRUPT_RECORD_FIELD].isNull()
    )
    for key in field_types:
        is_fast_path &= parsed[key].isNotNull()
    fast_path_fields = F.struct(
        *(parsed[key].alias(key) for key in field_types), F.array().alias("coerced")
    )
    return F.when(is_fast_path, fast_path_fields).otherwise(
        _parse_irregular_fields(text, field_types)
    )


def quoted(text: Column | str) -> Column:
    """Encode ``text`` as a JSON string literal, escaping only what JSON requires."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _parse_irregular_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    # Parsed as strings, 1 and "1" are indistinguishable, so prefix every JSON string with a marker.
    marked = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    # ``from_json`` ignores anything after the first value. To detect trailing data, wrap the text
    # in an array followed by its checksum, which is the second element only if nothing trails.
    checksum = F.hash(text).cast("string")
    wrapped = F.concat(
        F.lit("["), marked, F.lit(',{"checksum":'), checksum, F.lit("}]")
    )
    parsed = F.from_json(wrapped, "array<map<string, string>>", _STRICT_SYNTAX)

    def extract_members(elements: Column) -> Column:
        entries = F.map_entries(F.get(elements, 0))
        is_single_object = entries.isNotNull() & (
            F.get(elements, 1)["checksum"] == checksum
        )
        members = (
            _find_last_member(entries, _STRING_MARKER + key).alias(key)
            for key in field_types
        )
        return F.when(is_single_object, F.struct(*members))

    def coerce_members(members: Column) -> Column:
        values, coerced = [], {}
        for key, dtype in field_types.items():
            value, is_coerced = (
                _coerce_to_number if dtype == NUMBER else _coerce_to_text
            )(members[key]["value"])
            values.append(F.when(members[key].isNotNull(), value).alias(key))
            coerced[key] = F.when(is_coerced, key)
        coerced_keys = F.array_compact(
            F.array(*(coerced[key] for key in sorted(field_types)))
        )
        return F.when(
            members.isNotNull(), F.struct(*values, coerced_keys.alias("coerced"))
        )

    return _evaluate_once(_evaluate_once(parsed, extract_members), coerce_members)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def _find_last_member(members: Column, key: str) -> Column:
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == key), F.lit(-1)
    )


def _coerce_to_number(raw: Column) -> tuple[Column, Column]:
    """Return the value as a number, and whether it did not match JSON number syntax.

    Numbers and numeric strings are parsed, true becomes 1 and anything else becomes 0.
    """
    # A number that overflows a double is reported as "Infinity", including the quotes.
    numeric_text = F.when(
        raw.startswith(_STRING_MARKER), F.regexp_extract(raw, _DECIMAL_TEXT, 1)
    ).otherwise(F.btrim(raw, F.lit('"')))
    number = F.when(raw == "true", 1.0).otherwise(
        F.coalesce(numeric_text.try_cast(NUMBER), F.lit(0.0))
    )
    return number, raw.isNull() | ~raw.rlike(_JSON_NUMBER)


def _coerce_to_text(raw: Column) -> tuple[Column, Column]:
    """Return the value as a string, and whether it was null.

    Strings are unchanged, other scalars use their JSON form, and objects and arrays become ''.
    """
    return (
        F.coalesce(F.regexp_replace(raw, _MARKER_OR_CONTAINER, ""), F.lit("null")),
        raw.isNull(),
    )
