"""Strict parsing of the language model's JSON replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WRAPPED_REPLY_SCHEMA = "array<struct<labels:array<map<string,string>>,seal:string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def reply_entries(reply: Column | str) -> Column:
    """Parse the reply into ordered ``(id, category)`` structs of strings, or null if it is invalid.

    A reply is valid if its entire text is a JSON object whose ``labels`` is an array of objects that
    all have the keys ``id`` and ``category``.
    """
    # from_json ignores anything after the first value. To detect trailing content, wrap the reply in an
    # array followed by a sentinel holding its checksum, which is reached only if nothing trails the reply.
    checksum = F.md5(reply)
    wrapped = F.concat(F.lit("["), reply, F.lit(',{"seal":"'), checksum, F.lit('"}]'))

    def extract_entries(parsed: Column) -> Column:
        labels = F.get(parsed, 0)["labels"]
        is_valid = (F.get(parsed, 1)["seal"] == checksum) & F.forall(
            labels, _has_required_fields
        )
        return F.when(is_valid, F.transform(labels, _to_entry_struct))

    return F.transform(
        F.array(F.from_json(wrapped, _WRAPPED_REPLY_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_entries,
    )[0]


def _has_required_fields(fields: Column) -> Column:
    return F.map_contains_key(fields, "id") & F.map_contains_key(fields, "category")


def _to_entry_struct(fields: Column) -> Column:
    def get_last_value(key: str) -> Column:
        matches = F.filter(F.map_entries(fields), lambda field: field["key"] == key)
        return F.try_element_at(matches, F.lit(-1))["value"].alias(key)

    return F.struct(get_last_value("id"), get_last_value("category"))
