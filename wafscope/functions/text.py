"""String helpers: payload encoding, JSON header text, chart names, counts and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Printable ASCII other than the quote and the backslash: copied as is into JSON text.
_JSON_PLAIN = r"^[ !#-\[\]-~]*\z"
# A run of such characters, or any single other code point.
_JSON_TOKENS = r"[ !#-\[\]-~]+|(?s)."
# Characters with a two-character JSON escape, as Python's json module writes them.
_JSON_SHORT_ESCAPES = [('"', '\\"'), ("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"),
                       ("\t", "\\t"), ("\b", "\\b"), ("\f", "\\f")]

# Header names that are never sent to a target (compared in lower case).
HOST_HEADER = "host"


def encode_payload(payload: Column) -> Column:
    """Percent-encode UTF-8 with upper-case hex, keeping letters, digits, ``_.-~/``
    and every existing ``%``.

    ``url_encode`` follows HTML form rules (space as ``+``, ``*`` kept, ``~``
    encoded); the replacements turn that into path-style quoting.  ``%25`` goes
    last so that an existing percent sign is never doubled.
    """
    out = F.url_encode(payload)
    for old, new in [("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/"), ("%25", "%")]:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def replace_nul(text: Column) -> Column:
    """U+0000 becomes U+FFFD, as the results table cannot store NUL characters."""
    return F.replace(text, F.lit("\u0000"), F.lit("\ufffd"))


def strip_host(headers: Column) -> Column:
    """Drop every header whose name is ``host`` in any letter case."""
    return F.map_filter(headers, lambda k, v: F.lower(k) != F.lit(HOST_HEADER))


def _escape_char(ch: Column) -> Column:
    expr = None
    for raw, esc in _JSON_SHORT_ESCAPES:
        expr = F.when(ch == F.lit(raw), F.lit(esc)) if expr is None else expr.when(ch == F.lit(raw), F.lit(esc))
    utf16_hex = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
    return (expr.when(ch.rlike(r"^[ -~]\z"), ch)
            .otherwise(F.regexp_replace(utf16_hex, "(.{4})", "\\\\u$1")))


def json_string(text: Column) -> Column:
    """A JSON string literal with non-ASCII escaped, as Python's ``json.dumps`` writes it.

    Printable ASCII text (the usual case) is only quoted.  Other text is split
    into runs of plain characters, kept as they are, and single other code
    points, escaped one by one: a non-ASCII one becomes ``\\uXXXX`` in
    lower-case hex, an astral one a surrogate pair.  NULL becomes ``null``.
    """
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKENS), 0)
    slow = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(_JSON_PLAIN), t).otherwise(_escape_char(t))), "")
    body = F.when(text.rlike(_JSON_PLAIN), text).otherwise(slow)
    return F.when(text.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def _pairs(text: Column, pair: str) -> Column:
    """How often two characters follow each other in ``text``."""
    return (F.length(text) - F.length(F.replace(text, F.lit(pair), F.lit("")))) / 2


def _render_headers(headers: Column, compact: Column) -> Column:
    plain = ((F.length(compact) == F.octet_length(compact))
             & ~F.contains(compact, F.lit("\\")) & ~F.contains(compact, F.lit("\x7f"))
             & (_pairs(compact, '":') == F.size(headers))
             & (_pairs(compact, ',"') == F.greatest(F.size(headers) - 1, F.lit(0))))
    fast = F.replace(F.replace(compact, F.lit('":'), F.lit('": ')), F.lit(',"'), F.lit(', "'))
    entries = F.transform(F.map_entries(headers),
                          lambda e: F.concat(json_string(e["key"]), F.lit(": "), json_string(e["value"])))
    slow = F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))
    return F.when(headers.isNull(), F.lit("null")).when(plain, fast).otherwise(slow)


def headers_json(headers: Column) -> Column:
    """Header map as JSON text with ``': '`` and ``', '`` separators, in entry order.

    An empty map gives ``{}`` and a NULL map ``null``.

    Spark's own ``to_json`` writes the same text without the spaces.  It
    escapes quotes, backslashes and control characters with a backslash and
    leaves DEL and non-ASCII characters as they are.  So when its output is
    pure ASCII (as many characters as bytes) without a backslash or DEL,
    every key and value was plain text and a quote is always a delimiter.  A
    name or value may still begin with a colon or end with a comma beside its
    quote; the spaces are added only when the text has no more such pairs than
    the map has delimiters.  Other maps are written entry by entry with
    :func:`json_string`.

    Over a whole table prefer :func:`with_headers_json`, which evaluates the
    map and its compact JSON once per row.
    """
    return _render_headers(headers, F.to_json(headers))


def with_headers_json(df: DataFrame, source: str = "headers", target: str = "headers",
                      drop_host: bool = True) -> DataFrame:
    """``df`` with ``target`` set to the JSON text of the map column ``source``.

    Expressions with lambda functions (such as dropping ``Host``) are not
    shared between their uses within one projection, so the filtered map and
    its compact JSON are computed in projections of their own.
    """
    staged = df.withColumn("_hdr_map", strip_host(F.col(source)) if drop_host else F.col(source))
    staged = staged.withColumn("_hdr_compact", F.to_json(F.col("_hdr_map")))
    return (staged.withColumn(target, _render_headers(F.col("_hdr_map"), F.col("_hdr_compact")))
            .drop("_hdr_map", "_hdr_compact"))


def display_name(name: Column, is_current: Column,
                 current_max: int = 38, other_max: int = 56) -> Column:
    """Name as a comparison chart shows it.

    Other rows longer than ``other_max`` characters keep ``other_max - 3`` and
    gain ``...``.  The current target's row uses ``current_max``, gains
    `` - Your result`` and is set in bold.
    """
    def cut(limit: int) -> Column:
        return F.when(F.length(name) > F.lit(limit),
                      F.concat(F.substring(name, 1, limit - 3), F.lit("..."))).otherwise(name)
    current = F.concat(F.lit("<b>"), cut(current_max), F.lit(" - Your result"), F.lit("</b>"))
    return F.when(is_current, current).otherwise(cut(other_max))


def product_and_profile(name: Column) -> tuple[Column, Column]:
    """Split a published name at its first space-hyphen-space into product and profile."""
    parts = F.split(name, " - ", 2)
    return parts.getItem(0), F.try_element_at(parts, F.lit(2))


def format_count(n: Column) -> Column:
    """Whole number with commas between groups of three digits."""
    return F.format_number(n, 0)


def format_report_date(ts: Column) -> Column:
    """Report date such as ``05 April 2025``."""
    return F.date_format(ts, "dd MMMM yyyy")
