"""Parsing of string lists landed by older jobs as Python literals: ``['a', "it's", None]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName, as_column

_HEX = r"\p{XDigit}"
_ESCAPE = rf"""\\(?:[\\'"nrt]|x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}})"""
_ENTRY = rf"""(?:None|'(?:[^'\\]++|{_ESCAPE})*+'|"(?:[^"\\]++|{_ESCAPE})*+")"""
_LIST = rf"\A\[ *+(?:{_ENTRY}(?: *+, *+{_ENTRY})*+)?+ *+\]\z"
_SURROGATE = r"\A\\(?:u|U0000)[dD][89a-fA-F]"


def parse_list_literal(text: ColumnOrName) -> Column:
    """Parse a Python list literal to ``array<string>``, decoding escapes; null if it is invalid."""
    text = as_column(text)
    entries = F.regexp_extract_all(text, F.lit(_ENTRY), 0)
    return F.when(text.rlike(_LIST), F.transform(entries, _decode_entry))


def _decode_entry(entry: Column) -> Column:
    unquoted = F.substr(entry, F.lit(2), F.length(entry) - 2)
    pieces = F.regexp_extract_all(unquoted, F.lit(rf"[^\\]++|{_ESCAPE}"), 0)
    return (
        F.when(entry == "None", None)
        .when(
            entry.contains("\\"), F.array_join(F.transform(pieces, _decode_piece), "")
        )
        .otherwise(unquoted)
    )


def _decode_piece(piece: Column) -> Column:
    code_point = F.unhex(F.lpad(F.substr(piece, F.lit(3)), 8, "0"))
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(
            F.length(piece) == 2,
            F.translate(F.substr(piece, F.lit(2)), "nrt", "\n\r\t"),
        )
        .when(piece.rlike(_SURROGATE), "\N{REPLACEMENT CHARACTER}")
        # Prepend a byte-order mark so the decoder does not strip a U+FEFF that belongs to the text.
        .otherwise(F.decode(F.concat(F.unhex(F.lit("0000FEFF")), code_point), "UTF-32"))
    )
