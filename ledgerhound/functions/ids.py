"""Compact binary encoding of account ids, which dominate the size of shuffles and intermediate tables.

Pseudonymised ids are often hex digests, which Spark's fast codecs cannot compress. Hex ids are packed
into half as many bytes; other ids keep their original bytes. The encoding is lossless and preserves
equality, but not sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID_COLUMNS = ("acct", "from_acct", "to_acct")
_HEX, _TEXT = b"\x00", b"\x01"


def pack_ids(rows: DataFrame) -> DataFrame:
    """Encode any string id columns as binary."""
    return rows.withColumns(
        {name: _pack_id(F.col(name)) for name in _get_id_columns(rows, "string")}
    )


def unpack_ids(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Decode packed ids to strings, unless the reference DataFrame ``like`` has no string id columns."""
    if like is not None and not _get_id_columns(like, "string"):
        return rows
    return rows.withColumns(
        {name: _unpack_id(F.col(name)) for name in _get_id_columns(rows, "binary")}
    )


def _get_id_columns(rows: DataFrame, data_type: str) -> list[str]:
    return [
        name
        for name, column_type in rows.dtypes
        if name in _ID_COLUMNS and column_type == data_type
    ]


def _pack_id(text: Column) -> Column:
    # Avoid regex ranges: Java checks them sequentially, but matches listed characters with one table lookup.
    is_hex = (F.octet_length(text) % 2 == 0) & text.rlike(r"\A[0123456789abcdef]++\z")
    return F.when(is_hex, F.concat(F.lit(_HEX), F.unhex(text))).otherwise(
        F.concat(F.lit(_TEXT), text.cast("binary"))
    )


def _unpack_id(packed: Column) -> Column:
    payload = F.substr(packed, F.lit(2))
    return F.when(
        F.substring(packed, 1, 1) == F.lit(_HEX), F.lower(F.hex(payload))
    ).otherwise(payload.cast("string"))
