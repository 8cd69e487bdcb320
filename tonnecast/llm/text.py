"""Word and letter-case rules that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are.

    Pure ASCII text (as many bytes as characters) takes the fast built-in
    ``lower``, which is the same thing there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _letters_and_digits() -> bytes:
    """A byte table: A-Z become a-z, other ASCII except digits and a-z becomes a space."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in string.ascii_lowercase + string.digits:
        table[ord(c)] = ord(c)
    for c in string.ascii_uppercase:
        table[ord(c)] = ord(c.lower())
    return bytes(table)


_WORD_BYTES = _letters_and_digits()


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of digits, a-z (A-Z lower-cased) and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
