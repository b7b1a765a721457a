"""Encode and decode SentencePiece token ids, matching the output of the SentencePiece library."""

import os
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.batches import chunk_by_bytes
from ledgerhound.llm.columns import bind
from ledgerhound.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    BacktrackingEncoder,
    PieceModel,
)
from ledgerhound.sources.files import Location

DEFAULT_MODEL = "piece_bpe_32k.model"
# Texts are encoded in chunks of about this size, regardless of the session's Arrow batch size.
CHUNK_BYTES = 2 << 20

# Matches one well-formed UTF-8 sequence, with each byte represented as its Latin-1 character.
_UTF8_SEQUENCE_PATTERN = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)
# Sentinels outside the byte range: a list separator, and a control token placeholder that ends a byte sequence.
_SEPARATOR, _BREAK = "Ā", "ā"


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to the 32,000-piece model in the local ``TOKENIZER_DIR`` directory."""
    path = (
        path
        or f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], DEFAULT_MODEL))}"
    )
    return PieceModel.parse(Location(spark, path).read())


def encode(
    text: Column, model: PieceModel, add_bos: bool = False, add_eos: bool = False
) -> Column:
    """Encode text of any length as token ids. Null or empty text yields only the requested BOS and EOS ids."""
    if (add_bos and model.bos_id < 0) or (add_eos and model.eos_id < 0):
        raise ValueError("The model has no such start or end id.")

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BacktrackingEncoder(model)) as encoder:
            for batch in batches:
                for texts in chunk_by_bytes(batch, CHUNK_BYTES):
                    yield encoder.encode(texts.to_pylist())

    prefix = [F.lit([model.bos_id])] * add_bos
    suffix = [F.lit([model.eos_id])] * add_eos
    return F.concat(*prefix, encode_batches(F.make_valid_utf8(text)), *suffix)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text using only built-in Spark functions.

    Control tokens produce no output, and each invalid UTF-8 byte is replaced with U+FFFD. A null
    array returns null, and an out-of-vocabulary id raises an error.
    """
    surfaces = (surface.decode("latin-1") or _BREAK for surface in model.surfaces())
    surface_lookup = F.split(F.lit(_SEPARATOR.join(surfaces)), _SEPARATOR)

    def get_surface(token_id: Column) -> Column:
        return F.coalesce(
            F.get(surface_lookup, token_id),
            F.raise_error(F.format_string("%s is not a piece id", token_id)),
        )

    def to_utf8(latin1_text: Column) -> Column:
        return F.encode(latin1_text, "ISO-8859-1").cast("string")

    def to_valid_utf8(latin1_text: Column) -> Column:
        validated = F.when(
            ~latin1_text.contains(_BREAK), F.try_validate_utf8(to_utf8(latin1_text))
        )
        repaired = F.regexp_replace(
            latin1_text,
            rf"(?s)\G((?:{_UTF8_SEQUENCE_PATTERN}|{_BREAK})*+).",
            "$1\xef\xbf\xbd",
        )
        return F.coalesce(validated, to_utf8(F.replace(repaired, F.lit(_BREAK))))

    text = bind(
        F.btrim(F.array_join(F.transform(token_ids, get_surface), ""), F.lit(_BREAK)),
        to_valid_utf8,
    )
    return F.substr(text, 1 + _starts_with_dummy_prefix(token_ids, model).cast("int"))


def _starts_with_dummy_prefix(token_ids: Column, model: PieceModel) -> Column:
    """Check whether the first non-control token starts with the dummy space added during encoding."""
    if not model.dummy_prefix:
        return F.lit(False)
    control_ids = [
        token_id for token_id, kind in enumerate(model.kinds) if kind == CONTROL
    ]
    space_prefix_mask = bytes(
        kind == NORMAL and piece.startswith(SPACE_MARKER)
        for piece, kind in zip(model.pieces, model.kinds)
    )
    first_id = F.get(token_ids, 0)
    first_id = F.when(
        first_id.isin(control_ids),
        F.get(F.filter(token_ids, lambda x: ~x.isin(control_ids)), 0),
    ).otherwise(first_id)
    return F.substring(F.lit(space_prefix_mask), first_id + 1, 1).eqNullSafe(
        F.lit(b"\x01")
    )
