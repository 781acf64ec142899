"""Read metadata from the headers of base64-encoded PNGs without decoding the full image."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PNG_SIGNATURE = "89504E470D0A1A0A"
# The signature, width and height are in the first 24 bytes, which are 32 base64 characters.
_HEADER_CHARACTERS = 32
_BASE64_WITH_HEADER = rf"\A[A-Za-z0-9+/]{{{_HEADER_CHARACTERS},}}+={{0,2}}\z"


def _read_header_hex(image: Column, first_byte: int, num_bytes: int) -> Column:
    header = F.unbase64(F.substring(image, 1, _HEADER_CHARACTERS))
    return F.hex(F.substring(header, first_byte, num_bytes))


def parse_png_size(image: Column) -> Column:
    """Return a ``width`` and ``height`` struct, or null if the input is not a padded base64 PNG."""
    is_base64 = (F.length(image) % 4 == 0) & image.rlike(_BASE64_WITH_HEADER)
    size = F.struct(
        F.conv(_read_header_hex(image, 17, 4), 16, 10).cast("long").alias("width"),
        F.conv(_read_header_hex(image, 21, 4), 16, 10).cast("long").alias("height"),
    )
    return F.when(
        is_base64, F.when(_read_header_hex(image, 1, 8) == _PNG_SIGNATURE, size)
    )
