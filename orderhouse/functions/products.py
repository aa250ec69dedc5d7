"""Product identifiers: base product and surrogate key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size suffixes stripped from a product id to get its base product.
SIZE_SUFFIXES = ("s", "m", "l", "xl", "xxl")


def base_sku(sku: Column, suffixes=SIZE_SUFFIXES) -> Column:
    """Product id without a final lower-case size suffix ('_m', '_xl', ...)."""
    pattern = "_(?:" + "|".join(suffixes) + r")\z"
    return F.regexp_replace(sku, pattern, "")


def surrogate_key(sku: Column, method: str = "crc32") -> Column:
    """Stateless product key computed from the product id alone.

    ``crc32`` is the unsigned CRC-32 of the UTF-8 bytes (zlib polynomial);
    ``xxhash64`` trades the warehouse-compatible value for far fewer
    collisions in large catalogues.
    """
    if method == "crc32":
        return F.crc32(sku).cast("bigint")
    if method == "xxhash64":
        return F.xxhash64(sku)
    raise ValueError(f"unknown surrogate key method {method!r}")
