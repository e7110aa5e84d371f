"""Hash partitioning by slot: a key hash with a leading 1 bit, whose next bits distribute keys evenly across blocks."""

SLOT_BITS = 62


def slot_sql(key: str) -> str:
    """Return the SQL expression for a key's hash slot."""
    return f"shiftrightunsigned(xxhash64(string({key})), {64 - SLOT_BITS}) | {1 << SLOT_BITS}"


def block_sql(key: str, bits: int) -> str:
    """Return the SQL expression for a key's zero-based block id among ``2**bits`` blocks, ordered by slot."""
    return f"int(shiftright({slot_sql(key)}, {SLOT_BITS - bits}) - {1 << bits})"
