"""Row hashing expressions that distinguish null from every other value."""

from collections.abc import Sequence


def fingerprint(columns: Sequence[str]) -> dict[str, str]:
    """Return two named, non-cryptographic 64-bit hashes for cheap row comparison."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join([*columns, *(f"isnull({name})" for name in columns)])
    return {f"hash_{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)}


def row_digest(columns: Sequence[str]) -> str:
    """Return the SHA-256 digest of a row. Use it where a hash collision would lose data."""
    # Length-prefix each value so that column boundaries stay unambiguous after concatenation.
    string_exprs = (f"string({name})" for name in columns)
    parts = (
        f"ifnull(octet_length({expr}) || ':' || {expr}, '-')" for expr in string_exprs
    )
    return f"unhex(sha2(concat({', '.join(parts)}), 256))"
