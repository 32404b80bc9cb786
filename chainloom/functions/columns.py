"""Column expressions over decoded blocks: all JVM-side, no Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Previous txid and index of a coinbase input: 32 zero bytes and 0xffffffff.
ZERO_HASH = "0" * 64
COINBASE_INDEX = 4294967295
FINAL_SEQUENCE = 4294967295

# Lock times below this are block heights, at or above it Unix seconds.
LOCKTIME_THRESHOLD = 500000000

# Output script templates on lowercase hex: pay to key hash, pay to key.
P2PKH_PATTERN = "^76a914[0-9a-f]{40}88ac$"
P2PK_PATTERN = "^(210[23][0-9a-f]{64}|410[467][0-9a-f]{128})ac$"


def is_coinbase(inputs: Column) -> Column:
    """One input spending the null outpoint (zero hash, index 0xffffffff)."""
    first = F.get(inputs, 0)
    return (
        (F.size(inputs) == 1)
        & (first["prev_txid"] == F.lit(ZERO_HASH))
        & (first["prev_index"] == F.lit(COINBASE_INDEX))
    )


def difficulty(bits: Column) -> Column:
    """Compact ``bits`` expanded: 65535 / mantissa x 256^(29 - exponent)."""
    mantissa = bits.bitwiseAND(F.lit(0xFFFFFF))
    exponent = F.shiftright(bits, 24)
    return F.when(
        mantissa != 0,
        F.lit(65535.0) / mantissa * F.pow(F.lit(256.0), F.lit(29) - exponent),
    )


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def _utc_clock(seconds: Column) -> Column:
    sod = seconds - F.floor(seconds / 86400) * 86400

    def two(x: Column) -> Column:
        return F.lpad(x.cast("int").cast("string"), 2, "0")

    return F.concat_ws(":", two(F.floor(sod / 3600)), two(F.floor(sod / 60) % 60), two(sod % 60))


def utc_text(seconds: Column, style: str) -> Column:
    """Render Unix seconds as UTC text in one of the fixed styles.

    ``iso``: 2018-01-01T00:00:00+00:00; ``lock``: 01/01/2018 00:00:00 +00:00;
    ``java``: Mon Jan 01 00:00:00 UTC 2018.  Built from the UTC date and the
    second of the day, so the session time zone never leaks in.
    """
    d = utc_date(seconds)
    clock = _utc_clock(seconds)
    if style == "iso":
        return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T"), clock, F.lit("+00:00"))
    if style == "lock":
        return F.concat(F.date_format(d, "MM/dd/yyyy"), F.lit(" "), clock, F.lit(" +00:00"))
    if style == "java":
        return F.concat(
            F.date_format(d, "EEE MMM dd"), F.lit(" "), clock, F.lit(" UTC "), F.date_format(d, "yyyy")
        )
    raise ValueError(f"unknown style {style!r}")


def lock_time_text(lock_time: Column) -> Column:
    """``Height : n`` below 500,000,000, else ``Date : MM/dd/yyyy HH:mm:ss +00:00``."""
    return F.when(
        lock_time < LOCKTIME_THRESHOLD, F.concat(F.lit("Height : "), lock_time.cast("string"))
    ).otherwise(F.concat(F.lit("Date : "), utc_text(lock_time, "lock")))


def is_time_locked(lock_time: Column, inputs: Column) -> Column:
    """Non-zero lock time and some input sequence below 0xffffffff."""
    return (lock_time != 0) & F.exists(inputs, lambda i: i["sequence"] != F.lit(FINAL_SEQUENCE))


def script_hex(script: Column) -> Column:
    """A script as lowercase hex."""
    return F.lower(F.hex(script))


def script_type(script: Column) -> Column:
    """``p2pkh``, ``p2pk`` or ``other`` from the script's lowercase hex."""
    h = script_hex(script)
    return (
        F.when(h.rlike(P2PKH_PATTERN), F.lit("p2pkh"))
        .when(h.rlike(P2PK_PATTERN), F.lit("p2pk"))
        .otherwise(F.lit("other"))
    )


def p2pk_key_hex(script: Column) -> Column:
    """The pushed key of a pay-to-key script (its first byte is the push length)."""
    h = script_hex(script)
    return h.substr(F.lit(3), F.length(h) - 4)


def p2pkh_hash(script: Column) -> Column:
    """Bytes 3 to 22 of a pay-to-key-hash script: the 20-byte key hash."""
    return F.substring(script, 4, 20)


def outpoint_id(txid: Column, index: Column) -> Column:
    """The ``txid-n`` id of an output (or ``blockhash-n`` of a position)."""
    return F.concat_ws("-", txid, index.cast("string"))


def edge_id(*parts: Column) -> Column:
    """A 22-character base64 id from the first 16 bytes of SHA-256 of ``parts``.

    Repeatable: a retried task gives the same ids.  Callers pass an
    occurrence key, so repeated edges still get distinct ids.
    """
    digest = F.unhex(F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32))
    return F.substring(F.base64(digest), 1, 22)
