"""Per-value helpers for scripts, hashes and addresses.

Spark has RIPEMD-160 and base 58 neither, and no script reader, so these run
inside Arrow-batched UDFs (see :mod:`chainloom.functions.udfs`).  They only
ever see one script or one hash at a time.
"""

from __future__ import annotations

import hashlib

from chainloom.functions.codec import double_sha256

# Base58 alphabet of legacy addresses (no 0, O, I or l).
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Version bytes of legacy addresses: pay to key hash, pay to script hash.
P2PKH_VERSION = 0x00
P2SH_VERSION = 0x05

# Largest data push a script may carry.
MAX_PUSH = 520

# Script opcode names by value, 0x00 to 0xb9, in opcode order.  Values 0x01
# to 0x4b are direct pushes and never print by name; OP_0 and OP_1 to OP_16
# print as numbers.
OPCODE_NAMES = {
    0x00: "OP_0", 0x4C: "OP_PUSHDATA1", 0x4D: "OP_PUSHDATA2", 0x4E: "OP_PUSHDATA4",
    0x4F: "OP_1NEGATE", 0x50: "OP_RESERVED",
    0x51: "OP_1", 0x52: "OP_2", 0x53: "OP_3", 0x54: "OP_4", 0x55: "OP_5", 0x56: "OP_6",
    0x57: "OP_7", 0x58: "OP_8", 0x59: "OP_9", 0x5A: "OP_10", 0x5B: "OP_11",
    0x5C: "OP_12", 0x5D: "OP_13", 0x5E: "OP_14", 0x5F: "OP_15", 0x60: "OP_16",
    0x61: "OP_NOP", 0x62: "OP_VER", 0x63: "OP_IF", 0x64: "OP_NOTIF", 0x65: "OP_VERIF",
    0x66: "OP_VERNOTIF", 0x67: "OP_ELSE", 0x68: "OP_ENDIF", 0x69: "OP_VERIFY",
    0x6A: "OP_RETURN", 0x6B: "OP_TOALTSTACK", 0x6C: "OP_FROMALTSTACK", 0x6D: "OP_2DROP",
    0x6E: "OP_2DUP", 0x6F: "OP_3DUP", 0x70: "OP_2OVER", 0x71: "OP_2ROT", 0x72: "OP_2SWAP",
    0x73: "OP_IFDUP", 0x74: "OP_DEPTH", 0x75: "OP_DROP", 0x76: "OP_DUP", 0x77: "OP_NIP",
    0x78: "OP_OVER", 0x79: "OP_PICK", 0x7A: "OP_ROLL", 0x7B: "OP_ROT", 0x7C: "OP_SWAP",
    0x7D: "OP_TUCK", 0x7E: "OP_CAT", 0x7F: "OP_SUBSTR", 0x80: "OP_LEFT", 0x81: "OP_RIGHT",
    0x82: "OP_SIZE", 0x83: "OP_INVERT", 0x84: "OP_AND", 0x85: "OP_OR", 0x86: "OP_XOR",
    0x87: "OP_EQUAL", 0x88: "OP_EQUALVERIFY", 0x89: "OP_RESERVED1", 0x8A: "OP_RESERVED2",
    0x8B: "OP_1ADD", 0x8C: "OP_1SUB", 0x8D: "OP_2MUL", 0x8E: "OP_2DIV", 0x8F: "OP_NEGATE",
    0x90: "OP_ABS", 0x91: "OP_NOT", 0x92: "OP_0NOTEQUAL", 0x93: "OP_ADD", 0x94: "OP_SUB",
    0x95: "OP_MUL", 0x96: "OP_DIV", 0x97: "OP_MOD", 0x98: "OP_LSHIFT", 0x99: "OP_RSHIFT",
    0x9A: "OP_BOOLAND", 0x9B: "OP_BOOLOR", 0x9C: "OP_NUMEQUAL", 0x9D: "OP_NUMEQUALVERIFY",
    0x9E: "OP_NUMNOTEQUAL", 0x9F: "OP_LESSTHAN", 0xA0: "OP_GREATERTHAN",
    0xA1: "OP_LESSTHANOREQUAL", 0xA2: "OP_GREATERTHANOREQUAL", 0xA3: "OP_MIN",
    0xA4: "OP_MAX", 0xA5: "OP_WITHIN", 0xA6: "OP_RIPEMD160", 0xA7: "OP_SHA1",
    0xA8: "OP_SHA256", 0xA9: "OP_HASH160", 0xAA: "OP_HASH256", 0xAB: "OP_CODESEPARATOR",
    0xAC: "OP_CHECKSIG", 0xAD: "OP_CHECKSIGVERIFY", 0xAE: "OP_CHECKMULTISIG",
    0xAF: "OP_CHECKMULTISIGVERIFY", 0xB0: "OP_NOP1", 0xB1: "OP_CHECKLOCKTIMEVERIFY",
    0xB2: "OP_CHECKSEQUENCEVERIFY", 0xB3: "OP_NOP4", 0xB4: "OP_NOP5", 0xB5: "OP_NOP6",
    0xB6: "OP_NOP7", 0xB7: "OP_NOP8", 0xB8: "OP_NOP9", 0xB9: "OP_NOP10",
}


def hash160(data: bytes) -> bytes:
    """RIPEMD-160 of SHA-256, the hash behind legacy addresses."""
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def base58(data: bytes) -> str:
    """Base 58 text of bytes, one ``1`` per leading zero byte."""
    zeros = len(data) - len(data.lstrip(b"\0"))
    n = int.from_bytes(data, "big")
    digits = []
    while n:
        n, r = divmod(n, 58)
        digits.append(BASE58_ALPHABET[r])
    return "1" * zeros + "".join(reversed(digits))


def base58check(version: int, payload: bytes) -> str:
    """Base58Check of a version byte and payload (four checksum bytes appended)."""
    body = bytes([version]) + payload
    return base58(body + double_sha256(body)[:4])


# --------------------------------------------------------------------------
# Script reading
# --------------------------------------------------------------------------


def iter_ops(script: bytes):
    """Yield ``(opcode, data)`` per operation; ``data`` is None for non-pushes.

    Raises ValueError when a push runs past the end of the script.
    """
    pos = 0
    size = len(script)
    while pos < size:
        op = script[pos]
        pos += 1
        if op <= 0x4E:
            if op < 0x4C:
                n = op
            else:
                width = {0x4C: 1, 0x4D: 2, 0x4E: 4}[op]
                if pos + width > size:
                    raise ValueError("push length past end of script")
                n = int.from_bytes(script[pos : pos + width], "little")
                pos += width
            if pos + n > size:
                raise ValueError("push data past end of script")
            yield op, script[pos : pos + n]
            pos += n
        else:
            yield op, None


def parses(script: bytes) -> bool:
    """Whether a script reads without a push running past its end."""
    try:
        for _ in iter_ops(script):
            pass
    except ValueError:
        return False
    return True


def disassemble(script: bytes) -> str:
    """Script as assembly text.

    Opcodes print by name, data pushes as hex, an empty push as ``0``, a push
    of one byte without its leading zero and ``OP_1`` to ``OP_16`` as their
    numbers; unknown opcodes print as
    ``OP_UNKNOWN(0x..)``.  A push cut by the end of the script ends the text
    with ``[error]``.
    """
    parts = []
    try:
        for op, data in iter_ops(script):
            if data is not None:
                parts.append(f"{data[0]:x}" if len(data) == 1 else data.hex() or "0")
            elif 0x51 <= op <= 0x60:
                parts.append(str(op - 0x50))
            elif op == 0x4F:
                parts.append("-1")
            else:
                parts.append(OPCODE_NAMES.get(op, f"OP_UNKNOWN(0x{op:02x})"))
    except ValueError:
        parts.append("[error]")
    return " ".join(parts)


def is_der_shaped(data: bytes) -> bool:
    """First byte 0x30 and second byte the length minus 3, as a signature is."""
    return len(data) >= 2 and data[0] == 0x30 and data[1] == len(data) - 3


def is_public_key(data: bytes) -> bool:
    """33 bytes starting 02/03, or 65 starting 04/06/07."""
    return (len(data) == 33 and data[0] in (2, 3)) or (
        len(data) == 65 and data[0] in (4, 6, 7)
    )


def input_signer(script: bytes) -> tuple[str, str] | None:
    """Who signed an input, judged from its script alone.

    * a signature push then a key push: the key's hash, a version 00 address;
    * else a push-only script whose last push is non-empty, at most 520
      bytes, not shaped like a signature and itself a readable script (a
      redeem script): that script's hash, a version 05 address;
    * else nothing (empty SegWit scripts, unreadable scripts).

    Returns ``(hash160 hex, address)`` or None.
    """
    try:
        ops = list(iter_ops(script))
    except ValueError:
        return None
    if (
        len(ops) == 2
        and ops[0][1] is not None
        and ops[1][1] is not None
        and is_der_shaped(ops[0][1])
        and is_public_key(ops[1][1])
    ):
        h = hash160(ops[1][1])
        return h.hex(), base58check(P2PKH_VERSION, h)
    if not ops or any(op > 0x60 for op, _ in ops):
        return None
    last = ops[-1][1]
    if last and len(last) <= MAX_PUSH and not is_der_shaped(last) and parses(last):
        h = hash160(last)
        return h.hex(), base58check(P2SH_VERSION, h)
    return None
