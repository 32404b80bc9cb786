"""Arrow-batched UDFs for what Spark cannot express: RIPEMD-160, base 58 and
script reading.  Each call handles one Arrow batch; the per-value work is in
:mod:`chainloom.functions.script`.  Callers pass null for rows a native
Column branch already handles, so Python only sees the rows it must.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainloom.functions.script import (
    P2PKH_VERSION,
    base58check,
    disassemble,
    hash160,
    input_signer,
)


@F.pandas_udf(T.StringType())
def legacy_address(payload: pd.Series, is_key: pd.Series) -> pd.Series:
    """Version 00 Base58Check address of a key (hashed first) or a key hash."""

    def one(data, key):
        if data is None:
            return None
        data = bytes(data)
        return base58check(P2PKH_VERSION, hash160(data) if key else data)

    return pd.Series([one(d, k) for d, k in zip(payload, is_key)], dtype=object)


@F.pandas_udf(T.StringType())
def script_assembly(script: pd.Series) -> pd.Series:
    """Assembly text of a script."""
    return script.map(lambda s: None if s is None else disassemble(bytes(s)))


SIGNER_TYPE = T.StructType(
    [T.StructField("signed_by", T.StringType()), T.StructField("signed_by_address", T.StringType())]
)


@F.pandas_udf(SIGNER_TYPE)
def script_signer(script: pd.Series) -> pd.DataFrame:
    """Signer key hash and address inferred from an input script, or nulls."""
    hashes, addresses = [], []
    for s in script:
        found = None if s is None else input_signer(bytes(s))
        hashes.append(found[0] if found else None)
        addresses.append(found[1] if found else None)
    return pd.DataFrame({"signed_by": hashes, "signed_by_address": addresses})
