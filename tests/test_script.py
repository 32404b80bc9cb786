from chainloom.functions.script import base58check, disassemble, hash160, input_signer


def test_p2pkh_leading_zeros():
    assert base58check(0, bytes(20)) == "1111111111111111111114oLvT2"


def test_genesis_key_address():
    key = bytes.fromhex(
        "04678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f"
    )
    assert base58check(0, hash160(key)) == "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"


def test_lone_signature_is_not_a_redeem_script():
    # Made-up signature-shaped push: 0x30, length byte, then filler.
    sig = bytes([0x30, 4, 2, 1, 1, 2, 1])
    assert input_signer(bytes([len(sig)]) + sig) is None


def test_disassembly():
    assert disassemble(bytes.fromhex("76a914" + "11" * 20 + "88ac")) == (
        "OP_DUP OP_HASH160 " + "11" * 20 + " OP_EQUALVERIFY OP_CHECKSIG"
    )
    assert disassemble(bytes.fromhex("0014" + "22" * 20)) == "0 " + "22" * 20
    assert disassemble(bytes.fromhex("51ba")) == "1 OP_UNKNOWN(0xba)"
    assert disassemble(bytes.fromhex("05aabb")).endswith("[error]")
    assert disassemble(bytes.fromhex("0105" "0110" "0100" "020005")) == "5 10 0 0005"
    assert disassemble(b"") == ""
